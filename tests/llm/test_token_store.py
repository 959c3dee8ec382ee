"""Tests for token encoding, perfect hashing and token store round trips."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from starsift.llm import perfect_hash
from starsift.llm.queries import (
    corpus_encoder,
    read_table,
    stored_tokens,
    tokenizer_file,
)
from starsift.llm.token_store import TokenStore, write_token_store
from starsift.llm.tokens import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def encoder(spark):
    return corpus_encoder(spark)


def make_reference_encoder(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition.value)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [*"as tdl'  \n\n\t\r.,1é×÷ßяü \u0085 　中😀\x00\x1c\x7f́ȗ", "'re"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    texts += [text for _, text in EDGE_CASE_ROWS] + ["a<|endoftext|>b <|endoftext|>"]
    encoder = TextEncoder.from_file(spark, tokenizer_file(name), end_id=0)
    encoded = encoder.for_task()(pa.array(texts)).to_pylist()
    expected = list(map(make_reference_encoder(encoder), texts))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == expected


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 64, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    random_keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys)
    for keys in (np.arange(n_keys), random_keys):
        pilots = perfect_hash.find_pilots(keys)[perfect_hash.bucket_ids(keys, n_keys)]
        assert sorted(perfect_hash.slot_indices(keys, pilots, n_keys)) == list(
            range(n_keys)
        )


def test_round_trip_by_key_lookup_and_sequential_scan(spark, encoder, tmp_path):
    rng = random.Random(2)
    encode = make_reference_encoder(encoder)
    texts = {7 * n: generate_text(rng, rng.randint(1, 60)) for n in range(200)}
    rows = rng.sample(
        [*texts.items(), *EDGE_CASE_ROWS], len(texts) + len(EDGE_CASE_ROWS)
    )
    docs = with_conflicting_columns(documents(spark, rows), "ids", "shard", "text_hash")
    path = f"{tmp_path}/the team's tokens"
    write_token_store(
        docs, encoder, path, text_bytes_per_shard=20_000, keys_per_index_part=2
    )
    store = TokenStore.open(path)

    stored = sorted(store.read_all(spark).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    assert sort_rows(zip([row.doc_id for row in stored], ids)) == sort_rows(
        (doc_id, encode(text)) for doc_id, text in rows
    )
    keys = [row.doc_id for row in stored]
    assert keys == sorted(keys[:-2]) + [None, None]
    assert [row.start for row in stored] == [0, *np.cumsum(list(map(len, ids)))[:-1]]
    raw = b"".join(
        shard.read_bytes() for shard in sorted(Path(path).glob("shards/*.ids"))
    )
    assert np.frombuffer(raw, "<u2").tolist() == [
        token for tokens in ids for token in tokens
    ]

    assert all(
        store.get(doc_id).tolist() == encode(text) for doc_id, text in texts.items()
    )
    assert store.get(9002).tolist() == ids[keys.index(9002)]
    assert all(store.get(7 * n + 1) is None for n in range(300))
    missing_keys = [(7 * n + 1,) for n in range(99)]
    lookup_df = table(spark, "doc_id long", [(14,), (14,), (None,), *missing_keys])
    assert collect_sorted_rows(store.fetch(lookup_df), "doc_id", "n_tokens") == [
        (14, len(encode(texts[14])))
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, encoder, path)


def test_empty_input_creates_empty_store(spark, encoder, tmp_path):
    store = write_token_store(documents(spark, []), encoder, str(tmp_path))
    assert store.get(1) is None and store.read_all(spark).isEmpty()


def test_handles_32_bit_token_ids_and_task_retries(spark, tmp_path):
    class FlakyEncoder(TextEncoder):
        def for_task(self):
            encode = super().for_task()
            return encode if TaskContext.get().attemptNumber() else lambda texts: 1 / 0

    encoder = FlakyEncoder.from_file(
        spark, tokenizer_file("byte_bpe_50k.json"), end_id=70_000
    )
    store = write_token_store(
        documents(spark, [(1, "a"), (2, None)]), encoder, str(tmp_path)
    )
    assert [store.get(doc_id).tolist() for doc_id in (1, 2)] == [[64, 70_000], [70_000]]


def test_sample_corpus_checksums_match_reference(spark, encoder, sample_dir):
    encode = make_reference_encoder(encoder)
    expected = []
    offset = 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert collect_sorted_rows(stored_tokens(spark, sample_dir)) == expected
