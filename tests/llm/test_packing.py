"""Tests for bucket boundaries against brute force, and for batches against source documents."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.packing import (
    optimal_boundaries,
    pack_documents,
    build_padded_batches,
)
from starsift.llm.queries import corpus_encoder
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, sort_rows, collect_sorted_rows


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def padded_size(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    actual = optimal_boundaries(histogram, n_buckets)
    assert len(actual) <= n_buckets
    assert padded_size(actual) == min(
        padded_size([*candidate, max_length]) for candidate in candidates
    )


def test_batches_contain_every_token_once_within_budget(spark):
    rng = random.Random(1)
    encoder = corpus_encoder(spark)
    rows = [
        (n, generate_text(rng, rng.randint(1, 90))) for n in range(300)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows), "ids", "bucket", "rank")
    packing_params = {"max_length": 128, "n_buckets": 4, "batch_tokens": 1000}
    packed = pack_documents(docs, encoder, **packing_params)
    sequences = packed.collect()

    encoded = encoder.for_task()(pa.array([text for _, text in rows])).to_pylist()
    assert sort_rows(
        (row.doc_id, row.token_start, bytes(row.ids)) for row in sequences
    ) == sort_rows(
        (doc_id, start // 2, ids[start : start + 256])
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), 256)
    )
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in sequences), 4)
    batches = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.batch_row):
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        assert row.batch_row == len(batches[row.batch_id])
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    assert (
        sum(len(batch) < 1000 // batch[0].padded_length for batch in batches.values())
        <= 4
    )

    for batch_id, width, lengths, ids in build_padded_batches(
        packed, encoder, pad_id=513
    ).collect():
        batch_sequences = [
            np.frombuffer(row.ids, "<u2").tolist() for row in batches[batch_id]
        ]
        assert (
            lengths == list(map(len, batch_sequences))
            and len(batch_sequences) * width <= 1000
        )
        matrix = np.frombuffer(ids, "<u2").reshape(-1, width).tolist()
        assert matrix == [seq + [513] * (width - len(seq)) for seq in batch_sequences]
    with support.settings(spark, NO_BROADCASTS):
        assert collect_sorted_rows(
            pack_documents(docs.repartition(3), encoder, **packing_params)
        ) == sort_rows(sequences)


def test_empty_input_returns_no_batches(spark):
    assert pack_documents(documents(spark, []), corpus_encoder(spark)).isEmpty()
