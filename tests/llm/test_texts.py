"""Tests for text tokenization, hashing and sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from starsift.llm.tables import sample_texts
from starsift.llm.texts import WHITE_SPACE_TABLE, Words, slices
from tests.llm.corpus import ascii_lower, table
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.none() | st.text("aB é\n\x00 ", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], WHITE_SPACE_TABLE)
    expected = [ascii_lower(text).split() for text in texts]
    flat = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == flat
    assert (
        len(set(zip(flat, words.hashes())))
        == len(set(flat))
        == len(set(words.hashes()))
    )


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_slices_cover_every_text_once(texts, size):
    batches = slices(pa.array(texts, pa.string()), size)
    assert [n for batch in batches for n in np.arange(len(texts))[batch]] == list(
        range(len(texts))
    )


def test_sample_respects_byte_budget_and_preserves_rare_label(spark):
    rows = [(n, "x" * 100, "common" if n > 5 else "rare") for n in range(3000)]
    docs = table(spark, "doc_id long, text string, lang string", rows)
    sample = sample_texts(docs, 40_000, share_among="lang")
    sizes = dict(collect_sorted_rows(sample.groupBy("lang").agg(F.sum(length("text")))))
    assert sizes["rare"] == 600 and 18_000 <= sizes["common"] <= 20_000
    assert collect_sorted_rows(
        sample_texts(docs.repartition(3), 40_000, "lang")
    ) == collect_sorted_rows(sample)
    assert sample_texts(docs, 300_000).count() == 3000
