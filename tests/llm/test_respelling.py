"""Test spelling normalization against word-by-word replacement, using synthetic words and typos."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from starsift.llm.respelling import normalize_spelling
from starsift.llm.variants import group_variants
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, collect_sorted_rows, settings

VARIANT_SCHEMA = "word string, root string"


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS])
def test_replaces_only_whole_words_and_preserves_case(spark, joins):
    roots = [
        ("kamna", "kamina"),
        ("kamna", "kamuna"),
        ("schöbr", "schöber"),
        ("same", "same"),
    ]
    variants = table(spark, VARIANT_SCHEMA, roots + [(None, "lost"), ("twice", None)])
    original = "Kamna,\tKAMNA kaMna2 kamnaé xkamna 中kamna\r\nSchöbr"
    corrected = "Kamina,\tKAMINA kamina2 kamnaé xkamna 中kamina\r\nSchöber"
    docs = documents(
        spark,
        [(1, original), (1, original), (None, "kamna " * 300_000), *EDGE_CASE_ROWS],
    )
    docs = with_conflicting_columns(docs, "row", "digest", "edits", "word", "join_key")
    with settings(spark, joins):
        normalized_df = normalize_spelling(docs, variants)
        actual = collect_sorted_rows(normalized_df, "doc_id", "text")
    assert_same_rows(
        actual,
        [(1, corrected), (1, corrected), (None, "kamina " * 300_000), *EDGE_CASE_ROWS],
    )
    assert normalized_df.dtypes == docs.dtypes


def test_normalizes_spelling_with_variants_derived_from_corpus(spark):
    rng = random.Random(5)
    rows = [(n, generate_text(rng, 200)) for n in range(60)]
    variants = group_variants(documents(spark, rows))
    roots = dict(collect_sorted_rows(variants, "word", "root"))
    expected = [
        (n, re.sub(r"\w+", lambda m: roots.get(m[0], m[0]), text)) for n, text in rows
    ]
    assert (
        collect_sorted_rows(normalize_spelling(documents(spark, rows), variants))
        == expected
        != rows
    )


def test_preserves_invalid_utf8_bytes(spark):
    docs = spark.range(1).select(lit(b"\xffkamna\xc3").cast("string").alias("text"))
    normalized_df = normalize_spelling(
        docs, table(spark, VARIANT_SCHEMA, [("kamna", "kamina")])
    )
    assert collect_sorted_rows(normalized_df, col("text").cast("binary")) == [
        (b"\xffkamina\xc3",)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "kamna")]])
def test_empty_variants_leave_documents_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            normalize_spelling(documents(spark, rows), table(spark, VARIANT_SCHEMA, []))
        )
        == rows
    )
