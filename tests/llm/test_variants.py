"""Test spelling variants against brute-force edit distance and SQL. All words are synthetic."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import variants
from starsift.llm.queries import read_sql, read_table
from starsift.llm.sorted_scan import SortedWordLists
from starsift.llm.variants import group_variants, find_similar_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(
    st.lists(st.sets(st.text("abé", max_size=6), min_size=1), min_size=1, max_size=3)
)
def test_scan_finds_each_single_edit_pair_once(word_lists):
    entries = [
        (list_id, word)
        for list_id, words in enumerate(word_lists)
        for word in sorted(words)
    ]
    list_ids, words = zip(*entries)
    steps = SortedWordLists(
        pa.array(words), np.diff(list_ids, prepend=-1) > 0
    ).near_pairs()
    assert sorted(pair for step in steps for pair in zip(*step)) == [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if list_ids[a] == list_ids[b] and compute_edit_distance(words[a], words[b]) == 1
    ]


def test_scan_prunes_prefixes_that_cannot_match():
    words = ["".join(letters) for letters in product("abcdefgh", repeat=4)]
    steps = SortedWordLists(pa.array(words), np.arange(len(words)) == 0).near_pairs()
    # Without pruning, the first word would need one scan step per prefix.
    prefixes = {word[:length] for word in words for length in range(1, 5)}
    assert len(list(steps)) < len(prefixes) / 8


@pytest.mark.parametrize("max_list_words", [4096, 3])
def test_each_pair_is_counted_once_regardless_of_list_size(spark, max_list_words):
    words = [
        "".join(letters) for n in range(1, 8) for letters in product("aß", repeat=n)
    ]
    vocabulary = table(spark, "word string, n long", [(word, 1) for word in words])
    neighbors = {
        word: [other for other in words if compute_edit_distance(word, other) == 1]
        for word in words
    }
    actual = collect_sorted_rows(
        find_similar_words(vocabulary, max_list_words), "word", "n_near", "best.word"
    )
    assert actual == sorted(
        (word, len(matches), min(matches)) for word, matches in neighbors.items()
    )


def test_candidate_lists_respect_size_limit_with_shared_prefix(spark):
    words = [
        ("x" * 12 + "".join(suffix), 1) for suffix in product("abcdefgh", repeat=4)
    ]
    candidates_df = variants._build_candidate_lists(
        table(spark, "word string, n long", words), 100
    )
    assert candidates_df.groupBy("list").count().agg(F.max("count")).first()[0] <= 100


def test_variants_link_to_words_at_least_twice_as_frequent_and_resolve_to_root(spark):
    counts = {
        "aaaaa": 3,
        "aaaab": 6,
        "aaaaé": 6,
        "aaabb": 12,
        "aabbb": 24,
        "abbbb": 47,
        "aaaac": 2,
    }
    docs = documents(spark, [(1, f"{word}," * count) for word, count in counts.items()])
    assert collect_sorted_rows(group_variants(docs)) == [
        ("aaaaa", "aaaab", "aabbb", 3, 2, 6),
        ("aaaab", "aaabb", "aabbb", 6, 3, 12),
        ("aaaaé", None, "aaaaé", 6, 2, None),
        ("aaabb", "aabbb", "aabbb", 12, 2, 24),
        ("aabbb", None, "aabbb", 24, 2, None),
        ("abbbb", None, "abbbb", 47, 1, None),
    ]


def test_edge_case_rows_match_sql(spark):
    rng = random.Random(3)
    letters = "aaabbAÉé×ÿĀ¿   7"
    rows = [
        (n, "".join(rng.choices(letters, k=4000))) for n in range(60)
    ] + EDGE_CASE_ROWS * 3
    rows += [
        (60, f"{'y' * 3000} " * 6),
        (61, f"{'y' * 3001} {'y' * 1500}x{'y' * 1499} " * 3),
    ]
    docs = documents(spark, rows)
    actual = group_variants(
        with_conflicting_columns(docs, "word", "n", "list", "root")
    ).collect()
    assert_same_rows(
        actual, run_duckdb_query(read_sql("spelling_forms"), documents=docs)
    )


def test_truncated_utf8_sequence_is_not_a_letter():
    # The first text deliberately contains two truncated UTF-8 sequences.
    words = variants.latin_words(pa.array([b"caf\xc3!caf\xc3\xa9 x\xc3", b"7up"]))
    assert words.spellings().cast(pa.string()).to_pylist() == ["caf", "café", "x", "up"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "tiny tiny tiny")]])
def test_returns_no_rows_without_eligible_words(spark, rows):
    assert group_variants(documents(spark, rows)).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    expected = run_duckdb_query(read_sql("spelling_forms"), documents=docs)
    assert_same_rows(group_variants(docs).collect(), expected)
