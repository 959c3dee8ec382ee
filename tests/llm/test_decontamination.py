"""Tests for benchmark decontamination, checked against brute-force search and reference SQL."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.decontamination import (
    WindowSet,
    find_contamination,
    remove_contamination,
)
from starsift.llm.queries import benchmark_overlap, read_sql, read_table
from starsift.llm.texts import PUNCTUATION_TABLE, Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    run_duckdb_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def tokenize(text):
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_overlap(text, items, ngram_size):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        n = min(ngram_size, len(item_words))
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1) if n}
        for start in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("bytes_per_pass", [200, 1 << 20])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, bytes_per_pass
):
    rng = random.Random(1)

    def make_random_text(n_words):
        separators = rng.choices([" ", ", ", "\n_"], k=n_words)
        return "".join(rng.choice("aAbcé") + separator for separator in separators)

    items = [(n, make_random_text(rng.randint(3, 8))) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (None, "id here"),
        (23, "ONE"),
    ]
    rows = [
        (n, make_random_text(rng.randint(0, 30))) for n in range(80)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows), "findings", "n_hit")
    actual = find_contamination(
        docs, make_benchmark_df(spark, items), 4, bytes_per_pass
    ).collect()
    assert sort_rows(
        (
            *row[:3],
            [start + i for start, n in row.spans for i in range(n)],
            row.item_ids,
        )
        for row in actual
    ) == sort_rows(
        (doc_id, *compute_expected_overlap(text, items, 4)) for doc_id, text in rows
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(words.bounds[-1], np.uint64)
    )
    windows = WindowSet(
        pa.table({"item_id": [1, 2, 3], "text": ["a b", "c d", "a b"]}), 2
    )
    positions, matches = windows.occurrences(
        Words.of(pa.array(["x a b a d"]), PUNCTUATION_TABLE)
    )
    assert set(positions) == {1}
    assert windows.items_met(0 * positions, matches, 1).to_pylist() == [[1, 3]]


def test_contaminated_documents_are_dropped_or_redacted(spark):
    benchmark = make_benchmark_df(spark, [(1, "what is two plus two")])
    rows = [
        (1, "Café: what is What is\ntwo, two? Ask me later on."),
        (2, "What is two?"),
    ]
    rows += [(3, None), (4, "what is"), (5, "two plus")]
    docs = with_conflicting_columns(documents(spark, rows), "findings")
    assert collect_sorted_rows(
        remove_contamination(docs, benchmark, 3)
    ) == collect_sorted_rows(docs.filter("doc_id > 2"))

    redacted_docs = remove_contamination(docs, benchmark, 3, max_hit_share=0.5)
    assert redacted_docs.columns == docs.columns
    redacted_row = (1, "Café: what is […], two? Ask me later on.")
    assert collect_sorted_rows(redacted_docs, "doc_id", "text") == [
        redacted_row,
        *rows[2:],
    ]
    assert find_contamination(redacted_docs, benchmark, 3).filter("n_hit > 0").isEmpty()


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = make_benchmark_df(spark, [(1, "a")])
    assert collect_sorted_rows(find_contamination(docs, benchmark.limit(0))) == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    tables = {
        name: read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    }
    actual = benchmark_overlap(spark, sample_dir).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(actual, run_duckdb_query(read_sql("benchmark_overlap"), **tables))
