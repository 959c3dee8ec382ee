"""Tests for ranked lexical search, checked against exhaustive scoring."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import posting_lists
from starsift.llm.lexical_search import (
    LexicalIndex,
    build_index,
    combine_indexes,
    rank_documents,
    remove_documents,
)
from starsift.llm.posting_lists import PostingList, top_k_documents
from starsift.llm.queries import ranked_documents, read_sql, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_query,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, collect_sorted_rows, settings

ITEM_SCHEMA = "item_id long, text string"


@given(
    st.lists(
        st.dictionaries(st.integers(0, 29), st.integers(0, 4), min_size=1), max_size=8
    ),
    st.integers(1, 5),
    st.integers(0, 30),
    st.integers(1, 6),
)
def test_pruning_does_not_change_top_k(term_scores, k, max_short_length, min_score):
    postings = [
        PostingList(*np.array(sorted(scores.items())).T.copy())
        for scores in term_scores
    ]
    totals = [
        (sum(scores.get(doc, 0) for scores in term_scores), doc) for doc in range(30)
    ]
    expected = sorted(
        (hit for hit in totals if hit[0] >= min_score), key=lambda hit: -hit[0]
    )[:k]
    assert sorted(
        top_k_documents(postings, 30, k, max_short_length, min_score)
    ) == sorted(expected)


def test_most_postings_of_long_lists_are_skipped(monkeypatch):
    rng = np.random.default_rng(0)
    visits = []
    take = posting_lists._Cursor.take
    monkeypatch.setattr(
        posting_lists._Cursor, "take", lambda *args: visits.append(1) or take(*args)
    )
    common = [
        PostingList(np.arange(10_000), rng.integers(1, 10, 10_000)) for _ in range(10)
    ]
    rare = [
        PostingList(np.arange(0, 10_000, n), np.full(10_000 // n, 100))
        for n in (200, 250)
    ]
    assert len(top_k_documents(common + rare, 10_000, 10, 1000)) == 10
    assert len(visits) < 1000


@pytest.mark.parametrize(
    "shard_bytes, share, per_pass", [(10**7, 0.125, 10**6), (900, 0.5, 700)]
)
def test_edge_cases_match_sql_for_any_shard_and_pass_size(
    spark, shard_bytes, share, per_pass
):
    rng = random.Random(2)
    lengths = rng.choices([1, 5, 40, 300], k=150)
    rows = [
        (n, generate_text(rng, size, rng.choice(["aa", "bb"])))
        for n, size in enumerate(lengths)
    ]
    rows += [(n, rows[7][1].upper()) for n in [*range(500, 530), None]] + EDGE_CASE_ROWS
    rng.shuffle(rows)
    query_rows = [
        (n, generate_text(rng, rng.randint(1, 30))) for n in range(20)
    ] + EDGE_CASE_ROWS[:-2]
    query_rows += [
        (30, "ka KA ka,mi"),
        (31, "unknown"),
        (32, "z" * 20_000),
        (33, dict(rows)[7]),
    ]
    docs = documents(spark, rows)
    items = table(spark, ITEM_SCHEMA, query_rows)

    index = build_index(
        with_conflicting_columns(docs, "terms", "score"), shard_bytes=shard_bytes
    )
    conflicting_items = with_conflicting_columns(items, "doc_id", "rank", "score")
    actual = rank_documents(
        index, conflicting_items, short_share=share, bytes_per_pass=per_pass
    ).collect()
    expected = run_duckdb_query(
        read_sql("ranked_documents"), documents=docs, benchmark=items
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("joins, shard_bytes", [({}, 10**7), (NO_BROADCASTS, 300)])
def test_rankings_match_sql_after_index_merges_and_deletes(spark, joins, shard_bytes):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, rng.choice([1, 5, 80]))) for n in range(120)
    ] + EDGE_CASE_ROWS
    removed_ids = [*rng.choices(range(120), k=70), -3, 9002, 9005, 777, None]
    items = table(
        spark,
        ITEM_SCHEMA,
        [(n, generate_text(rng, 6)) for n in range(20)] + EDGE_CASE_ROWS[:-2],
    )
    batches = rows[:50], rows[50:], [(778, None)], []
    indexes = [
        build_index(documents(spark, batch), shard_bytes=shard_bytes)
        for batch in batches
    ]
    removed_docs = with_conflicting_columns(
        table(spark, "doc_id long", zip(removed_ids)), "shard", "gone"
    )
    with settings(spark, joins):
        index = remove_documents(combine_indexes(*indexes), removed_docs)

    remaining_docs = documents(
        spark, [row for row in rows if row[0] is None or row[0] not in removed_ids]
    )
    expected = run_duckdb_query(
        read_sql("ranked_documents"), documents=remaining_docs, benchmark=items
    )
    assert_same_rows(rank_documents(index, items).collect(), expected)
    assert not any(
        b"twice" in terms for (terms,) in index.shards.select("terms").collect()
    )


def test_removing_every_document_leaves_an_empty_index(spark):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    index = remove_documents(build_index(docs), docs)
    assert (
        index.n_terms == 0
        and rank_documents(index, table(spark, ITEM_SCHEMA, [(1, "a")])).isEmpty()
    )


def test_term_in_every_document_of_large_corpus_returns_no_hits(spark, tmp_path):
    build_index(
        documents(spark, [(n, f"the w{n}") for n in range(600)]), f"{tmp_path}/index"
    )
    items = table(
        spark, "item_id string, text string", [("all", "the"), ("one", "the w7")]
    )
    actual = rank_documents(LexicalIndex.open(spark, f"{tmp_path}/index"), items)
    assert collect_sorted_rows(actual) == [("one", 1, 7, 5993 * (10**9 // 1800))]


@pytest.mark.parametrize(
    "rows, asked",
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_no_hits_without_terms_or_queries(spark, rows, asked):
    assert rank_documents(
        build_index(documents(spark, rows)), table(spark, ITEM_SCHEMA, asked)
    ).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    tables = {
        name: read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    }
    actual = ranked_documents(spark, sample_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        actual.collect(), run_duckdb_query(read_sql("ranked_documents"), **tables)
    )
