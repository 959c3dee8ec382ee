"""Tests for the Jaccard similarity join on shingles, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import jaccard, shingles
from starsift.llm.count_tree import Boxes, CountTree
from starsift.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from starsift.llm.queries import read_sql, read_table, shingle_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    run_duckdb_query,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, collect_sorted_rows, settings


def compute_expected_clusters(rows, width=5, percent=80):
    shingle_sets = []
    for _, text in rows:
        words = ascii_lower(text).split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return [
        (row[0], len(shingle_set), min_id_by_label.get(label))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate near-duplicates above and below the similarity threshold, many sharing a header."""
    header, texts = generate_text(rng, 40), []
    for length in [1, 4, 5, 6, 9, 12, 30, 60, 60, 150, 150, 400, 3000]:
        for text in (
            generate_text(rng, length),
            f"{header} {generate_text(rng, length)}",
        ):
            texts += [
                apply_random_edits(rng, text, rng.randint(0, 1 + length // 30))
                for _ in range(8)
            ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    "width, percent, page_sets", [(5, 80, 1024), (5, 80, 4), (2, 50, 16)]
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, page_sets):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingles, "_LOT_BYTES", 20_000)
    rows = (
        generate_near_duplicates(random.Random(page_sets))
        + EDGE_CASE_ROWS
        + [(9006, "NO  id\there")]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "text_hash", "cells", "node", "component_id"
    )
    with settings(spark, NO_BROADCASTS if page_sets == 4 else {}):
        actual = find_near_duplicate_groups(docs, width, percent, page_sets).collect()
    assert_same_rows(actual, compute_expected_clusters(rows, width, percent))


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS])
def test_deduplication_keeps_one_row_per_component(spark, joins):
    rows = (
        generate_near_duplicates(random.Random(7))
        + EDGE_CASE_ROWS
        + [(9006, "NO  id\there"), (-2, "")]
    )
    rows += [(None, "only rows without an id")] * 2
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    clusters = compute_expected_clusters(
        [(i, text) for i, (_, text) in enumerate(rows)]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "identity", "leads", "join_key"
    )
    with settings(spark, joins):
        deduplicated = drop_near_duplicates(docs)
        actual = collect_sorted_rows(deduplicated, "doc_id", "text")
    assert_same_rows(
        actual, [rows[i] for i, _, component_id in clusters if i == component_id]
    )
    assert deduplicated.dtypes == docs.dtypes


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{number}" for number in range(200)]
    lengths = {1: 100, 2: 80, 3: 64, 4: 51}
    rows = [(doc_id, " ".join(words[: size + 4])) for doc_id, size in lengths.items()]
    actual = collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert actual == [(1, 100, 1), (2, 80, 1), (3, 64, 1), (4, 51, 4)]


def test_large_cluster_is_not_replicated_per_page(spark, monkeypatch):
    words = generate_text(random.Random(1), 200).split()
    tile_stats = []
    link_tiles = jaccard._link_tiles

    def spy_link_tiles(tiles, *args):
        tile_stats.append(
            tiles.groupBy("tile").count().agg(F.sum("count"), F.max("count")).first()
        )
        return link_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_link_tiles", spy_link_tiles)
    rows = [
        (n, " ".join([*words[: n % 200], str(n), *words[n % 200 :]]))
        for n in range(3000)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows + rows[:1] * 1000), page_sets=32
    )
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [(0, 4000)]
    assert (
        sum(total or 0 for total, _ in tile_stats) < 8 * len(rows)
        and tile_stats[0][1] <= 64
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "")], [(1, "a b"), (2, "c")]]
)
def test_input_without_near_duplicates(spark, rows):
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect(),
        compute_expected_clusters(rows),
    )


@pytest.mark.parametrize("n_points", [1, 2, 8, 9, 600])
def test_count_tree_finds_all_close_pairs_and_prunes_distant_boxes(
    monkeypatch, n_points
):
    rng = np.random.default_rng(n_points)
    comparison_counts = []
    may_link = Boxes.may_link
    centres = rng.poisson(rng.uniform(1, 30, (12, 1)), (12, 16))
    points = centres[rng.integers(0, 12, n_points)] + rng.integers(0, 3, (n_points, 16))

    def spy_may_link(boxes, left, *args):
        comparison_counts.append(len(left))
        return may_link(boxes, left, *args)

    monkeypatch.setattr(Boxes, "may_link", spy_may_link)
    batches = CountTree(points).close_pairs(80, np.arange(n_points))
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    overlap, union = (
        op(points[:, None], points).sum(2) for op in (np.minimum, np.maximum)
    )
    assert actual == list(zip(*np.nonzero(np.triu(100 * overlap >= 80 * union, 1))))
    assert n_points < 100 or sum(comparison_counts) < n_points**2 / 4


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    actual = shingle_components(spark, sample_dir).collect()
    assert_same_rows(
        actual, run_duckdb_query(read_sql("shingle_components"), documents=docs)
    )
    assert any(row.doc_id != row.component_id for row in actual)
