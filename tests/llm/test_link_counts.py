"""Tests for per-document near-duplicate link counts, checked against all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pytest

from starsift.llm import link_counts, shingles
from starsift.llm.jaccard import find_near_duplicate_groups
from starsift.llm.link_counts import OverlapCounter, find_groups_with_link_counts
from starsift.llm.queries import read_table
from starsift.llm.texts import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import compute_expected_clusters, generate_near_duplicates
from tests.support import NO_BROADCASTS, assert_same_rows, collect_sorted_rows, settings


def count_links_brute_force(rows, width=5, percent=80):
    def extract_shingles(text):
        words = ascii_lower(text).split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    def is_near_duplicate(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    shingle_sets = [extract_shingles(text) for _, text in rows]
    return [
        sum(
            is_near_duplicate(left, right)
            for right in shingle_sets
            if right is not left
        )
        for left in shingle_sets
    ]


def compute_expected_link_counts(rows, *similarity_args):
    groups = compute_expected_clusters(rows, *similarity_args)
    counts = count_links_brute_force(rows, *similarity_args)
    return [(*group, n_links) for group, n_links in zip(groups, counts)]


@pytest.mark.parametrize(
    "width, percent, page_sets", [(5, 80, 1024), (5, 80, 4), (2, 50, 16)]
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, width, percent, page_sets
):
    monkeypatch.setattr(shingles, "_LOT_BYTES", 20_000)
    rows = generate_near_duplicates(random.Random(page_sets))
    rows += rows[:30] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(
        documents(spark, rows), "copies", "digest", "n_links", "partners"
    )
    with settings(spark, NO_BROADCASTS if page_sets == 4 else {}):
        actual = find_groups_with_link_counts(docs, width, percent, page_sets).collect()
    assert_same_rows(actual, compute_expected_link_counts(rows, width, percent))


def test_links_are_counted_once_when_cluster_spans_pages(spark):
    words = generate_text(random.Random(1), 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], str(n), *words[n % 200 :]]))
        for n in range(1000)
    ]
    groups = find_groups_with_link_counts(
        documents(spark, rows + rows[:1] * 500), page_sets=128
    )
    assert collect_sorted_rows(groups.groupBy("component_id", "n_links").count()) == [
        (0, 1499, 1500)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "")], [(1, "a b"), (2, "A  b")]]
)
def test_input_with_fewer_than_two_distinct_shingle_sets(spark, rows):
    assert_same_rows(
        find_groups_with_link_counts(documents(spark, rows)).collect(),
        compute_expected_link_counts(rows),
    )


@pytest.mark.parametrize("share_held", [0, 0.1, 0.5, 0.95, 1])
def test_overlap_counts_match_intersection_sizes(monkeypatch, share_held):
    monkeypatch.setattr(link_counts, "_PROBES_PER_STEP", 50)
    membership = np.random.default_rng(1).random((14, 60)) < share_held
    membership[3] = False
    overlaps = OverlapCounter(
        np.nonzero(membership)[1] * 7, lengths_to_offsets(membership.sum(1))
    )
    left, right = np.array(list(product(range(14), repeat=2))).T
    assert (
        overlaps.between(left, right).tolist()
        == (membership[left] & membership[right]).sum(1).tolist()
    )
    assert len(overlaps.between(left[:0], right[:0])) == 0


def test_link_counting_does_not_change_sample_corpus_components(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    assert collect_sorted_rows(
        find_groups_with_link_counts(docs).drop("n_links")
    ) == collect_sorted_rows(find_near_duplicate_groups(docs))
