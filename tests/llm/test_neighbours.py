"""Tests for graph-based approximate nearest neighbour search, checked against brute force."""

import math
import re

import numpy as np
import pytest

from starsift.llm.neighbours import _join_on_node, build_graph, search
from starsift.llm.queries import nearest_embeddings, read_table
from starsift.llm.recall import exact_search, measure_recall
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def find_neighbours_brute_force(vectors, query_ids, k=10):
    for query in query_ids:
        candidates = [
            (math.dist(vectors[query], v), n) for n, v in vectors.items() if n != query
        ]
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query, rank, vec_id, distance


def compute_recall(actual, expected):
    expected_pairs = {(query, vec_id) for query, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query, vec_id) for query, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def test_narrow_beam_has_high_recall_for_indexed_and_unindexed_queries(spark):
    points = np.random.default_rng(1).normal(size=(3020, 8)).astype(np.float32)
    vectors = dict(enumerate(points[:3000].tolist()))
    unindexed_vectors = dict(enumerate(points[3000:].tolist(), start=5000))
    queries = {n: vectors[n] for n in range(0, 3000, 100)} | unindexed_vectors
    with settings(spark, NO_BROADCASTS):
        graph = build_graph(table(spark, VECTOR_SCHEMA, vectors.items()), degree=12)
        actual = search(
            graph, table(spark, VECTOR_SCHEMA, queries.items()), beam=24
        ).collect()

    expected = [
        row
        for n, v in queries.items()
        for row in find_neighbours_brute_force(vectors | {n: v}, [n])
    ]
    assert compute_recall(actual, expected) >= 0.95
    for query, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(queries[query], vectors[vec_id]), rel=1e-12
        )
    edges = [
        (n, 0, neighbour, 0)
        for n, neighbours in graph.adjacency.collect()
        for neighbour in neighbours
    ]
    assert (
        compute_recall(edges, find_neighbours_brute_force(vectors, range(0, 3000, 100)))
        >= 0.9
    )


def test_search_reaches_clusters_without_entry_points(spark):
    rng = np.random.default_rng(2)
    points = np.tile(100 * rng.normal(size=(12, 4)), (61, 1)) + rng.normal(
        size=(732, 4)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings = table(spark, VECTOR_SCHEMA, vectors.items())
    graph = build_graph(embeddings.filter("vec_id >= 12"), degree=12, n_entry_points=1)
    actual = search(graph, embeddings.filter("vec_id < 12"), beam=32).collect()
    assert (
        compute_recall(actual, find_neighbours_brute_force(vectors, range(12))) >= 0.95
    )


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    valid_vectors = {n: [1.0, 1.0] for n in range(30)} | {
        40 + n: [float(n), 5.0] for n in range(-3, 4)
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=100),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [*rows, (50, [2.0])]), "vector", "node", "rank"
    )
    actual = search(build_graph(embeddings), embeddings, k=4)
    valid_vectors[50] = [2.0, 0.0]
    assert_same_rows(
        actual.collect(), find_neighbours_brute_force(valid_vectors, valid_vectors, k=4)
    )
    exact = exact_search(embeddings, embeddings, k=4, bytes_per_pass=400)
    assert_same_rows(
        exact.collect(), find_neighbours_brute_force(valid_vectors, valid_vectors, k=4)
    )
    assert measure_recall(actual.filter("rank < 4"), exact) == 0.75


def test_recall_on_large_high_dimensional_dataset(spark):
    rng, n_rows = np.random.default_rng(3), 10_000
    points = rng.normal(size=(10, 64))[np.arange(n_rows) % 10] + rng.normal(
        size=(n_rows, 64)
    )
    embeddings = table(
        spark, VECTOR_SCHEMA, enumerate(points.astype(np.float32).tolist())
    )
    queries = embeddings.filter("vec_id % 333 = 0")
    actual = search(build_graph(embeddings), queries)
    assert measure_recall(actual, exact_search(embeddings, queries)) >= 0.9


def test_hop_shuffles_only_visited_vectors(spark):
    graph = build_graph(
        table(spark, VECTOR_SCHEMA, [(n, [1.0, float(n)]) for n in range(20)])
    )
    pairs = table(spark, "query_id long, node long", [(1, 3), (2, 3), (2, 7)])
    broadcast = _join_on_node(pairs, 3, graph.vectors)
    assert not re.search(r"\) Exchange", get_physical_plan(broadcast))
    with settings(spark, NO_BROADCASTS):
        shuffled = _join_on_node(pairs, 3, graph.vectors)
        plan = get_physical_plan(shuffled)
        expected = [(1, [1, 3]), (2, [1, 3]), (2, [1, 7])]
        # Expect three shuffles: the pairs, their distinct nodes, and those nodes' vectors.
        assert len(re.findall(r"\) Exchange", plan)) == 3 and "Bucketed: true" in plan
        for joined in (broadcast, shuffled):
            assert sorted(joined.select("query_id", "vector").collect()) == expected


@pytest.mark.parametrize("n_rows", [0, 1])
def test_empty_or_single_row_input_returns_no_neighbours(spark, n_rows):
    embeddings = table(spark, VECTOR_SCHEMA, [(0, [1.0])] * n_rows)
    assert search(build_graph(embeddings), embeddings).isEmpty()


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    expected = find_neighbours_brute_force(
        vectors, [n for n in vectors if n % 100 == 0]
    )
    assert (
        compute_recall(nearest_embeddings(spark, sample_dir).collect(), expected) >= 0.9
    )
