"""Test SimHash fingerprints, links and connected components against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from starsift.llm.components import connected_components
from starsift.llm.queries import near_duplicates, read_table
from starsift.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, sort_rows, collect_sorted_rows, settings


def compute_expected_simhash(text):
    words = ascii_lower(text).split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def cluster_brute_force(values, max_distance=3):
    """Map each value to its connected component, linking pairs within the given Hamming distance."""
    groups = []
    for value in set(values):
        adjacent = [
            g for g in groups if any((value ^ v).bit_count() <= max_distance for v in g)
        ]
        groups = [g for g in groups if g not in adjacent] + [{value}.union(*adjacent)]
    return {value: group for group in groups for value in group}


def compute_expected_groups(rows):
    fingerprints = [(doc_id, compute_expected_simhash(text)) for doc_id, text in rows]
    groups = cluster_brute_force(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        member_ids = [
            other
            for other, v in fingerprints
            if other is not None and v in groups[value]
        ]
        yield doc_id, value, min(member_ids, default=None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = generate_text(rng, 900).split()
    revisions = []
    for i in range(40):
        words[rng.randrange(len(words))] = "changed"
        revisions.append((500 - i, " ".join(words)))
    copies = [
        (100, "Same WORDS here"),
        (101, " same\twords\nhere "),
        (102, "same words"),
    ]
    return (
        revisions
        + copies
        + [(n, generate_text(rng, n)) for n in range(1, 30)]
        + EDGE_CASE_ROWS
    )


def test_groups_match_brute_force(spark, rows):
    actual_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "root")
    )
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in compute_expected_groups(rows)
    ]
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "identity", "PLACE", "leader"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    groups = cluster_brute_force(compute_expected_simhash(text) for _, text in rows)
    expected = {
        (group_id, min(groups[value]))
        for _, value, group_id in compute_expected_groups(rows)
    }
    actual = [
        (row.doc_id, min(groups[compute_expected_simhash(row.text)]))
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(0, 1024), (1, 1024), (3, 16), (6, 64)]
)
def test_blocking_and_tiling_preserve_connected_components(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), max_distance + rng.choice([0, 0, 0, 1]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = table(
        spark, "fingerprint long", {(to_signed_int64(value),) for value in values}
    )
    with settings(spark, NO_BROADCASTS):
        links = link_fingerprints(
            fingerprints, len(values), max_distance, tile_rows
        ).collect()

    components = {to_signed_int64(value): {value} for value in values}
    for node, root in links:
        if components[node] is not components[root]:
            components[root] |= components[node]
            components.update(
                {to_signed_int64(value): components[root] for value in components[node]}
            )
    expected = cluster_brute_force(values, max_distance)
    assert components == {
        to_signed_int64(value): group for value, group in expected.items()
    }


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *[(1500, leaf) for leaf in range(1000, 2000) if leaf != 1500],
    ]
    links = table(
        spark, "node long, root long", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = [(n, 0) for n in range(1, 200)] + [(n, 1000) for n in range(1001, 2000)]
    assert collect_sorted_rows(connected_components(links)) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in compute_expected_groups(rows)
    ]
    assert collect_sorted_rows(near_duplicates(spark, sample_dir)) == expected
