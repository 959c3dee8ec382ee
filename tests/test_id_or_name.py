"""Tests comparing batched id-or-name deduplication with processing each fetch sequentially."""

import random
from datetime import timedelta

import pytest

from starsift.ingest import id_or_name
from tests.builders import at, make_feed_df, review, make_reviews_df, sighting
from tests.support import count_jobs, collect_sorted_rows


def listed(hour_offset, review_id, user_name, **fields):
    fetched_at = at("2024-09-01") + timedelta(hours=hour_offset)
    return sighting(review_id, fetched_at=fetched_at, user_name=user_name, **fields)


def compute_expected_admitted_ids(feed_rows, stored_rows):
    def get_dedup_keys(row):
        name = row["user_name"] or "empty"
        return (row["app_id"], "id", row["review_id"]), (row["app_id"], "name", name)

    stored_key_pairs, admitted_rows = set(map(get_dedup_keys, stored_rows)), []
    for fetched_at in sorted({row["fetched_at"] for row in feed_rows}):
        rows = [row for row in feed_rows if row["fetched_at"] == fetched_at]
        matched_keys = {
            key
            for row in rows
            if get_dedup_keys(row) in stored_key_pairs
            for key in get_dedup_keys(row)
        }
        new_rows = [row for row in rows if matched_keys.isdisjoint(get_dedup_keys(row))]
        stored_key_pairs.update(map(get_dedup_keys, new_rows))
        admitted_rows += new_rows
    return sorted((row["record_id"],) for row in admitted_rows)


def collect_batch_admitted_ids(spark, feed_rows, stored_rows):
    feed_df = make_feed_df(spark, *feed_rows)
    admitted_df = id_or_name.get_admitted_rows(
        feed_df, make_reviews_df(spark, *stored_rows)
    )
    return collect_sorted_rows(admitted_df, "record_id")


@pytest.mark.parametrize("fetches", [6, id_or_name.FETCHES_PER_PASS + 3])
def test_batch_matches_sequential_with_shared_names_and_renames(spark, fetches):
    rng = random.Random(fetches)
    names = [None, "empty", *["anon"] * 10, *[f"user {i}" for i in range(20)]]
    feed_rows, stored_rows = [], []
    for i in range(150):
        review_id = f"r{i % 120}"
        name = rng.choice(names)
        app_id = rng.choice("abc")
        if rng.random() < 0.1:
            stored_rows.append(review(review_id, app_id=app_id, user_name=name))
        first_fetch = rng.randrange(fetches)
        for fetch_index in range(
            first_fetch, min(first_fetch + rng.randint(1, 4), fetches)
        ):
            name = rng.choice(names) if rng.random() < 0.15 else name
            feed_rows += [
                listed(fetch_index, review_id, name, app_id=app_id)
            ] * rng.choice([0, 1, 1, 1, 2])

    expected = compute_expected_admitted_ids(feed_rows, stored_rows)
    assert 0 < len(expected) < len(feed_rows)
    assert collect_batch_admitted_ids(spark, feed_rows, stored_rows) == expected


def test_batch_matches_sequential_with_chained_fetch_dependencies(spark):
    # Adjacent pairs alternately share a name or an ID, and each fetch contains two adjacent pairs.
    pairs = [(f"r{(i + 1) // 2}", f"user {i // 2}") for i in range(9)]
    feed_rows = [
        listed(fetch_index, *pair)
        for fetch_index in range(8)
        for pair in pairs[fetch_index : fetch_index + 2]
    ]
    stored_rows = [review("r1", user_name="user 0")]
    assert collect_batch_admitted_ids(
        spark, feed_rows, stored_rows
    ) == compute_expected_admitted_ids(feed_rows, stored_rows)


def test_staggered_app_fetch_times_do_not_add_spark_jobs(spark):
    def measure_job_count(hours_apart):
        feed_rows = [
            listed(
                fetch_index + app_index * hours_apart,
                f"r{fetch_index + n}",
                str((fetch_index + n) % 3),
                app_id=str(app_index),
            )
            for app_index in range(40)
            for fetch_index in range(4)
            for n in range(2)
        ]
        assert collect_batch_admitted_ids(
            spark, feed_rows, []
        ) == compute_expected_admitted_ids(feed_rows, [])
        return count_jobs(
            spark, lambda: collect_batch_admitted_ids(spark, feed_rows, [])
        )

    assert measure_job_count(0.01) <= measure_job_count(0)
