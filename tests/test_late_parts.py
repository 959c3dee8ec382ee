"""Tests for partial and out-of-order fetches, and for point-in-time reads of the store."""

import random

import pytest
from pyspark.sql import functions as F

from starsift.enrichment.live import LiveModel
from starsift.ingest.daily import Ingest
from starsift.reports.restatements import restatements
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore
from starsift.sources.tables import StagedBatches
from tests.builders import at, make_feed_df, review, make_reviews_df, sighting
from tests.support import NO_BROADCASTS, collect_sorted_rows, settings, stopping_at
from tests.test_id_or_name import compute_expected_admitted_ids


@pytest.fixture
def ingest(spark, tmp_path):
    marker = RefreshMarker(spark, f"{tmp_path}/marker")
    return Ingest(ReviewStore(spark, f"{tmp_path}/store"), marker, model=None)


@pytest.mark.parametrize("seed, joins", [(1, {}), (2, NO_BROADCASTS)])
def test_ingesting_fetches_in_parts_matches_single_batch(spark, ingest, seed, joins):
    rng = random.Random(seed)
    names = [None, None, "empty", "anon", *"abcdefghijklmnopqrst"]
    rows = [
        sighting(
            f"r{n}", day, app_id=app, user_name=names[(n + (rng.random() < 0.2)) % 24]
        )
        for day in range(1, 5)
        for app in "ab"
        for n in rng.choices(range(8 * day, 8 * day + 24), k=16)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    rows.sort(key=lambda row: (row["app_id"], row["fetched_at"].day) == ("b", 2))
    with settings(spark, joins):
        for landed_rows in (rows[:50], rows[:110], rows):
            ingest.by_id_or_name(
                make_feed_df(spark, *landed_rows), fetches_per_pass=3 if joins else 31
            )
            assert collect_sorted_rows(
                ingest.store.read(), "record_id"
            ) == compute_expected_admitted_ids(landed_rows, [])
            # Index only the first part, so later runs deduplicate against indexed and unindexed rows.
            if len(landed_rows) == 50:
                ingest.store.reindex()
    assert ingest.store.rows.read().count() > ingest.store.read().count()


def test_late_reviews_without_user_name_are_stored_without_reenriching_earlier_rows(
    spark, ingest
):
    def make_ingest_with_topic(topic):
        model = LiveModel(lambda: lambda prompt: f"[EN: {topic}]", workers=1)
        return Ingest(ingest.store, ingest.marker, model)

    rows = [sighting(f"r{n}", score=1) for n in range(4)]
    make_ingest_with_topic("Network").by_id_or_name(make_feed_df(spark, rows[0]))
    make_ingest_with_topic("Package").by_id_or_name(make_feed_df(spark, *rows))
    topics = [
        topic
        for _, topic in collect_sorted_rows(ingest.store.read(), "review_id", "topic")
    ]
    assert topics == ["Network", "Package", "Package", "Package"]


def test_late_part_retracts_same_name_review_despite_restarts_and_compaction(
    spark, ingest
):
    store = ingest.store
    store.append(make_reviews_df(spark, review("known", user_name="ana")))
    rows = [
        sighting(id_, day, user_name="ana")
        for id_, day in [("x", 1), ("y", 1), ("y", 2)]
    ]
    ingest.by_id_or_name(make_feed_df(spark, *rows))
    store.reindex()
    store.consolidate()

    full_feed_df = make_feed_df(spark, *rows, sighting("known", 1, user_name="ana"))
    # The job publishes its plan, its retractions, and then each run's rows and completion marker.
    with stopping_at(StagedBatches, "publish", call=5):
        ingest.by_id_or_name(full_feed_df)
    ingest.by_id_or_name(full_feed_df)
    batches = store.rows.batches()
    ingest.by_id_or_name(full_feed_df)

    assert collect_sorted_rows(store.read(), "review_id", F.day("fetched_at")) == [
        ("known", None),
        ("y", 2),
    ]
    assert collect_sorted_rows(store.ids_among(full_feed_df), "review_id") == [
        ("known",),
        ("y",),
    ]
    assert store.rows.batches() == batches


def test_ingesting_one_part_alone_preserves_earlier_rows(spark, ingest):
    for review_id in "ab":
        ingest.by_id_or_name(make_feed_df(spark, sighting(review_id)))
    assert collect_sorted_rows(ingest.store.read(), "review_id") == [("a",), ("b",)]


@pytest.mark.parametrize("rule", [Ingest.by_id, Ingest.by_id_or_name])
def test_point_in_time_read_matches_snapshot_before_each_fetch(spark, ingest, rule):
    store = ingest.store
    reviewed_at = at("2024-09-01 01:00")
    snapshots = {}
    for run, score in enumerate([1, 5, 3], start=1):
        if run != 2:
            store.append(
                make_reviews_df(
                    spark, review(f"loaded {run}", reviewed_at=reviewed_at, score=3)
                )
            )
        feed_row = sighting(f"fetched {run}", run, reviewed_at=reviewed_at, score=score)
        snapshots[feed_row["fetched_at"]] = collect_sorted_rows(store.read())
        rule(ingest, make_feed_df(spark, feed_row))
    snapshots[at("2030-01-01")] = collect_sorted_rows(store.read())
    store.consolidate()

    assert {
        as_of: collect_sorted_rows(store.read_before(as_of)) for as_of in snapshots
    } == snapshots
    assert [row[3:] for row in collect_sorted_rows(restatements(store))] == [
        (1, 2, 3.0, 2.0, False),
        (2, 3, 2.0, 3.0, False),
        (4, 5, 3.0, 3.0, True),
    ]
