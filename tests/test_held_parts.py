"""Tests for streaming id-or-name deduplication, where each part of a fetch is delivered only once."""

import json
import random
from datetime import date

import pytest

from starsift.cli import main
from starsift.ingest.daily import Ingest
from starsift.sources import schemas
from starsift.sources.fetch_files import FetchQuarantine
from starsift.sources.held_parts import DeliveryBuffer
from starsift.sources.landed import stream_landing_files
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore
from starsift.streaming.ingest import start_streaming_ingest
from tests.builders import (
    at,
    make_feed_df,
    make_df,
    write_landing_file,
    review,
    make_reviews_df,
    sighting,
)
from tests.support import collect_sorted_rows, stopping_at
from tests.test_id_or_name import compute_expected_admitted_ids


@pytest.fixture
def parts(spark, tmp_path):
    return DeliveryBuffer(spark, f"{tmp_path}/parts")


def changed(buffer):
    with buffer.changed_fetches() as feed_df:
        return "".join(
            review_id for (review_id,) in collect_sorted_rows(feed_df, "review_id")
        )


def test_stream_of_split_fetches_matches_single_delivery(spark, tmp_path):
    rng = random.Random(3)
    names = [None, None, "empty", *"abcdefghijklm"]
    rows = [
        sighting(
            f"r{n}",
            day,
            app_id=app_id,
            user_name=names[(n + (rng.random() < 0.2)) % 16],
        )
        for day, app_ids in enumerate(["ab", "ab", "ab", "b"], start=1)
        for app_id in app_ids
        for n in rng.choices(range(8 * day, 8 * day + 24), k=16)
    ]
    rows += rng.sample(rows, 15)
    late_rows = rows[:10]
    on_time_rows = rng.sample(rows[10:], len(rows) - 10)
    marker = RefreshMarker(spark, f"{tmp_path}/marker")
    ingest = Ingest(ReviewStore(spark, f"{tmp_path}/store"), marker, model=None)

    def run_stream():
        feed_df = stream_landing_files(
            spark, f"{tmp_path}/feed", schemas.FEED, files_per_delivery=1
        )
        start_streaming_ingest(ingest, feed_df, f"{tmp_path}/parts").awaitTermination()

    for chunk in (on_time_rows[:50], on_time_rows[50:]):
        write_landing_file(tmp_path / "feed", schemas.FEED, chunk)
    with stopping_at(ReviewStore, "withdraw", after=True):
        run_stream()
    run_stream()
    assert collect_sorted_rows(
        ingest.store.read(), "record_id"
    ) == compute_expected_admitted_ids(on_time_rows, [])

    write_landing_file(tmp_path / "feed", schemas.FEED, late_rows)
    run_stream()
    assert collect_sorted_rows(
        ingest.store.read(), "record_id"
    ) == compute_expected_admitted_ids(rows, [])
    assert marker.time() == at("2024-09-04 02:00")


def test_forward_only_marker_ignores_earlier_timestamps(spark, tmp_path):
    malformed_df = make_df(
        spark, schemas.REFRESH_MARKER, [{"last_updated": "Day, May 40 2024 at x"}]
    )
    marker = RefreshMarker(spark, f"{tmp_path}/marker", malformed_df)
    assert marker.time() is None
    for timestamp in ("2024-03-09 19:30:05", "2024-01-01"):
        marker.forward_only().stamp(at(timestamp))
        assert marker.time() == at("2024-03-09 19:30:05")
    marker.stamp(at("2024-01-01"))
    assert marker.time() == at("2024-01-01")


def test_late_delivery_replays_only_affected_app_from_its_fetch_onward(spark, parts):
    for day, (review_id, other_review_id) in enumerate(["aA", "bB", "cC"], start=1):
        fetched_rows = sighting(review_id, day), sighting(
            other_review_id, day, app_id="other"
        )
        parts.add(make_feed_df(spark, *fetched_rows), f"day_{day}")
    assert changed(parts) == "ABCabc" and changed(parts) == ""

    parts.add(make_feed_df(spark, *[sighting("x", 2)] * 2), "late")
    with parts.changed_fetches() as feed_df:
        assert collect_sorted_rows(feed_df, "review_id") == [
            ("b",),
            ("c",),
            ("x",),
            ("x",),
        ]
        assert feed_df.inputFiles() and not any(
            "day_1" in file for file in feed_df.inputFiles()
        )
    assert [directory[-5:] for directory in parts.superseded(date(2024, 9, 2))] == [
        "day_1"
    ]


def test_delivery_is_pending_until_processed_and_overwrites_by_name(spark, parts):
    parts.add(make_feed_df(spark, sighting("a")), "first")
    with pytest.raises(OSError), parts.changed_fetches():
        raise OSError
    parts.add(make_feed_df(spark, sighting("b", 2)), "second")
    parts.add(make_feed_df(spark, sighting("c", 2)), "second")
    assert len(parts.superseded(date.max)) == 1
    assert changed(parts) == "ac"


def test_empty_delivery_is_noop_and_invalid_name_is_rejected(spark, parts):
    parts.add(make_feed_df(spark), "empty")
    assert changed(parts) == ""
    with pytest.raises(ValueError):
        parts.add(make_feed_df(spark), "../elsewhere")


def test_follow_command_deduplicates_by_id_or_name_and_quarantines_malformed_lines(
    spark, tmp_path
):
    store = ReviewStore(spark, f"{tmp_path}/store")
    store.append(make_reviews_df(spark, review("known", user_name="ana")))
    write_landing_file(tmp_path / "calls", schemas.MODEL_CALL, [])
    (tmp_path / "feed").mkdir()
    command = f"follow --rule id-or-name --format json --feed {tmp_path}/feed"

    for review_id, expected_count in [("namesake", 2), ("known", 1)]:
        line = json.dumps(sighting(review_id, user_name="ana"), default=str)
        # The second line is deliberately truncated.
        (tmp_path / "feed" / f"{review_id}.json").write_text(f"{line}\n{line[:20]}")
        main(f"{command} --store {store.path} --replay {tmp_path}/calls".split())
        assert store.read().count() == expected_count
    assert FetchQuarantine(spark, store.path).read().count() == 2
