"""Tests for malformed lines in fetch files and overlapping dumps. All data is synthetic."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from starsift.ingest.backfill import merge_dump
from starsift.ingest.daily import Ingest
from starsift.operators.joins import BROADCAST_LIMIT_SETTING
from starsift.sources.fetch_files import FetchQuarantine, read_lines, stream_lines
from starsift.sources.legacy import read_dump
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore
from starsift.sources.tables import StagedBatches
from starsift.streaming.ingest import follow_lines
from tests.builders import at, review, make_reviews_df, sighting
from tests.support import get_physical_plan, collect_sorted_rows, settings, stopping_at


def line(review_id="r", day=1, **fields):
    return json.dumps(
        sighting(review_id, day, **fields), default=str, ensure_ascii=False
    ).encode()


def test_malformed_lines_are_quarantined_verbatim_with_file_and_reason(spark, tmp_path):
    valid_lines = [line("a", content="é ", unknown=[1]) + b"\r", line("b", score=None)]
    valid_lines.append(line("c", reviewed_at="2024-03-10T02:30:00.25"))
    expected_reasons = {
        b"": "blank line",
        b"<html>Try again</html>": "not a JSON object",
        line()[:40]: "not a JSON object",
        line() + line(): "not a JSON object",
        b"[" + line() + b"]": "not a JSON object",
        line(content="😡")[:-4]: "not UTF-8",
        line(score="n/a"): "invalid score",
        line(score=2**40): "invalid score",
        line(content={"text": "x"}): "invalid content",
        line(reviewed_at="2024-02-30 10:00:00"): "invalid reviewed_at",
        line(None): "missing review_id",
    }
    (tmp_path / "fetch.json").write_bytes(
        b"\n".join([valid_lines[0], *expected_reasons, *valid_lines[1:]])
    )
    quarantine = FetchQuarantine(spark, f"{tmp_path}/store")

    valid_df = quarantine.sift(read_lines(spark, f"{tmp_path}/fetch.json"))
    assert collect_sorted_rows(valid_df, "review_id", "content", "reviewed_at") == [
        ("a", "é ", None),
        ("b", None, None),
        ("c", None, at("2024-03-10 02:30:00.25")),
    ]
    assert (
        dict(
            collect_sorted_rows(
                quarantine.read(), col("payload").cast("binary"), "reason"
            )
        )
        == expected_reasons
    )
    assert {
        Path(file).name for (file,) in collect_sorted_rows(quarantine.read(), "file")
    } == {"fetch.json"}


def test_restarted_stream_does_not_duplicate_stored_or_quarantined_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "feed"
    store = ReviewStore(spark, f"{tmp_path}/store")
    ingest = Ingest(store, RefreshMarker(spark, f"{tmp_path}/marker"), model=None)
    quarantine = FetchQuarantine(spark, store.path)
    truncated_line = line("b")[:-9]

    def run_stream():
        lines_df = stream_lines(spark, str(landing_dir))
        follow_lines(ingest, lines_df, f"{tmp_path}/progress").awaitTermination()

    landing_dir.mkdir()
    (landing_dir / "1.json").write_bytes(
        b"\n".join([truncated_line, line("a"), truncated_line])
    )
    with stopping_at(ReviewStore, "append"):
        run_stream()
    with stopping_at(RefreshMarker, "stamp"):
        run_stream()
    (landing_dir / "2.json").write_bytes(
        b"\n".join([line("a", 2), truncated_line, line("b", 2)])
    )
    run_stream()
    quarantine.sift(read_lines(spark, str(landing_dir)))

    assert collect_sorted_rows(store.read(), "review_id", F.day("fetched_at")) == [
        ("a", 1),
        ("b", 2),
    ]
    quarantined = collect_sorted_rows(
        quarantine.read(), substring_index("file", "/", -1), "payload"
    )
    assert quarantined == [
        (name, truncated_line.decode()) for name in ("1.json", "1.json", "2.json")
    ]


def test_merge_dump_adds_only_missing_rows_and_preserves_source_duplicates(
    spark, tmp_path
):
    store = ReviewStore(spark, f"{tmp_path}/store")

    def load_dump(name, *documents):
        records = [
            {"_id": f"{name}{n}", "app_id": "app"} | document
            for n, document in enumerate(documents)
        ]
        (tmp_path / name).write_text("\n".join(map(json.dumps, records)))
        return merge_dump(store, read_dump(spark, f"{tmp_path}/{name}"))

    original = {
        "reviewId": "a",
        "content": "x",
        "userName": "empty",
        "at": "1970-01-02 00:00:00.5",
    }
    duplicate = {
        "reviewId": "a",
        "content_original": "x",
        "at": {"$date": {"$numberLong": "86400500"}},
    }
    edited = duplicate | {"score": 1}
    deleted = {"reviewId": "b"}
    load_dump("first", original, deleted, deleted)
    initial_rows = collect_sorted_rows(store.read())
    with stopping_at(StagedBatches, "publish"):
        load_dump("second", duplicate, edited, duplicate, duplicate)
    batch = load_dump("second", duplicate, edited, duplicate, duplicate)

    assert collect_sorted_rows(store.read())[:3] == initial_rows
    added_rows = collect_sorted_rows(
        store.read_appended([batch]), "storage_id", "score"
    )
    assert [score for _, score in added_rows] == [1, None, None]
    store.patch(store.read().withColumn("topic", lit("Others")))
    assert load_dump("first again", original, deleted, deleted) is None


def test_merge_dump_compares_rows_without_shuffling_review_text(
    spark, tmp_path, monkeypatch
):
    store = ReviewStore(spark, str(tmp_path))
    original_stage = ReviewStore.stage
    plans = []

    def make_dump_df(review_ids):
        # The legacy storage IDs are duplicated or null.
        rows = [
            review(str(n), storage_id=n % 3 or None, content_original="x")
            for n in review_ids
        ]
        return make_reviews_df(spark, *rows)

    def stage_spy(self, reviews, *args):
        plans.append(get_physical_plan(reviews))
        return original_stage(self, reviews, *args)

    merge_dump(store, make_dump_df([*range(300), 7]))
    monkeypatch.setattr(ReviewStore, "stage", stage_spy)
    broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        merge_dump(store, make_dump_df([*range(400), 5, 5, 399]))

    stored_ids = [
        review_id
        for (review_id,) in collect_sorted_rows(
            store.read(), col("review_id").cast("int")
        )
    ]
    assert stored_ids == sorted([*range(400), 5, 5, 7, 399])
    # Only new rows are shuffled with all their columns, to partition them by month.
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans[0])
    assert sum("content_original" in columns for columns in shuffle_inputs) == 1


def test_read_dump_rejects_missing_app_id(spark, tmp_path):
    (tmp_path / "dump").write_text('{"reviewId": "a"}')
    with pytest.raises(Exception, match="no app_id"):
        read_dump(spark, f"{tmp_path}/dump").collect()
