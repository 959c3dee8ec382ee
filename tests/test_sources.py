"""Test tables, the review store, the refresh marker, and the legacy and export formats."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from starsift.sources import legacy, schemas
from starsift.sources.history import parse_history
from starsift.sources.landed import DataFolder
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore, filter_by_date_range
from starsift.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
    StagedBatches,
)
from tests.builders import at, make_feed_df, make_df, review, make_reviews_df
from tests.support import (
    NO_BROADCASTS,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stopping_at,
)

KEY_VALUE_SCHEMA = schemas.schema(key=schemas.TEXT, value=schemas.INT)


def pairs(spark, **values):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in values.items()],
    )


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(pairs(spark, a=1), "first")
    table.append(pairs(spark, a=2), "first")
    table.append(pairs(spark))
    assert table.batches() == ["0000000001", "first"]
    assert collect_sorted_rows(table.read()) == [("a", 1, "first")]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_append_is_not_lost_after_old_batch_is_removed(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    empty_batch = table.append(pairs(spark))
    table.append(pairs(spark, a=1))
    Path(table.folder(empty_batch)).rename(tmp_path / "_retired")
    table.append(pairs(spark, b=2))
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("b",)]


def test_interrupted_or_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(pairs(spark, a=1))
    previous_df = table.read()
    with stopping_at(StagedBatches, "publish"):
        table.replace(pairs(spark, b=2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(9, numPartitions=3).select((1 / col("id")).alias("value"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.replace(pairs(spark, c=3))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("c", 3)],
    )
    assert len(table.superseded()) == 1


@pytest.mark.parametrize("max_pending, superseded", [(2, 3), (16, 0)])
def test_keyed_table_merge_upserts_and_deletes(
    spark, tmp_path, max_pending, superseded
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending)
    table.replace(pairs(spark, a=1, b=1, c=1))
    for changes in ({"a": 2, "b": -1, "d": 2}, {"a": -1, "e": None}, {"b": 3}):
        table.merge(pairs(spark, **changes), remove_if=col("value") < 0)
    assert collect_sorted_rows(table.read()) == [
        ("b", 3),
        ("c", 1),
        ("d", 2),
        ("e", None),
    ]
    assert collect_sorted_rows(table.read(among=pairs(spark, a=0, c=0, d=0))) == [
        ("c", 1),
        ("d", 2),
    ]
    assert len(table.superseded()) == superseded


def test_small_merges_do_not_rewrite_large_snapshot_and_old_batches_are_removed(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending=3)
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "0 AS value").coalesce(1)
    )
    for i in range(1, 8):
        changes_df = pairs(spark, **{str(i): -1, "9": i}).coalesce(1)
        table.merge(changes_df, remove_if=col("value") < 0)
        table.retire(grace=0)
    assert table.read().count() == 20_000 - 7
    assert collect_sorted_rows(table.read().filter("value > 0")) == [("9", 7)]
    remaining_batches = sorted(batch_dir.name for batch_dir in tmp_path.glob("batch=*"))
    assert (
        remaining_batches[0] == "batch=0000000000-full" and len(remaining_batches) <= 3
    )


def test_keyed_lookup_pushes_down_app_bucket_filter(spark, tmp_path):
    reviews_df = make_reviews_df(
        spark, *[review(str(n), app_id=str(n % 50)) for n in range(500)]
    )
    table = KeyedTable(spark, str(tmp_path), schemas.REVIEW, ["review_id", "app_id"])
    table.replace(reviews_df.coalesce(1))
    app_buckets = [row.app_lot for row in spark.read.parquet(str(tmp_path)).collect()]
    matched_df = table.read(among=reviews_df.filter("app_id = '7'"))
    assert app_buckets == sorted(app_buckets) and matched_df.count() == 10
    assert re.search(
        r"PushedFilters: .*EqualTo\(app_lot", get_physical_plan(matched_df)
    )


def test_partitioned_table_overwrites_changed_partitions_and_cleans_up_only_own_writes(
    spark, tmp_path
):
    def overwrite_partitions(table, partitions, **values):
        table.replace(
            partitions, pairs(spark, **values).withColumn("part", col("value"))
        )

    overwrite_partitions(
        PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA), [1, 2], a=1, b=2
    )
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    overwrite_partitions(table, [2, 3], c=2, d=3)
    overwrite_partitions(table, [2], e=2)
    overwrite_partitions(table, [2])
    table.retire(grace=0)
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("d",)]
    partition_dirs = sorted(
        (int(p.parent.name[6:]), p.name) for p in tmp_path.glob("batch=*/part=*")
    )
    assert partition_dirs == [
        (0, "part=1"),
        (0, "part=2"),
        (1, "part=3"),
        (3, "part=2"),
    ]


def test_appends_and_indexed_lookups_do_not_read_earlier_batches(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    for review_id in "abc":
        store.append(make_reviews_df(spark, review(review_id)))
    store.refresh_index(max_unindexed=2)
    (max_storage_id,) = collect_sorted_rows(store.read(), "storage_id")[-1]
    # Corrupt the existing data files so that reading any of them fails the job.
    for path in tmp_path.glob("rows/*/*/*.parquet"):
        path.write_bytes(b"corrupted")

    batch = ReviewStore(spark, str(tmp_path)).append(
        make_reviews_df(spark, review("d"))
    )
    assert store.read_appended([batch]).first().storage_id > max_storage_id
    existing_ids_df = store.ids_among(make_reviews_df(spark, *map(review, "ade")))
    assert collect_sorted_rows(existing_ids_df, "review_id") == [("a",), ("d",)]


def test_edge_case_app_ids_round_trip_through_export(spark, tmp_path):
    app_ids = ["", "007", "a/b=c %41+", "café", "empty"]
    legacy.export_enriched(
        make_reviews_df(spark, *[review(app_id=a) for a in app_ids]), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(
        legacy.read_enriched(spark, f"{tmp_path}/out"), "app_id"
    ) == [(a,) for a in app_ids]


def test_store_appends_and_patches_on_top_of_legacy_collection(spark, tmp_path):
    legacy_df = make_df(
        spark, schemas.LEGACY_DOCUMENT, [review("old", content="lama", topic="empty")]
    )
    store = ReviewStore(spark, str(tmp_path), legacy=legacy_df)
    store.append(
        make_reviews_df(spark, review("new", content_original="baru", topic="Network"))
    )
    store.append(make_reviews_df(spark, review("newer", reviewed_at=None)))
    store.patch(legacy_df.select("storage_id", lit("Package").alias("topic")))

    sorted_rows = store.read().orderBy("storage_id").collect()
    assert [
        (row.review_id, row.content_original, row.topic) for row in sorted_rows
    ] == [
        ("old", "lama", "Package"),
        ("new", "baru", "Network"),
        ("newer", None, None),
    ]
    assert collect_sorted_rows(store.read_patched(), "review_id") == [("old",)]


def test_date_range_filter_prunes_month_partitions(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    timestamps = [
        "2024-01-31 23:59:59",
        "2024-02-01",
        "2024-02-10 23:59:59",
        "2024-02-11",
        "2024-03-01",
    ]
    store.append(
        make_reviews_df(spark, *[review(ts, reviewed_at=at(ts)) for ts in timestamps])
    )
    # Corrupt the other months' files so that the read fails unless their partitions are pruned.
    for path in tmp_path.glob("rows/*/review_month=2024-0[13]-01/*.parquet"):
        path.write_bytes(b"corrupted")

    february_df = filter_by_date_range(
        store.read(), date(2024, 2, 1), date(2024, 2, 10)
    ).select("review_id")
    assert collect_sorted_rows(february_df) == [
        ("2024-02-01",),
        ("2024-02-10 23:59:59",),
    ]
    assert "GreaterThanOrEqual(reviewed_at" in get_physical_plan(february_df)


def test_bucketed_index_avoids_shuffling_stored_ids(spark, tmp_path):
    store = ReviewStore(spark, f"{tmp_path}/the team's store")
    store.append(make_reviews_df(spark, *[review(f"r{i % 40}") for i in range(100)]))
    fetched_df = make_reviews_df(
        spark, review("r1"), review("r2", app_id="other"), review("new")
    )

    def count_shuffles():
        existing_ids_df = store.ids_among(fetched_df)
        plan = get_physical_plan(existing_ids_df)
        assert collect_sorted_rows(existing_ids_df) == [("r1", "app")]
        return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))

    with settings(spark, NO_BROADCASTS):
        assert count_shuffles() == 2
        store.reindex(buckets=4)
        assert count_shuffles() == 1
    assert spark.catalog.listTables() == []


def test_lookup_finds_legacy_ids_when_index_was_built_without_them(spark, tmp_path):
    ReviewStore(spark, str(tmp_path)).reindex(buckets=2)
    legacy_df = make_df(spark, schemas.LEGACY_DOCUMENT, [review("old")])
    assert collect_sorted_rows(
        ReviewStore(spark, str(tmp_path), legacy_df).ids_among(legacy_df)
    ) == [("old", "app")]


def test_refresh_marker_keeps_only_latest_record(spark, tmp_path):
    initial_df = make_df(spark, schemas.REFRESH_MARKER, [{"last_updated": "long ago"}])
    marker = RefreshMarker(spark, str(tmp_path), initial_df)
    marker.stamp_latest_fetch(make_feed_df(spark))
    assert collect_sorted_rows(marker.read()) == [("long ago",)]

    marker.stamp(at("2024-03-03 00:00:00"))
    marker.stamp(at("2024-03-04 00:08:09"))
    assert collect_sorted_rows(marker.read()) == [
        ("Monday, March 04 2024 at 07:08:09",)
    ]


@pytest.mark.parametrize("count", [0, 1, 1000, 1001, 2500])
def test_export_respects_max_records_per_file(spark, tmp_path, count):
    reviews_df = make_reviews_df(spark, *[review(f"r{i}") for i in range(count)])
    legacy.export_documents(reviews_df.coalesce(1), str(tmp_path / "out"))
    record_counts = [
        len(path.read_bytes().splitlines()) for path in tmp_path.glob("out/*.json")
    ]
    assert sum(record_counts) == count and max(record_counts, default=0) <= 1000


def test_reviews_round_trip_through_export_and_import(spark, tmp_path, sample_dir):
    reviews_df = DataFolder(spark, sample_dir).reviews()
    path = str(tmp_path / "out")
    legacy.export_documents(reviews_df, path)
    imported_df = legacy.from_documents(legacy.read_exported_documents(spark, path))
    columns = legacy.EXPORTED_DOCUMENT.names
    assert collect_sorted_rows(imported_df, *columns) == collect_sorted_rows(
        reviews_df, *columns
    )


def test_parse_history_reports_rejection_reason_for_each_invalid_line(spark):
    # Synthetic payloads; all but the first two are intentionally invalid.
    expected_reasons = {
        '{"reviewId": "a", "score": 77, "at": null, "unknown": [1]}': None,
        '{"reviewId": "a", "endMark": "is an unknown field too"}': None,
        None: "blank line",
        " \t": "blank line",
        "<html>Try again</html>": "not a JSON object",
        '{"reviewId": "a"': "not a JSON object",
        '{"reviewId": "a"}, {"endMark": 0}': "not a JSON object",
        '{"error": 429}': "missing reviewId",
        '{"reviewId": 5}': "invalid reviewId",
        '{"reviewId": "a", "content": {"text": "x"}}': "invalid content",
        '{"reviewId": "a", "score": "5"}': "invalid score",
        '{"reviewId": "a", "repliedAt": "2024-02-30 10:00:00"}': "invalid repliedAt",
    }
    lines_df = make_df(
        spark,
        schemas.HISTORY_LINE,
        [{"payload": payload} for payload in expected_reasons],
    )
    assert (
        dict(collect_sorted_rows(parse_history(lines_df), "payload", "reason"))
        == expected_reasons
    )
