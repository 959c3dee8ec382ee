"""Tests for in-place batch compaction and for read and lookup I/O as the store grows."""

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import lit, substring

from starsift.ingest.daily import Ingest
from starsift.sources import schemas
from starsift.sources.marker import RefreshMarker
from starsift.sources.segments import find_compaction_start
from starsift.sources.store import ReviewStore, filter_by_date_range
from starsift.sources.tables import KeyedTable, StagedBatches
from starsift.streaming.deliveries import DeliveryCounts
from starsift.vocabulary import REVIEW_KEY
from tests.builders import make_feed_df, review, make_reviews_df, sighting
from tests.support import measure_file_io, collect_sorted_rows, stopping_at


@pytest.fixture
def store(spark, tmp_path):
    return ReviewStore(spark, f"{tmp_path}/store")


def generate_reviews(spark, start, end, step=1):
    """Generate synthetic reviews across 20 apps and two months, each with a unique fetch time."""
    return spark.range(start, end, step).selectExpr(
        "md5(string(id)) AS review_id",
        "'app ' || pmod(hash(id), 20) AS app_id",
        "sha2(string(id), 256) AS content_original",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(pmod(id, 2) * 31)) AS reviewed_at",
        "TIMESTAMP_NTZ '2024-09-01' + make_dt_interval(0, 0, 0, id / 4) AS fetched_at",
    )


def test_compaction_merges_batches_into_one_file_per_month(spark, store, tmp_path):
    store.append_fetches(generate_reviews(spark, 0, 200))
    rows_before = collect_sorted_rows(store.read())
    fetch_times = collect_sorted_rows(store.read(), "storage_id", "fetched_at")
    assert fetch_times == sorted(fetch_times, key=lambda row: row[1])
    assert len(store.rows.batches()) == 200 and store.consolidate() == (200, 2)
    assert collect_sorted_rows(store.read()) == rows_before

    written_files = sorted(tmp_path.rglob("*.parquet"))
    assert (
        store.consolidate() == (2, 2)
        and sorted(tmp_path.rglob("*.parquet")) == written_files
    )
    # Corrupt the January partition so the read fails unless that partition is pruned.
    for path in tmp_path.glob("store/merged/*/review_month=2024-01-01/*.parquet"):
        path.write_bytes(b"corrupted")
    assert (
        filter_by_date_range(store.read(), date(2024, 2, 1), date(2024, 2, 1)).count()
        == 100
    )


def test_compaction_bounds_part_count_and_write_amplification():
    part_sizes, rewritten_rows = [], 0
    for _ in range(10_000):
        part_sizes.append(1)
        if (start := find_compaction_start(part_sizes)) < len(part_sizes) - 1:
            part_sizes[start:] = [sum(part_sizes[start:])]
            rewritten_rows += part_sizes[-1]
        assert len(part_sizes) <= 10
    assert rewritten_rows < 15 * 10_000


def test_compaction_and_index_refresh_do_not_rewrite_large_part(spark, store, tmp_path):
    store.append(generate_reviews(spark, 0, 20_000))
    store.reindex()
    (large_part,), (index_path,) = store.rows.parts(), tmp_path.glob(
        "store/index/ids-*"
    )
    for start in range(-40, 0, 10):
        store.append(generate_reviews(spark, start, start + 10))
        if start < -10:
            store.refresh_index(max_unindexed=0)
    store.consolidate(small_bytes=0)

    assert store.rows.parts()[0] == large_part and len(store.rows.parts()) == 2
    assert str(index_path) not in store.superseded()
    store.withdraw(
        store.read().join(generate_reviews(spark, -40, -39), "review_id", "left_semi")
    )
    assert store.ids_among(generate_reviews(spark, -100, 100)).count() == 139


def test_streams_are_exactly_once_across_compaction_crashes_and_cleanup(
    spark, store, tmp_path
):
    def collect_stream_counts(name):
        consumer = DeliveryCounts(spark, f"{tmp_path}/{name}")
        return collect_sorted_rows(consumer.catch_up(store.stream(consumer.start_note)))

    store.append_fetches(generate_reviews(spark, 0, 3))
    collect_stream_counts("early")
    store.append_fetches(generate_reviews(spark, 3, 5))
    with stopping_at(StagedBatches, "publish"):
        store.consolidate()
    assert store.read().count() == 5
    with stopping_at(StagedBatches, "publish", after=True):
        store.consolidate()
    assert (
        collect_stream_counts("early")
        == collect_stream_counts("midway")
        == collect_sorted_rows(store.read(), "storage_id", lit(1))
    )

    for directory in store.superseded():
        shutil.rmtree(directory)
    store.append(generate_reviews(spark, 5, 7))
    store.limit_batches(max_unmerged=0)
    expected_counts = collect_sorted_rows(store.read(), "storage_id", lit(1))
    assert len(set(expected_counts)) == 7 and len(store.rows.parts()) == 1
    assert (
        collect_stream_counts("early")
        == collect_stream_counts("midway")
        == collect_stream_counts("late")
        == expected_counts
    )


def test_compaction_is_not_published_on_row_count_mismatch(spark, store, monkeypatch):
    store.append_fetches(generate_reviews(spark, 0, 3))
    original_read = StagedBatches.read
    monkeypatch.setattr(
        StagedBatches, "read", lambda staged: original_read(staged).limit(2)
    )
    with pytest.raises(RuntimeError, match="but wrote 2"):
        store.consolidate()
    assert len(store.rows.parts()) == 3


def test_app_filter_skips_data_for_other_apps(spark, store):
    def measure_scan_fraction():
        single_app_df, all_apps_df = (
            store.read().filter(predicate) for predicate in ("app_id = 'app 7'", "true")
        )
        return (
            measure_file_io(spark, single_app_df.toArrow)[0]
            / measure_file_io(spark, all_apps_df.toArrow)[0]
        )

    for start in (0, 100_000):
        store.append(generate_reviews(spark, start, start + 100_000))
    assert measure_scan_fraction() < 0.25
    store.consolidate()
    assert measure_scan_fraction() < 0.15


def test_index_lookup_io_does_not_scale_with_history_size(spark, tmp_path):
    def measure_bytes_read(history_size):
        store = ReviewStore(spark, f"{tmp_path}/{history_size}")
        store.append(generate_reviews(spark, 0, history_size).drop("content_original"))
        store.reindex(buckets=2)
        fetched_df = generate_reviews(spark, -20, 20)
        matched_keys = []
        bytes_read, _ = measure_file_io(
            spark,
            lambda: matched_keys.extend(
                collect_sorted_rows(store.ids_among(fetched_df))
            ),
        )
        assert matched_keys == collect_sorted_rows(
            generate_reviews(spark, 0, 20), *REVIEW_KEY
        )
        return bytes_read

    assert measure_bytes_read(1_000_000) < 1.5 * measure_bytes_read(100_000)


def test_id_or_name_ingest_io_does_not_scale_with_history_size(spark, tmp_path):
    def measure_bytes_read(history_size):
        store = ReviewStore(spark, f"{tmp_path}/{history_size}")
        history_df = generate_reviews(spark, 0, history_size).drop("content_original")
        store.append(history_df.withColumn("user_name", substring("review_id", 1, 8)))
        store.reindex(buckets=2)
        fetched_keys = collect_sorted_rows(
            generate_reviews(spark, -20, 20), *REVIEW_KEY
        )
        rows = [
            sighting(review_id, app_id=app_id, user_name=review_id[:8])
            for review_id, app_id in fetched_keys
        ]
        ingest = Ingest(store, RefreshMarker(spark, f"{store.path}/marker"), model=None)
        bytes_read, _ = measure_file_io(
            spark, lambda: ingest.by_id_or_name(make_feed_df(spark, *rows))
        )
        assert store.read().count() == history_size + 20
        return bytes_read

    assert measure_bytes_read(1_000_000) < 1.5 * measure_bytes_read(100_000)


def test_name_lookup_covers_indexed_and_unindexed_batches(spark, store):
    def lookup_names(exclude_df=None):
        matches_df = store.names_among(
            make_reviews_df(spark, review("a"), review("new")), exclude_df
        )
        return [name for (name,) in collect_sorted_rows(matches_df, "user_name")]

    names = [None, "ana", "ana", "budi"]
    store.append(
        make_reviews_df(
            spark, review("b"), *[review("a", user_name=name) for name in names]
        )
    )
    store.reindex()
    store.append(make_reviews_df(spark, review("a", user_name="citra")))
    assert lookup_names() == [None, "ana", "budi", "citra"]

    store.withdraw(store.read().filter("user_name = 'ana'").limit(1))
    store.withdraw(store.read().filter("user_name IS NULL"))
    store.refresh_index(max_unindexed=0)
    assert lookup_names() == ["ana", "budi", "citra"]
    assert lookup_names(exclude_df=store.read().filter("user_name != 'budi'")) == [
        "budi"
    ]


def test_bulk_key_lookup_avoids_full_scan_of_old_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schemas.REVIEW, REVIEW_KEY)
    table.replace(generate_reviews(spark, 0, 300_000))
    table.merge(generate_reviews(spark, -5000, 0))
    matched_rows = []
    fetched_df = generate_reviews(spark, -10_000, 10)
    bytes_read, _ = measure_file_io(
        spark, lambda: matched_rows.extend(table.read(among=fetched_df).collect())
    )
    assert len(matched_rows) == 5010
    assert bytes_read < 0.25 * measure_file_io(spark, table.read().toArrow)[0]
