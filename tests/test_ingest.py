"""Tests for store ingestion and maintenance, including reruns and interrupted runs."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, isnull, lit, pmod

from starsift.enrichment import saved
from starsift.enrichment.live import LiveModel
from starsift.enrichment.recorded import RecordedModel
from starsift.files import FolderPublisher
from starsift.ingest import audits, upkeep
from starsift.ingest.backfill import (
    backfill,
    import_documents,
    get_quarantine_table,
    rewrite_store,
)
from starsift.ingest.current import CurrentReviews
from starsift.ingest.cycle import run_cycle
from starsift.ingest.daily import Ingest, enrich_unseen_complaints
from starsift.ingest.prefilter import KnownReviewFilter
from starsift.ingest.sightings import first_sightings
from starsift.plans.dashboard.queries import CYCLE_DAY
from starsift.plans.ingest import queries
from starsift.plans.workspace import (
    load_recorded_model,
    create_working_ingest,
    create_working_store,
)
from starsift.reports import sections
from starsift.reports.dashboard import Report
from starsift.reports.rollup import DailyRollup
from starsift.reports.tallies import filter_dated
from starsift.sources import schemas
from starsift.sources.landed import DataFolder
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore
from starsift.sources.tables import SnapshotTable, StagedBatches
from tests.awkward import FETCH_TIMES
from tests.builders import (
    at,
    calls,
    make_feed_df,
    make_df,
    write_landing_file,
    review,
    make_reviews_df,
    sighting,
    write_data_folder,
)
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    stopping_at,
)

APPENDED_COLUMNS = ["record_id", "fetched_at", *schemas.REVIEW_COLUMNS]


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def ingest(spark, tmp_path):
    model = RecordedModel(make_df(spark, schemas.MODEL_CALL, []))
    marker = RefreshMarker(spark, f"{tmp_path}/marker")
    return Ingest(ReviewStore(spark, f"{tmp_path}/store"), marker, model)


def up_to(feed_df, fetch_time):
    return feed_df.filter(
        col("fetched_at") <= lit(str(fetch_time)).cast("timestamp_ntz")
    )


@pytest.mark.parametrize(
    "rule, kept",
    [
        (Ingest.by_id_or_name, ["r3", "r5", "r5", "r6"]),
        (Ingest.by_id, ["r4", "r5", "r6"]),
    ],
)
def test_deduplication_rules_on_initially_empty_store(spark, ingest, rule, kept):
    first_fetch = [("r1", "ana"), ("r2", "anon"), ("r3", "cici")]
    second_fetch = [
        *first_fetch[:2],
        ("r3", "cici2"),
        ("r4", "anon"),
        *[("r5", "eka")] * 2,
        ("r6", "cici"),
    ]
    for day, fetched in enumerate([first_fetch, second_fetch, second_fetch], start=1):
        rule(
            ingest,
            make_feed_df(
                spark, *[sighting(id_, day, user_name=name) for id_, name in fetched]
            ),
        )

    stored_ids = [
        row.review_id for row in ingest.store.read().orderBy("storage_id").collect()
    ]
    assert (sorted(stored_ids[:3]), sorted(stored_ids[3:])) == (
        ["r1", "r2", "r3"],
        kept,
    )
    assert collect_sorted_rows(ingest.marker.read()) == [
        ("Tuesday, September 03 2024 at 09:00:00",)
    ]


def test_interrupted_daily_job_resumes_without_data_loss_or_duplicates(data):
    ingest = create_working_ingest(data)
    feed_df = data.table("review_feed")
    # A job publishes its plan, then each run publishes its rows and its completion marker.
    # Interrupt before the second run's rows, then before the last completion marker.
    with stopping_at(StagedBatches, "publish", call=4):
        ingest.by_id_or_name(feed_df)
    assert collect_sorted_rows(ingest.marker.read()) == [
        ("Saturday, August 31 2024 at 00:00:00",)
    ]
    with stopping_at(StagedBatches, "publish", call=1 + 2 * (len(FETCH_TIMES) - 1)):
        ingest.by_id_or_name(feed_df, fetches_per_pass=3)
    assert len(ingest.store.rows.batches()) == len(FETCH_TIMES)
    ingest.by_id_or_name(feed_df)

    appended_df = ingest.store.read_appended()
    assert_matches_sql(appended_df.select(*APPENDED_COLUMNS), data.path, "daily_ingest")
    assert_matches_sql(ingest.marker.read(), data.path, "refresh_marker_upsert")
    fetch_order = [
        fetched_at
        for _, fetched_at in collect_sorted_rows(
            appended_df, "storage_id", "fetched_at"
        )
    ]
    assert fetch_order == sorted(fetch_order)
    ids = collect_sorted_rows(ingest.store.read(), "storage_id")
    assert len(set(ids)) == len(ids) == data.reviews().count() + len(fetch_order)


@pytest.mark.parametrize("rule", [Ingest.by_id, Ingest.by_id_or_name])
def test_task_retries_cause_no_data_loss_or_duplicates(spark, ingest, rule):
    def connect():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the task")
        return lambda prompt: "[EN: Network]"

    feed_df = make_feed_df(
        spark, *[sighting(f"r{n}", score=1, user_name=str(n)) for n in range(40)]
    )
    rule(Ingest(ingest.store, ingest.marker, LiveModel(connect, workers=2)), feed_df)
    stored_df = ingest.store.read()
    assert collect_sorted_rows(
        stored_df.filter("topic = 'Network'"), "review_id"
    ) == collect_sorted_rows(feed_df, "review_id")
    assert stored_df.count() == stored_df.select("storage_id").distinct().count() == 40


def test_fetch_arriving_in_parts_is_fully_stored(spark, ingest):
    parts = [("a", "r1"), ("late app", "r1"), ("a", "r2")]
    rows = [
        sighting(review_id, app_id=app, user_name=review_id) for app, review_id in parts
    ]
    for landed_count in (1, 2, 3, 3):
        ingest.by_id_or_name(make_feed_df(spark, *rows[:landed_count]))
    assert collect_sorted_rows(ingest.store.read(), "app_id", "review_id") == sorted(
        parts
    )
    assert len(ingest.store.rows.batches()) == 3


def test_only_unseen_complaints_are_enriched(spark):
    rows = [
        sighting("known", score=1),
        sighting("raised", 1, score=1),
        sighting("new", score=2),
    ]
    feed_df = make_feed_df(spark, *rows, sighting("raised", 2, score=5))
    model = RecordedModel(
        make_df(spark, schemas.MODEL_CALL, calls("new", "topic", "Package"))
    )
    enriched_df = enrich_unseen_complaints(
        feed_df, make_reviews_df(spark, review("known")), model
    )
    assert collect_sorted_rows(enriched_df, "review_id", "topic") == [
        ("new", "Package")
    ]


def test_restarted_backfill_loads_each_line_once(spark, data, tmp_path):
    lines_path = data.location("history_lines")
    store_path = str(tmp_path)
    with stopping_at(ReviewStore, "append"):
        backfill(spark, lines_path, store_path)
    backfill(spark, lines_path, store_path)
    backfill(spark, lines_path, store_path)

    loaded_df = (
        ReviewStore(spark, store_path).read().select("line_id", *schemas.REVIEW_COLUMNS)
    )
    assert_matches_sql(loaded_df, data.path, "backfill_reviews")
    processed_ids = collect_sorted_rows(loaded_df, "line_id") + collect_sorted_rows(
        get_quarantine_table(spark, store_path).read(), "line_id"
    )
    assert sorted(processed_ids) == collect_sorted_rows(
        data.table("history_lines"), "line_id"
    )


def test_backfill_allows_line_id_reuse_across_exports(spark, tmp_path):
    for export in ("first", "second", "second"):
        payloads = [f'{{"reviewId": "{export} {n}"}}' for n in range(3)] + [
            f"broken {export}"
        ]
        if not (tmp_path / export).exists():
            lines = [
                {"line_id": n, "app_id": "app", "payload": p}
                for n, p in enumerate(payloads)
            ]
            write_landing_file(tmp_path / export, schemas.HISTORY_LINE, lines)
        backfill(spark, f"{tmp_path}/{export}", f"{tmp_path}/store")
    assert ReviewStore(spark, f"{tmp_path}/store").read().count() == 6
    assert get_quarantine_table(spark, f"{tmp_path}/store").read().count() == 2


def test_sequential_imports_are_both_stored(spark, data, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    documents_df = data.table("review_store")
    for parity in (0, 1, 0):
        import_documents(
            store, documents_df.filter(pmod("storage_id", lit(2)) == parity)
        )
    imported_df = store.read().select(*schemas.REVIEW_COLUMNS, "review_month")
    assert_matches_sql(imported_df, data.path, "import_legacy_store")


def test_interrupted_or_repeated_cycle_produces_same_report(data, tmp_path):
    ingest = create_working_ingest(data)

    def run(output_name):
        inputs = map(data.table, ("history_lines", "review_feed", "app_listings"))
        return run_cycle(ingest, *inputs, CYCLE_DAY, f"{tmp_path}/{output_name}")

    with stopping_at(StagedBatches, "publish", call=6):
        run("stopped")
    with stopping_at(Report, "publish"):
        run("unpublished")
    stored_rows = collect_sorted_rows(ingest.store.read())
    assert_matches_sql(run("again").metrics(), data.path, "collect_and_report")
    assert collect_sorted_rows(ingest.store.read()) == stored_rows


@pytest.mark.parametrize(
    "apart", [timedelta(0), timedelta(minutes=4), timedelta(hours=11.9)]
)
def test_fetch_time_offsets_do_not_affect_app_coverage(spark, apart):
    run_days = {"always": (1, 2, 3), "gap": (1, 3), "stopped": (1, 2)}
    feed_rows = [
        sighting(app_id=app, fetched_at=at(f"2024-09-0{day} 23:55") + apart * app_index)
        for app_index, (app, days) in enumerate(run_days.items())
        for day in days
    ]
    continuous_fetch_times = (
        at("2024-09-01 23:55") + timedelta(minutes=10 * n) for n in range(3 * 144)
    )
    feed_rows += [
        sighting(app_id="busy", fetched_at=time) for time in continuous_fetch_times
    ]
    tracked_df = make_df(
        spark, schemas.TRACKED_APP, [{"app_id": app} for app in [*run_days, "absent"]]
    )
    stored_df = make_reviews_df(spark, *[review(app_id=app) for app in run_days])
    start = at("2024-01-01 23:55")
    coverage_df = audits.audit_app_coverage(
        tracked_df, stored_df, make_feed_df(spark, *feed_rows), start=start
    )
    assert collect_sorted_rows(coverage_df, "app_id", "status", "missed_runs") == [
        ("absent", "never fetched", 3),
        ("always", "current", 0),
        ("busy", "untracked", 0),
        ("gap", "current", 1),
        ("stopped", "behind", 1),
    ]


def test_vanished_reviews_matches_sql_for_one_app_over_many_weeks(spark, tmp_path):
    rng, feed_rows = random.Random(1), []
    for day in range(0, 200, 3):
        fetched_at = at("2024-01-01") + timedelta(days=day)
        for day_offset in rng.sample(
            range(day - rng.choice([4, 4, 4, 60]), day + 2), 4
        ):
            reviewed_at = at("2024-01-01 06:00") + timedelta(days=day_offset)
            feed_rows.append(
                sighting(
                    f"r{day_offset}", fetched_at=fetched_at, reviewed_at=reviewed_at
                )
            )
    data_dir = write_data_folder(tmp_path, review_feed=feed_rows)
    assert_matches_sql(
        audits.vanished_reviews(make_feed_df(spark, *feed_rows)),
        data_dir,
        "vanished_reviews",
    )


def test_backfill_quarantines_all_rejected_lines_unchanged(spark, data):
    quarantined_df = queries.backfill_quarantine(spark, data.path)
    rejected_sql = f"FROM history_lines ANTI JOIN ({STATEMENTS['backfill_reviews']}) USING (line_id)"
    assert collect_sorted_rows(quarantined_df.drop("reason")) == sorted(
        run_sql(data.path, rejected_sql).fetchall()
    )
    assert quarantined_df.filter(isnull("reason")).isEmpty()


def test_import_is_idempotent_for_both_legacy_schemas(spark, tmp_path):
    backfilled_df = spark.createDataFrame(
        [("app", "a", "lama")], ["app_id", "review_id", "content"]
    )
    daily_df = make_df(
        spark, schemas.LEGACY_DOCUMENT, [review("b", content_original="baru")]
    )
    store = ReviewStore(spark, str(tmp_path))
    for _ in range(2):
        import_documents(store, backfilled_df, daily_df.drop("content"))
    assert collect_sorted_rows(store.read(), "content_original") == [
        ("baru",),
        ("lama",),
    ]


def test_import_preserves_storage_order(spark, tmp_path):
    versions = [review(score=score) for score in (1, 2, 3)]
    store = ReviewStore(spark, str(tmp_path))
    import_documents(store, make_df(spark, schemas.LEGACY_DOCUMENT, reversed(versions)))
    assert [
        score for _, score in collect_sorted_rows(store.read(), "storage_id", "score")
    ] == [1, 2, 3]


def test_incomplete_import_is_not_published(spark, data, tmp_path, monkeypatch):
    original_read = StagedBatches.read
    monkeypatch.setattr(
        StagedBatches, "read", lambda staged: original_read(staged).limit(3)
    )
    store = ReviewStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="but wrote 3"):
        import_documents(store, data.table("review_store"))
    assert store.read().isEmpty()


def test_rewritten_store_preserves_rows_and_reads_without_join(spark, data, tmp_path):
    ingest = create_working_ingest(data)
    feed_df = make_feed_df(spark, sighting("late"))
    source = ingest.store
    target = ReviewStore(spark, str(tmp_path))
    ingest.by_id_or_name(feed_df)
    source.patch(source.read().filter("score = 1").withColumn("topic", lit("Package")))
    with stopping_at(StagedBatches, "publish", call=2):
        rewrite_store(source, target)
    for _ in range(2):
        rewrite_store(source, target)

    before, after = (
        store.read().orderBy("storage_id").collect() for store in (source, target)
    )
    assert after == before and "Join" not in get_physical_plan(target.read())
    assert collect_sorted_rows(target.fetches.read(), "app_id", "is_done") == [
        ("app", True)
    ]
    with pytest.raises(FileExistsError):
        rewrite_store(create_working_store(data), target)


def make_counting_model(call_log_path):
    """Build a model that checkpoints every ten rows and appends a dot to a file per call."""

    def call_model(prompt):
        with call_log_path.open("a") as log_file:
            log_file.write(".")
        return "[EN: Network]"

    return LiveModel(lambda: call_model, workers=2, rows_per_save=10)


@pytest.mark.parametrize("rule", [Ingest.by_id, Ingest.by_id_or_name])
def test_restarted_ingest_reuses_saved_model_responses(spark, ingest, tmp_path, rule):
    call_log_path = tmp_path / "asks"
    live_ingest = Ingest(
        ingest.store, ingest.marker, make_counting_model(call_log_path)
    )
    rows = [sighting(f"r{n}", score=1 + n % 4, user_name=str(n)) for n in range(40)]
    feed_df = make_feed_df(spark, *rows)
    with stopping_at(saved, "enrich", call=2):
        rule(live_ingest, feed_df)
    assert 0 < len(call_log_path.read_text()) < 2 * 30
    with stopping_at(ReviewStore, "stage"):
        rule(live_ingest, feed_df)
    rule(live_ingest, feed_df)
    assert len(call_log_path.read_text()) == 2 * 30
    assert (
        collect_sorted_rows(ingest.store.read(), "topic")
        == [(None,)] * 10 + [("Network",)] * 30
    )


def test_restarted_backlog_job_does_not_repeat_model_calls(spark, tmp_path):
    call_log_path = tmp_path / "asks"
    store = ReviewStore(spark, f"{tmp_path}/store")
    store.append(
        make_reviews_df(spark, review(score=5), *[review(score=1) for _ in range(30)])
    )
    model = make_counting_model(call_log_path)
    with stopping_at(ReviewStore, "patch", call=2):
        upkeep.enrich_backlog(store, model)
    assert 0 < store.read_patched().count() < 30

    upkeep.enrich_backlog(store, model)
    assert len(call_log_path.read_text()) == 2 * 30
    assert collect_sorted_rows(store.read(), "topic") == [(None,)] + [("Network",)] * 30


def test_repair_updates_only_malformed_translations(data):
    store = create_working_store(data)
    expected_by_id = {row.storage_id: row.asDict() for row in store.read().collect()}
    changes = upkeep.repair_store(store, load_recorded_model(data)).collect()
    for change in changes:
        expected_by_id[change.storage_id]["content_english"] = change.new_english
    actual = [row.asDict() for row in store.read().orderBy("storage_id").collect()]
    assert changes and actual == [
        expected_by_id[storage_id] for storage_id in sorted(expected_by_id)
    ]


def test_compaction_is_idempotent(spark, data, tmp_path):
    stored_df = data.table("review_store")
    compacted_table = SnapshotTable(spark, str(tmp_path), schemas.LEGACY_DOCUMENT)
    upkeep.compact(stored_df, str(tmp_path))
    first_pass_rows = collect_sorted_rows(compacted_table.read())
    summary_df = upkeep.compact(compacted_table.read(), str(tmp_path))
    assert (
        set(first_pass_rows) < set(collect_sorted_rows(stored_df))
        and collect_sorted_rows(compacted_table.read()) == first_pass_rows
    )
    assert set(collect_sorted_rows(summary_df, "copies")) == {(1,)}


def test_merging_same_or_older_feed_is_noop(spark, data, tmp_path):
    current = CurrentReviews(spark, str(tmp_path))
    current.seed(data.reviews())
    for feed_df in (
        data.home_feed(),
        data.home_feed(),
        up_to(data.home_feed(), FETCH_TIMES[1]),
    ):
        current.merge(feed_df)
    assert_matches_sql(current.read(), data.path, "upsert_review_edits")


def test_incremental_rollup_matches_full_recompute(spark, data, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path))
    stored_df = data.reviews()
    feed_df = data.home_feed()
    rollup.refresh(stored_df, up_to(feed_df, FETCH_TIMES[0]))
    with stopping_at(SnapshotTable, "replace"):
        rollup.refresh(stored_df, up_to(feed_df, FETCH_TIMES[2]))
    rollup.refresh(stored_df, feed_df)
    rollup.refresh(stored_df, feed_df)
    assert_matches_sql(rollup.read(), data.path, "daily_rollup_refresh")


def test_rollup_counts_reviews_ingested_before_refresh(spark, data, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path))
    ingest = create_working_ingest(data)
    feed_df = data.home_feed()
    rollup.refresh(ingest.store.read(), up_to(feed_df, FETCH_TIMES[0]))
    ingest.by_id(feed_df, first_sightings)
    rollup.refresh(ingest.store.read(), feed_df)

    assert_matches_sql(rollup.read(), data.path, "daily_rollup_refresh")
    expected_trends_df = sections.sentiment_trends(filter_dated(ingest.store.read()))
    assert collect_sorted_rows(
        sections.sentiment_trends(rollup.read())
    ) == collect_sorted_rows(expected_trends_df)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    def make_keys_df(start, end):
        columns = {"app_id": lit("app"), "review_id": col("record_id").cast("string")}
        return spark.range(start, end).toDF("record_id").withColumns(columns)

    prefilter = KnownReviewFilter(spark, str(tmp_path))
    for start, end in pairwise(
        [0, 20_000, 25_000, 40_000, 80_000, 150_000, 300_000, 420_000]
    ):
        prefilter.add(make_keys_df(start, end))
        assert (
            prefilter.screen(make_keys_df(-25_000, 0)).filter("maybe_known").count()
            < 0.02 * 25_000
        )
    assert (
        prefilter.screen(make_keys_df(0, 420_000)).filter("maybe_known").count()
        == 420_000
    )


def test_prefilter_lists_each_fetched_review_once(spark, data):
    screened_df = queries.known_review_prefilter(spark, data.path)
    expected_sql = "SELECT app_id, review_id, count(DISTINCT record_id) FROM review_feed GROUP BY ALL"
    assert collect_sorted_rows(screened_df.drop("maybe_known")) == sorted(
        run_sql(data.path, expected_sql).fetchall()
    )
    definitely_new_df = screened_df.filter(~col("maybe_known"))
    assert definitely_new_df.count() > 0
    assert definitely_new_df.join(data.reviews(), ["app_id", "review_id"]).isEmpty()
