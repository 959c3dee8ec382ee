"""Test retry backoff for persistently failing reviews. Responses and failures are simulated."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from starsift.cli import main
from starsift.enrichment.schedule import RetrySchedule
from starsift.ingest.outages import DeferringRun, read_scheduled_retries, read_tasks
from starsift.ingest.repairs import DeferringRepair
from starsift.sources import schemas
from starsift.sources.store import ReviewStore
from tests.builders import calls, write_landing_file, review, make_reviews_df, sighting
from tests.support import collect_sorted_rows
from tests.test_outages import (
    make_complaints_df,
    make_deferred_ingest,
    make_scripted_model,
    drain_journal,
)

HOUR = 3600


@pytest.fixture
def store(spark, tmp_path):
    return ReviewStore(spark, f"{tmp_path}/store")


@pytest.fixture
def journal(tmp_path):
    return tmp_path / "asks"


def make_schedule_at_hour(hour):
    return RetrySchedule(
        timedelta(hours=2), timedelta(hours=12), clock=lambda: hour * HOUR
    )


def drain_requested_texts(journal):
    return sorted({request.split()[1] for request in drain_journal(journal)})


def test_backoff_doubles_up_to_max_delay(spark):
    rows = [
        (None, True),
        (1, True),
        (2, True),
        (3, True),
        (5000, True),
        (1, False),
        (1, None),
    ]
    tasks_df = spark.createDataFrame(rows, "misses int, missed boolean")
    rescheduled_df = make_schedule_at_hour(100).postpone(
        tasks_df.withColumn("due_at", lit(0)), col("missed")
    )
    due_hours = collect_sorted_rows(rescheduled_df, "misses", col("due_at") / HOUR)
    assert due_hours == [
        (1, 0),
        (1, 0),
        (1, 102),
        (2, 104),
        (3, 108),
        (4, 112),
        (5001, 112),
    ]
    assert make_schedule_at_hour(104).due(rescheduled_df).count() == 4
    with pytest.raises(ValueError):
        RetrySchedule(timedelta(days=2), timedelta(days=1))


def test_failing_review_is_skipped_during_backoff_and_retried_until_success(
    spark, store, journal
):
    ingest = make_deferred_ingest(
        store, make_scripted_model(journal, lambda task, text: text == "t0")
    )
    for hour, expected_texts in [(0, ["t0", "t1"]), (1, ["t2"]), (2, ["t0", "t3"])]:
        replace(ingest, schedule=make_schedule_at_hour(hour)).by_id(
            make_complaints_df(spark, hour + 2)
        )
        assert drain_requested_texts(journal) == expected_texts
    scheduled_retries = collect_sorted_rows(
        read_scheduled_retries(store), "review_id", "misses", unix_seconds("due_at")
    )
    assert scheduled_retries == [("r0", 2, 6 * HOUR)]

    DeferringRun(
        store, make_scripted_model(journal), schedule=make_schedule_at_hour(6)
    ).finish()
    assert (
        store.read().filter("topic IS NULL").isEmpty()
        and read_scheduled_retries(store).isEmpty()
    )


def test_full_outage_does_not_trigger_backoff(spark, store, journal):
    failing_ingest = make_deferred_ingest(
        store, make_scripted_model(journal, lambda *request: True)
    )
    replace(failing_ingest, schedule=make_schedule_at_hour(0)).by_id(
        make_complaints_df(spark, 3)
    )
    DeferringRun(
        store, make_scripted_model(journal), schedule=make_schedule_at_hour(0)
    ).finish()
    assert collect_sorted_rows(read_tasks(store), "status") == [("settled",)] * 6


def test_repairs_respect_backoff_only_when_run_with_schedule(spark, store, journal):
    rows = [
        review(f"r{n}", content_original=f"t{n}", content_english="oops")
        for n in range(2)
    ]
    store.append(make_reviews_df(spark, *rows))
    model = make_scripted_model(journal, lambda task, text: text == "t0")
    repair = DeferringRepair(store)
    for schedule, expected_texts in [
        (make_schedule_at_hour(0), ["t0", "t1"]),
        (make_schedule_at_hour(1), []),
        (None, ["t0"]),
    ]:
        repair.run(model, schedule=schedule)
        assert drain_requested_texts(journal) == expected_texts


def test_cli_schedules_and_lists_retries(spark, store, tmp_path):
    write_landing_file(tmp_path / "feed", schemas.FEED, [sighting("half", score=1)])
    write_landing_file(
        tmp_path / "calls", schemas.MODEL_CALL, calls("half", "topic", "Network")
    )
    common_args = f"--store {store.path} --replay {tmp_path}/calls --retry-after 24"
    main(f"ingest {common_args} --feed {tmp_path}/feed".split())
    main(f"resume {common_args}".split())
    main(f"postponed --store {store.path} --output {tmp_path}/list".split())
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/list"), "review_id", "misses"
    ) == [("half", 1)]
    assert collect_sorted_rows(read_tasks(store), "runs") == [(1,), (1,)]
