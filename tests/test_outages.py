"""Test ingestion during model outages. Responses and outages are simulated."""

from collections import Counter

import pytest

from starsift.enrichment.live import LiveModel
from starsift.enrichment.recorded import LONG_LOG_ROWS, RecordedModel
from starsift.ingest.backfill import rewrite_store
from starsift.ingest.daily import Ingest
from starsift.ingest.outages import DeferringRun, read_tasks
from starsift.ingest.sightings import as_reviews
from starsift.ingest.upkeep import enrich_backlog, enrich_or_defer_backlog
from starsift.sources import schemas
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore
from starsift.sources.tables import KeyedTable
from starsift.streaming.complaints import TopicBoard
from tests.builders import at, calls, make_feed_df, make_df, sighting
from tests.support import collect_sorted_rows, stopping_at


@pytest.fixture
def store(spark, tmp_path):
    return ReviewStore(spark, f"{tmp_path}/store")


@pytest.fixture
def journal(tmp_path):
    (tmp_path / "asks").touch()
    return tmp_path / "asks"


def make_deferred_ingest(store, model, max_failures=None):
    marker = RefreshMarker(store.spark, f"{store.path}/marker")
    return Ingest(store, marker, model, defer=True, max_failures=max_failures)


def make_scripted_model(
    journal, should_fail=lambda task, text: False, rows_per_save=1000
):
    """Build a stub model that logs each request's task and text and fails per `should_fail`."""

    def handle_request(prompt):
        task = "translate" if "Translate" in prompt else "topic"
        text = prompt.split('"')[-2]
        with journal.open("a") as journal_file:
            journal_file.write(f"{task} {text}\n")
        if should_fail(task, text):
            raise ConnectionError("a made-up outage")
        return f"[EN: {text}]" if task == "translate" else "[Topic: Network]"

    options = {
        "workers": 1,
        "threads": 1,
        "backoff_seconds": 0,
        "rows_per_save": rows_per_save,
    }
    return LiveModel(lambda: handle_request, **options)


def drain_journal(journal):
    request_counts = Counter(journal.read_text().splitlines())
    journal.write_text("")
    return request_counts


def make_complaints_df(spark, count):
    fields = {"score": 1, "reviewed_at": at("2024-09-01")}
    return make_feed_df(
        spark, *[sighting(f"r{n}", content=f"t{n}", **fields) for n in range(count)]
    )


@pytest.mark.parametrize("rule", [Ingest.by_id, Ingest.by_id_or_name])
def test_next_run_retries_only_deferred_tasks(spark, store, journal, rule):
    failing_requests = {"translate t0", "topic t0", "topic t1", "translate t2"}
    feed_df = make_complaints_df(spark, 4).union(
        make_feed_df(spark, sighting("satisfied", score=5))
    )
    rule(
        make_deferred_ingest(
            store,
            make_scripted_model(
                journal, lambda *request: " ".join(request) in failing_requests
            ),
        ),
        feed_df,
    )
    assert collect_sorted_rows(
        store.read(), "review_id", "content_english", "topic"
    ) == [
        ("r0", None, None),
        ("r1", "[EN: t1]", None),
        ("r2", None, "Network"),
        ("r3", "[EN: t3]", "Network"),
        ("satisfied", None, None),
    ]
    drain_journal(journal)

    rule(make_deferred_ingest(store, make_scripted_model(journal)), feed_df)
    assert drain_journal(journal) == Counter(failing_requests)
    enriched_rows = [(f"[EN: t{n}]", "Network") for n in range(4)]
    assert collect_sorted_rows(store.read(), "content_english", "topic") == [
        (None, None),
        *enriched_rows,
    ]
    assert collect_sorted_rows(store.read_patched(), "review_id") == [
        ("r0",),
        ("r1",),
        ("r2",),
    ]
    task_counts = Counter(
        collect_sorted_rows(read_tasks(store), "status", "runs", "calls")
    )
    assert task_counts == {("settled", 1, 1): 4, ("settled", 2, 6): 4}
    board_df = TopicBoard(spark, f"{store.path}-board").catch_up(store.stream())
    assert collect_sorted_rows(board_df, "topic_count") == [(4,)] * 4


def test_circuit_breaker_stops_model_calls_and_all_reviews_are_stored(
    spark, store, journal
):
    failing_model = make_scripted_model(
        journal, lambda task, text: True, rows_per_save=20
    )
    make_deferred_ingest(store, failing_model, max_failures=7).by_id(
        make_complaints_df(spark, 60)
    )
    assert drain_journal(journal).total() == 7 and store.read().count() == 60
    task_counts = Counter(
        collect_sorted_rows(read_tasks(store), "status", "runs", "calls")
    )
    assert task_counts == {
        ("deferred", 1, 5): 1,
        ("deferred", 1, 2): 1,
        ("deferred", 0, 0): 118,
    }


def test_persistently_failing_review_does_not_block_others(spark, store, journal):
    make_deferred_ingest(
        store, make_scripted_model(journal, lambda *request: True), 3
    ).by_id(make_complaints_df(spark, 10))
    (first_request,) = drain_journal(journal)
    DeferringRun(
        store,
        make_scripted_model(journal, lambda task, text: first_request.endswith(text)),
        3,
    ).finish()
    assert store.read().filter("topic IS NULL").count() == 1


def test_saved_responses_survive_interrupted_runs(spark, store, journal):
    feed_df = make_complaints_df(spark, 12)
    ingest = make_deferred_ingest(
        store, make_scripted_model(journal, lambda task, text: task == "topic")
    )
    with stopping_at(ReviewStore, "append"):
        ingest.by_id(feed_df)
    drain_journal(journal)

    recovered_ingest = make_deferred_ingest(
        store, make_scripted_model(journal, rows_per_save=6)
    )
    with stopping_at(KeyedTable, "merge", call=2, after=True):
        recovered_ingest.by_id(feed_df)
    with stopping_at(ReviewStore, "patch", after=True):
        recovered_ingest.by_id(feed_df)
    DeferringRun(store, recovered_ingest.model).finish()
    assert drain_journal(journal) == Counter(f"topic t{n}" for n in range(12))
    assert store.read().dropna(subset=["content_english", "topic"]).count() == 12
    assert collect_sorted_rows(read_tasks(store), "status") == [("settled",)] * 24


def test_deferred_backlog_gets_no_fallback_and_survives_store_rewrite(
    spark, store, journal
):
    store.append(as_reviews(make_complaints_df(spark, 3)))
    failing_model = make_scripted_model(journal, lambda *request: True)
    target_store = ReviewStore(spark, f"{store.path}-copy")
    enrich_or_defer_backlog(store, failing_model, max_failures=2)
    enrich_backlog(store, failing_model)
    assert drain_journal(journal).total() == 2

    rewrite_store(store, target_store)
    DeferringRun(target_store, make_scripted_model(journal)).finish()
    assert collect_sorted_rows(target_store.read(), "content_english") == [
        (f"[EN: t{n}]",) for n in range(3)
    ]


def test_replay_resumes_from_first_unconsumed_call(spark, store):
    responses_by_id = {
        "own words": ["[EN: Cannot be translated]"],
        "malformed": ["oops", *[None] * 5, "oops", "[EN: mended]"],
        "long": [*[None] * 4, *["oops"] * LONG_LOG_ROWS, *[None] * 9, "[EN: at last]"],
        "never": ["oops"],
    }
    call_log = [
        call
        for id_, responses in responses_by_id.items()
        for call in calls(id_, "translate", *responses)
    ]
    model = RecordedModel(make_df(spark, schemas.MODEL_CALL, call_log))
    make_deferred_ingest(store, model).by_id(
        make_feed_df(spark, *[sighting(id_, score=2) for id_ in responses_by_id])
    )
    DeferringRun(store, model).finish()
    translations_df = read_tasks(store).filter("task = 'translate'")
    assert collect_sorted_rows(
        translations_df, "review_id", "stored_value", "runs", "calls"
    ) == [
        ("long", "[EN: at last]", 2, LONG_LOG_ROWS + 14),
        ("malformed", "[EN: mended]", 2, 8),
        ("never", None, 2, 11),
        ("own words", "[EN: Cannot be translated]", 1, 1),
    ]
    stored_rows = collect_sorted_rows(store.read(), "review_id", "content_english")
    assert stored_rows == collect_sorted_rows(
        translations_df, "review_id", "stored_value"
    )
