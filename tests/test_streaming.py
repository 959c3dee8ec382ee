"""Streaming results match batch results regardless of arrival order or where a run is interrupted."""

import os

import pytest

from starsift.enrichment.recorded import RecordedModel
from starsift.ingest.upkeep import enrich_backlog
from starsift.plans.live import queries
from starsift.sources import schemas
from starsift.sources.landed import TABLES, stream_landing_files
from starsift.sources.legacy import from_documents
from starsift.sources.store import ReviewStore
from starsift.sources.tables import StagedBatches
from starsift.streaming.complaints import (
    ComplaintBursts,
    TopicBoard,
    UnansweredComplaints,
)
from starsift.streaming.model_calls import EnrichmentLag, ModelHealth
from starsift.streaming.ratings import LiveDailyRatings
from tests.awkward import generate_edge_case_tables
from tests.builders import at, make_df, write_landing_file, review, make_reviews_df
from tests.support import assert_matches_sql, collect_sorted_rows, stopping_at

LIVE_TABLES = {
    "stream_daily_ratings": (LiveDailyRatings, ["review_feed"]),
    "stream_unanswered_complaints": (UnansweredComplaints, ["review_feed"]),
    "stream_topic_board": (TopicBoard, ["review_store"]),
    "stream_complaint_bursts": (ComplaintBursts, ["review_store"]),
    "stream_model_health": (ModelHealth, ["model_calls"]),
    "stream_enrichment_lag": (EnrichmentLag, ["review_feed", "model_calls"]),
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_matches_batch_result_with_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    view_cls, input_tables = LIVE_TABLES[name]
    tables = generate_edge_case_tables()

    def write_batch(batch_index):
        for table in input_tables:
            write_landing_file(
                tmp_path / table, TABLES[table], tables[table][batch_index::3]
            )

    def run_stream():
        streams = [
            stream_landing_files(spark, str(tmp_path / table), TABLES[table])
            for table in input_tables
        ]
        if input_tables == ["review_store"]:
            streams = [from_documents(*streams)]
        return view_cls(spark, f"{tmp_path}/live").catch_up(*streams)

    write_batch(0)
    assert not run_stream().isEmpty()
    write_batch(1)
    with stopping_at(StagedBatches, "publish", after=True):
        run_stream()
    with stopping_at(view_cls, "apply", after=True):
        run_stream()
    write_batch(2)
    assert_matches_sql(run_stream(), awkward_dir, name)
    assert {"commits", "state"} & set(os.listdir(tmp_path / "live/progress")) == {
        "commits"
    }


@pytest.mark.parametrize("name", ["stream_topic_board", "stream_enrichment_lag"])
def test_micro_batch_lookups_work_without_adaptive_execution(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert_matches_sql(getattr(queries, name)(session, awkward_dir), awkward_dir, name)


def test_views_update_incrementally_on_store_appends(spark, tmp_path):
    store = ReviewStore(spark, f"{tmp_path}/store")
    bursts = ComplaintBursts(spark, f"{tmp_path}/bursts")
    board = TopicBoard(spark, f"{tmp_path}/board", rows_per_topic=2)

    def append_and_refresh(*times):
        rows = [
            review(t, topic="Network", reviewed_at=at(f"2024-01-01 {t}")) for t in times
        ]
        store.append(make_reviews_df(spark, *rows))
        board_rows = collect_sorted_rows(
            board.catch_up(store.stream()), "row_no", "reviewed_at", "topic_count"
        )
        burst_sizes = collect_sorted_rows(
            bursts.catch_up(store.stream()), "complaint_count"
        )
        return burst_sizes, [(f"{time:%H:%M}", count) for _, time, count in board_rows]

    result_with_hour_gap = append_and_refresh("10:00", "10:30", "11:30", "11:45")
    assert result_with_hour_gap == ([(2,), (2,)], [("11:45", 4), ("11:30", 4)])
    assert append_and_refresh("11:00", "11:40") == (
        [(6,)],
        [("11:45", 6), ("11:40", 6)],
    )

    store.append(make_reviews_df(spark, review(app_id="another", topic="Network")))
    assert board.catch_up(store.stream()).count() == 3
    latest_batch_df = spark.read.parquet(str(max(tmp_path.glob("board/board/batch=*"))))
    assert collect_sorted_rows(latest_batch_df, "app_id") == [("another",)]


def test_backfilled_topics_propagate_to_views(spark, tmp_path):
    store = ReviewStore(spark, f"{tmp_path}/store")
    bursts = ComplaintBursts(spark, f"{tmp_path}/bursts")
    topics = {
        "2024-01-05": "Others",
        "2024-02-29 23:40": "Others",
        "2024-03-01 00:20": None,
    }
    rows = [
        review(time, score=1, reviewed_at=at(time), topic=topic)
        for time, topic in topics.items()
    ]
    store.append(make_reviews_df(spark, *rows))
    assert bursts.catch_up(store.stream()).isEmpty()

    enrich_backlog(store, RecordedModel(make_df(spark, schemas.MODEL_CALL, [])))
    burst_rows = collect_sorted_rows(
        bursts.catch_up(store.stream()), "started_at", "complaint_count"
    )
    assert burst_rows == [(at("2024-02-29 23:40"), 2)]
    versions = sorted(tmp_path.glob("bursts/bursts/batch=*"))
    assert [len(list(version.glob("part=*"))) for version in versions] == [2, 1]
