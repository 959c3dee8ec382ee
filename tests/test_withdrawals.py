"""Streaming views remove rows retracted from the store. All reviews are synthetic."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import hour

from starsift.cli import main
from starsift.sources.store import ReviewStore
from starsift.streaming.complaints import ComplaintBursts, TopicBoard
from starsift.streaming.withdrawals import TakingBack
from tests.builders import at, review, make_reviews_df
from tests.support import NO_BROADCASTS, collect_sorted_rows, settings, stopping_at


@pytest.fixture
def store(spark, tmp_path):
    return ReviewStore(spark, f"{tmp_path}/store")


def complaint(time, **overrides):
    return review(
        time,
        **{"topic": "Network", "reviewed_at": at(f"2024-01-01 {time}")} | overrides,
    )


@pytest.mark.parametrize(
    "kind, joins",
    [(partial(TopicBoard, rows_per_topic=3), {}), (ComplaintBursts, NO_BROADCASTS)],
)
def test_view_matches_full_rebuild_after_retractions(
    spark, store, tmp_path, kind, joins
):
    rng, path = random.Random(3), f"{tmp_path}/live"
    hours = [
        "2024-01-31 21",
        "2024-01-31 22",
        "2024-01-31 23",
        "2024-02-01 00",
        "2024-03-09 12",
    ]

    def make_random_review():
        time = at(f"{rng.choice(hours)}:{rng.choice([10, 50])}")
        fields = {
            "app_id": rng.choice("abc"),
            "topic": rng.choice(["Network", "Package", None]),
        }
        return review(rng.choice("xy"), reviewed_at=time, **fields)

    def run_stream():
        handler = TakingBack(spark, path, kind(spark, path))
        return collect_sorted_rows(
            handler.catch_up(store.stream(handler.start_note), store.withdrawals())
        )

    store.append(make_reviews_df(spark, *[make_random_review() for _ in range(90)]))
    with settings(spark, joins):
        before = run_stream()
        store.append(make_reviews_df(spark, *[make_random_review() for _ in range(30)]))
        retraction_filter = (
            "app_id = 'a' AND storage_id % 2 = 0 OR app_id = 'b' AND topic = 'Package'"
        )
        store.withdraw(store.read().filter(retraction_filter))
        with stopping_at(TakingBack, "apply", after=True):
            run_stream()
        after = run_stream()

    rebuilt_view = kind(spark, f"{tmp_path}/fresh")
    rebuilt_view.apply(rebuilt_view.prepare(store.read()), 0)
    assert before != after == collect_sorted_rows(rebuilt_view.read()) != []


def test_burst_splits_when_last_bridge_is_retracted_and_can_merge_again(
    spark, tmp_path
):
    handler = TakingBack(spark, str(tmp_path), ComplaintBursts(spark, str(tmp_path)))
    outer_complaints = [
        complaint(time) for time in ("10:00", "10:10", "11:40", "11:50")
    ]
    bridge, duplicate_bridge, late_bridge, new_bridge = (
        complaint("11:00") for _ in range(4)
    )

    def apply_and_get_sizes(batch_id, inserts, retractions):
        input_dfs = make_reviews_df(spark, *inserts), make_reviews_df(
            spark, *retractions
        )
        handler.apply(handler.prepare(*input_dfs), batch_id)
        return [
            size for (size,) in collect_sorted_rows(handler.read(), "complaint_count")
        ]

    assert apply_and_get_sizes(
        0, [*outer_complaints, bridge, duplicate_bridge], [late_bridge]
    ) == [5]
    assert apply_and_get_sizes(1, [], [bridge]) == [5]
    assert apply_and_get_sizes(2, [late_bridge], [duplicate_bridge]) == [2, 2]
    assert apply_and_get_sizes(3, [new_bridge], []) == [5]


def test_cli_applies_retractions(spark, store, tmp_path):
    def run_watch(output):
        path_args = f"--store {store.path} --table {tmp_path}/board --output {tmp_path}/{output}"
        main(f"watch topic-board --take-back {path_args}".split())
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{output}"), "row_no", hour("reviewed_at")
        )

    assert run_watch("unwritten") == []
    store.append(make_reviews_df(spark, complaint("10:00"), complaint("11:00")))
    assert run_watch("before") == [(1, 11), (2, 10)]
    store.withdraw(store.read().filter("review_id = '11:00'"))
    assert run_watch("after") == [(1, 10)]
    with pytest.raises(SystemExit, match="nothing to take back"):
        main(
            f"watch daily-ratings --take-back --feed {tmp_path} --table {tmp_path}/other".split()
        )
