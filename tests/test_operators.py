"""Test operators against naive single-task equivalents on a skewed table with one hot key."""

import random
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    median,
    row_number,
    size,
    spark_partition_id,
    to_date,
)

from starsift.operators import joins, lineage, ranking, series
from tests.builders import at, review, make_reviews_df
from tests.support import (
    NO_BROADCASTS,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    timestamps = [None, *[at("2024-01-05")] * 10]
    timestamps += [at("2024-01-01") + timedelta(hours=11 * step) for step in range(20)]
    rows = [
        review(
            f"r{rng.randrange(40)}",
            app_id=rng.choice(["hot"] * 20 + list("abcdefghijklmnop")),
            reviewed_at=rng.choice(timestamps),
            thumbs_up_count=rng.choice([None, 0, 0, rng.randrange(100)]),
        )
        for _ in range(400)
    ]
    return lineage.checkpoint(make_reviews_df(spark, *rows).repartition(5))


def with_expected_row_numbers(df):
    window = Window.partitionBy("app_id").orderBy(*ranking.newest_first())
    return df.withColumn("row_no", row_number().over(window))


def places(df):
    return collect_sorted_rows(df, "storage_id", "row_no")


@pytest.mark.parametrize("limit", [1, 15, 2000])
def test_top_n_per_group_matches_naive_window(skewed, limit):
    expected = places(with_expected_row_numbers(skewed).filter(col("row_no") <= limit))
    top_n_df = ranking.top_per_group(skewed, ["app_id"], ranking.newest_first(), limit)
    assert places(top_n_df) == expected
    assert places(ranking.newest_per_group(skewed, ["app_id"], limit)) == expected


@pytest.mark.parametrize("max_task_rows", [0, 50, 1000])
def test_distributed_row_numbering_matches_naive_window(spark, skewed, max_task_rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ranking.number_rows(
            skewed, ["app_id"], ranking.newest_first(), max_task_rows
        )
        assert places(numbered_df) == places(with_expected_row_numbers(skewed))
        numbered_by_day_df = ranking.number_newest_first(
            skewed, ["app_id"], max_task_rows
        )
        assert places(numbered_by_day_df) == places(with_expected_row_numbers(skewed))


def test_window_group_limit_is_applied_before_shuffle(skewed):
    latest_df = ranking.last_per_key(skewed, ["review_id"], ["storage_id"])
    assert "1, Partial" in get_physical_plan(latest_df)
    assert "10, Partial" in get_physical_plan(
        ranking.top_per_group(skewed, ["app_id"], ["storage_id"], 10)
    )


def test_running_totals_match_naive_window(skewed):
    df = skewed.filter(isnotnull("reviewed_at"))
    day = to_date("reviewed_at")
    totals = {"total": "storage_id"}
    actual_df = series.running_totals(df, ["app_id"], "reviewed_at", day, totals)
    expected_total = F.sum("storage_id").over(
        Window.partitionBy("app_id").orderBy("reviewed_at")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.withColumn("total", expected_total)
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_exact_median_matches_builtin(skewed, block_size):
    expected_df = skewed.groupBy("app_id").agg(median("thumbs_up_count"))
    medians_df = series.exact_median(skewed, ["app_id"], "thumbs_up_count", block_size)
    assert collect_sorted_rows(medians_df) == collect_sorted_rows(expected_df)


def test_month_gaps_are_filled_with_month_end_dates(spark):
    rows = [("app", date(2023, 11, 30), 2), ("app", date(2024, 3, 31), 5)]
    monthly_df = spark.createDataFrame(rows, "app_id string, bucket date, total long")
    filled_rows = collect_sorted_rows(
        series.fill_calendar_gaps(monthly_df, ["app_id"], lit("month"))
    )
    assert [(bucket.day, total) for _, bucket, total in filled_rows] == [
        (30, 2),
        (31, 0),
        (31, 0),
        (29, 0),
        (31, 5),
    ]


@pytest.mark.parametrize(
    "limit, join", [("10000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(spark, skewed, limit, join):
    lookup_df = skewed.filter(col("app_id") == "a")
    with settings(spark, NO_BROADCASTS | {joins.BROADCAST_LIMIT_SETTING: limit}):
        matched_df = joins.distinct_keys(lookup_df, ["review_id"]).keep_listed(
            skewed, ["review_id"]
        )
        flagged_df = joins.flag_matching(skewed, lookup_df, ["review_id"], "is_wanted")
        unmatched_df = flagged_df.filter("NOT is_wanted").drop("is_wanted")
        assert join in get_physical_plan(matched_df)
        ids = {row.review_id for row in lookup_df.collect()}
        assert collect_sorted_rows(matched_df) == collect_sorted_rows(
            skewed.filter(col("review_id").isin(ids))
        )
        assert collect_sorted_rows(
            matched_df.union(unmatched_df)
        ) == collect_sorted_rows(skewed)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join_including_null_keys(skewed, how):
    join_keys = ["app_id", "thumbs_up_count"]
    right_df = lineage.checkpoint(skewed.groupBy(join_keys).count().filter("count > 1"))
    joined_df = joins.skew_join(skewed, right_df, join_keys, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, join_keys, how), *joined_df.columns
    )


def test_hot_key_is_split_despite_downstream_group_by_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, NO_BROADCASTS | small_partition_conf):
        joined_df = joins.distinct_keys(df, ["key"]).join(df, ["key"])
        grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
        totals_df = grouped.agg(size(collect_set("task")), F.sum("id"))
        _, hot_key_task_count, hot_key_total = min(totals_df.collect())
    assert hot_key_task_count > 1 and hot_key_total == sum(range(0, 60_000, 3))


def test_work_dirs_are_unique_and_under_configured_dir(spark, tmp_path):
    session = mock.Mock(sparkContext=spark.sparkContext)
    session.conf.get.return_value = f"{tmp_path}/"
    first_dir, second_dir = (lineage.work_folder(session, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(f"{tmp_path}/starsift/job-")


def test_cluster_requires_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.shared_folder(session)
