"""Time series gap filling, growth rates, running totals and medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from starsift.functions.dates import Period, buckets_between, shift_bucket
from starsift.functions.numbers import growth_pct
from starsift.operators.joins import Lookup
from starsift.operators.lineage import checkpoint


def fill_calendar_gaps(
    series: DataFrame, by: Sequence[str], period: Period
) -> DataFrame:
    """Add a zero-filled row for each missing `bucket` between a group's first and last buckets.

    `series` has one row per group and bucket, so group size is bounded by the date range.
    """
    bucket, step = col("bucket"), col("step")
    next_bucket = lead(bucket).over(Window.partitionBy(*by).orderBy(bucket))
    metric_cols = [name for name in series.columns if name not in (*by, "bucket")]
    return (
        series.withColumn(
            "span", coalesce(buckets_between(bucket, next_bucket, period), lit(1))
        )
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *by,
            shift_bucket(bucket, step, period).alias("bucket"),
            *[
                when(step == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )


def with_growth(
    series: DataFrame, by: Sequence[str], growths: Mapping[str, str]
) -> DataFrame:
    """Add the percentage change from the previous bucket; `growths` maps new columns to metrics."""
    bucket_window = Window.partitionBy(*by).orderBy("bucket")
    return series.withColumns(
        {
            name: growth_pct(col(metric), lag(metric).over(bucket_window))
            for name, metric in growths.items()
        }
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    block: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums per group, ordered by `order_by`; `totals` maps new columns to metrics.

    `block` must be non-decreasing in `order_by`, such as the date of a timestamp. Each block is
    summed independently and offset by the total of the preceding blocks.
    """
    with_blocks = checkpoint(df).withColumn("block", block)
    group_window = Window.partitionBy(*by).orderBy("block")
    block_window = Window.partitionBy(*by, "block").orderBy(order_by)
    offsets = (
        with_blocks.groupBy(*by, "block")
        .agg(*[F.sum(metric).alias(name) for name, metric in totals.items()])
        .withColumns(
            {name: F.sum(name).over(group_window) - col(name) for name in totals}
        )
    )
    with_offsets = Lookup(offsets).join(with_blocks, [*by, "block"])
    return with_offsets.select(
        *df.columns,
        *[
            (col(name) + F.sum(metric).over(block_window)).alias(name)
            for name, metric in totals.items()
        ],
    )


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str, block_size: int
) -> DataFrame:
    """Compute each group's exact `median` of an integer column, ignoring nulls.

    A histogram with bin width `block_size` locates the blocks containing the median, and only those
    are searched. Unlike the built-in median, this never collects a group's values in one task.
    """
    frequencies = checkpoint(
        df.groupBy(*by, value_col)
        .agg(F.count(value_col).alias("count"))
        .filter(col("count") > 0)
        .withColumn("block", floor(col(value_col) / block_size))
    )
    count = col("count")
    cumulative_count = col("up_to")
    total = col("total")
    contains_median = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - count) <= total
    )
    group_window = Window.partitionBy(*by)
    median_blocks = (
        frequencies.groupBy(*by, "block")
        .agg(F.sum(count).alias("count"))
        .withColumn("up_to", F.sum(count).over(group_window.orderBy("block")))
        .withColumn("total", F.sum(count).over(group_window))
        .filter(contains_median)
        .select(*by, "block", "total", (cumulative_count - count).alias("before_block"))
    )
    block_window = Window.partitionBy(*by, "block").orderBy(value_col)
    return (
        frequencies.join(median_blocks, [*by, "block"])
        .withColumn("up_to", col("before_block") + F.sum(count).over(block_window))
        .filter(contains_median)
        .groupBy(*by)
        .agg(avg(value_col).alias("median"))
    )
