"""Per-group top-N and row numbering that avoid sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from starsift.operators.joins import Lookup, split_skewed_groups
from starsift.operators.lineage import materialize

# Maximum number of tasks per group in the first ranking stage.
RANKING_SALT_BUCKETS = 256

# Maximum group size to number in a single task.
MAX_TASK_ROWS = 1_000_000


def newest_first() -> list[Column]:
    """Return the sort order for reviews: newest first, null timestamps last, ties broken by ID."""
    return [desc_nulls_last("reviewed_at"), asc("review_id"), asc("storage_id")]


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values."""
    return first_per_key(df, key_cols, [desc(name) for name in order_by])


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Spark applies the limit before and after the shuffle, so each task emits one row per key
    regardless of how many duplicates it reads.
    """
    return _window_top_n(df, key_cols, order_by, 1).drop("row_no")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    group_limit: Column | None = None,
) -> DataFrame:
    """Return each group's top `limit` rows, or `group_limit` if lower, numbered in `row_no`.

    Rows are salted by input partition and each salt bucket keeps its own top rows, so a group's
    final task sees at most `RANKING_SALT_BUCKETS` times its limit. If that could still be too many
    for one task, large groups are ranked across multiple tasks.
    """
    within_limit = col("row_no") <= (
        limit if group_limit is None else least(group_limit, lit(limit))
    )
    salted = df.withColumn(
        "lane", pmod(spark_partition_id(), lit(RANKING_SALT_BUCKETS))
    )
    candidates = (
        _window_top_n(salted, [*by, "lane"], order_by, limit)
        .filter(within_limit)
        .drop("lane", "row_no")
    )
    if RANKING_SALT_BUCKETS * limit <= 2 * MAX_TASK_ROWS:
        return _window_top_n(candidates, by, order_by, limit).filter(within_limit)
    numbered = number_rows(candidates, by, order_by).filter(within_limit)
    return numbered.withColumn("row_no", col("row_no").cast("int"))


def _window_top_n(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= limit)


def newest_per_group(reviews: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Return each group's newest `limit` reviews, with `row_no` and the group size in `group_rows`.

    Daily counts give each group a cutoff date, so older reviews are dropped at the scan and never
    sorted or shuffled. The `by` columns must not be null.
    """
    day, df = col("day"), _with_day(reviews)
    cutoffs = (
        _day_counts(df, by)
        .groupBy(*by)
        .agg(
            F.min(when(col("newer_rows") < limit, day)).alias("oldest_day"),
            F.sum("day_rows").alias("group_rows"),
        )
    )
    recent = Lookup(cutoffs).join(df, by).filter(day >= col("oldest_day"))
    return top_per_group(recent.drop("day", "oldest_day"), by, newest_first(), limit)


def number_newest_first(
    reviews: DataFrame, by: Sequence[str], max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Add a 1-based `row_no` within each group, newest first. The `by` columns must not be null.

    Each day is numbered independently and offset by the row count of newer days, so a high-volume
    app is spread across tasks in a single shuffle. Days exceeding `max_task_rows` are split further.
    """
    df, day_key = _with_day(reviews), [*by, "day"]
    daily_counts = Lookup(_day_counts(df, by), busiest=zeroifnull(F.max("day_rows")))
    with_counts = daily_counts.join(df, day_key)
    is_skewed = col("day_rows") > max_task_rows
    skewed = (
        with_counts.filter(is_skewed)
        if daily_counts.measured["busiest"] > max_task_rows
        else None
    )
    numbered = _number_split_groups(
        with_counts.filter(~is_skewed), skewed, day_key, newest_first()
    )
    row_number = col("newer_rows") + col("row_no")
    return numbered.withColumn("row_no", row_number).drop(
        "day", "day_rows", "newer_rows"
    )


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add a 1-based `row_no` within each group. The `by` columns must not be null.

    Groups of up to `max_task_rows` use a window; larger ones are range-partitioned across tasks.
    """
    return _number_split_groups(
        *split_skewed_groups(df, by, max_task_rows), by, order_by
    )


def _with_day(reviews: DataFrame) -> DataFrame:
    """Add `day` as days since the epoch, using the minimum int for null timestamps."""
    day = coalesce(unix_date(to_date("reviewed_at")), lit(-(2**31)))
    return reviews.withColumn("day", day)


def _day_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's rows on each day (`day_rows`) and on all later days (`newer_rows`)."""
    count = col("day_rows")
    day_window = Window.partitionBy(*by).orderBy(desc("day"))
    daily_counts = df.groupBy(*by, "day").agg(F.count("*").alias("day_rows"))
    return daily_counts.withColumn("newer_rows", F.sum(count).over(day_window) - count)


def _number_split_groups(
    non_skewed: DataFrame,
    skewed: DataFrame | None,
    by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    numbered = non_skewed.withColumn("row_no", row_number.cast("bigint"))
    if skewed is None:
        return numbered
    return numbered.unionByName(_number_by_range_partition(skewed, by, order_by))


def _number_by_range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows using a range sort, which balances partitions regardless of group size.

    A row's number is its position in its partition plus the group's rows in earlier partitions. The
    sorted data is materialized first because range bounds are sampled and change on recomputation.
    """
    partitioned = materialize(
        df.orderBy(*by, *order_by).withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*by).orderBy("slice")
    ) - col("size")
    offsets = (
        partitioned.groupBy(*by, "slice")
        .agg(F.count("*").alias("size"), F.min("place").alias("first_place"))
        .select(
            *by, "slice", (preceding_count + 1 - col("first_place")).alias("offset")
        )
    )
    row_number = (col("place") + col("offset")).alias("row_no")
    return (
        Lookup(offsets)
        .join(partitioned, [*by, "slice"])
        .select(*df.columns, row_number)
    )
