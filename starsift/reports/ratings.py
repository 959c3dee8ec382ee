"""Rating trends: rolling averages, ratings by app version and change point detection."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    lag,
    row_number,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.functions.labels import is_low_score, most_frequent_topic, topic_counts
from starsift.functions.text import version_sort_key
from starsift.reports.sections import aggregate_by_period
from starsift.reports.tallies import filter_dated, roll_up
from starsift.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema

RATING_SEGMENT = schema(
    app_id=TEXT,
    segment_no=INT,
    first_date=DATE,
    last_date=DATE,
    review_count=LONG,
    avg_score=DOUBLE,
)

_MEAN_MEASURES = ["scored_count", "score_sum"]


def rolling_rating(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily rolling and lifetime ratings per app, and the rolling rating `days` earlier."""
    date_window = Window.partitionBy("app_id").orderBy("review_date")
    windows = {
        "recent": date_window.rowsBetween(1 - days, 0),
        "lifetime": date_window.rowsBetween(Window.unboundedPreceding, 0),
    }
    metrics = []
    for name, window in windows.items():
        count = F.sum("scored_count").over(window)
        total = F.sum("score_sum").over(window)
        metrics.append(count.alias(f"{name}_count"))
        metrics.append(try_divide(total, count).alias(f"{name}_rating"))
    return (
        aggregate_by_period(_filter_scored(reviews), "day", _MEAN_MEASURES)
        .withColumnRenamed("bucket", "review_date")
        .select("app_id", "review_date", *metrics)
        .withColumn(
            f"rating_{days}_days_ago", lag("recent_rating", days).over(date_window)
        )
    )


def version_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each app version's rating and top topic, alongside the previous version's rating."""
    versions = (
        reviews.filter(isnotnull("review_created_version"))
        .groupBy("app_id", col("review_created_version").alias("app_version"))
        .agg(
            F.count("*").alias("review_count"),
            count_if(is_low_score(col("score"))).alias("low_count"),
            avg("score").alias("avg_score"),
            F.min("reviewed_at").alias("first_review_at"),
            most_frequent_topic(topic_counts(col("topic"))).alias("top_topic"),
        )
    )
    version = col("app_version")
    version_window = Window.partitionBy("app_id").orderBy(
        version_sort_key(version), version
    )
    key_cols = versions.columns[:2]
    metric_cols = versions.columns[2:]
    return versions.select(
        *key_cols,
        row_number().over(version_window).alias("version_no"),
        *metric_cols,
        lag("app_version").over(version_window).alias("previous_version"),
        lag("avg_score").over(version_window).alias("previous_avg_score"),
    )


def segment_ratings(
    reviews: DataFrame, min_days: int = 7, min_gain: int = 30
) -> DataFrame:
    """Split each app's history at change points in its mean score, using binary segmentation.

    A split must leave at least `min_days` days with reviews on each side and reduce the scores'
    squared error by more than `min_gain`. Reviews are pre-aggregated to one row per app and day,
    so each task's search scales with the number of days rather than the number of reviews.
    """
    arrow_schema = to_arrow_schema(RATING_SEGMENT)

    def segment_app(daily_totals: pa.Table) -> pa.Table:
        columns = daily_totals.sort_by("review_date").to_pydict()
        dates = columns["review_date"]
        counts, sums = ([0, *accumulate(columns[name])] for name in _MEAN_MEASURES)
        rows = []
        for segment_no, (lo, hi) in enumerate(
            _binary_segmentation(counts, sums, min_days, min_gain), start=1
        ):
            count = counts[hi] - counts[lo]
            mean = (sums[hi] - sums[lo]) / count
            rows.append(
                (
                    columns["app_id"][0],
                    segment_no,
                    dates[lo],
                    dates[hi - 1],
                    count,
                    mean,
                )
            )
        return pa.table(list(zip(*rows)), schema=arrow_schema)

    return (
        roll_up(_filter_scored(reviews), ["app_id", "review_date"], _MEAN_MEASURES)
        .groupBy("app_id")
        .applyInArrow(segment_app, RATING_SEGMENT)
    )


def _binary_segmentation(
    counts: list[int], sums: list[int], min_days: int, min_gain: int
) -> Iterator[tuple[int, int]]:
    """Yield segments in order as half-open day index ranges, given cumulative counts and sums."""

    def compute_gain(lo: int, split: int, hi: int) -> Fraction:
        n_left = counts[split] - counts[lo]
        n_right = counts[hi] - counts[split]
        contrast = (sums[split] - sums[lo]) * n_right - (
            sums[hi] - sums[split]
        ) * n_left
        return Fraction(contrast**2, n_left * n_right * (n_left + n_right))

    stack = [(0, len(counts) - 1)]
    while stack:
        lo, hi = stack.pop()
        gains = {
            i: compute_gain(lo, i, hi) for i in range(lo + min_days, hi - min_days + 1)
        }
        best_split = max(gains, key=gains.get, default=None)
        if best_split is not None and gains[best_split] > min_gain:
            stack += [(best_split, hi), (lo, best_split)]
        else:
            yield lo, hi


def _filter_scored(reviews: DataFrame) -> DataFrame:
    return filter_dated(reviews).filter(isnotnull("score"))
