"""Sections of the review report.

Each section accepts raw reviews or pre-aggregated measures and returns metrics grouped by `by`.
Trend sections require a `review_date` column.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, zeroifnull

from starsift.functions.dates import Period, date_bucket
from starsift.functions.numbers import format_count, percent, rounded_ratio
from starsift.operators.series import fill_calendar_gaps, with_growth
from starsift.reports.tallies import (
    SCORE_MEASURES,
    SENTIMENT_MEASURES,
    TOPIC_MEASURES,
    TREND_MEASURES,
    mean_score,
    roll_up,
    explode_label_counts,
    sum_measures,
)
from starsift.vocabulary import PERIODS

APP_KEY = ("app_id",)


def average_rating() -> Column:
    """Compute the mean score from aggregated measures, rounded to two decimals for display."""
    return rounded_ratio(col("score_sum"), col("scored_count")).alias("average_rating")


def score_cards(df: DataFrame, by: Sequence[str] = APP_KEY) -> DataFrame:
    """Compute the average rating and review count, including reviews without text."""
    total = col("review_count")
    return roll_up(df, by, SCORE_MEASURES).select(
        *by,
        average_rating(),
        total.alias("total_reviews"),
        format_count(total).alias("total_label"),
    )


def aggregate_by_period(
    df: DataFrame, period: Period, tallies: Iterable[str], by: Sequence[str] = APP_KEY
) -> DataFrame:
    """Sum measures per `bucket`, zero-filling gaps between each group's first and last bucket."""
    bucket = date_bucket(col("review_date"), period).alias("bucket")
    return fill_calendar_gaps(roll_up(df, [*by, bucket], tallies), by, period)


def rating_trend(
    df: DataFrame, period: Period, by: Sequence[str] = APP_KEY
) -> DataFrame:
    """Compute the mean score and count of reviews with text per bucket, and the growth of both."""
    series = aggregate_by_period(df, period, TREND_MEASURES, by).select(
        *by,
        "bucket",
        zeroifnull(mean_score()).alias("avg_score"),
        col("text_count").alias("review_count"),
    )
    return with_growth(
        series, by, {"count_growth": "review_count", "avg_growth": "avg_score"}
    )


def sentiment_trend(
    df: DataFrame, period: Period, by: Sequence[str] = APP_KEY
) -> DataFrame:
    """Compute each sentiment's count and growth over a shared set of date buckets."""
    growth_cols = {
        f"{label.lower()}_growth": name for name, label in SENTIMENT_MEASURES.items()
    }
    return with_growth(
        aggregate_by_period(df, period, SENTIMENT_MEASURES, by), by, growth_cols
    )


def sentiment_trends(df: DataFrame) -> DataFrame:
    """Compute each app's `sentiment_trend` for every `report_period` in a single scan."""
    daily = roll_up(df, ["app_id", "review_date"], SENTIMENT_MEASURES).repartition(
        "app_id"
    )
    per_period = daily.withColumn("report_period", explode(lit(list(PERIODS))))
    return sentiment_trend(
        per_period, col("report_period"), ["app_id", "report_period"]
    )


def sentiment_share(df: DataFrame, by: Sequence[str] = APP_KEY) -> DataFrame:
    """Compute each sentiment's count and unrounded percentage, including zero counts."""
    counts = label_counts(
        roll_up(df, by, SENTIMENT_MEASURES), SENTIMENT_MEASURES, "sentiment"
    )
    share = percent(col("review_count"), col("total"))
    return counts.withColumn("share_pct", share).drop("total")


def topic_share(df: DataFrame, by: Sequence[str] = APP_KEY) -> DataFrame:
    """Compute each topic's count and percentage of labelled reviews, rounded to two decimals."""
    counts = label_counts(roll_up(df, by, TOPIC_MEASURES), TOPIC_MEASURES, "topic")
    share = rounded_ratio(col("review_count") * 100, col("total"))
    return counts.withColumn("share_pct", share).drop("total")


def label_counts(
    totals: DataFrame, tallies: Mapping[str, str], label_column: str
) -> DataFrame:
    """Unpivot counts to one row per label, with `review_count` and the `total` across labels."""
    id_cols = [name for name in totals.columns if name not in tallies]
    total = sum_measures(tallies).alias("total")
    return totals.select(*id_cols, total, explode_label_counts(tallies, label_column))
