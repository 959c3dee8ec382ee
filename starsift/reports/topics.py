"""Complaint topic analysis: trends, spike detection and rating impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    unix_date,
)

from starsift.functions.labels import known_topic, topic_order
from starsift.functions.numbers import percent, ratio_order, to_wide_decimal
from starsift.operators.series import with_growth
from starsift.reports.lists import APP_TOPIC_KEY, labelled
from starsift.reports.sections import aggregate_by_period, label_counts
from starsift.reports.tallies import (
    SCORE_MEASURES,
    TOPIC_MEASURES,
    filter_dated,
    mean_score,
    roll_up,
)


def topic_trend(reviews: DataFrame, period: str = "week") -> DataFrame:
    """Compute each topic's count, share and growth per app and bucket, filling calendar gaps."""
    return (
        aggregate_by_period(labelled(filter_dated(reviews)), period, TOPIC_MEASURES)
        .transform(label_counts, TOPIC_MEASURES, "topic")
        .withColumn("share_pct", percent(col("review_count"), col("total")))
        .drop("total")
        .transform(with_growth, APP_TOPIC_KEY, {"count_growth": "review_count"})
    )


def complaint_spikes(
    reviews: DataFrame, baseline_days: int = 30, deviations: int = 3, min_count: int = 5
) -> DataFrame:
    """Flag spikes in daily complaint counts per app and topic against a trailing baseline.

    A day is a spike if it has at least `min_count` complaints, is more than `deviations` standard
    deviations above the baseline mean, and the app has enough history for a full baseline.
    Baseline days with no rows count as 0.
    """
    count = col("review_count")
    day = unix_date("review_date")
    baseline = (
        Window.partitionBy(*APP_TOPIC_KEY).orderBy(day).rangeBetween(-baseline_days, -1)
    )
    total = coalesce(F.sum(count).over(baseline), lit(0))
    sum_sq = coalesce(
        F.sum(to_wide_decimal(count) * to_wide_decimal(count)).over(baseline), lit(0)
    )
    # Scale the difference from the mean by the baseline length, and the variance by its square,
    # to keep the comparison in integer arithmetic.
    scaled_diff = to_wide_decimal(count * baseline_days - total)
    scaled_variance = sum_sq * baseline_days - to_wide_decimal(total) * to_wide_decimal(
        total
    )
    has_baseline = day - F.min(day).over(Window.partitionBy("app_id")) >= baseline_days
    is_outlier = (scaled_diff > 0) & (
        scaled_diff * scaled_diff > scaled_variance * deviations**2
    )
    return (
        roll_up(
            labelled(filter_dated(reviews)),
            [*APP_TOPIC_KEY, "review_date"],
            ["review_count"],
        )
        .repartition("app_id")
        .select(
            *APP_TOPIC_KEY,
            "review_date",
            "review_count",
            (total / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            ((count >= min_count) & is_outlier & has_baseline).alias("is_spike"),
        )
    )


def topic_rating_impact(reviews: DataFrame) -> DataFrame:
    """Compute app ratings with and without each topic, ranking the most negative impact first."""
    scored = reviews.filter(isnotnull("score"))
    by_app = Window.partitionBy("app_id")
    app_sum = col("app_sum")
    app_count = col("app_count")
    other_sum = app_sum - col("score_sum")
    other_count = app_count - col("scored_count")
    by_impact = by_app.orderBy(
        ratio_order(other_sum, other_count).desc_nulls_last(), topic_order(col("topic"))
    )
    return (
        roll_up(
            scored, ["app_id", known_topic(col("topic")).alias("topic")], SCORE_MEASURES
        )
        .withColumns(
            {
                "app_sum": F.sum("score_sum").over(by_app),
                "app_count": F.sum("scored_count").over(by_app),
            }
        )
        .filter(isnotnull("topic"))
        .select(
            *APP_TOPIC_KEY,
            "review_count",
            mean_score().alias("topic_rating"),
            (app_sum / app_count).alias("app_rating"),
            try_divide(other_sum, other_count).alias("rating_without"),
            row_number().over(by_impact).alias("drag_rank"),
        )
    )
