"""Count and sum measures used by the reports.

All measures are additive, so a report section returns the same result from raw reviews, daily
aggregates or a persisted rollup.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, try_divide, when, zeroifnull

from starsift.functions.dates import closing_day
from starsift.functions.labels import label_sentiment
from starsift.vocabulary import SENTIMENTS, TOPICS

SCORE_MEASURES = ["review_count", "scored_count", "score_sum"]
TREND_MEASURES = ["text_count", "scored_count", "score_sum"]

# Map each per-label count measure to the label it counts.
SENTIMENT_MEASURES = {f"{label.lower()}_count": label for label in SENTIMENTS}
TOPIC_MEASURES = {f"{label.lower().replace(' ', '_')}_count": label for label in TOPICS}

RATING_MEASURES = [*SCORE_MEASURES, *SENTIMENT_MEASURES]
ALL_MEASURES = [*RATING_MEASURES, "text_count", *TOPIC_MEASURES]

# The finest grain needed to filter by report range.
DAY_KEY = ["app_id", "review_date", "closing_day"]


def filter_dated(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null `reviewed_at` and add `review_date`."""
    timestamp = col("reviewed_at")
    return reviews.filter(timestamp.isNotNull()).withColumn(
        "review_date", to_date(timestamp)
    )


def with_day_key(reviews: DataFrame) -> DataFrame:
    """Drop undated reviews and add the date columns of `DAY_KEY`."""
    return filter_dated(reviews).withColumn(
        "closing_day", closing_day(col("reviewed_at"))
    )


def measure_expr(measure: str) -> Column:
    """Return the expression for a single review's contribution to the given measure."""
    if measure in SENTIMENT_MEASURES:
        return _indicator(label_sentiment(col("score")) == SENTIMENT_MEASURES[measure])
    if measure in TOPIC_MEASURES:
        return _indicator(col("topic") == TOPIC_MEASURES[measure])
    match measure:
        case "review_count":
            return lit(1)
        case "text_count":
            return _indicator(col("content_original").isNotNull())
        case "scored_count":
            return _indicator(col("score").isNotNull())
        case "score_sum":
            return zeroifnull("score").cast("bigint")
    raise ValueError(f"{measure!r} is not one of {ALL_MEASURES}.")


def roll_up(
    df: DataFrame, by: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Sum the given measures per group, from raw reviews or finer-grained aggregates."""

    def aggregate_measure(name: str) -> Column:
        return F.sum(name if name in df.columns else measure_expr(name)).alias(name)

    return df.groupBy(*by).agg(*map(aggregate_measure, measures))


def daily_aggregates(reviews: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Aggregate the given measures by `DAY_KEY`, excluding undated reviews."""
    return roll_up(with_day_key(reviews), DAY_KEY, measures)


def mean_score() -> Column:
    """Compute the unrounded mean score from aggregated measures, or null if there are no scores."""
    return try_divide("score_sum", "scored_count")


def sum_measures(measures: Iterable[str]) -> Column:
    """Return the row-wise sum of the given measure columns."""
    return expr(" + ".join(measures))


def explode_label_counts(measures: Mapping[str, str], label_column: str) -> Column:
    """Build a generator that unpivots to one row per label, with its count in `review_count`."""
    stack_args = ", ".join(f"'{label}', {name}" for name, label in measures.items())
    return expr(f"stack({len(measures)}, {stack_args})").alias(
        label_column, "review_count"
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
