"""Batch processing of saved report requests.

Only the requested apps and dates are read, and they are aggregated by day once. Range totals are
the difference between two cumulative sums, and charts join to the daily aggregates on app and
month. This avoids duplicating reviews per request or joining a request to its app's full history.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from starsift.functions.dates import END_SLACK_DAYS, default_start, month_number
from starsift.functions.labels import is_low_score, known_topic
from starsift.operators.joins import Lookup, skew_join, union_all
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.reports import sections
from starsift.reports.lists import localize_tables, topic_tables
from starsift.reports.tallies import (
    DAY_KEY,
    RATING_MEASURES,
    SENTIMENT_MEASURES,
    TOPIC_MEASURES,
    TREND_MEASURES,
    daily_aggregates,
    roll_up,
    sum_measures,
    with_day_key,
)
from starsift.sources.store import filter_by_date_range
from starsift.vocabulary import MAX_SCORE, TOPICS

# Review segments that a rating change is attributed to.
SEGMENTS = ("Positive", *TOPICS, "Unlabelled")

_REQUEST_KEY = ["request_id", "report_period"]


def resolve_ranges(
    requests: DataFrame, end_slack_days: int = END_SLACK_DAYS
) -> DataFrame:
    """Add `range_start` and `range_end`, applying defaults, and the inclusive bound `last_day`.

    The other functions in this module expect requests resolved by this function.
    """
    start = default_start(col("requested_on"), col("report_period"))
    end = coalesce("end_date", "requested_on")
    return requests.withColumns(
        {
            "range_start": coalesce("start_date", start),
            "range_end": end,
            "last_day": date_add(end, end_slack_days),
        }
    )


def is_covered() -> Column:
    """Check whether a daily aggregate falls between `range_start` and 23:59:59 on `last_day`."""
    within_end = col("closing_day") <= col("last_day")
    return (col("review_date") >= col("range_start")) & within_end


def join_daily_aggregates(
    requests: DataFrame, reviews: DataFrame, measures: Iterable[str]
) -> DataFrame:
    """Join each request to the daily aggregates for its app and date range."""
    daily = daily_aggregates(reviews, measures).withColumn(
        "month", month_number(col("review_date"))
    )
    daily, bounds = save_with_metrics(
        checkpoint, daily, first=F.min("month"), last=F.max("month")
    )
    first = greatest(month_number(col("range_start")), lit(bounds["first"] or 0))
    last = least(month_number(col("last_day")), lit(bounds["last"] or 0))
    months = requests.withColumn(
        "month", explode(when(first <= last, sequence(first, last)))
    )
    return months.join(daily, ["app_id", "month"]).filter(is_covered())


def range_totals(ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Sum the daily aggregates within each distinct range, returning zeros for empty ranges.

    Range endpoints are added to the app's timeline as empty rows to look up the cumulative sums.
    """
    measures = [name for name in daily.columns if name not in DAY_KEY]
    # Each day has two timeline steps: up to 23:59:59, and the remaining fraction of a second.
    steps = daily.withColumn(
        "step", unix_date("review_date") + unix_date("closing_day")
    )
    start_exclusive = 2 * unix_date("range_start") - 1
    end_inclusive = greatest(2 * unix_date("last_day"), start_exclusive)
    step_by_sign = create_map(lit(-1), start_exclusive, lit(1), end_inclusive)
    endpoints = ranges.select("*", explode(step_by_sign).alias("sign", "step"))

    key = ["app_id", "step"]
    window = Window.partitionBy("app_id").orderBy("step")
    timeline = roll_up(union_all([steps, endpoints.select(*key)]), key, measures)
    cumulative = timeline.select(
        *key, *[F.sum(name).over(window).alias(name) for name in measures]
    )
    totals = [
        zeroifnull(F.sum(col("sign") * col(name))).alias(name) for name in measures
    ]
    return skew_join(endpoints, cumulative, key).groupBy(*ranges.columns).agg(*totals)


def score_cards(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each request's range, summary metrics and sentiment counts, even for empty ranges."""
    return _totals(requests, reviews, RATING_MEASURES).select(
        "request_id",
        "app_id",
        "range_start",
        "range_end",
        col("review_count").alias("total_reviews"),
        sections.average_rating(),
        *SENTIMENT_MEASURES,
    )


def rating_trends(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each request's rating trend, bucketed by its report period."""
    daily = join_daily_aggregates(
        requests, _filter_requested_reviews(requests, reviews), TREND_MEASURES
    )
    trend = sections.rating_trend(daily, col("report_period"), _REQUEST_KEY)
    return trend.drop("report_period")


def sentiment_trends(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each request's sentiment trend, bucketed by its report period."""
    daily = join_daily_aggregates(
        requests, _filter_requested_reviews(requests, reviews), SENTIMENT_MEASURES
    )
    trend = sections.sentiment_trend(daily, col("report_period"), _REQUEST_KEY)
    return trend.drop("report_period")


def topic_shares(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the six percentages for each request's topic table headers, even for empty ranges."""
    return sections.topic_share(
        _totals(requests, reviews, TOPIC_MEASURES), ["request_id"]
    )


def topic_reviews(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build each request's topic tables using its language and row limit."""
    reviews = _filter_requested_reviews(requests, reviews)
    daily = join_daily_aggregates(requests, reviews, TOPIC_MEASURES)
    tables = topic_tables(
        reviews, daily, ["request_id", "report_language"], col("row_limit")
    )
    return localize_tables(tables, ["request_id"], col("report_language"))


def rating_drivers(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attribute the rating change from the preceding range of equal length to the `SEGMENTS`.

    Ranges cover whole days, with no slack after the end date. A segment's loss is its total score
    shortfall from `MAX_SCORE`, divided by the number of scored reviews in the range. The segment
    effects sum to the overall rating change.
    """
    start = col("range_start")
    end = col("range_end")
    score = col("score")
    periods = stack(
        lit(2),
        *(lit("current"), start, end),
        *(lit("previous"), start - (datediff(end, start) + 1), start - 1),
    )
    ranges = requests.select(
        "request_id", "app_id", periods.alias("side", "range_start", "last_day")
    )

    complaint_topic = coalesce(known_topic(col("topic")), lit(SEGMENTS[-1]))
    segment = when(is_low_score(score), complaint_topic).otherwise(SEGMENTS[0])
    counts, losses = (
        [f"{prefix}_{i}" for i in range(len(SEGMENTS))] for prefix in ("count", "loss")
    )
    shortfalls = [
        when(segment == name, MAX_SCORE - score.cast("long")) for name in SEGMENTS
    ]
    daily = (
        with_day_key(_filter_requested_reviews(ranges, reviews))
        .withColumn("closing_day", col("review_date"))
        .groupBy(*DAY_KEY)
        .agg(*map(count, shortfalls), *map(F.sum, shortfalls))
        .toDF(*DAY_KEY, *counts, *losses)
    )

    def avg_per_review(stars: Column) -> Column:
        return try_divide(stars, sum_measures(counts))

    def get_metric(side: str, metric: str) -> Column:
        return F.max(when(col("side") == side, col(metric)))

    rows = zip(
        map(lit, SEGMENTS), map(col, counts), map(avg_per_review, map(col, losses))
    )
    unpivoted = stack(lit(len(SEGMENTS)), *[expr for row in rows for expr in row])
    rating = avg_per_review(
        MAX_SCORE * sum_measures(counts) - sum_measures(losses)
    ).alias("rating")
    metrics = [
        (side, metric)
        for metric in ("count", "rating")
        for side in ("current", "previous")
    ]
    return (
        range_totals(ranges, daily)
        .select(
            "request_id", "side", rating, unpivoted.alias("segment", "count", "loss")
        )
        .groupBy("request_id", "segment")
        .agg(
            *[
                get_metric(side, metric).alias(f"{side}_{metric}")
                for side, metric in metrics
            ],
            (get_metric("previous", "loss") - get_metric("current", "loss")).alias(
                "rating_effect"
            ),
        )
    )


def _totals(
    requests: DataFrame, reviews: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return range_totals(
        requests,
        daily_aggregates(_filter_requested_reviews(requests, reviews), measures),
    )


def _filter_requested_reviews(ranges: DataFrame, reviews: DataFrame) -> DataFrame:
    """Filter to the requested apps, from the earliest start to a day past the latest `last_day`."""
    first = F.min(unix_date("range_start"))
    last = F.max(unix_date("last_day"))
    app_ranges = ranges.groupBy("app_id").agg(
        first.alias("first"), (last + 1).alias("last")
    )
    apps = Lookup(
        app_ranges, first=zeroifnull(F.min("first")), last=zeroifnull(F.max("last"))
    )
    bounds = (
        date_add(lit(date(1970, 1, 1)), apps.measured[key]) for key in ("first", "last")
    )
    return apps.join(filter_by_date_range(reviews, *bounds), ["app_id"], "left_semi")
