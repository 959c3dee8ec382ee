"""Developer reply metrics: reply rates, reply delays and subsequent score changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    last_day,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    to_date,
    when,
)

from starsift.functions.dates import seconds_between
from starsift.functions.labels import label_sentiment
from starsift.functions.numbers import percent
from starsift.ingest.sightings import FEED_RECORD_ORDER, deduplicate_within_fetch
from starsift.operators.series import exact_median
from starsift.reports.tallies import filter_dated
from starsift.vocabulary import ALL, REVIEW_KEY

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def reply_delay() -> Column:
    """Return the reply delay in whole seconds, or null if negative or a timestamp is missing."""
    reviewed_at = col("reviewed_at")
    replied_at = col("replied_at")
    return when(replied_at >= reviewed_at, seconds_between(reviewed_at, replied_at))


def reply_report(reviews: DataFrame) -> DataFrame:
    """Compute the reply rate, exact median delay and max delay per app, month and sentiment."""
    key = ["app_id", "bucket", "sentiment"]
    delays = filter_dated(reviews).select(
        "app_id",
        last_day(to_date("reviewed_at")).alias("bucket"),
        label_sentiment(col("score")).alias("sentiment"),
        isnotnull("reply_content").alias("answered"),
        when(isnotnull("reply_content"), reply_delay()).alias("delay"),
    )
    counts = delays.groupBy(*key).agg(
        count("*").alias("review_count"),
        count_if("answered").alias("answered_count"),
        count("delay").alias("timed_count"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return counts.join(
        exact_median(delays, key, "delay", block_size=3600), key, "left"
    ).select(
        *key,
        "review_count",
        "answered_count",
        percent(col("answered_count"), col("review_count")).alias("answered_pct"),
        "timed_count",
        col("median").alias("median_delay_seconds"),
        "max_delay_seconds",
    )


def delay_quantiles(
    reviews: DataFrame, quantile_pcts: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate reply delay quantiles per app and overall (under the app id `*`).

    Each task keeps a small quantile sketch per app, so the raw delays are never shuffled.
    """
    delays = reviews.select("app_id", reply_delay().alias("delay"))
    fractions = [pct / 100 for pct in quantile_pcts]
    summaries = delays.rollup("app_id").agg(
        count("delay").alias("delay_count"),
        percentile_approx("delay", fractions, QUANTILE_ACCURACY).alias("delays"),
    )
    quantiles = explode(map_from_arrays(lit(list(quantile_pcts)), "delays"))
    return summaries.select(
        coalesce("app_id", lit(ALL)).alias("app_id"),
        "delay_count",
        quantiles.alias("quantile_pct", "delay_seconds"),
    ).select("app_id", "quantile_pct", "delay_count", "delay_seconds")


def score_changes(feed: DataFrame) -> DataFrame:
    """Summarize score changes between each review's first and last fetch, by reply status."""
    scored = feed.filter(isnotnull("score")).select(
        *REVIEW_KEY,
        *FEED_RECORD_ORDER,
        "score",
        isnotnull("reply_content").alias("has_reply"),
    )
    first_reply_fetch = F.min(when(col("has_reply"), col("fetched_at")))
    first_score = col("first_score")
    last_score = col("last_score")
    return (
        deduplicate_within_fetch(scored)
        .groupBy(*REVIEW_KEY)
        .agg(
            count("*").alias("sightings"),
            min_by("score", "fetched_at").alias("first_score"),
            max_by("score", "fetched_at").alias("last_score"),
            (first_reply_fetch < F.max("fetched_at"))
            .eqNullSafe(True)
            .alias("answered"),
        )
        .filter(col("sightings") > 1)
        .groupBy("app_id", "first_score", "answered")
        .agg(
            count("*").alias("review_count"),
            count_if(last_score > first_score).alias("raised_count"),
            count_if(last_score < first_score).alias("lowered_count"),
            count_if(last_score == first_score).alias("unchanged_count"),
            avg(last_score).alias("avg_last_score"),
        )
    )
