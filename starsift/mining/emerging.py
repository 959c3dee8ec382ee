"""Detect new and trending words in each app's complaints by week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    row_number,
    to_date,
    unix_date,
    zeroifnull,
)

from starsift.functions.dates import date_bucket
from starsift.functions.labels import is_low_score
from starsift.functions.numbers import to_wide_decimal
from starsift.functions.text import distinct_words
from starsift.operators.joins import Lookup
from starsift.operators.lineage import materialize
from starsift.operators.ranking import last_per_key
from starsift.vocabulary import REVIEW_KEY


def emerging_terms(
    reviews: DataFrame, base_weeks: int = 12, min_count: int = 3, min_lift: int = 3
) -> DataFrame:
    """Return words that reach both `min_count` complaints and `min_lift`, per app and week.

    Reviews are deduplicated to their latest stored version with a low score, a timestamp and text.
    Lift is a word's share of the week's complaints divided by its share in the preceding
    `base_weeks`, with add-one smoothing on both baseline counts. `is_new` marks the word's first
    week in the app's complaints. Windows run over weekly aggregates, so frequent words cause no
    skew.
    """
    text = col("content_original")
    week = date_bucket(to_date("reviewed_at"), "week")
    is_eligible = (
        is_low_score(col("score")) & isnotnull("reviewed_at") & text.isNotNull()
    )
    eligible = reviews.filter(is_eligible).select(
        *REVIEW_KEY, "storage_id", week.alias("bucket"), text
    )
    latest = last_per_key(eligible, REVIEW_KEY, ["storage_id"])
    complaints = materialize(
        latest.select("app_id", "bucket", distinct_words(text).alias("words"))
    )

    def count_with_baseline(df: DataFrame, by: list[str], suffix: str) -> DataFrame:
        week_window = Window.partitionBy(*by).orderBy(unix_date("bucket"))
        baseline = F.sum("count").over(week_window.rangeBetween(-7 * base_weeks, -1))
        return (
            df.groupBy(*by, "bucket")
            .count()
            .withColumn(f"base_{suffix}", zeroifnull(baseline))
            .withColumn("is_new", row_number().over(week_window) == 1)
            .withColumnRenamed("count", f"week_{suffix}")
        )

    totals = Lookup(count_with_baseline(complaints, ["app_id"], "total").drop("is_new"))
    word_counts = count_with_baseline(
        complaints.withColumn("word", explode("words")), ["app_id", "word"], "count"
    )
    metric_cols = ["week_count", "week_total", "base_count", "base_total"]
    count, total, base_count, base_total = map(col, metric_cols)
    lift = (count / total) / ((base_count + 1) / (base_total + 1))
    return (
        totals.join(word_counts.filter(count >= min_count), ["app_id", "bucket"])
        .filter(
            to_wide_decimal(count) * to_wide_decimal(base_total + 1)
            >= to_wide_decimal(min_lift * total) * to_wide_decimal(base_count + 1)
        )
        .select("app_id", "bucket", "word", *metric_cols, lift.alias("lift"), "is_new")
    )
