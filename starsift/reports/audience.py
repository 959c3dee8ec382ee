"""Approximate distinct reviewer counts using mergeable theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_format,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    xxhash64,
)

from starsift.reports.tallies import filter_dated
from starsift.vocabulary import ALL

# A sketch retains roughly the 2**14 smallest name hashes. Counts are exact up to that cardinality
# and have a standard error of 0.8% above it.
SKETCH_SIZE_LOG2 = 14


def build_name_sketches(reviews: DataFrame) -> DataFrame:
    """Count reviews with a user name and build a theta sketch of the names, per app and month."""
    month = trunc(to_date("reviewed_at"), "month")
    # Hash the names first because sketches ignore empty strings, which are valid names.
    sketch = theta_sketch_agg(xxhash64("user_name"), SKETCH_SIZE_LOG2)
    return (
        filter_dated(reviews)
        .filter(isnotnull("user_name"))
        .groupBy("app_id", month.alias("review_month"))
        .agg(count("*").alias("review_count"), sketch.alias("names"))
        .withColumn("review_month", date_format("review_month", "yyyy-MM"))
    )


def estimate_distinct_names(sketches: DataFrame) -> DataFrame:
    """Estimate distinct names per app and month, per app, per month and overall (marked `*`).

    A sketch union depends only on the set of names, so input order and duplicates have no effect.
    """
    estimate = theta_sketch_estimate(theta_union_agg("names", SKETCH_SIZE_LOG2))
    return (
        sketches.cube("app_id", "review_month")
        .agg(
            F.sum("review_count").alias("review_count"),
            estimate.alias("reviewer_estimate"),
        )
        .fillna(ALL, ["app_id", "review_month"])
    )
