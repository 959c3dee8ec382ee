"""Quality checks for model-assigned topic labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    count,
    count_distinct,
    isnotnull,
    least,
    lit,
    size,
    xxhash64,
)

from starsift.functions.labels import (
    is_known_topic,
    most_frequent_topic,
    extract_topic,
    topic_counts,
)
from starsift.functions.numbers import percent
from starsift.functions.text import text_key
from starsift.operators.ranking import last_per_key, top_per_group
from starsift.reports.lists import APP_TOPIC_KEY, labelled
from starsift.vocabulary import REVIEW_KEY

# Enriching a review requires at least one translation call and one topic classification call.
CALLS_PER_REVIEW = 2


def unrecognized_topics(reviews: DataFrame) -> DataFrame:
    """Summarize raw model responses stored as topics and suggest a known topic for each.

    These values do not appear in any topic table.
    """
    with_topic = reviews.filter(isnotnull("topic"))
    total_count = with_topic.agg(count("*")).scalar()
    return (
        with_topic.filter(~is_known_topic(col("topic")))
        .groupBy(col("topic").alias("raw_topic"))
        .agg(
            count("*").alias("review_count"),
            count_distinct("app_id").alias("app_count"),
            F.min("reviewed_at").alias("first_at"),
            F.max("reviewed_at").alias("last_at"),
        )
        .withColumn("share_pct", percent(col("review_count"), total_count))
        .withColumn(
            "suggested_topic", extract_topic(col("raw_topic"), ignore_case=True)
        )
    )


def label_consistency(reviews: DataFrame) -> DataFrame:
    """Compute label agreement and avoidable model calls for texts shared by multiple reviews."""
    with_text = labelled(reviews).filter(isnotnull("content_original"))
    keyed = with_text.select(
        *REVIEW_KEY,
        "storage_id",
        "topic",
        text_key(col("content_original")).alias("text_key"),
    )
    review_count = col("review_count")
    counts_per_topic = col("per_topic")
    return (
        last_per_key(keyed, REVIEW_KEY, ["storage_id"])
        .filter(col("text_key") != "")
        .groupBy("text_key")
        .agg(
            count("*").alias("review_count"),
            topic_counts(col("topic")).alias("per_topic"),
        )
        .filter(review_count > 1)
        .select(
            "text_key",
            "review_count",
            size(array_remove(counts_per_topic, 0)).alias("topic_count"),
            most_frequent_topic(counts_per_topic).alias("main_topic"),
            percent(array_max(counts_per_topic), review_count).alias("agreement_pct"),
            ((review_count - 1) * CALLS_PER_REVIEW).alias("avoidable_calls"),
        )
    )


def audit_sample(reviews: DataFrame, seed: int, sample_size: int = 10) -> DataFrame:
    """Return a stratified sample of up to `sample_size` rows per app and topic, with weights.

    Rows are ordered by a seeded hash of `storage_id`, so the sample is deterministic for a given
    seed regardless of input order or partitioning.
    """
    population = labelled(reviews).select(
        *APP_TOPIC_KEY, "storage_id", col("content_original").alias("review_text")
    )
    strata = population.groupBy(*APP_TOPIC_KEY).agg(count("*").alias("stratum_rows"))
    hash_order = [xxhash64(lit(seed).cast("bigint"), "storage_id"), "storage_id"]
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return (
        top_per_group(population, APP_TOPIC_KEY, hash_order, sample_size)
        .join(strata, APP_TOPIC_KEY)
        .select(
            *APP_TOPIC_KEY,
            col("row_no").alias("draw_no"),
            "storage_id",
            "review_text",
            "stratum_rows",
            weight.alias("sample_weight"),
        )
    )
