"""Reuse of stored translations and topics to avoid redundant model calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, when

from starsift.enrichment.enrich import enrich
from starsift.enrichment.model import Model
from starsift.functions.labels import (
    is_known_topic,
    is_low_score,
    most_frequent_topic,
    topic_counts,
)
from starsift.functions.text import is_valid_translation, text_key
from starsift.operators.joins import Lookup, distinct_keys
from starsift.operators.lineage import checkpoint
from starsift.vocabulary import UNTRANSLATABLE


def enrich_with_reuse(reviews: DataFrame, stored: DataFrame, model: Model) -> DataFrame:
    """Like `enrich`, but reuse valid stored replies for low-score reviews with matching text.

    Texts are matched after normalizing case and whitespace. The latest translation and the most
    frequent topic among the matching stored rows are used. The `reused` column flags these reviews.
    """
    join_key = text_key(col("content_original"))
    translation = col("content_english")
    keyed_reviews = checkpoint(
        reviews.withColumn("text_key", when(is_low_score(col("score")), join_key))
    )
    is_translated = is_valid_translation(translation) & ~translation.contains(
        UNTRANSLATABLE
    )
    reusable = stored.filter(is_translated & is_known_topic(col("topic"))).withColumn(
        "text_key", join_key
    )
    stored_replies = (
        distinct_keys(keyed_reviews, ["text_key"])
        .join(reusable, ["text_key"], "left_semi")
        .groupBy("text_key")
        .agg(
            max_by(translation, "storage_id").alias("known_english"),
            most_frequent_topic(topic_counts(col("topic"))).alias("known_topic"),
        )
    )
    joined = Lookup(stored_replies).join(keyed_reviews, ["text_key"], "left")
    joined = joined.select(*reviews.columns, "known_english", "known_topic")
    return (
        enrich(joined, model, skip=isnotnull("known_topic"))
        .withColumn("content_english", coalesce("known_english", translation))
        .withColumn("topic", coalesce("known_topic", "topic"))
        .withColumn("reused", isnotnull("known_topic"))
        .drop("known_english", "known_topic")
    )
