"""Extract the distinctive keywords of each complaint topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
)

from starsift.functions.labels import topic_counts
from starsift.functions.numbers import percent, to_wide_decimal
from starsift.functions.text import distinct_words
from starsift.operators.ranking import top_per_group
from starsift.reports.lists import labelled
from starsift.vocabulary import TOPICS


def topic_keywords(reviews: DataFrame, limit: int = 25) -> DataFrame:
    """Rank each topic's words by their share of its reviews minus their share in other topics."""
    labelled_reviews = labelled(reviews).filter(isnotnull("content_original"))
    counts_per_topic = topic_counts(col("topic")).alias("per_topic")
    topic_sizes = labelled_reviews.agg(counts_per_topic).first().per_topic
    count = col("review_count")
    topic_index = col("position")
    topic_size = lit(topic_sizes)[topic_index].cast("bigint")
    other_size = greatest(sum(topic_sizes) - topic_size, lit(1))
    other_count = sum(col("per_topic")[i] for i in range(len(TOPICS))) - count
    scored = (
        labelled_reviews.select(
            "topic", explode(distinct_words(col("content_original"))).alias("word")
        )
        .groupBy("word")
        .agg(counts_per_topic)
        .select("*", posexplode("per_topic").alias("position", "review_count"))
        .filter(count > 0)
        .select(
            lit(list(TOPICS))[topic_index].alias("topic"),
            "word",
            "review_count",
            percent(count, topic_size).alias("topic_pct"),
            percent(other_count, other_size).alias("other_pct"),
            # Cross-multiply the two shares instead of dividing, so ties are exact.
            (
                to_wide_decimal(count) * other_size
                - to_wide_decimal(other_count) * topic_size
            ).alias("lead"),
        )
    )
    ranked = top_per_group(scored, ["topic"], [desc("lead"), "word"], limit)
    return ranked.select(
        "topic", "row_no", "word", "review_count", "topic_pct", "other_pct"
    )
