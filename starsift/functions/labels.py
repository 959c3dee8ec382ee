"""Sentiment and topic labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    count_if,
    element_at,
    lit,
    when,
)

from starsift.vocabulary import MAX_SCORE, MIN_SCORE, NEUTRAL_SCORE, SENTIMENTS, TOPICS


def label_sentiment(score: Column) -> Column:
    """Return Positive above the neutral score, Neutral at it, and Negative if below or null."""
    positive, neutral, negative = SENTIMENTS
    return (
        when(score > NEUTRAL_SCORE, positive)
        .when(score == NEUTRAL_SCORE, neutral)
        .otherwise(negative)
    )


def is_low_score(score: Column) -> Column:
    """Return whether the score is neutral or lower. These reviews get a translation and a topic."""
    return score <= NEUTRAL_SCORE


def is_valid_score(score: Column) -> Column:
    """Return whether the score is non-null and within the star rating range."""
    return score.isNotNull() & score.between(MIN_SCORE, MAX_SCORE)


def is_known_topic(topic: Column) -> Column:
    """Return whether the value exactly matches a topic label."""
    return topic.isin(*TOPICS)


def known_topic(topic: Column) -> Column:
    """Return the value if it is a topic label, otherwise null."""
    return when(is_known_topic(topic), topic)


def topic_order(topic: Column) -> Column:
    """Return the label's 1-based position in `TOPICS`, for breaking ties."""
    return array_position(lit(list(TOPICS)), topic)


def extract_topic(reply: Column, ignore_case: bool = False) -> Column:
    """Return the first label in `TOPICS` order that occurs anywhere in the reply, or null."""

    def contains_label(label: str) -> Column:
        return (
            reply.rlike(rf"(?i)\Q{label}\E") if ignore_case else reply.contains(label)
        )

    return coalesce(*[when(contains_label(label), label) for label in TOPICS])


def normalize_topic(reply: Column) -> Column:
    """Extract the topic from a model reply, falling back to the raw reply for inspection."""
    return coalesce(extract_topic(reply), reply)


def topic_counts(topic: Column) -> Column:
    """Aggregate a group into an array of row counts per topic, in `TOPICS` order."""
    return array(*[count_if(topic == label) for label in TOPICS])


def most_frequent_topic(counts: Column) -> Column:
    """Return the most frequent topic in a `topic_counts` array, or null if all counts are 0."""
    max_count = array_max(counts)
    position = array_position(counts, max_count).cast("int")
    return when(max_count > 0, element_at(lit(list(TOPICS)), position))
