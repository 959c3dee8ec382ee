"""Discover recurring themes in uncategorized complaints, which match none of the named topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    reverse,
    split,
    struct,
    when,
)

from starsift.functions.labels import is_known_topic
from starsift.functions.numbers import percent
from starsift.functions.text import phrase, word_ngrams, words
from starsift.operators.joins import Lookup
from starsift.operators.lineage import materialize, save_with_metrics
from starsift.vocabulary import CATCH_ALL_TOPIC

# Minimum lift for an anchor word: its share of distinct uncategorized texts divided by its share
# of distinct texts with a named topic.
MIN_LIFT = 3.0

# A complaint counts as a statement about a word if at least this many words follow it.
STATEMENT_WORDS = 2


def discover_subtopics(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Assign a theme, where possible, to each complaint whose topic is Others or unrecognised.

    Each theme has an anchor word that is frequent in these complaints and rare in the named topics.
    A complaint is assigned to the first anchor it mentions, since reviewers name the subject before
    the problem. Words that only appear after another anchor therefore get no theme. A theme is
    named after the bigram containing its anchor that a majority of its complaints use, or else
    after the anchor itself. Complaints without a theme get nulls.

    Generic opinions also recur, but only as fixed phrases. To exclude them, an anchor must be the
    first candidate in at least `min_reviews` distinct texts of any length, or in as many complaints
    that make a statement about it. Both are absolute counts, so more complaints cannot lower them.
    """
    topic = col("topic")
    is_uncategorized = col("is_leftover")
    complaints = reviews.filter(topic.isNotNull()).select(
        "storage_id",
        "app_id",
        topic.alias("stored_topic"),
        ((topic == CATCH_ALL_TOPIC) | ~is_known_topic(topic)).alias("is_leftover"),
        words(col("content_original")).alias("words"),
    )
    complaints, metrics = save_with_metrics(
        materialize, complaints, count=count_if(is_uncategorized)
    )
    uncategorized = complaints.filter(is_uncategorized)
    mentions = _first_mentions(
        uncategorized, _find_anchor_words(complaints, min_reviews)
    ).drop("words_after")
    with_anchors = materialize(uncategorized.join(mentions, "storage_id", "left"))
    themes = Lookup(_summarize_themes(with_anchors))
    return themes.join(with_anchors, ["anchor_word"], "left").select(
        "storage_id",
        "app_id",
        "stored_topic",
        "anchor_word",
        "theme_name",
        "theme_reviews",
        percent(col("theme_reviews"), lit(metrics["count"])).alias("theme_share_pct"),
    )


def _find_anchor_words(complaints: DataFrame, min_reviews: int) -> DataFrame:
    """Return each `word` that is distinctive of uncategorized complaints and used as a subject."""
    is_uncategorized = col("is_leftover")
    copy_count = col("copies")
    distinct_texts = complaints.groupBy(is_uncategorized, "words").agg(
        F.min("storage_id").alias("storage_id"), count("*").alias("copies")
    )
    # Count only statements in each class, so many short, generic opinions cannot dilute a theme.
    is_statement = array_size("words") > STATEMENT_WORDS
    count_exprs = {
        "leftover": count_if(is_statement & is_uncategorized),
        "named": count_if(is_statement & ~is_uncategorized),
    }
    distinct_texts, statement_counts = save_with_metrics(
        materialize, distinct_texts, **count_exprs
    )
    min_ratio = (
        MIN_LIFT * statement_counts["leftover"] / (statement_counts["named"] or 1)
    )
    is_frequent = F.sum(when(is_uncategorized, copy_count)) >= min_reviews
    meets_min_lift = count_if(is_uncategorized) >= min_ratio * count_if(
        ~is_uncategorized
    )
    candidates = (
        distinct_texts.withColumn("word", explode(array_distinct("words")))
        .groupBy("word")
        .agg((is_frequent & meets_min_lift).alias("is_typical"))
        .filter("is_typical")
    )
    statement_mentions = F.sum(when(col("words_after") >= STATEMENT_WORDS, copy_count))
    return (
        _first_mentions(distinct_texts.filter(is_uncategorized), candidates, "copies")
        .groupBy(col("anchor_word").alias("word"))
        .agg(
            (greatest(count("*"), statement_mentions) >= min_reviews).alias(
                "is_subject"
            )
        )
        .filter("is_subject")
    )


def _first_mentions(
    complaints: DataFrame, candidates: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each complaint's first candidate word, if any, as `anchor_word` with `words_after`."""
    words_after = col("words_after")
    return (
        complaints.select("storage_id", *extra_cols, posexplode(reverse("words")))
        .toDF("storage_id", *extra_cols, "words_after", "word")
        .transform(Lookup(candidates.select("word")).join, ["word"])
        .groupBy("storage_id", *extra_cols)
        .agg(
            max_by("word", words_after).alias("anchor_word"),
            F.max(words_after).alias("words_after"),
        )
    )


def _summarize_themes(complaints: DataFrame) -> DataFrame:
    """Return the theme name and review count for each anchor word."""
    anchor = col("anchor_word")
    theme_size = col("theme_reviews")
    anchored = complaints.filter(anchor.isNotNull())
    top_bigrams = (
        anchored.withColumn(
            "run", explode(array_distinct(word_ngrams(col("words"), 2)))
        )
        .withColumn("pair", phrase(col("run"), 2))
        .filter(array_contains(split("pair", " "), anchor))
        .groupBy(anchor, "pair")
        .count()
        .groupBy(anchor)
        .agg(F.max(struct("count", "pair")).alias("best"))
    )
    theme_name = when(col("best.count") * 2 > theme_size, col("best.pair")).otherwise(
        anchor
    )
    return (
        anchored.groupBy(anchor)
        .agg(count("*").alias("theme_reviews"))
        .join(top_bigrams, "anchor_word", "left")
        .select(anchor, theme_name.alias("theme_name"), theme_size)
    )
