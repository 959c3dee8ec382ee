"""Review-level listings for display in reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    least,
    lit,
    when,
    zeroifnull,
)

from starsift.functions.dates import END_SLACK_DAYS
from starsift.functions.labels import is_known_topic, label_sentiment
from starsift.functions.numbers import percent
from starsift.functions.text import clean_translation
from starsift.operators.joins import Lookup
from starsift.operators.lineage import checkpoint
from starsift.operators.ranking import (
    last_per_key,
    newest_first,
    newest_per_group,
    number_newest_first,
    top_per_group,
)
from starsift.reports.tallies import (
    DAY_KEY,
    TOPIC_MEASURES,
    daily_aggregates,
    explode_label_counts,
    with_day_key,
)
from starsift.sources.store import filter_by_date_range
from starsift.vocabulary import LANGUAGES, REVIEW_KEY, TOPICS

# Number of reviews requested per daily fetch, and the default row limit for a topic table.
FETCH_SIZE = 5000
DEFAULT_ROW_LIMIT = 100

# Every topic table is capped at the largest review count among these topics.
LIMITING_TOPICS = TOPICS[:4]

APP_TOPIC_KEY = ["app_id", "topic"]


def labelled(reviews: DataFrame) -> DataFrame:
    """Filter to reviews whose topic exactly matches a known label."""
    return reviews.filter(is_known_topic(col("topic")))


def filter_report_range(
    reviews: DataFrame,
    start: date | Column,
    end: date,
    end_slack_days: int = END_SLACK_DAYS,
) -> DataFrame:
    """Filter to reviews from `start` to `end`, by default including the day after `end`."""
    return filter_by_date_range(reviews, start, end + timedelta(days=end_slack_days))


def text_for_language(language: Column) -> Column:
    """Select the original text or its cleaned translation, with no fallback between them."""
    english = clean_translation(col("content_english"))
    return when(language == LANGUAGES[0], col("content_original")).otherwise(english)


def review_rows(
    reviews: DataFrame,
    start: date,
    end: date,
    sentiment: str | None = None,
    topic: str | None = None,
    end_slack_days: int = END_SLACK_DAYS,
) -> DataFrame:
    """Return reviews in the report range, cleaned for display and numbered newest first per app.

    `sentiment` and `topic` each optionally filter to a single label.
    """
    filtered = filter_report_range(reviews, start, end, end_slack_days)
    filtered = filtered.withColumn("sentiment", label_sentiment(col("score")))
    for column, label in (("sentiment", sentiment), ("topic", topic)):
        if label is not None:
            filtered = filtered.filter(col(column) == label)
    numbered = number_newest_first(filtered, ["app_id"])
    return numbered.withColumn(
        "content_english", clean_translation(col("content_english"))
    )


def newest_reviews(reviews: DataFrame, limit: int = FETCH_SIZE) -> DataFrame:
    """Return the latest reviews per app. Use a small `limit` to preview the store."""
    output_cols = ["storage_id", "review_id", "reviewed_at", "score"]
    df = reviews.select(
        "app_id", *output_cols, col("content_original").alias("review_text")
    )
    latest = newest_per_group(df, ["app_id"], limit)
    return latest.select("app_id", "row_no", *output_cols, "review_text")


def topic_tables(
    reviews: DataFrame,
    daily_totals: DataFrame,
    by: Sequence[str],
    row_limit: Column,
    limiting_topics: Sequence[str] = LIMITING_TOPICS,
) -> DataFrame:
    """Return the latest reviews per topic for multiple reports at once.

    `daily_totals` holds the daily aggregates in each report's range, and `by` identifies the
    report. A null `row_limit` uses the default. The output contains the review columns, `by`,
    `row_no`, `max_rows` (the largest count among the limiting topics) and `shown_rows` (the
    effective limit).

    The aggregates determine which days contribute to a table and their row offsets. Only reviews
    from those days are ranked, once each and up to the highest row number needed, regardless of
    how many reports share them.
    """
    report_window = Window.partitionBy(*by)
    topic_window = Window.partitionBy(*by, "topic").orderBy(
        desc("review_date"), desc("closing_day")
    )
    limiting_cols = [
        name for name, topic in TOPIC_MEASURES.items() if topic in limiting_topics
    ]
    topic_totals = [F.sum(name).over(report_window) for name in limiting_cols]
    shown_rows = least(coalesce(row_limit, lit(DEFAULT_ROW_LIMIT)), "max_rows").cast(
        "int"
    )
    day_cols = [
        *by,
        *[name for name in DAY_KEY if name not in by],
        "max_rows",
        "shown_rows",
    ]
    day_offsets = checkpoint(
        daily_totals.withColumn("max_rows", array_max(array(*topic_totals)))
        .withColumn("shown_rows", shown_rows)
        .select(*day_cols, explode_label_counts(TOPIC_MEASURES, "topic"))
        .filter(col("review_count") > 0)
        .withColumn(
            "rows_above", F.sum("review_count").over(topic_window) - col("review_count")
        )
        .filter(col("rows_above") < col("shown_rows"))
    )

    key = [*DAY_KEY, "topic"]
    rows_needed = least(col("shown_rows") - col("rows_above"), "review_count")
    limits = day_offsets.groupBy(*key).agg(F.max(rows_needed).alias("depth"))
    limits = Lookup(limits, deepest=zeroifnull(F.max("depth")))
    candidates = limits.join(with_day_key(labelled(reviews)), key)
    return (
        top_per_group(
            candidates, key, newest_first(), limits.measured["deepest"], col("depth")
        )
        .join(day_offsets, key)
        .withColumn("row_no", col("rows_above") + col("row_no"))
        .filter(col("row_no") <= col("shown_rows"))
        .withColumn("row_no", col("row_no").cast("int"))
        .select(
            *dict.fromkeys([*by, "row_no", *reviews.columns, "max_rows", "shown_rows"])
        )
    )


def latest_per_topic(reviews: DataFrame) -> DataFrame:
    """Build each app's topic tables over its full history, in both languages at the default limit."""
    daily_totals = daily_aggregates(labelled(reviews), TOPIC_MEASURES)
    return topic_tables(reviews, daily_totals, ["app_id"], lit(None)).select(
        *APP_TOPIC_KEY,
        "row_no",
        "storage_id",
        "reviewed_at",
        "score",
        "content_original",
        clean_translation(col("content_english")).alias("content_english"),
        "max_rows",
        col("shown_rows").alias("default_rows"),
    )


def localize_tables(
    tables: DataFrame, by: Sequence[str], language: Column
) -> DataFrame:
    """Select the display columns from `topic_tables` output, with text in the given language."""
    text = text_for_language(language).alias("review_text")
    return tables.select(
        *by, "topic", "row_no", "storage_id", "reviewed_at", "score", text
    )


def most_helpful(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-voted complaints per app and topic, using each review's latest stored row."""
    df = reviews.select(
        *REVIEW_KEY,
        "storage_id",
        "topic",
        coalesce("thumbs_up_count", lit(0)).alias("votes"),
        "score",
        "reviewed_at",
        when(is_known_topic(col("topic")), col("content_original")).alias(
            "review_text"
        ),
    )
    complaints = checkpoint(labelled(last_per_key(df, REVIEW_KEY, ["storage_id"])))
    totals = complaints.groupBy(*APP_TOPIC_KEY).agg(F.sum("votes").alias("all_votes"))
    order = [desc("votes"), desc_nulls_last("reviewed_at"), asc("review_id")]
    share = percent(col("votes"), col("all_votes")).alias("vote_share_pct")
    top_reviews = top_per_group(complaints, APP_TOPIC_KEY, order, limit).join(
        totals, APP_TOPIC_KEY
    )
    return top_reviews.select(
        *APP_TOPIC_KEY,
        "row_no",
        "review_id",
        "votes",
        share,
        "score",
        "reviewed_at",
        "review_text",
    )
