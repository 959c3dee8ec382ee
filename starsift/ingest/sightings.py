"""Deduplicate feed records (sightings) into reviews. Overlapping fetches repeat most reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct

from starsift.functions.labels import is_low_score
from starsift.operators.ranking import first_per_key, last_per_key
from starsift.vocabulary import REVIEW_KEY

FETCH_KEY = ["app_id", "fetched_at"]
FEED_RECORD_ORDER = ["fetched_at", "record_id"]

# Review columns that a user or developer can edit.
VERSIONED_COLUMNS = ["user_name", "content", "score", "reply_content"]


def as_reviews(feed: DataFrame) -> DataFrame:
    """Map feed records to the store's column names."""
    return feed.drop("lang", "country").withColumnRenamed("content", "content_original")


def first_sightings(feed: DataFrame) -> DataFrame:
    """Return the earliest feed record for each review."""
    return first_per_key(feed, REVIEW_KEY, FEED_RECORD_ORDER)


def latest_sightings(feed: DataFrame) -> DataFrame:
    """Return the latest feed record for each review."""
    return last_per_key(feed, REVIEW_KEY, FEED_RECORD_ORDER)


def get_latest_complaints(feed: DataFrame) -> DataFrame:
    """Return the latest low-score record for each review that has one."""
    return latest_sightings(as_reviews(feed.filter(is_low_score(col("score")))))


def deduplicate_within_fetch(feed: DataFrame) -> DataFrame:
    """Keep the last record for each review within each fetch."""
    return last_per_key(feed, [*REVIEW_KEY, "fetched_at"], ["record_id"])


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per review version, with its validity interval.

    A review's window partition holds at most one row per fetch, even with duplicate deliveries.
    """
    review_window = Window.partitionBy(*REVIEW_KEY).orderBy("fetched_at")
    values = struct(*VERSIONED_COLUMNS)
    deduplicated = deduplicate_within_fetch(feed)
    version_starts = deduplicated.withColumns(
        {
            "changed": ~values.eqNullSafe(lag(values).over(review_window)),
            "place": row_number().over(review_window),
            "places": count("*").over(
                review_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).filter("changed")
    next_position = coalesce(lead("place").over(review_window), col("places") + 1)
    return version_starts.select(
        "app_id",
        "review_id",
        row_number().over(review_window).alias("version_no"),
        *VERSIONED_COLUMNS,
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(review_window).alias("valid_to"),
        (next_position - col("place")).alias("sightings"),
    )
