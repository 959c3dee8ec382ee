"""Deduplication by review id: a fetched row is dropped if its review is already stored.

Use this rule for new stores. See `id_or_name` for the rule used to build the legacy collection.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from starsift.functions.labels import is_low_score
from starsift.ingest.sightings import as_reviews, latest_sightings
from starsift.operators.joins import distinct_keys
from starsift.vocabulary import REVIEW_KEY

# Selects one feed record per review, such as the first or the latest.
RecordSelector = Callable[[DataFrame], DataFrame]


def find_known_ids(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the distinct ids present in both the feed and the store.

    A small feed filters the store during the scan. With a large feed, only the store's distinct
    ids are shuffled; `ReviewStore.ids_among` can avoid that shuffle too.
    """
    stored_ids_df = stored_df.select(*REVIEW_KEY).distinct()
    return distinct_keys(feed_df, REVIEW_KEY).keep_listed(stored_ids_df, REVIEW_KEY)


def get_unseen_reviews(
    feed_df: DataFrame,
    stored_df: DataFrame,
    selector: RecordSelector = latest_sightings,
) -> DataFrame:
    """Return one record, chosen by `selector`, for each fetched review that isn't stored."""
    return drop_known(feed_df, find_known_ids(stored_df, feed_df), selector)


def drop_known(
    feed_df: DataFrame, known_ids_df: DataFrame, selector: RecordSelector
) -> DataFrame:
    """Like `get_unseen_reviews`, given the distinct ids of the fetched reviews already stored."""
    flagged_ids_df = known_ids_df.withColumn("is_stored", lit(True))
    # An anti-join would be pushed below the selector and shuffle every record, not one per review.
    joined_df = selector(as_reviews(feed_df)).join(flagged_ids_df, REVIEW_KEY, "left")
    return joined_df.filter(isnull("is_stored")).drop("is_stored")


def get_unseen_complaints(feed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the score and text of unseen reviews whose latest feed record has a low score."""
    complaints_df = get_unseen_reviews(feed_df, stored_df).filter(
        is_low_score(col("score"))
    )
    return complaints_df.select("app_id", "review_id", "score", "content_original")
