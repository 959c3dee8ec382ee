"""The current state of each review, including edits. The store keeps reviews as first ingested."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from starsift.functions.labels import is_low_score
from starsift.functions.missing import decode_missing
from starsift.ingest.sightings import FEED_RECORD_ORDER, as_reviews, latest_sightings
from starsift.operators.ranking import last_per_key
from starsift.sources.schemas import INT, LONG, TEXT, TIME, schema
from starsift.sources.store import ENRICHMENT_COLUMNS
from starsift.sources.tables import KeyedTable
from starsift.vocabulary import REVIEW_KEY

_MUTABLE_FIELDS = {
    "user_name": TEXT,
    "content_original": TEXT,
    "score": INT,
    "thumbs_up_count": LONG,
    "reviewed_at": TIME,
    "reply_content": TEXT,
}

CURRENT_REVIEW_SCHEMA = schema(
    app_id=TEXT,
    review_id=TEXT,
    **_MUTABLE_FIELDS,
    content_english=TEXT,
    topic=TEXT,
    change_kind=TEXT,
    fetched_at=TIME,
    record_id=LONG,
)


class CurrentReviews:
    """A table with one row per review. `change_kind` records the effect of its latest upsert."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CURRENT_REVIEW_SCHEMA, REVIEW_KEY)

    def read(self) -> DataFrame:
        """Return the current reviews. Translation and topic are null except for complaints."""
        is_complaint = is_low_score(col("score"))
        enrichment_cols = {
            name: when(is_complaint, col(name)) for name in ENRICHMENT_COLUMNS
        }
        return self.table.read().withColumns(enrichment_cols).drop(*FEED_RECORD_ORDER)

    def seed(self, stored_df: DataFrame) -> None:
        """Overwrite the table with the latest stored row for each review."""
        reviews_df = stored_df.select(
            "storage_id", *REVIEW_KEY, *_MUTABLE_FIELDS, *ENRICHMENT_COLUMNS
        )
        latest_df = last_per_key(reviews_df, REVIEW_KEY, ["storage_id"])
        self.table.replace(latest_df.withColumn("change_kind", lit("unchanged")))

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert each review's latest feed record, unless it or a newer one is already merged.

        Translation and topic are retained only if the text is unchanged and still a complaint.
        """
        decoded_cols = {
            name: decode_missing(col(name))
            for name, dtype in _MUTABLE_FIELDS.items()
            if dtype == TEXT
        }
        reviews_df = as_reviews(feed_df).select(
            *REVIEW_KEY, *FEED_RECORD_ORDER, *_MUTABLE_FIELDS
        )
        latest_df = latest_sightings(reviews_df).withColumns(decoded_cols)
        existing_df = self.table.read(among=feed_df).select(
            *REVIEW_KEY, struct("*").alias("old")
        )

        def get_old_values(*names: str) -> Column:
            return struct(*[col("old")[name].alias(name) for name in names])

        is_newer = isnull("old.fetched_at") | (
            struct(*FEED_RECORD_ORDER) > get_old_values(*FEED_RECORD_ORDER)
        )
        is_same_text = col("content_original").eqNullSafe(col("old.content_original"))
        is_enrichment_valid = is_same_text & is_low_score(col("score"))
        change_kind = (
            when(isnull("old"), "inserted")
            .when(
                struct(*_MUTABLE_FIELDS).eqNullSafe(get_old_values(*_MUTABLE_FIELDS)),
                "unchanged",
            )
            .otherwise("updated")
        )
        enrichment_cols = {
            name: when(is_enrichment_valid, col("old")[name])
            for name in ENRICHMENT_COLUMNS
        }
        changes_df = latest_df.join(existing_df, REVIEW_KEY, "left").filter(is_newer)
        self.table.merge(
            changes_df.withColumns({**enrichment_cols, "change_kind": change_kind})
        )
