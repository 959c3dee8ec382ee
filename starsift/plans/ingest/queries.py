"""Review backfill, ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.ingest.backfill import backfill, import_documents, get_quarantine_table
from starsift.ingest.id_or_name import explain_admission
from starsift.ingest.prefilter import KnownReviewFilter
from starsift.ingest.sightings import as_reviews, latest_sightings
from starsift.operators.lineage import work_folder
from starsift.plans.workspace import create_working_ingest, create_working_marker
from starsift.sources.landed import DataFolder
from starsift.sources.legacy import export_documents, read_exported_documents
from starsift.sources.schemas import REVIEW_COLUMNS
from starsift.sources.store import ReviewStore
from starsift.streaming.ingest import follow_feed


def backfill_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store from the history export's valid lines and return its rows."""
    store_path = work_folder(spark, "store")
    backfill(spark, DataFolder(spark, data_dir).location("history_lines"), store_path)
    return ReviewStore(spark, store_path).read().select("line_id", *REVIEW_COLUMNS)


def backfill_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history export and return the quarantined lines with their rejection reasons."""
    store_path = work_folder(spark, "store")
    backfill(spark, DataFolder(spark, data_dir).location("history_lines"), store_path)
    return get_quarantine_table(spark, store_path).read().drop("batch")


def import_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the document collection to a typed, month-partitioned store and return its rows."""
    store = ReviewStore(spark, work_folder(spark, "store"))
    import_documents(store, DataFolder(spark, data_dir).table("review_store"))
    return store.read().select(*REVIEW_COLUMNS, "review_month")


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job per fetch with id-or-name deduplication and return the appended rows."""
    data = DataFolder(spark, data_dir)
    ingest = create_working_ingest(data)
    ingest.by_id_or_name(data.table("review_feed"))
    return _read_appended_reviews(ingest.store)


def catch_up_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest version of every new review in one run and return the appended rows."""
    data = DataFolder(spark, data_dir)
    ingest = create_working_ingest(data)
    ingest.by_id(data.table("review_feed"))
    return _read_appended_reviews(ingest.store)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, append the first-seen version of each new review and return those rows."""
    data = DataFolder(spark, data_dir)
    ingest = create_working_ingest(data)
    checkpoint_dir = work_folder(spark, "progress")
    follow_feed(ingest, data.stream("review_feed"), checkpoint_dir).awaitTermination()
    return _read_appended_reviews(ingest.store)


def refresh_marker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest fetch time into the refresh marker and return the marker."""
    data = DataFolder(spark, data_dir)
    marker = create_working_marker(data)
    marker.stamp_latest_fetch(data.table("review_feed"))
    return marker.read()


def known_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why the two deduplication rules would keep or drop each fetched record."""
    data = DataFolder(spark, data_dir)
    return explain_admission(data.table("review_feed"), data.reviews())


def known_review_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored reviews and check the fetched reviews against it."""
    data = DataFolder(spark, data_dir)
    bloom_filter = KnownReviewFilter(spark, work_folder(spark, "known-reviews"))
    bloom_filter.build(data.reviews())
    return bloom_filter.screen(data.table("review_feed"))


def export_sentinel_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fetched review's latest version in the legacy format and return the documents."""
    path = work_folder(spark, "documents")
    export_documents(
        latest_sightings(as_reviews(DataFolder(spark, data_dir).home_feed())), path
    )
    return read_exported_documents(spark, path)


def _read_appended_reviews(store: ReviewStore) -> DataFrame:
    return store.read_appended().select("record_id", "fetched_at", *REVIEW_COLUMNS)
