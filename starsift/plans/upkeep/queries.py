"""Maintenance queries for the store and its derived tables, and audits of the ingested data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when, zeroifnull

from starsift.functions.dates import time_literal
from starsift.functions.missing import decode_missing
from starsift.ingest import audits, upkeep
from starsift.ingest.backfill import seed_store
from starsift.ingest.current import CurrentReviews
from starsift.ingest.daily import Ingest
from starsift.ingest.known import get_unseen_reviews
from starsift.ingest.repairs import DeferringRepair
from starsift.ingest.sightings import first_sightings, build_version_history
from starsift.operators.lineage import materialize, save_table, work_folder
from starsift.plans.workspace import (
    load_recorded_model,
    create_working_marker,
    create_working_store,
)
from starsift.reports.restatements import restatements
from starsift.reports.rollup import DailyRollup
from starsift.sources.landed import DataFolder
from starsift.sources.legacy import export_enriched, read_enriched
from starsift.sources.store import ENRICHMENT_COLUMNS, ReviewStore
from starsift.streaming.deliveries import DeliveryCounts

# The sample fetches are compacted in two passes: those before this cutoff, then all of them.
MIDWAY = datetime(2024, 9, 11)


def enrich_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing enrichment for stored complaints and return the patched rows."""
    data = DataFolder(spark, data_dir)
    store = create_working_store(data)
    upkeep.enrich_backlog(store, load_recorded_model(data))
    patched = store.read_patched()
    return patched.select(
        "storage_id", "app_id", "review_id", "score", *ENRICHMENT_COLUMNS
    )


def repair_stored_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed translations in the store and return the old and new values."""
    data = DataFolder(spark, data_dir)
    return upkeep.repair_store(
        create_working_store(data), load_recorded_model(data)
    ).drop("cut_short")


def repair_without_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two repair passes on malformed and fallback translations and return attempts per row."""
    data = DataFolder(spark, data_dir)
    repair = DeferringRepair(create_working_store(data), fallbacks=True)
    model = load_recorded_model(data)
    repair.run(model)
    repair.run(model)
    return repair.read()


def export_enriched_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the backlog, export the store with all model responses and return the documents."""
    data = DataFolder(spark, data_dir)
    path = work_folder(spark, "documents")
    store = create_working_store(data)
    upkeep.enrich_backlog(store, load_recorded_model(data))
    export_enriched(store.read(), path)
    return read_enriched(spark, path)


def compact_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated store and return the original copy count of each retained row."""
    documents = DataFolder(spark, data_dir).table("review_store")
    return upkeep.compact(documents, work_folder(spark, "compacted"))


def consolidate_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch per fetch, compact them between streaming reads and return every row."""
    data = DataFolder(spark, data_dir)
    store = ReviewStore(spark, work_folder(spark, "store"))
    consumer = DeliveryCounts(spark, work_folder(spark, "follower"))
    new_reviews = materialize(
        get_unseen_reviews(data.home_feed(), data.reviews(), first_sightings)
    )
    is_before_cutoff = col("fetched_at") < time_literal(MIDWAY)

    seed_store(store, data.reviews())
    store.append_fetches(new_reviews.filter(is_before_cutoff))
    consumer.catch_up(store.stream(consumer.start_note))
    store.consolidate()
    store.append_fetches(new_reviews.filter(~is_before_cutoff))
    store.consolidate()
    delivery_counts = consumer.catch_up(store.stream(consumer.start_note))

    origin_cols = {
        "origin": when(isnull("record_id"), "store").otherwise("feed"),
        "origin_id": coalesce("record_id", "storage_id"),
    }
    appended = store.read_appended(store.rows.batches()).withColumns(origin_cols)
    return (
        store.read()
        .withColumns(origin_cols)
        .join(
            appended.selectExpr(*origin_cols, "storage_id AS first_id"),
            list(origin_cols),
            "left",
        )
        .join(delivery_counts, "storage_id", "left")
        .select(
            *origin_cols,
            "app_id",
            "review_id",
            decode_missing(col("content_original")).alias("review_text"),
            "score",
            "reviewed_at",
            col("storage_id").eqNullSafe(col("first_id")).alias("id_kept"),
            zeroifnull("count").cast("int").alias("times_streamed"),
        )
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every fetch and report how each run restated the metrics of the affected days."""
    data = DataFolder(spark, data_dir)
    ingest = Ingest(create_working_store(data), create_working_marker(data), model=None)
    ingest.by_id_or_name(data.table("review_feed"))
    return restatements(ingest.store)


def upsert_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current-state table from the store, upsert the feed and return the result."""
    data = DataFolder(spark, data_dir)
    current = CurrentReviews(spark, work_folder(spark, "current-reviews"))
    current.seed(data.reviews())
    current.merge(data.home_feed())
    return current.read()


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each review's version history, with validity intervals by fetch time."""
    history = build_version_history(DataFolder(spark, data_dir).table("review_feed"))
    return save_table(history, work_folder(spark, "review-versions"))


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from the store, add the feed's new reviews and return the result."""
    data = DataFolder(spark, data_dir)
    rollup = DailyRollup(spark, work_folder(spark, "daily-rollup"))
    rollup.refresh(data.reviews(), data.home_feed())
    return rollup.read()


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values and invalid scores, enrichment or timestamps per app."""
    return audits.audit_collection_quality(
        DataFolder(spark, data_dir).table("review_store")
    )


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that differ between the history export and the store."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile(data.table("history_lines"), data.reviews())


def ingest_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that the id-or-name rule drops, duplicates or ingests late."""
    data = DataFolder(spark, data_dir)
    return audits.audit_admission_errors(data.home_feed(), data.reviews())


def fetch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each app's fetches for new, duplicate and late-arriving records and possible gaps."""
    data = DataFolder(spark, data_dir)
    return audits.audit_fetches(data.table("review_feed"), data.reviews())


def vanished_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews missing from later fetches that should have included them."""
    return audits.vanished_reviews(DataFolder(spark, data_dir).home_feed())


def tracked_app_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report untracked apps and tracked apps with a missing backfill or missed runs."""
    data = DataFolder(spark, data_dir)
    return audits.audit_app_coverage(
        data.table("tracked_apps"), data.reviews(), data.home_feed()
    )
