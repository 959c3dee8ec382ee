"""Bulk loads from a full-history app export, the legacy collection, or another store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from starsift.ingest.outages import copy_tasks
from starsift.ingest.repairs import DeferringRepair
from starsift.operators.lineage import materialize
from starsift.operators.multisets import except_all_by_key
from starsift.operators.parallelism import spread
from starsift.operators.ranking import last_per_key
from starsift.sources.history import parse_history
from starsift.sources.json_lines import filter_valid_lines
from starsift.sources.landed import read_landing_files
from starsift.sources.legacy import from_documents
from starsift.sources.schemas import HISTORY_LINE, LONG, REVIEW_COLUMNS, TEXT, schema
from starsift.sources.store import ReviewStore, partition_by_month
from starsift.sources.tables import BatchTable
from starsift.vocabulary import REVIEW_KEY

QUARANTINED_LINE_SCHEMA = schema(line_id=LONG, app_id=TEXT, payload=TEXT, reason=TEXT)

_LINE_KEY = ["line_id", "app_id", "line_digest"]


def get_quarantine_table(spark: SparkSession, store_path: str) -> BatchTable:
    """Return the store's table of export lines rejected by backfills, with the reason for each."""
    return BatchTable(spark, f"{store_path}/quarantine", QUARANTINED_LINE_SCHEMA)


def backfill(
    spark: SparkSession, export_path: str, store_path: str, file_format: str = "parquet"
) -> None:
    """Append an export's valid lines to a store unchanged, and quarantine the invalid ones.

    Reviews are not deduplicated or enriched. Lines already in either table with the same
    `line_id`, app and payload are skipped, so an interrupted load is safe to rerun and a later
    export may reuse line ids.
    """
    store = ReviewStore(spark, store_path)
    valid_df = _validate_and_quarantine(
        read_landing_files(spark, export_path, HISTORY_LINE, file_format), store
    )
    store.append(valid_df.join(store.read_appended(), _LINE_KEY, "left_anti"))


def add_missing_reviews(lines_df: DataFrame, store: ReviewStore) -> None:
    """Like `backfill`, but append only the last line of each review missing from the store."""
    latest_df = last_per_key(
        valid_df := _validate_and_quarantine(lines_df, store), REVIEW_KEY, ["line_id"]
    )
    store.append(latest_df.join(store.ids_among(valid_df), REVIEW_KEY, "left_anti"))


def merge_dump(store: ReviewStore, *parts: DataFrame) -> str | None:
    """Append the documents of a legacy dump that are missing from the store.

    The dump's parts may have different schemas. Documents are equal if all columns match after
    casting. Given `n` equal documents with `m` already stored, the last `n - m` are appended. Dumps
    may therefore overlap, duplicates in the source collection are preserved, and the merge is
    idempotent even if the stored rows have since been enriched.

    Documents are written in order as one batch. Return its name, or None if nothing was appended.
    """
    return _append_in_order(
        _find_missing_documents(_parse_documents(parts), store), store
    )


def import_documents(store: ReviewStore, *parts: DataFrame) -> None:
    """Import a separate collection in full, including documents that duplicate stored ones.

    The import is skipped only if every document is already stored, which makes it idempotent.
    """
    documents_df = _parse_documents(parts)
    if not _find_missing_documents(documents_df, store).isEmpty():
        _append_in_order(documents_df, store)


def seed_store(store: ReviewStore, reviews_df: DataFrame) -> None:
    """Populate a new store, preserving the rows' storage ids. Rerunning is a no-op."""
    content_hash = xxhash64(F.sum(xxhash64(*reviews_df.columns).cast("decimal(28)")))
    row_count, digest = reviews_df.agg(count("*"), F.hex(content_hash)).first()
    label = f"copy-{row_count}-{digest}"
    if label in store.rows.unmerged_labels():
        return
    if store.rows.parts():
        raise FileExistsError(f"{store.path} already holds other rows.")
    row_offset = col("storage_id") - store.last_id() - 1
    with store.stage(partition_by_month(reviews_df), row_offset, label) as staged:
        staged.require_rows(row_count)
        staged.publish(label)


def rewrite_store(source: ReviewStore, target: ReviewStore) -> None:
    """Copy a store into a new one as a single batch, with enrichment patches applied.

    Reading the copy needs no join. Storage ids, completed fetches and deferred tasks are preserved.
    """
    seed_store(target, source.read())
    if not target.fetches.table.exists():
        target.fetches.table.replace(source.fetches.confirmed())
    copy_tasks(source, target)
    DeferringRepair(source).copy_to(target)


def _validate_and_quarantine(lines_df: DataFrame, store: ReviewStore) -> DataFrame:
    """Quarantine invalid lines not already in quarantine, and return the valid ones as reviews."""
    quarantine = get_quarantine_table(store.spark, store.path)
    is_invalid = isnotnull("reason")
    digest_cols = {"line_digest": xxhash64("payload")}
    parsed_df = parse_history(spread(lines_df, "line_id")).withColumns(digest_cols)
    classified_df = materialize(
        parsed_df.withColumn("payload", when(is_invalid, col("payload")))
    )
    quarantined_df = quarantine.read().withColumns(digest_cols)
    quarantine.append(
        classified_df.filter(is_invalid).join(quarantined_df, _LINE_KEY, "left_anti")
    )
    return filter_valid_lines(classified_df)


def _digest() -> Column:
    row_struct = struct(
        *[col(name).cast("string").alias(name) for name in REVIEW_COLUMNS]
    )
    return unhex(sha2(to_json(row_struct), 256)).alias("digest")


def _parse_documents(parts: Sequence[DataFrame]) -> DataFrame:
    documents_df = from_documents(*parts).withColumn(
        "place", monotonically_increasing_id()
    )
    return materialize(documents_df, compression="zstd")


def _find_missing_documents(documents_df: DataFrame, store: ReviewStore) -> DataFrame:
    stored_df = store.read_as_written()
    if stored_df.isEmpty():
        return documents_df
    key_cols = [F.hash("review_id").alias("id_hash"), _digest()]
    incoming_df = documents_df.select("*", *key_cols)
    existing_df = stored_df.select(*key_cols)
    return except_all_by_key(
        incoming_df, existing_df, existing_df.columns, ["storage_id"], "place"
    ).drop(*existing_df.columns)


def _append_in_order(documents_df: DataFrame, store: ReviewStore) -> str | None:
    """Append rows with new ids in their original id order, checking the row count first."""
    old_id = col("storage_id")
    row_count, min_id, max_id = documents_df.agg(
        count("*"), F.min(old_id), F.max(old_id)
    ).first()
    if not row_count:
        return None
    fallback_id = monotonically_increasing_id() + (max_id or 0) + 1
    row_offset = coalesce(old_id, fallback_id) - (min_id or 0)
    with store.stage(partition_by_month(documents_df), row_offset, "import") as staged:
        staged.require_rows(row_count)
        return staged.publish("import")
