"""Store maintenance jobs: enrichment backfill, translation repair and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from starsift.enrichment.enrich import enrich, repair_translations
from starsift.enrichment.model import Model
from starsift.enrichment.saved import split_into_batches
from starsift.enrichment.schedule import RetrySchedule
from starsift.functions.labels import is_low_score
from starsift.functions.text import is_valid_translation
from starsift.ingest.outages import DeferringRun, exclude_deferred_reviews
from starsift.operators.joins import Lookup
from starsift.operators.lineage import checkpoint, scratch_folder
from starsift.sources.schemas import FLAG, INT, LONG, TEXT, schema
from starsift.sources.store import ENRICHMENT_COLUMNS, ReviewStore
from starsift.sources.tables import BatchTable, SnapshotTable
from starsift.vocabulary import REVIEW_KEY

_REPAIR_SCHEMA = schema(
    storage_id=LONG,
    app_id=TEXT,
    review_id=TEXT,
    old_english=TEXT,
    new_english=TEXT,
    is_valid=FLAG,
    calls=INT,
    cut_short=FLAG,
)


def enrich_backlog(store: ReviewStore, model: Model) -> None:
    """Translate and label the stored complaints that have neither a translation nor a topic.

    Responses are written in batches of `model.rows_per_save`. Written rows leave the backlog, so a
    restart doesn't repeat their model calls. Rows with deferred tasks are left to the runs that
    complete those tasks.
    """
    backlog = exclude_deferred_reviews(_read_backlog(store), store)
    for batch in split_into_batches(backlog, model.rows_per_save, "storage_id"):
        store.patch(enrich(batch, model), first_topic=True)


def enrich_or_defer_backlog(
    store: ReviewStore,
    model: Model,
    max_failures: int | None,
    schedule: RetrySchedule | None = None,
) -> None:
    """Like `enrich_backlog`, but defer unanswered requests instead of storing a fallback."""
    run = DeferringRun(store, model, max_failures, schedule)
    run.adopt(_read_backlog(store))
    run.finish()


def repair_store(store: ReviewStore, model: Model) -> DataFrame:
    """Retry every malformed stored translation, patch the store and return the changes."""
    malformed = store.read().filter(~is_valid_translation(col("content_english")))
    to_repair = malformed.select(
        "storage_id", *REVIEW_KEY, "content_original", *ENRICHMENT_COLUMNS
    )
    changes = BatchTable(store.spark, scratch_folder(store.spark), _REPAIR_SCHEMA)
    for batch in split_into_batches(to_repair, model.rows_per_save, "storage_id"):
        repaired = checkpoint(repair_translations(batch, model))
        store.patch(repaired)
        changes.append(repaired.withColumnRenamed("content_english", "new_english"))
    return changes.read().drop("batch")


def deduplicate_stored_rows(stored: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `storage_id`, keeping the lowest and counting `copies`."""
    dedup_columns = [
        *REVIEW_KEY,
        *[c for c in stored.columns if c not in ("storage_id", *REVIEW_KEY)],
    ]
    return (
        stored.groupBy(*dedup_columns)
        .agg(F.min("storage_id").alias("storage_id"), count("*").alias("copies"))
        .select(*stored.columns, "copies")
    )


def compact(stored: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated rows as the next version of the table at `path` and return a summary.

    The summary has each retained row's `copies` and its review's number of `review_versions`. Read
    the table as a `SnapshotTable` with the schema of `stored`.
    """
    deduplicated = deduplicate_stored_rows(stored)
    table = SnapshotTable(stored.sparkSession, path, deduplicated.schema)
    table.replace(deduplicated)
    compacted = table.read()
    version_counts = Lookup(
        compacted.groupBy(*REVIEW_KEY).count().filter(col("count") > 1)
    )
    return version_counts.join(compacted, REVIEW_KEY, "left").select(
        "storage_id",
        "app_id",
        "review_id",
        "copies",
        coalesce("count", lit(1)).alias("review_versions"),
    )


def _read_backlog(store: ReviewStore) -> DataFrame:
    needs_enrichment = (
        is_low_score(col("score")) & isnull("content_english") & isnull("topic")
    )
    return store.read().filter(needs_enrichment)
