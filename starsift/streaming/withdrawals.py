"""Streaming views of a store that support retracting previously processed rows.

A late part of a fetch can invalidate a review that a view has already counted. Subtracting it isn't
enough: a burst may split in two, and a top-N list must restore the review it had evicted. The view
can't be rebuilt from the store either, because the store may be ahead of the stream.

Instead, a ledger records the micro-batches in which each complaint was inserted and retracted.
After a retraction, the affected (app, topic) groups are recomputed from the ledger. The result
depends only on the micro-batches, so replays are idempotent and a retraction may even arrive before
its row.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, struct, when

from starsift.operators.joins import distinct_keys, union_all
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.reports.lists import APP_TOPIC_KEY, labelled
from starsift.reports.tallies import filter_dated
from starsift.sources.app_lots import app_lot
from starsift.sources.schemas import INT, LONG, TEXT, TIME, schema
from starsift.sources.tables import KeyedTable
from starsift.streaming.deliveries import LiveTable

_ROW_KEY = ["storage_id", "app_id"]
_COMPLAINT = schema(
    review_id=TEXT, topic=TEXT, reviewed_at=TIME, score=INT, content_original=TEXT
)
_LEDGER_ENTRY = schema(
    storage_id=LONG, app_id=TEXT, complaint=_COMPLAINT, came=LONG, went=LONG
)


class RevisableView(LiveTable):
    """A live table of stored complaints, grouped by app and topic, that supports retractions."""

    @abstractmethod
    def revise(
        self, retracted_df: DataFrame, active_df: DataFrame, batch_id: int
    ) -> None:
        """Recompute the (app, topic) groups in `retracted_df` from all their rows in `active_df`.

        Both inputs are outputs of `prepare`. Replaying the latest revision must be idempotent.
        """


class TakingBack(LiveTable):
    """Maintains a view from a store's `stream` and its `withdrawals`, passed in that order.

    The view must be new when first wrapped, and must only be updated through this handler.
    """

    def __init__(self, spark: SparkSession, path: str, view: RevisableView):
        self._ledger = KeyedTable(spark, f"{path}/ledger", _LEDGER_ENTRY, _ROW_KEY)
        self._view = view
        super().__init__(path, self._ledger, *view.tables)

    def prepare(self, reviews: DataFrame, retractions: DataFrame) -> DataFrame:
        complaint = struct(*_COMPLAINT.names).alias("complaint")
        inserts_df = labelled(filter_dated(reviews)).select(*_ROW_KEY, complaint)
        return union_all([inserts_df, retractions.select(*_ROW_KEY)])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_batch = col("came")
        retract_batch = col("went")
        is_retracted = (insert_batch < batch_id) & (retract_batch == batch_id)
        affected_buckets = collect_set(when(is_retracted, app_lot()))
        entries_df, metrics = save_with_metrics(
            checkpoint, self._entries(batch_df, batch_id), lots=affected_buckets
        )
        self._ledger.merge(entries_df)
        # The view processes each micro-batch as two steps: inserts, then retractions.
        self._view.apply(
            self._rows(
                entries_df.filter((insert_batch == batch_id) & retract_batch.isNull())
            ),
            2 * batch_id,
        )
        if metrics["lots"]:
            retracted_df = self._rows(entries_df.filter(is_retracted))
            active_df = self._rows(
                self._ledger.read_lots(metrics["lots"]).filter(retract_batch.isNull())
            )
            active_df = checkpoint(
                distinct_keys(retracted_df, APP_TOPIC_KEY).join(
                    active_df, APP_TOPIC_KEY
                )
            )
            self._view.revise(retracted_df, active_df, 2 * batch_id + 1)

    def read(self) -> DataFrame:
        return self._view.read()

    def _entries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated ledger entries for the rows in the micro-batch."""
        is_insert = isnotnull("complaint")
        batch_id_cols = {
            "came": when(is_insert, batch_id),
            "went": when(~is_insert, batch_id),
        }
        return (
            union_all(
                [self._ledger.read(among=batch_df), batch_df.withColumns(batch_id_cols)]
            )
            .groupBy(*_ROW_KEY)
            .agg(*[F.min(name).alias(name) for name in ("complaint", *batch_id_cols)])
        )

    def _rows(self, entries_df: DataFrame) -> DataFrame:
        return self._view.prepare(entries_df.select(*_ROW_KEY, "complaint.*"))
