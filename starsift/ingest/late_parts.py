"""Handling of partial and out-of-order fetches under the id-or-name rule.

The rule evaluates a whole fetch against the state of the store before that fetch. Late-arriving
data can therefore invalidate a row stored from an earlier part, which in turn changes what the
app's later fetches should have stored. The affected fetch and all later ones are reprocessed
against the store excluding their own rows, and only the difference is appended or withdrawn.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, struct, xxhash64

from starsift.ingest.id_or_name import number_fetches
from starsift.ingest.sightings import FETCH_KEY
from starsift.operators.joins import Lookup, flag_matching
from starsift.operators.lineage import checkpoint
from starsift.operators.multisets import except_all_by_key
from starsift.sources.store import ReviewStore

_RECORD_KEY = ["record_id", *FETCH_KEY]


class PendingFetches:
    """Each app's fetches in a feed, starting at its first new, changed or incomplete fetch.

    `turns` holds them as returned by `number_fetches`, ready to be recorded in the fetch log.
    """

    def __init__(self, feed: DataFrame, store: ReviewStore):
        self._feed, self._store = feed, store
        self.turns = number_fetches(
            _find_pending_fetches(feed, store), first_rerun=F.min("logged.after_id")
        )
        self._earlier = None
        if self.turns.measured["first_rerun"] is not None:
            self._earlier = Lookup(self._stored_by_earlier_runs(feed))

    def held_before(self) -> DataFrame:
        """Return the stored user names of these fetches' reviews, excluding rows to reprocess.

        The lookup uses the store's index, so its cost scales with the fetches, not the history.
        """
        if not self.turns.size:
            return self._feed.limit(0)
        pending_df = self.turns.join(self._feed, FETCH_KEY, "left_semi")
        return self._store.names_among(
            pending_df, self._earlier and self._earlier.table
        )

    def reconcile(self, admitted_df: DataFrame, fetch_range: range) -> DataFrame:
        """Withdraw stored rows these fetches no longer admit, and return the rows to append."""
        if self._earlier is None:
            return admitted_df
        admitted_df = checkpoint(admitted_df)
        existing_df = self._earlier.table.filter(
            col("turn").between(fetch_range[0], fetch_range[-1])
        )
        flagged_df = flag_matching(existing_df, admitted_df, _RECORD_KEY, "stays")
        invalidated = Lookup(flagged_df.filter(~col("stays")))
        if invalidated.size:
            self._store.withdraw(invalidated.table)
        return except_all_by_key(admitted_df, existing_df, _RECORD_KEY, ["turn"])

    def _stored_by_earlier_runs(self, feed: DataFrame) -> DataFrame:
        """Return the rows that earlier runs stored for these fetches.

        Rows whose record isn't in the feed can't be reprocessed, so they are excluded from the
        result and remain in the store.
        """
        storage_id = col("storage_id")
        recent_df = self._store.read_appended().filter(
            storage_id > self.turns.measured["first_rerun"]
        )
        existing_df = self.turns.join(recent_df, FETCH_KEY).filter(
            storage_id > col("after_id")
        )
        existing_df = existing_df.select(
            storage_id, "review_id", "user_name", *_RECORD_KEY, "turn"
        )
        return flag_matching(existing_df, feed, _RECORD_KEY, "is_landed").filter(
            "is_landed"
        )


def _find_pending_fetches(feed: DataFrame, store: ReviewStore) -> DataFrame:
    digest = xxhash64(F.sum(xxhash64("record_id").cast("decimal(28)")))
    log_entry = struct("landed", "after_id", "is_done").alias("logged")
    is_ingested = (
        col("logged.is_done") & (col("logged.landed") == col("landed"))
    ).eqNullSafe(True)
    cumulative_window = Window.partitionBy("app_id").orderBy("fetched_at")
    return (
        feed.groupBy(*FETCH_KEY)
        .agg(digest.alias("landed"))
        .join(store.fetches.read().select(*FETCH_KEY, log_entry), FETCH_KEY, "left")
        .withColumn("is_settled", every(is_ingested).over(cumulative_window))
        .filter(~col("is_settled"))
        .withColumn("after_id", coalesce("logged.after_id", lit(store.last_id())))
    )
