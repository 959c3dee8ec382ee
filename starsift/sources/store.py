"""The review store: typed reviews in Parquet, partitioned by month and sorted by app and time."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    to_date,
    trunc,
    when,
)

from starsift import files
from starsift.functions.dates import day_bounds, time_literal
from starsift.operators.joins import union_all
from starsift.sources.app_lots import LookupKeys
from starsift.sources.fetch_log import FetchLog
from starsift.sources.index import (
    REVIEW_USER_KEY,
    IndexSegment,
    ReviewIndex,
    to_count_deltas,
    sum_copies_by_key,
)
from starsift.sources.landed import stream_landing_files
from starsift.sources.legacy import from_documents
from starsift.sources.schemas import (
    FLAG,
    LONG,
    REVIEW,
    STORED_REVIEW,
    TEXT,
    conform_to_schema,
    schema,
)
from starsift.sources.segments import CompactingTable
from starsift.sources.tables import KeyedTable, StagedBatches
from starsift.vocabulary import REVIEW_KEY

ENRICHMENT_COLUMNS = ("content_english", "topic")
_PATCHED_COLUMNS = (*ENRICHMENT_COLUMNS, "cut_short")
_PATCH = schema(
    storage_id=LONG, content_english=TEXT, topic=TEXT, cut_short=FLAG, labelled=REVIEW
)
_TOMBSTONE = schema(storage_id=LONG, review_id=TEXT, app_id=TEXT, user_name=TEXT)

# Number of batches that may accumulate before an ingest indexes or compacts them.
MAX_UNCOMPACTED_BATCHES = 32

# Compaction includes any part of up to SMALL_BYTES and targets output files of FILE_BYTES.
SMALL_BYTES, FILE_BYTES = 32 << 20, 128 << 20

# With this sort order, small row groups and pages enable data skipping when reading one app or week.
_FILE_SORT_COLUMNS = ("review_month", "app_id", "reviewed_at")
_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.row.count.limit": "2048",
}

# Marker recording that the id high-water mark includes the legacy collection's ids.
_LEGACY_NOTE = "(legacy)"


class CompactionStats(NamedTuple):
    """The number of active data files for a store's non-legacy rows, before and after compaction."""

    files_before: int
    files_after: int


def filter_by_date_range(
    reviews: DataFrame, first_day: date | Column, last_day: date | Column
) -> DataFrame:
    """Return the reviews from midnight on `first_day` through 23:59:59 on `last_day`.

    Constant bounds are pushed down to the Parquet scan and prune a store's month partitions.
    """
    start, end = lit(first_day), lit(last_day)
    if "review_month" in reviews.columns:
        reviews = reviews.filter(
            col("review_month").between(trunc(start, "month"), end)
        )
    return reviews.filter(col("reviewed_at").between(*day_bounds(start, end)))


def partition_by_month(reviews: DataFrame) -> DataFrame:
    """Rebalance and sort reviews so that each month is written as a few full files, not one per task.

    Adaptive query execution splits a skewed month across as many tasks as needed.
    """
    return (
        _with_month(reviews)
        .hint("rebalance", "review_month")
        .sortWithinPartitions(*_FILE_SORT_COLUMNS)
    )


def order_by_run(reviews: DataFrame, run_column: str) -> DataFrame:
    """Sort reviews so that later runs get higher storage ids. This scans the input twice."""
    return _with_month(reviews).orderBy(
        run_column, *_FILE_SORT_COLUMNS, spark_partition_id()
    )


class ReviewStore:
    """A review table that supports batch appends, enrichment patches and soft deletes.

    `legacy` is a read-only document collection treated as the store's oldest rows, so a store can
    replace it without copying the data. A store that has never been written reads as empty.
    """

    def __init__(self, spark: SparkSession, path: str, legacy: DataFrame | None = None):
        self.spark, self.path = spark, path
        self.rows = CompactingTable(
            spark,
            f"{path}/rows",
            f"{path}/merged",
            STORED_REVIEW,
            ["review_month"],
            _FILE_OPTIONS,
        )
        self.patches = KeyedTable(spark, f"{path}/patches", _PATCH, ["storage_id"])
        self.fetches = FetchLog(spark, f"{path}/fetches", self.rows)
        self._withdrawn = KeyedTable(
            spark, f"{path}/withdrawn", _TOMBSTONE, ["storage_id"]
        )
        self._index = ReviewIndex(spark, f"{path}/index")
        self._legacy = None if legacy is None else _convert_legacy_documents(legacy)
        self._id_notes = f"{path}/last_ids"
        self._own_notes = files.FolderPublisher(spark)

    def read(self) -> DataFrame:
        """Read a snapshot of all rows with their current enrichment, unaffected by later writes."""
        if not self.patches.exists():
            return self.read_as_written()
        return self._with_patches("left")

    def read_patched(self) -> DataFrame:
        """Read the rows whose enrichment was patched after they were written."""
        return self._with_patches("inner")

    def read_as_written(self) -> DataFrame:
        """Read all rows without applying patches, which is cheaper when they aren't needed."""
        appended = self.read_appended()
        return appended if self._legacy is None else self._legacy.unionByName(appended)

    def read_appended(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all non-legacy rows, without applying patches."""
        if batches is None:
            return self._standing(self.rows.read_parts(self.rows.parts()))
        return self._standing(self.rows.read(batches).drop("batch"))

    def read_before(self, fetched_at: datetime) -> DataFrame:
        """Read the rows that precede the ingestion of fetches at or after `fetched_at`.

        This includes all rows of earlier fetches, even late-arriving ones, and rows that were bulk
        loaded before that point. Rows are returned with their current enrichment.
        """
        is_earlier = col("fetched_at") < time_literal(fetched_at)
        last_id = self.runs().filter(~is_earlier).agg(F.min("after_id")).first()[0]
        was_loaded = lit(True) if last_id is None else col("storage_id") <= last_id
        return self.read().filter(is_earlier | isnull("fetched_at") & was_loaded)

    def runs(self) -> DataFrame:
        """Return each ingested `app_id` and `fetched_at`, with the preceding storage id as `after_id`.

        When deduplicating by id, a fetch with no new reviews is not recorded and isn't listed.
        """
        fetch_key = ["app_id", "fetched_at"]
        logged_runs = (
            self.fetches.read().filter("is_done").select(*fetch_key, "after_id")
        )
        fetched = self.read_appended().filter(isnotnull("fetched_at"))
        all_runs = logged_runs.union(fetched.select(*fetch_key, col("storage_id") - 1))
        return all_runs.groupBy(*fetch_key).agg(F.min("after_id").alias("after_id"))

    def stream(self, start_marker_path: str | None = None) -> DataFrame:
        """Stream the appended reviews. A review is emitted again if it gets its first topic later.

        Compaction doesn't affect the stream; see `CompactingTable.stream` for `start_marker_path`.
        Rows that are soft-deleted after being emitted are reported by `withdrawals`.
        """
        patches = stream_landing_files(self.spark, self.patches.merges_pattern, _PATCH)
        labelled = patches.filter(isnotnull("labelled")).select("labelled.*")
        return self._standing(
            self.rows.stream(REVIEW, start_marker_path).unionByName(labelled)
        )

    def withdrawals(self) -> DataFrame:
        """Stream a tombstone with the `storage_id` and review key of each soft-deleted row."""
        return stream_landing_files(
            self.spark, self._withdrawn.merges_pattern, _TOMBSTONE
        )

    def ids_among(self, fetched: DataFrame) -> DataFrame:
        """Return the distinct ids of the fetched reviews that already exist in the store.

        The index is searched as described in `app_lots` and is never shuffled. Only batches written
        since its last refresh are scanned.
        """
        return self._held_among(fetched, REVIEW_KEY)

    def names_among(
        self, fetched: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Like `ids_among`, but return a row for each `user_name` that the review is stored under.

        `excluded` contains stored rows to treat as absent, and must not have duplicates.
        """
        return self._held_among(fetched, REVIEW_USER_KEY, excluded)

    def append(self, reviews: DataFrame) -> str:
        """Append the reviews atomically with new storage ids, and return the batch name."""
        with self.stage(partition_by_month(reviews), label="append") as staged:
            return staged.publish("append")

    def append_fetches(self, reviews: DataFrame) -> None:
        """Append fetched reviews as one batch per `fetched_at`, oldest first, in a single job."""
        batch_label = regexp_replace(col("fetched_at").cast("string"), r"\D", "")
        with self.stage(
            order_by_run(reviews, "fetched_at").withColumn("batch", batch_label)
        ) as staged:
            for label in staged.batches():
                staged.publish(label)

    @contextmanager
    def stage(
        self,
        reviews: DataFrame,
        id_offset: Column | None = None,
        label: str | None = None,
    ) -> Iterator[StagedBatches]:
        """Stage reviews under `label`, or by their `batch` column, for the caller to publish.

        The input must come from `partition_by_month` or `order_by_run`. New ids exceed all stored
        ids, so a higher id means a later write. They are ordered by `id_offset`, a unique
        non-negative number, or by row order if it is omitted.
        """
        last_id = self.last_id()
        observation = Observation()
        id_offset = monotonically_increasing_id() if id_offset is None else id_offset
        df = reviews.withColumn("storage_id", id_offset + last_id + 1)
        df = df.observe(observation, F.max("storage_id").alias("id"))
        if label is None:
            df = df.sortWithinPartitions("batch", *_FILE_SORT_COLUMNS)
        with self.rows.stage(df, label) as staged:
            self._note_last_id(
                max(observation.get["id"] or 0, last_id), in_place_of=last_id
            )
            yield staged

    def patch(self, enriched: DataFrame, first_topic: bool | Column = False) -> None:
        """Upsert translations and topics by `storage_id`, without rewriting the base rows.

        Rows matching `first_topic` must be full rows that had no topic; `stream` emits them again.
        """
        if first_topic is not False:
            labelled = when(lit(first_topic), struct(*REVIEW.names))
            enriched = enriched.withColumn("labelled", labelled)
        self.patches.merge(enriched)

    def withdraw(self, df: DataFrame) -> None:
        """Soft-delete appended rows, identified by `storage_id`, review key and user name."""
        self._withdrawn.merge(df.select(*_TOMBSTONE.names))

    def last_id(self) -> int:
        """Return the highest id ever assigned. Writes record it first, so only one scan is needed."""
        markers = files.list_names(self.spark, self._id_notes)
        last_id = max(
            (int(marker) for marker in markers if marker != _LEGACY_NOTE), default=0
        )
        has_new_legacy = self._legacy is not None and _LEGACY_NOTE not in markers
        if has_new_legacy or (not markers and self.rows.parts()):
            last_id = max(
                last_id, self.read_as_written().agg(F.max("storage_id")).first()[0] or 0
            )
            self._note_last_id(last_id)
        if has_new_legacy:
            files.make_folder(self.spark, f"{self._id_notes}/{_LEGACY_NOTE}")
        return last_id

    def consolidate(
        self, small_bytes: int = SMALL_BYTES, target_file_bytes: int = FILE_BYTES
    ) -> CompactionStats:
        """Compact small batches in place, preserving rows and storage ids.

        Parts that are much larger than all later ones are skipped, and nothing is rewritten unless
        there is a new batch. If interrupted, the store is either unchanged or fully compacted.
        """
        files_before = self._count_files()
        if sizes := self.rows.mergeable(small_bytes):
            num_partitions = max(1, math.ceil(sum(sizes.values()) / target_file_bytes))

            def repartition_and_sort(df: DataFrame) -> DataFrame:
                repartitioned = df.repartitionByRange(
                    num_partitions, *_FILE_SORT_COLUMNS, "storage_id"
                )
                return repartitioned.sortWithinPartitions(*_FILE_SORT_COLUMNS)

            self.fetches.confirm()
            self.rows.merge(list(sizes), repartition_and_sort)
        return CompactionStats(files_before, self._count_files())

    def limit_batches(self, max_unmerged: int = MAX_UNCOMPACTED_BATCHES) -> None:
        """Compact the store if over `max_unmerged` batches are pending, so reads open few folders."""
        if len(self.rows.unmerged_labels()) > max_unmerged:
            self.consolidate()

    def reindex(self, buckets: int | None = None) -> None:
        """Rebuild the bucketed index of stored ids. A stale index is slower, but still correct."""
        self._extend_index([], buckets)

    def refresh_index(self, max_unindexed: int = MAX_UNCOMPACTED_BATCHES) -> None:
        """Index the recent batches as a new segment if there are more than `max_unindexed`."""
        segments = self._index.segments()
        if self._last_batch() - (segments[-1].last if segments else 0) > max_unindexed:
            self._extend_index([] if self._lacks_legacy(segments) else segments)

    def superseded(self) -> list[str]:
        """Return the folders that can be deleted once running reads finish and all streams catch up."""
        markers = set(files.list_names(self.spark, self._id_notes)) - {_LEGACY_NOTE}
        tables = self.rows, self._index, self.fetches.table, self._withdrawn
        stale_markers = [
            f"{self._id_notes}/{marker}" for marker in sorted(markers, key=int)[:-1]
        ]
        return [
            folder for table in tables for folder in table.superseded()
        ] + stale_markers

    def _held_among(
        self, fetched: DataFrame, key: Sequence[str], excluded: DataFrame | None = None
    ) -> DataFrame:
        lookup = LookupKeys(fetched, REVIEW_KEY)
        segments = self._index.segments()
        unindexed = lookup.pick(
            sum_copies_by_key(to_count_deltas(self._outside(segments), key), key)
        )
        matches = union_all(
            [unindexed, *(self._index.look_up(segment, lookup) for segment in segments)]
        )
        exclusions = [
            self._withdrawn.read() if self._withdrawn.exists() else None,
            excluded,
        ]
        if retractions := [
            to_count_deltas(df, key, -1) for df in exclusions if df is not None
        ]:
            matches = sum_copies_by_key(union_all([matches, *retractions]), key).filter(
                col("copies") > 0
            )
        return matches.select(*key).distinct()

    def _note_last_id(self, last_id: int, in_place_of: int | None = None) -> None:
        self._own_notes.make(f"{self._id_notes}/{last_id}")
        if in_place_of not in (None, last_id):
            self._own_notes.remove(f"{self._id_notes}/{in_place_of}")

    def _count_files(self) -> int:
        return len(self.rows.read_parts(self.rows.parts()).inputFiles())

    def _last_batch(self) -> int:
        return max((part.last for part in self.rows.parts()), default=0)

    def _extend_index(
        self, segments: list[IndexSegment], buckets: int | None = None
    ) -> None:
        # The legacy collection counts as batch 0.
        first_batch = segments[-1].last + 1 if segments else int(self._legacy is None)
        self._index.add(
            self._outside(segments),
            first_batch,
            self._last_batch(),
            self.last_id(),
            buckets,
        )

    def _lacks_legacy(self, segments: list[IndexSegment]) -> bool:
        return self._legacy is not None and not (segments and segments[0].first == 0)

    def _outside(self, segments: list[IndexSegment]) -> DataFrame:
        """Read the rows not covered by these index segments, including soft-deleted rows."""
        last_indexed = segments[-1].last if segments else 0
        parts = [part for part in self.rows.parts() if part.last > last_indexed]
        df = self.rows.read_parts(parts)
        if parts and parts[0].first <= last_indexed:
            df = df.filter(col("storage_id") > segments[-1].last_id)
        return self._legacy.unionByName(df) if self._lacks_legacy(segments) else df

    def _standing(self, df: DataFrame) -> DataFrame:
        if not self._withdrawn.exists():
            return df
        return df.join(self._withdrawn.read(), "storage_id", "left_anti")

    def _with_patches(self, how: str) -> DataFrame:
        patch = col("patch")
        patch_struct = struct(*_PATCHED_COLUMNS).alias("patch")
        patches = self.patches.read().select("storage_id", patch_struct)
        patched_columns = {
            name: when(patch.isNotNull(), patch[name]).otherwise(col(name))
            for name in _PATCHED_COLUMNS
        }
        joined = self.read_as_written().join(patches, "storage_id", how)
        return joined.withColumns(patched_columns).drop("patch")


def _convert_legacy_documents(documents: DataFrame) -> DataFrame:
    return conform_to_schema(_with_month(from_documents(documents)), STORED_REVIEW)


def _with_month(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_month", trunc(to_date("reviewed_at"), "month"))
