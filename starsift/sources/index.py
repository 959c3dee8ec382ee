"""Index a store's review ids in a few bucketed segments that can be joined on id without a shuffle.

New batches are written as a new segment. Earlier segments are compacted into it only if they are of
similar size, so a small increment doesn't rewrite the ids of a long history.

The index has one row per review and user name, as the id-or-name deduplication rule requires.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift import files
from starsift.operators.joins import union_all
from starsift.sources.app_lots import (
    SMALL_PAGE_OPTIONS,
    LookupKeys,
    with_bucket_columns,
)
from starsift.sources.segments import find_compaction_start, get_active_ranges
from starsift.vocabulary import REVIEW_KEY

IDS_PER_BUCKET = 10_000_000

REVIEW_USER_KEY = [*REVIEW_KEY, "user_name"]

_COLUMNS = "review_id STRING, app_id STRING, user_name STRING, copies LONG, app_lot INT, key_place LONG"


class IndexSegment(NamedTuple):
    """A segment indexing `n_rows` rows in batches `first` to `last`, up to storage id `last_id`."""

    number: int
    first: int
    last: int
    last_id: int
    n_rows: int
    buckets: int


class ReviewIndex:
    """Row counts (`copies`) per review and user name. Directory names encode segment metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def segments(self) -> list[IndexSegment]:
        """Return the active segments, oldest first."""
        return get_active_ranges(self._written())

    def superseded(self) -> list[str]:
        """Return the directories of segments that are no longer active."""
        all_segments = self._written()
        return list(
            map(
                self._folder,
                sorted(set(all_segments) - set(get_active_ranges(all_segments))),
            )
        )

    def add(
        self,
        df: DataFrame,
        first_batch: int,
        last_batch: int,
        last_id: int,
        buckets: int | None = None,
    ) -> None:
        """Index the rows of a batch range, replacing any segments from `first_batch` onward."""
        prior_segments = [
            segment for segment in self.segments() if segment.last < first_batch
        ]
        row_counts = [*(segment.n_rows for segment in prior_segments), df.count()]
        compaction_start = find_compaction_start(row_counts)
        to_compact = prior_segments[compaction_start:]
        n_rows = sum(row_counts[compaction_start:])
        segment = IndexSegment(
            number=max((segment.number for segment in self._written()), default=0) + 1,
            first=to_compact[0].first if to_compact else first_batch,
            last=last_batch,
            last_id=last_id,
            n_rows=n_rows,
            buckets=buckets or max(1, math.ceil(n_rows / IDS_PER_BUCKET)),
        )
        # Aggregate before bucketing so that a heavily duplicated review doesn't skew its bucket.
        counts_df = sum_copies_by_key(
            union_all([to_count_deltas(df), *map(self._table, to_compact)])
        )
        self._write(segment, counts_df.repartition(segment.buckets, *REVIEW_KEY))

    def look_up(self, segment: IndexSegment, lookup_keys: LookupKeys) -> DataFrame:
        """Return a segment's `copies` counts for the reviews in `lookup_keys`."""
        n_bytes = files.get_folder_size(self._spark, self._folder(segment))
        return lookup_keys.pick(self._table(segment), n_bytes, segment.buckets)

    def _write(self, segment: IndexSegment, counts_df: DataFrame) -> None:
        writer = with_bucket_columns(
            counts_df, REVIEW_KEY, segment.buckets
        ).write.options(**SMALL_PAGE_OPTIONS)
        writer = writer.bucketBy(segment.buckets, *REVIEW_KEY).sortBy("key_place")
        with files.own_folder(self._spark, f"{self._path}/_staging") as staging_dir:
            staged_path = files.qualify_path(self._spark, f"{staging_dir}/ids")
            with self._catalog_entry() as table_name:
                writer.saveAsTable(table_name, "parquet", path=staged_path)
            files.FolderPublisher(self._spark).publish(
                staged_path, self._folder(segment)
            )

    def _table(self, segment: IndexSegment) -> DataFrame:
        with self._catalog_entry() as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({_COLUMNS}) USING parquet
                    CLUSTERED BY ({", ".join(REVIEW_KEY)}) INTO {segment.buckets} BUCKETS
                    LOCATION {{location}}""",
                # The catalog would resolve a relative path against the warehouse directory.
                location=files.qualify_path(self._spark, self._folder(segment)),
            )
            return self._spark.table(table_name)

    def _written(self) -> list[IndexSegment]:
        """List all written segments, ignoring those in the old format without user names."""
        name_parts = [
            name.split("-") for name in files.list_names(self._spark, self._path)
        ]
        segment_fields = [
            parts[2:] for parts in name_parts if parts[:2] == ["ids", "named"]
        ]
        return sorted(IndexSegment(*map(int, fields)) for fields in segment_fields)

    def _folder(self, segment: IndexSegment) -> str:
        return f"{self._path}/ids-named-{'-'.join(map(str, segment))}"

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires a catalog table.

        The table is dropped on exit, but its files remain.
        """
        table_name = f"review_ids_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def to_count_deltas(
    df: DataFrame, key_cols: Sequence[str] = REVIEW_USER_KEY, sign: int = 1
) -> DataFrame:
    """Select each row's key columns with a `copies` delta of `sign` (+1 or -1)."""
    return df.select(*key_cols, lit(sign).cast("long").alias("copies"))


def sum_copies_by_key(
    df: DataFrame, key_cols: Sequence[str] = REVIEW_USER_KEY
) -> DataFrame:
    """Return one row per key with the sum of its `copies`."""
    return df.groupBy(*key_cols).agg(F.sum("copies").alias("copies"))
