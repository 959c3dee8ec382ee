"""Parquet tables with atomic writes, so an interrupted job never leaves partial data visible.

Rows are written under `_staging`, which Spark's readers ignore, and then renamed into place. This
requires a single writer per table and a file system with atomic folder renames. Published data is
immutable, so readers see a consistent snapshot. `retire` deletes superseded folders, but only those
written by the same run, and only after they have been superseded for a few versions.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit
from pyspark.sql.types import StructField, StructType

from starsift import files
from starsift.operators.joins import union_all
from starsift.operators.ranking import last_per_key
from starsift.sources.app_lots import (
    MIN_SEARCH_BYTES,
    SMALL_PAGE_OPTIONS,
    LookupKeys,
    with_bucket_columns,
)
from starsift.sources.schemas import (
    FLAG,
    INT,
    LONG,
    TEXT,
    conform_to_schema,
    empty_table,
)

# Batch numbers are zero-padded so that their names sort in numeric order.
SEQUENCE_FORMAT = "%010d"

# A reader must finish within this many subsequent writes, after which its files may be deleted.
RETAINED_VERSIONS = 8


class BatchTable:
    """An append-only table of named batches, each published atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = StructType([*schema, StructField("batch", TEXT)])
        self.partition_by = ["batch", *partition_by]
        self.own_folders = files.FolderPublisher(spark)
        self._options = options or {}

    def batches(self) -> list[str]:
        """Return the sorted names of the published batches."""
        return _list_batches(self.spark, self.path)

    def name_for(self, label: str) -> str:
        """Return the published name for a batch staged under `label`."""
        return label

    def next_name(self) -> str:
        """Return a zero-padded batch number higher than any published one."""
        published = self.batches()
        next_number = max(
            (int(name) + 1 for name in published if name.isdigit()), default=0
        )
        return SEQUENCE_FORMAT % max(next_number, len(published))

    def folder(self, batch: str) -> str:
        """Return the path where a batch is published."""
        return f"{self.path}/batch={batch}"

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all by default, with the batch name in the `batch` column."""
        batches = self.batches() if batches is None else batches
        return self.read_folders([self.folder(batch) for batch in batches])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given batch or partition folders of this table."""
        if not folders:
            return empty_table(self.spark, self.layout)
        reader = self.spark.read.schema(self.layout).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.layout.names)

    def append(self, df: DataFrame, batch: str | None = None) -> str:
        """Publish the rows as one batch, by default the next numbered one, and return its name.

        The write is skipped if the batch exists, so appending under the same name is idempotent.
        """
        batch = batch or self.next_name()
        if batch not in self.batches():
            with self.stage(df, batch) as staged:
                staged.publish(batch)
        return batch

    @contextmanager
    def stage(
        self, df: DataFrame, batch: str | None = None
    ) -> Iterator["StagedBatches"]:
        """Stage rows as one batch, or by their `batch` column, for validation and publishing."""
        df = conform_to_schema(df, self.layout)
        target = "rows"
        partition_cols = self.partition_by
        if batch is not None:
            # Write directly to the batch folder, since partitioning by `batch` would reorder rows.
            df = df.drop("batch")
            target = f"rows/batch={batch}"
            partition_cols = partition_cols[1:]
        with files.own_folder(self.spark, f"{self.path}/_staging") as staging:
            df.write.options(**self._options).partitionBy(*partition_cols).parquet(
                f"{staging}/{target}"
            )
            yield StagedBatches(self, f"{staging}/rows")


@dataclass(frozen=True)
class StagedBatches:
    """Batches that are written but not yet visible in their table."""

    table: BatchTable
    path: str

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.spark.read.schema(self.table.layout).parquet(self.path)

    def batches(self) -> list[str]:
        """Return the sorted names of the non-empty staged batches."""
        return _list_batches(self.table.spark, self.path)

    def require_rows(self, expected: int) -> None:
        """Raise an error if the staged row count differs from `expected`."""
        if (actual := self.read().count()) != expected:
            raise RuntimeError(f"The job read {expected} rows but wrote {actual}.")

    def publish(self, batch: str) -> str:
        """Publish one batch, even if it is empty, and return its name in the table."""
        name = self.table.name_for(batch)
        self.table.own_folders.publish(
            f"{self.path}/batch={batch}", self.table.folder(name)
        )
        return name


class VersionedTable(ABC):
    """Base class for tables in which later writes supersede some earlier folders."""

    def __init__(self, versions: BatchTable):
        self._versions = versions

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return bool(self._versions.batches())

    def superseded(self, grace: int = 0) -> list[str]:
        """Return the folders that were already superseded before the last `grace` writes."""
        batches = self._versions.batches()
        return self._needless(batches[: max(0, len(batches) - grace)])

    def retire(self, grace: int = RETAINED_VERSIONS) -> None:
        """Delete the `superseded` folders that were written by this instance."""
        for folder in self.superseded(grace):
            self._versions.own_folders.remove(folder)

    @abstractmethod
    def _needless(self, batches: list[str]) -> list[str]:
        """Return the superseded folders, treating `batches` as the table's complete history."""


class SnapshotTable(VersionedTable):
    """A table that is overwritten in full. Readers see the latest published version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(BatchTable(spark, path, schema))

    @property
    def version(self) -> int:
        """The latest version number, or -1 if the table was never written."""
        return max(map(int, self._versions.batches()), default=-1)

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._versions.read(self._versions.batches()[-1:]).drop("batch")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write the next version, or the given one unless it already exists."""
        self._versions.append(
            df, SEQUENCE_FORMAT % (self.version + 1 if version is None else version)
        )

    @contextmanager
    def stage(self, df: DataFrame) -> Iterator[Callable[[], None]]:
        """Stage several versions in one job, ordered by the zero-based `step` column.

        Yields a function that publishes the next staged version on each call.
        """
        first_version = self.version + 1
        versions = count(first_version)
        batch = format_string(SEQUENCE_FORMAT, col("step") + first_version)
        with self._versions.stage(df.withColumn("batch", batch)) as staged:
            yield lambda: staged.publish(SEQUENCE_FORMAT % next(versions))

    def _needless(self, batches: list[str]) -> list[str]:
        return [self._versions.folder(batch) for batch in batches[:-1]]


class PartitionedTable(VersionedTable):
    """A table with a few numbered partitions, such as months. A version stores only changed ones."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        schema = StructType([*schema, StructField("part", INT)])
        super().__init__(BatchTable(spark, path, schema, ["part"]))
        self._listings: dict[str, list[str]] = {}

    def parts(self) -> list[int]:
        """Return all partitions that have ever been written."""
        return sorted(self._newest_folders(self._versions.batches()))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or all by default, with the `part` column."""
        latest = self._newest_folders(self._versions.batches())
        folders = [
            folder
            for part, folder in latest.items()
            if partitions is None or part in partitions
        ]
        return self._versions.read_folders(folders).drop("batch")

    def replace(
        self, partitions: Collection[int], df: DataFrame, version: int | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, unless `version` already exists."""
        batch = (
            self._versions.next_name() if version is None else SEQUENCE_FORMAT % version
        )
        if batch in self._versions.batches():
            return
        with self._versions.stage(df, batch) as staged:
            # A partition that is now empty still needs a folder to supersede its earlier versions.
            for part in partitions:
                files.make_folder(
                    df.sparkSession, f"{staged.path}/batch={batch}/part={part}"
                )
            staged.publish(batch)

    def _needless(self, batches: list[str]) -> list[str]:
        active = set(self._newest_folders(batches).values())
        superseded = []
        for batch in batches[:-1]:
            folders = set(self._newest_folders([batch]).values())
            superseded += (
                sorted(folders - active)
                if folders & active
                else [self._versions.folder(batch)]
            )
        return superseded

    def _newest_folders(self, batches: list[str]) -> dict[int, str]:
        latest = {}
        for folder in map(self._versions.folder, batches):
            if folder not in self._listings:
                names = files.list_names(self._versions.spark, folder)
                self._listings[folder] = [
                    name for name in names if name.startswith("part=")
                ]
            for name in self._listings[folder]:
                latest[int(name.removeprefix("part="))] = f"{folder}/{name}"
        return latest


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads apply the deltas to the latest full snapshot. Once `max_pending` delta batches accumulate,
    the latest are compacted into one, stopping at the first batch that is much larger than all later
    ones combined. A row is therefore rewritten only a few times in total, not every few upserts. If
    `app_id` is part of the key, key lookups skip most other rows, as described in `app_lots`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_pending: int = 16,
    ):
        log_schema = StructType([*schema, StructField("removed", FLAG)])
        self._is_placed = "app_id" in key
        if self._is_placed:
            log_schema.add("app_lot", INT).add("key_place", LONG)
        options = SMALL_PAGE_OPTIONS if self._is_placed else None
        super().__init__(BatchTable(spark, path, log_schema, options=options))
        self._columns = schema.names
        self._key = list(key)
        self._max_pending = max_pending

    @property
    def merges_pattern(self) -> str:
        """A glob that matches the delta batch of each merge, excluding compacted copies."""
        return self._versions.folder("*-changes")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in `among`."""
        if among is None or not self.exists():
            return self._current(self._versions.read)
        lookup = LookupKeys(
            conform_to_schema(among.select(*self._key), self._versions.layout),
            self._key,
        )
        return self._current(lambda batches: self._pick(batches, lookup))

    def read_lots(self, buckets: Collection[int]) -> DataFrame:
        """Read the current rows in the given app buckets. Requires `app_id` to be part of the key."""
        in_buckets = col("app_lot").isin(*buckets)
        return self._current(
            lambda batches: self._versions.read(batches).filter(in_buckets)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._write(df, "full")

    def merge(self, df: DataFrame, remove_if: Column | None = None) -> None:
        """Upsert rows, one per key, and delete those that match `remove_if`."""
        is_removed = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        self._write(df.withColumn("removed", is_removed), "changes")
        active = self._live(self._versions.batches())
        if sum(not batch.endswith("-full") for batch in active) >= self._max_pending:
            self._fold(active)

    def _current(self, read_batches: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Apply the deltas to the full snapshot, using only the rows that `read_batches` returns."""
        active = self._live(self._versions.batches())
        snapshot_batches = [batch for batch in active if batch.endswith("-full")]
        delta_batches = active[len(snapshot_batches) :]
        snapshot = read_batches(snapshot_batches)
        deltas = read_batches(delta_batches)
        latest = (
            last_per_key(deltas, self._key, ["batch"])
            if len(delta_batches) > 1
            else deltas
        )
        unchanged = snapshot.join(deltas, self._key, "left_anti")
        return unchanged.unionByName(latest.filter(~col("removed"))).select(
            *self._columns
        )

    def _pick(self, batches: list[str], lookup: LookupKeys) -> DataFrame:
        """Read the rows matching the lookup keys. Large batches are searched individually."""
        large_sizes = {
            batch: n for batch in batches if (n := self._size(batch)) > MIN_SEARCH_BYTES
        }
        small_matches = lookup.pick(
            self._versions.read([b for b in batches if b not in large_sizes])
        )
        large_matches = (
            lookup.pick(self._versions.read([batch]), n)
            for batch, n in large_sizes.items()
        )
        return union_all([small_matches, *large_matches])

    def _size(self, batch: str) -> int:
        return files.get_folder_size(self._versions.spark, self._versions.folder(batch))

    def _fold(self, active: list[str]) -> None:
        sizes = list(map(self._size, active))
        start = max(0, len(active) - 2)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start:
            latest = last_per_key(
                self._versions.read(active[start:]), self._key, ["batch"]
            )
            self._write(latest, f"since-{active[start].partition('-')[0]}")
        else:
            self.replace(self.read())

    def _needless(self, batches: list[str]) -> list[str]:
        active = self._live(batches)
        return [
            self._versions.folder(batch) for batch in batches if batch not in active
        ]

    def _write(self, df: DataFrame, kind: str) -> None:
        last_version = max(
            (int(name.partition("-")[0]) for name in self._versions.batches()),
            default=-1,
        )
        if self._is_placed:
            df = with_bucket_columns(
                conform_to_schema(df, self._versions.layout), self._key
            )
            df = df.hint("rebalance", "app_lot").sortWithinPartitions("key_place")
        self._versions.append(df, f"{SEQUENCE_FORMAT % (last_version + 1)}-{kind}")

    @staticmethod
    def _live(batches: list[str]) -> list[str]:
        """Return the batches not superseded by a later full snapshot or compaction."""
        active = []
        for batch in batches:
            match batch.split("-")[1:]:
                case ["full"]:
                    active = []
                case ["since", first_compacted]:
                    active = [
                        earlier for earlier in active if earlier < first_compacted
                    ]
            active.append(batch)
        return active


def _list_batches(spark: SparkSession, path: str) -> list[str]:
    names = files.list_names(spark, path)
    return [name.removeprefix("batch=") for name in names if name.startswith("batch=")]
