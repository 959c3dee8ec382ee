"""Micro-batch processing of file streams, with no data loss or duplicates after a restart."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from starsift.operators.lineage import checkpoint
from starsift.sources.schemas import LONG, empty_table, schema
from starsift.sources.tables import BatchTable, KeyedTable, VersionedTable


def for_each_delivery(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    progress_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its batch ID to `handler`.

    If `every` gives a trigger interval, such as "5 minutes", the query keeps running; otherwise it
    stops after processing all available data. After a restart, the last micro-batch may be replayed
    with the same batch ID.
    """
    spark = stream.sparkSession

    def handle_in_session(batch_df: DataFrame, batch_id: int) -> None:
        # Use the original session: the stream's own may disable AQE, and with it skew handling.
        handler(empty_table(spark, batch_df.schema).union(batch_df), batch_id)

    writer = stream.writeStream.foreachBatch(handle_in_session)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", progress_path).start()


class SeenKeys:
    """Deduplication state that maps each key to the ID of the first micro-batch containing it."""

    def __init__(self, spark: SparkSession, path: str, **key: DataType):
        self._key = list(key)
        self.table = KeyedTable(spark, path, schema(**key, delivery=LONG), self._key)

    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record new keys and return their distinct rows. A replay returns the same rows."""
        seen_df = self.table.read(among=batch_df).filter(col("delivery") < batch_id)
        # An anti-join would be pushed below distinct() and shuffle every duplicate.
        joined_df = batch_df.distinct().join(seen_df, self._key, "left")
        new_df = checkpoint(joined_df.filter(isnull("delivery")).drop("delivery"))
        self.table.merge(new_df.withColumn("delivery", lit(batch_id)))
        return new_df


class LiveTable(ABC):
    """A materialized table updated from one or more streams, stored alongside its checkpoint.

    While running, it expires old, superseded versions that it wrote to its `tables`. A stream
    reading from a store can record its starting position at `start_note`, in the same directory.
    """

    def __init__(self, path: str, *tables: VersionedTable):
        self._progress_path = f"{path}/progress"
        self.tables = tables
        self.start_note = f"{path}/start"

    def follow(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start updating the table, resuming from the last checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            for table in self.tables:
                table.retire()

        return for_each_delivery(
            self.prepare(*streams), process_batch, self._progress_path, every
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.follow(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the table. Must be idempotent when the latest micro-batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""


class DeliveryCounts(LiveTable):
    """Counts how often a store's stream emits each `storage_id`, to audit what consumers get."""

    def __init__(self, spark: SparkSession, path: str):
        self._ids = BatchTable(spark, f"{path}/ids", schema(storage_id=LONG))
        super().__init__(path)

    def prepare(self, reviews: DataFrame) -> DataFrame:
        return reviews.select("storage_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ids.append(batch_df, str(batch_id))

    def read(self) -> DataFrame:
        return self._ids.read().groupBy("storage_id").count()
