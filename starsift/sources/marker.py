"""The single "last updated" record written by the ingest job and shown in the report."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from starsift.functions.dates import (
    format_refresh_time,
    parse_refresh_time,
    time_literal,
)
from starsift.sources.schemas import REFRESH_MARKER
from starsift.sources.tables import SnapshotTable


class RefreshMarker:
    """The store's last refresh time. Falls back to `initial`, if given, until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._spark = spark
        self._table = SnapshotTable(spark, path, REFRESH_MARKER)
        self._initial = initial
        self._is_forward_only = False

    def forward_only(self) -> "RefreshMarker":
        """Return a copy that never moves the timestamp backward, for jobs ingesting old fetches."""
        marker = copy(self)
        marker._is_forward_only = True
        return marker

    def read(self) -> DataFrame:
        """Return the marker's `last_updated` record."""
        if self._initial is not None and not self._table.exists():
            return self._initial
        return self._table.read()

    def time(self) -> datetime | None:
        """Return the recorded run time, or None if there is none."""
        return (
            self.read().agg(F.max(parse_refresh_time(col("last_updated")))).first()[0]
        )

    def stamp(self, run_time: datetime) -> None:
        """Create or overwrite the marker with `run_time`."""
        run_df = self._spark.range(1, numPartitions=1).toDF("step")
        with self.stage(
            run_df.withColumn("run_time", time_literal(run_time))
        ) as publish_next:
            publish_next()

    def stage(self, runs_df: DataFrame) -> AbstractContextManager[Callable[[], None]]:
        """Stage markers for successive runs in one job, yielding a callback to publish the next one.

        `runs_df` contains each run's `run_time` and zero-based `step`.
        """
        if self._is_forward_only and (last_refresh := self.time()):
            runs_df = runs_df.withColumn(
                "run_time", greatest("run_time", time_literal(last_refresh))
            )
        formatted_time = format_refresh_time(col("run_time"))
        return self._table.stage(runs_df.withColumn("last_updated", formatted_time))

    def stamp_latest_fetch(self, feed: DataFrame) -> None:
        """Set the marker to the feed's latest fetch time. Do nothing if the feed is empty."""
        latest_fetch_time = feed.agg(F.max("fetched_at")).first()[0]
        if latest_fetch_time is not None:
            self.stamp(latest_fetch_time)
