"""Buffer partial deliveries so that fetches can be reassembled.

The id-or-name deduplication rule needs every record received for a fetch and for the app's later
fetches. A stream reads each file once, and the landing directory may be cleared before late data
arrives.

Each delivery is stored as a batch whose name includes the date of its latest fetch. An on-time
delivery therefore reads only that day's batches, and a late one reads those since its fetch date.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date

from starsift import files
from starsift.operators.joins import Lookup
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.sources.app_lots import app_lot
from starsift.sources.schemas import FEED, INT, conform_to_schema, schema
from starsift.sources.tables import SEQUENCE_FORMAT, BatchTable

_HELD_RECORD = schema(**{field.name: field.dataType for field in FEED}, app_lot=INT)


class _Delivery(NamedTuple):
    number: int
    last_day: date
    name: str

    @classmethod
    def of(cls, batch_name: str) -> "_Delivery":
        number, last_day, name = batch_name.split("_", 2)
        return cls(int(number), date.fromisoformat(last_day), name)

    @property
    def batch(self) -> str:
        return f"{SEQUENCE_FORMAT % self.number}_{self.last_day}_{self.name}"


class DeliveryBuffer:
    """Buffer of named deliveries of feed rows. Reusing a name replaces the earlier delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._notes = spark, f"{path}/judged"
        self._table = BatchTable(spark, f"{path}/rows", _HELD_RECORD)
        self._own_notes = files.FolderPublisher(spark)

    def add(self, records: DataFrame, name: str) -> None:
        """Store a delivery atomically, preserving duplicate records."""
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                "A delivery's name may hold letters, digits, '_' and '-' only."
            )
        records = conform_to_schema(records, FEED).withColumn("app_lot", app_lot())
        clustered_df = records.hint("rebalance", "app_lot").sortWithinPartitions(
            "app_lot"
        )
        clustered_df, metrics = save_with_metrics(
            checkpoint, clustered_df, day=F.max(to_date("fetched_at"))
        )
        next_number = (
            max(
                [
                    self._last_judged(),
                    *(delivery.number for delivery in self._deliveries()),
                ]
            )
            + 1
        )
        self._table.append(
            clustered_df, _Delivery(next_number, metrics["day"] or date.min, name).batch
        )

    @contextmanager
    def changed_fetches(self) -> Iterator[DataFrame]:
        """Yield each app's buffered records, starting at its earliest fetch in a pending delivery.

        Deliveries are marked as processed only if the block succeeds, so a failure loses none.
        """
        active = self._current()
        last_processed = self._last_judged()
        pending = [delivery for delivery in active if delivery.number > last_processed]
        yield self._since_first_fetch_in(pending, active)
        if pending:
            self._own_notes.make(f"{self._notes}/{pending[-1].number}")
            self._own_notes.remove(f"{self._notes}/{last_processed}")

    def superseded(self, complete_before: date = date.min) -> list[str]:
        """Return the directories of replaced or expired deliveries.

        A processed delivery expires if all its fetches predate `complete_before`. After it is
        deleted, late data for those fetches is evaluated in isolation and retracts no rows.
        """
        last_processed = self._last_judged()
        retained = {
            d
            for d in self._current()
            if d.number > last_processed or d.last_day >= complete_before
        }
        return [
            self._table.folder(d.batch) for d in self._deliveries() if d not in retained
        ]

    def _since_first_fetch_in(
        self, pending: list[_Delivery], active: list[_Delivery]
    ) -> DataFrame:
        pending_df = self._table.read([delivery.batch for delivery in pending])
        first_fetches = pending_df.groupBy("app_id").agg(
            F.min("fetched_at").alias("first")
        )
        first_fetches = Lookup(
            first_fetches, day=F.min(to_date("first")), lots=collect_set(app_lot())
        )
        if (start_date := first_fetches.measured["day"]) is None:
            return pending_df.select(*FEED.names).limit(0)
        records = self._table.read(
            [d.batch for d in active if d.last_day >= start_date]
        ).filter(
            col("app_lot").isin(first_fetches.measured["lots"])
            & (col("fetched_at") >= lit(start_date))
        )
        affected_df = first_fetches.join(records, ["app_id"]).filter(
            col("fetched_at") >= col("first")
        )
        return affected_df.select(*FEED.names)

    def _deliveries(self) -> list[_Delivery]:
        return list(map(_Delivery.of, self._table.batches()))

    def _current(self) -> list[_Delivery]:
        return sorted(
            {delivery.name: delivery for delivery in self._deliveries()}.values()
        )

    def _last_judged(self) -> int:
        return max(map(int, files.list_names(self._spark, self._notes)), default=0)
