"""Track which fetches a store has ingested and how much of each had arrived at the time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from starsift.sources.schemas import LONG, TEXT, TIME, schema
from starsift.sources.segments import CompactingTable
from starsift.sources.tables import KeyedTable

# One row per app and fetch: a digest of the landed records, the last storage id before the fetch's
# first run, and the label of the batch that will ingest it (null once ingestion is confirmed).
_PLANNED_FETCH_SCHEMA = schema(
    app_id=TEXT, fetched_at=TIME, landed=LONG, after_id=LONG, taken_by=TEXT
)


class FetchLog:
    """Write-ahead log of fetches. A fetch is complete exactly when its run's batch is published."""

    def __init__(self, spark: SparkSession, path: str, rows: CompactingTable):
        self.table = KeyedTable(
            spark, path, _PLANNED_FETCH_SCHEMA, ["app_id", "fetched_at"]
        )
        self._rows = rows

    def plan(self, fetches: DataFrame) -> None:
        """Upsert each fetch's next run. A completed fetch is pending again until that run commits."""
        self.table.merge(fetches)

    def read(self) -> DataFrame:
        """Return the latest plan for each fetch, with an `is_done` flag."""
        batch_label = col("taken_by")
        is_done = batch_label.isNull() | batch_label.isin(self._rows.unmerged_labels())
        return self.table.read().withColumn("is_done", is_done)

    def confirmed(self) -> DataFrame:
        """Return all plans, clearing the labels of completed ones so they don't depend on batches."""
        return self.read().withColumn(
            "taken_by", when(~col("is_done"), col("taken_by"))
        )

    def confirm(self) -> None:
        """Persist the status of completed fetches before their batches are compacted."""
        if self.table.exists():
            unconfirmed_df = self.read().filter(col("is_done") & isnotnull("taken_by"))
            self.table.merge(unconfirmed_df.drop("taken_by"))
