"""Daily rating aggregates that are updated when reviews are edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest

from starsift.functions.dates import month_number
from starsift.ingest.sightings import FEED_RECORD_ORDER, latest_sightings
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.reports.tallies import (
    RATING_MEASURES,
    SENTIMENT_MEASURES,
    measure_expr,
    filter_dated,
    mean_score,
    roll_up,
)
from starsift.sources.schemas import DATE, INT, LONG, TEXT, TIME, schema
from starsift.sources.tables import KeyedTable, PartitionedTable
from starsift.streaming.deliveries import LiveTable
from starsift.vocabulary import REVIEW_KEY

_OBSERVATION = schema(
    app_id=TEXT,
    review_id=TEXT,
    fetched_at=TIME,
    record_id=LONG,
    reviewed_at=TIME,
    score=INT,
)
_DAILY_RATING = schema(
    app_id=TEXT, review_date=DATE, **dict.fromkeys(RATING_MEASURES, LONG)
)
_DAY_KEY = ["app_id", "review_date", "part"]


class LiveDailyRatings(LiveTable):
    """Rating aggregates per app and day, counting only the latest feed record of each review.

    Each micro-batch subtracts its reviews' previous records from the totals and adds the latest
    ones. Only month partitions whose totals change are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._counted = KeyedTable(spark, f"{path}/counted", _OBSERVATION, REVIEW_KEY)
        self._days = PartitionedTable(spark, f"{path}/days", _DAILY_RATING)
        super().__init__(path, self._counted, self._days)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(*REVIEW_KEY, *FEED_RECORD_ORDER, "reviewed_at", "score")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = checkpoint(self._counted.read(among=batch_df))
        latest_df = checkpoint(latest_sightings(batch_df.unionByName(previous_df)))
        delta_df = roll_up(
            _entries(latest_df, 1).union(_entries(previous_df, -1)),
            _DAY_KEY,
            RATING_MEASURES,
        )
        delta_df = delta_df.filter(greatest(*map(F.abs, RATING_MEASURES)) > 0)
        delta_df, metrics = save_with_metrics(
            checkpoint, delta_df, months=collect_set("part")
        )
        daily_df = roll_up(
            self._days.read(metrics["months"]).unionByName(delta_df),
            _DAY_KEY,
            RATING_MEASURES,
        )
        # Write the totals first: a replay skips the existing version, and the upsert is idempotent.
        self._days.replace(
            metrics["months"],
            daily_df.filter(col("review_count") > 0),
            version=batch_id,
        )
        self._counted.merge(latest_df)

    def read(self) -> DataFrame:
        return self._days.read().select(
            "app_id",
            "review_date",
            "review_count",
            mean_score().alias("avg_score"),
            *SENTIMENT_MEASURES,
        )


def _entries(records_df: DataFrame, sign: int) -> DataFrame:
    signed_measures = [
        (measure_expr(name) * sign).alias(name) for name in RATING_MEASURES
    ]
    month = month_number(col("review_date")).alias("part")
    return filter_dated(records_df).select(
        "app_id", "review_date", month, *signed_measures
    )
