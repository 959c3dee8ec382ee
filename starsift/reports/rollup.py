"""Daily rating totals, updated incrementally from the feed so reports avoid rescanning reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date

from starsift.ingest.known import get_unseen_reviews
from starsift.ingest.sightings import FEED_RECORD_ORDER, first_sightings
from starsift.reports.tallies import RATING_MEASURES, measure_expr
from starsift.sources.schemas import (
    DATE,
    INT,
    LONG,
    TEXT,
    TIME,
    conform_to_schema,
    schema,
)
from starsift.sources.tables import BatchTable, SnapshotTable
from starsift.vocabulary import REVIEW_KEY

_DAILY_TOTALS_SCHEMA = schema(
    app_id=TEXT,
    review_date=DATE,
    **dict.fromkeys(RATING_MEASURES, LONG),
    fetched_at=TIME,
    storage_id=LONG,
)
_COUNTED_REVIEW_SCHEMA = schema(
    app_id=TEXT, review_id=TEXT, fetched_at=TIME, reviewed_at=TIME, score=INT
)


class DailyRollup:
    """Totals per app and day, seeded from the store on first refresh and updated from the feed.

    Each refresh first appends the new reviews to a write-ahead log, and version n of the totals
    includes the first n log batches. A refresh interrupted between the two writes is completed by
    the next one. No review is counted twice, whether the ingest or the rollup processes it first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = SnapshotTable(spark, f"{path}/totals", _DAILY_TOTALS_SCHEMA)
        self._counted = BatchTable(spark, f"{path}/counted", _COUNTED_REVIEW_SCHEMA)

    def read(self) -> DataFrame:
        """Read the daily totals, usable as input to the score card and sentiment sections."""
        daily_totals = self._totals.read().filter(isnotnull("review_date"))
        return daily_totals.drop("storage_id").withColumnRenamed(
            "fetched_at", "last_fetch"
        )

    def refresh(self, stored: DataFrame, feed: DataFrame) -> None:
        """Add uncounted feed reviews to the totals by review date, using their earliest records."""
        if not self._totals.exists():
            self._totals.replace(
                _merge_totals(_to_daily_totals(stored.drop("fetched_at")))
            )
        # Storage ids increase monotonically, so the max in the totals is the seed's high-water mark.
        max_seed_id = self._totals.read().agg(F.max("storage_id")).scalar()
        seeded = stored.filter(col("storage_id") <= max_seed_id)
        counted_keys = seeded.select(*REVIEW_KEY).union(
            self._counted.read().select(*REVIEW_KEY)
        )
        feed_records = feed.select(
            *REVIEW_KEY, *FEED_RECORD_ORDER, "reviewed_at", "score"
        )
        self._counted.append(
            get_unseen_reviews(feed_records, counted_keys, first_sightings)
        )

        batches = self._counted.batches()
        delta = _to_daily_totals(self._counted.read(batches[self._totals.version :]))
        self._totals.replace(
            _merge_totals(self._totals.read().unionByName(delta)), version=len(batches)
        )


def _to_daily_totals(reviews: DataFrame) -> DataFrame:
    measures = {name: measure_expr(name) for name in RATING_MEASURES}
    with_measures = reviews.withColumns(
        {"review_date": to_date("reviewed_at"), **measures}
    )
    return conform_to_schema(with_measures, _DAILY_TOTALS_SCHEMA)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("app_id", "review_date").agg(
        *[F.sum(name).alias(name) for name in RATING_MEASURES],
        *[F.max(name).alias(name) for name in ("fetched_at", "storage_id")],
    )
