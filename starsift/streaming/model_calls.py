"""Streaming views of the model call log: health metrics and enrichment lag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    try_divide,
    when,
    window,
)

from starsift.enrichment.prompts import TOPIC, TRANSLATE
from starsift.enrichment.usage import TOKEN_KINDS, billed_tokens
from starsift.functions.dates import seconds_between
from starsift.functions.labels import is_low_score
from starsift.functions.numbers import percent
from starsift.operators.joins import Lookup, union_all
from starsift.sources.schemas import DATE, INT, LONG, TEXT, TIME, schema
from starsift.sources.tables import BatchTable, KeyedTable, SnapshotTable
from starsift.streaming.deliveries import LiveTable, SeenKeys
from starsift.vocabulary import REVIEW_KEY

_HEALTH_SUMS = ["calls", "failed_calls", "timed_calls", "latency_sum", "tokens"]
_HEALTH_WINDOW = schema(
    task=TEXT,
    window_start=TIME,
    window_end=TIME,
    **dict.fromkeys(_HEALTH_SUMS, LONG),
    max_latency_ms=INT,
)

_REPLY = schema(app_id=TEXT, review_id=TEXT, task=TEXT, called_at=TIME, call_date=DATE)
_REPLY_TIMES = {TRANSLATE: "translated_at", TOPIC: "labelled_at"}
REVIEW_LAG = schema(
    app_id=TEXT,
    review_id=TEXT,
    queued_at=TIME,
    translated_at=TIME,
    labelled_at=TIME,
    lag_seconds=LONG,
)


class ModelHealth(LiveTable):
    """Failure rate, latency and token usage per task over a sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
    ):
        self._windows = SnapshotTable(spark, f"{path}/windows", _HEALTH_WINDOW)
        self._window = window("called_at", window_duration, slide_duration)
        self._seen = SeenKeys(spark, f"{path}/seen", call_id=LONG, app_id=TEXT)
        super().__init__(path, self._windows, self._seen.table)

    def prepare(self, calls: DataFrame) -> DataFrame:
        return calls.select(
            "call_id",
            "app_id",
            "task",
            "called_at",
            isnull("reply").alias("failed"),
            when(isnotnull("reply"), F.col("latency_ms")).alias("latency_ms"),
            sum(map(billed_tokens, TOKEN_KINDS)).alias("tokens"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delta_df = (
            self._seen.first_arrivals(batch_df, batch_id)
            .groupBy("task", self._window)
            .agg(
                count("*").alias("calls"),
                count_if("failed").alias("failed_calls"),
                count("latency_ms").alias("timed_calls"),
                F.sum("latency_ms").alias("latency_sum"),
                F.sum("tokens").alias("tokens"),
                F.max("latency_ms").alias("max_latency_ms"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )
        windows_df = (
            self._windows.read()
            .unionByName(delta_df)
            .groupBy("task", "window_start", "window_end")
            .agg(
                *[F.sum(name).alias(name) for name in _HEALTH_SUMS],
                F.max("max_latency_ms").alias("max_latency_ms"),
            )
        )
        self._windows.replace(windows_df, version=batch_id)

    def read(self) -> DataFrame:
        return self._windows.read().select(
            "task",
            "window_start",
            "window_end",
            "calls",
            "failed_calls",
            percent(F.col("failed_calls"), F.col("calls")).alias("failure_pct"),
            try_divide("latency_sum", "timed_calls").alias("avg_latency_ms"),
            "max_latency_ms",
            "tokens",
        )


class EnrichmentLag(LiveTable):
    """Tracks when each complaint in the feed was queued, translated and labelled with a topic.

    Either stream may run ahead, and a late fetch can make a review's queue time earlier. All reply
    times are therefore logged by date, and each micro-batch reads the dates its fetches can match.
    """

    def __init__(self, spark: SparkSession, path: str, max_lag_hours: int = 24):
        self._replies = BatchTable(spark, f"{path}/replies", _REPLY, ["call_date"])
        self._reviews = KeyedTable(spark, f"{path}/reviews", REVIEW_LAG, REVIEW_KEY)
        self._patience = make_dt_interval(hours=lit(max_lag_hours))
        super().__init__(path, self._reviews)

    def prepare(self, feed: DataFrame, calls: DataFrame) -> DataFrame:
        queued_df = feed.filter(is_low_score(F.col("score"))).select(
            *REVIEW_KEY, F.col("fetched_at").alias("queued_at")
        )
        replies_df = calls.filter(isnotnull("reply")).select(
            *REVIEW_KEY, "task", "called_at"
        )
        return union_all([queued_df, replies_df])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        queued_at = F.col("queued_at")
        called_at = F.col("called_at")
        queued_df, replies_df = (
            batch_df.filter(col.isNotNull()) for col in (queued_at, called_at)
        )
        bounds = F.min(queued_at), F.max(queued_at) + self._patience, F.max(called_at)
        start_date, end_date, last_call_date = batch_df.agg(
            *map(to_date, bounds)
        ).first()
        previous_df = self._reviews.read(among=batch_df)
        queue_lookup = Lookup(
            union_all([queued_df, previous_df])
            .groupBy(*REVIEW_KEY)
            .agg(F.min(queued_at).alias("queued_at"))
        )
        on_time_df = (
            union_all(
                [
                    replies_df,
                    self._logged(start_date, end_date),
                    _unpivot_reply_times(previous_df),
                ]
            )
            .drop("queued_at")
            .transform(queue_lookup.join, REVIEW_KEY)
            .filter(called_at.between(queued_at, queued_at + self._patience))
        )
        if last_call_date:
            dated_replies_df = replies_df.withColumn("call_date", to_date(called_at))
            self._replies.append(dated_replies_df, f"{last_call_date}-{batch_id}")
        self._reviews.merge(
            _aggregate_first_replies(union_all([queue_lookup.table, on_time_df]))
        )

    def read(self) -> DataFrame:
        return self._reviews.read()

    def _logged(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Read logged replies in a date range. Each batch name starts with its last call date."""
        batches = [
            name
            for name in self._replies.batches()
            if start_date and name >= str(start_date)
        ]
        return self._replies.read(batches).filter(
            F.col("call_date").between(start_date, end_date)
        )


def _unpivot_reply_times(lag_df: DataFrame) -> DataFrame:
    """Unpivot the lag table's reply timestamps to one row per review and task."""
    time_cols = [F.col(name).alias(task) for task, name in _REPLY_TIMES.items()]
    return lag_df.select(*REVIEW_KEY, *time_cols).unpivot(
        REVIEW_KEY, None, "task", "called_at"
    )


def _aggregate_first_replies(events_df: DataFrame) -> DataFrame:
    """Aggregate a union of queued reviews and their on-time replies into lag table rows."""
    first_reply_exprs = [
        F.min(when(F.col("task") == task, F.col("called_at"))).alias(name)
        for task, name in _REPLY_TIMES.items()
    ]
    is_enriched = isnotnull("translated_at") & isnotnull("labelled_at")
    lag_seconds = seconds_between(
        F.col("queued_at"), greatest("translated_at", "labelled_at")
    )
    lag_df = events_df.groupBy(*REVIEW_KEY, "queued_at").agg(*first_reply_exprs)
    return lag_df.withColumn("lag_seconds", when(is_enriched, lag_seconds))
