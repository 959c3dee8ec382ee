"""Streaming complaint views: unanswered complaints, the latest per topic, and bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from starsift.functions.dates import hour_start, month_number, seconds_between
from starsift.functions.labels import is_low_score
from starsift.functions.numbers import rounded_ratio
from starsift.ingest.sightings import FEED_RECORD_ORDER
from starsift.operators.joins import flag_matching, union_all
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.operators.ranking import newest_first, newest_per_group
from starsift.reports.lists import APP_TOPIC_KEY, DEFAULT_ROW_LIMIT, labelled
from starsift.reports.tallies import filter_dated
from starsift.sources.schemas import INT, LONG, TEXT, TIME, schema
from starsift.sources.tables import KeyedTable, PartitionedTable
from starsift.streaming.deliveries import LiveTable, SeenKeys
from starsift.streaming.withdrawals import RevisableView
from starsift.vocabulary import REVIEW_KEY

WAITING_COMPLAINT = schema(
    app_id=TEXT,
    review_id=TEXT,
    score=INT,
    content=TEXT,
    reviewed_at=TIME,
    first_seen_at=TIME,
    last_seen_at=TIME,
    waiting_seconds=LONG,
)
_OBSERVED_REVIEW = schema(
    app_id=TEXT,
    review_id=TEXT,
    first_seen_at=TIME,
    latest=schema(fetched_at=TIME, record_id=LONG),
    complaint=schema(score=INT, content=TEXT, reviewed_at=TIME),
)
_BOARD_ENTRY = schema(
    row_no=INT,
    review_id=TEXT,
    storage_id=LONG,
    reviewed_at=TIME,
    score=INT,
    review_text=TEXT,
)
_BOARD_LIST = schema(
    app_id=TEXT,
    topic=TEXT,
    topic_count=LONG,
    delivery=LONG,
    entries=ArrayType(_BOARD_ENTRY),
)
BURST = schema(
    app_id=TEXT, topic=TEXT, started_at=TIME, ended_at=TIME, complaint_count=LONG
)


class UnansweredComplaints(LiveTable):
    """Queue of reviews whose latest feed record has a low score and no reply.

    A state table tracks each review's latest record, so late data cannot overwrite newer data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._queue = KeyedTable(spark, f"{path}/queue", WAITING_COMPLAINT, REVIEW_KEY)
        self._sighted = KeyedTable(
            spark, f"{path}/sighted", _OBSERVED_REVIEW, REVIEW_KEY
        )
        super().__init__(path, self._queue, self._sighted)

    def prepare(self, feed: DataFrame) -> DataFrame:
        is_unanswered = is_low_score(col("score")) & isnull("reply_content")
        return feed.select(
            *REVIEW_KEY,
            col("fetched_at").alias("first_seen_at"),
            struct(*FEED_RECORD_ORDER).alias("latest"),
            when(is_unanswered, struct("score", "content", "reviewed_at")).alias(
                "complaint"
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = checkpoint(
            batch_df.unionByName(self._sighted.read(among=batch_df))
            .groupBy(*REVIEW_KEY)
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max("latest").alias("latest"),
                max_by("complaint", "latest").alias("complaint"),
            )
        )
        updates_df = state_df.select(
            "*", "complaint.*", col("latest.fetched_at").alias("last_seen_at")
        )
        wait_seconds = seconds_between(
            col("reviewed_at"), greatest("reviewed_at", "last_seen_at")
        )
        self._queue.merge(
            updates_df.withColumn("waiting_seconds", wait_seconds), isnull("complaint")
        )
        self._sighted.merge(state_df)

    def read(self) -> DataFrame:
        return self._queue.read()


class TopicBoard(RevisableView):
    """Each app's topic shares and latest complaints per topic, from a stream of stored reviews.

    The output table is the only state, so only `revise` can restore a review evicted from the top
    N. A micro-batch rewrites only the lists it adds to, and shares are computed at read time.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_topic: int = DEFAULT_ROW_LIMIT
    ):
        self._board = KeyedTable(spark, f"{path}/board", _BOARD_LIST, APP_TOPIC_KEY)
        self._limit = rows_per_topic
        super().__init__(path, self._board)

    def prepare(self, reviews: DataFrame) -> DataFrame:
        review_text = col("content_original").alias("review_text")
        return labelled(filter_dated(reviews)).select(
            *APP_TOPIC_KEY,
            "review_id",
            "storage_id",
            "reviewed_at",
            "score",
            review_text,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = newest_per_group(batch_df, APP_TOPIC_KEY, self._limit)
        new_df = latest_df.withColumnRenamed("group_rows", "topic_count")
        existing_df = (
            self._board.read(among=batch_df)
            .select("*", inline("entries"))
            .drop("entries")
        )
        # Every row repeats its list's count, so sum only the first row of each list.
        topic_count = when(col("row_no") == 1, col("topic_count"))
        row_number = F.row_number().over(
            Window.partitionBy(*APP_TOPIC_KEY).orderBy(*newest_first())
        )
        entry = when(col("row_no") <= self._limit, struct(*_BOARD_ENTRY.names))
        lists_df = (
            union_all([new_df, existing_df])
            .withColumns({"topic_count": topic_count, "row_no": row_number})
            .groupBy(*APP_TOPIC_KEY)
            .agg(
                F.sum("topic_count").alias("topic_count"),
                collect_list(entry).alias("entries"),
                (F.max("delivery") >= batch_id).eqNullSafe(True).alias("is_replay"),
            )
        )
        self._board.merge(
            lists_df.filter(~col("is_replay")).withColumn("delivery", lit(batch_id))
        )

    def revise(
        self, retracted_df: DataFrame, active_df: DataFrame, batch_id: int
    ) -> None:
        lists_df = (
            newest_per_group(active_df, APP_TOPIC_KEY, self._limit)
            .groupBy(*APP_TOPIC_KEY, col("group_rows").alias("topic_count"))
            .agg(collect_list(struct(*_BOARD_ENTRY.names)).alias("entries"))
        )
        updates_df = (
            retracted_df.select(*APP_TOPIC_KEY)
            .distinct()
            .join(lists_df, APP_TOPIC_KEY, "left")
        )
        self._board.merge(
            updates_df.withColumn("delivery", lit(batch_id)), isnull("entries")
        )

    def read(self) -> DataFrame:
        topic_count = col("topic_count")
        share_pct = rounded_ratio(
            topic_count * 100, F.sum(topic_count).over(Window.partitionBy("app_id"))
        )
        lists_df = self._board.read().withColumn("share_pct", share_pct)
        return lists_df.select(
            *APP_TOPIC_KEY, inline("entries"), topic_count, "share_pct"
        ).drop("review_id")


class ComplaintBursts(RevisableView):
    """Sessions of complaints per app and topic, with gaps of less than an hour.

    Complaints in the same clock hour always share a session, so each micro-batch is pre-aggregated
    to one span per hour. Regardless of an app's volume, only those spans are merged with existing
    bursts, and only in the affected month partitions. Bursts that cross a month boundary are merged
    at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spans = PartitionedTable(spark, f"{path}/bursts", BURST)
        key_types = {
            "review_id": TEXT,
            "app_id": TEXT,
            "topic": TEXT,
            "reviewed_at": TIME,
        }
        self._seen = SeenKeys(spark, f"{path}/seen", **key_types)
        super().__init__(path, self._spans, self._seen.table)

    def prepare(self, reviews: DataFrame) -> DataFrame:
        return labelled(filter_dated(reviews)).select(
            *REVIEW_KEY, "topic", "reviewed_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = _aggregate_hourly_spans(
            self._seen.first_arrivals(batch_df, batch_id)
        )
        hourly_df, metrics = save_with_metrics(
            checkpoint, hourly_df, months=collect_set("part")
        )
        spans_df = self._spans.read(metrics["months"]).unionByName(hourly_df)
        self._spans.replace(
            metrics["months"],
            _sessionize_spans(spans_df, [*APP_TOPIC_KEY, "part"]),
            version=batch_id,
        )

    def revise(
        self, retracted_df: DataFrame, active_df: DataFrame, batch_id: int
    ) -> None:
        """Recompute affected bursts. A complaint counts until all its duplicates are retracted."""
        month = month_number(col("reviewed_at"))
        retracted_df, metrics = save_with_metrics(
            checkpoint, retracted_df.distinct(), months=collect_set(month)
        )
        active_df = active_df.filter(month.isin(metrics["months"])).distinct()
        flagged_df = flag_matching(
            retracted_df, active_df, retracted_df.columns, "stands"
        )
        self._seen.table.merge(flagged_df.filter(~col("stands")), remove_if=lit(True))
        spans_df = flag_matching(
            self._spans.read(metrics["months"]), retracted_df, APP_TOPIC_KEY, "is_stale"
        )
        recomputed_df = _sessionize_spans(
            _aggregate_hourly_spans(active_df), [*APP_TOPIC_KEY, "part"]
        )
        spans_df = union_all([spans_df.filter(~col("is_stale")), recomputed_df])
        self._spans.replace(metrics["months"], spans_df, version=batch_id)

    def read(self) -> DataFrame:
        """Return bursts, excluding single complaints, which are stored to merge with late data."""
        spans_df = self._spans.read().drop("part")
        one_hour = expr("INTERVAL 1 HOUR")
        near_boundary = month_number(col("started_at") - one_hour) < month_number(
            col("ended_at") + one_hour
        )
        merged_df = spans_df.filter(~near_boundary).unionByName(
            _sessionize_spans(spans_df.filter(near_boundary), APP_TOPIC_KEY)
        )
        return merged_df.filter(col("complaint_count") > 1)


def _aggregate_hourly_spans(complaints: DataFrame) -> DataFrame:
    hourly_df = complaints.groupBy(
        *APP_TOPIC_KEY, hour_start(col("reviewed_at")).alias("hour")
    ).agg(
        F.min("reviewed_at").alias("started_at"),
        F.max("reviewed_at").alias("ended_at"),
        count("*").alias("complaint_count"),
    )
    return hourly_df.withColumn("part", month_number(col("hour"))).drop("hour")


def _sessionize_spans(spans_df: DataFrame, group_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", col("started_at") >= max_prior_end + expr("INTERVAL 1 HOUR")
        )
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(*group_cols, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("complaint_count").alias("complaint_count"),
        )
        .drop("burst")
    )
