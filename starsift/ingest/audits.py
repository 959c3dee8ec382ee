"""Ingestion audits: fetch coverage, missing reviews and data quality of the store."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from starsift.functions.dates import parse_time, time_literal
from starsift.functions.labels import is_known_topic, is_low_score, is_valid_score
from starsift.functions.missing import decode_missing
from starsift.functions.text import is_valid_translation
from starsift.ingest.id_or_name import get_admitted_rows
from starsift.ingest.known import find_known_ids
from starsift.ingest.sightings import FETCH_KEY, FEED_RECORD_ORDER, latest_sightings
from starsift.operators.joins import Lookup, distinct_keys, skew_join, union_all
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.operators.parallelism import spread
from starsift.operators.ranking import last_per_key
from starsift.sources.history import parse_history
from starsift.sources.json_lines import filter_valid_lines
from starsift.sources.legacy import decode_missing_values
from starsift.vocabulary import REVIEW_KEY, TRANSLATION_FALLBACK


def audit_fetches(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count new, carried-over and late-arriving reviews per app and fetch.

    A fetch with no known reviews does not overlap earlier data, so it is flagged as `possible_gap`.
    """
    app_window = Window.partitionBy("app_id").orderBy("fetched_at")
    fetches = feed.select(*FETCH_KEY).distinct()
    fetches = fetches.withColumn("previous_fetch", lag("fetched_at").over(app_window))
    known_ids = find_known_ids(stored, feed).withColumn("is_stored", lit(True))
    review_window = Window.partitionBy(*REVIEW_KEY).orderBy("fetched_at")
    fetched_reviews = (
        feed.groupBy(*REVIEW_KEY, "fetched_at")
        .agg(
            count("*").alias("landed_rows"),
            count_distinct("record_id").alias("records"),
            F.min("reviewed_at").alias("oldest_at"),
            F.max("reviewed_at").alias("newest_at"),
        )
        .withColumn("seen_before_at", lag("fetched_at").over(review_window))
        .join(known_ids, REVIEW_KEY, "left")
        .transform(Lookup(fetches).join, FETCH_KEY)
    )
    is_new = isnull("is_stored") & isnull("seen_before_at")
    previous_fetch = col("previous_fetch")
    return fetched_reviews.groupBy(*FETCH_KEY, "previous_fetch").agg(
        F.sum("landed_rows").alias("landed_rows"),
        F.sum("records").alias("records"),
        count("*").alias("reviews"),
        count_if(is_new).alias("new_reviews"),
        count_if(col("seen_before_at") == previous_fetch).alias("carried_over"),
        count_if(is_new & (col("oldest_at") < previous_fetch)).alias("late_reviews"),
        F.min("oldest_at").alias("oldest_at"),
        F.max("newest_at").alias("newest_at"),
        every(is_new).alias("possible_gap"),
    )


def audit_app_coverage(
    tracked_apps: DataFrame,
    stored: DataFrame,
    feed: DataFrame,
    period: timedelta = timedelta(days=1),
    start: datetime = datetime(2000, 1, 1),
) -> DataFrame:
    """Report backfill status and missed runs for each tracked app, and flag untracked apps.

    One run is expected per `period`, counted from `start`, between the feed's first and last
    fetches. An app may be fetched at any time within a period.
    """
    elapsed_seconds = (col("fetched_at") - time_literal(start)).cast("decimal(20, 6)")
    period_index = floor(elapsed_seconds / int(period.total_seconds())).cast("long")
    run = col("run")
    fetches = feed.select(*FETCH_KEY).distinct().withColumn("run", period_index)
    fetches, run_metrics = save_with_metrics(
        checkpoint,
        fetches,
        last=F.max(run),
        due=zeroifnull(F.max(run) - F.min(run) + 1),
    )
    app_records = union_all(
        [
            tracked_apps.select("app_id", lit(True).alias("is_tracked")),
            stored.select("app_id", "reviewed_at", lit(True).alias("is_stored")),
            fetches,
        ]
    )
    defect = (
        when(count("is_tracked") == 0, "untracked")
        .when(count("fetched_at") == 0, "never fetched")
        .when(count("is_stored") == 0, "not backfilled")
    )
    is_behind = col("last_run") < run_metrics["last"]
    return (
        app_records.groupBy("app_id")
        .agg(
            defect.alias("defect"),
            count("is_stored").alias("stored_rows"),
            F.max("reviewed_at").alias("newest_stored_at"),
            count_distinct(run).alias("runs"),
            F.max(run).alias("last_run"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            "app_id",
            coalesce("defect", when(is_behind, "behind").otherwise("current")).alias(
                "status"
            ),
            "stored_rows",
            "newest_stored_at",
            (run_metrics["due"] - col("runs")).alias("missed_runs"),
            "last_fetched_at",
        )
    )


def vanished_reviews(feed: DataFrame) -> DataFrame:
    """Find likely deleted reviews: those missing from later fetches that include older reviews.

    Each fetch is first annotated with the oldest review time in any later fetch, which rules out
    most reviews with one lookup. The rest are range-joined to their app's fetches in weekly buckets,
    from when the review was last seen to the last fetch that still covers its review date.
    """
    later_window = Window.partitionBy("app_id").orderBy(desc("fetched_at"))
    later_window = later_window.rowsBetween(Window.unboundedPreceding, -1)
    fetch_lookup = Lookup(
        feed.groupBy(*FETCH_KEY)
        .agg(F.min("reviewed_at").alias("reach"))
        .withColumn("later_reach", F.min("reach").over(later_window))
    )
    missing_reviews = checkpoint(
        latest_sightings(
            feed.select(*REVIEW_KEY, *FEED_RECORD_ORDER, "score", "reviewed_at")
        )
        .transform(fetch_lookup.join, FETCH_KEY)
        .filter(col("later_reach") < col("reviewed_at"))
        .select("app_id", "review_id", "score", "reviewed_at", "fetched_at")
        .withColumnRenamed("fetched_at", "last_seen_at")
    )
    missing_with_day = missing_reviews.withColumn("day", to_date("reviewed_at"))
    fetch_coverage = fetch_lookup.table.dropna(subset="reach").withColumn(
        "day", to_date("reach")
    )
    cumulative_window = Window.partitionBy("app_id").orderBy("day")
    last_fetch_by_day = (
        union_all(
            [
                fetch_coverage.select(*FETCH_KEY, "day"),
                missing_with_day.select("app_id", "day"),
            ]
        )
        .groupBy("app_id", "day")
        .agg(F.max("fetched_at").alias("last_fetch"))
        .withColumn("last_fetch", F.max("last_fetch").over(cumulative_window))
    )

    def to_week_index(time_column: str) -> Column:
        return floor(unix_date(to_date(time_column)) / 7)

    is_missed = (col("fetched_at") > col("last_seen_at")) & (
        col("reach") < col("reviewed_at")
    )
    return (
        skew_join(missing_with_day, last_fetch_by_day, ["app_id", "day"])
        .withColumn(
            "week",
            explode(
                sequence(to_week_index("last_seen_at"), to_week_index("last_fetch"))
            ),
        )
        .join(
            fetch_lookup.table.withColumn("week", to_week_index("fetched_at")),
            ["app_id", "week"],
        )
        .filter(is_missed)
        .groupBy(*missing_reviews.columns)
        .agg(
            F.min("fetched_at").alias("first_missed_at"),
            count("*").alias("missed_fetches"),
        )
    )


def audit_admission_errors(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the reviews that the id-or-name rule drops, duplicates or stores late."""
    admitted = get_admitted_rows(feed, stored)
    events = union_all(
        [
            feed.select(*REVIEW_KEY, "fetched_at"),
            admitted.select(*REVIEW_KEY, col("fetched_at").alias("appended_at")),
            find_known_ids(stored, feed).withColumn("is_stored", lit(True)),
        ]
    )
    review_stats = events.groupBy("app_id", "review_id").agg(
        (count("is_stored") > 0).alias("was_stored"),
        count("appended_at").alias("appended_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min("appended_at").alias("first_appended_at"),
    )
    stored_count = col("appended_rows") + col("was_stored").cast("int")
    finding = (
        when(stored_count == 0, "lost")
        .when(stored_count > 1, "doubled")
        .when(col("first_appended_at") > col("first_fetched_at"), "delayed")
    )
    key_columns = review_stats.columns[:2]
    metric_columns = review_stats.columns[2:]
    return review_stats.select(
        *key_columns, finding.alias("finding"), *metric_columns
    ).filter(isnotnull("finding"))


def reconcile(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Find missing, extra and stale reviews in the store for the apps in a history export."""

    def get_latest_versions(df: DataFrame, order_column: str, alias: str) -> DataFrame:
        compared_fields = struct(
            decode_missing(col("user_name")).alias("name"),
            decode_missing(col("content_original")).alias("text"),
            "score",
        )
        versions = df.select(*REVIEW_KEY, order_column, compared_fields.alias(alias))
        return last_per_key(versions, REVIEW_KEY, [order_column])

    latest_exported = get_latest_versions(
        filter_valid_lines(parse_history(spread(lines, "line_id"))), "line_id", "export"
    )
    stored_in_scope = distinct_keys(lines, ["app_id"]).join(
        stored, ["app_id"], "left_semi"
    )
    latest_stored = get_latest_versions(stored_in_scope, "storage_id", "store")
    export, store = col("export"), col("store")

    def has_changed(field: str) -> Column:
        in_both = export.isNotNull() & store.isNotNull()
        return when(in_both, ~export[field].eqNullSafe(store[field])).alias(
            f"{field}_changed"
        )

    status = (
        when(store.isNull(), "missing")
        .when(export.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        latest_exported.join(latest_stored, REVIEW_KEY, "full")
        .filter(~export.eqNullSafe(store))
        .select(
            "app_id",
            "review_id",
            status.alias("status"),
            export["score"].alias("export_score"),
            store["score"].alias("stored_score"),
            has_changed("name"),
            has_changed("text"),
        )
    )


def audit_collection_quality(documents: DataFrame) -> DataFrame:
    """Count the legacy collection's rows that fail each data quality check, per app."""
    score = col("score")
    translation = col("content_english")
    topic = col("topic")
    reply_time = parse_time(col("replied_at"))
    defect_conditions = {
        "no_text": isnull("content_original") & isnull("content"),
        "no_time": isnull("reviewed_at"),
        "bad_score": ~is_valid_score(score),
        "unenriched": is_low_score(score) & (translation.isNull() | topic.isNull()),
        "invalid_translations": ~is_valid_translation(translation),
        "fallback_translations": translation == TRANSLATION_FALLBACK,
        "stray_topics": ~is_known_topic(topic),
        "unreadable_reply_times": isnotnull("replied_at") & reply_time.isNull(),
        "early_replies": reply_time < col("reviewed_at"),
    }
    # Count distinct IDs separately to keep the ten counters out of that shuffle.
    review_counts = documents.groupBy("app_id").agg(
        count_distinct("review_id").alias("reviews")
    )
    defect_counts = [
        count_if(condition).alias(name) for name, condition in defect_conditions.items()
    ]
    duplicate_count = (col("total_rows") - col("reviews")).alias("surplus_rows")
    return (
        decode_missing_values(documents)
        .groupBy("app_id")
        .agg(count("*").alias("total_rows"), *defect_counts)
        .join(review_counts, "app_id")
        .select("app_id", "total_rows", duplicate_count, *defect_conditions)
    )
