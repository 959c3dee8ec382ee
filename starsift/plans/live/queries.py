"""Streaming queries that each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.lineage import work_folder
from starsift.sources.landed import DataFolder
from starsift.sources.legacy import from_documents
from starsift.streaming.complaints import (
    ComplaintBursts,
    TopicBoard,
    UnansweredComplaints,
)
from starsift.streaming.model_calls import EnrichmentLag, ModelHealth
from starsift.streaming.ratings import LiveDailyRatings


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily rating and sentiment metrics, applying review edits from the feed."""
    feed = DataFolder(spark, data_dir).stream("review_feed")
    return LiveDailyRatings(spark, work_folder(spark, "daily-ratings")).catch_up(feed)


def stream_unanswered_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the queue of complaints awaiting a developer reply."""
    feed = DataFolder(spark, data_dir).stream("review_feed")
    return UnansweredComplaints(spark, work_folder(spark, "unanswered")).catch_up(feed)


def stream_topic_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each app's topic shares and latest complaints per topic."""
    reviews = from_documents(DataFolder(spark, data_dir).stream("review_store"))
    return TopicBoard(spark, work_folder(spark, "topic-board")).catch_up(reviews)


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally detect bursts of closely spaced complaints per app and topic."""
    reviews = from_documents(DataFolder(spark, data_dir).stream("review_store"))
    return ComplaintBursts(spark, work_folder(spark, "bursts")).catch_up(reviews)


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the model's failure rate, latency and token usage over a one-hour sliding window."""
    calls = DataFolder(spark, data_dir).stream("model_calls")
    return ModelHealth(spark, work_folder(spark, "model-health")).catch_up(calls)


def stream_enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the lag from fetching a complaint to its translation and topic classification."""
    data = DataFolder(spark, data_dir)
    lag = EnrichmentLag(spark, work_folder(spark, "enrichment-lag"))
    return lag.catch_up(data.stream("review_feed"), data.stream("model_calls"))
