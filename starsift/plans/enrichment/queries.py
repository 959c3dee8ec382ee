"""LLM enrichment and cost queries. Model responses are replayed from the data folder's call log."""

from pyspark.sql import DataFrame, SparkSession

from starsift.enrichment import enrich, prompts, reuse, usage
from starsift.ingest.known import get_unseen_complaints, get_unseen_reviews
from starsift.ingest.sightings import get_latest_complaints
from starsift.operators.lineage import work_folder
from starsift.plans.workspace import load_recorded_model
from starsift.reports import label_quality
from starsift.sources.landed import DataFolder


def translate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every fetched complaint, with retries, format validation and a repair pass."""
    data = DataFolder(spark, data_dir)
    df = enrich.translate(
        get_latest_complaints(data.table("review_feed")), load_recorded_model(data)
    )
    return df.select(
        "app_id", "review_id", "content_english", "calls", "repaired", "is_valid"
    )


def classify_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every fetched complaint by topic, with retries and a fallback."""
    data = DataFolder(spark, data_dir)
    df = enrich.classify(
        get_latest_complaints(data.table("review_feed")), load_recorded_model(data)
    )
    return df.select("app_id", "review_id", "raw_reply", "topic", "calls")


def reuse_stored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new complaints, calling the model only for texts with no reusable stored response."""
    data = DataFolder(spark, data_dir)
    complaints = get_unseen_complaints(data.home_feed(), data.reviews())
    return reuse.enrich_with_reuse(
        complaints, data.reviews(), load_recorded_model(data)
    ).drop("cut_short")


def model_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the translation and topic requests for new complaints to files and return them."""
    data = DataFolder(spark, data_dir)
    path = work_folder(spark, "model-requests")
    prompts.write_model_requests(
        get_unseen_reviews(data.home_feed(), data.reviews()), path
    )
    return prompts.read_model_requests(spark, path)


def model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls, token usage and cost by app, task and day."""
    return usage.daily_cost(DataFolder(spark, data_dir).table("model_calls"))


def model_retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize model call outcomes by attempt number."""
    return usage.retry_profile(DataFolder(spark, data_dir).table("model_calls"))


def unrecognized_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw model responses that were stored instead of a valid topic."""
    return label_quality.unrecognized_topics(DataFolder(spark, data_dir).reviews())


def topic_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often duplicate texts were assigned different topics."""
    return label_quality.label_consistency(
        DataFolder(spark, data_dir).labelled_reviews()
    )


def topic_audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Sample up to ten labelled reviews per app and topic for a manual audit."""
    return label_quality.audit_sample(
        DataFolder(spark, data_dir).labelled_reviews(), seed
    )
