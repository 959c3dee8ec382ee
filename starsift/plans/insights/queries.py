"""Analytical queries on ratings, complaints, developer replies and reviewers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.learning.forecast import forecast_complaints
from starsift.operators.lineage import save_table, work_folder
from starsift.reports import audience, listings, lists, ratings, replies, topics
from starsift.sources.landed import DataFolder

FORECAST_START = date(2024, 8, 19)


def rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's trailing 30-day and lifetime rating for every day."""
    return ratings.rolling_rating(DataFolder(spark, data_dir).reviews())


def version_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app version's rating and top complaint topic with the previous version."""
    return ratings.version_ratings(DataFolder(spark, data_dir).reviews())


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each app's rating history into stable segments using change point detection."""
    return ratings.segment_ratings(DataFolder(spark, data_dir).reviews())


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly complaint counts, shares and growth per app and topic."""
    return topics.topic_trend(DataFolder(spark, data_dir).labelled_reviews())


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a topic's complaint count spikes above its recent baseline."""
    return topics.complaint_spikes(DataFolder(spark, data_dir).labelled_reviews())


def topic_rating_drag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each app's topics by their negative impact on its rating."""
    return topics.topic_rating_impact(DataFolder(spark, data_dir).reviews())


def most_helpful_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten complaints by helpful votes per app and topic."""
    return lists.most_helpful(DataFolder(spark, data_dir).reviews())


def listed_vs_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing snapshot with cumulative review metrics as of its fetch time."""
    data = DataFolder(spark, data_dir)
    return listings.compare_listings_to_reviews(data.home_listings(), data.reviews())


def genre_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each app's monthly rating within its genre."""
    data = DataFolder(spark, data_dir)
    return listings.genre_benchmark(data.reviews(), data.home_listings())


def developer_reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize developer reply counts and delays by app, month and sentiment."""
    return replies.reply_report(DataFolder(spark, data_dir).reviews())


def approx_reply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate reply delay quantiles per app and overall."""
    return replies.delay_quantiles(DataFolder(spark, data_dir).reviews())


def score_changes_after_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score changes for reviews with and without a developer reply."""
    return replies.score_changes(DataFolder(spark, data_dir).table("review_feed"))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save theta sketches of user names per app and month, then estimate distinct name counts."""
    sketches = audience.build_name_sketches(DataFolder(spark, data_dir).reviews())
    return audience.estimate_distinct_names(
        save_table(sketches, work_folder(spark, "name-summaries"))
    )


def review_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast each app's daily complaint count over a two-week horizon."""
    return forecast_complaints(DataFolder(spark, data_dir).reviews(), start_date)
