"""Dashboard queries for the full review report, its individual sections and saved requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.ingest.cycle import run_cycle
from starsift.operators.lineage import work_folder
from starsift.plans.workspace import create_working_ingest
from starsift.reports import listings, lists, requests, sections
from starsift.reports.dashboard import Report, build_report
from starsift.reports.tallies import filter_dated
from starsift.sources.landed import DataFolder
from starsift.sources.schemas import REVIEW_COLUMNS
from starsift.vocabulary import LANGUAGES

# Default report date and the start of the corresponding monthly date range.
REPORT_DAY = date(2024, 8, 31)
MONTHLY_START = date(2024, 2, 29)

# Default run date for the end-to-end pipeline.
CYCLE_DAY = date(2024, 9, 17)


def dashboard_report(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Publish every app's report for each period's default date range and return its metrics."""
    report = _build_dashboard_report(DataFolder(spark, data_dir), today)
    return report.publish(work_folder(spark, "report")).metrics()


def dashboard_topic_tables(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    language: str = "English",
) -> DataFrame:
    """Return the latest complaints per topic for each app and report period."""
    return _build_dashboard_report(
        DataFolder(spark, data_dir), today, language
    ).topic_reviews


def dashboard_review_rows(
    spark: SparkSession,
    data_dir: str,
    start: date = MONTHLY_START,
    end: date = REPORT_DAY,
) -> DataFrame:
    """Return reviews in a date range, cleaned for display and numbered per app, newest first."""
    reviews = lists.review_rows(DataFolder(spark, data_dir).reviews(), start, end)
    return reviews.select(
        "storage_id", "app_id", "row_no", *REVIEW_COLUMNS[1:], "sentiment"
    )


def score_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's average rating, review count and downloads."""
    data = DataFolder(spark, data_dir)
    return listings.with_downloads(
        sections.score_cards(data.reviews()), data.home_listings()
    )


def rating_trend_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's daily review count and mean score, with growth rates."""
    return sections.rating_trend(
        filter_dated(DataFolder(spark, data_dir).reviews()), "day"
    )


def rating_trend_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's weekly review count and mean score, with growth rates."""
    return sections.rating_trend(
        filter_dated(DataFolder(spark, data_dir).reviews()), "week"
    )


def rating_trend_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's monthly review count and mean score, with growth rates."""
    return sections.rating_trend(
        filter_dated(DataFolder(spark, data_dir).reviews()), "month"
    )


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's daily, weekly and monthly sentiment counts, with growth rates."""
    return sections.sentiment_trends(
        filter_dated(DataFolder(spark, data_dir).reviews())
    )


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's share of positive, neutral and negative reviews."""
    return sections.sentiment_share(DataFolder(spark, data_dir).reviews())


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution of each app's labelled complaints."""
    return sections.topic_share(DataFolder(spark, data_dir).reviews())


def latest_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complaints per app and topic in both languages, up to the default limit."""
    return lists.latest_per_topic(DataFolder(spark, data_dir).labelled_reviews())


def newest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's latest reviews, up to the daily fetch size."""
    return lists.newest_reviews(DataFolder(spark, data_dir).reviews())


def app_profile_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked app's latest listing, unpivoted to one row per attribute."""
    data = DataFolder(spark, data_dir)
    profiles = listings.app_profiles(
        data.table("app_listings"), data.table("tracked_apps")
    )
    return listings.profile_sheet(profiles)


def requested_score_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, summary metrics and sentiment distribution for each saved request."""
    return requests.score_cards(*_load_requests_and_reviews(spark, data_dir))


def requested_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating trend for each saved request."""
    return requests.rating_trends(*_load_requests_and_reviews(spark, data_dir))


def requested_sentiment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment trend for each saved request."""
    return requests.sentiment_trends(*_load_requests_and_reviews(spark, data_dir))


def requested_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic percentages shown in each saved request's topic table headers."""
    return requests.topic_shares(
        *_load_requests_and_reviews(spark, data_dir, labelled=True)
    )


def requested_topic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved request's latest complaints per topic, using its language and row limit."""
    return requests.topic_reviews(
        *_load_requests_and_reviews(spark, data_dir, labelled=True)
    )


def rating_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each saved request's rating change from the preceding date range to topics."""
    return requests.rating_drivers(*_load_requests_and_reviews(spark, data_dir))


def collect_and_report(
    spark: SparkSession, data_dir: str, today: date = CYCLE_DAY
) -> DataFrame:
    """Backfill the store, ingest every fetch and return the resulting report metrics."""
    data = DataFolder(spark, data_dir)
    inputs = map(data.table, ("history_lines", "review_feed", "app_listings"))
    return run_cycle(
        create_working_ingest(data), *inputs, today, work_folder(spark, "report")
    ).metrics()


def _build_dashboard_report(
    data: DataFolder, today: date, language: str = LANGUAGES[0]
) -> Report:
    marker = data.table("refresh_marker")
    return build_report(
        data.reviews(), data.home_listings(), marker, today, language=language
    )


def _load_requests_and_reviews(
    spark: SparkSession, data_dir: str, labelled: bool = False
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    reviews = data.labelled_reviews() if labelled else data.reviews()
    return requests.resolve_ranges(data.table("report_requests")), reviews
