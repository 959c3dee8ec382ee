"""The full review report for every app: score cards, trends, shares and topic tables."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    date_add,
    explode,
    lit,
    map_from_arrays,
)

from starsift.functions.dates import END_SLACK_DAYS, default_start
from starsift.operators.joins import union_all
from starsift.operators.lineage import checkpoint, save_table
from starsift.reports import sections
from starsift.reports.listings import with_downloads
from starsift.reports.lists import localize_tables, filter_report_range, topic_tables
from starsift.reports.requests import is_covered
from starsift.reports.tallies import ALL_MEASURES, daily_aggregates
from starsift.vocabulary import LANGUAGES, PERIODS

_REPORT_KEY = ["app_id", "report_period"]


@dataclass(frozen=True)
class Report:
    """One DataFrame per report section, each with one or more rows per app and `report_period`."""

    score_cards: DataFrame
    rating_trend: DataFrame
    sentiment_trend: DataFrame
    sentiment_share: DataFrame
    topic_share: DataFrame
    topic_reviews: DataFrame

    def publish(self, path: str) -> "Report":
        """Write each section to a new table under `path` and return a report backed by them."""
        spark = self.score_cards.sparkSession
        # Write the sections concurrently, since most are too small to saturate the cluster.
        with ThreadPoolExecutor(len(vars(self))) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(save_table), df, f"{path}/{name}"
                )
                for name, df in vars(self).items()
            ]
            return Report(*[future.result() for future in futures])

    def metrics(self) -> DataFrame:
        """Return all metrics in one long-format table, for tools that need a single data source."""
        header_cols = ["downloads", "last_updated"]
        cards = self.score_cards.drop("total_label", *header_cols).withColumn(
            "item", lit("all")
        )
        unpivoted = union_all(
            [
                _unpivot_section("score_cards", cards, "item"),
                _unpivot_section("rating_trend", self.rating_trend, "bucket"),
                _unpivot_section("sentiment_trend", self.sentiment_trend, "bucket"),
                _unpivot_section("sentiment_share", self.sentiment_share, "sentiment"),
                _unpivot_section("topic_share", self.topic_share, "topic"),
            ]
        )
        return unpivoted.join(
            self.score_cards.select(*_REPORT_KEY, *header_cols), _REPORT_KEY
        )


def build_report(
    reviews: DataFrame,
    listings: DataFrame,
    marker: DataFrame,
    today: date,
    periods: Sequence[str] = PERIODS,
    language: str = LANGUAGES[0],
    start: date | None = None,
    end: date | None = None,
    row_limit: int | None = None,
    end_slack_days: int = END_SLACK_DAYS,
) -> Report:
    """Build the report for each period, over the given dates or the period's default range.

    Only the widest date range is read. All sections derive from one checkpoint of its daily
    aggregates, so they stay consistent under concurrent appends to the store. With
    `end_slack_days=0`, reviews after the end date are excluded.
    """
    if not periods or not set(periods) <= set(PERIODS) or language not in LANGUAGES:
        raise ValueError(
            f"A report needs periods from {PERIODS} and a language from {LANGUAGES}."
        )
    end = end or today
    starts = {
        period: lit(start or default_start(lit(today), period)) for period in periods
    }
    in_range = filter_report_range(
        reviews, array_min(array(*starts.values())), end, end_slack_days
    )
    start_map = map_from_arrays(lit(list(starts)), array(*starts.values()))
    daily_df = (
        checkpoint(daily_aggregates(in_range, ALL_MEASURES))
        .select("*", explode(start_map).alias("report_period", "range_start"))
        .withColumn("last_day", date_add(lit(end), end_slack_days))
        .filter(is_covered())
    )

    last_updated = marker.agg(F.max("last_updated")).scalar()
    cards = with_downloads(sections.score_cards(daily_df, _REPORT_KEY), listings)
    tables = topic_tables(in_range, daily_df, _REPORT_KEY, lit(row_limit))
    return Report(
        score_cards=cards.withColumn("last_updated", last_updated),
        rating_trend=sections.rating_trend(daily_df, col("report_period"), _REPORT_KEY),
        sentiment_trend=sections.sentiment_trend(
            daily_df, col("report_period"), _REPORT_KEY
        ),
        sentiment_share=sections.sentiment_share(daily_df, _REPORT_KEY),
        topic_share=sections.topic_share(daily_df, _REPORT_KEY),
        topic_reviews=localize_tables(tables, _REPORT_KEY, lit(language)),
    )


def _unpivot_section(name: str, section: DataFrame, item_col: str) -> DataFrame:
    metric_cols = [
        column for column in section.columns if column not in (*_REPORT_KEY, item_col)
    ]
    return section.select(
        *_REPORT_KEY,
        lit(name).alias("section"),
        col(item_col).cast("string").alias("item"),
        *[col(metric).cast("double") for metric in metric_cols],
    ).unpivot([*_REPORT_KEY, "section", "item"], metric_cols, "metric", "metric_value")
