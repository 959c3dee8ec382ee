"""End-to-end pipeline for one store: backfill history, ingest fetches and publish the report."""

from datetime import date

from pyspark.sql import DataFrame

from starsift.ingest.backfill import add_missing_reviews
from starsift.ingest.daily import Ingest
from starsift.reports.dashboard import Report, build_report
from starsift.sources.landed import filter_by_locale
from starsift.sources.legacy import decode_missing_values


def run_cycle(
    ingest: Ingest,
    lines_df: DataFrame,
    feed_df: DataFrame,
    listings_df: DataFrame,
    today: date,
    output_path: str,
) -> Report:
    """Backfill missing reviews, ingest by the id-or-name rule, and write a report to a new folder.

    Each step skips data that is already stored, so an interrupted or completed cycle is safe to
    rerun. All report sections reflect the state of the store after the ingest.
    """
    add_missing_reviews(lines_df, ingest.store)
    ingest.by_id_or_name(feed_df)
    locale_listings_df = filter_by_locale(listings_df, ingest.lang, ingest.country)
    report = build_report(
        decode_missing_values(ingest.store.read()),
        locale_listings_df,
        ingest.marker.read(),
        today,
    )
    return report.publish(output_path)
