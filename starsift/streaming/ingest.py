"""Streaming version of the recurring ingest job."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.ingest.daily import Ingest
from starsift.ingest.sightings import first_sightings
from starsift.sources.fetch_files import FetchQuarantine
from starsift.sources.held_parts import DeliveryBuffer
from starsift.streaming.deliveries import for_each_delivery


def follow_feed(
    ingest: Ingest, feed: DataFrame, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Start enriching and appending the first record of each new review as fetch files arrive.

    Reviews are deduplicated against the store itself. This covers the full history and makes
    replaying a micro-batch after a restart idempotent.
    """
    return for_each_delivery(
        feed,
        lambda batch_df, _: ingest.by_id(batch_df, first_sightings),
        progress_path,
        every,
    )


def follow_lines(
    ingest: Ingest, lines: DataFrame, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Like `follow_feed`, for JSON from `stream_lines`. Malformed lines are quarantined."""
    quarantine = FetchQuarantine(ingest.store.spark, ingest.store.path)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest.by_id(quarantine.sift(batch_df), first_sightings)

    return for_each_delivery(lines, process_batch, progress_path, every)


def follow_files(
    ingest: Ingest, listed: DataFrame, progress_path: str, every: str | None = None
) -> StreamingQuery:
    """Like `follow_feed`, for Parquet from `stream_files`. Corrupt files are quarantined."""
    quarantine = FetchQuarantine(ingest.store.spark, ingest.store.path)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest.by_id(quarantine.sift_files(batch_df), first_sightings)

    return for_each_delivery(listed, process_batch, progress_path, every)


def start_streaming_ingest(
    ingest: Ingest,
    stream: DataFrame,
    path: str,
    every: str | None = None,
    parse_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ingesting with ID-or-name deduplication, however fetches are split across files.

    After each micro-batch, the store matches the result of one batch job over all files so far.
    The required `DeliveryBuffer` is stored under `path`, alongside the streaming checkpoint.
    `parse_batch`, a `FetchQuarantine` method, converts a micro-batch of lines or files to feed rows.
    """
    buffer = DeliveryBuffer(ingest.store.spark, path)
    ingest = replace(ingest, marker=ingest.marker.forward_only())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer.add(parse_batch(batch_df) if parse_batch else batch_df, str(batch_id))
        with buffer.changed_fetches() as feed:
            ingest.by_id_or_name(feed)

    return for_each_delivery(stream, process_batch, f"{path}/progress", every)
