"""Incremental ingest: deduplicate, enrich complaints, append, and update the refresh marker."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from starsift.enrichment.enrich import enrich
from starsift.enrichment.model import Model
from starsift.enrichment.saved import ReplyCache
from starsift.enrichment.schedule import RetrySchedule
from starsift.ingest import known
from starsift.ingest.id_or_name import FETCHES_PER_PASS, admit_in_passes
from starsift.ingest.late_parts import PendingFetches
from starsift.ingest.outages import DeferringRun
from starsift.ingest.sightings import as_reviews, latest_sightings
from starsift.operators.lineage import checkpoint
from starsift.sources.landed import filter_by_locale
from starsift.sources.marker import RefreshMarker
from starsift.sources.store import ReviewStore, order_by_run
from starsift.vocabulary import HOME_COUNTRY, HOME_LANG


@dataclass(frozen=True)
class Ingest:
    """Appends the new reviews for one locale to a store, unenriched if there is no model.

    Failed model requests get a fallback value. With `defer`, they are retried in later runs
    instead. In that mode, a run stops calling the model after `max_failures` consecutive failures,
    and `schedule` applies backoff to requests that keep failing; see `DeferringRun`.
    """

    store: ReviewStore
    marker: RefreshMarker
    model: Model | None
    lang: str = HOME_LANG
    country: str = HOME_COUNTRY
    defer: bool = False
    max_failures: int | None = None
    schedule: RetrySchedule | None = None

    def __post_init__(self):
        if self.defer and self.model is None:
            raise ValueError("Deferring takes a model.")
        if (self.max_failures is not None or self.schedule) and not self.defer:
            raise ValueError("A run can only stop asking if it may defer the rest.")

    def by_id(
        self, feed_df: DataFrame, selector: known.RecordSelector = latest_sightings
    ) -> None:
        """Append one feed record for each review missing from the store, in a single run.

        The append is atomic and deduplicated against the whole store, so rerunning an interrupted
        or completed ingest creates no duplicates.
        """
        locale_df = self._own_rows(feed_df)
        enricher = self._replies()
        unseen_df = known.drop_known(
            locale_df, self.store.ids_among(locale_df), selector
        )
        self.store.append(enricher.enrich(unseen_df))
        self.marker.stamp_latest_fetch(feed_df)
        enricher.finish()
        self.store.refresh_index()
        self.store.limit_batches()

    def by_id_or_name(
        self, feed_df: DataFrame, fetches_per_pass: int = FETCHES_PER_PASS
    ) -> None:
        """Ingest each app's pending fetches by the id-or-name rule, oldest first.

        Each run writes the next fetch of every app as one batch. The fetch-to-batch mapping is
        logged first, so a fetch is complete exactly when its batch is published. An interrupted
        job resumes from that log, and late-arriving apps are still ingested.

        The feed should contain all records landed so far for each of its fetches. A fetch that has
        changed since its run is then reprocessed with the app's later fetches (see `late_parts`),
        and the store ends up with the same rows as if everything had landed at once.
        """
        locale_df = self._own_rows(feed_df)
        enricher = self._replies()
        job_id = uuid.uuid4().hex
        pending = PendingFetches(locale_df, self.store)
        batch_label = concat(lit(f"run-{job_id}-"), col("turn"))
        numbered_fetches = pending.turns
        if numbered_fetches.size:
            self.store.fetches.plan(
                numbered_fetches.table.withColumn("taken_by", batch_label)
            )

        for fetch_range, admitted_df in admit_in_passes(
            locale_df, pending.held_before(), numbered_fetches, fetches_per_pass
        ):
            enriched_df = checkpoint(
                enricher.enrich(as_reviews(pending.reconcile(admitted_df, fetch_range)))
            )
            with (
                self.store.stage(
                    order_by_run(enriched_df, "turn").withColumn("batch", batch_label)
                ) as staged,
                self.marker.stage(
                    _compute_watermarks(numbered_fetches.table, fetch_range)
                ) as advance_marker,
            ):
                for fetch_number in fetch_range:
                    staged.publish(f"run-{job_id}-{fetch_number}")
                    advance_marker()
        self.marker.stamp_latest_fetch(feed_df)
        enricher.finish()
        self.store.refresh_index()
        self.store.limit_batches()

    def _replies(self) -> ReplyCache | DeferringRun:
        if self.defer:
            return DeferringRun(
                self.store, self.model, self.max_failures, self.schedule
            )
        return ReplyCache(self.store.spark, f"{self.store.path}/replies", self.model)

    def _own_rows(self, feed_df: DataFrame) -> DataFrame:
        return filter_by_locale(feed_df, self.lang, self.country)


def enrich_unseen_complaints(
    feed_df: DataFrame, stored_df: DataFrame, model: Model
) -> DataFrame:
    """Translate and label the fetched complaints that aren't stored, without modifying the store.

    The result is checkpointed eagerly, so downstream actions don't repeat paid model calls.
    """
    return checkpoint(enrich(known.get_unseen_complaints(feed_df, stored_df), model))


def _compute_watermarks(fetches_df: DataFrame, fetch_range: range) -> DataFrame:
    """Return each run's watermark: a time up to which all fetches are ingested once it commits."""
    in_range_df = fetches_df.filter(
        col("turn").between(fetch_range[0], fetch_range[-1])
    )
    step = (col("turn") - fetch_range.start).alias("step")
    return in_range_df.groupBy(step).agg(F.min("fetched_at").alias("run_time"))
