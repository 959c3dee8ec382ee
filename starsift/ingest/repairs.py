"""Outage-tolerant repair of stored translations.

A fallback passes format validation, so a row repaired with one would never be retried. This module
replaces a translation only with a valid response. Other rows are left unchanged for the next run to
pick up. Call counts are tracked per row so that the next run prioritizes unattempted rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when

from starsift.enrichment.breaker import CircuitBreaker
from starsift.enrichment.dialogues import REPAIR_WITHOUT_FALLBACK
from starsift.enrichment.model import Model, ask_model
from starsift.enrichment.prompts import TRANSLATE
from starsift.enrichment.saved import QUESTION_KEY_COLUMNS, split_into_batches
from starsift.enrichment.schedule import SCHEDULE_FIELDS, RetrySchedule
from starsift.functions.text import is_valid_translation
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.sources.schemas import INT, LONG, TEXT, schema
from starsift.sources.store import ENRICHMENT_COLUMNS, ReviewStore
from starsift.sources.tables import KeyedTable
from starsift.vocabulary import TRANSLATION_FALLBACK

# `new_english` is null until the model returns a valid response.
_ATTEMPT_SCHEMA = schema(
    storage_id=LONG,
    app_id=TEXT,
    review_id=TEXT,
    old_english=TEXT,
    new_english=TEXT,
    runs=INT,
    calls=INT,
    **SCHEDULE_FIELDS,
)


class DeferringRepair:
    """Repairs a store's malformed translations, deferring rows without a valid model response.

    With `fallbacks`, fallback translations from earlier outages are retried too. A response that
    happens to match the fallback text still resolves its row.
    """

    def __init__(self, store: ReviewStore, fallbacks: bool = False):
        self._store, self._fallbacks = store, fallbacks
        self._attempts = KeyedTable(
            store.spark, f"{store.path}/repairs", _ATTEMPT_SCHEMA, ["storage_id"]
        )

    def run(
        self,
        model: Model,
        max_failures: int | None = None,
        schedule: RetrySchedule | None = None,
    ) -> None:
        """Attempt each pending row once. `max_failures` and `schedule` work as in `DeferringRun`.

        Responses are persisted before the store is patched, so they survive an interruption.
        """
        if max_failures is not None:
            model = CircuitBreaker(model, max_failures)
        faulty = self._store.read().filter(self._is_faulty(col("content_english")))
        faulty = checkpoint(
            faulty.select("storage_id", *QUESTION_KEY_COLUMNS, *ENRICHMENT_COLUMNS)
        )
        pending = self._with_attempts(faulty).filter(isnull("new_english"))
        pending = schedule.due(pending) if schedule else pending
        has_replied = False
        metric_exprs = {name: count_if(name) for name in ("replied", "unasked")}
        metric_exprs["settled"] = count("new_english")
        for batch in split_into_batches(pending, model.rows_per_save, "storage_id"):
            attempts, metrics = save_with_metrics(
                checkpoint, _ask(batch, model), **metric_exprs
            )
            has_replied |= bool(metrics["replied"])
            if schedule and has_replied:
                attempts = schedule.postpone(attempts, isnull("new_english"))
            self._attempts.merge(attempts.filter(~col("unasked")))
            if metrics["unasked"] and not metrics["settled"]:
                break
        repaired = self._with_attempts(faulty).filter("new_english != content_english")
        self._store.patch(repaired.withColumn("content_english", col("new_english")))
        self._attempts.retire()

    def read(self) -> DataFrame:
        """Return each attempted row with its old and new translation, `runs` and `calls`."""
        return self._attempts.read().drop(*SCHEDULE_FIELDS)

    def copy_to(self, target: ReviewStore) -> None:
        """Copy the attempts table to a copy of the store, unless it already has one."""
        attempts = DeferringRepair(target)._attempts
        if self._attempts.exists() and not attempts.exists():
            attempts.replace(self._attempts.read())

    def _is_faulty(self, english: Column) -> Column:
        is_malformed = ~is_valid_translation(english)
        return (
            is_malformed | (english == TRANSLATION_FALLBACK)
            if self._fallbacks
            else is_malformed
        )

    def _with_attempts(self, faulty: DataFrame) -> DataFrame:
        attempts = self._attempts.read().drop("app_id", "review_id", "old_english")
        return faulty.join(attempts, "storage_id", "left").fillna(0, ["runs", "calls"])


def _ask(df: DataFrame, model: Model) -> DataFrame:
    """Retry each translation and return the updated attempts with `replied` and `unasked` flags."""
    reply, new_calls = (
        col(f"outcomes.{TRANSLATE}.{name}") for name in ("reply", "calls")
    )
    resumed = df.withColumn(f"asked_{TRANSLATE}", col("calls"))
    return ask_model(resumed, model, [REPAIR_WITHOUT_FALLBACK]).withColumns(
        {
            "old_english": col("content_english"),
            "new_english": when(is_valid_translation(reply), reply),
            "runs": col("runs") + (new_calls > 0).cast("int"),
            "calls": col("calls") + new_calls,
            "replied": reply.isNotNull(),
            "unasked": new_calls == 0,
        }
    )
