"""Ingestion during model outages: failed enrichment requests are retried in later runs.

Each complaint's request, keyed by `question`, has two tasks. The translation task completes on a
well-formed translation, and the topic task on any reply. Incomplete tasks are deferred: the review
is stored with a null in that column, never with a fallback that could be mistaken for a result.

Replies are written to a table of open requests first, then applied to the store. A request is
closed only once both results are confirmed in the store, so an interruption loses no paid reply.
"""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from starsift.enrichment.breaker import CircuitBreaker
from starsift.enrichment.dialogues import WITHOUT_FALLBACKS
from starsift.enrichment.model import Model, ask_model
from starsift.enrichment.prompts import TOPIC, TRANSLATE
from starsift.enrichment.saved import (
    QUESTION_KEY_COLUMNS,
    split_into_batches,
    question_digest,
)
from starsift.enrichment.schedule import SCHEDULE_FIELDS, RetrySchedule
from starsift.functions.labels import normalize_topic
from starsift.functions.text import is_valid_translation
from starsift.operators.joins import Lookup, flag_matching, skew_join
from starsift.operators.lineage import checkpoint, materialize, save_with_metrics
from starsift.sources.schemas import FLAG, INT, LONG, TEXT, schema
from starsift.sources.store import ReviewStore
from starsift.sources.tables import KeyedTable
from starsift.vocabulary import REVIEW_KEY

# Maps each task to the store column it populates.
_TASK_COLUMNS = {TRANSLATE: "content_english", TOPIC: "topic"}

# A request's review rows have storage ids above `after_id`. `unsaved` is true while they may be
# missing one of its results, and `tried_by` is the id of the last run that handled it.
_QUESTION_SCHEMA = schema(
    question=TEXT,
    **dict.fromkeys(QUESTION_KEY_COLUMNS, TEXT),
    tasks=schema(
        **dict.fromkeys(_TASK_COLUMNS, schema(value=TEXT, runs=INT, calls=INT))
    ),
    after_id=LONG,
    unsaved=FLAG,
    tried_by=TEXT,
    **SCHEDULE_FIELDS,
)


def read_tasks(store: ReviewStore) -> DataFrame:
    """Return each task's `status`, `stored_value`, and its counts of `runs` and model `calls`."""
    open_df, closed_df = (
        _get_question_table(store, state).read() for state in ("open", "closed")
    )
    task_structs = [
        struct(lit(task).alias("task"), f"tasks.{task}.*") for task in _TASK_COLUMNS
    ]
    return (
        open_df.unionByName(closed_df.join(open_df, "question", "left_anti"))
        .select("app_id", "review_id", inline(array(*task_structs)))
        .select(
            "app_id",
            "review_id",
            "task",
            when(isnull("value"), "deferred").otherwise("settled").alias("status"),
            col("value").alias("stored_value"),
            zeroifnull("runs").alias("runs"),
            zeroifnull("calls").alias("calls"),
        )
    )


def read_scheduled_retries(store: ReviewStore) -> DataFrame:
    """Return complaints deferred while the model was up, with their `misses` and next `due_at`."""
    retries_df = (
        _get_question_table(store, "open")
        .read()
        .filter(_is_deferred() & (col("misses") > 0))
    )
    return retries_df.select(
        *QUESTION_KEY_COLUMNS, "misses", timestamp_seconds("due_at").alias("due_at")
    )


def exclude_deferred_reviews(reviews_df: DataFrame, store: ReviewStore) -> DataFrame:
    """Return the reviews with no open request, which other jobs can safely enrich."""
    open_table = _get_question_table(store, "open")
    if not open_table.exists():
        return reviews_df
    keyed_df = reviews_df.withColumn("question", question_digest())
    flagged_df = flag_matching(keyed_df, open_table.read(), ["question"], "is_open")
    return flagged_df.filter(~col("is_open")).select(*reviews_df.columns)


def copy_tasks(source: ReviewStore, target: ReviewStore) -> None:
    """Copy the source store's task tables to the target, skipping any that already exist."""
    for state in ("open", "closed"):
        source_table = _get_question_table(source, state)
        target_table = _get_question_table(target, state)
        if source_table.exists() and not target_table.exists():
            target_table.replace(source_table.read())


class DeferringRun:
    """Manages the model calls for one run, attempting each enrichment task at most once.

    With `max_failures`, a Spark task stops calling the model after that many consecutive failures.
    If this happens in a batch that made no progress, the run defers all remaining requests without
    sending them.

    With a `schedule`, requests that fail while the model is up are retried with increasing backoff.
    """

    def __init__(
        self,
        store: ReviewStore,
        model: Model,
        max_failures: int | None = None,
        schedule: RetrySchedule | None = None,
    ):
        self._store = store
        self._name = uuid.uuid4().hex
        self._schedule = schedule
        self._model_is_down = self._model_has_replied = False
        self._model = (
            model if max_failures is None else CircuitBreaker(model, max_failures)
        )
        self._open = _get_question_table(store, "open")
        self._closed = _get_question_table(store, "closed")

    def enrich(self, reviews_df: DataFrame) -> DataFrame:
        """Enrich incoming reviews with the available results, leaving deferred tasks null."""
        reviews_df = reviews_df.drop(*_TASK_COLUMNS.values()).withColumn(
            "question", question_digest()
        )
        reviews_df = materialize(reviews_df)
        requests_df = (
            reviews_df.dropna(subset="question")
            .select("question", *QUESTION_KEY_COLUMNS)
            .distinct()
        )
        new_df = requests_df.join(self._open.read(), "question", "left_anti")
        tracking_cols = {
            "after_id": lit(self._store.last_id()),
            "tried_by": lit(self._name),
        }
        self._open.merge(new_df.withColumns(tracking_cols))
        self._try(
            self._open.read().filter((col("tried_by") == self._name) & isnull("tasks"))
        )
        result_cols = [
            _get_task_value(task).alias(column)
            for task, column in _TASK_COLUMNS.items()
        ]
        results_df = self._open.read().select("question", *result_cols)
        return skew_join(reviews_df, results_df, ["question"], "left").drop("question")

    def adopt(self, stored_df: DataFrame) -> None:
        """Enqueue requests for complaints that are already stored, for `finish` to attempt."""
        new_df = exclude_deferred_reviews(stored_df, self._store).withColumn(
            "question", question_digest()
        )
        by_request = new_df.dropna(subset="question").groupBy(
            "question", *QUESTION_KEY_COLUMNS
        )
        self._open.merge(by_request.agg((F.min("storage_id") - 1).alias("after_id")))

    def finish(self) -> None:
        """Attempt the tasks this run hasn't tried, and write all completed results to the store."""
        if self._open.exists():
            is_untried = ~col("tried_by").eqNullSafe(self._name)
            self._try(self._open.read().filter(_is_deferred() & is_untried))
            self._save()
            self._open.retire()

    def _try(self, requests_df: DataFrame) -> None:
        if self._schedule:
            requests_df = self._schedule.due(requests_df)
        if self._model_is_down or (requests_df := checkpoint(requests_df)).isEmpty():
            return
        for batch_df in split_into_batches(
            requests_df, self._model.rows_per_save, "question"
        ):
            metric_exprs = {
                name: count_if(name) for name in ("replied", "progressed", "unasked")
            }
            attempted_df, metrics = save_with_metrics(
                checkpoint, self._ask(batch_df), **metric_exprs
            )
            self._model_has_replied |= bool(metrics["replied"])
            if self._schedule and self._model_has_replied:
                attempted_df = self._schedule.postpone(
                    attempted_df, _is_deferred() & col("asked")
                )
            self._open.merge(attempted_df)
            self._model_is_down = bool(metrics["unasked"] and not metrics["progressed"])
            if self._model_is_down:
                return

    def _ask(self, requests_df: DataFrame) -> DataFrame:
        """Attempt each request and update its task state, with outcome flags across its tasks."""
        prior_calls = {
            task: zeroifnull(f"tasks.{task}.calls") for task in _TASK_COLUMNS
        }
        new_calls = {task: col(f"outcomes.{task}.calls") for task in _TASK_COLUMNS}
        translation, label = (
            col(f"outcomes.{task}.reply") for task in (TRANSLATE, TOPIC)
        )
        results = {
            TRANSLATE: when(is_valid_translation(translation), translation),
            TOPIC: normalize_topic(label),
        }

        def build_task_state(task: str) -> Column:
            call_count = zeroifnull(new_calls[task])
            return struct(
                coalesce(_get_task_value(task), results[task]).alias("value"),
                (zeroifnull(f"tasks.{task}.runs") + (call_count > 0).cast("int")).alias(
                    "runs"
                ),
                (prior_calls[task] + call_count).alias("calls"),
            ).alias(task)

        resumed_df = requests_df.withColumns(
            {f"asked_{task}": prior_calls[task] for task in _TASK_COLUMNS}
        )
        is_complete = {
            task: _get_task_value(task).isNotNull() for task in _TASK_COLUMNS
        }
        has_new_result = coalesce(*results.values()).isNotNull()
        return ask_model(
            resumed_df, self._model, WITHOUT_FALLBACKS, answered=is_complete
        ).withColumns(
            {
                "tasks": struct(*map(build_task_state, _TASK_COLUMNS)),
                "unsaved": has_new_result | col("unsaved"),
                "tried_by": lit(self._name),
                "replied": coalesce(translation, label).isNotNull(),
                "progressed": has_new_result,
                "asked": greatest(*new_calls.values()) > 0,
                "unasked": least(*new_calls.values()) == 0,
            }
        )

    def _save(self) -> None:
        """Fill null enrichment columns in the store. Requests with no stored rows yet stay open."""
        storage_id = col("storage_id")
        unsaved = self._open.read().filter("unsaved").drop(*QUESTION_KEY_COLUMNS)
        unsaved = Lookup(unsaved, after_id=F.min("after_id"))
        if not unsaved.size:
            return
        recent_df = self._store.read().filter(storage_id > unsaved.measured["after_id"])
        matched_df = unsaved.join(
            recent_df.withColumn("question", question_digest()), ["question"]
        )
        can_fill = {
            column: isnull(column) & _get_task_value(task).isNotNull()
            for task, column in _TASK_COLUMNS.items()
        }
        needs_patch = reduce(or_, can_fill.values())
        matched_df = matched_df.filter(storage_id > col("after_id"))
        matched_df, metrics = save_with_metrics(
            checkpoint, matched_df, gaps=count_if(needs_patch)
        )
        if metrics["gaps"]:
            filled_cols = {
                column: coalesce(column, _get_task_value(task))
                for task, column in _TASK_COLUMNS.items()
            }
            patched_df = matched_df.filter(needs_patch).withColumns(
                filled_cols | {"had_no_topic": can_fill["topic"]}
            )
            self._store.patch(patched_df, first_topic=col("had_no_topic"))
        saved_df = matched_df.select(*_QUESTION_SCHEMA.names).drop("unsaved").distinct()
        self._closed.merge(
            saved_df.filter(~_is_deferred()).select("question", *REVIEW_KEY, "tasks")
        )
        self._open.merge(saved_df, remove_if=~_is_deferred())


def _get_question_table(store: ReviewStore, state: str) -> KeyedTable:
    return KeyedTable(
        store.spark, f"{store.path}/tasks/{state}", _QUESTION_SCHEMA, ["question"]
    )


def _get_task_value(task: str) -> Column:
    return col(f"tasks.{task}.value")


def _is_deferred() -> Column:
    return reduce(or_, (_get_task_value(task).isNull() for task in _TASK_COLUMNS))
