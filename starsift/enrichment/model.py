"""Language model interface and the Arrow UDF that distributes model calls across executors."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_type

from starsift.enrichment.dialogues import Dialogue, Outcome, Replies
from starsift.enrichment.prompts import build_prompt
from starsift.sources.schemas import FLAG, INT, TEXT, schema

# Yields successive replies to one prompt. The second argument is the row's `context_<task>`.
Responder = Callable[[str, object], Replies]

_OUTCOME_SCHEMA = schema(reply=TEXT, calls=INT, repaired=FLAG, cut_short=FLAG)


class Model(ABC):
    """Base class for model backends. See `LiveModel` for live calls, `RecordedModel` for replay."""

    # Number of concurrent dialogues per Spark task.
    threads: int = 1

    # Approximate number of rows between reply checkpoints; None if repeating calls is free.
    rows_per_save: int | None = None

    @abstractmethod
    def prepare(self, reviews: DataFrame, tasks: Sequence[str]) -> DataFrame:
        """Prepare the reviews for inference and add a `context_<task>` column for each task."""

    @abstractmethod
    def opener(self) -> Callable[[], Responder]:
        """Return a picklable factory that each Spark task calls once to create its `Responder`."""


def get_prior_call_counts(
    reviews: DataFrame, tasks: Sequence[str]
) -> dict[str, Column]:
    """Map each task to its `asked_<task>` column (calls made by earlier runs), where present."""
    return {
        task: col(f"asked_{task}")
        for task in tasks
        if f"asked_{task}" in reviews.columns
    }


def ask_model(
    reviews: DataFrame,
    model: Model,
    dialogues: Sequence[Dialogue],
    only: Column | None = None,
    answered: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run the dialogues on each review's original text in a single pass over the rows.

    Adds `outcomes`, a struct with one `Outcome` field per task. Rows that don't match `only`, and
    tasks already `answered` for a row, skip the model and get null outcomes.
    Every action on the result repeats the model calls, so write it out before reusing it.
    """
    tasks = [dialogue.task for dialogue in dialogues]
    should_call = dict.fromkeys(tasks, lit(True) if only is None else only)
    for task, is_answered in (answered or {}).items():
        should_call[task] &= ~is_answered
    request_cols = [
        struct(
            when(should_call[task], build_prompt(col("content_original"), task)).alias(
                "prompt"
            ),
            col(f"context_{task}").alias("context"),
        ).alias(task)
        for task in tasks
    ]
    dialogue_udf = _make_dialogue_udf(model.opener(), model.threads, dialogues)
    outcomes = dialogue_udf(struct(*request_cols)).alias("outcomes")
    if only is None or model.rows_per_save is None:
        return model.prepare(reviews, tasks).select(*reviews.columns, outcomes)
    # A paid model runs on few workers, so route rows that need no calls around that bottleneck.
    enriched_df = model.prepare(reviews.filter(only), tasks).select(
        *reviews.columns, outcomes
    )
    return enriched_df.unionByName(
        reviews.filter(~only.eqNullSafe(True)), allowMissingColumns=True
    )


def _make_dialogue_udf(
    responder_factory: Callable[[], Responder],
    threads: int,
    dialogues: Sequence[Dialogue],
) -> Callable[[Column], Column]:
    outcomes_schema = schema(
        **{dialogue.task: _OUTCOME_SCHEMA for dialogue in dialogues}
    )
    arrow_type = to_arrow_type(outcomes_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        responder = responder_factory()

        # Run a review's dialogues together so that an outage leaves few rows partially enriched.
        def process_row(
            *requests: tuple[str | None, object]
        ) -> tuple[Outcome | None, ...]:
            return tuple(
                None if prompt is None else dialogue.hold(responder(prompt, context))
                for dialogue, (prompt, context) in zip(dialogues, requests)
            )

        with ThreadPoolExecutor(threads) as pool:
            map_fn = pool.map if threads > 1 else map
            for batch in batches:
                yield pa.array(
                    list(map_fn(process_row, *map(_iter_struct_rows, batch.flatten()))),
                    arrow_type,
                )

    # Mark the UDF nondeterministic so the optimizer doesn't repeat model calls for each reference.
    return arrow_udf(process_batches, outcomes_schema).asNondeterministic()


def _iter_struct_rows(structs: pa.Array) -> Iterator[tuple]:
    return zip(*(column.to_numpy(zero_copy_only=False) for column in structs.flatten()))
