"""A model that replays a call log, to rebuild or audit enrichment without paying for it again."""

from collections.abc import Callable, Iterable, Sequence
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    collect_set,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.enrichment.dialogues import MAX_FAILURES, Replies
from starsift.enrichment.model import Model, Responder, get_prior_call_counts
from starsift.enrichment.prompts import TRANSLATE
from starsift.functions.text import is_valid_translation
from starsift.operators.joins import Lookup, split_skewed_groups
from starsift.operators.lineage import materialize
from starsift.operators.ranking import top_per_group
from starsift.vocabulary import REVIEW_KEY

# A review's log with more rows than this is condensed, so that no task has to gather it.
LONG_LOG_ROWS = 1000

_LOG_KEY = [*REVIEW_KEY, "task"]


class RecordedModel(Model):
    """Answers with a review's logged replies in `call_id` order.

    Every row starts at the first call, or after as many as earlier runs asked about it. Asking
    beyond the last logged call fails. Rows with the same `call_id` count once.
    """

    def __init__(self, calls: DataFrame):
        self._calls = calls.select(*_LOG_KEY, "call_id", "reply")
        self._scripts: dict[tuple, DataFrame] = {}

    def prepare(self, reviews: DataFrame, tasks: Sequence[str]) -> DataFrame:
        asked = get_prior_call_counts(reviews, tasks)
        most_asked = reviews.agg(F.max(sum(asked.values()))).first()[0] if asked else 0
        # Rounded up, so that successive runs mostly share their scripts.
        wanted = tuple(tasks), 2 * MAX_FAILURES + (
            63 | (most_asked or 0) if asked else 0
        )
        if wanted not in self._scripts:
            self._scripts[wanted] = materialize(_scripts(self._calls, *wanted))
        unused = {
            f"context_{t}": _skip_prior_calls(col(f"context_{t}"), asks)
            for t, asks in asked.items()
        }
        return reviews.join(self._scripts[wanted], REVIEW_KEY, "left").withColumns(
            unused
        )

    def opener(self) -> Callable[[], Responder]:
        return lambda: _replay


def _replay(_prompt: str, script: Iterable[dict] | None) -> Replies:
    for run in () if script is None else script:
        yield from repeat(run["reply"], run["times"])
    yield from repeat(None)


def _skip_prior_calls(script: Column, asks: Column) -> Column:
    """What is left of a script after so many asks."""

    def left(run: Column, place: Column) -> Column:
        so_far = F.slice(script["times"], 1, place + 1)
        beyond = aggregate(
            so_far, -asks.cast("long"), lambda total, times: total + times
        )
        return run.withField("times", least(run["times"], greatest(beyond, lit(0))))

    return transform(script, left)


def _scripts(calls: DataFrame, tasks: Sequence[str], reach: int) -> DataFrame:
    """One row per review with each task's script: its replies in order, and the `times` of each."""

    def script(task: str) -> Column:
        run = when(col("task") == task, struct("call_id", "reply", "times"))
        return sort_array(collect_set(run)).alias(f"context_{task}")

    usual, long = split_skewed_groups(
        calls.filter(col("task").isin(*tasks)), _LOG_KEY, LONG_LOG_ROWS
    )
    runs = usual.withColumn("times", lit(1).cast("bigint"))
    if long is not None:
        runs = runs.unionByName(_compact_call_logs(long, reach))
    # Every log is short by now, so gathering parts of it before the shuffle would save nothing.
    return runs.repartition(*REVIEW_KEY).groupBy(*REVIEW_KEY).agg(*map(script, tasks))


def _compact_call_logs(calls: DataFrame, reach: int) -> DataFrame:
    """Reduce logs of any length to a few runs that every dialogue takes the same way.

    Failures and acceptable replies are a log's turning points, and no dialogue outlasts two passes
    of them, so the first `reach` are enough. Of the malformed replies between two turning points,
    only the last and their number matter.
    """
    reply = col("reply")
    call = col("call_id")
    turns = col("turning_points")
    is_turning_point = (
        reply.isNull() | (col("task") != TRANSLATE) | is_valid_translation(reply)
    )
    candidates = calls.filter(is_turning_point).select(*_LOG_KEY, "call_id").distinct()
    turning_points = Lookup(
        top_per_group(candidates, _LOG_KEY, ["call_id"], reach)
        .groupBy(*_LOG_KEY)
        .agg(collect_list("call_id").alias("turning_points"))
    )
    passed = size(F.filter(turns, lambda turn: turn < call))
    return (
        turning_points.join(calls, _LOG_KEY, "left")
        .groupBy(*_LOG_KEY, passed, array_contains(turns, call))
        .agg(
            F.max(call).alias("call_id"),
            max_by(reply, call).alias("reply"),
            count_distinct(call).alias("times"),
        )
        .select(*calls.columns, "times")
    )
