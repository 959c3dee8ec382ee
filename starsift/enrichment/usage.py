"""Cost and retry effectiveness metrics derived from the model call log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from starsift.enrichment.prompts import is_usable_reply
from starsift.enrichment.recorded import LONG_LOG_ROWS
from starsift.functions.numbers import percent
from starsift.operators.lineage import checkpoint
from starsift.operators.ranking import number_rows
from starsift.operators.series import running_totals
from starsift.vocabulary import REVIEW_KEY

USD_PER_1000_TOKENS = 0.002

TOKEN_KINDS = ("prompt_tokens", "completion_tokens")


def billed_tokens(kind: str) -> Column:
    """Return a call's token count of the given kind, or 0 if it was not logged."""
    return coalesce(col("token_usage")[kind], lit(0)).cast("bigint")


def daily_cost(
    calls: DataFrame, usd_per_1000_tokens: float = USD_PER_1000_TOKENS
) -> DataFrame:
    """Aggregate calls, tokens, cost and cumulative cost per app, task and day."""
    group_columns = ["app_id", "task", "call_date"]
    is_usage_missing = isnull("token_usage.prompt_tokens") | isnull(
        "token_usage.completion_tokens"
    )
    distinct_calls = calls.select(
        "call_id",
        *REVIEW_KEY,
        "task",
        to_date("called_at").alias("call_date"),
        isnull("reply").alias("failed"),
        (isnotnull("reply") & is_usage_missing).alias("unmetered"),
        *[billed_tokens(kind).alias(kind) for kind in TOKEN_KINDS],
    ).distinct()
    tokens = col("prompt_tokens") + col("completion_tokens")
    tokens_to_date = F.sum(tokens).over(
        Window.partitionBy("app_id", "task").orderBy("call_date")
    )
    return (
        distinct_calls.groupBy(*group_columns)
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            count_if("unmetered").alias("unmetered_calls"),
            count_distinct("review_id").alias("reviews"),
            *[F.sum(kind).alias(kind) for kind in TOKEN_KINDS],
        )
        .withColumn("cost_usd", tokens * usd_per_1000_tokens / 1000)
        .withColumn("cost_to_date_usd", tokens_to_date * usd_per_1000_tokens / 1000)
    )


def retry_profile(calls: DataFrame) -> DataFrame:
    """Report call outcomes and the cumulative share of resolved reviews per task and attempt."""
    log_key = [*REVIEW_KEY, "task"]
    is_usable = col("usable")
    is_failed = col("failed")
    attempt = col("attempt_no")
    outcomes = calls.select(
        "call_id",
        *log_key,
        isnull("reply").alias("failed"),
        is_usable_reply(col("task"), col("reply")).alias("usable"),
    ).distinct()
    numbered = number_rows(
        checkpoint(outcomes), log_key, ["call_id"], max_task_rows=LONG_LOG_ROWS
    )
    attempts = numbered.withColumnRenamed("row_no", "attempt_no")
    resolved_counts = (
        attempts.filter(is_usable)
        .groupBy(*log_key)
        .agg(F.min(attempt).alias("attempt_no"))
        .groupBy("task", "attempt_no")
        .agg(count("*").alias("first_usable"))
    )
    profile = (
        attempts.groupBy("task", "attempt_no")
        .agg(
            count("*").alias("calls"),
            count_if(is_failed).alias("failed"),
            count_if(is_usable).alias("usable"),
            count_if(~is_failed & ~is_usable).alias("malformed"),
        )
        .join(resolved_counts, ["task", "attempt_no"], "left")
        .fillna(0, ["first_usable"])
    )
    # Every review has one first call, so the running total of those is the task's review count.
    with_first_calls = profile.withColumn(
        "first_calls", when(attempt == 1, col("calls")).otherwise(0)
    )
    totals = {"resolved": "first_usable", "reviews": "first_calls"}
    return (
        running_totals(
            with_first_calls, ["task"], "attempt_no", floor(attempt / 100_000), totals
        )
        .withColumn("resolved_pct", percent(col("resolved"), col("reviews")))
        .withColumn("attempt_no", attempt.cast("int"))
        .select(*profile.columns, "resolved_pct")
    )
