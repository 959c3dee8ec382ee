"""Changes to daily metrics per ingest run, including restatements caused by late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from starsift.operators.joins import Lookup
from starsift.reports.tallies import filter_dated
from starsift.sources.store import ReviewStore

_METRICS = ("total", "scored", "stars")


def restatements(store: ReviewStore) -> DataFrame:
    """Compute the count and mean score per app and day, before and after each run that added rows.

    `is_restated` is true if an earlier run for the app took place after the day ended, meaning the
    day was already reported as complete. The "before" metrics match `ReviewStore.read_before`, but
    avoid one read per run by aggregating the store by app, day and run and taking cumulative sums.
    """
    fetched_at = col("fetched_at")
    day = col("review_date")
    runs = Lookup(store.runs(), first_id=F.min("after_id"))
    # Rows bulk-loaded before the first run don't need to be ordered relative to the runs.
    is_later_bulk_load = fetched_at.isNull() & (
        col("storage_id") > runs.measured["first_id"]
    )
    loaded_id = when(is_later_bulk_load, col("storage_id")).alias("loaded_id")
    agg_exprs = count("*"), count("score"), zeroifnull(F.sum("score"))
    increments = (
        filter_dated(store.read_as_written())
        .groupBy("app_id", day, fetched_at, loaded_id)
        .agg(*[expr.alias(name) for name, expr in zip(_METRICS, agg_exprs)])
    )
    runs_by_app = runs.table.groupBy("app_id").agg(
        collect_list(struct("fetched_at", "after_id")).alias("runs")
    )

    def is_earlier_run(run: Column) -> Column:
        return coalesce(
            run["fetched_at"] < fetched_at, run["after_id"] < col("loaded_id")
        )

    previous_run = array_max(F.filter("runs", is_earlier_run))["fetched_at"]
    cumulative_window = Window.partitionBy("app_id", day).orderBy(
        "previous_run", fetched_at
    )
    after = {name: F.sum(name).over(cumulative_window) for name in _METRICS}
    before = {name: after[name] - col(name) for name in _METRICS}
    return (
        Lookup(runs_by_app)
        .join(increments, ["app_id"])
        .groupBy("app_id", day, fetched_at, previous_run.alias("previous_run"))
        .agg(*[F.sum(name).alias(name) for name in _METRICS])
        .select(
            "app_id",
            fetched_at,
            day,
            before["total"].alias("total_before"),
            after["total"].alias("total_after"),
            try_divide(before["stars"], before["scored"]).alias("rating_before"),
            try_divide(after["stars"], after["scored"]).alias("rating_after"),
            (to_date("previous_run") > day).eqNullSafe(True).alias("is_restated"),
        )
        .filter(fetched_at.isNotNull())
    )
