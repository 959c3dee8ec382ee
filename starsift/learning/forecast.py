"""Forecast each app's daily complaint count, for planning model spend and support work.

A daily count is modelled as a per-app level times a shared pattern of trend and weekly seasonality.
Small apps have too few reviews to estimate either component alone. The full history is used, with
older days and outliers downweighted, since spikes and outages are transient.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    hypot,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from starsift.functions.labels import is_low_score
from starsift.operators.lineage import checkpoint
from starsift.operators.series import fill_calendar_gaps
from starsift.reports.tallies import filter_dated

# Half-lives of the recency weights for the shared pattern and the per-app level.
PATTERN_HALF_LIFE_DAYS = 91
LEVEL_HALF_LIFE_DAYS = 14

# Typical log-scale magnitudes of the residual, daily growth and day-of-week effect for the daily
# total across apps. With a short history, the fit shrinks towards no trend or seasonality.
TYPICAL_RESIDUAL = 0.1
TYPICAL_GROWTH = 0.002
TYPICAL_LEAD = 0.1

# Number of reweighting iterations per fit, each downweighting days with large residuals.
REFITS = 3


def forecast_complaints(
    reviews: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast `horizon_days` days starting at `first_day`, using only earlier reviews.

    For comparison, each row includes the day's actual count so far and a seasonal naive baseline:
    the count on the same weekday in the week before `first_day`.
    """
    day, bucket = col("day"), col("bucket")
    complaints = filter_dated(reviews).filter(is_low_score(col("score")))
    daily = checkpoint(
        complaints.groupBy("app_id", col("review_date").alias("bucket")).count()
    )
    past = daily.filter(bucket < first_day)
    end_padding = past.select("app_id", date_sub(lit(first_day), 1), lit(0))
    past = (
        past.union(end_padding)
        .groupBy("app_id", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    day_offset = datediff(bucket, lit(first_day))
    history = fill_calendar_gaps(past, ["app_id"], "day").withColumn("day", day_offset)

    def get_count(offset: Column) -> Column:
        return zeroifnull(try_element_at("counts", offset))

    actuals = (
        daily.filter(day_offset.between(-7, horizon_days - 1))
        .groupBy("app_id")
        .agg(
            map_from_entries(collect_list(struct(day_offset, "count"))).alias("counts")
        )
    )
    pattern = _fit_shared_pattern(history)
    return (
        _estimate_app_levels(history, pattern)
        .join(actuals, "app_id", "left")
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "app_id",
            date_add(lit(first_day), day).alias("forecast_date"),
            (col("level") * pattern).alias("forecast_count"),
            get_count(day).alias("actual_count"),
            get_count(pmod(day, lit(7)) - 7).alias("naive_count"),
        )
    )


def _fit_shared_pattern(history: DataFrame) -> Column:
    """Fit a ridge regression to the log daily totals and return the relative volume on `day`.

    Each total is normalized by the mean volume of the apps whose history had started by that day,
    so newly tracked apps aren't mistaken for growth. The coefficients are an intercept, the growth
    rate and seven day-of-week effects.
    """
    day = col("day").cast("double")
    volume = col("volume")
    baseline = col("usual")
    totals = checkpoint(
        history.withColumn("usual", avg("count").over(Window.partitionBy("app_id")))
        .groupBy("day")
        .agg(F.sum("count").alias("count"), F.sum(baseline).alias("usual"))
        .withColumn("volume", log1p("count") - log1p(baseline))
    )
    weekday = pmod("day", lit(7))
    # Also downweight low-volume days, whose totals have more sampling noise.
    base_weight = (
        F.pow(2, day / PATTERN_HALF_LIFE_DAYS)
        * baseline
        / (baseline + TYPICAL_RESIDUAL**-2)
    )
    ridge_penalty = np.diag(
        (TYPICAL_RESIDUAL / np.array([1e3, TYPICAL_GROWTH, *[TYPICAL_LEAD] * 7])) ** 2
    )
    weight = base_weight
    for _ in range(1 + REFITS):
        sums = [
            F.sum(weight * term) for term in (1, day, day * day, volume, day * volume)
        ]
        gram_matrix = ridge_penalty.copy()
        moments = np.zeros(9)
        for weekday_index, weight_sum, day_sum, day_sq_sum, *volume_sums in (
            totals.groupBy(weekday).agg(*sums).collect()
        ):
            design = np.array(
                [np.eye(9)[0] + np.eye(9)[2 + weekday_index], np.eye(9)[1]]
            )
            gram_matrix += (
                design.T @ [[weight_sum, day_sum], [day_sum, day_sq_sum]] @ design
            )
            moments += design.T @ volume_sums
        intercept, growth, *weekday_effects = np.linalg.solve(
            gram_matrix, moments
        ).tolist()
        log_pattern = day * growth + lit(weekday_effects)[weekday]
        weight = base_weight * _robust_weight(
            volume - intercept - log_pattern, TYPICAL_RESIDUAL
        )
    return exp(log_pattern)


def _estimate_app_levels(history: DataFrame, pattern: Column) -> DataFrame:
    """Estimate each app's volume relative to the shared pattern."""
    count = col("count")
    expected = col("level") * col("pattern")
    recency = F.pow(2, col("day") / LEVEL_HALF_LIFE_DAYS)
    # After a few decades the weight underflows to zero as a double, and the pattern may overflow.
    daily = history.withColumn("pattern", when(recency > 0, pattern)).withColumn(
        "weight", recency
    )
    count_sum, pattern_sum = (
        F.sum(col("weight") * column) for column in (count, col("pattern"))
    )
    app_window = Window.partitionBy("app_id")
    for _ in range(REFITS):
        daily = daily.withColumn(
            "level",
            try_divide(count_sum.over(app_window), pattern_sum.over(app_window)),
        )
        residual_scale = expected + 2 * sqrt(expected + 1)
        daily = daily.withColumn(
            "weight", recency * _robust_weight(count - expected, residual_scale)
        )
    return daily.groupBy("app_id").agg(
        try_divide(count_sum, pattern_sum).alias("level")
    )


def _robust_weight(residual: Column, scale: Column | float) -> Column:
    """Return the pseudo-Huber weight: near 1 for small residuals, capping influence at `scale`."""
    return 1 / hypot(lit(1), residual / scale)
