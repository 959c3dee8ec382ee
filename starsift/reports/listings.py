"""App store listing reports: latest snapshots and comparisons with review metrics."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    last_day,
    lit,
    rank,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from starsift.functions.dates import hour_start
from starsift.functions.numbers import normalize_installs, parse_installs, ratio_order
from starsift.operators.joins import Lookup, skew_join, union_all
from starsift.operators.ranking import last_per_key
from starsift.operators.series import running_totals
from starsift.reports.tallies import (
    SCORE_MEASURES,
    measure_expr,
    filter_dated,
    mean_score,
    roll_up,
)
from starsift.sources.landed import filter_by_locale
from starsift.vocabulary import HOME_COUNTRY, HOME_LANG

PROFILE_ATTRIBUTES = [
    "genre",
    "description",
    "installs",
    "score",
    "ratings",
    "app_version",
    "contains_ads",
]

_SNAPSHOT_ORDER = ["fetched_at", "listing_id"]


def latest_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each app's latest listing snapshot."""
    snapshots = listings.select("app_id", *_SNAPSHOT_ORDER, *columns)
    return last_per_key(snapshots, ["app_id"], _SNAPSHOT_ORDER).drop(*_SNAPSHOT_ORDER)


def with_downloads(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each app's latest install tier as `downloads`, or null if it has no snapshot."""
    downloads = normalize_installs(col("installs")).alias("downloads")
    tiers = latest_listings(listings, "installs").select("app_id", downloads)
    return df.join(tiers, "app_id", "left")


def app_profiles(
    listings: DataFrame,
    apps: DataFrame,
    lang: str = HOME_LANG,
    country: str = HOME_COUNTRY,
    attributes: Sequence[str] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Return the latest listing's title and attributes as strings for each `app_id` in `apps`."""
    latest = latest_listings(
        filter_by_locale(listings, lang, country), "title", *attributes
    )
    string_cols = {name: col(name).cast("string") for name in attributes}
    if "score" in attributes:
        string_cols["score"] = when(isnotnull("score"), format_string("%.6f", "score"))
    return latest.join(apps, "app_id", "left_semi").withColumns(string_cols)


def profile_sheet(profiles: DataFrame) -> DataFrame:
    """Unpivot app profiles to long format, which supports any number of apps."""
    return profiles.unpivot(["app_id", "title"], None, "attribute", "attribute_value")


def pivot_profiles(long_df: DataFrame, app_ids: list[str]) -> DataFrame:
    """Pivot a small set of apps from a `profile_sheet` into columns, with one row per attribute.

    Each column is named after the app's title, or its ID if the title is missing or not unique.
    """
    selected = long_df.filter(col("app_id").isin(app_ids))
    titles = dict(selected.select("app_id", "title").dropna().distinct().collect())
    name_counts = Counter(["attribute", *app_ids, *titles.values()])
    column_names = [
        titles[app] if name_counts[titles.get(app)] == 1 else app for app in app_ids
    ]
    wide_df = (
        selected.groupBy("attribute")
        .pivot("app_id", app_ids)
        .agg(F.max("attribute_value"))
    )
    return wide_df.toDF("attribute", *column_names)


def compare_listings_to_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each snapshot's listed rating and installs with review metrics as of its fetch time.

    Snapshots are unioned into each app's review timeline as zero-valued events and take the running
    totals at that point, avoiding a range join with individual reviews. Hours without a snapshot
    are pre-aggregated to one row each.
    """
    measures = [measure_expr(name).alias(name) for name in SCORE_MEASURES]
    snapshots = listings.select("app_id", col("fetched_at").alias("moment"))
    snapshot_hours = snapshots.groupBy(
        "app_id", hour_start(col("moment")).alias("hour")
    ).count()
    dated_reviews = filter_dated(reviews).withColumn(
        "hour", hour_start(col("reviewed_at"))
    )
    dated_reviews = Lookup(snapshot_hours).join(
        dated_reviews, ["hour", "app_id"], "left"
    )
    event_time = when(isnull("count"), col("hour")).otherwise(col("reviewed_at"))
    events = union_all(
        [
            dated_reviews.select("app_id", event_time.alias("moment"), *measures),
            snapshots.withColumn("snapshots", lit(1)),
        ]
    )
    timeline = events.groupBy("app_id", "moment").agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in [*SCORE_MEASURES, "snapshots"]
        ]
    )
    cumulative_cols = {f"{name}_so_far": name for name in SCORE_MEASURES}
    snapshot_totals = (
        running_totals(
            timeline, ["app_id"], "moment", to_date("moment"), cumulative_cols
        )
        .filter(col("snapshots") > 0)
        .withColumnRenamed("moment", "fetched_at")
    )
    installs = parse_installs(col("installs"))
    cumulative_count = col("review_count_so_far")
    return skew_join(listings, snapshot_totals, ["app_id", "fetched_at"]).select(
        "listing_id",
        "app_id",
        "fetched_at",
        col("score").alias("listed_score"),
        installs.alias("min_installs"),
        cumulative_count.alias("reviews_so_far"),
        try_divide("score_sum_so_far", "scored_count_so_far").alias("review_rating"),
        try_divide(cumulative_count * 1000.0, installs).alias(
            "reviews_per_1000_installs"
        ),
    )


def genre_benchmark(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each app's monthly rating, its rank within its genre and its peers' average rating."""
    genres = latest_listings(listings.filter(isnotnull("genre")), "genre")
    scored = filter_dated(reviews).filter(isnotnull("score"))
    monthly = roll_up(
        scored, ["app_id", last_day("review_date").alias("bucket")], SCORE_MEASURES
    )
    genre_window = Window.partitionBy("genre", "bucket")
    rank_window = genre_window.orderBy(
        ratio_order(col("score_sum"), col("scored_count")).desc()
    )

    def sum_over_peers(measure: str) -> Column:
        return F.sum(measure).over(genre_window) - col(measure)

    return monthly.join(genres, "app_id").select(
        "app_id",
        "bucket",
        "genre",
        "review_count",
        mean_score().alias("avg_score"),
        try_divide(sum_over_peers("score_sum"), sum_over_peers("scored_count")).alias(
            "peer_avg_score"
        ),
        rank().over(rank_window).alias("genre_rank"),
        count("*").over(genre_window).cast("int").alias("genre_apps"),
    )
