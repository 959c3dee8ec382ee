"""Test the dashboard report against hand-computed results, and reports not expressible in SQL."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import product
from math import inf, sqrt
from statistics import mean

import pytest

from starsift.plans.insights import queries as insights
from starsift.reports import (
    audience,
    label_quality,
    listings,
    lists,
    ratings,
    replies,
    requests,
)
from starsift.reports.dashboard import build_report
from starsift.sources import schemas
from starsift.sources.landed import DataFolder
from tests.builders import at, make_df, review, make_reviews_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

START, END = date(2024, 1, 6), date(2024, 1, 9)
EXAMPLE = [
    ("2024-01-06 00:00:00", 5, "bagus", None, None),
    ("2024-01-06 12:00:00", 1, "iklan terus", "[EN: endless ads]", "Advertisement"),
    ("2024-01-07 08:00:00", 2, "banyak iklan", "[EN: many ads]", "Advertisement"),
    ("2024-01-07 23:59:59", 3, None, None, "Others"),
    ("2024-01-09 00:00:00", 4, "mantap", None, None),
    ("2024-01-09 10:00:00", 1, "gagal masuk", None, "[Topic: Login]"),
    ("2024-01-10 23:59:59", 2, "sinyal putus", None, "Network"),
    ("2024-01-11 00:00:00", 5, "oke", None, None),
]


@pytest.fixture(scope="module")
def example(spark):
    columns = ["score", "content_original", "content_english", "topic"]
    rows = [
        review(reviewed_at=at(ts), **dict(zip(columns, values)))
        for ts, *values in EXAMPLE
    ]
    return make_reviews_df(spark, *rows)


def make_report(reviews, **choices):
    spark = reviews.sparkSession
    listings_df = make_df(
        spark, schemas.LISTING, [{"app_id": "app", "installs": "1.000+"}]
    )
    return build_report(
        reviews, listings_df, make_df(spark, schemas.REFRESH_MARKER, []), **choices
    )


def test_report_for_custom_date_range(example, tmp_path):
    options = {"start": START, "end": END, "language": "English", "row_limit": 1}
    report = make_report(example, today=date(2030, 1, 1), periods=["day"], **options)
    report = report.publish(str(tmp_path))

    assert collect_sorted_rows(report.score_cards) == [
        ("app", "day", 2.57, 7, "7", "1,000+", None)
    ]
    assert_same_rows(
        [(row[2].day, *row[3:]) for row in collect_sorted_rows(report.rating_trend)],
        [
            (6, 3.0, 2, 0.0, 0.0),
            (7, 2.5, 1, -50.0, -100 / 6),
            (8, 0.0, 0, -100.0, -100.0),
            (9, 2.5, 2, inf, inf),
            (10, 2.0, 1, -50.0, -20.0),
        ],
    )
    sentiment_counts = dict(
        collect_sorted_rows(report.sentiment_share, "sentiment", "review_count")
    )
    assert sentiment_counts == {"Positive": 2, "Neutral": 1, "Negative": 4}
    shares = dict(
        collect_sorted_rows(
            report.topic_share.filter("share_pct > 0"), "topic", "share_pct"
        )
    )
    assert shares == {"Advertisement": 50, "Network": 25, "Others": 25}
    texts = collect_sorted_rows(report.topic_reviews, "topic", "review_text")
    assert texts == [("Advertisement", "many ads"), ("Network", None), ("Others", None)]


def test_report_scans_only_widest_default_date_range(spark, sample_dir):
    reviews_df = DataFolder(spark, sample_dir).reviews()
    report = make_report(reviews_df, today=date(2024, 8, 31), periods=["day", "week"])
    assert "GreaterThanOrEqual(reviewed_at,2024-06-08T00:00)" in get_physical_plan(
        report.topic_reviews
    )


def test_report_is_empty_when_date_range_has_no_reviews(example):
    report = make_report(example, today=date(2030, 1, 1))
    assert report.metrics().isEmpty() and report.topic_reviews.isEmpty()


def test_report_rejects_unknown_settings(example):
    with pytest.raises(ValueError):
        make_report(example, today=END, periods=["year"])


def test_review_list_filters_by_sentiment_topic_and_date(example):
    negative_df = lists.review_rows(example, START, END, sentiment="Negative")
    assert collect_sorted_rows(negative_df, "row_no", "score") == [
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    assert lists.review_rows(example, START, END, topic="Network").count() == 1
    assert lists.filter_report_range(example, START, END, end_slack_days=0).count() == 6


def test_zero_end_slack_excludes_reviews_after_end_date(example):
    report = make_report(
        example, today=END, periods=["day"], start=START, end_slack_days=0
    )
    assert report.score_cards.first().total_reviews == 6
    assert lists.review_rows(example, START, END, end_slack_days=0).count() == 6


def make_resolved_requests(spark, *ranges, **options):
    rows = [
        {
            "request_id": request_id,
            "app_id": app_id,
            "start_date": start,
            "end_date": end,
        }
        for request_id, (app_id, start, end) in enumerate(ranges)
    ]
    return requests.resolve_ranges(
        make_df(spark, schemas.REPORT_REQUEST, rows), **options
    )


def test_every_request_gets_six_topic_shares(spark, example):
    ranges = ("app", START, END), ("app", END, START), ("unknown", START, END)
    shares_df = requests.topic_shares(
        make_resolved_requests(spark, *ranges, end_slack_days=0), example
    )
    assert collect_sorted_rows(shares_df.groupBy("request_id").count()) == [
        (0, 6),
        (1, 6),
        (2, 6),
    ]
    nonzero_rows = collect_sorted_rows(shares_df.filter("review_count > 0"))
    assert nonzero_rows == [(0, "Advertisement", 2, 66.67), (0, "Others", 1, 33.33)]


def test_rating_drivers_decompose_rating_change_by_segment(spark, example):
    requests_df = make_resolved_requests(
        spark, ("app", date(2024, 1, 9), date(2024, 1, 11))
    )
    drivers_df = requests.rating_drivers(requests_df, example)
    assert set(
        collect_sorted_rows(drivers_df, "previous_rating", "current_rating")
    ) == {(2.75, 3.0)}
    effects = dict(
        collect_sorted_rows(
            drivers_df.filter("rating_effect <> 0"), "segment", "rating_effect"
        )
    )
    assert effects == {
        "Advertisement": 1.75,
        "Others": 0.5,
        "Network": -0.75,
        "Unlabelled": -1.0,
        "Positive": -0.25,
    }


def test_pivot_columns_use_unique_titles_and_fall_back_to_app_id(spark):
    titles = {"a": "Made-up Player", "b": "Twin", "c": "Twin", "d": None}
    rows = [
        {"app_id": a, "title": t, "lang": "id", "country": "id"}
        for a, t in titles.items()
    ]
    listings_df = make_df(spark, schemas.LISTING, rows)
    long_df = listings.profile_sheet(
        listings.app_profiles(listings_df, listings_df.select("app_id"))
    )
    wide_df = listings.pivot_profiles(long_df, list(titles))
    assert wide_df.columns == ["attribute", "Made-up Player", "b", "c", "d"]


def flatten_scores(days):
    return [score for _, scores in days for score in scores]


def find_segments_brute_force(days):
    """Return the final segments from binary segmentation of a list of (date, scores) pairs."""

    def compute_gain(split_idx):
        left = flatten_scores(days[:split_idx])
        right = flatten_scores(days[split_idx:])
        mean_diff = Fraction(sum(left), len(left)) - Fraction(sum(right), len(right))
        return Fraction(len(left) * len(right), len(left) + len(right)) * mean_diff**2

    best_split = max(range(7, len(days) - 6), key=compute_gain, default=None)
    if best_split is None or compute_gain(best_split) <= 30:
        return [days]
    return find_segments_brute_force(days[:best_split]) + find_segments_brute_force(
        days[best_split:]
    )


def test_change_points_match_brute_force_search(spark):
    rng = random.Random(5)
    min_scores = [1] * 20 + [3] * 9 + [1] * 30
    scores_by_app = {
        "shifting": [
            [rng.randint(low, low + 2) for _ in range(6)] for low in min_scores
        ],
        "tied cuts": [[1] * 5] * 7 + [[3]] + [[5] * 5] * 7,
        "gain of exactly 30": [[1]] * 15 + [[3]] * 15,
        "too short": [[1] * 9] * 6 + [[5] * 9] * 7,
    }
    rows = [review(score=None), review(score=1, reviewed_at=None)]
    expected = []
    for app_id, daily_scores in scores_by_app.items():
        days = [
            (at("2024-01-01") + timedelta(days=2 * n), s)
            for n, s in enumerate(daily_scores)
        ]
        for day, scores in days:
            rows += [
                review(app_id=app_id, reviewed_at=day, score=score) for score in scores
            ]
        for segment_no, segment in enumerate(find_segments_brute_force(days), start=1):
            scores = flatten_scores(segment)
            start = segment[0][0].date()
            end = segment[-1][0].date()
            expected.append(
                (app_id, segment_no, start, end, len(scores), float(mean(scores)))
            )
    assert len(expected) == 7
    assert_same_rows(
        ratings.segment_ratings(make_reviews_df(spark, *rows)).collect(), expected
    )


def test_audit_sample_is_uniform_within_strata_and_deterministic(spark, sample_dir):
    reviews_df = DataFolder(spark, sample_dir).reviews()
    strata = defaultdict(list)
    draws_by_stratum = defaultdict(list)
    for app_id, topic, storage_id in collect_sorted_rows(
        lists.labelled(reviews_df), "app_id", "topic", "storage_id"
    ):
        strata[app_id, topic].append(storage_id)

    sample = collect_sorted_rows(label_quality.audit_sample(reviews_df, seed=1))
    relative_ranks = []
    for app_id, topic, draw_no, storage_id, _, stratum_size, weight in sample:
        stratum = strata[app_id, topic]
        assert (stratum_size, weight) == (
            len(stratum),
            len(stratum) / min(10, len(stratum)),
        )
        draws_by_stratum[app_id, topic].append(draw_no)
        relative_ranks.append((stratum.index(storage_id) + 0.5) / stratum_size)
    assert draws_by_stratum == {
        key: list(range(1, min(10, len(ids)) + 1)) for key, ids in strata.items()
    }
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / sqrt(len(relative_ranks))
    assert (
        collect_sorted_rows(
            label_quality.audit_sample(reviews_df.repartition(7), seed=1)
        )
        == sample
    )
    assert collect_sorted_rows(label_quality.audit_sample(reviews_df, seed=2)) != sample


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, awkward_dir):
    reviews_df = DataFolder(spark, awkward_dir).reviews()
    names_by_group = defaultdict(list)
    for row in reviews_df.dropna(subset=["reviewed_at", "user_name"]).collect():
        for app_id in (row.app_id, "*"):
            for month in (f"{row.reviewed_at:%Y-%m}", "*"):
                names_by_group[app_id, month].append(row.user_name)
    expected = [
        (*key, len(names), len(set(names))) for key, names in names_by_group.items()
    ]
    assert_same_rows(
        insights.approx_distinct_reviewers(spark, awkward_dir).collect(), expected
    )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    reviews_df = spark.range(200_000).selectExpr(
        "'app' AS app_id",
        "string(id) AS user_name",
        "make_timestamp_ntz(2024, if(id < 50000, 1, 2), 1, 0, 0, 0) AS reviewed_at",
    )

    def collect_estimates(df):
        estimates_df = audience.estimate_distinct_names(
            audience.build_name_sketches(df)
        ).filter("app_id = '*'")
        return dict(
            collect_sorted_rows(estimates_df, "review_month", "reviewer_estimate")
        )

    baseline = collect_estimates(reviews_df)
    assert baseline == pytest.approx(
        {"*": 200_000, "2024-01": 50_000, "2024-02": 150_000}, rel=0.05
    )
    assert collect_estimates(reviews_df.union(reviews_df).repartition(3)) == baseline


def test_delay_quantile_rank_error_is_within_half_a_percentile(spark, awkward_dir):
    rng = random.Random(7)
    reply_delays = [timedelta(seconds=rng.expovariate(1e-4)) for _ in range(60_000)]
    high_volume_df = make_reviews_df(
        spark,
        *[
            review(replied_at=at("2024-01-01") + reply_delay)
            for reply_delay in reply_delays
        ],
    )
    reviews_df = DataFolder(spark, awkward_dir).reviews().union(high_volume_df)
    delays_by_group = defaultdict(list)
    for app_id, reviewed_at, replied_at in reviews_df.select(
        "app_id", "reviewed_at", "replied_at"
    ).collect():
        if reviewed_at and replied_at and replied_at >= reviewed_at:
            for group in (app_id, "*"):
                delays_by_group[group].append(
                    (replied_at - reviewed_at) // timedelta(seconds=1)
                )

    quantiles = collect_sorted_rows(replies.delay_quantiles(reviews_df))
    assert [row[:2] for row in quantiles] == sorted(
        product(delays_by_group, (50, 90, 99))
    )
    for group, pct, count, delay in quantiles:
        sorted_delays = sorted(delays_by_group[group])
        assert count == len(sorted_delays) and delay in sorted_delays
        assert 100 * bisect_right(sorted_delays, delay) / count >= pct - 0.5
        assert 100 * bisect_left(sorted_delays, delay) / count <= pct + 0.5
