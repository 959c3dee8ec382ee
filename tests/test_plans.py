"""Test scans, shuffles and join keys in the physical plans of the report queries."""

import re

import pytest

from starsift.plans.catalog import all_queries
from tests.support import get_physical_plan

# Query name -> (store columns it should scan, expected shuffle count).
BUDGETS = {
    "sentiment_share": ({"app_id", "score"}, 1),
    "topic_share": ({"app_id", "topic"}, 1),
    "sentiment_trend": ({"app_id", "score", "reviewed_at"}, 2),
    "rating_trend_week": (
        {"app_id", "score", "reviewed_at", "content", "content_original"},
        2,
    ),
    "rolling_rating": ({"app_id", "score", "reviewed_at"}, 2),
    "topic_trend": ({"app_id", "topic", "reviewed_at"}, 2),
    "complaint_spikes": ({"app_id", "topic", "reviewed_at"}, 2),
    "approx_reply_delay_quantiles": ({"app_id", "reviewed_at", "replied_at"}, 1),
}


@pytest.mark.parametrize("name", BUDGETS)
def test_plan_has_one_pruned_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, name
):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    shuffles = re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    assert (set(re.findall(r"(\w+):", read_schema)), len(shuffles)) == BUDGETS[name]
    assert not re.search("Python|Arrow|Join|SinglePartition", plan)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("dashboard_review_rows", "LessThanOrEqual(reviewed_at,2024-09-01T23:59:59)"),
        ("app_profile_sheet", "EqualTo(country,id)"),
        ("topic_trend", "In(topic, [Advertisement,"),
        ("latest_per_topic", "In(topic, [Advertisement,"),
        ("requested_score_cards", "GreaterThanOrEqual(reviewed_at,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_physical_plan(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "vanished_reviews",
        *[name for name in all_queries() if name.startswith("requested_")],
    ],
)
def test_app_id_is_never_sole_join_key_except_in_semi_joins(spark, awkward_dir, name):
    plan = get_physical_plan(all_queries()[name](spark, awkward_dir))
    join_keys = re.findall(
        r"Left keys \[\d+\]: \[(.*)\]\n.*\nJoin type: (?!LeftSemi)", plan
    )
    assert join_keys and not any(re.fullmatch(r"app_id#\d+", key) for key in join_keys)
