"""Test point-in-time URL filtering against a replay of all entries. URLs and lists are synthetic."""

import random
from datetime import timedelta

import pytest

from starsift.llm.url_filter import (
    ACTIONS,
    canonicalize_url,
    drop_blocked,
    classify_captures,
    validity_intervals,
)
from tests.builders import at
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import NO_BROADCASTS, sort_rows, collect_sorted_rows, settings

ENTRY_SCHEMA = (
    "list_name string, pattern string, effective_at timestamp_ntz, action string"
)
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def test_canonicalizes_urls(spark):
    expected = {
        " HTTPS://user:x@WWW.Site.example.:8080//A//b/?q=/c#d ": "www.site.example/a/b",
        "*.site.example/": "site.example",
        "site.example:80/a b ": "site.example/a b",
        "http://site.example?to=me@other.example": "site.example",
        "//[::1]:8/x": "[::1]/x",
        "http://site.%65xample/%42ad": "site.example/bad",
        "site.example/ok/.././%2e%2E/bad/x/..": "site.example/bad",
        "site.example/a+b/100%/%zz/..%2F%25/caf%C3%89": "site.example/a+b/100%/%zz/..%2f%25/café",
        "/only/a/path": None,
        "": None,
        None: None,
    }
    urls = table(spark, "url string", [(url,) for url in expected])
    assert dict(urls.select("url", canonicalize_url("url")).collect()) == expected


def test_builds_validity_intervals_from_entries(spark):
    days = [None, *map(at, ["2024-01-02", "2024-01-03", "2024-01-04", "2024-06-01"])]
    actions = ["allow", "block", "remove", "block", "allow"]
    entries = [(None, "a.example", day, action) for day, action in zip(days, actions)]
    entries += [(None, "A.example/", days[1], "remove"), ("x", None, None, "block")]
    entries += [
        (None, "a.example", at("2024-02-01"), action) for action in (None, "unknown")
    ]
    intervals_df = validity_intervals(table(spark, ENTRY_SCHEMA, entries))
    assert collect_sorted_rows(intervals_df, "valid_from", "valid_to", "action") == [
        (None, days[1], "allow"),
        (days[1], days[2], "block"),
        (days[3], days[4], "block"),
        (days[4], None, "allow"),
    ]


def replay_filter_entries(entries, url, as_of):
    state, (host, *path) = {}, (url or "").removeprefix("https://").split("/")
    sorted_entries = sorted(
        entries, key=lambda e: (e[2] or at("0001-01-01"), ACTIONS.index(e[3]))
    )
    for name, pattern, effective_at, action in sorted_entries:
        if effective_at is None or as_of is None or effective_at <= as_of:
            state[name, pattern] = action
    active = []
    for (name, pattern), action in state.items():
        domain, *prefix = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
        ):
            active.append((len(prefix), len(domain), action == "block", name, pattern))
    return len(active), *max(active, default=(0, 0, False, None, None))[2:]


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS])
def test_classification_matches_entry_replay(spark, joins):
    rng = random.Random(1)
    times = [None] + [at("2024-03-10 02:30") + timedelta(days=9 * n) for n in range(14)]

    def generate_url():
        host = rng.choice(
            ["a.example", "b.a.example", "ba.example", "c.b.a.example", "d.example"]
        )
        return host + rng.choice(["", "", "/x", "/x/y", "/xy", "/x/y/z.html"])

    entries = [
        (name, generate_url(), rng.choice(times), rng.choice(ACTIONS))
        for name in "pq" * 35
    ]
    entries = [
        entry
        for entry in entries
        if not entry[1].startswith("c") and "z" not in entry[1]
    ]
    rows = [(n, f"https://{generate_url()}", rng.choice(times)) for n in range(300)]
    rows += [
        rows[0],
        (None, rows[1][1], times[3]),
        (301, None, times[3]),
        (302, "", None),
    ]
    rows += [(303, f"https://{'w.' * 5000}a.example{'/x' * 5000}", times[5])]
    captures = with_conflicting_columns(
        table(spark, CAPTURE_SCHEMA, rows), "verdict", "capture", "pattern"
    )
    with settings(spark, joins):
        classified_df = classify_captures(
            captures, table(spark, ENTRY_SCHEMA, entries * 2)
        )
        actual = collect_sorted_rows(
            classified_df, "page_id", "n_active", "blocked", "list_name", "pattern"
        )
        allowed_df = drop_blocked(captures, table(spark, ENTRY_SCHEMA, entries))
        assert collect_sorted_rows(allowed_df, "page_id") == [
            row[:1] for row in actual if not row[2]
        ]
    assert actual == sort_rows(
        (page_id, *replay_filter_entries(entries, url, time))
        for page_id, url, time in rows
    )
    assert allowed_df.columns == captures.columns and {row[2] for row in actual} == {
        True,
        False,
    }


def test_empty_tables(spark):
    captures = table(spark, CAPTURE_SCHEMA, [(1, "a.example", None)])
    entries = table(spark, ENTRY_SCHEMA, [("p", "a.example", None, "block")])
    unmatched_df = classify_captures(captures, entries.limit(0))
    assert collect_sorted_rows(unmatched_df, "blocked", "n_active") == [(False, 0)]
    assert classify_captures(captures.limit(0), entries).isEmpty()
