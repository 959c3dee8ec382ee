"""Filter captured URLs against blocklists and allowlists as of each page's fetch time.

A list's history is a table of timestamped entries: `list_name`, `pattern`, `effective_at`, and an
`action` of `block`, `allow` or `remove`. An entry is valid from its timestamp until the list's next
entry for that pattern. A pattern is a domain, which also matches its subdomains, with an optional
path, which also matches its subpaths. Scheme, user, port, query, fragment and case are ignored in
both URLs and patterns, percent escapes are decoded, and `.` and `..` in a path are resolved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    every,
    explode,
    flatten,
    lead,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    year,
    zeroifnull,
)

from starsift.llm.tables import materialize_with_metrics, unique_column_name
from starsift.operators.joins import Lookup, skew_join

# In ascending precedence, to break ties between simultaneous entries or equally specific rules.
ACTIONS = ("remove", "allow", "block")

_RULE_KEY = ["list_name", "pattern"]
_SCHEME_AND_USER = r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL_PATTERN = rf"^\s*{_SCHEME_AND_USER}(\[[^/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# Matches a percent sign that starts no valid escape, or that escapes a delimiter or percent sign.
_LITERAL_PERCENT = r"%(?![0-9a-f]{2})|%(?=2[35f]|3f)"


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL or pattern to lowercase `host/path` with no empty segments; null if no host."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    host, path = (
        _decode_url_part(regexp_extract(lower(url), _URL_PATTERN, group))
        for group in (1, 2)
    )
    host = regexp_replace(host, r"^[*.]+|\.+$", "")
    segments = split(regexp_replace(path, r"\s+$", ""), "/")
    return when(host != "", concat(host, aggregate(segments, lit(""), resolve_segment)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each `block` or `allow` entry with `valid_from` (inclusive) and `valid_to` (exclusive).

    An entry with no timestamp is valid from the beginning, and null bounds are unbounded. Entries
    without a host or a known action are ignored, and a null `list_name` becomes an empty string.
    """
    valid_from = col("valid_from")
    month = _month_index(col("valid_from"))
    changes = (
        entries.select(
            coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
            canonicalize_url("pattern").alias("pattern"),
            col("effective_at").cast("timestamp_ntz").alias("valid_from"),
            "action",
        )
        .filter(col("pattern").isNotNull() & col("action").isin(*ACTIONS))
        .groupBy(*_RULE_KEY, valid_from)
        .agg(F.max(_action_precedence()).alias("precedence"))
        .withColumn("month", month)
    )
    # Partition each rule's history by month. Only each month's first and last entries then share
    # a window partition, to close the intervals that extend into a later month.
    by_month = Window.partitionBy(*_RULE_KEY, "month").orderBy(valid_from)
    is_interior = (row_number().over(by_month) > 1) & lead(valid_from).over(
        by_month
    ).isNotNull()
    across_months = Window.partitionBy(*_RULE_KEY, "inner_month").orderBy(valid_from)
    return (
        changes.withColumn("valid_to", lead(valid_from).over(by_month))
        .withColumn("inner_month", when(is_interior, month))
        .select(
            *_RULE_KEY,
            element_at(lit(list(ACTIONS)), col("precedence").cast("int")).alias(
                "action"
            ),
            valid_from,
            coalesce("valid_to", lead(valid_from).over(across_months)).alias(
                "valid_to"
            ),
        )
        .filter(col("action") != "remove")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture (`page_id`, `url`, `fetched_at`) with its verdict, keeping duplicates.

    Of the `n_active` rules that match the URL at its fetch time, the most specific decides whether
    it is `blocked`: the deepest path, then the longest domain, then `block` over `allow`, then the
    last list by name. That rule's `list_name`, `pattern`, `valid_from` and `valid_to` are returned.
    A capture with no fetch time is evaluated against the latest state of the lists. A capture with
    no host is never blocked.
    """
    classified, verdict = _with_verdict(
        captures.select("page_id", "url", "fetched_at"), entries
    )
    return classified.select(
        "page_id",
        "url",
        "fetched_at",
        verdict["action"].eqNullSafe("block").alias("blocked"),
        zeroifnull(verdict["n_active"]).cast("long").alias("n_active"),
        *[verdict[name].alias(name) for name in (*_RULE_KEY, "valid_from", "valid_to")],
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that `classify_captures` blocks. Requires `url` and `fetched_at` columns."""
    classified, verdict = _with_verdict(captures, entries)
    return classified.filter(~verdict["action"].eqNullSafe("block")).drop(verdict)


def _with_verdict(captures: DataFrame, entries: DataFrame) -> tuple[DataFrame, Column]:
    """Add a column with the best matching rule, if any. Return the DataFrame and that column."""
    pattern = col("pattern")
    depth = regexp_count(pattern, lit("/"))
    n_labels = regexp_count(substring_index(pattern, "/", 1), lit(r"\.")) + 1
    intervals, maxima = materialize_with_metrics(
        validity_intervals(entries), depth=F.max(depth), labels=F.max(n_labels)
    )
    max_timestamp = lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    as_of = coalesce(col("fetched_at").cast("timestamp_ntz"), max_timestamp)
    capture = struct(col("url").cast("string").alias("url"), as_of.alias("at"))
    candidates = (
        captures.select(
            capture.alias("capture"), canonicalize_url("url").alias("address")
        )
        .select(
            "capture",
            _explode_candidate_patterns(
                col("address"), maxima["labels"] or 1, maxima["depth"] or 0
            ),
        )
        .toDF("capture", "pattern")
    )
    rule = struct(depth, n_labels, _action_precedence(), *intervals.columns)
    join_key = unique_column_name(captures, "capture")
    verdict_col = unique_column_name(captures, "verdict")
    verdicts = (
        _as_of_join(candidates, intervals)
        .groupBy(col("capture").alias(join_key))
        .agg(collect_set(rule).alias("rules"))
        .select(
            join_key,
            array_max("rules").withField("n_active", size("rules")).alias(verdict_col),
        )
    )
    classified = skew_join(
        captures.withColumn(join_key, capture), verdicts, [join_key], "left"
    )
    return classified.drop(join_key), col(verdict_col)


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the intervals of its `pattern` that are valid at its `capture` time.

    The first join finds the month in which the interval began, and the second finds the interval
    within that month. This avoids joining every capture of a popular site to its entire history.
    """
    as_of = col("capture.at")
    start = col("valid_from")
    end = col("valid_to")
    is_active = (start.isNull() | (start <= as_of)) & (end.isNull() | (as_of < end))
    intervals = intervals.withColumn("month", _month_index(start))
    months = intervals.groupBy(*_RULE_KEY, "month").agg(
        F.min(start).alias("valid_from"),
        when(every(end.isNotNull()), F.max(end)).alias("valid_to"),
    )
    with_month = (
        Lookup(months)
        .join(candidates, ["pattern"])
        .filter(is_active)
        .drop("valid_from", "valid_to")
    )
    return Lookup(intervals).join(with_month, [*_RULE_KEY, "month"]).filter(is_active)


def _explode_candidate_patterns(
    canonical_url: Column, max_labels: int, max_depth: int
) -> Column:
    """Explode a URL into one row per matching pattern, up to `max_labels` and `max_depth`."""
    parts = split(canonical_url, "/", max_depth + 2)
    n_labels = least(regexp_count(parts[0], lit(r"\.")) + 1, lit(max_labels))
    depths = sequence(lit(0), least(size(parts) - 1, lit(max_depth)))

    def build_domain_patterns(n_suffix_labels: Column) -> Column:
        domain = call_function("substring_index", parts[0], lit("."), -n_suffix_labels)
        return transform(
            depths, lambda depth: concat_ws("/", domain, F.slice(parts, 2, depth))
        )

    patterns = flatten(transform(sequence(lit(1), n_labels), build_domain_patterns))
    return explode(when(canonical_url.isNotNull(), patterns))


def _decode_url_part(part: Column) -> Column:
    escaped = replace(
        regexp_replace(part, _LITERAL_PERCENT, "%25"), lit("+"), lit("%2b")
    )
    return lower(url_decode(escaped))


def _month_index(timestamp: Column) -> Column:
    return zeroifnull(year(timestamp) * 12 + F.month(timestamp))


def _action_precedence() -> Column:
    return array_position(lit(list(ACTIONS)), col("action"))
