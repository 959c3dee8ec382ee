"""The id-or-name rule, by which the legacy collection told new reviews from known ones.

A fetched row is *matched* if its review id and user name are stored together. An id or a name is
*closed* in a fetch if a matched row of that fetch and app carries it, and a run drops every row
whose id or name is closed. So the rule stores a renamed review again and can lose a namesake's.

Every run depends on what the earlier ones stored, but a backlog needn't take a pass per fetch. Apps
are independent, so each app's fetches are numbered as its *turns* from 1, whatever their times. The
store counts as turn 0, and a set of turns is a bit mask. One aggregation then gives all closed
turns of each name, however many rows carry it.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    getbit,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from starsift.functions.missing import encode_missing
from starsift.ingest.sightings import FETCH_KEY
from starsift.operators.joins import Lookup, flag_matching, distinct_keys, union_all
from starsift.operators.lineage import checkpoint
from starsift.vocabulary import REVIEW_KEY

# How many fetches of each app are judged together. A mask has room for 62.
FETCHES_PER_PASS = 31

_NAME_KEY = ["match_name", "app_id"]
_PAIR_KEY = [*REVIEW_KEY, "match_name"]


def number_fetches(fetches: DataFrame, **measures: Column) -> Lookup:
    """Add each distinct fetch's `turn` in its app. The greatest is measured as `last_turn`."""
    turn = row_number().over(Window.partitionBy("app_id").orderBy("fetched_at"))
    last_turn = zeroifnull(F.max("turn"))
    return Lookup(fetches.withColumn("turn", turn), last_turn=last_turn, **measures)


def get_admitted_rows(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The feed rows that the rule lets in when all its fetches are ingested, oldest first."""
    passes = admit_in_passes(
        feed, stored, number_fetches(feed.select(*FETCH_KEY).distinct())
    )
    return union_all([rows.drop("turn") for _, rows in passes] or [feed.limit(0)])


def admit_in_passes(
    feed: DataFrame, stored: DataFrame, turns: Lookup, per_pass: int = FETCHES_PER_PASS
) -> Iterator[tuple[range, DataFrame]]:
    """Each successive range of the numbered `turns`, and the rows let in, with their `turn`.

    The store is scanned once. Between passes, only the fetched pairs that it holds are carried on.
    """
    every_turn = range(1, turns.measured["last_turn"] + 1)
    rows = turns.join(_with_match_name(feed), FETCH_KEY)
    held = _get_stored_pairs(stored)
    if len(every_turn) > per_pass:
        held = checkpoint(distinct_keys(rows, _PAIR_KEY).keep_listed(held, _PAIR_KEY))
    for before in range(0, len(every_turn), per_pass):
        group = every_turn[before : before + per_pass]
        admitted = _admit(rows, held, group)
        yield group, admitted.select(*feed.columns, "turn")
        if group[-1] < every_turn[-1]:
            held = checkpoint(held.union(admitted.select(*_PAIR_KEY)).distinct())


def explain_admission(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """A dry run: what this rule and the id rule do with each record, given the store alone."""
    records = (
        _with_match_name(feed).select("record_id", *_PAIR_KEY, "fetched_at").distinct()
    )
    fetched = distinct_keys(feed, REVIEW_KEY)
    held = checkpoint(fetched.join(_get_stored_pairs(stored), REVIEW_KEY, "left_semi"))
    judged = flag_matching(records, held, _PAIR_KEY, "matched")
    judged = checkpoint(flag_matching(judged, held, REVIEW_KEY, "id_stored"))
    matched = judged.filter("matched")
    verdict = (
        when(col("matched"), "matched")
        .when(col("same_id"), "same_id")
        .when(col("same_name"), "same_name")
        .when(col("id_stored"), "renamed")
        .otherwise("new")
    )
    return (
        judged.transform(flag_matching, matched, [*REVIEW_KEY, "fetched_at"], "same_id")
        .transform(flag_matching, matched, [*_NAME_KEY, "fetched_at"], "same_name")
        .select(
            "record_id",
            "app_id",
            "review_id",
            "fetched_at",
            verdict.alias("verdict"),
            verdict.isin("renamed", "new").alias("kept_by_id_or_name"),
            (~col("id_stored")).alias("id_is_new"),
        )
    )


def _admit(rows: DataFrame, held: DataFrame, group: range) -> DataFrame:
    """The rows let in during some turns. Within the pass, they count from 1 in `bit`."""
    rows = rows.withColumn("bit", col("turn") - group.start + 1)
    rows = rows.filter(col("bit").between(1, len(group)))
    ids, names = _resolve_key_conflicts(_get_fetched_pairs(rows, held), len(group))
    closed = zeroifnull("id_closed").bitwiseOR(zeroifnull("name_closed"))
    return (
        rows.transform(names.join, _NAME_KEY, "left")
        .transform(ids.join, REVIEW_KEY, "left")
        .filter(getbit(closed, "bit") == 0)
    )


def _get_fetched_pairs(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Each fetched pair of an id and a name, with the turns in which it is `listed`."""
    listed = bit_or("listed").alias("listed")
    in_turn = rows.withColumn("listed", expr("shiftleft(1L, bit)"))
    fetched = Lookup(in_turn.groupBy(*_PAIR_KEY).agg(listed))
    in_store = fetched.keep_listed(held, _PAIR_KEY).withColumn("listed", lit(1))
    return checkpoint(
        fetched.table.unionByName(in_store).groupBy(*_PAIR_KEY).agg(listed)
    )


def _resolve_key_conflicts(pairs: DataFrame, last_turn: int) -> tuple[Lookup, Lookup]:
    """The turns in which each renamed review is `id_closed` and each name is `name_closed`.

    A review that keeps its name is settled with that name. A renamed one ties several names
    together, so ids and names are worked out from each other until they agree. Each step puts at
    least one more turn right, and a few steps usually settle them all.
    """
    is_renamed = col("pairs") > 1
    closed = col("closed")

    def close_ids(rows: DataFrame) -> Lookup:
        per_id = _find_blocked_turns(
            rows, [*REVIEW_KEY, "id_closed"], "name_closed", last_turn
        )
        figures = closed.alias("id_closed"), (closed != col("id_closed")).alias(
            "revised"
        )
        renamed = per_id.filter(is_renamed).select(*REVIEW_KEY, *figures)
        return Lookup(renamed, revised=count_if("revised"))

    def close_names(rows: DataFrame) -> Lookup:
        per_name = _find_blocked_turns(rows, _NAME_KEY, "id_closed", last_turn)
        return Lookup(
            per_name.filter(closed != 0).select(*_NAME_KEY, closed.alias("name_closed"))
        )

    ids = close_ids(pairs.withColumns({"id_closed": lit(0), "name_closed": lit(0)}))
    while True:
        with_ids = pairs.join(ids.table, REVIEW_KEY, "left")
        names = close_names(with_ids)
        renamed = with_ids.filter(isnotnull("id_closed"))
        ids = close_ids(renamed.join(names.table, _NAME_KEY, "left"))
        if not ids.measured["revised"]:
            return ids, names


def _find_blocked_turns(
    pairs: DataFrame, key: Sequence[str], barred: str, last_turn: int
) -> DataFrame:
    """Per key, its number of `pairs` and the turns in which it is `closed`.

    `barred` holds the turns in which a pair's other key is closed. If a turn finds the key open, it
    stores the pairs that it lists and that aren't barred, and those close the key in all later
    turns that list them. That is one mask per turn, which tasks combine before the shuffle.

    Say one review under a name is listed in turns 1 and 2, and another in turns 2, 3 and 4. Turn 1
    is open and closes turn 2, so the second review has to wait for turn 3, which closes turn 4.
    """
    # `-2 << turn` has the bits of all later turns set.
    masks = [
        f"bit_or(getbit(free, {turn}) * (listed & {-2 << turn}))"
        for turn in range(last_turn)
    ]

    def take_turn(closed: Column, turn: Column) -> Column:
        is_open = getbit(closed, turn) == 0
        return when(is_open, closed.bitwiseOR(col("closes")[turn])).otherwise(closed)

    turns = sequence(lit(0), lit(last_turn - 1))
    none = lit(0).cast("bigint")
    return (
        pairs.withColumn(
            "free", col("listed").bitwiseAND(bitwise_not(zeroifnull(barred)))
        )
        .groupBy(*key)
        .agg(count("*").alias("pairs"), expr(f"array({', '.join(masks)}) AS closes"))
        .select(*key, "pairs", aggregate(turns, none, take_turn).alias("closed"))
    )


def _get_stored_pairs(stored: DataFrame) -> DataFrame:
    return _with_match_name(stored).select(*_PAIR_KEY).distinct()


def _with_match_name(rows: DataFrame) -> DataFrame:
    """Add the name as the rule compares it: all missing names are one name."""
    return rows.withColumn("match_name", encode_missing(col("user_name")))
