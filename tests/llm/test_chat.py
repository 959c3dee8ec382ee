"""Tests for formatting conversations into windows and parsing them. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from starsift.llm.chat import (
    CLOSING,
    SECTION_BUDGETS,
    conversation_digests,
    format_windows,
    parse_windows,
    render_turn,
)
from starsift.llm.queries import read_sql, read_table, tokenizer_file
from tests.llm.corpus import run_duckdb_query, table, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_window_repeats_system_turn_and_history_as_context_only(spark):
    texts = ["S", "q1", "a1", "q2", "a2", "q3", "a###3"]
    roles = ["system", *["user", "assistant"] * 3]
    turns = table(
        spark, TURN_SCHEMA, [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))]
    )
    assert format_windows(turns, 70, 20, count_tokens=lambda line: lit(10)).count() == 1
    windows = format_windows(turns, 60, 20, count_tokens=lambda line: lit(10))
    first, second = parse_windows(windows).orderBy("first_turn").collect()
    assert (first.n_context, first.n_turns, first.targets) == (0, 6, ["a1", "a2"])
    assert (second.n_context, second.n_turns, second.targets) == (3, 1, ["a###3"])
    assert second.text.split(CLOSING) == [
        "### system: S",
        "### assistant: a2",
        "### user: q3",
        r"### assistant: a\h3",
        "",
    ]
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(parse_windows(windows))
    )


def compute_expected_windows(roles, sizes, budget, history):
    """Yield (first_turn, n_context, n_turns, n_tokens) for each expected window."""
    n_system = int(roles[0] == "system")
    capacity = max(budget - sum(sizes[:n_system]), 1)
    offsets = [0] * n_system + list(accumulate(sizes[n_system:], initial=0))
    first = 0
    sections = [offset // (SECTION_BUDGETS * budget) for offset in offsets]
    while first < len(sizes):
        context_start = max(first, n_system)
        end = min(max(first, n_system) + 1, len(sizes))
        while (
            context_start > n_system and sum(sizes[context_start - 1 : end]) <= capacity
        ):
            is_question = context_start == first and roles[first] == "assistant"
            if not is_question and sum(sizes[context_start - 1 : first]) > min(
                history, capacity // 2
            ):
                break
            context_start -= 1
        while end < len(sizes) and sections[end] == sections[first]:
            if sum(sizes[context_start : end + 1]) > capacity:
                break
            end += 1
        n_context = n_system + first - context_start
        yield first, n_context, end - first, sum(sizes[:n_system]) + sum(
            sizes[context_start:end]
        )
        first = end


@pytest.mark.parametrize("budget, history", [(50, 12), (30, 0)])
def test_window_spans_match_greedy_reference(spark, budget, history):
    rng = random.Random(budget)
    rows = []
    expected = []
    for conv_id, n_turns in enumerate([1, 1, 2, 2, 3, 3, 5, 5, 40, 40, 900, 900]):
        roles = ["system"][: conv_id % 2] + rng.choices(
            ["user", "assistant"], k=n_turns
        )
        sizes = rng.choices([1, 2, 5, 5, 9, 14, 25, 45, 60], k=n_turns)
        rows += [(conv_id, n, roles[n], "", size) for n, size in enumerate(sizes)]
        expected += [
            (conv_id, *span)
            for span in compute_expected_windows(roles, sizes, budget, history)
        ]
    turns = table(spark, f"{TURN_SCHEMA}, size int", rows)
    windows = format_windows(
        turns, budget, history, count_tokens="size", block_turns=100
    )
    assert [row[:5] for row in collect_sorted_rows(windows)] == expected


def test_sample_round_trips_and_token_counts_agree_with_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    turns = read_table(spark, sample_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    windows = format_windows(turns)
    expected = run_duckdb_query(read_sql("conversation_digests"), conversations=turns)
    assert_same_rows(
        [row[:5] for row in conversation_digests(windows).collect()], expected
    )
    assert all(
        len(tokenizer.encode(row.text)) <= row.n_tokens for row in windows.collect()
    )

    lines = turns.withColumn("line", render_turn(turns.role, turns.text)).collect()
    sized_rows = [(*row[:4], len(tokenizer.encode(row.line))) for row in lines]
    exact_windows = format_windows(
        table(spark, f"{TURN_SCHEMA}, size int", sized_rows), count_tokens="size"
    )
    assert all(
        len(tokenizer.encode(row.text)) == row.n_tokens
        for row in exact_windows.collect()
    )


@pytest.mark.parametrize("budget, history", [(200, 70), (120, 0), (10, 500)])
def test_turns_and_targets_round_trip_exactly_once_within_budget(
    spark, budget, history
):
    rng = random.Random(budget)
    parts = [
        "\\",
        "#",
        "###",
        "### user: ",
        "</turn>",
        "\n",
        r"\h",
        "b",
        "e",
        ": ",
        "😀",
        "words ",
    ]

    def make_random_text():
        return "".join(rng.choices(parts, k=rng.choice([0, 1, 3, 3, 8, 30])))

    roles = ["user", "assistant"] * 4 + ["system", None, "### odd: </turn>\n"]
    rows = [
        (c, 2 * n - 9, rng.choice(roles), make_random_text())
        for c in range(12)
        for n in range(5 * c + 1)
    ]
    rows += [(c, -20, "system", make_random_text()) for c in range(0, 14, 2)] + rows[
        :20
    ]
    rows += [(None, 1, "user", None), (None, None, "assistant", "x" * 50_000)]
    rows += [(3, None, None, None)]
    rng.shuffle(rows)
    turns = with_conflicting_columns(
        table(spark, TURN_SCHEMA, rows), "tokens", "start", "cell"
    )
    windows = parse_windows(
        format_windows(turns, budget, history, length, block_turns=16)
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn, role or "", text or ""))
    for window in windows.orderBy("first_turn").collect():
        actual[window.conv_id].append(window)
    assert actual.keys() == expected.keys()
    for conv_id, conv_windows in actual.items():
        ordered_turns, prior_lines = [
            turn[2:] for turn in sorted(expected[conv_id])
        ], []
        assert [
            turn for window in conv_windows for turn in window.turns
        ] == ordered_turns
        targets = [target for window in conv_windows for target in window.targets]
        assert targets == [text for role, text in ordered_turns if role == "assistant"]
        for window in conv_windows:
            lines = [line + CLOSING for line in window.text.split(CLOSING)[:-1]]
            system = prior_lines[:1] if ordered_turns[0][0] == "system" else []
            history_lines = lines[len(system) : window.n_context]
            assert (
                window.first_turn == len(prior_lines) and lines[: len(system)] == system
            )
            assert history_lines == prior_lines[len(prior_lines) - len(history_lines) :]
            question = (
                prior_lines[len(system) :][-1:]
                if window.turns[0].role == "assistant"
                else []
            )
            if (
                question
                and len("".join([*system, *question, lines[window.n_context]]))
                <= budget
            ):
                assert history_lines[-1:] == question
            assert len("".join(history_lines)) <= history or history_lines == question
            assert window.n_tokens == len(window.text)
            assert window.over_budget == (window.n_tokens > budget)
            assert not window.over_budget or len(lines) <= 1 + (
                ordered_turns[0][0] == "system"
            )
            prior_lines += lines[window.n_context :]


@pytest.mark.parametrize("distinct_turns", [2000, 10])
def test_windows_are_independent_of_block_size(spark, distinct_turns):
    roles = ("user", "assistant")
    rows = [
        (1, n % distinct_turns, roles[n % 2], "word " * (n % 13)) for n in range(2000)
    ]
    turns = table(spark, TURN_SCHEMA, [(1, -1, "system", "Be brief."), *rows])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        expected = collect_sorted_rows(format_windows(turns, block_turns=4096))
        assert collect_sorted_rows(format_windows(turns, block_turns=7)) == expected
        assert collect_sorted_rows(format_windows(turns)) == expected


def test_short_conversations_are_shuffled_once(spark):
    turns = table(spark, TURN_SCHEMA, [(n % 5, n, "user", "hello") for n in range(20)])
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_physical_plan(format_windows(turns))))
        == 1
    )


def test_empty_input_returns_no_windows(spark):
    assert format_windows(table(spark, TURN_SCHEMA, [])).isEmpty()
