r"""Format conversations as training text: turn-aligned, token-budgeted windows with a loss mask.

Each turn is rendered as `### role: text</turn>` followed by a newline. Control strings in roles and
texts are backslash-escaped, so content can't be mistaken for a turn delimiter and always
round-trips exactly. This module uses only built-in Spark functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from starsift.operators.joins import split_skewed_groups, union_all
from starsift.operators.lineage import materialize

OPENING, SEPARATOR, CLOSING = "### ", ": ", "</turn>\n"

# Escape codes for control strings. Backslash is escaped first, so every backslash starts a code.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}

# A block with more rows than this per turn number is skewed and is range-partitioned into slices.
_SKEWED_ROWS_PER_TURN = 64

# Windows are packed in sections of this many budgets, so no task holds an entire long conversation.
SECTION_BUDGETS = 64


def escape(text: Column, codes: dict[str, str] = _TEXT_ESCAPES) -> Column:
    """Replace control strings with escape codes, treating null as an empty string."""
    text = coalesce(text.cast("string"), lit(""))
    for control, code in codes.items():
        text = replace(text, lit(control), lit(code))
    return text


def unescape(text: Column) -> Column:
    """Restore the control strings replaced by `escape`."""
    for control, code in reversed(_ROLE_ESCAPES.items()):
        text = replace(text, lit(code), lit(control))
    return text


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as it appears in a window's text."""
    return concat(
        lit(OPENING),
        escape(role, _ROLE_ESCAPES),
        lit(SEPARATOR),
        escape(text),
        lit(CLOSING),
    )


def format_windows(
    turns_df: DataFrame,
    budget: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] | str = octet_length,
    block_turns: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as windows of at most `budget` tokens.

    A window contains the conversation's leading system turn, if any; then as many preceding turns
    as fit in both `history_tokens` and half the remaining budget; then as many new turns as fit. A
    conversation within the budget is therefore a single window. An assistant turn that starts a
    window is always preceded by the previous turn, if both fit. Each turn is new in exactly one
    window, and assistant text contributes to the loss only there. A new window is forced every
    `SECTION_BUDGETS` budgets.

    A turn's token count defaults to its byte length, an upper bound for any byte-level tokenizer.
    For tighter packing, set `count_tokens` to the name of a column with the exact count for each
    `render_turn` output (nulls fall back to the byte length), or to a function of that text.

    Returns `conv_id`, `first_turn` (zero-based index of the first new turn), `n_context` (leading
    turns repeated as context), `n_turns` (new turns), `n_tokens`, `over_budget`, `text`, and
    `loss_spans`: each target's zero-based `start` in the text, in code points, and its `length`.

    Turns are never truncated: an oversized turn gets its own window, flagged `over_budget`. Null
    roles and texts are treated as empty, and null `conv_id`s form one conversation. Turns are
    ordered by number, nulls last, then by role and text; duplicate rows are kept as separate turns.

    A conversation of up to `block_turns` rows is shuffled once. Longer ones use prefix sums over
    blocks of that many turn numbers, with the same result, and are never collected in one task.
    """
    token_counts = col(count_tokens) if isinstance(count_tokens, str) else lit(None)
    count_tokens = octet_length if isinstance(count_tokens, str) else count_tokens
    input_df = turns_df.select(
        "conv_id", "turn", "role", "text", token_counts.cast("long").alias("tokens")
    )
    short_df, long_df = split_skewed_groups(input_df, ["conv_id"], block_turns)
    offset_dfs = [
        _add_offsets_by_conversation(
            _render_turns(short_df.repartition("conv_id"), count_tokens)
        )
    ]
    if long_df is not None:
        offset_dfs.append(
            _add_offsets_by_block(_render_turns(long_df, count_tokens), block_turns)
        )
    return _assemble_windows(
        union_all(_spans(df, budget, history_tokens) for df in offset_dfs), budget
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new `turns` (role, text) and its loss `targets`."""

    def parse_turn(line: Column) -> Column:
        role, text = (split(line, SEPARATOR, 2)[i] for i in (0, 1))
        role = substr(role, lit(len(OPENING) + 1))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(substring("text", span["start"] + 1, span["length"]))

    lines = split("text", CLOSING)
    turn_lines = F.slice(
        lines, col("n_context") + 1, size(lines) - col("n_context") - 1
    )
    return windows_df.withColumns(
        {
            "turns": transform(turn_lines, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss targets.

    Use these to detect dropped or duplicated content. SHA-256 can't be partially aggregated, so
    unlike formatting, this audit collects each conversation in a single task.
    """
    sorted_windows = sort_array(collect_list(struct("first_turn", "turns", "targets")))
    all_turns = flatten("windows.turns")
    turn_texts = transform(
        all_turns, lambda t: concat(t.role, lit("\n"), t.text, lit("\n"))
    )
    loss_text = array_join(flatten("windows.targets"), "")
    return (
        parse_windows(windows_df)
        .groupBy("conv_id")
        .agg(
            sorted_windows.alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            size(all_turns).cast("long").alias("n_turns"),
            sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            size("windows").cast("long").alias("n_windows"),
        )
    )


def _render_turns(
    turns_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Compute each turn's rendered `line`, its `tokens` and, for assistant turns, its `target` span."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    line = render_turn(role, text)
    n_tokens = coalesce("tokens", count_tokens(col("line")))
    prefix_length = len(f"{OPENING}assistant{SEPARATOR}")
    target_length = length("line") - prefix_length - len(CLOSING)
    target = struct(lit(prefix_length).alias("start"), target_length.alias("length"))
    turn = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    return turns_df.select(
        "conv_id", turn.alias("turn"), role.alias("role"), line.alias("line"), "tokens"
    ).withColumns(
        {
            "tokens": greatest(n_tokens, lit(1)).cast("long"),
            "target": when(col("role") == "assistant", target),
        }
    )


def _add_offsets_by_conversation(rendered_df: DataFrame) -> DataFrame:
    """Add each turn's `position`, the `system` turn, and `start`, the token offset after that turn."""
    with_system_df = rendered_df.withColumn(
        "system", F.first(_as_system()).over(_so_far("conv_id"))
    )
    return _add_offsets(with_system_df, "conv_id", lit(0).cast("long"), lit(0))


def _add_offsets_by_block(rendered_df: DataFrame, block_turns: int) -> DataFrame:
    """Like `_add_offsets_by_conversation`, using per-block prefix sums plus earlier block totals."""
    blocked_df = _assign_blocks(rendered_df, block_turns)
    block_window = Window.partitionBy("block.conv_id").orderBy(
        "block.number", "block.slice"
    )
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    turn, role, unescaped_line = _turn_order()
    first_turn = F.min(
        struct(turn, role, when(role == "system", unescaped_line), _as_system())
    )
    block_offsets_df = (
        blocked_df.groupBy("block")
        .agg(
            count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            first_turn.alias("opener"),
        )
        .select(
            "block",
            zeroifnull(F.sum("turns").over(preceding_blocks)).alias("turns_before"),
            zeroifnull(F.sum("tokens").over(preceding_blocks)).alias("tokens_before"),
            F.first("opener.system").over(block_window).alias("system"),
        )
    )
    joined_df = blocked_df.join(block_offsets_df, "block")
    return _add_offsets(joined_df, "block", col("turns_before"), col("tokens_before"))


def _add_offsets(
    df: DataFrame, partition_col: str, turns_before: Column, tokens_before: Column
) -> DataFrame:
    position = turns_before + row_number().over(_so_far(partition_col)) - 1
    token_offset = (
        tokens_before + F.sum("tokens").over(_so_far(partition_col)) - col("tokens")
    )
    return df.withColumns(
        {"position": position, "start": token_offset - zeroifnull("system.tokens")}
    ).withColumns({"is_system": col("start") < 0, "start": greatest("start", lit(0))})


def _turn_order() -> tuple[Column, Column, Column]:
    return col("turn"), col("role"), unescape(substring_index(col("line"), CLOSING, 1))


def _so_far(partition_col: str) -> WindowSpec:
    window_spec = Window.partitionBy(partition_col).orderBy(*_turn_order())
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _as_system() -> Column:
    return when(col("role") == "system", struct("tokens", "line")).alias("system")


def _assign_blocks(rendered_df: DataFrame, block_turns: int) -> DataFrame:
    """Add a `block` key, non-decreasing in turn order, so that each block fits in a single task."""
    df = rendered_df.withColumn("number", floor(col("turn") / block_turns))
    df, skewed_df = split_skewed_groups(
        df, ["conv_id", "number"], _SKEWED_ROWS_PER_TURN * block_turns
    )
    df = df.withColumn("slice", lit(0))
    if skewed_df is not None:
        # Range partition bounds are sampled, so materialize the slices before they are used twice.
        sorted_df = skewed_df.orderBy("conv_id", *_turn_order(), spark_partition_id())
        df = df.unionByName(
            materialize(sorted_df.withColumn("slice", spark_partition_id()))
        )
    return df.withColumn("block", struct("conv_id", "number", "slice"))


def _spans(offset_df: DataFrame, budget: int, history_tokens: int) -> DataFrame:
    """Return one row per window, with its new turns in `span` and repeated turns in `context`."""
    tokens = col("tokens")
    start = col("start")
    system = col("system")
    capacity = greatest(budget - zeroifnull(system["tokens"]), lit(1))
    history_budget = least(lit(history_tokens), floor(capacity / 2))

    # Assign each turn to the section containing its start offset. Turns that start near the end
    # of a section are also replicated to the next one as candidate history.
    section = col("section")
    stride = SECTION_BUDGETS * max(budget, 1)
    own_section, last_section = (
        floor((start + offset) / stride) for offset in (0, capacity)
    )
    is_own = (section == own_section).alias("is_own")
    turn = struct("position", start, tokens, "is_system", is_own, "line", "target")
    sections_df = (
        offset_df.withColumn("section", explode(sequence(own_section, last_section)))
        .groupBy("conv_id", section, system)
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    turns = col("turns")
    window_starts = col("openings")

    def build_window(window_start: Column, index: Column) -> Column:
        first = window_start["position"]
        end = coalesce(get(window_starts, index + 1)["position"], lit((1 << 63) - 1))
        span = F.filter(turns, lambda t: (t.position >= first) & (t.position < end))
        history_turns = F.filter(
            turns,
            lambda t: ~t.is_system
            & (t.start >= window_start["origin"])
            & (t.position < first),
        )
        system_context = F.filter(array(system), lambda t: t.isNotNull() & (first > 0))
        context = concat(system_context, transform(history_turns, _as_context))
        return struct(span.alias("span"), context.alias("context"))

    with_starts_df = sections_df.withColumn(
        "openings", _find_window_starts(turns, capacity, history_budget)
    )
    return with_starts_df.select(
        "conv_id", inline(transform(window_starts, build_window))
    )


def _find_window_starts(
    turns: Column, capacity: Column, history_budget: Column
) -> Column:
    """Find each window's first new turn (`position`) and its history's token offset (`origin`)."""

    def build_window_start(turn: Column) -> Column:
        def fits_in_history(candidate: Column) -> Column:
            is_prompt = turn.target.isNotNull() & (
                candidate.position == turn.position - 1
            )
            history_size = turn.start - candidate.start
            return (history_size + turn.tokens <= capacity) & (
                is_prompt | (history_size <= history_budget)
            )

        origin = least(get(F.filter(turns, fits_in_history), 0)["start"], turn.start)
        return struct(turn.position.alias("position"), origin.alias("origin"))

    def accumulate_starts(acc: Column, turn: Column) -> Column:
        used_tokens = turn.start + turn.tokens - get(acc, size(acc) - 1)["origin"]
        starts_window = (size(acc) == 0) | (turn.start > 0) & (used_tokens > capacity)
        return when(
            turn.is_own & starts_window, array_append(acc, build_window_start(turn))
        ).otherwise(acc)

    return aggregate(
        turns,
        array().cast("array<struct<position long, origin long>>"),
        accumulate_starts,
    )


def _as_context(turn: Column) -> Column:
    return struct(turn["tokens"].alias("tokens"), turn["line"].alias("line"))


def _assemble_windows(spans_df: DataFrame, budget: int) -> DataFrame:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        target = turn["target"].withField(
            "start", acc["chars"] + turn["target"]["start"]
        )
        return struct(
            (acc["chars"] + length(turn["line"])).alias("chars"),
            array_append(acc["spans"], target).alias("spans"),
        )

    context_text = array_join("context.line", "")
    empty_spans = array().cast("array<struct<start int, length int>>")
    initial_acc = struct(
        length(context_text).alias("chars"), empty_spans.alias("spans")
    )
    token_counts = concat("context.tokens", "span.tokens")
    n_tokens = aggregate(token_counts, lit(0).cast("long"), lambda acc, x: acc + x)
    return spans_df.select(
        "conv_id",
        col("span")[0]["position"].alias("first_turn"),
        size("context").alias("n_context"),
        size("span").alias("n_turns"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        concat(context_text, array_join("span.line", "")).alias("text"),
        array_compact(aggregate("span", initial_acc, accumulate_spans)["spans"]).alias(
            "loss_spans"
        ),
    )
