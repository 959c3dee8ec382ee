"""Multiset difference of two DataFrames by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    when,
)

from starsift.operators.joins import Lookup
from starsift.operators.lineage import materialize
from starsift.operators.ranking import number_rows


def except_all_by_key(
    df: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    position_col: str | None = None,
) -> DataFrame:
    """For a key with `n` rows in `df` and `m` in `existing`, return the last `n - m` rows, if any.

    Unlike `exceptAll`, this compares by key and keeps the other columns. Both sides are counted
    before the join, and only partially matched keys are ranked by `order_by`. Keys must not be null.

    For wide rows, pass `position_col`, a unique integer column. Only keys and positions are then
    shuffled, and rows are selected with bitmasks, which are compact if positions are sequential.
    """
    if position_col:
        return _filter_by_positions(
            df,
            _excess_positions(df, existing, key_cols, order_by, position_col),
            position_col,
        )
    input_count = col("n_given")
    existing_count = col("n_held")
    tagged_keys = [
        side.select(*key_cols, lit(is_existing))
        for side, is_existing in ((df, False), (existing, True))
    ]
    overlap = Lookup(
        tagged_keys[0]
        .union(tagged_keys[1])
        .toDF(*key_cols, "is_held")
        .groupBy(*key_cols)
        .agg(
            count_if(~col("is_held")).alias("n_given"),
            count_if("is_held").alias("n_held"),
        )
        .filter((input_count > 0) & (existing_count > 0)),
        partly_held=count_if(input_count > existing_count),
    )
    if not overlap.size:
        return df
    with_counts = overlap.join(df, key_cols, "left")
    unmatched = with_counts.filter(existing_count.isNull()).select(*df.columns)
    if not overlap.measured["partly_held"]:
        return unmatched
    excess_rows = number_rows(
        with_counts.filter(input_count > existing_count), key_cols, order_by
    ).filter(col("row_no") > existing_count)
    return unmatched.union(excess_rows.select(*df.columns))


def _excess_positions(
    df: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Return the positions of excess rows. Unique keys only need a count; duplicates are ranked."""
    input_count = col("n_given")
    existing_count = col("n_held")
    first_position = col("first_place")
    key_counts = (
        df.select(*key_cols, position_col)
        .unionByName(existing.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count(position_col).alias("n_given"),
            count_if(isnull(position_col)).alias("n_held"),
            F.min(position_col).alias("first_place"),
        )
        .filter(input_count > existing_count)
        .withColumns({name: when(input_count > 1, col(name)) for name in key_cols})
    )
    excess_keys = materialize(key_counts)
    positions = excess_keys.filter(input_count == 1).select(
        first_position.alias(position_col)
    )
    duplicate_keys = Lookup(
        excess_keys.filter(input_count > 1).select(*key_cols, existing_count)
    )
    if not duplicate_keys.size:
        return positions
    # Prefilter on the first key column to avoid computing the other key columns for most rows.
    candidates = duplicate_keys.keep_listed(
        df.select(*dict.fromkeys([*key_cols, *order_by, position_col])), key_cols[:1]
    )
    numbered = number_rows(
        materialize(duplicate_keys.join(candidates, key_cols)), key_cols, order_by
    )
    return positions.union(
        numbered.filter(col("row_no") > existing_count).select(position_col)
    )


def _filter_by_positions(
    df: DataFrame, positions: DataFrame, position_col: str
) -> DataFrame:
    block = shiftright(position_col, 6).alias("block")
    bit = expr(f"shiftleft(1L, int(`{position_col}` & 63))")
    masks = Lookup(positions.groupBy(block).agg(bit_or(bit).alias("mask")))
    with_masks = masks.join(df.select("*", block), ["block"])
    return with_masks.filter(col("mask").bitwiseAND(bit) != 0).select(*df.columns)
