"""Percentages, growth, exact ratios and number formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    format_number,
    pmod,
    signum,
    translate,
    try_divide,
    when,
)

_LIMB = 10**18


def to_wide_decimal(number: Column) -> Column:
    """Cast an integer to a decimal wide enough for the exact product of two 64-bit values."""
    return number.cast("decimal(38, 0)")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, truncating towards zero."""
    return call_function("div", numerator, denominator)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def growth_pct(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `value`.

    The result is 0 if `previous` is null or equals `value`, and infinite for a change from 0.
    """
    return (
        when(previous.isNull() | (value == previous), 0.0)
        .when(previous == 0, signum(value) * float("inf"))
        .otherwise(100 * (value / previous - 1))
    )


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Divide an integer by `count`, rounding half to even at two decimals; null if `count` is 0.

    Uses integer arithmetic to detect exact ties, which floating-point division can miss.
    """
    scaled = numerator * 100
    remainder = pmod(scaled, count)
    hundredths = integer_divide(scaled - remainder, count)
    round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (hundredths.bitwiseAND(1) == 1)
    )
    return when(count > 0, (hundredths + round_up.cast("int")) / 100)


def ratio_order(numerator: Column, count: Column) -> Column:
    """Return a sort key that orders integer ratios exactly, or null if `count` is 0.

    The key holds the quotient to 36 decimal places, since the means of two large groups can differ
    by less than double precision can represent.
    """
    limbs, remainder = [], to_wide_decimal(numerator)
    for _ in range(3):
        limbs.append(integer_divide(remainder, to_wide_decimal(count)))
        remainder = to_wide_decimal(remainder % to_wide_decimal(count)) * _LIMB
    return when(count > 0, array(*limbs))


def format_count(count: Column) -> Column:
    """Format a count with commas as thousands separators."""
    return format_number(count, 0)


def normalize_installs(tier: Column) -> Column:
    """Normalize the thousands separators in a localized install tier: `1.000+` becomes `1,000+`."""
    return translate(tier, ".", ",")


def parse_installs(tier: Column) -> Column:
    """Parse an install tier into its minimum install count, or null if it is not numeric."""
    digits = translate(tier, ".,+", "")
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))
