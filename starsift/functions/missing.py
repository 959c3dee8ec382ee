"""Conversions between nulls and the legacy collection's missing-value sentinel."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from starsift.vocabulary import MISSING_SENTINEL


def decode_missing(cell: Column) -> Column:
    """Replace exact matches of the sentinel with null; other spellings and blanks are preserved."""
    return when(cell != MISSING_SENTINEL, cell)


def encode_missing(cell: Column) -> Column:
    """Cast the value to string, replacing null with the sentinel."""
    return coalesce(cell.cast("string"), lit(MISSING_SENTINEL))
