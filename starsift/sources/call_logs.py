"""Parsing of JSON Lines model call logs, where an interrupted logger may leave truncated lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starsift.sources.json_lines import filter_valid_lines, parse_records
from starsift.sources.schemas import MODEL_CALL

# Fields required to identify and attribute a call.
_REQUIRED_FIELDS = ("call_id", "app_id", "review_id", "task", "called_at")


def parse_valid_calls(lines: DataFrame) -> DataFrame:
    """Parse the valid call records from a batch or streaming DataFrame of log lines."""
    return filter_valid_lines(
        parse_records(lines, MODEL_CALL, _REQUIRED_FIELDS)
    ).select(*MODEL_CALL.names)


def find_invalid_calls(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with its rejection `reason`."""
    parsed = parse_records(lines, MODEL_CALL, _REQUIRED_FIELDS)
    return parsed.filter(isnotnull("reason")).select(*lines.columns, "reason")
