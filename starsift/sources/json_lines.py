"""Parse JSON Lines strictly, flagging invalid lines without failing the job."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    is_valid_utf8,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    struct,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from starsift.functions.dates import parse_iso_time, parse_time
from starsift.sources.schemas import TEXT, TIME, schema

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_objects(
    lines: DataFrame,
    field_mapping: Mapping[str, StructField],
    required: Sequence[str],
    time_parser: Callable[[Column], Column] = parse_time,
) -> DataFrame:
    """Parse each line's `payload` into columns and add a rejection `reason` (null if valid).

    `field_mapping` maps JSON fields to output columns: strings, integers, timestamps, or structs
    of those. A valid line is exactly one JSON object in which each mapped field is null, absent or
    of the expected type, and every `required` field is non-null. Other fields are ignored.
    """
    payload = col("payload")
    raw_cols = {field: col(f"json_{field}") for field in field_mapping}
    typed_cols = {
        c.name: _cast_variant(raw_cols[field], c.dataType, time_parser)
        for field, c in field_mapping.items()
    }
    type_errors = [
        when(isnull(column.name) & _is_present(raw_cols[field]), f"invalid {field}")
        for field, column in field_mapping.items()
    ]
    reason = coalesce(
        when(payload.isNull() | ~payload.rlike(r"\S"), "blank line"),
        when(~col("is_object"), "not a JSON object"),
        *type_errors,
        *[
            when(isnull(field_mapping[field].name), f"missing {field}")
            for field in required
        ],
    )
    parsed_df = _with_json_fields(lines, list(field_mapping)).withColumns(typed_cols)
    return parsed_df.select(*lines.columns, *typed_cols, reason.alias("reason"))


def parse_records(
    lines: DataFrame, target_schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Like `parse_objects`, for UTF-8 lines whose field names match `target_schema`."""
    parsed_df = parse_objects(
        lines, dict(zip(target_schema.names, target_schema)), required, parse_iso_time
    )
    encoding_error = when(~is_valid_utf8("payload"), "not UTF-8")
    return parsed_df.withColumn("reason", coalesce(encoding_error, "reason"))


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_objects`, dropping `payload` and `reason`."""
    return parsed_df.filter(isnull("reason")).drop("payload", "reason")


def _with_json_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each field as `json_<field>`, and `is_object` to flag lines that are exactly one object.

    Fields are parsed as variants because a string column would also accept numbers and objects.
    Spark ignores trailing content after a JSON value, so each line is wrapped in an array and
    followed by a sentinel. The sentinel is the second element only if the line is a single value.
    """
    sentinel = xxhash64("payload")
    json_array = concat(lit("["), "payload", lit(',{"endMark":'), sentinel, lit("}]"))
    variant_schema = schema(**dict.fromkeys([*field_names, "endMark"], VariantType()))
    # The generator blocks predicate pushdown, which would otherwise parse the line once per field.
    values = explode(
        array(from_json(json_array, ArrayType(variant_schema), _STRICT_JSON))
    )
    document = get("values", 0)
    trailer = get("values", 1)
    is_object = document.isNotNull() & trailer["endMark"].try_cast("bigint").eqNullSafe(
        sentinel
    )
    return lines.withColumn("values", values).select(
        *lines.columns,
        is_object.alias("is_object"),
        inline(array(document)).alias(
            *[f"json_{field}" for field in variant_schema.names]
        ),
    )


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _cast_variant(
    value: Column, data_type: DataType, time_parser: Callable[[Column], Column]
) -> Column:
    """Cast a variant to `data_type`, returning null on a JSON type mismatch or a failed cast."""
    if data_type == TIME:
        return time_parser(_cast_variant(value, TEXT, time_parser))
    if isinstance(data_type, StructType):
        raw_cols = [
            variant_get(value, f"$.{name}", "variant") for name in data_type.names
        ]
        typed_cols = [
            _cast_variant(raw, field.dataType, time_parser)
            for raw, field in zip(raw_cols, data_type)
        ]
        type_checks = [
            typed.isNotNull() | ~_is_present(raw)
            for raw, typed in zip(raw_cols, typed_cols)
        ]
        is_object = schema_of_variant(value).startswith("OBJECT")
        return when(
            reduce(and_, type_checks, is_object), struct(*typed_cols).cast(data_type)
        )
    expected_type = "STRING" if data_type == TEXT else "BIGINT"
    return when(schema_of_variant(value) == expected_type, value.try_cast(data_type))
