"""Read and write legacy documents, which have two diverging schemas and a sentinel for nulls."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    raise_error,
    url_decode,
    url_encode,
    when,
)

from starsift.functions.dates import format_time, parse_time
from starsift.functions.missing import encode_missing
from starsift.operators.joins import union_all
from starsift.sources.history import EXPORT_FIELDS
from starsift.sources.schemas import (
    LEGACY_DOCUMENT,
    REVIEW,
    TEXT,
    TIME,
    conform_to_schema,
    schema,
)
from starsift.vocabulary import MISSING_SENTINEL, REVIEW_KEY

DOCUMENTS_PER_FILE = 1000

_NOT_EXPORTED = ("storage_id", "content_english", "topic")
EXPORTED_DOCUMENT = schema(
    **{name: TEXT for name in REVIEW.names if name not in _NOT_EXPORTED}
)

# Maps raw dump field names to document column names.
_DUMP_FIELDS = EXPORT_FIELDS | {
    name: name
    for name in ("app_id", "content", "content_original", "content_english", "topic")
}

# The fields of an enriched document, in output order.
ENRICHED_FIELDS = (
    "reviewId",
    "userName",
    "userImage",
    "content_original",
    "content_english",
    "score",
    "thumbsUpCount",
    "reviewCreatedVersion",
    "at",
    "replyContent",
    "repliedAt",
    "topic",
)


def read_dump(spark: SparkSession, path: str, app_id: str | None = None) -> DataFrame:
    """Read documents of either schema from a JSON Lines dump of the document database.

    The dump uses the app store's field names, and timestamps may be wrapped as `{"$date": ...}`.
    `app_id` is the default for documents without one. The database's `_id` is dropped, and
    storage ids are assigned in line order within each file.
    """
    raw_df = spark.read.json(
        path, schema(**dict.fromkeys(_DUMP_FIELDS, TEXT)), mode="FAILFAST"
    )
    missing_app_error = raise_error(
        "A document has no app_id; say which app the dump is of."
    )
    # Integer columns with missing values were exported with decimal places.
    typed_cols = {
        name: col(name).cast("decimal(19, 0)") for name in ("score", "thumbs_up_count")
    } | {
        "storage_id": monotonically_increasing_id(),
        "app_id": coalesce("app_id", lit(app_id), missing_app_error),
        "reviewed_at": coalesce(
            _unwrap_date("reviewed_at"), col("reviewed_at").try_cast(TIME)
        ),
        "replied_at": coalesce(format_time(_unwrap_date("replied_at")), "replied_at"),
    }
    documents = decode_missing_values(raw_df.toDF(*_DUMP_FIELDS.values()))
    return conform_to_schema(documents.withColumns(typed_cols), LEGACY_DOCUMENT)


def from_documents(*collections: DataFrame) -> DataFrame:
    """Convert documents in the backfill schema, the daily job schema or a mix to typed reviews."""
    documents = union_all(
        conform_to_schema(decode_missing_values(df), LEGACY_DOCUMENT)
        for df in collections
    )
    return documents.withColumns(
        {
            "content_original": coalesce("content_original", "content"),
            "replied_at": parse_time(col("replied_at")),
        }
    ).drop("content")


def decode_missing_values(documents: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel with null in all string columns outside the review key."""
    string_cols = [
        name
        for name, dtype in documents.dtypes
        if dtype == "string" and name not in REVIEW_KEY
    ]
    return documents.replace(MISSING_SENTINEL, None, string_cols)


def to_documents(reviews: DataFrame) -> DataFrame:
    """Convert reviews to flat documents of strings, encoding nulls as the sentinel."""
    return reviews.select(
        *[_encode_column(name).alias(name) for name in EXPORTED_DOCUMENT.names]
    )


def export_documents(
    reviews: DataFrame, path: str, batch_size: int = DOCUMENTS_PER_FILE
) -> None:
    """Write fetched reviews to a new directory as JSON documents, at most `batch_size` per file."""
    _batched_writer(to_documents(reviews), batch_size).json(path)


def read_exported_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by `export_documents`."""
    return spark.read.schema(EXPORTED_DOCUMENT).json(path, mode="FAILFAST")


def export_enriched(
    reviews: DataFrame, path: str, batch_size: int = DOCUMENTS_PER_FILE
) -> None:
    """Write stored reviews with their translations and topics in the legacy document format.

    Output is partitioned by URL-encoded app id. High-volume apps are split across multiple tasks.
    """
    encoded_cols = [
        _encode_column(_DUMP_FIELDS[field]).alias(field) for field in ENRICHED_FIELDS
    ]
    documents = reviews.select(url_encode("app_id").alias("app"), *encoded_cols)
    _batched_writer(documents.hint("rebalance", "app"), batch_size).partitionBy(
        "app"
    ).json(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `export_enriched`, restoring `app_id` and the store's column names."""
    read_schema = schema(**dict.fromkeys([*ENRICHED_FIELDS, "app"], TEXT))
    return spark.read.json(path, read_schema, mode="FAILFAST").select(
        url_decode(coalesce("app", lit(""))).alias("app_id"),
        *[col(field).alias(_DUMP_FIELDS[field]) for field in ENRICHED_FIELDS],
    )


def _unwrap_date(col_name: str) -> Column:
    """Parse a `$date` wrapper containing either a timestamp string or epoch milliseconds."""
    candidates = [
        get_json_object(col_name, f"$['$date']{suffix}")
        for suffix in ("['$numberLong']", "")
    ]
    epoch_millis = coalesce(*candidates).try_cast("decimal(15, 0)")
    timestamp = lit("1970-01-01").cast(TIME) + make_dt_interval(
        secs=epoch_millis / 1000
    )
    # Skip plain timestamps, since failed JSON parses are slow.
    return when(
        col(col_name).contains("{"), coalesce(timestamp, candidates[1].try_cast(TIME))
    )


def _encode_column(col_name: str) -> Column:
    value = col(col_name)
    return encode_missing(
        format_time(value) if REVIEW[col_name].dataType == TIME else value
    )


def _batched_writer(documents: DataFrame, batch_size: int) -> DataFrameWriter:
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1.")
    return documents.write.option("maxRecordsPerFile", batch_size)
