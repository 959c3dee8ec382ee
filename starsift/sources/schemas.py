"""Explicit schemas. No job infers a schema, so schema drift in a file can't alter a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT, FLAG = StringType(), BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `target_schema`, filling missing ones with null."""
    target_dtypes = [
        (field.name, field.dataType.simpleString()) for field in target_schema
    ]
    if df.dtypes == target_dtypes:
        return df
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in target_dtypes
        ]
    )


def empty_table(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(0), target_schema).limit(0)


_REVIEW_FIELDS = {
    "app_id": TEXT,
    "review_id": TEXT,
    "user_name": TEXT,
    "user_image": TEXT,
    "content_original": TEXT,
    "content_english": TEXT,
    "score": INT,
    "thumbs_up_count": LONG,
    "review_created_version": TEXT,
    "reviewed_at": TIME,
    "reply_content": TEXT,
    "replied_at": TIME,
    "topic": TEXT,
}
REVIEW_COLUMNS = list(_REVIEW_FIELDS)

# A typed review, the input to every report.
REVIEW = schema(storage_id=LONG, **_REVIEW_FIELDS)

# A row of the review store: the review, its source fetch or export line, whether a model request
# limit left its enrichment incomplete, and its partition column.
STORED_REVIEW = schema(
    storage_id=LONG,
    **_REVIEW_FIELDS,
    record_id=LONG,
    fetched_at=TIME,
    line_id=LONG,
    line_digest=LONG,
    cut_short=FLAG,
    review_month=DATE,
)

# A row of the legacy document collection, which mixes the backfill and daily job schemas.
LEGACY_DOCUMENT = schema(
    storage_id=LONG,
    app_id=TEXT,
    review_id=TEXT,
    user_name=TEXT,
    user_image=TEXT,
    content=TEXT,
    content_original=TEXT,
    content_english=TEXT,
    score=INT,
    thumbs_up_count=LONG,
    review_created_version=TEXT,
    reviewed_at=TIME,
    reply_content=TEXT,
    replied_at=TEXT,
    topic=TEXT,
)

# One occurrence of a review in a fetch of an app's latest reviews.
FEED = schema(
    record_id=LONG,
    app_id=TEXT,
    lang=TEXT,
    country=TEXT,
    fetched_at=TIME,
    review_id=TEXT,
    user_name=TEXT,
    user_image=TEXT,
    content=TEXT,
    score=INT,
    thumbs_up_count=LONG,
    review_created_version=TEXT,
    reviewed_at=TIME,
    reply_content=TEXT,
    replied_at=TIME,
)

HISTORY_LINE = schema(line_id=LONG, app_id=TEXT, payload=TEXT)

MODEL_CALL = schema(
    call_id=LONG,
    app_id=TEXT,
    review_id=TEXT,
    task=TEXT,
    called_at=TIME,
    latency_ms=INT,
    reply=TEXT,
    error_kind=TEXT,
    token_usage=schema(prompt_tokens=INT, completion_tokens=INT),
)

LISTING = schema(
    listing_id=LONG,
    app_id=TEXT,
    lang=TEXT,
    country=TEXT,
    fetched_at=TIME,
    title=TEXT,
    genre=TEXT,
    description=TEXT,
    installs=TEXT,
    score=DOUBLE,
    ratings=LONG,
    app_version=TEXT,
    contains_ads=FLAG,
    comments=ArrayType(TEXT),
)

TRACKED_APP = schema(app_id=TEXT, tracked_since=DATE)

REPORT_REQUEST = schema(
    request_id=LONG,
    app_id=TEXT,
    requested_on=DATE,
    report_period=TEXT,
    start_date=DATE,
    end_date=DATE,
    report_language=TEXT,
    row_limit=INT,
)

REFRESH_MARKER = schema(last_updated=TEXT)
