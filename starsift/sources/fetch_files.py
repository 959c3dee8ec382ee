"""Read fetch files (JSON Lines or Parquet) and quarantine truncated or mistyped input."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    when,
)

from starsift.operators.joins import union_all
from starsift.operators.lineage import checkpoint, save_with_metrics
from starsift.sources.json_lines import filter_valid_lines, parse_records
from starsift.sources.landed import stream_landing_files
from starsift.sources.parquet_files import (
    list_files,
    read_valid_files,
    get_existing_paths,
)
from starsift.sources.schemas import FEED, FLAG, LONG, TEXT, empty_table, schema
from starsift.sources.tables import KeyedTable

# Fields needed to identify a record and the fetch it belongs to.
_REQUIRED_FIELDS = ("record_id", "app_id", "lang", "country", "fetched_at", "review_id")

_LINE_SCHEMA = schema(payload=TEXT)
_QUARANTINE_SCHEMA = schema(
    file=TEXT, digest=TEXT, payload=TEXT, reason=TEXT, copies=LONG, mended=FLAG
)
_LINE_KEY = ["file", "digest"]


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the lines under `path` as `file` and `payload` columns, splitting on LF only."""
    return _with_file_path(
        spark.read.load(
            path, "text", _LINE_SCHEMA, lineSep="\n", recursiveFileLookup=True
        )
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Stream lines as files arrive, with the same columns as `read_lines`."""
    return _with_file_path(
        stream_landing_files(
            spark, path, _LINE_SCHEMA, "text", files_per_delivery, lineSep="\n"
        )
    )


def readable_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into feed rows, for jobs that leave quarantining to the ingest job."""
    return filter_valid_lines(parse_records(lines, FEED, _REQUIRED_FIELDS)).select(
        *FEED.names
    )


class FetchQuarantine:
    """Quarantine table for the invalid lines and corrupt files found while ingesting into a store."""

    def __init__(self, spark: SparkSession, store_path: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, f"{store_path}/damaged", _QUARANTINE_SCHEMA, _LINE_KEY
        )

    def sift(self, lines: DataFrame) -> DataFrame:
        """Quarantine invalid lines and return the rest as feed rows.

        `lines` must cover whole files. Each invalid line is upserted with its occurrence count per
        file, so reprocessing a file is idempotent in both batch and streaming mode.
        """
        return self._set_aside(*_validate_lines(lines))

    def sift_files(self, files_df: DataFrame) -> DataFrame:
        """Quarantine the corrupt Parquet files in a listing and return feed rows from the rest.

        A corrupt file is left in place and recorded as one line with a null `payload`. Once it is
        repaired in place, `reread` or a batch ingest of the directory picks up its rows.
        """
        return self._set_aside(*_validate_files(files_df))

    @contextmanager
    def reread(self) -> Iterator[DataFrame]:
        """Reread the files with unresolved quarantine entries and yield all their valid feed rows.

        If the block succeeds, errors that no longer occur are marked `mended` and new errors are
        recorded. Entries for deleted files remain in quarantine.
        """
        unresolved_df = checkpoint(self._entries(mended=False))
        is_file_error = isnull("payload")
        empty_df = empty_table(self._spark, _QUARANTINE_SCHEMA)
        results = [(empty_table(self._spark, FEED), empty_df)]
        listings = [empty_df]
        if paths := get_existing_paths(unresolved_df.filter(~is_file_error)):
            listings.append(checkpoint(list_files(self._spark, paths)))
            results.append(_validate_lines(read_lines(self._spark, paths)))
        if paths := get_existing_paths(unresolved_df.filter(is_file_error)):
            listings.append(checkpoint(list_files(self._spark, paths)))
            results.append(_validate_files(listings[-1]))
        yield union_all(valid_df for valid_df, _ in results)

        errors_df = union_all(
            invalid_df for _, invalid_df in results if invalid_df is not None
        )
        rechecked_df = unresolved_df.join(union_all(listings), "file", "left_semi")
        resolved_df = rechecked_df.join(errors_df, _LINE_KEY, "left_anti").withColumn(
            "mended", lit(True)
        )
        self._table.merge(union_all([errors_df, resolved_df]))

    def read(self, mended: bool = False) -> DataFrame:
        """Return one row per invalid line, with its `file`, byte-exact `payload` and `reason`.

        If `mended` is true, return the entries that `reread` marked as resolved instead.
        """
        lines = self._entries(mended).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        return lines.select("file", "payload", "reason")

    def _entries(self, mended: bool) -> DataFrame:
        return self._table.read().filter(isnotnull("mended") == mended)

    def _set_aside(self, valid_df: DataFrame, errors_df: DataFrame | None) -> DataFrame:
        if errors_df is not None:
            self._table.merge(errors_df)
        return valid_df


def _validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split lines into valid feed rows and quarantine entries (None if all lines are valid)."""
    payload = col("payload")
    is_invalid = isnotnull("reason")
    parsed_df = parse_records(lines, FEED, _REQUIRED_FIELDS).withColumn(
        "payload", when(is_invalid, payload)
    )
    parsed_df, metrics = save_with_metrics(checkpoint, parsed_df, bad=count("reason"))
    invalid_groups = parsed_df.filter(is_invalid).groupBy("file", payload, "reason")
    errors_df = invalid_groups.agg(count("*").alias("copies")).withColumn(
        "digest", sha2(payload, 256)
    )
    return filter_valid_lines(parsed_df).select(*FEED.names), (
        errors_df if metrics["bad"] else None
    )


def _validate_files(files_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Like `_validate_lines`, for Parquet files."""
    valid_df, corrupt_files = read_valid_files(files_df, FEED)
    errors_df = corrupt_files.table.withColumns({"digest": lit(""), "copies": lit(1)})
    return valid_df, errors_df if corrupt_files.size else None


def _with_file_path(lines: DataFrame) -> DataFrame:
    return lines.select(col("_metadata.file_path").alias("file"), "payload")
