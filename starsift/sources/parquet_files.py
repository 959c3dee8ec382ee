"""Read landed Parquet files, reporting and excluding corrupt ones without failing the job.

Spark's `ignoreCorruptFiles` skips corrupt files silently and keeps any rows read before the error.
To detect this, the number of rows read from each file is compared with the row count in its footer.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, isnull, lit, when
from pyspark.sql.types import StructType

from starsift import files
from starsift.operators.joins import Lookup
from starsift.operators.lineage import checkpoint, materialize
from starsift.sources.landed import stream_landing_files
from starsift.sources.schemas import empty_table

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

# A valid empty file is little more than a footer, so the empty-file check skips anything larger.
_MAX_EMPTY_BYTES = 1 << 20


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """List the files under `path` without opening them, as `path` and `file` (URL) columns."""
    return _select_file_paths(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def stream_files(
    spark: SparkSession, path: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Stream file paths as files arrive, with the same columns as `list_files`."""
    read_schema = StructType.fromDDL(_FILE_COLUMNS)
    return _select_file_paths(
        stream_landing_files(spark, path, read_schema, "binaryFile", files_per_delivery)
    )


def get_existing_paths(files_df: DataFrame) -> list[str]:
    """Return a glob-escaped path for each distinct `file` URL that still exists."""
    paths = [unquote(url) for (url,) in files_df.select("file").distinct().collect()]
    return [
        _escape_glob(path)
        for path in paths
        if files.exists(files_df.sparkSession, path)
    ]


def read_valid_files(
    files_df: DataFrame, read_schema: StructType
) -> tuple[DataFrame, Lookup]:
    """Return the rows of fully readable files, and a lookup of `file` and `reason` for the rest.

    Paths are collected to the driver, as in any scan. Spark can't distinguish corruption from a
    transient read failure, so both are reported as unreadable.
    """
    spark = files_df.sparkSession
    files_df = checkpoint(files_df)
    if not (paths := _collect_escaped_paths(files_df)):
        return empty_table(spark, read_schema), Lookup(
            files_df.select("file", lit("").alias("reason"))
        )
    scan_df = spark.read.load(paths, "parquet", read_schema, ignoreCorruptFiles=True)
    scan_df = scan_df.select(
        *read_schema.names, col("_metadata.file_path").alias("file")
    )
    rows_df = materialize(scan_df)
    # A scan that reads no data columns gets its row count from the footers alone.
    expected_counts = scan_df.groupBy("file").agg(count("*").alias("promised"))
    actual_counts = rows_df.groupBy("file").agg(count("*").alias("given"))
    counts_df = files_df.join(expected_counts, "file", "left").join(
        actual_counts, "file", "left"
    )
    unverified_df = checkpoint(
        counts_df.filter(~(col("given") == col("promised")).eqNullSafe(True))
    )
    reason = when(isnull("promised"), "unreadable footer").otherwise("unreadable rows")
    corrupt_files = Lookup(
        _exclude_empty_files(unverified_df).select("file", reason.alias("reason"))
    )
    valid_df = (
        corrupt_files.join(rows_df, ["file"], "left_anti")
        if corrupt_files.size
        else rows_df
    )
    return valid_df.select(*read_schema.names), corrupt_files


def _exclude_empty_files(unverified_df: DataFrame) -> DataFrame:
    """Filter out valid files with zero rows so that they aren't reported as corrupt."""
    if not (paths := _collect_escaped_paths(unverified_df.filter(isnull("promised")))):
        return unverified_df

    def is_empty_file(content: pa.BinaryScalar) -> bool:
        try:
            return pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    def flag_empty_files(contents: pa.Array) -> pa.Array:
        return pa.array(map(is_empty_file, contents), pa.bool_())

    binary_df = unverified_df.sparkSession.read.load(paths, "binaryFile")
    small_files_df = binary_df.filter(col("length") <= _MAX_EMPTY_BYTES)
    empty_files_df = small_files_df.filter(
        arrow_udf(flag_empty_files, "boolean")("content")
    )
    return unverified_df.join(empty_files_df.select("path"), "path", "left_anti")


def _select_file_paths(df: DataFrame) -> DataFrame:
    return df.select("path", col("_metadata.file_path").alias("file"))


def _collect_escaped_paths(files_df: DataFrame) -> list[str]:
    return [_escape_glob(path) for (path,) in files_df.select("path").collect()]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
