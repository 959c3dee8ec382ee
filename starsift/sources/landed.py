"""Batch and streaming readers for the files that collectors write to the landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starsift.functions.labels import is_known_topic
from starsift.sources import schemas
from starsift.sources.legacy import from_documents
from starsift.vocabulary import HOME_COUNTRY, HOME_LANG

# Table schemas by name. Each table is a Parquet file or directory called `<name>.parquet`.
TABLES = {
    "review_store": schemas.LEGACY_DOCUMENT,
    "review_feed": schemas.FEED,
    "history_lines": schemas.HISTORY_LINE,
    "model_calls": schemas.MODEL_CALL,
    "app_listings": schemas.LISTING,
    "tracked_apps": schemas.TRACKED_APP,
    "report_requests": schemas.REPORT_REQUEST,
    "refresh_marker": schemas.REFRESH_MARKER,
}


def read_landing_files(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files at `path` (e.g. `parquet` or `json`), failing on any malformed record."""
    return spark.read.load(path, file_format, read_schema, mode="FAILFAST")


def stream_landing_files(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    file_format: str = "parquet",
    files_per_delivery: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the files under `path` as they arrive, oldest first."""
    # With the default maxFileAge, Spark would skip new files with a timestamp over a week old.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    )
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    return reader.load(path, file_format, read_schema, mode="FAILFAST")


def filter_by_locale(
    df: DataFrame, lang: str = HOME_LANG, country: str = HOME_COUNTRY
) -> DataFrame:
    """Filter feed rows or listings to one storefront's language and country."""
    return df.filter((col("lang") == lang) & (col("country") == country))


@dataclass(frozen=True)
class DataFolder:
    """A directory containing the tables in `TABLES`."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_landing_files(self.spark, self.location(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        # A glob also matches a single file, whereas a plain path would have to be a directory.
        return stream_landing_files(
            self.spark, self.location(f"{{{name}}}"), TABLES[name]
        )

    def reviews(self) -> DataFrame:
        """Return the stored reviews with typed columns and sentinels replaced by nulls."""
        return from_documents(self.table("review_store"))

    def labelled_reviews(self) -> DataFrame:
        """Return reviews with a known topic, filtering before decoding for predicate pushdown."""
        return from_documents(
            self.table("review_store").filter(is_known_topic(col("topic")))
        )

    def home_feed(self) -> DataFrame:
        """Return the fetched reviews for the default locale."""
        return filter_by_locale(self.table("review_feed"))

    def home_listings(self) -> DataFrame:
        """Return the app listing snapshots for the default locale."""
        return filter_by_locale(self.table("app_listings"))
