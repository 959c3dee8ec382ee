"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starsift import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave that unset. It gets a folder that is removed when Spark exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = files.make_session_folder(
            spark, f"file:{tempfile.gettempdir()}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{shared_folder(spark)}/starsift/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for session-scoped data."""
    return (
        files.make_session_folder(spark, f"{shared_folder(spark)}/starsift/scratch")
        + "/rows"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate the lineage."""
    shared_folder(rows.sparkSession)
    # Fresh column IDs avoid ambiguity when the result is joined back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Truncate lineage with a Parquet round trip, passing `options` to the writer.

    Prefer this to `checkpoint` for large results: readers can prune columns and partitions, and
    joins are planned with accurate size statistics.
    """
    return save_table(rows, scratch_folder(rows.sparkSession), partition_by, **options)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    saved = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved.select(*rows.columns) if partition_by else saved


def save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Save `rows` with `save_fn`, such as `checkpoint`, and collect `metrics` in the same job."""
    observation = Observation()
    saved = save_fn(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return saved, observation.get
