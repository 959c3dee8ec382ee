"""Hadoop file system helpers for folder operations that Spark's readers and writers lack."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Transfer the paths to Python as one string to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


class FolderPublisher:
    """Publishes folders and tracks ownership, so that it never deletes another writer's folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._published: set[str] = set()

    def publish(self, staging_folder: str, target: str) -> None:
        """Move a staging folder to `target` in one rename. If never written, publish it empty."""
        fs, source = _locate(self._spark, staging_folder)
        _, destination = _locate(self._spark, target)
        if fs.exists(destination):
            raise FileExistsError(
                f"{target} exists already; is another job writing to this table?"
            )
        fs.mkdirs(source)
        if not fs.rename(source, destination):
            raise OSError(f"Could not publish {staging_folder} as {target}.")
        self._published.add(target)

    def make(self, folder: str) -> None:
        """Create an empty folder. Does not take ownership of a folder that already exists."""
        fs, hadoop_path = _locate(self._spark, folder)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            self._published.add(folder)

    def remove(self, folder: str) -> None:
        """Delete a folder only if this instance created or published it or its direct parent."""
        if {folder, folder.rpartition("/")[0]} & self._published:
            fs, hadoop_path = _locate(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._published.discard(folder)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder, and delete only that folder on context exit."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder, and mark only that folder for deletion when Spark exits."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
