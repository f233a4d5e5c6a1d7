"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from paywarden.session import scratch_folder


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder, or none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Streams create thousands of markers, so fetch the paths as one string to avoid a Py4J round trip for each.
    apache = spark._jvm.org.apache
    paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    )
    return sorted(
        entry[:-1] for entry in paths.split(f"{fs.makeQualified(hadoop_path)}/")[1:]
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Unlike a rename, this is also atomic on object stores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in the shared scratch space and delete it on exit."""
    temp_dir = scratch_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
