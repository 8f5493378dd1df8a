"""File and directory utilities for Hadoop-compatible file systems."""

import os
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewarden.session import session_default

_STORE_MARKER = "_LAKEWARDEN"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local path for a ``file:`` URI, or ``None`` for any other scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM; fetching thousands of entries individually over Py4J takes seconds.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
    return sorted(
        entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_if_free(spark: SparkSession, folder: str, target: str) -> bool:
    """Atomically rename a directory, returning ``False`` if ``target`` is already taken."""
    fs, source = _resolve_hadoop_path(spark, folder)
    _, destination = _resolve_hadoop_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    try:
        if fs.getUri().getScheme() == "file":
            # Hadoop would fall back to copying into the target; os.rename fails instead.
            os.rename(
                *(fs.pathToFile(path).getPath() for path in (source, destination))
            )
        else:
            file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            rename_options = spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 0
            )
            file_context.rename(source, destination, rename_options)
    except (OSError, Py4JJavaError):
        if fs.exists(destination):
            return False
        raise
    return True


def claim_store_folder(spark: SparkSession, path: str) -> None:
    """Mark a directory as managed by this library, rejecting non-empty unmarked directories.

    Stores call this before overwriting data, so a mistyped path cannot destroy unrelated files.
    """
    fs, marker_path = _resolve_hadoop_path(spark, f"{path}/{_STORE_MARKER}")
    if fs.exists(marker_path):
        return
    if list_names(spark, path):
        raise ValueError(
            f"{path} holds files but no {_STORE_MARKER}, so it is not overwritten"
        )
    fs.createNewFile(marker_path)


def no_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that disable Hadoop's local ``.crc`` sidecar files.

    Sidecars would double the file count in a lake of small runs, and Parquet has its own checksums.
    Applies only to ``file:`` paths, and only if ``fs.file.impl`` is not already configured.
    """
    key = "fs.file.impl"
    if spark.conf.get(key, None) or spark._jsc.hadoopConfiguration().get(key):
        return {}
    return {
        key: "org.apache.hadoop.fs.RawLocalFileSystem",
        f"{key}.disable.cache": "true",
    }


def read_folders(
    spark: SparkSession, schema: StructType, paths: list[str], **options: str
) -> DataFrame:
    """Read Parquet directories, using one listing task per core instead of one per directory."""
    with session_default(spark, _LISTING_TASKS, spark.sparkContext.defaultParallelism):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
