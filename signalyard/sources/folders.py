"""Directory utilities built on the Hadoop FileSystem API, so they work on any cluster file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_completed_partitions(
    spark: SparkSession, path: str, partition_col: str
) -> list[int]:
    """Return the values N of the fully written partitions ``<path>/<partition_col>=N``, in ascending order."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{path}/{partition_col}=*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )


def glob_relative_paths(spark: SparkSession, path: str, glob: str) -> list[str]:
    """Return the paths under ``path`` that match ``glob``, relative to ``path``."""
    file_system, pattern = resolve_hadoop_path(spark, f"{path}/{glob}")
    split_paths = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(pattern) or []
    )
    return ["/".join(parts[-len(glob.split("/")) :]) for parts in split_paths]
