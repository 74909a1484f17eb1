"""Shared storage for checkpoints and job outputs that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from signalyard.session import overridden
from signalyard.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BUCKET_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)

Store = Callable[..., DataFrame]

_scoped_spill_dir: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine of the cluster can reach.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalyard-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for ``job_name`` under the shared directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by checkpointing to the shared directory."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def _write_and_read_bucketed(
    rows: DataFrame, path: str, bucket_column: str
) -> DataFrame:
    """Write ``rows`` as bucketed Parquet and read them back.

    Spark only gets bucketing metadata from the catalog, so the files are registered as an external table,
    which is dropped once the DataFrame is resolved.
    """
    spark = rows.sparkSession
    table_name = f"spill_{uuid.uuid4().hex}"
    num_buckets = min(int(spark.conf.get(setting)) for setting in BUCKET_SETTINGS)
    # Qualify the path, since the catalog would resolve a relative one against the warehouse directory.
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    rows.write.bucketBy(num_buckets, bucket_column).saveAsTable(
        table_name, "parquet", path=file_system.makeQualified(hadoop_path).toString()
    )
    try:
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _write_and_read(rows: DataFrame, path: str, bucket_by: str | None) -> DataFrame:
    # Upstream shuffle files are not needed once the table is written, but would otherwise remain until the next GC.
    with overridden(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        if bucket_by:
            return _write_and_read_bucketed(rows, path, bucket_by)
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_spill_dir(spark: SparkSession) -> str:
    """Return a unique path for intermediate files. Inside :func:`releasing_spills`, it is deleted on block exit."""
    scoped_dir = _scoped_spill_dir.get()
    return (
        f"{scoped_dir}/{uuid.uuid4().hex}"
        if scoped_dir
        else resolve_output_dir(spark, "spill")
    )


def spill(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so later reads get column pruning and accurate size statistics.

    A later join on the ``bucket_by`` column shuffles only the other side. Each task writes one file per bucket
    it has rows for, so each partition should contain few distinct values of that column.
    """
    return _write_and_read(rows, new_spill_dir(rows.sparkSession), bucket_by)


@contextmanager
def _scratch_dir(spark: SparkSession) -> Iterator[str]:
    scratch_dir = resolve_output_dir(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`spill` that writes to a dedicated scratch directory, deleted on block exit."""
    with _scratch_dir(spark) as scratch_dir:
        yield lambda rows, bucket_by=None: _write_and_read(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", bucket_by
        )


@contextmanager
def releasing_spills(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that :func:`spill` wrote in the ``with`` block. Write results before leaving it."""
    with _scratch_dir(spark) as scratch_dir:
        token = _scoped_spill_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_spill_dir.reset(token)
