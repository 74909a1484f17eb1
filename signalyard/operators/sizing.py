"""Size estimates that let an operator choose between a low-overhead plan and a scalable one."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.workspace import new_spill_dir

# On-disk bytes that a single task can process in seconds, regardless of skew.
ONE_TASK_BYTES = 32 * 2**20

# On-disk bytes that a single task can process in less time than it takes to set up a shuffle.
TRIVIAL_BYTES = 2**20

# Target rows read per scan task, and the maximum it may output after filtering (one Arrow-written row group).
SCAN_ROWS = 500_000
SORT_ROWS = 2**20

# For the spilled copy that replaces an oversized scan: maximum rows per file, and source table bytes per task.
COPY_FILE_ROWS = 250_000
COPY_SPLIT_BYTES = 4 * 2**20

# Reader option that records the on-disk size of a spilled copy's source table.
ORIGINAL_BYTES_OPTION = "signalyard.original.bytes"

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

# Sentinel that Spark reports for a table of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def _optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def _leaf_nodes(rows: DataFrame) -> list[JavaObject]:
    leaves = _optimized_plan(rows).collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of all sources in the query plan of ``rows``."""
    return sum(int(source.stats().sizeInBytes()) for source in _leaf_nodes(rows))


def _source_size_bytes(source: JavaObject) -> int:
    relation = source.relation()
    if (
        relation.getClass().getSimpleName() == "HadoopFsRelation"
        and relation.options().contains(ORIGINAL_BYTES_OPTION)
    ):
        return int(relation.options().apply(ORIGINAL_BYTES_OPTION))
    return int(source.stats().sizeInBytes())


def table_bytes(rows: DataFrame) -> int:
    """Return the part of :func:`input_bytes` that comes from tables of known size, excluding estimates.

    A copy spilled by :func:`read_with_bounded_tasks` reports its source's size to preserve downstream task counts.
    """
    sizes = (
        _source_size_bytes(source)
        for source in _leaf_nodes(rows)
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is so small that rebalancing would cost more than it saves."""
    return input_bytes(rows) <= ONE_TASK_BYTES


def is_stored_table(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain table scan, whose size is known without computing it."""
    return _optimized_plan(rows).nodeName() == "LogicalRelation"


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(_optimized_plan(rows).stats().sizeInBytes()) <= threshold


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work.

    An input that is large or has at least one file per core is already split by the scan and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or not 0 < len(rows.inputFiles()) < cores:
        return rows
    return (
        rows.repartition(cores)
        if TRIVIAL_BYTES < input_bytes(rows) <= cores * ONE_TASK_BYTES
        else rows
    )


def _default_task_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count(rows: DataFrame, task_bytes: int) -> int:
    """Return a task count of one per ``task_bytes`` of source table data, and at least the default count."""
    return max(math.ceil(table_bytes(rows) / task_bytes), _default_task_count(rows))


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], task_bytes: int
) -> DataFrame:
    """Repartition by ``keys`` for an aggregation or window, scaling the partition count with the input size.

    Spark sizes tasks by compressed bytes, but rows with long repeated strings take a hundred times that in memory.
    Small inputs are returned unchanged.
    """
    num_tasks = task_count(rows, task_bytes)
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > _default_task_count(rows)
        else rows
    )


def read_with_split_size(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame], task_bytes: int
) -> DataFrame:
    """Scan the files opened by ``read`` in splits of about ``task_bytes``. Row groups are never split.

    A task that feeds a wide shuffle sorts all its rows first, so its memory use grows with the split size.
    Split size depends on the configuration of the session that opened the files. A large table is therefore
    read in a separate session, which leaves the caller's configuration and other scans unaffected.
    """
    df = read(spark)
    num_tasks = task_count(df, task_bytes)
    if num_tasks <= int(
        spark.conf.get(SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(SCAN_TASKS_SETTING, num_tasks)
    # Spark uses the file open cost as a lower bound on the split size.
    open_cost = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    scan_session.conf.set(OPEN_COST_SETTING, min(open_cost, task_bytes))
    read(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _measure_scan_load(rows: DataFrame) -> tuple[int, int]:
    """Return the number of non-empty scan partitions and their maximum row count. Only filter columns are read."""
    partition_counts = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    num_nonempty, max_rows = partition_counts.agg(F.count("*"), F.max("count")).first()
    return num_nonempty, max_rows or 0


def read_with_bounded_tasks(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame], wanted: Column
) -> DataFrame:
    """Scan the files opened by ``read`` and filter by ``wanted``, bounding task size regardless of file layout.

    Splits are sized by row count, since matching rows may be clustered and highly compressed.
    Row groups cannot be split, though, and one of Spark's default 128 MB can hold tens of millions of rows.
    If a task would still output too many rows, the matches are spilled to small files, which requires no sort.
    A small table is only passed through :func:`spread` and filtered.
    """
    df = read(spark)
    size_bytes = table_bytes(df)
    if size_bytes <= COPY_SPLIT_BYTES:
        return spread(df).filter(wanted)
    task_bytes = math.ceil(size_bytes * SCAN_ROWS / max(df.count(), 1))
    df = read_with_split_size(spark, read, task_bytes)
    num_nonempty, max_rows = _measure_scan_load(df)
    if max_rows <= SORT_ROWS or _measure_scan_load(df.filter(wanted))[1] <= SORT_ROWS:
        # Repartitioning a scan that already uses every core would produce fewer, larger tasks.
        return (
            spread(df) if num_nonempty < spark.sparkContext.defaultParallelism else df
        ).filter(wanted)
    spill_path = new_spill_dir(spark)
    df.filter(wanted).write.option("maxRecordsPerFile", COPY_FILE_ROWS).parquet(
        spill_path
    )

    def read_spilled(session: SparkSession) -> DataFrame:
        return (
            session.read.schema(df.schema)
            .option(ORIGINAL_BYTES_OPTION, size_bytes)
            .parquet(spill_path)
        )

    return read_with_split_size(spark, read_spilled, min(task_bytes, COPY_SPLIT_BYTES))
