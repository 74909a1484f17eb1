"""Utilities for running NumPy code over text columns in Spark's Python workers with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import signalyard
from signalyard.sources.folders import resolve_hadoop_path
from signalyard.workspace import resolve_output_dir

# Size of an Arrow batch sent from the JVM to a worker, and of a chunk whose arrays still fit in the CPU cache.
BATCH_BYTES = 4 * 2**20
CHUNK_BYTES = 2**18

# Workers are reused across tasks, and by default Arrow and NumPy each retain their peak memory allocation.
# These settings make them share one heap, which releases large blocks and unused memory to the OS.
WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(4 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(16 * 2**20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit Arrow batches by byte size, since texts vary in length.

    The limit stays set on the session because it is needed whenever a result is evaluated. An existing lower limit
    is preserved, as is any ``WORKER_ENVIRONMENT`` variable already set through ``spark.executorEnv``.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    for name, value in WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    _ship_package(spark)


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(signalyard.__file__).parent
    # A package imported from an archive was distributed with --py-files, so the executors already have it.
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    file_system, zip_path = resolve_hadoop_path(
        spark, f"{resolve_output_dir(spark, package_dir.name)}.zip"
    )
    stream = file_system.create(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toUri().toString())


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``size`` bytes. A slice's last text may overrun that size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` per chunk. Null texts become empty strings."""

    @F.arrow_udf(return_type)
    def map_chunks(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        columns = texts.fill_null(""), *other_columns
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunks(texts, chunk_bytes)
            ]
        )

    return map_chunks


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given in ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]
