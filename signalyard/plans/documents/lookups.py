"""Look up full documents by key."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.joins import skew_join
from signalyard.sources.catalog import read_table
from signalyard.sources.topics import DOC_WRITES, read_topic

# Key lists up to this size are pushed down as a scan filter, which skips files and pages with no matching keys.
MAX_FILTER_KEYS = 1000


def document_key_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] | str | DataFrame | None = None,
) -> DataFrame:
    """Return the stored documents that exactly match ``keys``, ignoring duplicate keys.

    ``keys`` can be a single key, a list of any length or a single-column DataFrame. It defaults to the keys
    in the document writes topic.
    """
    bucket = read_table(spark, data_dir, "bucket_docs")
    if keys is None:
        keys = read_topic(spark, data_dir, DOC_WRITES).select("record_key")
    elif not isinstance(keys, DataFrame):
        key_list = [keys] if isinstance(keys, str) else list(keys)
        if len(key_list) <= MAX_FILTER_KEYS:
            return bucket.filter(F.col("doc_key").isin(key_list))
        keys = spark.createDataFrame(
            pa.table({"doc_key": pa.array(key_list, pa.string())})
        )
    return skew_join(bucket, keys.toDF("doc_key").distinct(), ["doc_key"], "left_semi")
