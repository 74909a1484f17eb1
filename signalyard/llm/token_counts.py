"""Token counting with a digest-keyed cache, so each distinct text is encoded only once per tokenizer.

The cache is an append-only Parquet table ``(digest, n_tokens)``, partitioned by the tokenizer's version digest.
Entries are deterministic, so those written by failed or concurrent runs are harmless.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.rows import alias_columns
from signalyard.llm.tasks import prepare_workers, chunked_text_udf
from signalyard.llm.tokenizing import Tokenizer
from signalyard.operators.joins import skew_join
from signalyard.sources import folders
from signalyard.workspace import resolve_output_dir, scratch_tables, spill

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if folders.exists(spark, cache_path):
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    return spark.createDataFrame([], CACHE_SCHEMA).limit(0)


def _tokenize_cache_misses(
    texts_df: DataFrame, misses_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute new cache entries. Each miss references one representative row, so duplicate texts cause no hot key."""
    join_keys = ["digest", "holder"]
    uncached_df = (
        texts_df.select(*join_keys, "content")
        .join(misses_df, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    count_udf = chunked_text_udf(
        lambda texts: tokenizer.encode(texts).value_lengths().cast(pa.int64()),
        "bigint",
        2**21,
    )
    return uncached_df.select("digest", count_udf("content").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 ``n_bytes``, ``n_tokens`` and whether the count was ``cached`` before this run.

    Hashing and encoding apply to ``normalise(text)``, with null treated as empty. The default only repairs invalid
    UTF-8, so counts match the tokenizer library's. If a pipeline cleans texts before training, pass that step
    here; texts that normalise to the same value share a cache entry. Without ``cache_dir``, an empty cache is
    created in a new subdirectory of the shared directory.

    Ids may be null or duplicated, and each duplicate row gets a count. Other columns are ignored. Texts are never
    truncated, and empty input produces empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    cache_path = f"{resolve_output_dir(spark, 'token_counts', cache_dir)}/tokenizer={tokenizer.version}"
    text = F.coalesce(text_column, F.lit(""))
    texts_df = docs.select(
        *alias_columns(
            id=F.col(id_column), n_bytes=F.octet_length(text), content=normalise(text)
        )
    )
    texts_df = texts_df.withColumns(
        {"digest": F.unhex(F.sha2("content", 256)), "holder": F.xxhash64("id")}
    )
    digests_df = spill(texts_df.drop("content"))
    with scratch_tables(spark) as materialize:
        distinct_df = digests_df.groupBy("digest").agg(F.min("holder").alias("holder"))
        lookup_df = materialize(
            distinct_df.join(
                _read_cache(spark, cache_path), "digest", "left"
            ).dropDuplicates(["digest"])
        )
        counts_df = lookup_df.dropna().select(
            "digest", "n_tokens", F.lit(True).alias("cached")
        )
        misses_df = lookup_df.filter(F.isnull("n_tokens"))
        if not misses_df.isEmpty():
            new_entries_df = materialize(
                _tokenize_cache_misses(texts_df, materialize(misses_df), tokenizer)
            )
            new_entries_df.hint("rebalance").write.mode("append").parquet(cache_path)
            counts_df = counts_df.unionByName(
                new_entries_df.withColumn("cached", F.lit(False))
            )
        result_df = skew_join(digests_df, spill(counts_df), ["digest"])
    return result_df.select(
        F.col("id").alias(id_column),
        F.col("n_bytes").cast("bigint"),
        "n_tokens",
        "cached",
    )
