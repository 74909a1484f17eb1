"""Join helpers that handle data skew and null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators import sizing
from signalyard.workspace import materialize, spill

MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4

# Maximum number of 64-bit words in the prefilter bitmap. Caps the broadcast size regardless of key count.
BITMAP_WORDS = 2**21


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], frequency: str | None = None
) -> DataFrame:
    """Return the keys too frequent for one shuffle partition, with the salt count for each in ``_salts``.

    Key counts are read from the ``frequency`` column if given, and otherwise estimated from a sample.
    The estimate only affects partitioning, never the join result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if frequency:
        key_counts = df.select(*keys, F.col(frequency).alias("count"))
    else:
        key_counts = (
            df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
        )
    fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        *keys, F.ceil(fraction * num_partitions * SALTS_PER_PARTITION).alias("_salts")
    )
    return materialize(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    for key, right_key in right_keys.items():
        condition = (F.col(key) == F.col(right_key)) & condition
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _add_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, distributing each hot key's left rows and replicating its right rows per salt."""
    salt_lookup = F.broadcast(hot_keys.select(F.struct(*keys).alias("_hot"), "_salts"))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_lookup, F.struct(*keys) == F.col("_hot"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    # Use a hash rather than a random number so salts are deterministic across task retries. Include the
    # partition ID so that duplicate rows are distributed too.
    hashable_cols = [
        name
        for name, data_type in left.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    salted_left = with_salt(
        left, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    return salted_left, with_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` where ``left`` may be heavily skewed.

    If ``right`` is under the session's broadcast threshold, Spark broadcasts it and ``left`` is not
    shuffled. If its estimated size is too large, the actual size is measured, and hot keys are salted
    if that also exceeds the threshold. Adaptive query execution alone is not enough: it does not split
    a skewed join when one side is an aggregate.

    ``condition`` is an additional join predicate over columns that exist on only one side. ``frequency``
    names a column of ``right`` holding each key's row count in ``left``, which avoids sampling.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"salting a {how} join would repeat the unmatched rows of the right side"
        )
    if not (sizing.is_small(left) or sizing.fits_broadcast(right)):
        right = right if sizing.is_stored_table(right) else spill(right)
        if not sizing.fits_broadcast(right):
            hot_keys = find_hot_keys(right if frequency else left, keys, frequency)
            return _join(
                *_add_salt(left, right, keys, hot_keys),
                [*keys, "_salt"],
                how,
                condition,
            ).drop("_salt")
    return _join(left, right, keys, how, condition)


def null_safe_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` with null-safe key equality: null equals null, as in ``groupBy``."""
    key_struct = F.struct(*keys)
    join_inputs = left.withColumn("_group", key_struct), right.withColumn(
        "_group", key_struct
    ).drop(*keys)
    return skew_join(*join_inputs, ["_group"], how).drop("_group")


def bitmap_prefilter(
    df: DataFrame, keys_df: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` to rows whose keys may be in ``keys_df``, using a broadcast bitmap to avoid a shuffle.

    The result can include false positives. ``left_anti`` returns the complement. Beyond a few hundred million
    keys the bitmap saturates, so the filter stays correct but is no longer selective.
    """
    word = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(BITMAP_WORDS))
    bit = F.pmod(F.xxhash64(*keys), F.lit(64))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.cast("int"))
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    may_match = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), may_match, how)
