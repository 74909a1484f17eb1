"""DataFrame helpers that tolerate arbitrary input column names and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators import sizing
from signalyard.operators.joins import bitmap_prefilter
from signalyard.operators.ranking import top_per_group

TEXT_KEY_COLUMNS = ("key_id", "key_hash")


def build_text_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a compact two-column join key that identifies a text even if its id is null or duplicated.

    Identical texts with different ids get different keys, which avoids join skew.
    """
    return {
        "key_id": F.coalesce(F.col(id_column).cast("bigint"), F.xxhash64(text_column)),
        "key_hash": F.hash(text_column),
    }


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def packed(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**temp_columns))


def unpack_columns(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing any columns with the same names."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def prefiltered_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Run an exact inner join, filtering out most non-matching ``rows`` before the shuffle."""
    return bitmap_prefilter(rows, lookup_df, *keys).join(lookup_df, list(keys))


def prefiltered_anti_join(
    rows: DataFrame, exclude_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows whose keys are not in the materialized table ``exclude_df``.

    Most rows avoid the shuffle, regardless of that table's size.
    """
    if sizing.fits_broadcast(exclude_df):
        return rows.join(F.broadcast(exclude_df), list(keys), "left_anti")
    false_positives_df = bitmap_prefilter(rows, exclude_df, *keys).join(
        exclude_df, list(keys), "left_anti"
    )
    return bitmap_prefilter(rows, exclude_df, *keys, how="left_anti").unionByName(
        false_positives_df
    )


def stratified_sample(rows: DataFrame, label: str, limit: int, seed: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows, with an equal quota for each non-null ``label``."""
    counts_df = rows.filter(F.isnotnull(label)).groupBy(label).count()
    classes = counts_df.orderBy(F.desc("count"), label).limit(limit).collect()
    if not classes:
        return rows.limit(0)
    quota = limit // len(classes)
    # Downsample to the quota plus a safety margin first, so the groups to be ranked stay small.
    rates = F.create_map(
        *(
            F.lit(item)
            for name, count in classes
            for item in (name, (1.2 * quota + 100) / count)
        )
    )
    hashed_df = rows.withColumn(
        "_draw", F.xxhash64(F.lit(seed), *rows.columns) / 2.0**64 + 0.5
    )
    downsampled_df = hashed_df.filter(F.col("_draw") < rates[F.col(label)])
    return top_per_group(downsampled_df, [label], ["_draw"], quota, "_place").drop(
        "_draw", "_place"
    )
