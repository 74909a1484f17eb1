"""Mix data sources to target weights using capped water-filling.

The budget is split across sources by weight, with a cap on the number of epochs per source. Any excess from a
capped source is redistributed to the others until all targets are feasible. Each source then contributes all its
documents once per full epoch. For the remaining partial epoch, documents are sampled in a seeded order to get as
close to the target as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.rows import alias_columns, packed, unpack_columns
from signalyard.llm.words import word_count
from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.ordered import ordered_scan, position, running_sum
from signalyard.workspace import scratch_tables, spill


def build_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    ranked_df = ordered_scan(
        sources, [], [F.isnull("source"), "source"], place=position()
    )
    pattern_idx = ((F.col("place") - 1) % len(pattern)).cast("int")
    return ranked_df.select(
        "source",
        F.lit([float(weight) for weight in pattern])[pattern_idx].alias("weight"),
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` by raising the level (size per unit of weight) until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= cap
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max(level, (volume * total_size - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def _with_cutoffs(sources: DataFrame, draw_sizes: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and its ``cutoff``, the largest ``draw`` in the partial epoch."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("epochs", epochs)
    remainders = sources.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"),
    )
    cumulative_df = null_safe_skew_join(
        ordered_scan(draw_sizes, ["source"], ["draw"], through=running_sum("size")),
        remainders,
        ["source"],
    )
    reduces_error = F.col("through") - F.col("size") / 2 < F.col("rest")
    cutoffs = (
        cumulative_df.filter(reduces_error)
        .groupBy("source")
        .agg(F.max("draw").alias("cutoff"))
    )
    return null_safe_skew_join(sources, cutoffs, ["source"], "left")


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add the number of ``copies`` of each row in the mix, along with its ``source_size`` and source ``target``.

    ``weights`` has source and weight columns, and the budget is ``volume`` times the total size of all rows.
    ``size`` defaults to the word count of the ``text`` column. Each source ends up within half a document of
    its target. If the caps sum to less than the budget, every source stops at its cap. The seed breaks ties
    between documents. A document is excluded if adding it would overshoot by as much as omitting it undershoots.

    A null source is treated as a separate source, and a null size as 0. Sources with zero size or no positive
    weight contribute nothing; if a source has several weights, the largest is used. Rows in a source with the
    same id, or a null id, are all counted but sampled together. Existing columns with the output names are
    overwritten. Texts are never truncated, and empty input gives empty output.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs cannot be negative")
    size = F.greatest(word_count("text") if size is None else size, F.lit(0))
    sampling_key = {
        "source": F.col(source_column),
        "draw": F.xxhash64(F.lit(seed), id_column),
    }
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = docs.select(*alias_columns(**sampling_key, size=size))
        draw_sizes = store(
            doc_sizes.groupBy(*sampling_key).agg(F.sum("size").alias("size"))
        )
        source_sizes = draw_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weighted_sources = null_safe_skew_join(
            source_sizes, weights, ["source"], "left"
        ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
        plan = spill(
            _with_cutoffs(
                _with_targets(store(weighted_sources), volume, max_epochs), draw_sizes
            )
        )
    return unpack_columns(
        null_safe_skew_join(packed(docs, **sampling_key), plan, ["source"]),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(
            F.col("epochs") + F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
        ).cast("int"),
    )


def explode_copies(allocated_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`allocate_copies` into one row per copy, numbered by a zero-based ``epoch``."""
    return allocated_df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
