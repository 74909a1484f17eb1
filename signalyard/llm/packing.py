"""Bin-pack documents into as few training sequences as possible, without splitting those that fit.

Pieces are hash-partitioned into shards of a few thousand, each a representative sample of the corpus. Every shard
is packed by an island-model genetic algorithm, with one Spark group per island. Between epochs, a shuffle migrates
each island's elite to the next island in a ring. The least-filled sequences of several shards are then pooled into
one shard and repacked, until a single shard remains. Packing only uses the lengths. The tokens stay in a bucketed
table and the placements are joined to them, so the tokens are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.genetic import Island
from signalyard.llm.rows import alias_columns, packed, unpack_columns
from signalyard.llm.tasks import (
    BATCH_BYTES,
    counts_to_offsets,
    chunks,
    enumerate_groups,
    list_array,
    prepare_workers,
)
from signalyard.llm.tokenizing import Tokenizer
from signalyard.workspace import spill

TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of shards whose least-filled sequences are pooled into one shard in the next pass.
POOLED_SHARDS = 16

# A task's pieces are stored in runs of 2**13. Each run is in one file, and its placements are shuffled as one row.
RUN_BITS = 13

_INDIVIDUAL_SCHEMA = (
    "shard bigint, island int, lengths array<int>, packing array<int>, bins int"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island produces ``children`` per epoch and keeps the best ``population``.

    children: the offspring budget, granted again for every sequence that an island eliminates.
    shard_size: the mean number of pieces in a shard.
    """

    shard_size: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_size, self.islands, self.epochs, self.population) < 1:
            raise ValueError("shard_size, islands, epochs and population are positive")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    All but the last piece of a text are full. Each piece has the source row's id, a zero-based ``piece`` index,
    the ``start`` and ``length`` of its tokens, and their ``ids`` as little-endian uint32, the format that training
    data loaders memory-map. A null or empty text yields only the end id. Rows with null or duplicate ids each
    produce their own pieces. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in chunks(batch["text"], BATCH_BYTES)
        ):
            encoded = tokenizer.encode(chunk["text"])
            counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(counts), end_id
            ).astype(TOKEN_ID_DTYPE, copy=False)
            doc_idx, piece_idx = enumerate_groups(counts // capacity + 1)
            length = np.minimum(counts[doc_idx] + 1 - piece_idx * capacity, capacity)
            offsets = (counts_to_offsets(length) * TOKEN_ID_DTYPE.itemsize).astype(
                np.int32
            )
            token_bytes = pa.Array.from_buffers(
                pa.binary(),
                len(doc_idx),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )
            columns = [
                chunk["id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                length,
                token_bytes,
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    texts = docs.select(
        *alias_columns(id=F.col(id_column), text=F.make_valid_utf8(text_column))
    )
    schema = f"id {dict(texts.dtypes)['id']}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema).withColumnRenamed(
        "id", id_column
    )


def _run_epoch(
    individuals: DataFrame,
    epoch: int,
    capacity: int,
    config: EvolutionConfig,
    num_partitions: int,
) -> DataFrame:
    """Evolve every island for one epoch and copy its elite to the next island. Only elite rows hold the lengths."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"].drop_null()[0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        # Row order is nondeterministic, so sort to make a retried task produce the same offspring.
        initial_population = sorted(
            (row.values.to_numpy() for row in rows["packing"].drop_null()),
            key=np.ndarray.tobytes,
        )
        population = island.evolve(
            initial_population, config.population, config.children
        )
        packings = np.array([population[0], *population], np.int32)
        return pa.table(
            {
                "shard": np.full(len(packings), shard),
                "island": np.array(
                    [(island_id + 1) % config.islands] + [island_id] * len(population),
                    np.int32,
                ),
                "lengths": pa.array(
                    [lengths, lengths] + [None] * (len(population) - 1),
                    pa.list_(pa.int32()),
                ),
                "packing": list_array(
                    np.full(len(packings), len(lengths)), packings.ravel()
                ),
                "bins": packings.max(axis=1) + 1,
            }
        )

    # The data is small but compute-heavy, so fix the partition count to stop AQE from coalescing by size.
    islands = individuals.repartition(num_partitions, "shard", "island").groupBy(
        "shard", "island"
    )
    return islands.applyInArrow(evolve_island, _INDIVIDUAL_SCHEMA)


def _assign_bins(
    sharded_df: DataFrame, count: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign a shard-local ``bin`` to each ``(shard, item, length)`` row. ``count`` is the number of shards."""
    item = F.struct(
        "length", "item", *sharded_df.drop("shard", "length", "item").columns
    )
    shards = sharded_df.groupBy("shard").agg(
        F.sort_array(F.collect_list(item)).alias("items")
    )
    island = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    individuals = shards.select(
        "shard",
        *alias_columns(
            island=island,
            lengths=F.col("items.length"),
            packing=F.lit(None).cast("array<int>"),
        ),
    )
    num_partitions = min(
        count * config.islands,
        int(sharded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    for epoch in range(config.epochs):
        individuals = _run_epoch(individuals, epoch, capacity, config, num_partitions)
    best_packings = individuals.groupBy("shard").agg(
        F.min(F.struct("bins", "packing"))["packing"].alias("bin")
    )
    assigned_df = shards.join(best_packings, "shard").select(
        "shard", F.inline(F.arrays_zip("items", "bin"))
    )
    return assigned_df.select("shard", "items.*", F.col("bin").cast("bigint"))


def _flag_underfilled_bins(
    assigned_df: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Flag each shard's least-filled sequences as ``loose``, up to its quota of a pooled shard, keeping them whole."""
    fill_df = assigned_df.repartition("shard").withColumn(
        "fill", F.sum("length").over(Window.partitionBy("shard", "sequence_id"))
    )
    pieces_before = (
        F.rank().over(Window.partitionBy("shard").orderBy("fill", "sequence_id")) - 1
    )
    should_repack = (F.col("fill") < capacity) & (
        pieces_before < config.shard_size / POOLED_SHARDS
    )
    return fill_df.withColumn("loose", should_repack).drop("fill")


def _compute_placements(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return ``(item, sequence_id, offset)`` for each ``(item, length)`` row."""
    shard_counts = [max(1, math.ceil(items.count() / config.shard_size))]
    while shard_counts[-1] > 1:
        shard_counts.append(math.ceil(shard_counts[-1] / POOLED_SHARDS))

    def build_sequence_id(level: int) -> Column:
        return (
            F.col("bin") * sum(shard_counts)
            + sum(shard_counts[:level])
            + F.col("shard")
        )

    sharded_df = items.withColumn(
        "shard", F.pmod(F.xxhash64("item", F.lit(config.seed)), F.lit(shard_counts[0]))
    )
    assigned_df = (
        _assign_bins(sharded_df, shard_counts[0], capacity, config)
        .withColumn("sequence_id", build_sequence_id(0))
        .drop("bin")
    )
    finalized_dfs = []
    shard_window = Window.partitionBy("shard")
    for level, count in enumerate(shard_counts[1:], 1):
        flagged_df = spill(_flag_underfilled_bins(assigned_df, capacity, config))
        finalized_dfs.append(flagged_df.filter(~F.col("loose")).drop("loose"))
        pooled_df = (
            flagged_df.filter("loose")
            .drop("loose")
            .withColumn("shard", F.col("shard") % count)
        )
        pooled_df = pooled_df.withColumn(
            "old_bin", F.dense_rank().over(shard_window.orderBy("sequence_id")) - 1
        )
        is_no_worse = F.max("bin").over(shard_window) <= F.max("old_bin").over(
            shard_window
        )
        best_sequence_id = F.when(is_no_worse, build_sequence_id(level)).otherwise(
            F.col("sequence_id")
        )
        assigned_df = (
            _assign_bins(pooled_df, count, capacity, config)
            .withColumn("sequence_id", best_sequence_id)
            .drop("bin", "old_bin")
        )
    combined_df = reduce(DataFrame.unionByName, finalized_dfs, assigned_df)
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("item")
    )
    return combined_df.select(
        "item", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )


def _collect_placements_by_run(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Collect ``sequence_ids`` and ``offsets`` per ``run`` in item order. Items with a null length get nulls."""
    invalid_items = items.filter(F.isnull("length")).select("item")
    placements = _compute_placements(items.dropna(), capacity, config).unionByName(
        invalid_items, allowMissingColumns=True
    )
    sorted_placements = F.sort_array(
        F.collect_list(F.struct("item", "sequence_id", "offset"))
    ).alias("places")
    runs = placements.groupBy(F.shiftright("item", RUN_BITS).alias("run")).agg(
        sorted_placements
    )
    return runs.select(
        "run",
        *alias_columns(
            sequence_ids=F.col("places.sequence_id"), offsets=F.col("places.offset")
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    config: EvolutionConfig = EvolutionConfig(),
    length_column: str = "length",
) -> DataFrame:
    """Add each row's ``sequence_id`` and ``offset`` within it. Sequences have no gaps and fit within ``capacity``.

    No shard uses more sequences than best-fit decreasing would. Every row, including duplicates, is placed exactly
    once, unless its length is null, below 1 or above the capacity, in which case both outputs are null. Existing
    columns with the output names are overwritten. Pieces of equal length are taken in row order, and empty input
    produces no sequences.
    """
    prepare_workers(pieces.sparkSession)
    length = F.when(
        F.col(length_column).between(1, capacity), F.col(length_column)
    ).cast("int")
    indexed_df = packed(pieces, item=F.monotonically_increasing_id(), length=length)
    bucketed_df = spill(
        indexed_df.withColumn("run", F.shiftright("item", RUN_BITS)), bucket_by="run"
    )
    placements = _collect_placements_by_run(
        bucketed_df.select("item", "length"), capacity, config
    )
    index_in_run = (F.col("item") % 2**RUN_BITS).cast("int")
    joined_df = bucketed_df.join(placements.hint("shuffle_hash"), "run", "left")
    return unpack_columns(
        joined_df,
        sequence_id=F.get("sequence_ids", index_in_run),
        offset=F.get("offsets", index_in_run),
    )


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Group packed :func:`tokenize_into_pieces` rows into one row per sequence: ``ids``, ``length`` and ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", id_column, "piece", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        *alias_columns(length=F.sum("length"), parts=parts)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", *alias_columns(ids=ids, pieces=pieces)
    )
