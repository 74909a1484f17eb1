"""Pipeline that turns raw documents into packed training sequences using the ``signalyard.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
checkpointed to Parquet, so losing an executor retries a task without recomputing earlier stages. Every stage
except the last returns the ``documents`` columns and drops any others. Empty input produces empty output, and
very long texts are not truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import jobs
from signalyard.llm.jaccard_join import drop_near_duplicates
from signalyard.llm.language import filter_identified, train_language_id_model
from signalyard.llm.mixing import allocate_copies, build_cyclic_weights, explode_copies
from signalyard.llm.packing import pack_pieces, tokenize_into_pieces
from signalyard.llm.substrings import remove_repeated_passages
from signalyard.llm.tokenizing import Tokenizer
from signalyard.operators.sizing import spread
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir, releasing_spills

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, rejected_dir: str | None = None
) -> DataFrame:
    """Train a language ID model on the labelled documents and keep documents mostly in one of its languages.

    Rejected documents are written with a reason to ``rejected_dir``, which defaults to a path under the shared
    directory. Texts that are null or contain no letters are rejected. A null ``lang`` is preserved and does not
    cause rejection, but if every ``lang`` is null there is no training data and all documents are rejected.
    Long texts are scored in full, a tie between two indistinguishable languages does not cause rejection, and
    duplicate rows get the same result.
    """
    docs = spread(docs.select(*COLUMNS))
    rejected_dir = resolve_output_dir(spark, "rejected_documents", rejected_dir)
    return filter_identified(
        docs, train_language_id_model(docs), rejected_dir=rejected_dir
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Only one row is kept when IDs tie or rows are exact duplicates. Texts without words are kept, and long texts
    are compared in full.
    """
    return drop_near_duplicates(spread(docs.select(*COLUMNS)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, and recompute ``n_chars`` for the modified texts.

    Documents that lose all their words, such as long duplicate rows, are dropped. Null, empty and short texts are
    kept. Every occurrence is removed, including repeats within one long text, so no tie-breaking is needed.
    """
    deduped_df = remove_repeated_passages(
        spread(docs.select(*COLUMNS)), jobs.REPEAT_WINDOW
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling adds rows with the same ID.

    A null source is treated as a separate source, and a null text has size 0. Documents are never split, however
    long they are, and ties are broken by seeded random sampling.
    """
    docs = spread(docs.select(*COLUMNS))
    allocated_df = allocate_copies(
        docs,
        build_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        jobs.MIX_SIZE_FACTOR,
        jobs.MAX_EPOCHS,
    )
    return explode_copies(allocated_df).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids``, ``sequence_id`` and ``offset``.

    Every row is packed, including duplicates, and a null text yields only the end-of-document token. Long texts
    are split into full-length chunks plus a remainder. Chunks of equal length are packed in row order.
    Use ``signalyard.llm.packing.assemble_sequences`` to convert the result to one row per sequence.
    """
    tokenizer = Tokenizer.from_file(jobs.PACKING_TOKENIZER)
    chunks_df = tokenize_into_pieces(
        spread(docs), tokenizer, jobs.CONTEXT_LENGTH, jobs.EOD_TOKEN_ID
    )
    return pack_pieces(chunks_df, jobs.CONTEXT_LENGTH)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to a new ``<out_dir>/<stage>``.

    The only other persistent output is the ``rejected`` table. Intermediate data is cleaned up after each stage.
    """
    output_dir = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"rejected_dir": f"{output_dir}/rejected"}
            if stage is identify_languages
            else {}
        )
        with releasing_spills(spark):
            result_df = stage(spark, docs, sf_dir, **stage_kwargs)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
