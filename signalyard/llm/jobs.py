"""Jobs that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.embedding_dedup import (
    CollisionCountingConfig,
    find_near_duplicate_vectors,
)
from signalyard.llm.fingerprints import with_fingerprint
from signalyard.llm.jaccard_join import ChosenPathConfig, find_near_duplicate_clusters
from signalyard.llm.language import train_language_id_model, with_language
from signalyard.llm.mixing import allocate_copies, build_cyclic_weights
from signalyard.llm.packing import pack_pieces, tokenize_into_pieces
from signalyard.llm.substrings import remove_repeated_passages
from signalyard.llm.token_counts import count_tokens
from signalyard.llm.tokenizing import Tokenizer
from signalyard.llm.toxicity import train_severity_model, with_severity
from signalyard.llm.url_rules import UrlRule, apply_url_rules, create_rules_df
from signalyard.llm.words import normalize_whitespace, word_count
from signalyard.operators.sizing import spread
from signalyard.sources.catalog import read_table
from signalyard.workspace import spill

CRAWL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

REPEAT_WINDOW = 35

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_FACTOR = 1.5
MAX_EPOCHS = 2

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LENGTH = 4096
EOD_TOKEN_ID = 1

# Abusive word counts at which a toxic text escalates from mild (1) to strong (2) and then to severe (3).
SEVERITY_THRESHOLDS = (4, 10)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Order MinHash fingerprint of each document."""
    return with_fingerprint(_read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = CRAWL_RULES
) -> DataFrame:
    """Return the allow or block verdict and matching rule for each crawled page. Unmatched pages are allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, create_rules_df(spark, rules)).drop("url")


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sizes_df = spill(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    allocated_df = allocate_copies(
        sizes_df,
        build_cyclic_weights(sizes_df, weights),
        MIX_SIZE_FACTOR,
        MAX_EPOCHS,
        size=F.col("size"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = REPEAT_WINDOW
) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), window
    )
    digest = F.sha2(F.coalesce(normalize_whitespace("text"), F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_file: str = COUNTING_TOKENIZER,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Set ``cache_dir`` to reuse counts."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), Tokenizer.from_file(tokenizer_file), cache_dir
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and identify the one to keep from each cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), CollisionCountingConfig(threshold)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are held out of training for evaluation."""
    docs_df = _read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = train_language_id_model(docs_df.filter(~F.col("held_out")))
    return with_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxicity labels and predict each document's expected severity, from 0 (clean) to 3 (severe)."""
    docs_df = _read_documents(spark, data_dir)
    model = train_severity_model(
        docs_df, read_table(spark, data_dir, "labels"), escalate_at=SEVERITY_THRESHOLDS
    )
    return with_severity(docs_df, model).select(
        "doc_id", "toxic", "p_toxic", "severity", "grade"
    )


def document_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, based on five-word shingles."""
    return find_near_duplicate_clusters(
        _read_documents(spark, data_dir), ChosenPathConfig(threshold)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack document pieces into training sequences, returning each piece's position and token checksum."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces_df = tokenize_into_pieces(
        _read_documents(spark, data_dir), tokenizer, CONTEXT_LENGTH, EOD_TOKEN_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_LENGTH
    )
