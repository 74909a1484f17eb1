"""Join texts to a table of regular expressions using an n-gram index instead of a cross join.

Almost every pattern requires some literal substring, and is indexed by the rarest byte n-gram of that literal. Each
text is split into n-grams, and an equi-join produces the candidate pairs on which the full regex is evaluated.
Patterns with no required literal are indexed by the empty n-gram, which matches every text. The texts stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, bind_once, first_match
from signalyard.functions.required_text import required_texts
from signalyard.functions.text import lower
from signalyard.operators import sizing
from signalyard.operators.joins import bitmap_prefilter, skew_join
from signalyard.workspace import scratch_tables, spill

# N-gram sizes in bytes. Each required literal uses the first size that fits within its length.
GRAM_BYTES = (8, 4, 2, 1)

# Number of texts sampled to estimate n-gram frequencies. Affects performance only, never the result.
TEXT_SAMPLE_SIZE = 500

_EMPTY_GRAM = 0


def is_valid_regex(pattern: ColumnOrName) -> Column:
    """Return whether ``pattern`` is a regular expression that Spark can compile."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return F.isnotnull(pattern) & compiled.isNotNull()


def _casefold_bytes(text: ColumnOrName) -> Column:
    """Lowercase to bytes. Normalizing final sigma makes this context-independent, preserving substring matches."""
    return F.replace(lower(text), F.lit("ς"), F.lit("σ")).cast("binary")


def _grams(casefolded: Column, size: Column) -> Column:
    num_ngrams = F.length(casefolded) - size + 1
    hashes = F.transform(
        F.sequence(F.lit(1), num_ngrams),
        lambda start: F.xxhash64(F.substring(casefolded, start, size)),
    )
    return F.when(num_ngrams > 0, hashes).otherwise(F.array())


def _distinct_ngrams(text: str, sizes: Sequence[int]) -> Column:
    def generate_ngrams(casefolded: Column) -> Column:
        ngram_arrays = (
            _grams(casefolded, F.lit(size)) if size else F.array(F.lit(_EMPTY_GRAM))
            for size in sizes
        )
        return F.concat(F.array().cast("array<long>"), *ngram_arrays)

    return F.array_distinct(bind_once(_casefold_bytes(text), generate_ngrams))


def _candidate_index_keys(patterns: DataFrame) -> DataFrame:
    """Return every n-gram of every alternative literal (``spelling``) in each ``clause`` that a pattern requires."""

    @F.arrow_udf("array<array<string>>")
    def extract_clauses(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [*map(required_texts, patterns.to_pylist())],
            pa.list_(pa.list_(pa.string())),
        )

    literal = F.col("spelling")
    return (
        patterns.select(
            "pattern",
            F.posexplode(extract_clauses(F.make_valid_utf8("pattern"))).alias(
                "clause", "spellings"
            ),
        )
        .select(
            "pattern",
            "clause",
            F.explode(F.transform("spellings", _casefold_bytes)).alias("spelling"),
        )
        .withColumn(
            "_size",
            first_match((F.length(literal) >= size, size) for size in GRAM_BYTES),
        )
        .withColumn("_gram", F.explode(_grams(literal, F.col("_size"))))
    )


def _select_index_keys(
    candidate_keys: DataFrame, sample_ngrams: DataFrame
) -> DataFrame:
    """Select each pattern's ``_keys``: the rarest n-gram of each literal in its most selective clause.

    Among n-grams absent from the sample, those that are longer and shared by fewer patterns are assumed to be rarer.
    """
    pattern_count = F.count("_size")
    cost = (
        F.count("*")
        - pattern_count
        + pattern_count / (pattern_count + 1) / F.max("_size")
    ).alias("cost")
    all_ngrams = candidate_keys.select("_gram", "_size").unionByName(
        sample_ngrams, allowMissingColumns=True
    )
    ngram_costs = (
        all_ngrams.groupBy("_gram")
        .agg(cost, pattern_count.alias("sharers"))
        .filter("sharers > 0")
    )
    return (
        skew_join(candidate_keys, ngram_costs, ["_gram"], frequency="sharers")
        .repartition("pattern")
        .groupBy("pattern", "clause", "spelling")
        .agg(
            F.min(F.struct("cost", F.struct("_gram", "_size").alias("key"))).alias(
                "rarest"
            )
        )
        .groupBy("pattern", "clause")
        .agg(
            F.struct(
                F.sum("rarest.cost"),
                F.sort_array(F.collect_set("rarest.key")).alias("keys"),
            ).alias("offer")
        )
        .groupBy("pattern")
        .agg(F.min("offer")["keys"].alias("_keys"))
    )


@dataclass(frozen=True)
class PatternIndex:
    """An n-gram index: the persisted ``rules``, one row per rule and ``_gram`` key, and the n-gram ``sizes`` used."""

    rules: DataFrame
    sizes: list[int]

    @classmethod
    def build(cls, rules: DataFrame, texts: DataFrame, text: str) -> PatternIndex:
        """Index rules by ``pattern``, sampling ``texts`` for n-gram frequencies. Invalid patterns never match."""
        valid_rules = rules.filter(is_valid_regex("pattern"))
        sample_ngrams = texts.limit(TEXT_SAMPLE_SIZE).select(
            F.explode(_distinct_ngrams(text, GRAM_BYTES)).alias("_gram")
        )
        fallback_keys = F.array(
            F.struct(F.lit(_EMPTY_GRAM).alias("_gram"), F.lit(0).alias("_size"))
        )
        with scratch_tables(rules.sparkSession) as store:
            index_keys = _select_index_keys(
                store(_candidate_index_keys(valid_rules.select("pattern").distinct())),
                sample_ngrams,
            )
            keyed_rules = valid_rules.join(index_keys, "pattern", "left")
            index_df = spill(
                keyed_rules.select(
                    *rules.columns, F.inline(F.coalesce("_keys", fallback_keys))
                )
            )
        return cls(index_df, sorted(index_df.agg(F.collect_set("_size")).first()[0]))

    def candidates(self, texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """Return the (text, rule) pairs that share an n-gram, possibly with duplicates. ``keys`` identify a text.

        Rules under the session's broadcast threshold are broadcast, so the texts are not shuffled. Otherwise only
        the n-grams that may be in the index are shuffled, and each text is shuffled once.
        """
        # Use explode_outer so Catalyst does not recompute the n-grams for an inferred filter on empty arrays.
        ngrams = texts.withColumn("_grams", _distinct_ngrams(text, self.sizes))
        ngrams = ngrams.select(*texts.columns, F.explode_outer("_grams").alias("_gram"))
        if sizing.fits_broadcast(self.rules):
            return ngrams.join(F.broadcast(self.rules), "_gram").drop("_gram", "_size")
        filtered_ngrams = spill(
            bitmap_prefilter(ngrams.select(*keys, "_gram"), self.rules, "_gram")
        )
        candidate_pairs = skew_join(filtered_ngrams, self.rules, ["_gram"]).drop(
            "_gram", "_size"
        )
        return texts.join(candidate_pairs, list(keys)).select(
            *texts.columns, *candidate_pairs.drop(*keys).columns
        )

    def matches(self, texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """Return one row per text and rule whose pattern matches anywhere in it, without the ``text`` column."""
        return (
            self.candidates(texts, keys, text)
            .filter(F.regexp_like(text, "pattern"))
            .drop(text)
            .distinct()
        )
