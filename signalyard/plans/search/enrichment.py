"""Document enrichment for search: key phrases, entities, sentiment, translations and summaries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import patterns, text
from signalyard.functions.columns import bind_once, first_matching_label
from signalyard.functions.numbers import finite
from signalyard.operators.batches import BATCH_COLUMN, Batches
from signalyard.operators.joins import bitmap_prefilter, skew_join
from signalyard.operators.parsing import with_pushdown_barrier
from signalyard.operators.ranking import top_per_group
from signalyard.operators.retrieval import top_tfidf_terms, term_counts
from signalyard.operators.search_index import repartition_for_indexing
from signalyard.operators.sizing import spread
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir, spill

ENTITY_COLUMNS = ("entity_id", "kind", "name")

_SENTENCE_PATTERN = r"[^\s.!?](?:[^\n.!?]++|[.!?](?=\S))*+[.!?]?"


def key_phrases(
    spark: SparkSession, data_dir: str, *, count: int = 3, words: int = 2
) -> DataFrame:
    """Extract each document's top n-grams by TF-IDF."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    top_phrases = top_tfidf_terms(
        documents, ["doc_id"], text.ngrams(text.tokens("text"), words), count
    )
    return top_phrases.select("doc_id", "place", F.col("term").alias("phrase"), "score")


def _select_lexicon_entries(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Select the named lists' entries, tokenized like the documents into a ``phrase`` and its length in ``words``."""
    tokenized = word_lists.where(F.col("list_name").isin(*list_names)).withColumn(
        "tokens", text.tokens("term")
    )
    return tokenized.withColumns(
        {"phrase": F.array_join("tokens", " "), "words": F.size("tokens")}
    ).where("words > 0")


def _find_phrase_occurrences(
    documents: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the document n-grams that match an entry on ``keys``, with their token offset in ``at``.

    Few n-grams match, so a bitmap prefilter drops nearly all the others before the shuffle.
    """
    ngram_sizes = sorted(entries.agg(F.collect_set("words")).first()[0])
    ngrams = (
        spread(documents)
        .withColumn("tokens", text.tokens("text"))
        .select(
            "doc_id", "lang", "tokens", F.posexplode_outer("tokens").alias("at", "word")
        )
        .withColumn("words", F.explode(F.lit(ngram_sizes).cast("array<int>")))
        .where(F.col("at") + F.col("words") <= F.size("tokens"))
        .selectExpr(
            "doc_id",
            "lang",
            "at",
            "words",
            "concat_ws(' ', slice(tokens, at + 1, words)) AS phrase",
        )
    )
    candidates = bitmap_prefilter(ngrams.select("doc_id", "at", *keys), entries, *keys)
    return skew_join(spill(candidates), entries, keys)


def _lookup_phrases(documents: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Look up polarity and translation for each document's tokens (``singles``) and multiword matches (``longer``)."""
    keys = ["lang", "phrase", "words"]
    batches = Batches(documents)
    agg_exprs = F.avg(finite("polarity")).alias("polarity"), F.min("translation").alias(
        "translation"
    )
    entries = spill(
        _select_lexicon_entries(word_lists, "lexicon", "glossary")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    is_unigram = F.col("words") == 1
    has_value = F.isnotnull("polarity") | F.isnotnull("translation")
    span = F.struct(
        "at",
        (-F.col("words")).alias("longest_first"),
        "words",
        "phrase",
        "polarity",
        "translation",
    )

    def collect_spans(matches: DataFrame, output_col: str) -> DataFrame:
        return matches.groupBy("doc_id", BATCH_COLUMN).agg(
            F.sort_array(F.collect_list(span)).alias(output_col)
        )

    batched_docs = batches.shared(documents, "doc_id")
    words = batched_docs.select(
        BATCH_COLUMN,
        "doc_id",
        "lang",
        F.posexplode(text.tokens("text")).alias("at", "phrase"),
    )
    unigrams = batches.looked_up(
        words, entries.where(is_unigram), ["phrase", "lang"]
    ).withColumn("words", F.lit(1))
    phrases = batches.dealt(
        _find_phrase_occurrences(
            documents, entries.where(~is_unigram & has_value), keys
        ),
        "doc_id",
    )
    joined = collect_spans(unigrams, "singles").join(
        collect_spans(phrases, "longer").hint("shuffle_hash"),
        ["doc_id", BATCH_COLUMN],
        "left",
    )
    return joined.select(
        "doc_id",
        BATCH_COLUMN,
        "singles",
        F.coalesce("longer", F.array()).alias("longer"),
    )


def _segment_by_longest_match(value_field: str) -> Column:
    """Segment a ``_lookup_phrases`` row by greedy left-to-right longest match on phrases with ``value_field`` set."""

    def append_if_eligible(acc: Column, span: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        should_skip = span[value_field].isNull() | (
            span["at"] < previous["at"] + previous["words"]
        )
        return F.when(should_skip, acc).otherwise(F.array_append(acc, span))

    def add_uncovered_tokens(spans: Column) -> Column:
        covered = F.flatten(
            F.transform(
                spans,
                lambda span: F.sequence(span["at"], span["at"] + span["words"] - 1),
            )
        )
        uncovered_tokens = F.transform(
            F.array_except("singles.at", covered),
            lambda offset: F.get("singles", offset),
        )
        return F.sort_array(F.concat(spans, uncovered_tokens))

    return bind_once(
        F.aggregate("longer", F.slice("longer", 1, 0), append_if_eligible),
        add_uncovered_tokens,
    )


def _with_sentiment_and_translation(
    documents: DataFrame, word_lists: DataFrame
) -> DataFrame:
    """Compute a ``sentiment`` with a score from -1 to 1, and a ``translation`` that leaves unknown words unchanged."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    segmented = with_pushdown_barrier(
        _lookup_phrases(documents, word_lists),
        tones=F.array_compact(_segment_by_longest_match("polarity")["polarity"]),
        pieces=_segment_by_longest_match("translation"),
    )
    score = F.try_divide(
        array_sum(F.col("tones")),
        array_sum(F.transform("tones", lambda polarity: F.abs(polarity))),
    )
    output_phrases = F.transform(
        "pieces", lambda span: F.coalesce(span["translation"], span["phrase"])
    )
    translated_spans = F.filter("pieces", lambda span: span["translation"].isNotNull())
    return segmented.select(
        "doc_id",
        BATCH_COLUMN,
        first_matching_label(
            {
                "positive": score >= 0.5,
                "negative": score <= -0.5,
                "mixed": score.isNotNull(),
            }
        ).alias("sentiment"),
        score.alias("sentiment_score"),
        F.array_join(output_phrases, " ").alias("translation"),
        (array_sum(translated_spans["words"]) / F.size("singles")).alias(
            "translated_share"
        ),
    )


def _extractive_summary(num_sentences: int) -> Column:
    """Concatenate the sentences that contain the most ``keywords``, in their original order."""

    def with_sort_key(sentence: Column, index: Column) -> Column:
        overlap = F.size(F.array_intersect("keywords", text.tokens(sentence)))
        return F.struct(
            (-overlap).alias("lack"),
            F.struct(index.alias("index"), sentence.alias("text")).alias("placed"),
        )

    top_sentences = F.slice(
        F.sort_array(
            F.transform(text.find_all_matches("text", _SENTENCE_PATTERN), with_sort_key)
        ),
        1,
        num_sentences,
    )
    return F.array_join(F.sort_array(top_sentences["placed"])["text"], " ")


def _extract_pattern_entities(documents: DataFrame) -> DataFrame:
    """Extract addresses, URLs, phone numbers and times. Mentions that differ only in case share an ``entity_id``."""
    entities = F.array_distinct(F.transform(patterns.entities("text"), text.lower))
    return documents.select("doc_id", F.explode(entities).alias("entity")).select(
        "doc_id",
        F.md5("entity").alias("entity_id"),
        F.substring_index("entity", ":", 1).alias("kind"),
        text.substring_after("entity", ":").alias("name"),
    )


def _link_named_entities(documents: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Link whole-word alias matches to entities. An ambiguous alias resolves to the entity with the highest prior."""
    gazetteer = _select_lexicon_entries(word_lists, "gazetteer").dropna(
        subset="entity_id"
    )
    disambiguated = top_per_group(
        gazetteer,
        ["phrase"],
        [F.desc("prior_weight"), "entity_id", "kind", "entity_name"],
        1,
    )
    entity_cols = (
        F.col("entity_id").cast("string"),
        "kind",
        F.col("entity_name").alias("name"),
    )
    aliases = spill(disambiguated.select("phrase", "words", *entity_cols))
    return (
        _find_phrase_occurrences(documents, aliases, ["phrase", "words"])
        .select("doc_id", *ENTITY_COLUMNS)
        .distinct()
    )


def document_enrichment_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    word_lists_dir: str | None = None,
    language: str = "en",
    keywords: int = 8,
    summary_sentences: int = 2,
    skills: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Build the inverted ``search_index`` and a ``knowledge`` store of documents, mentions and entities.

    Each document is enriched with keywords, an extractive summary, sentiment, entity links and a translation into
    ``language``. The last three use the ``word_lists`` table, which is read from ``word_lists_dir`` (default:
    ``data_dir``) and may be of any size. A phrase entry takes precedence over its individual words. Use ``skills``
    for enrichments that need a trained model: each is a function of the text column, such as a pandas UDF, and
    adds one column.
    """
    output_dir = resolve_output_dir(spark, "document_enrichment_index", out_dir)
    documents = read_table(spark, data_dir, "documents")
    word_lists = read_table(spark, word_lists_dir or data_dir, "word_lists")
    postings = term_counts(
        repartition_for_indexing(documents), ["doc_id", "lang"], text.tokens("text")
    )
    # Sort the files by term so that a single-term lookup can skip nearly all pages.
    lake.overwrite(postings.sortWithinPartitions("term"), f"{output_dir}/search_index")
    mentions = _extract_pattern_entities(spread(documents)).unionByName(
        _link_named_entities(documents, word_lists)
    )
    mentions = lake.overwrite(mentions, f"{output_dir}/knowledge/mentions")
    lake.overwrite(
        mentions.groupBy(*ENTITY_COLUMNS).agg(F.count("*").alias("documents")),
        f"{output_dir}/knowledge/entities",
    )

    top_terms = (
        top_tfidf_terms(documents, ["doc_id"], text.tokens("text"), keywords)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                "keywords"
            )
        )
    )
    entity_links = mentions.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("entity_id")).alias("entity_ids")
    )
    batches = Batches(documents)
    enriched = batches.shared(documents, "doc_id")
    needs_translation = F.col("lang") != language
    lexicon_features = _with_sentiment_and_translation(documents, word_lists)
    for enrichment in (
        batches.dealt(top_terms, "doc_id"),
        batches.dealt(entity_links, "doc_id"),
        lexicon_features,
    ):
        enriched = enriched.join(
            enrichment.hint("shuffle_hash"), ["doc_id", BATCH_COLUMN], "left"
        )
    enriched = (
        enriched.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("keywords", "entity_ids")}
        )
        .fillna({"sentiment": "neutral", "sentiment_score": 0.0})
        .select(
            "doc_id",
            "lang",
            "source",
            "sentiment",
            "sentiment_score",
            "keywords",
            "entity_ids",
            _extractive_summary(summary_sentences).alias("summary"),
            *(
                F.when(needs_translation, F.col(name)).alias(name)
                for name in ("translation", "translated_share")
            ),
            *(
                skill(F.col("text")).alias(name)
                for name, skill in (skills or {}).items()
            ),
        )
    )
    return lake.overwrite(enriched, f"{output_dir}/knowledge/documents")
