"""DuckDB reference queries for the expected output of the search jobs."""

from signalyard.sources.sql import tokens

VECTORS = """vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = 64 AND len(embedding) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0)"""


def _weights(entries: str, keys: str) -> str:
    """Build the ``weights`` CTE: the TF-IDF of each term in the ``words`` column of the ``entries`` query."""
    return f"""entries AS ({entries}),
weights AS (
    SELECT {keys}, term,
           count(*) * ln(((SELECT count(*) FROM entries) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM (SELECT {keys}, unnest(words) AS term FROM entries) GROUP BY {keys}, term)"""


def _scores_cte(entries: str, keys: str) -> str:
    """Build the ``scores`` CTE: all matches for each question, with their rank in ``place``."""
    return f"""{_weights(entries, keys)},
scores AS (
    SELECT item_id, {keys}, sum(weight) AS score, count(*)::INT AS matched_terms,
           row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 6) DESC, {keys})::INT AS place
    FROM weights JOIN (SELECT DISTINCT item_id, unnest({tokens("text")}) AS term FROM benchmark) USING (term)
    GROUP BY item_id, {keys})"""


_DOCUMENTS = f"SELECT doc_id, {tokens('text')} AS words FROM documents"

KEYWORD_SEARCH = f"""
WITH {_scores_cte(_DOCUMENTS, "doc_id")}
SELECT item_id, place, doc_id, score, matched_terms FROM scores WHERE place <= 10"""

FACETED_SEARCH = f"""
SELECT facet, facet_value, count(*) AS hits, first(doc_id ORDER BY n_chars DESC, doc_id) AS top_doc_id
FROM (SELECT doc_id, n_chars, unnest(['lang', 'source']) AS facet, unnest([lang, source]) AS facet_value
      FROM documents WHERE n_chars >= 500 AND list_has_all({tokens("text")}, ['with', 'from']))
GROUP BY ALL"""

HYBRID_SEARCH = f"""
WITH {_scores_cte(_DOCUMENTS, "doc_id")}, {VECTORS},
by_vector AS (
    SELECT q.vec_id AS item_id, d.vec_id AS doc_id,
           row_number() OVER (PARTITION BY q.vec_id
                              ORDER BY round(list_cosine_similarity(q.v, d.v), 6) DESC, d.vec_id)::INT AS vector_rank
    FROM vectors q, vectors d
    WHERE q.vec_id IN (SELECT item_id FROM benchmark) AND d.vec_id IN (SELECT doc_id FROM documents)
    QUALIFY vector_rank <= 50),
fusion AS (
    SELECT *, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS fused
    FROM (SELECT item_id, doc_id, place AS keyword_rank FROM scores WHERE place <= 50)
    FULL JOIN by_vector USING (item_id, doc_id))
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(fused, 12) DESC, doc_id)::INT AS place, doc_id,
       keyword_rank, vector_rank, fused
FROM fusion QUALIFY place <= 10"""

_PASSAGES = f"""
    SELECT doc_id, passage_no, words[passage_no * 100 - 99:passage_no * 100] AS words
    FROM (SELECT *, unnest(range(1, (len(words) + 99) // 100 + 1)) AS passage_no FROM ({_DOCUMENTS}))"""

GROUNDED_PROMPT_ASSEMBLY = f"""
WITH {_scores_cte(_PASSAGES, "doc_id, passage_no")},
contexts AS (
    SELECT item_id, list(doc_id || ':' || passage_no ORDER BY place) AS sources,
           string_agg(array_to_string(words, ' '), chr(10) ORDER BY place) AS context
    FROM scores JOIN entries USING (doc_id, passage_no) WHERE place <= 3 GROUP BY item_id)
SELECT item_id, coalesce(sources, []) AS sources,
       concat('Answer the question using the context.', chr(10), 'Context: ', context, chr(10),
              'Question: ', text) AS prompt
FROM benchmark LEFT JOIN contexts USING (item_id)"""

_PAIRS = f"""
    WITH turns AS (SELECT conv_id, turn, role, min(text) AS text FROM conversations
                   WHERE turn IS NOT NULL AND text IS NOT NULL GROUP BY ALL)
    SELECT q.conv_id, q.turn, {tokens("q.text")} AS words, a.text AS answer
    FROM turns q JOIN turns a ON a.conv_id = q.conv_id AND a.turn = q.turn + 1
    WHERE q.role = 'user' AND a.role = 'assistant'
      AND q.conv_id NOT IN (SELECT conv_id FROM turns WHERE role = 'system')"""

QUESTION_ANSWER_LOOKUP = f"""
WITH {_scores_cte(_PAIRS, "conv_id, turn")}
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(confidence, 6) DESC, conv_id, turn)::INT AS place,
       conv_id, turn, confidence, answer
FROM (SELECT item_id, conv_id, turn, 100 * score / nullif(max(score) OVER (PARTITION BY item_id), 0) AS confidence
      FROM scores) JOIN entries USING (conv_id, turn)
WHERE confidence >= 20 QUALIFY place <= 2"""

_PHRASES = f"""
    SELECT doc_id, [p[1] || ' ' || p[2] FOR p IN list_zip(words, words[2:], true)] AS words FROM ({_DOCUMENTS})"""

KEY_PHRASES = f"""
WITH {_weights(_PHRASES, "doc_id")}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term)::INT AS place,
       term AS phrase, weight AS score
FROM weights QUALIFY place <= 3"""

FIELDED_SEARCH = f"""
WITH fields AS (
    SELECT doc_id, unnest(['title', 'body']) AS field, unnest([title, substr(text, length(title) + 2)]) AS content
    FROM (SELECT *, split_part(text, chr(10), 1) AS title FROM documents)),
weights AS (
    SELECT doc_id, field, term,
           count(*) * ln(((SELECT count(*) FROM documents) + 1) / (count(*) OVER (PARTITION BY field, term) + 1)) AS w
    FROM (SELECT doc_id, field, unnest({tokens("content")}) AS term FROM fields) GROUP BY doc_id, field, term),
queries AS (
    SELECT item_id, clause_no::INT AS clause_no, list_distinct({tokens("clause")}) AS terms,
           unnest(['title', 'title,body']) AS search_fields
    FROM (SELECT item_id, unnest(clauses) AS clause, generate_subscripts(clauses, 1) AS clause_no
          FROM (SELECT item_id, regexp_split_to_array(text, '[.,]') AS clauses FROM benchmark)))
SELECT item_id, clause_no, search_fields,
       row_number() OVER (PARTITION BY item_id, clause_no, search_fields
                          ORDER BY round(sum(w), 6) DESC, doc_id)::INT AS place,
       doc_id, sum(w) AS score
FROM (SELECT * EXCLUDE terms, len(terms) AS needed, unnest(terms) AS term FROM queries) JOIN weights USING (term)
WHERE contains(search_fields, field) GROUP BY item_id, clause_no, search_fields, needed, doc_id
HAVING count(DISTINCT term) = needed QUALIFY place <= 10"""
