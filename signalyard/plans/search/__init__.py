"""Keyword, vector and hybrid search over documents, and the jobs built on it."""

from signalyard.plans.search.enrichment import document_enrichment_index, key_phrases
from signalyard.plans.search.fields import fielded_search
from signalyard.plans.search.keywords import (
    faceted_search,
    grounded_prompt_assembly,
    keyword_search,
    question_answer_lookup,
)
from signalyard.plans.search.similarity import (
    approx_vector_neighbours,
    hybrid_search,
    vector_index_recall,
    vector_search,
)

__all__ = [
    "approx_vector_neighbours",
    "document_enrichment_index",
    "faceted_search",
    "fielded_search",
    "grounded_prompt_assembly",
    "hybrid_search",
    "key_phrases",
    "keyword_search",
    "question_answer_lookup",
    "vector_index_recall",
    "vector_search",
]
