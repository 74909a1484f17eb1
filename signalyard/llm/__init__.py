"""Operators for turning a raw corpus into language model training data.

Filtering: ``url_rules``, ``language``, ``toxicity``.
Deduplication: ``fingerprints``, ``jaccard_join``, ``substrings``, ``embedding_dedup``.
Dataset assembly: ``mixing``, ``token_counts``, ``packing``.
Fine-tuning: ``chat_repair``, ``chat_format``, ``hard_negatives``.

``jobs`` runs each operator on its input table in a data directory. No other ``signalyard`` package depends on
this one.
"""
