"""Synthetic test documents generated from random syllables."""

import random
import re

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "ing", "er", "ou", "sh", "ly", "an", "wh", "ed", "ti"],
    "de": ["sch", "ung", "ei", "keit", "ver", "ü", "ß", "tz", "ge", "pf"],
    "el": ["το", "και", "ση", "μα", "ος", "πρ", "ει", "νη", "δι", "λο"],
}


def generate_words(count, seed, lang="en"):
    rng = random.Random(f"{lang} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(count, seed, lang="en"):
    return " ".join(generate_words(count, seed, lang))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts_df(spark, texts):
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def components_by_brute_force(items, is_linked):
    """Return each item's index, the smallest index in its connected component, and its degree."""
    nodes = range(len(items))
    neighbors = [
        [
            other
            for other in nodes
            if other != node and is_linked(items[node], items[other])
        ]
        for node in nodes
    ]
    component_ids = list(nodes)
    while (
        updated_ids := [
            min(component_ids[n] for n in [node, *neighbors[node]]) for node in nodes
        ]
    ) != component_ids:
        component_ids = updated_ids
    return [(node, component_ids[node], len(neighbors[node])) for node in nodes]
