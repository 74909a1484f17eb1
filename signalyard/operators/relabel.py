"""Rewrite the names and labels of metric samples using ordered rules.

A rule's pattern must match the entire string. Templates reference capture groups as ``$1``, ``$2`` and so on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import first_match
from signalyard.functions.labels import label, merge_labels
from signalyard.functions.patterns import anchor_pattern, is_full_match
from signalyard.functions.text import lower
from signalyard.operators.parsing import with_pushdown_barrier

ADDRESS = "__address__"


@dataclass(frozen=True)
class NameRule:
    """Rename metrics that match ``pattern`` and extract parts of the old name into labels."""

    pattern: str
    name: str
    labels: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LabelRule:
    """Set the ``target`` label when ``sources`` (labels or ``ADDRESS``), joined with ``;``, match ``pattern``."""

    sources: Sequence[str]
    target: str
    pattern: str = "(?s)(.*)"
    replacement: str = "$1"


def _expand_template(text: Column, pattern: str, template: str) -> Column:
    return F.regexp_replace(text, anchor_pattern(pattern), template)


def _label_map(text: Column, pattern: str, templates: Mapping[str, str]) -> Column:
    entries = [
        part
        for name, template in templates.items()
        for part in (F.lit(name), _expand_template(text, pattern, template))
    ]
    return F.create_map(*entries).cast("map<string,string>")


def _add_labels(samples: DataFrame, new_labels: Column) -> DataFrame:
    merged = F.when(
        F.isnotnull("_added"), merge_labels(F.col("label_set"), F.col("_added"))
    )
    return (
        with_pushdown_barrier(samples, _added=new_labels)
        .withColumn("label_set", F.coalesce(merged, "label_set"))
        .drop("_added")
    )


def relabel(
    samples: DataFrame, name_rules: Sequence[NameRule], label_rules: Sequence[LabelRule]
) -> DataFrame:
    """Apply the first matching name rule, lowercasing the new name, then apply every label rule in order."""
    metric = F.col("metric")
    rule_index = first_match(
        (is_full_match(metric, rule.pattern), index)
        for index, rule in enumerate(name_rules)
    )
    cases = [(F.col("_rule") == index, rule) for index, rule in enumerate(name_rules)]
    new_labels = first_match(
        (condition, _label_map(metric, rule.pattern, rule.labels))
        for condition, rule in cases
    )
    new_name = first_match(
        (
            (condition, lower(_expand_template(metric, rule.pattern, rule.name)))
            for condition, rule in cases
        ),
        metric,
    )
    samples = _add_labels(
        with_pushdown_barrier(samples, _rule=rule_index),
        new_labels.cast("map<string,string>"),
    )
    samples = samples.withColumn("metric", new_name).drop("_rule")
    for rule in label_rules:
        source = F.concat_ws(
            ";",
            *(
                F.col("address") if name == ADDRESS else label(name)
                for name in rule.sources
            ),
        )
        new_labels = _label_map(source, rule.pattern, {rule.target: rule.replacement})
        samples = _add_labels(
            samples, F.when(is_full_match(source, rule.pattern), new_labels)
        )
    return samples
