"""Match URLs against allowlists and blocklists of any size using a sort-merge range join.

With its host reversed, the rule ``example.net/en/`` becomes the key ``net.example//en/`` and matches the
range of keys with that prefix. A URL has one such key for its host and one for each parent domain.
Rule keys and URL keys are sorted together, and a sweep keeps the rules with open ranges on a stack.
The ranges are nested, so the top of the stack is the longest prefix match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.rows import alias_columns, packed, unpack_columns
from signalyard.llm.tasks import prepare_workers
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import with_range_slices
from signalyard.workspace import scratch_tables, spill

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that :func:`apply_url_rules` expects."""
    schema = pa.schema(dict.fromkeys(UrlRule._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_host_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _key() -> Column:
    """Concatenate the last ``depth`` host labels in reverse, a slash (which never occurs in a host), and the path."""
    return F.concat(
        F.array_join(F.slice(_reversed_host_labels(), 1, F.col("depth")), "."),
        F.lit("/"),
        "path",
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & ~F.col("host").contains("/")
    )
    group_columns = alias_columns(
        host=_ascii_lower(F.col("host")), path=F.coalesce("path", F.lit(""))
    )
    deduplicated = valid_rules.groupBy(*group_columns).agg(
        F.max("verdict").alias("verdict")
    )
    depth = F.when(F.col("host") == "", 0).otherwise(F.size(_reversed_host_labels()))
    return deduplicated.withColumn("depth", depth).withColumns(
        {"key": _key(), "rule": F.concat("host", "path")}
    )


def _explode_up_to(numbers: Sequence[int], max_value: Column) -> Column:
    return F.explode(
        F.filter(
            F.lit(list(numbers)).cast("array<int>"), lambda number: number <= max_value
        )
    )


def _sweep_rule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each URL key to the innermost open rule. Input must be sorted by key, with rules before URLs on ties."""
    stack: list[tuple[str, str, str]] = []
    for batch in batches:
        matched_indices, rules, verdicts = [], [], []
        events = zip(*(batch[name].to_pylist() for name in ("key", "rule", "verdict")))
        for index, (key, rule, verdict) in enumerate(events):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                matched_indices.append(index)
                rules.append(stack[-1][1])
                verdicts.append(stack[-1][2])
        if matched_indices:
            matched_urls = batch.select(["host", "path", "depth"]).take(matched_indices)
            yield matched_urls.append_column("rule", pa.array(rules)).append_column(
                "verdict", pa.array(verdicts)
            )


def _range_join(
    probes: DataFrame, rules: DataFrame, key_lengths: Sequence[int]
) -> DataFrame:
    """Sweep equal-sized range slices in parallel, seeding each with the rules that are open at its first key."""
    rules = rules.select("key", "rule", "verdict")
    events = with_range_slices(
        probes.unionByName(rules, allowMissingColumns=True), ["key", "host"], "slice"
    )
    slice_starts = events.groupBy("slice").agg(F.min("key").alias("start"))
    prefixes = slice_starts.withColumn(
        "length", _explode_up_to(key_lengths, F.length("start"))
    )
    open_rules = prefixes.select("slice", F.left("start", "length").alias("key")).join(
        rules, "key"
    )
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = events.unionByName(
        open_rules, allowMissingColumns=True
    ).repartitionById(num_partitions, "slice")
    sorted_events = partitioned.sortWithinPartitions("key", F.asc_nulls_last("rule"))
    return sorted_events.mapInArrow(
        _sweep_rule_ranges,
        "host string, path string, depth int, rule string, verdict string",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` (or null), and ``verdict``.

    ``rules`` has the columns verdict (allow or block), host and path. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path, and an empty host matches every host. Ties on rule length go to
    the longer host, and conflicting rules resolve to block. A null rule path is treated as empty; rules without
    a valid host or verdict are ignored. If no rule matches, the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the
    path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. All rows are preserved,
    including duplicates, and existing columns named like the four outputs are replaced. URLs may be of any length,
    and either table may be empty.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    host, path = (
        F.coalesce(
            F.regexp_extract(url_column, HOST_AND_PATH_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    with scratch_tables(spark) as store:
        rules = store(_normalize_rules(rules))
        depths, key_lengths, max_path_length = rules.agg(
            F.collect_set("depth"),
            F.collect_set(F.length("key")),
            F.max(F.length("path")),
        ).first()
        # Characters beyond the longest rule path cannot affect a match, so URLs sharing that prefix are evaluated once.
        parsed = packed(
            pages,
            host=_ascii_lower(host),
            whole_path=path,
            path=F.left(path, F.lit(max_path_length or 0)),
        )
        distinct_urls = parsed.select("host", "path").distinct()
        probes = distinct_urls.withColumn(
            "depth", _explode_up_to(depths, F.size(_reversed_host_labels()))
        ).withColumn("key", _key())
        longest_match = F.max(
            F.struct(F.length("rule").alias("length"), "depth", "rule", "verdict")
        ).alias("fit")
        matches = spill(
            _range_join(probes, rules, key_lengths)
            .groupBy("host", "path")
            .agg(longest_match)
        )
    return unpack_columns(
        skew_join(parsed, matches, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("whole_path"),
        rule=F.col("fit.rule"),
        verdict=F.coalesce("fit.verdict", F.lit(default)),
    )
