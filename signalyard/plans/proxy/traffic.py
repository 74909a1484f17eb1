"""Access log ingestion, and dry runs of rate limits and firewall rules against the logged traffic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import any_of, is_true
from signalyard.functions.network import longest_prefix_label
from signalyard.functions.patterns import is_full_match
from signalyard.functions.text import substring_after
from signalyard.operators.joins import skew_join
from signalyard.operators.networks import with_longest_prefix_match
from signalyard.operators.pattern_index import PatternIndex
from signalyard.operators.rate_limit import audit_rate_limit
from signalyard.sources import lake
from signalyard.sources.access_logs import read_access_lines
from signalyard.sources.catalog import read_table
from signalyard.workspace import cached, resolve_output_dir, spill

# User agents classified as mobile.
MOBILE_AGENT_PATTERN = "(?i)mobile|android|iphone"

# Maps client CIDR ranges to regions.
REGIONS = {
    "192.0.2.0/24": "eu-west",
    "198.51.100.0/24": "ap-south",
    "10.0.0.0/8": "internal",
    "10.8.0.0/16": "vpn",
}

# Regexes for query strings that the firewall denies.
DENY_RULES = ("(?is)select.*from",)


def access_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse JSON and combined-format access logs into ``requests``, a typed table partitioned by UTC day.

    A rerun overwrites the partitions it covers. Malformed lines are written to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, "access_log_ingest", out_dir)
    line_keys = ["file_path", "line_no"]
    is_malformed = F.isnotnull("line_text")
    request_parts = F.when(
        is_full_match("request", "[^ ]+ [^ ]+ [^ ]+"), F.split("request", " ")
    )
    parsed = read_access_lines(spark, data_dir).select(
        *line_keys,
        F.when(~F.col("is_request"), F.col("line_text")).alias("line_text"),
        "ts",
        "remote_addr",
        request_parts[0].alias("method"),
        F.substring_index(request_parts[1], "?", 1).alias("url_path"),
        substring_after(request_parts[1], "?").alias("query"),
        F.col("status").try_cast("int"),
        "bytes_sent",
        "request_time",
        "upstream_addr",
        "user_agent",
        is_true(F.col("user_agent").rlike(MOBILE_AGENT_PATTERN)).alias("is_mobile"),
        F.to_date("ts").alias("request_day"),
    )
    with cached(parsed):
        lake.append_new_rows(
            parsed.filter(is_malformed).select(*line_keys, "line_text"),
            f"{output_dir}/quarantine",
            line_keys,
        )
        requests = parsed.filter(~is_malformed).drop("line_text")
        return lake.overwrite_partitions(
            requests, f"{output_dir}/requests", ["request_day"]
        ).drop("request_day")


def rate_limit_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: int = 10,
    burst: int = 20,
    exempt_paths: Sequence[str] = ("/api/public/",),
) -> DataFrame:
    """Find the clients whose requests each proxy would reject under a rate limit."""
    is_exempt = is_true(
        any_of(F.col("target").startswith(path) for path in exempt_paths)
    )
    non_exempt_requests = read_access_lines(spark, data_dir).filter(
        F.col("is_request") & ~is_exempt
    )
    return audit_rate_limit(non_exempt_requests, ["host", "remote_addr"], rate, burst)


def _count_denied_requests(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count requests per day, client and query string, with the number matching any rule as ``denied``."""
    request_counts = spill(
        requests.groupBy(*requests.columns).agg(F.count("*").alias("requests"))
    )
    queries = (
        request_counts.select("query")
        .dropna()
        .distinct()
        .select(F.md5("query").alias("digest"), "query")
    )
    matches = PatternIndex.build(rules, queries, "query").matches(
        queries, ["digest"], "query"
    )
    denied_digests = matches.select("digest", F.lit(True).alias("is_denied")).distinct()
    flagged = skew_join(
        request_counts.withColumn("digest", F.md5("query")),
        denied_digests,
        ["digest"],
        "left",
    )
    return flagged.withColumn(
        "denied", F.when(F.col("is_denied"), F.col("requests")).otherwise(0)
    )


def edge_traffic_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Mapping[str, str] = REGIONS,
    default_region: str = "us-east",
    deny_rules: Sequence[str] = DENY_RULES,
    rules_dir: str | None = None,
) -> DataFrame:
    """Count requests, clients and firewall denials per day and client region.

    If ``rules_dir`` is set, its ``client_regions`` and ``deny_rules`` tables replace the ``regions`` and ``deny_rules``
    arguments. The tables may be of any size, and each distinct address and query string is matched against them once.
    """
    lines = read_access_lines(spark, data_dir).filter("is_request")
    client_keys = ["request_day", "remote_addr"]
    requests = lines.select(
        F.to_date("ts"), "remote_addr", substring_after("target", "?")
    ).toDF(*client_keys, "query")
    sum_exprs = F.sum("requests").alias("requests"), F.sum("denied").alias("denied")
    if rules_dir:
        request_counts = _count_denied_requests(
            requests, read_table(spark, rules_dir, "deny_rules")
        )
        clients = spill(request_counts.groupBy(*client_keys).agg(*sum_exprs))
        with_region = with_longest_prefix_match(
            clients, "remote_addr", read_table(spark, rules_dir, "client_regions")
        )
        with_region = with_region.fillna({"region": default_region})
    else:
        is_denied = any_of(F.col("query").rlike(rule) for rule in deny_rules)
        clients = requests.groupBy(*client_keys).agg(
            F.count("*").alias("requests"), F.count_if(is_denied).alias("denied")
        )
        with_region = clients.withColumn(
            "region", longest_prefix_label("remote_addr", regions, default_region)
        )
    return with_region.groupBy("request_day", "region").agg(
        *sum_exprs, F.count("*").alias("client_count")
    )
