"""Attribution of proxy client IP addresses to network owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.networks import (
    find_malformed_ranges,
    with_longest_prefix_match,
)
from signalyard.sources import lake
from signalyard.sources.access_logs import read_access_lines
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir, spill


def client_network_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ranges_dir: str | None = None,
    default_owner: int | None = None,
) -> DataFrame:
    """Count requests per client and attribute each client to a network owner by longest prefix match.

    The ``network_ranges`` table is read from ``ranges_dir`` (default: ``data_dir``) and may be of any size. Unmatched
    clients get a null network and ``default_owner``. Malformed ranges are written to ``rejected_ranges``.
    """
    output_dir = resolve_output_dir(spark, "client_network_attribution", out_dir)
    ranges = read_table(spark, ranges_dir or data_dir, "network_ranges")
    lake.overwrite(find_malformed_ranges(ranges), f"{output_dir}/rejected_ranges")
    requests = read_access_lines(spark, data_dir).filter("is_request")
    clients = spill(requests.groupBy("remote_addr").agg(F.count("*").alias("requests")))
    attributed = with_longest_prefix_match(
        clients, "remote_addr", ranges, [F.asc_nulls_last("precedence")]
    )
    owner_id = F.when(F.isnull("network"), default_owner).otherwise(F.col("owner_id"))
    return attributed.select(
        "remote_addr", "requests", "network", owner_id.alias("owner_id")
    )
