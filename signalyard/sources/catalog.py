"""Schemas and readers for the input tables, each stored as ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.operators.sizing import read_with_split_size
from signalyard.session import configure

SCHEMAS = {
    # Events from the central log service. Rows with the same event_id are redeliveries.
    "log_events": """
        event_id bigint, log_group string, log_stream string, ts timestamp, ingest_ts timestamp,
        message string""",
    # Scraped metric samples, which may be null, NaN, late or duplicated.
    "metric_samples": """
        metric string, address string, label_set map<string,string>, ts timestamp, reading double""",
    # Same as metric_samples, but from the scraper that monitors brokers, CI controllers and capacity.
    "platform_samples": """
        metric string, address string, label_set map<string,string>, ts timestamp, reading double""",
    # Shipped text files, one row per line, unordered. The kind column identifies the file type.
    "file_lines": """
        file_path string, line_no bigint, kind string, host string, read_at timestamp, line_text string""",
    # A dump of the message broker's topics. A null payload is a tombstone.
    "topic_records": """
        topic string, partition_id int, record_offset bigint, record_key string, payload string,
        ts timestamp""",
    # A document bucket, with one row per key. Most documents are JSON objects.
    "bucket_docs": "doc_key string, doc string, updated_at timestamp",
    # Files from source repositories. Binary files have no body.
    "repo_files": "file_id bigint, repo string, file_path string, body string",
    # Poll responses from CI controllers. An array is null if its request failed.
    "ci_polls": """
        poll_id bigint, controller string, polled_at timestamp,
        queue_items array<struct<task: string, in_queue_since: bigint>>,
        computers array<struct<node_name: string, num_executors: int, offline: boolean,
                               executors: array<struct<current_executable: string>>>>,
        jobs array<struct<job_name: string, building: boolean, duration_ms: bigint,
                          estimated_ms: bigint, outcome: string>>""",
    # Longer poll histories that fetch only a controller's computers (build nodes).
    "executor_polls": """
        poll_id bigint, controller string, polled_at timestamp,
        computers array<struct<node_name: string, num_executors: int, offline: boolean,
                               executors: array<struct<current_executable: string>>>>""",
    # All warehouse dimensions, with one row per member version (SCD Type 2). end_date is exclusive.
    "dim_members": """
        member_key bigint, dim_name string, source_key bigint, member_name string, category string,
        list_price decimal(12,2), start_date date, end_date date, is_active boolean""",
    # Staged changes to dimension members. Rows with the same change_id are duplicates.
    "stage_members": """
        change_id bigint, dim_name string, source_key bigint, member_name string, category string,
        list_price decimal(12,2), changed_at timestamp""",
    # Staged order lines. A restaged or corrected line gets a new stage_id.
    "stage_orders": """
        stage_id bigint, order_number bigint, line_item int, order_date date, cust_no bigint,
        product_id bigint, store_id bigint, tenant string, channel string, quantity int,
        unit_price decimal(12,2), discount decimal(12,2), tax decimal(12,2), amount decimal(12,2),
        modified_at timestamp, loaded_at timestamp""",
    # Applicant features for the risk model.
    "feature_rows": """
        row_id bigint, f1 double, f2 double, f3 double, weight double, height double, age int,
        income double, credit_score int, description string, price_history array<double>, label int""",
    # Cloud billing line items. Rows with the same line_id are duplicates, and credits are negative.
    "cost_lines": """
        line_id bigint, account string, usage_date date, cluster_tag string, instance_type string,
        usage_type string, capacity_type string, core_hours double, hourly_rate double,
        billed decimal(14,4)""",
    # Text corpus for search and classification, with labels, embeddings, benchmark questions and chat history.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    # Word lists for enrichment: lexicons (sentiment polarity), gazetteers (entities) and glossaries (translations).
    "word_lists": """
        term string, list_name string, lang string, polarity double, entity_id bigint, kind string,
        entity_name string, prior_weight double, translation string""",
    # Regular expressions to match against all logs.
    "watchlist": "pattern string, severity string",
    # CIDR ranges such as 10.8.4.0/22, which may be nested. For identical ranges, the lowest precedence value wins.
    "network_ranges": "network string, owner_id bigint, precedence bigint",
    # Firewall lookup tables: IP ranges by region, and regular expressions for blocked query strings.
    "client_regions": "network string, region string",
    "deny_rules": "pattern string",
    # Crawled web pages.
    "pages": "page_id bigint, url string, html string",
    # The subset of the sales snowflake schema used by the reports.
    "lineitem": """
        l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double,
        l_discount double, l_shipdate timestamp""",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Input split size (on-disk bytes per task) for tables that expand roughly 50x in memory.
SPLIT_BYTES = dict.fromkeys(("metric_samples", "platform_samples"), 8 * 2**20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. The table may be a single file or a directory of files."""

    def read(session: SparkSession) -> DataFrame:
        return (
            configure(session)
            .read.schema(SCHEMAS[name])
            .parquet(f"{data_dir}/{name}.parquet")
        )

    return (
        read_with_split_size(spark, read, SPLIT_BYTES[name])
        if name in SPLIT_BYTES
        else read(spark)
    )


def stream_files(
    spark: SparkSession,
    glob: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that match ``glob`` or are in matching directories, oldest first."""
    # By default, Spark would skip a newly copied file whose modification time is over a week old.
    reader = configure(spark).readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(glob)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None,
    bytes_per_batch: int | None,
) -> DataFrame:
    """Stream an append-only table: existing files first, then new files as they arrive."""
    # The braces make the path a glob, which is the only way a file stream source accepts a single file.
    return stream_files(
        spark,
        f"{data_dir}/{{{name}.parquet}}",
        SCHEMAS[name],
        files_per_batch,
        bytes_per_batch,
    )
