"""I/O for raw text, CSV and JSON Lines files, stored in a directory or shipped to the ``file_lines`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.operators.ordered import ordered_scan, position
from signalyard.operators.parsing import CORRUPT_RECORD_COLUMN, CSV_OPTIONS
from signalyard.session import configure
from signalyard.sources import folders
from signalyard.sources.catalog import SCHEMAS, read_table
from signalyard.workspace import materialize


def read_shipped_lines(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the lines of shipped files of the given kinds, in no particular order."""
    return read_table(spark, data_dir, "file_lines").filter(F.col("kind").isin(*kinds))


def parse_unquoted_csv(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split unquoted CSV lines into columns, dropping headers and lines with the wrong field count."""
    fields = F.split("line_text", ",")
    valid_lines = lines.filter(
        (F.col("line_no") > 1) & (F.size(fields) == len(column_names))
    )
    return valid_lines.withColumns(
        {name: fields[index] for index, name in enumerate(column_names)}
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_path``, ``line_no`` and ``line_text``, numbering lines across input splits."""
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered = ordered_scan(
        materialize(lines),
        ["file_path"],
        ["block", "read_order"],
        F.col("block"),
        line_no=position(),
    )
    return numbered.select("file_path", "line_no", "line_text")


def append_new_lines(lines: DataFrame, path: str) -> None:
    """Append a single-column DataFrame to a text log, skipping lines that are already present."""
    spark = lines.sparkSession
    lines = lines.toDF("value")
    if folders.exists(spark, path):
        lines = lines.join(spark.read.text(path), "value", "left_anti")
    lines.write.mode("append").text(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-empty files with path, name, size and modification time, without reading content."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read CSV files that escape quotes by doubling them. Without a ``schema``, inference takes an extra pass."""
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(path, schema=schema, header=header, inferSchema=schema is None)


def read_csv_fields(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read CSV files as string columns, with ``is_complete`` flagging rows that have exactly the expected fields."""
    schema = ", ".join(
        f"`{name}` string" for name in [*column_names, CORRUPT_RECORD_COLUMN]
    )
    return read_csv(spark, path, schema).select(
        *column_names, F.isnull(CORRUPT_RECORD_COLUMN).alias("is_complete")
    )


def export_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema as a single line of JSON that can be loaded with ``StructType.fromJson``."""
    spark.range(1, numPartitions=1).select(F.lit(schema.json())).write.mode(
        "overwrite"
    ).text(path)


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines bucket export with ``doc_key``, ``doc`` (as a string) and ``updated_at``."""
    return configure(spark).read.json(
        path, schema=SCHEMAS["bucket_docs"], mode="FAILFAST"
    )
