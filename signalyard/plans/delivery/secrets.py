"""Scan source repositories for committed credentials."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import collect_matching_values
from signalyard.functions.patterns import matches_glob
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir

# Keywords that must not appear in committed files.
BLOCKED_KEYWORDS = (
    "password",
    "secret",
    "api_key",
    "apikey",
    "private_key",
    "auth_token",
    "access_token",
    "secret_key",
    "database_password",
    "todo_remove_before_commit",
)

# Regexes for secrets: key and token assignments (p1 to p3), connection strings with a password (p4 to p6),
# private key headers (p7, p8), AWS access key IDs (p9), and long base64 or hexadecimal literals (p10, p11).
SECRET_PATTERNS = {
    "p1": r"""api_?key\s*[=:]\s*["'][^"'\s]{20,}["']""",
    "p2": r"""secret_?key\s*[=:]\s*["'][^"'\s]{20,}["']""",
    "p3": r"""access_?token\s*[=:]\s*["'][^"'\s]{20,}["']""",
    "p4": r"mysql://[^:\s]+:[^@\s]+@",
    "p5": r"postgresql://[^:\s]+:[^@\s]+@",
    "p6": r"mongodb://[^:\s]+:[^@\s]+@",
    "p7": r"-----BEGIN\s+(RSA\s+)?PRIVATE\s+KEY-----",
    "p8": r"-----BEGIN\s+OPENSSH\s+PRIVATE\s+KEY-----",
    "p9": r"AKIA[0-9A-Z]{16}",
    "p10": r"""["'][A-Za-z0-9+/]{40,}["']""",
    "p11": r"""["'][a-f0-9]{32,}["']""",
}

# File types to scan, and generated files to exclude.
SOURCE_EXTENSIONS = (
    "py js ts java go rb php cpp c h yml yaml json xml env config cfg ini txt md"
)
INCLUDED_PATHS = tuple(f"*.{extension}" for extension in SOURCE_EXTENSIONS.split())
EXCLUDED_PATHS = ("package-lock.json", "*.min.js")


def secret_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keywords: Sequence[str] = BLOCKED_KEYWORDS,
    patterns: Mapping[str, str] = SECRET_PATTERNS,
    include: Sequence[str] = INCLUDED_PATHS,
    exclude: Sequence[str] = EXCLUDED_PATHS,
) -> DataFrame:
    """Scan source files for blocked keywords and secret patterns, ignoring case.

    ``findings`` records the line number and rule name but never the matched text. ``verdicts`` records
    the number of files scanned and the pass/fail result for each repository.
    """
    output_dir = resolve_output_dir(spark, "secret_scan", out_dir)
    rules = {**{keyword: re.escape(keyword) for keyword in keywords}, **patterns}
    matched_rules = collect_matching_values(
        (F.col("line").rlike(f"(?i){regex}"), name) for name, regex in rules.items()
    )
    should_scan = (
        F.isnotnull("body")
        & matches_glob("file_path", include)
        & ~matches_glob("file_path", exclude)
    )
    files = read_table(spark, data_dir, "repo_files")
    violations = (
        files.filter(should_scan)
        .select("*", F.posexplode(F.split("body", "\n")).alias("index", "line"))
        .withColumn("rule_name", F.explode(matched_rules))
        .select(
            "file_id",
            (F.col("index") + 1).alias("line_no"),
            "rule_name",
            "repo",
            "file_path",
        )
    )
    findings = lake.overwrite(violations, f"{output_dir}/findings")
    verdicts = (
        files.groupBy("repo")
        .agg(F.count_if(should_scan).alias("files_checked"))
        .join(
            findings.groupBy("repo").agg(F.count("*").alias("findings")), "repo", "left"
        )
        .fillna({"findings": 0})
        .withColumn("verdict", F.when(F.col("findings") > 0, "FAIL").otherwise("PASS"))
    )
    lake.overwrite(verdicts, f"{output_dir}/verdicts")
    return findings
