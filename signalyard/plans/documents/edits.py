"""Upserts and bulk edits of stored documents. Each write creates a full snapshot of the ``bucket`` table."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.functions.columns import collect_matching_values
from signalyard.functions.json_values import (
    as_integer,
    as_list,
    as_string,
    replace_json_fields,
)
from signalyard.operators import dml
from signalyard.operators.parsing import (
    with_pushdown_barrier,
    variant_array,
    integer,
    parse_json_members,
    with_json_fields,
)
from signalyard.operators.ranking import latest_per_key
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.sources.documents import DOC_TYPE_FIELDS
from signalyard.sources.files import read_document_files
from signalyard.sources.topics import DOC_WRITES, read_topic
from signalyard.workspace import resolve_output_dir


def apply_writes(bucket: DataFrame, records: DataFrame, revision: int) -> DataFrame:
    """Merge full-document upserts and deletes into the bucket, applying only the latest write per key.

    Inserted documents and documents whose text changes are stamped with the write's timestamp and ``revision``.
    """
    writes = records.withColumnRenamed("record_key", "doc_key").filter(
        F.isnotnull("doc_key")
    )
    latest_writes = latest_per_key(
        writes, ["doc_key"], ["record_offset", "partition_id"]
    ).select("doc_key", "payload", "ts")
    unaffected, affected = dml.split_unaffected_rows(bucket, writes, ["doc_key"])
    merged = affected.join(latest_writes, "doc_key", "full")
    remaining = dml.delete(merged, F.isnotnull("ts") & F.isnull("payload"))
    assignments = {
        "doc": F.col("payload"),
        "updated_at": F.col("ts"),
        "revision": F.lit(revision),
        "first_revision": F.coalesce("first_revision", F.lit(revision)),
    }
    is_changed = F.isnotnull("payload") & ~F.col("payload").eqNullSafe(F.col("doc"))
    return dml.insert(
        unaffected,
        dml.update(remaining, is_changed, assignments).select(*bucket.columns),
    )


def document_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, export_dir: str
) -> DataFrame:
    """Apply the document writes topic to the bucket and return each document with its change type for this run.

    The first run bootstraps from the JSON files in ``export_dir``; later runs read the stored bucket.
    """
    table = lake.SnapshotTable(
        spark, f"{resolve_output_dir(spark, 'document_upsert_job', out_dir)}/bucket"
    )
    exported_docs = read_document_files(spark, export_dir).withColumns(
        {"revision": F.lit(0), "first_revision": F.lit(0)}
    )
    revision = table.version + 1
    bucket = table.write(
        apply_writes(
            table.read_or(exported_docs),
            read_topic(spark, data_dir, DOC_WRITES),
            revision,
        )
    )
    change_type = (
        F.when(F.col("first_revision") == revision, "inserted")
        .when(F.col("revision") == revision, "replaced")
        .otherwise("unchanged")
    )
    return bucket.select("doc_key", "doc", change_type.alias("change"), "updated_at")


def edit_users(
    bucket: DataFrame, role: str, skill: str, max_age: int, now: datetime
) -> DataFrame:
    """Increment user ages, append ``skill`` for users with ``role``, and delete users whose new age exceeds ``max_age``.

    Returns the full bucket with a ``changed`` flag. All other fields and documents are preserved verbatim.
    """
    fields = {
        **DOC_TYPE_FIELDS,
        "age": integer("age"),
        "roles": variant_array("roles"),
        "skills": variant_array("skills"),
    }
    is_user = F.col("doc_type") == "user"
    remaining = dml.delete(
        with_json_fields(bucket, "doc", fields), is_user & (F.col("age") >= max_age)
    )
    has_role = F.array_contains(F.transform("roles", as_string), role)
    new_values = {
        "age": (F.col("age") + 1).cast("string"),
        "skills": F.when(
            has_role,
            F.to_json(F.array_append("skills", F.parse_json(F.lit(json.dumps(skill))))),
        ),
    }
    edits = collect_matching_values(
        (is_user & value.isNotNull(), F.struct(F.lit(name), value))
        for name, value in new_values.items()
    )
    is_changed = F.size("edits") > 0
    # Send only the changed documents to the Python UDF.
    edited_doc = replace_json_fields(F.when(is_changed, F.col("doc")), "edits")
    return dml.update(
        with_pushdown_barrier(remaining, edits=F.map_from_entries(edits)),
        is_changed,
        {"doc": edited_doc, "updated_at": F.lit(now)},
    ).select("doc_key", "doc", "updated_at", is_changed.alias("changed"))


def document_bulk_edit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    role: str = "developer",
    skill: str = "Python",
    max_age: int = 60,
    run_id: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Bulk edit the stored bucket, initialised from ``bucket_docs``, and return the remaining users.

    See :func:`edit_users` for the edits. Each ``run_id`` is applied only once, so retries are idempotent.
    It is derived from the edit parameters by default; pass a new ``run_id`` to apply the same edits again.
    """
    now = now or clock.now()
    table = lake.SnapshotTable(
        spark, f"{resolve_output_dir(spark, 'document_bulk_edit', out_dir)}/bucket"
    )
    run_id = run_id or json.dumps([role, skill, max_age])
    if (
        table.version
        and not table.read_all_versions().filter(F.col("run_id") == run_id).isEmpty()
    ):
        bucket = table.read()
    else:
        current_docs = table.read_or(read_table(spark, data_dir, "bucket_docs")).select(
            "doc_key", "doc", "updated_at"
        )
        bucket = table.write(
            edit_users(current_docs, role, skill, max_age, now).withColumn(
                "run_id", F.lit(run_id)
            )
        )
    members = F.col("members")
    skills = F.transform(as_list(members["skills"]), as_string)
    return (
        parse_json_members(bucket, "doc")
        .filter(as_string(members["type"]) == "user")
        .select(
            "doc_key",
            as_integer(members["age"]).alias("age"),
            F.when(F.forall(skills, F.isnotnull), skills).alias("skills"),
            F.size(members).alias("field_count"),
            "changed",
        )
    )
