"""Views over user documents: nested orders and access-controlled records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import masks
from signalyard.functions.json_values import as_integer, member, to_string_array
from signalyard.functions.numbers import array_sum
from signalyard.operators.joins import skew_join
from signalyard.operators.parsing import (
    variant_array,
    integer,
    parse_json_objects,
    string,
    variant_field,
)
from signalyard.operators.security import AccessPolicy, apply_access_policy
from signalyard.sources.catalog import read_table
from signalyard.sources.documents import DOC_TYPE_FIELDS, read_documents
from signalyard.workspace import spill

USER_POLICY = AccessPolicy(
    tenant_column="tenant",
    administrators=("admin",),
    masks={
        "name": masks.constant_mask(masks.MASKED_TEXT),
        "email": masks.email(),
        "phone": masks.partial_mask(1, "xxxxxx"),
        "age": masks.constant_mask(masks.MASKED_NUMBER),
        "updated_on": masks.constant_mask(masks.MASKED_DATE),
        "skill_count": masks.random_integer_mask(1, 12, row_key="doc_key"),
    },
    grants={"street": ("alder", "birch")},
    denials={"street": ("birch",)},
)


def user_orders_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with an array of their referenced orders and a count of unmatched order keys."""
    units = array_sum(
        F.transform("lines", lambda line: as_integer(member(line, "qty")))
    )
    string_fields = {
        **DOC_TYPE_FIELDS,
        "status": string("status"),
        "name": string("name"),
        "city": string("address", "city"),
    }
    array_fields = {
        "lines": variant_array("lines"),
        "order_ids": variant_field("order_ids"),
    }
    parsed_docs = spill(
        parse_json_objects(
            read_table(spark, data_dir, "bucket_docs"),
            "doc",
            string_fields | array_fields,
        )
        .filter(F.col("doc_type").isin("user", "order"))
        .withColumns(
            {
                "units": F.coalesce(units, F.lit(0)),
                "order_keys": F.array_distinct(to_string_array("order_ids")),
            }
        )
        .select("doc_key", *string_fields, "units", "order_keys")
    )
    orders = parsed_docs.filter(F.col("doc_type") == "order").select(
        F.col("doc_key").alias("order_key"), "status", "units"
    )
    users = parsed_docs.filter(F.col("doc_type") == "user")
    order_refs = users.select(
        "doc_key", "name", "city", F.explode_outer("order_keys").alias("order_key")
    )
    matched_order = F.when(F.isnotnull("units"), F.struct(*orders.columns))
    # Each collect_list group is bounded by the number of order keys in that user's document.
    return (
        skew_join(order_refs, orders, ["order_key"], "left")
        .groupBy("doc_key", "name", "city")
        .agg(
            F.sort_array(F.collect_list(matched_order)).alias("user_orders"),
            (F.count("order_key") - F.count("units")).cast("int").alias("unknown_keys"),
        )
    )


def secured_user_view(
    spark: SparkSession,
    data_dir: str,
    *,
    viewers: Sequence[str] = ("admin", "alder", "birch"),
    policy: AccessPolicy = USER_POLICY,
) -> DataFrame:
    """Return user records filtered and masked for each viewer by ``policy``. Stored documents remain unmasked."""
    output_fields = {
        "name": string("name"),
        "email": string("email"),
        "phone": string("phone"),
        "age": integer("age"),
        "street": string("address", "street"),
    }
    fields = {
        **output_fields,
        "tenant": string("tenant"),
        "skills": variant_array("skills"),
    }
    users = read_documents(spark, data_dir, "user", fields).select(
        "doc_key",
        *output_fields,
        F.to_date("updated_at").alias("updated_on"),
        F.array_size("skills").alias("skill_count"),
        "tenant",
    )
    return apply_access_policy(users, policy, viewers).drop("tenant")
