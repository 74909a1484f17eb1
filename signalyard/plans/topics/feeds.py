"""Jobs that consume the sign-up request and email result topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.functions.columns import first_matching_label
from signalyard.functions.patterns import is_full_match
from signalyard.functions.text import is_blank, lower
from signalyard.functions.times import age_in_years, parse_iso_date, add_seconds
from signalyard.operators.parsing import (
    boolean,
    integer,
    parse_json_objects,
    string,
    with_json_fields,
)
from signalyard.sources import lake
from signalyard.sources.topics import (
    EMAIL_RESULTS,
    POSITION_COLUMNS,
    SIGNUPS,
    read_topic,
)
from signalyard.workspace import materialize, resolve_output_dir

# Sign-up validation rules. The minimum age uses 365-day years.
USERNAME_PATTERN = r"[a-zA-Z0-9]{3,20}"
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
MINIMUM_AGE_DAYS = 13 * 365

SIGNUP_FIELDS = {name: string(name) for name in ("username", "email", "birth_date")}
ATTEMPT_FIELDS = {
    "message_id": string("id"),
    "success": boolean("success"),
    "retries": integer("retries"),
    "priority": integer("priority"),
    "duration_ms": integer("duration_ms"),
}


def signup_validation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Append valid sign-ups to ``users`` and invalid ones to ``rejected`` with their first validation error.

    User ids are derived from the record's partition and offset, so reruns and task retries create no duplicates.
    """
    now = now or clock.now()
    out = resolve_output_dir(spark, "signup_validation_job", out_dir)
    error_conditions = {
        "malformed": ~F.col("is_json"),
        "empty_field": is_blank("username") | is_blank("email"),
        "birth_date_required": F.isnull("birth_date"),
        "invalid_username": ~is_full_match("username", USERNAME_PATTERN),
        "invalid_email": ~is_full_match("email", EMAIL_PATTERN),
        "underage": F.datediff(F.lit(now.date()), "birth_date") < MINIMUM_AGE_DAYS,
    }
    records = (
        read_topic(spark, data_dir, SIGNUPS)
        .select(*POSITION_COLUMNS, "payload")
        .distinct()
    )
    requests = materialize(
        with_json_fields(records, "payload", SIGNUP_FIELDS)
        .withColumn("birth_date", parse_iso_date("birth_date"))
        .withColumn("error", first_matching_label(error_conditions))
    )
    users = requests.filter(F.isnull("error")).select(
        F.sha2(F.concat_ws(":", F.lit(SIGNUPS), *POSITION_COLUMNS), 256).alias(
            "user_id"
        ),
        *POSITION_COLUMNS,
        "username",
        lower("email").alias("email"),
        "birth_date",
        F.lit(now).alias("created_at"),
        F.lit(now).alias("updated_at"),
    )
    rejected = requests.filter(F.isnotnull("error")).select(
        *POSITION_COLUMNS, "payload", "error"
    )
    return (
        lake.append_new_rows(users, f"{out}/users", POSITION_COLUMNS)
        .unionByName(
            lake.append_new_rows(rejected, f"{out}/rejected", POSITION_COLUMNS),
            allowMissingColumns=True,
        )
        .select(
            *POSITION_COLUMNS,
            "error",
            "username",
            "email",
            age_in_years("birth_date", now.date()).alias("age"),
        )
    )


def email_retry_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_retries: int = 3,
    lowest_priority: int = 3,
) -> DataFrame:
    """Decide for each failed delivery whether to give up or to retry later at a lower priority.

    The backoff in seconds is the retry number squared. Retries are written to ``retry_queue``, partitioned
    by priority, and the counts and mean duration of all attempts to ``totals``.
    """
    out = resolve_output_dir(spark, "email_retry_job", out_dir)
    attempts = materialize(
        parse_json_objects(
            read_topic(spark, data_dir, EMAIL_RESULTS), "payload", ATTEMPT_FIELDS
        )
        .dropna(subset=["success", "retries", "priority"])
        .select(*POSITION_COLUMNS, "ts", *ATTEMPT_FIELDS)
        .distinct()
    )
    totals = attempts.agg(
        F.count_if("success").alias("sent"),
        F.count_if(~F.col("success")).alias("failed"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )
    lake.overwrite(totals, f"{out}/totals")

    can_retry = F.col("retries") < max_retries
    priority = F.col("priority")
    next_retries = F.when(can_retry, F.col("retries") + 1)
    next_priority = F.when(priority < lowest_priority, priority + 1).otherwise(priority)
    decisions = attempts.filter(~F.col("success")).select(
        *POSITION_COLUMNS,
        "message_id",
        F.when(can_retry, "retry").otherwise("give_up").alias("action"),
        next_retries.try_cast("int").alias("next_retries"),
        F.when(can_retry, next_priority.try_cast("int")).alias("next_priority"),
        add_seconds("ts", next_retries * next_retries).alias("due_at"),
    )
    lake.overwrite(
        decisions.filter(F.col("action") == "retry"),
        f"{out}/retry_queue",
        ["next_priority"],
    )
    return decisions
