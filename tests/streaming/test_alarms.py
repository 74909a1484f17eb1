"""Test streaming alarms against hand-computed timelines and the batch alarm results. All samples are synthetic."""

import random
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from signalyard.clock import DAY
from signalyard.streaming import live_alarm_transitions, sql, tables
from tests.support import assert_matches_sql, at, rows

UNKNOWN = "INSUFFICIENT_DATA"


def add_samples(data, points, metric="CPUUtilization"):
    return data.add(
        "metric_samples",
        [(metric, address, [], at(second), value) for address, second, value in points],
    )


def test_missing_data_changes_state_over_time_and_late_samples_revise_history(
    spark, data, out
):
    def run_and_get_transitions():
        transitions = rows(
            live_alarm_transitions(spark, data.path, out).orderBy("changed_at")
        )
        return [
            ((time - at(0)).total_seconds(), old_state, new_state)
            for _, time, old_state, new_state in transitions
        ]

    add_samples(data, [("web", 0, 90), ("web", 599, 10), ("web", 599, 90)])
    assert run_and_get_transitions() == [(300, UNKNOWN, "OK")]
    add_samples(data, [("other", 1200, None)], "up")
    assert run_and_get_transitions() == [
        (300, UNKNOWN, "OK"),
        (600, "OK", "ALARM"),
        (900, "ALARM", "OK"),
        (1200, "OK", UNKNOWN),
    ]
    add_samples(data, [("web", 1, 70), ("web", 600, 81)])
    assert run_and_get_transitions() == [
        (300, UNKNOWN, "OK"),
        (900, "OK", "ALARM"),
        (1200, "ALARM", "OK"),
    ]


def test_recovers_from_crash_between_history_and_timer_writes_without_reading_unaffected_days(
    spark, data, out, monkeypatch
):
    live_alarm_transitions(
        spark,
        add_samples(data, [("web", second, 90) for second in (-5 * DAY, 0, 300)]),
        out,
    )
    add_samples(data, [("web", 600, 10), ("db", 1500, 10)])
    original_append = tables.BatchLog.append

    def fail_on_timer_write(log, *args):
        if log.path.endswith("timers"):
            raise OSError("crashed")
        return original_append(log, *args)

    # Temporarily corrupt the earlier day's files so that the job fails if it reads any of them.
    original_contents = {
        file: file.read_bytes() for file in Path(out).glob("*/day*=20156*/**/*.parquet")
    }
    assert {file.relative_to(out).parts[0] for file in original_contents} == {
        "samples",
        "periods",
        "alarm_history",
    }
    for file in original_contents:
        file.write_text("no Parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(tables.BatchLog, "append", fail_on_timer_write)
        live_alarm_transitions(spark, data.path, out)
    live_alarm_transitions(spark, data.path, out)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_matches_sql(
        live_alarm_transitions(spark, data.path, out),
        sql.LIVE_ALARM_TRANSITIONS,
        data.path,
    )
