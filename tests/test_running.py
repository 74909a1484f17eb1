"""Test the CLI, shared directory resolution and session configuration."""

from types import SimpleNamespace

import pytest

from signalyard import configure, workspace
from signalyard.__main__ import main
from signalyard.jobs import get_all_jobs
from tests.support import stored


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_cli_runs_job(spark, data, out):
    # The access key IDs are synthetic.
    data.add_lines(
        "access_keys",
        [
            "User,KeyId,Status,CreateDate",
            "kim,k1,Active,2025-01-01",
            "lee,k2,Active,2025-01-02",
        ],
    )
    main(
        [
            "run",
            "stale_access_keys",
            data.path,
            "today=2025-01-11",
            "rotate_after_days=10",
            "--save",
            out,
        ]
    )
    assert stored(spark, out, "key_id", "urgency") == [("k1", "Due today")]


def make_fake_cluster_session(settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_output_dir_is_under_cluster_checkpoint_dir():
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "s3a://bucket/shared/"}
    )
    assert workspace.resolve_output_dir(session, "job").startswith(
        "s3a://bucket/shared/job-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_cluster_session({}))


def test_configure_sets_session_time_zone_to_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert configure(session).conf.get("spark.sql.session.timeZone") == "UTC"
