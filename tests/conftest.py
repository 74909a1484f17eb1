import os
from datetime import datetime, timezone
from pathlib import Path

import pytest

from signalyard import build_session, clock
from signalyard.operators import sizing

pytest.register_assert_rewrite("tests.support")

# Freeze the clock at the end of the sample data's time range.
clock.set_fixed_time(datetime(2025, 3, 15, tzinfo=timezone.utc))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which finish faster with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={scratch_dir}"
        ),
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables, at a scale factor where every job produces output."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data(spark, tmp_path):
    """Return an empty data directory for the test to populate."""
    from tests.support import DataFolder

    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Override the size thresholds to force operators to use their large-input plans."""
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr("signalyard.operators.joins.SAMPLE_FRACTION", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_megabytes(monkeypatch):
    """Return a function that mocks the source table size in MiB, from which operators derive their task count."""
    return lambda size_mib: monkeypatch.setattr(
        sizing, "table_bytes", lambda _: size_mib * 2**20, raising=False
    )
