from pathlib import Path
from urllib.parse import urlparse

from signalyard.workspace import releasing_spills, spill
from tests.support import assert_rows_equal


def test_bucketed_spill_joins_without_reshuffle_and_is_cleaned_up(spark, as_if_large):
    tables_before = spark.catalog.listTables()
    with releasing_spills(spark):
        bucketed_df = spill(
            spark.range(40, numPartitions=2).selectExpr("id", "id div 10 AS run"),
            bucket_by="run",
        )
        spill_files = [Path(urlparse(uri).path) for uri in bucketed_df.inputFiles()]
        joined_df = bucketed_df.join(
            spark.range(4).selectExpr("id AS run", "-id AS mark"), "run"
        )
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert_rows_equal(
            joined_df, [(row_id // 10, row_id, -(row_id // 10)) for row_id in range(40)]
        )
        assert spill_files and all(path.exists() for path in spill_files)
    assert not any(path.exists() for path in spill_files)
    assert spark.catalog.listTables() == tables_before
