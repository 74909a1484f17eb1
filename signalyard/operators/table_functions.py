"""SQL table-valued functions: stored queries with typed parameters.

Spark inlines these functions and decorrelates a per-row call, ``LATERAL f(t.x)``, into a single join. The query
therefore runs once regardless of the number of input rows, with no Python involved.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableFunction:
    """A SQL table function defined by ``query``. Its ``parameters`` and output ``columns`` are DDL strings."""

    name: str
    parameters: str
    columns: str
    query: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} cannot name a function")

    def register(self, spark: SparkSession) -> None:
        """Register the function in this session, replacing any temporary function with the same name."""
        signature = f"{self.name}({self.parameters}) RETURNS TABLE({self.columns})"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {self.query}"
        )

    def call(self, spark: SparkSession, **arguments: Any) -> DataFrame:
        """Call the function with constant arguments, which are bound as parameters and never interpolated into SQL."""
        named_args = ", ".join(f"`{name}` => :{name}" for name in arguments)
        return spark.sql(f"SELECT * FROM {self.name}({named_args})", args=arguments)

    def apply(
        self, df: DataFrame, *arguments: str, keep_unmatched: bool = False
    ) -> DataFrame:
        """Lateral join ``df`` with the function. The ``arguments`` are SQL expressions over the columns of ``df``.

        With ``keep_unmatched``, use a left join so that rows with no function output are kept, with nulls.
        """
        call_sql = f"{self.name}({', '.join(arguments)})".replace("{", "{{").replace(
            "}", "}}"
        )
        join_type = "LEFT JOIN" if keep_unmatched else "JOIN"
        return df.sparkSession.sql(
            f"SELECT * FROM {{rows}} {join_type} LATERAL {call_sql}", rows=df
        )
