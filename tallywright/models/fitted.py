"""Output container and helpers shared by all models."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywright.functions.literals import LiteralValue, array, literal
from tallywright.session import run_in_parallel
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.scratch import write_and_read_back


@dataclass(frozen=True)
class ModelOutput:
    """A model's predictions (``result``) and its parameter and metric tables (``details``), keyed by table name."""

    result: DataFrame
    details: Mapping[str, DataFrame]

    def publish(self, output_dir: str) -> DataFrame:
        """Write the result and detail tables as a single release, and return the persisted result."""
        spark = self.result.sparkSession
        releases = ReleaseLog(spark, output_dir)
        run = releases.new_run()
        tables = {"result": self.result, **self.details}
        persisted = run_in_parallel(
            spark,
            lambda name: write_and_read_back(tables[name], f"{run}/{name}"),
            tables,
        )
        releases.publish({name: f"{run}/{name}" for name in tables})
        return persisted[0]


def build_weighted_sum_expr(weights: Mapping[str, float]) -> str:
    """Build a SQL expression that applies a linear model, given a mapping of column to weight."""
    return " + ".join(
        f"{literal(weight)} * {column}" for column, weight in weights.items()
    )


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Iterable[LiteralValue]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of model parameters."""
    rows_expr = array(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT inline(CAST({rows_expr} AS ARRAY<STRUCT<{schema}>>))")
