"""Schema validation report on whether a delivery has the tables and columns that builds require."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywright.functions.literals import literal, literal_array
from tallywright.operators.frames import project, stack, summarize
from tallywright.session import run_in_parallel
from tallywright.sources.raw import MissingSourceError, RawTables
from tallywright.sources.schemas import SOURCES


def build_schema_report(
    spark: SparkSession, input_dir: str, null_check_cols: Mapping[str, str]
) -> DataFrame:
    """Run the builds' schema validation on a Parquet delivery and return one row per table in ``null_check_cols``.

    The status is ``ok``, ``missing_table``, or ``missing_column`` if any of the table's files lacks a required column.
    Extra columns are reported but allowed. The delivery is ``accepted`` only if every table is ok. In that case the
    report includes each table's row count and the null count of its given column, which may be present but empty.
    """
    raw, missing = RawTables.from_parquet(spark, input_dir), {}
    try:
        raw.require(null_check_cols)
    except MissingSourceError as error:
        missing = error.missing

    def build_table_report(table: str) -> DataFrame:
        status = (
            "ok"
            if table not in missing
            else "missing_column" if missing[table] else "missing_table"
        )
        extra_cols = []
        if status != "missing_table":
            actual_cols = spark.read.parquet(
                f"{input_dir}/{table}.parquet", mergeSchema=True
            ).columns
            extra_cols = sorted(
                column
                for column in actual_cols
                if column.lower() not in SOURCES[table].columns
            )
        if missing:
            counts_df = spark.sql(
                "SELECT bigint(NULL) AS n_rows, bigint(NULL) AS n_nulls"
            )
        else:
            counts_df = summarize(
                raw[table],
                n_rows="count(*)",
                n_nulls=f"count_if({null_check_cols[table]} IS NULL)",
            )
        return project(
            counts_df,
            table_name=literal(table),
            status=literal(status),
            missing_columns=f"CAST({literal_array(missing.get(table, []))} AS ARRAY<STRING>)",
            extra_columns=f"CAST({literal_array(extra_cols)} AS ARRAY<STRING>)",
            accepted=literal(not missing),
            row_count="n_rows",
            null_count="n_nulls",
        )

    return stack(run_in_parallel(spark, build_table_report, null_check_cols))
