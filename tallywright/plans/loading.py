"""Atomically load directories of CSV files into warehouse tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallywright.diagnosis.surveillance import read_responses
from tallywright.functions.literals import array, literal, named_struct
from tallywright.functions.parsing import flag, integer, rate
from tallywright.operators.frames import project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.quality.extracts import aggregate_per_column
from tallywright.retail.staging import SYSTEM_CODES, store_dimension
from tallywright.session import run_in_parallel
from tallywright.sources.csv_files import (
    LOAD_ORDER,
    InvalidExtractError,
    normalize_name,
    read_extract,
)
from tallywright.sources.files import Folder
from tallywright.sources.raw import RawTables
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.schemas import NESTED_LISTS, ColumnParser
from tallywright.sources.scratch import write_and_read_back

log = logging.getLogger(__name__)

LOAD_TIME_COLUMN = "_load_ts"
REFERENCE = "reference"


def load_extracts(
    spark: SparkSession, domain: str, input_dir: str, warehouse: str
) -> dict[str, DataFrame]:
    """Load each CSV extract in a directory, replacing the domain's matching raw table, and return the new tables.

    Each ``*.csv`` becomes a table of the same name with string columns plus ``_load_ts``. Order-sensitive tables,
    such as the price book, also get ``_load_order``. The tables are published atomically under
    ``<warehouse>/raw/<domain>``, so one invalid file leaves all existing tables unchanged.
    """
    input_folder = Folder(spark, input_dir)
    file_names = input_folder.names("*.[cC][sS][vV]")
    files_by_table = {normalize_name(name[: -len(".csv")]): name for name in file_names}
    if not files_by_table:
        raise InvalidExtractError(f"{input_dir} holds no CSV extracts")
    if len(files_by_table) < len(file_names):
        raise InvalidExtractError(
            f"Several extracts in {input_dir} would load into the same table: {file_names}"
        )

    release_log = ReleaseLog(spark, f"{warehouse}/raw/{normalize_name(domain)}")
    run_dir = release_log.new_run()
    locations = {table: f"{run_dir}/raw_{table}" for table in files_by_table}
    loaded_at = lit(datetime.now(timezone.utc))

    def add_load_timestamp(df: DataFrame) -> DataFrame:
        return df.select("*", loaded_at.alias(LOAD_TIME_COLUMN))

    def load_table(table: str) -> DataFrame:
        return read_extract(
            spark,
            input_folder,
            files_by_table[table],
            table in NESTED_LISTS,
            locations[table],
            add_load_timestamp,
        )

    tables = dict(
        zip(
            files_by_table,
            run_in_parallel(spark, load_table, files_by_table),
            strict=True,
        )
    )
    previous_release = release_log.current()
    release_log.publish(
        {**previous_release["tables"], **locations},
        succeeding=previous_release,
        source=str(input_dir),
    )
    return tables


def build_load_report(domain: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each source column of the loaded tables with row, null, empty-string and character counts."""

    def build_metric_exprs(position: int, column: str) -> dict[str, str]:
        return {
            "position": str(position),
            "row_count": "count(*)",
            "null_count": f"count_if(`{column}` IS NULL)",
            "empty_count": f"count_if(`{column}` = '')",
            "char_count": f"coalesce(sum(length(`{column}`)), 0)",
        }

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        source_cols = [
            column
            for column in df.columns
            if column not in (LOAD_TIME_COLUMN, LOAD_ORDER)
        ]
        return aggregate_per_column(
            df,
            table,
            {
                column: build_metric_exprs(position, column)
                for position, column in enumerate(source_cols, 1)
            },
        )

    report_df = stack(profile_table(table, df) for table, df in tables.items())
    return report_df.selectExpr(f"{literal(domain)} AS domain", "*")


def open_input(
    spark: SparkSession, input_dir: str, domains: Sequence[str], warehouse: str
) -> RawTables:
    """Return the raw tables for the given domains from any of three input layouts.

    * A directory of ``<table>.parquet`` datasets is read directly.
    * A warehouse populated by :func:`load_extracts` and :func:`load_reference_tables` is also read directly.
    * Otherwise the input must have a directory of CSV extracts per domain, and optionally a ``reference``
      directory of manually maintained reference tables. These are loaded into ``warehouse`` first.

    For the last two, surveillance responses are read from JSON files in the ``surveillance`` subdirectory, if present.
    """
    input_folder = Folder(spark, input_dir)
    entries = input_folder.names("*")
    if any(name.endswith(".parquet") for name in entries):
        return RawTables.from_parquet(spark, input_dir)
    if "raw" in entries:
        table_groups = [
            ReleaseLog(spark, input_folder / name).read_all()
            for name in (REFERENCE, *(f"raw/{d}" for d in domains))
        ]
    else:
        subdirs = [REFERENCE, *domains] if REFERENCE in entries else domains
        table_groups = run_in_parallel(
            spark,
            lambda name: load_extracts(spark, name, input_folder / name, warehouse),
            subdirs,
        )

    dfs_by_table = {
        table: df for tables in table_groups for table, df in tables.items()
    }
    if lookup_dfs := [
        tables["lookups"] for tables in table_groups if "lookups" in tables
    ]:
        dfs_by_table["lookups"] = stack(lookup_dfs).drop(LOAD_TIME_COLUMN).distinct()
    if "surveillance" in entries:
        dfs_by_table["surveillance"] = read_responses(
            spark, input_folder / "surveillance"
        )
    elif not lookup_dfs:
        dfs_by_table.setdefault(
            "surveillance", spark.createDataFrame([], "code STRING, body STRING")
        )
    return RawTables.from_frames(spark, dfs_by_table)


@dataclass(frozen=True)
class ReferenceTable:
    """A manually maintained table: the raw table whose schema it uses, its key, and parsers for non-string columns."""

    source: str
    key: str
    types: Mapping[str, ColumnParser] = field(default_factory=dict)


REFERENCE_TABLES = {
    "store_xref": ReferenceTable("store_xref", "store_id", {"sales_tax_rate": rate}),
    "diagnoses": ReferenceTable("diagnosis", "code", {"is_influenza": flag}),
    "accounts": ReferenceTable("account", "code", {"is_revenue": flag}),
    "processors": ReferenceTable(
        "processor",
        "code",
        {"contract_fee_rate": rate, "usual_lag_business_days": integer},
    ),
}


def load_reference_tables(
    spark: SparkSession, input_dir: str, warehouse: str
) -> dict[str, DataFrame]:
    """Reload the typed store crosswalk and code tables from a directory of CSV files, and return the stored tables.

    They are published under ``<warehouse>/reference`` together with ``store_dimension`` and ``key_problems``,
    which lists each null or duplicate key. Codes are preserved verbatim as strings.
    """
    input_folder = Folder(spark, input_dir)
    if missing_files := {f"{name}.csv" for name in REFERENCE_TABLES} - set(
        input_folder.names("*.csv")
    ):
        raise InvalidExtractError(
            f"{input_dir} lacks {', '.join(sorted(missing_files))}"
        )
    release_log = ReleaseLog(spark, f"{warehouse}/{REFERENCE}")
    run_dir = release_log.new_run()

    def load_table(name: str) -> DataFrame:
        spec = REFERENCE_TABLES[name]
        parsed_cols = {
            column: expr(parser(column)) for column, parser in spec.types.items()
        }

        def apply_schema(df: DataFrame) -> DataFrame:
            return RawTables.from_frames(spark, {name: df})[spec.source].withColumns(
                parsed_cols
            )

        return read_extract(
            spark,
            input_folder,
            f"{name}.csv",
            location=f"{run_dir}/{name}",
            shape=apply_schema,
        )

    tables = dict(
        zip(
            REFERENCE_TABLES,
            run_in_parallel(spark, load_table, REFERENCE_TABLES),
            strict=True,
        )
    )
    derived_tables = {
        "store_dimension": store_dimension(tables["store_xref"]),
        "key_problems": _find_invalid_keys(tables),
    }
    tables |= zip(
        derived_tables,
        run_in_parallel(
            spark,
            lambda name: write_and_read_back(derived_tables[name], f"{run_dir}/{name}"),
            derived_tables,
        ),
        strict=True,
    )
    if invalid_key_count := tables["key_problems"].count():
        log.warning(
            "%d keys of the hand-kept lists are null or repeated; see key_problems",
            invalid_key_count,
        )
    release_log.publish(
        {name: f"{run_dir}/{name}" for name in tables}, source=str(input_dir)
    )
    return tables


def _find_invalid_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    keys_df = stack(
        project(df, table_name=literal(name), key=REFERENCE_TABLES[name].key)
        for name, df in tables.items()
    )
    return summarize(keys_df, ["table_name", "key"], row_count="count(*)").filter(
        "key IS NULL OR row_count > 1"
    )


def flag_shared_codes(store_xref: DataFrame) -> DataFrame:
    """Add ``shares_code``: whether any source system uses the same code for another store, making it ambiguous."""
    system_codes_expr = array(
        named_struct(system=literal(system), code=system) for system in SYSTEM_CODES
    )
    codes_df = store_xref.selectExpr("store_id", f"inline({system_codes_expr})")
    shared_codes_df = summarize(codes_df, ["system", "code"], stores="count(*)").filter(
        "stores > 1"
    )
    ambiguous_stores_df = summarize(
        look_up(codes_df, shared_codes_df, ["system", "code"], "semi"),
        ["store_id"],
        shared="count(*)",
    )
    return project(
        look_up(store_xref, ambiguous_stores_df, ["store_id"]),
        "* EXCEPT (shared)",
        shares_code="shared IS NOT NULL",
    )
