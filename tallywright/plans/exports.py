"""Export warehouse datasets for the dashboard, the explorer and the weekly report.

Each export writes to a new folder and returns its dataset locations, ready to be published.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.flu import build_nested_series
from tallywright.diagnosis.marts import AGE_GROUPS
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.functions.labels import ordinal
from tallywright.functions.literals import literal, literal_array
from tallywright.operators import encoding
from tallywright.operators.frames import (
    ascending,
    descending,
    extend,
    project,
    summarize,
)
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import add_row_numbers_from_chunks
from tallywright.retail.findings import SEVERITIES
from tallywright.retail.tables import Retail
from tallywright.session import run_in_parallel
from tallywright.sources.single_files import write_single_csv_per_partition

DASHBOARD_DATASETS = (
    "school_dimension",
    "school_daily_attendance",
    "school_monthly_attendance",
    "student_attendance_summary",
    "attendance_data_quality",
)

# Maps each encoded column of the explorer's counts to (dictionary dataset, index column, data type).
_DICTIONARY_ENCODINGS = {
    "facility_id": ("facilities", "facility_index", "STRING"),
    "month_start": ("months", "month_index", "DATE"),
    "age_group": ("age_groups", "age_index", "STRING"),
    "icd10_code": ("codes", "code_index", "STRING"),
}
_INDEX_COLUMNS = {
    column: index for column, (_, index, _) in _DICTIONARY_ENCODINGS.items()
}

REPORT_TABLES = (
    "weekly_kpis",
    "weekly_check_status",
    "store_scorecard",
    "weekly_summary",
    "exception_worklist",
)

EXCEPTION_COLUMNS = {
    "exception_id": "STRING",
    "severity": "STRING",
    "check_name": "STRING",
    "business_date": "DATE",
    "store": "STRING",
    "department": "STRING",
    "issue": "STRING",
    "detail": "STRING",
    "amount": "DECIMAL(18,2)",
    "likely_source": "STRING",
    "suggested_action": "STRING",
    "is_timing": "BOOLEAN",
}

# Spark's default nullValue is the empty string, which would also read quoted empty strings as null.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "multiLine": True,
    "nullValue": uuid4().hex,
}


def _write_all(
    spark: SparkSession, folder: str, writers: Mapping[str, Callable[[str, str], None]]
) -> dict[str, str]:
    run_in_parallel(
        spark, lambda name: writers[name](name, f"{folder}/{name}"), writers
    )
    return {name: f"{folder}/{name}" for name in writers}


def export_dashboard(tables: AttendanceTables, folder: str) -> dict[str, str]:
    """Write the attendance dashboard's Parquet datasets. None contains student names or per-student daily records."""
    tables.keeping("labelled_marks")

    def write_dataset(name: str, location: str) -> None:
        tables[name].write.parquet(location)

    return _write_all(
        tables.spark, folder, dict.fromkeys(DASHBOARD_DATASETS, write_dataset)
    )


def export_explorer(tables: DiagnosisTables, folder: str) -> dict[str, str]:
    """Write the diagnosis explorer's JSON datasets.

    Each monthly count is dictionary-encoded as one array: the facility, month, age group and code indexes,
    followed by the encounter count.
    """
    tables.counting().keeping("diagnosis_monthly_counts")
    counts_df, series_df = tables.together(
        "diagnosis_monthly_counts", "surveillance_series"
    )
    single_row_df = tables.spark.range(1, numPartitions=1)
    dictionaries = {
        "facility_id": encoding.dictionary(tables.facility_dimension, "facility_id"),
        "month_start": encoding.dictionary(
            counts_df.selectExpr("month_start").distinct(), "month_start"
        ),
        "age_group": single_row_df.selectExpr(
            f"posexplode({literal_array(AGE_GROUPS)}) AS (position, age_group)"
        ),
        "icd10_code": encoding.dictionary(tables.codes, "icd10_code"),
    }
    encoded_df = encoding.encode(counts_df, dictionaries, _INDEX_COLUMNS)
    week_struct = (
        "struct(week_start, epiweek, ili_share, num_ili, num_patients, num_providers)"
    )
    datasets = {
        **{
            _DICTIONARY_ENCODINGS[column][0]: dictionary_df
            for column, dictionary_df in dictionaries.items()
        },
        "counts": project(
            encoded_df, v=f"array({', '.join(_INDEX_COLUMNS.values())}, encounters)"
        ),
        "flu_series": build_nested_series(tables.flu_weekly_alerts),
        "surveillance": summarize(
            series_df,
            region=literal(tables.region),
            latest_release="max(release_date)",
            weeks=f"sort_array(collect_list({week_struct}))",
        ),
        "data_quality": tables.encounter_data_quality,
        "about": project(
            single_row_df,
            exported_at=literal(
                datetime.now(timezone.utc).isoformat(timespec="seconds")
            ),
        ),
    }

    def write_dataset(name: str, location: str) -> None:
        datasets[name].write.json(location, ignoreNullFields=False)

    return _write_all(tables.spark, folder, dict.fromkeys(datasets, write_dataset))


def read_explorer_counts(
    spark: SparkSession, locations: Mapping[str, str]
) -> DataFrame:
    """Read the exported counts and decode them with the exported dictionaries, as the explorer does."""
    dictionaries = {
        column: spark.read.schema(f"position INT, {column} {data_type}").json(
            locations[dataset]
        )
        for column, (dataset, _, data_type) in _DICTIONARY_ENCODINGS.items()
    }
    counts_df = project(
        spark.read.schema("v ARRAY<BIGINT>").json(locations["counts"]),
        **{
            index_col: f"CAST(v[{position}] AS INT)"
            for position, index_col in enumerate(_INDEX_COLUMNS.values())
        },
        encounters=f"v[{len(_INDEX_COLUMNS)}]",
    )
    return encoding.decode(counts_df, dictionaries, _INDEX_COLUMNS)


def export_explained_exceptions(tables: Retail, folder: str) -> dict[str, str]:
    """Write the exceptions with their explanations without running a full build, which also writes this table."""
    tables.reconciling().explained_exceptions.write.parquet(
        f"{folder}/explained_exceptions"
    )
    return {"explained_exceptions": f"{folder}/explained_exceptions"}


def export_weekly_report(tables: Retail, folder: str) -> dict[str, str]:
    """Write the report's metrics and list of weeks as Parquet, and each week's exceptions as CSV."""
    tables.reconciling(margins=True).keeping_checks().keeping(
        "explained_exceptions", "weekly_tally"
    )

    def write_metrics(name: str, location: str) -> None:
        tables[name].write.parquet(location)

    def write_weeks(name: str, location: str) -> None:
        extend(
            tables[name], is_latest="week_start = max(week_start) OVER ()"
        ).write.parquet(location)

    def write_exceptions(_: str, location: str) -> None:
        exceptions_df = look_up(
            tables.explained_exceptions, tables.report_weeks, ["week_start"], "semi"
        )
        write_exception_files(exceptions_df, location)

    writers = dict.fromkeys(REPORT_TABLES, write_metrics)
    writers |= {"report_weeks": write_weeks, "exceptions": write_exceptions}
    return _write_all(tables.spark, folder, writers)


def write_exception_files(exceptions_df: DataFrame, location: str) -> None:
    """Write one ordered ``week_start=<date>/exceptions.csv`` for each week that has exceptions."""
    sort_order = [
        *ascending("is_timing", ordinal("severity", SEVERITIES)),
        *descending("amount"),
        *ascending(
            "exception_id", "check_name", "business_date", "store", "department"
        ),
    ]
    output_df = exceptions_df.selectExpr("week_start", *EXCEPTION_COLUMNS)
    write_single_csv_per_partition(
        output_df, "week_start", sort_order, location, "exceptions.csv"
    )


def read_exception_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the weekly CSV files into typed rows with ``week_start`` and a per-week ``line_no``."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in EXCEPTION_COLUMNS.items()
    )
    lines_df = (
        spark.read.schema(f"{schema}, week_start DATE")
        .options(**_READ_OPTIONS)
        .csv(location)
    )
    # Each file is read sequentially by a single task, so its rows get consecutive IDs.
    indexed_df = extend(
        lines_df, _chunk="_metadata.file_name", _serial="monotonically_increasing_id()"
    )
    return add_row_numbers_from_chunks(
        indexed_df, "line_no", ["week_start"]
    ).selectExpr("week_start", "line_no", *EXCEPTION_COLUMNS)
