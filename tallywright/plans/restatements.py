"""Identify the published figures that a rebuild adds, drops or restates, so consumers can be notified early."""

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.functions.literals import literal
from tallywright.functions.parsing import iso_timestamp
from tallywright.operators.diffs import diff_tables
from tallywright.operators.frames import stack
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.releases import TableNotPublishedError, ReleaseLog
from tallywright.sources.scratch import write_and_read_back

ATTENDANCE_SUMMARY_KEYS = {
    "student_attendance_summary": ("student_id",),
    "school_monthly_attendance": ("school_code", "month_start"),
}
DIAGNOSIS_SUMMARY_KEYS = {
    "diagnosis_monthly_counts": (
        "facility_id",
        "month_start",
        "age_group",
        "icd10_code",
    ),
    "diagnosis_top_ten": ("facility_id", "month_start", "dx_rank"),
    "flu_weekly_alerts": ("facility_id", "week_start"),
}
# Key columns of the marts that can be compared. None contains a student's name or a patient's exact age.
SUMMARY_KEYS = ATTENDANCE_SUMMARY_KEYS | DIAGNOSIS_SUMMARY_KEYS

_CUTOFF_TABLES = ("attendance_daily", "encounters")


def publish_summaries(
    raw: RawTables, output_dir: str, cutoff_date: date | None = None
) -> None:
    """Publish the summary marts without running checks, optionally using only extracts before ``cutoff_date``."""
    raw.require(
        [*_CUTOFF_TABLES, "students", "school", "calendar", "facility", "diagnosis"]
    )
    if cutoff_date:
        cutoff_filter = f"date({iso_timestamp('extract_ts')}) < {literal(cutoff_date)}"
        raw = raw.replacing(
            **{name: raw[name].filter(cutoff_filter) for name in _CUTOFF_TABLES}
        )
    attendance = AttendanceTables(raw).keeping("attendance_daily_fact")
    diagnosis = DiagnosisTables(raw).counting()
    release_log = ReleaseLog(raw.spark, output_dir)
    run_dir = release_log.new_run()

    def write_mart(mart: str) -> str:
        write_and_read_back(
            (attendance if mart in ATTENDANCE_SUMMARY_KEYS else diagnosis)[mart],
            path := f"{run_dir}/{mart}",
        )
        return path

    release_log.publish(
        dict(
            zip(
                SUMMARY_KEYS,
                run_in_parallel(raw.spark, write_mart, SUMMARY_KEYS),
                strict=True,
            )
        )
    )


def compare_releases(
    spark: SparkSession,
    old_release: str,
    new_release: str,
    output_dir: str,
    marts: Iterable[str] = SUMMARY_KEYS,
) -> DataFrame:
    """Publish and return ``differences``: the :func:`diff_tables` result for each mart, labelled by ``table_name``.

    Specify each release as either the output directory of a build or refresh, which selects its current release,
    or the path to one of that directory's manifests. Neither release is modified.
    """
    release_tables = _get_release_tables(spark, old_release), _get_release_tables(
        spark, new_release
    )

    def diff_mart(mart: str) -> DataFrame:
        if not all(mart in paths for paths in release_tables):
            raise TableNotPublishedError(
                f"{mart} is not in both {old_release} and {new_release}"
            )
        diff_df = diff_tables(
            *(spark.read.parquet(paths[mart]) for paths in release_tables),
            SUMMARY_KEYS[mart],
        )
        return diff_df.selectExpr(f"{literal(mart)} AS table_name", "*")

    release_log = ReleaseLog(spark, output_dir)
    differences_df = write_and_read_back(
        stack(run_in_parallel(spark, diff_mart, marts)),
        path := f"{release_log.new_run()}/differences",
    )
    release_log.publish({"differences": path}, old=old_release, new=new_release)
    return differences_df


def _get_release_tables(spark: SparkSession, release_path: str) -> Mapping[str, str]:
    root, release_number = re.fullmatch(
        r"(.*?)(?:/releases/([0-9]+)\.json)?", release_path
    ).groups()
    manifests = (
        manifest
        for manifest in ReleaseLog(spark, root).history()
        if release_number is None or manifest["number"] == int(release_number)
    )
    table_paths = next(manifests, {"tables": {}})["tables"]
    # Strip the domain prefix that a refresh adds to each mart name.
    return {
        re.sub("^(attendance|diagnosis)/", "", name): path
        for name, path in table_paths.items()
    }
