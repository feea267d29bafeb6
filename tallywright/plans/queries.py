"""Entry points that run builds, exports and the refresh on a directory of raw tables.

Each job writes under ``output_dir``. If it is omitted, the job does a trial run in a scratch directory.
"""

from collections.abc import Callable
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.plans import exports
from tallywright.plans.builds import (
    ATTENDANCE,
    DIAGNOSIS,
    RETAIL,
    Domain,
    build_and_publish,
    build_report,
)
from tallywright.plans.quarantine import quarantine_and_publish, build_quarantine_report
from tallywright.plans.reclassification import reclassify
from tallywright.plans.refresh import RefreshBlockedError, build_domains, refresh
from tallywright.plans.restatements import compare_releases, publish_summaries
from tallywright.retail.explanations import ExplanationTemplate
from tallywright.retail.tables import Retail
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.scratch import scratch_location
from tallywright.table_set import TableSet


def _run_domain_build(
    domain: Domain, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    raw = RawTables.from_parquet(spark, data_dir)
    return build_report(
        spark,
        build_and_publish(
            domain, raw, output_dir or scratch_location(spark, domain.name)
        ),
    )


def _run_export(
    export_fn: Callable[[Any, str], dict[str, str]],
    tables: TableSet,
    output_dir: str | None,
) -> dict[str, str]:
    """Run an export and publish it, replacing the previous release."""
    release_log = ReleaseLog(
        tables.spark, output_dir or scratch_location(tables.spark, "export")
    )
    locations = export_fn(tables, release_log.new_run())
    release_log.publish(locations)
    return locations


def attendance_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the attendance marts, publish them if they pass, and return the build report."""
    return _run_domain_build(ATTENDANCE, spark, data_dir, output_dir)


def diagnosis_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the diagnosis marts, publish them if they pass, and return the build report."""
    return _run_domain_build(DIAGNOSIS, spark, data_dir, output_dir)


def retail_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the reconciliation marts, publish them if they pass, and return the build report."""
    return _run_domain_build(RETAIL, spark, data_dir, output_dir)


def attendance_quarantine_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that block the attendance build, publish the rest if it passes, and report counts by outcome."""
    raw = RawTables.from_parquet(spark, data_dir)
    return build_quarantine_report(
        spark,
        quarantine_and_publish(
            raw, output_dir or scratch_location(spark, "quarantine")
        ),
    )


def ledger_reclass_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write journal entries that reclassify revenue to the correct store or department, and report what they clear."""
    return reclassify(
        Retail.read(spark, data_dir),
        output_dir or scratch_location(spark, "reclassification"),
    )


def release_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2026, 3, 1),
) -> DataFrame:
    """Return every summary mart metric added, removed or restated by rows delivered since the given date."""
    raw = RawTables.from_parquet(spark, data_dir)
    output_dir = output_dir or scratch_location(spark, "releases")
    cutoffs_by_location = {f"{output_dir}/old": since, f"{output_dir}/new": None}
    run_in_parallel(
        spark,
        lambda location: publish_summaries(
            raw, location, cutoffs_by_location[location]
        ),
        cutoffs_by_location,
    )
    return compare_releases(spark, *cutoffs_by_location, f"{output_dir}/diff")


def attendance_dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the attendance dashboard's datasets and read back the daily totals per school."""
    locations = _run_export(
        exports.export_dashboard, AttendanceTables.read(spark, data_dir), output_dir
    )
    return spark.read.parquet(locations["school_daily_attendance"])


def explorer_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the diagnosis explorer's JSON and read back its counts, encoded and decoded."""
    locations = _run_export(
        exports.export_explorer, DiagnosisTables.read(spark, data_dir), output_dir
    )
    return exports.read_explorer_counts(spark, locations)


def explained_exceptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every exception with its explanation and the counterpart store's city, and read the table back."""
    locations = _run_export(
        exports.export_explained_exceptions, Retail.read(spark, data_dir), output_dir
    )
    return spark.read.parquet(locations["explained_exceptions"])


def weekly_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekly reconciliation report and read back its exception rows, without the explanation columns."""
    locations = _run_export(
        exports.export_weekly_report, Retail.read(spark, data_dir), output_dir
    )
    return exports.read_exception_files(spark, locations["exceptions"]).drop(
        *ExplanationTemplate._fields
    )


def refresh_all_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all domains in two passes, and return the run record whether or not it was published.

    The first pass stops once the attendance marts are written, simulating a crash or late-arriving
    extracts. The second resumes the refresh under the same run ID and reuses that output.
    """
    output_dir = output_dir or scratch_location(spark, "refresh")
    run_id = uuid4().hex
    build_domains(
        RawTables.from_parquet(spark, data_dir), output_dir, [ATTENDANCE], run_id
    )
    try:
        return refresh(spark, data_dir, output_dir, run_id=run_id)
    except RefreshBlockedError as error:
        return error.run_record
