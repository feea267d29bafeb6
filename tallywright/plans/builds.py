"""Build a domain's marts from raw tables, run data quality checks, and publish if they pass."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.surveillance import log_skipped_responses
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.functions.arithmetic import TOTAL_TYPE
from tallywright.functions.literals import literal
from tallywright.operators.frames import extend, project, stack
from tallywright.quality import suites
from tallywright.quality.extracts import unreadable_values
from tallywright.quality.rules import Check, run_checks
from tallywright.retail.tables import Retail
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.scratch import write_and_read_back
from tallywright.table_set import TableSet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Domain:
    """Build configuration for one domain: its inputs, outputs and checks.

    The inputs are the ``sources``, whose values must all parse, and the reference tables in ``lists``.
    ``marts`` maps each mart to the expression summed for its control total, of type ``total_type``.
    ``extras`` are published alongside the marts but have no control total.
    ``kept`` tables are intermediate results that are materialized for reuse but not published.
    """

    name: str
    tables: Callable[[RawTables], TableSet]
    sources: Sequence[str]
    lists: Sequence[str]
    staged: Sequence[str]
    marts: Mapping[str, str]
    checks: Sequence[Check]
    total_type: str = "BIGINT"
    kept: Sequence[str] = ()
    extras: Sequence[str] = ()


ATTENDANCE = Domain(
    "attendance",
    AttendanceTables,
    sources=("attendance_daily", "students"),
    lists=("school", "calendar"),
    staged=("attendance_label_rows",),
    marts={
        "school_dimension": "students_enrolled",
        "attendance_daily_fact": "is_absent",
        "student_attendance_summary": "days_present",
        "school_monthly_attendance": "student_days",
        "attendance_data_quality": "row_count",
    },
    checks=suites.ATTENDANCE_CHECKS,
)

DIAGNOSIS = Domain(
    "diagnosis",
    DiagnosisTables,
    sources=("encounters",),
    lists=("facility", "diagnosis", "surveillance"),
    staged=("encounter_label_rows", "skipped_responses"),
    marts={
        "facility_dimension": "1",
        "encounter_fact": "if(is_influenza, 1, 0)",
        "diagnosis_monthly_counts": "encounters",
        "diagnosis_top_ten": "encounters",
        "flu_weekly_alerts": "flu_encounters",
        "surveillance_series": "num_ili",
        "encounter_data_quality": "codes_normalized",
    },
    checks=suites.DIAGNOSIS_CHECKS,
)

RETAIL = Domain(
    "retail",
    Retail,
    sources=(
        "retail_pos_lines",
        "cafe_shifts",
        "cafe_shift_sales",
        "auto_work_order_lines",
        "inventory_movements",
        "gl_journal",
        "bank_transactions",
        "products",
        "price_book",
        "store_xref",
    ),
    lists=("auto_part_xref", "menu", "account", "processor"),
    staged=(
        "register_lines_clean",
        "cafe_sales_clean",
        "cafe_tenders_clean",
        "work_order_lines_clean",
        "inventory_movements_clean",
        "journal_lines_clean",
        "bank_lines_parse",
    ),
    marts={
        "store_dimension": "1",
        "daily_department_sales": "net_sales",
        "recon_sales_vs_ledger": "difference",
        "recon_card_vs_bank": "expected_deposit",
        "recon_cash_vs_bank": "expected_cash",
        "recon_parts_vs_inventory": "amount_at_risk",
        "recon_product_master": "price_impact",
        "exception_ledger": "amount",
        "weekly_check_summary": "open_amount",
        "weekly_scorecard": "gross_margin",
    },
    checks=(*suites.RETAIL_SOURCE_CHECKS, *suites.RETAIL_MART_CHECKS),
    total_type=TOTAL_TYPE,
    kept=(*Retail.SHARED_STEPS, *Retail.MARGIN_STEPS, "bank_lines", "weekly_tally"),
    extras=("explained_exceptions",),
)

DOMAINS = {domain.name: domain for domain in (ATTENDANCE, DIAGNOSIS, RETAIL)}


@dataclass(frozen=True)
class Build:
    """The result of a build: its table locations and counts of the failures that block publishing."""

    locations: Mapping[str, str]
    failed_checks: int
    unreadable_values: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0 and self.unreadable_values == 0


def build(domain: Domain, raw: RawTables, run_dir: str) -> Build:
    """Write a domain's staging tables, marts, control totals and check results to a new directory.

    Checks run against the written tables, so they validate exactly what consumers would read. A delivery with a
    missing table or column is rejected before anything is written.
    """
    raw.require([*domain.sources, *domain.lists])
    layers = {
        "staging": domain.staged,
        "marts": (*domain.marts, *domain.extras),
        "audit": ("control_totals", "check_results", "unreadable_values"),
    }
    locations = {
        name: f"{run_dir}/{layer}/{name}"
        for layer, names in layers.items()
        for name in names
    }
    tables = domain.tables(raw).keeping(*domain.kept).storing(locations)

    def compute_control_totals() -> DataFrame:
        tables.together(*domain.staged, *domain.marts, *domain.extras)
        return stack(
            project(
                tables[mart],
                table_name=literal(mart),
                row_count="count(*)",
                control_total=f"CAST(coalesce(sum({total_expr}), 0) AS {domain.total_type})",
            )
            for mart, total_expr in domain.marts.items()
        )

    audits = {
        "control_totals": compute_control_totals,
        "check_results": lambda: run_checks(tables, domain.checks),
        "unreadable_values": lambda: unreadable_values(raw, domain.sources),
    }
    _, check_results_df, unreadable_df = run_in_parallel(
        raw.spark,
        lambda name: write_and_read_back(audits[name](), locations[name]),
        audits,
    )

    failed_checks = check_results_df.filter("NOT passed").collect()
    unreadable_columns = (
        unreadable_df.filter("unreadable > 0").drop("example").collect()
    )
    for check in failed_checks:
        log.warning(
            "%s: %s on %s has %d failures",
            domain.name,
            check.rule,
            check.target,
            check.failures,
        )
    for column in unreadable_columns:
        log.warning(
            "%s.%s has %d unreadable values",
            column.table_name,
            column.column_name,
            column.unreadable,
        )
    if "skipped_responses" in domain.staged:
        log_skipped_responses(tables["skipped_responses"])
    return Build(
        locations,
        len(failed_checks),
        sum(column.unreadable for column in unreadable_columns),
    )


def build_and_publish(domain: Domain, raw: RawTables, output_dir: str) -> Build:
    """Build a domain and publish it as the current release if it passes. Failed builds are kept for inspection."""
    release_log = ReleaseLog(raw.spark, output_dir)
    run_dir = release_log.new_run()
    build_result = build(domain, raw, run_dir)
    if build_result.passed:
        release_log.publish(build_result.locations)
    else:
        log.warning("%s was not published; its tables are in %s", domain.name, run_dir)
    return build_result


def build_report(spark: SparkSession, build_result: Build) -> DataFrame:
    """Return one row per mart of a :func:`build_and_publish` run, with its row count, control total and outcome."""
    return extend(
        spark.read.parquet(build_result.locations["control_totals"]),
        failed_checks=f"{build_result.failed_checks}L",
        unreadable_values=f"{build_result.unreadable_values}L",
        published=literal(build_result.passed),
    )
