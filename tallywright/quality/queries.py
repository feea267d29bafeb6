"""Data quality queries that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.functions.literals import literal
from tallywright.functions.text import composite_key
from tallywright.operators.frames import stack
from tallywright.operators.statuses import expand_duplicates
from tallywright.quality import extracts, listings, suites, totals
from tallywright.quality.rules import run_checks
from tallywright.quality.suites import CHECKS
from tallywright.retail.bank import find_unidentified_deposits
from tallywright.retail.tables import Retail
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.schemas import SOURCES


def attendance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all key, value, relationship and range checks on the attendance tables."""
    tables = AttendanceTables.read(spark, data_dir).keeping("labelled_marks")
    # No check depends on which duplicate came first, so use duplicate counts and avoid the two ranking shuffles.
    tables.using({"attendance_label_rows": expand_duplicates(tables.labelled_marks)})
    return run_checks(tables, suites.ATTENDANCE_CHECKS)


def diagnosis_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all key, value, relationship and range checks on the diagnosis tables."""
    return run_checks(
        DiagnosisTables.read(spark, data_dir).keeping("encounter_label_rows"),
        suites.DIAGNOSIS_CHECKS,
    )


def retail_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the retail source systems have unique keys and no unmapped codes."""
    return run_checks(Retail.read(spark, data_dir), suites.RETAIL_SOURCE_CHECKS)


def retail_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the grains, statuses, ratios and totals of the reconciliation marts."""
    tables = (
        Retail.read(spark, data_dir)
        .reconciling(margins=True)
        .keeping_checks()
        .keeping("weekly_tally")
    )
    return run_checks(tables, suites.RETAIL_MART_CHECKS)


def check_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected rows in the attendance and encounter extracts, and check their reject rates."""
    raw = RawTables.from_parquet(spark, data_dir)
    profiles = {
        "attendance": AttendanceTables(raw).attendance_data_quality,
        "encounters": DiagnosisTables(raw).encounter_data_quality,
    }
    return stack(
        totals.summarize_rejects(profile_df).selectExpr(
            f"{literal(name)} AS extract_name", "*"
        )
        for name, profile_df in profiles.items()
    )


def check_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable values in each typed raw column, which indicate a changed export format."""
    return extracts.unreadable_values(RawTables.from_parquet(spark, data_dir), SOURCES)


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in tables whose grain can be violated by dirty extracts."""
    raw = RawTables.from_parquet(spark, data_dir)
    retail = Retail(raw).reconciling()
    # Work order line keys do not depend on part SKUs, so skip reading the product tables.
    retail.using({"work_order_lines_clean": retail.work_order_lines})
    table_checks = [
        (
            AttendanceTables(raw),
            CHECKS["unique", "attendance_daily_fact.attendance_key"],
        ),
        (DiagnosisTables(raw), CHECKS["unique", "encounter_fact.encounter_id"]),
        (retail, CHECKS["grain", "cafe_tenders_clean"]),
        (retail, CHECKS["grain", "work_order_lines_clean"]),
        (retail, CHECKS["grain", "recon_card_vs_bank"]),
        (retail, CHECKS["grain", "recon_cash_vs_bank"]),
    ]
    return stack(
        run_in_parallel(
            spark,
            lambda table_check: listings.find_duplicate_keys(*table_check),
            table_checks,
        )
    )


def check_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in the extracts that are missing from their crosswalk or reference table."""
    return extracts.find_unmapped_codes(RawTables.from_parquet(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail records that violate a not-null, accepted-value, range or amount rule."""
    checks_with_ids = [
        (CHECKS["not_null", "register_lines_clean.store_id"], "txn_id"),
        (CHECKS["accepted", "register_lines_clean.tender_type"], "txn_id"),
        (CHECKS["not_null", "work_order_lines_clean.store_id"], "wo_number"),
        (CHECKS["not_null", "work_order_lines_clean.closed_at"], "wo_number"),
        (CHECKS["accepted", "work_order_lines_clean.line_type"], "wo_number"),
        (CHECKS["not_null", "cafe_sales_clean.food_cost_pct"], "item_code"),
        (
            CHECKS["range", "weekly_scorecard.gross_margin_pct"],
            composite_key("week_start", "store_id", "department"),
        ),
        (CHECKS["valid_amount", "exception_ledger.amount"], "exception_id"),
    ]
    return listings.find_failing_rows(
        Retail.read(spark, data_dir).reconciling(margins=True).keeping("exceptions"),
        checks_with_ids,
    )


def check_sales_conserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that sales from the three source systems are counted exactly once in the daily sales mart."""
    return totals.sales_conserved(Retail.read(spark, data_dir))


def check_deposits_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and cash deposits that cannot be traced to a store and a batch date."""
    return find_unidentified_deposits(Retail.read(spark, data_dir).bank_lines_parse)


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three main extracts to detect a bad delivery early."""
    main_extracts = ("attendance_daily", "encounters", "retail_pos_lines")
    return extracts.profile_columns(
        RawTables.from_parquet(spark, data_dir), main_extracts
    )
