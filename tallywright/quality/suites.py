"""The checks that each domain must pass before it is published."""

from tallywright.attendance import staging as attendance
from tallywright.diagnosis import staging as visits
from tallywright.diagnosis.marts import COUNT_GRAIN, DEFAULT_TOP_N
from tallywright.quality.rules import (
    Check,
    accepted_values,
    unique_grain,
    foreign_key,
    in_range,
    not_null,
    primary_keys,
)
from tallywright.quality.totals import summarize_rejects, sales_conserved
from tallywright.retail import bank, deposits, findings, inventory, ledger, prices
from tallywright.retail.staging import LINE_TYPES, SYSTEM_CODES, TENDER_TYPES


def _reject_rate_check(profile_table: str) -> Check:
    return Check(
        "reject_rate",
        profile_table,
        where="NOT passed",
        evidence=lambda tables: summarize_rejects(tables[profile_table]),
    )


ATTENDANCE_CHECKS = (
    *primary_keys(
        "school.code",
        "calendar.code",
        "student_roster_clean.student_id",
        "school_dimension.school_code",
        "attendance_daily_fact.attendance_key",
        "student_attendance_summary.student_id",
        "attendance_data_quality.dq_status",
    ),
    not_null("student_roster_clean.school_code"),
    not_null("student_roster_clean.enrollment_date"),
    not_null("attendance_label_rows.dq_status"),
    not_null("attendance_label_rows.attendance_date"),
    not_null("school_monthly_attendance.attendance_rate"),
    accepted_values("school.school_level", ("Elementary", "Middle", "High")),
    accepted_values("attendance_label_rows.dq_status", attendance.STATUS_DESCRIPTIONS),
    accepted_values("attendance_daily_fact.attendance_status", attendance.MARK_LABELS),
    foreign_key("student_roster_clean.school_code", "school.code"),
    foreign_key("attendance_daily_fact.student_id", "student_roster_clean.student_id"),
    in_range("student_attendance_summary.attendance_rate"),
    unique_grain("school_monthly_attendance", "school_code", "month_start"),
    _reject_rate_check("attendance_data_quality"),
)

DIAGNOSIS_CHECKS = (
    *primary_keys(
        "facility.code",
        "diagnosis.code",
        "facility_dimension.facility_id",
        "encounter_fact.encounter_id",
        "surveillance_series.epiweek",
        "surveillance_series.week_start",
        "encounter_data_quality.dq_status",
    ),
    not_null("diagnosis.category"),
    not_null("encounter_label_rows.dq_status"),
    not_null("encounter_fact.icd10_code"),
    accepted_values("encounter_label_rows.dq_status", visits.STATUS_DESCRIPTIONS),
    accepted_values("diagnosis_top_ten.dx_rank", range(1, DEFAULT_TOP_N + 1)),
    foreign_key("encounter_fact.icd10_code", "diagnosis.code"),
    foreign_key("encounter_fact.facility_id", "facility_dimension.facility_id"),
    in_range("diagnosis_top_ten.share_of_visits"),
    in_range("flu_weekly_alerts.flu_share"),
    in_range("surveillance_series.ili_share"),
    unique_grain("diagnosis_monthly_counts", *COUNT_GRAIN),
    unique_grain("diagnosis_top_ten", "facility_id", "month_start", "dx_rank"),
    unique_grain("flu_weekly_alerts", "facility_id", "week_start"),
    _reject_rate_check("encounter_data_quality"),
)

RETAIL_SOURCE_CHECKS = (
    *primary_keys(
        "store_xref.store_id",
        *(f"store_xref.{column}" for column in SYSTEM_CODES),
        "account.code",
        "processor.code",
        "products.sku",
        "auto_part_xref.part_key",
        "bank_lines_parse.bank_line_id",
    ),
    not_null("register_lines_clean.store_id"),
    not_null("cafe_sales_clean.store_id"),
    not_null("cafe_sales_clean.food_cost_pct"),
    not_null("cafe_tenders_clean.store_id"),
    not_null("work_order_lines_clean.store_id"),
    not_null("work_order_lines_clean.closed_at"),
    not_null("inventory_movements_clean.store_id"),
    not_null("journal_lines_clean.store_id"),
    accepted_values("register_lines_clean.tender_type", TENDER_TYPES),
    accepted_values("work_order_lines_clean.line_type", LINE_TYPES),
    foreign_key("journal_lines_clean.account", "account.code"),
    unique_grain("price_book", "sku", "effective_date"),
    unique_grain("cafe_tenders_clean", "store_id", "business_date", "shift"),
    unique_grain("work_order_lines_clean", "wo_number", "line_no"),
    Check("identified", "bank_lines_parse", where=bank.IS_UNIDENTIFIED_DEPOSIT),
)

RETAIL_MART_CHECKS = (
    *primary_keys("store_dimension.store_id", "exception_ledger.exception_id"),
    not_null("exception_ledger.store_id"),
    foreign_key("daily_department_sales.store_id", "store_dimension.store_id"),
    foreign_key("exception_ledger.store_id", "store_dimension.store_id"),
    accepted_values("recon_sales_vs_ledger.match_status", ledger.STATUSES),
    accepted_values("recon_card_vs_bank.match_status", deposits.CARD_STATUSES),
    accepted_values("recon_cash_vs_bank.match_status", deposits.CASH_STATUSES),
    accepted_values("recon_parts_vs_inventory.match_status", inventory.PART_STATUSES),
    accepted_values("recon_product_master.match_status", prices.STATUSES),
    accepted_values("exception_ledger.severity", findings.SEVERITIES),
    in_range("weekly_check_summary.match_rate"),
    # A negative weekly margin fails intentionally: it is more often caused by bad cost data than a real loss.
    in_range("weekly_scorecard.gross_margin_pct"),
    unique_grain("daily_department_sales", *ledger.LEDGER_KEYS),
    unique_grain("recon_sales_vs_ledger", *ledger.LEDGER_KEYS),
    unique_grain("recon_card_vs_bank", *deposits.BATCH_KEYS),
    unique_grain("recon_cash_vs_bank", "store_id", "business_date"),
    unique_grain("recon_parts_vs_inventory", "wo_number", "line_no"),
    unique_grain("recon_product_master", "store_id", "sku", "week_start"),
    unique_grain("weekly_check_summary", "check_name", "week_start"),
    unique_grain("weekly_scorecard", "week_start", "store_id", "department"),
    Check(
        "conserved",
        "daily_department_sales",
        where="NOT passed",
        evidence=sales_conserved,
    ),
    Check("valid_amount", "exception_ledger", "amount", "amount IS NULL OR amount < 0"),
)

# All checks keyed by (rule, target), used to list the violations of a failed check.
CHECKS = {
    (check.rule, check.target): check
    for check in (
        *ATTENDANCE_CHECKS,
        *DIAGNOSIS_CHECKS,
        *RETAIL_SOURCE_CHECKS,
        *RETAIL_MART_CHECKS,
    )
}
