"""Normalize the results of the five reconciliations to a common schema and build the exception ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total, total
from tallywright.functions.dates import week_start_monday
from tallywright.functions.labels import case_when
from tallywright.functions.literals import literal
from tallywright.functions.text import stable_id
from tallywright.operators.frames import project, summarize
from tallywright.operators.joins import look_up
from tallywright.retail.policy import AUTO_CENTER, CAFE, RETAIL, RetailPolicy

# These names are hashed into exception IDs, so changing one changes every exception ID for that check.
SALES_CHECK = "Sales vs. accounting"
CARD_CHECK = "Card sales vs. bank"
CASH_CHECK = "Cash vs. bank"
PARTS_CHECK = "Auto parts vs. inventory"
PRODUCT_CHECK = "Registers vs. product master"

# Result table for each check.
CHECK_TABLES = {
    SALES_CHECK: "recon_sales_vs_ledger",
    CARD_CHECK: "recon_card_vs_bank",
    CASH_CHECK: "recon_cash_vs_bank",
    PARTS_CHECK: "recon_parts_vs_inventory",
    PRODUCT_CHECK: "recon_product_master",
}

SEVERITIES = ("High", "Medium", "Low")

# Timing differences clear without intervention; all other exceptions are open.
IS_OPEN = "is_exception AND NOT is_timing"

LEDGER_COLUMNS = (
    "exception_id",
    "check_name",
    "exception_type",
    "week_start",
    "business_date",
    "store_id",
    "store",
    "department",
    "amount",
    "severity",
    "is_timing",
)


@dataclass(frozen=True)
class _FindingSpec:
    """SQL expressions that map a check's result rows to the common findings schema."""

    key: tuple[str, ...]
    department: str
    amount: str
    day: str = "business_date"
    is_exception: str = "match_status <> 'matched'"


def _build_finding_specs(policy: RetailPolicy) -> dict[str, _FindingSpec]:
    combined_department = literal(f"{RETAIL} & {AUTO_CENTER}")
    return {
        SALES_CHECK: _FindingSpec(
            key=("store_id", "business_date", "department"),
            department="department",
            amount="abs(difference)",
            is_exception="is_exception",
        ),
        CARD_CHECK: _FindingSpec(
            key=("processor", "store_id", "batch_date"),
            department=f"if(processor = {literal(policy.store_card_processor)}, {combined_department}, {literal(CAFE)})",
            amount="""CASE WHEN match_status = 'missing' THEN expected_deposit
                           WHEN match_status IN ('late', 'unexpected_deposit') THEN deposit_amount
                           ELSE abs(difference) END""",
            day="batch_date",
        ),
        CASH_CHECK: _FindingSpec(
            key=("store_id", "business_date"),
            department="'All departments'",
            amount="coalesce(abs(difference), expected_cash, deposit_amount)",
        ),
        PARTS_CHECK: _FindingSpec(
            key=("wo_number", "line_no"),
            department=literal(AUTO_CENTER),
            amount="amount_at_risk",
        ),
        PRODUCT_CHECK: _FindingSpec(
            key=("store_id", "sku", "week_start"),
            department=literal(RETAIL),
            amount="if(match_status = 'not_in_master', net_sales, abs(price_impact))",
            day="coalesce(first_date_off_price, week_start)",
        ),
    }


def build_findings(
    check: str, rows: DataFrame, policy: RetailPolicy, **extra: str
) -> DataFrame:
    """Map all of a check's rows, matched or not, to the common findings schema plus any ``extra`` expressions."""
    spec = _build_finding_specs(policy)[check]
    severity_conditions = {
        "Low": "is_timing",
        "High": f"match_status = 'missing' OR {spec.amount} >= {literal(policy.high_amount)}",
        "Medium": f"{spec.amount} >= {literal(policy.medium_amount)}",
    }
    return project(
        rows,
        "store_id",
        exception_id=stable_id(literal(check), *spec.key),
        check_name=literal(check),
        exception_type="match_status",
        week_start=week_start_monday(spec.day),
        business_date=spec.day,
        department=spec.department,
        amount=as_total(spec.amount),
        is_exception=spec.is_exception,
        is_timing="match_status IN ('timing', 'late')",
        severity=case_when(severity_conditions, "Low"),
        **extra,
    )


def exceptions(
    check: str, rows: DataFrame, policy: RetailPolicy, **extra: str
) -> DataFrame:
    """Return the rows from :func:`build_findings` that are flagged as exceptions."""
    return build_findings(check, rows, policy, **extra).filter("is_exception")


def exception_ledger(
    exceptions_df: DataFrame, store_xref: DataFrame, *extra: str
) -> DataFrame:
    """Build ledger rows from the :func:`exceptions` of any checks, with the store's city and any ``extra`` columns."""
    store_cities = store_xref.selectExpr("store_id", "city AS store")
    return look_up(exceptions_df, store_cities, ["store_id"]).selectExpr(
        *LEDGER_COLUMNS, *extra
    )


def weekly_tally(findings_df: DataFrame) -> DataFrame:
    """Count and sum the dated rows from :func:`build_findings` at the finest grain that the weekly reports need."""
    grain = (
        "week_start",
        "check_name",
        "exception_type",
        "store_id",
        "department",
        "severity",
    )
    weekly_totals = summarize(
        findings_df,
        [*grain, "is_exception", "is_timing"],
        items="count(week_start)",
        amount=total("amount"),
    )
    return weekly_totals.filter("items > 0")
