"""Aggregate checks: reject rates stay within a threshold, and no sales are dropped or double-counted."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total, total
from tallywright.functions.literals import literal
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.statuses import IS_VALID
from tallywright.retail.policy import AUTO_CENTER, CAFE, RETAIL
from tallywright.table_set import TableSet

MAX_REJECTED_PCT = Decimal("2")
CONSERVATION_TOLERANCE = Decimal("0.01")

# Maps each department to its cleaned sales table and amount column.
_SALES_SOURCES = {
    RETAIL: ("register_lines_clean", "line_amount"),
    CAFE: ("cafe_sales_clean", "net_sales"),
    AUTO_CENTER: ("work_order_lines_clean", "amount"),
}


def summarize_rejects(
    profile_df: DataFrame, max_pct: Decimal = MAX_REJECTED_PCT
) -> DataFrame:
    """Aggregate a status profile to one row and check its summed, rounded reject percentages against ``max_pct``."""
    rejected_filter = f"FILTER (WHERE NOT {IS_VALID})"
    totals_df = summarize(
        profile_df,
        total_rows="coalesce(sum(row_count), 0)",
        valid_rows=f"coalesce(sum(row_count) FILTER (WHERE {IS_VALID}), 0)",
        rejected_rows=f"coalesce(sum(row_count) {rejected_filter}, 0)",
        rejected_pct=f"CAST(sum(pct_of_rows) {rejected_filter} AS DECIMAL(6,3))",
    )
    return extend(
        totals_df,
        rejected_fraction="CAST(rejected_pct / 100 AS DECIMAL(6,5))",
        passed=f"(rejected_pct > {literal(max_pct)}) IS NOT TRUE",
    )


def sales_conserved(tables: TableSet) -> DataFrame:
    """Reconcile each department's total in the daily sales mart against the sum of its source lines."""
    mart_df, *source_dfs = tables.together(
        "daily_department_sales", *(name for name, _ in _SALES_SOURCES.values())
    )
    source_total_dfs = [
        summarize(lines_df, department=literal(department), sold=total(amount_column))
        for lines_df, (department, (_, amount_column)) in zip(
            source_dfs, _SALES_SOURCES.items(), strict=True
        )
    ]
    totals_df = summarize(
        stack(
            [*source_total_dfs, project(mart_df, "department", reported="net_sales")]
        ),
        ["department"],
        source_total=total("sold"),
        mart_total=total("reported"),
    )
    return extend(
        totals_df,
        difference=as_total("mart_total - source_total"),
        passed=f"mart_total IS NOT NULL AND (abs(difference) > {literal(CONSERVATION_TOLERANCE)}) IS NOT TRUE",
    )
