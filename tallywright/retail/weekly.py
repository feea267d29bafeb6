"""Metrics for the weekly reconciliation report, computed for all weeks at once.

A report week is a Monday-to-Sunday week with sales. ``finding_counts`` always holds the findings aggregated
by week, where each row represents ``items`` compared items.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import (
    as_total,
    ratio,
    relative_change,
    rounded_ratio,
    total,
    total_or_zero,
)
from tallywright.functions.formatting import format_template
from tallywright.functions.labels import case_when, ordinal
from tallywright.functions.literals import literal, literal_array, is_in
from tallywright.operators.frames import (
    ALL,
    ascending,
    descending,
    extend,
    project,
    stack,
    summarize,
)
from tallywright.operators.joins import look_up, cross_join
from tallywright.operators.ranking import add_row_numbers
from tallywright.retail.findings import CHECK_TABLES, IS_OPEN, SEVERITIES
from tallywright.retail.policy import DEPARTMENTS

STORE_TOTAL = "Total"
TIMING_SECTION = "Timing"

# Changes below these thresholds are reported as flat. The first is relative; the second is an absolute margin change.
FLAT_CHANGE_THRESHOLD = Decimal("0.005")
FLAT_MARGIN_CHANGE_THRESHOLD = Decimal("0.0005")

_GRAIN = ("week_start", "store_id", "department")


def _sum_items_expr(condition: str) -> str:
    return f"coalesce(sum(if({condition}, items, 0)), 0)"


_CHECK_METRICS = {
    "items_checked": _sum_items_expr("true"),
    "items_matched": _sum_items_expr("exception_type = 'matched'"),
    "exceptions": _sum_items_expr("is_exception"),
    "open_exceptions": _sum_items_expr(IS_OPEN),
    "high_exceptions": _sum_items_expr(f"{IS_OPEN} AND severity = 'High'"),
    "open_amount": total_or_zero("amount", IS_OPEN),
    "timing_amount": total_or_zero("amount", "is_exception AND is_timing"),
}


def _aggregate_by_check(finding_counts: DataFrame) -> DataFrame:
    return summarize(finding_counts, ["week_start", "check_name"], **_CHECK_METRICS)


def aggregate_weekly_sales(daily_sales: DataFrame) -> DataFrame:
    """Aggregate net sales, cost and transactions by report week, store and department."""
    dated = daily_sales.filter("week_start IS NOT NULL")
    return summarize(
        dated,
        _GRAIN,
        net_sales=total("net_sales"),
        cost=total("cost"),
        transactions="sum(transactions)",
    )


def report_weeks(daily_sales: DataFrame) -> DataFrame:
    """Return the distinct ``week_start`` values of weeks with sales."""
    return (
        daily_sales.filter("week_start IS NOT NULL").selectExpr("week_start").distinct()
    )


def build_check_summary(finding_counts: DataFrame) -> DataFrame:
    """Return item counts, match rate, exception counts and outstanding amounts per check and week."""
    return _aggregate_by_check(finding_counts).selectExpr(
        "check_name",
        "week_start",
        "items_checked",
        "items_matched",
        f"{rounded_ratio('items_matched', 'items_checked')} AS match_rate",
        "exceptions",
        "open_exceptions",
        "open_amount",
        "timing_amount",
    )


def build_scorecard(sales: DataFrame, finding_counts: DataFrame) -> DataFrame:
    """Return margin and open exceptions per week, store and department, excluding cross-department bank items."""
    open_totals = summarize(
        finding_counts.filter(IS_OPEN),
        _GRAIN,
        items="sum(items)",
        amount=total("amount"),
    )
    return project(
        look_up(sales, open_totals, _GRAIN),
        *_GRAIN,
        "net_sales",
        "cost",
        gross_margin=as_total("net_sales - cost"),
        gross_margin_pct=rounded_ratio("gross_margin", "net_sales", precision=18),
        transactions="transactions",
        open_exceptions="coalesce(items, 0)",
        open_amount="coalesce(amount, 0)",
    )


def _trend_expr(change: str, flat_threshold: Decimal, default: str | None) -> str:
    # Round so that floating-point error cannot misclassify a change that is exactly at the threshold.
    is_flat = f"round(abs({change}), 14) < {literal(flat_threshold)}"
    return case_when(
        {"flat": is_flat, "up": f"{change} > 0", "down": f"{change} < 0"}, default
    )


def compute_kpis(sales: DataFrame, finding_counts: DataFrame) -> DataFrame:
    """Compute weekly KPIs and their change from the previous report week, even if the weeks are not consecutive."""
    weekly = look_up(
        summarize(
            sales,
            ["week_start"],
            net_sales=total_or_zero("net_sales"),
            cost=total("cost"),
        ),
        summarize(finding_counts, ["week_start"], **_CHECK_METRICS),
        ["week_start"],
    )
    margin = ratio("net_sales - cost", "net_sales")
    to_lag = {"sales": "net_sales", "margin": margin, "open": "open_amount"}
    return project(
        extend(
            weekly,
            **{
                f"prior_{name}": f"lag({expr}) OVER (ORDER BY week_start)"
                for name, expr in to_lag.items()
            },
        ),
        "week_start",
        "net_sales",
        margin_ratio=f"if(net_sales = 0, 0, {margin})",
        items_checked="items_checked",
        match_rate=ratio("items_matched", "items_checked"),
        open_exceptions="open_exceptions",
        open_amount="open_amount",
        sales_change=relative_change("net_sales", "prior_sales"),
        sales_trend=_trend_expr("sales_change", FLAT_CHANGE_THRESHOLD, None),
        margin_change="margin_ratio - prior_margin",
        margin_trend=_trend_expr("margin_change", FLAT_MARGIN_CHANGE_THRESHOLD, "flat"),
        open_change=relative_change("open_amount", "prior_open"),
        open_trend=_trend_expr("open_change", FLAT_CHANGE_THRESHOLD, None),
    )


def build_check_status(weeks: DataFrame, finding_counts: DataFrame) -> DataFrame:
    """Assign each check a status per report week from its open exceptions. Timing items do not affect the status."""
    week_checks = extend(weeks, check_name=f"explode({literal_array(CHECK_TABLES)})")
    return project(
        look_up(
            week_checks,
            _aggregate_by_check(finding_counts),
            ["week_start", "check_name"],
        ),
        "week_start",
        "check_name",
        items_checked="coalesce(items_checked, 0)",
        items_matched="coalesce(items_matched, 0)",
        match_rate=ratio("items_matched", "items_checked"),
        open_exceptions="coalesce(open_exceptions, 0)",
        open_amount="coalesce(open_amount, 0)",
        status=case_when(
            {"Action needed": "high_exceptions > 0", "Review": "open_exceptions > 0"},
            "Clean",
        ),
    )


def _with_prior_sales(sales: DataFrame, weeks: DataFrame) -> DataFrame:
    """Add ``prior_sales``: the same store and department's sales in the previous report week, or null if none."""
    calendar = extend(weeks, prior_week="lag(week_start) OVER (ORDER BY week_start)")
    window = "OVER (PARTITION BY store_id, department ORDER BY week_start)"
    prior_sales = (
        f"if(lag(week_start) {window} = prior_week, lag(net_sales) {window}, NULL)"
    )
    return extend(look_up(sales, calendar, ["week_start"]), prior_sales=prior_sales)


def _aggregate_scorecard_lines(rows: DataFrame, **measures: str) -> DataFrame:
    """Aggregate rows by week and store into one line per selling department, plus a store total over all rows."""
    line_labels = f"array(if({is_in('department', DEPARTMENTS)}, department, NULL), '{STORE_TOTAL}')"
    exploded = extend(
        rows.filter("store_id IS NOT NULL"),
        line=f"explode(array_compact({line_labels}))",
    )
    return summarize(
        exploded, ["week_start", "store_id", "line AS department"], **measures
    )


def store_scorecard(
    sales: DataFrame, weeks: DataFrame, finding_counts: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build weekly department lines for each store, plus a store total that includes cross-department exceptions.

    The total's prior sales include only departments with sales in the current week, for a like-for-like comparison.
    """
    store_weeks = cross_join(stores.selectExpr("store_id"), weeks)
    default_value = f"if(line = '{STORE_TOTAL}', 0, NULL)"
    sales_lines = _aggregate_scorecard_lines(
        stack([_with_prior_sales(sales, weeks), store_weeks]),
        **{
            name: f"coalesce({total(name)}, {default_value})"
            for name in ("net_sales", "prior_sales", "cost")
        },
        transactions="sum(transactions)",
    )
    open_totals = _aggregate_scorecard_lines(
        finding_counts.filter(IS_OPEN),
        items="sum(items)",
        amount=total("amount"),
        spanning=_sum_items_expr(f"{is_in('department', DEPARTMENTS)} IS NOT TRUE"),
    )
    is_total = f"department = '{STORE_TOTAL}'"
    return project(
        look_up(sales_lines, open_totals, _GRAIN),
        *_GRAIN,
        "net_sales",
        "prior_sales",
        sales_change=relative_change("net_sales", "prior_sales"),
        margin_ratio=ratio("net_sales - cost", "net_sales"),
        transactions=f"if({is_total}, NULL, transactions)",
        open_exceptions="coalesce(items, 0)",
        open_amount="coalesce(amount, 0)",
        cross_department_exceptions=f"if({is_total}, coalesce(spanning, 0), NULL)",
    )


def summary(weeks: DataFrame, finding_counts: DataFrame) -> DataFrame:
    """Return each week's exception totals and a text summary naming the check with the largest open amount."""
    weekly_metrics = summarize(
        _aggregate_by_check(finding_counts),
        ["week_start"],
        items="sum(items_checked)",
        matched="sum(items_matched)",
        open="sum(open_exceptions)",
        high="sum(high_exceptions)",
        timing="sum(exceptions - open_exceptions)",
        amount=total("open_amount"),
        top="min(struct(-open_amount, check_name, open_amount)) FILTER (WHERE open_exceptions > 0)",
    )
    templates = {
        "true": "Of {items:count} items compared, {matched / items:percent} agreed.",
        "open = 0": "Nothing needs attention.",
        "open > 0": "Open exceptions: {open:count}, worth {amount:money}."
        " {top.check_name} holds the most, at {top.open_amount:money}.",
        "high > 0": "High severity: {high:count}.",
        "timing > 0": "Timing items that should clear unaided: {timing:count}.",
    }
    sentences = ", ".join(
        f"if({condition}, {format_template(text)}, NULL)"
        for condition, text in templates.items()
    )
    return project(
        look_up(weeks, weekly_metrics, ["week_start"]),
        "week_start",
        open_exceptions="open",
        high_exceptions="high",
        timing_exceptions="timing",
        open_amount="amount",
        top_check="top.check_name",
        top_check_amount="top.open_amount",
        summary=f"concat_ws(' ', {sentences})",
    )


def build_worklist(exceptions: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rank each week's exceptions per check by severity and amount. Timing items get their own section, by date."""
    section_keys = ["week_start", "section"]
    detail_columns = ("exception_id", "business_date", "store_id", "severity", "amount")
    items = project(
        look_up(exceptions, weeks, ["week_start"], "semi"),
        "week_start",
        "is_timing",
        *detail_columns,
        section=f"if(is_timing, '{TIMING_SECTION}', check_name)",
    )
    sort_order = [
        *ascending(
            ordinal("severity", SEVERITIES), "if(is_timing, business_date, NULL)"
        ),
        *descending("if(is_timing, NULL, amount)"),
        *ascending("exception_id", "business_date", "store_id", "amount"),
    ]
    ranked = add_row_numbers(items, "position", sort_order, section_keys)
    section_metrics = {
        "section_count": "count(*)",
        "section_amount": total_or_zero("amount"),
        "low_amount": total_or_zero("amount", "severity = 'Low'"),
    }
    with_totals = look_up(
        ranked, summarize(ranked, section_keys, **section_metrics), section_keys
    )
    return with_totals.selectExpr(
        *section_keys, "position", *detail_columns, *section_metrics
    )


def compute_process_change_impact(
    weeks: DataFrame, finding_counts: DataFrame, changed_on: date
) -> DataFrame:
    """Compare the average weekly open amount before and after a process change, by exception type and overall."""
    periods = {
        "before": f"week_start < {literal(changed_on)}",
        "after": f"week_start >= {literal(changed_on)}",
    }
    open_findings = look_up(
        finding_counts.filter(IS_OPEN), weeks, ["week_start"], "semi"
    )
    rollup_keys = f"stack(2, check_name, exception_type, '{ALL}', '{ALL}') AS (check_name, exception_type)"
    # This row supplies the week counts and guarantees an overall row even when there are no open exceptions.
    overall = summarize(
        weeks,
        check_name=literal(ALL),
        exception_type=literal(ALL),
        **{
            f"weeks_{period}": f"count_if({condition})"
            for period, condition in periods.items()
        },
    )
    totals = summarize(
        stack(
            [
                open_findings.selectExpr("week_start", "items", "amount", rollup_keys),
                overall,
            ]
        ),
        ["check_name", "exception_type"],
        **{
            f"weeks_{period}": f"max(max(weeks_{period})) OVER ()" for period in periods
        },
        **{
            f"exceptions_{period}": _sum_items_expr(condition)
            for period, condition in periods.items()
        },
        **{
            f"amount_{period}": total_or_zero("amount", condition)
            for period, condition in periods.items()
        },
    )
    return project(
        totals,
        "* EXCEPT (amount_before, amount_after)",
        **{
            f"weekly_amount_{period}": ratio(f"amount_{period}", f"weeks_{period}")
            for period in periods
        },
        relative_change=relative_change("weekly_amount_after", "weekly_amount_before"),
    )
