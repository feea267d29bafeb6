"""Correcting journal entries that reclassify revenue to the store and department where it was earned."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total
from tallywright.functions.literals import array, literal, is_in, named_struct
from tallywright.functions.parsing import flag
from tallywright.operators.frames import ascending, project, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import add_row_numbers

# Timing differences are already posted to the right store and department, so they need no correcting entry.
MISPOSTING_TYPES = ("wrong_store", "wrong_department")
JOURNAL_SOURCE = "RECLASS"


def build_correcting_lines(
    pairs: DataFrame, store_xref: DataFrame, chart_of_accounts: DataFrame
) -> DataFrame:
    """Build two journal lines, sharing an ``entry_no``, for each misposted pair from :func:`ledger.pair_differences`.

    The shortfall is credited to the understated side and debited to the overstated side, so every entry balances.
    ``account`` is the department's lowest revenue account code, or null if it has none.
    """

    def build_line_struct(
        store: str, date: str, department: str, debit: str, credit: str, prior_diff: str
    ) -> str:
        amount_exprs = {
            "debit": debit,
            "credit": credit,
            "difference_before": prior_diff,
        }
        key_exprs = {"store_id": store, "business_date": date, "department": department}
        return named_struct(
            **key_exprs, **{name: as_total(expr) for name, expr in amount_exprs.items()}
        )

    shortfalls = pairs.filter(
        f"{is_in('explanation', MISPOSTING_TYPES)} AND difference < 0"
    )
    entries = add_row_numbers(
        shortfalls, "entry_no", ascending("business_date", "store_id", "department")
    )
    credit_line = build_line_struct(
        "store_id", "business_date", "department", "0", "-difference", "difference"
    )
    debit_line = build_line_struct(
        "partner_store",
        "partner_date",
        "partner_department",
        "-difference",
        "0",
        "residual - difference",
    )
    lines = entries.selectExpr(
        "entry_no",
        "explanation AS reason",
        f"inline({array([credit_line, debit_line])})",
    )

    revenue_accounts = summarize(
        chart_of_accounts.filter(flag("is_revenue")),
        ["department"],
        first="min(struct(code, name))",
    )
    lines = look_up(
        lines,
        summarize(store_xref, ["store_id"], entity="min(gl_entity)"),
        ["store_id"],
    )
    key_cols = (
        "entry_no",
        "reason",
        "store_id",
        "business_date",
        "department",
        "entity",
    )
    amount_cols = ("debit", "credit", "difference_before")
    return look_up(lines, revenue_accounts, ["department"]).selectExpr(
        *key_cols, "first.code AS account", "first.name AS account_name", *amount_cols
    )


def format_journal_rows(lines: DataFrame) -> DataFrame:
    """Convert correcting lines to the ledger extract schema, using the business date as the posting date."""
    return project(
        lines,
        "entity",
        "date_format(business_date, 'yyyyMMdd') AS posting_date",
        "account",
        "account_name",
        description="concat('Reclassification ', entry_no, ': ', replace(reason, '_', ' '))",
        debit="string(debit)",
        credit="string(credit)",
        source=literal(JOURNAL_SOURCE),
    )
