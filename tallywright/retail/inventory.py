"""Reconcile billed parts and register sales against inventory movements."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total, total
from tallywright.functions.dates import week_start_monday
from tallywright.functions.labels import all_not_null, case_by_code, case_when
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.fuzzy import find_similar_texts
from tallywright.operators.joins import look_up
from tallywright.retail.staging import located
from tallywright.sources.scratch import materialize

# Amount-at-risk expression for each match status of a billed part.
_AT_RISK_AMOUNT_EXPRS = {
    "unmapped_part": "amount",
    "not_issued": "qty * unit_cost",
    "qty_mismatch": "abs(qty - qty_issued) * unit_cost",
    "matched": "0",
}
PART_STATUSES = tuple(_AT_RISK_AMOUNT_EXPRS)

_IS_PART = "line_type = 'PART'"
_IS_ISSUE = "movement_type = 'AUTO_ISSUE'"


def reconcile_parts(
    bill_lines: DataFrame, movements: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Compare each billed part with the total quantity of its SKU issued to the work order, at any store and date."""
    issued_totals = summarize(
        movements.filter(_IS_ISSUE),
        ["reference AS wo_number", "sku"],
        qty_issued="-sum(qty)",
    )
    part_lines = look_up(
        bill_lines.filter(_IS_PART),
        product_master.selectExpr("sku", "unit_cost"),
        ["sku"],
    )
    status_conditions = {
        "unmapped_part": "sku IS NULL",
        "not_issued": "qty_issued IS NULL",
        "qty_mismatch": "qty <> qty_issued",
    }
    return project(
        look_up(part_lines, issued_totals, ["wo_number", "sku"]),
        "wo_number",
        "line_no",
        "store_id",
        "business_date",
        f"{week_start_monday('business_date')} AS week_start",
        "item_code_raw",
        "sku",
        "code_was_normalized",
        "description",
        "qty AS qty_billed",
        "qty_issued",
        "amount",
        "unit_cost",
        match_status=case_when(status_conditions, "matched"),
        amount_at_risk=as_total(case_by_code("match_status", _AT_RISK_AMOUNT_EXPRS)),
    )


def find_unbilled_issues(
    bill_lines: DataFrame, movements: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Find stock issued to a work order in excess of the billed quantity (the reverse of :func:`reconcile_parts`).

    ``has_unmapped_part`` distinguishes a part probably billed under a mistyped number from one never billed.
    """
    part_lines = bill_lines.filter(_IS_PART)
    source_dfs = [
        project(
            movements.filter(_IS_ISSUE),
            "sku",
            "store_id",
            "movement_date",
            wo_number="reference",
            moved="qty",
        ),
        project(part_lines, "wo_number", "sku", billed="qty"),
    ]
    order_totals = summarize(
        stack(source_dfs),
        ["wo_number", "sku"],
        store_id="min(store_id)",
        first_issued="min(movement_date)",
        qty_issued="-sum(moved)",
        qty_billed="coalesce(sum(billed), 0)",
    )
    over_issued = order_totals.filter(
        f"{all_not_null(['wo_number', 'sku'])} AND qty_issued > greatest(qty_billed, 0)"
    )
    unmapped_counts = summarize(
        part_lines.filter("sku IS NULL"), ["wo_number"], unmapped_lines="count(*)"
    )
    return project(
        look_up(
            look_up(
                over_issued, product_master.selectExpr("sku", "unit_cost"), ["sku"]
            ),
            unmapped_counts,
            ["wo_number"],
        ),
        "* EXCEPT (unit_cost, unmapped_lines)",
        cost_unbilled=as_total("(qty_issued - qty_billed) * unit_cost"),
        has_unmapped_part="unmapped_lines IS NOT NULL",
    )


def reconcile_units(
    register_lines: DataFrame, movements: DataFrame, store_xref: DataFrame
) -> DataFrame:
    """Return the store, SKU and day combinations where units sold differ between the registers and inventory.

    Both systems use the same store number, so only the mismatches need to be joined to the store crosswalk.
    """
    keys = ("store_no", "sku", "business_date")
    sale_movements = movements.filter("movement_type = 'SALE'")
    source_dfs = [
        project(register_lines, *keys, sold="qty"),
        project(
            sale_movements,
            "store_no",
            "sku",
            business_date="movement_date",
            moved="qty",
        ),
    ]
    unit_totals = summarize(
        stack(source_dfs),
        keys,
        units_sold="coalesce(sum(sold), 0)",
        units_relieved="-coalesce(sum(moved), 0)",
    )
    # A single CASE keeps the null checks from being pushed below the aggregation, which would parse every date twice.
    mismatches = unit_totals.filter(
        f"CASE WHEN {all_not_null(keys)} THEN units_sold <> units_relieved END"
    )
    return extend(
        located(mismatches, store_xref).filter("store_id IS NOT NULL"),
        difference="units_relieved - units_sold",
        match_status=case_when(
            {"not_relieved": "units_relieved = 0", "not_sold": "units_sold = 0"},
            "qty_mismatch",
        ),
    )


def roll_stock_forward(
    movements: DataFrame,
    register_lines: DataFrame,
    bill_lines: DataFrame,
    store_xref: DataFrame,
    product_master: DataFrame,
) -> DataFrame:
    """Compute running book stock, starting from 0, and its overstatement per store, SKU and week with activity.

    The overstatement is the cumulative quantity billed but not deducted from inventory. The two large tables are
    aggregated by week before the join to the store crosswalk, so each window partition holds one row per week.
    """
    movement_exprs = {
        "received": "if(movement_type = 'RECEIPT', qty, 0)",
        "sold": "if(movement_type = 'SALE', -bigint(qty), 0)",
        "issued": f"if({_IS_ISSUE}, -bigint(qty), 0)",
        "adjusted": "if(movement_type IN ('RECEIPT', 'SALE', 'AUTO_ISSUE'), 0, qty)",
    }

    def aggregate_by_week(dfs: list[DataFrame], store_col: str) -> DataFrame:
        keys = (store_col, "sku", "week_start")
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)" for name in (*movement_exprs, "billed")
        }
        aggregated = summarize(stack(dfs), keys, qty="max(qty)", **sum_exprs)
        return aggregated.filter(
            f"CASE WHEN {all_not_null(keys)} THEN qty IS NOT NULL END"
        )

    def select_billed_qty(lines: DataFrame, store_col: str) -> DataFrame:
        return project(
            lines,
            store_col,
            "sku",
            "qty",
            week_start=week_start_monday("business_date"),
            billed="qty",
        )

    movement_qty = project(
        movements,
        "store_no",
        "sku",
        "qty",
        week_start=week_start_monday("movement_date"),
        **movement_exprs,
    )
    weekly_with_store_id = located(
        aggregate_by_week(
            [movement_qty, select_billed_qty(register_lines, "store_no")], "store_no"
        ),
        store_xref,
    )
    weekly_totals = aggregate_by_week(
        [
            weekly_with_store_id,
            select_billed_qty(bill_lines.filter(_IS_PART), "store_id"),
        ],
        "store_id",
    )

    net_change = "received + adjusted - sold - issued"
    running_window = "OVER (PARTITION BY store_id, sku ORDER BY week_start)"
    balances = extend(
        weekly_totals,
        closing=f"sum({net_change}) {running_window}",
        overstated=f"sum(billed - sold - issued) {running_window}",
    )
    return look_up(
        balances, product_master.select("sku", "unit_cost"), ["sku"]
    ).selectExpr(
        "store_id",
        "sku",
        "week_start",
        f"closing - ({net_change}) AS opening_units",
        *movement_exprs,
        "closing AS closing_units",
        "billed",
        "overstated AS overstated_units",
        f"{as_total('overstated * unit_cost')} AS overstated_cost",
    )


def suggest_part_numbers(
    bill_lines: DataFrame, parts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest known part number, within ``max_distance`` edits, for each one that maps to no SKU."""
    unmapped_lines = bill_lines.filter("sku IS NULL AND part_key <> ''")
    unmapped_keys = materialize(
        summarize(
            unmapped_lines, ["part_key"], lines="count(*)", amount=total("amount")
        ),
        "mistyped",
    )
    known_parts = project(
        parts.filter("part_key <> ''"), candidate="part_key", suggested_sku="sku"
    )
    fuzzy_matches = find_similar_texts(
        unmapped_keys.selectExpr("part_key AS text"), known_parts, max_distance
    )
    best_matches = summarize(
        summarize(
            fuzzy_matches,
            ["text", "distance"],
            candidates="count(*)",
            suggested_key="min(candidate)",
        ),
        ["text"],
        best="min(struct(distance, candidates, suggested_key))",
    )
    suggestions = look_up(
        look_up(unmapped_keys, best_matches, {"text": "part_key"}),
        known_parts,
        {"candidate": "best.suggested_key"},
    )
    return suggestions.selectExpr(
        "part_key",
        "lines",
        "amount",
        "best.distance",
        "coalesce(best.candidates, 0) AS candidates",
        "best.suggested_key",
        "suggested_sku",
    )
