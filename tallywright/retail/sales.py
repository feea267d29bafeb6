"""Daily sales per store and the bank deposits expected from them.

Each sales source is first aggregated to one row per store and day. Sales, card batches and expected cash
all derive from those aggregates, so a full reconciliation computes all three in a single pass over the lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total, cents, from_cents, total
from tallywright.functions.dates import week_start_monday
from tallywright.functions.literals import literal
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.retail.policy import AUTO_CENTER, CAFE, RETAIL, RetailPolicy
from tallywright.sources.schemas import SOURCES

STORE_DAY_KEYS = ("store_id", "business_date")


def _aggregate_receipts(
    lines: DataFrame,
    keys: Sequence[str],
    store_xref: DataFrame,
    amount: str,
    tender_conditions: dict[str, str],
    **measures: str,
) -> DataFrame:
    """Aggregate net sales by key, with each tender's line count and unrounded amount including sales tax."""
    for tender, condition in tender_conditions.items():
        measures |= {
            f"{tender}_lines": f"count_if({condition})",
            f"{tender}_net": total(amount, condition),
        }
    tax_rates = project(
        store_xref, "store_id", tax_rate=SOURCES["store_xref"].typed("sales_tax_rate")
    )
    totals = look_up(
        summarize(lines, keys, net_sales=total(amount), **measures),
        tax_rates,
        ["store_id"],
    )
    return extend(
        totals,
        **{
            f"{tender}_gross": f"{tender}_net * (1 + tax_rate)"
            for tender in tender_conditions
        },
    )


def aggregate_by_tender(lines: DataFrame) -> DataFrame:
    """Pre-aggregate register lines by store number, day and tender, the grain needed to compute receipts."""
    return summarize(
        lines,
        ["store_no", "business_date", "tender_type"],
        line_amount=total("line_amount"),
    )


def aggregate_register_receipts(
    lines: DataFrame, store_xref: DataFrame, **measures: str
) -> DataFrame:
    """Aggregate sales, receipts by tender and any extra measures per store and day. Tax applies to the daily total."""
    tender_conditions = {"card": "tender_type = 'CARD'", "cash": "tender_type = 'CASH'"}
    return _aggregate_receipts(
        lines, STORE_DAY_KEYS, store_xref, "line_amount", tender_conditions, **measures
    )


def aggregate_workshop_receipts(
    lines: DataFrame, store_xref: DataFrame, **sum_exprs: str
) -> DataFrame:
    """Aggregate sales, receipts by tender and any extra sums per store and day. Tax is rounded per work order."""
    measures = {name: f"sum({expr})" for name, expr in sum_exprs.items()}
    tender_conditions = {"card": "is_card", "cash": "NOT is_card"}
    return summarize(
        _aggregate_receipts(
            lines,
            (*STORE_DAY_KEYS, "wo_number"),
            store_xref,
            "amount",
            tender_conditions,
            **measures,
        ),
        STORE_DAY_KEYS,
        net_sales=total("net_sales"),
        transactions="count(wo_number)",
        card_gross=total("round(card_gross, 2)"),
        cash_gross=total("round(cash_gross, 2)"),
        **{name: f"sum({name})" for name in ("card_lines", "cash_lines", *sum_exprs)},
    )


def register_days(
    lines: DataFrame, store_xref: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Extend :func:`aggregate_register_receipts` with cost and basket counts.

    These measures require product data and a larger shuffle.
    """
    known_cost = from_cents(f"sum({cents('unit_cost')} * qty)")
    estimated_cost = f"{total('line_amount', 'unit_cost IS NULL OR qty IS NULL')} * {literal(policy.retail_cost_share)}"
    return aggregate_register_receipts(
        lines,
        store_xref,
        cost=f"coalesce({known_cost} + {estimated_cost}, {known_cost}, {estimated_cost})",
        transactions="count(DISTINCT txn_id)",
        uncosted_lines="count_if(unit_cost IS NULL)",
    )


def workshop_days(
    lines: DataFrame, store_xref: DataFrame, products: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Extend :func:`aggregate_workshop_receipts` with cost. Fee lines have zero cost."""
    part_cost = f"coalesce(unit_cost * qty, amount * {literal(policy.part_cost_share)})"
    labor_cost = f"amount * {literal(policy.labor_cost_share)}"
    return aggregate_workshop_receipts(
        look_up(lines, products.selectExpr("sku", "unit_cost"), ["sku"]),
        store_xref,
        cost=f"CASE line_type WHEN 'PART' THEN {part_cost} WHEN 'LABOR' THEN {labor_cost} ELSE 0 END",
        uncosted_lines="if(line_type = 'PART' AND unit_cost IS NULL, 1, 0)",
    )


def aggregate_daily_cafe_sales(item_sales: DataFrame) -> DataFrame:
    """Aggregate cafe sales, food cost and quantity sold per store and day."""
    return summarize(
        item_sales,
        STORE_DAY_KEYS,
        net_sales=total("net_sales"),
        cost="sum(net_sales * food_cost_pct)",
        transactions="sum(qty_sold)",
        uncosted_lines="0",
    )


def build_department_revenue(
    registers: DataFrame, cafes: DataFrame, workshops: DataFrame, **extra_cols: str
) -> DataFrame:
    """Union the three daily aggregates into net sales per store, day and department, with any extra columns."""
    return stack(
        project(
            daily_df,
            *STORE_DAY_KEYS,
            week_start=week_start_monday("business_date"),
            department=literal(department),
            net_sales="net_sales",
            **extra_cols,
        )
        for department, daily_df in {
            RETAIL: registers,
            CAFE: cafes,
            AUTO_CENTER: workshops,
        }.items()
    )


def build_department_sales(
    registers: DataFrame, cafes: DataFrame, workshops: DataFrame
) -> DataFrame:
    """Extend :func:`build_department_revenue` with cost and volume."""
    extra_cols = {
        "cost": as_total("cost"),
        "transactions": "transactions",
        "cost_estimated": "uncosted_lines > 0",
    }
    return build_department_revenue(registers, cafes, workshops, **extra_cols)


def _combine_store_receipts(
    registers: DataFrame, workshops: DataFrame, tender: str
) -> DataFrame:
    columns = (*STORE_DAY_KEYS, f"{tender}_lines AS lines", f"{tender}_gross AS gross")
    receipts = stack(
        daily_df.selectExpr(*columns) for daily_df in (registers, workshops)
    )
    return receipts.filter("lines > 0 AND store_id IS NOT NULL")


def net_of_fee(gross: str, fee_rate: str) -> str:
    """Return a SQL expression for a batch's net payout. Processors round the fee to cents before deducting it."""
    return as_total(f"{gross} - round({gross} * {fee_rate}, 2)")


def build_card_batches(
    registers: DataFrame,
    workshops: DataFrame,
    tenders: DataFrame,
    processors: DataFrame,
    policy: RetailPolicy,
) -> DataFrame:
    """Build card batches with their expected deposits. Cafe batches use the batch close date, not the sale date."""
    card_sales = [
        project(
            _combine_store_receipts(registers, workshops, "card"),
            "store_id",
            "gross",
            processor=literal(policy.store_card_processor),
            batch_date="business_date",
        ),
        project(
            tenders,
            "store_id",
            "batch_date",
            gross="card_total",
            processor=literal(policy.cafe_card_processor),
        ),
    ]
    batches = summarize(
        stack(card_sales),
        ["processor", "store_id", "batch_date"],
        card_gross=as_total("sum(gross)"),
    )
    return project(
        look_up(batches, processors, ["processor"]),
        "* EXCEPT (usual_lag)",
        expected_deposit=net_of_fee("card_gross", "contract_fee_rate"),
    )


def expected_cash(
    registers: DataFrame, workshops: DataFrame, tenders: DataFrame
) -> DataFrame:
    """Sum cash per store and day across all three departments, which share a single deposit."""
    cash_sales = [
        _combine_store_receipts(registers, workshops, "cash"),
        project(tenders, *STORE_DAY_KEYS, gross="cash_total"),
    ]
    return summarize(
        stack(cash_sales), STORE_DAY_KEYS, expected_cash=as_total("sum(gross)")
    )
