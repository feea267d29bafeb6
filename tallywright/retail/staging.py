"""Stage the six source systems' extracts by casting types and standardizing store IDs and SKUs.

Staging never drops or duplicates extract rows. Unparseable values and unmapped codes become null
and are reported by downstream checks.
"""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total
from tallywright.functions.parsing import parse_decimal, flag, integer, rate
from tallywright.functions.text import alphanumeric_key, trim_lower, pad_sku, trim_upper
from tallywright.operators.duplicates import deduplicate_lookup
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.series import OPEN_START, build_validity_periods
from tallywright.sources.schemas import SOURCES

# Crosswalk columns that hold the store code for each internal source system.
SYSTEM_CODES = ("retail_store_no", "cafe_location", "auto_shop_code", "gl_entity")

TENDER_TYPES = ("CARD", "CASH")
LINE_TYPES = ("PART", "LABOR", "FEE")


def store_dimension(store_xref: DataFrame) -> DataFrame:
    """Return the store dimension for reporting, excluding merchant IDs and tax rates."""
    return store_xref.selectExpr("store_id", "store_name", "city", *SYSTEM_CODES)


def with_store_id(
    df: DataFrame,
    store_xref: DataFrame,
    xref_col: str,
    code_expr: str,
    output_col: str = "store_id",
) -> DataFrame:
    """Add the store ID by joining ``code_expr`` to ``xref_col``, using the lowest ID if stores share a code."""
    stores = summarize(store_xref, [xref_col], **{output_col: "min(store_id)"})
    return look_up(df, stores, {xref_col: code_expr})


def located(df: DataFrame, store_xref: DataFrame) -> DataFrame:
    """Replace ``store_no``, the store code shared by registers and inventory, with ``store_id``.

    The join shuffles if the crosswalk is too large to broadcast, so filter or aggregate first where possible.
    Two known codes never map to the same store.
    """
    columns = ["store_id" if column == "store_no" else column for column in df.columns]
    return with_store_id(df, store_xref, "retail_store_no", "store_no").selectExpr(
        *columns
    )


def product_master(products: DataFrame) -> DataFrame:
    """Deduplicate products by zero-padded SKU, keeping the row with the lowest raw SKU."""
    return deduplicate_lookup(
        products,
        f"{pad_sku('sku')} AS sku",
        "sku",
        description="trim(description)",
        category="trim(category)",
        unit_cost=SOURCES["products"].typed("unit_cost"),
        current_price=SOURCES["products"].typed("list_price"),
    )


def price_history(price_book: DataFrame, products: DataFrame) -> DataFrame:
    """Build price validity periods covering all dates for each product, keeping the last entry per effective date.

    Every product has an initial period with a null price, from ``OPEN_START`` until its first price change.
    This lets a single join determine both whether an item is listed and its effective price.
    """
    typed = SOURCES["price_book"].typed
    entries = project(
        stack([price_book, products.selectExpr("sku")]),
        "entry_no",
        "sku AS stored_sku",
        sku=pad_sku("sku"),
        effective_from=f"if(entry_no IS NULL, {OPEN_START}, {typed('effective_date')})",
        price=typed("price"),
    )
    window = "OVER (PARTITION BY sku ORDER BY stored_sku, effective_from, entry_no)"
    change_key = "struct(stored_sku, effective_from)"
    ranked = extend(
        entries,
        owner=f"first(stored_sku) {window}",
        replaced=f"lead({change_key}) {window} <=> {change_key}",
    )
    changes = ranked.filter(
        "stored_sku = owner AND effective_from IS NOT NULL AND NOT replaced"
    )
    return build_validity_periods(changes, ["sku"]).selectExpr(
        "sku", "effective_from", "effective_to", "price"
    )


def price_periods(history: DataFrame) -> DataFrame:
    """Filter :func:`price_history` to the periods that start with a price book entry."""
    return history.filter(f"effective_from > {OPEN_START}")


def part_numbers(part_xref: DataFrame) -> DataFrame:
    """Map each ``part_key``, a vendor part number normalized for case and punctuation, to a single SKU."""
    return deduplicate_lookup(
        part_xref,
        f"{alphanumeric_key('vendor_part_no')} AS part_key",
        "struct(sku, entry_no)",
        sku=pad_sku("sku"),
        vendor_part_no="trim(vendor_part_no)",
    )


def processors(raw_processors: DataFrame) -> DataFrame:
    """Return each payment processor's contract fee rate and usual settlement lag."""
    return deduplicate_lookup(
        raw_processors,
        "code AS processor",
        "code",
        contract_fee_rate=rate("contract_fee_rate"),
        usual_lag=integer("usual_lag_business_days"),
    )


def register_lines(pos_lines: DataFrame, **extra_cols: str) -> DataFrame:
    """Cast and normalize register lines, without mapping ``store_id`` (see :func:`located`).

    Supports streaming input. The ``extra_cols`` expressions are evaluated against the raw columns.
    """
    typed = SOURCES["retail_pos_lines"].typed
    return project(
        pos_lines,
        "txn_id",
        store_no="trim(store_no)",
        register_no=typed("register_no"),
        txn_ts=typed("txn_ts"),
        business_date=f"CAST({typed('txn_ts')} AS DATE)",
        sku=pad_sku("sku"),
        item_description="trim(item_description)",
        qty=typed("qty"),
        unit_price=typed("unit_price"),
        line_discount=typed("line_discount"),
        line_amount=typed("line_amount"),
        tender_type=trim_upper("tender_type"),
        **extra_cols,
    )


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich lines with category, unit cost and a flag for whether the SKU is in the product master."""
    product_lookup = project(products, "sku", "category", "unit_cost", listed="true")
    return look_up(lines, product_lookup, ["sku"]).selectExpr(
        "* EXCEPT (category, unit_cost, listed)",
        "listed IS NOT NULL AS in_product_master",
        "category",
        "unit_cost",
    )


def stage_cafe_sales(
    item_sales: DataFrame, store_xref: DataFrame, raw_menu: DataFrame
) -> DataFrame:
    """Return one row per menu item sold in a shift, enriched with its food-cost ratio."""
    typed = SOURCES["cafe_shift_sales"].typed
    menu = deduplicate_lookup(
        raw_menu, "code", "code", food_cost_pct=parse_decimal("food_cost_pct", 5, 3)
    )
    enriched = with_store_id(
        item_sales, store_xref, "cafe_location", trim_lower("location")
    )
    return project(
        look_up(enriched, menu, {"code": trim_upper("item_code")}),
        "store_id",
        business_date=SOURCES["cafe_shifts"].typed("business_date"),
        shift=trim_upper("shift"),
        item_code=trim_upper("item_code"),
        code_was_normalized=f"{trim_upper('item_code')} <> item_code",
        item_name="trim(item_name)",
        qty_sold=typed("qty_sold"),
        net_sales=typed("gross_sales"),
        food_cost_pct="food_cost_pct",
    )


def stage_cafe_tenders(shifts: DataFrame, store_xref: DataFrame) -> DataFrame:
    """Return each shift's card and cash totals, which already include tax. Supports streaming input."""
    typed = SOURCES["cafe_shifts"].typed
    return project(
        with_store_id(shifts, store_xref, "cafe_location", trim_lower("location")),
        "store_id",
        business_date=typed("business_date"),
        shift=trim_upper("shift"),
        card_total=typed("card_total"),
        cash_total=typed("cash_total"),
        batch_date=typed("batch_date"),
        closed_by="trim(closed_by)",
    )


def work_order_lines(
    lines: DataFrame,
    store_xref: DataFrame | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Cast and normalize work order lines, adding ``store_id`` and part ``sku`` if their crosswalks are provided."""
    typed = SOURCES["auto_work_order_lines"].typed
    keys = ["trim(wo_number) AS wo_number"]
    part_columns = {}
    if store_xref is not None:
        lines = with_store_id(lines, store_xref, "auto_shop_code", "trim(shop_code)")
        keys.append("store_id")
    if parts is not None:
        part_key = f"if({trim_upper('line_type')} = 'PART', {alphanumeric_key('item_code')}, NULL)"
        lines = look_up(project(lines, "*", part_key=part_key), parts, ["part_key"])
        was_normalized = "coalesce(trim(item_code) <> vendor_part_no, false)"
        part_columns = {
            "part_key": "part_key",
            "sku": "sku",
            "code_was_normalized": was_normalized,
        }
    return project(
        lines,
        *keys,
        closed_at=typed("closed_at"),
        business_date=f"CAST({typed('closed_at')} AS DATE)",
        line_no=typed("line_no"),
        line_type=trim_upper("line_type"),
        item_code_raw="item_code",
        **part_columns,
        description="trim(description)",
        qty=typed("qty"),
        amount=typed("amount"),
        payment_method=trim_upper("payment_method"),
        is_card=f"{trim_upper('payment_method')} <> 'CASH'",
    )


def inventory_movements(movements: DataFrame) -> DataFrame:
    """Cast inventory movements and zero-pad their SKUs, without mapping ``store_id`` (see :func:`located`).

    Negative quantities are outbound movements.
    """
    typed = SOURCES["inventory_movements"].typed
    return project(
        movements,
        sku=pad_sku("item_no"),
        store_no="trim(location)",
        movement_type=trim_upper("movement_type"),
        movement_date=typed("movement_date"),
        qty=typed("qty"),
        reference="trim(reference)",
    )


def stage_journal_lines(
    journal: DataFrame, store_xref: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Return typed ledger postings with their department and signed net amount (credit minus debit)."""
    typed = SOURCES["gl_journal"].typed
    accounts = deduplicate_lookup(
        raw_accounts,
        "code",
        "code",
        department="department",
        revenue=flag("is_revenue"),
    )
    enriched = with_store_id(journal, store_xref, "gl_entity", "trim(entity)")
    return project(
        look_up(enriched, accounts, {"code": "trim(account)"}),
        "store_id",
        posting_date=typed("posting_date"),
        account="trim(account)",
        department="department",
        is_revenue="coalesce(revenue, false)",
        description="trim(description)",
        debit=typed("debit"),
        credit=typed("credit"),
        net_credit=as_total(f"{typed('credit')} - {typed('debit')}"),
        source=trim_upper("source"),
    )
