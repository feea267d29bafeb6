"""Reconcile register sales against the product master and price book."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total, total, total_or_zero
from tallywright.functions.dates import week_start_monday
from tallywright.functions.labels import case_when
from tallywright.operators.encoding import decode, encode
from tallywright.operators.frames import extend, project, summarize
from tallywright.operators.series import OPEN_START, join_as_of
from tallywright.sources.scratch import materialize

STATUSES = ("not_in_master", "price_mismatch", "matched")

_PRICE_IMPACT_EXPR = "(unit_price - price) * qty"


def with_effective_price(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Add the ``price`` effective on each line's date, and the ``in_product_master`` and ``off_price`` flags."""
    price_periods = extend(price_history, listed="true")
    priced_lines = join_as_of(
        lines.drop("in_product_master"),
        price_periods,
        ["sku"],
        f"coalesce(business_date, {OPEN_START})",
    )
    return project(
        priced_lines,
        "* EXCEPT (listed)",
        in_product_master="listed IS NOT NULL",
        off_price="unit_price <> price",
    )


def find_price_exceptions(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return lines with a SKU missing from the product master or a price mismatch. Supports streaming input."""
    return with_effective_price(lines, price_history).filter(
        "NOT in_product_master OR off_price"
    )


def _price_status_expr(in_master_expr: str, off_price_expr: str) -> str:
    return case_when(
        {"not_in_master": f"NOT {in_master_expr}", "price_mismatch": off_price_expr},
        "matched",
    )


def rank_descriptions(lines: DataFrame) -> DataFrame:
    """Assign each distinct ``item_description`` a numeric ``position`` that preserves its sort order.

    The result is materialized because positions depend on sampled range partition bounds and would change on recomputation.
    """
    sorted_descriptions = (
        lines.select("item_description").distinct().orderBy("item_description")
    )
    return materialize(
        extend(sorted_descriptions, position="monotonically_increasing_id()"),
        "descriptions",
    )


def reconcile_products(
    priced_lines: DataFrame, description_ranks: DataFrame | None = None
) -> DataFrame:
    """Check, per store, SKU and week, that the item is in the product master and was sold at the effective price.

    Prices are compared with no tolerance. Overcharges and undercharges are netted in ``price_impact``.

    Taking the maximum of a string column forces a sort-based aggregation. For large inputs, pass the output of
    :func:`rank_descriptions` to dictionary-encode the descriptions and avoid the sort.
    """
    if description_ranks is None:
        return _aggregate_product_weeks(priced_lines, "item_description")
    encoding_args = {"item_description": description_ranks}, {
        "item_description": "description_no"
    }
    weekly_totals = decode(
        _aggregate_product_weeks(
            encode(priced_lines, *encoding_args), "description_no"
        ),
        *encoding_args,
    )
    leading_cols = ("store_id", "sku", "week_start", "item_description")
    return project(
        weekly_totals,
        *leading_cols,
        f"* EXCEPT (description_no, {', '.join(leading_cols)})",
    )


def _aggregate_product_weeks(
    priced_lines: DataFrame, description_col: str
) -> DataFrame:
    off_price_filter = "FILTER (WHERE off_price)"
    return summarize(
        priced_lines,
        ["store_id", "sku", f"{week_start_monday('business_date')} AS week_start"],
        **{description_col: f"max({description_col})"},
        in_product_master="bool_and(in_product_master)",
        units="sum(qty)",
        net_sales=total("line_amount"),
        units_off_price=f"sum(qty) {off_price_filter}",
        first_date_off_price=f"min(business_date) {off_price_filter}",
        last_date_off_price=f"max(business_date) {off_price_filter}",
        price_charged=f"max(unit_price) {off_price_filter}",
        book_price=f"max(price) {off_price_filter}",
        price_impact=total_or_zero(_PRICE_IMPACT_EXPR, "off_price"),
        match_status=_price_status_expr(
            "bool_and(in_product_master)", f"max(price) {off_price_filter} IS NOT NULL"
        ),
    )


def build_price_alerts(price_exceptions: DataFrame) -> DataFrame:
    """Build one alert for each row from :func:`find_price_exceptions`."""
    return project(
        price_exceptions,
        "txn_id",
        "store_id",
        "txn_ts",
        "sku",
        "qty",
        "unit_price",
        book_price="price",
        price_impact=as_total(_PRICE_IMPACT_EXPR),
        alert=_price_status_expr("in_product_master", "off_price"),
    )
