"""Detect duplicate deliveries of records in extracts that have no unique key.

Rows are duplicates only if every raw column matches, including case and whitespace. Duplicates are pre-aggregated
before the shuffle, and only the few duplicated records are cast and joined to the store crosswalk.
"""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import as_total, total
from tallywright.functions.literals import literal
from tallywright.operators.duplicates import deduplicate_with_counts
from tallywright.operators.frames import stack, summarize
from tallywright.retail.staging import with_store_id
from tallywright.sources.schemas import SOURCES


def resent_records(
    pos_lines: DataFrame,
    journal: DataFrame,
    movements: DataFrame,
    store_xref: DataFrame,
) -> DataFrame:
    """Return duplicate baskets, postings and movements with their ``copies`` count and excess totals."""
    return stack(
        [
            _find_duplicate_baskets(pos_lines, store_xref),
            _find_duplicate_postings(journal, store_xref),
            _find_duplicate_movements(movements, store_xref),
        ]
    )


def _find_duplicate_baskets(pos_lines: DataFrame, store_xref: DataFrame) -> DataFrame:
    """Find duplicate baskets, using the minimum copy count across each basket's lines.

    Baskets with a single distinct line are excluded because they represent repeat scans of one item.
    """
    source = SOURCES["retail_pos_lines"]
    baskets = summarize(
        deduplicate_with_counts(pos_lines, source.columns),
        ["txn_id", "store_no", "txn_ts"],
        copies="min(copies)",
        lines="count(*)",
        amount=total(source.typed("line_amount"), "copies > 1"),
        units=f"sum(if(copies > 1, {source.typed('qty')}, NULL))",
    )
    enriched = with_store_id(
        baskets.filter("copies > 1 AND lines > 1"),
        store_xref,
        "retail_store_no",
        "trim(store_no)",
    )
    return _compute_duplicate_impact(
        enriched,
        "retail_pos_lines",
        source.typed("txn_ts"),
        "txn_id",
        "lines",
        "amount",
        "units",
    )


def _find_duplicate_postings(journal: DataFrame, store_xref: DataFrame) -> DataFrame:
    source = SOURCES["gl_journal"]
    duplicates = deduplicate_with_counts(journal, source.columns).filter("copies > 1")
    enriched = with_store_id(duplicates, store_xref, "gl_entity", "trim(entity)")
    net_credit = f"({source.typed('credit')} - {source.typed('debit')})"
    return _compute_duplicate_impact(
        enriched,
        "gl_journal",
        source.typed("posting_date"),
        "account",
        amount=net_credit,
    )


def _find_duplicate_movements(movements: DataFrame, store_xref: DataFrame) -> DataFrame:
    source = SOURCES["inventory_movements"]
    duplicates = deduplicate_with_counts(movements, source.columns).filter("copies > 1")
    enriched = with_store_id(
        duplicates, store_xref, "retail_store_no", "trim(location)"
    )
    return _compute_duplicate_impact(
        enriched,
        "inventory_movements",
        source.typed("movement_date"),
        "item_no",
        units=source.typed("qty"),
    )


def _compute_duplicate_impact(
    duplicates: DataFrame,
    table_name: str,
    date_expr: str,
    item_col: str,
    row_count: str = "1",
    amount: str = "NULL",
    units: str = "NULL",
) -> DataFrame:
    return duplicates.selectExpr(
        f"{literal(table_name)} AS table_name",
        "store_id",
        f"CAST({date_expr} AS DATE) AS business_date",
        f"{item_col} AS item",
        "copies",
        f"(copies - 1) * {row_count} AS excess_rows",
        f"{as_total(f'(copies - 1) * {amount}')} AS excess_amount",
        f"(copies - 1) * {units} AS excess_units",
    )
