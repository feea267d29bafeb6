"""Reconciliation queries that run directly on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywright.retail import (
    bank,
    baskets,
    deposits,
    explanations,
    inventory,
    ledger,
    resends,
    staging,
    weekly,
)
from tallywright.retail.tables import Retail
from tallywright.sources.raw import RawTables

PROCESS_CHANGE_DATE = date(2026, 1, 5)


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every store with its code in each internal source system."""
    return Retail.read(spark, data_dir).store_dimension


def register_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed register lines enriched with store and product data, retaining unmatched lines."""
    return Retail.read(spark, data_dir).register_lines_clean


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their effective date ranges."""
    return Retail.read(spark, data_dir).price_periods


def cafe_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cafe item sales enriched with store ID and food-cost ratio."""
    return Retail.read(spark, data_dir).cafe_sales_clean


def cafe_tenders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and cash totals for each cafe shift."""
    return Retail.read(spark, data_dir).cafe_tenders_clean


def work_order_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed work order lines with vendor part numbers mapped to SKUs."""
    return Retail.read(spark, data_dir).work_order_lines_clean


def inventory_movements_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed inventory movements with store ID and zero-padded SKU."""
    return Retail.read(spark, data_dir).inventory_movements_clean


def journal_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed ledger postings with store ID, department and signed amount."""
    return Retail.read(spark, data_dir).journal_lines_clean


def bank_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered bank statement lines with the processor, store and batch date parsed from each memo."""
    return Retail.read(spark, data_dir).bank_lines_parse


def daily_department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, cost and volume per store, day and department."""
    return Retail.read(spark, data_dir).daily_department_sales


def card_batches_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected deposit for each card batch, including tax and net of fees."""
    return Retail.read(spark, data_dir).card_batches_expected


def recon_sales_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales against booked revenue, tracing differences to another day, store or department."""
    return Retail.read(spark, data_dir).recon_sales_vs_ledger


def recon_card_vs_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile card batches against deposits, flagging missing, late, short and overcharged settlements."""
    return Retail.read(spark, data_dir).recon_card_vs_bank


def recon_cash_vs_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected cash against bank deposits per store and day."""
    return Retail.read(spark, data_dir).recon_cash_vs_bank


def recon_parts_vs_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each billed part against the stock issued to its work order."""
    return Retail.read(spark, data_dir).recon_parts_vs_inventory


def recon_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sold items that are missing from the product master or were not sold at the effective price."""
    return Retail.read(spark, data_dir).recon_product_master


def recon_units_vs_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units sold at the registers against units recorded as sold in inventory."""
    tables = Retail.read(spark, data_dir)
    return inventory.reconcile_units(
        *tables.together("register_lines", "movements", "store_xref")
    )


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly book stock and how much it overstates on-hand stock, ahead of the physical count."""
    table_names = (
        "movements",
        "register_lines",
        "work_order_lines_clean",
        "store_xref",
        "product_master",
    )
    return inventory.roll_stock_forward(
        *Retail.read(spark, data_dir).together(*table_names)
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate baskets, postings and inventory movements with their excess rows, amounts and units."""
    raw = RawTables.from_parquet(spark, data_dir)
    table_names = (
        "retail_pos_lines",
        "gl_journal",
        "inventory_movements",
        "store_xref",
    )
    return resends.resent_records(*(raw[name] for name in table_names))


def exception_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exceptions from all five checks with stable IDs, amounts and severity."""
    return Retail.read(spark, data_dir).reconciling().exception_ledger


def exception_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable explanation, likely source and recommended action for each exception."""
    return explanations.format_explanations(
        Retail.read(spark, data_dir).reconciling().explained_exceptions
    )


def settlement_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize settlement delays by processor and store."""
    return bank.settlement_delays(
        *Retail.read(spark, data_dir).together("bank_lines", "processors")
    )


def unmapped_part_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely vendor part number for each mistyped one."""
    tables = Retail.read(spark, data_dir)
    lines = staging.work_order_lines(
        tables.raw["auto_work_order_lines"], parts=tables.part_numbers
    )
    return inventory.suggest_part_numbers(lines, tables.part_numbers)


def untraced_deposit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely unpaid batch for each untraced deposit."""
    tables = Retail.read(spark, data_dir)
    return deposits.suggest_batches(
        *tables.together("bank_lines_parse", "amounts_due"), tables.policy
    )


def split_deposit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether batches settled across multiple deposits were paid in full or more than once."""
    tables = Retail.read(spark, data_dir)
    return deposits.reconcile_split_payments(
        *tables.together("amounts_due", "bank_lines"), tables.policy
    )


def unbilled_part_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock that was issued to a work order but not billed on it."""
    tables = Retail.read(spark, data_dir)
    inputs = tables.together(
        "work_order_lines_clean", "inventory_movements_clean", "product_master"
    )
    return inventory.find_unbilled_issues(*inputs)


def offset_pairs_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ledger differences one-to-one so that no posting offsets two shortfalls."""
    tables = Retail.read(spark, data_dir).keeping("ledger_differences")
    return ledger.pair_differences(tables.ledger_differences, tables.policy.tolerance)


def offset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related ledger differences so that an accountant can resolve them as one case."""
    tables = Retail.read(spark, data_dir).keeping("ledger_differences")
    return ledger.cluster_differences(
        tables.ledger_differences, tables.policy.tolerance
    )


def weekly_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items compared, match rate and open amount per check and week."""
    return Retail.read(spark, data_dir).reconciling().weekly_check_summary


def weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, margin and open exceptions per week, store and department."""
    return Retail.read(spark, data_dir).reconciling(margins=True).weekly_scorecard


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly KPIs and their trends."""
    return Retail.read(spark, data_dir).reconciling(margins=True).weekly_kpis


def weekly_check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each check per week: clean, needs review or needs action."""
    return Retail.read(spark, data_dir).reconciling().weekly_check_status


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly metrics by department, with a store total."""
    return Retail.read(spark, data_dir).reconciling(margins=True).store_scorecard


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics and a one-paragraph summary for each week."""
    return Retail.read(spark, data_dir).reconciling().weekly_summary


def exception_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's exceptions ranked by priority."""
    return Retail.read(spark, data_dir).reconciling().exception_worklist


def process_change_effect(
    spark: SparkSession, data_dir: str, changed_on: date = PROCESS_CHANGE_DATE
) -> DataFrame:
    """Compare the weekly open amount before and after a process change."""
    tables = Retail.read(spark, data_dir).reconciling()
    return weekly.compute_process_change_impact(
        *tables.together("report_weeks", "exception_tally"), changed_on
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate basket value quantiles per store and chain-wide."""
    return baskets.compute_basket_quantiles(
        *Retail.read(spark, data_dir).together("register_lines", "store_xref")
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct basket count per product category, by week and overall."""
    tables = Retail.read(spark, data_dir)
    return baskets.count_baskets_by_category(
        staging.with_product(tables.register_lines, tables.product_master)
    )
