"""Dependency graph of the retail tables."""

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from tallywright.functions.text import alphanumeric_key, pad_sku
from tallywright.operators.frames import project, stack
from tallywright.retail import (
    bank,
    deposits,
    explanations,
    findings,
    inventory,
    ledger,
    prices,
    sales,
    staging,
    weekly,
)
from tallywright.retail.policy import RetailPolicy
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.schemas import SOURCES
from tallywright.sources.scratch import materialize
from tallywright.table_set import TableSet, table


class Retail(TableSet):
    """Tables derived from a retail chain's register, cafe, workshop, inventory, ledger and bank data."""

    # Small tables reused across steps of a full reconciliation, and the tables that provide cost and volume.
    SHARED_STEPS = ("register_takings", "workshop_takings", "cafe_days")
    MARGIN_STEPS = ("register_days", "workshop_days")

    def __init__(self, raw: RawTables, policy: RetailPolicy = RetailPolicy()):
        super().__init__(raw)
        self.policy = policy
        self._statement = "bank_lines_parse"

    def without_line_ids(self) -> Self:
        """Leave ``bank_line_id`` null in the two bank checks to avoid sorting the bank statement."""
        self._statement = "unnumbered_bank_lines"
        return self.keeping(self._statement)

    def reconciling(self, margins: bool = False) -> Self:
        """Configure materialization for reports that span all five checks, none of which needs ``bank_line_id``.

        If ``margins`` is true, cost and volume are computed in the same pass over the lines as receipts.
        """
        return self.without_line_ids().keeping(
            *self.SHARED_STEPS, *(self.MARGIN_STEPS if margins else ())
        )

    def keeping_checks(self) -> Self:
        """Mark the five check tables for materialization, for jobs that read them more than once."""
        return self.keeping(*findings.CHECK_TABLES.values())

    def located(self, df: DataFrame) -> DataFrame:
        """Replace the ``store_no`` column with ``store_id``."""
        return staging.located(df, self.store_xref)

    def _from_each_check(
        self,
        reducer: Callable[[str, DataFrame], DataFrame],
        matched_too: bool = False,
        without: str | None = None,
    ) -> DataFrame:
        """Apply ``reducer`` to each check's name and DataFrame, and union the reduced results.

        If a check table is not materialized, its reduced result is materialized instead, so that all five
        checks run concurrently rather than waiting for the slowest one's inputs.
        """
        table_names = {
            check: name
            for check, name in findings.CHECK_TABLES.items()
            if check != without
        }
        if not matched_too and not self.is_written("recon_product_master"):
            table_names[findings.PRODUCT_CHECK] = "product_problems"

        def reduce_check(check: str) -> DataFrame:
            result = reducer(check, self[table_names[check]])
            return (
                result
                if self.is_written(table_names[check])
                else materialize(result, table_names[check])
            )

        return stack(run_in_parallel(self.spark, reduce_check, table_names))

    # Manually maintained reference tables, not deduplicated so that checks can detect key conflicts.

    @table
    def store_xref(self) -> DataFrame:
        return self.raw["store_xref"]

    @table
    def account(self) -> DataFrame:
        return self.raw["account"]

    @table
    def processor(self) -> DataFrame:
        return self.raw["processor"]

    @table
    def products(self) -> DataFrame:
        return project(self.raw["products"], sku=pad_sku("sku"))

    @table
    def price_book(self) -> DataFrame:
        effective_date = SOURCES["price_book"].typed("effective_date")
        return project(
            self.raw["price_book"], sku=pad_sku("sku"), effective_date=effective_date
        )

    @table
    def auto_part_xref(self) -> DataFrame:
        return project(
            self.raw["auto_part_xref"],
            sku=pad_sku("sku"),
            part_key=alphanumeric_key("vendor_part_no"),
        )

    # Master data with one row per key.

    @table
    def store_dimension(self) -> DataFrame:
        return staging.store_dimension(self.store_xref)

    @table
    def product_master(self) -> DataFrame:
        return staging.product_master(self.raw["products"])

    @table
    def price_history(self) -> DataFrame:
        return staging.price_history(self.raw["price_book"], self.raw["products"])

    @table
    def price_periods(self) -> DataFrame:
        return staging.price_periods(self.price_history)

    @table
    def part_numbers(self) -> DataFrame:
        return staging.part_numbers(self.raw["auto_part_xref"])

    @table
    def processors(self) -> DataFrame:
        return staging.processors(self.processor)

    # Staged extracts, typed and mapped to standard keys.

    @table
    def register_lines(self) -> DataFrame:
        """Typed register lines, before any lookup joins."""
        return staging.register_lines(self.raw["retail_pos_lines"])

    @table
    def register_lines_clean(self) -> DataFrame:
        return staging.with_product(
            self.located(self.register_lines), self.product_master
        )

    @table
    def cafe_sales_clean(self) -> DataFrame:
        return staging.stage_cafe_sales(
            self.raw["cafe_shift_sales"], self.store_xref, self.raw["menu"]
        )

    @table
    def cafe_tenders_clean(self) -> DataFrame:
        return staging.stage_cafe_tenders(self.raw["cafe_shifts"], self.store_xref)

    @table
    def work_order_lines(self) -> DataFrame:
        """Work order lines with ``store_id`` but without part SKUs."""
        return staging.work_order_lines(
            self.raw["auto_work_order_lines"], self.store_xref
        )

    @table
    def work_order_lines_clean(self) -> DataFrame:
        return staging.work_order_lines(
            self.raw["auto_work_order_lines"], self.store_xref, self.part_numbers
        )

    @table
    def movements(self) -> DataFrame:
        """Typed inventory movements, before any lookup joins."""
        return staging.inventory_movements(self.raw["inventory_movements"])

    @table
    def inventory_movements_clean(self) -> DataFrame:
        return self.located(self.movements)

    @table
    def journal_lines_clean(self) -> DataFrame:
        return staging.stage_journal_lines(
            self.raw["gl_journal"], self.store_xref, self.account
        )

    @table
    def bank_lines(self) -> DataFrame:
        """Parsed bank statement lines without line IDs, which would require a global sort."""
        return bank.parse_bank_lines(
            self.raw["bank_transactions"], self.store_xref, self.policy
        )

    @table
    def bank_lines_parse(self) -> DataFrame:
        return bank.add_bank_line_id(self.bank_lines)

    @table
    def unnumbered_bank_lines(self) -> DataFrame:
        return project(
            self.bank_lines,
            "* EXCEPT (description, stated)",
            bank_line_id="CAST(NULL AS BIGINT)",
        )

    # Daily aggregates per store.

    @table
    def register_days(self) -> DataFrame:
        return sales.register_days(
            self.register_lines_clean, self.store_xref, self.policy
        )

    @table
    def workshop_days(self) -> DataFrame:
        return sales.workshop_days(
            self.work_order_lines_clean,
            self.store_xref,
            self.product_master,
            self.policy,
        )

    @table
    def cafe_days(self) -> DataFrame:
        return sales.aggregate_daily_cafe_sales(self.cafe_sales_clean)

    @table
    def register_takings(self) -> DataFrame:
        """Daily register receipts. Includes cost and volume only if ``register_days`` is materialized."""
        if self.is_written("register_days"):
            return self.register_days
        return sales.aggregate_register_receipts(
            self.located(sales.aggregate_by_tender(self.register_lines)),
            self.store_xref,
        )

    @table
    def workshop_takings(self) -> DataFrame:
        """Daily workshop receipts. Includes cost only if ``workshop_days`` is materialized."""
        if self.is_written("workshop_days"):
            return self.workshop_days
        return sales.aggregate_workshop_receipts(self.work_order_lines, self.store_xref)

    @table
    def daily_department_sales(self) -> DataFrame:
        return sales.build_department_sales(
            *self.together("register_days", "cafe_days", "workshop_days")
        )

    @table
    def daily_revenue(self) -> DataFrame:
        """Daily department revenue. Includes cost and volume only if ``daily_department_sales`` is materialized."""
        if self.is_written("daily_department_sales"):
            return self.daily_department_sales
        return sales.build_department_revenue(
            *self.together("register_takings", "cafe_days", "workshop_takings")
        )

    @table
    def card_batches_expected(self) -> DataFrame:
        inputs = self.together(
            "register_takings", "workshop_takings", "cafe_tenders_clean", "processors"
        )
        return sales.build_card_batches(*inputs, self.policy)

    @table
    def cash_expected(self) -> DataFrame:
        return sales.expected_cash(
            *self.together("register_takings", "workshop_takings", "cafe_tenders_clean")
        )

    @table
    def amounts_due(self) -> DataFrame:
        self.keeping("register_takings", "workshop_takings")
        return deposits.amounts_due(
            *self.together("card_batches_expected", "cash_expected"), self.policy
        )

    @table
    def ledger_differences(self) -> DataFrame:
        return ledger.compute_differences(
            *self.together("daily_revenue", "journal_lines_clean")
        )

    # The five reconciliation checks.

    @table
    def recon_sales_vs_ledger(self) -> DataFrame:
        self.keeping("ledger_differences")
        return ledger.explain_differences(
            self.ledger_differences, self.policy.tolerance
        )

    @table
    def recon_card_vs_bank(self) -> DataFrame:
        self.keeping("card_batches_expected")
        inputs = self.together("card_batches_expected", self._statement, "processors")
        return deposits.reconcile_cards(*inputs, self.policy)

    @table
    def recon_cash_vs_bank(self) -> DataFrame:
        self.keeping("cash_expected")
        return deposits.reconcile_cash(
            *self.together("cash_expected", self._statement), self.policy
        )

    @table
    def recon_parts_vs_inventory(self) -> DataFrame:
        inputs = self.together(
            "work_order_lines_clean", "inventory_movements_clean", "product_master"
        )
        return inventory.reconcile_parts(*inputs)

    @table
    def priced_lines(self) -> DataFrame:
        if self.is_written("register_lines_clean"):
            return prices.with_effective_price(
                self.register_lines_clean, self.price_history
            )
        return prices.with_effective_price(
            self.located(self.register_lines), self.price_history
        )

    @table
    def recon_product_master(self) -> DataFrame:
        lines = (
            self.register_lines_clean
            if self.is_written("register_lines_clean")
            else self.register_lines
        )
        return prices.reconcile_products(
            self.priced_lines, prices.rank_descriptions(lines)
        )

    @table
    def product_problems(self) -> DataFrame:
        """Product check results for only the few failing lines, which are sufficient to derive its exceptions."""
        return prices.reconcile_products(
            self.located(
                prices.find_price_exceptions(self.register_lines, self.price_history)
            )
        )

    # Exceptions and the weekly report.

    @table
    def exceptions(self) -> DataFrame:
        return self._from_each_check(partial(findings.exceptions, policy=self.policy))

    @table
    def exception_ledger(self) -> DataFrame:
        return findings.exception_ledger(self.exceptions, self.store_xref)

    @table
    def explained_exceptions(self) -> DataFrame:
        """Exception ledger with explanation text, which cannot be joined on later because IDs may not be unique."""
        explain = partial(
            explanations.explained_exceptions,
            store_xref=self.store_xref,
            policy=self.policy,
        )
        extra_cols = (*explanations.ExplanationTemplate._fields, "counterpart_city")
        return findings.exception_ledger(
            self._from_each_check(explain), self.store_xref, *extra_cols
        )

    @table
    def weekly_tally(self) -> DataFrame:
        def aggregate_findings(check: str, df: DataFrame) -> DataFrame:
            return findings.weekly_tally(
                findings.build_findings(check, df, self.policy)
            )

        return self._from_each_check(aggregate_findings, matched_too=True)

    @table
    def exception_tally(self) -> DataFrame:
        """Weekly exception totals. Includes matched items only if ``weekly_tally`` is materialized."""
        return (
            self.weekly_tally
            if self.is_written("weekly_tally")
            else findings.weekly_tally(self.exceptions)
        )

    @table
    def department_tally(self) -> DataFrame:
        """Weekly exception totals for department-level reports.

        Cash exceptions belong to no single department, so the cash check is skipped unless
        ``weekly_tally`` or ``exceptions`` is materialized.
        """
        if self.is_written("weekly_tally") or self.is_written("exceptions"):
            return self.exception_tally
        non_cash_exceptions = self._from_each_check(
            partial(findings.exceptions, policy=self.policy),
            without=findings.CASH_CHECK,
        )
        return findings.weekly_tally(non_cash_exceptions)

    @table
    def weekly_sales(self) -> DataFrame:
        return weekly.aggregate_weekly_sales(self.daily_department_sales)

    @table
    def report_weeks(self) -> DataFrame:
        return weekly.report_weeks(self.daily_revenue)

    @table
    def weekly_check_summary(self) -> DataFrame:
        return weekly.build_check_summary(self.weekly_tally)

    @table
    def weekly_scorecard(self) -> DataFrame:
        return weekly.build_scorecard(
            *self.together("weekly_sales", "department_tally")
        )

    @table
    def weekly_kpis(self) -> DataFrame:
        return weekly.compute_kpis(*self.together("weekly_sales", "weekly_tally"))

    @table
    def weekly_check_status(self) -> DataFrame:
        return weekly.build_check_status(*self.together("report_weeks", "weekly_tally"))

    @table
    def store_scorecard(self) -> DataFrame:
        inputs = self.together(
            "weekly_sales", "report_weeks", "exception_tally", "store_dimension"
        )
        return weekly.store_scorecard(*inputs)

    @table
    def weekly_summary(self) -> DataFrame:
        return weekly.summary(*self.together("report_weeks", "weekly_tally"))

    @table
    def exception_worklist(self) -> DataFrame:
        return weekly.build_worklist(*self.together("exception_ledger", "report_weeks"))
