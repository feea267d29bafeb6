"""Track card exceptions across reconciliation runs by their stable ids."""

from datetime import date

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import total
from tallywright.functions.labels import case_when
from tallywright.functions.literals import literal
from tallywright.incremental.merged import DeliveryId, MergedTable, MergeRule
from tallywright.operators.frames import extend, project, summarize
from tallywright.retail.deposits import BATCH_KEYS, reconcile_cards
from tallywright.retail.findings import CARD_CHECK, exceptions
from tallywright.retail.tables import Retail
from tallywright.sources.scratch import briefly_stored


def find_card_exceptions(tables: Retail, as_of: date | None = None) -> DataFrame:
    """Return card exceptions for the batches and bank lines dated up to ``as_of``, or for all data if it is None."""
    tables.keeping("card_batches_expected", "unnumbered_bank_lines")
    batches, bank_lines, processors = tables.together(
        "card_batches_expected", "unnumbered_bank_lines", "processors"
    )
    if as_of:
        batches = batches.filter(f"batch_date <= {literal(as_of)}")
        bank_lines = bank_lines.filter(f"post_date <= {literal(as_of)}")
    reconciled_df = reconcile_cards(batches, bank_lines, processors, tables.policy)
    exceptions_df = exceptions(
        CARD_CHECK,
        reconciled_df,
        tables.policy,
        processor="processor",
        batch_date="batch_date",
    )
    return exceptions_df.selectExpr(
        "exception_id", *BATCH_KEYS, "exception_type", "amount"
    )


def merge_card_exceptions(
    table: MergedTable, run_id: DeliveryId, exceptions_df: DataFrame
) -> None:
    """Merge a run's full set of exceptions into the table, which compares the latest run with the first.

    Exceptions missing from this run are retained with state ``cleared``. Exceptions with a null id cannot be
    tracked across runs and are written to the ``without_id`` log.
    """
    if table.has(run_id):
        return
    is_first = literal(table.last_delivery() is None)
    baseline = {
        "first_type": f"if({is_first}, exception_type, NULL)",
        "first_amount": f"if({is_first}, amount, NULL)",
    }

    def combine(df: DataFrame) -> DataFrame:
        # Existing rows have no exception_type or amount, so only this run populates the current_* columns.
        merged_df = summarize(
            df,
            ["exception_id", *BATCH_KEYS],
            first_type="min(first_type)",
            first_amount=total("first_amount"),
            current_type="min(exception_type)",
            current_amount=total("amount"),
        )
        state_conditions = {
            "cleared": "current_type IS NULL",
            "new": "first_type IS NULL",
            "unchanged": "current_type = first_type AND current_amount <=> first_amount",
        }
        return extend(merged_df, state=case_when(state_conditions, "changed"))

    rule = MergeRule(
        changes=lambda df: project(
            df.filter("exception_id IS NOT NULL"), "*", **baseline
        ),
        combine=combine,
        logs={"without_id": lambda df: df.filter("exception_id IS NULL")},
    )
    with briefly_stored(table.spark, exceptions_df) as materialized_df:
        table.merge(run_id, materialized_df, rule)
