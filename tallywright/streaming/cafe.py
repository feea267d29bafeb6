"""Streaming reconciliation of cafe card batches against bank deposits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywright.functions.arithmetic import total
from tallywright.functions.labels import all_not_null, variance_status
from tallywright.functions.literals import literal
from tallywright.incremental.merged import MergeRule, partition_by_month
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.retail.bank import parse_bank_lines
from tallywright.retail.sales import net_of_fee
from tallywright.retail.staging import stage_cafe_tenders
from tallywright.retail.tables import Retail
from tallywright.streaming.feeds import start_merge_stream

_BATCH_KEYS = ("store_id", "batch_date")


def start_settlement_tracking(
    shift_stream_df: DataFrame,
    bank_stream_df: DataFrame,
    static_tables: Retail,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the totals and settlement status of each cafe card batch.

    The streams are unioned and aggregated rather than joined, so either side can arrive arbitrarily late and
    no rows are buffered in state. Rows missing a store or batch date are written to the ``unplaced`` log.
    """
    static_tables.keeping("store_xref", "processors")
    policy = static_tables.policy
    is_cafe_processor = f"processor = {literal(policy.cafe_card_processor)}"
    tenders_df = extend(
        stage_cafe_tenders(shift_stream_df, static_tables.store_xref),
        feed="'cafe_shifts'",
    )
    deposits_df = (
        parse_bank_lines(bank_stream_df, static_tables.store_xref, policy)
        .filter(is_cafe_processor)
        .drop("stated")
    )
    fee_rate_df = static_tables.processors.filter(is_cafe_processor).selectExpr(
        "contract_fee_rate"
    )

    def build_entries(df: DataFrame) -> DataFrame:
        return project(
            df.filter(all_not_null(_BATCH_KEYS)),
            *_BATCH_KEYS,
            shifts="if(feed = 'cafe_shifts', 1L, 0L)",
            deposits="1L - shifts",
            card_gross="card_total",
            deposit_amount="amount",
        )

    def reconcile_batches(df: DataFrame) -> DataFrame:
        batch_totals_df = summarize(
            df,
            _BATCH_KEYS,
            shifts="sum(shifts)",
            deposits="sum(deposits)",
            card_gross=total("card_gross"),
            paid=total("deposit_amount"),
        )
        unmatched_conditions = {
            "unexpected_deposit": "card_gross IS NULL",
            "awaiting": "paid IS NULL",
        }
        return project(
            batch_totals_df.withColumn("fee_rate", fee_rate_df.scalar()),
            "* EXCEPT (paid, fee_rate)",
            expected_deposit=net_of_fee("card_gross", "fee_rate"),
            deposit_amount="paid",
            status=variance_status(
                "paid - expected_deposit", policy.tolerance, unmatched_conditions
            ),
        )

    def get_rejected_rows(df: DataFrame) -> DataFrame:
        rejected_df = df.filter(f"NOT {all_not_null(_BATCH_KEYS)}")
        return extend(
            rejected_df, reason="if(store_id IS NULL, 'no_store', 'no_batch_date')"
        )

    combined_df = stack([tenders_df, extend(deposits_df, feed="'bank_transactions'")])
    rule = MergeRule(
        build_entries,
        reconcile_batches,
        partition_by_month("batch_date"),
        {"unplaced": get_rejected_rows},
    )
    return start_merge_stream(combined_df, rule, output_dir, interval)
