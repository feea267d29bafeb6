"""Streaming point-of-sale jobs: running daily sales per store and alerts for mispriced lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywright.functions.arithmetic import total_or_zero
from tallywright.functions.labels import all_not_null
from tallywright.incremental.merged import MergeRule, partition_by_month
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.retail.prices import build_price_alerts, find_price_exceptions
from tallywright.retail.sales import STORE_DAY_KEYS
from tallywright.retail.staging import register_lines
from tallywright.retail.tables import Retail
from tallywright.streaming.feeds import (
    create_checkpointed_writer,
    start_merge_stream,
    flag_new_keys,
)


def start_daily_receipts(
    stream_df: DataFrame,
    static_tables: Retail,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains line counts, transaction counts and sales by tender type per store and day.

    A transaction is counted once even if its lines span several micro-batches. Lines missing a store or date
    are written to the ``unplaced`` log with their raw store number and timestamp.
    """
    static_tables.keeping("store_xref")
    is_line = "is_new IS NULL"
    has_store_and_date = all_not_null(STORE_DAY_KEYS)
    transaction_key = ("store_no", "business_date", "txn_id")
    parsed_df = register_lines(stream_df, time_sent="txn_ts")
    lines_df = parsed_df.selectExpr(
        *transaction_key, "txn_ts", "time_sent", "line_amount", "tender_type"
    )
    new_transactions_df = flag_new_keys(parsed_df, transaction_key).filter("is_new")

    def build_sales_metrics(df: DataFrame) -> DataFrame:
        return project(
            static_tables.located(df).filter(has_store_and_date),
            *STORE_DAY_KEYS,
            lines=f"if({is_line}, 1L, 0L)",
            transactions=f"if({is_line}, 0L, 1L)",
            net_sales="line_amount",
            card_sales="if(tender_type = 'CARD', line_amount, NULL)",
            cash_sales="if(tender_type = 'CASH', line_amount, NULL)",
            last_txn_ts="txn_ts",
        )

    def aggregate_by_store_day(df: DataFrame) -> DataFrame:
        return summarize(
            df,
            STORE_DAY_KEYS,
            lines="sum(lines)",
            transactions="sum(transactions)",
            **{
                column: total_or_zero(column)
                for column in ("net_sales", "card_sales", "cash_sales")
            },
            last_txn_ts="max(last_txn_ts)",
        )

    def get_rejected_rows(df: DataFrame) -> DataFrame:
        rejected_df = static_tables.located(
            extend(df.filter(is_line), number="store_no")
        ).filter(f"NOT {has_store_and_date}")
        reason_expr = "if(store_id IS NULL, 'no_store', 'no_date')"
        return project(
            rejected_df,
            "* EXCEPT (is_new, number)",
            store_no="number",
            reason=reason_expr,
        )

    rule = MergeRule(
        build_sales_metrics,
        aggregate_by_store_day,
        partition_by_month("business_date"),
        {"unplaced": get_rejected_rows},
    )
    return start_merge_stream(
        stack([lines_df, new_transactions_df]), rule, output_dir, interval
    )


def start_price_alerts(
    stream_df: DataFrame,
    static_tables: Retail,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends an alert for each line with a price exception.

    A line is an exception if its item is unlisted or its price differs from the one effective on the sale date.
    """
    static_tables.keeping("store_xref", "price_history")
    exceptions_df = static_tables.located(
        find_price_exceptions(register_lines(stream_df), static_tables.price_history)
    )
    writer = create_checkpointed_writer(
        build_price_alerts(exceptions_df), output_dir, interval
    )
    return writer.format("parquet").start(f"{output_dir}/alerts")


def read_price_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the price alerts from all committed micro-batches."""
    return spark.read.parquet(f"{output_dir}/alerts")
