"""Parse bank statements to identify the processor, store and batch date of each credit."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import total_or_zero
from tallywright.functions.dates import business_days_after, latest_month_day
from tallywright.functions.labels import all_not_null, case_when
from tallywright.functions.literals import literal
from tallywright.functions.parsing import compact_date
from tallywright.functions.text import regexp_extract_or_null
from tallywright.operators.frames import ascending, extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import add_row_numbers
from tallywright.retail.policy import OTHER, RetailPolicy
from tallywright.retail.staging import with_store_id
from tallywright.sources.schemas import SOURCES

# Memo regexes for the store code (keyed by crosswalk column, most reliable first) and the batch date.
STORE_PATTERNS = {
    "card_merchant_id": r"MID (\d+)",
    "cafe_merchant_id": r"PAY DEP ([A-Z]{2}-\d+)",
    "retail_store_no": r"LOC (\d+)",
}
FULL_DATE_PATTERN = r"(?:BD|BAG) (\d{8})"
MONTH_DAY_PATTERN = r"BATCH (\d{4})"

IS_DEPOSIT = f"processor <> '{OTHER}'"
IS_UNIDENTIFIED_DEPOSIT = f"{IS_DEPOSIT} AND (store_id IS NULL OR batch_date IS NULL)"


def parse_bank_lines(
    transactions_df: DataFrame, store_xref: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Parse statement lines and their memos, keeping the raw values in ``stated``. Supports streaming input."""
    typed_expr = SOURCES["bank_transactions"].typed
    lines_df = extend(
        transactions_df,
        posted=typed_expr("post_date"),
        full_date=regexp_extract_or_null("description", FULL_DATE_PATTERN),
        month_day=regexp_extract_or_null("description", MONTH_DAY_PATTERN),
        **{
            f"memo_{xref_column}": regexp_extract_or_null("description", pattern)
            for xref_column, pattern in STORE_PATTERNS.items()
        },
    )
    for xref_column in STORE_PATTERNS:
        lines_df = with_store_id(
            lines_df,
            store_xref,
            xref_column,
            f"memo_{xref_column}",
            f"store_by_{xref_column}",
        )
    processor_conditions = {
        name: f"startswith(trim(description), {literal(name)})"
        for name in policy.processors
    }
    return project(
        lines_df,
        post_date="posted",
        description="trim(description)",
        amount=typed_expr("amount"),
        processor=case_when(processor_conditions, OTHER),
        batch_date=f"if(full_date IS NULL, {latest_month_day('month_day', 'posted')}, {compact_date('full_date')})",
        store_id=f"coalesce({', '.join(f'store_by_{xref_column}' for xref_column in STORE_PATTERNS)})",
        stated="struct(post_date, description, amount)",
    )


def add_bank_line_id(lines_df: DataFrame) -> DataFrame:
    """Add ``bank_line_id``, ordered by the raw values. It shifts when lines are added, so it is not a stable key."""
    order_by = ascending("stated.post_date", "stated.description", "stated.amount")
    return add_row_numbers(lines_df, "bank_line_id", order_by).selectExpr(
        "bank_line_id", "* EXCEPT (bank_line_id, stated)"
    )


def find_unidentified_deposits(lines_df: DataFrame) -> DataFrame:
    """Return processor deposits missing a store or batch date, which can indicate a changed memo format."""
    reason_conditions = {
        "no_store": "batch_date IS NOT NULL",
        "no_batch_date": "store_id IS NOT NULL",
    }
    output_columns = ("bank_line_id", "post_date", "description", "amount", "processor")
    return project(
        lines_df.filter(IS_UNIDENTIFIED_DEPOSIT),
        *output_columns,
        reason=case_when(reason_conditions, "neither"),
    )


def settlement_delays(lines_df: DataFrame, processors_df: DataFrame) -> DataFrame:
    """Summarize settlement lag in business days per processor and store, counting deposits over the usual lag."""
    identified_df = lines_df.filter(
        f"{IS_DEPOSIT} AND {all_not_null(['store_id', 'batch_date', 'post_date'])}"
    )
    lags_df = extend(
        look_up(identified_df, processors_df, ["processor"]),
        lag=business_days_after("batch_date", "post_date"),
    )
    return summarize(
        lags_df,
        ["processor", "store_id"],
        deposits="count(*)",
        slow_deposits="count_if(lag > usual_lag)",
        slow_amount=total_or_zero("amount", "lag > usual_lag"),
        mean_lag="avg(lag)",
        max_lag="max(lag)",
    )
