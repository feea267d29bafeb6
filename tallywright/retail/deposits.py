"""Reconcile card batches and cash takings against bank deposits."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import (
    as_total,
    cents,
    from_cents,
    rounded_ratio,
    total,
)
from tallywright.functions.dates import week_start_monday
from tallywright.functions.labels import all_not_null, variance_status
from tallywright.functions.literals import literal, is_in, named_struct
from tallywright.operators.amounts import search_amounts
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up, full_outer_join
from tallywright.operators.series import count_within_days
from tallywright.retail.bank import IS_DEPOSIT, IS_UNIDENTIFIED_DEPOSIT
from tallywright.retail.policy import RetailPolicy
from tallywright.retail.sales import STORE_DAY_KEYS

BATCH_KEYS = ("processor", "store_id", "batch_date")

CASH_STATUSES = ("unexpected_deposit", "missing", "matched", "short", "over")
CARD_STATUSES = (*CASH_STATUSES, "late", "fee_above_contract")

_DEPOSIT_COLUMNS = {
    "deposit_amount": as_total("amount"),
    "deposit_date": "post_date",
    "bank_line_id": "bank_line_id",
}


def reconcile_cards(
    batches: DataFrame,
    bank_lines: DataFrame,
    processors: DataFrame,
    policy: RetailPolicy,
) -> DataFrame:
    """Reconcile card batches against deposits, returning one row per deposit and per batch with no deposit.

    Deposits are not aggregated, so a split payment produces multiple rows. An isolated shortfall is probably a
    chargeback, while several fee-sized shortfalls in a short window indicate a fee above the contract rate.
    """
    tolerance = literal(policy.tolerance)
    min_excess, max_excess = map(literal, policy.fee_excess)
    deposits = project(
        bank_lines.filter(is_in("processor", policy.card_processors)),
        *BATCH_KEYS,
        **_DEPOSIT_COLUMNS,
    )
    implied_rate = rounded_ratio("card_gross - deposit_amount", "card_gross", 18, 5)
    joined = extend(
        look_up(
            full_outer_join(batches.drop("contract_fee_rate"), deposits, BATCH_KEYS),
            processors,
            ["processor"],
        ),
        days_to_deposit="datediff(deposit_date, batch_date)",
        difference=as_total("deposit_amount - expected_deposit"),
        implied_fee_rate=f"if(card_gross > 0, {implied_rate}, NULL)",
    )
    excess_rate = "implied_fee_rate - contract_fee_rate"
    is_fee_like = f"difference < -{tolerance} AND {excess_rate} >= {min_excess} AND {excess_rate} <= {max_excess}"
    status_overrides = {
        "unexpected_deposit": "card_gross IS NULL",
        "missing": "deposit_amount IS NULL",
        "late": f"abs(difference) <= {tolerance} AND days_to_deposit > {policy.late_after_days}",
        "fee_above_contract": f"{is_fee_like} AND fee_like_nearby >= {policy.fee_pattern_batches}",
    }
    return project(
        count_within_days(
            joined,
            "fee_like_nearby",
            BATCH_KEYS[:2],
            "batch_date",
            is_fee_like,
            policy.fee_pattern_days,
        ),
        *BATCH_KEYS,
        f"{week_start_monday('batch_date')} AS week_start",
        "card_gross",
        "contract_fee_rate",
        "expected_deposit",
        "deposit_amount",
        "deposit_date",
        "days_to_deposit",
        "difference",
        "implied_fee_rate",
        "bank_line_id",
        match_status=variance_status("difference", policy.tolerance, status_overrides),
    )


def reconcile_cash(
    expected_cash: DataFrame, bank_lines: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Reconcile expected cash against deposits, returning one row per deposit and per store-day with no deposit."""
    cash_lines = bank_lines.filter(f"processor = {literal(policy.cash_processor)}")
    deposits = project(
        cash_lines, "store_id", business_date="batch_date", **_DEPOSIT_COLUMNS
    )
    status_overrides = {
        "unexpected_deposit": "expected_cash IS NULL",
        "missing": "deposit_amount IS NULL",
    }
    return project(
        full_outer_join(expected_cash, deposits, STORE_DAY_KEYS),
        *STORE_DAY_KEYS,
        f"{week_start_monday('business_date')} AS week_start",
        "expected_cash",
        "deposit_amount",
        "deposit_date",
        difference=as_total("deposit_amount - expected_cash"),
        bank_line_id="bank_line_id",
        match_status=variance_status("difference", policy.tolerance, status_overrides),
    )


def amounts_due(
    batches: DataFrame, expected_cash: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Union card batches and daily cash takings into a common schema with the ``expected`` deposit amount."""
    return stack(
        [
            project(batches, *BATCH_KEYS, expected="expected_deposit"),
            project(
                expected_cash,
                "store_id",
                processor=literal(policy.cash_processor),
                batch_date="business_date",
                expected="expected_cash",
            ),
        ]
    )


def reconcile_split_payments(
    expected_deposits: DataFrame, bank_lines: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Reconcile each card or cash batch that has multiple deposits against the sum of those deposits.

    The row-level checks report each instalment as short and each duplicate of a full payment as matched.
    """
    deposit_totals = summarize(
        bank_lines.filter(f"{IS_DEPOSIT} AND {all_not_null(BATCH_KEYS)}"),
        BATCH_KEYS,
        deposits="count(*)",
        last_deposit_date="max(post_date)",
        deposited=total("amount"),
    )
    status_overrides = {
        "unexpected_deposit": "expected IS NULL",
        "missing": "deposited IS NULL",
    }
    return extend(
        look_up(deposit_totals.filter("deposits > 1"), expected_deposits, BATCH_KEYS),
        difference=as_total("deposited - expected"),
        match_status=variance_status("difference", policy.tolerance, status_overrides),
    )


def suggest_batches(
    bank_lines: DataFrame,
    expected_deposits: DataFrame,
    policy: RetailPolicy,
    max_days: int = 14,
) -> DataFrame:
    """Suggest the most likely unpaid batch for each unidentified deposit.

    A candidate must match the deposit's processor and amount (within tolerance), be at most ``max_days`` older,
    and match any store or date in the memo. Candidates are ranked by closest amount, then by latest date.
    """

    def build_match_key(date_expr: str, store_expr: str) -> str:
        return named_struct(processor="processor", day=date_expr, store_id=store_expr)

    paid_batch_keys = bank_lines.selectExpr(*BATCH_KEYS).distinct()
    unpaid_batches = look_up(
        expected_deposits.filter(all_not_null([*BATCH_KEYS, "expected"])),
        paid_batch_keys,
        BATCH_KEYS,
        "anti",
    )
    # Emit each batch under two match keys, so it can match deposits both with and without a store ID.
    match_keys = f"explode(array({build_match_key('batch_date', 'store_id')}, {build_match_key('batch_date', 'NULL')}))"
    candidates = project(
        unpaid_batches, pool=match_keys, cents=cents("expected"), offer="store_id"
    )
    lookback_dates = (
        f"transform(sequence(0, {max_days}), age -> date_sub(post_date, age))"
    )
    deposit_days = extend(
        bank_lines.filter(IS_UNIDENTIFIED_DEPOSIT),
        day=f"explode_outer(filter({lookback_dates}, day -> coalesce(batch_date, day) = day))",
    )
    matches = search_amounts(
        extend(
            deposit_days, pool=build_match_key("day", "store_id"), cents=cents("amount")
        ),
        candidates,
        policy.tolerance,
    )

    def build_candidate_struct(match_col: str) -> str:
        ranking_struct = named_struct(
            distance=f"abs(cents - {match_col}.cents)",
            age="datediff(post_date, day)",
            store_id=f"{match_col}.offer",
            day="day",
            gap=f"cents - {match_col}.cents",
        )
        return f"if({match_col} IS NULL, NULL, {ranking_struct})"

    deposit_cols = ("bank_line_id", "processor", "amount")
    suggestions = summarize(
        matches,
        deposit_cols,
        candidates="coalesce(sum(matches), 0)",
        best=f"min(least({build_candidate_struct('below')}, {build_candidate_struct('above')}))",
    )
    return project(
        suggestions,
        *deposit_cols,
        "candidates",
        suggested_store="best.store_id",
        suggested_date="best.day",
        gap=from_cents("best.gap"),
    )
