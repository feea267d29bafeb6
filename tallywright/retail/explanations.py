"""Human-readable explanations of exceptions: the issue, its likely source system and a suggested action."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywright.functions.formatting import date_text, money_text, format_template
from tallywright.functions.labels import case_by_code
from tallywright.operators.frames import extend, project
from tallywright.operators.joins import look_up
from tallywright.retail.findings import (
    CARD_CHECK,
    CASH_CHECK,
    PARTS_CHECK,
    PRODUCT_CHECK,
    SALES_CHECK,
    exceptions,
)
from tallywright.retail.policy import RetailPolicy


class ExplanationTemplate(NamedTuple):
    """Message templates whose placeholders are SQL expressions over a check's result rows."""

    likely_source: str
    issue: str
    detail: str
    suggested_action: str


_SALES_VS_LEDGER_TEMPLATE = (
    "{department} sold {pos_sales:money} and the ledger holds {gl_sales:money}"
)
_PROCESSOR_SOURCE = "Card processor ({processor})"
_CARD_DEPOSIT_TEMPLATE = "The batch of {batch_date:date} was due {expected_deposit:money} and paid {deposit_amount:money}"
_CASH_HANDLING_SOURCE = "Store cash handling"
_CASH_DEPOSIT_TEMPLATE = "The tills took {expected_cash:money} with tax and the bank counted {deposit_amount:money}"
_BILLED_LINE_TEMPLATE = 'Line {line_no} of work order {wo_number} bills {qty_billed} of "{description}" for {amount:money}'
_ITEM_TEMPLATE = '"{item_description}" (SKU {sku})'

EXPLANATION_TEMPLATES = {
    SALES_CHECK: {
        "timing": ExplanationTemplate(
            "Accounting (posting date)",
            "Revenue was posted one day off.",
            _SALES_VS_LEDGER_TEMPLATE
            + "; the other {abs(difference):money} sits on {counterpart_date:date}.",
            "The two days even out, so only make sure that each day is closed on time.",
        ),
        "wrong_store": ExplanationTemplate(
            "Accounting (store coding)",
            "Revenue was posted to a different store.",
            _SALES_VS_LEDGER_TEMPLATE
            + "; the other {abs(difference):money} sits with {other_store}.",
            "Transfer the amount back from {other_store}.",
        ),
        "wrong_department": ExplanationTemplate(
            "Accounting (account mapping)",
            "Revenue was posted to a different department.",
            _SALES_VS_LEDGER_TEMPLATE
            + "; the other {abs(difference):money} sits with {counterpart_department}.",
            "Transfer the amount back from {counterpart_department} and see which account the feed posts to.",
        ),
        "unexplained_excess": ExplanationTemplate(
            "Accounting (manual entry)",
            "The ledger holds revenue that nobody sold.",
            _SALES_VS_LEDGER_TEMPLATE
            + "; no shortfall elsewhere accounts for the extra {difference:money}.",
            "Look through the day's hand-made entries and undo any that repeats a feed.",
        ),
        "unexplained": ExplanationTemplate(
            "Accounting (missing posting)",
            "Some sales never reached the ledger.",
            _SALES_VS_LEDGER_TEMPLATE
            + "; no excess elsewhere accounts for the missing {abs(difference):money}.",
            "Send the day's closing totals to the ledger again.",
        ),
    },
    CARD_CHECK: {
        "unexpected_deposit": ExplanationTemplate(
            _PROCESSOR_SOURCE,
            "A card deposit belongs to no known batch.",
            "The bank credited {deposit_amount:money} on {deposit_date:date}, and no card sales go with it.",
            "Ask {processor} which store and day the money is for.",
        ),
        "missing": ExplanationTemplate(
            _PROCESSOR_SOURCE,
            "A card batch has not been paid.",
            "Card sales of {card_gross:money} on {batch_date:date} should have brought {expected_deposit:money},"
            " and the statement shows no amount for them.",
            "Search the untraced deposits first, then claim the batch from {processor}.",
        ),
        "late": ExplanationTemplate(
            _PROCESSOR_SOURCE,
            "A card batch was paid in full, but slowly.",
            _CARD_DEPOSIT_TEMPLATE + " after {days_to_deposit} days.",
            "Nothing is owed; raise it with {processor} if it keeps happening.",
        ),
        "fee_above_contract": ExplanationTemplate(
            _PROCESSOR_SOURCE,
            "The processor keeps taking more than its agreed fee.",
            _CARD_DEPOSIT_TEMPLATE
            + ", a fee of {implied_fee_rate:percent} on {card_gross:money}"
            " where {contract_fee_rate:percent} was agreed.",
            "Have {processor} restore the agreed rate and repay {abs(difference):money}.",
        ),
        "short": ExplanationTemplate(
            _PROCESSOR_SOURCE,
            "A card batch was underpaid.",
            _CARD_DEPOSIT_TEMPLATE + ", which is {abs(difference):money} too little.",
            "See whether a chargeback or a second instalment from {processor} covers the gap.",
        ),
        "over": ExplanationTemplate(
            _PROCESSOR_SOURCE,
            "A card batch was overpaid.",
            _CARD_DEPOSIT_TEMPLATE + ", which is {difference:money} too much.",
            "Hold the excess until {processor} has said what it is for.",
        ),
    },
    CASH_CHECK: {
        "unexpected_deposit": ExplanationTemplate(
            _CASH_HANDLING_SOURCE,
            "A cash bag belongs to no day with cash sales.",
            "The bank counted {deposit_amount:money} on {deposit_date:date}, and no takings go with it.",
            "Read the store and date off the carrier's slip for this bag.",
        ),
        "missing": ExplanationTemplate(
            _CASH_HANDLING_SOURCE,
            "A day's cash has not reached the bank.",
            "The tills took {expected_cash:money} with tax, and the statement shows no amount for that day.",
            "Trace the bag from the store safe to the carrier today.",
        ),
        "short": ExplanationTemplate(
            _CASH_HANDLING_SOURCE,
            "A cash bag held less than the tills took.",
            _CASH_DEPOSIT_TEMPLATE + ", which is {abs(difference):money} less.",
            "Compare each till's closing count with the carrier's slip.",
        ),
        "over": ExplanationTemplate(
            _CASH_HANDLING_SOURCE,
            "A cash bag held more than the tills took.",
            _CASH_DEPOSIT_TEMPLATE + ", which is {difference:money} more.",
            "See whether a float or another day's cash went into the bag.",
        ),
    },
    PARTS_CHECK: {
        "unmapped_part": ExplanationTemplate(
            "Auto center (part number entry)",
            "A billed part number is on no vendor list.",
            _BILLED_LINE_TEMPLATE
            + ' under the number "{item_code_raw}", which leads to no SKU.',
            "Put the listed number on the bill so that the part can be booked out.",
        ),
        "not_issued": ExplanationTemplate(
            "Auto center (parts issue)",
            "A billed part is still in stock on paper.",
            _BILLED_LINE_TEMPLATE
            + ", and none was booked out, leaving {amount_at_risk:money} of cost on the shelf.",
            "Book SKU {sku} out to work order {wo_number}.",
        ),
        "qty_mismatch": ExplanationTemplate(
            "Auto center (parts issue)",
            "The bill and the stock record give different quantities.",
            _BILLED_LINE_TEMPLATE
            + ", and {qty_issued} were booked out, a gap of {amount_at_risk:money} at cost.",
            "Count SKU {sku} on the shelf and correct whichever side is wrong.",
        ),
    },
    PRODUCT_CHECK: {
        "not_in_master": ExplanationTemplate(
            "Merchandising (item setup)",
            "The registers sell an item that the product master lacks.",
            "The week saw {units} of "
            + _ITEM_TEMPLATE
            + " sold for {net_sales:money}, at an unknown cost.",
            "Create SKU {sku} with a cost and a price, or take it off the registers.",
        ),
        "price_mismatch": ExplanationTemplate(
            "Store registers (price update)",
            "The registers charge a different price from the price book.",
            "From {first_date_off_price:date} to {last_date_off_price:date}, {units_off_price} of "
            + _ITEM_TEMPLATE
            + " went for {price_charged:money} against a book price of {book_price:money},"
            " a net difference of {abs(price_impact):money}.",
            "Reload the price of SKU {sku} at this store and look for prices keyed in by hand.",
        ),
    },
}

# An unexplained ledger difference uses a different template depending on its sign.
_TEMPLATE_KEY_EXPRS = {
    SALES_CHECK: "if(match_status = 'unexplained' AND difference > 0, 'unexplained_excess', match_status)"
}


def explained_exceptions(
    check: str, rows: DataFrame, store_xref: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Return a check's exceptions with the rendered :class:`ExplanationTemplate` fields and ``counterpart_city``."""
    city_expr = "CAST(NULL AS STRING)"
    if check == SALES_CHECK:
        city_expr = "if(match_status = 'wrong_store', city, NULL)"
        rows = extend(
            look_up(
                rows,
                store_xref.select("store_id", "city"),
                {"store_id": "counterpart_store"},
            ),
            other_store="if(trim(city) <> '', 'the store in ' || city, 'store ' || counterpart_store)",
        )
    key_expr = _TEMPLATE_KEY_EXPRS.get(check, "match_status")
    templates = EXPLANATION_TEMPLATES[check]
    explanation_exprs = {
        field: case_by_code(
            key_expr,
            {
                status: format_template(getattr(template, field))
                for status, template in templates.items()
            },
        )
        for field in ExplanationTemplate._fields
    }
    return exceptions(
        check, rows, policy, **explanation_exprs, counterpart_city=city_expr
    )


def format_explanations(exceptions_df: DataFrame) -> DataFrame:
    """Select each exception's explanation, with its amount and date formatted for display."""
    return project(
        exceptions_df,
        "exception_id",
        "check_name",
        "exception_type",
        f"{money_text('amount')} AS amount_text",
        f"{date_text('business_date')} AS date_text",
        *ExplanationTemplate._fields,
    )
