import random
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from tallywright.retail import bank, deposits, explanations, inventory, ledger, weekly
from tallywright.retail.findings import (
    CARD_CHECK,
    CASH_CHECK,
    CHECK_TABLES,
    PARTS_CHECK,
    PRODUCT_CHECK,
    exceptions,
)
from tallywright.retail.policy import RetailPolicy
from tallywright.retail.prices import STATUSES as PRODUCT_STATUSES
from tallywright.retail.tables import Retail
from tests.builders import (
    make_work_order_line,
    make_bank_credit,
    make_df,
    issue,
    column_values_sorted_by,
    make_journal_line,
    make_raw_tables,
    make_pos_line,
    make_store,
    values,
)

ONE = Decimal("1.00")


def retail(spark, policy=RetailPolicy(), **source_rows):
    return Retail(make_raw_tables(spark, **source_rows), policy)


def card_deposit(batch_day, posted_day, amount):
    return make_bank_credit(
        f"2026-01-{posted_day:02d}",
        f"ZELVOPAY CARD NET MID 551 BATCH 01{batch_day:02d}",
        amount,
    )


def test_price_periods_use_canonical_product_per_sku_and_last_entry_per_date(spark):
    def make_price_book(*changes):
        return [{"effective_date": day, "price": price} for day, price in changes]

    products = [
        {
            "sku": "1",
            "price_book": make_price_book(
                ("2026-05-10", "3"),
                ("soon", "9"),
                ("2026-01-01", "1"),
                ("2026-05-10", "?"),
            ),
        },
        {"sku": "02", "price_book": []},
        {"sku": "2", "price_book": make_price_book(("2026-01-01", "5"))},
    ]
    assert values(
        retail(spark, products=products).price_periods,
        "sku",
        "effective_from",
        "effective_to",
        "price",
    ) == [
        ("00000001", date(2026, 1, 1), date(2026, 5, 9), ONE),
        ("00000001", date(2026, 5, 10), date(9999, 12, 31), None),
    ]


def test_parses_processor_store_and_batch_date_from_memos(spark):
    memos = {
        " ZELVOPAY MID 551 BATCH 1231": ("ZELVOPAY", "S1", date(2025, 12, 31)),
        "MIRETAB PAY DEP QM-2 BD 20260101": ("MIRETAB", "S2", date(2026, 1, 1)),
        "ORVAULT MID 9 LOC 02 BAG 20261301 BATCH 0101": ("ORVAULT", "S2", None),
        "RENT LOC 01": ("OTHER", "S1", None),
        "zelvopay mid 551": ("OTHER", None, None),
        None: ("OTHER", None, None),
    }
    parsed_df = retail(
        spark,
        bank_transactions=[make_bank_credit("2026-01-02", memo, "1") for memo in memos],
    ).bank_lines_parse
    expected = [
        (line_id, *parsed) for line_id, parsed in enumerate(memos.values(), start=1)
    ]
    assert (
        values(parsed_df, "bank_line_id", "processor", "store_id", "batch_date")
        == expected
    )
    assert values(
        bank.find_unidentified_deposits(parsed_df), "bank_line_id", "reason"
    ) == [(3, "no_batch_date")]


def test_policy_configures_processor_names_and_tolerance(spark):
    policy = RetailPolicy(cash_processor="O'VAULT", tolerance=Decimal("0"))
    cash_deposits = [
        make_bank_credit("2026-01-06", "O'VAULT LOC 01 BAG 20260105", "9.99")
    ]
    lines = [make_pos_line("2026-01-05", "10", tender_type="CASH")]
    tables = retail(
        spark, policy, retail_pos_lines=lines, bank_transactions=cash_deposits
    )
    assert values(tables.recon_cash_vs_bank, "match_status") == ["short"]


def test_tax_is_rounded_per_work_order_but_per_day_for_pos_sales(spark):
    lines = [
        make_pos_line("2026-01-06", "10.50", txn_id=txn_id) for txn_id in ("T1", "T2")
    ]
    work_order_lines = [
        make_work_order_line("W1", "$10.50"),
        make_work_order_line("W2", "$10.50"),
    ]
    stores = [make_store(1, sales_tax_rate="0.07")]
    tables = retail(
        spark,
        store_xref=stores,
        retail_pos_lines=lines,
        auto_work_order_lines=work_order_lines,
    )
    assert column_values_sorted_by(
        tables.card_batches_expected, "batch_date", "card_gross"
    ) == [Decimal("22.48"), Decimal("22.47")]


def test_ledger_differences_are_classified_by_most_likely_offset_type(spark):
    journal_lines = [
        make_journal_line("2026-01-06", "200.50"),
        make_journal_line("2026-01-05", "200.00", entity="602"),
        make_journal_line("2026-01-05", "199.00", account="52"),
        make_journal_line("2026-01-05", "200.00", entity="unknown"),
        make_journal_line("2026-02-01", "1.00"),
        make_journal_line("2026-03-01", "1.01"),
    ]
    recon_df = retail(
        spark,
        retail_pos_lines=[make_pos_line("2026-01-05", "200")],
        gl_journal=journal_lines,
    ).recon_sales_vs_ledger
    assert values(
        recon_df, "string(difference)", "store_id", "match_status", "is_exception"
    ) == [
        ("-200.00", "S1", "timing", True),
        ("1.00", "S1", "matched", False),
        ("1.01", "S1", "unexplained", True),
        ("199.00", "S1", "wrong_department", False),
        ("200.00", None, "unexplained", True),
        ("200.00", "S2", "wrong_store", False),
        ("200.50", "S1", "timing", False),
    ]


def test_card_deposits_are_late_after_six_days_and_excess_fees_require_recurring_shortfalls(
    spark,
):
    settlements = [
        (1, 2, "976.50"),
        (2, 8, "981.50"),
        (3, 10, "981.50"),
        (5, 6, "990"),
        (8, 9, "976.50"),
        (15, 16, "976.50"),
    ]
    tables = retail(
        spark,
        retail_pos_lines=[
            make_pos_line(f"2026-01-{day:02d}", "1000")
            for day in (1, 2, 3, 4, 5, 8, 15)
        ],
        bank_transactions=[
            card_deposit(*deposit) for deposit in [*settlements, (20, 21, "5")]
        ],
    )
    assert values(tables.recon_card_vs_bank, "day(batch_date)", "match_status") == [
        (1, "short"),
        (2, "matched"),
        (3, "late"),
        (4, "missing"),
        (5, "over"),
        (8, "fee_above_contract"),
        (15, "short"),
        (20, "unexpected_deposit"),
    ]


def test_unidentified_and_split_deposits_are_matched_to_batches(spark):
    statement = [
        card_deposit(1, 2, "500.00"),
        card_deposit(1, 3, "481.50"),
        make_bank_credit("2026-01-16", "ZELVOPAY CARD NET", "981.00"),
        make_bank_credit("2026-01-30", "ZELVOPAY CARD NET", "981.50"),
    ]
    lines = [make_pos_line(f"2026-01-{day:02d}", "1000") for day in (1, 2, 3, 17)]
    tables = retail(spark, retail_pos_lines=lines, bank_transactions=statement)
    suggestions_df = deposits.suggest_batches(
        tables.bank_lines_parse, tables.amounts_due, tables.policy
    )
    assert values(
        suggestions_df, "bank_line_id", "candidates", "day(suggested_date)", "gap"
    ) == [
        (3, 2, 3, Decimal("-0.50")),
        (4, 1, 17, 0),
    ]
    split_payments_df = deposits.reconcile_split_payments(
        tables.amounts_due, tables.bank_lines, tables.policy
    )
    assert values(split_payments_df, "day(batch_date)", "deposits", "match_status") == [
        (1, 2, "matched")
    ]


def test_billed_and_issued_parts_are_reconciled_in_both_directions(spark):
    work_order_lines = [
        make_work_order_line("W1", "$40", qty="4", item_code="kv 100"),
        make_work_order_line("W2", "$40", qty="4"),
        make_work_order_line("W3", "$40", qty="4"),
        make_work_order_line("W4", "$40", qty="4", item_code="KV-10O"),
        make_work_order_line("W5", "$40", line_type="LABOR"),
    ]
    issues = [
        issue("W1", 1),
        issue("W1", 3),
        issue("W2", 3),
        issue("W4", 4),
        issue("W5", 2),
    ]
    tables = retail(
        spark, auto_work_order_lines=work_order_lines, inventory_movements=issues
    )
    assert values(
        tables.recon_parts_vs_inventory, "wo_number", "match_status", "amount_at_risk"
    ) == [
        ("W1", "matched", 0),
        ("W2", "qty_mismatch", 6),
        ("W3", "not_issued", 24),
        ("W4", "unmapped_part", 40),
    ]
    clean_lines_df = tables.work_order_lines_clean
    unbilled_df = inventory.find_unbilled_issues(
        clean_lines_df, tables.inventory_movements_clean, tables.product_master
    )
    assert values(unbilled_df, "wo_number", "cost_unbilled", "has_unmapped_part") == [
        ("W4", 24, True),
        ("W5", 12, False),
    ]
    suggestions_df = inventory.suggest_part_numbers(clean_lines_df, tables.part_numbers)
    assert values(suggestions_df, "part_key", "distance", "suggested_sku") == [
        ("KV10O", 1, "00000007")
    ]


def test_offsetting_over_and_undercharges_still_count_as_price_mismatch(spark):
    lines = [
        make_pos_line("2026-01-05", "9", unit_price="9"),
        make_pos_line("2026-01-11", "11", unit_price="11"),
    ]
    recon_df = retail(spark, retail_pos_lines=lines).recon_product_master
    assert values(recon_df, "match_status", "price_impact", "price_charged") == [
        ("price_mismatch", 0, 11)
    ]


def test_severity_depends_on_amount_unless_deposit_is_missing(spark):
    schema = "store_id STRING, business_date DATE, match_status STRING, " + ", ".join(
        f"{col_name} DECIMAL(18,2)"
        for col_name in ("difference", "expected_cash", "deposit_amount")
    )
    rows = [
        {"match_status": "short", "difference": -Decimal(shortfall)}
        for shortfall in ("99.99", "100", "499.99", "500")
    ]
    rows += [
        {"match_status": "missing", "expected_cash": Decimal(5)},
        {"match_status": "matched", "difference": ONE},
    ]
    exceptions_df = exceptions(CASH_CHECK, make_df(spark, schema, rows), RetailPolicy())
    assert column_values_sorted_by(exceptions_df, "amount", "severity") == [
        "High",
        "Low",
        "Medium",
        "Medium",
        "High",
    ]


def test_trends_are_flat_only_below_half_a_percent_and_skip_weeks_without_sales(spark):
    amounts = {5: "1000.00", 12: "1005.00", 26: "1000.00"}
    sales_df = make_df(
        spark,
        "week_start DATE, net_sales DECIMAL(18,2), cost DECIMAL(18,2)",
        [
            (date(2026, 1, day), Decimal(amount), Decimal(0))
            for day, amount in amounts.items()
        ],
    )
    exception_counts_schema = (
        "week_start DATE, exception_type STRING, severity STRING, is_exception BOOLEAN, is_timing BOOLEAN,"
        " items BIGINT, amount DECIMAL(18,2)"
    )
    kpis_df = weekly.compute_kpis(sales_df, make_df(spark, exception_counts_schema, []))
    assert values(kpis_df, "day(week_start)", "sales_trend") == [
        (5, None),
        (12, "up"),
        (26, "flat"),
    ]


def test_every_exception_type_has_an_explanation_template():
    statuses = {
        CARD_CHECK: deposits.CARD_STATUSES,
        CASH_CHECK: deposits.CASH_STATUSES,
        PARTS_CHECK: inventory.PART_STATUSES,
        PRODUCT_CHECK: PRODUCT_STATUSES,
    }
    for check in CHECK_TABLES:
        assert (
            set(statuses.get(check, ledger.STATUSES)) - {"matched"}
            <= explanations.EXPLANATION_TEMPLATES[check].keys()
        )


def test_explanations_are_complete_sentences_even_on_corrupted_data(spark, rough_dir):
    tables = Retail.read(spark, rough_dir).reconciling().keeping_checks()
    explained_df, summary_df = tables.together("explained_exceptions", "weekly_summary")
    for row in explained_df.collect():
        for text in (row.issue, row.detail, row.suggested_action):
            assert text.endswith(".") and "null" not in text
        assert row.exception_type != "fee_above_contract" or row.detail.count("%") == 2
    for week in summary_df.collect():
        assert (
            f"${week.open_amount:,}" in week.summary and week.top_check in week.summary
        )
