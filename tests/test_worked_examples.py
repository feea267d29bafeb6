"""Test report queries against hand-calculated results for a small synthetic dataset."""

import json
from decimal import Decimal
from hashlib import md5

import pytest

from tallywright.catalog import QUERIES
from tallywright.quality.totals import sales_conserved
from tallywright.retail.findings import (
    CARD_CHECK,
    CASH_CHECK,
    PARTS_CHECK,
    PRODUCT_CHECK,
    SALES_CHECK,
)
from tallywright.retail.tables import Retail
from tests.builders import (
    LOOKUPS,
    SCHOOL_DAYS,
    make_work_order_line,
    make_bank_credit,
    make_lookup_entry,
    issue,
    make_attendance_row,
    write_parquet_tables,
    make_journal_line,
    make_pos_line,
    make_student,
    values,
    visit,
)
from tests.comparing import precompute_results

# Start dates (Mondays) of the two trading weeks. Expected results identify a week by day(week_start).
OLD, NEW = "2025-12-29", "2026-01-05"


def make_sale_movement(movement_date, qty, location="01"):
    return {
        "item_no": "7",
        "location": location,
        "movement_type": "SALE",
        "movement_date": movement_date,
        "qty": str(-qty),
    }


RETAIL_TABLES = {
    "retail_pos_lines": [
        make_pos_line(OLD, "100.00", qty="10", txn_id="T0", tender_type="CASH"),
        make_pos_line(NEW, "200.00", qty="20"),
        make_pos_line(NEW, "50.00", sku="9"),
        make_pos_line(NEW, "30.00", qty=None, txn_id="T2", tender_type="CASH"),
    ],
    "cafe_shifts": [
        {
            "location": "nook-1",
            "business_date": "1/5/2026",
            "batch_date": "1/5/2026",
            "card_total": "50.00",
            "cash_total": "0.00",
            "item_sales": [
                {"item_code": "tea", "qty_sold": "4", "gross_sales": "40.00"},
                {"item_code": "pie", "qty_sold": "1", "gross_sales": "10.00"},
            ],
        }
    ],
    "auto_work_order_lines": [
        make_work_order_line("W1", "30.00", qty="2"),
        make_work_order_line("W1", "100.00", line_type="LABOR", line_no="2"),
        make_work_order_line("W2", "600.00", item_code="ZZ"),
        make_work_order_line("W2", "5.00", line_type="FEE"),
        make_work_order_line("W3", "20.00", item_code="YY"),
    ],
    "inventory_movements": [
        {**issue("W1", 2), "movement_date": NEW},
        make_sale_movement(OLD, 10),
        make_sale_movement(NEW, 18),
        make_sale_movement(NEW, 3, "02"),
    ],
    # The first posting is $10 short, café sales post a day late, and Auto Center sales post to the wrong store.
    "gl_journal": [
        make_journal_line(OLD, "90.00"),
        make_journal_line(NEW, "280.00"),
        make_journal_line("2026-01-06", "50.00", account="52"),
        make_journal_line(NEW, "755.00", entity="602", account="53"),
    ],
    # The second cash deposit is missing, the card batch (1,005.00 less an 18.59 fee) is 100 short, and the café settles a week late.
    "bank_transactions": [
        make_bank_credit(
            "2025-12-30", "ORVAULT CASH DROP LOC 01 BAG 20251229", "100.00"
        ),
        make_bank_credit(
            "2026-01-08", "ZELVOPAY CARD NET MID 551 BATCH 0105", "886.41"
        ),
        make_bank_credit("2026-01-12", "MIRETAB PAY DEP QM-1 BD 20260105", "49.00"),
    ],
}

ABSENCES = {
    (1, "2025-09-01"): "Unexcused",
    (1, "2025-09-08"): "Excused",
    (3, "2025-09-09"): "Excused",
}

SCHOOL_TABLES = {
    "students": [
        make_student(1),
        make_student(2, grade_level="10"),
        make_student(3, school_code="SC2", grade_level="K"),
        make_student(4, school_code="SC2"),
    ],
    "attendance_daily": [
        *(
            make_attendance_row(
                student_id,
                day,
                "A" if (student_id, day) in ABSENCES else "P",
                absence_type=ABSENCES.get((student_id, day)),
                school_code=school,
            )
            for student_id, school in ((1, "SC1"), (2, "SC1"), (3, "SC2"))
            for day in SCHOOL_DAYS[:20]
        ),
        *(
            make_attendance_row(4, "2025-09-01", status, school_code="SC2")
            for status in "AP"
        ),
        *[make_attendance_row(99, "2025-09-01")] * 2,
    ],
}

ILI_REPORT = {
    "region": "zr",
    "epiweek": 202537,
    "issue": 202538,
    "ili": 2.5,
    "release_date": "2025-09-19",
}

CLINIC_TABLES = {
    "encounters": [
        visit(1, "2025-09-01", "J11.1"),
        visit(2, "2025-09-02"),
        visit(3, "2025-09-08", "J11.1"),
        *(visit(encounter_no, "2025-09-09") for encounter_no in (4, 5, 6)),
        visit(6, "2025-09-15"),
        visit(7, "2025-10-06", facility_id="F2"),
        visit(8, "2025-10-06", "J11.1", patient_age="3"),
        visit(9, "2025-10-06", facility_id=" f9"),
    ],
    "lookups": [
        *LOOKUPS,
        make_lookup_entry(
            "surveillance",
            "a.json",
            body=json.dumps({"result": 1, "epidata": [ILI_REPORT]}),
        ),
    ],
}

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    # Retail cost is 20 x 6 + 80% of 50 + 80% of 30. Auto Center cost is 2 x 6 + 45% of 100 + 78% of 620 + 0 for the fee.
    "daily_department_sales": (
        "true",
        "day(business_date), department, net_sales, cost, transactions, cost_estimated",
        [
            (5, "Auto Center", 755, Decimal("540.60"), 3, True),
            (5, "Café", 50, 10, 5, False),
            (5, "Retail", 280, 184, 2, True),
            (29, "Retail", 100, 60, 1, False),
        ],
    ),
    "weekly_scorecard": (
        "true",
        "day(week_start), department, gross_margin, gross_margin_pct, open_exceptions, open_amount",
        [
            (5, "Auto Center", Decimal("214.40"), Decimal("0.2840"), 3, 755 + 600 + 20),
            (5, "Café", 40, Decimal("0.8"), 0, 0),
            (5, "Retail", 96, Decimal("0.3429"), 1, 50),
            (29, "Retail", 40, Decimal("0.4"), 1, 10),
        ],
    ),
    # Each offsetting pair in the ledger counts as two unmatched items and one exception.
    "weekly_check_summary": (
        "true",
        "check_name, day(week_start), items_checked, match_rate, exceptions, open_exceptions, open_amount, "
        "timing_amount",
        [
            (PARTS_CHECK, 5, 3, Decimal("0.3333"), 2, 2, 620, 0),
            (CARD_CHECK, 5, 2, 0, 2, 1, 100, 49),
            (CASH_CHECK, 5, 1, 0, 1, 1, 30, 0),
            (CASH_CHECK, 29, 1, 1, 0, 0, 0, 0),
            (PRODUCT_CHECK, 5, 2, Decimal("0.5"), 1, 1, 50, 0),
            (PRODUCT_CHECK, 29, 1, 1, 0, 0, 0, 0),
            (SALES_CHECK, 5, 5, Decimal("0.2"), 2, 1, 755, 50),
            (SALES_CHECK, 29, 1, 0, 1, 1, 10, 0),
        ],
    ),
    # The total adds the card batch shortfall and the missing cash deposit to the department subtotal of 1,425.
    "store_scorecard": (
        "department IN ('Total', 'Café')",
        "day(week_start), store_id, net_sales, prior_sales, sales_change, open_amount, cross_department_exceptions",
        [
            (5, "S1", 50, None, None, 0, None),
            (5, "S1", 1085, 100, 9.85, 1555, 2),
            (5, "S2", 0, 0, None, 0, 0),
            (29, "S1", 100, 0, None, 10, 0),
            (29, "S2", 0, 0, None, 0, 0),
        ],
    ),
    "exception_worklist": (
        "day(week_start) = 5",
        "section, position, severity, section_count, section_amount, low_amount",
        [
            (PARTS_CHECK, 1, "High", 2, 620, 20),
            (PARTS_CHECK, 2, "Low", 2, 620, 20),
            (CARD_CHECK, 1, "Medium", 1, 100, 0),
            (CASH_CHECK, 1, "High", 1, 30, 0),
            (PRODUCT_CHECK, 1, "Low", 1, 50, 50),
            (SALES_CHECK, 1, "High", 1, 755, 0),
            ("Timing", 1, "Low", 2, 99, 99),
            ("Timing", 2, "Low", 2, 99, 99),
        ],
    ),
    "process_change_effect": (
        "exception_type IN ('ALL', 'unexplained', 'unmapped_part')",
        "exceptions_before, exceptions_after, weekly_amount_before, weekly_amount_after, relative_change",
        [(0, 2, 0, 620, None), (1, 0, 10, 0, -1), (1, 6, 10, 1555, 154.5)],
    ),
    "explained_exceptions": (
        f"check_name = '{SALES_CHECK}'",
        "amount, counterpart_city, detail LIKE '%the store in Town 2.'",
        [(10, None, False), (50, None, False), (755, "Town 2", True)],
    ),
    # In the second week, 20 units are billed at the POS and 2 on a work order, but only 18 and 2 are deducted from inventory.
    "stock_roll_forward": (
        "true",
        "store_id, int(sku), opening_units, sold, issued, closing_units, billed, overstated_units, overstated_cost",
        [
            ("S1", 7, -10, 18, 2, -30, 22, 2, 12),
            ("S1", 7, 0, 10, 0, -10, 10, 0, 0),
            ("S1", 9, 0, 0, 0, 0, 1, 1, None),
            ("S2", 7, 0, 3, 0, -3, 0, -3, -18),
        ],
    ),
    "recon_units_vs_inventory": (
        "true",
        "store_id, int(sku), units_sold, units_relieved, difference, match_status",
        [
            ("S1", 7, 20, 18, -2, "qty_mismatch"),
            ("S1", 9, 1, 0, -1, "not_relieved"),
            ("S2", 7, 0, 3, 3, "not_sold"),
        ],
    ),
    # Monday to Monday is five business days. Cash has no expected settlement lag and is never flagged as slow.
    "settlement_delays": (
        "true",
        "processor, deposits, slow_deposits, slow_amount, mean_lag, max_lag",
        [
            ("MIRETAB", 1, 1, 49, 5, 5),
            ("ORVAULT", 1, 0, 0, 1, 1),
            ("ZELVOPAY", 1, 1, Decimal("886.41"), 3, 3),
        ],
    ),
    # Student 4 adds two rows and an absence, but has too few days to be assigned an absence tier.
    "attendance_headline": (
        "cluster_filter = '%'",
        "level_filter, student_days, attendance_rate, unexcused_share, students, chronic_students",
        [
            ("%", 62, 1 - 4 / 62, 0.25, 3, 1),
            ("High", 40, 0.95, 0.5, 2, 1),
            ("Middle", 22, 1 - 2 / 22, 0, 1, 0),
        ],
    ),
    "attendance_by_weekday": (
        "dow <= 3",
        "dow, weekday, student_days, absences, attendance_rate",
        [
            (1, "Monday", 14, 3, 1 - 3 / 14),
            (2, "Tuesday", 12, 1, 1 - 1 / 12),
            (3, "Wednesday", 12, 0, 1),
        ],
    ),
    "absence_tiers_by_grade": (
        "true",
        "position, grade_level, lower(substring(absence_tier FROM 1 FOR 7)), students",
        [(1, "K", "at risk", 1), (2, "9", "chronic", 1), (3, "10", "satisfa", 1)],
    ),
    # Absence rates proportional to (1, 1, 0) and flu shares proportional to (2, 1, 0) have a correlation of sqrt(3) / 2.
    "absence_vs_flu": (
        "school_level = 'High'",
        "day(week_start), student_days, absence_rate, flu_share, round(1000 * correlation)",
        [
            (7, 10, 0.1, 0.25, 866),
            (14, 10, 0, 0, 866),
            (21, 10, 0, None, 866),
            (31, 10, 0.1, 0.5, 866),
        ],
    ),
    "explore_top_diagnoses": (
        "month(month_start) = 10 AND facility_id = 'ALL' AND dx_category = 'ALL'",
        "age_group, dx_rank, icd10_code, share_of_slice, prior_month_encounters, change_vs_prior",
        [
            ("0-4", 1, "J11.1", 1, None, None),
            ("18-44", 1, "I10", 1, 5, -0.8),
            ("ALL", 1, "I10", 0.5, 5, -0.8),
            ("ALL", 2, "J11.1", 0.5, 2, -0.5),
        ],
    ),
    # F2 has no weekly data from June to September, so it has no baseline and produces no rows.
    "flu_vs_surveillance": (
        "facility_id <> 'ALL'",
        "facility_id, day(week_start), season_start_year, flu_share, epiweek, ili_share",
        [
            ("F1", 5, 2025, 1, None, None),
            ("F1", 7, 2024, 0.25, 202537, 0.025),
            ("F1", 14, 2024, 0, None, None),
            ("F1", 31, 2024, 0.5, None, None),
        ],
    ),
    "check_unmapped_codes": (
        "true",
        "table_name, column_name, code, row_count",
        [
            ("attendance_daily", "student_id", "99", 2),
            ("cafe_shifts", "item_code", "PIE", 1),
            ("encounters", "facility_id", "F9", 1),
            ("retail_pos_lines", "sku", "00000009", 1),
        ],
    ),
    "check_repeated_keys": (
        "true",
        "subject, key_1, key_2, copies",
        [
            ("attendance_daily_fact", "4|2025-09-01", None, 2),
            ("encounter_fact", "V6", None, 2),
            ("work_order_lines_clean", "W2", "1", 2),
        ],
    ),
    "check_row_rules": (
        "true",
        "rule, target, record",
        [("not_null", "cafe_sales_clean.food_cost_pct", "PIE")],
    ),
    "check_sales_conserved": (
        "true",
        "department, source_total, mart_total, passed",
        [
            ("Auto Center", 755, 755, True),
            ("Café", 50, 50, True),
            ("Retail", 380, 380, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("worked"),
        **RETAIL_TABLES,
        **SCHOOL_TABLES,
        **CLINIC_TABLES,
    )


@pytest.fixture(scope="module")
def results(request, spark, delivery):
    def run_query(name):
        condition, columns, _ = EXPECTED[name]
        return values(
            QUERIES[name](spark, delivery).filter(condition), *columns.split(", ")
        )

    yield from precompute_results(request, run_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_results(results, name):
    assert results[name].result() == EXPECTED[name][-1]


def test_sales_reconciliation_fails_when_mart_total_is_missing_or_outside_tolerance(
    spark, delivery
):
    mart_df = Retail.read(spark, delivery).daily_department_sales.filter(
        "department <> 'Café'"
    )
    corrupted_df = mart_df.selectExpr(
        "department", "net_sales + if(department = 'Retail', -0.01, 0.01) AS net_sales"
    )
    check_results_df = sales_conserved(
        Retail.read(spark, delivery).using({"daily_department_sales": corrupted_df})
    )
    assert values(check_results_df, "department", "difference", "passed") == [
        ("Auto Center", Decimal("0.01"), True),
        ("Café", None, False),
        ("Retail", Decimal("-0.02"), False),
    ]


def test_each_row_rule_violation_identifies_its_record(spark, tmp_path):
    # Store 2 sells 5.00 at a cost of 6.00 and refunds 4.00 for an unmapped SKU, which reduces the cost by 3.20.
    lines = [
        make_pos_line(NEW, "10.00", store_no="99", tender_type="gift", txn_id="T9"),
        make_pos_line(NEW, "5.00", store_no="02"),
        make_pos_line(NEW, "-4.00", store_no="02", sku="9"),
    ]
    work_order_lines = [
        make_work_order_line(
            "W9", "1.00", shop_code="ZZ", closed_at="soon", line_type="TIP"
        )
    ]
    input_dir = write_parquet_tables(
        tmp_path, retail_pos_lines=lines, auto_work_order_lines=work_order_lines
    )
    refund_id = md5(f"{PRODUCT_CHECK}|S2|00000009|{NEW}".encode()).hexdigest()[:12]
    assert values(
        QUERIES["check_row_rules"](spark, input_dir),
        "rule",
        "target",
        "record",
        "bad_value",
    ) == [
        ("accepted", "register_lines_clean.tender_type", "T9", "GIFT"),
        ("accepted", "work_order_lines_clean.line_type", "W9", "TIP"),
        ("not_null", "register_lines_clean.store_id", "T9", None),
        ("not_null", "work_order_lines_clean.closed_at", "W9", None),
        ("not_null", "work_order_lines_clean.store_id", "W9", None),
        ("range", "weekly_scorecard.gross_margin_pct", f"{NEW}|S2|Retail", "-1.8000"),
        ("valid_amount", "exception_ledger.amount", refund_id, "-4.00"),
    ]


def test_transaction_is_duplicate_only_if_all_its_lines_are_duplicated(spark, tmp_path):
    txn_lines = [
        make_pos_line(NEW, "10.00"),
        make_pos_line(NEW, "5.00", sku="9", qty="2"),
    ]
    lines = [
        *txn_lines * 3,
        txn_lines[0],
        *[make_pos_line(NEW, "1.00", txn_id="scanned twice")] * 2,
    ]
    lines += [{**line, "txn_id": "partly"} for line in (*txn_lines, txn_lines[0])]
    journal_lines = [
        *[make_journal_line(NEW, "7.00", entity="nobody")] * 2,
        make_journal_line(NEW, "8.00"),
        make_journal_line(NEW, "8.00 "),
    ]
    tables = {
        "retail_pos_lines": lines,
        "gl_journal": journal_lines,
        "inventory_movements": [make_sale_movement("soon", 4)] * 2,
    }
    duplicates_df = QUERIES["resent_records"](
        spark, write_parquet_tables(tmp_path, **tables)
    )
    assert values(
        duplicates_df,
        "item",
        "store_id",
        "day(business_date)",
        *duplicates_df.columns[-4:],
    ) == [
        ("51", None, 5, 2, 1, 7, None),
        ("7", "S1", None, 2, 1, None, -4),
        ("T1", "S1", 5, 3, 4, 30, 6),
    ]


def test_returning_to_a_school_starts_a_new_enrollment_period(spark, tmp_path):
    days = SCHOOL_DAYS
    attendance_rows = [
        make_attendance_row(1, days[0], "A"),
        make_attendance_row(1, days[0], "P"),
        make_attendance_row(1, days[1], school_code="GONE"),
        make_attendance_row(1, days[3]),
    ]
    attendance_rows += [
        make_attendance_row(1, days[3], "A", school_code="SC2"),
        make_attendance_row(1, days[4], school_code="SC2"),
        make_attendance_row(1, days[5], None),
    ]
    input_dir = write_parquet_tables(
        tmp_path, students=[make_student(1)], attendance_daily=attendance_rows
    )
    history_df = QUERIES["student_school_history"](spark, input_dir)
    assert values(
        history_df,
        "stay_no",
        "school_code",
        "day(first_date)",
        "day(last_date)",
        *history_df.columns[-4:],
    ) == [
        (1, "SC1", 1, 4, 2, 1, None, False),
        (2, "SC2", 5, 5, 1, 0, "SC1", False),
        (3, "SC1", 8, 8, 1, 0, "SC2", True),
    ]


def test_exception_without_department_counts_as_cross_department(spark, tmp_path):
    tables = {
        "retail_pos_lines": [make_pos_line(NEW, "10.00", tender_type="GIFT")],
        "gl_journal": [
            make_journal_line(NEW, "10.00"),
            make_journal_line(NEW, "40.00", account="59"),
        ],
        "lookups": [*LOOKUPS, make_lookup_entry("account", "59", is_revenue="true")],
    }
    scorecard_df = QUERIES["store_scorecard"](
        spark, write_parquet_tables(tmp_path, **tables)
    ).filter("store_id = 'S1'")
    assert values(
        scorecard_df, "department", "open_amount", "cross_department_exceptions"
    ) == [
        ("Retail", 0, None),
        ("Total", 40, 1),
    ]
