"""Streaming job tests. Each job is restarted for every input batch, so these also cover checkpoint recovery."""

from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallywright import cli
from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.incremental.merged import MergedTable
from tallywright.retail.tables import Retail
from tallywright.sources.schemas import SOURCES
from tallywright.streaming import attendance, cafe, flu, registers
from tallywright.streaming.feeds import read_feed
from tests.builders import (
    SCHOOL_DAYS,
    make_arrow_table,
    make_bank_credit,
    make_df,
    make_attendance_row,
    make_raw_tables,
    make_pos_line,
    make_student,
    values,
    visit,
)
from tests.clean_delivery import write_extracts


class StreamingJobDirs:
    """Input and output directories for one streaming job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "output")
        self.table = MergedTable(spark, self.output)

    def land(self, source, rows):
        (self.folder / source).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SOURCES[source].schema, rows),
            self.folder / source / f"{uuid4().hex}.parquet",
        )
        return read_feed(
            self.spark, source, str(self.folder / source), files_per_batch=1
        )


@pytest.fixture
def site(spark, tmp_path):
    return StreamingJobDirs(spark, tmp_path)


def test_detects_duplicate_attendance_records_across_batches(spark, site):
    reference_tables = AttendanceTables(
        make_raw_tables(spark, students=[make_student(1)])
    )
    valid_row = make_attendance_row(1, "2025-09-01")
    invalid_row = make_attendance_row(9, "2025-09-01")
    for rows in (
        [valid_row, valid_row, invalid_row, make_attendance_row(1, "soon")],
        [
            {**valid_row, "source_system": "LATE"},
            invalid_row,
            make_attendance_row(1, "2025-09-02"),
        ],
    ):
        attendance.start_quality_monitor(
            site.land("attendance_daily", rows), reference_tables, site.output
        ).awaitTermination()
    columns = (
        "day(attendance_date)",
        "valid_rows",
        "duplicate_rows",
        "other_rejected_rows",
        "over_limit",
    )
    assert values(site.table.read(), *columns) == [
        (None, 0, 0, 1, True),
        (1, 1, 3, 1, True),
        (2, 1, 0, 0, False),
    ]
    rejected = values(site.table.log("rejected"), "source_system", "dq_status")
    assert len(rejected) == 5 and rejected[-1] == ("LATE", "duplicate")


def test_absence_tier_updates_as_attendance_records_arrive(site):
    options = [
        "--input",
        write_extracts(site.folder / "lists"),
        "--feeds",
        str(site.folder),
        "--output",
        site.output,
    ]
    attendance_rows = [
        make_attendance_row(1, day, "A" if i < 2 else "P")
        for i, day in enumerate(SCHOOL_DAYS[:20])
    ]
    for rows, expected in [
        (attendance_rows[:5], (5, 2, "Insufficient days")),
        (attendance_rows, (20, 2, "Chronic (10-20%)")),
    ]:
        site.land("attendance_daily", rows)
        assert cli.main(["stream", "chronic-absence", *options]) == cli.DONE
        assert values(
            site.table.read(), "days_enrolled", "days_absent", "absence_tier"
        ) == [expected]


def test_late_arriving_encounters_can_trigger_alert_for_their_event_week(spark, site):
    reference_tables = DiagnosisTables(make_raw_tables(spark))
    baselines_df = make_df(spark, "facility_id STRING, baseline DOUBLE", [("F1", 0.5)])
    initial_rows = [visit(1, "2026-01-05", "J11.1"), visit(2, "2026-01-06")]
    for rows, expected_total, expected_alert in [
        (initial_rows, 2, False),
        ([*initial_rows, visit(3, "2026-01-10", "j111")], 3, True),
    ]:
        flu.start_flu_alerts(
            site.land("encounters", rows), reference_tables, baselines_df, site.output
        ).awaitTermination()
        actual = values(
            site.table.read(), "facility_id", "total_encounters", "above_baseline"
        )
        assert actual == [
            ("ALL", expected_total, None),
            ("F1", expected_total, expected_alert),
        ]


@pytest.mark.parametrize("merged_before_the_stop", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, site, monkeypatch, merged_before_the_stop
):
    reference_tables = Retail(make_raw_tables(spark))
    original_merge = MergedTable.merge

    def interrupt_merge(*args):
        if merged_before_the_stop:
            original_merge(*args)
        raise InterruptedError("stopped for the test")

    def run_job(stream_df):
        registers.start_daily_receipts(
            stream_df, reference_tables, site.output
        ).awaitTermination()

    line = make_pos_line("2026-01-05", "10")
    run_job(site.land("retail_pos_lines", [line, line]))
    stream_df = site.land(
        "retail_pos_lines",
        [
            line,
            make_pos_line("2026-01-05", "5", txn_id="T2", tender_type="cash"),
            {**line, "store_no": "9"},
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(MergedTable, "merge", interrupt_merge)
        run_job(stream_df)
    run_job(stream_df)
    assert values(
        site.table.read(), "lines", "transactions", "card_sales", "cash_sales"
    ) == [(4, 2, 30, 5)]
    assert values(site.table.log("unplaced"), "store_no", "reason") == [
        ("9", "no_store")
    ]


def test_late_arriving_pos_line_is_checked_against_price_as_of_sale_date(spark, site):
    prices = [
        {"effective_date": "2026-01-01", "price": "10"},
        {"effective_date": "2026-02-01", "price": "12"},
    ]
    reference_tables = Retail(
        make_raw_tables(spark, products=[{"sku": "7", "price_book": prices}])
    )
    for rows in (
        [make_pos_line("2026-02-01", "10")] * 2,
        [make_pos_line("2026-01-31", "10"), make_pos_line("2026-01-31", "10", sku="8")],
    ):
        registers.start_price_alerts(
            site.land("retail_pos_lines", rows), reference_tables, site.output
        ).awaitTermination()
    alerts_df = registers.read_price_alerts(spark, site.output)
    assert values(alerts_df, "alert", "price_impact") == [
        ("not_in_master", None),
        *[("price_mismatch", -2)] * 2,
    ]


def test_settlement_matches_shifts_and_deposits_in_either_arrival_order(spark, site):
    reference_tables = Retail(make_raw_tables(spark))
    partial_deposit = make_bank_credit(
        "2026-01-07", "MIRETAB PAY DEP QM-1 BD 20260105", "49"
    )
    shifts = [
        {"location": "Nook-1", "batch_date": day, "card_total": "100"}
        for day in ("1/5/2026", "1/6/2026", None)
    ]
    steps = [
        ([], [partial_deposit], ["unexpected_deposit"]),
        (shifts, [], ["awaiting", "short"]),
        ([], [partial_deposit], ["awaiting", "matched"]),
    ]
    for shift_rows, bank_rows, expected_statuses in steps:
        streams = site.land("cafe_shifts", shift_rows), site.land(
            "bank_transactions", bank_rows
        )
        cafe.start_settlement_tracking(
            *streams, reference_tables, site.output
        ).awaitTermination()
        assert values(site.table.read(), "status") == expected_statuses
    assert values(site.table.read(), "expected_deposit") == [Decimal(98)] * 2
    assert values(site.table.log("unplaced"), "feed", "reason") == [
        ("cafe_shifts", "no_batch_date")
    ]
