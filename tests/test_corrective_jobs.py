"""Test quarantine, reclassification and release diffs against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from tallywright import cli
from tallywright.operators.diffs import diff_tables
from tallywright.plans import queries
from tallywright.plans.quarantine import quarantine_and_publish
from tallywright.sources.releases import ReleaseLog
from tests.builders import (
    SCHOOL_DAYS,
    make_df,
    make_attendance_row,
    write_parquet_tables,
    make_journal_line,
    make_raw_tables,
    make_pos_line,
    make_student,
    values,
    visit,
)

SENT = "2025-10-01T02:00:00"
CORRECTED = "2026-03-01T00:00:00"


def test_quarantines_bad_rows_and_keeps_previous_release_above_threshold(
    spark, tmp_path
):
    roster = [make_student(student_id, first_name="Ada") for student_id in range(10)]
    roster += [
        make_student(10, grade_level="nine"),
        make_student(11, enrollment_date=" "),
        make_student(12, school_code=None),
    ]
    attendance_rows = [
        make_attendance_row(student_id, day, extract_ts=SENT)
        for student_id in range(10)
        for day in SCHOOL_DAYS
    ]
    bad_rows = [
        make_attendance_row(0, "2025-09-31"),
        make_attendance_row(0, None),
        make_attendance_row(10, SCHOOL_DAYS[0]),
    ]
    bad_rows.append(make_attendance_row(0, SCHOOL_DAYS[0], "A", extract_ts=CORRECTED))
    input_dir = write_parquet_tables(
        tmp_path, students=roster, attendance_daily=attendance_rows + bad_rows
    )
    output_dir = f"{tmp_path}/out"
    assert (
        cli.main(["quarantine", "--input", input_dir, "--output", output_dir])
        == cli.DONE
    )
    assert not quarantine_and_publish(
        make_raw_tables(spark, students=roster, attendance_daily=bad_rows), output_dir
    ).published

    tables = ReleaseLog(spark, output_dir).read_all()
    assert values(tables["quarantined_students"], "student_id", "reason") == [
        (10, "unreadable"),
        (11, "undated"),
        (12, "unknown_school"),
    ]
    assert values(
        tables["quarantined_attendance_daily"], "reason", "attendance_status"
    ) == [
        (reason, "P")
        for reason in ("held_student", "superseded", "undated", "unreadable")
    ]
    assert tables["kept_attendance_daily"].count() == len(attendance_rows)
    assert values(tables["student_attendance_summary"], "days_absent") == [0] * 9 + [1]
    assert not any("first_name" in df.columns for df in tables.values())


def test_reclassification_of_misposted_revenue_is_idempotent(spark, tmp_path):
    days = [f"2026-01-{day:02}" for day in (5, 10, 15, 16, 20)]
    sales = [
        make_pos_line(days[0], "100.00"),
        make_pos_line(days[1], "40.00"),
        make_pos_line(days[2], "70.00"),
        make_pos_line(days[4], "9.00"),
    ]
    journal = [
        make_journal_line(days[0], "100.50", entity="602"),
        make_journal_line(days[1], "40", account="52"),
        make_journal_line(days[3], "70"),
    ]
    input_dir = write_parquet_tables(
        tmp_path, retail_pos_lines=sales, gl_journal=journal
    )
    output_dir = f"{tmp_path}/out"
    assert (
        cli.main(["reclassify", "--input", input_dir, "--output", output_dir])
        == cli.DONE
    )
    entries_df = queries.ledger_reclass_run(spark, input_dir, output_dir)
    assert values(
        entries_df,
        "entry_no",
        "debit",
        "credit",
        "reason",
        "difference_after",
        "cleared",
    ) == [
        (1, 0, 100, "wrong_store", 0, True),
        (1, 100, 0, "wrong_store", Decimal("0.50"), True),
        (2, 0, 40, "wrong_department", 0, True),
        (2, 40, 0, "wrong_department", 0, True),
    ]
    tables = ReleaseLog(spark, output_dir).read_all()
    assert (
        tables["gl_journal"].dtypes
        == spark.read.parquet(f"{input_dir}/gl_journal.parquet").dtypes
    )
    assert values(
        tables["gl_journal"], "posting_date", "entity", "account", "debit", "credit"
    ) == [
        ("20260105", "601", "51", "0.00", "100.00"),
        ("20260105", "602", "51", "100.00", "0.00"),
        ("20260110", "601", "51", "0.00", "40.00"),
        ("20260110", "601", "52", "40.00", "0.00"),
    ]
    assert values(tables["unexplained_differences"], "difference") == [-9]


def test_diff_casts_values_to_strings_and_uses_null_safe_equality(spark):
    schema = "id int, part string, rate decimal(9,4), due date, late boolean"
    day = date(2026, 1, 5)
    unchanged_row = (1, None, None, day, True)
    old_df = make_df(
        spark,
        schema,
        [unchanged_row, (2, "a", Decimal(0), None, True), (3, "a", None, None, None)],
    )
    new_df = make_df(
        spark,
        schema,
        [
            unchanged_row,
            (2, "a", Decimal("0.5"), day, False),
            (4, None, None, None, None),
        ],
    )
    diff_df = diff_tables(old_df, new_df, ["id", "part"])
    assert values(
        diff_df, "row_key", "column_name", "change", "old_value", "new_value"
    ) == [
        ("2|a", "due", "changed", None, "2026-01-05"),
        ("2|a", "late", "changed", "true", "false"),
        ("2|a", "rate", "changed", "0.0000", "0.5000"),
        ("3|a", None, "removed", None, None),
        ("4|", None, "added", None, None),
    ]
    assert diff_tables(new_df, new_df, ["id", "part"]).isEmpty()
    assert values(
        diff_tables(old_df.select("id"), new_df.select("id"), ["id"]), "row_key"
    ) == ["3", "4"]


def test_release_diff_reports_changes_from_late_arriving_rows(spark, tmp_path):
    attendance_rows = [
        make_attendance_row(1, SCHOOL_DAYS[0], extract_ts=SENT),
        make_attendance_row(1, SCHOOL_DAYS[1], extract_ts=CORRECTED),
    ]
    visits = [visit(1, "2025-09-01", extract_ts=SENT), visit(2, "2025-09-01", "J11.1")]
    input_dir = write_parquet_tables(
        tmp_path,
        students=[make_student(1)],
        attendance_daily=attendance_rows,
        encounters=visits,
    )
    attendance_diff_df = queries.release_diff(
        spark, input_dir, f"{tmp_path}/out"
    ).filter("table_name = 'student_attendance_summary'")
    expected_changes = [("days_enrolled", "1", "2"), ("days_present", "1", "2")]
    assert (
        values(attendance_diff_df, "column_name", "old_value", "new_value")
        == expected_changes
    )

    def run_diff(old_path):
        release_args = [
            "--old",
            f"{tmp_path}/{old_path}",
            "--new",
            f"{tmp_path}/out/new",
        ]
        return cli.main(
            [
                "diff",
                *release_args,
                "--marts",
                "diagnosis_monthly_counts",
                "--output",
                f"{tmp_path}/again",
            ]
        )

    assert (run_diff("out/old/releases/0000000001.json"), run_diff("nowhere")) == (
        cli.DONE,
        cli.BAD_INPUT,
    )
    diagnosis_diff_df = ReleaseLog(spark, f"{tmp_path}/again").read("differences")
    assert values(diagnosis_diff_df, "row_key", "change") == [
        ("F1|2025-09-01|18-44|J11.1", "added")
    ]
