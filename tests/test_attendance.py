from datetime import date
from decimal import Decimal

from tallywright.attendance import dashboard, outreach
from tallywright.attendance.tables import AttendanceTables
from tests.builders import (
    SCHOOL_DAYS,
    make_attendance_row,
    column_values_sorted_by,
    make_raw_tables,
    make_student,
    values,
)


def attendance(spark, students, attendance_rows, **options):
    return AttendanceTables(
        make_raw_tables(spark, students=students, attendance_daily=attendance_rows),
        **options,
    )


def make_term_attendance(student_id, absences, days=20, **overrides):
    return [
        make_attendance_row(student_id, day, "A" if i < absences else "P", **overrides)
        for i, day in enumerate(SCHOOL_DAYS[:days])
    ]


def test_dq_status_uses_first_matching_rule(spark):
    cases = [
        (
            make_attendance_row(1, "2025-09-02", "X", extract_ts="2025-09-03T01:00:00"),
            "invalid_status",
        ),
        (make_attendance_row(1, "2025-09-02", " x ", school_code="sc1"), "duplicate"),
        (make_attendance_row(1, "2025-09-02", " "), "invalid_status"),
        (make_attendance_row(1, "2025-09-02", None), "valid"),
        (make_attendance_row(9, "2025-09-06"), "non_school_day"),
        (make_attendance_row(1, "2025-10-01"), "non_school_day"),
        (make_attendance_row(1, None), "non_school_day"),
        (make_attendance_row(9, "2025-09-02"), "unknown_student"),
        (make_attendance_row(None, "2025-09-02"), "unknown_student"),
        (make_attendance_row(1, "2025-09-01"), "outside_enrollment"),
        (make_attendance_row(1, "2025-09-03"), "valid"),
        (make_attendance_row(1, "2025-09-03", "A"), "valid"),
        (make_attendance_row(1, "2025-09-04"), "outside_enrollment"),
        (make_attendance_row(2, "2025-09-01"), "valid"),
    ]
    roster = [
        make_student(1, enrollment_date="2025-09-02", withdrawal_date="2025-09-03"),
        make_student(2, enrollment_date="?"),
    ]
    attendance_rows = [
        {**row, "source_system": f"{i:02d}"} for i, (row, _) in enumerate(cases)
    ]
    labelled_df = attendance(spark, roster, attendance_rows).attendance_label_rows
    assert column_values_sorted_by(labelled_df, "source_system", "dq_status") == [
        status for _, status in cases
    ]


def test_null_status_is_rejected_when_configured(spark):
    tables = attendance(
        spark,
        [make_student(1)],
        [make_attendance_row(1, "2025-09-02", None)],
        reject_null_status=True,
    )
    assert values(tables.attendance_data_quality, "dq_status", "pct_of_rows") == [
        ("invalid_status", Decimal("100"))
    ]


def test_absence_tiers_have_inclusive_lower_bounds_and_require_twenty_days(spark):
    attendance_rows = [
        *make_term_attendance(0, 0),
        *make_term_attendance(1, 1),
        *make_term_attendance(2, 2),
        *make_term_attendance(4, 4),
        *make_term_attendance(5, 19, days=19),
    ]
    summary_df = attendance(
        spark,
        [make_student(student_id) for student_id in (0, 1, 2, 4, 5, 6)],
        attendance_rows,
    ).student_attendance_summary
    assert values(
        summary_df, "student_id", "absence_tier", "is_chronically_absent"
    ) == [
        (0, "Satisfactory (<5%)", False),
        (1, "At risk (5-10%)", False),
        (2, "Chronic (10-20%)", True),
        (4, "Severe (20%+)", True),
        (5, "Insufficient days", False),
        (6, "Insufficient days", None),
    ]


def test_dashboard_filters_schools_by_like_pattern_and_weights_rates(spark):
    roster = [make_student(1), make_student(2), make_student(3, school_code="SC2")]
    tables = attendance(
        spark,
        roster,
        [
            *make_term_attendance(1, 0),
            *make_term_attendance(2, 5, days=5),
            *make_term_attendance(3, 10, school_code="SC2"),
        ],
    )
    monthly_df = tables.school_monthly_attendance
    summary_df = tables.student_attendance_summary
    schools_df = tables.schools
    trend_df = dashboard.get_attendance_by_month_and_level(monthly_df, level="H_g%")
    assert values(trend_df, "school_level", "attendance_rate") == [("High", 0.8)]
    ranking_df = dashboard.rank_schools_by_chronic_absence(
        summary_df, schools_df, cluster="Lake"
    )
    assert values(ranking_df, "school_code", "position") == [("SC2", 1)]
    assert dashboard.count_students_by_grade_and_tier(
        summary_df, schools_df, level="high"
    ).isEmpty()


def test_absence_spells_span_weekends_but_not_school_days_without_records(spark):
    absent_dates = [
        "2025-09-04",
        "2025-09-05",
        "2025-09-08",
        "2025-09-10",
        "2025-09-11",
    ]
    attendance_rows = [
        *(make_attendance_row(1, day, "A") for day in absent_dates),
        make_attendance_row(1, "2025-09-05", "A", absence_type="Unexcused"),
    ]
    tables = attendance(
        spark, [make_student(1, withdrawal_date="2025-09-12")], attendance_rows
    )
    fact_df = tables.attendance_daily_fact
    school_days_df = tables.school_days
    assert outreach.find_absence_spells(fact_df, school_days_df).collect() == [
        (1, date(2025, 9, 4), date(2025, 9, 8), 3, 1)
    ]
    assert values(
        outreach.find_absence_spells(fact_df, school_days_df, min_days=2), "school_days"
    ) == [2, 3]
    gaps_df = outreach.find_missing_marks(
        fact_df, tables.student_roster_clean, school_days_df, as_of=date(2025, 9, 30)
    )
    assert gaps_df.collect() == [(1, "SC1", 10, 5, 5, date(2025, 9, 11))]


def test_mid_year_missing_marks_flags_only_students_whose_records_stopped(spark):
    attendance_rows = [
        *(make_attendance_row(1, day) for day in SCHOOL_DAYS[:10]),
        *(make_attendance_row(2, day) for day in SCHOOL_DAYS[:4]),
    ]
    tables = attendance(
        spark,
        [
            make_student(1),
            make_student(2),
            make_student(3, enrollment_date="2025-09-22"),
        ],
        attendance_rows,
    )
    fact_df, *reference_dfs = tables.together(
        "attendance_daily_fact", "student_roster_clean", "school_days"
    )
    assert outreach.find_missing_marks(fact_df, *reference_dfs).collect() == [
        (2, "SC1", 10, 4, 6, date(2025, 9, 4))
    ]
    assert outreach.find_missing_marks(
        fact_df, *reference_dfs, as_of=date(2025, 9, 3)
    ).isEmpty()
    assert outreach.find_missing_marks(fact_df.limit(0), *reference_dfs).isEmpty()
