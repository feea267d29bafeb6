"""Derive each student's school history from daily attendance, since the roster only has the current school."""

from pyspark.sql import DataFrame

from tallywright.operators.frames import extend, summarize
from tallywright.operators.joins import look_up


def build_school_history(fact: DataFrame, schools: DataFrame) -> DataFrame:
    """Return one row per student and stay, where a stay is a run of recorded dates at the same known school.

    Dates without a mark do not end a stay. If a student has marks at several schools on one date, the smallest
    school code is used and only an absence recorded at that school counts.
    """
    known_school_marks = look_up(
        fact, schools.select("school_code"), ["school_code"], "semi"
    )
    daily_marks = summarize(
        known_school_marks,
        ["student_id", "attendance_date", "school_code"],
        absent="count_if(is_absent = 1) > 0",
    )
    # Each student now has at most days x schools rows, so one shuffle by student_id can serve all remaining steps.
    student_days = summarize(
        daily_marks.repartition("student_id"),
        ["student_id", "attendance_date"],
        day="min(struct(school_code, absent))",
    )
    date_window = "OVER (PARTITION BY student_id ORDER BY attendance_date)"
    student_days = extend(
        student_days,
        arrived=f"day.school_code IS DISTINCT FROM lag(day.school_code) {date_window}",
    )
    stays = summarize(
        extend(student_days, stay_no=f"int(count_if(arrived) {date_window})"),
        ["student_id", "stay_no", "day.school_code AS school_code"],
        first_date="min(attendance_date)",
        last_date="max(attendance_date)",
        days_marked="count(*)",
        days_absent="count_if(day.absent)",
    )
    stay_window = "OVER (PARTITION BY student_id ORDER BY stay_no)"
    return extend(
        stays,
        previous_school=f"lag(school_code) {stay_window}",
        is_latest=f"lead(stay_no) {stay_window} IS NULL",
    )
