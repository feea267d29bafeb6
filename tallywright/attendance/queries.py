"""Attendance queries that run directly on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance import dashboard, outreach, transfers
from tallywright.attendance.dashboard import MATCH_ALL_PATTERN
from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables


def student_roster_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed student roster with names removed."""
    return AttendanceTables.read(spark, data_dir).student_roster_clean


def school_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school with its attributes and roster count."""
    return AttendanceTables.read(spark, data_dir).school_dimension


def attendance_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned attendance rows, each with one data quality status."""
    return AttendanceTables.read(spark, data_dir).attendance_label_rows


def attendance_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid attendance marks with calendar attributes and indicator columns."""
    return AttendanceTables.read(spark, data_dir).attendance_daily_fact


def student_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's days, rates, absence tier and chronic-absence flag for the year."""
    return AttendanceTables.read(spark, data_dir).student_attendance_summary


def school_monthly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance by school and month."""
    return AttendanceTables.read(spark, data_dir).school_monthly_attendance


def attendance_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted attendance rows, and rejected rows by reason."""
    return AttendanceTables.read(spark, data_dir).attendance_data_quality


def attendance_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for every combination of the level and cluster filters."""
    tables = AttendanceTables.read(spark, data_dir)
    return dashboard.headline(
        *tables.together(
            "schools", "school_monthly_attendance", "student_attendance_summary"
        )
    )


def attendance_by_month_level(
    spark: SparkSession,
    data_dir: str,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Return the attendance rate by month and school level."""
    school_monthly = AttendanceTables.read(spark, data_dir).school_monthly_attendance
    return dashboard.get_attendance_by_month_and_level(school_monthly, level, cluster)


def chronic_by_school(
    spark: SparkSession,
    data_dir: str,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Rank schools by chronic absence rate."""
    tables = AttendanceTables.read(spark, data_dir)
    return dashboard.rank_schools_by_chronic_absence(
        tables.student_attendance_summary, tables.schools, level, cluster
    )


def absence_tiers_by_grade(
    spark: SparkSession,
    data_dir: str,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Count students by grade and absence tier."""
    tables = AttendanceTables.read(spark, data_dir)
    return dashboard.count_students_by_grade_and_tier(
        tables.student_attendance_summary, tables.schools, level, cluster
    )


def attendance_by_weekday(
    spark: SparkSession,
    data_dir: str,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Return the attendance rate by day of week."""
    tables = AttendanceTables.read(spark, data_dir)
    return dashboard.get_attendance_by_weekday(
        tables.school_daily_attendance, tables.schools, level, cluster
    )


def absence_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find spells of consecutive school-day absences for student outreach."""
    tables = AttendanceTables.read(spark, data_dir)
    return outreach.find_absence_spells(
        tables.attendance_daily_fact, tables.school_days, min_days
    )


def attendance_missing_marks(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find students missing a valid attendance mark for any school day to date."""
    tables = AttendanceTables.read(spark, data_dir)
    return outreach.find_missing_marks(
        tables.attendance_daily_fact,
        tables.student_roster_clean,
        tables.school_days,
        as_of,
    )


def student_school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's school history, showing transfers and the absences recorded at each school."""
    tables = AttendanceTables.read(spark, data_dir)
    return transfers.build_school_history(tables.attendance_daily_fact, tables.schools)


def absence_vs_flu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weekly school absence rates with the clinics' flu share."""
    tables = AttendanceTables.read(spark, data_dir)
    flu_alerts = DiagnosisTables(tables.raw).flu_weekly_alerts
    return outreach.correlate_absence_with_flu(
        tables.school_daily_attendance, tables.schools, flu_alerts
    )
