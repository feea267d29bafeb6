"""The attendance fact table and its student-level and school-level aggregates."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tallywright.attendance.staging import MARK_LABELS
from tallywright.functions.arithmetic import rounded_ratio
from tallywright.functions.dates import month_start
from tallywright.functions.labels import decode, case_when
from tallywright.functions.text import composite_key
from tallywright.operators.frames import project, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.statuses import IS_VALID

# Minimum number of recorded days required to assign a student an absence rating.
MIN_RATED_DAYS = 20
IS_RATED = f"days_enrolled >= {MIN_RATED_DAYS}"
UNRATED_TIER = "Insufficient days"

# Inclusive lower bound of the absence rate for each tier, in ascending order of severity.
CHRONIC_RATE = Decimal("0.10")
ABSENCE_TIER_THRESHOLDS = {
    "Satisfactory (<5%)": Decimal("0"),
    "At risk (5-10%)": Decimal("0.05"),
    "Chronic (10-20%)": CHRONIC_RATE,
    "Severe (20%+)": Decimal("0.20"),
}

SCHOOL_ATTRIBUTES = ("school_name", "school_level", "cluster", "is_title_i")

_DAILY_AGGREGATES = {
    "student_days": "count(*)",
    "absences": "sum(is_absent)",
    "unexcused_absences": "sum(is_unexcused_absence)",
    "tardies": "sum(is_tardy)",
}


def absence_rating_exprs(days_absent: str, days_enrolled: str) -> dict[str, str]:
    """Return expressions for ``absence_tier`` and ``is_chronically_absent``, using exact counts rather than rates."""

    def meets_threshold(threshold: Decimal) -> str:
        return f"{days_enrolled} >= {MIN_RATED_DAYS} AND {days_absent} >= {threshold} * {days_enrolled}"

    tier_conditions = {
        tier: meets_threshold(threshold)
        for tier, threshold in reversed(ABSENCE_TIER_THRESHOLDS.items())
    }
    return {
        "absence_tier": case_when(tier_conditions, UNRATED_TIER),
        "is_chronically_absent": meets_threshold(CHRONIC_RATE),
    }


def school_dimension(schools: DataFrame, roster: DataFrame) -> DataFrame:
    """Build the school dimension with each school's roster count, including withdrawn students."""
    roster_counts = summarize(roster, ["school_code"], students="count(*)")
    schools_with_counts = look_up(schools, roster_counts, ["school_code"])
    return project(
        schools_with_counts,
        "school_code",
        *SCHOOL_ATTRIBUTES,
        students_enrolled="coalesce(students, 0)",
    )


def build_daily_fact(labelled_marks: DataFrame, school_days: DataFrame) -> DataFrame:
    """Build the fact table: one row per valid mark, with calendar attributes and additive 0/1 indicators."""
    return project(
        look_up(labelled_marks.filter(IS_VALID), school_days, ["attendance_date"]),
        f"{composite_key('student_id', 'attendance_date')} AS attendance_key",
        "student_id",
        "school_code",
        "attendance_date",
        month_start=month_start("attendance_date"),
        term="term",
        school_year="school_year",
        attendance_status="attendance_status",
        attendance_status_desc=decode("attendance_status", MARK_LABELS),
        absence_type="absence_type",
        is_present="CAST(attendance_status = 'P' AS INT)",
        is_absent="CAST(attendance_status = 'A' AS INT)",
        is_tardy="CAST(attendance_status = 'T' AS INT)",
        is_unexcused_absence="CAST(attendance_status = 'A' AND absence_type = 'Unexcused' AS INT)",
    )


def build_student_summary(
    fact: DataFrame, roster: DataFrame, schools: DataFrame
) -> DataFrame:
    """Aggregate yearly attendance for each student whose roster school is in ``schools``.

    Marks recorded at any school are included. Tardy counts as present.
    """
    student_totals = summarize(
        fact,
        ["student_id"],
        enrolled="count(*)",
        present="count_if(attendance_status IN ('P', 'T'))",
        absent="count_if(is_absent = 1)",
        tardy="count_if(is_tardy = 1)",
        unexcused="count_if(is_unexcused_absence = 1)",
    )
    students = look_up(roster, schools, ["school_code"], "inner")
    count_columns = ("enrolled", "present", "absent", "tardy", "unexcused")
    return project(
        look_up(students, student_totals, ["student_id"]),
        "student_id",
        "school_code",
        "school_name",
        "school_level",
        "grade_level",
        "grade_order",
        "enrollment_date",
        "withdrawal_date",
        **{f"days_{column}": f"coalesce({column}, 0)" for column in count_columns},
        absence_rate=rounded_ratio("absent", "enrolled"),
        attendance_rate=rounded_ratio("present", "enrolled"),
        **absence_rating_exprs("absent", "enrolled"),
    )


def build_school_monthly(fact: DataFrame, schools: DataFrame) -> DataFrame:
    """Aggregate attendance by known school and month, attributing each mark to the school that recorded it."""
    monthly_totals = summarize(
        fact,
        ["school_code", "month_start"],
        # Count distinct days with a day-of-month bitmap: a second COUNT(DISTINCT) would double the shuffled rows.
        school_days="CAST(bit_count(bit_or(shiftleft(1L, day(attendance_date)))) AS BIGINT)",
        students="count(DISTINCT student_id)",
        **_DAILY_AGGREGATES,
    )
    return project(
        look_up(monthly_totals, schools, ["school_code"], "inner"),
        "school_code",
        *SCHOOL_ATTRIBUTES,
        "month_start",
        "date_format(month_start, 'MMM yyyy') AS month_label",
        "school_days",
        "students",
        *_DAILY_AGGREGATES,
        attendance_rate=rounded_ratio("student_days - absences", "student_days"),
    )


def build_school_daily(fact: DataFrame) -> DataFrame:
    """Aggregate attendance by school and date, including unknown schools.

    This is the finest grain exported from the warehouse.
    """
    return summarize(
        fact,
        ["school_code", "attendance_date", "month_start", "term"],
        **_DAILY_AGGREGATES,
    )
