"""Staging transformations that cast, clean and validate the attendance sources."""

from pyspark.sql import DataFrame

from tallywright.functions.labels import case_when
from tallywright.functions.literals import is_in
from tallywright.functions.parsing import flag, iso_date
from tallywright.functions.text import blank_to_null, trim_upper
from tallywright.operators.duplicates import deduplicate_lookup
from tallywright.operators.frames import project
from tallywright.operators.joins import look_up
from tallywright.operators.statuses import DUPLICATE, VALID
from tallywright.sources.schemas import SOURCES

MARK_LABELS = {"P": "Present", "A": "Absent", "T": "Tardy"}

# Deduplication key: rows that match on these columns are duplicates regardless of extract time or source system.
MARK_KEY = (
    "student_id",
    "school_code",
    "attendance_date",
    "attendance_status",
    "absence_type",
)
DEDUP_ORDER = ("extract_ts", "source_system")

STATUS_DESCRIPTIONS = {
    VALID: "Accepted",
    DUPLICATE: "The same mark was sent before",
    "invalid_status": "The mark is not P, A or T",
    "non_school_day": "The date is unreadable or school was not in session",
    "unknown_student": "The student is not on the roster",
    "outside_enrollment": "The student was not enrolled on that date",
}


def build_student_roster(students: DataFrame) -> DataFrame:
    """Build the typed roster. Student names are dropped here so they cannot reach downstream tables."""
    cast_column = SOURCES["students"].typed
    return project(
        students,
        "student_id",
        school_code=trim_upper("school_code"),
        grade_level=trim_upper("grade_level"),
        grade_order=cast_column("grade_level"),
        enrollment_date=cast_column("enrollment_date"),
        withdrawal_date=cast_column("withdrawal_date"),
    )


def schools(raw_schools: DataFrame) -> DataFrame:
    """Deduplicate the school lookup table to one row per normalized school code."""
    return deduplicate_lookup(
        raw_schools,
        f"{trim_upper('code')} AS school_code",
        "code",
        school_name="trim(name)",
        school_level="trim(school_level)",
        cluster="trim(cluster)",
        is_title_i=flag("title_i"),
    )


def school_days(raw_calendar: DataFrame) -> DataFrame:
    """Return one row per ``attendance_date`` on which school is in session, with its term and school year."""
    calendar = deduplicate_lookup(
        raw_calendar,
        f"{iso_date('code')} AS attendance_date",
        "code",
        is_school_day=flag("is_school_day"),
        term="term",
        school_year="school_year",
    )
    return calendar.filter("is_school_day AND attendance_date IS NOT NULL")


def clean_marks(raw_attendance: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Normalize codes and parse dates in batch or streaming attendance rows, keeping any ``passthrough_columns``."""
    cast_column = SOURCES["attendance_daily"].typed
    return project(
        raw_attendance,
        *passthrough_columns,
        "student_id",
        school_code=trim_upper("school_code"),
        attendance_date=cast_column("attendance_date"),
        attendance_status=trim_upper("attendance_status"),
        absence_type=blank_to_null("absence_type"),
        source_system="source_system",
        extract_ts=cast_column("extract_ts"),
    )


def validate_marks(
    marks: DataFrame,
    roster: DataFrame,
    calendar: DataFrame,
    reject_null_status: bool = False,
) -> DataFrame:
    """Add ``dq_status``: the first validation rule a cleaned mark fails, or ``VALID`` if it passes all of them.

    Rows flagged with ``is_copy`` are duplicates. By default, a mark with a null status is accepted and counts as an
    enrolled day that is neither present nor absent. A null enrolment or withdrawal date is treated as unbounded.
    """
    has_duplicate_flag = "is_copy" in marks.columns
    enrolments = project(
        roster, "student_id", "enrollment_date", "withdrawal_date", on_roster="true"
    )
    marks_with_calendar = look_up(
        marks,
        calendar.selectExpr("attendance_date", "is_school_day"),
        ["attendance_date"],
    )
    is_invalid_status = f"NOT {is_in('attendance_status', MARK_LABELS)}"
    rejection_rules = {
        DUPLICATE: "is_copy" if has_duplicate_flag else "false",
        "invalid_status": (
            f"coalesce({is_invalid_status}, true)"
            if reject_null_status
            else is_invalid_status
        ),
        "non_school_day": "is_school_day IS NULL",
        "unknown_student": "on_roster IS NULL",
        "outside_enrollment": "attendance_date < enrollment_date OR attendance_date > withdrawal_date",
    }
    output_columns = [column for column in marks.columns if column != "is_copy"]
    return project(
        look_up(marks_with_calendar, enrolments, ["student_id"]),
        *output_columns,
        dq_status=case_when(rejection_rules, VALID),
    )
