"""Attendance table definitions and their dependencies."""

from pyspark.sql import DataFrame

from tallywright.attendance import marts, staging
from tallywright.functions.parsing import iso_date
from tallywright.functions.text import trim_upper
from tallywright.operators.duplicates import (
    deduplicate_with_counts,
    flag_duplicates,
    may_have_skewed_keys,
)
from tallywright.operators.frames import extend, project
from tallywright.operators.statuses import IS_VALID, profile_statuses
from tallywright.sources.raw import RawTables
from tallywright.table_set import TableSet, table


class AttendanceTables(TableSet):
    """Tables derived from the roster, the school and calendar lookups, and the daily attendance marks."""

    def __init__(self, raw: RawTables, reject_null_status: bool = False):
        super().__init__(raw)
        self.reject_null_status = reject_null_status

    def label(self, marks: DataFrame) -> DataFrame:
        """Validate cleaned marks against the roster and calendar, adding ``dq_status``."""
        lookup_tables = self.together("student_roster_clean", "school_days")
        return staging.validate_marks(marks, *lookup_tables, self.reject_null_status)

    @table
    def school(self) -> DataFrame:
        """Return the cleaned school lookup without deduplication, so checks can detect key collisions."""
        return project(
            self.raw["school"],
            code=trim_upper("code"),
            school_level="trim(school_level)",
        )

    @table
    def calendar(self) -> DataFrame:
        """Return the parsed calendar dates without deduplication, so checks can detect key collisions."""
        return project(self.raw["calendar"], code=iso_date("code"))

    @table
    def schools(self) -> DataFrame:
        return staging.schools(self.raw["school"])

    @table
    def school_days(self) -> DataFrame:
        return staging.school_days(self.raw["calendar"])

    @table
    def student_roster_clean(self) -> DataFrame:
        return staging.build_student_roster(self.raw["students"])

    @table
    def marks(self) -> DataFrame:
        return staging.clean_marks(self.raw["attendance_daily"])

    @table
    def attendance_label_rows(self) -> DataFrame:
        """Assign each cleaned row exactly one ``dq_status``. All but the first row per mark key are duplicates."""
        use_salting = may_have_skewed_keys(self.marks, staging.MARK_KEY)
        return self.label(
            flag_duplicates(
                self.marks, staging.MARK_KEY, staging.DEDUP_ORDER, use_salting
            )
        )

    @table
    def labelled_marks(self) -> DataFrame:
        """Return the marts' input: ``attendance_label_rows`` if it is being written, otherwise deduplicated marks."""
        if self.is_written("attendance_label_rows"):
            return extend(self.attendance_label_rows, copies="1L")
        return self.label(deduplicate_with_counts(self.marks, staging.MARK_KEY))

    @table
    def school_dimension(self) -> DataFrame:
        return marts.school_dimension(self.schools, self.student_roster_clean)

    @table
    def attendance_daily_fact(self) -> DataFrame:
        return marts.build_daily_fact(self.labelled_marks, self.school_days)

    @table
    def student_attendance_summary(self) -> DataFrame:
        return marts.build_student_summary(
            self.attendance_daily_fact, self.student_roster_clean, self.schools
        )

    @table
    def school_monthly_attendance(self) -> DataFrame:
        return marts.build_school_monthly(self.attendance_daily_fact, self.schools)

    @table
    def school_daily_attendance(self) -> DataFrame:
        return marts.build_school_daily(self.attendance_daily_fact)

    @table
    def attendance_data_quality(self) -> DataFrame:
        """Count rows by status and rank the rejection reasons by frequency."""
        rank_expr = (
            f"row_number() OVER (ORDER BY {IS_VALID}, row_count DESC, dq_status)"
        )
        profile = profile_statuses(self.labelled_marks, staging.STATUS_DESCRIPTIONS)
        return extend(profile, reject_rank=f"if({IS_VALID}, NULL, {rank_expr})")
