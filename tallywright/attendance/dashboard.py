"""Metrics for the attendance dashboard.

Rates are always computed from summed counts, never by averaging rates. Schools are filtered by ``LIKE`` patterns on
level and cluster; ``%`` matches any non-null value.
"""

from pyspark.sql import DataFrame

from tallywright.attendance.marts import IS_RATED, ABSENCE_TIER_THRESHOLDS
from tallywright.functions.arithmetic import ratio
from tallywright.functions.labels import ordinal
from tallywright.functions.literals import literal
from tallywright.operators.frames import (
    extend,
    project,
    summarize,
    summarize_with_subtotals,
)
from tallywright.operators.joins import look_up

MATCH_ALL_PATTERN = "%"

_ATTENDANCE_AGGREGATES = {
    "student_days": "sum(student_days)",
    "absences": "sum(absences)",
    "attendance_rate": f"1 - {ratio('sum(absences)', 'sum(student_days)')}",
}


def filter_schools(
    schools: DataFrame, level: str = MATCH_ALL_PATTERN, cluster: str = MATCH_ALL_PATTERN
) -> DataFrame:
    """Return rows whose ``school_level`` and ``cluster`` match the given ``LIKE`` patterns."""
    return schools.filter(
        f"school_level LIKE {literal(level)} AND cluster LIKE {literal(cluster)}"
    )


def _summarize_rated_students_by_school(student_summary: DataFrame) -> DataFrame:
    return summarize(
        student_summary.filter(IS_RATED),
        ["school_code"],
        students="count(*)",
        chronic_students="count_if(is_chronically_absent)",
        present_share=ratio("sum(days_present)", "sum(days_enrolled)"),
    )


def headline(
    schools: DataFrame, school_monthly: DataFrame, student_summary: DataFrame
) -> DataFrame:
    """Compute attendance and chronic absence KPIs for every combination of the level and cluster filters."""
    school_totals = summarize(
        school_monthly,
        ["school_code"],
        student_days="sum(student_days)",
        absences="sum(absences)",
        unexcused="sum(unexcused_absences)",
    )
    school_metrics = look_up(filter_schools(schools), school_totals, ["school_code"])
    school_metrics = look_up(
        school_metrics,
        _summarize_rated_students_by_school(student_summary),
        ["school_code"],
    )
    subtotal_labels = {
        "level_filter": MATCH_ALL_PATTERN,
        "cluster_filter": MATCH_ALL_PATTERN,
    }
    return summarize_with_subtotals(
        extend(school_metrics, level_filter="school_level", cluster_filter="cluster"),
        list(subtotal_labels),
        subtotal_labels,
        **_ATTENDANCE_AGGREGATES,
        unexcused_share=ratio("sum(unexcused)", "sum(absences)"),
        students="coalesce(sum(students), 0)",
        chronic_students="coalesce(sum(chronic_students), 0)",
        chronic_rate=ratio("sum(chronic_students)", "sum(students)"),
    )


def get_attendance_by_month_and_level(
    school_monthly: DataFrame,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Return the attendance rate of the selected schools by month and school level."""
    return summarize(
        filter_schools(school_monthly, level, cluster),
        ["month_start", "school_level"],
        **_ATTENDANCE_AGGREGATES,
    )


def get_attendance_by_weekday(
    school_daily: DataFrame,
    schools: DataFrame,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Return the attendance rate of the selected schools by day of week (Sunday = 0)."""
    filtered_daily = look_up(
        school_daily, filter_schools(schools, level, cluster), ["school_code"], "semi"
    )
    weekday_exprs = [
        "dayofweek(attendance_date) - 1 AS dow",
        "date_format(attendance_date, 'EEEE') AS weekday",
    ]
    return summarize(filtered_daily, weekday_exprs, **_ATTENDANCE_AGGREGATES)


def rank_schools_by_chronic_absence(
    student_summary: DataFrame,
    schools: DataFrame,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Rank the selected schools by chronic absence rate, highest first."""
    return project(
        look_up(
            _summarize_rated_students_by_school(student_summary),
            filter_schools(schools, level, cluster),
            ["school_code"],
            "inner",
        ),
        "school_code",
        "school_name",
        "school_level",
        "cluster",
        title_i="if(is_title_i, 'Title I', 'Non-Title I')",
        students="students",
        chronic_students="chronic_students",
        chronic_rate="chronic_students / students",
        attendance_rate="present_share",
        position="row_number() OVER (ORDER BY chronic_students / students DESC, school_code)",
    )


def count_students_by_grade_and_tier(
    student_summary: DataFrame,
    schools: DataFrame,
    level: str = MATCH_ALL_PATTERN,
    cluster: str = MATCH_ALL_PATTERN,
) -> DataFrame:
    """Count rated students in the selected schools by grade and absence tier; ``position`` is the display order."""
    rated_students = look_up(
        student_summary.filter(IS_RATED),
        filter_schools(schools, level, cluster),
        ["school_code"],
        "semi",
    )
    counts = summarize(
        rated_students,
        ["grade_level", "grade_order", "absence_tier"],
        students="count(*)",
    )
    order_by = f"grade_order NULLS LAST, {ordinal('absence_tier', ABSENCE_TIER_THRESHOLDS)}, grade_level NULLS LAST"
    return extend(counts, position=f"row_number() OVER (ORDER BY {order_by})")
