"""Early-warning indicators for absence patterns that are not yet visible in yearly totals."""

from datetime import date

from pyspark.sql import DataFrame

from tallywright.functions.dates import week_start_sunday
from tallywright.functions.literals import literal
from tallywright.operators.frames import ALL, extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.series import run_id
from tallywright.sources.scratch import materialize


def find_absence_spells(
    fact: DataFrame, school_days: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find each student's spells of at least ``min_days`` consecutive absences. Non-school days are ignored."""
    numbered_days = project(
        school_days,
        "attendance_date",
        day_no="row_number() OVER (ORDER BY attendance_date)",
    )
    absent_days = summarize(
        look_up(fact.filter("is_absent = 1"), numbered_days, ["attendance_date"]),
        ["student_id", "attendance_date", "day_no"],
        unexcused="bool_or(is_unexcused_absence = 1)",
    )
    spells = summarize(
        extend(absent_days, spell=run_id("day_no", ["student_id"])),
        ["student_id", "spell"],
        first_date="min(attendance_date)",
        last_date="max(attendance_date)",
        school_days="count(*)",
        unexcused_days="count_if(unexcused)",
    )
    return spells.filter(f"school_days >= {min_days}").drop("spell")


def find_missing_marks(
    fact: DataFrame,
    roster: DataFrame,
    school_days: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Find students missing a valid mark for any school day of their enrolment, up to and including ``as_of``.

    Absence rates only count recorded days, so these gaps can hide a student who has stopped attending. ``as_of``
    defaults to the latest date with any valid mark, so future school days are not reported as missing.
    """
    if as_of:
        fact = fact.filter(f"attendance_date <= {literal(as_of)}")
    mark_stats = summarize(
        fact,
        ["student_id"],
        days="count(DISTINCT attendance_date)",
        last="max(attendance_date)",
    )
    mark_stats = materialize(mark_stats, "marked_days")
    as_of = as_of or mark_stats.selectExpr("max(last)").first()[0]
    calendar = (
        school_days.filter(f"attendance_date <= {literal(as_of)}")
        .selectExpr("collect_list(attendance_date)")
        .scalar()
    )
    is_enrolled = "day -> (day < enrollment_date OR day > withdrawal_date) IS NOT TRUE"
    students = project(
        look_up(roster, mark_stats, ["student_id"]).withColumn("calendar", calendar),
        "student_id",
        "school_code",
        days_expected=f"CAST(size(filter(calendar, {is_enrolled})) AS BIGINT)",
        days_marked="coalesce(days, 0)",
        days_missing="days_expected - days_marked",
        last_marked_date="last",
    )
    return students.filter("days_missing > 0")


def correlate_absence_with_flu(
    school_daily: DataFrame, schools: DataFrame, flu_alerts: DataFrame
) -> DataFrame:
    """Join weekly absence rates to the network-wide flu share and compute their correlation per school level."""
    weekly_absence = summarize(
        look_up(school_daily, schools, ["school_code"], "inner"),
        ["school_level", f"{week_start_sunday('attendance_date')} AS week_start"],
        student_days="sum(student_days)",
        absences="coalesce(sum(absences), 0)",
        absence_rate="coalesce(sum(absences), 0) / sum(student_days)",
    )
    network_flu = flu_alerts.filter(f"facility_id = '{ALL}'").selectExpr(
        "week_start", "flu_share", "above_baseline"
    )
    level_window = "OVER (PARTITION BY school_level)"
    absence_expr = "if(flu_share IS NULL, NULL, absence_rate)"
    flu_expr = "CAST(flu_share AS DOUBLE)"
    # Compute the correlation manually: the built-in corr raises on a constant series in ANSI mode.
    stddev_product = f"stddev_pop({absence_expr}) {level_window} * stddev_pop({flu_expr}) {level_window}"
    correlation = f"try_divide(covar_pop({absence_expr}, {flu_expr}) {level_window}, {stddev_product})"
    return extend(
        look_up(weekly_absence, network_flu, ["week_start"]), correlation=correlation
    )
