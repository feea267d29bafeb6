"""Entry points that train and apply each model on a directory of raw tables.

Each publishes its result, parameters and metrics to ``output_dir``, which defaults to a scratch location.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.models.attendance_patterns import cluster_students
from tallywright.models.early_warning import (
    build_early_features,
    predict_chronic_absence,
)
from tallywright.models.flu_forecast import forecast_flu_visits
from tallywright.models.store_anomalies import score_store_weeks, compute_weekly_signals
from tallywright.retail.tables import Retail
from tallywright.sources.scratch import scratch_location


def chronic_absence_early_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date = date(2025, 11, 1),
) -> DataFrame:
    """Predict each student's risk of end-of-year chronic absence from attendance records before a cutoff date."""
    tables = AttendanceTables.read(spark, data_dir)
    features = build_early_features(
        tables.attendance_daily_fact,
        tables.student_attendance_summary,
        tables.schools,
        before,
    )
    return predict_chronic_absence(features).publish(
        output_dir or scratch_location(spark, "early_warning")
    )


def flu_visits_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_week: date = date(2025, 10, 5),
    last_week: date = date(2026, 9, 20),
) -> DataFrame:
    """Forecast each facility's flu visits one week ahead over a season, using a model trained on earlier weeks."""
    output = forecast_flu_visits(
        DiagnosisTables.read(spark, data_dir).encounter_fact, first_week, last_week
    )
    return output.publish(output_dir or scratch_location(spark, "flu_forecast"))


def attendance_pattern_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, groups: int = 4
) -> DataFrame:
    """Cluster students by their mix of unexcused absences, other absences and tardies."""
    output = cluster_students(
        AttendanceTables.read(spark, data_dir).student_attendance_summary, groups
    )
    return output.publish(output_dir or scratch_location(spark, "attendance_patterns"))


def store_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank store-weeks for audit by cash shortages, refunds, off-price sales and manual postings."""
    tables = Retail.read(spark, data_dir).without_line_ids()
    inputs = tables.together(
        "priced_lines", "recon_cash_vs_bank", "journal_lines_clean"
    )
    signals = compute_weekly_signals(*inputs, tables.policy)
    return score_store_weeks(signals).publish(
        output_dir or scratch_location(spark, "store_anomalies")
    )
