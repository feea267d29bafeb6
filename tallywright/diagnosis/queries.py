"""Diagnosis and flu queries that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.diagnosis import explorer, flu, marts, surveillance
from tallywright.diagnosis.explorer import Filters
from tallywright.diagnosis.staging import ReportingWindow
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.sources.raw import RawTables
from tallywright.sources.scratch import scratch_location


def surveillance_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest weekly influenza-like illness (ILI) rates per region, skipping invalid responses."""
    responses = RawTables.from_parquet(spark, data_dir)["surveillance"]
    return surveillance.ingest(
        responses, output_dir or scratch_location(spark, "surveillance")
    )


def encounter_label_rows(
    spark: SparkSession, data_dir: str, window: ReportingWindow = ReportingWindow()
) -> DataFrame:
    """Return every visit row, cleaned, with a normalized diagnosis code and a data quality status."""
    return DiagnosisTables.read(spark, data_dir, window).encounter_label_rows


def encounter_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid visits with their month, week, age group, category and flu flag."""
    return DiagnosisTables.read(spark, data_dir).encounter_fact


def diagnosis_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per facility, month, age group and diagnosis."""
    return DiagnosisTables.read(spark, data_dir).diagnosis_monthly_counts


def diagnosis_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten diagnoses, per facility and network-wide."""
    return DiagnosisTables.read(spark, data_dir).diagnosis_top_ten


def flu_weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks in which a facility's share of flu visits exceeds its off-season baseline."""
    return DiagnosisTables.read(spark, data_dir).flu_weekly_alerts


def encounter_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected visit rows, and those whose diagnosis code was normalized."""
    return DiagnosisTables.read(spark, data_dir).encounter_data_quality


def unresolved_visit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected visits that have no valid resubmission."""
    return marts.find_unresolved_rejects(
        DiagnosisTables.read(spark, data_dir).labelled_visits
    )


def explore_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten diagnoses for every combination of facility, month, age group and category."""
    tables = DiagnosisTables.read(spark, data_dir)
    return explorer.get_top_diagnoses(tables.diagnosis_monthly_counts, tables.codes)


def compare_facilities(
    spark: SparkSession,
    data_dir: str,
    facility: str | None = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Compare the diagnosis mix of one facility (default: the busiest) with every other facility and the network."""
    tables = DiagnosisTables.read(spark, data_dir)
    return explorer.compare_diagnosis_mix(
        tables.diagnosis_monthly_counts, tables.codes, facility, filters
    )


def flu_vs_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each facility's weekly flu share to the regional influenza-like illness (ILI) rate."""
    tables = DiagnosisTables.read(spark, data_dir)
    return flu.join_surveillance_rates(
        *tables.together("flu_weekly_alerts", "surveillance_series")
    )


def explorer_flu_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per facility with its baseline and a sorted array of weekly flu metrics."""
    return flu.build_nested_series(
        DiagnosisTables.read(spark, data_dir).flu_weekly_alerts
    )


def flu_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the start, end, length and peak of each facility's flu seasons."""
    return flu.build_season_summary(
        DiagnosisTables.read(spark, data_dir).flu_weekly_alerts
    )
