"""Dependency graph of the diagnosis tables."""

from typing import Self

from pyspark.sql import DataFrame

from tallywright.diagnosis import flu, marts, staging, surveillance
from tallywright.diagnosis.staging import ReportingWindow
from tallywright.functions.literals import literal
from tallywright.functions.text import trim_upper
from tallywright.operators.frames import extend, project
from tallywright.operators.statuses import profile_statuses
from tallywright.sources.raw import RawTables
from tallywright.sources.scratch import materialize
from tallywright.table_set import TableSet, table


class DiagnosisTables(TableSet):
    """Tables derived from visits, their lookup tables and the surveillance data for the clinics' ``region``."""

    def __init__(
        self,
        raw: RawTables,
        window: ReportingWindow = ReportingWindow(),
        region: str = "zr",
    ):
        super().__init__(raw)
        self.window = window
        self.region = region

    def label(self, visits: DataFrame) -> DataFrame:
        """Clean raw visit rows and validate them against the facilities, diagnosis codes and reporting window."""
        return staging.validate_visits(
            visits, *self.together("facility_dimension", "codes"), self.window
        )

    def counting(self) -> Self:
        """Materialize the visits for reuse across aggregations, pruning the columns that none of them read."""
        if self.is_written("encounter_fact"):
            return self
        unused_columns = dict.fromkeys(
            ("encounter_id", "patient_sex", "encounter_type", "raw_dx_code"),
            "CAST(NULL AS STRING)",
        )
        pruned_visits = materialize(
            self.labelled_visits.drop(*unused_columns), "visits"
        )
        return self.using({"labelled_visits": extend(pruned_visits, **unused_columns)})

    @table
    def facility(self) -> DataFrame:
        """Facility codes, normalized but not deduplicated, so that checks can detect key collisions."""
        return project(self.raw["facility"], code=trim_upper("code"))

    @table
    def diagnosis(self) -> DataFrame:
        """The raw diagnosis lookup table."""
        return self.raw["diagnosis"]

    @table
    def facility_dimension(self) -> DataFrame:
        return staging.clean_facilities(self.raw["facility"])

    @table
    def codes(self) -> DataFrame:
        return staging.clean_diagnosis_codes(self.diagnosis)

    @table
    def encounter_label_rows(self) -> DataFrame:
        return self.label(staging.flag_duplicate_visits(self.raw["encounters"]))

    @table
    def labelled_visits(self) -> DataFrame:
        """Input to the marts: ``encounter_label_rows`` if that table is written, otherwise the deduplicated visits."""
        if self.is_written("encounter_label_rows"):
            return extend(self.encounter_label_rows, copies="1L")
        return self.label(staging.deduplicate_visits(self.raw["encounters"]))

    @table
    def encounter_fact(self) -> DataFrame:
        return marts.build_visit_fact(self.labelled_visits, self.codes)

    @table
    def diagnosis_monthly_counts(self) -> DataFrame:
        return marts.build_monthly_counts(self.encounter_fact)

    @table
    def diagnosis_top_ten(self) -> DataFrame:
        return marts.rank_top_diagnoses(self.diagnosis_monthly_counts)

    @table
    def weekly_visits(self) -> DataFrame:
        return flu.weekly_visits(self.encounter_fact)

    @table
    def flu_weekly_alerts(self) -> DataFrame:
        return flu.build_weekly_alerts(self.weekly_visits)

    @table
    def encounter_data_quality(self) -> DataFrame:
        return profile_statuses(
            self.labelled_visits,
            staging.STATUS_DESCRIPTIONS,
            codes_normalized="code_was_normalized",
        )

    @table
    def surveillance_responses(self) -> DataFrame:
        return surveillance.parse_responses(self.raw["surveillance"])

    @table
    def skipped_responses(self) -> DataFrame:
        return surveillance.skipped_responses(self.surveillance_responses)

    @table
    def surveillance_series(self) -> DataFrame:
        """The weekly surveillance series for the clinics' region. May be empty."""
        return surveillance.weekly_series(self.surveillance_responses).filter(
            f"region = {literal(self.region)}"
        )
