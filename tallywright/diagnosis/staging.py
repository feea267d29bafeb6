"""Parsing, normalization, deduplication and validation of raw visit rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallywright.functions.labels import case_when
from tallywright.functions.literals import literal
from tallywright.functions.parsing import flag, iso_date, iso_timestamp
from tallywright.functions.text import normalize_diagnosis_code, trim_upper
from tallywright.operators.duplicates import (
    deduplicate_with_counts,
    build_first_value_expr,
    flag_duplicates,
    deduplicate_lookup,
    may_have_skewed_keys,
)
from tallywright.operators.frames import extend, project
from tallywright.operators.joins import look_up
from tallywright.operators.statuses import DUPLICATE, VALID
from tallywright.sources.schemas import SOURCES

# Deduplication key, compared on raw values. A visit resubmitted with a corrected code is not a duplicate.
VISIT_KEY = (
    "encounter_id",
    "facility_id",
    "encounter_date",
    "primary_dx_code",
    "patient_age",
    "patient_sex",
)
_DEDUP_ORDER = ("sent_at", "trim(encounter_type)")

STATUS_DESCRIPTIONS = {
    VALID: "Accepted",
    DUPLICATE: "The same visit was sent before",
    "invalid_date": "The date is unreadable or outside the reporting window",
    "unknown_facility": "The facility is not in the network's list",
    "missing_code": "No diagnosis was given",
    "invalid_code": "The diagnosis is not in the code list, even after repair",
}


@dataclass(frozen=True)
class ReportingWindow:
    """The inclusive range of valid visit dates."""

    first: date = date(2024, 10, 1)
    last: date = date(2026, 9, 30)


def clean_facilities(raw_facilities: DataFrame) -> DataFrame:
    """Return one row per normalized facility ID."""
    return deduplicate_lookup(
        raw_facilities,
        f"{trim_upper('code')} AS facility_id",
        "code",
        facility_name="trim(name)",
        facility_type="trim(facility_type)",
        city="trim(city)",
        county="trim(county)",
    )


def clean_diagnosis_codes(raw_codes: DataFrame) -> DataFrame:
    """Return one row per diagnosis code."""
    return deduplicate_lookup(
        raw_codes,
        "code AS icd10_code",
        "code",
        description="name",
        dx_category="category",
        is_influenza=flag("is_influenza"),
    )


def validate_visits(
    visits: DataFrame, facilities: DataFrame, codes: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Clean raw visit rows, normalize their codes and add ``dq_status``. Rows with ``is_copy`` set are duplicates.

    Columns outside the source schema are passed through, except for ``is_copy``.
    """
    source = SOURCES["encounters"]
    extra_columns = [
        column for column in visits.columns if column not in source.columns
    ]
    column_exprs = {
        "encounter_id": "trim(encounter_id)",
        "facility_id": trim_upper("facility_id"),
        "encounter_date": iso_date("encounter_date"),
        "patient_age": source.typed("patient_age"),
        "patient_sex": trim_upper("patient_sex"),
        "encounter_type": "trim(encounter_type)",
        "raw_dx_code": "primary_dx_code",
        "icd10_code": normalize_diagnosis_code("primary_dx_code"),
        "code_was_normalized": "icd10_code IS DISTINCT FROM trim(primary_dx_code)",
    }
    df = project(visits, *extra_columns, **column_exprs)
    df = look_up(
        df, project(facilities, "facility_id", facility_listed="true"), ["facility_id"]
    )
    df = look_up(df, project(codes, "icd10_code", code_listed="true"), ["icd10_code"])
    in_window = (
        f"encounter_date BETWEEN {literal(window.first)} AND {literal(window.last)}"
    )
    rejection_rules = {
        DUPLICATE: "is_copy" if "is_copy" in extra_columns else "false",
        "invalid_date": f"({in_window}) IS NOT TRUE",
        "unknown_facility": "facility_listed IS NULL",
        "missing_code": "icd10_code IS NULL",
        "invalid_code": "code_listed IS NULL",
    }
    passthrough_columns = [column for column in extra_columns if column != "is_copy"]
    return project(
        df,
        *column_exprs,
        *passthrough_columns,
        dq_status=case_when(rejection_rules, VALID),
    )


def flag_duplicate_visits(encounters: DataFrame) -> DataFrame:
    """Add ``is_copy`` to every raw row. It is false only for the first submission of a visit."""
    timestamped = extend(encounters, sent_at=iso_timestamp("extract_ts"))
    return flag_duplicates(
        timestamped,
        VISIT_KEY,
        _DEDUP_ORDER,
        may_have_skewed_keys(encounters, VISIT_KEY),
    ).drop("sent_at")


def deduplicate_visits(encounters: DataFrame) -> DataFrame:
    """Return one raw row per visit, with the first submission's encounter type and the row count in ``copies``."""
    timestamped = extend(encounters, sent_at=iso_timestamp("extract_ts"))
    return deduplicate_with_counts(
        timestamped,
        VISIT_KEY,
        encounter_type=build_first_value_expr("encounter_type", _DEDUP_ORDER),
    )
