"""Diagnosis explorer queries over the monthly counts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallywright.diagnosis.marts import DEFAULT_TOP_N
from tallywright.functions.arithmetic import ratio
from tallywright.functions.literals import literal
from tallywright.operators.frames import (
    ALL,
    project,
    stack,
    summarize,
    summarize_with_subtotals,
)
from tallywright.operators.joins import look_up, cross_join
from tallywright.operators.ranking import rank_monthly_top_items
from tallywright.sources.scratch import materialize


@dataclass(frozen=True)
class Filters:
    """Optional filters on month, age group and diagnosis category. None disables a filter."""

    month_start: date | None = None
    age_group: str | None = None
    dx_category: str | None = None

    def condition(self) -> str:
        predicates = [
            f"{column} = {literal(value)}"
            for column, value in vars(self).items()
            if value is not None
        ]
        return " AND ".join(predicates) or "true"


def _with_category(counts: DataFrame, codes: DataFrame) -> DataFrame:
    return look_up(
        counts, codes.selectExpr("icd10_code", "dx_category"), ["icd10_code"]
    )


def get_top_diagnoses(
    counts: DataFrame, codes: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each month's top codes by facility, age group and category, including ``ALL`` subtotals."""
    dimensions = ["facility_id", "age_group", "dx_category"]
    slice_counts = summarize_with_subtotals(
        _with_category(counts, codes),
        [*dimensions, "month_start", "icd10_code"],
        dict.fromkeys(dimensions, ALL),
        encounters="sum(encounters)",
    )
    return project(
        rank_monthly_top_items(
            slice_counts, dimensions, "icd10_code", "encounters", top_n
        ),
        "facility_id",
        "month_start",
        "age_group",
        "dx_category",
        "rank AS dx_rank",
        "icd10_code",
        "encounters",
        share_of_slice="encounters / month_total",
        prior_month_encounters="prior",
        change_vs_prior="(encounters - prior) / prior",
    )


def compare_diagnosis_mix(
    counts: DataFrame,
    codes: DataFrame,
    facility: str | None = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Compare one facility's diagnosis mix with every other facility and with the whole network.

    ``facility`` defaults to the one with the most visits after filtering.
    """
    filtered_counts = _with_category(counts, codes).filter(filters.condition())
    facility_counts = materialize(
        summarize_with_subtotals(
            filtered_counts,
            ["facility_id", "icd10_code"],
            {"facility_id": ALL},
            visits="sum(encounters)",
        ),
        "diagnosis_mixes",
    )
    facility_literal = literal(facility or _find_busiest_facility(facility_counts))
    counts_a = project(
        facility_counts.filter(f"facility_id = {facility_literal}"),
        "icd10_code",
        visits_a="visits",
    )
    counts_b = project(
        facility_counts.filter(f"facility_id <> {facility_literal}"),
        "icd10_code",
        facility_b="facility_id",
        visits_b="visits",
    )
    paired_counts = summarize(
        stack(
            [
                counts_b,
                cross_join(counts_b.selectExpr("facility_b").distinct(), counts_a),
            ]
        ).repartition("facility_b"),
        ["facility_b", "icd10_code"],
        encounters_a="coalesce(sum(visits_a), 0)",
        encounters_b="coalesce(sum(visits_b), 0)",
    )
    share_a, share_b = (
        ratio(column, f"sum({column}) OVER (PARTITION BY facility_b)")
        for column in ("encounters_a", "encounters_b")
    )
    return project(
        paired_counts,
        f"CAST({facility_literal} AS STRING) AS facility_a",
        "*",
        share_a=share_a,
        share_b=share_b,
        share_gap=f"{share_a} - {share_b}",
    )


def _find_busiest_facility(facility_counts: DataFrame) -> str | None:
    visit_totals = summarize(
        facility_counts.filter(f"facility_id <> '{ALL}'"),
        ["facility_id"],
        visits="sum(visits)",
    )
    busiest = visit_totals.orderBy(
        ["visits", "facility_id"], ascending=[False, True]
    ).first()
    return busiest.facility_id if busiest else None
