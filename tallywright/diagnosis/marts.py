"""The visit fact table and its monthly aggregates."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import rounded_ratio
from tallywright.functions.dates import month_start, week_start_sunday
from tallywright.functions.labels import bucketize
from tallywright.operators.frames import (
    ALL,
    project,
    summarize,
    summarize_with_subtotals,
)
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import rank_monthly_top_items
from tallywright.operators.statuses import DUPLICATE, IS_VALID

# Exclusive upper bound of each age group. Null ages fall into the oldest group.
_AGE_UPPER_BOUNDS = {"0-4": 5, "5-17": 18, "18-44": 45, "45-64": 65}
_OLDEST_AGE_GROUP = "65+"
AGE_GROUPS = (*_AGE_UPPER_BOUNDS, _OLDEST_AGE_GROUP)

COUNT_GRAIN = ("facility_id", "month_start", "age_group", "icd10_code")
DEFAULT_TOP_N = 10


def build_visit_fact(labelled_visits: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per valid visit. Exact age is replaced by an age group and is not exposed downstream."""
    return project(
        look_up(labelled_visits.filter(IS_VALID), codes, ["icd10_code"]),
        "encounter_id",
        "facility_id",
        "encounter_date",
        f"{month_start('encounter_date')} AS month_start",
        f"{week_start_sunday('encounter_date')} AS week_start",
        f"{bucketize('patient_age', _AGE_UPPER_BOUNDS, _OLDEST_AGE_GROUP)} AS age_group",
        "patient_sex",
        "encounter_type",
        "icd10_code",
        "dx_category",
        "is_influenza",
    )


def build_monthly_counts(visit_fact: DataFrame) -> DataFrame:
    """Count visits per facility, month, age group and code. The lookup tables bound the output size."""
    return summarize(visit_fact, COUNT_GRAIN, encounters="count(*)")


def rank_top_diagnoses(counts: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank each month's top codes per facility and network-wide, with visit share and month-over-month change."""
    code_counts = summarize_with_subtotals(
        counts,
        ["facility_id", "month_start", "icd10_code"],
        {"facility_id": ALL},
        encounters="sum(encounters)",
    )
    return project(
        rank_monthly_top_items(
            code_counts, ["facility_id"], "icd10_code", "encounters", top
        ),
        "facility_id",
        "month_start",
        "rank AS dx_rank",
        "icd10_code",
        "encounters",
        share_of_visits=rounded_ratio("encounters", "month_total"),
        prior_month_encounters="prior",
        pct_change_vs_prior=rounded_ratio("encounters - prior", "prior", precision=18),
    )


def find_unresolved_rejects(labelled_visits: DataFrame) -> DataFrame:
    """Return visits with no valid submission. They are missing from the counts until the facility corrects them."""
    visits = summarize(
        labelled_visits.filter(f"dq_status <> '{DUPLICATE}'"),
        ["encounter_id"],
        facility_id="min(facility_id)",
        encounter_date="min(encounter_date)",
        versions_sent="count(*)",
        reasons="array_join(sort_array(collect_set(dq_status)), ', ')",
        accepted=f"bool_or({IS_VALID})",
    )
    return visits.filter("NOT accepted").drop("accepted")
