"""Weekly flu activity compared with an off-season baseline."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import rounded_ratio
from tallywright.functions.dates import season_start_year
from tallywright.operators.duplicates import get_first_per_key
from tallywright.operators.frames import (
    ALL,
    extend,
    project,
    summarize,
    summarize_with_subtotals,
)
from tallywright.operators.joins import look_up
from tallywright.operators.series import (
    build_exceeds_baseline_expr,
    run_id,
    with_baseline,
)

IS_OFF_SEASON = "month(week_start) BETWEEN 6 AND 9"
BASELINE_STDDEVS = 2.0
BASELINE_FLOOR = 0.01

FLU_SHARE_EXPR = "flu_encounters / total_encounters"


def weekly_visits(visit_fact: DataFrame) -> DataFrame:
    """Count total and flu visits per facility and week, with weekly subtotals for the whole network."""
    return summarize_with_subtotals(
        visit_fact,
        ["facility_id", "week_start"],
        {"facility_id": ALL},
        total_encounters="count(*)",
        flu_encounters="count_if(is_influenza)",
    )


def with_flu_baseline(
    weekly_counts: DataFrame, baseline_filter: str = IS_OFF_SEASON
) -> DataFrame:
    """Add each facility's unrounded ``baseline``, computed from the weeks that match ``baseline_filter``."""
    return with_baseline(
        weekly_counts,
        ["facility_id"],
        FLU_SHARE_EXPR,
        baseline_filter,
        BASELINE_STDDEVS,
        BASELINE_FLOOR,
    )


def build_weekly_alerts(weekly_counts: DataFrame) -> DataFrame:
    """Flag the weeks above baseline. Facilities without off-season weeks have no baseline and are excluded."""
    return project(
        with_flu_baseline(weekly_counts).filter("baseline IS NOT NULL"),
        "facility_id",
        "week_start",
        "total_encounters",
        "flu_encounters",
        flu_share=rounded_ratio("flu_encounters", "total_encounters"),
        # The inner cast removes floating-point error that could round an exact half the wrong way.
        baseline_share="CAST(CAST(baseline AS DECIMAL(18,14)) AS DECIMAL(9,4))",
        above_baseline=build_exceeds_baseline_expr(FLU_SHARE_EXPR, "baseline"),
        season_start_year=season_start_year("week_start"),
    )


def build_season_summary(alerts: DataFrame) -> DataFrame:
    """Summarize the first and last alert weeks, longest alert run and peak per facility and season."""
    season_keys = ["facility_id", "season_start_year"]
    runs = extend(
        alerts,
        run=run_id(
            "floor(unix_date(week_start) / 7)", [*season_keys, "above_baseline"]
        ),
    )
    run_length_expr = (
        f"count_if(above_baseline) OVER (PARTITION BY {', '.join(season_keys)}, run)"
    )
    return summarize(
        extend(runs, run_weeks=run_length_expr),
        season_keys,
        weeks="count(*)",
        flu_encounters="sum(flu_encounters)",
        alert_weeks="count_if(above_baseline)",
        first_alert_week="min(week_start) FILTER (WHERE above_baseline)",
        last_alert_week="max(week_start) FILTER (WHERE above_baseline)",
        longest_alert_run="max(run_weeks)",
        peak_week="min(struct(-flu_share, week_start)).week_start",
        peak_share="max(flu_share)",
    )


def join_surveillance_rates(
    alerts: DataFrame, surveillance_series: DataFrame
) -> DataFrame:
    """Left join each facility's weekly flu share to one region's influenza-like illness (ILI) rate."""
    # Deduplicate on the join key: week 53 of a 52-week year starts on the same Sunday as week 1 of the next.
    weekly_rates = get_first_per_key(
        surveillance_series, ["week_start"], ["epiweek DESC"]
    )
    return look_up(alerts, weekly_rates, ["week_start"]).selectExpr(
        "facility_id",
        "week_start",
        "season_start_year",
        "flu_share",
        "above_baseline",
        "epiweek",
        "ili_share",
        "release_date",
    )


def build_nested_series(alerts: DataFrame) -> DataFrame:
    """Collect each facility's weeks into a sorted array. The reporting window bounds the array size."""
    week_struct = "struct(week_start, total_encounters, flu_encounters, flu_share, above_baseline, season_start_year)"
    return summarize(
        alerts,
        ["facility_id"],
        baseline_share="max(baseline_share)",
        weeks=f"sort_array(collect_list({week_struct}))",
    )
