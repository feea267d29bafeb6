"""Streaming weekly flu alerts that compare incoming visits against precomputed baselines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywright.diagnosis.flu import (
    IS_OFF_SEASON,
    FLU_SHARE_EXPR,
    weekly_visits,
    with_flu_baseline,
)
from tallywright.diagnosis.marts import build_visit_fact
from tallywright.diagnosis.staging import VISIT_KEY
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.incremental.merged import MergeRule
from tallywright.operators.frames import project, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.series import build_exceeds_baseline_expr
from tallywright.streaming.feeds import start_merge_stream, flag_new_keys


def compute_off_season_baselines(
    historical_tables: DiagnosisTables, year: int
) -> DataFrame:
    """Compute the ``baseline`` for each facility and the whole network from the given year's off-season."""
    weekly_df = with_flu_baseline(
        historical_tables.weekly_visits,
        f"{IS_OFF_SEASON} AND year(week_start) = {year}",
    )
    return summarize(weekly_df, ["facility_id"], baseline="max(baseline)")


def start_flu_alerts(
    stream_df: DataFrame,
    static_tables: DiagnosisTables,
    baselines_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each facility's weekly flu share and alert flag.

    Late-arriving visits count toward the week in which they occurred. ``baselines_df`` is read for every
    micro-batch, so it should be materialized.
    """
    static_tables.keeping("facility_dimension", "codes")
    count_columns = ("total_encounters", "flu_encounters")

    def build_weekly_counts(visits_df: DataFrame) -> DataFrame:
        return weekly_visits(
            build_visit_fact(static_tables.label(visits_df), static_tables.codes)
        )

    def compute_weekly_alerts(weekly_df: DataFrame) -> DataFrame:
        totals_df = summarize(
            weekly_df,
            ["facility_id", "week_start"],
            **{name: f"sum({name})" for name in count_columns},
        )
        return project(
            look_up(totals_df, baselines_df, ["facility_id"]),
            "* EXCEPT (baseline)",
            flu_share=FLU_SHARE_EXPR,
            baseline_share="baseline",
            above_baseline=build_exceeds_baseline_expr(FLU_SHARE_EXPR, "baseline"),
        )

    new_visits_df = project(
        flag_new_keys(stream_df, VISIT_KEY).filter("is_new"),
        *VISIT_KEY,
        encounter_type="CAST(NULL AS STRING)",
    )
    return start_merge_stream(
        new_visits_df,
        MergeRule(build_weekly_counts, compute_weekly_alerts),
        output_dir,
        interval,
    )
