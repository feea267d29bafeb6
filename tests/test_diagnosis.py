import json
import logging
from datetime import date
from decimal import Decimal

from tallywright.diagnosis import explorer, flu, marts, surveillance
from tallywright.diagnosis.staging import ReportingWindow
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.sources.releases import ReleaseLog
from tests.builders import (
    make_df,
    column_values_sorted_by,
    make_raw_tables,
    values,
    visit,
)


def diagnosis(spark, visits, **options):
    return DiagnosisTables(make_raw_tables(spark, encounters=visits), **options)


def test_dq_status_uses_first_matching_rule(spark):
    visits = [
        visit(1, "2026-09-30", "j111"),
        visit(1, "2026-09-30", "j111", encounter_type="Booked"),
        visit(2, "2026-10-01", None, facility_id="F9"),
        visit(3, "2026-13-02"),
        visit(4, "2024-10-01", None, facility_id="F9"),
        visit(5, "2024-10-01", " "),
        visit(6, "2024-10-01", "ICD10"),
        visit(6, "2024-10-01", " I10 "),
    ]
    tables = diagnosis(spark, visits)
    assert values(
        tables.encounter_label_rows, "encounter_id", "dq_status", "code_was_normalized"
    ) == [
        ("V1", "duplicate", True),
        ("V1", "valid", True),
        ("V2", "invalid_date", False),
        ("V3", "invalid_date", False),
        ("V4", "unknown_facility", False),
        ("V5", "missing_code", True),
        ("V6", "invalid_code", True),
        ("V6", "valid", False),
    ]
    assert values(tables.encounter_fact, "encounter_id", "encounter_type") == [
        ("V1", "Booked"),
        ("V6", None),
    ]
    assert values(
        marts.find_unresolved_rejects(tables.labelled_visits), "encounter_id"
    ) == ["V2", "V3", "V4", "V5"]


def test_reporting_window_is_configurable_and_ages_are_bucketed(spark):
    ages = ["-1", "4", "5", "64", "65", None]
    visits = [visit(i, "2020-01-01", patient_age=age) for i, age in enumerate(ages)]
    fact_df = diagnosis(
        spark, visits, window=ReportingWindow(date(2020, 1, 1), date(2020, 1, 1))
    ).encounter_fact
    assert column_values_sorted_by(fact_df, "encounter_id", "age_group") == [
        "0-4",
        "0-4",
        "5-17",
        "45-64",
        "65+",
        "65+",
    ]
    assert "patient_age" not in fact_df.columns


def test_pct_change_uses_prior_calendar_month_regardless_of_prior_rank(spark):
    rows = [(1, "A", 10), (1, "B", 30), (2, "A", 15), (4, "A", 6)]
    counts_df = make_df(
        spark,
        "facility_id STRING, month_start DATE, icd10_code STRING, encounters BIGINT",
        [
            ("F1", date(2026, month, 1), code, visit_count)
            for month, code, visit_count in rows
        ],
    )
    top_diagnoses_df = marts.rank_top_diagnoses(counts_df, top=1).filter(
        "facility_id = 'F1'"
    )
    assert values(
        top_diagnoses_df,
        "month(month_start)",
        "icd10_code",
        "share_of_visits",
        "pct_change_vs_prior",
    ) == [
        (1, "B", Decimal("0.75"), None),
        (2, "A", Decimal("1"), Decimal("0.5")),
        (4, "A", Decimal("1"), None),
    ]


def test_flu_alert_requires_share_strictly_above_baseline(spark):
    summer = [date(2025, 7, day) for day in (6, 13, 20)]
    winter = [date(2026, 1, day) for day in (4, 11, 18)]
    flu_visits = {
        "varied": [1, 2, 3, 4, 5, 5],
        "none": [0, 0, 0, 2, 1, 2],
        "level": [7, 7, 7, 7, 7, 8],
    }
    weeks = summer + winter
    rows = [
        (name, week, 100, n)
        for name, counts in flu_visits.items()
        for week, n in zip(weeks, counts, strict=True)
    ]
    schema = "facility_id STRING, week_start DATE, total_encounters BIGINT, flu_encounters BIGINT"
    alerts_df = flu.build_weekly_alerts(
        make_df(spark, schema, [*rows, ("winter only", winter[0], 100, 50)])
    )
    expected_baselines = [
        ("level", Decimal("0.07")),
        ("none", Decimal("0.01")),
        ("varied", Decimal("0.04")),
    ]
    assert (
        values(flu.build_nested_series(alerts_df), "facility_id", "baseline_share")
        == expected_baselines
    )
    seasons_df = flu.build_season_summary(alerts_df).filter("season_start_year = 2025")
    assert values(
        seasons_df, "facility_id", "alert_weeks", "longest_alert_run", "peak_week"
    ) == [
        ("level", 1, 1, winter[2]),
        ("none", 2, 1, winter[0]),
        ("varied", 2, 2, winter[1]),
    ]


def test_facility_comparison_applies_filters(spark):
    visits = [
        *(visit(i, "2026-01-05") for i in range(3)),
        visit(3, "2026-01-05", "J11.1", facility_id="F2"),
        visit(4, "2026-01-05", facility_id="F2", patient_age="3"),
        visit(5, "2026-02-05", facility_id="F2"),
    ]
    tables = diagnosis(spark, visits)
    filters = explorer.Filters(month_start=date(2026, 1, 1), age_group="18-44")
    comparison_df = explorer.compare_diagnosis_mix(
        tables.diagnosis_monthly_counts, tables.codes, "F2", filters
    )
    assert values(comparison_df, "facility_b", "icd10_code", "share_gap") == [
        ("ALL", "I10", -0.75),
        ("ALL", "J11.1", 0.75),
        ("F1", "I10", -1.0),
        ("F1", "J11.1", 1.0),
    ]


def make_api_response(*records, result=1):
    return json.dumps(
        {
            "result": result,
            "epidata": [{"region": "zr", "epiweek": 202601, **r} for r in records],
        }
    )


def test_ingest_skips_invalid_responses_entirely_and_keeps_latest_issue(
    spark, tmp_path, caplog
):
    # All responses, including the malformed ones, are synthetic test data.
    revision = {"issue": 209901, "ili": 99}
    valid_responses = {
        "a": make_api_response(
            {"issue": 202602, "ili": 1},
            {"ili": 2},
            {"epiweek": 202602, "ili": "n/a", "num_ili": 1.5},
        ),
        "b": make_api_response(
            {"issue": 202602, "ili": 3},
            {"issue": 202602, "ili": 4.5, "region": " ZR ", "extra": [1]},
        ),
    }
    invalid_responses = {
        "cut": make_api_response(revision, revision)[:-20],
        "followed": make_api_response(revision) + " <html>",
        "refused": make_api_response(revision, result=2),
        "weekless": make_api_response(revision, {"epiweek": 2026}),
        "quoted": make_api_response(revision).replace('"', "'"),
        "listed": f"[{make_api_response(revision)}]",
    }
    (tmp_path / "landed").mkdir()
    for name, body in (valid_responses | invalid_responses).items():
        (tmp_path / "landed" / f"{name}.json").write_text(body)
    with caplog.at_level(logging.WARNING):
        series_df = surveillance.ingest(
            surveillance.read_responses(spark, f"{tmp_path}/landed"), f"{tmp_path}/out"
        )
    assert values(series_df, "week_start", "ili_share", "num_ili") == [
        (date(2026, 1, 4), 0.045, None),
        (date(2026, 1, 11), None, None),
    ]
    assert sorted(record.args[0] for record in caplog.records) == sorted(
        f"{name}.json" for name in invalid_responses
    )


def test_ingest_publishes_empty_series_when_no_response_is_valid(spark, tmp_path):
    surveillance.ingest(
        make_df(spark, "code STRING, body STRING", [("empty", None)]), str(tmp_path)
    )
    assert ReleaseLog(spark, str(tmp_path)).read("surveillance_weeks").isEmpty()
