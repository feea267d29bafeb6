import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.models import attendance_patterns, early_warning, queries
from tallywright.models.flu_forecast import forecast_flu_visits
from tallywright.models.store_anomalies import (
    SIGNALS,
    score_store_weeks,
    compute_weekly_signals,
)
from tallywright.retail.tables import Retail
from tallywright.sources.releases import ReleaseLog
from tests.builders import (
    make_bank_credit,
    make_df,
    make_journal_line,
    make_raw_tables,
    make_pos_line,
    values,
    visit,
)
from tests.comparing import run_named_sql

FIRST_WEEK = date(2025, 10, 5)
LAST_WEEK = date(2026, 9, 20)


def test_early_warning_meets_auc_and_calibration_targets_on_held_out_students(
    spark, data_root, tmp_path
):
    students = queries.chronic_absence_early_warning(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    chronic, non_chronic = (
        students.risk[students.is_chronically_absent == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(chronic[:, None] - non_chronic).mean() + 1) / 2
    assert auc >= 0.75
    assert students.risk.between(0, 1).all()
    assert students.risk.mean() == pytest.approx(
        students.is_chronically_absent.mean(), abs=0.05
    )
    releases = ReleaseLog(spark, str(tmp_path))
    assert values(
        releases.read("quality").where("fold IS NULL"), "auc"
    ) == pytest.approx([auc], abs=0.001)
    assert set(values(releases.read("models"), "fold")) == set(
        range(early_warning.N_FOLDS)
    )


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    schema = "student_id BIGINT, fold INT, early_days BIGINT, early_absences BIGINT, is_chronically_absent BOOLEAN, "
    schema += ", ".join(f"{feature} DOUBLE" for feature in early_warning.FEATURES)

    def predict_risks(labels):
        rows = [
            (fold, fold, 20, 0, label, *[0.0] * len(early_warning.FEATURES))
            for fold, label in enumerate(labels)
        ]
        predictions_df = early_warning.predict_chronic_absence(
            make_df(spark, schema, rows)
        ).result
        return [risk for _, risk in values(predictions_df, "fold", "risk")]

    assert predict_risks([True]) == [0]
    assert predict_risks([False, True, True]) == pytest.approx([1, 0.5, 0.5])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_flu_forecast_outperforms_prior_week_baseline(spark, data_root, scale):
    forecasts = queries.flu_visits_forecast(spark, str(data_root / scale)).toPandas()
    shares = run_named_sql("weekly_flu_shares", data_root / scale)
    flu_counts = {
        (row["facility_id"], row["week_start"]): row["flu_encounters"] for row in shares
    }
    assert len(forecasts) == 51 * len(
        {facility for facility, _ in flu_counts} - {"ALL"}
    )
    for row in forecasts.itertuples():
        assert row.flu_encounters == flu_counts.get(
            (row.facility_id, row.week_start), 0
        )
        assert row.prior_flu_encounters == flu_counts.get(
            (row.facility_id, row.week_start - timedelta(7)), 0
        )
    assert forecasts.forecast.min() >= 0
    squared_errors = (
        forecasts[["forecast", "prior_flu_encounters"]]
        .sub(forecasts.flu_encounters, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast < squared_errors.prior_flu_encounters


def test_flu_forecast_has_no_leakage_from_current_or_future_weeks(spark, sample_dir):
    fact_df = DiagnosisTables.read(spark, sample_dir).encounter_fact
    is_future = "week_start >= DATE '2026-01-04'"
    altered_df = fact_df.selectExpr(
        "week_start",
        f"if({is_future}, 'NEW', facility_id) AS facility_id",
        f"is_influenza OR {is_future} AS is_influenza",
    )

    def forecast_through_cutoff(visits_df):
        forecast_df = forecast_flu_visits(visits_df, FIRST_WEEK, LAST_WEEK).result
        through_cutoff_df = forecast_df.where(
            "week_start <= DATE '2026-01-04' AND facility_id <> 'NEW'"
        )
        return [
            forecast
            for *_, forecast in values(
                through_cutoff_df, "facility_id", "week_start", "forecast"
            )
        ]

    assert forecast_through_cutoff(altered_df) == pytest.approx(
        forecast_through_cutoff(fact_df)
    )


def test_flu_forecast_falls_back_to_prior_week_without_training_data(spark):
    fact_df = DiagnosisTables(
        make_raw_tables(spark, encounters=[visit(1, "2026-01-05", "J11.1")])
    ).encounter_fact
    forecast_df = forecast_flu_visits(fact_df, FIRST_WEEK, LAST_WEEK).result
    assert values(forecast_df, "prior_flu_encounters", "forecast") == [(0, 0)] * 50 + [
        (1, 1)
    ]


def assert_valid_groups(students, num_clusters):
    points = students[list(attendance_patterns.SHARE_FEATURES)]
    centroids = points.groupby(students.group_id).mean()
    assert list(centroids.index) == list(range(num_clusters))
    assert centroids.sum(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(students)), students.group_id]
    assert students.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        students.groupby(list(attendance_patterns.SHARE_FEATURES)).group_id.nunique()
        == 1
    ).all()


def test_students_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    students = queries.attendance_pattern_groups(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert_valid_groups(students, 4)
    assert len(students) == sum(
        row["days_enrolled"] >= 20
        for row in run_named_sql("student_attendance_summary", sample_dir)
    )
    assert sum(
        values(ReleaseLog(spark, str(tmp_path)).read("centres"), "students")
    ) == len(students)


def run_student_grouping(spark, absences):
    schema = "student_id BIGINT, days_enrolled BIGINT, days_absent BIGINT, days_unexcused BIGINT, days_tardy BIGINT"
    summary_df = make_df(
        spark,
        schema,
        [(student_id, 100, absent, 0, 0) for student_id, absent in enumerate(absences)],
    )
    return attendance_patterns.cluster_students(summary_df).result.toPandas()


@pytest.mark.parametrize(
    ("absences", "groups"),
    [([3, 3], 1), ([9, 0, 0, 4], 3), ([0] * 200 + [1, 2, 3, 4], 4)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, absences, groups):
    assert_valid_groups(run_student_grouping(spark, absences), groups)


def test_empty_k_means_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        attendance_patterns, "_k_means", lambda *_: [(0.0, 0.2, 0.0), (9.0, 9.0, 9.0)]
    )
    assert_valid_groups(run_student_grouping(spark, [*range(0, 30, 2), 45, 90]), 4)


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(attendance_patterns, "_k_means", lambda *_: [(9.0, 9.0, 9.0)])
    monkeypatch.setattr(attendance_patterns, "_MAX_ROUNDS", 2)
    with pytest.raises(RuntimeError, match="come to rest"):
        run_student_grouping(spark, range(10))


def test_weekly_signals_are_normalized_by_store_volume(spark):
    pos_lines = [
        make_pos_line("2026-01-05", "30", tender_type="CASH"),
        make_pos_line("2026-01-11", "-10", unit_price="9"),
    ]
    deposits = [make_bank_credit("2026-01-06", "ORVAULT LOC 01 BAG 20260105", "12")] * 2
    journal = [
        {**make_journal_line("2026-01-06", "1"), "source": source}
        for source in ("byhand", *["TILLS"] * 3, None)
    ]
    tables = Retail(
        make_raw_tables(
            spark,
            retail_pos_lines=pos_lines,
            bank_transactions=deposits,
            gl_journal=journal,
        )
    )
    signals_df = compute_weekly_signals(
        tables.priced_lines,
        tables.recon_cash_vs_bank,
        tables.journal_lines_clean,
        tables.policy,
    )
    assert signals_df.collect() == [("S1", date(2026, 1, 5), 0.2, 0.25, 0.5, 0.2)]


def test_injected_anomalies_rank_first_with_correct_main_signal(spark):
    rng, week = random.Random(2), date(2026, 1, 5)
    rows = [
        (
            f"S{store_no}",
            week,
            0.01 * (store_no % 20 == 0),
            rng.uniform(0.01, 0.02),
            rng.uniform(0.02, 0.04),
            0.0,
        )
        for store_no in range(300)
    ]
    rows += [
        ("thief", week, 0.3, 0.015, 0.03, 0.0),
        ("refunder", week, 0.0, 0.4, 0.03, 0.0),
        ("one manual entry", week, 0.0, 0.015, 0.03, 0.01),
        ("spotless", week, 0.0, 0.0, 0.0, 0.0),
    ]
    schema = "store_id STRING, week_start DATE, " + ", ".join(
        f"{signal}_rate DOUBLE" for signal in SIGNALS
    )
    scored_df = score_store_weeks(make_df(spark, schema, rows)).result
    ranked = values(scored_df, "audit_rank", "store_id", "main_signal", "anomaly_score")
    assert [row[:3] for row in ranked[:2]] == [
        (1, "thief", "cash_shortage"),
        (2, "refunder", "refund"),
    ]
    assert ranked[-1] == (len(rows), "spotless", None, 0)


def test_anomaly_scores_are_finite_on_corrupted_data(spark, rough_dir):
    ranked = values(
        queries.store_anomaly_scores(spark, rough_dir), "audit_rank", "anomaly_score"
    )
    assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
    assert ranked and all(math.isfinite(score) for _, score in ranked)
