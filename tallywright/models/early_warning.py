"""Predict end-of-year chronic absence from attendance in the first weeks of school.

Students are assigned to cross-validation folds by id, and each fold is scored by a logistic regression trained on
the other folds. These out-of-fold scores measure how well the model performs on unseen students.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywright.attendance.marts import MIN_RATED_DAYS
from tallywright.functions.arithmetic import ratio
from tallywright.functions.labels import case_by_code
from tallywright.functions.literals import array, literal
from tallywright.models.fitted import (
    ModelOutput,
    create_parameter_table,
    build_weighted_sum_expr,
)
from tallywright.operators.frames import (
    extend,
    project,
    summarize,
    summarize_with_subtotals,
)
from tallywright.operators.joins import look_up
from tallywright.session import run_in_parallel
from tallywright.sources.scratch import materialize

N_FOLDS = 5

# To avoid target leakage, features must not depend on attendance after the cutoff or on later withdrawals.
FEATURES = {
    "absence_log_odds": "ln((early_absences + 1) / (early_days - early_absences + 1))",
    "unexcused_share": "early_unexcused / early_days",
    "tardy_share": "early_tardies / early_days",
    "high_school": "if(school_level = 'High', 1D, 0D)",
    "title_i": "if(is_title_i, 1D, 0D)",
}

# Enough regularization to keep weights finite when the labels in a small district are perfectly separable.
_L2_PENALTY = 0.01
_TOLERANCE = 1e-4
# Risk scores that are equal when rounded to this many decimal places are treated as ties in the ROC AUC.
_RISK_DECIMALS = 4

_PASSTHROUGH_COLUMNS = (
    "student_id",
    "fold",
    "early_days",
    "early_absences",
    "is_chronically_absent",
)


def build_early_features(
    fact: DataFrame, summary: DataFrame, schools: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the features, fold and full-year label of each student with enough records before ``cutoff_date``."""
    early_counts = summarize(
        fact.filter(f"attendance_date < {literal(cutoff_date)}"),
        ["student_id"],
        early_days="count(*)",
        early_absences="count_if(is_absent = 1)",
        early_unexcused="count_if(is_unexcused_absence = 1)",
        early_tardies="count_if(is_tardy = 1)",
    )
    students = look_up(
        summary,
        early_counts.filter(f"early_days >= {MIN_RATED_DAYS}"),
        ["student_id"],
        "inner",
    )
    students = look_up(
        students, schools.selectExpr("school_code", "is_title_i"), ["school_code"]
    )
    return project(
        extend(students, fold=f"CAST(pmod(student_id, {N_FOLDS}) AS INT)"),
        *_PASSTHROUGH_COLUMNS,
        **FEATURES,
    )


def predict_chronic_absence(features: DataFrame) -> ModelOutput:
    """Predict each student's ``risk``, with per-fold ``models`` and held-out ``quality`` metrics as detail tables."""
    spark = features.sparkSession
    students = materialize(features, "early_features")
    fold_labels = (
        students.selectExpr("fold", "is_chronically_absent").distinct().collect()
    )

    def train_fold(fold: int) -> dict[str, float]:
        labels = {row.is_chronically_absent for row in fold_labels if row.fold != fold}
        if len(labels) < 2:
            return {"constant": float(any(labels))}
        return _fit_logistic_regression(students.filter(f"fold <> {fold}"))

    models = dict(enumerate(run_in_parallel(spark, train_fold, range(N_FOLDS))))
    scored = project(students, *_PASSTHROUGH_COLUMNS, risk=build_risk_expr(models))
    terms = [
        (fold, term, weight)
        for fold, model in models.items()
        for term, weight in model.items()
    ]
    parameters = create_parameter_table(
        spark, terms, "fold INT, term STRING, weight DOUBLE"
    )
    return ModelOutput(
        scored, {"models": parameters, "quality": compute_held_out_metrics(scored)}
    )


def _fit_logistic_regression(students: DataFrame) -> dict[str, float]:
    train_df = students.select(
        array_to_vector(expr(array(FEATURES))).alias("features"),
        expr("CAST(is_chronically_absent AS DOUBLE) AS label"),
    )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=_TOLERANCE).fit(train_df)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    }


def build_risk_expr(models: Mapping[int, Mapping[str, float]]) -> str:
    """Build a SQL expression that scores each row of :func:`build_early_features` with its fold's model."""

    def build_probability_expr(model: Mapping[str, float]) -> str:
        if "constant" in model:
            return literal(model["constant"])
        logit = build_weighted_sum_expr(
            {
                "1": model["intercept"],
                **{feature: model[feature] for feature in FEATURES},
            }
        )
        return f"1 / (1 + exp(-({logit})))"

    return case_by_code(
        "fold", {fold: build_probability_expr(model) for fold, model in models.items()}
    )


def compute_held_out_metrics(scored: DataFrame) -> DataFrame:
    """Compute calibration and ROC AUC per fold, plus an overall row in which ``fold`` is null."""
    risk_bins = summarize_with_subtotals(
        extend(scored, step=f"round(risk, {_RISK_DECIMALS})"),
        ["fold", "step"],
        {"fold": None},
        chronic="count_if(is_chronically_absent)",
        others="count_if(NOT is_chronically_absent)",
        risk="sum(risk)",
    )
    ranked = extend(
        risk_bins,
        others_below="sum(others) OVER (PARTITION BY fold ORDER BY step) - others / 2",
    )
    return summarize(
        ranked,
        ["fold"],
        students="sum(chronic + others)",
        chronic_share="sum(chronic) / sum(chronic + others)",
        mean_risk="sum(risk) / sum(chronic + others)",
        auc=ratio(
            "sum(chronic * others_below)", "CAST(sum(chronic) AS DOUBLE) * sum(others)"
        ),
    )
