"""Forecast flu visits per facility one week ahead.

A single facility's weekly count is mostly noise, while the network total shows the trend. The model is a linear
regression on lagged network counts, scaled by the facility's share of all visits to date, and on the facility's
own lagged counts.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywright.functions.literals import array, literal
from tallywright.models.fitted import (
    ModelOutput,
    create_parameter_table,
    build_weighted_sum_expr,
)
from tallywright.operators.frames import extend, project, summarize
from tallywright.sources.scratch import materialize

_NETWORK_LAGS = (1, 2, 3)
_OWN_LAGS = (1, 2)
FEATURES = (
    *(f"network_{lag}" for lag in _NETWORK_LAGS),
    *(f"own_{lag}" for lag in _OWN_LAGS),
)

# Regularize because the lags are highly collinear. With a single facility, its lags equal the network's.
_L2_PENALTY = 0.001
_NAIVE_FORECAST_WEIGHTS = {"own_1": 1.0}


def build_lag_features(
    fact: DataFrame, first_forecast: date, last_forecast: date
) -> DataFrame:
    """Return a gap-filled weekly series per facility, with features computed from prior weeks only."""
    weekly_counts = summarize(
        fact,
        ["facility_id", "week_start"],
        visits="count(*)",
        flu="count_if(is_influenza)",
    )
    facilities = summarize(
        weekly_counts,
        ["facility_id"],
        first_week=f"least(min(week_start), {literal(first_forecast)})",
        weeks="map_from_entries(collect_list(struct(week_start, struct(visits, flu))))",
    )
    date_spine = (
        f"explode(sequence(first_week, {literal(last_forecast)}, INTERVAL 7 DAYS))"
    )
    facility_window = "PARTITION BY facility_id ORDER BY week_start"
    flu_expr = "coalesce(weeks[week_start].flu, 0)"
    visits_expr = "weeks[week_start].visits"
    lagged = project(
        extend(facilities, week_start=date_spine),
        "facility_id",
        "week_start",
        flu_encounters=flu_expr,
        visits_before=f"sum({visits_expr}) OVER ({facility_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        **{
            f"own_{lag}": f"lag({flu_expr}, {lag}, 0) OVER ({facility_window})"
            for lag in _NETWORK_LAGS
        },
    )
    week_window = "OVER (PARTITION BY week_start)"
    share = f"coalesce(try_divide(visits_before, sum(visits_before) {week_window}), 0)"
    return extend(
        lagged,
        **{
            f"network_{lag}": f"{share} * sum(own_{lag}) {week_window}"
            for lag in _NETWORK_LAGS
        },
    )


def forecast_flu_visits(
    fact: DataFrame, first_forecast: date, last_forecast: date
) -> ModelOutput:
    """Forecast each week from ``first_forecast`` to ``last_forecast`` (both Sundays), training on earlier weeks.

    The detail tables are ``model`` and ``quality``, which compares the error with a naive prior-week baseline.
    """
    features = materialize(
        build_lag_features(fact, first_forecast, last_forecast), "lagged_weeks"
    )
    weights = _fit_regression(
        features.filter(f"week_start < {literal(first_forecast)} AND visits_before > 0")
    )
    forecasts = project(
        features.filter(f"week_start >= {literal(first_forecast)}"),
        "facility_id",
        "week_start",
        "flu_encounters",
        prior_flu_encounters="own_1",
        forecast=f"greatest({build_weighted_sum_expr(weights)}, 0D)",
    )
    metrics = summarize(
        forecasts,
        forecasts="count(*)",
        squared_error="sum(pow(forecast - flu_encounters, 2))",
        prior_week_squared_error="sum(pow(prior_flu_encounters - flu_encounters, 2))",
    )
    parameters = create_parameter_table(
        fact.sparkSession, weights.items(), "term STRING, weight DOUBLE"
    )
    return ModelOutput(forecasts, {"model": parameters, "quality": metrics})


def _fit_regression(features: DataFrame) -> dict[str, float]:
    if features.filter(
        "network_1 > 0 AND flu_encounters <> own_1 AND flu_encounters > 0"
    ).isEmpty():
        return _NAIVE_FORECAST_WEIGHTS
    train_df = features.select(
        array_to_vector(expr(array(FEATURES))).alias("features"), "flu_encounters"
    )
    regression = LinearRegression(
        labelCol="flu_encounters",
        fitIntercept=False,
        regParam=_L2_PENALTY,
        solver="normal",
    )
    return dict(
        zip(
            FEATURES,
            regression.fit(train_df).coefficients.toArray().tolist(),
            strict=True,
        )
    )
