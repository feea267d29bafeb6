"""Anomaly detection that ranks store-weeks for audit.

Four signals of loss or tampering are normalized by each store's own volume, so that store size does not matter.
For each signal, the model fits the probability of a nonzero rate and the distribution of the nonzero rates. This
gives the tail probability of an observed rate in a normal week. The anomaly score is the negative log of the product
of the four tail probabilities, which makes rare and common signals comparable and lets moderate signals add up.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import ratio
from tallywright.functions.dates import week_start_monday
from tallywright.functions.labels import case_when
from tallywright.functions.literals import literal, is_in
from tallywright.models.fitted import ModelOutput, create_parameter_table
from tallywright.operators.frames import (
    ascending,
    descending,
    extend,
    project,
    stack,
    summarize,
)
from tallywright.operators.ranking import add_row_numbers
from tallywright.retail.policy import RetailPolicy
from tallywright.sources.scratch import materialize

# Maps each signal to the (numerator, denominator) columns of its rate.
SIGNALS = {
    "cash_shortage": ("cash_short", "cash_due"),
    "refund": ("refunded", "rung_up"),
    "off_price": ("off_price_lines", "lines"),
    "manual_posting": ("manual_postings", "postings"),
}

_STORE_WEEK_KEY = ("store_id", "week_start")

# Cap the shape parameter so that a slight increase in a low-variance signal does not get an extreme score.
_MAX_TAIL_SLOPE = 4.0


class Norm(NamedTuple):
    """A signal's baseline: the fraction of weeks with a nonzero rate, and a log-logistic fit of those rates."""

    frequency: float
    median: float
    steepness: float

    @classmethod
    def fit(cls, frequency: float, quantiles: list[float] | None) -> "Norm":
        """Fit from the median and 90th percentile of the positive rates, which are robust to a few outliers."""
        median, p90 = quantiles or (1.0, 1.0)
        steepness = math.log(9) / math.log(p90 / median) if p90 > median else math.inf
        return cls(frequency, median, min(steepness, _MAX_TAIL_SLOPE))

    def surprise(self, rate: str) -> str:
        """Build a SQL expression for the negative log probability of observing at least ``rate``."""
        neg_log_survival = (
            f"ln(1 + pow({rate} / {literal(self.median)}, {literal(self.steepness)}))"
        )
        return f"if({rate} > 0, {neg_log_survival} - ln({literal(self.frequency)}), 0D)"


def compute_weekly_signals(
    priced_lines: DataFrame, cash: DataFrame, journal: DataFrame, policy: RetailPolicy
) -> DataFrame:
    """Compute the ``<signal>_rate`` columns per store and week.

    The inputs are register lines with their book price, the cash reconciliation and the ledger postings.
    """
    # Sum deposits per day first, so that a split deposit is not counted as a shortage.
    daily_cash = summarize(
        cash.filter("expected_cash IS NOT NULL"),
        ["store_id", "business_date"],
        cash_due="greatest(max(expected_cash), 0)",
        banked="coalesce(sum(deposit_amount), 0)",
    )
    measures = [
        project(
            daily_cash,
            "store_id",
            "cash_due",
            day="business_date",
            cash_short="greatest(cash_due - banked, 0)",
        ),
        project(
            priced_lines,
            "store_id",
            day="business_date",
            refunded="greatest(-line_amount, 0)",
            rung_up="abs(line_amount)",
            off_price_lines="if(off_price, 1, 0)",
            lines="1",
        ),
        project(
            journal,
            "store_id",
            day="posting_date",
            manual_postings=f"if({is_in('source', policy.manual_sources)}, 1, 0)",
            postings="1",
        ),
    ]
    rate_exprs = {
        f"{signal}_rate": f"coalesce({ratio(f'sum({numerator})', f'sum({denominator})')}, 0)"
        for signal, (numerator, denominator) in SIGNALS.items()
    }
    store_weeks = summarize(
        stack(measures),
        ["store_id", f"{week_start_monday('day')} AS week_start"],
        **rate_exprs,
    )
    return store_weeks.filter("store_id IS NOT NULL AND week_start IS NOT NULL")


def score_store_weeks(signals: DataFrame) -> ModelOutput:
    """Rank store-weeks by descending ``anomaly_score``, adding ``audit_rank`` (from 1) and ``main_signal``.

    The score is the sum of the ``<signal>_surprise`` columns. The ``norms`` detail table holds the fitted baselines.
    """
    store_weeks = materialize(signals, "store_weeks")

    def build_stats_expr(rate: str) -> str:
        return f"struct(avg(signum({rate})), approx_percentile(nullif({rate}, 0), array(0.5, 0.9)))"

    stats = summarize(
        store_weeks,
        **{signal: build_stats_expr(f"{signal}_rate") for signal in SIGNALS},
    ).first()
    baselines = {signal: Norm.fit(*stats[signal]) for signal in SIGNALS}

    score_exprs = {
        f"{signal}_surprise": baseline.surprise(f"{signal}_rate")
        for signal, baseline in baselines.items()
    }
    max_score = f"nullif(greatest({', '.join(score_exprs)}), 0)"
    scored = extend(
        store_weeks,
        **score_exprs,
        anomaly_score=" + ".join(score_exprs),
        main_signal=case_when(
            {signal: f"{signal}_surprise = {max_score}" for signal in SIGNALS}, None
        ),
    )
    ranked = add_row_numbers(
        scored,
        "audit_rank",
        [*descending("anomaly_score"), *ascending(*_STORE_WEEK_KEY)],
    )
    parameter_rows = [(signal, *baseline) for signal, baseline in baselines.items()]
    schema = "signal STRING, frequency DOUBLE, median DOUBLE, steepness DOUBLE"
    return ModelOutput(
        ranked,
        {
            "norms": create_parameter_table(
                store_weeks.sparkSession, parameter_rows, schema
            )
        },
    )
