"""Approximate basket metrics, computed with sketches whose size does not grow with the number of baskets."""

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import total
from tallywright.functions.dates import week_start_monday
from tallywright.functions.sketches import distinct_sketch, merged_estimate
from tallywright.operators.frames import (
    ALL,
    project,
    summarize,
    summarize_with_subtotals,
)
from tallywright.retail.staging import located

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for approx_percentile: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_basket_quantiles(lines_df: DataFrame, store_xref: DataFrame) -> DataFrame:
    """Compute approximate basket value quantiles per store and chain-wide. Count, min and max are exact."""
    baskets_df = located(
        summarize(lines_df, ["store_no", "txn_id"], value=total("line_amount")),
        store_xref,
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    store_stats_df = summarize_with_subtotals(
        baskets_df.filter("store_id IS NOT NULL AND value IS NOT NULL"),
        ["store_id"],
        {"store_id": ALL},
        baskets="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        quantiles=f"approx_percentile(value, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    return project(
        store_stats_df,
        "* EXCEPT (quantiles)",
        **{name: f"quantiles[{i}]" for i, name in enumerate(QUANTILES)},
    )


def count_baskets_by_category(lines_df: DataFrame) -> DataFrame:
    """Estimate the distinct baskets containing each category, by week and overall. Rollups merge the weekly sketches."""
    weekly_df = summarize(
        lines_df,
        [
            "coalesce(category, '(none)') AS category",
            f"{week_start_monday('business_date')} AS week_start",
        ],
        lines="count(business_date)",
        net_sales=total("line_amount"),
        sketch=distinct_sketch("txn_id"),
    )
    return summarize_with_subtotals(
        weekly_df.filter("lines > 0"),
        ["category", "week_start"],
        {"category": ALL, "week_start": None},
        lines="sum(lines)",
        net_sales=total("net_sales"),
        baskets=merged_estimate("sketch"),
    )
