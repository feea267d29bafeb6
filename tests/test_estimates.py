"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallywright.quality.queries import approx_extract_profile
from tallywright.retail.baskets import QUANTILES
from tallywright.retail.queries import approx_basket_quantiles, approx_category_reach
from tests.comparing import run_named_sql


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "exact", "keys", "count"),
    [
        (
            approx_extract_profile,
            "exact_extract_profile",
            ("table_name", "column_name"),
            "distinct_values",
        ),
        (
            approx_category_reach,
            "exact_category_reach",
            ("category", "week_start"),
            "baskets",
        ),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, query, exact, keys, count
):
    def index_by_key(rows):
        return {tuple(row[key] for key in keys): row[count] for row in rows}

    assert index_by_key(query(spark, data_dir).collect()) == pytest.approx(
        index_by_key(run_named_sql(exact, data_dir)), rel=0.05, abs=2
    )


def test_quantiles_are_observed_basket_values_within_rank_tolerance(spark, data_dir):
    baskets = run_named_sql("basket_values", data_dir)
    for store in approx_basket_quantiles(spark, data_dir).collect():
        sorted_values = sorted(
            basket["value"]
            for basket in baskets
            if basket["store_id"] == store.store_id
        )
        tolerance = 0.005 * len(sorted_values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(sorted_values, store[name]) + 1
            max_rank = bisect_right(sorted_values, store[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )
