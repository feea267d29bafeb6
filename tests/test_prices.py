import re

from tallywright.retail import prices
from tallywright.retail.tables import Retail
from tests.builders import write_parquet_tables, make_pos_line, values


def test_max_description_aggregation_uses_one_shuffle_and_no_sort(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    descriptions = {
        "7": [None, "Saw", "saw", " Édge "],
        "8": [f"nail {size}" for size in range(40)],
        "9": [None],
    }
    sales = [
        make_pos_line("2026-01-05", "1", sku=sku, item_description=text)
        for sku in descriptions
        for text in descriptions[sku]
    ]
    tables = Retail.read(spark, write_parquet_tables(tmp_path, retail_pos_lines=sales))
    actual_df = tables.recon_product_master
    expected_df = prices.reconcile_products(tables.priced_lines)

    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = re.split(r"FileScan parquet \[[^]]*\btxn_ts", plan)[0]
    assert plan_above_scan.count("Exchange") == 1 and "Sort" not in plan_above_scan
    assert values(actual_df, "units", "item_description") == [
        (1, None),
        (4, "Édge"),
        (40, "nail 9"),
    ]
    assert actual_df.dtypes == expected_df.dtypes and values(
        actual_df, *actual_df.columns
    ) == values(expected_df, *actual_df.columns)
