"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallywright.catalog import QUERIES
from tallywright.operators.duplicates import flag_duplicates, may_have_skewed_keys
from tallywright.operators.frames import extend, summarize
from tallywright.operators.joins import look_up, full_outer_join
from tallywright.quality.extracts import unreadable_values
from tallywright.retail.tables import Retail
from tallywright.sources.raw import RawTables
from tallywright.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    briefly_stored,
    materialize_with_cleanup,
    materialize,
    resolve_shared_folder,
)
from tests.builders import (
    SCHOOL_DAYS,
    make_attendance_row,
    write_parquet_tables,
    make_journal_line,
    make_pos_line,
    values,
    visit,
)

ROW_COUNT = 90_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.toArrow()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of the rows share one key, with AQE thresholds scaled down to its size."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )


def largest_task_share(df) -> float:
    partition_counts_df = summarize(
        extend(df, task="spark_partition_id()"),
        ["task"],
        n="count(*)",
        used="max(hash(*))",
    )
    return max(values(partition_counts_df, "n", "used"))[0] / ROW_COUNT


@pytest.mark.parametrize(
    "join", [look_up, lambda df, totals_df, keys: full_outer_join(totals_df, df, keys)]
)
def test_hot_key_is_split_even_when_joined_to_its_own_aggregate(skewed, join):
    totals_df = summarize(skewed, ["k"], copies="count(*)")
    assert largest_task_share(skewed.join(totals_df, "k", "left")) > 0.33
    assert largest_task_share(join(skewed, totals_df, ["k"])) < 0.1


def test_large_duplicate_group_is_distributed_across_partitions(skewed):
    assert largest_task_share(flag_duplicates(skewed.select("k"), ["k"], ["k"])) < 0.1


def test_detects_skewed_keys(skewed):
    assert may_have_skewed_keys(skewed, ["k"])
    assert may_have_skewed_keys(skewed, ["nullif(k, 0)"])
    assert not may_have_skewed_keys(skewed, ["k", "payload"])
    assert not may_have_skewed_keys(skewed.limit(0), ["k"])


def test_duplicate_flagging_uses_one_window_when_keys_are_not_skewed(spark, tmp_path):
    attendance_rows = [
        make_attendance_row(i // 2, SCHOOL_DAYS[0]) for i in range(ROW_COUNT)
    ]
    encounters = [visit(i // 2, "2026-01-05") for i in range(ROW_COUNT)]
    input_dir = write_parquet_tables(
        tmp_path, attendance_daily=attendance_rows, encounters=encounters
    )
    for name in ("attendance_label_rows", "encounter_label_rows"):
        labelled_df = QUERIES[name](spark, input_dir)
        assert get_executed_plan(labelled_df).count("Window [") == 1
        assert labelled_df.filter("dq_status = 'duplicate'").count() == ROW_COUNT // 2


def test_repeated_value_is_parsed_once_but_counted_per_occurrence(spark, tmp_path):
    # The malformed values here are synthetic test data.
    journal_lines = [
        make_journal_line("2026-01-05", amount)
        for amount in ("1.50", "n/a", "1e3", " ", None) * 3
    ]
    pos_lines = [
        make_pos_line("2026-01-05", "1", txn_ts=ts)
        for ts in ("2026-01-05T10:00:00", "noon", "", None) * 2
    ]
    raw = RawTables.from_parquet(
        spark,
        write_parquet_tables(
            tmp_path, gl_journal=journal_lines, retail_pos_lines=pos_lines
        ),
    )
    assert (
        "RLIKE"
        not in get_executed_plan(unreadable_values(raw, ["gl_journal"])).rpartition(
            "Exchange"
        )[2]
    )
    report_df = unreadable_values(raw, ["gl_journal", "retail_pos_lines", "encounters"])
    assert set(
        values(
            report_df, "column_name", "value_count", "missing", "unreadable", "example"
        )
    ) >= {
        ("credit", 15, 6, 6, "1e3"),
        ("debit", 15, 0, 0, None),
        ("txn_ts", 8, 4, 2, "noon"),
        ("patient_age", 0, 0, 0, None),
    }


@pytest.mark.parametrize(
    "name",
    [
        "attendance_label_rows",
        "attendance_missing_marks",
        "compare_facilities",
        "recon_product_master",
        "recon_sales_vs_ledger",
        "unmapped_part_suggestions",
        "untraced_deposit_matches",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcasts(
    spark, sample_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        r"Cartesian|NestedLoop|Broadcast|Python",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )


def test_card_batches_prune_unused_pos_columns(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(Retail.read(spark, sample_dir).card_batches_expected),
    )
    pos_scans = [re.sub(r"#\d+", "", scan) for scan in scans if "txn_ts" in scan]
    assert pos_scans == ["store_no,txn_ts,line_amount,tender_type"]


@pytest.mark.parametrize(
    "name",
    ["card_batches_expected", "recon_units_vs_inventory", "approx_basket_quantiles"],
)
def test_pos_lines_are_aggregated_before_joining_a_large_crosswalk(
    spark, sample_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_above_scan = re.split(
        r"FileScan parquet \[[^]]*\bstore_no",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )[0]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_product_check_hash_aggregates_pos_lines_without_sorting(spark, sample_dir):
    plan = get_executed_plan(QUERIES["recon_product_master"](spark, sample_dir))
    first_stage = re.split(r"FileScan parquet \[[^]]*\btxn_ts", plan)[0].rpartition(
        "Exchange"
    )[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_headline_metrics_share_one_attendance_scan(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[.*?\]",
        get_final_plan(QUERIES["attendance_headline"](spark, sample_dir)),
    )
    assert sum("attendance_status" in scan for scan in scans) == 1


def test_intermediate_tables_use_checkpoint_dir_and_temporary_tables_are_deleted(spark):
    def get_input_paths(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    materialized_files = get_input_paths(materialize(spark.range(3), "numbers"))
    with briefly_stored(spark, spark.range(3)) as df:
        temp_files = get_input_paths(df)
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
        for file in materialized_files + temp_files
    )
    assert (
        all(file.exists() for file in materialized_files)
        and temp_files
        and not any(file.exists() for file in temp_files)
    )


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_doubled_df():
        numbers_df = materialize(spark.range(3), "numbers")
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in numbers_df.inputFiles()
        )
        return numbers_df.selectExpr("2 * id AS id")

    assert values(
        materialize_with_cleanup(spark, "doubled", build_doubled_df), "id"
    ) == [0, 2, 4]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_table_is_materialized_once_even_if_previously_accessed(spark, sample_dir):
    tables = Retail.read(spark, sample_dir)
    source_files = tables.processors.inputFiles()
    materialized_files = tables.keeping("processors").processors.inputFiles()
    assert materialized_files != source_files
    assert tables.keeping("processors").processors.inputFiles() == materialized_files


def test_checkpoint_dir_falls_back_to_warehouse_but_rejects_local_path_on_cluster():
    def resolve_dir(master, warehouse_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return resolve_shared_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
            )
        )

    assert (
        resolve_dir("local[2]", "file:/data/warehouse")
        == "file:/data/warehouse/scratch"
    )
    assert resolve_dir("yarn", "hdfs:/warehouse/") == "hdfs:/warehouse/scratch"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        resolve_dir("yarn", "file:/data/warehouse")
