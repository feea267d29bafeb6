from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.incremental.attendance import merge_marks
from tallywright.incremental.cards import merge_card_exceptions
from tallywright.incremental.diagnosis import merge_visits
from tallywright.incremental.merged import MergedTable, MergeRule
from tallywright.operators.frames import summarize
from tallywright.sources.files import Folder
from tallywright.sources.releases import ReleaseLog
from tests.builders import (
    make_df,
    make_attendance_row,
    make_raw_df,
    make_raw_tables,
    make_student,
    values,
    visit,
)

SUM_MERGE_RULE = MergeRule(
    changes=lambda df: df,
    combine=lambda df: summarize(df, ["k"], n="sum(n)"),
    logs={"received": lambda df: df},
    key=["k"],
)


def make_unit_counts(spark, keys):
    return make_df(spark, "k INT, n BIGINT", [(key, 1) for key in keys])


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_merge_keeps_latest_valid_attendance_record_regardless_of_delivery_order(
    spark, tmp_path, order
):
    deliveries = {
        1: [
            make_attendance_row(1, "2025-09-01", "A", extract_ts="2025-09-02T01:00:00"),
            make_attendance_row(1, "2025-09-01", "P"),
        ],
        2: [
            make_attendance_row(1, "2025-09-01", "T", extract_ts="2025-09-09T01:00:00"),
            make_attendance_row(1, "2025-09-01", "?", extract_ts="2025-09-30T01:00:00"),
        ],
    }
    reference_tables = AttendanceTables(
        make_raw_tables(spark, students=[make_student(1)])
    )
    table = MergedTable(spark, str(tmp_path))
    for delivery_id in order:
        merge_marks(
            table,
            delivery_id,
            make_raw_df(spark, "attendance_daily", deliveries[delivery_id]),
            reference_tables,
        )
    assert values(table.read(), "attendance_status", "first_extract_ts") == [
        ("T", datetime(2025, 9, 2, 1))
    ]
    assert values(table.log("rejected"), "dq_status") == ["invalid_status"]


def test_late_visits_rewrite_only_affected_months_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    reference_tables = DiagnosisTables(make_raw_tables(spark))
    table = MergedTable(spark, str(tmp_path))
    first_batch = [
        visit(1, "2026-01-05"),
        visit(2, "2026-02-05"),
        visit(2, "2026-02-05"),
    ]
    second_batch = [
        *first_batch,
        visit(3, "2026-02-06"),
        visit(4, "2026-03-01"),
        visit(5, "never"),
    ]

    def merge(delivery_id, rows):
        merge_visits(
            table, delivery_id, make_raw_df(spark, "encounters", rows), reference_tables
        )
        return values(
            table.read(),
            "month(month_start)",
            "encounters",
            "first_load_encounters",
            "last_delivery",
        )

    initial_result = merge(1, first_batch)
    initial_paths = set(ReleaseLog(spark, str(tmp_path)).locations().values())
    with monkeypatch.context() as patch:
        patch.delattr(ReleaseLog, "publish")
        with pytest.raises(AttributeError):
            merge(2, second_batch)
    assert merge(1, first_batch) == initial_result == [(1, 1, 1, 1), (2, 1, 1, 1)]
    assert (
        merge(2, second_batch)
        == merge(3, second_batch)
        == [(1, 1, 1, 1), (2, 2, 1, 2), (3, 1, 0, 2)]
    )
    assert (
        len(initial_paths & set(ReleaseLog(spark, str(tmp_path)).locations().values()))
        == 1
    )


def test_card_exception_state_is_tracked_across_runs(spark, tmp_path):
    schema = "exception_id STRING, exception_type STRING, amount DECIMAL(18,2), processor STRING, store_id STRING"
    runs = [
        [
            ("a", "missing", 9),
            ("b", "missing", 9),
            ("c", "short", 1),
            ("c", "over", 2),
            (None, "missing", 9),
        ],
        [("b", "late", 9), ("c", "over", 3), ("d", "short", 9)],
    ]
    table = MergedTable(spark, str(tmp_path))
    for run_id, exceptions in enumerate([*runs, runs[1]]):
        rows = [
            (exception_id, exception_type, Decimal(amount), "P", "S", date(2026, 1, 1))
            for exception_id, exception_type, amount in exceptions
        ]
        merge_card_exceptions(
            table, run_id, make_df(spark, f"{schema}, batch_date DATE", rows)
        )
    expected_states = [
        ("a", "cleared"),
        ("b", "changed"),
        ("c", "unchanged"),
        ("d", "new"),
    ]
    assert values(table.read(), "exception_id", "state") == expected_states
    assert table.log("without_id").count() == 1


def test_small_delivery_writes_only_changed_keys_and_layers_are_compacted(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path))
    release_log = ReleaseLog(spark, str(tmp_path))
    totals = Counter()
    layer_history = []
    for delivery_id, keys in enumerate(
        [range(100), [7], [None], [7], [], [500, None], [8], range(60)]
    ):
        table.merge(delivery_id, make_unit_counts(spark, keys), SUM_MERGE_RULE)
        totals.update(keys)
        assert dict(table.read().collect()) == totals and table.read().count() == len(
            totals
        )
        layer_history.append(list(release_log.locations().values()))
    assert spark.read.parquet(layer_history[1][-1]).collect() == [(7, 2)]
    assert len({paths[0] for paths in layer_history[:-1]}) == 1
    assert max(map(len, layer_history)) <= 3 and len(layer_history[-1]) == 1


def test_merged_deliveries_are_detected_without_reading_old_manifests_even_after_failure(
    spark, tmp_path, monkeypatch
):
    table = MergedTable(spark, str(tmp_path))
    for delivery_id in ("a/b*", 2, "3"):
        table.merge(delivery_id, make_unit_counts(spark, [1]), SUM_MERGE_RULE)
    with monkeypatch.context() as patch:
        patch.setattr(table._receipts, "create", None)
        with pytest.raises(TypeError):
            table.merge(4, make_unit_counts(spark, [1]), SUM_MERGE_RULE)
    assert table.has(4)
    table.merge(5, make_unit_counts(spark, [1]), SUM_MERGE_RULE)

    opened_files, original_read = set(), Folder.read
    monkeypatch.setattr(
        Folder,
        "read",
        lambda folder, name: opened_files.add(name) or original_read(folder, name),
    )
    assert [table.has(delivery_id) for delivery_id in ("a/b*", 2, 3, 4, 5)] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert table.log("received").count() == 5 and len(opened_files) == 1
