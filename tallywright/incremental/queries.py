"""Backfill jobs that replay the history in a directory of raw tables, merging it in delivery order.

Each job writes its table under ``output_dir``. If that is omitted, the job does a trial run in scratch storage.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.tables import AttendanceTables
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.functions.literals import literal
from tallywright.functions.parsing import iso_timestamp
from tallywright.incremental.attendance import merge_marks
from tallywright.incremental.cards import find_card_exceptions, merge_card_exceptions
from tallywright.incremental.diagnosis import merge_visits
from tallywright.incremental.merged import MergedTable
from tallywright.retail.tables import Retail
from tallywright.sources.scratch import scratch_location


def split_into_deliveries(
    rows: DataFrame, cutoffs: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    """Split rows into numbered deliveries at each ``extract_ts`` cutoff. The last also includes undated rows."""
    extract_ts = iso_timestamp("extract_ts")
    previous_filter = "false"
    for delivery_id, cutoff_filter in enumerate(
        [*(f"{extract_ts} < {literal(cutoff)}" for cutoff in cutoffs), "true"], start=1
    ):
        yield delivery_id, rows.filter(
            f"{cutoff_filter} AND ({previous_filter}) IS NOT TRUE"
        )
        previous_filter = cutoff_filter


def attendance_merge_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 1), date(2026, 4, 1)),
) -> DataFrame:
    """Merge every delivery of the attendance extract and return the current mark per student and day."""
    source_tables = AttendanceTables.read(spark, data_dir)
    table = MergedTable(spark, output_dir or scratch_location(spark, "current_marks"))
    for delivery_id, delivery_df in split_into_deliveries(
        source_tables.raw["attendance_daily"], cutoffs
    ):
        merge_marks(table, delivery_id, delivery_df, source_tables)
    return table.read()


def diagnosis_counts_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 4, 1), date(2026, 7, 1)),
) -> DataFrame:
    """Merge every delivery of the visit extract and return the monthly diagnosis counts."""
    source_tables = DiagnosisTables.read(spark, data_dir)
    table = MergedTable(
        spark, output_dir or scratch_location(spark, "diagnosis_counts")
    )
    for delivery_id, delivery_df in split_into_deliveries(
        source_tables.raw["encounters"], cutoffs
    ):
        merge_visits(table, delivery_id, delivery_df, source_tables)
    return table.read()


def card_exceptions_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = date(2026, 1, 4),
) -> DataFrame:
    """Classify card exceptions as new, changed, unchanged or cleared since the reconciliation on ``first_run``."""
    source_tables = Retail.read(spark, data_dir)
    table = MergedTable(spark, output_dir or scratch_location(spark, "card_exceptions"))
    for run_id, as_of in enumerate((first_run, None), start=1):
        merge_card_exceptions(table, run_id, find_card_exceptions(source_tables, as_of))
    return table.read()
