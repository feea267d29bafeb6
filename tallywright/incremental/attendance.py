"""Maintain the current attendance mark per student and day as late rows and corrections arrive."""

from pyspark.sql import DataFrame

from tallywright.attendance.staging import clean_marks
from tallywright.attendance.tables import AttendanceTables
from tallywright.incremental.merged import (
    DeliveryId,
    MergedTable,
    MergeRule,
    partition_by_month,
)
from tallywright.operators.duplicates import build_first_value_expr
from tallywright.operators.frames import project, summarize
from tallywright.operators.statuses import IS_VALID
from tallywright.sources.scratch import briefly_stored

STUDENT_DAY_KEY = ("student_id", "attendance_date")
_MARK_COLUMNS = ("school_code", "attendance_status", "absence_type", "extract_ts")

# Prefer the latest extract_ts. The other columns are tie-breakers that make the result independent of arrival order.
MARK_PRECEDENCE = (
    "TIMESTAMP_NTZ '1970-01-01' - extract_ts",
    "attendance_status",
    "absence_type",
    "school_code",
)


def _select_current_marks(marks: DataFrame) -> DataFrame:
    latest_df = summarize(
        marks,
        STUDENT_DAY_KEY,
        mark=build_first_value_expr(
            f"struct({', '.join(_MARK_COLUMNS)})", MARK_PRECEDENCE
        ),
        first_extract_ts="min(first_extract_ts)",
    )
    return latest_df.selectExpr(*STUDENT_DAY_KEY, "mark.*", "first_extract_ts")


_MERGE_RULE = MergeRule(
    changes=lambda df: project(
        df.filter(IS_VALID),
        *STUDENT_DAY_KEY,
        *_MARK_COLUMNS,
        first_extract_ts="extract_ts",
    ),
    combine=_select_current_marks,
    partition=partition_by_month("attendance_date"),
    logs={"rejected": lambda df: df.filter(f"NOT {IS_VALID}")},
)


def merge_marks(
    table: MergedTable,
    delivery_id: DeliveryId,
    raw_df: DataFrame,
    ref_tables: AttendanceTables,
) -> None:
    """Validate raw attendance rows against the roster and calendar, then upsert them into the current marks table.

    Invalid rows never overwrite a mark; they are written to the ``rejected`` log with their ``dq_status``.
    """
    if table.has(delivery_id):
        return
    with briefly_stored(
        table.spark, ref_tables.label(clean_marks(raw_df))
    ) as labelled_df:
        table.merge(delivery_id, labelled_df, _MERGE_RULE)
