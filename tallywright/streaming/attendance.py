"""Streaming attendance jobs: data quality metrics per date and running absence totals per student."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywright.attendance.marts import absence_rating_exprs
from tallywright.attendance.staging import MARK_KEY, DEDUP_ORDER, clean_marks
from tallywright.attendance.tables import AttendanceTables
from tallywright.functions.literals import literal
from tallywright.incremental.merged import MergeRule
from tallywright.operators.duplicates import flag_duplicates
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.statuses import DUPLICATE, IS_VALID
from tallywright.quality.totals import MAX_REJECTED_PCT
from tallywright.streaming.feeds import start_merge_stream, flag_new_keys

_STATIC_TABLES = ("student_roster_clean", "school_days")


def start_quality_monitor(
    stream_df: DataFrame,
    static_tables: AttendanceTables,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts valid, duplicate and other rejected rows per date.

    Dates whose rejection rate exceeds ``MAX_REJECTED_PCT`` are flagged. Rejected rows are written to the
    ``rejected`` log with their ``dq_status``.
    """
    static_tables.keeping(*_STATIC_TABLES)
    marks_df = clean_marks(stream_df)
    seen_keys_df = flag_new_keys(marks_df, MARK_KEY).filter("NOT is_new")

    def flag_batch_duplicates(batch_df: DataFrame) -> DataFrame:
        # A key seen in an earlier batch has a placeholder row that sorts first, so its real rows count as duplicates.
        return (
            flag_duplicates(batch_df, MARK_KEY, ("is_new", *DEDUP_ORDER))
            .filter("is_new IS NULL")
            .drop("is_new")
        )

    count_conditions = {
        "row_count": "true",
        "valid_rows": IS_VALID,
        "duplicate_rows": f"dq_status = '{DUPLICATE}'",
    }

    def build_counts(df: DataFrame) -> DataFrame:
        indicator_exprs = {
            name: f"if({condition}, 1L, 0L)"
            for name, condition in count_conditions.items()
        }
        return project(static_tables.label(df), "attendance_date", **indicator_exprs)

    def aggregate_by_date(counts_df: DataFrame) -> DataFrame:
        return extend(
            summarize(
                counts_df,
                ["attendance_date"],
                **{name: f"sum({name})" for name in count_conditions},
            ),
            other_rejected_rows="row_count - valid_rows - duplicate_rows",
            over_limit=f"(row_count - valid_rows) * 100 > row_count * {literal(MAX_REJECTED_PCT)}",
        )

    rule = MergeRule(
        build_counts,
        aggregate_by_date,
        logs={"rejected": lambda df: static_tables.label(df).filter(f"NOT {IS_VALID}")},
    )
    return start_merge_stream(
        stack([marks_df, seen_keys_df]),
        rule,
        output_dir,
        interval,
        prepare=flag_batch_duplicates,
    )


def start_absence_tracking(
    stream_df: DataFrame,
    static_tables: AttendanceTables,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each student's enrolled days, absences and tier from deduplicated marks."""
    static_tables.keeping(*_STATIC_TABLES)

    def build_day_counts(marks_df: DataFrame) -> DataFrame:
        return project(
            static_tables.label(marks_df).filter(IS_VALID),
            "student_id",
            days_enrolled="1L",
            days_absent="if(attendance_status = 'A', 1L, 0L)",
            last_absent_date="if(attendance_status = 'A', attendance_date, NULL)",
        )

    def aggregate_by_student(day_counts_df: DataFrame) -> DataFrame:
        totals_df = summarize(
            day_counts_df,
            ["student_id"],
            days_enrolled="sum(days_enrolled)",
            days_absent="sum(days_absent)",
            last_absent_date="max(last_absent_date)",
        )
        return extend(totals_df, **absence_rating_exprs("days_absent", "days_enrolled"))

    new_marks_df = flag_new_keys(clean_marks(stream_df), MARK_KEY).filter("is_new")
    return start_merge_stream(
        new_marks_df,
        MergeRule(build_day_counts, aggregate_by_student, key=["student_id"]),
        output_dir,
        interval,
    )
