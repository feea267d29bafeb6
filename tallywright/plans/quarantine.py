"""Quarantine invalid attendance rows and publish the rest.

A single unparseable date or conflicting attendance mark blocks a regular build. This job quarantines such raw rows
with a reason and builds from the remainder. No rows are lost, and too many quarantined marks still block the release.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance.staging import clean_marks
from tallywright.attendance.tables import AttendanceTables
from tallywright.functions.labels import case_when
from tallywright.functions.literals import array, literal, named_struct
from tallywright.functions.text import blank_to_null, trim_upper
from tallywright.incremental.attendance import MARK_PRECEDENCE, STUDENT_DAY_KEY
from tallywright.operators.duplicates import build_first_value_expr
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.plans.builds import ATTENDANCE, Domain, build
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.schemas import SOURCES
from tallywright.sources.scratch import materialize, write_and_read_back

log = logging.getLogger(__name__)

KEPT = "kept"
QUARANTINE_REASONS = {
    "students": ("unreadable", "undated", "unknown_school"),
    "attendance_daily": ("unreadable", "undated", "held_student", "superseded"),
}
MAX_QUARANTINED_PERCENT = 2

_ATTENDANCE_PAYLOAD = "struct(school_code, attendance_status, absence_type)"


@dataclass(frozen=True)
class QuarantineRun:
    locations: dict[str, str]
    failed_checks: int
    published: bool


def classify_student_rows(tables: AttendanceTables) -> DataFrame:
    """Return the raw roster with student names dropped and an ``outcome`` column added."""
    roster_df = tables.raw["students"].drop("first_name", "last_name")
    schools_df = project(tables.schools, "school_code", listed="true")
    joined_df = look_up(
        roster_df, schools_df, {"school_code": trim_upper("school_code")}
    )
    return project(
        joined_df,
        *roster_df.columns,
        outcome=_outcome_expr("students", "enrollment_date", "listed IS NULL"),
    )


def classify_attendance_rows(
    tables: AttendanceTables, quarantined_students_df: DataFrame
) -> DataFrame:
    """Add ``outcome`` to the raw attendance marks. A valid mark is superseded if a merge would keep a different one."""
    marks_df = tables.raw["attendance_daily"]
    labelled_df = tables.label(clean_marks(extend(marks_df, sent="struct(*)"), "sent"))
    agg_exprs = {
        "merged": build_first_value_expr(_ATTENDANCE_PAYLOAD, MARK_PRECEDENCE),
        "agreed": f"min({_ATTENDANCE_PAYLOAD}) = max({_ATTENDANCE_PAYLOAD})",
    }
    # Few student-days have conflicts, so they can usually be broadcast and joined without shuffling the marks.
    conflicts_df = summarize(
        labelled_df.filter("dq_status = 'valid'"), STUDENT_DAY_KEY, **agg_exprs
    ).filter("NOT agreed")
    joined_df = look_up(
        labelled_df, materialize(conflicts_df, "disputed-days"), STUDENT_DAY_KEY
    )
    joined_df = look_up(
        joined_df,
        extend(quarantined_students_df.select("student_id").distinct(), held="true"),
        ["student_id"],
    )
    outcome_expr = _outcome_expr(
        "attendance_daily", "attendance_date", "held", "replaced"
    )
    flattened_df = project(
        joined_df,
        "sent.*",
        "held",
        replaced=f"dq_status = 'valid' AND {_ATTENDANCE_PAYLOAD} <> merged",
    )
    return project(flattened_df, *marks_df.columns, outcome=outcome_expr)


def quarantine_and_publish(
    raw: RawTables, output_dir: str, domain: Domain = ATTENDANCE
) -> QuarantineRun:
    """Write ``kept_<table>`` and ``quarantined_<table>``, then build from the kept rows.

    All outputs are published if the build passes and at most ``MAX_QUARANTINED_PERCENT`` of marks are quarantined.
    """
    raw.require([*domain.sources, *domain.lists])
    release_log = ReleaseLog(raw.spark, output_dir)
    tables = domain.tables(raw)
    run_dir = release_log.new_run()
    locations = {
        f"{split}_{table}": f"{run_dir}/{split}/{table}"
        for split in (KEPT, "quarantined")
        for table in QUARANTINE_REASONS
    }

    def split_and_write(table: str, classified_df: DataFrame) -> list[DataFrame]:
        splits = {
            KEPT: classified_df.filter(f"outcome = '{KEPT}'").drop("outcome"),
            "quarantined": classified_df.filter(
                f"outcome <> '{KEPT}'"
            ).withColumnRenamed("outcome", "reason"),
        }
        return run_in_parallel(
            raw.spark,
            lambda split: write_and_read_back(
                splits[split], locations[f"{split}_{table}"]
            ),
            splits,
        )

    student_splits = split_and_write("students", classify_student_rows(tables))
    mark_splits = split_and_write(
        "attendance_daily", classify_attendance_rows(tables, student_splits[1])
    )
    build_result = build(
        domain,
        raw.replacing(students=student_splits[0], attendance_daily=mark_splits[0]),
        run_dir,
    )
    locations |= {**build_result.locations, "outcomes": f"{run_dir}/audit/outcomes"}
    outcome_counts_df = stack(
        [
            _count_outcomes("students", *student_splits),
            _count_outcomes("attendance_daily", *mark_splits),
        ]
    )
    outcomes_df = write_and_read_back(outcome_counts_df, locations["outcomes"])

    mark_counts = {
        row.outcome: row.row_count
        for row in outcomes_df.collect()
        if row.table_name == "attendance_daily"
    }
    total_marks = sum(mark_counts.values())
    if (
        published := build_result.passed
        and 100 * (total_marks - mark_counts[KEPT])
        <= MAX_QUARANTINED_PERCENT * total_marks
    ):
        release_log.publish(locations)
    else:
        log.warning(
            "attendance was not published, with %d of %d marks kept; see %s",
            mark_counts[KEPT],
            total_marks,
            run_dir,
        )
    return QuarantineRun(locations, build_result.failed_checks, published)


def build_quarantine_report(spark: SparkSession, run: QuarantineRun) -> DataFrame:
    """Return one row per raw table and outcome, plus one row per mart with its control total."""
    outcomes_df, control_totals_df = (
        spark.read.parquet(run.locations[name])
        for name in ("outcomes", "control_totals")
    )
    report_df = stack([outcomes_df, extend(control_totals_df, outcome="'built'")])
    return extend(
        report_df,
        failed_checks=f"{run.failed_checks}L",
        published=literal(run.published),
    )


def _outcome_expr(table: str, date_col: str, *extra_conditions: str) -> str:
    parse_failures = (
        f"{parser(column)} IS NULL AND trim({column}) <> ''"
        for column, parser in SOURCES[table].formats.items()
    )
    conditions = (
        " OR ".join(parse_failures),
        f"{blank_to_null(date_col)} IS NULL",
        *extra_conditions,
    )
    return case_when(
        dict(zip(QUARANTINE_REASONS[table], conditions, strict=True)), KEPT
    )


def _count_outcomes(
    table: str, kept_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    reasons_df = stack(
        [project(kept_df, reason=literal(KEPT)), quarantined_df.select("reason")]
    )
    count_structs = (
        named_struct(
            table_name=literal(table),
            outcome=literal(outcome),
            row_count=f"count_if(reason = '{outcome}')",
        )
        for outcome in (*QUARANTINE_REASONS[table], KEPT)
    )
    return reasons_df.selectExpr(f"inline({array(count_structs)})")
