"""Define data quality checks, count their failures and list their violations."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

from tallywright.functions.literals import (
    LiteralValue,
    array,
    literal,
    is_in,
    named_struct,
)
from tallywright.operators.frames import extend, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.session import run_in_parallel
from tallywright.table_set import TableSet

EvidenceBuilder = Callable[[TableSet], DataFrame]


class FailureCondition(Enum):
    """How failures are counted among the rows that a check selects."""

    ROW = auto()
    DISTINCT_KEY = auto()
    REPEATED_KEY = auto()


@dataclass(frozen=True)
class Check:
    """A data quality rule for the table named by ``subject``.

    The check selects rows matching ``where`` from that table, or from the DataFrame built by ``evidence`` if set.
    With a ``parent`` (table, column), it selects only rows whose key is missing from that column.
    """

    rule: str
    subject: str
    column: str | None = None
    where: str = "true"
    key: tuple[str, ...] = ()
    failure: FailureCondition = FailureCondition.ROW
    parent: tuple[str, str] | None = None
    evidence: EvidenceBuilder | None = None

    @property
    def target(self) -> str:
        return f"{self.subject}.{self.column}" if self.column else self.subject


def not_null(target: str) -> Check:
    """Require ``table.column`` to be non-null."""
    table, column = target.split(".")
    return Check("not_null", table, column, f"{column} IS NULL")


def unique(target: str) -> Check:
    """Require ``table.column`` to be unique, ignoring nulls."""
    table, column = target.split(".")
    return Check(
        "unique",
        table,
        column,
        f"{column} IS NOT NULL",
        (column,),
        FailureCondition.REPEATED_KEY,
    )


def primary_keys(*targets: str) -> list[Check]:
    """Require each ``table.column`` to be unique and non-null."""
    return [rule(target) for target in targets for rule in (unique, not_null)]


def unique_grain(table: str, *columns: str) -> Check:
    """Require the columns to form a unique composite key, treating nulls as equal."""
    return Check("grain", table, key=columns, failure=FailureCondition.REPEATED_KEY)


def accepted_values(target: str, values: Iterable[LiteralValue]) -> Check:
    """Require ``table.column`` to be null or one of the given values."""
    table, column = target.split(".")
    return Check(
        "accepted",
        table,
        column,
        f"NOT {is_in(column, values)}",
        (column,),
        FailureCondition.DISTINCT_KEY,
    )


def in_range(
    target: str, min_value: LiteralValue = 0, max_value: LiteralValue = 1
) -> Check:
    """Require ``table.column`` to be null or within the inclusive bounds."""
    table, column = target.split(".")
    return Check(
        "range",
        table,
        column,
        f"{column} < {literal(min_value)} OR {column} > {literal(max_value)}",
    )


def foreign_key(target: str, parent: str) -> Check:
    """Require every non-null value of ``table.column`` to exist in the parent's ``table.column``."""
    table, column = target.split(".")
    parent_table, parent_column = parent.split(".")
    return Check(
        "parent",
        table,
        column,
        f"{column} IS NOT NULL",
        (column,),
        parent=(parent_table, parent_column),
    )


def find_violations(tables: TableSet, check: Check) -> DataFrame:
    """Return one row per check failure: the failing rows, or the failing keys with their row count in ``copies``."""
    filtered_df = (
        check.evidence(tables) if check.evidence else tables[check.subject]
    ).filter(check.where)
    if check.parent:
        parent_table, parent_column = check.parent
        parent_keys_df = tables[parent_table].selectExpr(parent_column).distinct()
        return look_up(
            filtered_df, parent_keys_df, {parent_column: check.key[0]}, "anti"
        )
    if check.failure is FailureCondition.ROW:
        return filtered_df
    key_counts_df = summarize(filtered_df, check.key, copies="count(*)")
    return (
        key_counts_df.filter("copies > 1")
        if check.failure is FailureCondition.REPEATED_KEY
        else key_counts_df
    )


def run_checks(tables: TableSet, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``rows_checked``, ``failures`` and ``passed``. All checks run even if some fail.

    Regardless of the number of checks, each table is scanned once and the keys are shuffled once. Each row
    increments the counter of every check that selects it, and each parent row emits a zero-weight increment
    that marks its key as matched. Increments are partially aggregated before the shuffle, so only key-based
    checks shuffle more than a few rows.
    """
    table_names = dict.fromkeys(check.subject for check in checks)
    row_counter_ids = {
        table: len(checks) + index for index, table in enumerate(table_names)
    }

    increment_exprs: dict[str | EvidenceBuilder, list[str]] = defaultdict(list)
    for table, counter_id in row_counter_ids.items():
        increment_exprs[table].append(_counter_increment_expr(counter_id))
    for counter_id, check in enumerate(checks):
        increment_exprs[check.evidence or check.subject].append(
            f"if({check.where}, {_counter_increment_expr(counter_id, check.key)}, NULL)"
        )
        if check.parent:
            increment_exprs[check.parent[0]].append(
                _counter_increment_expr(counter_id, check.parent[1:], weight=0)
            )

    def emit_increments(source: str | EvidenceBuilder) -> DataFrame:
        df = tables[source] if isinstance(source, str) else source(tables)
        return df.selectExpr(f"inline({array(increment_exprs[source])})")

    def has_failure_condition(condition: FailureCondition) -> str:
        return is_in(
            "counter",
            [
                counter_id
                for counter_id, check in enumerate(checks)
                if check.failure is condition
            ],
        )

    increments_df = stack(
        run_in_parallel(tables.spark, emit_increments, increment_exprs)
    ).filter("counter IS NOT NULL")
    key_counts_df = summarize(
        increments_df, ["counter", "key"], rows="sum(weight)", cleared="min(weight) = 0"
    )
    failure_count_expr = f"""CASE WHEN cleared THEN 0
                        WHEN {has_failure_condition(FailureCondition.REPEATED_KEY)} THEN if(rows > 1, 1, 0)
                        WHEN {has_failure_condition(FailureCondition.DISTINCT_KEY)} THEN 1
                        ELSE rows END"""
    counters_df = summarize(
        summarize(key_counts_df, ["counter"], value=f"sum({failure_count_expr})"),
        counted="map_from_entries(collect_list(struct(counter, value)))",
    )
    result_structs = (
        named_struct(
            rule=literal(check.rule),
            target=literal(check.target),
            rows_checked=f"coalesce(counted[{row_counter_ids[check.subject]}], 0)",
            failures=f"coalesce(counted[{counter_id}], 0)",
        )
        for counter_id, check in enumerate(checks)
    )
    return extend(
        counters_df.selectExpr(f"inline({array(result_structs)})"),
        passed="failures = 0",
    )


def _counter_increment_expr(
    counter_id: int, key_columns: Sequence[str] = (), weight: int = 1
) -> str:
    key_expr = (
        array(f"CAST({column} AS STRING)" for column in key_columns)
        if key_columns
        else "CAST(NULL AS ARRAY<STRING>)"
    )
    return named_struct(counter=str(counter_id), key=key_expr, weight=str(weight))
