"""Report violations from multiple checks in a single table, for data remediation."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywright.functions.literals import array, literal, named_struct
from tallywright.operators.frames import project, stack
from tallywright.quality.rules import Check, find_violations
from tallywright.table_set import TableSet

_MAX_KEY_COLUMNS = 3


def find_duplicate_keys(tables: TableSet, check: Check) -> DataFrame:
    """Return the keys that violate a uniqueness or grain check, cast to strings, with their row counts."""
    padded_key = [*check.key, *["NULL"] * (_MAX_KEY_COLUMNS - len(check.key))]
    key_exprs = {
        f"key_{position}": f"CAST({column} AS STRING)"
        for position, column in enumerate(padded_key, start=1)
    }
    return project(
        find_violations(tables, check),
        subject=literal(check.subject),
        **key_exprs,
        copies="copies",
    )


def find_failing_rows(
    tables: TableSet, checks: Sequence[tuple[Check, str]]
) -> DataFrame:
    """Return one row per row-level check and failing record. Each check is paired with a record ID expression."""
    exprs_by_table: dict[str, list[str]] = defaultdict(list)
    for check, record_id_expr in checks:
        violation_struct = named_struct(
            rule=literal(check.rule),
            target=literal(check.target),
            record=record_id_expr,
            bad_value=f"CAST({check.column} AS STRING)",
        )
        exprs_by_table[check.subject].append(
            f"if({check.where}, {violation_struct}, NULL)"
        )
    dfs_with_exprs = zip(
        tables.together(*exprs_by_table), exprs_by_table.values(), strict=True
    )
    return stack(
        df.selectExpr(f"inline({array(exprs)})") for df, exprs in dfs_with_exprs
    ).filter("rule IS NOT NULL")
