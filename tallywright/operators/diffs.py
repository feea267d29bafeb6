"""What changed between two versions of a table, value by value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywright.functions.literals import array, literal, record
from tallywright.operators.frames import extend, project, stack, summarize


def table_diff(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """``row_key``, ``column_name``, ``change``, ``old_value`` and ``new_value``, with values as text.

    A key that only one version has gives one row, ``added`` or ``removed``. A key in both gives a ``changed`` row for
    each other column that differs. Nulls are equal, also in keys, where they show as nothing between the bars. A column
    that one version lacks is null there, and of rows that repeat a key the smallest counts.

    Both versions share one shuffle, and rows that are equal end before they are taken apart.
    """
    both = stack([extend(old, _is_new="false"), extend(new, _is_new="true")])
    columns = [column for column in both.columns if column not in (*key, "_is_new")]
    values = f"min(struct({', '.join(['1 AS _row', *columns])}))"
    paired = summarize(
        both,
        key,
        _old=f"{values} FILTER (WHERE NOT _is_new)",
        _new=f"{values} FILTER (WHERE _is_new)",
    )

    def cell(name: str, before: str, after: str) -> str:
        shown = {"old_value": f"string({before})", "new_value": f"string({after})"}
        return record(
            column_name=f"string({name})", **shown, same=f"{before} <=> {after}"
        )

    whole_row = cell("NULL", "NULL", "NULL")
    cells = array(
        [
            whole_row,
            *(
                cell(literal(column), f"_old.{column}", f"_new.{column}")
                for column in columns
            ),
        ]
    )
    changes = project(
        paired.filter("NOT _old <=> _new"),
        row_key=f"array_join({array(f'string({part})' for part in key)}, '|', '')",
        change="CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' ELSE 'changed' END",
        cells=f"if(change = 'changed', filter({cells}, cell -> NOT cell.same), array({whole_row}))",
    )
    return changes.selectExpr("*", "inline(cells)").select(
        "row_key", "column_name", "change", "old_value", "new_value"
    )
