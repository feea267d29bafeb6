"""Helpers for selecting, aggregating, unioning and sorting DataFrames with SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywright.functions.literals import literal

ALL = "ALL"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def _to_columns(expressions: Iterable[str]) -> list[Column]:
    return [expr(expression) for expression in expressions]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns, then the ``computed`` ones. An expression may reference an earlier alias."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Append the ``computed`` columns to the existing ones."""
    return project(rows, "*", **computed)


def summarize(
    rows: DataFrame, keys: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Group by ``keys`` and compute the given aggregates. Without keys, return a single row."""
    return rows.groupBy(*_to_columns(keys)).agg(
        *_to_columns(_alias_expressions(measures))
    )


def summarize_with_subtotals(
    rows: DataFrame,
    keys: Sequence[str],
    subtotal_labels: Mapping[str, str | None],
    /,
    **measures: str,
) -> DataFrame:
    """Aggregate like :func:`summarize`, adding subtotals for every combination of the rolled-up keys in one scan.

    ``subtotal_labels`` maps each key to roll up to the label that replaces its value on subtotal rows.
    """
    grouping_sets = [list(keys)]
    for key in subtotal_labels:
        grouping_sets += [
            [other for other in grouping if other != key] for grouping in grouping_sets
        ]
    flags = {f"_all_{key}": f"grouping({key}) = 1" for key in subtotal_labels}
    grouped = rows.groupingSets(grouping_sets, *keys).agg(
        *_to_columns(_alias_expressions({**measures, **flags}))
    )
    key_exprs = {
        key: f"if(_all_{key}, {literal(label)}, {key}) AS {key}"
        for key, label in subtotal_labels.items()
    }
    return grouped.selectExpr(*(key_exprs.get(key, key) for key in keys), *measures)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ascending(*expressions: str) -> list[Column]:
    """Return ascending sort keys, with nulls last."""
    return [column.asc_nulls_last() for column in _to_columns(expressions)]


def descending(*expressions: str) -> list[Column]:
    """Return descending sort keys, with nulls last."""
    return [column.desc_nulls_last() for column in _to_columns(expressions)]
