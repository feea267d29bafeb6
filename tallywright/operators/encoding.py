"""Dictionary encoding to reduce the size of exported fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallywright.operators.frames import project
from tallywright.operators.joins import look_up


def dictionary(values: DataFrame, order_by: str) -> DataFrame:
    """Add a zero-based ``position`` index to a code list or calendar."""
    return project(
        values, f"row_number() OVER (ORDER BY {order_by}) - 1 AS position", "*"
    )


def encode(
    df: DataFrame,
    dictionaries: Mapping[str, DataFrame],
    index_columns: Mapping[str, str],
) -> DataFrame:
    """Replace columns with their dictionary positions. ``index_columns`` maps each column to its encoded name."""
    for column, index_column in index_columns.items():
        df = look_up(
            df,
            project(dictionaries[column], column, **{index_column: "position"}),
            [column],
        )
    return df.drop(*index_columns)


def decode(
    df: DataFrame,
    dictionaries: Mapping[str, DataFrame],
    index_columns: Mapping[str, str],
) -> DataFrame:
    """Add back the columns that :func:`encode` replaced."""
    for column, index_column in index_columns.items():
        df = look_up(
            df,
            project(dictionaries[column], "position", column),
            {"position": index_column},
        )
    return df
