"""Detect schema columns that are missing from a Parquet table's files, which Spark would silently read as null."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallywright.functions.literals import literal

MAX_DRIVER_FOOTER_READS = 8

# Sentinels that sort above any real value, so that row groups can be skipped using their min/max statistics.
_NO_TEXT = literal("\U0010ffff no such column")
_NO_NUMBER = f"{2**63 - 1}L"


def find_missing_columns(
    table: DataFrame, location: str, files: Sequence[str]
) -> set[str]:
    """Return columns missing from any file. Reads a few footers on the driver and runs a job if more files remain."""
    file_columns = [
        _read_file_columns(table.sparkSession, file)
        for file in sorted(files)[:MAX_DRIVER_FOOTER_READS]
    ]
    missing = {
        column for columns in file_columns for column in set(table.columns) - columns
    }
    return (
        missing | _scan_for_missing_columns(table, location)
        if len(files) > len(file_columns)
        else missing
    )


def _scan_for_missing_columns(table: DataFrame, location: str) -> set[str]:
    """Return the columns missing from any non-empty file.

    Each column gets a sentinel as its default value, and the scan filters for those sentinels. With predicate pushdown,
    executors read only the footer of a file that has all the columns, provided none is nested.
    """
    sentinels = {field.name: _get_sentinel(field.dataType) for field in table.schema}
    defaults = {
        name: {"EXISTS_DEFAULT": sentinel, "CURRENT_DEFAULT": sentinel}
        for name, sentinel in sentinels.items()
    }
    schema = StructType(
        [
            StructField(field.name, field.dataType, True, defaults[field.name])
            for field in table.schema
        ]
    )
    predicates = {name: f"{name} = {sentinel}" for name, sentinel in sentinels.items()}
    sentinel_rows = (
        table.sparkSession.read.schema(schema)
        .parquet(location)
        .filter(" OR ".join(predicates.values()))
    )
    is_missing = sentinel_rows.selectExpr(
        *(f"any({expr}) AS {name}" for name, expr in predicates.items())
    ).first()
    return {name for name in predicates if is_missing[name]}


def _get_sentinel(dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return f"array(named_struct({', '.join(f'{literal(name)}, {_NO_TEXT}' for name in dtype.elementType.names)}))"
    return _NO_TEXT if isinstance(dtype, StringType) else _NO_NUMBER


def _read_file_columns(spark: SparkSession, file_uri: str) -> set[str]:
    """Return a file's lowercased column names, including partition columns from ``name=value`` directories."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(file_uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    names = [
        *map(schema.getFieldName, range(schema.getFieldCount())),
        *re.findall("/([^/=]+)=", file_uri),
    ]
    return {name.lower() for name in names}
