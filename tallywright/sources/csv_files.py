"""A strict CSV reader that either preserves every value or fails the load.

The dialect is RFC 4180 in UTF-8, with LF or CRLF record terminators. An unquoted empty field is null and a quoted
one is an empty string. Spark's built-in CSV source skips blank lines, drops NUL characters, lets an unclosed quote
consume the rest of a file, and reads a file with multiline values in a single task. Files are therefore read as
plain text, which is splittable across tasks, and records are parsed with built-in expressions.
"""

import csv
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallywright.functions.literals import literal
from tallywright.operators.frames import extend, project
from tallywright.sources.csv_fields import unquote_field, with_fields
from tallywright.sources.csv_joining import BAD_RECORD_MESSAGE
from tallywright.sources.csv_records import (
    InvalidExtractError,
    assemble_records,
    read_lines,
)
from tallywright.sources.files import Folder
from tallywright.sources.scratch import scratch_location

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LOAD_ORDER = "_load_order"


def normalize_name(name: str) -> str:
    """Lowercase a table or column name and replace each non-alphanumeric character with an underscore."""
    return re.sub(r"\W", "_", name.lower())


def read_extract(
    spark: SparkSession,
    folder: Folder,
    name: str,
    ordered: bool = False,
    location: str | None = None,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load a CSV file, or a folder of part files with matching headers, into a new Parquet table and read it back.

    Columns are strings named by :func:`normalize_name`, unless the ``shape`` transform changes them before the write.
    If ``ordered``, a ``LOAD_ORDER`` column records the source order: by part file in natural order (2 before 10), then
    by line. The table is written to ``location``, or to scratch storage by default. Nothing else is written.

    Raises :class:`InvalidExtractError` if a header or record is malformed, or if a file changes during the load.
    """
    source = folder / name
    pattern = _glob_escape(name)
    location = location or scratch_location(spark, "extract")

    def get_file_versions() -> dict[str, tuple[int, int]]:
        return folder.versions(f"{pattern}/[!_.]*") or folder.versions(pattern)

    initial_versions = get_file_versions()
    try:
        lines = read_lines(spark, _glob_escape(source))
        headers, records = assemble_records(
            lines, [size for size, _ in initial_versions.values()], source
        )
        df = shape(
            _parse_records(records, _parse_column_names(headers, source), ordered)
        )
        df.write.parquet(location)
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(f"<([^<]*)> {BAD_RECORD_MESSAGE}", str(error)):
            raise InvalidExtractError(
                f"{source} ({error_match[1]}) {BAD_RECORD_MESSAGE}"
            ) from error
        raise
    if get_file_versions() != initial_versions:
        raise InvalidExtractError(f"{source} changed while it was being loaded")
    return spark.read.schema(df.schema).parquet(location)


def _parse_records(records: DataFrame, columns: list[str], ordered: bool) -> DataFrame:
    column_exprs = {
        column: unquote_field(f"get(checked, {index})")
        for index, column in enumerate(columns)
    }
    if ordered:
        padded_part = rf"regexp_replace(regexp_replace(part, '([0-9]+)', '{'0' * 20}$1'), '0*([0-9]{{20}})', '$1')"
        column_exprs[LOAD_ORDER] = f"struct({padded_part} AS part, split, line)"
    error_expr = f"raise_error(concat('<', part, {literal(f'> {BAD_RECORD_MESSAGE}')}))"
    validated = extend(
        with_fields(records),
        checked=f"if(size(fields) = {len(columns)}, fields, {error_expr})",
    )
    return project(validated, **column_exprs)


def _parse_column_names(headers: set[bytes], source: str) -> list[str]:
    try:
        header_rows = [
            next(csv.reader([header.decode()], strict=True)) for header in headers
        ]
    except (csv.Error, UnicodeDecodeError) as error:
        raise InvalidExtractError(
            f"{source} has an unreadable header: {error}"
        ) from error
    names, *other_headers = (
        [normalize_name(name) for name in row] for row in header_rows
    )
    if any(other != names for other in other_headers):
        raise InvalidExtractError(f"The parts of {source} have different headers")
    if not names or not all(names) or len(set(names)) < len(names):
        raise InvalidExtractError(
            f"{source} has empty or clashing column names: {names}"
        )
    return names


def _glob_escape(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
