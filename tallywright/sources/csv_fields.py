"""Strict CSV field parsing using only expressions that support Spark code generation.

Records with at most one quoted value take a fast path: the value is extracted and replaced by a single quote character
as a placeholder, then the record is split on commas. All other records use a slower regex. Both paths avoid
higher-order functions, which would force the whole enclosing projection to run in interpreted mode.
"""

from pyspark.sql import DataFrame

from tallywright.functions.literals import literal
from tallywright.operators.frames import extend
from tallywright.sources.csv_records import FIELD

_QUOTED_BYTES = "octet_length(record) - octet_length(head) - octet_length(tail) - 2"
_HAS_ONE_QUOTED_VALUE = f"""
    {_QUOTED_BYTES} >= 0 AND (head = '' OR endswith(head, ',')) AND (tail = '' OR startswith(tail, ','))
    AND NOT contains(replace(quoted, '""'), '"')
"""
# Matching stops at the first malformed field, in which case rejoining the matches does not reproduce the record.
_REGEX_FIELDS_EXPR = f"regexp_extract_all(record || ',', {literal(rf'\G({FIELD}),')})"


def with_fields(records: DataFrame) -> DataFrame:
    """Split ``text`` into a ``fields`` array for :func:`unquote_field`, or null if it is malformed or not UTF-8."""
    records = extend(
        records, record=r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    records = extend(
        records,
        head="""substring_index(record, '"', 1)""",
        tail="""substring_index(record, '"', -1)""",
    )
    return extend(
        records,
        quoted=f"string(substring(binary(record), octet_length(head) + 2, {_QUOTED_BYTES}))",
        plain=f"""CASE WHEN head = record THEN record WHEN {_HAS_ONE_QUOTED_VALUE} THEN concat(head, '"', tail) END""",
        found=f"if(plain IS NULL, {_REGEX_FIELDS_EXPR}, split(plain, ','))",
        fields="if(is_valid_utf8(text) AND (plain IS NOT NULL OR concat_ws(',', found) = record), found, NULL)",
    )


def unquote_field(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes an element of ``fields``. Unquoted empty fields are null."""
    content = (
        f"""if({field} = '"', quoted, substring({field}, 2, length({field}) - 2))"""
    )
    return f"""if(startswith({field}, '"'), replace({content}, '""', '"'), if({field} = '', NULL, {field}))"""
