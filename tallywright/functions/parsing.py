"""Strict parsers for the string formats in the source extracts.

A plain cast is too lenient: it accepts ``2026`` as a date and ``1e3`` as an amount. Each parser therefore
validates the whole value against its format first. Leading and trailing spaces are ignored. Invalid input
(wrong format, impossible date, numeric overflow) returns null and never raises, and no parser depends on
the session time zone, ANSI mode or time parser policy.
"""

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_US_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}"
_NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"


def _read(
    text: str,
    pattern: str,
    data_type: str,
    cast_input: str | None = None,
    plain: str = "false",
) -> str:
    """Cast text that matches ``pattern``. ``plain`` is a fast-path predicate that skips the regex for valid text."""
    matches = rf"{text} RLIKE r'\A *{pattern} *\z'"
    return f"CASE WHEN {plain} OR {matches} THEN try_cast({cast_input or text} AS {data_type}) END"


def _reorder_us_date(day: str) -> str:
    return f"concat(substring_index({day}, '/', -1), '-', replace(substring_index({day}, '/', 2), '/', '-'))"


def integer(text: str) -> str:
    """Parse a 32-bit integer with an optional sign."""
    is_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    is_negative_digit = (
        f"octet_length({text}) = 2 AND {text} >= '-0' AND {text} <= '-9'"
    )
    return _read(text, r"[+-]?\d+", "INT", plain=f"{is_digit} OR {is_negative_digit}")


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal number without an exponent, rounding half away from zero to ``scale``."""
    return _read(text, _NUMBER_PATTERN, f"DECIMAL({precision},{scale})")


def money(text: str) -> str:
    """Parse an amount such as ``-12.50``."""
    return parse_decimal(text, 12, 2)


def currency(text: str) -> str:
    """Parse a currency-formatted amount such as ``$1,234.50``."""
    return money(f"replace(replace({text}, '$'), ',')")


def rate(text: str) -> str:
    """Parse a tax or fee rate given as a fraction."""
    return parse_decimal(text, 9, 6)


def real(text: str) -> str:
    """Parse a JSON number, with an optional exponent, as a double."""
    return _read(text, rf"{_NUMBER_PATTERN}(?:[eE][+-]?\d+)?", "DOUBLE")


def flag(text: str) -> str:
    """Parse a boolean: true for ``true``, ``t`` or ``1`` (case-insensitive), null for null, and false otherwise."""
    return f"(lower(trim({text})) IN ('true', 't', '1'))"


def iso_date(text: str) -> str:
    """Parse a date such as ``2026-01-05``."""
    return _read(text, _ISO_DATE_PATTERN, "DATE")


def compact_date(text: str) -> str:
    """Parse a date such as ``20260105``."""
    return _read(
        text,
        rf"{_YEAR_PATTERN}\d{{4}}",
        "DATE",
        f"overlay(overlay(trim({text}), '-', 7, 0), '-', 5, 0)",
    )


def us_date(text: str) -> str:
    """Parse a date such as ``1/5/2026``, with or without leading zeros."""
    return _read(text, _US_DATE_PATTERN, "DATE", _reorder_us_date(f"trim({text})"))


def iso_timestamp(text: str) -> str:
    """Parse a timestamp without time zone, such as ``2026-01-05T15:42:00``."""
    return _read(text, rf"{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d", "TIMESTAMP_NTZ")


def us_timestamp(text: str) -> str:
    """A wall-clock time such as ``1/5/2026 3:42 PM``."""
    date_part = _reorder_us_date(f"substring_index(trim({text}), ' ', 1)")
    time_part = f"substring_index(substring_index(trim({text}), ' ', 2), ' ', -1)"
    timestamp_12h = _read(
        text,
        rf"{_US_DATE_PATTERN} (0?[1-9]|1[0-2]):\d\d [AP]M",
        "TIMESTAMP_NTZ",
        f"concat({date_part}, ' ', {time_part})",
    )
    hour_offset = (
        f"if(contains({text}, 'PM'), 12, 0) - if(contains({text}, ' 12:'), 12, 0)"
    )
    return f"({timestamp_12h} + make_dt_interval(0, {hour_offset}))"


def grade(text: str) -> str:
    """Parse a school grade as an integer, mapping kindergarten (``K``) to 0."""
    return f"if(upper(trim({text})) = 'K', 0, {integer(text)})"
