"""Conversion of Python values to Spark SQL literals."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

LiteralValue = str | bool | int | float | Decimal | date | None


def literal(value: LiteralValue) -> str:
    """Render a value as a SQL literal, quoting and escaping it as needed."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"{float(value)!r}D"
        case Decimal():
            return format(value, "f")
        case date():
            return f"DATE '{value.isoformat()}'"
    # Escape ${...} to prevent Spark's variable substitution.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literal_array(values: Iterable[LiteralValue]) -> str:
    """Build an array of literals, preserving their order."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate. It is false if ``values`` is empty, and otherwise null for null input."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def named_struct(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"
