"""Formatting of numbers, dates and message templates for reports."""

from string import Formatter

from tallywright.functions.literals import literal

MISSING_PLACEHOLDER = "(not recorded)"


def money_text(amount: str) -> str:
    """Format an amount as currency, such as ``$1,234.50``."""
    return f"concat('$', format_number(round({amount}, 2), 2))"


def percent_text(fraction: str) -> str:
    """Format a fraction as a percentage, such as ``1.72%``."""
    return f"concat(format_number(round(({fraction}) * 100, 2), 2), '%')"


def count_text(count: str) -> str:
    """Format a count with thousands separators, such as ``12,345``."""
    return f"format_number({count}, 0)"


def date_text(day: str) -> str:
    """Format a date as month and day, such as ``Jan 5``."""
    return f"date_format(CAST({day} AS TIMESTAMP_NTZ), 'MMM d')"


_FORMATTERS = {
    "money": money_text,
    "percent": percent_text,
    "count": count_text,
    "date": date_text,
}


def format_template(template: str) -> str:
    """Render a template such as ``"{store} is {abs(difference):money} short"`` for each row.

    Each field is a SQL expression with an optional format spec: ``money``, ``percent``, ``count`` or ``date``.
    A null field renders as ``MISSING_PLACEHOLDER`` instead of making the whole string null.
    """
    parts = []
    for literal_text, field, format_spec, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if field:
            formatted = (
                _FORMATTERS[format_spec](field)
                if format_spec
                else f"CAST({field} AS STRING)"
            )
            parts.append(f"coalesce({formatted}, {literal(MISSING_PLACEHOLDER)})")
    return f"concat({', '.join(parts)})"
