"""Expressions for status labels, bucketing and custom sort orders."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from tallywright.functions.literals import LiteralValue, literal, literal_array


def case_when(rules: Mapping[str, str], otherwise: str | None) -> str:
    """Return the first label whose condition is true. A null condition falls through to the next one."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def bucketize(
    value: str, upper_bounds: Mapping[str, LiteralValue], otherwise: str
) -> str:
    """Return the first label whose exclusive upper bound exceeds the value, or ``otherwise`` (including for null)."""
    rules = {
        label: f"{value} < {literal(bound)}" for label, bound in upper_bounds.items()
    }
    return case_when(rules, otherwise)


def case_by_code(code: str, expressions: Mapping[LiteralValue, str]) -> str:
    """Map a code to its expression; null for unmapped codes."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {value}" for key, value in expressions.items()
    )
    return f"CASE {code} {branches} END"


def decode(code: str, mapping: Mapping[LiteralValue, LiteralValue]) -> str:
    """Map a code to its literal value; null for unmapped codes."""
    return case_by_code(code, {key: literal(value) for key, value in mapping.items()})


def ordinal(value: str, order: Iterable[LiteralValue]) -> str:
    """Return the value's 1-based position in a custom sort order; null if it is not listed."""
    return f"nullif(array_position({literal_array(order)}, {value}), 0)"


def all_not_null(columns: Sequence[str]) -> str:
    """Check that all of the columns are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def variance_status(
    difference: str, tolerance: Decimal, special_cases: Mapping[str, str]
) -> str:
    """Classify an actual-minus-expected difference as ``matched``, ``short`` or ``over``, after any special cases."""
    default_rules = {
        "matched": f"abs({difference}) <= {literal(tolerance)}",
        "short": f"{difference} < 0",
    }
    return case_when({**special_cases, **default_rules}, "over")
