"""Exact monetary arithmetic, and ratios that return null on division by zero."""

TOTAL_TYPE = "DECIMAL(18,2)"


def as_total(amount: str) -> str:
    """Cast an amount to ``TOTAL_TYPE``, rounding half away from zero to cents."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def cents(amount: str) -> str:
    """Convert an amount with at most two decimal places to integer cents."""
    return f"CAST(({amount}) * 100 AS BIGINT)"


def from_cents(amount_cents: str) -> str:
    """Convert integer cents to a ``TOTAL_TYPE`` amount."""
    return as_total(f"({amount_cents}) * 0.01")


def total(amount: str, condition: str | None = None) -> str:
    """Sum an amount with at most two decimal places over the rows matching ``condition``; null if there are none.

    Summing integer cents is as exact as a high-precision decimal sum, but is faster and shuffles less data.
    """
    return from_cents(
        f"sum(if({condition}, {cents(amount)}, NULL))"
        if condition
        else f"sum({cents(amount)})"
    )


def total_or_zero(amount: str, condition: str | None = None) -> str:
    """Like :func:`total`, but return 0 if there is nothing to sum."""
    return f"coalesce({total(amount, condition)}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio as a double."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rounded_ratio(
    numerator: str, denominator: str, precision: int = 9, scale: int = 4
) -> str:
    """Return the ratio of two counts or amounts, rounded half away from zero.

    Spark reduces the result scale when dividing high-precision decimals. Casting both operands to a lower
    precision first preserves enough scale to avoid double-rounding errors.
    """
    quotient = f"try_divide({as_total(numerator)}, {as_total(denominator)})"
    return f"CAST({quotient} AS DECIMAL({precision},{scale}))"


def relative_change(current: str, prior: str) -> str:
    """Return the change relative to ``abs(prior)``, so an increase is positive even when ``prior`` is negative."""
    return ratio(f"{current} - {prior}", f"abs({prior})")
