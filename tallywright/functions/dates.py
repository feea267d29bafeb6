"""Date expressions for months, retail weeks (Monday start), surveillance weeks (Sunday start) and business days."""


def month_start(day: str) -> str:
    """Return the first day of the date's month."""
    return f"trunc({day}, 'MONTH')"


def week_start_monday(day: str) -> str:
    """Return the Monday on or before the date."""
    return f"trunc({day}, 'WEEK')"


def week_start_sunday(day: str) -> str:
    """Return the Sunday on or before the date."""
    return f"date_sub(next_day({day}, 'SUN'), 7)"


def epiweek_start(epiweek: str) -> str:
    """Return the Sunday that starts epidemiological week ``YYYYWW``. Week 1 is the week containing 4 January."""
    first_week_start = week_start_sunday(f"make_date({epiweek} DIV 100, 1, 4)")
    return f"date_add({first_week_start}, 7 * ({epiweek} % 100 - 1))"


def season_start_year(week_start: str) -> str:
    """Return the start year of the October-to-September flu season containing a Sunday-start week's Wednesday."""
    return f"year(add_months(date_add({week_start}, 3), -9))"


def latest_month_day(month_day: str, reference_date: str) -> str:
    """Resolve ``MMDD`` to the latest date on or before ``reference_date``, looking back at most one year."""
    this_year, last_year = (
        f"try_cast(concat(lpad(year({reference_date}) - {year_offset}, 4, '0'), '-', overlay({month_day}, '-', 3, 0)) AS DATE)"
        for year_offset in (0, 1)
    )
    return f"CASE WHEN {this_year} <= {reference_date} THEN {this_year} WHEN year({reference_date}) > 1 THEN {last_year} END"


def business_days_after(start: str, end: str) -> str:
    """Count weekdays from ``start`` (exclusive) to ``end`` (inclusive); 0 if ``end`` is before ``start``."""

    def business_day_index(day: str) -> str:
        weeks = f"datediff({week_start_monday(day)}, DATE '1970-01-05') DIV 7"
        return f"({weeks} * 5 + least(weekday({day}), 4))"

    return f"CAST(if({end} < {start}, 0, {business_day_index(end)} - {business_day_index(start)}) AS INT)"
