"""Time series operators. Windows hold one row per key and date, so their size is bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywright.functions.literals import literal
from tallywright.operators.frames import extend, project, summarize
from tallywright.operators.joins import look_up

# Sentinel bounds for open-ended periods. Every date the readers accept falls within this range.
OPEN_START = "DATE '0000-01-01'"
OPEN_END = "DATE '9999-12-31'"

_BUCKET_DAYS = 16
_LONG_PERIOD_DAYS = 366

# Shares and baselines are doubles; this tolerance prevents a false alert when a share equals its baseline.
_EPSILON = 1e-12


def build_validity_periods(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``effective_to`` to a change log with one row per key and ``effective_from``; both are inclusive."""
    next_effective_from = f"lead(effective_from) OVER (PARTITION BY {', '.join(keys)} ORDER BY effective_from)"
    return extend(
        changes_df,
        effective_to=f"coalesce(date_sub({next_effective_from}, 1), {OPEN_END})",
    )


def join_as_of(
    df: DataFrame, periods_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Left join each row to the validity period that matches its key and covers its date.

    Avoids comparing each row with its key's full history. A key may have thousands of short periods, so these are
    joined on the key and a date bucket. Long periods, such as the two open-ended ones, would explode into too many
    buckets, but a key can have only a few, so they are joined on the key alone.
    """
    value_cols = [
        column
        for column in periods_df.columns
        if column not in (*keys, "effective_from", "effective_to")
    ]
    is_long = f"datediff(effective_to, effective_from) >= {_LONG_PERIOD_DAYS}"
    bucket_expr = f"unix_date({{}}) DIV {_BUCKET_DAYS}".format
    exploded_buckets = f"explode(sequence({bucket_expr('effective_from')}, {bucket_expr('effective_to')}))"
    long_periods_df = project(periods_df.filter(is_long), *keys, _long="struct(*)")
    short_periods_df = project(
        periods_df.filter(f"NOT {is_long}"),
        *keys,
        _short="struct(*)",
        _bucket=exploded_buckets,
    )

    range_condition = f"{date_col} >= {{0}}.effective_from AND {date_col} <= {{0}}.effective_to".format
    df = look_up(df, long_periods_df, keys, where=range_condition("_long"))
    df = look_up(
        df,
        short_periods_df,
        {**{key: key for key in keys}, "_bucket": bucket_expr(date_col)},
        where=range_condition("_short"),
    )
    return project(
        df,
        "* EXCEPT (_long, _short)",
        **{name: f"nvl(_long.{name}, _short.{name})" for name in value_cols},
    )


def count_within_days(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    date_col: str,
    condition: str,
    days: int,
) -> DataFrame:
    """Add a per-key rolling count of rows matching ``condition`` within ``days`` days before or after each date.

    The count is null for a key and date with no matching row.
    """
    daily_counts_df = summarize(
        df.filter(condition), [*keys, date_col], _rows="count(*)"
    )
    window_frame = f"ORDER BY unix_date({date_col}) RANGE BETWEEN {days} PRECEDING AND {days} FOLLOWING"
    rolling_counts_df = project(
        daily_counts_df,
        *keys,
        date_col,
        **{
            output_col: f"sum(_rows) OVER (PARTITION BY {', '.join(keys)} {window_frame})"
        },
    )
    return look_up(df, rolling_counts_df, [*keys, date_col])


def run_id(sequence_expr: str, keys: Sequence[str]) -> str:
    """Return a gaps-and-islands window expression that is constant within each run of consecutive integers."""
    return f"{sequence_expr} - row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {sequence_expr})"


def with_baseline(
    series_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    baseline_condition: str,
    num_stddevs: float,
    min_baseline: float,
) -> DataFrame:
    """Add a per-key ``baseline``: the mean plus ``num_stddevs`` sample standard deviations, at least ``min_baseline``.

    Only periods matching ``baseline_condition`` contribute. With one such period the standard deviation is
    treated as zero; with none the baseline is null.
    """
    windowed_sample = f"(if({baseline_condition}, {value_col}, NULL)) OVER (PARTITION BY {', '.join(keys)})"
    stats_df = extend(
        series_df,
        _mean=f"avg{windowed_sample}",
        _deviation=f"stddev_samp{windowed_sample}",
    )
    threshold = f"greatest(_mean + {literal(num_stddevs)} * coalesce(_deviation, 0), {literal(min_baseline)})"
    return project(
        stats_df,
        "* EXCEPT (_mean, _deviation)",
        baseline=f"if(_mean IS NULL, NULL, {threshold})",
    )


def build_exceeds_baseline_expr(value_col: str, baseline_col: str) -> str:
    """Return a SQL predicate for a share strictly exceeding its baseline, allowing for floating-point error."""
    return f"{value_col} > {baseline_col} + {literal(_EPSILON)}"
