"""Skew-tolerant deduplication and duplicate flagging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywright.operators.frames import extend, project, summarize

_N_BUCKETS = 1024
_LARGE_GROUP_ROWS = 100_000


def _build_row_number_expr(key: Sequence[str], order_by: Sequence[str]) -> str:
    ordering = ", ".join(f"{expression} NULLS LAST" for expression in order_by)
    return f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {ordering})"


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Sort expressions may end in ``DESC``; nulls sort last.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    """
    return (
        extend(df, _place=_build_row_number_expr(key, order_by))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_lookup(
    df: DataFrame, key: str, precedence: str, **attributes: str
) -> DataFrame:
    """Deduplicate a manually maintained lookup table on its cleaned key, so that joins to it never fan out.

    For each key, the attributes come from the row with the smallest ``precedence``.
    """
    aggregations = {
        name: f"min_by({value}, {precedence})" for name, value in attributes.items()
    }
    return summarize(df, [key], **aggregations)


def build_first_value_expr(value: str, order_by: Sequence[str]) -> str:
    """Build an aggregate expression that returns ``value`` from the first row in ascending order, nulls last."""
    sort_fields = ", ".join(
        f"({expression}) IS NULL, {expression}" for expression in order_by
    )
    return f"min(struct({sort_fields}, {value} AS value)).value"


def deduplicate_with_counts(
    df: DataFrame, key: Sequence[str], **measures: str
) -> DataFrame:
    """Return one row per key, with its input row count in ``copies``. Nulls are treated as equal.

    Prefer this to :func:`flag_duplicates` when the duplicate rows are not needed: it uses a single shuffle,
    with map-side aggregation.
    """
    return summarize(df, key, copies="count(*)", **measures)


def may_have_skewed_keys(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key may have too many rows for a single task.

    Counts rows in a fixed number of hash buckets in one pass. A hot key pushes its bucket well above the mean.
    """
    buckets = summarize(
        df, [f"pmod(hash({', '.join(key)}), {_N_BUCKETS})"], size="count(*)"
    )
    max_size, mean_size = summarize(
        buckets, fullest="max(size)", mean=f"sum(size) / {_N_BUCKETS}"
    ).first()
    return max_size is not None and max_size - mean_size > min(
        mean_size, _LARGE_GROUP_ROWS
    )


def flag_duplicates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], salted: bool = True
) -> DataFrame:
    """Keep every row and add ``is_copy``, which is false only for the first row of each key in sort order.

    If ``salted``, rows are ranked within their input partition first, and only the top row of each partition is ranked
    across the whole key. The other rows stay salted by partition id, so no task receives all duplicates of a key. This
    costs a second shuffle and sort, and is only needed when :func:`may_have_skewed_keys` is true. The flags are the
    same either way.
    """
    if not salted:
        return extend(df, is_copy=f"{_build_row_number_expr(key, order_by)} > 1")
    ranked = extend(
        extend(df, _split="spark_partition_id()"),
        _heat=_build_row_number_expr([*key, "_split"], order_by),
    )
    global_rank = _build_row_number_expr([*key, "if(_heat = 1, -1, _split)"], order_by)
    return project(
        ranked, "* EXCEPT (_split, _heat)", is_copy=f"_heat > 1 OR {global_rank} > 1"
    )
