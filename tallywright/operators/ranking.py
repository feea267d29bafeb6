"""Distributed row numbering and top-N rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallywright.operators.frames import ascending, extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or per group, without shuffling a whole group to one task.

    Rows are range-partitioned with the input partition ID as a tiebreaker, so even identical rows can span
    several partitions. The sorted rows are materialized because range boundaries are sampled and would
    differ between evaluations.
    """
    sort_keys = [*ascending(*within), *order_by]
    partitioned_df = extend(df, _split="spark_partition_id()").repartitionByRange(
        *sort_keys, "_split"
    )
    sorted_df = project(
        partitioned_df.sortWithinPartitions(*sort_keys),
        "* EXCEPT (_split)",
        _chunk="spark_partition_id()",
        _serial="monotonically_increasing_id()",
    )
    return add_row_numbers_from_chunks(
        materialize(sorted_df, "sorted"), output_col, within
    )


def add_row_numbers_from_chunks(
    df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Derive 1-based row numbers from ``_chunk`` and a ``_serial`` that is consecutive within each chunk.

    The cumulative sum runs over one aggregated row per chunk rather than over the full dataset.
    """
    chunk_keys = [*within, "_chunk"]
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    chunk_sizes_df = summarize(df, chunk_keys, _rows="count(*)", _first="min(_serial)")
    offsets_df = project(
        chunk_sizes_df,
        *chunk_keys,
        _shift=f"sum(_rows) OVER ({partition_clause} ORDER BY _chunk) - _rows - _first + 1",
    )
    joined_df = look_up(df, offsets_df, chunk_keys, match_nulls=True)
    return project(
        joined_df,
        "* EXCEPT (_chunk, _serial, _shift)",
        **{output_col: "_serial + _shift"},
    )


def rank_monthly_top_items(
    counts_df: DataFrame, keys: Sequence[str], item_col: str, count_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` items per key and ``month_start``, given one count per key, month and item.

    Adds ``rank`` (ties are broken by item, ascending), ``month_total`` and ``prior``, the item's count in the
    previous calendar month. The last two are computed before the top-N filter, so they include lower-ranked items.
    """
    key_list = ", ".join(keys)
    item_window = f"OVER (PARTITION BY {key_list}, {item_col} ORDER BY month_start)"
    month_partition = f"PARTITION BY {key_list}, month_start"
    # Each key has at most months x items rows, so all three windows can share one shuffle.
    ranked_df = extend(
        counts_df.repartition(*keys),
        prior=f"if(lag(month_start) {item_window} = add_months(month_start, -1), lag({count_col}) {item_window}, NULL)",
        month_total=f"sum({count_col}) OVER ({month_partition})",
        rank=f"row_number() OVER ({month_partition} ORDER BY {count_col} DESC, {item_col})",
    )
    return ranked_df.filter(f"rank <= {top_n}")
