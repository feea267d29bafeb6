"""Skew-tolerant joins.

None of them forces a broadcast. Spark broadcasts a side whose estimated or measured size is under its
threshold, and otherwise shuffles both sides and splits skewed partitions at run time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tallywright.operators.frames import stack


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    where: str | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, adding the non-key columns of the single matching row.

    ``on`` lists the join keys that both sides share, or maps each key of ``table`` to an expression over
    ``rows``. ``where`` is an additional join condition, such as a validity period.

    Keys are compared null-safely, and a separate condition excludes nulls unless ``match_nulls`` is set. Unlike
    plain equality, this forces a new shuffle of a table that was just grouped on the key, which Spark needs in
    order to split a skewed partition. It also avoids pushing not-null filters down to the scans, where they would
    parse the key columns a second time and prevent exchange reuse between two branches of a plan.
    """
    keys = on if isinstance(on, Mapping) else {key: key for key in on}
    aliases = {key: f"_key_{key}" for key in keys}
    conditions = [
        f"({expression}) <=> {aliases[key]}" for key, expression in keys.items()
    ]
    if not match_nulls:
        conditions += [
            f"coalesce({aliases[key]}, {expression}) IS NOT NULL"
            for key, expression in keys.items()
        ]
    if where:
        conditions.append(f"({where})")
    joined = rows.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def full_outer_join(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join ``expected`` (one row per key) with ``actual`` (any number). Null keys never match.

    Spark cannot split skewed partitions in a full outer join, so this unions a left join from ``actual`` with
    the unmatched ``expected`` rows. Both inputs are read twice and should be cheap to scan.
    """
    unmatched = look_up(expected, actual.selectExpr(*keys).distinct(), keys, "anti")
    return stack([look_up(actual, expected, keys), unmatched])


def cross_join(df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a small table of bounded size, such as a calendar or a code list.

    Use this to build a dense report grid, such as every store for every week.
    """
    collected_rows = small_df.selectExpr("collect_list(struct(*))").scalar()
    return df.select("*", inline(collected_rows))
