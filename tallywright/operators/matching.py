"""Greedy one-to-one matching of offsetting amounts."""

import sys
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tallywright.functions.literals import literal_array
from tallywright.operators.amounts import search_amounts
from tallywright.operators.frames import ascending, extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import add_row_numbers
from tallywright.sources.scratch import materialize

# Pickle the UDF's helper function by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 50_000
_TILE_CELLS = 4096
_ROW_COLUMNS = ("pool", "slot", "item", "cents")


def pair_greedily(
    rows: DataFrame,
    tolerance: Decimal,
    steps: Sequence[int] = (0,),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Match negative rows to positive rows one-to-one.

    Rows have a ``pool``, an integer ``slot``, a unique ``item`` and signed ``cents``. Two rows in the same pool
    can match if their slots differ by one of ``steps`` and their sum, the residual, is within ``tolerance``.
    The result is equivalent to sorting all candidate pairs by absolute residual, negative item and positive item,
    and accepting each pair whose rows are both still unmatched. It has one row per matched ``item``, with its
    ``partner`` and ``residual_cents``.

    Candidate pairs are never enumerated. A pool of up to ``block_rows`` rows is matched in one task. In larger pools,
    exact matches are found with a join if there is only one step, and the remaining rows are split into independent
    sub-pools that are matched in parallel. A sub-pool that is still too large is processed one block per iteration,
    in greedy order.
    """
    reach = int(tolerance * 100)
    rows = project(
        rows, "slot", "item", "cents", pool="struct(pool AS given, 0L AS piece)"
    )
    match_dfs = []
    while not (oversized := _find_oversized_pools(rows, block_rows)).isEmpty():
        small_pools, large_pools = (
            look_up(rows, oversized, ["pool"], how) for how in ("anti", "semi")
        )
        if len(steps) == 1 and not match_dfs:
            match_dfs.append(_pair_exact_amounts(large_pools, steps[0]))
            large_pools = look_up(large_pools, match_dfs[0], ["item"], "anti")
        subpools = _split_pools_at_gaps(
            materialize(_with_min_residual(large_pools, tolerance, steps), "gaps"),
            reach,
        )
        if (oversized := _find_oversized_pools(subpools, block_rows)).isEmpty():
            rows = stack([small_pools, subpools.drop("gap")])
            break
        small_subpools, large_subpools = (
            look_up(subpools, oversized, ["pool"], how) for how in ("anti", "semi")
        )
        ready_pools = extend(
            stack([small_pools, small_subpools.drop("gap")]), reach=str(reach)
        )
        match_dfs.append(
            _settle(
                stack(
                    [ready_pools, _select_next_block(large_subpools, steps, block_rows)]
                ),
                steps,
            )
        )
        rows = materialize(
            look_up(large_subpools, match_dfs[-1], ["item"], "anti").selectExpr(
                *_ROW_COLUMNS
            ),
            "unpaired",
        )
    return stack([*match_dfs, _settle(extend(rows, reach=str(reach)), steps)])


def _find_oversized_pools(rows: DataFrame, block_rows: int) -> DataFrame:
    return summarize(rows, ["pool"], size="count(*)").where(f"size > {block_rows}")


def _pair_exact_amounts(rows: DataFrame, step: int) -> DataFrame:
    """Match the n-th negative row of each amount to the n-th positive row that exactly offsets it, for one step."""
    join_keys = ["pool", "meeting", "amount"]
    ranked = extend(
        rows, meeting=f"slot + if(cents < 0, {step}, 0)", amount="abs(cents)"
    )
    ranked = add_row_numbers(ranked, "place", ascending("item"), [*join_keys, "cents"])
    positives = project(ranked.where("cents > 0"), *join_keys, "place", other="item")
    pairs = look_up(
        ranked.where("cents < 0"), positives, [*join_keys, "place"], "inner"
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, partner)", "0L AS residual_cents"
    )
    return materialize(symmetric_pairs, "pairs")


def _split_pools_at_gaps(rows: DataFrame, reach: int) -> DataFrame:
    """Split each pool where its sorted absolute amounts are more than ``reach`` apart, as no pair spans such a gap.

    Amounts are binned into cells too narrow to contain a gap, and each sub-pool is identified by its first cell. That
    id is forward-filled within tiles of cells and then across tiles, so no task has to process an entire pool.
    """
    binned = extend(rows, cell=f"abs(cents) DIV {reach + 1}")
    cells = summarize(
        binned, ["pool", "cell"], low="min(abs(cents))", high="max(abs(cents))"
    )
    cells = look_up(
        cells,
        project(cells, "pool", "cell + 1 AS cell", before="high"),
        ["pool", "cell"],
    )
    cells = extend(
        cells,
        tile=f"cell DIV {_TILE_CELLS}",
        start=f"if(low - before <= {reach}, NULL, cell)",
    )
    tiles = summarize(cells, ["pool", "tile"], last_start="max(start)")
    prior_window = "OVER (PARTITION BY pool ORDER BY tile ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cells = look_up(
        cells,
        project(tiles, "pool", "tile", carried=f"max(last_start) {prior_window}"),
        ["pool", "tile"],
    )
    subpool_id = (
        "coalesce(max(start) OVER (PARTITION BY pool, tile ORDER BY cell), carried)"
    )
    assigned = look_up(
        binned, project(cells, "pool", "cell", piece=subpool_id), ["pool", "cell"]
    )
    return materialize(
        project(
            assigned, "slot", "item", "cents", "gap", pool="struct(pool.given, piece)"
        ),
        "pieces",
    )


def _with_min_residual(
    rows: DataFrame, tolerance: Decimal, steps: Sequence[int]
) -> DataFrame:
    """Return the rows that still have a candidate match, adding their smallest absolute residual as ``gap``."""
    candidates = project(rows, "cents", pool="struct(pool, slot)", offer="true")
    probes = project(
        extend(rows, step=f"explode({literal_array(steps)})"),
        row=f"struct({', '.join(_ROW_COLUMNS)})",
        pool="struct(pool, slot + if(cents < 0, step, -step) AS slot)",
        cents="-cents",
    )
    matched = search_amounts(probes, candidates, tolerance).where("matches > 0")
    min_residuals = summarize(
        matched, ["row"], gap="min(least(cents - below.cents, above.cents - cents))"
    )
    return min_residuals.selectExpr("row.*", "gap")


def _select_next_block(
    candidates: DataFrame, steps: Sequence[int], block_rows: int
) -> DataFrame:
    """Select each pool's first negative rows at its minimum residual, and every positive row they could match."""
    min_residuals = summarize(candidates, ["pool"], reach="min(gap)")
    eligible = (
        look_up(candidates, min_residuals, ["pool"]).where("gap = reach").drop("gap")
    )
    negatives = add_row_numbers(
        eligible.where("cents < 0"), "place", ascending("item"), ["pool"]
    )
    negatives = negatives.where(
        f"place <= {max(block_rows // (1 + 2 * len(steps)), 1)}"
    )
    probes = extend(
        negatives, step=f"explode({literal_array(steps)})", side="explode(array(-1, 1))"
    )
    probe_counts = summarize(
        probes,
        ["pool", "slot + step AS slot", "side * reach - cents AS cents"],
        wanted="count(*)",
    )
    join_keys = ["pool", "slot", "cents"]
    positives = add_row_numbers(
        eligible.where("cents > 0"), "place", ascending("item"), join_keys
    )
    matchable_positives = look_up(
        positives, probe_counts, join_keys, "semi", where="place <= wanted"
    )
    return stack([negatives, matchable_positives]).drop("place")


def _settle(rows: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Run greedy matching on pools that are known to fit in a block."""

    @pandas_udf("array<int>")
    def find_partners(
        slots: pd.Series, cents: pd.Series, reaches: pd.Series
    ) -> pd.Series:
        pools = zip(slots, cents, reaches, strict=True)
        return pd.Series(
            [
                find_greedy_partners(s.tolist(), c.tolist(), steps, int(reach))
                for s, c, reach in pools
            ]
        )

    pools = summarize(
        rows,
        ["pool"],
        members="sort_array(collect_list(struct(item, slot, cents)))",
        reach="max(reach)",
        two_sided="min(cents) < 0 AND max(cents) > 0",
    )
    matched = pools.where("two_sided").select(
        "members",
        find_partners("members.slot", "members.cents", "reach").alias("partners"),
    )
    pair_struct = (
        "named_struct('item', members[own].item, 'partner', members[other].item,"
        " 'residual_cents', members[own].cents + members[other].cents)"
    )
    pairs_expr = f"inline(array_compact(transform(partners, (other, own) -> if(other < 0, NULL, {pair_struct}))))"
    return materialize(matched.selectExpr(pairs_expr), "pairs")


def find_greedy_partners(
    slots: Sequence[int], cents: Sequence[int], steps: Sequence[int], reach: int
) -> list[int]:
    """Return the index of each row's partner, or -1 if unmatched, for the rows of one pool sorted by item."""
    unmatched_positives: dict[tuple[int, int], deque[int]] = defaultdict(deque)
    for row, amount in enumerate(cents):
        if amount > 0:
            unmatched_positives[slots[row], amount].append(row)
    sorted_keys = sorted(unmatched_positives)

    def has_candidate(slot: int, amount: int) -> bool:
        return bisect_left(sorted_keys, (slot, amount - reach)) < bisect_left(
            sorted_keys, (slot, amount + reach + 1)
        )

    unmatched_negatives = [
        row
        for row, amount in enumerate(cents)
        if amount < 0
        and any(has_candidate(slots[row] + step, -amount) for step in steps)
    ]
    partners = [-1] * len(cents)
    for residual in range(reach + 1):
        if not unmatched_negatives:
            break
        for row in unmatched_negatives:
            candidate_keys = [
                (slots[row] + step, sign * residual - cents[row])
                for step in steps
                for sign in (-1, 1)
            ]
            queues = [
                unmatched_positives[key]
                for key in candidate_keys
                if unmatched_positives.get(key)
            ]
            if queues:
                partner = min(queues, key=lambda queue: queue[0]).popleft()
                partners[row], partners[partner] = partner, row
        unmatched_negatives = [row for row in unmatched_negatives if partners[row] < 0]
    return partners
