"""Exact Jaccard similarity join over sets that are already partly grouped into components, without listing all pairs.

This resolves hash buckets that contain several components, however skewed. Prefix filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008) first prunes the sets that cannot match outside their component,
which is most of them, including documents that only share a passage. The remaining sets are compared only within the
neighbourhoods of their prefix keys, and only a hot key needs more than one tile of bounded size. Each tile returns a
spanning forest of its matches, so connectivity is preserved.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywright.llm.arrays import (
    list_parent_indices,
    find_sorted_indices,
    contract_to_stars,
    value_counts,
)
from tallywright.llm.batches import from_list_array
from tallywright.llm.graphs import EDGE_FIELDS
from tallywright.operators.frames import extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize

# Target block size in shingles. Each set adds a fixed overhead to its size, which also bounds the rows per block.
SHINGLES_PER_BLOCK = 500_000
SET_OVERHEAD = 400
COLUMNS_PER_PRODUCT = 2048
TILE_KEY = ("neighbourhood", "row_block", "column_block")


def find_cross_component_edges(
    sets: DataFrame, threshold_percent: int, block_shingles: int = SHINGLES_PER_BLOCK
) -> DataFrame:
    """Return edges connecting any two components that have a pair of sets with similarity >= ``threshold_percent``.

    ``sets`` must be materialized, with the columns ``node``, ``component`` and ``shingles``.
    """
    tiles = assign_tiles(sets, threshold_percent, block_shingles).groupBy(*TILE_KEY)
    return tiles.applyInArrow(_make_tile_linker(threshold_percent), EDGE_FIELDS)


def assign_tiles(
    sets: DataFrame, threshold_percent: int, block_shingles: int = SHINGLES_PER_BLOCK
) -> DataFrame:
    """Replicate each set once for every tile in which it is a row, a column or both.

    The largest component of each neighbourhood is excluded from the rows, because it needs no internal edges.
    """
    members = materialize(
        _assign_neighbourhoods(sets, threshold_percent, block_shingles),
        "neighbourhoods",
    )
    grid_shapes = summarize(
        summarize(members, ["neighbourhood", "component"], load="sum(load)"),
        ["neighbourhood"],
        largest="max(struct(load, component)).component",
        row_blocks=f"ceil((sum(load) - max(load)) / {block_shingles})",
        column_blocks=f"ceil(sum(load) / {block_shingles})",
    )
    block_assignments = extend(
        look_up(members, grid_shapes, ["neighbourhood"], "inner"),
        own_row="if(component = largest, NULL, pmod(xxhash64(node), row_blocks))",
        own_column="pmod(xxhash64(node), column_blocks)",
    )

    def build_tile_sql(row_block: str, column_block: str) -> str:
        return f"named_struct('row_block', {row_block}, 'column_block', {column_block})"

    column_tiles = f"transform(sequence(0, row_blocks - 1), block -> {build_tile_sql('block', 'own_column')})"
    row_tiles = f"transform(sequence(0, column_blocks - 1), block -> {build_tile_sql('own_row', 'block')})"
    tile_assignments = block_assignments.selectExpr(
        "*",
        f"inline(if(own_row IS NULL, {column_tiles}, array_union({column_tiles}, {row_tiles})))",
    )
    tile_assignments = project(
        tile_assignments,
        *TILE_KEY,
        "node",
        is_row="row_block <=> own_row",
        is_column="column_block = own_column",
    )
    return look_up(
        sets, materialize(tile_assignments, "tiles"), ["node"], "inner"
    ).drop("node")


def _assign_neighbourhoods(
    sets: DataFrame, threshold_percent: int, block_shingles: int = SHINGLES_PER_BLOCK
) -> DataFrame:
    """Return one row per ``node`` and ``neighbourhood``. Matching sets from different components share at least one.

    A neighbourhood consists of the sets that share a prefix key. In a large cluster of similar sets, many keys would
    repeat nearly the same comparisons, so keys with the same leader are merged whenever that shuffles fewer shingles.
    Merging is not transitive: every member shares a key with the leader itself.
    """
    candidate_keys = materialize(
        _find_candidate_prefix_keys(sets, threshold_percent), "live-keys"
    )
    cost_expr = f"sum(load) * ceil(sum(load) / {block_shingles}) * 1D"
    separate_costs = summarize(
        summarize(candidate_keys, ["leader", "key"], cost=cost_expr),
        ["leader"],
        apart="sum(cost)",
    )
    merged_costs = summarize(
        candidate_keys.select("leader", "node", "load").distinct(),
        ["leader"],
        together=cost_expr,
    )
    unmerged_leaders = (
        merged_costs.join(separate_costs, "leader")
        .filter("together > apart")
        .select("leader", "apart")
    )
    assignments = extend(
        look_up(candidate_keys, unmerged_leaders, ["leader"]),
        neighbourhood="if(apart IS NULL, leader, key)",
    )
    return assignments.select("neighbourhood", "node", "component", "load").distinct()


def _find_candidate_prefix_keys(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the prefix keys on which each ``node`` may match another component, with each key's ``leader`` node hash.

    Each set is ordered with the shingles unique to its component first, then the rest by ascending frequency. For a
    matching pair, enough of both sets must remain from the first shared shingle onwards to reach the threshold.
    """
    # Compute sizes before exploding; otherwise every exploded row would carry the full array.
    postings = project(
        extend(sets, size="size(shingles)"),
        "node",
        "component",
        "size",
        shingle="explode(shingles)",
    )
    shingle_stats = summarize(
        postings,
        ["shingle"],
        holders="count(*)",
        crossing="min(component) < max(component)",
    )
    cross_component_postings = look_up(
        postings,
        shingle_stats.filter("crossing").drop("crossing"),
        ["shingle"],
        "inner",
    )
    suffixes = summarize(
        cross_component_postings,
        ["node", "component", "size"],
        tail="collect_list(struct(holders, shingle))",
    )
    suffixes = extend(suffixes, length="size(tail)").filter(
        f"100L * length >= {threshold_percent}L * size"
    )
    prefix_expr = f"slice(sort_array(tail).shingle, 1, length - int(ceil({threshold_percent}L * size / 100)) + 1)"
    prefixes = project(
        suffixes.selectExpr("*", f"posexplode({prefix_expr}) AS (skipped, key)"),
        "node",
        "component",
        "key",
        load=f"bigint(size) + {SET_OVERHEAD}",
        # The smaller set of a pair must meet a stricter overlap bound.
        as_smaller=f"{100 + threshold_percent}L * (length - skipped) >= {2 * threshold_percent}L * size",
    )
    prefixes = materialize(prefixes, "prefixes")
    key_stats = summarize(
        prefixes,
        ["key"],
        live="min(component) < max(component) AND any(as_smaller)",
        leader="min(xxhash64(node))",
        holders="bit_xor(xxhash64(node))",
    )
    # Replace each key with a hash of its nodes to deduplicate keys that have identical posting lists.
    candidate_keys = look_up(prefixes, key_stats.filter("live"), ["key"], "inner")
    return project(
        candidate_keys, "node", "component", "load", "leader", key="holders"
    ).distinct()


def _make_tile_linker(threshold_percent: int) -> Callable[[pa.Table], pa.Table]:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        rows = tile.filter(tile["is_row"])
        columns = tile.filter(tile["is_column"])
        left = from_list_array(rows["shingles"])
        right = from_list_array(columns["shingles"])
        intersection_sizes = compute_intersection_sizes(left, right)
        union_sizes = (
            np.add.outer(np.diff(left[1]), np.diff(right[1])) - intersection_sizes
        )
        row_indices, column_indices = np.nonzero(
            100 * intersection_sizes >= threshold_percent * union_sizes
        )
        edges = contract_to_stars(
            rows["component"].to_numpy()[row_indices],
            columns["component"].to_numpy()[column_indices],
        )
        return pa.table(list(edges), ["node", "neighbor"])

    return find_tile_edges


def compute_intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets as a product of incidence matrices."""
    common_values = np.intersect1d(
        value_counts(left[0])[0], value_counts(right[0])[0], assume_unique=True
    )

    def iter_incidence_chunks(values: np.ndarray, offsets: np.ndarray):
        value_indices = find_sorted_indices(common_values, values)
        order = np.argsort(value_indices)[
            : np.count_nonzero(value_indices < len(common_values))
        ]
        set_indices = list_parent_indices(offsets)[order]
        value_indices = value_indices[order]
        for start in range(0, len(common_values), COLUMNS_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(value_indices, [start, start + COLUMNS_PER_PRODUCT])
            )
            matrix = np.zeros(
                (
                    len(offsets) - 1,
                    min(COLUMNS_PER_PRODUCT, len(common_values) - start),
                ),
                np.float32,
            )
            matrix[set_indices[chunk], value_indices[chunk] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(*left), iter_incidence_chunks(*right), strict=True
    ):
        intersection_sizes += (left_chunk @ right_chunk.T).astype(np.int64)
    return intersection_sizes
