"""Exact top-k search by integer inner product, with one KD-tree per shard.

The index partitions vectors into shards of bounded size regardless of their values, so duplicates do not cause skew,
and stores each shard's tree as one row per leaf. A search visits the shards in geometrically growing waves, with each
query starting at a hash-assigned shard. A query's kth best score becomes its threshold for the next wave, which prunes
the trees and filters out most candidates. Each task holds one shard and one bounded block of queries.

Pruning works best in low dimensions. On uniformly distributed high-dimensional vectors, any exact search has to score
nearly every pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywright.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from tallywright.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    from_list_array,
    make_record_batch,
)
from tallywright.llm.kd_tree import HIGHEST, LOWEST, KdTree, Leaders, split_at_medians
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize_with_cleanup, materialize

LEAF_SCHEMA = "shard int, leaf long, ids array<long>, value_type string, points binary"
MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"
MIN_SHARD_ROWS = 4096
WAVE_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class IndexLayout:
    """Target row counts. Shards and query blocks get fewer rows if they would exceed ``max_values`` values."""

    shard_rows: int = 32_768
    block_rows: int = 16_384
    leaf_rows: int = 256
    max_values: int = 4 << 20

    def fitting(self, target_rows: int, n_dims: int) -> int:
        return max(min(target_rows, self.max_values // max(n_dims, 1)), 1)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index. ``leaves`` is a materialized table with the trees of shards ``0 .. n_shards - 1``."""

    leaves: DataFrame
    n_shards: int
    layout: IndexLayout


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``point``: ``floor(scale * x)`` for each ``embedding`` component, clamped to 64 bits.

    Vectors that are null or have a null or non-finite component are dropped. Other columns are ignored.
    """
    typed_df = project(vectors, "vec_id", embedding="cast(embedding AS array<double>)")
    finite_df = typed_df.filter(
        "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    )
    return project(
        finite_df, "vec_id", point=f"transform(embedding, x -> floor({scale}D * x))"
    )


def build_index(points: DataFrame, layout: IndexLayout = IndexLayout()) -> VectorIndex:
    """Index every (``vec_id``, ``point``) row that contains no nulls. Duplicate rows are all indexed."""
    valid_df = _filter_valid_points(points)
    n_rows, n_dims = _get_shape(valid_df)
    parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_SHARD_ROWS
    )
    n_shards = max(
        math.ceil(n_rows / layout.fitting(layout.shard_rows, n_dims)), parallelism, 1
    )
    schema = ddl_to_arrow_schema(LEAF_SCHEMA)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        matrix = _as_matrix(shard["point"])
        matrix = matrix.astype(np.min_scalar_type(min(matrix.min(), ~matrix.max(), -1)))
        leaves = split_at_medians(matrix, layout.leaf_rows)
        ids = to_list_array(
            shard["vec_id"].to_numpy()[np.concatenate(leaves)],
            lengths_to_offsets(list(map(len, leaves))),
        )
        shard_ids = [shard["shard"][0].as_py()] * len(leaves)
        value_types = [matrix.dtype.str] * len(leaves)
        columns = [
            shard_ids,
            np.arange(len(leaves)),
            ids,
            value_types,
            [matrix[leaf].tobytes() for leaf in leaves],
        ]
        return pa.table(make_record_batch(columns, schema))

    def build_trees() -> DataFrame:
        sharded_df = extend(
            valid_df,
            shard=f"int(pmod(xxhash64(monotonically_increasing_id()), {n_shards}))",
        )
        # Materialize before the shuffle, because a retried task may generate different row IDs.
        partitioned_df = materialize(sharded_df, "points").repartitionById(
            n_shards, "shard"
        )
        return partitioned_df.groupBy("shard").applyInArrow(
            build_shard_tree, LEAF_SCHEMA
        )

    return VectorIndex(
        materialize_with_cleanup(points.sparkSession, "kd-trees", build_trees),
        n_shards,
        layout,
    )


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` matches with the highest inner product for each query (``vec_id``, ``point``).

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ID. With
    ``skip_own_id``, rows with the query's ID are excluded. Each duplicate candidate takes its own rank, and each
    duplicate query gets its own result list. Queries containing nulls and searches of an empty index return no
    matches. The shorter of two vectors is zero-padded, and scores are clamped to the 64-bit range.
    """

    def run_search() -> DataFrame:
        queries_df = materialize(
            extend(
                _filter_valid_points(queries), query="monotonically_increasing_id()"
            ),
            "queries",
        )
        n_rows, n_dims = _get_shape(queries_df)
        total_blocks = n_rows / index.layout.fitting(index.layout.block_rows, n_dims)
        top_k_df = _rank_top_k(
            queries.sparkSession.createDataFrame([], MATCH_SCHEMA).limit(0), k
        )
        n_searched = 0
        while n_searched < index.n_shards:
            top_k_df = materialize(top_k_df, "leaders") if n_searched else top_k_df
            wave = range(
                n_searched, min(max(n_searched * WAVE_GROWTH_FACTOR, 1), index.n_shards)
            )
            thresholds_df = project(
                top_k_df.filter(f"rank = {k}"),
                "query",
                floor_score="score",
                floor_id="vec_id",
            )
            n_blocks = max(math.ceil(total_blocks * len(wave) / index.n_shards), 1)
            matches_df = _search_wave(
                index,
                look_up(queries_df, thresholds_df, ["query"]),
                wave,
                n_blocks,
                k,
                skip_own_id,
            )
            top_k_df = _rank_top_k(stack([top_k_df.drop("rank"), matches_df]), k)
            n_searched = wave.stop
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    return materialize_with_cleanup(queries.sparkSession, "top-k", run_search)


def _filter_valid_points(points: DataFrame) -> DataFrame:
    typed_df = project(
        points, vec_id="bigint(vec_id)", point="cast(point AS array<long>)"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(point, x -> x IS NOT NULL)")


def _get_shape(points: DataFrame) -> tuple[int, int]:
    return summarize(
        points, rows="count(*)", dimensions="coalesce(max(size(point)), 0)"
    ).first()


def _as_matrix(points: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Zero-pad or truncate points into a matrix with ``width`` columns, by default the longest point's length.

    Truncation does not affect scores, since the dropped components would only be multiplied by zero padding.
    """
    values, offsets = from_list_array(points)
    lengths = np.diff(offsets)
    width = width or max(lengths.max(), 1)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width), np.int64)
    col_indices = concat_ranges(0, lengths)
    in_bounds = col_indices < width
    matrix[list_parent_indices(offsets)[in_bounds], col_indices[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_df = extend(
        matches_df,
        rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)",
    )
    return ranked_df.filter(f"rank <= {k}")


def _search_wave(
    index: VectorIndex,
    queries_df: DataFrame,
    wave: range,
    n_blocks: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Return matches that beat each query's threshold in the shards at offsets ``wave`` from its starting shard."""
    schema = ddl_to_arrow_schema(MATCH_SCHEMA)

    def search_block(leaves: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(leaves) and len(block)):
            return schema.empty_table()
        leaves = leaves.sort_by("leaf")
        ids, offsets = from_list_array(leaves["ids"])
        points = np.frombuffer(
            b"".join(leaves["points"].to_pylist()), leaves["value_type"][0].as_py()
        )
        tree = KdTree(ids, points.reshape(len(ids), -1), offsets)
        query_ids = block["vec_id"].to_numpy()
        thresholds = (
            block["floor_score"].fill_null(LOWEST).to_numpy(),
            block["floor_id"].fill_null(HIGHEST).to_numpy(),
        )
        top_k = Leaders.above(*thresholds, k)
        tree.search(
            _as_matrix(block["point"], tree.points.shape[1]),
            query_ids if skip_own_id else None,
            top_k,
        )
        rows, slots = np.nonzero(top_k.found)
        columns = [
            block["query"].to_numpy()[rows],
            query_ids[rows],
            top_k.ids[rows, slots],
            top_k.scores[rows, slots],
        ]
        return pa.table(make_record_batch(columns, schema))

    exploded_df = extend(
        queries_df, step=f"explode(sequence({wave.start}L, {wave.stop - 1}L))"
    )
    start_shard_expr = f"pmod(xxhash64(query), {index.n_shards})"
    shard_expr = f"int(({start_shard_expr} + step) % {index.n_shards})"
    block_expr = f"pmod(xxhash64(query, 1), {n_blocks})"
    all_blocks_expr = f"explode(sequence(0L, {n_blocks - 1}L))"
    cogroup_inputs = extend(index.leaves, block=all_blocks_expr), extend(
        exploded_df, shard=shard_expr, block=block_expr
    )
    # Groups are small but compute-heavy. Hash partitioning would give some tasks several shards, and adaptive query
    # execution would coalesce the rest.
    leaf_groups, query_groups = (
        df.repartitionById(index.n_shards, "shard").groupBy("shard", "block")
        for df in cogroup_inputs
    )
    return leaf_groups.cogroup(query_groups).applyInArrow(search_block, MATCH_SCHEMA)
