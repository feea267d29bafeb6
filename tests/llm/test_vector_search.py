import numpy as np
import pytest

from tallywright.llm import queries, vector_search
from tallywright.llm.arrays import lengths_to_offsets
from tallywright.llm.kd_tree import HIGHEST, LOWEST, KdTree, Leaders, split_at_medians
from tests.builders import make_df, values
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import with_conflicting_columns

POINT_SCHEMA = "vec_id long, point array<long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
SMALL_LAYOUT = vector_search.IndexLayout(shard_rows=30, block_rows=8, leaf_rows=4)


def brute_force_top_k(rows, query_rows, k):
    def score(left, right):
        return min(
            max(sum(a * b for a, b in zip(left, right, strict=False)), LOWEST), HIGHEST
        )

    results = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-score(query, point), vec_id)
            for vec_id, point in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(results)


def build_kd_tree(points, leaf_rows):
    leaves = split_at_medians(points, leaf_rows)
    order = np.concatenate(leaves)
    return KdTree(order, points[order], lengths_to_offsets(list(map(len, leaves))))


def search_tree(tree, points, k, lower_bounds=None):
    lower_bounds = lower_bounds or (
        np.full(len(points), LOWEST),
        np.full(len(points), HIGHEST),
    )
    top_k = Leaders.above(*lower_bounds, k)
    tree.search(points, np.arange(len(points)), top_k)
    return top_k


@pytest.mark.parametrize("dimensions", [1, 3, 40])
@pytest.mark.parametrize("size", [2, 5000, 2**26, 2**31, 2**63 - 1])
def test_kd_tree_search_matches_brute_force(dimensions, size):
    points = np.random.default_rng(dimensions).integers(-size, size, (201, dimensions))
    points[:3], points[100:140] = 0, points[7]
    top_k = search_tree(build_kd_tree(points, 5), points[:25], 6)
    rows = list(enumerate(points.tolist()))
    indices = zip(*np.nonzero(top_k.found), strict=True)
    actual = [
        (row, col + 1, top_k.ids[row, col], top_k.scores[row, col])
        for row, col in indices
    ]
    assert actual == brute_force_top_k(rows, rows[:25], 6)


def test_bounding_boxes_prune_most_low_dimensional_points_and_score_bound_prunes_more():
    directions = np.random.default_rng(0).normal(size=(2, 20_000, 3))
    points, other_points = (
        1000 * directions / np.linalg.norm(directions, axis=2, keepdims=True)
    ).astype(int)
    unbounded_tree = build_kd_tree(points, 16)
    bounded_tree = build_kd_tree(points, 16)
    search_tree(unbounded_tree, points[:200], 20)
    prior_top_k = search_tree(
        build_kd_tree(np.tile(other_points, (5, 1)), 16), points[:200], 20
    )
    search_tree(
        bounded_tree,
        points[:200],
        20,
        (prior_top_k.scores[:, -1], prior_top_k.ids[:, -1]),
    )
    assert bounded_tree.scanned < unbounded_tree.scanned < 0.02 * 200 * 20_000


def test_search_is_exact_across_shards_blocks_and_waves_with_duplicate_vectors(spark):
    points = np.random.default_rng(1).integers(-3, 4, (600, 5))
    points[::3] = 3
    rows = list(zip(range(-300, 300), points.tolist(), strict=True))
    points_df = make_df(spark, POINT_SCHEMA, rows).repartition(3)
    index = vector_search.build_index(points_df, SMALL_LAYOUT)
    assert index.n_shards > vector_search.WAVE_GROWTH_FACTOR
    assert (
        max(
            values(
                index.leaves.selectExpr("shard", "explode(ids)")
                .groupBy("shard")
                .count(),
                "count",
            )
        )
        < 60
    )
    result_df = vector_search.search_top_k(
        index, points_df.filter("vec_id % 10 = 0"), 40
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_k(rows, rows[::10], 40)


def test_query_can_match_same_id_when_skip_own_id_is_false(spark):
    index = vector_search.build_index(
        make_df(spark, POINT_SCHEMA, [(1, [5]), (2, [3])])
    )
    result_df = vector_search.search_top_k(
        index, make_df(spark, POINT_SCHEMA, [(1, [2, 9])]), 1, skip_own_id=False
    )
    assert values(result_df, *RESULT_COLUMNS) == [(1, 1, 1, 10)]


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("inf"), 1.0]),
        (None, [1.0]),
    ]
    valid_rows = [
        (10, [0.5, -0.01]),
        (11, [1.0, 1.0, 7.0]),
        (11, [1.0, 1.0, 7.0]),
        (12, []),
        (13, [1e300]),
        (14, [-1e9]),
    ]
    quantized = [
        (10, [1, -1]),
        (11, [2, 2, 14]),
        (11, [2, 2, 14]),
        (12, []),
        (13, [HIGHEST]),
        (14, [-2 * 10**9]),
    ]
    input_df = with_conflicting_columns(
        make_df(
            spark, "vec_id long, embedding array<double>", invalid_rows + valid_rows
        ),
        "point",
        "score",
    )
    points_df = vector_search.quantize_vectors(input_df, 2)
    index = vector_search.build_index(points_df)
    assert values(
        vector_search.search_top_k(index, points_df, 20), *RESULT_COLUMNS
    ) == brute_force_top_k(quantized, quantized, 20)
    assert vector_search.search_top_k(index, points_df.limit(0), 20).collect() == []
    assert (
        vector_search.search_top_k(
            vector_search.build_index(points_df.limit(0)), points_df, 20
        ).collect()
        == []
    )


def test_nearest_vectors_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = corpora.run_reference_sql("nearest_vectors", sample_dir, "embeddings")
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
