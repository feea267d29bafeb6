import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywright.llm import code_tables, embeddings, queries
from tallywright.llm.batches import as_rows
from tallywright.llm.binary_codes import (
    Quantizer,
    squared_errors,
    standard_error,
    normalize_vectors,
)
from tallywright.llm.code_tables import assign_regions, plan_atlas
from tests.builders import make_df, column_values_sorted_by, values
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import reference_connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
# Small cells and blocks make a few thousand vectors require hash tables, as 100,000 vectors normally would.
SMALL_CELL_SEARCH = embeddings.Search(cell_rows=32, block_rows=128)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(noise - vectors * np.vecdot(noise, vectors)[:, None])
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_clustered_vectors(seed, dimensions=32):
    """Generate a dense cluster with similarities on both sides of the threshold, small clusters, duplicates and singletons."""
    rng = np.random.default_rng(seed)
    centers = normalize_vectors(rng.normal(size=(300, dimensions)))
    dense_cluster = make_vectors_at_cosine(rng, centers[[0] * 150], 0.968)
    return rng.permutation(
        np.vstack(
            [
                centers,
                dense_cluster,
                dense_cluster[:20],
                make_vectors_at_cosine(rng, centers[:60], 0.97),
            ]
        )
    )


def make_anisotropic_vectors(rng, count, mean_cosine, directions=1):
    """Generate unit vectors, each biased toward one of ``directions`` axes.

    ``mean_cosine`` is the mean cosine similarity between vectors that share an axis.
    """
    axes = np.eye(64)[rng.integers(directions, size=count)]
    return normalize_vectors(
        np.sqrt(mean_cosine) * axes
        + np.sqrt((1 - mean_cosine) / 64) * rng.normal(size=(count, 64))
    )


def write_and_read_vectors(spark, output_dir, vectors, id_column="vec_id"):
    table = pa.table(
        {id_column: np.arange(len(vectors)), "embedding": as_rows(vectors)}
    )
    pq.write_table(
        table,
        output_dir / f"{len(vectors)}.parquet",
        row_group_size=10_000,
        use_dictionary=False,
    )
    return spark.read.parquet(f"{output_dir}/{len(vectors)}.parquet")


def test_cosine_estimates_are_unbiased_with_calibrated_standard_errors():
    rng = np.random.default_rng(0)
    base_vector = normalize_vectors(np.eye(64)[:1] + 0.01)
    pair = np.vstack([base_vector, make_vectors_at_cosine(rng, base_vector, 0.95)])
    results = []
    for quantizer in map(Quantizer, range(300)):
        (left, _), (_, right) = quantizer.decode(*quantizer.encode(pair), 64)
        results.append(
            [
                left @ right,
                standard_error(squared_errors(left), squared_errors(right), 0.95, 64),
            ]
        )
    estimates, errors = np.transpose(results)
    assert estimates.mean() == pytest.approx(0.95, abs=0.005)
    assert estimates.std() == pytest.approx(errors.mean(), rel=0.15)


@pytest.mark.parametrize(
    "search", [embeddings.Search(), embeddings.Search(cell_rows=16, block_rows=25)]
)
def test_link_counts_and_components_match_brute_force(spark, search):
    vectors = make_clustered_vectors(1)
    adjacency = vectors @ vectors.T >= 0.95
    expected = list(
        zip(
            adjacency.sum(axis=1) - 1,
            reference_connected_components(len(vectors), np.argwhere(adjacency)),
            strict=True,
        )
    )
    scaled = vectors * 2.0 ** np.resize([0, 0, 3, -900, 900], len(vectors))[:, None]
    result_df = embeddings.find_near_duplicate_vectors(
        make_df(spark, EMBEDDING_SCHEMA, enumerate(scaled.tolist())).repartition(3),
        search,
    )
    assert (
        column_values_sorted_by(result_df, "vec_id", "(n_links, component_id)")
        == expected
    )


def test_high_recall_at_threshold_and_no_false_positives_below_it(spark):
    rng = np.random.default_rng(2)
    centers = normalize_vectors(rng.normal(size=(3000, 64)))
    neighbors = [
        make_vectors_at_cosine(rng, centers[:2000], 0.95 + 1e-9),
        make_vectors_at_cosine(rng, centers[2000:], 0.95 - 1e-9),
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        make_df(
            spark,
            EMBEDDING_SCHEMA,
            enumerate(np.vstack([centers, *neighbors]).tolist()),
        )
    )
    link_counts = column_values_sorted_by(result_df, "vec_id", "n_links")
    assert np.mean(link_counts[:2000]) >= 0.998 and not any(link_counts[2000:3000])


@pytest.mark.parametrize(("mean_cosine", "directions"), [(0.0, 1), (0.7, 1), (0.7, 5)])
def test_recall_at_threshold_for_anisotropic_vectors(
    spark, tmp_path, mean_cosine, directions
):
    rng = np.random.default_rng(4)
    centers = make_anisotropic_vectors(rng, 3000, mean_cosine, directions)
    vectors = np.vstack(
        [
            centers,
            make_vectors_at_cosine(
                rng, centers, 0.95 + np.resize([1e-9, 1e-9, -1e-9], (3000, 1))
            ),
        ]
    )
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result_df = embeddings.find_near_duplicate_vectors(
        write_and_read_vectors(spark, tmp_path, vectors), SMALL_CELL_SEARCH
    )
    link_counts = column_values_sorted_by(result_df, "vec_id", "n_links")
    assert (link_counts <= expected).all() and sum(
        link_counts
    ) >= 0.998 * expected.sum() > 3000


def test_tile_rows_per_vector_grow_sublinearly_for_anisotropic_vectors(spark, tmp_path):
    def rows_per_vector(count):
        nodes_df = write_and_read_vectors(
            spark,
            tmp_path,
            make_anisotropic_vectors(np.random.default_rng(5), count, 0.7).astype(
                np.float32
            ),
            "node",
        )
        return (
            embeddings.build_coded_tiles(
                nodes_df, embeddings.plan_index(nodes_df, SMALL_CELL_SEARCH)
            ).count()
            / count
        )

    small_input_ratio = rows_per_vector(5000)
    large_input_ratio = rows_per_vector(40_000)
    assert large_input_ratio < 8**0.5 * small_input_ratio


@pytest.mark.parametrize(
    ("mean_cosine", "directions", "power"),
    [(0.0, 1, 0.27), (0.7, 1, 0.53), (0.7, 12, 0.53)],
)
def test_planned_index_cost_per_vector_grows_sublinearly(
    mean_cosine, directions, power
):
    sample = make_anisotropic_vectors(
        np.random.default_rng(6), 4096, mean_cosine, directions
    )
    cost_at_million, cost_at_billion = (
        sum(
            region.cost
            for region in plan_atlas(sample, count, embeddings.Search()).regions
        )
        / count
        for count in (10**6, 10**9)
    )
    assert cost_at_million < 250 and cost_at_billion < 1000**power * cost_at_million


def test_similar_pairs_cooccur_in_exactly_one_of_their_primary_regions():
    rng = np.random.default_rng(7)
    vectors = normalize_vectors(rng.normal(size=(5000, 4)))
    centroids = rng.normal(size=(9, 4)) / 3
    (left_primary, left_membership), (right_primary, right_membership) = (
        assign_regions(side, centroids, embeddings.Search().reach)
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.95))
    )
    is_primary = np.equal.outer(left_primary, range(9)) | np.equal.outer(
        right_primary, range(9)
    )
    assert (
        (left_membership & right_membership & is_primary).sum(axis=1) == 1
    ).all() and (left_primary != right_primary).sum() > 500


def test_links_across_region_and_core_boundaries_are_counted_once(
    spark, tmp_path, monkeypatch
):
    def plan_three_regions(sample, *_):
        region = code_tables.Region(
            2, np.array([0.45, 0.8]), np.array([25, 15]), cost=0
        )
        return code_tables.RegionIndex(0.9 * sample[:3], [region] * 3)

    monkeypatch.setattr(embeddings, "plan_atlas", plan_three_regions)
    vectors = normalize_vectors(np.random.default_rng(8).normal(size=(1100, 4)))
    result_df = embeddings.find_near_duplicate_vectors(
        write_and_read_vectors(spark, tmp_path, vectors), SMALL_CELL_SEARCH
    )
    assert (
        column_values_sorted_by(result_df, "vec_id", "n_links")
        == ((vectors @ vectors.T >= 0.95).sum(axis=1) - 1).tolist()
    )


def test_link_counts_are_exact_for_large_clique_of_distinct_vectors(spark, tmp_path):
    rng = np.random.default_rng(9)
    vectors = np.vstack(
        [
            make_anisotropic_vectors(rng, 3000, 0.99),
            make_anisotropic_vectors(rng, 6000, 0),
        ]
    )
    result_df = embeddings.find_near_duplicate_vectors(
        write_and_read_vectors(spark, tmp_path, vectors)
    )
    expected = [(2999, 0)] * 3000 + [(0, vec_id) for vec_id in range(3000, 9000)]
    assert (
        column_values_sorted_by(result_df, "vec_id", "(n_links, component_id)")
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [2.0, 4.1]),
        (21, [1.0, 2.0, 0.0]),
        (23, [3.0]),
        (22, [1.0]),
    ]
    edge_case_df = with_conflicting_columns(
        make_df(spark, EMBEDDING_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]),
        "digest",
        "n_links",
        "node",
    )
    assert values(
        embeddings.find_near_duplicate_vectors(edge_case_df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True)] * 2,
        (21, 0, 21, True),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert embeddings.find_near_duplicate_vectors(edge_case_df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        *enumerate(make_clustered_vectors(3).tolist()),
        (9000, None),
        (9001, [0.0] * 32),
    ]
    data_dir = corpora.write_tables(
        tmp_path, embeddings=("vec_id long, embedding array<float>", rows)
    )
    expected = corpora.run_reference_sql("embedding_duplicates", data_dir, "embeddings")
    assert_same_rows(queries.embedding_duplicates(spark, data_dir), expected)
