from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tallywright.llm import minhash, queries, set_links
from tallywright.llm.arrays import lengths_to_offsets
from tests.builders import make_df, column_values_sorted_by, values
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    prose,
    reference_connected_components,
    texts,
    with_conflicting_columns,
)

SHINGLE_SET_SCHEMA = "node long, component long, shingles array<long>"


def make_shingle_set(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_edges(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def make_numbered_text(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(0)
    original = prose(rng, 150)
    shared_passage = prose(rng, 100)
    corpus = [mutate_text(rng, original, rng.randint(1, 5)) for _ in range(120)]
    corpus += [f"{shared_passage} {prose(rng, rng.randint(8, 60))}" for _ in range(120)]
    corpus += [make_numbered_text(8 * step, 100) for step in range(40)]
    corpus += [
        mutate_text(rng, text, n)
        for text in (prose(rng, 80) for _ in range(30))
        for n in (0, 2, 3)
    ]
    corpus += [prose(rng, rng.randint(1, 200)) for _ in range(60)] * 2
    rng.shuffle(corpus)
    shingle_sets = [make_shingle_set(text) for text in corpus]
    expected = list(
        zip(
            map(len, shingle_sets),
            reference_connected_components(
                len(shingle_sets), brute_force_edges(shingle_sets)
            ),
            strict=True,
        )
    )
    groups_df = minhash.find_near_duplicate_groups(texts(spark, corpus))
    assert (
        column_values_sorted_by(groups_df, "doc_id", "(n_shingles, component_id)")
        == expected
    )


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    corpus = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 79),
        make_numbered_text(500, 104),
        make_numbered_text(500, 78),
    ]
    corpus += ["Short É", "short\t\x0b É\n", "short é", "short\xa0É"]
    groups_df = minhash.find_near_duplicate_groups(texts(spark, corpus))
    assert column_values_sorted_by(groups_df, "doc_id", "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_lsh_collision_rate_matches_theoretical_probability():
    config = minhash.MinHashConfig(halves=4)
    trials = 3000
    unions = np.random.default_rng(0).integers(0, 2**64, (trials, 40), np.uint64)
    sides = (unions[:, 5:], unions[:, :-5])
    offsets = lengths_to_offsets([35] * trials)
    left_keys, right_keys = (
        minhash.compute_half_keys(side.ravel(), offsets, config) for side in sides
    )
    collided = (left_keys == right_keys).reshape(trials, 2, -1).any(axis=2).all(axis=1)
    assert 1 - collided.mean() == pytest.approx(config.miss_probability, abs=0.025)
    assert minhash.MinHashConfig().miss_probability < 4e-5


def test_tiling_a_neighbourhood_preserves_connected_components(spark):
    rng = Random(1)
    shingle_sets = [set(rng.sample(range(55), rng.randint(38, 47))) for _ in range(70)]
    sets_df = make_df(
        spark,
        SHINGLE_SET_SCHEMA,
        [(node, node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)],
    )
    edges = set_links.find_cross_component_edges(
        sets_df, 75, block_shingles=6000
    ).collect()
    expected = reference_connected_components(70, brute_force_edges(shingle_sets))
    assert (
        reference_connected_components(70, edges) == expected
        and 1 < len(set(expected)) < 70
    )


def test_handles_one_sided_tiles_when_sets_exceed_block_size(spark):
    sets_df = make_df(
        spark,
        SHINGLE_SET_SCHEMA,
        [(node, node, list(range(100 * node, 100 * node + 1000))) for node in range(3)],
    )
    assert reference_connected_components(
        3,
        set_links.find_cross_component_edges(sets_df, 75, block_shingles=500).collect(),
    ) == [0, 0, 0]


def test_sets_sharing_only_a_passage_are_not_compared(spark):
    rows = [
        (node, node, [*range(80), *range(1000 + 20 * node, 1020 + 20 * node)])
        for node in range(300)
    ]
    assert set_links._assign_neighbourhoods(
        make_df(spark, SHINGLE_SET_SCHEMA, rows), 75
    ).isEmpty()


def make_overlapping_chunks(spark, count):
    """Build shingle sets for 200-word chunks at stride 50. Each overlaps six others, below the similarity threshold."""
    shingles_expr = "sequence(50 * id, 50 * id + 195) AS shingles"
    return spark.range(count).selectExpr("id AS node", "id AS component", shingles_expr)


def test_compared_rows_scale_linearly_with_overlapping_chunks(spark):
    small_count, large_count = (
        set_links.assign_tiles(make_overlapping_chunks(spark, count), 75).count()
        for count in (2500, 10_000)
    )
    assert (
        large_count == pytest.approx(4 * small_count, rel=0.05)
        and large_count < 3 * 10_000
    )


def test_clusters_sharing_only_a_hub_node_are_not_cross_compared(spark):
    hub = spark.range(121).orderBy(xxhash64("id")).first().id
    other_nodes = [node for node in range(121) if node != hub]
    rows = [(node, node, [i % 4, *range(10, 20)]) for i, node in enumerate(other_nodes)]
    sets_df = make_df(
        spark, SHINGLE_SET_SCHEMA, [*rows, (hub, hub, [*range(4), *range(10, 20)])]
    )
    sizes_df = (
        set_links._assign_neighbourhoods(sets_df, 75, 2000)
        .groupBy("neighbourhood")
        .count()
    )
    assert sum(size**2 for size in values(sizes_df, "count")) <= 4 * 31**2 + 120**2
    assert set(
        reference_connected_components(
            121, set_links.find_cross_component_edges(sets_df, 75, 2000).collect()
        )
    ) == {0}


def test_compares_10mb_texts_without_truncation(spark):
    corpus = [
        make_numbered_text(0, 1_300_000),
        make_numbered_text(100_000, 1_300_000),
        make_numbered_text(0, 9),
    ]
    groups_df = minhash.find_near_duplicate_groups(texts(spark, corpus))
    assert values(groups_df, "doc_id", "n_shingles", "component_id") == [
        (0, 1_299_996, 0),
        (1, 1_299_996, 0),
        (2, 5, 2),
    ]


def test_handles_edge_case_rows(spark):
    duplicate_id_rows = [
        (5, make_numbered_text(0, 50), None, None),
        (5, make_numbered_text(100, 60), None, None),
        (3, make_numbered_text(1, 50), None, None),
    ]
    null_id_duplicate = (None, "Tarlok  dunka", None, None)
    edge_case_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, *duplicate_id_rows, null_id_duplicate]
        ),
        "kept",
        "text_hash",
        "document",
    )
    assert values(
        minhash.find_near_duplicate_groups(edge_case_df),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (None, 0, None, True),
        (None, 1, None, True),
        (None, 1, 9006, False),
        (3, 46, 3, True),
        (5, 46, 3, False),
        (5, 56, 5, True),
        *((doc_id, 0, doc_id, True) for doc_id in (9001, 9002, 9003)),
        (9004, 1, 9004, True),
        (9005, 3, 9005, True),
        *[(9006, 1, 9006, True)] * 2,
    ]
    deduplicated_df = minhash.drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert values(deduplicated_df, "doc_id") == [None, None, 3, 5, *range(9001, 9007)]


def test_empty_input_returns_no_groups(spark):
    assert (
        minhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = corpora.run_reference_sql("near_duplicates", sample_dir, "documents")
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
