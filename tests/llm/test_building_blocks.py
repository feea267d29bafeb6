from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywright.llm import graphs
from tallywright.llm.arrays import (
    lengths_to_offsets,
    unique_per_list,
    contract_to_stars,
    sum_lists,
)
from tallywright.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    add_text_features,
    limit_arrow_batch_size,
)
from tallywright.llm.boosting import fit_trees
from tallywright.llm.text import CodePointBatch
from tallywright.llm.training import clean_binary_labels, take_bounded_sample
from tests.builders import make_df, values
from tests.llm.corpora import reference_connected_components

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 5), max_size=6), min_size=1, max_size=6))
def test_list_operations_match_pure_python_including_empty_lists(lists):
    flat_values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets([len(items) for items in lists])
    assert sum_lists(flat_values, offsets).tolist() == [sum(items) for items in lists]
    distinct, distinct_offsets, counts = unique_per_list(flat_values, offsets)
    assert [part.tolist() for part in np.split(distinct, distinct_offsets[1:-1])] == [
        sorted(set(items)) for items in lists
    ]
    assert counts.tolist() == [
        items.count(value) for items in lists for value in sorted(set(items))
    ]


@hypothesis_settings
@given(st.lists(st.text("ab é😀\0\n", max_size=12), min_size=1, max_size=4))
def test_word_hashes_match_iff_words_are_equal(texts):
    code_points = CodePointBatch(texts)
    spans = code_points.runs(~code_points.map(str.isspace))
    words = [word for text in texts for word in text.split()]
    hashes = spans.hashes(code_points.codes).tolist()
    assert spans.per_text.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    leaves, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root
        for node, root in enumerate(reference_connected_components(20, edges))
        if node != root
    }
    assert dict(zip(leaves, roots, strict=True)) == expected


def test_connected_components_merge_across_tasks(spark):
    chain = Random(1).sample(range(200), 200)
    edges_df = make_df(
        spark, graphs.EDGE_FIELDS, [*zip(chain, chain[1:], strict=False), (500, 500)]
    ).repartition(4)
    assert dict(
        graphs.components(edges_df, edges_per_task=50).collect()
    ) == dict.fromkeys(range(1, 200), 0)


def test_table_over_row_limit_is_not_broadcast(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graphs, "MAX_BROADCAST_ROWS", 3)
    for num_rows in (3, 4):
        joined_df = graphs.join_materialized(
            spark.range(9), spark.range(num_rows), ["id"], "anti"
        )
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == (num_rows == 3)
        assert values(joined_df, "id") == list(range(num_rows, 9))


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert values(
        add_text_features(invalid_df, "text", "read string", lambda texts: [texts]),
        "read",
    ) == ["a\ufffdb"]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 100, 'rare', 'common') AS kind")
    sample = values(take_bounded_sample(df, 120, "kind"), "kind", "id")
    assert sample == values(
        take_bounded_sample(df.repartition(7), 120, "kind"), "kind", "id"
    )
    assert (
        100 <= len(sample) <= 120
        and 45 <= sum(kind == "rare" for kind, _ in sample) <= 75
    )


def test_invalid_labels_are_dropped_and_conflicts_resolve_to_positive(spark):
    labels_df = make_df(
        spark,
        "doc_id long, label int",
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0)],
    )
    assert values(clean_binary_labels(labels_df), "doc_id", "label") == [(1, 1), (4, 0)]


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_trees(features[:2000], labels[:2000], trees=40, depth=3, rate=0.3)
    assert np.mean((model.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_SETTING, "32m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session)
    assert [
        session.conf.get(BATCH_SETTING) for session in (default_session, tuned_session)
    ] == [BATCH_BYTES, "32m"]
