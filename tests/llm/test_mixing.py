from random import Random

import pytest

from tallywright.llm import mixing, queries
from tallywright.operators.frames import summarize
from tests.builders import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)

DEFAULT_MIX_RULE = mixing.MixConfig()


def make_corpus(source_counts, sizes=(10,)):
    rng = Random(0)
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.choice(sizes), None, source)
        for doc_id, source in enumerate(sources)
    ]


def planned(documents_df, weights=None, config=DEFAULT_MIX_RULE):
    stats_df = mixing.compute_document_stats(documents_df, config)
    if weights is None:
        return stats_df, queries.build_mix_plan(stats_df)
    return stats_df, mixing.plan_mix(
        stats_df,
        make_df(documents_df.sparkSession, "source string, weight double", weights),
        config,
    )


def summarize_by_source(allocations_df):
    return summarize(
        allocations_df,
        ["source", "target"],
        taken="sum(taken)",
        largest="max(size)",
        most="max(copies)",
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # "Z" would get 5/15 of the 10,000-word budget but is capped at 300. That raises "a" from 1,333 to 1,940,
    # above its cap of 1,500. The remaining 8,200 words are split in the ratio 1:5:2.
    documents_df = make_documents_df(
        spark, make_corpus({"Z": 10, "a": 50, "b": 500, "é": 300, None: 140})
    )
    assert values(
        summarize_by_source(mixing.allocate_copies(*planned(documents_df))),
        "source",
        "target",
        "taken",
        "most",
    ) == [
        (None, 2050, 2050, 2),
        ("Z", 300, 300, 3),
        ("a", 1500, 1500, 3),
        ("b", 1025, 1020, 1),
        ("é", 5125, 5120, 2),
    ]


def test_samples_lowest_pareto_ranks_regardless_of_partitioning(spark):
    documents_df = make_documents_df(
        spark, make_corpus({"web": 2500, "books": 400}, sizes=range(1, 900))
    )
    weights = [("web", 7.0), ("books", 3.0)]
    allocations = mixing.allocate_copies(*planned(documents_df, weights)).collect()
    assert sorted(allocations) == sorted(
        mixing.allocate_copies(
            *planned(documents_df.repartition(11), weights)
        ).collect()
    )

    for source in ("web", "books"):
        source_rows = [row for row in allocations if row.source == source]
        full_copies, fraction = divmod(
            source_rows[0].target / source_rows[0].source_size, 1
        )
        mean_preference = (
            sum(row.size * row.preference for row in source_rows)
            / source_rows[0].source_size
        )

        def pareto_rank(row, fraction=fraction, mean_preference=mean_preference):
            u = (row.draw % 2**64) / 2**64
            p = fraction + fraction * (1 - fraction) * (
                row.preference - mean_preference
            )
            return u / (1 - u) / (p / (1 - p))

        queue, remaining, sampled_ids = (
            sorted(source_rows, key=pareto_rank),
            fraction * source_rows[0].source_size,
            set(),
        )
        while queue[0].size <= remaining:
            remaining -= queue[0].size
            sampled_ids.add(queue.pop(0).doc_id)
        closest = min(
            queue, key=lambda row, remaining=remaining: abs(row.size - remaining)
        )
        sampled_ids |= {closest.doc_id} if closest.size < 2 * remaining else set()
        assert all(
            row.copies == full_copies + (row.doc_id in sampled_ids)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=10
        )


def test_preferred_documents_have_expected_inclusion_probability(spark):
    config = mixing.MixConfig(budget=0.5, preference="doc_id % 2")
    allocations_df = mixing.allocate_copies(
        *planned(
            make_documents_df(spark, make_corpus({"web": 10_000})),
            [("web", 1.0)],
            config,
        )
    )
    rates = values(
        summarize(allocations_df, ["preference"], rate="avg(copies)"), "rate"
    )
    assert rates == pytest.approx([0.375, 0.625], abs=0.02) and sum(
        rates
    ) == pytest.approx(1)


def test_excludes_unweighted_sources_and_caps_weighted_sources(spark):
    documents_df = make_documents_df(
        spark, make_corpus({"web": 100, "books": 5, "code": 5})
    )
    allocations_df = mixing.allocate_copies(
        *planned(
            documents_df,
            [("books", 1.0), ("books", 2.0), ("code", None), ("absent", 9.0)],
        )
    )
    assert values(summarize_by_source(allocations_df), "source", "taken") == [
        ("books", 150),
        ("code", 0),
        ("web", 0),
    ]


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    edge_case_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + make_corpus({"news": 30})),
        "size",
        "document",
        "copies",
        "target",
    )
    stats_df, plan = planned(edge_case_df)
    allocations_df = mixing.allocate_copies(stats_df, plan)
    mixed_df = mixing.sample_mix(edge_case_df, plan, DEFAULT_MIX_RULE)
    assert (
        values(
            allocations_df.filter("source IS NULL"),
            "size",
            "source_size",
            "target",
            "taken",
        )
        == [(0, 0, 0, 0)] * 3
    )
    assert values(allocations_df.filter("source = 'web'"), "size") == [
        0,
        2,
        2,
        3,
        3,
        90_000,
    ]
    assert len(set(values(allocations_df.filter("doc_id = 9006"), "copies"))) == 1
    assert all(
        values(
            summarize_by_source(allocations_df), "abs(taken - target) <= largest / 2"
        )
    )
    assert mixed_df.columns == edge_case_df.columns and set(
        values(mixed_df, "size", "document")
    ) == {("mine", "mine")}
    assert values(mixed_df, "doc_id") == [
        doc_id
        for doc_id, copies in values(allocations_df, "doc_id", "copies")
        for _ in range(copies)
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.allocate_copies(*planned(make_documents_df(spark, []))).collect() == []
    )


def test_meets_targets_on_sample_data_without_python_udfs(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert all(
        values(
            summarize_by_source(mixed_df),
            "abs(taken - target) <= 0.05 * target AND most <= 3",
        )
    )
    assert sum(values(summarize_by_source(mixed_df), "target")) == pytest.approx(
        sum(values(mixed_df, "size"))
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
