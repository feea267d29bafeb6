from collections import Counter
from itertools import pairwise
from math import fsum, log
from random import Random

import pytest

from tallywright.llm import queries
from tallywright.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tests.builders import make_df, column_values_sorted_by, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    prose,
    texts,
    with_conflicting_columns,
    words,
)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", enumerate(items))


def brute_force_matches(corpus, items, threshold):
    """Return the maximum similarity of each matching (document, item) pair by testing every item at every offset."""
    bigrams_by_item = [list(pairwise(item.split())) for item in items]
    item_frequency = Counter(
        bigram for bigrams in bigrams_by_item for bigram in set(bigrams)
    )
    max_idf = log(len(items) + 1)

    def weighted_jaccard(item_bigrams, window):
        shared_weight, item_weight = (
            fsum(max_idf - log(item_frequency[bigram]) for bigram in bigrams)
            for bigrams in (item_bigrams & window, item_bigrams)
        )
        return round(
            shared_weight / (item_weight + max_idf * len(window - item_bigrams)), 12
        )

    max_similarities = {}
    for doc_id, text in enumerate(corpus):
        doc_bigrams = list(pairwise(text.split()))
        for item_id, item_bigrams in enumerate(bigrams_by_item):
            if set(item_bigrams) & set(doc_bigrams):
                windows = (
                    doc_bigrams[max(end - len(item_bigrams), 0) : end]
                    for end in range(1, len(doc_bigrams) + len(item_bigrams))
                )
                max_similarities[doc_id, item_id] = max(
                    weighted_jaccard(set(item_bigrams), set(window))
                    for window in windows
                )
    return {key: value for key, value in max_similarities.items() if value >= threshold}


def assert_matches_equal_brute_force(spark, corpus, items, config):
    matches = find_benchmark_matches(
        texts(spark, corpus), make_benchmark_df(spark, items), config
    ).collect()
    expected = brute_force_matches(corpus, items, config.threshold)
    assert min(expected.values()) < config.threshold + 0.02
    assert len(matches) == len(expected)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(block_shingles=400), MatchConfig(hits_per_step=1)],
)
def test_finds_items_regardless_of_length_offset_and_case(spark, matching):
    rng = Random(0)
    items = [
        prose(rng, length, "south") for length in (2, 3, 9, 14, 23, 37, 59, 140, 600)
    ]
    insertions = [
        (item_id, " ".join(["ka"] * offset))
        for item_id in range(len(items))
        for offset in range(12)
    ]
    corpus = [
        f"{prefix} ({items[item_id].upper().replace('.', ' -')}) {prose(rng, 30)}"
        for item_id, prefix in insertions
    ]
    clean_texts = [prose(rng, 400, "south") for _ in range(50)] + [
        items[6][:100],
        " ".join(items[6].split()[::-1]),
    ]
    matches_df = find_benchmark_matches(
        texts(spark, corpus + clean_texts), make_benchmark_df(spark, items), matching
    )
    expected = [
        (doc_id, item_id, len(prefix) + 2, 1)
        for doc_id, (item_id, prefix) in enumerate(insertions)
    ]
    assert values(matches_df, "doc_id", "item_id", "start", "similarity") == expected


def test_finds_lightly_edited_items_with_exact_weighted_similarity(spark):
    rng = Random(1)
    items = [
        " ".join(f"w{item_id}x{position}" for position in range(40))
        for item_id in range(100)
    ]
    corpus = [
        f"{prose(rng, 50)} {mutate_text(rng, item, 2)} {prose(rng, 50)}"
        for item in items
    ]
    matches = values(
        find_benchmark_matches(texts(spark, corpus), make_benchmark_df(spark, items)),
        "doc_id",
        "item_id",
        "similarity",
    )
    assert len(matches) == 100
    for doc_id, item_id, similarity in matches:
        item_words = items[item_id].split()
        doc_words = corpus[doc_id].split()
        n_shared_bigrams = len(
            set(zip(item_words, item_words[1:], strict=False))
            & set(zip(doc_words, doc_words[1:], strict=False))
        )
        assert doc_id == item_id and similarity == pytest.approx(
            n_shared_bigrams / (78 - n_shared_bigrams)
        )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(threshold=0.3),
        MatchConfig(threshold=0.8, block_shingles=200),
    ],
)
def test_finds_all_edited_passages_at_or_above_threshold(spark, matching):
    # The items and their mutated copies are synthetic test data.
    rng, corpus = Random(3), []
    items = [
        " ".join(words(rng, length, "south")) for length in (5, 10, 20, 30, 40, 60, 90)
    ]
    for item in items * 60:
        mutated_words = mutate_text(
            rng, item, rng.randint(0, len(item.split()) // 5)
        ).split()
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(mutated_words))
            mutated_words[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 1)
            )
        prefix, suffix = (
            words(rng, rng.choice([0, rng.randint(1, 25)])) for _ in range(2)
        )
        corpus.append(" ".join(prefix + mutated_words + suffix))
    assert_matches_equal_brute_force(spark, corpus, items, matching)


def test_matches_brute_force_with_repeated_and_shared_bigrams(spark):
    rng = Random(4)
    items = [" ".join(rng.choices("abcdef", k=rng.randint(2, 25))) for _ in range(15)]
    corpus = [" ".join(rng.choices("abcdefg", k=rng.randint(0, 80))) for _ in range(80)]
    assert_matches_equal_brute_force(spark, corpus, items, MatchConfig())


def test_template_shared_by_all_items_is_downweighted(spark):
    template = " ".join(f"t{position}" for position in range(31))
    items = [
        f"{template} a{item_id} b{item_id} c{item_id} d{item_id} e{item_id}"
        for item_id in range(20)
    ]
    documents_df = texts(spark, [f"q r s t u {template} v w x y z"])
    assert find_benchmark_matches(
        documents_df, make_benchmark_df(spark, items)
    ).isEmpty()
    low_threshold_matches_df = find_benchmark_matches(
        documents_df, make_benchmark_df(spark, items), MatchConfig(threshold=0.01)
    )
    shared_weight = 30 * log(21 / 20)
    assert values(low_threshold_matches_df, "similarity") == pytest.approx(
        [shared_weight / (shared_weight + 10 * log(21))] * 20
    )


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    item = prose(Random(2), 20, "east")
    contaminated_rows = [
        (9004, item, None, None),
        (None, item, None, None),
        *[(1, LONG_TEXT + item, None, None)] * 2,
    ]
    edge_case_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + contaminated_rows),
        "document",
        "text_hash",
        "similarity",
    )
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [(7, item), (7, item), (None, item), (8, None), (9, "tarlok")],
    )
    matches_df = find_benchmark_matches(
        edge_case_df, with_conflicting_columns(benchmark_df, "item", "shingles")
    )
    report_df = build_contamination_report(edge_case_df, matches_df)
    assert values(report_df.filter("contaminated"), "doc_id", "items") == [
        (None, "7"),
        (1, "7"),
        (1, "7"),
        (9004, "7"),
    ]
    assert values(report_df.filter("NOT contaminated"), "similarity", "items") == [
        (0, "")
    ] * len(EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(edge_case_df, matches_df)
    assert clean_df.columns == edge_case_df.columns and values(
        clean_df, "text"
    ) == values(make_documents_df(spark, EDGE_CASE_DOCUMENTS), "text")
    assert (
        find_benchmark_matches(edge_case_df.limit(0), benchmark_df).isEmpty()
        and find_benchmark_matches(edge_case_df, benchmark_df.limit(0)).isEmpty()
    )


def test_finds_item_at_end_of_10mb_text(spark):
    item = prose(Random(5), 20, "east")
    matches_df = find_benchmark_matches(
        texts(spark, [LONG_TEXT * 15 + item]), make_benchmark_df(spark, [item])
    )
    assert values(matches_df, "start", "similarity") == [(15 * len(LONG_TEXT), 1)]


def test_contamination_flags_match_bigram_overlap_on_sample_data(spark, sample_dir):
    def read_bigram_sets(table_name):
        tokenized_texts = [
            text.split()
            for _, text, *_ in sorted(
                queries.read_table(spark, sample_dir, table_name).collect()
            )
        ]
        return [
            set(zip(tokens, tokens[1:], strict=False)) for tokens in tokenized_texts
        ]

    bigrams_by_item = read_bigram_sets("benchmark")
    expected = [
        any(
            len(item_bigrams & doc_bigrams) > 0.7 * len(item_bigrams)
            for item_bigrams in bigrams_by_item
        )
        for doc_bigrams in read_bigram_sets("documents")
    ]
    assert (
        column_values_sorted_by(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(expected)
