"""Tests for the toxicity and quality classifiers. The generated toxic and junk texts are synthetic test data."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tallywright.llm import quality, queries, toxicity
from tallywright.llm.boosting import fit_trees
from tests.builders import make_df, column_values_sorted_by, values
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    texts,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
EMPTY_LEXICON = toxicity.Lexicon(np.empty(0, np.int64), np.empty(0))


def make_toxic_text(rng, suffixes):
    words = prose(rng, 80).split()
    for position in rng.sample(range(80), 4):
        words[position] = "grubz" + rng.choice(suffixes)
    return " ".join(words)


def make_junk_text(rng):
    words = prose(rng, 80).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)]
    )


def toxicity_scores(rows, labels):
    return toxicity.score_toxicity(rows, toxicity.fit_toxicity_model(rows, labels))


def quality_scores(rows, labels):
    stats_df = quality.with_statistics(rows)
    return quality.score_quality(stats_df, quality.fit_quality_model(stats_df, labels))


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 15, 80).astype(float)
    labels = rng.random(80) < scores / 15
    levels = np.unique(scores)

    def mean_label(low, high):
        return labels[(low <= scores) & (scores <= high)].mean()

    expected = [
        max(
            min(mean_label(a, b) for b in levels[levels >= x])
            for a in levels[levels <= x]
        )
        for x in levels
    ]
    assert np.allclose(
        np.interp(levels, *toxicity.fit_isotonic_regression(scores, labels)), expected
    )


def test_features_detect_obfuscation_and_do_not_leak_across_texts():
    sentences = [
        "you are an 1d10t",
        "an idiot lost the key and I told you",
        "idiot",
        "a $tupid, d.o.l.t, stuuupid",
    ]
    features = toxicity.extract_text_features(sentences, EMPTY_LEXICON)
    assert np.array_equal(
        features,
        np.vstack(
            [
                toxicity.extract_text_features([text], EMPTY_LEXICON)
                for text in sentences
            ]
        ),
    )
    insults, max_proximity, leetspeak, dotted, elongated = features[
        :, [3, 8, 13, 14, 15]
    ].T
    assert (insults > 0).all() and max_proximity.tolist() == [1 / 3, 0, 0, 0]
    assert [
        np.flatnonzero(rate).tolist() for rate in (leetspeak, dotted, elongated)
    ] == [[0, 3], [3], [3]]


def test_learned_stem_generalizes_to_unseen_words(spark):
    rng = Random(0)
    corpus = [
        make_toxic_text(rng, "abcdefgh") if doc_id % 5 == 0 else prose(rng, 80)
        for doc_id in range(300)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    model = toxicity.fit_toxicity_model(
        texts(spark, corpus), labels_df, sample_rows=250
    )
    scored_df = toxicity.score_toxicity(
        texts(spark, [make_toxic_text(rng, "xyz"), prose(rng, 80)]), model
    )
    assert column_values_sorted_by(scored_df, "doc_id", "score") == pytest.approx(
        [1, 0], abs=0.1
    )


def reference_toxicity_features(text, weights):
    """Compute the toxicity features of one text in pure Python.

    Keys of ``weights`` are whole words, or stems marked with a trailing hyphen.
    """
    is_leetspeak = [
        a in toxicity.LEETSPEAK_MAP and b.isalpha()
        for a, b in zip(text, f"{text[1:]} ", strict=False)
    ]
    normalized = "".join(
        toxicity.LEETSPEAK_MAP.get(char, char).lower() for char in text
    )
    words = "".join(
        normalized[n] if char.isalnum() or is_leetspeak[n] else " "
        for n, char in enumerate(text)
    ).split()
    stems = [
        [word, *(f"{word[:size]}-" for size in range(4, 8) if size <= len(word))]
        for word in words
    ]
    word_weights = [max(weights.get(term, 0) for term in terms) for terms in stems]
    is_high_weight = [weight >= math.log(30) for weight in word_weights]
    is_insult = [word in toxicity.INSULTS.split() for word in words]
    is_second_person = [
        word in toxicity.SECOND_PERSON_PRONOUNS.split() for word in words
    ]
    hits = list(map(max, is_high_weight, is_insult))
    pronoun_distances = [
        [abs(n - m) for m in range(len(words)) if is_second_person[m] and hits[n]]
        for n in range(len(words))
    ]
    proximity = [
        1 / max(min(distances), 1) if distances and min(distances) <= 4 else 0
        for distances in pronoun_distances
    ]

    def density(word_values):
        return sum(word_values) / (len(words) + 5)

    def match_rate(pattern, string=text):
        return len(re.findall(f"(?={pattern})", string)) / (len(text) + 1)

    is_elongated = [
        text[n].isalpha() and normalized[n - 2 : n] == 2 * normalized[n]
        for n in range(2, len(text))
    ]
    return [
        *map(
            density,
            (word_weights, map(bool, word_weights), is_high_weight, is_insult, hits),
        ),
        max(word_weights, default=0),
        *map(density, (is_second_person, proximity)),
        max(proximity, default=0),
        *map(match_rate, ("[A-Z]", "[A-Z][A-Z]", r"[^\w\s]", "[!?]")),
        sum(is_leetspeak) / (len(text) + 1),
        match_rate(r"[A-Za-z][^\w\s][A-Za-z]"),
        sum(is_elongated) / (len(text) + 1),
    ]


def test_toxicity_scores_match_reference_implementation(spark):
    rng = Random(3)
    weights = {"grub-": 4.0, "ka": 2.0}
    tokens = (
        "You you ur 1d10t STUPID loser!! grubza GRUBZO ka d.o.l.t sooo ?".split()
        + prose(rng, 30).split()
    )
    corpus = [" ".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(200)]
    features = np.array([reference_toxicity_features(text, weights) for text in corpus])
    labels = np.array([rng.random() < 3 * row[4] + row[9] for row in features])
    trees = fit_trees(features, labels, trees=20, depth=3, rate=0.2)

    term_weights = {
        toxicity._NormalizedWords([term]).terms()[0, 0]: weight
        for term, weight in weights.items()
    }
    model = toxicity.ToxicityModel(
        EMPTY_LEXICON,
        trees,
        toxicity.fit_isotonic_regression(trees.log_odds(features), labels),
    )
    model = replace(
        model,
        lexicon=toxicity.Lexicon(
            *map(np.array, zip(*sorted(term_weights.items()), strict=True))
        ),
    )

    def reference_score(example):
        log_odds = trees.base
        for split_features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves, strict=True
        ):
            node = 1
            while node < 8:
                node = 2 * node + (example[split_features[node]] > thresholds[node])
            log_odds += leaves[node - 8]
        return np.interp(log_odds, *model.calibration)

    assert np.allclose(toxicity.extract_text_features(corpus, model.lexicon), features)
    scores = column_values_sorted_by(
        toxicity.score_toxicity(texts(spark, corpus), model), "doc_id", "score"
    )
    assert (
        scores == pytest.approx(list(map(reference_score, features)))
        and len(set(scores)) > 3
    )


def test_lexicon_learns_all_discriminative_terms_without_size_limit(spark):
    def make_random_text(letters):
        return " ".join(
            "".join(Random(seed).choices(letters, k=9)) for seed in range(9000)
        )

    toxic_text = make_random_text("bcdfghjkl")
    benign_text = make_random_text("mnpqrvwxz")
    rows = [
        (doc_id, int(doc_id < 12), 0, toxic_text if doc_id < 12 else benign_text, 9000)
        for doc_id in range(24)
    ]
    sample_df = make_df(
        spark, "doc_id long, label int, fold int, text string, vocabulary long", rows
    )
    assert (
        len(toxicity._fit_lexicons(sample_df)[-1].terms)
        == len(np.unique(toxicity._NormalizedWords([toxic_text]).terms()))
        > 30_000
    )


def statistics_by_hand(text):
    words = text.split()
    lines = [line.split() for line in text.split("\n") if line]
    chars = "".join(words)
    nonblank_lines = [line for line in lines if line]
    n_words = len(words) + 10
    n_chars = len(chars) + 50

    def match_rate(pattern):
        return len(re.findall(pattern, chars)) / n_chars

    def repetition_rates(n):
        ngram_counts = Counter(
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        )
        return (ngram_counts.total() - len(ngram_counts)) / n_words, (
            max(ngram_counts.values(), default=1) - 1
        ) / n_words

    word_length_spread = math.sqrt(
        (sum((len(word) - 5) ** 2 for word in words) + 90) / n_words
    )
    n_mid_sentence_boundaries = sum(
        line[0][0].islower() + (line[-1][-1] not in ".!?") for line in nonblank_lines
    )
    rates = [*map(match_rate, ("[A-Z]", "[.,;:]", "[!?]", r"[^\w.,;:!?]"))]
    rates += [
        (sum(len(word) <= 3 for word in words) + 3.5) / n_words,
        *repetition_rates(1),
        *repetition_rates(3),
        match_rate("[0-9]"),
    ]
    letter_ratio = sum(map(str.isalpha, chars)) / max(
        len(re.sub("[.!?]", "", chars)), 1
    )
    rates += [n_mid_sentence_boundaries / max(2 * len(nonblank_lines), 1), letter_ratio]
    sizes = n_words, n_chars / n_words, n_words / (len(lines) + 1), word_length_spread
    return [*map(math.log, sizes), *(math.asin(math.sqrt(rate)) for rate in rates)]


def test_quality_statistics_match_reference_implementation():
    rng = Random(4)
    corpus = [
        "",
        " \n ",
        "asdf",
        "12 345",
        "One.\n\n two, 3 \n",
        *(make_junk_text(rng) for _ in range(9)),
        prose(rng, 50),
    ]
    assert np.allclose(
        quality.compute_text_statistics(corpus), list(map(statistics_by_hand, corpus))
    )


def test_rejects_out_of_distribution_junk(spark, sample_dir):
    rng = Random(5)
    numbers, digests = (
        " ".join(fmt % rng.getrandbits(40) for _ in range(300)) for fmt in ("%d", "%x")
    )
    unseen_texts = [
        None,
        "",
        " \n",
        "asdf",
        numbers,
        f"Readings {numbers}.",
        digests,
        "a" * 3000,
        "x " * 400,
    ]
    labels_df = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    stats_df = quality.with_statistics(
        queries.read_table(spark, sample_dir, "documents")
    )
    model = quality.fit_quality_model(stats_df, labels_df)
    scores = column_values_sorted_by(
        quality.score_quality(
            quality.with_statistics(texts(spark, unseen_texts)), model
        ),
        "doc_id",
        "score",
    )
    assert scores[:3] == [0, 0, 0] and max(scores) < 0.1


def test_10mb_text_is_not_truncated(spark):
    text = LONG_TEXT * 15 + "you idiot 7"
    assert toxicity.extract_text_features([text], EMPTY_LEXICON)[
        0, [3, 8]
    ].tolist() == [1 / (len(text.split()) + 5), 1]
    (statistics,) = values(quality.with_statistics(texts(spark, [text])), "statistics")
    assert statistics == pytest.approx(statistics_by_hand(text))


def test_quality_scores_match_regularized_qda_formula(spark):
    rng = Random(1)
    corpus = [
        make_junk_text(rng) if doc_id % 3 else prose(rng, rng.randint(1, 90))
        for doc_id in range(150)
    ]
    labels = np.array(
        [rng.random() < (0.3 if doc_id % 3 else 0.8) for doc_id in range(150)], int
    )
    statistics = quality.compute_text_statistics(corpus)
    stats_by_class = [statistics[labels == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in stats_by_class) / 150
    )

    def shrunk_covariance(rows):
        blended_cov = 0.9 * (0.95 * np.cov(rows.T, bias=True) + 0.05 * pooled_cov)
        return blended_cov + np.diag(0.1 * pooled_cov.diagonal() + quality.MIN_VARIANCE)

    def log_density(rows, covariance):
        centered = statistics - rows.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        return np.log(len(rows)) - (np.linalg.slogdet(covariance)[1] + distances) / 2

    scored_df = quality_scores(
        texts(spark, corpus), make_df(spark, LABEL_SCHEMA, enumerate(labels.tolist()))
    )
    low_quality, high_quality = stats_by_class
    eigenvalues, eigenvectors = np.linalg.eig(
        shrunk_covariance(low_quality) @ np.linalg.inv(shrunk_covariance(high_quality))
    )
    inflated_cov = (
        eigenvectors
        @ np.diag(np.maximum(eigenvalues.real, 1.5))
        @ np.linalg.inv(eigenvectors)
    ).real @ shrunk_covariance(high_quality)
    expected = 1 / (
        1
        + np.exp(
            log_density(low_quality, inflated_cov)
            - log_density(high_quality, shrunk_covariance(high_quality))
        )
    )
    assert column_values_sorted_by(scored_df, "doc_id", "score") == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_handles_edge_case_rows_and_labels_and_preserves_other_columns(spark, scores):
    edge_case_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        "score",
        "statistics",
        "label",
        "fold",
    )
    labels = [
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (9005, 1),
        (9006, 0),
        (9006, 0),
        (9004, None),
        (None, 1),
        (1, 1),
    ]
    scored_df = scores(edge_case_df, make_df(spark, LABEL_SCHEMA, labels))
    assert values(scored_df, "score BETWEEN 0 AND 1", "label") == [
        (True, "mine")
    ] * len(EDGE_CASE_DOCUMENTS)
    assert len(set(values(scored_df.filter("coalesce(text, '') = ''"), "score"))) == 1


@pytest.mark.parametrize(
    ("scores", "unlabelled"), [(toxicity_scores, 0), (quality_scores, 0.5)]
)
def test_scores_are_constant_with_at_most_one_label_and_empty_for_empty_input(
    spark, scores, unlabelled
):
    documents_df = texts(spark, ["some words", None])
    empty_labels_df = make_df(spark, LABEL_SCHEMA, [])
    assert values(scores(documents_df, empty_labels_df), "score") == [unlabelled] * 2
    assert values(
        scores(documents_df, make_df(spark, LABEL_SCHEMA, [(0, 1)])), "score"
    ) == [1, 1]
    assert scores(documents_df.limit(0), empty_labels_df).collect() == []


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query):
    rng = Random(2)
    rows = [
        (
            doc_id,
            make_toxic_text(rng, "ab") if doc_id % 3 else make_junk_text(rng),
            None,
            None,
        )
        for doc_id in range(80)
    ]

    def compute_scores(flip_held_out):
        labels = [
            (
                n,
                *[int((n % 3 > 0) ^ (flip_held_out and zlib.crc32(b"%d" % n) % 4 == 2))]
                * 2,
            )
            for n in range(80)
        ]
        tables = {
            "documents": (DOCUMENT_SCHEMA, rows),
            "labels": ("doc_id long, quality int, toxic int", labels),
        }
        return values(
            query(spark, corpora.write_tables(tmp_path / str(flip_held_out), **tables)),
            "doc_id",
            "score",
            "held_out",
        )

    assert compute_scores(False) == compute_scores(True)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_per_class_on_sample_data(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    (recalls,) = values(
        held_out_df,
        *(f"avg(int(predicted = {n})) FILTER (WHERE {label} = {n})" for n in (0, 1)),
    )
    assert min(recalls) > 0.92 and max(recalls) > 0.99
