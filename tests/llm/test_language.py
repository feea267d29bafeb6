import re
import tracemalloc
import zlib
from itertools import groupby, product
from random import Random

import numpy as np
import pytest

from tallywright.llm import language, queries, word_chains
from tallywright.llm.arrays import splitmix64
from tallywright.llm.chains import expected_transitions, forward_backward
from tests.builders import column_values_sorted_by, values
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents_df,
    prose,
    texts,
    with_conflicting_columns,
)


def make_labelled_documents(count):
    rng, languages = Random(0), list(SYLLABLES)
    return [
        (doc_id, prose(rng, 60, languages[doc_id % 3]), languages[doc_id % 3], "web")
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        with_conflicting_columns(
            make_documents_df(spark, make_labelled_documents(90) + EDGE_CASE_DOCUMENTS),
            "excerpt",
        )
    )


@pytest.mark.parametrize("length", [2, 5, 7, 9])
def test_chunked_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.random((3, length))
    transitions = rng.random((3, 3))
    emissions[:, [0, -1]] = [[0], [0], [1]]
    marginals = np.zeros((3, length))
    transition_counts = np.zeros((3, 3))
    for path in map(list, product(range(3), repeat=length)):
        weight = (
            emissions[path, range(length)].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        marginals[path, range(length)] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    inferred = forward_backward(emissions, transitions)
    total_weight = marginals[:, 0].sum()
    assert np.allclose(inferred[1], marginals / total_weight)
    assert np.allclose(
        expected_transitions(*inferred, transitions), transition_counts / total_weight
    )


def reference_marginals(emissions, transitions):
    """Compute marginals with the standard sequential forward-backward algorithm."""
    forward = [emissions[0]]
    backward = [np.ones(len(transitions))]
    for forward_emission, backward_emission in zip(
        emissions[1:], emissions[:0:-1], strict=True
    ):
        forward.append(forward[-1] @ transitions * forward_emission / forward[-1].sum())
        backward.append(
            transitions @ (backward_emission * backward[-1]) / backward[-1].sum()
        )
    joint = np.array(forward) * backward[::-1]
    return joint / joint.sum(axis=1, keepdims=True)


def test_corrections_propagate_along_slowly_mixing_chain():
    emissions = np.ones((3000, 3))
    transitions = np.eye(3) + 1e-6
    emissions[[0, 1700, -1]] = [[1, 0, 0], [1, 2, 1], [0, 0, 1]]
    assert np.allclose(
        forward_backward(emissions.T, transitions)[1].T,
        reference_marginals(emissions, transitions),
        1e-8,
    )


def reference_features(model, word):
    def hash_int(value):
        return int(splitmix64(np.array([value], np.uint64))[0])

    def hash_string(chars):
        return (
            sum(
                hash_int(position << 21 | ord(char))
                for position, char in enumerate(chars)
            )
            % 2**64
        )

    code_points = [1, *map(ord, word), 1]
    keys = [
        key
        for size in (2, 3, 4)
        for key in (hash_string(word[:size]), 2**64 - 1 - hash_string(word[-size:]))
    ]
    for prev_code, code, next_code in zip(
        code_points, code_points[1:], code_points[2:], strict=False
    ):
        keys += [code, code | prev_code << 21, code | prev_code << 21 | next_code << 42]
    lexicon_languages = model.lexicon.languages[
        model.lexicon.words == hash_string(word)
    ]
    return [
        *(hash_int(key) % 2**16 for key in keys),
        2**16 + sum(lexicon_languages + 1),
    ]


def reference_identify_language(model, text):
    words = list(re.finditer(r"[^\W\d_]{1,32}", text))
    boundary = np.eye(len(model.languages) + 1)[-1]
    scores = [
        model.weights[reference_features(model, word[0].lower()), :-1]
        .astype(float)
        .sum(axis=0)
        for word in words
    ]
    emissions = np.array(
        [
            boundary,
            *(np.append(np.exp(logits - logits.max()), 0) for logits in scores),
            boundary,
        ]
    )
    marginals = reference_marginals(emissions, np.exp(model.transitions.astype(float)))[
        1:-1, :-1
    ]
    runs = [
        (label, [*run])
        for label, run in groupby(range(len(words)), lambda i: marginals[i].argmax())
    ]
    spans = [
        (words[run[0]].start(), words[run[-1]].end(), model.languages[label])
        for label, run in runs
    ]
    mean_marginals = marginals.mean(axis=0)
    return (
        model.languages[mean_marginals.argmax()],
        pytest.approx(mean_marginals.max(), abs=1e-6),
        spans,
    )


@pytest.mark.parametrize("window_chars", [word_chains.WINDOW_CHARS, 100])
def test_batched_and_windowed_inference_matches_reference(
    spark, model, monkeypatch, window_chars
):
    rng = Random(4)
    language_mixes = [rng.choices(list(SYLLABLES), k=3) for _ in range(25)]
    corpus = [
        " ".join(prose(rng, rng.randint(1, 12), lang) for lang in mix)
        for mix in language_mixes
    ]
    corpus += ["ka", "balomia" * 40 + "karitus" * 30, f"tarlok {'1 ' * 200} neçãoze"]
    monkeypatch.setattr(word_chains, "WINDOW_CHARS", window_chars)
    rows = sorted(language.identify_languages(texts(spark, corpus), model).collect())
    actual = [
        (row.lang_pred, row.score, list(map(tuple, row.lang_spans))) for row in rows
    ]
    assert actual == [reference_identify_language(model, text) for text in corpus]


def test_peak_memory_is_bounded_for_10mb_text(model):
    text = (
        prose(Random(5), 7000, "east") + " " + prose(Random(6), 21_000, "south") + " "
    ) * 55
    tracemalloc.start()
    (lang,), (score,), (spans,) = language._detect_languages(model, [text])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 10_000_000 and peak_bytes < 50 << 20
    assert (lang, round(score, 2), len(spans)) == ("south", 0.75, 110)


def test_learns_250_languages_from_words_at_end_of_text(spark):
    def make_sentence(lang_id):
        return " ".join(
            "".join(chr(0x4E00 + 8 * lang_id + rng.randrange(8)) for _ in range(4))
            for _ in range(10)
        )

    rng = Random(7)
    rows = [
        (lang_id, "1234567890 " * 40 + make_sentence(lang_id), f"l{lang_id:03}", None)
        for lang_id in [*range(250)] * 2
    ]
    model = language.fit_language_model(make_documents_df(spark, rows), steps=1)
    predictions_df = language.identify_languages(
        texts(spark, map(make_sentence, range(250))).coalesce(1), model
    )
    assert column_values_sorted_by(predictions_df, "doc_id", "lang_pred") == [
        f"l{lang_id:03}" for lang_id in range(250)
    ]


def test_splits_code_switched_text_at_language_boundaries(spark, model):
    rng = Random(1)
    parts = [prose(rng, 20, "north"), prose(rng, 60, "south"), prose(rng, 20, "east")]
    (row,) = language.identify_languages(
        texts(spark, ["😀 " + " ".join(parts)]), model
    ).collect()
    assert [
        (row.text[span.start : span.end] + ".", span.lang) for span in row.lang_spans
    ] == [
        (parts[0], "north"),
        (parts[1], "south"),
        (parts[2], "east"),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.6, abs=0.01))


def test_transitions_propagate_language_across_unknown_words(spark, model):
    sentences = [
        f"{context} ωω ψψ {context}"
        for context in ("karitus meksol", "balomia neçãoze")
    ]
    assert column_values_sorted_by(
        language.identify_languages(texts(spark, sentences), model),
        "doc_id",
        "lang_spans.lang",
    ) == [
        ["north"],
        ["south"],
    ]


def test_weights_start_and_end_of_long_text_equally(spark, model):
    text = prose(Random(2), 20_000, "east") + " " + prose(Random(3), 60_000, "south")
    assert values(
        language.identify_languages(texts(spark, [text]), model),
        "lang_pred",
        "round(score, 2)",
    ) == [("south", 0.75)]


def test_handles_edge_case_rows_and_preserves_other_columns(spark, model):
    edge_case_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "\u0301", None, None)]),
        "SCORE",
        "lang_pred",
    )
    predictions_df = language.identify_languages(edge_case_df, model)
    assert values(predictions_df, "lang_pred", "round(score)", "`a.b c`") == [
        *[("north", 1, "mine")] * 4,
        *[("und", 0, "mine")] * 6,
    ]
    filtered_df = language.keep_identified(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns and values(
        filtered_df, "doc_id"
    ) == [None, 9005, 9006, 9006]
    assert language.keep_identified(edge_case_df, model, languages=["east"]).isEmpty()


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = language.fit_language_model(empty_df)
    assert language.identify_languages(empty_df, untrained_model).collect() == []
    assert values(
        language.identify_languages(texts(spark, ["word"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert values(
        language.keep_identified(texts(spark, ["wörd", "12", None]), untrained_model),
        "text",
    ) == ["wörd"]


def test_training_handles_labelled_texts_without_words(spark):
    model = language.fit_language_model(
        make_documents_df(spark, [(1, "12", "north", None), (2, "?", "east", None)])
    )
    assert values(
        language.identify_languages(texts(spark, ["word"]), model), "lang_pred", "score"
    ) == [("east", 0.5)]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, lang if zlib.crc32(b"%d" % n) % 5 else "leak", source)
        for n, text, lang, source in make_labelled_documents(60)
    ]
    input_dir = corpora.write_tables(tmp_path, documents=(DOCUMENT_SCHEMA, rows))
    expected = [
        (row[2] == "leak", original[2])
        for row, original in zip(rows, make_labelled_documents(60), strict=True)
    ]
    assert (
        column_values_sorted_by(
            queries.document_languages(spark, input_dir),
            "doc_id",
            "(held_out, lang_pred)",
        )
        == expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labelled_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert values(held_out_df, "avg(int(lang = lang_pred))")[0] > 0.98
