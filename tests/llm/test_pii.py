"""All names, numbers and addresses in this module are synthetic test data."""

import hashlib
import re
import time
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tallywright.llm import pii, queries
from tallywright.llm.pii_labelers import (
    BASE_KINDS,
    DEFAULT_PRIOR,
    Candidate,
    find_candidates,
)
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    texts,
    with_conflicting_columns,
    words,
)
from tests.llm.planted_data import PII_TEMPLATES, generate_pii_corpus


def reference_base_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(extract_digits(str(digit << i % 2)))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (BASE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def detect_pii_spans(spark, classifier, sentences):
    rows = sorted(pii.find_personal_data(texts(spark, sentences), classifier).collect())
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


@pytest.fixture(scope="module")
def untaught(spark):
    return pii.fit_span_classifier(make_documents_df(spark, []))


TEXT_FRAGMENTS = [
    *"@.-+ (\n_é😀a0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "4111 1111 1111 1111",
    "+1 555",
    "0100 200",
]


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [
        (candidate.kind, candidate.start, candidate.end)
        for candidate in find_candidates(text)
        if candidate.base
    ]
    assert sorted(actual) == sorted(reference_base_spans(text))


@pytest.mark.parametrize(
    "piece",
    ["a", "1", "1.", "1 ", "a@", "+1 (", "a at ", "Ab Cd ", "1:", "a.b@c.d", "1\n"],
)
def test_scans_adversarial_text_in_linear_time(piece):
    start_time = time.process_time()
    list(find_candidates(f"1 dot {piece * 100_000}@a.b"))
    assert time.process_time() - start_time < 15


def test_em_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    accuracies = np.array([0.95, 0.8, 0.7, 0.5])
    votes = true_labels[:, None] * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns = [
        Row(votes=pattern, base=False, n=n)
        for pattern, n in Counter(map(tuple, votes.tolist())).items()
    ]
    model = pii.fit_label_model(patterns, [DEFAULT_PRIOR] * 4)
    assert np.allclose(
        model.evidence[:, 1], np.log(accuracies / (1 - accuracies)), atol=0.15
    )
    assert model.prior == pytest.approx(np.log(0.3 / 0.7), abs=0.1)


def test_labelers_detect_pii_missed_by_base_rules(spark, untaught):
    expected = {
        "Please call (415) 555-0134 today.": ("phone", "(415) 555-0134"),
        "Write to jo.bloggs [at] example [dot] com soon": (
            "email",
            "jo.bloggs [at] example [dot] com",
        ),
        "Her SSN is 219-09-9999.": ("national_id", "219-09-9999"),
        "Transfer it to DE89 3704 0044 0532 0130 00 now": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "He was born on 04/12/1981 in a storm": ("birth_date", "04/12/1981"),
        "She lives at 12 Mulberry Street, Springfield, IL": (
            "address",
            "12 Mulberry Street",
        ),
        "Contact Jane Doe about it": ("name", "Jane Doe"),
        "client 2001:db8::8a2e:370:7334 left": ("ip", "2001:db8::8a2e:370:7334"),
    }
    assert detect_pii_spans(spark, untaught, expected) == [
        [span] for span in expected.values()
    ]


def test_detects_each_obfuscated_email_format_in_isolation(spark, untaught):
    # These addresses are synthetic.
    emails = ["jane at gmail[dot]com", "jane at gmail (dot) com", "jane at gmail.com"]
    emails += ["jane[at)gmail.com", "jane at example[dot]com"]
    sentences = [f"Write to {email} soon" for email in emails]
    assert detect_pii_spans(spark, untaught, sentences) == [
        [("email", email)] for email in emails
    ]


def test_no_false_positives_on_text_resembling_pii(spark, untaught):
    clean_texts = [
        "Licensed under the GNU General Public License, version 3.",
        "Order 5550134221 shipped on 2026-01-05 at 12:30:45 from New York.",
        "Build 10.400.2.1 has serial 1234 5678 9012 3456.",
        "It cost 1 250 000 crowns. Look at this.thing and dot the i.",
    ]
    assert detect_pii_spans(spark, untaught, clean_texts) == [[]] * len(clean_texts)


def test_classifier_learns_context_cue_not_covered_by_labelers(spark):
    fillers = list(enumerate(words(Random(0), 300)))
    corpus = [f"{word} dingdong +1 415 555 {1000 + n}" for n, word in fillers]
    corpus += [f"invoice {word} tally {5550000 + n}" for n, word in fillers]
    classifier = pii.fit_span_classifier(texts(spark, corpus))
    positive, negative = (
        Candidate("phone", f"{cue:>9} 555 0199", 10, 18)
        for cue in ("dingdong", "tally")
    )
    assert classifier.probability(positive) > 2 * classifier.probability(negative)


def test_fitted_model_recall_and_precision_for_each_added_kind(spark):
    corpus, expected_spans = generate_pii_corpus(Random(0), 1500)
    candidates_df = pii.with_candidates(texts(spark, corpus)).drop("text")
    spans_df = pii.select_spans(candidates_df, pii.fit_to_candidates(candidates_df))
    predicted_spans = set(
        values(
            spans_df.selectExpr("doc_id", "inline(spans)"),
            "kind",
            "doc_id",
            "start",
            "end",
        )
    )
    expected_counts, predicted_counts, true_positives = (
        Counter(span[0] for span in spans)
        for spans in (expected_spans, predicted_spans, expected_spans & predicted_spans)
    )
    metrics = {
        kind: (
            true_positives[kind] / expected_counts[kind],
            true_positives[kind] / max(predicted_counts[kind], 1),
        )
        for kind in PII_TEMPLATES
    }
    assert all(
        recall >= 0.9 and precision >= 0.9 for recall, precision in metrics.values()
    ), metrics


def test_detects_unlisted_names_when_fitted_on_corpus_without_names(spark, sample_dir):
    classifier = pii.fit_span_classifier(
        queries.read_table(spark, sample_dir, "documents")
    )
    expected = {
        "My name is Priya Raman": ["Priya Raman"],
        "Dr. Wei Zhang will see you": ["Wei Zhang"],
        "Dear Mrs. Okafor, thank you": ["Okafor"],
        "Kind regards,\nŁucja van der Berg-Ngata": ["Łucja van der Berg-Ngata"],
        "Dear Customer, welcome to Lake Tanganyika": [],
    }
    assert detect_pii_spans(spark, classifier, expected) == [
        [("name", name) for name in names] for names in expected.values()
    ]


def test_batched_span_selection_matches_reference(spark, untaught):
    def reference_select_spans(text):
        scored = [
            (1.0 if candidate.base else untaught.probability(candidate), candidate)
            for candidate in find_candidates(text)
        ]
        selected = []
        for probability, candidate in sorted(
            scored, key=lambda pair: (not pair[1].base, -pair[0], pair[1].start)
        ):
            is_disjoint = all(
                candidate.end <= start or end <= candidate.start
                for start, _, end in selected
            )
            if candidate.base or probability >= 0.1 and is_disjoint:
                selected.append(
                    (
                        candidate.start,
                        pii.PII_KINDS.index(candidate.kind),
                        candidate.end,
                    )
                )
        return [
            (pii.PII_KINDS[kind_index], start, end)
            for start, kind_index, end in sorted(selected)
        ]

    corpus = [
        *generate_pii_corpus(Random(1), 60)[0],
        "",
        "call +4111 1111 1111 111 or Ask Anna Maria Smith",
    ]
    rows = sorted(
        pii.find_personal_data(texts(spark, corpus), untaught, threshold=0.1).collect()
    )
    assert [[span[:3] for span in row.spans] for row in rows] == list(
        map(reference_select_spans, corpus)
    )


def test_scans_10mb_text_without_truncation(spark, untaught):
    text = (LONG_TEXT + "Dr. Okafor has a@b.org. ") * 15
    assert detect_pii_spans(spark, untaught, [text]) == [
        [("name", "Okafor"), ("email", "a@b.org")] * 15
    ]


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    trailing_email_row = (7, LONG_TEXT + "😀 a@b.org", None, None)
    edge_case_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, trailing_email_row, trailing_email_row]
        ),
        "spans",
        "kind",
        "votes",
    )
    classifier = pii.fit_span_classifier(edge_case_df)
    spans_df = pii.find_personal_data(edge_case_df, classifier)
    expected = [([], "mine")] * len(EDGE_CASE_DOCUMENTS) + [
        ([len(LONG_TEXT) + 2], "mine")
    ] * 2
    assert values(spans_df, "spans.start", "kind") == expected
    assert pii.find_personal_data(edge_case_df.limit(0), classifier).collect() == []


def test_sample_report_matches_reference_regexes_with_few_false_positives(
    spark, sample_dir
):
    report = queries.personal_data(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    report = [(row, reference_base_spans(row.text)) for row in report.collect()]
    for row, spans in report:
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(s[0] == kind for s in spans) for kind in BASE_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert (
        any(spans for _, spans in report)
        and np.mean([bool(row.spans) for row, spans in report if not spans]) < 0.005
    )
