"""Detect PII in text using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Fixed rules find the base spans: well-formed emails, IPv4 addresses, card numbers and international phone numbers. These
are always reported. Looser patterns generate additional candidates, including national phone numbers, obfuscated
emails, bank accounts, street addresses and names, and labelers vote on each. No manual labels are needed:

1. Spark counts the vote patterns over the whole corpus.
2. Expectation-maximisation estimates from those counts how each labeler votes on true and on false candidates.
3. The resulting soft labels train a logistic span classifier, which also learns from a span's words, shape and
   context, so it can classify candidates on which the labelers abstain.

Candidates are small relative to their texts. Persist the result of :func:`with_candidates` to scan the corpus only
once: fitting and span selection then both operate on numeric arrays.
"""

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf

from tallywright.llm.arrays import lengths_to_offsets, sigmoid
from tallywright.llm.batches import (
    add_text_features,
    to_list_array,
    as_rows,
    lists_to_matrix,
)
from tallywright.llm.pii_labelers import (
    STRONG_POSITIVE_PRIOR,
    LABELERS,
    VotePrior,
    Candidate,
    find_candidates,
    extract_words,
)
from tallywright.llm.training import take_bounded_sample
from tallywright.operators.frames import summarize
from tallywright.sources.scratch import materialize

PII_KINDS = tuple(LABELERS)
MAX_LABELERS = max(map(len, LABELERS.values()))
CANDIDATE_TYPE = "array<struct<kind int, start long, end long, base boolean, votes array<int>, features array<int>>>"
SPAN_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"

# Prior probabilities of false and true candidates, and the weight of every prior as a number of candidates.
CLASS_PRIORS = np.array([0.8, 0.2])
PRIOR_PSEUDOCOUNT = 50
BASE_PSEUDOCOUNT = 10
EM_ITERATIONS = 100

N_FEATURES = 6
N_HASH_BUCKETS = 1 << 16
EPOCHS = 40
LEARNING_RATE = 0.2
LABELER_DROPOUT_RATE = 0.3
L2_PENALTY = 1.0

_SHAPE_CLASSES = ((re.compile(r"[^\W\d]+"), "a"), (re.compile(r"\d"), "0"))


@dataclass(frozen=True)
class LabelModel:
    """Label model for one PII kind: the prior log odds of a candidate, and each labeler vote's contribution to them."""

    prior: float
    evidence: np.ndarray

    def weigh(self, votes: np.ndarray | Sequence[int]) -> np.ndarray:
        return self.evidence[np.arange(len(self.evidence)), votes]


@dataclass(frozen=True)
class SpanClassifier:
    label_models: dict[str, LabelModel]
    weights: np.ndarray

    def probabilities(
        self, kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        log_odds = self.weights[features].sum(axis=1)
        for kind_index in np.unique(kinds):
            model = self.label_models[PII_KINDS[kind_index]]
            mask = kinds == kind_index
            log_odds[mask] += model.prior + model.weigh(
                votes[mask, : len(model.evidence)]
            ).sum(axis=1)
        return sigmoid(log_odds)

    def probability(self, candidate: Candidate) -> float:
        return float(
            self.probabilities(
                *_unpack_model_inputs(_candidates_to_arrow([candidate]))
            )[0]
        )


def with_candidates(documents: DataFrame) -> DataFrame:
    """Add ``candidates``: the offsets, votes and features of every potential PII span in the full ``text``."""
    return add_text_features(
        documents,
        "text",
        f"candidates {CANDIDATE_TYPE}",
        lambda texts: [_extract_candidate_lists(texts)],
    )


def fit_to_candidates(
    candidates_df: DataFrame, sample_rows: int = 30_000
) -> SpanClassifier:
    """Fit the label models to all ``candidates``, and the classifier to at most ``sample_rows`` of them."""
    votes_df = candidates_df.selectExpr("inline(candidates)").drop("start", "end")
    votes_df = materialize(summarize(votes_df, votes_df.columns, n="count(*)"), "votes")
    # Safe to collect: each kind has at most 2 x 3^labelers patterns, regardless of corpus size.
    patterns = sorted(
        summarize(votes_df, ["kind", "base", "votes"], n="sum(n)").collect()
    )
    models = {
        kind: fit_label_model(
            [row for row in patterns if PII_KINDS[row.kind] == kind],
            [labeler.belief for labeler in labelers],
        )
        for kind, labelers in LABELERS.items()
    }
    return SpanClassifier(
        models,
        _fit_weights(
            sorted(take_bounded_sample(votes_df, sample_rows, "kind").collect()), models
        ),
    )


def select_spans(
    candidates_df: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Replace ``candidates`` with ``spans``, as described in :func:`find_personal_data`."""

    @arrow_udf(SPAN_TYPE)
    def select_spans_udf(candidate_lists: pa.Array) -> pa.Array:
        return _select_span_lists(candidate_lists, classifier, threshold)

    return candidates_df.withColumn("spans", select_spans_udf("candidates")).drop(
        "candidates"
    )


def fit_span_classifier(
    documents: DataFrame, sample_rows: int = 30_000
) -> SpanClassifier:
    """Extract candidates from ``text`` and fit a classifier for use on other documents."""
    return fit_to_candidates(with_candidates(documents.select("text")), sample_rows)


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``spans``: each PII span's kind, start and end in code points, base span flag, and probability.

    Spans are sorted by start, then in ``PII_KINDS`` order. Base spans of different kinds may overlap. Other spans never
    overlap anything: conflicts are resolved by highest probability, then earliest start. A null or empty text has no
    spans. Rows are processed independently, so duplicate rows are preserved and empty input gives empty output. Other
    columns pass through, but an existing ``spans`` column is overwritten. Memory use for a long text depends only on
    its candidates: about 100 MB for a 10 MB text with a name in every sentence.
    """
    return add_text_features(
        documents,
        "text",
        f"spans {SPAN_TYPE}",
        lambda texts: [
            _select_span_lists(_extract_candidate_lists(texts), classifier, threshold)
        ],
    )


def fit_label_model(
    patterns: Sequence[Row], vote_priors: Sequence[VotePrior]
) -> LabelModel:
    """Run expectation-maximisation on vote pattern counts (``votes``, ``base``, ``n``), given a prior for each labeler.

    When votes rarely co-occur, the classes are not identifiable. Three constraints prevent label switching: base spans
    are always true, a strong positive labeler's false positive rate is capped at its prior, and the probability of a
    candidate with no positive vote is capped at the class prior.
    """
    votes = np.array(
        [row.votes[: len(vote_priors)] for row in patterns], np.int64
    ).reshape(-1, len(vote_priors))
    counts = np.array([row.n for row in patterns])
    is_base = np.array([row.base for row in patterns], bool)
    # Downweight base spans: they are weak evidence of how labelers vote on other true spans, and none of their prevalence.
    counts = np.where(
        is_base,
        counts * min(BASE_PSEUDOCOUNT / max(counts[is_base].sum(), 1), 1),
        counts,
    )
    prior_vote_probs = np.array(vote_priors).swapaxes(0, 1)
    max_false_positive_rates = np.where(
        [prior == STRONG_POSITIVE_PRIOR for prior in vote_priors],
        prior_vote_probs[0, :, 1],
        1,
    )
    max_posteriors = np.where((votes > 0).any(axis=1), 1, CLASS_PRIORS[1])
    class_weights = CLASS_PRIORS
    vote_probs = prior_vote_probs
    for _ in range(EM_ITERATIONS):
        # Clamp the log likelihood ratios so that a labeler can be uninformative but never inverted.
        abstain, positive, negative = np.log(vote_probs[1] / vote_probs[0]).T
        evidence = np.column_stack(
            [abstain, np.maximum(positive, abstain), np.minimum(negative, abstain)]
        )
        model = LabelModel(float(np.log(class_weights[1] / class_weights[0])), evidence)
        posteriors = np.where(
            is_base,
            1,
            np.minimum(
                sigmoid(model.prior + model.weigh(votes).sum(axis=1)), max_posteriors
            ),
        )
        expected_counts = np.stack([1 - posteriors, posteriors]) * counts
        class_weights = (
            expected_counts[:, ~is_base].sum(axis=1) + PRIOR_PSEUDOCOUNT * CLASS_PRIORS
        )
        vote_probs = (
            np.einsum("cp,plv->clv", expected_counts, np.eye(3)[votes])
            + PRIOR_PSEUDOCOUNT * prior_vote_probs
        )
        vote_probs /= vote_probs.sum(axis=2, keepdims=True)
        vote_probs[0, :, 1] = np.minimum(vote_probs[0, :, 1], max_false_positive_rates)
    return model


def _candidates_to_arrow(candidates: Iterable[Candidate]) -> pa.StructArray:
    buffer = array("q")
    for candidate in candidates:
        votes = [labeler.vote(candidate) for labeler in LABELERS[candidate.kind]]
        span_fields = (
            PII_KINDS.index(candidate.kind),
            candidate.start,
            candidate.end,
            candidate.base,
        )
        buffer.extend(
            [
                *span_fields,
                *votes,
                *[0] * (MAX_LABELERS - len(votes)),
                *_hash_features(candidate),
            ]
        )
    matrix = np.array(buffer).reshape(-1, 4 + MAX_LABELERS + N_FEATURES)
    (kinds, starts, ends, base_flags), list_columns = matrix.T[:4], np.split(
        matrix[:, 4:].astype(np.int32), [MAX_LABELERS], axis=1
    )
    columns = [
        kinds.astype(np.int32),
        starts,
        ends,
        base_flags > 0,
        *map(as_rows, list_columns),
    ]
    return pa.StructArray.from_arrays(
        columns, ["kind", "start", "end", "base", "votes", "features"]
    )


def _extract_candidate_lists(texts: list[str]) -> pa.ListArray:
    counts = [0] * len(texts)

    def iter_and_count_candidates() -> Iterator[Candidate]:
        for i, text in enumerate(texts):
            for candidate in find_candidates(text):
                counts[i] += 1
                yield candidate

    return to_list_array(
        _candidates_to_arrow(iter_and_count_candidates()), lengths_to_offsets(counts)
    )


def _unpack_model_inputs(
    candidates: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds, votes, features = map(candidates.field, ("kind", "votes", "features"))
    return kinds.to_numpy(), lists_to_matrix(votes), lists_to_matrix(features)


def _hash_features(candidate: Candidate) -> list[int]:
    """Return hash buckets for the span's shape, its first and last word, the two preceding words and the next word."""
    shape = candidate.value
    for pattern, replacement in _SHAPE_CLASSES:
        shape = pattern.sub(replacement, shape)
    span_words = candidate.words or [""]
    features = [
        shape,
        span_words[0],
        span_words[-1],
        *["", "", *candidate.words_before][-2:],
        [*extract_words(candidate.after), ""][0],
    ]
    return [
        zlib.crc32(f"{candidate.kind} {i} {feature}".encode()) % N_HASH_BUCKETS
        for i, feature in enumerate(features)
    ]


def _fit_weights(sample: Sequence[Row], models: dict[str, LabelModel]) -> np.ndarray:
    """Fit a logistic regression to soft labels, weighting each candidate logarithmically by its duplicate count.

    Dropout is applied to the labeler votes so that the model learns to predict from the features when labelers abstain.
    """
    weights = np.zeros(N_HASH_BUCKETS)
    squared_grad_sum = np.ones(N_HASH_BUCKETS)
    if not sample:
        return weights
    vote_evidence, abstain_evidence = np.zeros((2, len(sample), MAX_LABELERS))
    priors = np.zeros(len(sample))
    features = np.array([row.features for row in sample])
    for i, row in enumerate(sample):
        model = models[PII_KINDS[row.kind]]
        labeler_slice = slice(len(model.evidence))
        priors[i] = model.prior
        vote_evidence[i, labeler_slice], abstain_evidence[i, labeler_slice] = (
            model.weigh(row.votes[labeler_slice]),
            model.evidence[:, 0],
        )
    targets = np.where(
        [row.base for row in sample], 1, sigmoid(priors + vote_evidence.sum(axis=1))
    )
    sample_weights = 1 + np.log([row.n for row in sample])

    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        masked_evidence = np.where(
            rng.random(vote_evidence.shape) < LABELER_DROPOUT_RATE,
            abstain_evidence,
            vote_evidence,
        )
        errors = sample_weights * (
            targets
            - sigmoid(
                priors + masked_evidence.sum(axis=1) + weights[features].sum(axis=1)
            )
        )
        gradient = (
            np.bincount(
                features.ravel(), errors.repeat(features.shape[1]), N_HASH_BUCKETS
            )
            - L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights


def _select_span_lists(
    candidate_lists: pa.ListArray, classifier: SpanClassifier, threshold: float
) -> pa.ListArray:
    candidates = candidate_lists.flatten()
    row_indices = pc.list_parent_indices(candidate_lists).to_numpy()
    kinds, starts, ends, is_base = (
        candidates.field(name).to_numpy(False)
        for name in ("kind", "start", "end", "base")
    )
    probabilities = np.where(
        is_base, 1.0, classifier.probabilities(*_unpack_model_inputs(candidates))
    )
    eligible = np.flatnonzero(is_base | (probabilities >= threshold))
    eligible = eligible[
        np.lexsort([starts[eligible], -probabilities[eligible], ~is_base[eligible]])
    ]
    row_offsets = row_indices[eligible] * (ends.max(initial=0) + 1)
    selected = eligible[
        _resolve_overlaps(
            starts[eligible] + row_offsets,
            ends[eligible] + row_offsets,
            is_base[eligible],
        )
    ]
    selected = selected[
        np.lexsort([kinds[selected], starts[selected], row_indices[selected]])
    ]
    columns = [
        pa.array(PII_KINDS).take(kinds[selected]),
        starts[selected],
        ends[selected],
        is_base[selected],
        probabilities[selected],
    ]
    spans = pa.StructArray.from_arrays(
        columns, ["kind", "start", "end", "base", "probability"]
    )
    return to_list_array(
        spans,
        np.searchsorted(row_indices[selected], np.arange(len(candidate_lists) + 1)),
    )


def _resolve_overlaps(
    starts: np.ndarray, ends: np.ndarray, is_base: np.ndarray
) -> np.ndarray:
    """Given spans in priority order, return a mask of the base spans and those that overlap no previously kept span."""
    boundaries, boundary_indices = np.unique([starts, ends], return_inverse=True)
    covered = bytearray(len(boundaries))
    keep_mask = is_base.copy()
    for i, (start, end) in enumerate(boundary_indices.T.tolist()):
        if is_base[i] or covered.find(1, start, end) < 0:
            covered[start:end], keep_mask[i] = b"\1" * (end - start), True
    return keep_mask
