"""Document quality classification with regularised quadratic discriminant analysis (Friedman, 1989).

The text statistics of good prose fall in a narrow range, while junk deviates in many directions: symbols, upper case,
numbers, keyword lists, repetition. This is modelled with one Gaussian per class, each with its own covariance. The
class moments are aggregated in Spark over all labelled rows, without sampling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallywright.llm.arrays import unique_per_list, reduce_lists, sigmoid, sum_lists
from tallywright.llm.batches import (
    add_text_features,
    ddl_to_arrow_schema,
    as_rows,
    lists_to_matrix,
    make_record_batch,
)
from tallywright.llm.text import CodePointBatch, hash_shingles
from tallywright.llm.training import clean_binary_labels
from tallywright.operators.frames import summarize
from tallywright.operators.joins import look_up

# Rates are smoothed with this many typical pseudo-words, so that short texts do not become outliers by chance.
PRIOR_WORDS = 10
PRIOR_WORD_LENGTH = 5
PRIOR_WORD_LENGTH_STD = 3
PRIOR_SHORT_WORD_SHARE = 0.35
SHORT_WORD_LENGTH = 3
MIN_VARIANCE = 1e-4
# Lower bound on the ratio of junk variance to prose variance, applied in every direction.
MIN_JUNK_VARIANCE_RATIO = 1.5
SENTENCE_END_CHARS = ".!?…。！？\"')»”"
LETTER_SHARE_INDEX = -1


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density. ``whitening`` is the inverse Cholesky factor of its covariance, set at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        squared_mahalanobis = (((statistics - self.mean) @ self.whitening.T) ** 2).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.whitening.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one Gaussian for each label in the training data."""

    classes: dict[int, Gaussian]

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(statistics), float(next(iter(self.classes), 0.5)))
        log_odds = self.classes[1].log_density(statistics) - self.classes[
            0
        ].log_density(statistics)
        return np.where(
            statistics[:, LETTER_SHARE_INDEX] > 0, sigmoid(log_odds).round(9), 0.0
        )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` feature vector computed from the full ``text``. Null text is treated as empty.

    The features are much smaller than the text, so persist them to avoid rescanning the corpus for fitting and
    scoring. A 10 MB text needs about 200 MB of task memory.
    """
    return add_text_features(
        documents,
        "text",
        "statistics array<double>",
        lambda texts: [as_rows(compute_text_statistics(texts))],
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on ``features`` (``doc_id``, ``statistics``) inner-joined with ``labels`` (``doc_id``, ``label``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the pooled diagonal by
    ``shrinkage``. This keeps it invertible even with a single example or a constant feature. The junk covariance is
    then inflated wherever it is too narrow relative to prose, so that out-of-distribution texts are classified as junk.

    Null labels are ignored, conflicting labels resolve to 1, and duplicate documents are all counted.
    """
    labelled = look_up(
        features.select("doc_id", "statistics"),
        clean_binary_labels(labels),
        ["doc_id"],
        "inner",
    )
    moments = _compute_class_moments(labelled.select("label", "statistics"))
    counts = {label: matrix[0, 0] for label, matrix in moments.items()}
    means = {label: matrix[0, 1:] / counts[label] for label, matrix in moments.items()}
    scatters = {
        label: matrix[1:, 1:] - np.outer(matrix[0, 1:], means[label])
        for label, matrix in moments.items()
    }

    def estimate_covariance(label: int) -> np.ndarray:
        pooled = sum(scatters.values()) / sum(counts.values())
        blended = (1 - pooling) * scatters[label] / counts[label] + pooling * pooled
        return (1 - shrinkage) * blended + np.diag(
            shrinkage * pooled.diagonal() + MIN_VARIANCE
        )

    def fit_gaussian(label: int) -> Gaussian:
        covariance = (
            _inflate_junk_covariance(estimate_covariance(0), estimate_covariance(1))
            if label == 0 and 1 in moments
            else estimate_covariance(label)
        )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        return Gaussian(
            means[label], whitening, float(np.log(counts[label] / sum(counts.values())))
        )

    return QualityModel({label: fit_gaussian(label) for label in moments})


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to the output of :func:`with_statistics`.

    Null texts and texts without letters score 0. However, a model trained on a single class returns that label as the
    score for every text, and one trained on no labels returns 0.5. Duplicate rows are preserved and empty input gives
    empty output. Other columns pass through, except that ``statistics`` and ``score`` are replaced.
    """

    @arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(lists_to_matrix(statistics)))

    return features.withColumn("score", predict_probability("statistics"))


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Return one feature row per text: log sizes, followed by variance-stabilised (arcsine square root) rates."""
    characters = CodePointBatch(texts)
    words = characters.runs(~characters.map(str.isspace))
    lines = characters.runs(characters.codes != ord("\n"))
    word_hashes = words.hashes(characters.codes)
    n_words = words.per_text + PRIOR_WORDS
    n_characters = (
        sum_lists(words.lengths, words.bounds) + PRIOR_WORDS * PRIOR_WORD_LENGTH
    )

    def compute_character_rate(predicate) -> np.ndarray:
        return characters.count(characters.map(predicate)) / n_characters

    def compute_repetition_rates(ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rates of word n-grams that duplicate any earlier n-gram, and the most frequent n-gram."""
        _, offsets, counts = unique_per_list(
            *hash_shingles(word_hashes, words.bounds, ngram_size)
        )
        return (
            sum_lists(counts - 1, offsets) / n_words,
            reduce_lists(np.maximum, counts - 1, offsets) / n_words,
        )

    n_short_words = sum_lists(words.lengths <= SHORT_WORD_LENGTH, words.bounds)
    squared_deviations = (
        sum_lists((words.lengths - PRIOR_WORD_LENGTH) ** 2.0, words.bounds)
        + PRIOR_WORDS * PRIOR_WORD_LENGTH_STD**2
    )
    sizes = [
        n_words,
        n_characters / n_words,
        n_words / (lines.per_text + 1),
        np.sqrt(squared_deviations / n_words),
    ]

    # The sentence-boundary and letter rates are informative even for a single word, so they are not smoothed.
    word_line_numbers = np.searchsorted(lines.starts, words.starts, side="right")
    is_line_start = np.diff(word_line_numbers, prepend=0) != 0
    is_line_end = np.diff(word_line_numbers, append=0) != 0
    is_lowercase = characters.map(str.islower)
    is_sentence_end = characters.map(SENTENCE_END_CHARS.__contains__)
    is_bad_boundary = np.stack(
        [
            is_line_start & is_lowercase[words.starts],
            is_line_end & ~is_sentence_end[words.ends - 1],
        ]
    )
    n_bad_boundaries = sum_lists(is_bad_boundary, words.bounds).sum(axis=0)
    n_letters = characters.count(characters.map(str.isalpha))
    rates = [
        compute_character_rate(str.isupper),
        compute_character_rate(lambda character: character in ".,;:"),
        compute_character_rate(lambda character: character in "!?"),
        compute_character_rate(
            lambda character: not (
                character.isalnum() or character.isspace() or character in ".,;:!?"
            )
        ),
        (n_short_words + PRIOR_WORDS * PRIOR_SHORT_WORD_SHARE) / n_words,
        *compute_repetition_rates(1),
        *compute_repetition_rates(3),
        compute_character_rate(str.isdigit),
        n_bad_boundaries / np.maximum(2 * sum_lists(is_line_start, words.bounds), 1),
        n_letters
        / np.maximum(
            sum_lists(words.lengths, words.bounds) - characters.count(is_sentence_end),
            1,
        ),
    ]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(rates))])


def _inflate_junk_covariance(
    junk_covariance: np.ndarray, prose_covariance: np.ndarray
) -> np.ndarray:
    cholesky_factor = np.linalg.cholesky(prose_covariance)
    variance_ratios, eigenvectors = np.linalg.eigh(
        np.linalg.solve(
            cholesky_factor, np.linalg.solve(cholesky_factor, junk_covariance).T
        )
    )
    return (
        cholesky_factor
        @ eigenvectors
        * np.maximum(variance_ratios, MIN_JUNK_VARIANCE_RATIO)
    ) @ (cholesky_factor @ eigenvectors).T


def _compute_class_moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Sum ``outer(v, v)`` per label, where ``v = (1, *statistics)``, giving the count, sums and cross products."""
    schema_ddl = "label int, cell long, total double"
    schema = ddl_to_arrow_schema(schema_ddl)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            rows = np.insert(lists_to_matrix(batch["statistics"]), 0, 1, axis=1)
            for label in np.unique(labels):
                cells = (rows[labels == label].T @ rows[labels == label]).ravel()
                yield make_record_batch(
                    [np.full(len(cells), label), np.arange(len(cells)), cells], schema
                )

    totals = summarize(
        labelled.mapInArrow(compute_partial_moments, schema_ddl),
        ["label", "cell"],
        total="sum(total)",
    )
    cells_by_label: dict[int, list[float]] = {}
    for row in sorted(totals.collect()):
        cells_by_label.setdefault(row.label, []).append(row.total)
    return {
        label: np.reshape(values, (round(len(values) ** 0.5), -1))
        for label, values in cells_by_label.items()
    }
