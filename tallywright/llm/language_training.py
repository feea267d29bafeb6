"""Training for the language identification CRF, with all counts and gradients aggregated in Spark.

Only document-level labels are required. Each sampled text is split in full into passages, and passages from different
texts are concatenated into synthetic code-switched sequences in which the language of each word is known.

Weights are initialized from smoothed feature and transition counts. AdaGrad then maximizes the conditional likelihood,
with one Spark job per step. The driver holds the parameters and never collects any text.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallywright.llm.arrays import list_parent_indices, value_counts
from tallywright.llm.batches import ddl_to_arrow_schema, make_record_batch
from tallywright.llm.chains import expected_transitions, forward_backward
from tallywright.llm.training import take_bounded_sample, sum_partial_matrices
from tallywright.llm.word_chains import (
    LanguageModel,
    Lexicon,
    WordChain,
    WordBatch,
    iter_text_windows,
    find_word_safe_splits,
)
from tallywright.operators.frames import extend, project, summarize
from tallywright.sources.scratch import briefly_distilled, materialize

PASSAGE_CHARS = 300
PASSAGES_PER_SEQUENCE = 3
NUM_SHARDS = 8

# To enter the lexicon, a word's count in its most frequent language must meet three minimums: an absolute count, a rate
# per character of the sample, and a fraction of the word's total occurrences.
LEXICON_MIN_COUNT = 3
LEXICON_MIN_RATE = 2e-7
LEXICON_MIN_PURITY = 0.9

# A word's features are correlated, so each Naive Bayes weight is scaled by this factor to avoid double counting.
OVERLAP_DISCOUNT = 0.2
POOLED_SHARE = 0.05
LEARNING_RATE = 0.02
TRANSITION_LEARNING_RATE = 0.2

ContributionFn = Callable[
    [LanguageModel, WordChain, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def fit_language_model(
    documents: DataFrame, sample_rows: int = 6000, steps: int = 4
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` of at most ``sample_rows`` rows, sampled evenly by language.

    Each of the ``steps`` uses a different mini-batch of the sample. Rows without a label or text are ignored; if none
    remain, the model has no languages. Any number of languages is supported, and each adds 260 KB to the model.
    """
    with briefly_distilled(
        documents.sparkSession,
        "sample",
        lambda: _sample_documents(documents, sample_rows),
    ) as sample:
        char_counts = dict(
            summarize(sample, ["lang"], chars="sum(length(text))").collect()
        )
        model = LanguageModel.blank(
            sorted(char_counts), Lexicon(np.empty(0, np.uint64), np.empty(0, np.int32))
        )
        if not char_counts:
            return model
        model = LanguageModel.blank(
            model.languages, _learn_lexicon(sample, model, sum(char_counts.values()))
        )
        model = _init_model_from_counts(
            _aggregate_contributions(sample, model, _compute_observed_counts)
        )
        sum_squared_gradients = np.ones_like(model.parameters)
        for step in range(steps):
            gradient = _aggregate_contributions(
                sample.filter(f"pmod(key DIV {NUM_SHARDS}, {steps}) = {step}"),
                model,
                _compute_gradients,
            )
            sum_squared_gradients += gradient.parameters**2
            np.divide(
                gradient.parameters,
                np.sqrt(sum_squared_gradients),
                out=gradient.parameters,
            )
            model.weights[:] += LEARNING_RATE * gradient.weights
            model.transitions[:] += TRANSITION_LEARNING_RATE * gradient.transitions
        return model


def _sample_documents(documents: DataFrame, sample_rows: int) -> DataFrame:
    """Take a sample stratified by language, selecting rows by hash key so that no single task gathers the texts."""
    labelled = project(
        documents, text="string(text)", lang="make_valid_utf8(string(lang))"
    )
    labelled = extend(
        labelled.filter("lang IS NOT NULL AND text <> ''"), key="xxhash64(text, lang)"
    )
    sampled_keys = take_bounded_sample(
        materialize(labelled.select("lang", "key"), "keys"), sample_rows, stratum="lang"
    )
    texts = labelled.join(broadcast(sampled_keys), ["lang", "key"], "semi").distinct()
    sample = project(
        texts,
        "lang",
        "key",
        text="make_valid_utf8(text)",
        shard=f"int(pmod(key, {NUM_SHARDS}))",
    )
    return sample.repartitionById(NUM_SHARDS, "shard")


def _iter_passage_windows(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[tuple[WordBatch, np.ndarray]]:
    """Yield windows of shuffled passages, along with the language label of each word."""
    for batch in batches:
        for shard in batch["shard"].unique():
            rows = batch.filter(pc.equal(batch["shard"], shard)).sort_by("key")
            labels = pc.index_in(
                rows["lang"], pa.array(model.languages, rows["lang"].type)
            ).to_pylist()
            labelled_passages = [
                (text[start:end], label)
                for text, label in zip(rows["text"].to_pylist(), labels, strict=True)
                for start, end in pairwise(find_word_safe_splits(text, PASSAGE_CHARS))
            ]
            np.random.default_rng(0).shuffle(labelled_passages)
            passages, labels = zip(*labelled_passages, strict=True)
            for window in iter_text_windows(passages, model.window_chars):
                words = WordBatch(passages[window])
                yield words, np.array(labels[window])[
                    list_parent_indices(words.spans.bounds)
                ]


def _learn_lexicon(sample: DataFrame, model: LanguageModel, n_chars: int) -> Lexicon:
    fields = "word long, label int, n long"
    schema = ddl_to_arrow_schema(fields)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, labels in _iter_passage_windows(batches, model):
            pairs, counts = value_counts(words.entries * len(model.languages) + labels)
            entries, languages = np.divmod(pairs, len(model.languages))
            yield make_record_batch(
                [words.vocabulary.view(np.int64)[entries], languages, counts], schema
            )

    by_language = summarize(
        sample.mapInArrow(count_words, fields), ["word", "label"], n="sum(n)"
    )
    by_word = summarize(
        by_language, ["word"], label="max_by(label, n)", most="max(n)", total="sum(n)"
    )
    meets_thresholds = f"most >= {max(LEXICON_MIN_COUNT, round(LEXICON_MIN_RATE * n_chars))} AND most >= {LEXICON_MIN_PURITY} * total"
    lexicon_table = by_word.filter(meets_thresholds).select("word", "label").toArrow()
    hashes = lexicon_table["word"].to_numpy().view(np.uint64)
    return Lexicon(
        np.sort(hashes), lexicon_table["label"].to_numpy()[np.argsort(hashes)]
    )


def _aggregate_contributions(
    sample: DataFrame, model: LanguageModel, contribution_fn: ContributionFn
) -> LanguageModel:
    """Sum the contributions of all words and transitions in the sample, returning the totals as model parameters."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = LanguageModel.blank(model.languages, model.lexicon)
        for words, labels in _iter_passage_windows(batches, model):
            sequence_bounds = np.append(
                words.spans.bounds[:-1:PASSAGES_PER_SEQUENCE], words.spans.bounds[-1]
            )
            chain = WordChain(words, sequence_bounds, model.lexicon)
            observed = np.zeros((len(model.transitions), chain.length))
            observed[-1], observed[-1, chain.places], observed[labels, chain.places] = (
                1,
                0,
                1,
            )
            by_entry, by_transition = contribution_fn(model, chain, observed)
            feature_ids = np.concatenate(chain.features)
            entry_ids = np.concatenate([np.arange(len(f)) for f in chain.features])
            for language in np.flatnonzero(by_entry.any(axis=1)):
                total.weights[:, language] += np.bincount(
                    feature_ids, by_entry[language].take(entry_ids), len(total.weights)
                )
            total.transitions[:] += by_transition
        return total.parameters

    return LanguageModel(
        model.languages,
        model.lexicon,
        sum_partial_matrices(sample, sum_partition, model.parameters.shape),
    )


def _sum_by_entry(chain: WordChain, by_position: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.bincount(chain.words.entries, row.take(chain.places))
            for row in by_position[:-1]
        ]
    )


def _compute_observed_counts(
    _: LanguageModel, chain: WordChain, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word and transition counts. Word counts are square-rooted so a repetitive text cannot dominate."""
    return np.sqrt(_sum_by_entry(chain, observed)), observed[:, :-1] @ observed[:, 1:].T


def _compute_gradients(
    model: LanguageModel, chain: WordChain, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for words and transitions: observed minus expected counts."""
    transitions = np.exp(model.transitions, dtype=float)
    forward, marginals = forward_backward(chain.emissions(model), transitions)
    expected = expected_transitions(forward, marginals, transitions)
    return (
        _sum_by_entry(chain, observed - marginals),
        observed[:, :-1] @ observed[:, 1:].T - expected,
    )


def _init_model_from_counts(counts: LanguageModel) -> LanguageModel:
    """Initialize a model with Naive Bayes weights and Markov transitions. Unseen features get zero weight."""
    model = LanguageModel.blank(counts.languages, counts.lexicon)
    totals = counts.weights[:, :-1].sum(axis=0, dtype=float).astype(np.float32) + 1
    scaled = counts.weights[:, :-1] * (totals.mean() / totals)
    pooled = scaled.mean(axis=1, keepdims=True)
    model.weights[:, :-1] = OVERLAP_DISCOUNT * np.log(
        (scaled + POOLED_SHARE * pooled + 0.5) / (pooled + 0.5)
    )
    switch_counts = counts.transitions.sum(axis=1) - counts.transitions.diagonal()
    smoothed = counts.transitions + (switch_counts[:, None] + 1) / len(switch_counts)
    model.transitions[:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return model
