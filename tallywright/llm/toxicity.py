"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are match densities for a built-in and a learned lexicon, the proximity of matches to a second-person
pronoun, and rates of uppercase letters, punctuation and obfuscated spelling. The learned lexicon holds the words and
stems that distinguish toxic documents, so it covers the languages and slang present in the labeled data.

Training uses cross-validation at two stages. Each training document's features come from an out-of-fold lexicon,
and calibration uses only out-of-fold tree scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallywright.llm.arrays import (
    unique_per_list,
    list_parent_indices,
    find_sorted_indices,
    reduce_lists,
    sum_lists,
)
from tallywright.llm.batches import (
    Columns,
    add_text_features,
    as_rows,
    lists_to_matrix,
    flat_map_texts,
)
from tallywright.llm.boosting import BoostedTrees, fit_trees
from tallywright.llm.text import (
    CodePointBatch,
    hash_spans,
    is_word_character,
    hash_shingles,
)
from tallywright.llm.training import clean_binary_labels, take_bounded_sample
from tallywright.operators.frames import project, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize

# Common insults and second-person pronouns, one line per language: English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch disgusting dumb fuck fucking idiot idiots imbecile jerk loser moron scum shit stupid
    abschaum arschloch dumm depp scheiße trottel vollidiot
    abruti connard conne crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
"""
SECOND_PERSON_PRONOUNS = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú usted ustedes vosotros eres
"""
# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LENGTHS = (4, 5, 6, 7)
PROXIMITY_WINDOW = 4
PRIOR_WORDS = 5
N_FOLDS = 5

# A term enters the lexicon if its lift in toxic documents and its significance (G statistic) reach these minimums.
MIN_LIFT = 5.0
MIN_EVIDENCE = 12.0
STRONG_LIFT = 30.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and stems, with each term's log lift in toxic documents."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        return np.append(self.weights, 0.0)[find_sorted_indices(self.terms, terms)]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``calibration`` holds sorted tree scores and their probabilities, for interpolation."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]

    def probability(self, texts: list[str]) -> np.ndarray:
        return np.interp(
            self.trees.log_odds(extract_text_features(texts, self.lexicon)),
            *self.calibration,
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labeled ``documents`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored and conflicting labels resolve to 1. Documents
    are deduplicated by ``doc_id``, keeping the maximum text. The lexicon keeps every term that meets the lift and
    significance thresholds.
    """
    matched_labels = look_up(
        clean_binary_labels(labels),
        documents.select("doc_id").distinct(),
        ["doc_id"],
        "semi",
    )
    sampled_labels = broadcast(
        take_bounded_sample(materialize(matched_labels, "labels"), sample_rows)
    )
    labeled_df = summarize(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
        ["doc_id", "label"],
        text="max(text)",
    )
    # Drop exact and near duplicates, which would otherwise inflate the evidence for every word they contain.
    minhash_df = add_text_features(
        labeled_df,
        "text",
        "family long, vocabulary long",
        _compute_minhash_and_vocab_size,
    )
    deduped_df = summarize(
        minhash_df, ["family", "label"], first="min(struct(doc_id, text, vocabulary))"
    )
    sample_df = materialize(
        project(deduped_df, "label", "first.*", fold=f"int(pmod(family, {N_FOLDS}))"),
        "toxicity-sample",
    )
    *out_of_fold_lexicons, lexicon = _fit_lexicons(sample_df)
    features, targets, folds = _compute_out_of_fold_features(
        sample_df, out_of_fold_lexicons
    )

    def fit_on_rows(rows: np.ndarray) -> BoostedTrees:
        return fit_trees(features[rows], targets[rows], trees=60, depth=3, rate=0.15)

    scores = np.zeros(len(targets))
    for fold in np.unique(folds):
        scores[folds == fold] = fit_on_rows(folds != fold).log_odds(
            features[folds == fold]
        )
    return ToxicityModel(
        lexicon,
        fit_on_rows(np.ones(len(targets), bool)),
        fit_isotonic_regression(scores, targets),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that each ``text`` as a whole is toxic.

    Null text is scored as an empty string. A model trained on a single class returns that label as the score, and
    one trained on no data returns 0. Rows are scored independently, so duplicates are preserved, identical texts get
    the same score and empty input gives empty output. Other columns pass through, but an existing ``score`` is
    overwritten. A 10 MB text needs about 250 MB of task memory.
    """
    return add_text_features(
        documents, "text", "score double", lambda texts: [model.probability(texts)]
    )


def fit_isotonic_regression(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the breakpoints of a non-decreasing least-squares fit of labels to scores (pool adjacent violators)."""
    if not len(scores):
        return np.zeros(1), np.zeros(1)
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for max_score, total, count in zip(
        unique_scores, np.bincount(inverse, labels), counts, strict=True
    ):
        min_score = max_score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((min_score, max_score, total, count))
    pool_stats = np.array(pools)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


class _NormalizedWords:
    """The words in a batch of texts, lowercased and with leetspeak characters mapped to letters."""

    def __init__(self, texts: list[str]):
        self.characters = characters = CodePointBatch(texts)
        self.letters = characters.map(str.isalpha)
        self.disguised = characters.map(LEETSPEAK_MAP.__contains__) & np.roll(
            self.letters, -1
        )
        self.spans = characters.runs(characters.map(is_word_character) | self.disguised)
        self.codes = characters.map(
            lambda char: ord(LEETSPEAK_MAP.get(char, char).lower()[0]), np.uint32
        )
        self.vocabulary, self.entries = np.unique(
            self.spans.hashes(self.codes), return_inverse=True
        )

    def terms(self) -> np.ndarray:
        """Return one row per vocabulary entry, with the hashes of the whole word and its stems."""
        starts, lengths = np.empty((2, len(self.vocabulary)), np.int64)
        starts[self.entries], lengths[self.entries] = (
            self.spans.starts,
            self.spans.lengths,
        )
        terms = np.repeat(self.vocabulary[:, None], len(STEM_LENGTHS) + 1, axis=1)
        for column, length in enumerate(STEM_LENGTHS):
            eligible = np.flatnonzero(lengths >= length)
            terms[eligible, column] = ~hash_spans(
                self.codes, starts[eligible], np.full(len(eligible), length)
            )
        return terms.view(np.int64)

    def among(self, word_list: str) -> np.ndarray:
        word_hashes = _NormalizedWords([word_list]).vocabulary
        return (find_sorted_indices(word_hashes, self.vocabulary) < len(word_hashes))[
            self.entries
        ]


def extract_text_features(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text: lexicon densities, pronoun proximity, uppercase, punctuation and obfuscation."""
    words = _NormalizedWords(texts)
    characters = words.characters
    codes = words.codes
    offsets = words.spans.bounds
    n_words = words.spans.per_text + PRIOR_WORDS

    def word_density(values: np.ndarray) -> np.ndarray:
        return sum_lists(values, offsets) / n_words

    def char_rate(mask: np.ndarray) -> np.ndarray:
        return characters.count(mask) / np.diff(characters.bounds)

    word_weights = lexicon.weigh(words.terms()).max(axis=1)[words.entries]
    is_strong = word_weights >= np.log(STRONG_LIFT)
    is_insult = words.among(INSULTS)
    is_pronoun = words.among(SECOND_PERSON_PRONOUNS)
    proximity = _compute_pronoun_proximity(is_strong | is_insult, is_pronoun, offsets)
    is_upper = characters.map(str.isupper)
    is_symbol = characters.map(lambda char: not (char.isalnum() or char.isspace()))
    return np.column_stack(
        [
            word_density(word_weights),
            word_density(word_weights > 0),
            word_density(is_strong),
            word_density(is_insult),
            word_density(is_strong | is_insult),
            reduce_lists(np.maximum, word_weights, offsets),
            word_density(is_pronoun),
            word_density(proximity),
            reduce_lists(np.maximum, proximity, offsets),
            char_rate(is_upper),
            char_rate(is_upper & np.roll(is_upper, 1)),
            char_rate(is_symbol),
            char_rate(characters.map(lambda char: char in "!?")),
            char_rate(words.disguised),
            char_rate(
                is_symbol & np.roll(words.letters, 1) & np.roll(words.letters, -1)
            ),
            char_rate(
                words.letters
                & (codes == np.roll(codes, 1))
                & (codes == np.roll(codes, 2))
            ),
        ]
    )


def _compute_pronoun_proximity(
    is_match: np.ndarray, is_pronoun: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each match's inverse word distance to the nearest pronoun within the window and text; otherwise 0."""
    positions = (
        np.arange(len(is_match)) + list_parent_indices(offsets) * PROXIMITY_WINDOW
    )
    pronoun_positions = np.concatenate([[-np.inf], positions[is_pronoun], [np.inf]])
    next_idx = np.searchsorted(pronoun_positions, positions[is_match])
    distances = np.maximum(
        np.minimum(
            pronoun_positions[next_idx] - positions[is_match],
            positions[is_match] - pronoun_positions[next_idx - 1],
        ),
        1,
    )
    proximity = np.zeros(len(is_match))
    proximity[is_match] = (distances <= PROXIMITY_WINDOW) / distances
    return proximity


def _compute_minhash_and_vocab_size(texts: list[str]) -> Columns:
    """Return each text's minimum shingle hash, which near duplicates usually share, and its distinct word count."""
    words = _NormalizedWords(texts)
    minhashes = reduce_lists(
        np.minimum,
        *hash_shingles(words.vocabulary[words.entries], words.spans.bounds, 5),
    )
    return minhashes.view(np.int64), np.diff(
        unique_per_list(words.entries, words.spans.bounds)[1]
    )


def _count_terms(texts: list[str], rows: pa.RecordBatch) -> Columns:
    """Return one row per text and term: the fold, label, term and number of distinct words that have the term."""
    words = _NormalizedWords(texts)
    vocab_indices, offsets, _ = unique_per_list(words.entries, words.spans.bounds)
    terms = words.terms()[vocab_indices]
    unique_terms, offsets, counts = unique_per_list(
        terms.ravel(), offsets * terms.shape[1]
    )
    return (
        *rows.select(["fold", "label"]).take(list_parent_indices(offsets)).columns,
        unique_terms,
        counts,
    )


def _fit_lexicons(sample_df: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on the full sample."""
    word_counts = summarize(sample_df, ["fold", "label"], n="sum(vocabulary)").collect()
    occurrences = flat_map_texts(
        sample_df, "text", "fold int, label int, term long, n long", _count_terms
    )
    candidates = summarize(
        occurrences.filter("label = 1"), ["term"], texts="count(*)"
    ).filter("texts > 1")
    count_exprs, weight_exprs = {}, []
    for held_out in range(N_FOLDS + 1):
        count_cols = f"clean_{held_out}", f"toxic_{held_out}"
        count_exprs |= {
            name: f"sum(if(label = {label} AND fold <> {held_out}, n, 0))"
            for label, name in enumerate(count_cols)
        }
        totals = [
            sum(
                row.n
                for row in word_counts
                if row.label == label and row.fold != held_out
            )
            for label in (0, 1)
        ]
        weight_exprs.append(_build_term_weight_expr(*count_cols, *totals))
    counts_df = summarize(
        look_up(occurrences, candidates, ["term"], "semi"), ["term"], **count_exprs
    )
    weights_df = project(
        counts_df,
        "term",
        weights=f"array({', '.join(weight_exprs)})",
        best="array_max(weights)",
    )
    table = weights_df.filter("best > 0").toArrow().sort_by("term")
    terms = table["term"].to_numpy()
    fold_weights = lists_to_matrix(table["weights"]).reshape(-1, N_FOLDS + 1).T
    return [
        Lexicon(terms[weights > 0], weights[weights > 0]) for weights in fold_weights
    ]


def _build_term_weight_expr(
    clean_col: str, toxic_col: str, clean_total: int, toxic_total: int
) -> str:
    """Build SQL for a term's log lift from its clean and toxic counts, or 0 if it is below either threshold."""
    if not (clean_total and toxic_total):
        return "0D"
    toxic_share = toxic_total / (clean_total + toxic_total)
    lift = (
        f"({toxic_col} / {toxic_share}D + 1) / ({clean_col} / {1 - toxic_share}D + 1)"
    )
    g_statistic = " + ".join(
        f"2 * {observed} * ln(greatest({observed}, 1) / (greatest({clean_col} + {toxic_col}, 1) * {expected_share}D))"
        for observed, expected_share in (
            (toxic_col, toxic_share),
            (clean_col, 1 - toxic_share),
        )
    )
    return (
        f"if({lift} >= {MIN_LIFT} AND {g_statistic} >= {MIN_EVIDENCE}, ln({lift}), 0D)"
    )


def _compute_out_of_fold_features(
    sample_df: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's out-of-fold features, labels and folds, sorted by ``doc_id``."""

    def featurize_batch(texts: list[str], rows: pa.RecordBatch) -> Columns:
        folds = rows["fold"].to_numpy()
        indices_by_fold = {
            fold: np.flatnonzero(folds == fold) for fold in np.unique(folds)
        }
        features = [
            extract_text_features([texts[i] for i in indices], lexicons[fold])
            for fold, indices in indices_by_fold.items()
        ]
        reordered = rows.select(["doc_id", "label", "fold"]).take(
            np.concatenate(list(indices_by_fold.values()))
        )
        return *reordered.columns, as_rows(np.concatenate(features))

    schema_ddl = "doc_id long, label int, fold int, features array<double>"
    table = (
        flat_map_texts(sample_df, "text", schema_ddl, featurize_batch)
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        lists_to_matrix(table["features"]),
        table["label"].to_numpy(),
        table["fold"].to_numpy(),
    )
