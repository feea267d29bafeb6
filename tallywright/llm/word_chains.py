"""Word segmentation and features for a linear-chain conditional random field (CRF) that tags words by language.

A word is a run of letters and combining marks. Runs longer than ``MAX_WORD_LENGTH``, as in scripts without spaces, are
split into several words. A word's features are its prefixes and suffixes, its character n-grams, and its language in
a learned lexicon.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallywright.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    find_sorted_indices,
    concat_ranges,
    splitmix64,
)
from tallywright.llm.text import CodePointBatch, Spans, hash_spans, is_letter_or_mark

N_HASHED_FEATURES = 1 << 16
AFFIX_LENGTHS = (2, 3, 4)
MAX_WORD_LENGTH = 32

# Maximum number of characters a task processes at a time. The window shrinks when there are many languages.
WINDOW_CHARS = 1 << 18
WINDOW_CELLS = 1 << 22


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes and the language index of each word."""

    words: np.ndarray
    languages: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A CRF model. ``parameters`` has one column per language and a final one for the boundary state between texts.

    Its rows are the hashed features, then the lexicon features (out-of-vocabulary, followed by one per language),
    then the transitions from each state.
    """

    languages: tuple[str, ...]
    lexicon: Lexicon
    parameters: np.ndarray

    @classmethod
    def blank(cls, languages: Sequence[str], lexicon: Lexicon) -> "LanguageModel":
        n_states = len(languages) + 1
        return cls(
            tuple(languages),
            lexicon,
            np.zeros((N_HASHED_FEATURES + 2 * n_states, n_states), np.float32),
        )

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[: -len(self.languages) - 1]

    @property
    def transitions(self) -> np.ndarray:
        return self.parameters[-len(self.languages) - 1 :]

    @property
    def window_chars(self) -> int:
        return max(
            min(WINDOW_CHARS, WINDOW_CELLS // (len(self.languages) + 1)),
            2 * MAX_WORD_LENGTH,
        )


def find_word_safe_splits(text: str, size: int) -> list[int]:
    """Return offsets that split a text into chunks of at most ``size`` characters without breaking any word."""
    offsets = [0]
    while (end := offsets[-1] + size) < len(text):
        run_start = end
        while run_start > offsets[-1] and is_letter_or_mark(text[run_start - 1]):
            run_start -= 1
        offsets.append(end - (end - run_start) % MAX_WORD_LENGTH)
    return [*offsets, len(text)]


def iter_text_windows(texts: Sequence[str], size: int) -> Iterator[slice]:
    """Yield slices of consecutive texts totaling at most ``size`` characters. A longer text gets its own slice."""
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    start = 0
    while start < len(texts):
        end = max(
            np.searchsorted(offsets, offsets[start] + size, side="right") - 1, start + 1
        )
        yield slice(start, end)
        start = end


class WordBatch:
    """The words in a batch of texts.

    ``vocabulary`` holds the distinct word hashes, longest word first, and ``entries`` maps each word to its index there.
    """

    def __init__(self, texts: Sequence[str]):
        self.characters = CodePointBatch(texts)
        self.codes = self.characters.folded(is_letter_or_mark)
        runs = self.characters.runs(self.codes > 0)
        words_per_run = -(-runs.lengths // MAX_WORD_LENGTH)
        starts = np.repeat(
            runs.starts, words_per_run
        ) + MAX_WORD_LENGTH * concat_ranges(0, words_per_run)
        ends = np.minimum(starts + MAX_WORD_LENGTH, np.repeat(runs.ends, words_per_run))
        self.spans = Spans(starts, ends, lengths_to_offsets(words_per_run)[runs.bounds])

        vocabulary, vocab_indices = np.unique(
            self.spans.hashes(self.codes), return_inverse=True
        )
        example_indices = np.empty(len(vocabulary), np.int64)
        example_indices[vocab_indices] = np.arange(len(vocab_indices))
        order = np.argsort(
            (starts - ends)[example_indices].astype(np.int8), kind="stable"
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        self.vocabulary = vocabulary[order]
        self.entries = inverse_order[vocab_indices]
        self._examples = example_indices[order]

    def features(self, lexicon: Lexicon) -> list[np.ndarray]:
        """Return arrays of weight row indices. An array of length n has one feature for each of the first n entries."""
        starts = self.spans.starts[self._examples]
        lengths = self.spans.lengths[self._examples]
        feature_keys = []
        for max_length in AFFIX_LENGTHS:
            affix_lengths = np.minimum(lengths, max_length)
            feature_keys += [
                hash_spans(self.codes, starts, affix_lengths),
                ~hash_spans(
                    self.codes, starts + lengths - affix_lengths, affix_lengths
                ),
            ]

        # Pack up to three 21-bit code points into one integer. The sentinel 1 marks the start or end of a word.
        prev_codes = np.ones(len(starts), np.int64)
        codes = self.codes[starts].astype(np.int64)
        for position in range(1, lengths.max(initial=0) + 1):
            next_codes = np.ones_like(codes)
            n_active = np.count_nonzero(lengths > position)
            next_codes[:n_active] = self.codes[starts[:n_active] + position]
            feature_keys += [
                codes,
                codes | prev_codes << 21,
                codes | prev_codes << 21 | next_codes << 42,
            ]
            prev_codes = codes[:n_active]
            codes = next_codes[:n_active]

        lexicon_ids = find_sorted_indices(lexicon.words, self.vocabulary)
        in_lexicon = lexicon_ids < len(lexicon.words)
        lexicon_ids[in_lexicon], lexicon_ids[~in_lexicon] = (
            lexicon.languages[lexicon_ids[in_lexicon]] + 1,
            0,
        )
        return [
            *(
                (splitmix64(keys) & (N_HASHED_FEATURES - 1)).view(np.int64)
                for keys in feature_keys
            ),
            N_HASHED_FEATURES + lexicon_ids,
        ]


class WordChain:
    """Word sequences concatenated into one CRF chain, with a boundary-state position before and after each."""

    def __init__(
        self, words: WordBatch, sequence_offsets: np.ndarray, lexicon: Lexicon
    ):
        self.words = words
        self.features = words.features(lexicon)
        self.places = (
            np.arange(len(words.entries)) + list_parent_indices(sequence_offsets) + 1
        )
        self.length = len(self.places) + len(sequence_offsets)

    def emissions(self, model: LanguageModel) -> np.ndarray:
        """Return the emission potential of each state at each position."""
        scores = np.zeros(
            (len(self.words.vocabulary), len(model.transitions)), np.float32
        )
        for feature_ids in self.features:
            scores[: len(feature_ids)] += model.weights.take(feature_ids, axis=0)
        scores = np.ascontiguousarray(scores.T[:-1], float)
        potentials = np.pad(np.exp(scores - scores.max(axis=0)), (0, 1))
        potentials[-1, -1] = 1
        vocab_indices = np.full(self.length, -1)
        vocab_indices[self.places] = self.words.entries
        return potentials.take(vocab_indices, axis=1)
