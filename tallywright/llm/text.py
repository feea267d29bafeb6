"""Vectorised character, word and shingle operations on batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from tallywright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sum_lists,
)

SPANS_PER_STEP = 16_384


@dataclass(frozen=True)
class Spans:
    """Character ranges in a batch, with exclusive ends. ``bounds`` holds the offsets of each text's spans."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, code_points: np.ndarray) -> np.ndarray:
        return hash_spans(code_points, self.starts, self.lengths)


class CodePointBatch:
    """The concatenated code points of one or more texts, with a line feed after each text."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.codes)).tolist()

    def map(
        self, function: Callable[[str], object], dtype: DTypeLike = bool
    ) -> np.ndarray:
        """Apply ``function`` to every character, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            function(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table.take(self.codes)

    def folded(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return the lower-case code point of each character that satisfies ``predicate``, and 0 for the rest."""
        return self.map(
            lambda character: ord(character.lower()[0]) if predicate(character) else 0,
            np.uint32,
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters selected by ``mask``, which must be false for line feeds."""
        transitions = np.flatnonzero(np.diff(mask, prepend=False))
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span of code points. The hash depends only on the span's content."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), SPANS_PER_STEP):
        chunk = slice(chunk_start, chunk_start + SPANS_PER_STEP)
        positions = concat_ranges(0, lengths[chunk])
        positional_codes = (positions << 21) | code_points.take(
            positions + np.repeat(starts[chunk], lengths[chunk])
        )
        hashes[chunk] = sum_lists(
            splitmix64(positional_codes), lengths_to_offsets(lengths[chunk])
        )
    return hashes


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` consecutive words, and return the hashes with their per-text offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], n_shingles)
    text_ends = np.repeat(offsets[1:], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = splitmix64(
            hashes
            + word_hashes.take(starts + position, mode="clip")
            * (starts + position < text_ends)
        )
    return hashes, lengths_to_offsets(n_shingles)
