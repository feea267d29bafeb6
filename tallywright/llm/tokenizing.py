"""Encode full texts with a ``tokenizers`` file, packing the token ids as little-endian 32-bit integers.

Most words in a corpus are duplicates. If the tokenizer lower-cases its input and encodes each word independently, each
task encodes every distinct word once and caches its ids. Other tokenizers fall back to encoding whole texts.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<i4")
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256

# Delimits the words in a batched tokenizer call. No ordinary word produces its token id.
SEPARATOR = "\x01"

# "Word," is encoded as "word" and ",", so that case and punctuation variants share one cache entry.
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
PUNCTUATION = '.,;:!?")#$%&*'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{PUNCTUATION}]*$"

# Exercises every tokenizer behaviour that the word-by-word fast path relies on.
PROBE_TEXT = f"  The cat's hat,\tit's Red.\n\nA café, 12.5 km!, ΟΔΟΣ e\u0301 \u0301 a\xa0b\r\n {LETTERS}{PUNCTUATION} "


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._separator = self._ids(SEPARATOR)
        (probe_ids,) = (
            self._word_by_word([pa.array([PROBE_TEXT])])
            if len(self._separator) == 1
            else [None]
        )
        self.by_word = probe_ids == self._whole(pa.array([PROBE_TEXT]))

    def encode(self, slices: Sequence[pa.StringArray]) -> Iterator[pa.BinaryArray]:
        """Yield the packed token ids for the texts in each slice. Texts must not be null."""
        return self._word_by_word(slices) if self.by_word else map(self._whole, slices)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _whole(self, texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _word_by_word(
        self, slices: Sequence[pa.StringArray]
    ) -> Iterator[pa.BinaryArray]:
        split_slices = [
            (words.offsets, words.values.dictionary_encode())
            for words in map(pc.ascii_split_whitespace, slices)
        ]
        vocabulary = pa.concat_arrays(
            [words.dictionary for _, words in split_slices]
        ).dictionary_encode()
        ids = self._word_ids(vocabulary.dictionary)
        remaining_indices = vocabulary.indices
        for offsets, words in split_slices:
            slice_indices = remaining_indices[: len(words.dictionary)]
            remaining_indices = remaining_indices[len(words.dictionary) :]
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, ids.take(slice_indices).take(words.indices)
                ),
                b"",
            )

    def _word_ids(self, words: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION)), words
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), "")
        parts = pa.concat_arrays([self._known, stems, suffixes]).dictionary_encode()
        cache_misses = parts.dictionary[len(self._known) :].to_pylist()
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._each, batched(cache_misses, WORDS_PER_CALL))]
        )
        part_ids = ids.take(parts.indices[len(self._known) :])
        # Keep the earliest words in the cache, because they tend to be the most frequent.
        self._known, self._known_ids = (
            parts.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return pc.binary_join_element_wise(
            part_ids[: len(words)], part_ids[len(words) :], b""
        )

    def _each(self, words: Sequence[str]) -> pa.BinaryArray:
        """Return the packed ids of each word, using a single tokenizer call unless a word contains the separator."""
        ids = self._ids(f" {SEPARATOR} ".join(words))
        separator_offsets = np.flatnonzero(ids == self._separator) * ID_TYPE.itemsize
        if len(separator_offsets) != len(words) - 1:
            return self._whole(pa.array(words))
        packed_ids = ids.tobytes()
        item_size = ID_TYPE.itemsize
        return pa.array(
            [
                packed_ids[offset + item_size : end]
                for offset, end in pairwise(
                    [-item_size, *separator_offsets.tolist(), len(packed_ids)]
                )
            ]
        )
