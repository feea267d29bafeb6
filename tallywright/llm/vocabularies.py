"""Tokenizers whose tokens map to byte sequences, and joint encoding of texts with two of them.

Most words in a corpus are repeats. If neither tokenizer has a token that spans a word and the following space, each
task encodes every distinct word once and caches its token IDs. Otherwise the tokenizers encode whole texts.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallywright.llm.arrays import lengths_to_offsets
from tallywright.llm.batches import to_list_array, pack_lists, unpack_lists

REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 4096

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)
_SPACE_AFTER_ASCII_CHAR = re.compile(rb"[!-\x7f] ")

# Exercises every tokenizer behavior that word-by-word encoding relies on.
PROBE_TEXT = "  cat's   hat,\tit 's Red. \n\n A café, 12.5 km!, ΟΔΟΣ e\u0301 \u0301 a\xa0 b\u3000 \r\n <s> <|endoftext|> a "

EncodeFunction = Callable[[Sequence[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer (``definition``) and the bytes of each of its ``tokens``."""

    definition: bytes
    tokens: pa.LargeBinaryArray

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.tokens) <= 1 << 16 else "<u4")

    def encoder(self) -> EncodeFunction:
        """Return an encoder for non-empty texts prefixed with a space. Special tokens are neither added nor parsed."""
        raise NotImplementedError


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer from the ``tokenizers`` library."""

    @classmethod
    def parse(cls, definition: bytes) -> Vocabulary:
        tokenizer = Tokenizer.from_buffer(definition)
        # Visible Latin-1 characters map to their own byte values; code points from U+0100 map to the remaining bytes.
        extra_code_points = count(0x100)
        byte_decoder = {
            (
                byte
                if chr(byte).isprintable() and byte != 0x20
                else next(extra_code_points)
            ): byte
            for byte in range(0x100)
        }
        added_tokens = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }

        def decode_token(token_id: int) -> bytes:
            token = tokenizer.id_to_token(token_id) or ""
            return (
                added_tokens[token_id].encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )

        return cls(
            definition,
            pa.array(
                map(decode_token, range(tokenizer.get_vocab_size())), pa.large_binary()
            ),
        )

    def encoder(self) -> EncodeFunction:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class PieceVocabulary(Vocabulary):
    """A SentencePiece model, which adds the leading space itself."""

    @classmethod
    def parse(cls, definition: bytes) -> Vocabulary:
        model = SentencePieceProcessor(model_proto=definition)

        def decode_token(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return cls(
            definition,
            pa.array(map(decode_token, range(len(model))), pa.large_binary()),
        )

    def encoder(self) -> EncodeFunction:
        model = SentencePieceProcessor(model_proto=self.definition)
        return lambda texts: model.encode([text[1:] for text in texts], num_threads=1)


def read_vocabulary(file: str | Path) -> Vocabulary:
    """Load a ``.json`` file as byte-level BPE and any other as SentencePiece. Only this process reads the file."""
    vocabulary_cls = (
        ByteLevelVocabulary if Path(file).suffix == ".json" else PieceVocabulary
    )
    return vocabulary_cls.parse(Path(file).read_bytes())


class JointEncoder:
    """Encodes texts with several vocabularies, matching each library's token IDs for the space-prefixed full text."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._vocabularies = vocabularies
        self._encoders = [vocabulary.encoder() for vocabulary in vocabularies]
        self._known = pa.array([], pa.large_binary())
        self._known_ids = [self._known] * len(vocabularies)
        probe = _prepend_space([PROBE_TEXT])
        has_multiword_tokens = any(
            _SPACE_AFTER_ASCII_CHAR.search(b"\0".join(vocabulary.tokens.to_pylist()))
            for vocabulary in vocabularies
        )
        self.by_word = not has_multiword_tokens and self._word_by_word(
            probe
        ) == self._each(probe)

    def encode(self, texts: Sequence[str]) -> list[pa.LargeBinaryArray]:
        """Return the packed token IDs of every text, one array per vocabulary.

        A text gets no IDs if it is empty or fails to round-trip through any of the vocabularies.
        """
        prefixed_texts = _prepend_space(texts)
        encoded = (
            self._word_by_word(prefixed_texts)
            if self.by_word
            else self._each(prefixed_texts)
        )
        is_valid = pa.array([bool(text) for text in texts])
        for vocabulary, packed in zip(self._vocabularies, encoded, strict=True):
            ids, offsets = unpack_lists(packed, vocabulary.id_type)
            is_valid = pc.and_(
                is_valid,
                pc.equal(
                    _join_pieces(vocabulary.tokens.take(ids), offsets), prefixed_texts
                ),
            )
        return [
            pc.if_else(is_valid, packed, pa.scalar(b"", packed.type))
            for packed in encoded
        ]

    def _each(self, texts: pa.LargeBinaryArray) -> list[pa.LargeBinaryArray]:
        encoded = []
        strings = texts.cast(pa.large_string()).to_pylist()
        for vocabulary, encode in zip(self._vocabularies, self._encoders, strict=True):
            chunks = [
                pack_lists(
                    np.fromiter(chain.from_iterable(ids), vocabulary.id_type),
                    lengths_to_offsets(list(map(len, ids))),
                )
                for ids in map(encode, batched(strings, WORDS_PER_CALL))
            ]
            encoded.append(pa.concat_arrays([texts[:0], *chunks]))
        return encoded

    def _word_by_word(
        self, prefixed_texts: pa.LargeBinaryArray
    ) -> list[pa.LargeBinaryArray]:
        words, offsets = _split_words(prefixed_texts)
        words = words.dictionary_encode()
        merged_words = pa.concat_arrays(
            [self._known, words.dictionary]
        ).dictionary_encode()
        merged_indices = merged_words.indices[len(self._known) :]
        new_ids = self._each(merged_words.dictionary[len(self._known) :])
        ids = [
            pa.concat_arrays(chunks)
            for chunks in zip(self._known_ids, new_ids, strict=True)
        ]
        # Cache the words seen first, since they tend to be the most frequent.
        n_cached = int(
            np.searchsorted(
                unpack_lists(merged_words.dictionary, np.uint8)[1][1:], REMEMBERED_BYTES
            )
        )
        self._known, self._known_ids = merged_words.dictionary[:n_cached], [
            packed[:n_cached] for packed in ids
        ]
        return [
            _join_pieces(packed.take(merged_indices).take(words.indices), offsets)
            for packed in ids
        ]


def _prepend_space(texts: Sequence[str]) -> pa.LargeBinaryArray:
    return pa.array([f" {text}".encode() for text in texts], pa.large_binary())


def _join_pieces(
    pieces: pa.LargeBinaryArray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    return pc.binary_join(to_list_array(pieces, offsets), pa.scalar(b"", pieces.type))


def _split_words(
    prefixed_texts: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split before each space that neither follows whitespace nor ends its text. Return words and per-text offsets."""
    data, offsets = unpack_lists(prefixed_texts, np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data == ord(" "))
    prev_byte, second_prev_byte = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2)
    )
    is_word_start[space_indices] = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, UNICODE_SPACE_BYTES)
    )
    is_word_start[offsets[1:] - 1] = False
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return pack_lists(data, word_offsets), np.searchsorted(word_offsets, offsets)
