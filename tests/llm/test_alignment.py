"""Tests for token alignment. The edge-case and malformed texts are synthetic."""

import os
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallywright.llm import alignment, queries, vocabularies
from tests.builders import make_df, values
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents_df,
    prose,
    texts,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\u1680\u2003\u205f\u3000▁\x00'.,1aéà😀語",
    "  ",
    "the",
    "'s",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a▁b",
    "  two  spaces ",
    "<|endoftext|> <s>",
    "😀語\r\n",
    "=" * 70,
    "a" * 25,
    "1234567",
]


@cache
def libraries():
    a_path, b_path = (
        Path(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_TOKENIZER_FILES
    )
    a_tokenizer = Tokenizer.from_file(str(a_path))
    a_tokenizer.encode_special_tokens = True
    pair = alignment.TokenizerPair.of(
        *map(vocabularies.read_vocabulary, (a_path, b_path))
    )
    return (
        a_tokenizer,
        SentencePieceProcessor(model_file=str(b_path)),
        pair,
        vocabularies.JointEncoder([pair.a, pair.b]),
    )


@pytest.fixture
def pair():
    return libraries()[2]


@cache
def byte_signs():
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [code for code in range(0x100) if code not in printable]
    return {chr(code): code for code in printable} | {
        chr(0x100 + i): code for i, code in enumerate(unprintable)
    }


def reference_tokens(text):
    """Return each token's (ID, start byte, end byte) for tokenizers A and B."""
    a_tokenizer, b_tokenizer, *_ = libraries()
    if not text:
        return [], []
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(byte_signs()[char] for char in token) for token in a_encoding.tokens
    ]
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids), strict=True)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    return tuple(
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise([0, *accumulate(map(len, token_bytes))]), strict=True
            )
        ]
        for ids, token_bytes in ((a_encoding.ids, a_bytes), (b_ids, b_bytes))
    )


def reference_groups(a_tokens, b_tokens):
    boundaries = sorted(
        {0, *({end for *_, end in a_tokens} & {end for *_, end in b_tokens})}
    )
    return [
        (
            end,
            *(
                [
                    token_id
                    for token_id, _, token_end in side
                    if start < token_end <= end
                ]
                for side in (a_tokens, b_tokens)
            ),
        )
        for start, end in pairwise(boundaries)
    ]


def reference_report(corpus):
    tokens = [reference_tokens(text) for text in corpus]
    links = [
        [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        for a, b in tokens
    ]
    link_counts = Counter(link for doc_links in links for link in set(doc_links))
    max_counts = defaultdict(int)
    for (a_id, _), count in link_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def build_row(a_tokens, b_tokens, doc_links):
        groups = reference_groups(a_tokens, b_tokens)
        groups_str = ";".join(
            "|".join(",".join(map(str, side)) for side in sides) for _, *sides in groups
        )
        n_best = sum(link_counts[link] == max_counts[link[0]] for link in doc_links)
        return (
            len(a_tokens),
            len(b_tokens),
            len(groups),
            len(doc_links),
            n_best,
            sum(link_counts[link] for link in doc_links),
            groups_str,
        )

    return [
        (doc_id, *build_row(*tokens[doc_id], doc_links))
        for doc_id, doc_links in enumerate(links)
    ]


def make_mixed_corpus():
    random = Random(0)
    regular_texts = [
        f"The {prose(random, 30, lang)} and\nthe 12,345 others"
        for lang in SYLLABLES
        for _ in range(12)
    ]
    return [*regular_texts, *EDGE_CASE_TEXTS, *regular_texts[:5]]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(corpus):
    encoder = libraries()[3]
    assert encoder.by_word
    for side, packed_ids in enumerate(encoder.encode(corpus)):
        expected = [
            [token[0] for token in reference_tokens(text)[side]] for text in corpus
        ]
        assert [
            np.frombuffer(ids, "<u2").tolist() for ids in packed_ids.to_pylist()
        ] == expected


def test_full_cache_or_multiword_token_does_not_change_token_ids(pair, monkeypatch):
    corpus = [text or "" for text in make_mixed_corpus()]
    expected = libraries()[3].encode(corpus)
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 300)
    small_cache_encoder = vocabularies.JointEncoder([pair.a, pair.b])
    extended_tokens = pa.concat_arrays(
        [pair.b.tokens, pa.array([b"of the"], pa.large_binary())]
    )
    full_text_encoder = vocabularies.JointEncoder(
        [pair.a, vocabularies.PieceVocabulary(pair.b.definition, extended_tokens)]
    )
    assert not full_text_encoder.by_word
    assert (
        full_text_encoder.encode(corpus)
        == small_cache_encoder.encode(corpus)
        == small_cache_encoder.encode(corpus)
        == expected
    )


@pytest.mark.parametrize("broadcast_pairs", [alignment.MAX_BROADCAST_PAIRS, 40])
def test_metrics_match_brute_force_reference(spark, pair, broadcast_pairs):
    encoded_df = alignment.encode_with_both_tokenizers(
        texts(spark, make_mixed_corpus()), pair
    )
    scored_df = alignment.score_alignments(
        encoded_df, pair, alignment.count_links(encoded_df, pair), broadcast_pairs
    )
    assert values(scored_df, "doc_id", *METRIC_COLUMNS, "groups") == reference_report(
        make_mixed_corpus()
    )


def test_token_groups_are_lists_with_byte_offsets(spark, pair):
    grouped_df = alignment.build_token_groups(
        alignment.encode_with_both_tokenizers(
            texts(spark, EDGE_CASE_TEXTS), pair, ["doc_id", "text"]
        ),
        pair,
    )
    for row in grouped_df.collect():
        assert list(map(tuple, row.groups)) == reference_groups(
            *reference_tokens(row.text)
        )


def test_identical_token_pairs_share_one_count_across_irregular_and_one_to_one_groups(
    spark,
):
    vocabulary = vocabularies.Vocabulary(
        b"", pa.array([b"a", b"aa"], pa.large_binary())
    )
    pair = alignment.TokenizerPair.of(vocabulary, vocabulary)
    rows = [
        [np.array(ids, "<u2").tobytes() for ids in sides]
        for sides in (([1, 1, 0], [1, 0, 1]), ([1, 0], [0, 1]))
    ]
    counts_df = alignment.count_links(
        make_df(spark, "a_ids binary, b_ids binary", rows), pair
    )
    expected = [(0, 1, 2, False), (1, 0, 2, False), (1, 1, 2, True)]
    assert values(counts_df, "a_id", "b_id", "n_documents", "is_twin") == expected


def test_aligns_ten_megabyte_text_without_truncation(spark, pair):
    sentence = "Karitus meksol, the vanpir 2026."
    repeats = 310_000
    encoded_df = alignment.encode_with_both_tokenizers(
        texts(spark, [" ".join([sentence] * repeats)]), pair
    )
    scored_df = alignment.score_alignments(
        encoded_df, pair, alignment.count_links(encoded_df, pair)
    )
    ((_, *metrics, groups_str),) = reference_report([sentence])
    assert values(scored_df, *METRIC_COLUMNS, "length(groups) + 1") == [
        tuple(repeats * n for n in (*metrics, len(groups_str) + 1))
    ]


def test_ignores_extra_columns_and_handles_empty_input(spark, pair):
    conflicting_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "word", None, None)] * 2),
        "a_ids",
        "_text",
        "groups",
        "n_best",
    )
    for df, expected in (
        (conflicting_df, [(None, 2)] * 2),
        (conflicting_df.limit(0), []),
    ):
        encoded_df = alignment.encode_with_both_tokenizers(df, pair)
        scored_df = alignment.score_alignments(
            encoded_df, pair, alignment.count_links(encoded_df, pair)
        )
        assert values(scored_df, "doc_id", "count_sum") == expected


def test_token_alignment_query_hashes_groups_of_sample_documents(
    spark, sample_dir, tmp_path
):
    sample_df = queries.read_table(spark, sample_dir, "documents").filter(
        "length(text) < 600"
    )
    corpus = [*values(sample_df, "text"), *EDGE_CASE_TEXTS]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(corpus)]
    report_df = queries.token_alignment(
        spark, corpora.write_tables(tmp_path, documents=(DOCUMENT_SCHEMA, rows))
    )
    expected = [
        (*row, groups_str and sha256(groups_str.encode()).hexdigest())
        for *row, groups_str in reference_report(corpus)
    ]
    assert values(report_df, "doc_id", *METRIC_COLUMNS, "groups_sha256") == expected
