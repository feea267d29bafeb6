"""Classify the role of a page element from its names, using learned token weights.

A name is a single class, id, role or label of an element, or the first few words of a text. Each word of a name yields
both a bag-of-words and a positional feature, so "comment-list" can indicate a thread while "comments-open" and
"has-comments" do not. Out-of-vocabulary words are also a feature: next to one, "search" is as likely to be a section's
topic as a search box.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from tallywright.llm.arrays import lengths_to_offsets, list_parent_indices, sum_lists

ROLES = ARTICLE, MENU, HEADER, FOOTER, SIDEBAR, ADVERT, NOTICE, TOOLS, THREAD = range(9)
NO_ROLE = len(ROLES)

OPENING_MARKER = "“"
TEXT_PREFIX_WORDS = 3
UNKNOWN_TOKEN = "?"
MIN_OCCURRENCES = 3
MAX_COMPOUND_LENGTH = 30
EPOCHS = 60
LEARNING_RATE = 0.8
L2_PENALTY = 0.02

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TEXT_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[©.]")


def get_text_prefix_name(text: str) -> str:
    """Return a normalized name built from the first words of a text.

    "3 Comments" and "Comments (12):" map to the same name, as do all texts that start with ©.
    """
    words = _TEXT_TOKEN_PATTERN.findall(text[:60].lower())
    return OPENING_MARKER + " ".join(
        words[: 1 if words[:1] == ["©"] else TEXT_PREFIX_WORDS]
    )


@dataclass(frozen=True)
class NameModel:
    """Multinomial logistic regression. ``rows`` maps each token to its index in ``weights``; index 0 is the intercept."""

    words: frozenset[str]
    rows: dict[str, int]
    weights: np.ndarray

    def roles(self, names: Iterable[str]) -> np.ndarray:
        """Return probabilities with one row per role in ``ROLES`` and one column per name."""
        return _softmax(
            self.weights, *_get_token_indices(names, self.words, self.rows)
        )[:NO_ROLE]


def fit_name_model(examples: Sequence[tuple[str, int]]) -> NameModel:
    """Fit the model to ``(name, role)`` examples using AdaGrad."""
    example_counts = Counter(examples)
    names, roles = zip(*example_counts, strict=True)
    word_counts = Counter(word for name, _ in examples for word in _split_name(name))
    vocabulary = frozenset(
        word for word, count in word_counts.items() if count >= MIN_OCCURRENCES
    )
    tokens = sorted(
        {token for name in names for token in _tokenize_name(name, vocabulary)}
    )
    token_to_index = {token: index for index, token in enumerate(tokens, start=1)}
    token_indices, offsets = _get_token_indices(names, vocabulary, token_to_index)

    weights = np.zeros((NO_ROLE + 1, len(token_to_index) + 1))
    squared_grad_sum = np.ones((NO_ROLE + 1, len(token_to_index) + 1))
    targets = np.eye(NO_ROLE + 1)[:, roles]
    counts = np.fromiter(example_counts.values(), float)
    for _ in range(EPOCHS):
        errors = (counts * (targets - _softmax(weights, token_indices, offsets))).take(
            list_parent_indices(offsets), axis=1
        )
        gradient = (
            np.stack(
                [
                    np.bincount(token_indices, row, len(token_to_index) + 1)
                    for row in errors
                ]
            )
            - L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return NameModel(vocabulary, token_to_index, weights)


def _split_name(name: str) -> list[str]:
    return (
        [name]
        if name.startswith(OPENING_MARKER)
        else [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    )


def _tokenize_name(name: str, vocabulary: Container[str]) -> list[str]:
    if name.startswith(OPENING_MARKER):
        return [name if name in vocabulary else OPENING_MARKER + UNKNOWN_TOKEN]
    words = [
        part for word in _split_name(name) for part in _split_compound(word, vocabulary)
    ] or [UNKNOWN_TOKEN]
    return [
        *dict.fromkeys(words),
        f"^{words[0]}",
        f"{words[-1]}$",
        *([f"^{words[0]}$"] if len(words) == 1 else []),
    ]


def _split_compound(word: str, vocabulary: Container[str]) -> tuple[str, ...]:
    """Split an unknown word into two known words if possible, since names often omit separators, as in "sitefooter"."""
    if word in vocabulary:
        return (word,)
    split_points = range(2, len(word) - 1) if len(word) <= MAX_COMPOUND_LENGTH else ()
    return next(
        (
            (word[:i], word[i:])
            for i in split_points
            if word[:i] in vocabulary and word[i:] in vocabulary
        ),
        (UNKNOWN_TOKEN,),
    )


def _get_token_indices(
    names: Iterable[str], vocabulary: Container[str], token_to_index: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    index_lists = [
        [
            0,
            *(
                token_to_index[token]
                for token in _tokenize_name(name, vocabulary)
                if token in token_to_index
            ),
        ]
        for name in names
    ]
    return np.array(
        [index for indices in index_lists for index in indices], np.int64
    ), lengths_to_offsets(list(map(len, index_lists)))


def _softmax(
    weights: np.ndarray, token_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    logits = sum_lists(weights.take(token_indices, axis=1), offsets)
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
