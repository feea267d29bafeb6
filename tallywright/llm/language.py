"""Language identification, word by word, with a linear-chain conditional random field.

Affixes, n-grams and a lexicon speak for each word's language. Learned transitions make neighbours agree unless the
evidence says otherwise, so a quotation in another language becomes a span of its own and an ambiguous word does not.

Many short texts advance side by side. A long one is read window by window, twice: forwards to note the message that
enters each window, then backwards to label its words. Time per word is quadratic in the number of languages.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywright.llm.arrays import owners, sums
from tallywright.llm.batches import Columns, annotate, as_lists, keep_texts
from tallywright.llm.chains import normalised, sweep, sweep_back
from tallywright.llm.language_training import fit_language_model
from tallywright.llm.word_chains import (
    LanguageModel,
    WordChain,
    Words,
    windows,
    word_safe_cuts,
)

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "fit_language_model",
    "identify_languages",
    "keep_identified",
]

UNDETERMINED = "und"


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add to every row the language of its whole ``text``.

    * ``lang_pred``: the language with the most expected words; a tie goes to the first by code point.
    * ``score``: that language's expected share of the words, from 0 to 1.
    * ``lang_spans``: the stretches of words of one language, in code points, end exclusive.

    A text that is null or has no letter, and any text if the model knows no language, is ``und`` with score 0.
    Rows are judged one by one, so repeated rows stay and an empty table stays empty. Other columns pass through,
    unless they bear one of the three names. However long a text is, a task works on one window of it at a time, which
    takes under 50 MB beside the model.
    """
    fields = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
    return annotate(documents, "text", fields, lambda texts: _identify(model, texts))


def keep_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """The rows, unchanged, in which one of ``languages`` (by default any) has at least ``min_score``.

    Texts without a letter always go. A model that knows no language has no ground to reject any other text.
    """
    if not model.languages:
        return documents.filter(r"string(text) RLIKE '\\p{L}'")
    wanted = list(model.languages if languages is None else languages)

    def accepted(texts: list[str]) -> np.ndarray:
        predicted, scores, _ = _identify(model, texts)
        return np.isin(predicted, wanted) & (scores >= min_score) & (scores > 0)

    return keep_texts(documents, "text", accepted)


def _identify(model: LanguageModel, texts: list[str]) -> Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    expected = np.zeros((len(model.languages), len(texts)))
    stretches = []
    for window in reversed(list(windows(texts, model.window_chars))):
        for skipped, words, marginals in _labelled_backwards(model, texts[window]):
            expected[:, window] += sums(marginals, words.spans.bounds)
            own = owners(words.spans.bounds)
            starts, ends = (
                np.stack([words.spans.starts, words.spans.ends])
                - words.characters.bounds[own]
                + skipped
            )
            stretches.append(
                _merged(
                    np.stack(
                        [own + window.start, marginals.argmax(axis=0), starts, ends]
                    )
                )
            )

    own, labels, starts, ends = _merged(np.hstack(stretches[::-1]))
    names = np.array(model.languages, object)
    shares = (expected / np.maximum(expected.sum(axis=0), 0.5)).round(9)
    spans = pa.StructArray.from_arrays(
        [starts, ends, pa.array(names[labels], "string")], ["start", "end", "lang"]
    )
    lettered = np.array([any(map(str.isalpha, text)) for text in texts])
    return (
        np.where(lettered, names[shares.argmax(axis=0)], UNDETERMINED),
        np.where(lettered, shares.max(axis=0), 0.0),
        as_lists(spans, np.searchsorted(own, np.arange(len(texts) + 1))),
    )


def _labelled_backwards(
    model: LanguageModel, texts: list[str]
) -> Iterator[tuple[int, Words, np.ndarray]]:
    """For short texts together, or for each window of one long text from the last: its offset, words and marginals."""
    cuts = word_safe_cuts(texts[0], model.window_chars)
    transitions = np.exp(model.transitions, dtype=float)

    def read(start: int, end: int) -> tuple[WordChain, np.ndarray]:
        """The boundaries at the two ends are left out, for the messages from outside to stand in their place."""
        words = Words([texts[0][start:end], *texts[1:]])
        chain = WordChain(words, words.spans.bounds, model.lexicon)
        return chain, chain.emissions(model)[:, 1:-1]

    checkpoints = [transitions[-1]]
    behind = transitions[:, -1:]
    for start, end in pairwise(cuts[:-1]):
        checkpoints.append(
            sweep(read(start, end)[1], transitions, checkpoints[-1])[:, -1].copy()
        )
    for end, start in pairwise(reversed(cuts)):
        chain, emissions = read(start, end)
        ahead = sweep(emissions, transitions, checkpoints.pop())
        behind = sweep_back(emissions, transitions, behind[:, 0])
        joint = ahead[:, :-1] * emissions * behind[:, 1:]
        yield start, chain.words, normalised(joint[:-1].take(chain.places - 1, axis=1))


def _merged(stretches: np.ndarray) -> np.ndarray:
    """Of stretches with the rows text, language, start and end, join neighbours that agree in the first two."""
    changes = np.flatnonzero(np.diff(stretches[:2], prepend=-1, append=-1).any(axis=0))
    return np.vstack([stretches[:3, changes[:-1]], stretches[3, changes[1:] - 1]])
