"""Detect verbatim or lightly edited benchmark passages in documents.

Texts are compared as sequences of two-word shingles, ignoring case and punctuation. A passage is a sliding window with
as many shingles as the benchmark item, truncated at document boundaries, and is scored by weighted Jaccard similarity.
IDF weighting discounts shingles shared by many items, such as those of a question template.

The search is exact. A passage can only reach the threshold if it contains that fraction of the item's weight, so the
items' shingles are looked up in the document and every window with enough matching weight is verified.

The corpus is only scanned, never shuffled. A benchmark too large for one index is split into blocks, one scan each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tallywright.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    find_sorted_indices,
    concat_ranges,
    sum_lists,
)
from tallywright.llm.batches import (
    Columns,
    add_text_features,
    to_list_array,
    flat_map_texts,
)
from tallywright.llm.graphs import join_materialized
from tallywright.llm.text import CodePointBatch, is_word_character, hash_shingles
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize

SHINGLE_WORDS = 2
# Weights are quantized to integer multiples of this unit, so sums are exact and equally similar passages tie.
WEIGHT_UNIT = 2.0**-32
MATCH_FIELDS = (
    "doc_id long, text_hash long, item_id long, start long, end long, similarity double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A passage matches if its similarity is at least ``threshold``.

    Each corpus scan holds about ``block_shingles`` benchmark shingles in memory and processes about ``hits_per_step``
    of their occurrences at a time. Neither limit affects the results.
    """

    threshold: float = 0.5
    block_shingles: int = 1_000_000
    hits_per_step: int = 500_000


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best passage for each matching document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    The materialized result has ``doc_id``, ``text_hash``, ``item_id``, ``similarity``, and ``start`` and ``end`` as
    code point offsets. ``text_hash`` distinguishes rows with a duplicate or null id. Ties go to the earliest passage.
    Null texts and items with fewer than two words never match. Items are deduplicated, but duplicate documents each
    match. Other columns are ignored, and the result is empty if either input is. A 10 MB text needs about 200 MB of
    task memory.
    """
    item_shingles = _build_idf_weighted_shingles(benchmark)
    texts = project(
        documents, "text", doc_id="bigint(doc_id)", text_hash="xxhash64(text)"
    )
    n_blocks = item_shingles.count() // config.block_shingles + 1

    def scan_block(block: int) -> DataFrame:
        index = _ItemIndex(
            item_shingles.filter(f"pmod(item, {n_blocks}) = {block}").toArrow(), config
        )
        return materialize(
            flat_map_texts(texts, "text", MATCH_FIELDS, index.matches), "matches"
        )

    return stack(map(scan_block, range(n_blocks)))


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` (or 0) and the matched ``items`` for each row."""
    summary = summarize(
        matches,
        ["doc_id", "text_hash"],
        best="max(similarity)",
        ids="sort_array(collect_set(item_id))",
    )
    doc_keys = project(documents, "doc_id", text_hash="xxhash64(text)")
    return project(
        look_up(doc_keys, summary, ["doc_id", "text_hash"], match_nulls=True),
        "doc_id",
        contaminated="best IS NOT NULL",
        similarity="coalesce(best, 0D)",
        items="concat_ws(',', cast(ids AS array<string>))",
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the documents with no benchmark match, keeping all columns."""
    join_keys = {"doc_id": "document.doc_id", "text_hash": "xxhash64(document.text)"}
    nested = documents.select(struct("*").alias("document"))
    return join_materialized(
        nested, matches.select(*join_keys), join_keys, "anti"
    ).select("document.*")


class _ShingledTexts:
    """Ordered two-word shingle hashes for a batch of texts. A single-word text has no shingles."""

    def __init__(self, texts: list[str]):
        self.characters = CodePointBatch(texts)
        codes = self.characters.folded(is_word_character)
        self.words = self.characters.runs(codes > 0)
        hashes, bounds = hash_shingles(
            self.words.hashes(codes), self.words.bounds, SHINGLE_WORDS
        )
        one_word = self.words.per_text == 1
        self.hashes = np.delete(hashes, bounds[:-1][one_word])
        self.bounds = bounds - np.append(0, one_word.cumsum())

    def code_points(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Convert the shingle range ``[start, end)`` to code point offsets within its text."""
        shift = self.words.bounds[text_idx] - self.bounds[text_idx]
        text_start = self.characters.bounds[text_idx]
        return (
            self.words.starts[start + shift] - text_start,
            self.words.ends[end + shift] - text_start,
        )


def _build_idf_weighted_shingles(benchmark: DataFrame) -> DataFrame:
    """Materialize one row per shingle of each distinct ``item``, weighted by inverse document frequency over items."""

    def compute_shingles(texts: list[str]) -> Columns:
        shingled = _ShingledTexts(texts)
        return [to_list_array(shingled.hashes.view(np.int64), shingled.bounds)]

    items = project(benchmark, "text", item_id="bigint(item_id)").distinct()
    items = add_text_features(
        extend(items, item="xxhash64(item_id, text)"),
        "text",
        "shingles array<long>",
        compute_shingles,
    )
    items = materialize(items.drop("text"), "items")
    n_items = items.count()
    exploded = items.selectExpr(
        "item", "item_id", "posexplode(shingles) AS (place, shingle)"
    )
    weights = summarize(
        exploded, ["shingle"], weight=f"ln({n_items + 1} / count(DISTINCT item))"
    )
    return materialize(
        extend(
            look_up(exploded, weights, ["shingle"], "inner"),
            rarest=f"ln({n_items + 1})",
        ),
        "shingles",
    )


def _quantize_weights(weights: pa.ChunkedArray) -> np.ndarray:
    return np.ceil(weights.to_numpy() / WEIGHT_UNIT).astype(np.int64)


def _sliding_distinct_sums(
    hashes: np.ndarray, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Sum the rows of ``values`` over the distinct hashes in each sliding window that overlaps ``hashes``, in order."""
    order = np.argsort(hashes, kind="stable")
    duplicates = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    # Window i ends at hash i. A duplicate only counts once its previous occurrence has left the window.
    first_window = np.arange(len(hashes))
    first_window[order[duplicates + 1]] = np.maximum(
        order[duplicates + 1], order[duplicates] + window_size
    )
    deltas = np.zeros((len(hashes) + window_size, values.shape[1]), np.int64)
    np.add.at(deltas, first_window, values)
    deltas[window_size:] -= values
    return deltas[:-1].cumsum(axis=0)


class _ItemIndex:
    """In-memory index of one benchmark block: each item's sorted distinct shingles, plus the lookup keys."""

    def __init__(self, weighted_shingles: pa.Table, config: MatchConfig):
        table = weighted_shingles.sort_by(
            [("item", "ascending"), ("place", "ascending")]
        )
        starts = np.flatnonzero(table["place"].to_numpy() == 0)
        self.matching = config
        self.item_ids = table["item_id"].take(starts).to_pylist()
        items = list_parent_indices(np.append(starts, len(table)))
        hashes = table["shingle"].to_numpy().view(np.uint64)
        order = np.lexsort([hashes, items])
        distinct = np.delete(
            order,
            1 + np.flatnonzero((np.diff(items) == 0) & (np.diff(hashes[order]) == 0)),
        )
        self.lengths = np.bincount(items)
        self.bounds = lengths_to_offsets(np.bincount(items[distinct]))
        self.hashes = hashes[distinct]
        self.weights = _quantize_weights(table["weight"])[distinct]
        self.totals = sum_lists(self.weights, self.bounds)
        self.rarest = _quantize_weights(table["rarest"]).max(initial=0)
        self.keys, self.needed = self._keys()
        self.vocabulary, self.key_numbers = np.unique(
            self.hashes[self.keys], return_inverse=True
        )

    def _keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles to look up, grouped by item, and the minimum key weight a match needs for each item.

        An item's lowest-weight shingles, up to half the weight a match requires, are pruned because they are the most
        frequent and least selective. The search assumes they are always present, so pruning does not reduce recall.
        """
        items = list_parent_indices(self.bounds)
        min_weights = (self.matching.threshold * self.totals).astype(np.int64)
        order = np.lexsort([self.weights, items])
        prefix_sums = lengths_to_offsets(self.weights[order])
        pruned = (
            prefix_sums[1:] - prefix_sums[self.bounds[items]] < min_weights[items] // 2
        )
        return order[~pruned], min_weights - sum_lists(
            self.weights[order] * pruned, self.bounds
        )

    def matches(self, texts: list[str], batch: pa.RecordBatch) -> Columns:
        shingled = _ShingledTexts(texts)
        best: dict[tuple[int, int], tuple[int, int, float]] = {}
        for keys, positions in self._hits(shingled.hashes):
            for text_idx, item, *candidate_range in self._stretches(
                shingled, keys, positions
            ):
                if (
                    best_similarity := (
                        best[text_idx, item][-1] if (text_idx, item) in best else 0
                    )
                ) == 1:
                    continue
                start, end, similarity = self._best_passage(
                    shingled, text_idx, item, *candidate_range
                )
                if (
                    similarity > best_similarity
                    and similarity >= self.matching.threshold
                ):
                    best[text_idx, item] = (
                        *shingled.code_points(text_idx, start, end),
                        similarity,
                    )
        doc_keys = batch.select(["doc_id", "text_hash"]).take(
            pa.array([text_idx for text_idx, _ in best], pa.int64())
        )
        passage_columns = [
            [passage[field] for passage in best.values()] for field in range(3)
        ]
        return (
            *doc_keys.columns,
            [self.item_ids[item] for _, item in best],
            *passage_columns,
        )

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the key and position of every key occurrence in ``hashes``, in chunks that never split an item."""
        vocab_ids = find_sorted_indices(self.vocabulary, hashes)
        positions = np.flatnonzero(vocab_ids < len(self.vocabulary))
        positions = positions[np.argsort(vocab_ids[positions])]
        counts = np.bincount(vocab_ids[positions], minlength=len(self.vocabulary))
        matched = np.flatnonzero((counts > 0)[self.key_numbers])
        keys = self.keys[matched]
        vocab_ids = self.key_numbers[matched]
        offsets = lengths_to_offsets(counts)[vocab_ids]
        counts = counts[vocab_ids]
        items = np.searchsorted(self.bounds, keys, side="right") - 1
        chunk_ids = (
            lengths_to_offsets(counts)[np.searchsorted(items, items)]
            // self.matching.hits_per_step
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(keys)]
        ):
            yield keys[start:end].repeat(counts[start:end]), positions[
                concat_ranges(offsets[start:end], counts[start:end])
            ]

    def _stretches(
        self, shingled: _ShingledTexts, keys: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(text index, item, first, last)`` for each run of nearby candidates for a match's first key."""
        items = np.searchsorted(self.bounds, keys, side="right") - 1
        stride = len(shingled.hashes)
        order = np.argsort(items * stride + positions)
        items = items[order]
        positions = positions[order]
        prefix_sums = lengths_to_offsets(self.weights[keys[order]])
        texts = np.searchsorted(shingled.bounds, positions, side="right") - 1
        ends = np.minimum(positions + self.lengths[items], shingled.bounds[texts + 1])
        upper_bounds = (
            prefix_sums[
                np.searchsorted(items * stride + positions, items * stride + ends)
            ]
            - prefix_sums[:-1]
        )
        is_candidate = upper_bounds >= self.needed[items]
        texts = texts[is_candidate]
        items = items[is_candidate]
        positions = positions[is_candidate]
        is_run_start = np.ones(len(positions), bool)
        is_run_start[1:] = (
            (np.diff(texts) != 0)
            | (np.diff(items) != 0)
            | (np.diff(positions) > self.lengths[items[1:]])
        )
        for start, end in pairwise([*np.flatnonzero(is_run_start), len(positions)]):
            yield int(texts[start]), int(items[start]), int(positions[start]), int(
                positions[end - 1]
            )

    def _best_passage(
        self, shingled: _ShingledTexts, text_idx: int, item: int, first: int, last: int
    ) -> tuple[int, int, float]:
        """Return the start, end and similarity of the best passage overlapping shingles ``first`` to ``last``.

        Shingles that are not in the item get the maximum IDF weight.
        """
        item_slice = slice(self.bounds[item], self.bounds[item + 1])
        length = self.lengths[item]
        low = max(first - length + 1, shingled.bounds[text_idx])
        high = min(last + length, shingled.bounds[text_idx + 1])
        doc_hashes = shingled.hashes[low:high]
        weights = np.append(self.weights[item_slice], 0)[
            find_sorted_indices(self.hashes[item_slice], doc_hashes)
        ]
        window_sums = _sliding_distinct_sums(
            doc_hashes, np.column_stack([weights, weights == 0]), length
        )
        matched_weights, unmatched_counts = window_sums[
            first - low : last + length - low
        ].T
        similarities = matched_weights / (
            self.totals[item] + self.rarest * unmatched_counts
        )
        end = first + similarities.argmax() + 1
        return max(end - length, low), min(end, high), float(similarities.max())
