"""Token alignment between two tokenizers, A and B, for cross-tokenizer distillation.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is an A token and a B token whose byte
ranges overlap. The count of an id pair is the number of documents in which it is linked.

A lookup array maps each A id to its *twin*, the B id with identical bytes. Twin links, which include every exact
one-to-one group, are counted and looked up in a dense vocabulary-sized vector. Only the remaining *irregular* links
need a shuffle by id pair, after map-side aggregation.

Ids are packed into binary columns as little-endian integers of :attr:`Vocabulary.id_type`. Materialize the result of
:func:`encode_with_both_tokenizers` so that later steps do not reread or re-encode the text.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from tallywright.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    find_sorted_indices,
    sum_lists,
    value_counts,
)
from tallywright.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    pack_lists,
    unpack_lists,
    make_record_batch,
    split_rows_by_bytes,
    iter_text_slices,
)
from tallywright.llm.vocabularies import JointEncoder, Vocabulary
from tallywright.operators.frames import extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize_with_cleanup, materialize

TEXT_SLICE_BYTES = 4 << 20
ID_SLICE_BYTES = 1 << 18
MAX_BUFFERED_PAIRS = 2_000_000
MAX_BROADCAST_PAIRS = 2_000_000

COUNT_FIELDS = "a_id int, b_id int, n_documents long, is_twin boolean"
GROUP_FIELDS = "groups array<struct<end: long, a: array<int>, b: array<int>>>"
SCORE_FIELDS = (
    "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
    "_rare array<struct<a_id: int, b_id: int, n: long>>"
)


@dataclass(frozen=True)
class TokenizerPair:
    """Two vocabularies. ``twins`` maps each A id to the B id with identical bytes, or -1 if there is none."""

    a: Vocabulary
    b: Vocabulary
    twins: np.ndarray

    @classmethod
    def of(cls, a: Vocabulary, b: Vocabulary) -> "TokenizerPair":
        # If a byte-fallback token and a regular piece have the same bytes, the piece has the higher id and is used.
        b_token_to_id = {
            token: token_id for token_id, token in enumerate(b.tokens.to_pylist())
        }
        return cls(
            a,
            b,
            np.array(
                [b_token_to_id.get(token, -1) for token in a.tokens.to_pylist()],
                np.int32,
            ),
        )


def encode_with_both_tokenizers(
    documents: DataFrame, pair: TokenizerPair, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text``, prefixed with a space. Return the ``keep`` columns, ``a_ids`` and ``b_ids``.

    Text that is null, empty or does not round-trip byte for byte through both tokenizers produces no tokens. Special
    token strings are treated as plain text. Duplicate rows are preserved, other columns are ignored and empty input
    gives empty output. A 10 MB text needs about 300 MB of task memory in any step; a text without spaces needs as much
    as the tokenizers use to encode it in one piece.
    """
    fields = "a_ids binary, b_ids binary"
    schema = ddl_to_arrow_schema(fields)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or JointEncoder([pair.a, pair.b])
            for row_slice, texts in iter_text_slices(
                batch.columns[-1], TEXT_SLICE_BYTES
            ):
                yield _concat_columns(
                    batch[row_slice].select(range(len(keep))),
                    make_record_batch(encoder.encode(texts), schema),
                )

    text_df = documents.select(*keep, col("text").cast("string").alias("_text"))
    return text_df.mapInArrow(
        encode_batches, _extend_schema(text_df.drop("_text"), fields)
    )


def build_token_groups(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Replace the id columns from :func:`encode_with_both_tokenizers` with ``groups``.

    Each group holds its end byte offset and its A and B token ids.
    """
    schema = ddl_to_arrow_schema(GROUP_FIELDS)

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, alignment in _iter_alignments(batches, pair):
            yield _concat_columns(
                batch, make_record_batch([alignment.nested()], schema)
            )

    return encoded_df.mapInArrow(
        group_batches, _extend_schema(encoded_df.drop("a_ids", "b_ids"), GROUP_FIELDS)
    )


def count_links(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return a materialized table of linked ``(a_id, b_id)`` pairs with their document frequency, ``n_documents``.

    ``is_best`` flags the highest count per ``a_id``, including ties. ``is_twin`` flags pairs with identical bytes.
    """
    schema = ddl_to_arrow_schema(COUNT_FIELDS)
    twins = pair.twins
    b_vocab_size = len(pair.b.tokens)

    def aggregate_pairs(buffer: list[np.ndarray]) -> pa.RecordBatch:
        pair_keys, counts = value_counts(
            np.concatenate([np.empty(0, np.int64), *buffer])
        )
        return make_record_batch(
            [
                *np.divmod(pair_keys, b_vocab_size),
                counts,
                np.zeros(len(pair_keys), bool),
            ],
            schema,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twin_counts = np.zeros(len(twins), np.int64)
        buffer = []
        for _, alignment in _iter_alignments(batches, pair):
            twin_counts += np.bincount(
                alignment.once_per_text(alignment.is_twin, alignment.linked_a)[0],
                None,
                len(twins),
            )
            buffer.append(alignment.irregular_pairs()[0])
            if sum(map(len, buffer)) >= MAX_BUFFERED_PAIRS:
                yield aggregate_pairs(buffer)
                buffer = []
        yield aggregate_pairs(buffer)
        a_ids = np.flatnonzero(twin_counts)
        yield make_record_batch(
            [a_ids, twins[a_ids], twin_counts[a_ids], np.ones(len(a_ids), bool)], schema
        )

    def build_link_counts() -> DataFrame:
        partial_df = encoded_df.select("a_ids", "b_ids").mapInArrow(
            count_partition, COUNT_FIELDS
        )
        counts = materialize(
            summarize(
                partial_df, ["a_id", "b_id", "is_twin"], n_documents="sum(n_documents)"
            ),
            "pairs",
        )
        with_max_df = look_up(
            counts,
            summarize(counts, ["a_id"], highest="max(n_documents)"),
            ["a_id"],
            "inner",
        )
        return project(
            with_max_df, "* EXCEPT (highest)", is_best="n_documents = highest"
        )

    return materialize_with_cleanup(
        encoded_df.sparkSession, "link-counts", build_link_counts
    )


def score_alignments(
    encoded_df: DataFrame,
    pair: TokenizerPair,
    counts: DataFrame,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace the id columns from :func:`encode_with_both_tokenizers` with per-row alignment statistics.

    ``counts`` is the output of :func:`count_links`. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups
    and links. ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the pair counts of
    all links; pairs missing from ``counts`` contribute 0. ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. Rows
    without tokens get zeros and an empty string.

    Twin pairs and the ``broadcast_pairs`` most frequent irregular pairs are shipped to every task. Only rarer pairs
    are joined to their counts, so frequent pairs cannot skew the join.
    """
    irregular_df = counts.filter("NOT is_twin")
    has_rare = irregular_df.count() > broadcast_pairs
    frequent_df = (
        irregular_df.orderBy(desc("n_documents")).limit(broadcast_pairs)
        if has_rare
        else irregular_df
    )
    count_lookup = _PairCountLookup(
        counts.filter("is_twin").union(frequent_df).toArrow(), pair
    )
    schema = ddl_to_arrow_schema(SCORE_FIELDS)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = _build_id_strings(max(len(pair.a.tokens), len(pair.b.tokens)))
        for batch, alignment in _iter_alignments(batches, pair):
            sizes = map(
                np.diff,
                (
                    alignment.a_bounds,
                    alignment.b_bounds,
                    alignment.group_bounds(),
                    alignment.link_bounds,
                ),
            )
            n_best, count_sum, rare_links = count_lookup.weigh(alignment)
            yield _concat_columns(
                batch,
                make_record_batch(
                    [
                        *sizes,
                        n_best,
                        count_sum,
                        alignment.listed(id_strings),
                        rare_links,
                    ],
                    schema,
                ),
            )

    scored_df = encoded_df.mapInArrow(
        score_batches, _extend_schema(encoded_df.drop("a_ids", "b_ids"), SCORE_FIELDS)
    )
    return (
        _add_rare_link_scores(scored_df, irregular_df)
        if has_rare
        else scored_df.drop("_rare")
    )


def _add_rare_link_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    rows = materialize(extend(rows, _row="monotonically_increasing_id()"), "alignments")
    links = look_up(
        rows.selectExpr("_row", "inline(_rare)"), counts, ["a_id", "b_id"], "inner"
    )
    rare_scores = summarize(
        links,
        ["_row"],
        _n_best="sum(n * int(is_best))",
        _count_sum="sum(n * n_documents)",
    )
    totals = {
        name: expr(f"{name} + coalesce(_{name}, 0)") for name in ("n_best", "count_sum")
    }
    return (
        look_up(rows.drop("_rare"), rare_scores, ["_row"])
        .withColumns(totals)
        .drop("_row", "_n_best", "_count_sum")
    )


class _Alignment:
    """The links of a batch of texts, in flat arrays. Each span between consecutive token boundaries is one link."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        pair: TokenizerPair,
        a_lengths: np.ndarray,
        b_lengths: np.ndarray,
    ):
        self.a_ids, self.a_bounds = unpack_lists(rows["a_ids"], pair.a.id_type)
        self.b_ids, self.b_bounds = unpack_lists(rows["b_ids"], pair.b.id_type)
        a_offsets = lengths_to_offsets(a_lengths.take(self.a_ids))
        b_offsets = lengths_to_offsets(b_lengths.take(self.b_ids))
        end_flags = np.zeros(a_offsets[-1] + 1, np.uint8)
        end_flags[a_offsets[1:]] = 1
        end_flags[b_offsets[1:]] |= 2
        self.byte_bounds = a_offsets[self.a_bounds]
        self.ends = np.flatnonzero(end_flags > 0)
        self.link_bounds = np.searchsorted(self.ends, self.byte_bounds, side="right")

        end_flags = end_flags.take(self.ends)
        self.ends_group = end_flags == 3
        self.a_places, self.b_places = (
            lengths_to_offsets(is_end)[:-1]
            for is_end in (end_flags & 1, end_flags >> 1)
        )
        self.linked_a, self.linked_b = self.a_ids.take(self.a_places), self.b_ids.take(
            self.b_places
        )
        self.is_twin = pair.twins.take(self.linked_a) == self.linked_b
        self.b_size = len(pair.b.tokens)

    def once_per_text(
        self, mask: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the links selected by ``mask`` by key and text. Return keys, text indices and counts, sorted by key."""
        links = np.flatnonzero(mask)
        text_bits = len(self.link_bounds).bit_length()
        packed_keys, counts = value_counts(
            keys.take(links).astype(np.int64) << text_bits
            | list_parent_indices(self.link_bounds).take(links)
        )
        return packed_keys >> text_bits, packed_keys & (1 << text_bits) - 1, counts

    def irregular_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.once_per_text(
            ~self.is_twin, self.linked_a.astype(np.int64) * self.b_size + self.linked_b
        )

    def group_bounds(self) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(self.ends_group), self.link_bounds)

    def _cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the group offsets into the A tokens and into the B tokens."""
        last_links = np.flatnonzero(self.ends_group)
        return np.append(0, self.a_places.take(last_links) + 1), np.append(
            0, self.b_places.take(last_links) + 1
        )

    def nested(self) -> pa.ListArray:
        offsets, (a_splits, b_splits) = self.group_bounds(), self._cuts()
        ends = (
            self.ends[self.ends_group] - self.byte_bounds[list_parent_indices(offsets)]
        )
        id_lists = to_list_array(self.a_ids.astype(np.int32), a_splits), to_list_array(
            self.b_ids.astype(np.int32), b_splits
        )
        return to_list_array(
            pa.StructArray.from_arrays([ends, *id_lists], ["end", "a", "b"]), offsets
        )

    def listed(self, id_strings: pa.Array) -> pa.Array:
        """Format each text's groups as a string, using the lookup table from :func:`_build_id_strings`."""
        a_splits, b_splits = self._cuts()
        a_entries = 4 * self.a_ids.astype(np.int32)
        b_entries = 4 * self.b_ids.astype(np.int32)
        a_entries[a_splits[1:] - 1] += 1
        b_entries[b_splits[1:] - 1] += 2
        b_entries[self.b_bounds[self.b_bounds > 0] - 1] |= 3
        entries = np.empty(len(a_entries) + len(b_entries), np.int32)
        entries[
            np.arange(len(a_entries)) + np.repeat(b_splits[:-1], np.diff(a_splits))
        ] = a_entries
        entries[
            np.arange(len(b_entries)) + np.repeat(a_splits[1:], np.diff(b_splits))
        ] = b_entries
        string_bytes, offsets = unpack_lists(id_strings.take(entries), np.uint8)
        return pack_lists(string_bytes, offsets[self.a_bounds + self.b_bounds])


class _PairCountLookup:
    """Task-local lookup table of pair counts, encoded as ``2 * count + is_best``. Missing pairs map to 0."""

    def __init__(self, counts: pa.Table, pair: TokenizerPair):
        a_ids, b_ids, is_twin = (
            counts[name].to_numpy() for name in ("a_id", "b_id", "is_twin")
        )
        values = 2 * counts["n_documents"].to_numpy() + counts["is_best"].to_numpy()
        self.of_twins = np.zeros(len(pair.twins), np.int64)
        self.of_twins[a_ids[is_twin]] = values[is_twin]
        pair_keys = (
            a_ids[~is_twin].astype(np.int64) * len(pair.b.tokens) + b_ids[~is_twin]
        )
        order = np.argsort(pair_keys)
        self.pairs = pair_keys[order]
        self.of_pairs = np.append(values[~is_twin][order], 0)

    def weigh(
        self, alignment: _Alignment
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's partial ``n_best`` and ``count_sum``, and its irregular links missing from the lookup."""
        twin_values = self.of_twins.take(alignment.linked_a) * alignment.is_twin
        n_best = sum_lists(twin_values & 1, alignment.link_bounds)
        count_sum = sum_lists(twin_values >> 1, alignment.link_bounds)
        pair_keys, text_indices, occurrences = alignment.irregular_pairs()
        values = self.of_pairs.take(find_sorted_indices(self.pairs, pair_keys))
        np.add.at(n_best, text_indices, (values & 1) * occurrences)
        np.add.at(count_sum, text_indices, (values >> 1) * occurrences)

        missing = np.flatnonzero(values == 0)
        missing = missing[np.argsort(text_indices[missing])]
        id_arrays = (
            ids.astype(np.int32)
            for ids in np.divmod(pair_keys[missing], alignment.b_size)
        )
        links = pa.StructArray.from_arrays(
            [*id_arrays, occurrences[missing]], ["a_id", "b_id", "n"]
        )
        return (
            n_best,
            count_sum,
            to_list_array(
                links,
                np.searchsorted(text_indices[missing], np.arange(len(n_best) + 1)),
            ),
        )


def _iter_alignments(
    batches: Iterator[pa.RecordBatch], pair: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, _Alignment]]:
    """Split batches into size-bounded slices and yield each slice's non-id columns with its alignment."""
    token_lengths = [
        pc.binary_length(vocab.tokens).to_numpy() for vocab in (pair.a, pair.b)
    ]
    for batch in batches:
        for row_slice in split_rows_by_bytes(batch["a_ids"], ID_SLICE_BYTES):
            yield batch[row_slice].drop_columns(["a_ids", "b_ids"]), _Alignment(
                batch[row_slice], pair, *token_lengths
            )


def _build_id_strings(vocab_size: int) -> pa.Array:
    """Build a lookup table whose entry ``4 * id + n`` is the id followed by ``,``, ``|``, ``;`` or no separator."""
    ids = pa.array(np.arange(4 * vocab_size) >> 2).cast(pa.string())
    separators = pa.array([",", "|", ";", ""])
    return pc.binary_join_element_wise(
        ids, separators.take(np.arange(4 * vocab_size) & 3), ""
    ).cast(pa.large_binary())


def _extend_schema(rows: DataFrame, fields: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(fields)])


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [*left.columns, *right.columns], [*left.column_names, *right.column_names]
    )
