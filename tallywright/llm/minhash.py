"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each text is hashed into two small collections of half-keys, and every (left, right) pair is the bucket key of one LSH
table. The default of 2 x 20 half-keys with 3 minhashes each gives 400 tables of 6 from 120 minhashes instead of 2,400.

1. Texts with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Only half-keys shared with another node are paired into bucket keys; most documents have none.
3. Each node is verified, on the full shingle sets, against the bucket leader it collides with in the most tables. This
   links a near-duplicate group of any size with one comparison per member.
4. Buckets that still span multiple components are resolved exactly by :mod:`tallywright.llm.set_links`.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tallywright.llm.arrays import unique_per_list, reduce_lists, splitmix64
from tallywright.llm.batches import Columns, add_text_features, to_list_array, as_rows
from tallywright.llm.graphs import components, join_materialized, with_component
from tallywright.llm.set_links import find_cross_component_edges
from tallywright.llm.text import CodePointBatch, hash_shingles
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize_with_cleanup, materialize

WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``percent``."""

    shingle_words: int = 5
    percent: int = 75
    halves: int = 20
    hashes_per_half: int = 3

    @property
    def miss_probability(self) -> float:
        """False negative rate for a pair at the threshold: 3.5 in 100,000 by default, lower for more similar pairs."""
        side_miss_probability = (
            1 - (self.percent / 100) ** self.hashes_per_half
        ) ** self.halves
        return 1 - (1 - side_miss_probability) ** 2


def find_near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row of ``doc_id`` and ``text``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields a single shingle.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked as kept.

    A null or blank text has no shingles and matches nothing. Duplicate rows, and rows that share an id, each get a
    result row for their own text. A null id is linked like any other, but is the component id only if the group has no
    other id. Other columns are ignored, and empty input gives empty output. A 10 MB text needs about 200 MB per task.
    """
    grouped_df = _with_representatives(documents, config)
    return project(
        grouped_df,
        "doc_id",
        "n_shingles",
        component_id="keeper.doc_id",
        kept="doc_id <=> component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, with all its columns, even if rows are duplicated.

    Rows with no words belong to no group and are all retained.
    """
    grouped_df = _with_representatives(documents, config).filter("n_shingles > 0")
    is_representative = "any(doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash)"
    flagged_df = summarize(
        grouped_df,
        ["doc_id", "text_hash"],
        is_keeper=is_representative,
        n_rows="count(*)",
    )
    duplicates_df = materialize(
        flagged_df.filter("n_rows > 1 OR NOT is_keeper"), "surplus"
    )

    packed_df = documents.select(struct("*").alias("document"))
    join_keys = {"doc_id": "document.doc_id", "text_hash": "xxhash64(document.text)"}
    retained_df = join_materialized(
        packed_df, duplicates_df.select(*join_keys), join_keys, "anti"
    )
    if not (
        repeated_keys_df := duplicates_df.filter("is_keeper").select(*join_keys)
    ).isEmpty():
        copies_df = join_materialized(packed_df, repeated_keys_df, join_keys, "semi")
        deduplicated_df = summarize(
            copies_df,
            list(join_keys.values()),
            one="min_by(document, to_json(document))",
        )
        retained_df = retained_df.union(deduplicated_df.select("one"))
    return retained_df.select("document.*")


def compute_shingle_sets(
    texts: list[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text and the offsets that delimit them."""
    characters = CodePointBatch(texts)
    words = characters.runs(
        characters.map(lambda character: character not in WHITE_SPACE)
    )
    codes = characters.map(
        lambda character: ord(character.lower() if character.isascii() else character),
        np.uint32,
    )
    return unique_per_list(
        *hash_shingles(words.hashes(codes), words.bounds, shingle_size)
    )[:2]


def compute_half_keys(
    hashes: np.ndarray, offsets: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Return one row per shingle set: the left half-keys (even values) followed by the right half-keys (odd values)."""
    n_halves = 2 * config.halves
    multipliers = (
        splitmix64(np.arange(n_halves * config.hashes_per_half)).astype(np.uint32) | 1
    )
    # Shingle hashes are already random, so multiplying by an odd number is enough to permute them.
    hashes32 = hashes.astype(np.uint32) | 1
    minhashes = np.stack(
        [
            reduce_lists(np.minimum, hashes32 * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    keys = splitmix64(np.arange(n_halves))
    for chunk in np.split(minhashes, config.hashes_per_half, axis=1):
        keys = splitmix64(keys + chunk)
    return (keys << 1 | (np.arange(n_halves) >= config.halves)).view(np.int64)


def _hash_shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        blake2b(hashes[start:end], digest_size=16).digest()
        for start, end in pairwise(offsets.tolist())
    ]


def _with_representatives(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``n_shingles``, with its group's first row as ``keeper``."""
    return materialize_with_cleanup(
        documents.sparkSession,
        "keepers",
        lambda: _find_representatives(documents, config),
    )


def _find_representatives(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_sketches(texts: list[str]) -> Columns:
        hashes, offsets = compute_shingle_sets(texts, config.shingle_words)
        return (
            np.diff(offsets),
            _hash_shingle_sets(hashes, offsets),
            as_rows(compute_half_keys(hashes, offsets, config)),
        )

    texts_df = project(documents, "doc_id", "text", text_hash="xxhash64(text)")
    sketches_df = add_text_features(
        texts_df,
        "text",
        "n_shingles long, digest binary, halves array<long>",
        compute_sketches,
    )
    sketches_df = materialize(sketches_df.drop("text"), "sketches")
    rows_df = extend(
        sketches_df, row="struct(doc_id IS NULL AS nameless, doc_id, text_hash)"
    )
    distinct_df = summarize(
        rows_df.filter("n_shingles > 0"),
        ["digest"],
        first="min(row)",
        halves="any_value(halves)",
    )
    nodes_df = materialize(
        extend(distinct_df, node="monotonically_increasing_id()"), "nodes"
    )

    candidates_df = _find_shared_half_keys(nodes_df)
    components_df = _find_linked_components(
        candidates_df, _recompute_shingle_sets(texts_df, candidates_df, config), config
    )
    grouped_df = materialize(
        with_component(nodes_df.drop("halves"), components_df), "groups"
    )
    representatives_df = look_up(
        grouped_df,
        summarize(grouped_df, ["component"], best="min(first)"),
        ["component"],
        "inner",
    )
    joined_df = look_up(
        rows_df, representatives_df.select("digest", "best"), ["digest"]
    )
    return project(
        joined_df, "doc_id", "text_hash", "n_shingles", keeper="coalesce(best, row)"
    )


def _find_shared_half_keys(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes that may collide in a table, with the ``lefts`` and ``rights`` they share with another node.

    Each half-key is replaced by a hash of the nodes that contain it. This merges half-keys with identical node sets,
    which would only produce redundant buckets.
    """
    halves_df = project(nodes_df, "node", half="explode(halves)")
    shared_df = summarize(
        halves_df, ["half"], n="count(*)", holders="bit_xor(xxhash64(node))"
    ).filter("n > 1")
    rekeyed_df = join_materialized(
        halves_df, materialize(shared_df.drop("n"), "halves"), ["half"], "inner"
    )
    side_expr = "collect_set(holders) FILTER (WHERE half & 1 = {})".format
    paired_df = summarize(
        rekeyed_df, ["node"], lefts=side_expr(0), rights=side_expr(1)
    ).filter("size(lefts) > 0 AND size(rights) > 0")
    return materialize(
        look_up(paired_df, nodes_df.select("node", "first"), ["node"], "inner"),
        "shared-halves",
    )


def _recompute_shingle_sets(
    texts_df: DataFrame, candidates_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``shingles``, recomputed from the text only for the nodes that need verification."""
    keys_df = candidates_df.select("node", "first.doc_id", "first.text_hash")
    node_texts_df = join_materialized(
        texts_df, keys_df, ["doc_id", "text_hash"], "inner"
    ).select("node", "text")
    node_texts_df = node_texts_df.dropDuplicates(["node"])

    def compute_shingles(texts: list[str]) -> Columns:
        hashes, offsets = compute_shingle_sets(texts, config.shingle_words)
        return [to_list_array(hashes.view(np.int64), offsets)]

    return materialize(
        add_text_features(
            node_texts_df, "text", "shingles array<long>", compute_shingles
        ).drop("text"),
        "sets",
    )


def _build_bucket_keys(candidates_df: DataFrame) -> DataFrame:
    lefts_df = extend(candidates_df, left_half="explode(lefts)")
    return extend(
        extend(lefts_df, right_half="explode(rights)"),
        bucket="xxhash64(left_half, right_half)",
    )


def _find_linked_components(
    candidates_df: DataFrame, shingles_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the connected components formed by verified edges between nodes that share a bucket."""
    components_df = components(
        _verify_pairs(
            _pair_with_bucket_leaders(candidates_df), shingles_df, config.percent
        )
    )
    grouped_df = materialize(
        with_component(candidates_df.drop("first"), components_df), "led"
    )
    buckets_df = _build_bucket_keys(grouped_df).select("bucket", "node", "component")
    mixed_buckets_df = summarize(
        buckets_df, ["bucket"], mixed="min(component) < max(component)"
    ).filter("mixed")
    unresolved_df = (
        look_up(buckets_df, mixed_buckets_df, ["bucket"], "semi")
        .select("node", "component")
        .distinct()
    )
    unresolved_shingles_df = materialize(
        look_up(shingles_df, unresolved_df, ["node"], "inner"), "unsettled"
    )
    if unresolved_shingles_df.isEmpty():
        return components_df
    known_edges_df = project(components_df, "node", neighbor="component")
    return components(
        stack(
            [
                known_edges_df,
                find_cross_component_edges(unresolved_shingles_df, config.percent),
            ]
        )
    )


def _pair_with_bucket_leaders(candidates_df: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``neighbor``, other than itself, that leads the largest number of its buckets."""
    buckets_df = _build_bucket_keys(candidates_df).select("bucket", "node")
    pairs_df = look_up(
        buckets_df,
        summarize(buckets_df, ["bucket"], leader="min(node)"),
        ["bucket"],
        "inner",
        where="leader < node",
    )
    collision_counts_df = summarize(pairs_df, ["node", "leader"], tables="count(*)")
    return summarize(
        collision_counts_df, ["node"], neighbor="min(struct(-tables, leader)).leader"
    )


def _verify_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, threshold_percent: int
) -> DataFrame:
    left_df = look_up(pairs_df, shingles_df, ["node"], "inner")
    intersection_size = "size(array_intersect(shingles, theirs))"
    is_similar = f"{100 + threshold_percent}L * {intersection_size} >= {threshold_percent}L * (size(shingles) + size(theirs))"
    return look_up(
        left_df,
        project(shingles_df, neighbor="node", theirs="shingles"),
        ["neighbor"],
        "inner",
        where=is_similar,
    )
