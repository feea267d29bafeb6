"""Near-duplicate detection for embeddings: filter candidates by binary code, then verify with exact cosine similarity.

Identical vectors are deduplicated into one node with a count. Each node is encoded as the binary code of its residual
from a centroid, stored with its correction factors and residual norm. Sampled code bits assign nodes to cells (hash
buckets) in several tables (see :mod:`tallywright.llm.code_tables`), and oversized cells are split into tiles of bounded
size. Tiles are processed in two passes:

1. Filter, using only the codes. A pair is pruned if the upper confidence bound of its estimated similarity is below
   the threshold, or if it was already compared in an earlier table.
2. Verify the remaining pairs exactly, joining in full vectors only for nodes that have a candidate pair in the tile.

Each tile emits a link count and one edge per linked node, never the full list of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywright.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    contract_to_stars,
)
from tallywright.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_list_array,
    as_rows,
    lists_to_matrix,
    make_record_batch,
)
from tallywright.llm.binary_codes import (
    MIN_CODE_BITS,
    Quantizer,
    find_candidate_pairs,
    rescale_vectors,
    normalize_vectors,
)
from tallywright.llm.code_tables import (
    POOL_BITS,
    RegionIndex,
    Region,
    Search,
    assign_regions,
    plan_atlas,
)
from tallywright.llm.graphs import EDGE_FIELDS, components, with_component
from tallywright.llm.training import take_bounded_sample
from tallywright.operators.frames import extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize_with_cleanup, materialize

CELL_KEY = ["dimensions", "region", "layer", "cell"]
TILE_KEY = [*CELL_KEY, "low_block", "high_block"]
CODE_FIELDS = "node long, dimensions int, region int, is_guest boolean, code binary, factors array<float>, cells array<long>"
ROWS_PER_STEP = 512
MAX_PAIRS_PER_CHUNK = 1 << 19

# Array of shape (2, n_pairs); each column holds the two endpoints of a pair.
Pairs = np.ndarray


def find_near_duplicate_vectors(
    vectors: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row (``vec_id``, ``embedding``).

    ``n_links`` is the number of other rows linked directly, and ``component_id`` is the smallest id in the row's
    connected component. Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows each get an output row and count as links of each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces an empty result.
    """
    return materialize_with_cleanup(
        vectors.sparkSession,
        "vector-duplicates",
        lambda: _find_duplicates(vectors, search),
    )


def _find_duplicates(vectors: DataFrame, search: Search) -> DataFrame:
    is_valid = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE) AND exists(embedding, x -> x <> 0)"
    digest = f"if({is_valid}, named_struct('a', xxhash64(0, embedding), 'b', xxhash64(1, embedding)), NULL)"
    hashed_df = extend(
        project(vectors, "vec_id", embedding="cast(embedding AS array<double>)"),
        digest=digest,
    )
    aggregations = {
        "copies": "count(*)",
        "first_id": "min(vec_id)",
        "embedding": "any_value(embedding)",
    }
    deduplicated_df = summarize(
        hashed_df.filter("digest IS NOT NULL"), ["digest"], **aggregations
    )
    nodes = materialize(
        extend(deduplicated_df, node="monotonically_increasing_id()"), "vectors"
    )

    links = materialize(_find_links(nodes, plan_index(nodes, search)), "vector-links")
    link_counts = look_up(
        nodes.drop("embedding"),
        summarize(links, ["node"], linked="sum(linked)"),
        ["node"],
    )
    clusters = materialize(
        with_component(link_counts, components(links)), "vector-groups"
    )
    labelled_df = look_up(
        clusters,
        summarize(clusters, ["component"], smallest_id="min(first_id)"),
        ["component"],
        "inner",
    )
    return project(
        look_up(hashed_df.drop("embedding"), labelled_df, ["digest"]),
        "vec_id",
        n_links="coalesce(copies - 1, 0) + coalesce(linked, 0)",
        component_id="bigint(coalesce(smallest_id, vec_id))",
        kept="vec_id <=> component_id",
    )


class CodeIndex:
    """Encodes vectors and evaluates a tile's pairs on the executors, using one region index per vector dimension."""

    def __init__(self, search: Search, region_indexes: dict[int, RegionIndex]):
        self.search = search
        self.atlases = region_indexes
        self.quantizer = Quantizer(search.seed)
        regions = [
            region
            for region_index in region_indexes.values()
            for region in region_index.regions
        ]
        pools = np.tile(
            np.arange(POOL_BITS, dtype=np.int16),
            (max((r.tables[0] for r in regions), default=0), 1),
        )
        max_key_bits = max((region.key_bits for region in regions), default=0)
        self._key_bits = (
            np.random.default_rng(search.seed)
            .permuted(pools, axis=1)[:, :max_key_bits]
            .copy()
        )

    def cells(
        self, bits: np.ndarray, norms: np.ndarray, region: Region, tables: int
    ) -> np.ndarray:
        """Return each vector's cell id, with one row per layer.

        Layer 0 is 0 for vectors in the region's core and -1 otherwise. Each later layer corresponds to one hash table.
        """
        pool = np.ascontiguousarray(
            bits[:, :, :MIN_CODE_BITS].reshape(len(bits), POOL_BITS).T
        )
        cells = np.zeros((tables + 1, len(bits)), np.int64)
        cells[0] -= norms >= region.radii[0]
        for bit_indices in self._key_bits[:tables, : region.key_bits].T:
            cells[1:] += cells[1:] + pool[bit_indices]
        return cells

    def coded(self, nodes: np.ndarray, vectors: np.ndarray) -> Iterator[Columns]:
        """Encode vectors of equal dimension, yielding the ``CODE_FIELDS`` columns for each non-empty region."""
        region_index = self.atlases[vectors.shape[1]]
        unit_vectors = normalize_vectors(vectors)
        primary_regions, membership = assign_regions(
            unit_vectors, region_index.centroids, self.search.reach
        )
        for region_id in np.flatnonzero(membership.any(axis=0)):
            in_region = membership[:, region_id]
            region = region_index.regions[region_id]
            residuals = unit_vectors[in_region] - region_index.centroids[region_id]
            norms = np.linalg.norm(residuals, axis=1).astype(np.float32)
            # A vector equal to the centroid has a zero residual, so any direction can be encoded for it.
            bits, factors = self.quantizer.encode(
                np.where(norms[:, None] > 0, residuals, 1)
            )
            tables = region.tables_for(norms)
            cells = self.cells(bits, norms, region, tables.max()).T[
                np.arange(tables.max() + 1) <= tables[:, None]
            ]
            keys = (
                np.full(len(bits), value) for value in (vectors.shape[1], region_id)
            )
            encoded = [row.tobytes() for row in np.packbits(bits, axis=2)], as_rows(
                np.column_stack([factors, norms])
            )
            yield nodes[in_region], *keys, primary_regions[
                in_region
            ] != region_id, *encoded, to_list_array(
                cells, lengths_to_offsets(tables + 1)
            )

    def undecided(self, tile: pa.Table) -> Iterator[Pairs]:
        """Yield, in chunks, the row indices of pairs that are assigned to this tile and pass the binary code filter."""
        dimensions, region_id, layer, _, low_block, high_block = (
            tile[name][0].as_py() for name in TILE_KEY
        )
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8)
        ).reshape(len(tile), 2, -1)
        factors = lists_to_matrix(tile["factors"])
        nodes = tile["node"].to_numpy()
        is_guest = tile["is_guest"].to_numpy()
        (first, second), norms = (
            self.quantizer.decode(bits, factors[:, :2], dimensions),
            factors[:, 2],
        )
        rows, columns = (
            np.flatnonzero(tile["block"].to_numpy() == block)
            for block in (low_block, high_block)
        )
        right_side = (second[columns], norms[columns])
        region = self.atlases[dimensions].regions[region_id]
        for chunk in np.array_split(
            rows, len(rows) * len(columns) // MAX_PAIRS_PER_CHUNK + 1
        ):
            left_side = first[chunk], norms[chunk]
            row, column = find_candidate_pairs(
                self.search.reach, left_side, right_side, self.search.standard_errors
            )
            left, right = chunk[row], columns[column]
            in_tile = ((low_block < high_block) | (nodes[left] < nodes[right])) & ~(
                is_guest[left] & is_guest[right]
            )
            if in_tile.any():
                unique_rows, pairs = _factorize(
                    np.stack([left[in_tile], right[in_tile]])
                )
                previous_layers = self.cells(
                    bits[unique_rows], norms[unique_rows], region, layer
                )[:layer]
                yield unique_rows[
                    _drop_previously_compared_pairs(pairs, previous_layers)
                ]

    def linked(self, tile: pa.Table) -> Iterator[Pairs]:
        """Yield the candidate pairs whose double-precision cosine similarity is at least the threshold."""
        vectors = rescale_vectors(lists_to_matrix(tile["embedding"]))
        norms = np.linalg.norm(vectors, axis=1)
        for pairs in self.undecided(tile):
            (rows, row), (columns, column) = map(_factorize, pairs)
            cosines = (vectors[rows] @ vectors[columns].T)[row, column] / norms[
                pairs
            ].prod(axis=0)
            yield pairs[:, cosines >= self.search.threshold]


def _factorize(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    present = np.bincount(numbers.ravel()) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[numbers]


def _drop_previously_compared_pairs(pairs: Pairs, layers: np.ndarray) -> Pairs:
    for cells in layers:
        left_cells, right_cells = cells[pairs]
        if not (pairs := pairs[:, (left_cells != right_cells) | (left_cells < 0)]).size:
            break
    return pairs


def plan_index(nodes: DataFrame, search: Search) -> CodeIndex:
    """Plan the index for a materialized (``node``, ``embedding``) table from at most ``search.sample_rows`` rows."""
    embeddings = project(nodes, "embedding", dimensions="size(embedding)")
    counts = dict(summarize(embeddings, ["dimensions"], n="count(*)").collect())
    # Groups of at most block_rows vectors share a single cell regardless of distribution, so they need no sample.
    dims_to_sample = [
        dimensions for dimensions, count in counts.items() if count > search.block_rows
    ]
    sample_df = take_bounded_sample(
        embeddings.filter(embeddings["dimensions"].isin(dims_to_sample)),
        search.sample_rows,
        "dimensions",
    )
    sample = sample_df.toArrow()

    def build_region_index(dimensions: int) -> RegionIndex:
        vectors = lists_to_matrix(
            sample.filter(pc.equal(sample["dimensions"], dimensions))["embedding"]
        ).reshape(-1, dimensions)
        return plan_atlas(normalize_vectors(vectors), counts[dimensions], search)

    return CodeIndex(
        search, {dimensions: build_region_index(dimensions) for dimensions in counts}
    )


def build_coded_tiles(nodes: DataFrame, index: CodeIndex) -> DataFrame:
    """Encode each node and replicate its code to its tiles: one per hash table, or several if the cell is oversized."""
    schema = ddl_to_arrow_schema(CODE_FIELDS)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, ROWS_PER_STEP)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_STEP)
        )
        for chunk in chunks:
            for dimensions in chunk["dimensions"].unique():
                group = chunk.filter(pc.equal(chunk["dimensions"], dimensions))
                for columns in index.coded(
                    group["node"].to_numpy(), lists_to_matrix(group["embedding"])
                ):
                    yield make_record_batch(columns, schema)

    codes = project(
        nodes, "node", "embedding", dimensions="size(embedding)"
    ).mapInArrow(encode_batches, CODE_FIELDS)
    cells_df = materialize(codes, "codes").selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (layer, cell)"
    )
    cells_df = cells_df.filter("cell >= 0")
    oversized_df = summarize(
        cells_df, CELL_KEY, blocks=f"ceil(count(*) / {index.search.block_rows})"
    ).filter("blocks > 1")
    cells_df = look_up(
        cells_df, materialize(oversized_df, "crowded-cells"), CELL_KEY
    ).fillna({"blocks": 1})
    tiles = extend(
        cells_df,
        block="pmod(xxhash64(node), blocks)",
        other_block="explode(sequence(0, blocks - 1))",
    )
    tiles = extend(
        tiles,
        low_block="least(block, other_block)",
        high_block="greatest(block, other_block)",
    )
    return tiles.select(*TILE_KEY, "node", "block", "is_guest", "code", "factors")


def _find_links(nodes: DataFrame, index: CodeIndex) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``linked`` row count there and a connected ``neighbor``."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for pairs in index.undecided(tile):
            is_candidate[pairs] = True
        return tile.filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile))
        stars = np.empty((2, 0), int)
        for pairs in index.linked(tile):
            link_counts += np.bincount(
                pairs.ravel(), copies[pairs[::-1]].ravel(), len(tile)
            )
            stars = contract_to_stars(*np.hstack([stars, pairs]))
        members, (leaves, roots) = np.flatnonzero(link_counts), stars
        neighbors = members.copy()
        neighbors[find_sorted_indices(members, leaves)] = roots
        return pa.table(
            [node_ids[members], node_ids[neighbors], link_counts[members].astype(int)],
            ["node", "neighbor", "linked"],
        )

    tiles = build_coded_tiles(nodes, index)
    candidates = tiles.groupBy(*TILE_KEY).applyInArrow(filter_candidates, tiles.schema)
    with_vectors = look_up(
        candidates, nodes.select("node", "copies", "embedding"), ["node"], "inner"
    )
    return with_vectors.groupBy(*TILE_KEY).applyInArrow(
        verify_candidates, f"{EDGE_FIELDS}, linked long"
    )
