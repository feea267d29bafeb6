"""Plan locality-sensitive hashing (LSH) of unit vectors into cells (hash buckets), using a bounded sample.

Real embeddings are anisotropic, so hashing their raw sign bits would skew most of them into a few cells. Each vector is
therefore encoded by its residual from the nearest centroid. It is also replicated to any lower-indexed centroid whose
region is within ``reach``, the maximum distance of a match, so every close pair shares exactly one region that is the
primary region of at least one of the two.

For a residual of length ``r``, the angle to a close vector, measured at the centroid, is at most ``asin(reach / r)``.
This determines how many hash tables each vector needs to meet the target miss probability. Vectors in the *core*, the
area near the centroid where too many tables would be needed, also share one cell that is compared by brute force.

Centroids, key lengths and core radii are chosen from the cell loads estimated on the sample. The sample affects only
cost, never recall.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from tallywright.llm.binary_codes import MIN_CODE_BITS

POOL_BITS = 2 * MIN_CODE_BITS
MAX_KEY_BITS = 40
MAX_TABLES = 16_384
NUM_RINGS = 40
CENTROID_COUNTS = (1, 4, 16, 64)
KMEANS_ITERATIONS = 8
PAIR_SAMPLE_ROWS = 256
# Allows for rounding error in stored norms and single-precision products.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Search:
    """Similarity search settings. Pairs with a cosine similarity of at least ``threshold`` match.

    A pair exactly at the threshold is missed with ``miss_probability``, whatever the data distribution. The target cell
    size is ``cell_rows`` nodes, and cells larger than ``block_rows`` are split into blocks. The confidence bound is
    ``standard_errors`` above the estimate. Planning uses at most ``sample_rows`` vectors.
    """

    threshold: float = 0.95
    miss_probability: float = 1e-4
    standard_errors: float = 5.0
    cell_rows: int = 512
    block_rows: int = 2048
    sample_rows: int = 4096
    seed: int = 0

    @property
    def reach(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + ROUNDING_TOLERANCE)


@dataclass(frozen=True)
class Region:
    """LSH plan for one region. Norms from ``radii[i]`` up use ``tables[i]`` tables; below ``radii[0]`` is the core."""

    key_bits: int
    radii: np.ndarray
    tables: np.ndarray
    cost: float

    def tables_for(self, norms: np.ndarray) -> np.ndarray:
        return self.tables[
            np.maximum(np.searchsorted(self.radii, norms, side="right") - 1, 0)
        ]


@dataclass(frozen=True)
class RegionIndex:
    """Centroids and region plans for vectors of one dimensionality."""

    centroids: np.ndarray
    regions: list[Region]


def plan_atlas(sample: np.ndarray, n_nodes: int, config: Search) -> RegionIndex:
    """Return the lowest-cost index for ``n_nodes`` unit vectors distributed like ``sample``, which may be empty."""
    if len(sample) < 2:
        return RegionIndex(
            np.zeros((1, sample.shape[1])), [_plan_brute_force_region(n_nodes, config)]
        )

    def plan_index(n_centroids: int) -> RegionIndex:
        centroids = _k_means(sample, n_centroids, np.random.default_rng(config.seed))
        membership = assign_regions(sample, centroids, config.reach)[1]
        residuals = [
            sample[mask] - centroid
            for mask, centroid in zip(membership.T, centroids, strict=True)
        ]
        return RegionIndex(
            centroids,
            [
                _plan_region(res, n_nodes * len(res) / len(sample), config)
                for res in residuals
            ],
        )

    centroid_counts = [
        count
        for count in CENTROID_COUNTS
        if count == 1 or count * config.cell_rows < n_nodes
    ]
    return min(
        map(plan_index, centroid_counts),
        key=lambda index: sum(region.cost for region in index.regions),
    )


def assign_regions(
    vectors: np.ndarray, centroids: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's primary region and a vector-by-region membership mask that includes replicas."""
    distances = _squared_distances(vectors, centroids)
    primary = distances.argmin(axis=1)
    centroid_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    near_boundary = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * max_distance * centroid_distances[primary]
    )
    return primary, near_boundary & (np.arange(len(centroids)) <= primary[:, None])


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return 1 + np.vecdot(centroids, centroids) - 2 * vectors @ centroids.T


def _estimate_cell_loads(
    bit_match_probs: np.ndarray, n_nodes: float, config: Search
) -> list[float]:
    """Estimate collisions per node for keys of 1, 2, ... bits, given the per-bit match probability of sampled pairs."""
    collision_probs = bit_match_probs
    loads = [n_nodes * bit_match_probs.mean()]
    while loads[-1] > config.cell_rows and len(loads) < MAX_KEY_BITS:
        collision_probs = collision_probs * bit_match_probs
        loads.append(n_nodes * collision_probs.mean())
    return loads


@cache
def _min_tables_needed(key_bits: int, angle: float, miss_probability: float) -> int:
    """Return the fewest tables that meet ``miss_probability`` at ``angle``, or ``MAX_TABLES + 1`` if none suffice.

    All tables sample their keys from one shared pool of bits, so this averages over the Hamming distance in that pool.
    """
    flip_prob = angle / math.pi
    hamming = np.arange(POOL_BITS + 1)
    log_binomials = np.append(0, np.cumsum(np.log(hamming[:0:-1] / hamming[1:])))
    pmf = np.exp(
        log_binomials
        + hamming * math.log(flip_prob)
        + hamming[::-1] * math.log1p(-flip_prob)
    )
    bit_indices = np.arange(key_bits)[:, None]
    table_miss_probs = 1 - (
        np.maximum(POOL_BITS - hamming - bit_indices, 0) / (POOL_BITS - bit_indices)
    ).prod(axis=0)
    low, high = 0, MAX_TABLES + 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (low, mid)
            if pmf @ table_miss_probs**mid <= miss_probability
            else (mid, high)
        )
    return high


def _estimate_cell_cost(load: float, config: Search) -> float:
    """Estimate the cost per cell entry, in tile rows. Comparing with a block costs about as much as shuffling to it."""
    return max(1, 0.5 + load / config.block_rows) + load / config.block_rows


def _plan_brute_force_region(n_nodes: float, config: Search) -> Region:
    return Region(
        0,
        np.array([np.inf]),
        np.array([0]),
        n_nodes * _estimate_cell_cost(n_nodes, config),
    )


def _plan_region(residuals: np.ndarray, n_nodes: float, config: Search) -> Region:
    plans = [_plan_brute_force_region(n_nodes, config)]
    norms = np.linalg.norm(residuals, axis=1)
    directions = (residuals / np.maximum(norms, ROUNDING_TOLERANCE)[:, None])[
        :PAIR_SAMPLE_ROWS
    ]
    cosines = (directions @ directions.T)[np.triu_indices(len(directions), 1)]
    if not len(cosines):
        return plans[0]
    radii = config.reach / np.sin(
        np.geomspace(1.2, min(config.reach / 2, 1), NUM_RINGS)
    )
    ring_sizes = (
        np.bincount(
            np.searchsorted(radii, norms, side="right"), minlength=NUM_RINGS + 1
        )
        * n_nodes
        / len(norms)
    )
    for key_bits, load in enumerate(
        _estimate_cell_loads(
            1 - np.arccos(cosines.clip(-1, 1)) / np.pi, n_nodes, config
        ),
        start=1,
    ):
        angles = np.arcsin(config.reach / radii).tolist()
        table_counts = np.array(
            [
                _min_tables_needed(key_bits, angle, config.miss_probability)
                for angle in angles
            ]
        )
        for first_ring in np.flatnonzero(table_counts <= MAX_TABLES):
            core_size = ring_sizes[: first_ring + 1].sum()
            n_entries = (
                core_size * table_counts[first_ring]
                + ring_sizes[first_ring + 1 :] @ table_counts[first_ring:]
            )
            cost = core_size * _estimate_cell_cost(
                core_size, config
            ) + n_entries * _estimate_cell_cost(load, config)
            plans.append(
                Region(key_bits, radii[first_ring:], table_counts[first_ring:], cost)
            )
    return min(plans, key=lambda plan: plan.cost)


def _k_means(
    sample: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ style seeding. Empty clusters are dropped."""
    seeds, min_distances = [], np.ones(len(sample))
    for _ in range(n_centroids):
        seeds.append(
            sample[
                rng.choice(len(sample), p=min_distances**2 / (min_distances**2).sum())
            ]
        )
        min_distances = np.minimum(
            min_distances, np.maximum(1 - sample @ seeds[-1], ROUNDING_TOLERANCE)
        )
    centroids = np.array(seeds)
    for _ in range(KMEANS_ITERATIONS):
        assignments = _squared_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
