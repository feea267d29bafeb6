"""NumPy helpers for computation within a single task.

Variable-length lists are stored as one flat ``values`` array plus ``offsets``, where list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
from numpy.typing import ArrayLike


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finaliser, a well-mixed bijection on 64-bit values."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list along the last axis. Empty lists reduce to 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], axis=-1)
    result = np.zeros((*values.shape[:-1], len(non_empty)), reduced.dtype)
    result[..., non_empty] = reduced
    return result


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_lists(np.add, values, offsets)


def unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each list, their list offsets and their counts."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    distinct, _, counts = unique_per_list(values, np.array([0, len(values)]))
    return distinct, counts


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the ascending ``sorted_array``, or ``len(sorted_array)`` if it is missing."""
    if not len(sorted_array):
        return np.zeros(values.shape, np.int64)
    indices = np.searchsorted(sorted_array, values)
    return np.where(
        sorted_array.take(indices, mode="clip") == values, indices, len(sorted_array)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = nodes[roots] != nodes
    return nodes[non_root], nodes[roots[non_root]]
