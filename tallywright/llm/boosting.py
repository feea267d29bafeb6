"""Gradient-boosted decision trees for two classes, fitted on a bounded sample and applied inside tasks."""

from dataclasses import dataclass

import numpy as np

from tallywright.llm.arrays import sigmoid

NUM_BINS = 64
LEAF_L2_PENALTY = 1.0
FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees in heap order, one per row: node ``i`` has the children ``2i`` and ``2i + 1``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        total = np.full(len(examples), self.base)
        values = examples.ravel()
        row_starts = np.arange(len(examples)) * examples.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.ones(len(examples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    values.take(row_starts + features.take(nodes))
                    > thresholds.take(nodes)
                )
            total += leaves.take(nodes - len(leaves))
        return total


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    row_share: float = 1.0,
) -> BoostedTrees:
    """Newton boosting of the logistic loss over binned features. Without both classes the model is a constant.

    With a ``row_share`` below 1, each tree's splits are chosen on about that share of the rows, drawn in proportion to
    their gradients and weighted to make up for it.
    """
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (trees if 0 < labels.sum() < len(labels) else 0, 1 << depth)
    model = BoostedTrees(
        base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    if not len(model.leaves):
        return model

    cuts = np.stack([_cuts(column) for column in examples.T])
    binned = np.stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(cuts, examples.T, strict=True)
        ]
    )
    random = np.random.default_rng(0)
    rows = np.arange(len(labels))
    margins = np.full(len(labels), base)
    for tree in range(trees):
        predicted = sigmoid(margins)
        slopes, curvatures = labels - predicted, predicted * (1 - predicted)
        offered = random.permutation(len(cuts))[
            : int(np.ceil(FEATURE_FRACTION * len(cuts)))
        ]
        drawn, weights = (
            _subsample_rows(random, np.abs(slopes), row_share)
            if row_share < 1
            else (rows, 1)
        )
        cells, nodes = binned[offered].take(drawn, axis=1), np.zeros(
            len(labels), np.int64
        )
        weighted = slopes[drawn] * weights, curvatures[drawn] * weights
        for width in (1 << level for level in range(depth)):
            choices, bins = _find_best_splits(
                cells + nodes[drawn] * NUM_BINS, width, *weighted
            )
            features = offered[choices]
            model.features[tree, width : 2 * width] = features
            model.thresholds[tree, width : 2 * width] = cuts[features, bins]
            nodes = 2 * nodes + (
                binned.take((features * len(rows)).take(nodes) + rows)
                > bins.take(nodes)
            )
        slope, curvature = (
            np.bincount(nodes, values, 1 << depth) for values in (slopes, curvatures)
        )
        model.leaves[tree] = rate * slope / (curvature + LEAF_L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _subsample_rows(
    random: np.random.Generator, sizes: np.ndarray, share: float
) -> tuple[np.ndarray, np.ndarray]:
    chances = np.minimum(share * sizes / max(sizes.mean(), np.finfo(float).tiny), 1)
    drawn = np.flatnonzero(random.random(len(sizes)) < chances)
    return drawn, 1 / chances[drawn]


def _cuts(column: np.ndarray) -> np.ndarray:
    """Upper edges of the bins, halfway between distinct values. The last one is infinite."""
    values = np.unique(column).astype(np.float64)
    between = (values[1:] + values[:-1]) / 2
    if len(between) >= NUM_BINS:
        between = between[np.linspace(0, len(between) - 1, NUM_BINS - 1).astype(int)]
    return np.pad(between, (0, NUM_BINS - len(between)), constant_values=np.inf)


def _find_best_splits(
    cells: np.ndarray, width: int, slopes: np.ndarray, curvatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of a level's nodes, the feature and the last bin of the left child that lower the loss most."""

    def to_the_left(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, values, width * NUM_BINS).reshape(width, NUM_BINS)
            for row in cells
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    slope = to_the_left(slopes)
    curvature = to_the_left(curvatures)
    right_slope = slope[:, :, -1:] - slope
    right_curvature = curvature[:, :, -1:] - curvature
    gains = slope**2 / (curvature + LEAF_L2_PENALTY) + right_slope**2 / (
        right_curvature + LEAF_L2_PENALTY
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), NUM_BINS)
