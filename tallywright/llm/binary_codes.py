"""One-bit quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

A code holds the sign bits of the rotated vector, and its correction factor is the rotated vector's L1 norm. Applying
the inverse rotation to the signs and dividing by the factor reconstructs the vector, plus an orthogonal error with a
uniformly random direction. Each vector is encoded under two independent rotations, so the first code of one vector and
the second of another give an unbiased estimate of their inner product, whose variance can be computed from the codes.
"""

import numpy as np
from numpy.typing import ArrayLike

MIN_CODE_BITS = 256


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale as float64 to avoid overflow and underflow when squaring. The power-of-two scale preserves cosines."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


class Quantizer:
    """One-bit quantizer. Every task derives the same rotations from the seed and caches them per dimensionality."""

    def __init__(self, seed: int):
        self.seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def rotations(self, dimensions: int) -> np.ndarray:
        """Return two uniformly random isometries into a space with at least ``MIN_CODE_BITS`` dimensions."""
        if dimensions not in self._rotations:
            n_bits = max(MIN_CODE_BITS, -(-dimensions // 8) * 8)
            q, r = np.linalg.qr(
                np.random.default_rng([self.seed, dimensions]).standard_normal(
                    (2, n_bits, dimensions)
                )
            )
            self._rotations[dimensions] = (
                q * np.sign(r.diagonal(axis1=1, axis2=2))[:, None]
            )
        return self._rotations[dimensions]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sign bits of shape ``(n_vectors, 2, n_bits)`` and correction factors of shape ``(n_vectors, 2)``."""
        rotated = (
            normalize_vectors(vectors) @ self.rotations(vectors.shape[1]).mT
        ).swapaxes(0, 1)
        return rotated > 0, np.abs(rotated).sum(axis=2)

    def decode(
        self, bits: np.ndarray, factors: np.ndarray, dimensions: int
    ) -> np.ndarray:
        """Return two unbiased approximations of each vector, with shape ``(2, n_vectors, dimensions)``."""
        signs = bits.swapaxes(0, 1) * np.float32(2) - 1
        return (
            signs
            @ self.rotations(dimensions).astype(np.float32)
            / factors.T[:, :, None]
        )


def squared_errors(approximations: np.ndarray) -> np.ndarray:
    """Return the squared distance from each approximation to its unit vector, derived from the approximation's norm."""
    return np.maximum(np.vecdot(approximations, approximations) - 1, 1e-6)


def standard_error(
    left_error: ArrayLike, right_error: ArrayLike, cosine: ArrayLike, dimensions: int
) -> np.ndarray:
    """Return the standard error of an estimated inner product, given both squared errors and the true ``cosine``."""
    variances = (1 - np.square(cosine)) * np.add(left_error, right_error) + np.multiply(
        left_error, right_error
    )
    return np.sqrt(variances / max(dimensions - 1, 1))


def find_candidate_pairs(
    max_distance: float,
    left_residuals: tuple[np.ndarray, np.ndarray],
    right_residuals: tuple[np.ndarray, np.ndarray],
    z_score: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of residuals that may be within ``max_distance`` of each other.

    Residuals are given as approximate directions and exact norms. A pair with norms ``r`` and ``s`` needs an inner
    product of at least ``(r**2 + s**2 - max_distance**2) / 2``. One matrix multiplication prefilters all pairs against
    this threshold using the widest confidence bound, and per-pair bounds are computed only for the few that pass.
    """
    (left, left_norms), (right, right_norms) = left_residuals, right_residuals
    left_error = squared_errors(left)
    right_error = squared_errors(right)
    left_term, right_term = (
        norms**2 / 2 - max_distance**2 / 4 for norms in (left_norms, right_norms)
    )
    max_std_error = standard_error(
        left_error.max(initial=0), right_error.max(initial=0), 0, left.shape[1]
    )
    left_blocks = [
        left * left_norms[:, None],
        z_score * max_std_error * left_norms,
        -left_term,
        -np.ones(len(left)),
    ]
    right_blocks = [
        right * right_norms[:, None],
        right_norms,
        np.ones(len(right)),
        right_term,
    ]
    margins = (
        np.column_stack(left_blocks).astype(np.float32)
        @ np.column_stack(right_blocks).astype(np.float32).T
    )
    left_idx, right_idx = np.divmod(np.flatnonzero(margins >= 0), max(len(right), 1))

    norm_products = np.maximum(left_norms[left_idx] * right_norms[right_idx], 1e-12)
    min_cosine = ((left_term[left_idx] + right_term[right_idx]) / norm_products).clip(
        0, 1
    )
    pair_std_error = standard_error(
        left_error[left_idx], right_error[right_idx], min_cosine, left.shape[1]
    )
    is_candidate = (
        margins[left_idx, right_idx]
        >= z_score * (max_std_error - pair_std_error) * norm_products
    )
    return left_idx[is_candidate], right_idx[is_candidate]
