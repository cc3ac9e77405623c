"""Shifted Hilbert curves over random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

AXES = 12
BITS_PER_AXIS = 5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``cells`` on a grid with ``2**bits`` cells per axis.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004). Keys are limited to 63 bits.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class Curve:
    """Maps vectors to Hilbert keys by projecting them near-uniformly into a shifted low-dimensional cube."""

    projection: np.ndarray
    centre: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Generate a random shift and random orthogonal axes, scaled to give ``sample`` unit variance."""
        dimension = sample.shape[1]
        axes, _ = np.linalg.qr(rng.normal(size=(dimension, min(AXES, dimension))))
        projection = axes / np.maximum((sample @ axes).std(axis=0), 1e-6)
        return cls(
            projection, (sample @ projection).mean(axis=0), rng.random(axes.shape[1])
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        # Approximate the normal CDF so that each projected coordinate is roughly uniform.
        uniform_coords = (
            1 + np.tanh(0.85 * (vectors @ self.projection - self.centre))
        ) / 2
        return hilbert_keys(
            (uniform_coords + self.shift) * 2 ** (BITS_PER_AXIS - 1), BITS_PER_AXIS
        )
