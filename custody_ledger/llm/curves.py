"""Shifted Hilbert curves over random projections of vectors, for maximum inner product search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_AXES = 10
KEY_BITS = 60
# Grid width per axis in standard deviations, and the maximum random shift as a fraction of that width.
_SPAN, _SHIFT = 6.0, 0.1


@dataclass(frozen=True)
class HilbertProjections:
    """One affine projection ``point @ axes + origin`` per Hilbert curve, mapping points into its unit cube."""

    largest_norm: float
    axes: np.ndarray
    origins: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, largest_norm: float, num_curves: int, seed: int
    ) -> HilbertProjections:
        """Draw random projection axes biased towards the sample's directions of highest variance."""
        rng = np.random.default_rng(seed)
        points = _project_to_unit_sphere(
            sample, np.zeros(len(sample), bool), largest_norm
        )
        centroid = points.mean(axis=0)
        centred = points - centroid
        num_axes = min(MAX_AXES, points.shape[1])
        axes = np.linalg.qr(
            centred.T @ rng.normal(size=(num_curves, len(points), num_axes))
        ).Q
        axes /= _SPAN * (centred @ axes).std(axis=(1, 2), keepdims=True) + 1e-12
        return cls(
            largest_norm,
            axes,
            0.5
            - centroid @ axes
            + rng.uniform(-_SHIFT, _SHIFT, (num_curves, num_axes)),
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return Hilbert indices with one row per vector and one column per curve."""
        points = _project_to_unit_sphere(vectors, is_query, self.largest_norm)
        bits = KEY_BITS // self.axes.shape[2]
        projections = (
            points @ axes + origin for axes, origin in zip(self.axes, self.origins)
        )
        grid_coords = (
            (coords * 2**bits).clip(0, 2**bits - 1) for coords in projections
        )
        return np.column_stack(
            [hilbert_index(cells.astype(np.int64), bits) for cells in grid_coords]
        )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    x = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(len(x)):
            in_upper_half = x[axis] >> level & 1
            swap_mask = (x[0] ^ x[axis]) & low_mask * (1 - in_upper_half)
            x[0] ^= swap_mask | low_mask * in_upper_half
            x[axis] ^= swap_mask
    index, parity = np.zeros(len(cells), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for coordinate in x:
            parity = parity ^ coordinate >> level & 1
            index = index << 1 | parity
    return index


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, largest_norm: float
) -> np.ndarray:
    """Scale the vectors and append one dimension to give them unit norm.

    This reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """
    with np.errstate(all="ignore"):
        norms = np.where(is_query, np.linalg.norm(vectors, axis=1), largest_norm)
        scaled = np.nan_to_num(vectors / norms[:, None], posinf=0, neginf=0)
    return np.column_stack(
        [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(min=0))]
    )
