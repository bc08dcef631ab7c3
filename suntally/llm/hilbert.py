"""Shifted Hilbert curves over projections of a vector space (Liao, Lopez and Leutenegger, 2001)."""

from typing import NamedTuple

import numpy as np

from suntally.llm.arrays import sigmoid

_AXES, _BITS = 12, 5
# Maximum shift per axis, as a fraction of the data range. Shifting gives each curve different cell boundaries.
_MAX_SHIFT = 0.2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, at most 63 bits, of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = list(cells.T.astype(np.int32, order="C"))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


class HilbertCurves(NamedTuple):
    """Per-curve projection directions, scaled by the data's standard deviation, and shifts along those directions."""

    centre: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert indices, with one row per point and one column per curve."""
        keys = []
        for directions, shifts in zip(self.directions, self.shifts, strict=True):
            # The sigmoid maps normally distributed projections to roughly uniform values between 0 and 1.
            normalised = (
                sigmoid(1.7 * (points - self.centre) @ directions) + shifts
            ) / (1 + _MAX_SHIFT)
            keys.append(
                hilbert_keys(
                    np.minimum(normalised * (1 << _BITS), (1 << _BITS) - 1), _BITS
                )
            )
        return np.column_stack(keys)


def fit_curves(sample: np.ndarray, num_curves: int) -> HilbertCurves:
    """Fit curves that each start at a different axis of one random rotation, so they miss different neighbour pairs."""
    rng = np.random.default_rng(0)
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(
        rng.normal(size=(dimensions, min(dimensions, num_curves * _AXES)))
    )[0]
    rotation /= np.maximum((sample @ rotation).std(axis=0), 1e-9)
    num_axes = rotation.shape[1]
    axes = (
        np.arange(num_curves)[:, None] * num_axes // num_curves
        + np.arange(min(_AXES, num_axes))
    ) % num_axes
    shifts = rng.uniform(0, _MAX_SHIFT, axes.shape)
    return HilbertCurves(
        sample.mean(axis=0), rotation[:, axes].transpose(1, 0, 2).copy(), shifts
    )
