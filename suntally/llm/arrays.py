"""NumPy helpers for ragged arrays, stored as one flat array split into contiguous groups by counts or offsets."""

import numpy as np
import pyarrow as pa

# The SplitMix64 increment: an odd constant whose multiples are evenly distributed over the 64-bit range.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_combine(seeds: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered (seed, value) pair of integers."""
    return mix64(
        seeds.astype(np.uint64, copy=False) * GOLDEN_GAMMA
        + np.asarray(values).astype(np.uint64, copy=False)
        + 1
    )


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** bits`` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def group_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def group_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    sums = np.zeros((len(counts), *values.shape[1:]), dtype or values.dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, group_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


class GroupedCounter:
    """Per-group counter for values below ``2 ** 32``. Memory scales with the distinct (group, value) pairs."""

    def __init__(self) -> None:
        self._parts = []

    def add(self, values: np.ndarray, groups: np.ndarray) -> None:
        self._parts.append(np.unique((groups << 32) | values, return_counts=True))
        while len(self._parts) > 1 and len(self._parts[-2][0]) <= 2 * len(
            self._parts[-1][0]
        ):
            self._merge()

    def totals(self, group_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's distinct values, their frequencies, and the distinct count per group."""
        while len(self._parts) > 1:
            self._merge()
        keys, frequencies = self._parts[0]
        return (
            keys & 0xFFFFFFFF,
            frequencies,
            np.bincount(keys >> 32, minlength=group_count),
        )

    def _merge(self) -> None:
        keys, frequencies = map(
            np.concatenate, zip(self._parts.pop(), self._parts.pop(), strict=True)
        )
        frequencies = frequencies[keys.argsort(kind="stable")]
        keys.sort(kind="stable")
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self._parts.append((keys[run_starts], np.add.reduceat(frequencies, run_starts)))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Convert the groups to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Wrap the bytes of each group in a zero-copy Arrow binary array."""
    offsets = (values.itemsize * group_offsets(counts)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
