"""Scalar quantisation of vectors into compact codes, used to rank candidates without shuffling the full vectors."""

import numpy as np
import pyarrow as pa

from suntally.llm.arrays import to_binary_array

# Supported bit widths per vector component. The last one stores the components unquantised.
PRECISIONS = (4, 8, 16, 64)
LOSSLESS = PRECISIONS[-1]


def encode(vectors: np.ndarray, bits: int) -> pa.BinaryArray:
    """Quantise row vectors of norm at most 1 into a scale factor and uniformly spaced levels.

    The scale preserves a code's inner product with its original vector, so the error is smallest for nearby queries.
    """
    if bits == LOSSLESS:
        return to_binary_array(vectors.ravel(), np.full(len(vectors), vectors.shape[1]))
    zero_point = (2**bits - 1) / 2
    tiny = np.finfo(np.float64).tiny
    levels = np.rint(
        vectors
        / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
        * zero_point
        + zero_point
    )
    scales = (vectors**2).sum(axis=1) / np.maximum(
        (vectors * (levels - zero_point)).sum(axis=1), tiny
    )
    packed = levels.astype("<u2" if bits == 16 else np.uint8)
    if bits == 4:
        packed = np.pad(packed, ((0, 0), (0, packed.shape[1] % 2)))
        packed = packed[:, ::2] | packed[:, 1::2] << 4
    codes = np.hstack(
        [scales.astype("<f4")[:, None].view(np.uint8), packed.view(np.uint8)]
    )
    return to_binary_array(codes.ravel(), np.full(len(codes), codes.shape[1]))


def decode(codes: pa.Array | pa.ChunkedArray, bits: int, dimensions: int) -> np.ndarray:
    """Reconstruct vectors from a non-empty array of codes."""
    data = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    if bits == LOSSLESS:
        return data.view(np.float64)
    levels = data[:, 4:].view("<u2" if bits == 16 else np.uint8)
    if bits == 4:
        levels = np.stack([levels & 15, levels >> 4], axis=2).reshape(len(codes), -1)[
            :, :dimensions
        ]
    return (levels - (2**bits - 1) / 2) * data[:, :4].view("<f4")
