"""Arrow UDFs for checksums and fixed-offset integer fields of binary columns, for which Spark has no built-ins.

Both can be expressed in SQL, as a fold over the bytes and as ``conv(hex(substring(...)))``, but that is several
times slower than vectorizing over an Arrow batch. The UDFs are marked non-deterministic only to stop the
optimizer from duplicating the call in every filter on its result.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from suntally.session import register_pickle_by_value

register_pickle_by_value(__name__)

REFLECTED_POLYNOMIAL = 0xA001


class Crc16(NamedTuple):
    """A field spec for ``unpack``: the checksum of the byte range ``[first, end)``, with initial value ``start``."""

    first: int
    end: int
    start: int


def unpack(
    record: Column, size: int, fields: Mapping[str, tuple[int, str] | Crc16]
) -> Column:
    """Decode a record into a struct of integers, each a ``Crc16`` or an offset and NumPy dtype like ``(4, '>u2')``.

    All fields are null if the record is not exactly ``size`` bytes long.
    """

    def read_field(matrix: np.ndarray, field: tuple[int, str] | Crc16) -> np.ndarray:
        if isinstance(field, Crc16):
            offsets = np.arange(len(matrix)) * size + field.first
            return _compute_checksums(
                matrix.ravel(),
                offsets,
                np.full(len(matrix), field.end - field.first),
                field.start,
            )
        offset, dtype = field
        return matrix[:, offset : offset + np.dtype(dtype).itemsize].view(dtype)[:, 0]

    @arrow_udf(StructType([StructField(name, LongType()) for name in fields]))
    def unpack_batch(records: pa.Array) -> pa.Array:
        data, offsets, lengths = _get_binary_buffers(records)
        valid_mask = lengths == size
        matrix = np.zeros((len(records), size), np.uint8)
        matrix[valid_mask] = data[offsets[valid_mask, None] + np.arange(size)]
        columns = [
            pa.array(read_field(matrix, field).astype(np.int64), mask=~valid_mask)
            for field in fields.values()
        ]
        return pa.StructArray.from_arrays(columns, list(fields))

    return unpack_batch.asNondeterministic()(record)


def crc16(message: Column, start: int) -> Column:
    """Compute the CRC-16 used by both device protocols, with initial value ``start``. Returns null for null input."""

    @arrow_udf(IntegerType())
    def checksum(messages: pa.Array) -> pa.Array:
        null_mask = messages.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            _compute_checksums(*_get_binary_buffers(messages), start), mask=null_mask
        )

    return checksum.asNondeterministic()(message)


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and each value's offset and length. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8), offsets[:-1], np.diff(offsets)


def _compute_checksums(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, start: int
) -> np.ndarray:
    table = np.arange(256, dtype=np.int32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * REFLECTED_POLYNOMIAL

    # Sort by length so that the messages with a byte at a given position form a suffix of the batch.
    sort_order = np.argsort(lengths, kind="stable")
    offsets = offsets[sort_order]
    lengths = lengths[sort_order]
    state = np.full(len(offsets), start, np.int32)
    for position in range(lengths.max(initial=0)):
        first_active = lengths.searchsorted(position, side="right")
        active_state = state[first_active:]
        active_state[:] = (active_state >> 8) ^ table[
            (active_state ^ data[offsets[first_active:] + position]) & 0xFF
        ]
    return state[np.argsort(sort_order)]
