"""Length-delimited records with masked checksums, using TFRecord framing.

A record consists of the payload length (8 bytes), the length checksum (4), the payload, and the payload checksum (4),
all little-endian. Each checksum is a CRC-32C masked by rotating it and adding a constant, because a plain CRC detects
errors poorly on data that itself contains CRCs.
"""

import struct
from collections.abc import Sequence

import numpy as np

from suntally.llm.arrays import group_offsets, places

FRAME_BYTES = 16
# The reflected Castagnoli polynomial, and the constant that the format adds to a rotated checksum.
_POLYNOMIAL, _MASK_SHIFT = 0x82F63B78, 0xA282EAD8
# This prefix takes a zeroed CRC register to all ones, the CRC-32C initial state.
_PREAMBLE = bytes.fromhex("54641f64")
_LANE_BITS = 4
_LANE_BYTES = 4 << _LANE_BITS


class CorruptRecordError(ValueError):
    """Raised when a record has an invalid length or checksum. ``number`` is its index among the records being read."""

    def __init__(self, number: int) -> None:
        super().__init__(f"record {number} has a wrong length or checksum")
        self.number = number


class RecordFramer:
    """Frames and validates records in batches."""

    def __init__(self) -> None:
        tables = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
        for _ in range(32):
            tables = tables >> 1 ^ (tables & 1) * np.uint32(_POLYNOMIAL)
        # Entry k holds the lookup tables, one per 16-bit half, that advance a register over 2 ** k zero words.
        self._leaps = [tables]

    def frame(self, payloads: Sequence[bytes]) -> list[bytes]:
        lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
        parts = zip(
            lengths,
            self._masked(lengths),
            payloads,
            self._masked(payloads),
            strict=True,
        )
        return [b"".join(record) for record in parts]

    def unframe(self, records: Sequence[memoryview]) -> list[memoryview]:
        """Return the payloads, raising ``CorruptRecordError`` on the first truncated or corrupted record."""
        lengths = [record[:8] for record in records]
        payloads = [record[12:-4] for record in records]
        records_with_crcs = zip(
            records, self._masked(lengths), self._masked(payloads), strict=True
        )
        for index, (record, length_crc, payload_crc) in enumerate(records_with_crcs):
            if (
                record[:12] != struct.pack("<q", len(record) - FRAME_BYTES) + length_crc
                or record[-4:] != payload_crc
            ):
                raise CorruptRecordError(index)
        return payloads

    def crc32c(self, messages: Sequence[bytes | memoryview]) -> np.ndarray:
        """Compute the CRC-32C of each message.

        A CRC is linear and unaffected by leading zeros, so messages are left-padded to a whole number of lanes and the
        computation is vectorised across lanes. Each lane's result is then advanced over the remaining lanes of its
        message in power-of-two steps.
        """
        lane_counts = np.array(
            [-(-(len(message) + 4) // _LANE_BYTES) for message in messages], np.int64
        )
        prefixes = (
            _PREAMBLE.rjust(-(len(message) + 4) % _LANE_BYTES + 4, b"\0")
            for message in messages
        )
        padded = b"".join(
            part for pair in zip(prefixes, messages, strict=True) for part in pair
        )
        registers = np.zeros(lane_counts.sum(), np.uint32)
        for words in np.frombuffer(padded, "<u4").reshape(-1, 1 << _LANE_BITS).T:
            registers = self._leap(registers ^ words, 0)
        remaining_lanes = np.repeat(lane_counts - 1, lane_counts) - places(lane_counts)
        for bit in range(int(remaining_lanes.max(initial=0)).bit_length()):
            active_lanes = np.flatnonzero(remaining_lanes >> bit & 1)
            registers[active_lanes] = self._leap(
                registers[active_lanes], bit + _LANE_BITS
            )
        return ~np.bitwise_xor.reduceat(registers, group_offsets(lane_counts)[:-1])

    def _masked(self, messages: Sequence[bytes | memoryview]) -> list[bytes]:
        checksums = self.crc32c(messages)
        masked = (checksums >> 15 | checksums << 17) + np.uint32(_MASK_SHIFT)
        return [struct.pack("<I", checksum) for checksum in masked.tolist()]

    def _leap(self, registers: np.ndarray, exponent: int) -> np.ndarray:
        while len(self._leaps) <= exponent:
            self._leaps.append(self._leap(self._leaps[-1], len(self._leaps) - 1))
        low_table, high_table = self._leaps[exponent]
        return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)
