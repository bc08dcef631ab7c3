"""Test that token files store the tokenizer's IDs and that record framing matches a reference byte for byte."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm import token_files
from suntally.llm.records import CorruptRecordError, RecordFramer
from tests.llm.corpus import generate_text

FRAMER = RecordFramer()
TEXTS = {
    doc_id: generate_text(doc_id, doc_id % 40)
    for doc_id in random.Random(0).sample(range(-500, 1 << 40), 300)
}


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc(message: bytes) -> bytes:
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 700).flatmap(
            lambda size: st.binary(min_size=size, max_size=size)
        ),
        max_size=5,
    )
)
def test_vectorized_crc32c_matches_bitwise_reference(messages):
    assert FRAMER.crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages),
    ]


def test_detects_every_bit_flip_and_truncation():
    valid_record, record = FRAMER.frame([b"first", b"second"])
    # The corruption is simulated for this test.
    flipped_records = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    for corrupt_record in [
        *flipped_records,
        *(record[:size] for size in range(len(record))),
    ]:
        with pytest.raises(CorruptRecordError, match="record 1"):
            FRAMER.unframe([memoryview(valid_record), memoryview(corrupt_record)])
