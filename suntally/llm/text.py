"""Vectorised tokenisation and hashing of text batches with NumPy, avoiding a Python loop over words.

The arrays use about 60 bytes per character, so tasks process short texts one slice at a time and long texts in
overlapping windows. An individual token is never split.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from suntally.llm.arrays import GOLDEN_GAMMA, group_offsets, mix64, group_ids
from suntally.session import settings_applied

# Approximate amount of text processed at a time. This bounds task memory and keeps the arrays in the CPU cache.
SLICE_BYTES = 1 << 18
_PROBE_BYTES = 1 << 13

# Character class for characters that each form their own token.
SINGLE_CHAR_TOKEN = 255
# Regex character ranges for scripts written without spaces between words: Thai, Lao, Tibetan and Myanmar,
# Khmer, kana, ideographs, compatibility ideographs, half-width kana, and the two planes of rare ideographs.
UNSPACED_SCRIPTS = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to a few slices, since larger batches only waste memory."""
    return settings_applied(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 16 * SLICE_BYTES}
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sanitise_text(column: str = "text") -> Column:
    """Prepare a text column for any operator: nulls become empty and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


@dataclass(frozen=True)
class Tokens:
    """Character offsets and hashes of a batch's tokens, in order, with the token count for each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def spaced(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-token ``values`` with ``padding`` zeros around each text, and each token's index in the result.

        Neighbours up to ``padding`` tokens away can then be looked up by offsetting that index.
        """
        positions = np.arange(len(values)) + (group_ids(self.counts) + 1) * padding
        padded = np.zeros(len(values) + (len(self.counts) + 1) * padding, values.dtype)
        padded[positions] = values
        return padded, positions


class TextBatch:
    """A batch of texts stored as one array of code points, with a newline after each text."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.joined = "\n".join([*strings, ""])
        self.bounds = group_offsets([len(string) + 1 for string in strings])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def __len__(self) -> int:
        return len(self.strings)

    def describe(
        self, func: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Map ``func`` over all characters, evaluating it once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self.points)

    def tokens(self, classify: Callable[[str], int]) -> Tokens:
        """Tokenise into maximal runs of one character class. Each ``SINGLE_CHAR_TOKEN`` character is its own token.

        Class zero marks separators, and ``classify`` must return it for newlines.
        """
        char_classes = self.describe(classify)
        boundaries = np.flatnonzero(
            (char_classes != np.roll(char_classes, 1))
            | (char_classes == SINGLE_CHAR_TOKEN)
        )
        start_idx = np.flatnonzero(char_classes[boundaries] != 0)
        starts = boundaries[start_idx]
        ends = boundaries[start_idx + 1]
        return Tokens(
            starts,
            ends,
            self.hashes(starts, ends),
            np.diff(starts.searchsorted(self.bounds)),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a case-insensitive polynomial hash of each span, using prefix sums over the batch."""
        size = len(self.points)
        powers = np.full(size + 1, GOLDEN_GAMMA, np.uint64).cumprod()
        prefix = np.zeros(size + 1, np.uint64)
        np.multiply(
            self.describe(lambda char: ord(char.lower()[0]) + 1, np.uint64),
            powers[:-1],
            out=prefix[1:],
        )
        prefix.cumsum(out=prefix)
        return mix64(
            (prefix[ends] - prefix[starts])
            * powers[size - starts]
            * pow(GOLDEN_GAMMA, -size, 1 << 64)
        )


class TextWindow(NamedTuple):
    """A batch of complete texts, or one segment of a long text with context tokens on each side.

    ``own`` and ``span`` select the segment's tokens and characters. ``offset`` is the whole window's character offset.
    """

    texts: TextBatch
    tokens: Tokens
    own: slice = slice(None)
    span: slice = slice(None)
    offset: int = 0

    @property
    def counts(self) -> np.ndarray:
        """The token count for each text, excluding context tokens."""
        return (
            self.tokens.counts
            if self.own.stop is None
            else np.array([self.own.stop - self.own.start])
        )


def utf8_bytes(texts: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated UTF-8 bytes of ``texts``."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    return memoryview(data or b"").cast("B")[
        bounds[texts.offset] : bounds[texts.offset + len(texts)]
    ]


def size_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield ranges of consecutive rows whose ``sizes`` sum to less than ``limit``. Oversized rows get their own range."""
    offsets, start = group_offsets(sizes + 64), 0
    while start < len(sizes):
        end = max(start + 1, offsets.searchsorted(offsets[start] + limit) - 1)
        yield slice(start, end)
        start = end


def row_ranges(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into consecutive ranges of about ``target_bytes`` of text. Oversized texts get their own range."""
    return size_ranges(pc.binary_length(texts).to_numpy(), target_bytes)


def find_split_points(
    text: memoryview, get_starts: Callable[[TextBatch], np.ndarray], context: int
) -> Iterator[list[int]]:
    """Yield split points for a long text, aligned to token starts and about ``SLICE_BYTES`` apart.

    Each is three byte offsets: the token ``context`` before the split, the split token, and the one ``context`` after.
    A position is skipped if its tokens are too long for enough of them to fit in the probe.
    """
    for offset in range(SLICE_BYTES, len(text) - _PROBE_BYTES, SLICE_BYTES):
        while text[offset] & 0xC0 == 0x80:
            offset += 1
        probe = str(text[offset : offset + _PROBE_BYTES], "utf-8", "ignore")
        starts = get_starts(TextBatch([probe]))
        if len(starts) > 2 * context + 2:
            yield [
                offset + len(probe[: starts[1 + step * context]].encode())
                for step in range(3)
            ]


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over ``texts`` in slices of about ``SLICE_BYTES``. Oversized texts get their own slice."""
    return (texts[rows] for rows in row_ranges(texts, SLICE_BYTES))


def iter_windows(
    texts: pa.Array, classify: Callable[[str], int], context: int
) -> Iterator[TextWindow]:
    """Partition a slice's tokens into windows, each extended by ``context`` tokens of overlap on both sides."""
    data = utf8_bytes(texts)
    splits = (
        list(
            find_split_points(
                data, lambda probe: probe.tokens(classify).starts, context
            )
        )
        if len(texts) == 1
        else []
    )
    if not splits:
        full_batch = TextBatch(texts.to_pylist())
        yield TextWindow(full_batch, full_batch.tokens(classify))
        return
    offset = 0
    for (left, start, _), (_, end, right) in pairwise(
        [[0] * 3, *splits, [len(data)] * 3]
    ):
        prefix, segment, suffix = (
            str(data[low:high], "utf-8")
            for low, high in pairwise((left, start, end, right))
        )
        batch = TextBatch([prefix + segment + suffix])
        span = (len(prefix), len(prefix) + len(segment))
        tokens = batch.tokens(classify)
        yield TextWindow(
            batch,
            tokens,
            slice(*tokens.starts.searchsorted(span)),
            slice(*span),
            offset - len(prefix),
        )
        offset += len(segment)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice (several short texts or one long text) at a time.

    The UDF is marked non-deterministic only to stop the optimizer from re-evaluating it for each use of its result.
    """

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices(texts)])

    return apply.asNondeterministic()(sanitise_text(column))
