"""Split texts into pre-tokens so that the tokenizer encodes each distinct pre-token only once."""

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from suntally.llm.arrays import group_offsets, group_sums, to_list_array
from suntally.llm.text import (
    TextBatch,
    release_memory,
    row_ranges,
    find_split_points,
    iter_slices,
    utf8_bytes,
)

_SPACE, _ATTACHED, _LETTER, _DIGIT, _SYMBOL = range(5)
_EXAMPLE_CHARS = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
_SELF_CHECK_TEXT = "It's 3:45pm --  don't\n\nstop (éh, naïve?)\tx2y... "
_WORDS_PER_CALL = 64
# Each task caches token ids for this many bytes of distinct pre-tokens, then clears the cache.
_CACHE_BYTES = 8 << 20
# Bytes of text encoded per batch.
_ENCODE_BATCH_BYTES = 1 << 20


def read_tokenizer(path: str) -> str:
    """Read and validate the tokenizer definition in a ``tokenizers`` JSON file.

    The definition is serialised with the tasks, so executors do not need the file. The tokenizer must encode runs of
    letters, digits and symbols independently, as byte-level BPE tokenizers do.
    """
    definition = Path(path).read_text(encoding="utf-8")
    splitter = PreTokenizer(definition)
    distinct, indices, _ = splitter.split(pa.array([_SELF_CHECK_TEXT]))
    if not np.array_equal(
        splitter.encode(distinct.take(indices))[0],
        splitter.encode(pa.array([_SELF_CHECK_TEXT]))[0],
    ):
        raise ValueError(
            f"{path} does not encode the pre-tokens of a text independently"
        )
    return definition


class PreTokenizer:
    """Splits texts only at the tokenizer's own boundaries, so splitting does not change the token ids.

    A pre-token is a run of letters, digits or symbols plus its leading whitespace. Apostrophes, combining marks and
    special tokens stay attached to the adjacent text and are left for the tokenizer to handle.

    ``memory_factor`` scales the cache and batch sizes. It trades memory for speed and does not affect the ids.
    """

    def __init__(self, definition: str, memory_factor: int = 1):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id, self._bytes_of_id = max(vocabulary.values()), _bytes_of_id(
            self._tokenizer, vocabulary
        )
        self._kinds: dict[str, int] = {}
        self._room = memory_factor
        self._remembered = _remembered([], [])
        release_memory()

    def encode_texts(
        self, texts: pa.Array, eos_id: int, dtype: str = "<u4"
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, token ids and token count per text, with ``eos_id`` appended to every text."""
        for rows in row_ranges(texts, self._room * _ENCODE_BATCH_BYTES):
            chunks, chunk_counts = self.parts(texts[rows])
            is_last_chunk = np.isin(np.arange(len(chunks)), chunk_counts.cumsum() - 1)
            ids = []
            token_counts = []
            for chunk_slice in row_ranges(chunks, self._room * _ENCODE_BATCH_BYTES):
                distinct, indices, counts = self.split(chunks[chunk_slice])
                id_lists = self.ids_of(distinct).take(indices)
                token_counts.append(
                    group_sums(id_lists.value_lengths().to_numpy(), counts, np.int64)
                )
                eos_positions = token_counts[-1].cumsum()[is_last_chunk[chunk_slice]]
                ids.append(
                    np.insert(
                        id_lists.flatten().to_numpy().astype(dtype),
                        eos_positions,
                        eos_id,
                    )
                )
            ids = np.concatenate(ids)
            yield rows, ids, group_sums(np.concatenate(token_counts), chunk_counts) + 1

    def parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Chunk long texts at pre-token boundaries without copying. Return the chunks and the chunk count per text."""
        data = utf8_bytes(texts)
        bounds = group_offsets(pc.binary_length(texts).to_numpy())
        context_length = max(map(len, self._specials), default=1)
        split_points = [
            bounds[row] + split_offset
            for row in np.flatnonzero(np.diff(bounds) > _ENCODE_BATCH_BYTES)
            for _, split_offset, _ in find_split_points(
                data[bounds[row] : bounds[row + 1]], self._starts, context_length
            )
        ]
        offsets = np.sort(np.array([*bounds, *split_points], np.int32))
        chunks = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return chunks, 1 + np.diff(np.searchsorted(split_points, bounds))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, the dictionary index of each occurrence, and the pre-token count per text."""
        pre_tokens, counts = zip(
            *(self.cut(TextBatch(batch.to_pylist())) for batch in iter_slices(texts)),
            strict=True,
        )
        encoded = pa.chunked_array(pre_tokens).dictionary_encode().chunks
        if not encoded:
            return (
                pa.array([], pa.string()),
                np.zeros(0, np.int32),
                np.concatenate(counts),
            )
        indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
        return encoded[-1].dictionary, indices, np.concatenate(counts)

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the number of ids per pre-token.

        The tokenizer's call overhead exceeds the cost of encoding a word, so independent words are batched together.
        """
        char_offsets = group_offsets(pc.utf8_length(pre_tokens).to_numpy())
        starts_with_space = pc.match_substring_regex(pre_tokens, r"^[ \n]").to_numpy(
            zero_copy_only=False
        )
        ends_with_letter = pc.match_substring_regex(pre_tokens, r"\pL$").to_numpy(
            zero_copy_only=False
        )
        joins_previous = starts_with_space & np.roll(ends_with_letter, 1)
        joins_previous[::_WORDS_PER_CALL] = False

        joined = "".join(pre_tokens.to_pylist())
        ids = array("I")
        starts = array("q")
        batch_ranges = pairwise(char_offsets[np.append(~joins_previous, True)].tolist())
        if self._bytes_of_id is not None:
            for start, end in batch_ranges:
                ids.fromlist(
                    self._tokenizer.encode_batch_fast(
                        [joined[start:end]], add_special_tokens=False
                    )[0].ids
                )
            token_ids = np.array(ids, "<u4")
            byte_offsets = group_offsets(pc.binary_length(pre_tokens).to_numpy())
            return token_ids, np.diff(
                group_offsets(self._bytes_of_id[token_ids]).searchsorted(byte_offsets)
            )
        for start, end in batch_ranges:
            encoding = self._tokenizer.encode(
                joined[start:end], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            starts.fromlist([start + offset for offset, _ in encoding.offsets])
        return np.array(ids, "<u4"), np.diff(
            np.array(starts).searchsorted(char_offsets)
        )

    def ids_of(self, distinct: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the ``distinct`` pre-tokens, encoding only cache misses."""
        if self._remembered["pre_token"].nbytes > self._room * _CACHE_BYTES:
            self._remembered = _remembered([], [])
        # Look up the cached pre-tokens in the smaller incoming set to keep the hash table small.
        match_indices = (
            pc.index_in(self._remembered["pre_token"], distinct)
            .fill_null(-1)
            .to_numpy()
        )
        cache_rows = np.full(len(distinct), -1)
        cache_rows[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )

        misses = distinct.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._remembered) + np.arange(len(misses))
        self._remembered = pa.concat_batches(
            [self._remembered, _remembered(misses, to_list_array(*self.encode(misses)))]
        )
        return self._remembered["ids"].take(cache_rows)

    def cut(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order and the pre-token count per text."""
        starts = self._starts(texts)
        counts = np.diff(starts.searchsorted(texts.bounds - np.arange(len(texts) + 1)))
        data = "".join(texts.strings).encode()
        char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(char_byte_offsets[starts], len(data)).astype(np.int32)
        return (
            pa.StringArray.from_buffers(
                len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
            ),
            counts,
        )

    def _starts(self, texts: TextBatch) -> np.ndarray:
        """Return the character offset of each pre-token, excluding the line feed that follows each text."""
        classes = texts.describe(self._kind)
        prev_classes = np.roll(classes, 1)
        is_start = (
            (classes != prev_classes)
            & (prev_classes != _SPACE)
            & (classes != _ATTACHED)
        )
        is_start &= (prev_classes != _ATTACHED) | (classes == _SPACE)
        for special_token in self._specials:
            for match in re.finditer(re.escape(special_token), texts.joined):
                is_start[match.start() : match.end() + 1] = False
        is_start[texts.bounds[:-1]] = True
        return np.flatnonzero(np.delete(is_start, texts.bounds[1:] - 1))

    def _kind(self, char: str) -> int:
        if char not in self._kinds:
            self._kinds[char] = self._probe(char)
        return self._kinds[char]

    def _probe(self, char: str) -> int:
        """Classify a character by probing the tokenizer, whose Unicode tables may differ from Python's."""
        if char == "'" or unicodedata.category(char).startswith("M"):
            return _ATTACHED
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return _ATTACHED
        for char_class, example in _EXAMPLE_CHARS.items():
            probe = example + char + example
            if (
                len(
                    pre_tokenizer.pre_tokenize_str(
                        normalizer.normalize_str(probe) if normalizer else probe
                    )
                )
                == 1
            ):
                return char_class
        return _SPACE if char.isspace() else _ATTACHED


def _bytes_of_id(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return each token id's length in bytes, or None if lengths are not fixed. Used to avoid slow offset lookups."""
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_byte_level = tokenizer.normalizer is None and isinstance(
        tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel
    )
    if not is_byte_level or any(
        token.lstrip or token.rstrip for token in added_tokens.values()
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    sizes_match = sizes[
        tokenizer.encode(_SELF_CHECK_TEXT, add_special_tokens=False).ids
    ].sum() == len(_SELF_CHECK_TEXT.encode())
    return (
        sizes
        if sizes_match and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        else None
    )


def _remembered(
    pre_tokens: pa.Array | list, ids: pa.ListArray | list
) -> pa.RecordBatch:
    return pa.record_batch(
        [pre_tokens, ids],
        pa.schema({"pre_token": pa.string(), "ids": pa.list_(pa.uint32())}),
    )
