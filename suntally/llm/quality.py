"""Score document quality with a factorisation machine over hashed words, text statistics and metadata."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, asinh, col, floor, lit, pmod
from pyspark.sql.types import NumericType

from suntally.llm.arrays import (
    GroupedCounter,
    group_offsets,
    group_sums,
    group_ids,
    sigmoid,
    top_bits,
)
from suntally.llm.factorisation import (
    SparseRows,
    fit_factorisation_machine,
    predict_margins,
)
from suntally.llm.labelled import SampleLimits, fit_on_sample, normalise_labels
from suntally.llm.text import (
    SLICE_BYTES,
    TextWindow,
    row_ranges,
    sanitise_text,
    iter_windows,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_FEED, _PUNCTUATION, _SYMBOL = _CHARACTER_KINDS = (
    range(7)
)
# Feature layout: hashed words, hashed metadata, then each statistic's quantisation levels from 0 to 1.
_WORD_BITS = 16
_METADATA_BITS = 12
_STATISTICS = len(_CHARACTER_KINDS) + 6
_LEVELS = 12
_METADATA_OFFSET = 1 << _WORD_BITS
_LEVEL_OFFSET = _METADATA_OFFSET + (1 << _METADATA_BITS)
_NUM_FEATURES = _LEVEL_OFFSET + _STATISTICS * (_LEVELS + 1)


class QualityModel(NamedTuple):
    """Factorisation machine parameters (a few megabytes regardless of corpus size) and the metadata columns used."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    bound: SampleLimits = SampleLimits(),
    rank: int = 7,
    epochs: int = 3,
) -> QualityModel:
    """Fit a model to predict ``labels.quality`` from a bounded sample. With no labels, it scores every document 0.5.

    Each ``metadata`` column is treated as categorical. Numeric values are bucketed by order of magnitude, and null is
    a separate category.
    """
    inputs_df = _select_inputs(documents, metadata)
    (parameters,) = fit_on_sample(
        inputs_df,
        normalise_labels(labels, "quality"),
        partial(_train_model, rank, epochs),
        bound,
    )
    return QualityModel(parameters, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is high quality.

    Null text is treated as empty and scored on its all-zero statistics. Duplicate rows and null ids are scored
    normally, and columns other than ``doc_id``, ``text`` and the model's metadata are ignored. No shuffle is required.
    Long texts are processed in windows, which does not affect the result.
    """
    parameters_bc = documents.sparkSession.sparkContext.broadcast(model.parameters)

    @arrow_udf("double")
    def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                np.concatenate(
                    [
                        predict_margins(parameters_bc.value, rows)
                        for rows in _extract_features(texts, metadata)
                    ]
                )
            )
        )

    score = predict_probability.asNondeterministic()("text", "metadata")
    return _select_inputs(documents, model.metadata).select(
        "doc_id", score.alias("score")
    )


def _select_inputs(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_feature(name: str) -> Column:
        value = col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = floor(asinh(value))
        return _METADATA_OFFSET + pmod(
            F.hash(lit(name), value), lit(1 << _METADATA_BITS)
        )

    feature_indices = array(*map(hash_feature, metadata)).cast("array<int>")
    return documents.select(
        "doc_id", sanitise_text().alias("text"), feature_indices.alias("metadata")
    )


def _train_model(
    rank: int, epochs: int, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray]:
    feature_batches, labels = [], []
    for batch in batches:
        feature_batches += _extract_features(batch["text"], batch["metadata"])
        labels += batch["label"].to_pylist()
    if not labels:
        return (np.zeros((_NUM_FEATURES, 1 + rank), np.float32),)
    features = SparseRows(*map(np.concatenate, zip(*feature_batches, strict=True)))
    # Small samples get extra epochs, since the model needs a few hundred steps regardless of sample size.
    steps = max(300, math.ceil(epochs * len(labels) / 16))
    return (
        fit_factorisation_machine(
            features, np.array(labels) > 0, _NUM_FEATURES, rank, steps, batch_rows=16
        ),
    )


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> Iterator[SparseRows]:
    """Yield batches of sparse feature rows.

    Word features form a unit vector, and each statistic is linearly interpolated between its two nearest levels.
    """
    for rows in row_ranges(texts, SLICE_BYTES):
        batch = texts[rows]
        word_counter = GroupedCounter()
        counts = 0
        for window in iter_windows(batch, str.isalnum, 1):
            word_counter.add(
                top_bits(window.tokens.hashes[window.own], _WORD_BITS),
                group_ids(window.counts),
            )
            counts = counts + _compute_text_counts(window)
        buckets, bucket_counts, num_distinct = word_counter.totals(len(batch))
        term_freqs = bucket_counts / np.repeat(
            group_sums(bucket_counts, num_distinct), num_distinct
        )

        scaled_stats = (
            _compute_text_statistics(batch, counts, term_freqs, num_distinct).clip(0, 1)
            * _LEVELS
        )
        lower_levels = np.minimum(scaled_stats.astype(np.int64), _LEVELS - 1)
        level_indices = (
            _LEVEL_OFFSET + np.arange(_STATISTICS) * (_LEVELS + 1) + lower_levels
        )
        metadata_indices = metadata[rows].flatten().to_numpy().reshape(len(batch), -1)
        indices = np.hstack([level_indices, level_indices + 1, metadata_indices])
        values = np.hstack(
            [
                lower_levels + 1 - scaled_stats,
                scaled_stats - lower_levels,
                np.ones(metadata_indices.shape),
            ]
        )

        row_starts = np.repeat(group_offsets(num_distinct)[:-1], indices.shape[1])
        yield SparseRows(
            np.insert(buckets, row_starts, indices.ravel()).astype(np.int32),
            np.insert(np.sqrt(term_freqs), row_starts, values.ravel()).astype(
                np.float32
            ),
            num_distinct + indices.shape[1],
        )


def _compute_text_counts(window: TextWindow) -> np.ndarray:
    """Count words, word characters, consecutive word repeats and characters per class, with one column per text."""
    words = window.tokens
    in_window = window.own
    lengths = np.diff(window.texts.bounds)
    padded_hashes, positions = words.spaced(words.hashes, 1)
    word_stats = (words.ends - words.starts)[in_window], (
        padded_hashes[positions - 1] == words.hashes
    )[in_window]
    char_classes = np.full(lengths.sum(), -1, np.int8)
    char_classes[window.span] = window.texts.describe(_classify_char)[window.span]
    char_classes[window.texts.bounds[1:] - 1] = -1
    char_counts = (
        group_sums(char_classes == char_class, lengths, np.int32)
        for char_class in _CHARACTER_KINDS
    )
    return np.stack(
        [
            window.counts,
            *(group_sums(stat, window.counts, np.int64) for stat in word_stats),
            *char_counts,
        ]
    )


def _compute_text_statistics(
    texts: pa.Array,
    counts: np.ndarray,
    term_freqs: np.ndarray,
    num_distinct: np.ndarray,
) -> np.ndarray:
    """Return one row of statistics per text. Ratios are square-rooted to spread small values over more levels."""
    (num_words, num_word_chars, num_repeats), char_counts = counts[:3], counts[3:]
    num_distinct_lines = [
        len(set(map(hash, BytesIO(b"".join([text.as_buffer(), b"\n"])))))
        for text in texts
    ]
    return np.column_stack(
        [
            *np.sqrt(char_counts / np.maximum(char_counts.sum(axis=0), 1)),
            np.log1p(num_words) / np.log(100_000),
            num_word_chars / np.maximum(num_words, 1) / 16,
            num_distinct / np.maximum(num_words, 1),
            np.sqrt(group_sums(term_freqs**2, num_distinct)),
            np.sqrt(num_repeats / np.maximum(num_words, 1)),
            np.sqrt(1 - num_distinct_lines / (char_counts[_LINE_FEED] + 1)),
        ]
    )


def _classify_char(char: str) -> int:
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    if char.isspace():
        return _LINE_FEED if char == "\n" else _SPACE
    if char.isalnum():
        return _DIGIT
    return _PUNCTUATION if char in ".,;:'\"()-" else _SYMBOL
