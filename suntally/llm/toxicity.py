"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A feature is a unigram, a bigram or a skip-gram that skips up to two words, identified by a 64-bit hash. When present
in a document, its value is its naive Bayes log-count ratio between toxic and non-toxic documents (Wang and Manning,
2012), or zero if that ratio is small. FTRL-proximal (McMahan et al., 2013) uses per-coordinate learning rates, and its
L1 penalty leaves most weights at exactly zero; only the non-zero weights are broadcast.

Two sets of weights are fitted, and a text gets the higher of their scores. The first uses only feature presence, so
benign text cannot dilute an insult. The second adds graded features: count and frequency thresholds for each word and
stem. It catches inflections missing from the labelled data, and words that are toxic only when repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from suntally.llm.arrays import (
    GroupedCounter,
    group_offsets,
    hash_combine,
    group_sums,
    group_ids,
    sigmoid,
    top_bits,
)
from suntally.llm.labelled import SampleLimits, fit_on_sample, normalise_labels
from suntally.llm.text import TextWindow, map_texts, iter_slices, iter_windows

_MAX_PAIR_DISTANCE = 3
# Stems are fixed-length word prefixes, which keeps stemming language-independent.
_STEM_LENGTHS = np.array([3, 5, 7])
# Thresholds a word or stem must reach for each grade: occurrence count and fraction of the text's words.
_GRADE_COUNTS, _GRADE_SHARES = np.array(
    [(1, 0), (2, 0), (1, 1 / 512), (1, 1 / 256), (1, 1 / 128)]
).T
# Flag bit set only in the hashes of graded features.
_GRADED_FLAG = np.uint64(1)
_GRADING_BATCH_SIZE = 1 << 18
# Smoothing pseudo-count that shrinks the values of rare features towards zero.
_PRIOR_DOCUMENTS = 10
# Features below this value are dropped. They make up most of every text, and their association with toxicity is noise.
_MIN_VALUE = 0.5
# The intercept feature is larger than most others, so that its weight converges first.
_CONSTANT = 3.0


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-proximal hyperparameters. A weight's learning rate is ``alpha / (beta + norm of its past gradients)``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 4

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as arrays of active feature indices. Each feature has one fixed value."""
        z = np.zeros(len(feature_values))
        grad_sq_sums = np.zeros(len(feature_values))
        for _ in range(self.epochs):
            for indices, label in zip(examples, labels, strict=True):
                z_i = z[indices]
                n_i = grad_sq_sums[indices]
                x_i = feature_values[indices]
                weights = self._weights(z_i, n_i)
                gradient = (sigmoid(weights @ x_i) - label) * x_i
                grad_sq_sums[indices] = n_i + gradient**2
                z[indices] = (
                    z_i
                    + gradient
                    - (np.sqrt(grad_sq_sums[indices]) - np.sqrt(n_i))
                    / self.alpha
                    * weights
                )
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


class ToxicityModel(NamedTuple):
    """Sorted hashes of the features with non-zero weights, their log-odds contributions, and the intercept.

    The last axis of ``weights`` and ``bias`` indexes the two fits: without and with graded features.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    learner: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on a bounded sample. Without toxic examples, the model rejects no documents."""
    texts_df = documents.select("doc_id", "text")
    labels_df = normalise_labels(labels, "toxic")
    return ToxicityModel(
        *fit_on_sample(texts_df, labels_df, partial(_train_model, learner), bound)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that the whole text is toxic, without a shuffle.

    Null and empty texts score the same as any text with no model features. Duplicate rows and null ids are scored
    normally, and columns other than ``doc_id`` and ``text`` are ignored. Long texts are processed in windows, which
    gives the same result with memory proportional to the number of distinct words.
    """
    return documents.select(
        "doc_id", _score(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, unchanged."""
    return documents.filter(_score(documents.sparkSession, model) < lit(threshold))


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        (*model, _build_prefix_bitmap(model.features))
    )

    def predict_proba(texts: pa.Array) -> pa.Array:
        features, weights, bias, bitmap = broadcast_model.value
        indices, counts = _match_features(texts, features, bitmap)
        return pa.array(
            sigmoid(bias + group_sums(weights[indices], counts)).max(axis=1)
        )

    return map_texts(predict_proba, "double")


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and text index of every feature occurrence in a slice, in bounded chunks."""
    counter, word_counts = GroupedCounter(), 0
    for window in iter_windows(texts, str.isalnum, _MAX_PAIR_DISTANCE):
        yield _hash_words_and_pairs(window)
        counter.add(*_hash_words_and_stems(window))
        word_counts = word_counts + window.counts

    terms, term_counts, distinct_counts = counter.totals(len(texts))
    text_ids = group_ids(distinct_counts)
    thresholds = np.maximum(_GRADE_COUNTS, word_counts[:, None] * _GRADE_SHARES)
    for start in range(0, len(terms), _GRADING_BATCH_SIZE):
        chunk = slice(start, start + _GRADING_BATCH_SIZE)
        term_idx, grade_idx = np.nonzero(
            term_counts[chunk, None] >= thresholds[text_ids[chunk]]
        )
        yield hash_combine(terms[chunk][term_idx], grade_idx) | _GRADED_FLAG, text_ids[
            chunk
        ][term_idx]


def _hash_words_and_pairs(window: TextWindow) -> tuple[np.ndarray, np.ndarray]:
    padded_hashes, positions = window.tokens.spaced(
        window.tokens.hashes, _MAX_PAIR_DISTANCE
    )
    hashes = [window.tokens.hashes[window.own]]
    text_ids = [group_ids(window.counts)]
    for distance in range(1, _MAX_PAIR_DISTANCE + 1):
        neighbours = padded_hashes[positions[window.own] + distance]
        hashes.append(hash_combine(hashes[0] + distance, neighbours)[neighbours != 0])
        text_ids.append(text_ids[0][neighbours != 0])
    return np.concatenate(hashes) & ~_GRADED_FLAG, np.concatenate(text_ids)


def _hash_words_and_stems(window: TextWindow) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash and the text index of each word and stem occurrence, for use in graded features."""
    words = window.tokens
    text_ids = group_ids(window.counts)
    starts = words.starts[window.own]
    ends = words.ends[window.own]
    word_idx, stem_idx = np.nonzero((ends - starts)[:, None] >= _STEM_LENGTHS)
    stems = window.texts.hashes(
        starts[word_idx], starts[word_idx] + _STEM_LENGTHS[stem_idx]
    )
    return top_bits(
        np.append(words.hashes[window.own], hash_combine(stems, stem_idx)), 32
    ), np.append(text_ids, text_ids[word_idx])


def _build_prefix_bitmap(features: np.ndarray) -> np.ndarray:
    """Build a bitmap of feature hash prefixes, used to rule out most non-matching hashes without a search."""
    prefix_bits = len(features).bit_length() + 4
    bitmap = np.zeros(1 << prefix_bits, bool)
    bitmap[top_bits(features, prefix_bits)] = True
    return bitmap


def _match_features(
    texts: pa.Array, features: np.ndarray, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's indices into the sorted ``features`` and their count. Sorts lookups for cache locality."""
    counter = GroupedCounter()
    for hashes, text_ids in _features(texts):
        candidates = np.flatnonzero(
            bitmap.take(top_bits(hashes, len(bitmap).bit_length() - 1))
        )
        candidates = candidates[hashes[candidates].argsort()]
        positions = np.minimum(
            features.searchsorted(hashes[candidates]), len(features) - 1
        )
        is_match = features[positions] == hashes[candidates]
        counter.add(positions[is_match], text_ids[candidates[is_match]])
    indices, _, counts = counter.totals(len(texts))
    return indices, counts


def _train_model(
    learner: FtrlParams, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sample = list(batches)
    labels = np.array(
        [label > 0 for batch in sample for label in batch["label"].to_pylist()], bool
    )
    if not labels.any():
        return (
            np.zeros(0, np.uint64),
            np.zeros((0, 2)),
            np.full(2, -np.log(len(labels) + 2)),
        )

    features = _find_recurring_features(
        [batch["text"].filter(pc.greater(batch["label"], 0)) for batch in sample]
    )
    examples, doc_counts, bitmap = (
        [],
        np.zeros((2, len(features))),
        _build_prefix_bitmap(features),
    )
    while sample:
        for texts in iter_slices(sample.pop(0)["text"]):
            indices, counts = _match_features(texts, features, bitmap)
            examples += np.split(indices.astype(np.int32), group_offsets(counts)[1:-1])
    for indices, label in zip(examples, labels, strict=True):
        doc_counts[int(label), indices] += 1

    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    log_benign, log_toxic = np.log(doc_counts / class_priors + _PRIOR_DOCUMENTS)
    values = np.append(
        np.where(log_toxic - log_benign >= _MIN_VALUE, log_toxic - log_benign, 0),
        _CONSTANT,
    )
    examples = [
        np.append(indices[values[indices] > 0], np.int32(len(features)))
        for indices in examples
    ]
    ungraded_values = values * np.append(features & _GRADED_FLAG == 0, True)
    weights = np.column_stack(
        [learner.fit(examples, labels, x) * x for x in (ungraded_values, values)]
    )
    nonzero_idx = np.flatnonzero(weights[:-1].any(axis=1))
    return features[nonzero_idx], weights[nonzero_idx], weights[-1]


def _find_recurring_features(text_batches: list[pa.Array]) -> np.ndarray:
    """Return the sorted features that occur more than once in the texts. No weight can be learned for the rest."""
    hashes = np.concatenate(
        [
            chunk
            for batch in text_batches
            for texts in iter_slices(batch)
            for chunk, _ in _features(texts)
        ]
    )
    hashes.sort()
    return np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
