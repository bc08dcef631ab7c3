"""Plan sequence packing from the histogram of chunk lengths alone (based on Krell et al., 2021).

Patterns of a few lengths that fill a sequence exactly are enumerated, and non-negative least squares (NNLS) fits their
repeat counts to the histogram. The counts are rounded, and the remaining chunks are packed with best-fit decreasing.
Time and memory depend on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_CHUNKS_PER_PATTERN = 5
# There are millions of patterns, so sample this many per length and depth, favouring frequent lengths.
_VARIANTS = 4
_SOLVER_STEPS = 400


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences. Each of its ``runs`` is a (length, consecutive chunk count) pair."""

    room: int
    repeats: int
    runs: tuple[tuple[int, int], ...]

    def filled(self, repeats: int, length: int, num_chunks: int) -> "Layout":
        return Layout(
            self.room - length * num_chunks, repeats, (*self.runs, (length, num_chunks))
        )


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts with exactly ``histogram[n]`` slots of each length ``n``. The last index is the capacity."""
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    remaining, layouts = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        runs = tuple(Counter(filter(None, patterns[index].tolist())).items())
        count = min(
            round(repeats[index]),
            *(remaining[length] // num_chunks for length, num_chunks in runs)
        )
        if count:
            layouts.append(Layout(0, count, runs))
            for length, num_chunks in runs:
                remaining[length] -= count * num_chunks
    return layouts + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return rows of observed lengths that sum to the capacity, each sorted descending and zero-padded."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cumulative_counts = np.cumsum(histogram)
    rng = np.random.default_rng(0)
    valid_patterns = []
    for depth in range(2, MAX_CHUNKS_PER_PATTERN + 1):
        patterns = np.zeros(
            (len(lengths) * _VARIANTS, MAX_CHUNKS_PER_PATTERN), np.int64
        )
        patterns[:, 0] = np.repeat(lengths, _VARIANTS)
        for slot in range(1, depth - 1):
            eligible_counts = cumulative_counts[capacity - patterns.sum(axis=1)]
            patterns[:, slot] = cumulative_counts.searchsorted(
                rng.random(len(patterns)) * eligible_counts
            )
        patterns[:, depth - 1] = remainder = capacity - patterns.sum(axis=1)
        valid_patterns.append(patterns[(remainder == 0) | (histogram[remainder] > 0)])
    return np.unique(-np.sort(-np.concatenate(valid_patterns), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise squared error, using accelerated projected gradient descent.

    Error is measured in tokens rather than chunks, so the leftover chunks are short ones, which pack tightly anyway.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2

    def compute_gradient(
        repeats: np.ndarray, target_counts: np.ndarray | int
    ) -> np.ndarray:
        slot_counts = np.bincount(
            patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
        )
        return ((slot_counts - target_counts) * weights)[patterns].sum(axis=1)

    # The row sums of the normal matrix bound its curvature, which makes their inverses safe step sizes.
    curvature = compute_gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(_SOLVER_STEPS):
        repeats, prev_repeats = (
            np.maximum(
                lookahead - compute_gradient(lookahead, histogram) / curvature, 0
            ),
            repeats,
        )
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def best_fit_decreasing(histogram: list[int]) -> list[Layout]:
    """Run best-fit decreasing bin packing, assigning equal-length chunks to identical sequences in bulk."""
    capacity, layouts = len(histogram) - 1, []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(layouts, (length,))
            is_new = best_fit_index == len(layouts)
            layout = (
                Layout(capacity, remaining, ())
                if is_new
                else layouts.pop(best_fit_index)
            )
            chunks_per_sequence = min(layout.room // length, remaining)
            num_sequences = min(layout.repeats, remaining // chunks_per_sequence)
            insort(layouts, layout.filled(num_sequences, length, chunks_per_sequence))
            if not is_new and num_sequences < layout.repeats:
                insort(layouts, layout._replace(repeats=layout.repeats - num_sequences))
            remaining -= num_sequences * chunks_per_sequence
    return layouts
