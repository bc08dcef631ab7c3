"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a Poisson process on a (weight, rank) plane. Its points, called darts in the paper, average
one per unit cell and are identical for every set. A set covers each element's plane up to that element's weight.
Each dart is assigned to one signature bucket, which stores the minimum rank among the darts that the set covers.
Two sets agree in a bucket if and only if the lowest-ranked dart in their union lies in their intersection, so the
collision probability equals their weighted Jaccard similarity.
"""

import math

import numpy as np

from suntally.llm.arrays import hash_combine, group_sums, group_ids, places

_NO_DART = np.iinfo(np.uint64).max
# Poisson(1) CDF scaled to 64 bits. A cell's dart count is the number of thresholds that its hash exceeds.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(15)]) * 2.0**64
).astype(np.uint64)
# A dart's hash has three bit fields: rank (time) within the cell, weight within the cell, and signature bucket.
_TIME_BITS, _FIELD_BITS = 40, 12


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of ``num_hashes`` minimum ranks per set. Set ``i`` is the next ``counts[i]`` hashed ``elements``.

    Weights must be positive and on the scale of occurrence counts. The cost per set is its total weight plus about
    ``num_hashes * log(num_hashes)`` darts, rather than their product. Empty sets get a constant signature, and the
    signature of a union is the element-wise minimum of the individual signatures.
    """
    if not 0 < num_hashes <= 1 << _FIELD_BITS:
        raise ValueError(f"a signature has 1 to {1 << _FIELD_BITS} coordinates")
    interval_counts = np.ceil(weights).astype(np.int64)
    element_ids = group_ids(interval_counts)
    levels = places(interval_counts)
    seeds = hash_combine(elements[element_ids], levels)
    coverage = weights[element_ids] - levels
    set_ids = group_ids(counts)[element_ids]

    # Each iteration scans enough ranks to fill every bucket of most sets. Sets with empty buckets iterate again.
    total_weights = np.where(counts > 0, group_sums(weights, counts), 1)
    rank_spans = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / total_weights
    ).astype(np.int64)
    signatures = np.full((len(counts), num_hashes), _NO_DART, np.uint64)
    iteration = 0
    while len(seeds):
        interval_ids = group_ids(rank_spans[set_ids])
        cell_ranks = (
            places(rank_spans[set_ids]) + iteration * rank_spans[set_ids][interval_ids]
        )
        cell_ids, ranks, weight_offsets, bucket_bits = _generate_darts(
            seeds[interval_ids], cell_ranks
        )
        interval_ids = interval_ids[cell_ids]
        ranks[weight_offsets >= coverage[interval_ids]] = _NO_DART
        np.minimum.at(
            signatures.reshape(-1),
            set_ids[interval_ids] * num_hashes
            + (bucket_bits * num_hashes >> _FIELD_BITS),
            ranks,
        )

        unfinished = (signatures == _NO_DART).any(axis=1)[set_ids]
        seeds = seeds[unfinished]
        coverage = coverage[unfinished]
        set_ids = set_ids[unfinished]
        iteration += 1
    return signatures


def _generate_darts(
    seeds: np.ndarray, cell_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell index, rank, weight offset in [0, 1) and bucket bits of each dart in the given unit cells."""
    cell_hashes = hash_combine(seeds, cell_ranks)
    counts = _POISSON_CDF_THRESHOLDS.searchsorted(cell_hashes)
    cell_ids = group_ids(counts)
    dart_hashes = hash_combine(cell_hashes[cell_ids], places(counts))
    ranks = (cell_ranks[cell_ids].view(np.uint64) << _TIME_BITS) | (
        dart_hashes >> (64 - _TIME_BITS)
    )
    fields = dart_hashes.view(np.int64)
    mask = (1 << _FIELD_BITS) - 1
    return cell_ids, ranks, (fields >> _FIELD_BITS & mask) / (mask + 1), fields & mask
