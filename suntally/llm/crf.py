"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging."""

from typing import NamedTuple

import numpy as np

from suntally.llm.arrays import group_offsets

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Training splits the token sequence into fixed-length chains, which are processed in vectorised mini-batches.
_CHAIN, _CHAINS_PER_STEP = 32, 128
_MIN_FEATURE_COUNT = 10


class Crf(NamedTuple):
    """CRF parameters: weights indexed by (feature, tag) and transition scores indexed by (previous tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and tag. ``features`` has a row per template and a column per token."""
        return sum(self.weights.take(template, axis=0) for template in features)


def candidate_token_mask(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False where the ``OUTSIDE`` score leads by more than any transitions could offset."""
    via_span = transitions[:, 1:, None] + transitions[None, 1:, :]
    via_outside = (
        transitions[:, OUTSIDE, None, None] + transitions[None, None, OUTSIDE, :]
    )
    max_gain = (via_span - via_outside).max(axis=(0, 2))
    return (
        np.maximum(
            emissions[:, BEGIN] + max_gain[0], emissions[:, INSIDE] + max_gain[1]
        )
        > emissions[:, OUTSIDE]
    )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags for consecutive chains of ``lengths`` tokens, each bounded by ``OUTSIDE`` tags.

    Tokens excluded by ``candidate_token_mask`` are ``OUTSIDE`` on the best path. They split the chains into short
    segments, which are sorted longest first and decoded as one batch.
    """
    is_candidate = candidate_token_mask(emissions, transitions)
    continues_segment = np.append(is_candidate, False) & np.insert(
        is_candidate, 0, False
    )
    continues_segment[group_offsets(lengths)] = False
    starts = np.flatnonzero(is_candidate & ~continues_segment[:-1])
    ends = np.flatnonzero(is_candidate & ~continues_segment[1:])
    longest_first = np.argsort(starts - ends, kind="stable")
    starts = starts[longest_first]
    ends = ends[longest_first]
    num_active = np.cumsum(np.bincount(ends - starts)[::-1])[::-1]

    scores = transitions[OUTSIDE] + emissions[starts]
    backpointers = []
    for step in range(1, len(num_active)):
        path_scores = scores[: num_active[step], :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        scores[: num_active[step]] = (
            path_scores.max(axis=1) + emissions[starts[: num_active[step]] + step]
        )

    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[ends] = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step in range(len(num_active) - 1, 0, -1):
        positions = starts[: num_active[step]] + step
        tags[positions - 1] = backpointers[step - 1][
            np.arange(len(positions)), tags[positions]
        ]
    return tags


def inside_probabilities(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability that each token is not ``OUTSIDE``. Chains are defined as in ``viterbi``."""
    probabilities = np.zeros(len(emissions))
    offsets = group_offsets(lengths)
    adjusted_emissions = emissions.astype(np.float64)
    adjusted_emissions[offsets[:-1][lengths > 0]] += transitions[OUTSIDE]
    adjusted_emissions[offsets[1:][lengths > 0] - 1] += transitions[:, OUTSIDE]
    for length in np.unique(lengths[lengths > 0]):
        positions = np.arange(length)[:, None] + offsets[:-1][lengths == length]
        probabilities[positions] = (
            1
            - forward_backward(adjusted_emissions[positions], transitions)[0][
                ..., OUTSIDE
            ]
        )
    return probabilities


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    epochs: int = 6,
    learning_rate: float = 0.3,
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of ``tags`` with AdaGrad.

    The squared-gradient accumulators are reset each epoch, since the large initial gradients would otherwise stall
    later updates. Rare features keep zero weight to avoid overfitting to individual examples.
    """
    model = Crf(
        np.zeros((num_features, len(TAGS)), np.float32),
        np.zeros((len(TAGS), len(TAGS))),
    )
    chains = np.arange(len(tags) // _CHAIN * _CHAIN).reshape(-1, _CHAIN)
    rng = np.random.default_rng(0)
    is_frequent = (
        np.bincount(features.ravel(), minlength=num_features) >= _MIN_FEATURE_COUNT
    )
    for _ in range(epochs):
        weight_accumulator = np.ones_like(model.weights)
        transition_accumulator = np.ones_like(model.transitions)
        for batch in np.array_split(
            rng.permutation(chains), 1 + len(chains) // _CHAINS_PER_STEP
        ):
            batch_features = features[:, batch.T]
            one_hot_tags = np.eye(len(TAGS))[tags[batch.T]]
            marginals, expected_transitions = forward_backward(
                model.emissions(batch_features), model.transitions
            )

            feature_ids, inverse = np.unique(batch_features, return_inverse=True)
            errors = np.tile(
                (marginals - one_hot_tags).reshape(-1, len(TAGS)).T, len(batch_features)
            )
            gradient = (
                np.column_stack(
                    [np.bincount(inverse.ravel(), error) for error in errors]
                )
                * is_frequent[feature_ids, None]
            )
            weight_accumulator[feature_ids] += gradient**2
            model.weights[feature_ids] -= (
                learning_rate * gradient / np.sqrt(weight_accumulator[feature_ids])
            )

            gradient = expected_transitions - np.einsum(
                "tci,tcj->ij", one_hot_tags[:-1], one_hot_tags[1:]
            )
            transition_accumulator += gradient**2
            model.transitions[:] -= (
                learning_rate * gradient / np.sqrt(transition_accumulator)
            )
    return model


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tag marginals and expected transition counts for ``emissions`` of shape (step, chain, tag)."""
    potentials = np.exp(
        emissions - emissions.max(axis=2, keepdims=True), dtype=np.float64
    )
    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((*potentials.shape[:2], 1))
    for step in range(len(potentials)):
        if step:
            forward[step] *= forward[step - 1] @ transition_potentials
        scales[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scales[step]
    potentials /= scales
    for step in range(len(potentials) - 1, 0, -1):
        backward[step - 1] = (
            potentials[step] * backward[step]
        ) @ transition_potentials.T
    return (
        forward * backward,
        np.einsum("tci,tcj->ij", forward[:-1], (potentials * backward)[1:])
        * transition_potentials,
    )
