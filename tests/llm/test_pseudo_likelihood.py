"""Tests for the masked language model: normalization, bidirectional context and document scoring."""

import math
import random
import re

import numpy as np
import pytest
from suntally.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from suntally.llm.window_network import NO_TARGET, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    ids_of,
    make_edge_case_documents_df,
    word_number,
)

SMALL_NETWORK = WindowNetwork(
    inputs=9, embedding=3, hidden=4, children=(2, 4, 3), batch_tokens=4
)
INPUTS = np.array([0, 0, 3, 8, 1, 5, 2, 7, 4, 0, 0])
TARGETS = np.array(
    [NO_TARGET, NO_TARGET, 1, 23, 14, NO_TARGET, 8, 9, 9, NO_TARGET, NO_TARGET]
)


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(SMALL_NETWORK.initial(np.full(24, 1 / 24)))
    )


def generate_word_pairs(seed: int, num_pairs: int) -> list[str]:
    """Sample fixed word pairs, in which the first word is predictable only from its right context."""
    pair_ids = random.Random(seed).choices(range(20), k=num_pairs)
    return [
        word_number(pair_id + offset) for pair_id in pair_ids for offset in (0, 100)
    ]


def test_gradient_matches_finite_differences(parameters):
    def loss(weights: np.ndarray) -> float:
        return -SMALL_NETWORK.log_chances(weights, INPUTS, TARGETS)[
            TARGETS != NO_TARGET
        ].sum()

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert SMALL_NETWORK.gradient(parameters, INPUTS, TARGETS[2:-2]) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_in_place_training_matches_reference_adagrad_on_full_and_partial_batches(
    parameters,
):
    expected = parameters.copy()
    squared_grad_sum = np.ones_like(parameters)
    for start, end in ((2, 6), (6, 9)):
        gradient = SMALL_NETWORK.gradient(
            expected, INPUTS[start - 2 : end + 2], TARGETS[start:end]
        )
        squared_grad_sum = squared_grad_sum + gradient**2
        expected = expected - SMALL_NETWORK.rate * gradient / np.sqrt(squared_grad_sum)
    SMALL_NETWORK.train(parameters, np.ones_like(parameters), INPUTS, TARGETS)
    assert parameters == pytest.approx(expected, rel=1e-12)


def test_probabilities_sum_to_one_and_target_token_is_masked(parameters):
    def predict_probs(inputs: np.ndarray) -> list[float]:
        return [
            math.exp(
                SMALL_NETWORK.log_chances(
                    parameters, inputs, np.full(len(inputs), leaf)
                )[5]
            )
            for leaf in range(24)
        ]

    def depends_on(position: int) -> bool:
        return predict_probs(
            np.where(np.arange(len(INPUTS)) == position, 6, INPUTS)
        ) != pytest.approx(predict_probs(INPUTS))

    assert sum(predict_probs(INPUTS)) == pytest.approx(1)
    assert [position for position in range(2, 9) if depends_on(position)] == [
        3,
        4,
        6,
        7,
    ]


def test_perplexity_beats_unidirectional_bound_on_held_out_but_not_shuffled_text(spark):
    corpus_df = make_documents_df(
        spark,
        {doc_id: " ".join(generate_word_pairs(doc_id, 300)) for doc_id in range(600)},
    )
    words = generate_word_pairs(-1000, 300)
    held_out_texts = {
        1: " ".join(words),
        2: " ".join(random.Random(0).sample(words, len(words))),
    }
    scores_df = score_pseudo_likelihood(
        make_documents_df(spark, held_out_texts),
        fit_masked_model(corpus_df, bucket_bits=16),
    )
    perplexities = dict(scores_df.select("doc_id", "pseudo_perplexity").collect())
    assert perplexities[1] < 1.5 < math.sqrt(20) and perplexities[2] > 40


def test_context_distinguishes_words_in_same_frequency_class(spark):
    corpus_df = make_documents_df(
        spark,
        {doc_id: " ".join(generate_word_pairs(doc_id, 300)) for doc_id in range(300)},
    )
    single_class_model = fit_masked_model(
        corpus_df, WindowNetwork(children=(1, 64)), bucket_bits=16, shifts=2
    )
    texts = {
        word_id: " ".join(map(word_number, (5, 105, 3, word_id, 6, 106)))
        for word_id in (103, 104)
    }
    scores = dict(
        score_pseudo_likelihood(make_documents_df(spark, texts), single_class_model)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    assert scores[103] > scores[104] + math.log(100)


def test_scores_edge_case_rows(spark):
    rows = score_pseudo_likelihood(
        make_edge_case_documents_df(spark),
        fit_masked_model(make_edge_case_documents_df(spark)),
    ).collect()
    scores = {row.doc_id: row[1:] for row in rows}
    assert ids_of(rows) == ids_of(EDGE_CASE_ROWS) and scores[1] == scores[2] == scores[
        3
    ] == (0, 0, None)
    assert scores[6][0] == 150_000 and all(
        -math.inf < scores[doc_id][1] < 0 for doc_id in (4, 5, 6, 7, None)
    )


def test_model_fitted_on_empty_table_is_uniform(spark):
    model = fit_masked_model(make_documents_df(spark, {}), bucket_bits=10)
    assert score_pseudo_likelihood(make_documents_df(spark, {}), model).collect() == []
    assert score_pseudo_likelihood(
        make_documents_df(spark, {1: "any words"}), model
    ).first()[3] == pytest.approx(1024, rel=1e-4)
