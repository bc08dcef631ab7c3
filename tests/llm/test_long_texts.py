"""Tests for windowed processing of long texts.

Windowing should match whole-text results while using far less memory. All credentials are fake.
"""

import random
import string
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from suntally.llm import (
    near_duplicates,
    pseudo_likelihood,
    quality,
    secret_scan,
    text,
    toxicity,
)
from suntally.llm.window_network import WindowNetwork
from tests.llm.corpus import LONG_TEXT


@pytest.fixture(scope="module")
def readers() -> dict:
    """Map each operator name to a function that runs its task-level logic on a single text."""
    tagger = secret_scan.Crf(*secret_scan._train_tagger(iter(())))
    network = WindowNetwork()
    lexicon, leaf_priors = pseudo_likelihood._build_lexicon(np.arange(1 << 14), network)
    parameters = network.initial(leaf_priors)
    parameters += np.random.default_rng(0).normal(0, 0.3, len(parameters))
    model = pseudo_likelihood.MaskedModel(network, lexicon, parameters)

    def summarise_toxicity_features(texts: pa.Array) -> list[int]:
        return np.sum(
            [
                (len(hashes), int((hashes >> 32).sum()))
                for hashes, _ in toxicity._features(texts)
            ],
            0,
        ).tolist()

    return {
        "sketches": partial(near_duplicates._compute_sketches, 5, 29, 5),
        "bags": partial(near_duplicates._expand_weighted_shingles, 5),
        "secrets": partial(
            secret_scan._find_secret_spans, tagger, secret_scan.CONFIDENCE
        ),
        "toxicity": summarise_toxicity_features,
        "quality": lambda texts: [
            part.tolist()
            for part in next(quality._extract_features(texts, pa.array([[0]])))
        ],
        "likelihood": lambda texts: pseudo_likelihood._score_texts(model, texts)[
            0
        ].as_py(),
    }


OPERATORS = ["sketches", "bags", "secrets", "toxicity", "quality", "likelihood"]


@pytest.mark.parametrize("operator", OPERATORS)
def test_peak_memory_grows_by_less_than_four_bytes_per_character(readers, operator):
    def measure_peak_memory(texts: pa.Array) -> int:
        tracemalloc.start()
        try:
            readers[operator](texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(pa.array([3 * LONG_TEXT])) - measure_peak_memory(
        pa.array([LONG_TEXT])
    ) < 4 * 2 * len(LONG_TEXT)
