"""Test secret patterns against a reference scan and the tagger on unseen text. All credentials are fake."""

import hashlib
import random
import re
import string
import sysconfig
from itertools import pairwise, product

import numpy as np
import pytest
from suntally.llm.crf import (
    OUTSIDE,
    TAGS,
    inside_probabilities,
    forward_backward,
    viterbi,
)
from suntally.llm.secret_examples import generate_synthetic_examples
from suntally.llm.secret_scan import fit_secret_tagger, scan_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    ids_of,
    make_edge_case_documents_df,
)

HEX = "0123456789abcdef01234567"
EDGE_CASES = [
    f"🙂 Token = '{HEX}' and API_KEY\":  AKIA{'B7' * 8}",
    f"password=short passwd: 12345 secret=123456 {HEX[:-1]} AKIA{'B' * 15} x{HEX}{HEX}g",
    "token=token: abcdefgh apikey\t= abcdefgh toKen=abcdefgh toKen=abcdefgh",
    f"{LONG_TEXT} mysecret:a+b/c_d.e=f-g",
    None,
]


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(
    emissions: np.ndarray, transitions: np.ndarray, tags: tuple[int, ...]
) -> float:
    return emissions[range(len(tags)), tags].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise(tags)
    )


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([5, 0, 1, 6])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, OUTSIDE] += rng.choice([0, 0, 3, 9], len(emissions))
    expected = []
    for sequence in np.split(emissions, lengths.cumsum()[:-1]):
        padded = np.pad(sequence, ((1, 1), (0, 0)))
        paths = [
            (OUTSIDE, *tags, OUTSIDE) for tags in product(TAGS, repeat=len(sequence))
        ]
        expected += paths[
            np.argmax([path_score(padded, transitions, path) for path in paths])
        ][1:-1]
    assert viterbi(emissions, transitions, lengths).tolist() == expected


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    paths = list(product(TAGS, repeat=4))
    path_probs = np.exp([path_score(emissions, transitions, path) for path in paths])
    path_probs = path_probs / path_probs.sum()
    one_hot = np.eye(3)[paths]
    unary_marginals, pairwise_marginals = forward_backward(
        emissions[:, None], transitions
    )
    assert unary_marginals[:, 0] == pytest.approx(
        np.einsum("p,pti->ti", path_probs, one_hot)
    )
    assert pairwise_marginals == pytest.approx(
        np.einsum("p,pti,ptj->ij", path_probs, one_hot[:, :-1], one_hot[:, 1:])
    )


def test_inside_probabilities_match_brute_force_with_outside_tag_padding():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 3, 2])
    expected = []
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    for sequence in np.split(emissions, lengths.cumsum()[:-1]):
        paths = [
            (OUTSIDE, *tags, OUTSIDE) for tags in product(TAGS, repeat=len(sequence))
        ]
        weights = np.exp(
            [
                path_score(np.pad(sequence, ((1, 1), (0, 0))), transitions, path)
                for path in paths
            ]
        )
        expected += list(
            np.average(np.array(paths) != OUTSIDE, axis=0, weights=weights)[1:-1]
        )
    assert inside_probabilities(emissions, transitions, lengths) == pytest.approx(
        expected
    )


def test_edge_case_rows_have_no_secrets(spark):
    rows = scan_secrets(
        make_edge_case_documents_df(spark),
        fit_secret_tagger(make_edge_case_documents_df(spark)),
    ).collect()
    assert ids_of(rows) == ids_of(EDGE_CASE_ROWS) and not any(row.spans for row in rows)


def test_training_example_length_is_bounded_for_long_text_without_spaces():
    assert (
        max(
            len(text)
            for text, _ in generate_synthetic_examples(["a" * 400_000, ""], 200)
        )
        < 10_000
    )


def test_empty_table_has_no_findings(spark):
    assert (
        scan_secrets(
            make_documents_df(spark, {}),
            fit_secret_tagger(make_documents_df(spark, {})),
        ).collect()
        == []
    )
