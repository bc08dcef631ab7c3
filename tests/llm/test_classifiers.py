"""Tests for the toxicity and quality classifiers on held-out documents. All toxic and low-quality text is synthetic."""

import math
import re
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from suntally.llm import toxicity
from suntally.llm.arrays import hash_combine
from suntally.llm.factorisation import (
    SparseRows,
    fit_factorisation_machine,
    predict_margins,
)
from suntally.llm.labelled import SampleLimits, fit_on_sample, normalise_labels
from suntally.llm.quality import fit_quality, score_quality
from suntally.llm.text import TextBatch
from suntally.llm.toxicity import FtrlParams, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    ids_of,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
    word_number,
)

MODELS = {
    "toxic": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
}


def make_labels_df(spark, label_col: str, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")


@pytest.mark.parametrize(
    "known",
    [[], [(4, 1)], [(4, 0)], [(1, 1), (2, None), (6, 0), (7, 1), (7, 1), (None, 1)]],
)
@pytest.mark.parametrize("label", MODELS)
def test_scores_edge_case_rows_for_any_label_set(spark, label, known):
    fit, score = MODELS[label]
    scores = score(
        make_edge_case_documents_df(spark),
        fit(make_edge_case_documents_df(spark), make_labels_df(spark, label, known)),
    ).collect()
    assert ids_of(scores) == ids_of(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


@pytest.mark.parametrize("label", MODELS)
def test_empty_input_returns_no_scores(spark, label):
    (fit, score), docs_df = MODELS[label], make_documents_df(spark, {})
    assert (
        score(docs_df, fit(docs_df, make_labels_df(spark, label, [(1, 1)]))).collect()
        == []
    )


@pytest.mark.parametrize(
    ("bound", "taken"), [(SampleLimits(7, 1000), 7), (SampleLimits(50, 35), 3)]
)
def test_sample_respects_row_and_byte_limits(spark, bound, taken):
    docs_df = make_documents_df(spark, dict.fromkeys(range(40), "ten bytes."))
    labels_df = normalise_labels(docs_df.withColumn("toxic", lit(1)), "toxic")
    assert fit_on_sample(
        docs_df, labels_df, lambda batches: (sum(map(len, batches)),), bound
    ) == (taken,)


def test_detects_toxic_skip_gram_in_short_and_long_texts(spark):
    endings = ["go {} yourself", "yourself {} go", "go {}", "{} yourself"]
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {endings[doc_id % 4].format(generate_text(-doc_id, 1))}"
        for doc_id in range(200)
    }
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, "toxic", ((n, int(n % 4 == 0)) for n in texts)),
    )
    held_out_texts = {
        1: "Go boil yourself!",
        2: "go by foot or treat yourself",
        3: LONG_TEXT,
        4: LONG_TEXT + " go x yourself",
    }
    held_out_df = with_conflicting_columns(make_documents_df(spark, held_out_texts))
    filtered_df = drop_toxic(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns and set(
        ids_of(filtered_df.collect())
    ) == {2, 3}
    assert len(model.features) < 5


def test_detects_unseen_inflection_by_stem(spark):
    texts = {
        n: generate_text(n, 60) + (f" nitwit{word_number(n)}" if n % 4 == 0 else "")
        for n in range(200)
    }
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, "toxic", ((n, int(n % 4 == 0)) for n in texts)),
    )
    held_out_df = make_documents_df(
        spark,
        {
            1: f"{generate_text(301, 60)} Nitwitted!",
            2: f"{generate_text(302, 60)} knitted",
        },
    )
    assert set(ids_of(drop_toxic(held_out_df, model).collect())) == {2}


def test_word_in_both_classes_is_toxic_only_at_high_frequency(spark):
    def make_text(seed: int, occurrences: int) -> str:
        return " rat ".join(
            generate_text(10 * seed + part, 600 // (occurrences + 1))
            for part in range(occurrences + 1)
        )

    texts = {n: make_text(n, 7 if n % 4 == 0 else 1) for n in range(200)}
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, "toxic", ((n, int(n % 4 == 0)) for n in texts)),
    )
    assert set(
        ids_of(
            drop_toxic(
                make_documents_df(spark, {1: make_text(301, 7), 2: make_text(302, 1)}),
                model,
            ).collect()
        )
    ) == {2}


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def word_hash(word: str) -> np.ndarray:
    return TextBatch([word]).tokens(str.isalnum).hashes


def reference_toxicity_features(text: str) -> set[int]:
    words = tokenize_words(text)
    pairs = [
        (left, gap, right)
        for gap in (1, 2, 3)
        for left, right in zip(words, words[gap:])
    ]
    grams = [
        *map(word_hash, words),
        *(
            hash_combine(word_hash(left) + gap, word_hash(right))
            for left, gap, right in pairs
        ),
    ]
    prefixes = [
        (word[:size], size_index)
        for word in words
        for size_index, size in enumerate((3, 5, 7))
        if len(word) >= size
    ]
    stems = [hash_combine(word_hash(stem), size_index) for stem, size_index in prefixes]
    term_counts = Counter(
        int(term[0]) >> 32 for term in [*map(word_hash, words), *stems]
    )
    thresholds = [1, 2, *(len(words) / divisor for divisor in (512, 256, 128))]
    frequency_features = [
        hash_combine(np.array([term]), n)
        for term, count in term_counts.items()
        for n, threshold in enumerate(thresholds)
        if count >= threshold
    ]
    return {int(gram[0]) & ~1 for gram in grams} | {
        int(feature[0]) | 1 for feature in frequency_features
    }


def test_weights_match_reference_ftrl_proximal():
    rng = np.random.default_rng(0)
    learner = FtrlParams(l1=1.5)
    examples = [rng.permutation(20)[:5] for _ in range(80)]
    values = rng.uniform(0.5, 2, 20)
    labels = np.array([min(features) < 2 for features in examples])
    z = [0.0] * 20
    n = [0.0] * 20

    def compute_weight(i: int) -> float:
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[i]) <= learner.l1
            else -(z[i] - math.copysign(learner.l1, z[i])) / denominator
        )

    for features, label in list(zip(examples, labels)) * learner.epochs:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * values[i] for i in features)))
            - label
        )
        for i in features:
            gradient = error * values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / learner.alpha * compute_weight(i)
            n[i] += gradient**2
    assert learner.fit(examples, labels, values) == pytest.approx(
        list(map(compute_weight, range(20)))
    )


def reference_quality_features(text: str) -> dict[int, float]:
    words = tokenize_words(text)
    lines = text.split("\n")
    bucket_counts = Counter(int(word_hash(word)[0]) >> 48 for word in words)
    word_count = max(len(words), 1)
    upper, digits, whitespace = (
        sum(map(predicate, text))
        for predicate in (str.isupper, str.isdigit, str.isspace)
    )
    char_class_counts = [
        sum(map(str.isalpha, text)) - upper,
        upper,
        digits,
        whitespace - len(lines) + 1,
        len(lines) - 1,
    ]
    char_class_counts.append(sum(map(text.count, ".,;:'\"()-")))
    statistics = [
        *(
            math.sqrt(count / max(len(text), 1))
            for count in (*char_class_counts, len(text) - sum(char_class_counts))
        ),
        math.log(1 + len(words), 100_000),
        sum(map(len, words)) / word_count / 16,
        len(bucket_counts) / word_count,
        math.hypot(*bucket_counts.values()) / word_count,
        math.sqrt(sum(left == right for left, right in pairwise(words)) / word_count),
        math.sqrt(1 - len(set(lines)) / len(lines)),
    ]
    bin_weights = [
        max(1 - abs(12 * min(statistic, 1) - bin_index), 0)
        for statistic in statistics
        for bin_index in range(13)
    ]
    return {
        bucket: math.sqrt(count / word_count) for bucket, count in bucket_counts.items()
    } | dict(enumerate(bin_weights, 2**16 + 2**12))


def test_l1_regularisation_zeroes_rare_feature_weight():
    examples = [np.array([0, 2]), *[np.array([0]), np.array([1])] * 20]
    labels = np.array([1, *[1, 0] * 20])
    sparse, dense = (
        FtrlParams(l1=l1).fit(examples, labels, np.ones(3)) for l1 in (2, 0)
    )
    assert sparse[0] > 1 and sparse[1] < -1 and sparse[2] == 0 and dense[2] > 0


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(6, 4))
    values = rng.normal(size=6)
    pairwise_sum = sum(
        parameters[a, 1:] @ parameters[b, 1:] * values[a] * values[b]
        for a, b in combinations(range(6), 2)
    )
    margins = predict_margins(
        parameters, SparseRows(np.arange(6), values, np.array([6, 0]))
    )
    assert margins == pytest.approx([parameters[:, 0] @ values + pairwise_sum, 0])


def test_factorisation_machine_learns_nonlinear_interaction():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    labels = np.array([1, 0, 0, 1])
    assert (
        (
            predict_margins(
                fit_factorisation_machine(rows, labels, width=4, rank=4, steps=300),
                rows,
            )
            > 0
        )
        == labels
    ).all()


def test_metadata_features_distinguish_identical_texts(spark):
    docs_df = make_documents_df(spark, dict.fromkeys(range(60), "the same words"))
    docs_df = docs_df.withColumn("origin", expr("IF(doc_id % 2 = 0, 'library', NULL)"))
    model = fit_quality(
        docs_df,
        make_labels_df(spark, "quality", ((n, 1 - n % 2) for n in range(40))),
        metadata=["origin"],
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in score_quality(docs_df, model).collect()
    )
