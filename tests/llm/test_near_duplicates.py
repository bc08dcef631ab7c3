"""Tests that near-duplicate clustering matches a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from suntally import session
from suntally.llm import near_duplicates
from suntally.llm.components import connected_components
from suntally.llm.darts import compute_dart_signatures
from suntally.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from suntally.session import materialize
from tests.failures import recorded_broadcasts
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    generate_cjk_text,
    ids_of,
    make_edge_case_documents_df,
    generate_text,
    count_shingles,
)


def build_shingle_bag(text: str) -> set[tuple]:
    counts = count_shingles(text.lower().split())
    return {
        (shingle, unit)
        for shingle, count in counts.items()
        for unit in range(count.bit_length())
    }


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    bags = {doc_id: build_shingle_bag(text) for doc_id, text in texts.items()}
    classes = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        sizes = len(bags[left]), len(bags[right])
        if 9 * min(sizes) >= 4 * sum(sizes) and 9 * len(
            bags[left] & bags[right]
        ) >= 4 * sum(sizes):
            low, high = sorted((classes[left], classes[right]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return classes


def collect_duplicate_classes(
    spark, texts: dict[int, str], **options
) -> dict[int, int]:
    return dict(
        cluster_near_duplicates(make_documents_df(spark, texts), **options)
        .select("doc_id", "class_id")
        .collect()
    )


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([9, 1, 0, 0], [3, 1, 0, 0]),
        ([0.5, 2.5, 1, 0], [1.5, 2, 0, 0.2]),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(one, other):
    weights = np.array([one, other], float)
    elements = np.tile(np.arange(4, dtype=np.uint64), (2, 1))
    first, second = compute_dart_signatures(
        elements[weights > 0], weights[weights > 0], (weights > 0).sum(axis=1), 4096
    )
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 5000], 1000
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    phrase = generate_text(3, 10) + " "
    texts = {
        1: " ".join(first),
        2: " ".join(first[:84]).upper(),
        3: " ".join(second),
        4: " ".join(second[:83]),
    }
    # The same set of shingles, but with very different weights.
    texts |= {5: phrase * 3, 6: phrase * 30}
    # Different texts that both repeat one line many times.
    texts |= {
        7: phrase * 500 + generate_text(7, 50),
        8: phrase * 500 + generate_text(8, 50),
    }
    assert collect_duplicate_classes(spark, texts) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 7,
        8: 8,
    }


@pytest.mark.parametrize("leaders_help", [True, False])
def test_large_buckets_near_threshold_match_brute_force(
    spark, monkeypatch, leaders_help
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 64)
    if not leaders_help:
        monkeypatch.setattr(
            near_duplicates,
            "_links_to_leaders",
            lambda buckets_df, *_: link_two_member_buckets(buckets_df),
        )
    texts = {
        i: apply_random_edits(generate_text(4, 150), i, 2 + i % 2) for i in range(120)
    }
    texts |= {
        200 + i: f"{generate_text(5, 60)} {generate_text(100 + i, 40)}"
        for i in range(60)
    }
    expected = brute_force_classes(texts)
    expected_df = spark.createDataFrame(
        list(expected.items()), "doc_id long, class_id long"
    )

    def link_two_member_buckets(buckets_df):
        """Return the true links for two-member buckets only, since later stages never revisit those buckets."""
        pairs_df = (
            buckets_df.filter("members = 2")
            .join(expected_df, "doc_id")
            .join(expected_df.toDF("leader", "other"), "leader")
        )
        return pairs_df.filter("class_id = other").select("doc_id", "leader")

    assert 61 < len(set(expected.values())) < len(texts)
    assert collect_duplicate_classes(spark, texts) == expected


def test_templated_texts_just_below_threshold_skip_pairwise_comparison(
    spark, monkeypatch
):
    compared_row_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df: compared_row_counts.append(df.count()) or original_tiles(df),
    )
    texts = {
        i: f"{generate_text(-1, 104)} {generate_text(10 + i, 14)}" for i in range(300)
    }
    assert (
        collect_duplicate_classes(spark, texts) == {i: i for i in texts}
        and compared_row_counts == []
    )


def test_large_group_of_exact_and_near_duplicates_forms_one_class(spark):
    texts = {
        i: apply_random_edits(generate_text(6, 300), i, i % 2) for i in range(3000)
    }
    assert set(collect_duplicate_classes(spark, texts).values()) == {0}


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.7, 0.8, 0.95, 1])
def test_lsh_params_bound_false_negative_rate_and_signature_length(threshold):
    bands, rows_per_band = near_duplicates.choose_lsh_params(threshold)
    assert (
        (1 - threshold**rows_per_band) ** bands <= near_duplicates.FALSE_NEGATIVE_RATE
        and bands * rows_per_band < 200
    )


def test_lower_threshold_detects_copies_with_two_to_six_percent_of_words_edited(spark):
    originals = {
        i: f"{generate_text(-1, 60)} {generate_text(10 + i, 240)}" for i in range(100)
    }
    copies = {
        100 + i: apply_random_edits(text, i, 3 * (2 + i % 5))
        for i, text in originals.items()
    }
    assert collect_duplicate_classes(spark, originals | copies, threshold=0.5) == {
        i: i % 100 for i in range(200)
    }


def test_cjk_texts_use_character_shingles(spark):
    first = generate_cjk_text(1, 3000)
    second = generate_cjk_text(2, 3000)
    texts = {
        1: first,
        2: first[:1500] + "の" + first[1501:],
        3: second,
        4: first[:1500] + second[1500:],
    }
    assert collect_duplicate_classes(spark, texts) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_long_texts_are_compared_without_truncation(spark):
    half = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = {
        1: LONG_TEXT,
        2: "a new start " + LONG_TEXT,
        3: half + generate_text(7, 75_000),
    }
    assert collect_duplicate_classes(spark, texts) == {1: 1, 2: 1, 3: 3}


def test_handles_edge_case_rows(spark):
    actual = (
        cluster_near_duplicates(make_edge_case_documents_df(spark))
        .select("doc_id", "class_id")
        .collect()
    )
    assert sorted(actual) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7)]


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs_df = make_edge_case_documents_df(spark).withColumn(
        "extra", create_map(lit(1), lit(2))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert ids_of(deduplicated_df.collect()) == Counter([1, 4, 5, 6, 7, None])


def test_empty_input_returns_no_classes(spark):
    assert collect_duplicate_classes(spark, {}) == {}


def test_buckets_bags_and_links_are_not_broadcast_regardless_of_file_size(spark):
    texts = {
        i: apply_random_edits(generate_text(4, 150), i, 2 + i % 2) for i in range(40)
    }
    with recorded_broadcasts() as broadcast_joins:
        result_df = materialize(
            cluster_near_duplicates(make_documents_df(spark, texts))
        )
    assert broadcast_joins == {("doc_id", "LeftSemi")}
    assert dict(
        result_df.select("doc_id", "class_id").collect()
    ) == brute_force_classes(texts)


def test_ids_above_broadcast_row_limit_are_shuffled_regardless_of_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    texts = {
        i: apply_random_edits(generate_text(4, 150), i, 2 + i % 2) for i in range(40)
    }
    with recorded_broadcasts() as broadcast_joins:
        result_df = materialize(
            cluster_near_duplicates(make_documents_df(spark, texts))
        )
    assert broadcast_joins == set()
    assert dict(
        result_df.select("doc_id", "class_id").collect()
    ) == brute_force_classes(texts)
