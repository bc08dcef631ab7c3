"""Tests that the containment search finds exactly the same benchmark leaks as a brute-force comparison."""

import re

import pytest

from suntally import session
from suntally.llm import decontamination
from suntally.llm.decontamination import (
    find_benchmark_leaks,
    score_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_cjk_text,
    ids_of,
    make_edge_case_documents_df,
    generate_text,
    count_shingles,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_leaks(
    texts: dict[int, str], items: dict[int, str]
) -> dict[tuple[int, int], float]:
    doc_shingles, item_shingles = (
        {
            key: set(count_shingles(re.findall(r"[^\W_]+", text.lower())))
            for key, text in texts_by_id.items()
        }
        for texts_by_id in (texts, items)
    )
    containments = {
        (doc_id, item_id): len(doc_shingles[doc_id] & item_shingles[item_id])
        / len(item_shingles[item_id])
        for doc_id in doc_shingles
        for item_id in item_shingles
    }
    return {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.8
    }


def collect_leaks(docs_df, benchmark_df) -> dict[tuple[int, int], float]:
    return {
        (row.doc_id, row.item_id): row.containment
        for row in find_benchmark_leaks(docs_df, benchmark_df).collect()
    }


@pytest.mark.parametrize(
    ("broadcast_rows", "part"),
    [(session.BROADCAST_ROWS, 1 << 18), (0, 1 << 18), (10_000, 7)],
)
def test_partial_leaks_match_brute_force_across_item_sizes(
    spark, monkeypatch, broadcast_rows, part
):
    monkeypatch.setattr(decontamination, "PART_CHARACTERS", part)
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    items = {
        size: generate_text(size, size + 4)
        for size in (1, 2, 5, 8, 9, 10, 16, 17, 33, 100, 700)
    }
    texts = {}
    for size, item in items.items():
        for overlap in {size, -(-4 * size // 5), -(-4 * size // 5) - 1}:
            passage = ", ".join(item.upper().split()[: overlap + 4])
            texts[len(texts)] = (
                f"{generate_text(1000 + len(texts), 20 * (overlap % 3))}\n{passage}!"
            )
    expected = brute_force_leaks(texts, items)
    assert 0.8 in expected.values() and len(expected) == len(texts) - len(items)
    assert (
        collect_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items))
        == expected
    )


def test_prefix_shared_by_all_items_does_not_create_candidates(spark):
    prefix = generate_text(1, 25)
    item_shingles = decontamination._shingle_benchmark_items(
        make_benchmark_df(
            spark, {n: f"{prefix} {generate_text(n, 11)}" for n in range(2, 50)}
        ),
        0.8,
        5,
    )
    docs_df = make_documents_df(
        spark,
        {1: f"{prefix} {generate_text(99, 50)}", 2: f"{prefix} {generate_text(7, 11)}"},
    )
    candidates_df = decontamination._find_candidate_pairs(
        docs_df, decontamination._build_item_sketches(item_shingles, 0.8), 5
    )
    assert ids_of(candidates_df.collect()) == {2: 1}


def test_finds_short_and_cjk_items_in_long_documents(spark):
    items = {
        1: "Guernica",
        2: "painted guernica",
        3: "Who painted Guernica",
        4: "Who painted Guernica first?",
    }
    items |= {5: generate_cjk_text(5, 21), 6: "用Spark分析"}
    texts = {
        1: f"{LONG_TEXT} So who painted 'Guernica' first? {generate_text(1, 50)}",
        2: "Who first painted Guernica",
        3: "Who painted Guernicas first?",
        4: generate_cjk_text(1, 100_000)
        + items[5]
        + generate_cjk_text(2, 40)
        + items[6],
        5: items[5][:15] + "用Sparks分析",
    }
    expected = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (4, 5), (4, 6)]
    assert collect_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    ) == dict.fromkeys(expected, 1)


def test_prefilter_drops_most_shingles_when_sketches_span_full_hash_range(spark):
    item_shingles = decontamination._shingle_benchmark_items(
        make_benchmark_df(
            spark, {n: generate_text(n, 5 + n % 9) for n in range(1, 6000)}
        ),
        0.8,
        5,
    )
    sketches = decontamination._build_item_sketches(item_shingles, 0.8)
    assert (
        0
        < decontamination._prefilter_shingle_hashes(
            make_documents_df(spark, {1: LONG_TEXT}), sketches, 5
        ).count()
        < 0.02 * 150_000
    )


def test_handles_edge_case_documents_and_items(spark):
    tail = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "X"),
        (5, "row"),
        (6, tail),
        (6, tail),
        (None, EDGE_CASE_ROWS[6][1]),
    ]
    docs_df = make_edge_case_documents_df(spark)
    benchmark_df = make_benchmark_df(spark, items)
    assert collect_leaks(docs_df, benchmark_df) == {
        (4, 4): 1,
        (6, 6): 1,
        (7, 5): 1,
        (7, None): 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and set(ids_of(clean_df.collect())) == {
        1,
        2,
        3,
        5,
        None,
    }


def test_handles_empty_inputs(spark):
    assert score_contamination(
        make_documents_df(spark, {1: "some text"}), make_benchmark_df(spark, {})
    ).collect() == [(1, False, 0, 0)]
    assert (
        score_contamination(
            make_documents_df(spark, {}), make_benchmark_df(spark, {1: "some text"})
        ).collect()
        == []
    )
