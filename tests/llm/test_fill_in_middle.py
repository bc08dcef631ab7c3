"""Tests for exact boundary lookups in the learned index and lossless fill-in-the-middle round trips."""

import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence, size, transform
from suntally.llm.fill_in_middle import FimSentinels, fill_in_middle, restore_text
from suntally.llm.rank_index import (
    ERROR_BOUND,
    build_boundary_index,
    unit_end_offset,
    fit_segments,
    unit_count,
)
from suntally.llm.text import SLICE_BYTES
from suntally.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)

UNIT_PATTERNS = {"line": rb"[^\n]*\n|[^\n]+", "word": rb"\S*\s+|\S+"}
EDGE_CASES = [
    None,
    "",
    "\n",
    "\n\n\n",
    "no end",
    "a\r\nb\rc d\n",
    "🙂\né\n東\n",
    "<\nP>\n<S\n>\n<M",
    "a\n<M>\nb",
]


def generate_variable_length_lines(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice("xé東") * rng.choice([0, 3, 40, 126, 127, 128, 255, 900]) + " \n"
        for _ in range(count)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 600), st.booleans()), min_size=1, max_size=200)
)
def test_segments_respect_error_bound_and_forced_starts(steps):
    offsets = np.cumsum([gap for gap, _ in steps])
    forced_starts = np.array([True, *(flag for _, flag in steps[1:])])
    starts, slopes = fit_segments(offsets, forced_starts)
    assert set(np.flatnonzero(forced_starts)) <= set(starts)
    for point, offset in enumerate(offsets):
        segment = starts.searchsorted(point, "right") - 1
        assert (
            abs(
                offsets[starts[segment]]
                + slopes[segment] * (point - starts[segment])
                - offset
            )
            < ERROR_BOUND + 1e-6
        )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_lookup_returns_exact_offset_for_every_rank(spark, unit):
    slice_boundary_texts = [
        "x" * (SLICE_BYTES + shift) + "\n\ny z" for shift in (-2, -1, 0)
    ]
    variable_length_texts = [
        generate_variable_length_lines(count, count) for count in (*range(40), 2000)
    ]
    texts = dict(
        enumerate([*EDGE_CASES, *slice_boundary_texts, *variable_length_texts])
    )
    index = col("index")
    end_offsets = transform(
        sequence(lit(0), unit_count(index)), lambda rank: unit_end_offset(index, rank)
    )
    actual = (
        make_documents_df(spark, texts)
        .withColumn("index", build_boundary_index(unit=unit))
        .select("doc_id", end_offsets)
        .collect()
    )
    units_by_doc = {
        doc_id: re.findall(UNIT_PATTERNS[unit], (text or "").encode())
        for doc_id, text in texts.items()
    }
    assert dict(actual) == {
        doc_id: list(accumulate(map(len, units), initial=0))
        for doc_id, units in units_by_doc.items()
    }


def test_line_lookup_is_exact_with_thousands_of_segments(spark):
    text = generate_variable_length_lines(7, 30_000)
    index = col("index")
    end_offsets = transform(
        sequence(lit(1), unit_count(index)), lambda rank: unit_end_offset(index, rank)
    )
    indexed_df = make_documents_df(spark, {1: text}).withColumn(
        "index", build_boundary_index()
    )
    segment_count, actual = indexed_df.select(
        size(index["segments"]), end_offsets
    ).first()
    assert segment_count > 8192 and actual == list(
        accumulate(map(len, text.encode().splitlines(keepends=True)))
    )


def test_similar_length_lines_need_few_segments(spark):
    rng = random.Random(0)
    text = "".join("x" * rng.randint(20, 60) + "\n" for _ in range(10_000))
    index = (
        make_documents_df(spark, {1: text}).select(build_boundary_index()).first()[0]
    )
    assert len(index.residuals) == 10_000 and len(index.segments) < 100


def test_materialized_index_is_reusable_across_seeds_without_python_udfs(spark):
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(2000)}
    sentinels = FimSentinels("[pre]", "[suf]", "[mid]")
    indexed_df = materialize(
        make_documents_df(spark, texts).withColumn(
            "words", build_boundary_index(unit="word")
        )
    )
    epoch_dfs = [
        fill_in_middle(indexed_df, seed, 60, 25, sentinels, col("words"))
        for seed in (1, 2)
    ]
    assert "Python" not in epoch_dfs[0]._jdf.queryExecution().executedPlan().toString()
    restored = restore_text(col("output"), col("form"), sentinels)
    first_epoch, second_epoch = (
        epoch_df.withColumn("restored", restored).collect() for epoch_df in epoch_dfs
    )
    assert {row.doc_id: row.restored for row in first_epoch} == texts and len(
        set(first_epoch) & set(second_epoch)
    ) < 400
    form_rates = {
        form: count / len(texts)
        for form, count in Counter(row.form for row in first_epoch).items()
    }
    assert form_rates == pytest.approx(
        {"plain": 0.4, "psm": 0.45, "spm": 0.15}, abs=0.04
    )
    assert all(
        row.output.startswith(
            {"psm": "[pre]", "spm": "[suf]"}.get(row.form, row.restored)
        )
        for row in first_epoch
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark).selectExpr(
        "*", "'x' AS index", "'x' AS form", "'x' AS n", "'x' AS output"
    )
    result_df = fill_in_middle(docs_df, percent=100).withColumn(
        "restored", restore_text(col("output"), col("form"))
    )
    expected = Counter(
        (doc_id, text or "", not text) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(
            (row.doc_id, row.restored, row.form == "plain")
            for row in result_df.collect()
        )
        == expected
    )
    assert result_df.filter("doc_id = 7").distinct().count() == 1
    assert fill_in_middle(make_documents_df(spark, {})).collect() == []


@pytest.mark.parametrize(
    "markers", [("a", "b", "a"), ("<<", "[", "]"), ("ab", "bc", "x"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(spark, markers):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(make_documents_df(spark, {}), markers=FimSentinels(*markers))
