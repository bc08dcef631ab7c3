"""Tests for the corpus pipeline stages using injected cases. The toxic text and the credential are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from suntally.session import materialize
from tests.failures import recorded_broadcasts
from tests.llm.corpus import (
    make_documents_df,
    ids_of,
    make_edge_case_documents_df,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 160)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 60)} you wretched nitwit"
    for doc_id in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: CLEAN_DOCS[101] + " and one more line",
    302: f"{generate_text(302, 400)} {BENCHMARK_ITEM} {generate_text(303, 400)}",
    303: "connect with password = hunter2hunter2 as usual",
    304: f"{generate_text(304, 500)} Wretched nitwit!",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(
        spark, CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    ).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 300").selectExpr(
        "doc_id", "int(doc_id >= 200) AS toxic"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    make_documents_df(spark, {1: BENCHMARK_ITEM}).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def collect_stage_results(spark, docs_df, data_dir: str) -> dict[str, list]:
    results, expected_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_all_stages_handle_edge_case_rows(spark, folder):
    assert set(
        ids_of(
            collect_stage_results(spark, make_edge_case_documents_df(spark), folder)[
                "packing"
            ]
        )
    ) == {1, 4, 5, 6, 7, None}


def test_near_duplicate_removal_broadcasts_only_doc_ids(spark, folder):
    docs_df = materialize(make_documents_df(spark, CLEAN_DOCS | INJECTED_DOCS))
    with recorded_broadcasts() as broadcast_joins:
        deduplicated_df = materialize(
            corpus_pipeline.remove_near_duplicates(spark, docs_df, folder)
        )
    assert broadcast_joins == {("doc_id", "LeftSemi"), ("doc_id", "LeftAnti")}
    assert set(ids_of(deduplicated_df.collect())) == {*CLEAN_DOCS, 302, 303, 304}
