"""Fitting a classifier on a bounded sample of labelled documents."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from suntally.llm.text import release_memory, small_arrow_batches, sanitise_text

Learner = Callable[[Iterator[pa.RecordBatch]], tuple]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 64 << 20


def normalise_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Null labels are ignored, and conflicting labels resolve to positive."""
    return (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )


def fit_on_sample(
    documents: DataFrame, labels: DataFrame, learner: Learner, limits: SampleLimits
) -> tuple:
    """Run ``learner`` in a single task on batches of ``documents`` joined to ``labels``, and return its parameters.

    The sample consists of the labelled ids with the smallest hashes, in hash order, so it is independent of
    partitioning. Documents are deduplicated by ``doc_id``.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(limits.rows).distinct()
    sample = (
        documents.join(broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("text", sanitise_text())
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = pickle.dumps(
            learner(_limit_text_bytes(batches, limits.text_bytes))
        )
        release_memory()
        yield pa.record_batch({"parameters": [parameters]})

    fitted = (
        sample.repartition(1)
        .sortWithinPartitions(xxhash64("doc_id"))
        .mapInArrow(fit, "parameters binary")
    )
    with small_arrow_batches(documents.sparkSession):
        rows = fitted.collect()
    return pickle.loads(rows[0].parameters) if rows else learner(iter(()))


def _limit_text_bytes(
    batches: Iterator[pa.RecordBatch], byte_budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batches in order, skipping rows whose text exceeds the remaining ``byte_budget``."""
    for batch in batches:
        keep_mask = np.zeros(len(batch), bool)
        for row_index, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if size <= byte_budget:
                keep_mask[row_index], byte_budget = True, byte_budget - size
        yield batch if keep_mask.all() else batch.filter(keep_mask)
