"""Tokenise documents, chunk long ones, and pack the chunks into as few training sequences as possible."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from suntally.llm.arrays import to_binary_array, group_ids, places
from suntally.llm.patterns import Layout, plan_layouts
from suntally.llm.pretokens import PreTokenizer, read_tokenizer
from suntally.llm.text import release_memory, small_arrow_batches, sanitise_text
from suntally.session import create_local_dataframe, materialize

# Chunks of the same length are ranked in shards of about this size, so common lengths do not cause skew.
_CHUNKS_PER_SHARD = 256
_MAX_SHARDS = 4096
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, run long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    documents_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result into chunks of ``capacity`` tokens if longer.

    Each row has ``doc_id``, the chunk index ``piece``, its ``start`` in the document, its ``length``, and its ``ids``
    as little-endian uint32 values. A null or empty text yields one chunk containing only ``end_id``. Duplicate rows
    and null ids are processed normally, and columns other than ``doc_id`` and ``text`` are ignored. Long texts are
    encoded in segments split at pre-token boundaries, with the same result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts_df = documents_df.select("doc_id", sanitise_text().alias("text"))
    schema = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_batches, read_tokenizer(tokenizer_path), end_id, capacity),
        schema,
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, with no gaps between chunks.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing output columns are replaced and
    all others pass through. Every row gets its own slot, including duplicates. Only the length histogram is collected
    to the driver, and the size of the broadcast packing plan is bounded by the capacity.
    """
    spark = chunks_df.sparkSession
    input_df = chunks_df.drop("sequence_id", "offset")
    with small_arrow_batches(spark):
        materialized_df = materialize(
            input_df.select(col("length").cast("long"), struct("*").alias("row"))
        )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        histogram[length] = count

    slots_df = create_local_dataframe(
        spark, _build_slots(plan_layouts(histogram)), _SLOT_SCHEMA
    )
    rank = col("rank")
    relative_rank = col("rank") - col("first_rank")
    joined_df = _rank_within_length(materialized_df, histogram).join(
        broadcast(slots_df), "length"
    )
    return joined_df.filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    ).select(
        "row.*",
        (col("first_sequence") + call_function("div", relative_rank, col("run"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + relative_rank % col("run") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its token ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenize_batches(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(definition)
    for batch in batches:
        for rows, token_ids, token_counts in pre_tokenizer.encode_texts(
            batch["text"], end_id
        ):
            yield _split_into_chunks(
                batch["doc_id"][rows], token_ids, token_counts, capacity
            )
            release_memory()


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // capacity)
    doc_indices = group_ids(chunk_counts)
    chunk_indices = places(chunk_counts)
    lengths = np.minimum(token_counts[doc_indices] - chunk_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths),
        }
    )


def _rank_within_length(chunks_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` among chunks of the same length, deterministic across retries."""
    shard_counts = np.minimum(histogram // _CHUNKS_PER_SHARD + 1, _MAX_SHARDS)
    shard_counts_df = create_local_dataframe(
        chunks_df.sparkSession,
        list(enumerate(shard_counts)),
        "length long, shards long",
    )
    shard = pmod(xxhash64("row.doc_id", "row.piece"), col("shards"))
    sharded_df = chunks_df.join(broadcast(shard_counts_df), "length").select(
        "length", "row", shard.alias("shard")
    )

    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("earlier"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    return sharded_df.join(offsets_df, ["length", "shard"]).withColumn(
        "rank", col("earlier") + rank_in_shard - 1
    )


def _build_slots(layouts: list[Layout]) -> list[tuple]:
    """Return the chunk rank range, first sequence id and first offset for each run of each layout."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, run_size in layout.runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + run_size * layout.repeats,
                    run_size,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += run_size * layout.repeats
            offset += run_size * length
        sequence_id += layout.repeats
    return slots
