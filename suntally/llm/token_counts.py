"""Count tokens without storing token ids, by weighting each pre-token's token count by its frequency in a document."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    log2,
    octet_length,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from suntally.llm.arrays import (
    GroupedCounter,
    group_sums,
    to_list_array,
    group_ids,
    places,
)
from suntally.llm.pretokens import PreTokenizer, read_tokenizer
from suntally.llm.text import row_ranges, sanitise_text
from suntally.session import materialize

# Longer pre-tokens are never broadcast, so limiting the row count also limits the broadcast size.
_COMMON_BYTES = 32
# Amount of text to pre-tokenise at a time.
_SPLIT_BYTES = 16 << 20
_FREQUENCY_SCHEMA = (
    "opens boolean, known long, rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, broadcast_limit: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, exactly matching the tokenizer on the full text.

    No special tokens are added, and each special string in a text counts as one token. Null text is treated as empty
    and has no tokens. Duplicate rows are counted separately, null ids are preserved, and columns other than
    ``doc_id`` and ``text`` are ignored. Long texts are counted in chunks split at pre-token boundaries.

    Word frequencies are too skewed for a plain join. Up to ``broadcast_limit`` of the most frequent pre-tokens are
    therefore broadcast for a map-side join, and only the remaining rare ones are shuffled.
    """
    definition = read_tokenizer(tokenizer_path)
    texts_df = documents.select("doc_id", sanitise_text().alias("text"))
    vocabulary_df = materialize(_build_vocabulary(texts_df, definition))
    common = documents.sparkSession.sparkContext.broadcast(
        _get_most_frequent(vocabulary_df, broadcast_limit)
    )

    row_key = struct(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        F.hash("text").alias("version"),
    )
    keyed_df = texts_df.select(row_key.alias("row"), "text")
    schema = (
        f"row {keyed_df.schema['row'].dataType.simpleString()}, {_FREQUENCY_SCHEMA}"
    )
    counts_df = keyed_df.mapInArrow(
        partial(_count_frequencies, definition, common), schema
    )
    is_first_term = zeroifnull("place") == 0
    terms_df = counts_df.select(
        "row.*", "opens", "known", posexplode_outer("rare").alias("place", "term")
    ).select(
        "doc_id",
        "n_bytes",
        "version",
        "opens",
        when(is_first_term, col("known")).alias("known"),
        "term.*",
    )
    totals_df = (
        terms_df.join(vocabulary_df.drop("uses"), "pre_token", "left")
        .groupBy("doc_id", "n_bytes", "version")
        .agg(
            F.count(when(col("opens"), col("known"))).cast("int").alias("copies"),
            (
                F.sum("known") + zeroifnull(F.sum(col("frequency") * col("pieces")))
            ).alias("total"),
        )
    )
    tokens_per_row = explode(array_repeat(expr("total div copies"), col("copies")))
    return totals_df.select("doc_id", "n_bytes", tokens_per_row.alias("n_tokens"))


def _build_vocabulary(texts_df: DataFrame, definition: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and token count (``pieces``)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(definition)
        for batch in batches:
            chunks, _ = pre_tokenizer.parts(batch["text"])
            for chunk_range in row_ranges(chunks, _SPLIT_BYTES):
                distinct, indices, _ = pre_tokenizer.split(chunks[chunk_range])
                yield pa.record_batch(
                    {"pre_token": distinct, "uses": np.bincount(indices)}
                )

    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenizer = PreTokenizer(definition)
        for pre_tokens in batches:
            yield pa.array(pre_tokenizer.encode(pre_tokens)[1])

    counts_df = texts_df.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, uses long"
    )
    return (
        counts_df.groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _get_most_frequent(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent pre-tokens, using a histogram of at most 256 bins for the cutoff."""
    short_df = vocabulary_df.filter(octet_length("pre_token") <= _COMMON_BYTES)
    binned_df = short_df.withColumn("level", floor(log2("uses") * 4))
    histogram = sorted(binned_df.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    top_levels = [
        level
        for (level, _), total in zip(histogram, cumulative_counts, strict=True)
        if total <= limit
    ]
    return (
        binned_df.filter(col("level").isin(top_levels))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_frequencies(
    definition: str, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per chunk a first-chunk flag (``opens``), the common pre-tokens' token count (``known``) and ``rare`` terms."""
    pre_tokenizer = PreTokenizer(definition)
    for batch in batches:
        chunks, chunk_counts = pre_tokenizer.parts(batch["text"])
        row_keys = batch["row"].take(group_ids(chunk_counts))
        is_first_chunk = places(chunk_counts) == 0
        for chunk_range in row_ranges(chunks, _SPLIT_BYTES):
            summary = _summarise_counts(
                *pre_tokenizer.split(chunks[chunk_range]), common.value
            )
            yield pa.record_batch(
                {
                    "row": row_keys[chunk_range],
                    "opens": is_first_chunk[chunk_range],
                    **summary,
                }
            )


def _summarise_counts(
    distinct: pa.Array, indices: np.ndarray, counts: np.ndarray, common: pa.Table
) -> dict:
    common_indices = pc.index_in(distinct, common["pre_token"].cast(pa.string()))
    piece_counts = (
        common["pieces"]
        .take(common_indices)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int32)[indices]
    )
    is_rare = piece_counts < 0
    counter = GroupedCounter()
    counter.add(indices[is_rare], group_ids(group_sums(is_rare, counts, np.int64)))
    terms, frequencies, sizes = counter.totals(len(counts))
    rare_terms = pa.StructArray.from_arrays(
        [distinct.take(terms), frequencies], ["pre_token", "frequency"]
    )
    return {
        "known": group_sums(piece_counts.clip(0), counts, np.int64),
        "rare": to_list_array(rare_terms, sizes),
    }
