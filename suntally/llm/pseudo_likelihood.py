"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a model trained on the same corpus.

Each token (a lower-cased word or a run of symbols) is masked in turn and predicted from its left and right context. A
full softmax would be too slow, so the window network uses a hierarchical one: it predicts the token's frequency class,
then a branch within that class. Frequent tokens get their own leaf. Rare tokens share a leaf and split its probability
in proportion to their corpus counts.

Counting and training both cover every token of every document. The corpus is tokenised once, and the stored passages
are hash-partitioned into training rounds (``shifts``) and shards, then sorted by hash. In each round, all shards train
from the same parameters and the results are averaged. The model therefore depends only on the documents, not on their
order or partitioning.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, pmod, try_divide, xxhash64

from suntally.llm.arrays import to_binary_array, group_sums, top_bits
from suntally.llm.sums import BLOCK_SCHEMA, to_blocks, sum_blocks
from suntally.llm.text import (
    SLICE_BYTES,
    map_texts,
    row_ranges,
    small_arrow_batches,
    sanitise_text,
    iter_windows,
)
from suntally.llm.window_network import NO_TARGET, WindowNetwork
from suntally.session import create_work_dir

# Target number of tokens per shard. Each training round has at least two shards.
SHARD_TOKENS = 1 << 21
# One entry per token hash bucket: the network's input id, the leaf, and the log-probability within that leaf.
_LEXICON_DTYPE = np.dtype(
    [("input", np.int16), ("leaf", np.int16), ("log_share", np.float32)]
)
# Probability mass reserved for tokens not seen in the corpus.
_UNSEEN_SMOOTHING = 1e-3


class MaskedModel(NamedTuple):
    network: WindowNetwork
    lexicon: np.ndarray
    parameters: np.ndarray


def fit_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    bucket_bits: int = 21,
    shifts: int = 6,
    epochs: int = 1,
) -> MaskedModel:
    """Fit a model on all ``documents``, hashing tokens into ``2 ** bucket_bits`` buckets to bound its size.

    Scores are independent of partitioning up to rounding error (about one part in a million). If the corpus has no
    tokens, the model predicts a uniform distribution.
    """
    passages_df = _materialise_passages(documents, bucket_bits, network.reach, shifts)
    counts_df = passages_df.select("codes").mapInArrow(
        partial(_count_buckets, bucket_bits), BLOCK_SCHEMA
    )
    counts = sum_blocks(counts_df, 1 << bucket_bits)
    lexicon, leaf_probs = _build_lexicon(counts, network)
    parameters = network.initial(leaf_probs)
    state = np.stack([parameters, np.ones_like(parameters)])

    num_shards = max(math.ceil(counts.sum() / shifts / SHARD_TOKENS), 2)
    sharded_df = passages_df.withColumn(
        "shard", pmod(xxhash64("key"), lit(num_shards)).cast("int")
    )
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(lexicon)
    for round_index in range(epochs * shifts if counts.any() else 0):
        round_df = sharded_df.filter(
            col("shift") == round_index % shifts
        ).repartitionById(num_shards, "shard")
        sorted_df = round_df.sortWithinPartitions("key").select("codes")
        totals = sum_blocks(
            sorted_df.mapInArrow(
                partial(_train_shard, network, lexicon_bc, state), BLOCK_SCHEMA
            ),
            state.size + 1,
        )
        if totals[-1]:
            state = (totals[:-1] / totals[-1]).astype(np.float32).reshape(state.shape)
    lexicon_bc.unpersist()
    return MaskedModel(network, lexicon, state[0])


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, total ``log_likelihood`` and ``pseudo_perplexity`` for each row's full text.

    Null texts and texts with no tokens get a log-likelihood of 0 and a null perplexity. Duplicate rows and null ids
    are scored normally, and columns other than ``doc_id`` and ``text`` are ignored. No shuffle is required. Long texts
    are processed in windows, which does not affect the result.
    """
    network = model.network
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.parameters)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_texts(MaskedModel(network, *model_bc.value), texts)

    scored_df = documents.select(
        "doc_id",
        map_texts(score_batch, "n_tokens long, log_likelihood double").alias("score"),
    )
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return scored_df.select("doc_id", "score.*").withColumn(
        "pseudo_perplexity", perplexity
    )


def _classify_char(char: str) -> int:
    return 0 if char.isspace() else 1 + char.isalnum()


def _encode_texts(
    texts: pa.Array, bits: int, context_radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's token codes and the code count per text. Each text is right-padded by ``context_radius``.

    A code is the token's hash bucket plus one, negated for context-only tokens. The padding code is 0.
    """
    for window in iter_windows(texts, _classify_char, context_radius):
        codes = -1 - top_bits(window.tokens.hashes, bits).astype(np.int32)
        codes[window.own] *= -1
        yield window.tokens.spaced(codes, context_radius)[0][
            context_radius:
        ], window.tokens.counts + context_radius


def _lookup_codes(
    codes: np.ndarray, lexicon: np.ndarray, context_radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left-pad by ``context_radius`` and return each code's input id, target and within-leaf log-probability."""
    codes = np.pad(codes, (context_radius, 0))
    entries = lexicon.take(np.abs(codes) - 1)
    inputs = np.where(codes == 0, 0, entries["input"])
    targets = np.where(codes > 0, entries["leaf"], NO_TARGET)
    return (
        inputs.astype(np.intp),
        targets.astype(np.intp),
        np.where(codes > 0, entries["log_share"], 0),
    )


def _score_texts(model: MaskedModel, texts: pa.Array) -> pa.Array:
    (network, lexicon, parameters), n_tokens, log_likelihood = model, 0, 0
    for codes, counts in _encode_texts(
        texts, len(lexicon).bit_length() - 1, network.reach
    ):
        inputs, targets, within_leaf_log_probs = _lookup_codes(
            codes, lexicon, network.reach
        )
        log_probs = (
            network.log_chances(parameters, inputs, targets) + within_leaf_log_probs
        )
        n_tokens = n_tokens + group_sums(codes > 0, counts, np.int64)
        log_likelihood = log_likelihood + group_sums(log_probs[network.reach :], counts)
    return pa.StructArray.from_arrays(
        [n_tokens, log_likelihood], ["n_tokens", "log_likelihood"]
    )


def _materialise_passages(
    documents: DataFrame, bits: int, context_radius: int, shifts: int
) -> DataFrame:
    """Materialise the ``codes`` and hash ``key`` of each text or window as Parquet, partitioned by ``shift``."""

    def encode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in row_ranges(batch["text"], SLICE_BYTES)
        ):
            for codes, counts in _encode_texts(chunk["text"], bits, context_radius):
                yield pa.record_batch(
                    {"origin": chunk["origin"], "codes": to_binary_array(codes, counts)}
                )

    spark = documents.sparkSession
    work_dir = create_work_dir(documents.sparkSession, "passages")
    texts_df = documents.select(
        xxhash64("doc_id").alias("origin"), sanitise_text().alias("text")
    )
    keyed_df = texts_df.mapInArrow(encode_passages, "origin long, codes binary").select(
        xxhash64("*").alias("key"), "codes"
    )
    passages_df = keyed_df.withColumn("shift", pmod("key", lit(shifts)))
    with small_arrow_batches(spark):
        passages_df.write.mode("append").partitionBy("shift").parquet(work_dir)
    return spark.read.schema(passages_df.schema).parquet(work_dir)


def _concat_codes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["codes"].to_pylist()), np.int32)


def _count_buckets(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.int64)
    for codes in map(_concat_codes, batches):
        np.add.at(counts, codes[codes > 0] - 1, 1)
    yield to_blocks(TaskContext.get().partitionId(), counts)


def _build_lexicon(
    counts: np.ndarray, network: WindowNetwork
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon entry for each bucket and the probability of each leaf.

    Classes are frequency-rank ranges of roughly equal probability mass. Within a class, tokens are assigned to
    branches round-robin.
    """
    by_rank = np.argsort(-counts, kind="stable")
    ranks = np.arange(len(counts))
    probs = counts[by_rank] + max(counts.sum(), 1) * _UNSEEN_SMOOTHING / len(counts)
    probs /= probs.sum()
    cdf = np.cumsum(probs)
    classes = np.zeros(len(counts), np.int16)
    start = 0
    for class_id in range(network.classes):
        assigned_mass = cdf[start] - probs[start]
        classes[start:] = class_id
        target_end = cdf.searchsorted(
            assigned_mass + (1 - assigned_mass) / (network.classes - class_id)
        )
        start = min(
            max(target_end, start + 1), len(counts) - network.classes + class_id + 1
        )
    leaves = classes * network.branches + ranks % network.branches
    leaf_probs = np.bincount(leaves, probs, network.classes * network.branches)

    # Input id 0 is padding. Frequent tokens get a dedicated input id, and the rest share their class's id.
    dedicated_ids = 1 + network.classes + ranks
    lexicon = np.zeros(len(counts), _LEXICON_DTYPE)
    lexicon["input"][by_rank] = np.where(
        dedicated_ids < network.inputs, dedicated_ids, 1 + classes
    )
    lexicon["leaf"][by_rank] = leaves
    lexicon["log_share"][by_rank] = np.log(probs / leaf_probs[leaves])
    return lexicon, leaf_probs


def _train_shard(
    network: WindowNetwork,
    lexicon: Broadcast,
    start: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard. Yield the parameters and AdaGrad accumulators weighted by token count, then that count."""
    codes = np.concatenate([np.zeros(0, np.int32), *map(_concat_codes, batches)])
    state = start.copy()
    network.train(*state, *_lookup_codes(codes, lexicon.value, network.reach)[:2])
    yield to_blocks(
        TaskContext.get().partitionId(),
        np.append(state, 1.0) * np.count_nonzero(codes > 0),
    )
