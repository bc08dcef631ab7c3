"""Helpers that limit total shuffle volume and partition size as tables grow."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Spark sizes partitions by compressed bytes, up to a fixed partition count. Readings need far more memory to sort.
TASK_ROWS = 400_000


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return the partition count for about ``TASK_ROWS`` rows each, or None if one per core suffices. Runs a count."""
    num_partitions = math.ceil(df.count() / TASK_ROWS)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def spread(df: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Repartition into ``tasks`` partitions by the next step's ``key``. If ``tasks`` is None, leave it to Spark."""
    return df.repartition(tasks, *key) if tasks else df


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, num_words: int = 1 << 18
) -> DataFrame:
    """Return a superset of the rows matching ``keys`` without shuffling ``df``. Key column types must match.

    Keys are hashed into a Bloom filter of ``num_words`` 64-bit words, which can be broadcast regardless of key count.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )
