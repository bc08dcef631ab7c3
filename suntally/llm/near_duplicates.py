"""Near-duplicate document clustering using DartMinHash LSH with exact verification.

Each document is represented as a bag of hashed shingles: lowercased word 5-grams, tokenised on whitespace. In scripts
without spaces, such as Chinese, each character is a token. A shingle's weight is 1 + floor(log2(count)), so repetition
matters but one repeated line cannot dominate a text. Two documents share an edge if their weighted Jaccard similarity
meets the threshold, and clusters are the connected components. No stage materialises all pairs in a bucket:

1. Exact duplicates are reduced to one representative by an aggregation.
2. Each member of an LSH bucket is compared only with the bucket's leader. This resolves a group of near-duplicates
   of any size in linear time.
3. A bucket that still spans several clusters may contain edges between non-leaders. Members are pruned if too few of
   their shingles occur in other clusters, which rules out documents that only share a passage. The remaining
   candidates are compared exactly, in bounded-size tiles that each return a spanning forest.
"""

import hashlib
import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from suntally.llm.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    hash_combine,
    group_sums,
    to_list_array,
    mix64,
    group_ids,
    places,
)
from suntally.llm.components import connected_components, with_root
from suntally.llm.darts import compute_dart_signatures
from suntally.llm.joins import shuffle_join, semi_join_ids, anti_join_ids
from suntally.llm.text import (
    SINGLE_CHAR_TOKEN,
    UNSPACED_SCRIPTS,
    TextWindow,
    map_texts,
    small_arrow_batches,
    iter_windows,
)
from suntally.operators.groups import aggregate_by_key
from suntally.session import materialize

# LSH uses the most rows per band, up to MOST_BAND_ROWS, that requires no more than MOST_BANDS bands.
MOST_BAND_ROWS, MOST_BANDS = 5, 48
# Maximum probability that a pair exactly at the threshold matches in no band. Determines the number of bands.
FALSE_NEGATIVE_RATE = 1e-5
# A tile compares two blocks, each limited to about this many documents or shingles, whichever is reached first.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 19
# Blocks are only a quarter full until there are this many, so medium-sized candidate groups also run in parallel.
AMPLE_BLOCKS = 16
# Long texts are sketched in batches of about this many shingles.
_SKETCH_BATCH_SIZE = 1 << 17


def cluster_near_duplicates(
    documents_df: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``duplicate``
    (true if the two differ).

    A text with fewer than ``width`` words is a single shingle, so it only matches the same words. Null, empty and
    blank texts form one cluster. Rows with the same id count as one document, rows with a null id are dropped, and
    columns other than ``doc_id`` and ``text`` are ignored. Long texts are processed in windows, with the same result.

    Each changed word affects ``width`` shingles, so a threshold of 0.8 matches copies with up to about one word in
    fifty changed, and 0.5 up to one in fourteen. The LSH parameters are derived from the threshold.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.5 and 1")
    bands, rows = choose_lsh_params(threshold)
    texts_df = documents_df.select("doc_id", "text").filter(col("doc_id").isNotNull())

    sketch = map_texts(
        partial(_compute_sketches, width, bands, rows),
        "digest binary, weight long, signature binary",
    )
    bag = map_texts(partial(_expand_weighted_shingles, width), "array<long>")
    min_id = F.min("doc_id").alias("doc_id")
    with small_arrow_batches(documents_df.sparkSession):
        sketches_df = materialize(
            texts_df.select("doc_id", sketch.alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        unique_df = materialize(
            sketches_df.groupBy("digest", "weight", "signature").agg(min_id)
        )
        buckets_df = materialize(_find_candidate_buckets(unique_df, bands))
        bags_df = materialize(
            semi_join_ids(texts_df, buckets_df)
            .dropDuplicates(["doc_id"])
            .select("doc_id", bag.alias("bag"))
        )

    clusters_df = connected_components(
        _links_to_leaders(buckets_df, bags_df, threshold)
    )
    extra_edges_df = _find_remaining_edges(
        with_root(buckets_df, clusters_df, "doc_id", "class_id"), bags_df, threshold
    )
    if extra_edges_df is not None:
        clusters_df = connected_components(clusters_df.union(extra_edges_df))

    id_map_df = shuffle_join(
        sketches_df,
        unique_df.select("digest", col("doc_id").alias("original")),
        "digest",
    )
    members_df = with_root(
        id_map_df.select("doc_id", "original"), clusters_df, "original", "class_id"
    )
    assignments_df = members_df.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id")
    )
    return assignments_df.withColumn("duplicate", col("doc_id") != col("class_id"))


def drop_near_duplicates(
    documents_df: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster. Rows with a null id are all kept."""
    duplicates_df = cluster_near_duplicates(documents_df, threshold, width).filter(
        "duplicate"
    )
    retained_df = anti_join_ids(documents_df, duplicates_df)
    repeated_ids_df = materialize(
        documents_df.groupBy("doc_id").count().filter(col("count") > 1)
    )
    return anti_join_ids(retained_df, repeated_ids_df).union(
        semi_join_ids(retained_df, repeated_ids_df).dropDuplicates(["doc_id"])
    )


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and rows per band for a similarity threshold."""

    def count_bands(rows: int) -> int:
        return math.ceil(
            math.log(FALSE_NEGATIVE_RATE)
            / math.log(max(1 - threshold**rows, FALSE_NEGATIVE_RATE))
        )

    return next(
        (count_bands(rows), rows)
        for rows in range(MOST_BAND_ROWS, 0, -1)
        if count_bands(rows) <= MOST_BANDS
    )


def _classify_char(char: str) -> int:
    return (
        SINGLE_CHAR_TOKEN
        if re.match(f"[{UNSPACED_SCRIPTS}]", char)
        else not char.isspace()
    )


def _hash_shingles(window: TextWindow, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of shingles that start in the window, excluding overlap, and the count per text."""
    tokens = window.tokens
    padded_hashes, _ = tokens.spaced(tokens.hashes, width)
    counts = np.maximum(tokens.counts - width + 1, 1)
    starts = (
        np.repeat(group_offsets(tokens.counts + width)[:-1] + width, counts)
        + places(counts)
    )[window.own]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_GAMMA + padded_hashes[starts + offset]
    return mix64(shingles), np.minimum(counts, len(shingles))


def _weighted_shingles(
    width: int, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's sorted distinct shingle hashes, their weights, and the count per text.

    A long text is yielded in several batches.
    """
    shingles, counts = zip(
        *(
            _hash_shingles(window, width)
            for window in iter_windows(texts, _classify_char, width)
        ),
        strict=True,
    )
    shingles = np.concatenate(shingles)
    offsets = group_offsets(sum(counts))
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    batch_starts = (
        np.unique(shingles.searchsorted(shingles[::_SKETCH_BATCH_SIZE]))
        if len(texts) == 1
        else [0]
    )
    for start, end in pairwise([*batch_starts, len(shingles)]):
        batch = shingles[start:end]
        batch_offsets = offsets.clip(start, end) - start
        is_first = batch != np.roll(batch, 1)
        is_first[batch_offsets[:-1]] = True
        _, weights = np.frexp(np.diff(np.flatnonzero(is_first), append=len(is_first)))
        yield batch[is_first], weights.astype(np.int64), group_sums(
            is_first, np.diff(batch_offsets), np.int64
        )


def _compute_sketches(width: int, bands: int, rows: int, texts: pa.Array) -> pa.Array:
    """Compute each text's ``digest``, total ``weight`` and ``signature`` (an 8-byte hash per band)."""
    hashers = [hashlib.blake2b(digest_size=16) for _ in range(len(texts))]
    total_weights = 0
    minhashes = []
    for shingles, weights, counts in _weighted_shingles(width, texts):
        for hasher, content in zip(
            hashers,
            np.split(hash_combine(shingles, weights), group_offsets(counts)[1:-1]),
            strict=True,
        ):
            hasher.update(content)
        total_weights = total_weights + group_sums(weights, counts)
        minhashes.append(
            compute_dart_signatures(shingles, weights, counts, bands * rows)
        )
    band_hashes = (
        mix64(np.min(minhashes, axis=0)).reshape(len(texts), bands, rows).sum(axis=2)
    )
    columns = [
        [hasher.digest() for hasher in hashers],
        total_weights,
        [row.tobytes() for row in band_hashes],
    ]
    return pa.StructArray.from_arrays(columns, ["digest", "weight", "signature"])


def _expand_weighted_shingles(width: int, texts: pa.Array) -> pa.Array:
    """Expand each shingle into one hash per unit of weight, reducing weighted Jaccard to set Jaccard."""
    expanded_hashes, total_weights = [], 0
    for shingles, weights, counts in _weighted_shingles(width, texts):
        expanded_hashes.append(
            hash_combine(np.repeat(shingles, weights), places(weights)).view(np.int64)
        )
        total_weights = total_weights + group_sums(weights, counts)
    return to_list_array(np.concatenate(expanded_hashes), total_weights)


def _find_candidate_buckets(sketches_df: DataFrame, bands: int) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``leader`` and ``members`` for LSH buckets with more than one member.

    The leader is the lowest-weight member: among documents that share a passage, it is the most similar to the rest.
    """
    band_hash = substring("signature", 8 * col("band") + 1, 8)
    leader_sort_key = shiftleft("weight", 32) + shiftrightunsigned(
        xxhash64("doc_id"), 32
    )
    entries_df = sketches_df.withColumn(
        "band", explode(sequence(lit(0), lit(bands - 1)))
    ).select(
        xxhash64("band", band_hash).alias("bucket"),
        "doc_id",
        leader_sort_key.alias("lightness"),
    )
    buckets_df = aggregate_by_key(
        entries_df, "bucket", leader=min_by("doc_id", "lightness"), members=count("*")
    )
    return shuffle_join(
        entries_df.drop("lightness"), buckets_df.filter(col("members") > 1), "bucket"
    )


def _links_to_leaders(
    buckets_df: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    pairs_df = (
        buckets_df.select("doc_id", "leader")
        .filter(col("doc_id") != col("leader"))
        .distinct()
    )
    joined_df = shuffle_join(
        shuffle_join(pairs_df, bags, "doc_id"),
        bags.toDF("leader", "leader_bag"),
        "leader",
    )
    overlap = size(array_intersect("bag", "leader_bag"))
    return joined_df.filter(
        _is_similar(overlap, size("bag") + size("leader_bag"), threshold)
    ).select("doc_id", "leader")


def _is_similar(
    overlap: Column | np.ndarray, weight_sum: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    """Check whether overlap / (weight_sum - overlap) meets the threshold, with a tolerance for rounding error."""
    return overlap * (1 + threshold) + 1e-6 >= weight_sum * threshold


def _find_remaining_edges(
    buckets_df: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame | None:
    """Find enough edges to connect all similar documents that share a bucket but are in different clusters.

    Returns None if no candidates remain.
    """
    mixed_buckets_df = materialize(
        _filter_multi_cluster_keys(buckets_df.filter(col("members") > 2), "bucket")
    )
    if mixed_buckets_df.isEmpty():
        return None
    shingles_df = (
        shuffle_join(
            bags, mixed_buckets_df.select("doc_id", "class_id").distinct(), "doc_id"
        )
        .withColumn("weight", size("bag"))
        .select("doc_id", "class_id", "weight", explode("bag").alias("shingle"))
    )
    candidates_df = materialize(
        _filter_multi_cluster_keys(shingles_df, "shingle")
        .groupBy("doc_id", "class_id", "weight")
        .agg(collect_list("shingle").alias("shared"))
        .filter(_is_similar(size("shared"), col("weight") + size("shared"), threshold))
    )
    unresolved_df = materialize(
        _filter_multi_cluster_keys(
            _prune_candidates(mixed_buckets_df, candidates_df, threshold), "bucket"
        )
    )
    if unresolved_df.isEmpty():
        return None
    min_ids_df = aggregate_by_key(unresolved_df, "bucket", first=F.min("doc_id"))
    star_edges_df = shuffle_join(unresolved_df, min_ids_df, "bucket").select(
        "doc_id", "first"
    )
    remaining_df = shuffle_join(candidates_df, unresolved_df, "doc_id", "left_semi")
    tiles_df = _tiles(
        materialize(
            with_root(
                remaining_df, connected_components(star_edges_df), "doc_id", "crowd"
            )
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold)

    return tiles_df.groupBy("tile").applyInArrow(
        find_tile_edges, "one long, other long"
    )


def _prune_candidates(
    buckets_df: DataFrame, suspects: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidates in each bucket whose similarity upper bound meets the threshold.

    The bound assumes that the bucket's lowest-weight candidate contains all of a candidate's shared shingles.
    """
    sizes_df = suspects.select("doc_id", "weight", size("shared").alias("shared"))
    entries_df = shuffle_join(
        buckets_df.select("bucket", "doc_id", "class_id"), sizes_df, "doc_id"
    )
    joined_df = shuffle_join(
        entries_df,
        aggregate_by_key(entries_df, "bucket", lightest=F.min("weight")),
        "bucket",
    )
    # Materialise, because Spark does not split a skewed join whose partitioning the next step would reuse.
    return materialize(
        joined_df.filter(
            _is_similar(col("shared"), col("weight") + col("lightest"), threshold)
        )
    )


def _filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one cluster."""
    mixed_keys_df = aggregate_by_key(
        df, key, mixed=F.min("class_id") != F.max("class_id")
    ).filter("mixed")
    return shuffle_join(df, mixed_keys_df, key, "left_semi")


def _tiles(suspects: DataFrame) -> DataFrame:
    """Replicate each document to every ``tile`` (pair of blocks) needed to compare it with the rest of its group.

    A group (``crowd``) is a set of connected buckets. Its largest cluster fills the last blocks, which do not need
    to be compared with each other.
    """

    def count_blocks(total_size: Column) -> Column:
        min_blocks = total_size / BLOCK_SHINGLES
        return ceil(greatest(min_blocks, least(4 * min_blocks, lit(AMPLE_BLOCKS))))

    doc_size = greatest(size("shared"), lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    cluster_sizes_df = suspects.groupBy("crowd", "class_id").agg(
        F.sum(doc_size).alias("room")
    )
    groups_df = aggregate_by_key(
        cluster_sizes_df,
        "crowd",
        largest=F.max(struct("room", "class_id"))["class_id"],
        settled_blocks=count_blocks(F.max("room")),
        open_blocks=count_blocks(F.sum("room") - F.max("room")),
    )
    in_largest = col("class_id") == col("largest")
    doc_hash = xxhash64("doc_id")
    other_blocks = col("open_blocks")
    largest_blocks = col("settled_blocks")
    block = when(in_largest, other_blocks + pmod(doc_hash, largest_blocks)).otherwise(
        pmod(doc_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    replicated_df = shuffle_join(suspects, groups_df, "crowd").withColumn(
        "partner", explode(paired_blocks)
    )
    # A single hashed key forces a shuffle. Otherwise all tiles of a group would stay in the task that joined it.
    tile = xxhash64("crowd", least(block, "partner"), greatest(block, "partner"))
    return replicated_df.select(
        tile.alias("tile"), col("class_id").cast("long"), "weight", "shared"
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges that connect similar clusters in a tile, at most one per document."""
    cluster_ids = tile["class_id"].to_numpy()
    weights = tile["weight"].to_numpy()
    adjacency = _is_similar(
        _count_pairwise_overlaps(tile["shared"].combine_chunks()),
        weights[:, None] + weights,
        threshold,
    )
    adjacency |= cluster_ids[:, None] == cluster_ids
    roots, prev_roots = cluster_ids, None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = np.where(adjacency, roots, roots.max()).min(axis=1), roots
    return pa.table(
        {"one": cluster_ids[roots != cluster_ids], "other": roots[roots != cluster_ids]}
    )


def _count_pairwise_overlaps(bags: pa.ListArray, batch_size: int = 4096) -> np.ndarray:
    """Compute the intersection size of every pair of bags by multiplying membership matrices."""
    rows = group_ids(bags.value_lengths().to_numpy())
    values, columns = np.unique(bags.flatten().to_numpy(), return_inverse=True)
    overlaps = np.zeros((len(bags), len(bags)))
    for start in range(0, len(values), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        membership = np.zeros(
            (len(bags), min(batch_size, len(values) - start)), np.float32
        )
        membership[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += membership @ membership.T
    return overlaps
