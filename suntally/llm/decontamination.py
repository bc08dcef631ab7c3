"""Benchmark contamination detection using size-partitioned MinHash containment search. Built-in functions only.

An item leaks into a document if the document contains at least ``threshold`` of the item's distinct shingles:
five-word n-grams, where a word is a case-insensitive sequence of letters and digits. In scripts without spaces, such
as Chinese, each letter is a word. A shorter item becomes a single narrower shingle.

Standard MinHash estimates Jaccard similarity, which is near zero for a short item in a long document. Containment
needs the asymmetric form: each of an item's smallest shingle hashes occurs in the document with probability equal to
the containment, regardless of document length. Items are partitioned by size, in powers of two, and each partition is
tuned for its bounds:

- Its upper bound sets the length of its bottom-k sketches to one more than the number of shingles a leak may be
  missing. A leak therefore always matches the sketch, and the search has no false negatives.
- Items of fewer than five words get separate partitions, and documents are shingled at each width in use.
- Its smallest item sets the minimum document length to search, and its largest sketch value sets the maximum hash
  that the sketch of such a document must include.

Shingles shared by several items, such as a common question prefix, are ranked after an item's unique shingles when
building its sketch, so a document containing one is not paired with all of those items. Only candidate pairs whose
sketches share enough values are verified by comparing shingle text.

Document hashes are prefiltered with a bitmap of all sketches before the join. When a benchmark is too large to
broadcast, only a few percent of the corpus's shingles are therefore shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from suntally.llm.joins import anti_join_ids
from suntally.llm.text import UNSPACED_SCRIPTS, sanitise_text
from suntally.operators.groups import aggregate_by_key
from suntally.session import NARROW_ROW_BYTES, broadcast_if_small

_LETTERS = r"\p{L}\p{N}"
_SPACED_LETTER = f"[a-z[{_LETTERS}&&[^{UNSPACED_SCRIPTS}]]]"
_WORD_PATTERN = f"{_SPACED_LETTER}++|[{_LETTERS}]"
# Longer texts are tokenised in overlapping chunks of this many characters.
PART_CHARACTERS = 1 << 18
# Bitmap bits allocated per sketch value, and the cap on bitmap size (32 MB).
_BITS_PER_VALUE, _MOST_BITS = 64, 1 << 28


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each benchmark item that leaks into a document.

    An item of fewer than ``width`` words leaks into every document that contains those words consecutively. Null texts
    and texts without words match nothing. Rows that share an id are treated as one document, documents with a null id
    are dropped, and other columns are ignored. Long texts are searched in overlapping chunks, with the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    row_weight = (
        col("size") + octet_length(array_join("shingles.text", "")) / NARROW_ROW_BYTES
    )
    items = broadcast_if_small(
        _shingle_benchmark_items(benchmark, threshold, width), weight=row_weight
    )
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    sketches = _build_item_sketches(items, threshold)
    candidates = broadcast_if_small(
        _find_candidate_pairs(texts, sketches, width)
        .groupBy("doc_id")
        .agg(collect_list("item").alias("suspected")),
        weight=F.size("suspected"),
    )
    doc_shingles = concat(
        *(_shingles(w)["text"] for w in _collect_shingle_widths(sketches, width))
    ).alias("held")
    shingled = _with_words(_chunk_text(texts.join(candidates, "doc_id"), width)).select(
        "doc_id", "suspected", doc_shingles
    )
    pairs = shingled.select("doc_id", "held", explode("suspected").alias("item")).join(
        items, "item"
    )
    matches = pairs.withColumn(
        "found", explode_outer(array_intersect("held", "shingles.text"))
    )
    scores = matches.groupBy("doc_id", "item_id", "item").agg(
        (count_distinct("found") / F.max("size")).alias("share")
    )
    max_scores = scores.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("containment")
    )
    return max_scores.filter(col("containment") >= threshold)


def score_contamination(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``contaminated``, the leak count ``n_items`` and the maximum ``containment`` (or 0) per ``doc_id``."""
    leaks = find_benchmark_leaks(documents, benchmark, threshold, width).select(
        "doc_id", "containment"
    )
    combined = documents.select("doc_id").unionByName(leaks, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        (count("containment") > 0).alias("contaminated"),
        count("containment").alias("n_items"),
        coalesce(F.max("containment"), lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_leaks`` and return the remaining rows unchanged."""
    return anti_join_ids(
        documents, find_benchmark_leaks(documents, benchmark, threshold, width)
    )


def _chunk_text(df: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into chunks that overlap enough to preserve every shingle. ``whole`` flags unsplit texts."""
    chunk_pattern = f".{{1,{PART_CHARACTERS}}}+{_SPACED_LETTER}*+"
    overlap_pattern = f"(?s)(?=({chunk_pattern}(?:[^{_LETTERS}]*+(?:{_WORD_PATTERN})){{0,{width - 1}}})){chunk_pattern}"
    is_long = octet_length("text") > PART_CHARACTERS
    chunks = when(
        is_long, regexp_extract_all(sanitise_text(), lit(overlap_pattern))
    ).otherwise(array("text"))
    return df.withColumn("whole", ~is_long).withColumn("text", explode_outer(chunks))


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", regexp_extract_all(lower(sanitise_text()), lit(_WORD_PATTERN), 0)
    )


def _shingle_count(width: int) -> Column:
    return greatest(F.size("words") - width + 1, lit(1))


def _shingle_starts(width: int) -> Column:
    return sequence(lit(0), _shingle_count(width) - 1)


def _shingle_words(start: Column, width: int) -> list[Column]:
    return [get("words", start + offset) for offset in range(width)]


def _shingles(width: int) -> Column:
    """Return the ``hash`` and ``text`` of every shingle in the ``words`` column."""

    def build_shingle(start: Column) -> Column:
        words = _shingle_words(start, width)
        return struct(
            xxhash64(*words).alias("hash"), concat_ws(" ", *words).alias("text")
        )

    return transform(_shingle_starts(width), build_shingle)


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    return floor(size * (1 - threshold) + 1e-9)


def _shingle_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each item's distinct shingles. ``item`` is a surrogate key that handles null and duplicate ids."""
    tokenised = _with_words(benchmark.select("item_id", "text").distinct()).filter(
        F.size("words") > 0
    )
    shingles = array_distinct(_shingles(width))
    key = xxhash64("item_id", "text")
    item_width = least(F.size("words"), lit(width))
    items = tokenised.select(
        key.alias("item"),
        "item_id",
        item_width.alias("width"),
        shingles.alias("shingles"),
    )
    return items.withColumns(
        {
            "size": F.size("shingles"),
            "may_lack": _max_missing_shingles(F.size("shingles"), threshold),
        }
    )


def _build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and sketch value, with the minimum number of sketch values that a leak must match."""
    partition = ceil(log2("size"))
    sketch_length = least(
        _max_missing_shingles(F.pow(2, partition), threshold) + 1, col("size")
    ).cast("int")
    hashes = items.select(
        "item",
        "width",
        partition.alias("partition"),
        sketch_length.alias("length"),
        (col("size") - col("may_lack")).alias("shortest"),
        (sketch_length - col("may_lack")).alias("needed"),
        explode("shingles.hash").alias("hash"),
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("holders", "hash"))
    ranked = hashes.join(
        aggregate_by_key(hashes, "hash", holders=count("*")), "hash"
    ).withColumn("rank", rank)
    return broadcast_if_small(
        ranked.filter("rank <= length").drop("length", "holders", "rank")
    )


def _collect_shingle_widths(sketches: DataFrame, max_width: int) -> list[int]:
    return sorted(
        width for (width,) in sketches.select("width").distinct().collect()
    ) or [max_width]


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return the (``doc_id``, ``item``) pairs whose sketches share enough values to be a potential leak."""
    matches = _prefilter_shingle_hashes(texts, sketches, width).join(sketches, "hash")
    match_counts = matches.groupBy("doc_id", "item", "needed").agg(
        count_distinct("hash").alias("shared")
    )
    return match_counts.filter(col("shared") >= col("needed"))


def _prefilter_shingle_hashes(
    texts: DataFrame, sketches: DataFrame, max_width: int
) -> DataFrame:
    """Return ``doc_id`` and ``hash`` for shingles that may be in the sketch of an item the document could contain."""
    # Collects only one row per power of two and per narrower width.
    bounds = (
        F.min("shortest").alias("shortest"),
        F.max("hash").alias("highest"),
        count("*").alias("values"),
    )
    partitions = sketches.groupBy("width", "partition").agg(*bounds).collect()
    widths = sorted({row.width for row in partitions}) or [max_width]
    hash_limits = [
        when(~col("whole") | (_shingle_count(row.width) >= row.shortest), row.highest)
        for row in partitions
    ]
    max_hash = array_max(array(*hash_limits).cast("array<long>"))

    # The outer explodes and the coalesce stop Spark from inferring filters that would retokenise and rehash every text.
    tokenised = _with_words(_chunk_text(texts, max_width)).select(
        "doc_id", "words", max_hash.alias("reach")
    )
    starts = tokenised.withColumn("start", explode_outer(_shingle_starts(widths[0])))
    hashes_by_width = array(
        *(xxhash64(*_shingle_words(col("start"), width)) for width in widths)
    )
    hashes = starts.select(
        "doc_id", "reach", explode_outer(hashes_by_width).alias("hash")
    )
    hashes_in_range = hashes.filter(
        col("hash") <= coalesce("reach", lit(-(1 << 63)))
    ).drop("reach")
    return hashes_in_range.filter(
        _build_bitmap_filter(sketches, sum(row["values"] for row in partitions))
    )


def _build_bitmap_filter(sketches: DataFrame, values: int) -> Column:
    """Build a predicate on ``hash`` that accepts all sketch ``values``, with few false positives."""

    def collect_sorted_bits(key: str) -> Column:
        return sort_array(collect_list(struct(key, "bits")))["bits"]

    num_longs = min(values * _BITS_PER_VALUE, _MOST_BITS) // 64 + 1
    slot = pmod(shiftright("hash", 6), lit(num_longs)).cast("int")
    bit = pmod("hash", lit(64)).cast("int")
    masks = sketches.select(
        slot, call_function("shiftleft", lit(1).cast("long"), bit)
    ).toDF("place", "bits")
    zeros = sketches.sparkSession.range(num_longs).select("id", lit(0))
    bitmap = masks.union(zeros).groupBy("place").agg(bit_or("bits").alias("bits"))
    pages = bitmap.groupBy(shiftright("place", 12).alias("page")).agg(
        collect_sorted_bits("place").alias("bits")
    )
    return (
        getbit(
            get(pages.select(flatten(collect_sorted_bits("page"))).scalar(), slot), bit
        )
        == 1
    )
