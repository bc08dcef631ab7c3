"""Small test corpora and reference implementations of the text metrics. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bag bucket class_id count digest hash held item label leader length masked metadata n_tokens offset original page "
    "piece rank row score sequence_id size sketch spans start title weight words"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(word_number(rng.randrange(vocab_size)) for _ in range(num_words))


def generate_cjk_text(seed: int, num_chars: int) -> str:
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5A00), k=num_chars))
    )


def word_number(number: int) -> str:
    return "".join(
        "ka lo mi ne ru sa ti vo we zu".split()[int(digit)] for digit in str(number)
    )


LONG_TEXT = generate_text(0, 150_000)
# Covers null, empty and whitespace-only text, a single word, non-ASCII text, very long text, a duplicate row
# and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "x"),
    (5, "naïve café 東京 🙂 İstanbul é \x00 ?!"),
    (6, LONG_TEXT),
    (7, "this row was delivered twice, word for word"),
    (7, "this row was delivered twice, word for word"),
    (None, "a row that lost its id on the way here"),
]


def make_documents_df(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple],
    num_partitions: int = 3,
) -> DataFrame:
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    ids = pa.array([row[0] for row in pairs], pa.int64())
    texts = pa.array([row[1] for row in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("unrelated")))


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def ids_of(rows: Iterable) -> Counter:
    return Counter(row[0] for row in rows)


def count_shingles(words: list[str], shingle_size: int = 5) -> Counter:
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )
