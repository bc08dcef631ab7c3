"""Pipeline that turns raw documents into packed training sequences using the ``suntally.llm`` operators.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing the labels and
the benchmark. Every stage except the last preserves its input schema. Null text is treated as empty and remains
null, extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from suntally.llm.decontamination import drop_contaminated
from suntally.llm.near_duplicates import drop_near_duplicates
from suntally.llm.plans import packing_manifest, read_table, toxicity_model
from suntally.llm.secret_scan import fit_secret_tagger, redact_secrets
from suntally.llm.toxicity import drop_toxic
from suntally.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus's toxicity labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null id are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    return redact_secrets(docs, fit_secret_tagger(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest mapping each document chunk to its position in the training sequences."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
