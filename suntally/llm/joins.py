"""Join helpers that broadcast a DataFrame only after a count confirms it is small."""

from pyspark.sql import DataFrame

from suntally.session import broadcast_if_small


def shuffle_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the corpus and must not be broadcast.

    Without the hint, Spark decides to broadcast based on compressed file size, however many rows the files expand to.
    """
    return left.join(right.hint("merge"), join_key, how)


def semi_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is in ``ids``."""
    return _filter_by_id(documents, ids, "left_semi")


def anti_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is null or not in ``ids``."""
    return _filter_by_id(documents, ids, "left_anti")


def _filter_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = broadcast_if_small(ids.select("doc_id").distinct())
    return documents.join(
        distinct_ids, documents["doc_id"] == distinct_ids["doc_id"], how
    )
