"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from suntally.llm.joins import shuffle_join
from suntally.operators.groups import aggregate_by_key
from suntally.session import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the longest path length, and each
    iteration is materialised in the shared directory.
    """
    non_loop_edges = node_pairs.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = non_loop_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("neighbour")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``df``, containing the component root of ``node_col``."""
    joined = shuffle_join(df, components.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return shuffle_join(
        edges, aggregate_by_key(edges, "node", smallest=F.min("neighbour")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return larger_neighbours.select("neighbour", least("node", "smallest")).toDF(
        "node", "neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_smallest_neighbour(edges)
        .select(source_node, "smallest")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("high"))
    )
    return (
        nodes.filter((col("low") < col("node")) & (col("low") != col("high"))).count()
        == 0
    )
