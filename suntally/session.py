"""Spark session setup and helpers for persisting intermediate data to shared storage, where it survives executor loss."""

import sys
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from suntally.sources import folders

# By default, AQE skips skew join optimization if it would introduce an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# These settings affect performance only, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Wide projections exceed the JVM's JIT method size limit, and streaming queries reuse many generated classes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **SKEW_JOIN_SETTINGS,
}

# Sized for rows with a few numeric columns, giving a broadcast hash table of tens of megabytes.
BROADCAST_ROWS, NARROW_ROW_BYTES = 500_000, 48


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("suntally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session.

    The changes are visible to other threads sharing the session, so use this only for performance settings.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="suntally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory under the shared directory. It is deleted when the application exits."""
    return folders.create_temp_dir(spark, get_shared_dir(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, truncating lineage and giving Spark a true size for broadcasts."""
    work_dir = create_work_dir(rows.sparkSession, "table")
    with settings_applied(rows.sparkSession, SKEW_JOIN_SETTINGS):
        rows.write.mode("append").parquet(work_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(work_dir)


def broadcast_if_small(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize narrow ``rows`` and hint a broadcast join up to ``BROADCAST_ROWS``, or a sort-merge join above it.

    For rows containing arrays or strings, ``weight`` gives each row's size as an equivalent number of narrow rows.
    """
    materialized_df = materialize(rows)
    size = (
        materialized_df.count()
        if weight is None
        else materialized_df.select(F.sum(weight)).first()[0] or 0
    )
    # Without the merge hint, Spark would still broadcast millions of rows if their compressed files are small.
    return (
        broadcast(materialized_df)
        if size <= BROADCAST_ROWS
        else materialized_df.hint("merge")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type)), ddl
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    # Let AQE coalesce small partitions, as it would for an uncached plan.
    with settings_applied(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
