"""Helpers to inject write failures, simulate executor loss, and record a job's reads and broadcast joins."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.classic.dataframe import DataFrame

from suntally.sources.tables import Table


@contextmanager
def stopped_at_write(number: int, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the ``number``-th write to any table, and assert the block raises it."""
    original_write = Table._write
    call_counter = count(1)

    def failing_write(*args) -> None:
        should_fail = next(call_counter) == number
        if after_writing or not should_fail:
            original_write(*args)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as if the only executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def executor_lost_before_every_write(spark) -> Iterator[None]:
    original_write = Table._write

    def write_after_executor_loss(*args) -> None:
        simulate_executor_loss(spark)
        original_write(*args)

    with patch.object(Table, "_write", write_after_executor_loss):
        yield


@contextmanager
def recorded_reads() -> Iterator[list[str]]:
    """Record the paths that Spark is asked to list and read, including in streaming micro-batches."""
    read_paths = []
    original_parquet = DataFrameReader.parquet
    original_load = DataFrameReader.load
    with (
        patch.object(
            DataFrameReader,
            "parquet",
            lambda self, *paths: read_paths.extend(paths)
            or original_parquet(self, *paths),
        ),
        patch.object(
            DataFrameReader,
            "load",
            lambda self, paths: read_paths.extend(paths) or original_load(self, paths),
        ),
    ):
        yield read_paths


@contextmanager
def recorded_broadcasts() -> Iterator[set[tuple[str, str]]]:
    """Record the first join key and the join type of each broadcast hash join planned for a write."""
    joins = set()
    original_write = DataFrame.write.fget

    def recording_write(df: DataFrame):
        plan = df._jdf.queryExecution().executedPlan().toString()
        joins.update(re.findall(r"BroadcastHashJoin \[(\w+).*?\], (\w+), Build", plan))
        return original_write(df)

    with patch.object(DataFrame, "write", property(recording_write)):
        yield joins
