"""Check that each plan with a reference SQL query matches that query on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from suntally.plans import sql
from suntally.plans.catalogue import PLANS
from tests.comparison import assert_same_table, run_sql

EXACT_PLANS = [name for name in PLANS if files(sql).joinpath(f"{name}.sql").is_file()]

# Plan nodes that compare all row pairs, run row-at-a-time Python UDFs, or move all data to a single partition.
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in physical_plan]
    return df


def check(spark, name: str, data_dir: str) -> None:
    assert_same_table(
        assert_scalable_plan(PLANS[name](spark, data_dir)),
        run_sql(sql.load_sql(name), data_dir),
    )


@pytest.fixture(scope="module")
def guarded_writes():
    """Assert that every written or checkpointed DataFrame has a scalable plan, including in micro-batches."""
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint
    with (
        patch.object(
            DataFrame, "write", property(lambda df: write(assert_scalable_plan(df)))
        ),
        patch.object(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        ),
    ):
        yield


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, guarded_writes):
    """Run the selected checks concurrently, since Spark's scheduling overhead dominates on small data."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    selected = (
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (p["name"], p["data"]): pool.submit(
                check, spark, p["name"], data_dirs[p["data"]]
            )
            for p in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(checks, name, data):
    checks[name, data].result()


def test_write_guard_rejects_cross_join(spark, guarded_writes, tmp_path):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )
