"""Check that shuffle partitions stay balanced when all rows belong to one site or one capture."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from suntally.analytics import counters, curves, quality
from suntally.energy import repair, slots, status, uploads
from suntally.ingest import telegrams
from suntally.operators import ordering
from suntally.plans.catalogue import PLANS
from suntally.plans.sql import load_sql
from suntally.schemas import INVERTER, METER, Layout
from suntally.session import settings_applied
from tests.builders import build_telegram
from tests.comparison import assert_same_table, run_sql

ROWS = 40_000

# Shuffles up to this size contain per-block aggregates rather than the input rows.
SUMMARY_BYTES = 100_000


def make_skewed_readings(spark, layout: Layout, unit: str = "MINUTE") -> DataFrame:
    value_exprs = (
        f"id * 7919 % 97 AS {name}" for name in layout.names if name not in layout.key
    )
    sample_expr = f"timestampadd({unit}, 2 * id, TIMESTAMP_NTZ'2021-06-01') AS sample"
    return (
        spark.range(ROWS)
        .selectExpr(f"id div {ROWS} AS site_id", sample_expr, *value_exprs)
        .selectExpr(*layout.casts)
    )


def make_long_capture(spark) -> DataFrame:
    lines = build_telegram("210116221532W", "1-0:1.8.1(000100.000*kWh)")
    df = spark.range(3 * ROWS).selectExpr(
        "1L AS site_id", "1L AS capture_id", "id AS line_no"
    )
    return df.withColumn("line", get(lit(lines), expr(f"int(line_no % {len(lines)})")))


def shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        yield from shuffle_sizes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from shuffle_sizes(node.plan())
    for index in range(node.children().size()):
        yield from shuffle_sizes(node.children().apply(index))


def is_balanced(df: DataFrame) -> bool:
    with settings_applied(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        df.toArrow()
    shuffles = list(shuffle_sizes(df._jdf.queryExecution().executedPlan()))
    return all(max(sizes) < max(SUMMARY_BYTES, sum(sizes) / 3) for sizes in shuffles)


JOBS = {
    "repair": lambda meter, inverter: repair.repair_daily_yield(inverter),
    "status_batches": lambda *feeds: uploads.status_batches(
        uploads.format_status_lines(status.compute_status_history(*feeds))
    ),
    "nearest_power": slots.nearest_power_balance,
    "quarters": lambda meter, inverter: slots.compute_quarter_hour_energy(meter),
    "drops": counters.counter_drops,
    "clean_counter": lambda meter, inverter: counters.clean_yield_counter(inverter),
    "gaps": quality.reading_gaps,
    "curves": lambda meter, inverter: curves.compress_power_curves(inverter),
}


def test_repartition_by_site_is_detected_as_skewed(spark):
    assert not is_balanced(
        make_skewed_readings(spark, METER)
        .select("site_id", "sample")
        .repartition("site_id")
    )


@pytest.mark.parametrize("job", JOBS)
def test_skewed_site_is_balanced_across_partitions(spark, job):
    assert is_balanced(
        JOBS[job](
            make_skewed_readings(spark, METER), make_skewed_readings(spark, INVERTER)
        )
    )


@pytest.mark.parametrize("job", ["nearest_power", "drops", "clean_counter", "gaps"])
def test_skewed_date_is_balanced_across_partitions(spark, monkeypatch, job):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", ROWS // 50)
    assert is_balanced(
        JOBS[job](
            *(
                make_skewed_readings(spark, layout, "SECOND")
                for layout in (METER, INVERTER)
            )
        )
    )


def test_burst_on_sparse_date_is_split_into_balanced_time_ordered_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", ROWS // 50)
    readings = make_skewed_readings(spark, INVERTER, "MILLISECOND").union(
        make_skewed_readings(spark, INVERTER)
    )
    blocks = (
        ordering.with_blocks(readings)
        .select("sample", "block")
        .toPandas()
        .sort_values("sample")["block"]
    )
    assert len(blocks) == 2 * ROWS and blocks.is_monotonic_increasing
    assert blocks.value_counts().max() <= 1.1 * ordering.BLOCK_ROWS


def test_nearest_match_on_two_minute_burst_is_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", ROWS // 50)
    balance = slots.nearest_power_balance(
        *(
            make_skewed_readings(spark, layout, "MILLISECOND")
            for layout in (METER, INVERTER)
        )
    )
    assert (
        is_balanced(balance)
        and balance.where("inverter_sample = sample").count() == ROWS
    )


@pytest.mark.parametrize(
    "plan",
    [
        "counter_drops",
        "clean_yield_counter",
        "reading_gaps",
        "inverter_state_episodes",
        "nearest_power_balance",
    ],
)
def test_splitting_dates_into_blocks_preserves_results(
    spark, awkward_dir, monkeypatch, plan
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 3)
    assert_same_table(
        PLANS[plan](spark, awkward_dir), run_sql(load_sql(plan), awkward_dir)
    )


@pytest.mark.parametrize("rule", [None, repair.before_minimum, repair.before_last_zero])
def test_repair_of_skewed_date_uses_aqe_skew_join(spark, rule):
    inverter = make_skewed_readings(spark, INVERTER, "SECOND")
    result = (
        repair.zero_stale_yield(inverter, rule())
        if rule
        else repair.repair_daily_yield(inverter)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": SUMMARY_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SUMMARY_BYTES,
    }
    with settings_applied(spark, skew_join_conf):
        assert len(result.toArrow()) == ROWS
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_long_capture_is_balanced_across_partitions(spark):
    assembled = telegrams.assemble_telegrams(make_long_capture(spark))
    assert is_balanced(assembled)
    assert (
        assembled.where("header_line_no = 5 * (telegram_no - 1)").count()
        == 3 * ROWS // 5
    )
