"""Check that order-dependent jobs scale their task count with input size, regardless of the session's partition count."""

import pytest
from pyspark.sql import DataFrame

from suntally.analytics import counters, quality
from suntally.operators import shuffles
from suntally.schemas import INVERTER, METER
from tests.test_skew import ROWS, SUMMARY_BYTES, make_skewed_readings, shuffle_sizes


def run(df: DataFrame) -> tuple[list, list[list[int]]]:
    """Collect the DataFrame and return its sorted rows and the partition sizes in bytes for each shuffle."""
    rows = sorted(df.collect())
    return rows, list(shuffle_sizes(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize(
    "job",
    [
        quality.reading_gaps,
        counters.reset_safe_monthly_energy,
        counters.counter_drops,
    ],
)
def test_task_count_scales_with_input_size_and_preserves_results(
    spark, monkeypatch, job
):
    feeds = [
        make_skewed_readings(spark, layout).filter("hour(sample) <> 12")
        for layout in (METER, INVERTER)
    ]
    expected, _ = run(job(*feeds))
    monkeypatch.setattr(shuffles, "TASK_ROWS", ROWS // 25)
    actual, sizes_per_shuffle = run(job(*feeds))
    assert expected and actual == expected
    assert any(
        len(partition_sizes) >= 24 and sum(partition_sizes) > SUMMARY_BYTES
        for partition_sizes in sizes_per_shuffle
    )
