"""Test that approximate results match a brute-force computation within their stated error bounds."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from suntally.analytics import curves
from suntally.plans import analytics
from suntally.schemas import INVERTER
from tests.builders import table
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def count_reference_points(time: np.ndarray, power: np.ndarray) -> int:
    """Count the points that Douglas-Peucker simplification retains for one curve."""
    point_count = min(len(time), 2)
    segments = [(time, power)]
    while segments:
        time, power = segments.pop()
        errors = np.abs(power - np.interp(time, time[[0, -1]], power[[0, -1]]))
        if errors.max() > 100 + 1e-9:
            point_count = point_count + 1
            split_index = errors.argmax()
            segments += [
                (time[: split_index + 1], power[: split_index + 1]),
                (time[split_index:], power[split_index:]),
            ]
    return point_count


def validate_curves_and_count_reference_points(
    readings: pd.DataFrame, compressed: pd.DataFrame
) -> int:
    """Assert that ``compressed`` reconstructs every curve within tolerance; return the Douglas-Peucker point count."""
    flagged = readings.merge(
        compressed.assign(kept=1), how="left", validate="1:1"
    ).sort_values("sample")
    assert flagged["kept"].sum() == len(compressed)
    reference_count = 0
    for _, curve in flagged.groupby(["site_id", flagged["sample"].dt.date]):
        time = (curve["sample"] - curve["sample"].iloc[0]).dt.total_seconds().to_numpy()
        power = curve["power_ac"].to_numpy(float)
        keep_mask = curve["kept"].notna().to_numpy()
        assert keep_mask[0] and keep_mask[-1]
        assert (
            np.abs(power - np.interp(time, time[keep_mask], power[keep_mask])).max()
            <= 100 + 1e-6
        )
        reference_count += count_reference_points(time, power)
    return reference_count


def test_active_site_estimates_are_within_five_percent(spark, data_dir):
    readings = run_sql(
        "SELECT site_id, sample::DATE AS day FROM meter_readings"
        " UNION ALL SELECT site_id, sample::DATE FROM inverter_readings",
        data_dir,
    ).to_pandas()
    sites_by_day = readings.groupby("day")["site_id"].agg(set).to_dict()
    estimates = analytics.approx_active_sites(spark, data_dir).collect()
    assert {row.day: row.reading_count for row in estimates} == readings[
        "day"
    ].value_counts().to_dict()
    for row in estimates:
        for window_days in (1, 7, 30):
            exact_count = len(
                set().union(
                    *(
                        sites_by_day.get(row.day - timedelta(offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert row[f"sites_{window_days}d"] == pytest.approx(exact_count, rel=0.05)


def test_load_duration_rank_error_is_within_one_percent(spark, data_dir):
    sql = "SELECT site_id, (1000 * (power_in - power_out))::INT AS watts FROM meter_readings WHERE watts NOT NULL"
    watts_by_site = dict(
        iter(run_sql(sql, data_dir).to_pandas().groupby("site_id")["watts"])
    )
    points = analytics.approx_load_duration(spark, data_dir).collect()
    assert len(points) == 19 * len(watts_by_site)
    for site_id, pct, reading_count, net_w in points:
        watts = watts_by_site[site_id]
        assert reading_count == len(watts) and (watts == net_w).any()
        assert (
            (watts < net_w).mean() - 0.01 <= pct / 100 <= (watts <= net_w).mean() + 0.01
        )


def test_compressed_curves_are_within_tolerance_and_match_reference_point_count(
    spark, data_dir
):
    sql = "SELECT site_id, sample, power_ac FROM inverter_readings WHERE power_ac IS NOT NULL"
    compressed = analytics.compress_power_curves(spark, data_dir).toArrow().to_pandas()
    assert len(compressed) == pytest.approx(
        validate_curves_and_count_reference_points(
            run_sql(sql, data_dir).to_pandas(), compressed
        ),
        rel=0.001,
    )


def generate_power_curves(size: int) -> dict[int, np.ndarray]:
    """Return power curves by site: a random walk, and periodic shapes that Douglas-Peucker splits one point at a time."""
    step = np.arange(size)
    random_walk = np.random.default_rng(0).integers(-20, 21, size).cumsum()
    square_wave = step // (size // 144) % 2 * 2000
    zigzag = step % 2 * 500
    waveforms = [
        random_walk,
        zigzag,
        zigzag + step % 2 * step,
        square_wave,
        square_wave + random_walk,
        step % 40 * 50,
        (step % 50 == 0) * 500,
    ]
    return dict(enumerate(waveforms))


def reference_simplify_curve(power: np.ndarray) -> list[int]:
    """Return the indices Douglas-Peucker retains for evenly spaced readings, using integer arithmetic."""
    retained_indices = {0, len(power) - 1}
    segments = [(0, len(power) - 1)]
    while segments:
        first, last = segments.pop()
        steps = np.arange(last - first + 1)
        errors = np.abs(
            power[first : last + 1] * steps[-1]
            - power[first] * steps[::-1]
            - power[last] * steps
        )
        if errors.max() > 100 * steps[-1]:
            retained_indices.add(split_index := first + int(errors.argmax()))
            segments += [(first, split_index), (split_index, last)]
    return sorted(retained_indices)


@pytest.mark.parametrize(
    ("size", "task_rows"), [(720, 200_000), (4320, 200_000), (720, 300), (4320, 2000)]
)
def test_single_task_and_distributed_compression_match_reference(
    spark, size, task_rows
):
    power_by_site = generate_power_curves(size)
    midnight = datetime(2021, 6, 7)
    rows = [
        (site, midnight + timedelta(0, 10 * step), int(power_by_site[site][step]))
        for site in power_by_site
        for step in range(size)
    ]
    inverter_df = table(
        spark, INVERTER.only("power_ac"), "site_id sample power_ac", *rows
    )
    compressed = curves.compress_power_curves(
        inverter_df, task_rows=task_rows
    ).collect()
    assert sorted(compressed) == [
        rows[site * size + index]
        for site in power_by_site
        for index in reference_simplify_curve(power_by_site[site])
    ]


def test_zigzag_is_not_fully_rescanned_on_every_split(monkeypatch):
    step = np.arange(20_000)
    scan_sizes = []
    original_height = curves._height
    monkeypatch.setattr(
        curves,
        "_height",
        lambda *args: scan_sizes.append(len(args[3])) or original_height(*args),
    )
    assert curves._compute_keep_mask(
        step, step % 2 * 500, step % step[-1] == 0, step < 0, 100
    ).all()
    assert sum(scan_sizes) < len(step) ** 2 / 2 / 20


def test_long_constant_curve_compresses_to_two_points(spark):
    sample_expr = (
        "timestampadd(MILLISECOND, 100 * id, TIMESTAMP_NTZ'2021-06-07') AS sample"
    )
    constant_power_df = spark.range(600_002).selectExpr(
        "1L AS site_id", sample_expr, "500S AS power_ac"
    )
    assert curves.compress_power_curves(constant_power_df).count() == 2
