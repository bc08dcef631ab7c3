"""Tests that models beat naive baselines on held-out data, avoid data leakage, and recover synthetic ground truth."""

import os
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from suntally.analytics.yields import compute_specific_yields
from suntally.energy.days import get_valid_daily_balances
from suntally.energy.surroundings import SiteEnvironment
from suntally.functions.sun import Location
from suntally.models import (
    anomalies,
    faults,
    forecasts,
    loads,
    neighbours,
    orientation,
    profiles,
    weather,
)
from suntally.models.conversion import robust_conversion_line
from suntally.models.regression import fit_linear, fit_logistic
from suntally.plans import models as plans
from suntally.plans.sql import load_sql
from suntally.schemas import FRAMES, INVERTER, LOCATIONS, METER, SITES, TEMPERATURES
from suntally.sources.tables import Table
from tests.builders import dataframe, frame, make_records, collect_sorted_rows, table
from tests.comparison import assert_same_table, run_sql

AUTUMN = (date(2022, 8, 1), date(2022, 10, 31))


def to_indexed_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    decimal_casts = {
        name: float for name, dtype in df.dtypes if dtype.startswith("decimal")
    }
    return (
        df.toArrow()
        .to_pandas()
        .astype(decimal_casts)
        .set_index(list(index_cols))
        .sort_index()
    )


def compute_failure_auc(scored_pdf: pd.DataFrame) -> float:
    """Return the ROC AUC: the probability that a pre-failure frame scores above a healthy one, with ties counted as 0.5."""
    failing_risks, healthy_risks = (
        scored_pdf["risk"][scored_pdf["fails_soon"] == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(failing_risks[:, None] - healthy_risks).mean() + 1) / 2


def make_site_context(
    spark, sites=(), locations=(), temperatures=()
) -> SiteEnvironment:
    tables = ((SITES, sites), (LOCATIONS, locations), (TEMPERATURES, temperatures))
    return SiteEnvironment(*(dataframe(spark, layout, rows) for layout, rows in tables))


def make_profiles_df(spark, vectors: np.ndarray) -> DataFrame:
    rows = [(site_id, 0, vector) for site_id, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(
        rows, "site_id bigint, peak_hour int, profile array<double>"
    )


@pytest.mark.parametrize(
    ("name", "fixed_part"),
    [
        ("consumption_forecast", "consumption_outcomes"),
        ("generation_forecast", "generation_outcomes"),
        ("missing_generation_estimate", "days_to_estimate"),
        ("inverter_fault_risk", "fault_outcomes"),
    ],
)
def test_model_returns_expected_rows_with_finite_predictions(
    spark, awkward_dir, name, fixed_part
):
    result_df = getattr(plans, name)(spark, awkward_dir)
    assert_same_table(
        result_df.drop(result_df.columns[-1]),
        run_sql(load_sql(fixed_part), awkward_dir),
    )
    predictions = result_df.toArrow().columns[-1].to_numpy()
    assert (
        len(predictions) > 0
        and np.isfinite(predictions).all()
        and predictions.min() >= 0
    )


def test_consumption_forecast_beats_previous_day_baseline(spark, sample_dir):
    forecast_pdf = to_indexed_pandas(
        plans.consumption_forecast(spark, sample_dir), "site_id", "day"
    )
    mae = forecast_pdf.sub(forecast_pdf["actual_kwh"], axis=0).abs().mean()
    assert len(forecast_pdf) > 500 and (forecast_pdf["forecast_kwh"] >= 0).all()
    assert mae["forecast_kwh"] <= 0.9 * mae["previous_kwh"]


def test_generation_forecast_beats_previous_day_baseline(spark, sample_dir):
    forecast_pdf = to_indexed_pandas(
        plans.generation_forecast(spark, sample_dir), "site_id", "day"
    )
    rmse = forecast_pdf.sub(forecast_pdf["actual_kwh"], axis=0).pow(2).mean() ** 0.5
    assert len(forecast_pdf) > 1000 and (forecast_pdf["forecast_kwh"] >= 0).all()
    assert rmse["forecast_kwh"] <= 0.92 * rmse["previous_kwh"]


@pytest.mark.parametrize("kind", ["consumption", "generation"])
def test_forecast_has_no_same_day_or_future_leakage(fleet, kind):
    if kind == "consumption":
        daily_df, forecast_fn = (
            get_valid_daily_balances(fleet.meter, fleet.inverter),
            forecasts.consumption_forecast,
        )
    else:
        daily_df, forecast_fn = (
            compute_specific_yields(fleet.inverter, fleet.sites),
            forecasts.generation_forecast,
        )
    perturbed_cols = {"consumption", "generation", "specific_yield"}.intersection(
        daily_df.columns
    )
    perturbed_df = daily_df.withColumns(
        {name: expr(f"IF(day >= '2022-08-01', 1, {name})") for name in perturbed_cols}
    )
    before_pdf, after_pdf = (
        to_indexed_pandas(
            forecast_fn(df, *AUTUMN).where("day = '2022-08-01'"), "site_id"
        )
        for df in (daily_df, perturbed_df)
    )
    assert len(before_pdf) > 0
    pd.testing.assert_series_equal(
        before_pdf["forecast_kwh"], after_pdf["forecast_kwh"]
    )


def test_missing_generation_estimates_beat_site_mean_baseline_without_leakage(fleet):
    estimates_df = weather.missing_generation_estimate(
        fleet.inverter, fleet.meter, fleet.sites
    )
    estimates_pdf = to_indexed_pandas(estimates_df, "site_id", "day")
    daily_pdf = to_indexed_pandas(
        compute_specific_yields(fleet.inverter, fleet.sites), "site_id", "day"
    )
    held_out_pdf = estimates_pdf[estimates_pdf["kind"] == "held_out"]
    assert list(held_out_pdf.index) == list(
        daily_pdf.index[daily_pdf.groupby("site_id").cumcount() % 10 == 9]
    )
    site_means = (
        daily_pdf.drop(held_out_pdf.index).groupby("site_id")["generation"].mean()
    )
    baseline_mae = (
        held_out_pdf["actual_kwh"].sub(site_means, level="site_id").abs().mean()
    )
    assert (
        held_out_pdf["actual_kwh"] - held_out_pdf["estimate_kwh"]
    ).abs().mean() <= 0.5 * baseline_mae
    assert (estimates_pdf["kind"] == "missing").any() and (
        estimates_pdf["estimate_kwh"] >= 0
    ).all()

    held_out_keys_df = estimates_df.where("kind = 'held_out'").select("site_id", "day")
    replacement_yields_df = held_out_keys_df.selectExpr(
        "*",
        "to_timestamp_ntz(day) AS sample",
        "explode(array(0.0, 0.1)) AS yield_total",
    )
    perturbed_df = fleet.inverter.join(
        held_out_keys_df, ["site_id", "day"], "left_anti"
    ).unionByName(replacement_yields_df, True)
    recomputed_pdf = to_indexed_pandas(
        weather.missing_generation_estimate(perturbed_df, fleet.meter, fleet.sites),
        "site_id",
        "day",
    )
    pd.testing.assert_series_equal(
        estimates_pdf["estimate_kwh"], recomputed_pdf["estimate_kwh"]
    )


def test_fault_risk_meets_auc_threshold_without_future_leakage(fleet):
    cutoff = datetime(2022, 10, 1)
    scored_pdf = to_indexed_pandas(
        faults.predict_fault_risk(fleet.frames, cutoff), "frame_id"
    )
    assert compute_failure_auc(scored_pdf) >= 0.75
    assert scored_pdf["risk"].between(0, 1).all()

    earlier_frames_df = fleet.frames.where(
        f"received_at <= TIMESTAMP_NTZ'{scored_pdf['received_at'].median().floor('s')}'"
    )
    earlier_scored_pdf = to_indexed_pandas(
        faults.predict_fault_risk(earlier_frames_df, cutoff), "frame_id"
    )
    pd.testing.assert_series_equal(
        earlier_scored_pdf["risk"],
        scored_pdf["risk"][earlier_scored_pdf.index],
        atol=1e-6,
    )


def test_models_beat_baselines_on_validation_split_within_training_period(fleet):
    daily_df = get_valid_daily_balances(fleet.meter, fleet.inverter)
    forecast_pdf = to_indexed_pandas(
        forecasts.consumption_forecast(daily_df, date(2022, 5, 1), date(2022, 7, 31)),
        "site_id",
        "day",
    )
    mae = forecast_pdf.sub(forecast_pdf["actual_kwh"], axis=0).abs().mean()
    assert mae["forecast_kwh"] <= 0.95 * mae["previous_kwh"]

    training_period_df = fleet.frames.where("received_at < '2022-10-01'")
    assert (
        compute_failure_auc(
            to_indexed_pandas(
                faults.predict_fault_risk(training_period_df, datetime(2022, 7, 1)),
                "frame_id",
            )
        )
        >= 0.7
    )


def test_fault_risk_model_fits_on_small_dataset(spark):
    scored_df = plans.inverter_fault_risk(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )
    risks = scored_df.toArrow()["risk"].to_numpy()
    assert 0 < risks.min() < risks.max() < 1


def test_regression_shrinks_toward_prior_on_small_samples(spark):
    def fit_and_predict(row_count: int) -> tuple[float, float]:
        train_df = spark.range(row_count).selectExpr(
            "1D AS x", "3D AS y", "false AS failed"
        )
        predictions = fit_linear(train_df, ["x"], "y", prior=col("x")), fit_logistic(
            train_df, ["x"], "failed"
        )
        return tuple(spark.sql("SELECT 1D AS x").select(*predictions).first())

    assert [fit_and_predict(row_count) for row_count in (0, 2, 998)] == [
        pytest.approx(expected, abs=0.01)
        for expected in ((1, 1 / 2), (2, 1 / 4), (3, 1 / 1000))
    ]


def test_fault_risk_is_one_half_without_training_data(spark):
    running_row = (1, "2022-10-01 23:55:00", frame())
    failed_row = (2, "2022-10-02 00:05:00", frame({63: 2}))
    frames_df = table(
        spark, FRAMES, "frame_id received_at payload", running_row, failed_row
    )
    assert collect_sorted_rows(
        faults.predict_fault_risk(frames_df, datetime(2022, 10, 1)),
        "frame_id fails_soon risk",
    ) == [(1, True, 0.5)]


def test_distributed_conversion_line_fit_matches_sql_reference(fleet):
    fitted_df = robust_conversion_line(fleet.inverter, task_points=300)
    assert_same_table(
        fitted_df, run_sql(load_sql("robust_conversion_line"), fleet.folder)
    )


def test_injected_faults_have_highest_anomaly_scores(spark):
    rng = np.random.default_rng(0)
    rows = [
        {
            "sample": datetime(2021, 6, 7) + timedelta(minutes=minute),
            "power_dc_1": watts,
            "power_dc_2": 0,
            "power_ac": round(0.97 * watts + rng.normal(0, 5)),
            "temperature": 20 + watts / 200 + rng.normal(0, 0.5),
        }
        for minute, watts in enumerate(range(100, 5100, 10))
    ]
    rows[50]["temperature"], rows[400]["power_ac"], rows[7] = (
        40,
        2000,
        {"sample": rows[7]["sample"]},
    )
    scores_df = anomalies.score_anomalies(
        dataframe(spark, INVERTER, rows), dataframe(spark, SITES, [])
    )
    assert scores_df.where("score >= 0").count() == len(rows)
    assert collect_sorted_rows(scores_df.where("is_anomaly"), "sample relation") == [
        (str(rows[50]["sample"]), "temperature"),
        (str(rows[400]["sample"]), "output"),
    ]


@pytest.mark.parametrize("every", [20, 5])
def test_frequent_faults_are_still_flagged_as_anomalies(spark, every):
    rng, rows = np.random.default_rng(0), []
    for minute in range(1000):
        watts = int(rng.integers(100, 5000))
        powers = (
            (3000, 0)
            if minute % every == 0
            else (watts, round(0.97 * watts + rng.normal(0, 5)))
        )
        rows.append((datetime(2021, 6, 7) + timedelta(minutes=minute), 0, *powers))
    inverter_df = table(spark, INVERTER, "sample power_dc_2 power_dc_1 power_ac", *rows)
    flagged_df = anomalies.score_anomalies(
        inverter_df, dataframe(spark, SITES, [])
    ).where("is_anomaly")
    assert collect_sorted_rows(flagged_df, "sample") == [
        (str(row[0]),) for row in rows[::every]
    ]


def test_site_without_valid_location_or_temperature_falls_back_to_grid_area(spark):
    station_readings = ((1, 10.0), (1, 10.0), (2, 12.0), (3, -999.9))
    site_context = make_site_context(
        spark,
        make_records("site_id grid_area", (1, "north"), (2, "north"), (3, "north")),
        make_records(
            "site_id latitude longitude",
            (1, 53.0, 6.0),
            (2, 0.0, 0.0),
            (3, 5312.0, 6.0),
        ),
        make_records(
            "station_id day grid_area mean_celsius",
            *(
                (station_id, "2021-06-07", "north", celsius)
                for station_id, celsius in station_readings
            ),
        ),
    )
    site_days_df = spark.range(1, 5).selectExpr(
        "id AS site_id", "DATE'2021-06-07' AS day"
    )
    actual = collect_sorted_rows(
        site_context.with_temperature(site_context.located(site_days_df)),
        "site_id latitude longitude mean_celsius",
    )
    assert actual == [(1, 53, 6, 11), (2, 53, 6, 11), (3, 53, 6, 11), (4, 52, 5, None)]


def test_every_producing_pv_string_has_orientation_or_failure_reason(spark, sample_dir):
    estimates = plans.panel_orientation_estimate(spark, sample_dir).collect()
    tracker_queries = (
        f"SELECT DISTINCT site_id, {tracker} FROM inverter_readings WHERE power_dc_{tracker} > 0"
        for tracker in (1, 2)
    )
    assert len(estimates) == len(
        run_sql(" UNION ALL ".join(tracker_queries), sample_dir)
    )
    assert all((row.reason is None) != (row.azimuth_deg is None) for row in estimates)


def test_recovers_known_panel_orientations(spark):
    def simulate_dc_power(azimuth: int, tilt: int):
        azimuth_projection = (
            f"east * sin(radians({azimuth})) + north * cos(radians({azimuth}))"
        )
        cos_incidence = f"greatest(({azimuth_projection}) * sin(radians({tilt})) + up * cos(radians({tilt})), 0)"
        return expr(f"smallint(3000 * sqrt(sqrt(up)) * ({cos_incidence} + 0.1))")

    rows = (
        (datetime(2021, 6, 7) + timedelta(minutes=minute), minute / 100)
        for minute in range(0, 1440, 5)
    )
    inverter_df = (
        table(spark, INVERTER, "sample yield_total", *rows)
        .withColumns(Location().sun_direction("sample"))
        .where("up > 0")
        .withColumns(
            {
                "power_dc_1": simulate_dc_power(110, 35),
                "power_dc_2": simulate_dc_power(240, 50),
            }
        )
    )
    estimates_df = orientation.estimate_panel_orientation(
        inverter_df, make_site_context(spark)
    )
    assert collect_sorted_rows(estimates_df, "tracker azimuth_deg tilt_deg") == [
        (1, pytest.approx(110, abs=15), pytest.approx(35, abs=10)),
        (2, pytest.approx(240, abs=15), pytest.approx(50, abs=10)),
    ]


def test_disaggregation_recovers_synthetic_loads_and_shares_sum_to_one(spark):
    hours = pd.date_range("2021-01-01", "2021-08-31 23:00", freq="h")
    kw_by_load = {
        "vehicle": 3.6 * ((hours.hour == 2) & (hours.day % 2 == 0)),
        "heating": 0.5 * np.clip(1 - hours.dayofyear / 140, 0, 1),
        "cooking": 1.2 * (hours.hour == 18),
    }
    rows = (
        (site_id, str(hour), 0.1 + kw, 0)
        for site_id, hourly_kw in enumerate(kw_by_load.values())
        for hour, kw in zip(hours, hourly_kw)
    )
    meter_df = table(spark, METER, "site_id sample power_in power_out", *rows)
    feeds = meter_df, dataframe(spark, INVERTER, [])
    consumption_df = loads.hourly_consumption(*feeds, make_site_context(spark))
    loads_pdf = to_indexed_pandas(
        loads.disaggregate(consumption_df, get_valid_daily_balances(*feeds)),
        "site_id",
        "period",
        "load",
    )
    assert loads_pdf.groupby(["site_id", "period"])[
        "share"
    ].sum().to_numpy() == pytest.approx(1)
    for site_id, (load, hourly_kw) in enumerate(kw_by_load.items()):
        february_mean_w = loads_pdf.loc[site_id, "2021-02"]["mean_w"]
        assert february_mean_w["standby"] == pytest.approx(100)
        assert february_mean_w[load] == pytest.approx(
            1000 * np.mean(np.array(hourly_kw)[hours.month == 2]), rel=0.1
        )


def test_disaggregated_loads_sum_to_metered_consumption_where_available(fleet):
    daily_df = get_valid_daily_balances(fleet.meter, fleet.inverter).withColumn(
        "period", expr("left(string(day), 7)")
    )
    metered_consumption = (
        to_indexed_pandas(daily_df, "site_id", "period")
        .groupby(level=[0, 1])["consumption"]
        .mean()
    )
    loads_pdf = to_indexed_pandas(
        plans.appliance_disaggregation(fleet.spark, fleet.folder), "site_id", "period"
    )
    assert np.allclose(
        loads_pdf.groupby(level=[0, 1])["kwh_per_day"].sum()[metered_consumption.index],
        metered_consumption,
    )
    assert (
        loads_pdf["hours_covered"].between(0, 24).all()
        and (loads_pdf["kwh_per_day"] > -1e-9).all()
    )


def test_nearest_neighbours_have_high_recall_with_duplicate_profiles(spark):
    rng = np.random.default_rng(0)
    vectors = rng.dirichlet(np.full(24, 3.0), 3000)
    vectors[:1000] = vectors[0]
    neighbours_pdf = to_indexed_pandas(
        neighbours.find_similar_sites(make_profiles_df(spark, vectors)),
        "site_id",
        "place",
    )
    assert list(neighbours_pdf.index) == list(product(range(3000), range(1, 6)))

    recalls = []
    for site_id, site_pdf in neighbours_pdf.groupby("site_id"):
        distances = np.linalg.norm(vectors - vectors[site_id], axis=1)
        assert (
            site_id not in set(site_pdf["neighbour_id"])
            and site_pdf["neighbour_id"].is_unique
        )
        assert site_pdf["distance"].is_monotonic_increasing
        assert np.allclose(site_pdf["distance"], distances[site_pdf["neighbour_id"]])
        recalls.append((site_pdf["distance"] <= np.sort(distances)[5] + 1e-12).mean())
    assert np.mean(recalls[:1000]) == 1 and np.mean(recalls[1000:]) >= 0.97


def test_find_similar_sites_returns_all_pairs_for_three_sites(spark):
    assert (
        neighbours.find_similar_sites(make_profiles_df(spark, np.eye(24)[:3])).count()
        == 6
    )


def test_segmentation_inertia_is_close_to_brute_force_optimum(spark):
    vectors = np.random.default_rng(0).dirichlet(np.ones(24), 8)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            len(cluster := vectors[labels == label]) * cluster.var(axis=0).sum()
            for label in set(labels)
        )

    members_pdf = to_indexed_pandas(
        profiles.segment_profiles(make_profiles_df(spark, vectors)).members, "site_id"
    )
    assert (members_pdf["distance"] ** 2).sum() == pytest.approx(
        compute_inertia(members_pdf["segment"].to_numpy())
    )
    min_inertia = min(
        compute_inertia(np.array([0, *other_labels]))
        for other_labels in product(range(4), repeat=7)
    )
    assert (members_pdf["distance"] ** 2).sum() <= 1.05 * min_inertia


def test_segmentation_uses_all_profiles_and_finds_singleton_cluster(spark):
    rng = np.random.default_rng(0)
    true_labels = np.append(rng.choice(3, 6000, p=[0.7, 0.29, 0.01]), 3)
    vectors = np.eye(24)[true_labels] + rng.normal(0, 0.002, (len(true_labels), 24))
    members_pdf = to_indexed_pandas(
        profiles.segment_profiles(make_profiles_df(spark, vectors)).members, "site_id"
    )
    assert (
        len(set(zip(true_labels, members_pdf["segment"])))
        == members_pdf["segment"].nunique()
        == 4
    )


def test_two_distinct_profiles_give_two_segments(spark):
    segmentation = profiles.segment_profiles(
        make_profiles_df(spark, np.eye(24)[[0, 0, 0, 1, 1]])
    )
    assert collect_sorted_rows(segmentation.segments, "site_count") == [(2,), (3,)]


def test_stored_segment_centroids_equal_member_means(fleet, tmp_path):
    members_pdf = to_indexed_pandas(
        plans.load_profile_segments(fleet.spark, fleet.folder, str(tmp_path)), "site_id"
    )
    segments_pdf = to_indexed_pandas(
        Table(fleet.spark, str(tmp_path), profiles.SEGMENTS_LAYOUT).read(), "segment"
    )
    sql = "SELECT site_id, hour(sample) AS hour, avg(power_in) kw FROM meter_readings WHERE power_in >= 0 GROUP BY ALL"
    hourly_means_pdf = (
        run_sql(sql, fleet.folder)
        .to_pandas()
        .pivot(index="site_id", columns="hour", values="kw")
        .dropna()
    )
    profiles_pdf = hourly_means_pdf.div(hourly_means_pdf.sum(axis=1), axis=0)
    assert list(members_pdf["peak_hour"]) == list(profiles_pdf.idxmax(axis=1))
    assert list(segments_pdf["site_count"]) == list(
        members_pdf.groupby("segment").size()
    )
    assert np.allclose(
        np.stack(segments_pdf["profile"]),
        profiles_pdf.groupby(members_pdf["segment"]).mean(),
    )
