"""Test the energy reports against hand-calculated values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from suntally.energy import days, repair, slots, snapshot, status, uploads, usage
from suntally.energy.comparison import compare_year_over_year
from suntally.functions.clock import DAY
from suntally.schemas import INVERTER, METER, SITES, Layout
from tests.builders import dataframe, collect_sorted_rows, table
from tests.worked_day import EVENING, INVERTER_ROWS, METER_ROWS, SITE_ROWS

YEAR = (date(2021, 1, 1), date(2021, 12, 31))
COUNTERS = "kwh_in_1 kwh_in_2 kwh_out_1 kwh_out_2"


@pytest.fixture(scope="module")
def meter(spark):
    return dataframe(spark, METER, METER_ROWS)


@pytest.fixture(scope="module")
def inverter(spark):
    return dataframe(spark, INVERTER, INVERTER_ROWS)


@pytest.fixture(scope="module")
def sites(spark):
    return dataframe(spark, SITES, SITE_ROWS)


def test_repaired_view_replaces_stale_morning_yield(spark, inverter):
    repair.create_repaired_view(inverter, "repaired_day")
    repaired_df = spark.sql("SELECT yield_today, yield_today_broken FROM repaired_day")
    assert collect_sorted_rows(repaired_df) == [
        (0, 36),
        (10, 10),
        (10.2, 10.2),
        (30, 30),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (repair.before_minimum, [0, 0, 0, 2, 0, 1]),
        (repair.before_last_zero, [0, 0, 0, 0, 0, 1]),
    ],
)
def test_stale_yields_are_zeroed_until_counter_reset(spark, rule, expected):
    rows = (
        (f"2021-06-07 0{hour}:00:00", value)
        for hour, value in enumerate([36, None, 0, 2, 0, 1])
    )
    zeroed_df = repair.zero_stale_yield(
        table(spark, INVERTER, "sample yield_today", *rows), rule()
    )
    assert [
        value for _, value in collect_sorted_rows(zeroed_df, "sample yield_today")
    ] == expected


def test_status_swaps_meter_rows_and_fills_evening_but_not_midday_gap(meter, inverter):
    status_df = status.compute_interval_status(meter, inverter, EVENING, lookback=DAY)
    assert collect_sorted_rows(
        status_df, "slot meter_sample generated_wh consumed_wh consumed_w"
    ) == [
        ("2021-06-07 06:00:00", "2021-06-07 06:00:00", 0, 1000, 400),
        ("2021-06-07 12:00:00", "2021-06-07 11:58:00", 10000, 6000, 1000),
        ("2021-06-07 14:00:00", "2021-06-07 14:00:00", 0, -10000, -3000),
        ("2021-06-07 22:00:00", "2021-06-07 22:00:00", 30000, 14000, 500),
    ]


def test_short_lookback_measures_yield_from_start_of_day(meter, inverter):
    status_df = status.compute_interval_status(
        meter, inverter, datetime(2021, 6, 7, 13)
    )
    assert collect_sorted_rows(status_df, "inverter_sample generated_wh") == [
        ("2021-06-07 12:00:10", 10200)
    ]


def test_meter_rows_in_same_minute_fan_out_unless_one_per_slot(spark):
    times = (
        "06 23:59:00",
        "07 12:00:00",
        "07 12:00:30",
        "07 12:01:00",
        "07 12:01:20",
        "07 12:01:40",
    )
    meter = table(spark, METER, "sample", *((f"2021-06-{time}",) for time in times))
    inverter = table(spark, INVERTER, "sample", ("2021-06-07 12:01:59",))
    assert (
        status.compute_interval_status(meter, inverter, EVENING, DAY).count() == 2 * 3
    )
    deduplicated_df = status.compute_interval_status(
        meter, inverter, EVENING, DAY, one_per_slot=True
    )
    assert collect_sorted_rows(deduplicated_df, "grid_sample meter_sample") == [
        ("2021-06-07 12:00:00", "2021-06-07 12:01:00")
    ]


def test_midnight_slot_keeps_meter_row_date(spark):
    rows = (
        ("2021-06-06 12:01:00", 1, 0, 0, 0),
        ("2021-06-07 23:58:00", 3, 0, 0, 0),
        ("2021-06-08", 4, 0, 0, 0),
    )
    meter = table(spark, METER, f"sample {COUNTERS}", *rows)
    inverter = table(
        spark, INVERTER, "sample power_ac temperature", ("2021-06-07 23:58:10", 0, -0.5)
    )
    assert collect_sorted_rows(
        uploads.format_status_lines(status.compute_status_history(meter, inverter)),
        "record",
    ) == [("20210607,00:00,0.0,0,2000.000,0.000,-0.50" + 7 * ",None",)]


def test_batches_hold_up_to_30_records_across_dates_without_data_loss(spark):
    layout = Layout(
        {"site_id": "bigint", "slot": "timestamp_ntz", "record": "string"}, ()
    )
    rows = [
        (size, EVENING + timedelta(hours=offset), str(offset))
        for size in (1, 30, 31, 61)
        for offset in range(size)
    ]
    batches = collect_sorted_rows(
        uploads.status_batches(
            table(spark, layout, "site_id slot record", *rows).repartition(5)
        ),
        "site_id batch_no record_count payload",
    )
    assert [count for _, _, count, _ in batches] == [1, 30, 30, 1, 30, 30, 1]
    assert ";".join(payload for *_, payload in batches).split(";") == [
        record for *_, record in rows
    ]


def test_daily_output_requires_previous_day(meter, inverter):
    assert collect_sorted_rows(days.compute_daily_output(meter, inverter)) == [
        (1, "2021-06-07", 30000, 20000, 5100, 14000)
    ]
    meter_with_gap_df = meter.withColumn(
        "sample", expr("IF(day(sample) = 6, sample - INTERVAL 1 DAY, sample)")
    )
    assert days.compute_daily_output(meter_with_gap_df, inverter).isEmpty()


def test_day_without_inverter_rows_is_null_but_uploaded_as_zero(meter, inverter):
    daily_df = days.compute_daily_output(meter, inverter.limit(0))
    assert collect_sorted_rows(daily_df) == [(1, "2021-06-07", None, 20000, None, None)]
    assert collect_sorted_rows(uploads.build_daily_requests(daily_df), "body") == [
        ("d=20210607&g=0&e=20000&pp=0&c=0",)
    ]


def test_usage_percentages_are_truncated_in_report_but_not_in_totals(
    meter, inverter, sites
):
    columns = "day_count import_kwh export_kwh net_usage consumption generation own_usage self_suff r_prod r_usage"
    report_df = usage.build_usage_report(meter, inverter, sites, *YEAR)
    assert collect_sorted_rows(report_df, columns) == [
        pytest.approx((1, 4, 20, -16, 14, 30, 33.33, 71.42, 30 / 9.495, 14))
    ]
    assert collect_sorted_rows(
        usage.compute_usage_totals(report_df, sites), "own_usage self_suff"
    ) == [pytest.approx((100 / 3, 500 / 7))]


def test_total_is_null_if_any_period_is_null(meter, inverter, sites):
    daily_df = usage.build_usage_report(meter, inverter, sites, *YEAR, grains=["day"])
    assert collect_sorted_rows(
        usage.compute_usage_totals(daily_df, sites), "day_count import_kwh generation"
    ) == [(2, 3, None)]


def test_year_over_year_total_row_requires_both_years(spark, inverter, sites):
    columns = "month base_label other_label"
    assert collect_sorted_rows(
        compare_year_over_year(inverter, sites, 2021, 2022), columns
    ) == [(6, "30.0(3.2)", "()")]
    next_year_df = table(
        spark,
        INVERTER,
        "sample yield_total",
        ("2022-01-05", 5000),
        ("2022-02-05", 5100),
    )
    assert collect_sorted_rows(
        compare_year_over_year(inverter.union(next_year_df), sites, 2021, 2022), columns
    ) == [
        (6, "30.0(3.2)", "()"),
        (None, "30.0(3.16)", "100.0(10.53)"),
    ]


def test_sensors_use_reported_yield_and_map_zero_to_null(meter, inverter):
    sensors = dict(
        collect_sorted_rows(
            snapshot.unpivot_sensors(
                snapshot.build_energy_snapshot(meter, inverter, EVENING)
            ),
            "sensor value",
        )
    )
    daily = [0.5, 2.5, None, 20, 36, 19]
    lifetime = [101.5, 202.5, 10, 40, 3030, 3284]
    assert [sensors[name] for name in snapshot.SENSORS] == daily + lifetime


def test_nearest_inverter_match_crosses_midnight_and_prefers_earlier_on_tie(spark):
    meter = table(
        spark,
        METER,
        "sample",
        ("2021-06-08 00:00:30",),
        ("2021-06-08 00:02:00",),
        ("2021-06-08 00:05:31",),
    )
    inverter = table(
        spark,
        INVERTER,
        "sample power_ac",
        ("2021-06-07 23:58:00", 1),
        ("2021-06-08 00:03:00", 2),
    )
    balance_df = slots.nearest_power_balance(meter, inverter)
    assert [
        watts for _, watts in collect_sorted_rows(balance_df, "sample generated_w")
    ] == [1, 2, None]


def test_quarter_hours_sum_to_counter_delta_and_stop_at_long_gap(spark):
    import_kwh_by_time = {
        "2021-06-07 23:30:00": 0,
        "2021-06-08 00:15:00": 0.1,
        "2021-06-08 02:15:01": 5,
    }
    rows = ((time, kwh, 0, 0, 0) for time, kwh in import_kwh_by_time.items())
    quarter_hours_df = slots.compute_quarter_hour_energy(
        table(spark, METER, f"sample {COUNTERS}", *rows)
    )
    assert collect_sorted_rows(quarter_hours_df, "quarter_start import_wh") == [
        ("2021-06-07 23:30:00", 33),
        ("2021-06-07 23:45:00", 33),
        ("2021-06-08 00:00:00", 34),
    ]
