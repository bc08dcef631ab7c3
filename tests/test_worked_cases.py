"""Test plans on small synthetic datasets against hand-calculated results. Each case covers its plan's boundary conditions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from suntally import schemas
from suntally.plans.catalogue import PLANS
from tests.builders import (
    frame,
    make_records,
    collect_sorted_rows,
    build_telegram,
    write_parquet,
)

TABLES = {
    "meter": ("meter_readings", schemas.METER),
    "inverter": ("inverter_readings", schemas.INVERTER),
    "sites": ("sites", schemas.SITES),
    "frames": ("inverter_frames", schemas.FRAMES),
    "lines": ("meter_lines", schemas.LINES),
}


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


CASES: dict[str, Case] = {}


def register_case(
    plan: str, columns: str, *expected: tuple, **tables: list[dict]
) -> None:
    CASES[plan] = Case(tables, columns, list(expected))


def timestamp_at(time: str, day: int = 7) -> str:
    """Return a timestamp string in June 2021, defaulting to Monday the 7th."""
    return f"2021-06-{day:02d} {time}"


def make_counter_rows(*rows: tuple, site_id: int = 1) -> list[dict]:
    """Build meter rows from (timestamp, import counter, export counter) tuples."""
    return make_records(
        "site_id kwh_in_2 kwh_out_2 sample kwh_in_1 kwh_out_1",
        *((site_id, 0, 0, *row) for row in rows),
    )


def make_generation_rows(
    day: object, kwh: float, site_id: int = 1, opening: float = 0
) -> list[dict]:
    readings = (
        (site_id, f"{day} 06:00:00", opening),
        (site_id, f"{day} 20:00:00", opening + kwh),
    )
    return make_records("site_id sample yield_total", *readings)


def make_site_rows(count: int, capacity: float = 1) -> list[dict]:
    return make_records(
        "site_id grid_area capacity_kwp",
        *((site_id, "north", capacity) for site_id in range(1, count + 1)),
    )


def make_minute_rows(column: str, *values: float, hour: int = 12) -> list[dict]:
    return [
        {"sample": timestamp_at(f"{hour:02d}:{minute:02d}:00"), column: value}
        for minute, value in enumerate(values)
    ]


def make_frame_rows(*rows: tuple) -> list[dict]:
    return make_records(
        "frame_id received_at payload",
        *((frame_id, *row) for frame_id, row in enumerate(rows)),
    )


def make_capture_rows(*lines: str) -> list[dict]:
    return make_records(
        "capture_id line_no line",
        *((1, *numbered_line) for numbered_line in enumerate(lines)),
    )


register_case(
    "inverter_slots",
    "slot sample reading_count yield_today",
    (timestamp_at("12:00:00"), timestamp_at("11:57:30"), 2, 1),
    (timestamp_at("12:05:00"), timestamp_at("12:02:30"), 1, None),
    (timestamp_at("00:00:00", 8), timestamp_at("23:58:00"), 2, 6),
    inverter=make_records(
        "sample yield_total",
        *(
            (timestamp_at("11:57:30"), 10),
            (timestamp_at("12:02:29.999999"), 9),
            (timestamp_at("12:02:30"), None),
        ),
        *((timestamp_at("23:58:00"), 15), (timestamp_at("00:00:00", 8), 15)),
    ),
)
register_case(
    "meter_slots",
    "sample slot is_first",
    (timestamp_at("12:05:10"), timestamp_at("12:05:00"), True),
    (timestamp_at("12:05:59"), timestamp_at("12:05:00"), False),
    meter=[
        {"sample": timestamp_at(time)}
        for time in ("12:04:59", "12:05:10", "12:05:59", "12:06:00")
    ],
)
register_case(
    "period_yield",
    "period yield_kwh reporting_days",
    ("2021", 107, 2),
    ("2021-05", 5, 1),
    ("2021-06", 7, 1),
    inverter=make_generation_rows("2021-05-31", 5)
    + make_generation_rows("2021-06-07", 7, opening=100),
)
register_case(
    "zero_yield_while_waiting",
    "frame_id status yield_today changed",
    (0, "WAITING", 0, True),
    (1, "WAITING", 0, False),
    (2, "ERROR", 35.5, False),
    frames=make_frame_rows(
        *(
            (timestamp_at("21:00:00"), frame(registers))
            for registers in ({63: 0}, {63: 0, 93: 0}, {63: 2})
        )
    ),
)
register_case(
    "daily_inverter_summary",
    "generation raw_generation peak_w peak_at last_sample reading_count",
    (4, 30, 900, timestamp_at("12:00:00"), timestamp_at("22:00:00"), 4),
    inverter=make_records(
        "sample yield_total yield_today power_ac",
        *(
            (timestamp_at("06:00:00"), 100, 30, 0),
            (timestamp_at("12:00:00"), 102, 2, 900),
            (timestamp_at("13:00:00"), 104, 4, 900),
        ),
        (timestamp_at("22:00:00"), None, None, None),
    ),
)
register_case(
    "usage_by_grain",
    "period day_count import_kwh generation own_usage self_suff",
    ("2020-W53", 1, 1, 3, 66.66, 66.66),
    ("2021", 1, 6, 3, 66.66, 25),
    ("2021-01-03", 1, 1, 3, 66.66, 66.66),
    ("2021-01-04", 1, 0, None, None, None),
    ("2021-Q1", 1, 6, 3, 66.66, 25),
    ("2021-W01", 1, 0, None, None, None),
    meter=make_counter_rows(
        ("2021-01-03 08:00:00", 10, 0),
        ("2021-01-03 20:00:00", 11, 1),
        ("2021-01-04 07:59:59", 16, 1),
    ),
    inverter=make_generation_rows("2021-01-03", 3),
)
register_case(
    "fleet_daily_balance",
    "grid_area site_count consumption self_suff",
    ("all", 2, 20, 30),
    ("north", 1, 10, 60),
    ("unknown", 1, 10, 0),
    meter=[
        row
        for site_id, import_kwh, export_kwh in ((1, 4, 2), (2, 10, 0), (3, 301, 0))
        for row in make_counter_rows(
            (timestamp_at("23:00:00", 6), 0, 0),
            (timestamp_at("23:00:00"), import_kwh, export_kwh),
            site_id=site_id,
        )
    ],
    inverter=make_generation_rows("2021-06-07", 8)
    + make_generation_rows("2021-06-07", 0, 2)
    + make_generation_rows("2021-06-07", 0, 3),
    sites=make_site_rows(1),
)

# The valid days are Tuesday 1 June, Wednesday 30 June and Thursday 1 July, with consumption of 5, 3 and 8 kWh.
THREE_DAY_TABLES = {
    "meter": make_counter_rows(
        ("2021-05-31", 0, 0),
        ("2021-06-01", 1, 6),
        ("2021-06-29", 9, 9),
        ("2021-06-30", 11, 10),
        ("2021-07-01", 15, 14),
    ),
    "inverter": make_generation_rows("2021-06-01", 10)
    + make_generation_rows("2021-06-30", 2)
    + make_generation_rows("2021-07-01", 8),
}
register_case(
    "rolling_self_sufficiency",
    "day usable_days consumption own_usage",
    ("2021-06-01", 1, 5, 40),
    ("2021-06-30", 2, 8, 500 / 12),
    ("2021-07-01", 2, 11, 50),
    **THREE_DAY_TABLES,
)
register_case(
    "seasonal_energy_profile",
    "cycle position usable_days mean_consumption surplus_days",
    *(("month", 6, 2, 4, 1), ("month", 7, 1, 8, 0)),
    *(("weekday", 2, 1, 5, 1), ("weekday", 3, 1, 3, 0), ("weekday", 4, 1, 8, 0)),
    **THREE_DAY_TABLES,
)
register_case(
    "contract_year_netting",
    "contract_year year_start reporting_days net_usage",
    (1, "2020-02-29", 2, 7),
    (2, "2021-02-28", 2, -4),
    meter=make_counter_rows(
        ("2020-02-28", 0, 0),
        ("2020-02-29", 1, 1),
        ("2021-02-27", 10, 3),
        ("2021-02-28", 20, 5),
        ("2021-03-01", 21, 10),
    ),
    sites=[{"contract_start": "2020-02-29"}],
)
register_case(
    "measure_reconciliation",
    "period counter_yield repaired_yield raw_yield stale_days import_within import_chained",
    ("2021-05", None, None, None, 0, 0, None),
    ("2021-06", 13, 8, 10.5, 1, 17, 3),
    meter=make_counter_rows(
        ("2021-05-31", 0, 0), ("2021-06-01", 3, 0), ("2021-06-03", 20, 0)
    ),
    inverter=[
        {**row, "yield_today": 5.5} for row in make_generation_rows("2021-06-01", 5)
    ]
    + [
        {**row, "yield_today": 5}
        for row in make_generation_rows("2021-06-02", 3, opening=10)
    ],
)
register_case(
    "home_battery_savings",
    "battery_kwh period charged_wh discharged_wh closing_wh",
    *((5, "2021-05", 625, 100, 525), (5, "2021-06", 0, 525, 0)),
    *((10, "2021-05", 1250, 100, 1150), (10, "2021-06", 0, 1000, 150)),
    *((15, "2021-05", 1500, 100, 1400), (15, "2021-06", 0, 1000, 400)),
    meter=make_counter_rows(
        ("2021-05-31 23:45:00", 0, 0),
        ("2021-06-01 00:00:00", 0.1, 1.5),
        ("2021-06-01 00:15:00", 1.1, 1.5),
    ),
)
register_case(
    "reset_safe_monthly_energy",
    "counter energy_kwh step_count skipped_steps",
    ("kwh_in_1", 0.9, 4, 2),
    meter=make_minute_rows("kwh_in_1", 100, 100.7, 101.401, 0, 0.2),
)
register_case(
    "counter_drops",
    "value previous_value kind",
    *((0, 100, "dip"), (3, 101, "restart"), (101, 102, "setback"), (102, 900, "spike")),
    meter=make_minute_rows("kwh_in_1", 100, 0, 100, 900, None, 102, 102, 101, 3),
)
register_case(
    "clean_yield_counter",
    "clean_total yield_total verdict",
    *((100, 0, "rejected"), (100, 100, "accepted")),
    *(
        (101.3, 5, "rejected"),
        (101.3, 5.1, "rejected"),
        (101.3, 5.2, "restart"),
        (101.3, 101.3, "accepted"),
    ),
    (101.6, 5.5, "accepted"),
    inverter=make_minute_rows("yield_total", 100, 0, 101.3, 5, 5.1, 5.2, 5.5),
)
register_case(
    "reading_gaps",
    "feed gap_start gap_seconds usual_seconds",
    ("inverter", timestamp_at("06:00:00", 8), 172_800, 172_800),
    ("meter", timestamp_at("12:12:00"), 361, 120),
    meter=[
        {"sample": timestamp_at(f"12:{time}")}
        for time in ("00:00", "02:00", "04:00", "06:00", "12:00", "18:01")
    ],
    inverter=[
        {"sample": timestamp}
        for timestamp in (
            timestamp_at("20:00:00"),
            timestamp_at("06:00:00", 8),
            timestamp_at("06:00:00", 10),
        )
    ],
)
register_case(
    "daily_completeness",
    "day grid_slots verdict",
    *(
        ("2021-06-01", 1, "no_baseline"),
        ("2021-06-02", 0, "no_inverter"),
        ("2021-06-03", 1, "complete"),
    ),
    *(("2021-06-04", 0, "offline"), ("2021-06-05", 0, "no_meter")),
    meter=[
        {"sample": timestamp_at(*time_and_day)}
        for time_and_day in (
            ("12:05:00", 1),
            ("12:05:30", 1),
            ("12:06:00", 2),
            ("00:00:00", 3),
        )
    ],
    inverter=[{"sample": timestamp_at("12:00:00", day)} for day in (3, 5)],
)
register_case(
    "capacity_audit",
    "site_id panel_kwp verdict",
    *(
        (1, 4.04, "ok"),
        (2, 4.05, "panel_mismatch"),
        (3, None, "over_capacity"),
        (4, None, "no_output"),
    ),
    *((5, None, "no_capacity"), (6, None, "unregistered")),
    sites=make_records(
        "site_id capacity_kwp panels",
        *(
            (1, 4, [(5, 404), (5, 404)]),
            (2, 4, [(10, 405)]),
            (3, 4, [(10, None)]),
            (4, 4, []),
            (5, 0, None),
        ),
    ),
    inverter=make_records(
        "site_id sample power_ac",
        *((site_id, timestamp_at("12:00:00"), 3999 + site_id) for site_id in (1, 3, 6)),
    ),
)
register_case(
    "hourly_load_profile",
    "day_type hour_of_day day_count reading_count import_w peak_import_w",
    ("weekday", 8, 2, 3, 4000, 6000),
    ("weekend", 8, 1, 1, 500, 500),
    meter=make_records(
        "sample power_in power_out",
        *(
            (timestamp_at("08:00:00"), 1, 0),
            (timestamp_at("08:59:59"), 3, 0),
            (timestamp_at("08:30:00"), 9, None),
        ),
        *((timestamp_at("08:00:00", 8), 6, 0), (timestamp_at("08:00:00", 6), 0.5, 0)),
    ),
)
register_case(
    "peak_demand_days",
    "peak_rank peak_at peak_w",
    *(
        (1, timestamp_at("08:00:00"), 5000),
        (2, timestamp_at("08:00:00", 1), 2000),
        (3, timestamp_at("08:00:00", 2), 2000),
    ),
    meter=make_records(
        "sample power_in",
        (timestamp_at("08:00:00"), 5),
        (timestamp_at("09:00:00"), 5),
        *((timestamp_at("08:00:00", day), 2) for day in (1, 2, 3)),
    ),
)
register_case(
    "clipped_baseload",
    "reading_count kept_count rounds baseload_w",
    (12, 10, 2, 100),
    meter=make_minute_rows("power_in", *[0.1] * 10, 0.3, 9, hour=1)
    + make_minute_rows("power_in", 0.2, hour=5),
)
register_case(
    "voltage_excursions",
    "started_at kind reading_count extreme_voltage",
    *(
        (timestamp_at("12:00:00"), "over", 2, 255),
        (timestamp_at("12:04:00"), "over", 1, 254),
    ),
    *(
        (timestamp_at("12:05:00"), "under", 2, 200),
        (timestamp_at("12:35:01"), "under", 1, 205),
    ),
    meter=make_minute_rows("voltage_l1", 254, 0, 255, 253, 254, 206)
    + make_records(
        "sample voltage_l1",
        (timestamp_at("12:20:00"), 200),
        (timestamp_at("12:35:01"), 205),
    ),
)
register_case(
    "area_voltage_incidents",
    "started_at ended_at site_count reading_count max_voltage worst_site_id",
    (timestamp_at("12:00:00"), timestamp_at("12:10:00"), 2, 2, 256, 1),
    meter=make_records(
        "site_id sample voltage_l2",
        *(
            (2, timestamp_at("12:00:00"), 256),
            (1, timestamp_at("12:10:00"), 256),
            (2, timestamp_at("12:20:01"), 260),
            (2, timestamp_at("12:21:00"), 260),
        ),
    ),
    sites=make_site_rows(2),
)
register_case(
    "approx_voltage_quantiles",
    "grid_area value_count p01 p05 p50 p95 p99",
    ("unknown", 41, 201, 203, 221, 239, 241),
    meter=make_minute_rows("voltage_l3", 0, *range(201, 242)),
)
register_case(
    "phase_imbalance",
    "reading_count mean_spread_w p95_spread_w heaviest_phase",
    (2, 2000, 3000, 2),
    meter=make_records(
        "sample power_in_l1 power_in_l2 power_in_l3 power_out_l1 power_out_l2 power_out_l3",
        (timestamp_at("12:00:00"), 0, 1, 0, 2, 0, 0),
        (timestamp_at("12:01:00"), 0, 0, 1, 0, 0, 0),
        (timestamp_at("12:02:00"), 9, 0, 0, 0, 0, None),
    ),
)
register_case(
    "inverter_state_episodes",
    "episode_start status frame_count next_status",
    *(
        (timestamp_at("12:00:00"), "NORMAL", 2, "ERROR"),
        (timestamp_at("12:30:00"), "ERROR", 1, None),
        (timestamp_at("12:45:01"), "ERROR", 1, None),
    ),
    frames=make_frame_rows(
        *(
            (timestamp_at("12:00:00"), frame()),
            (timestamp_at("12:01:00"), b"?"),
            (timestamp_at("12:15:00"), frame()),
        ),
        *(
            (timestamp_at(time), frame({63: 2}))
            for time in ("12:15:00", "12:30:00", "12:45:01")
        ),
    ),
)
register_case(
    "device_clock_drift",
    "min_offset_s max_offset_s median_offset_s drift_s_per_day",
    (-1, 5, 2, 3),
    frames=make_frame_rows(
        (timestamp_at("12:00:01.900000"), frame(clock=(21, 6, 7, 12, 0, 0))),
        (timestamp_at("12:00:01", 9), frame(clock=(21, 6, 9, 12, 0, 6))),
    ),
)
register_case(
    "inverter_efficiency_curve",
    "band_w reading_count efficiency mean_temperature",
    (500, 2, 1300 / 1499, 30),
    (40_000, 1, 0.5, None),
    inverter=make_records(
        "sample power_dc_1 power_dc_2 power_ac temperature",
        *(
            (timestamp_at("12:00:00"), 500, 0, 400, 30),
            (timestamp_at("12:01:00"), 500, 499, 900, None),
        ),
        *(
            (timestamp_at("12:02:00"), 20_000, 20_000, 20_000, None),
            (timestamp_at("12:03:00"), 600, 0, 0, 90),
        ),
    ),
)

# AC output is 90% of DC input minus 10 W; temperature is 20 degrees plus 10 per kW. Site 2 has too few rows to fit a model.
LINEAR_INVERTER_ROWS = make_records(
    "site_id sample power_dc_1 power_dc_2 power_ac temperature",
    *(
        (
            site_id,
            timestamp_at(f"12:{step:02d}:00"),
            100 * step,
            0,
            90 * step - 10,
            19.9 + 0.9 * step,
        )
        for site_id in (1, 2)
        for step in range(site_id, 21)
    ),
)
register_case(
    "inverter_heating_model",
    "site_id idle_temperature degrees_per_kw r_squared",
    (1, 20, 10, 1),
    inverter=LINEAR_INVERTER_ROWS,
)
register_case(
    "robust_conversion_line",
    "site_id gain offset_w mean_abs_error_w",
    (1, 0.9, -10, 0),
    inverter=LINEAR_INVERTER_ROWS,
)
register_case(
    "tracker_mismatch",
    "history_days share_1 weak_tracker",
    *((history_days, 0.5, None) for history_days in range(5)),
    *((5, 0.25, None), (6, 0.8, 2)),
    inverter=make_records(
        "sample power_dc_1 power_dc_2",
        *(
            (timestamp_at("12:00:00", day), watts, 100 - watts)
            for day, watts in enumerate((50, 50, 50, 50, 50, 25, 80), start=1)
        ),
    ),
)

ONE_DAY_GENERATION_ROWS = [
    row
    for site_id, kwh in enumerate((2, 3, 5, 10, 10.1), start=1)
    for row in make_generation_rows("2021-06-07", kwh, site_id)
]
register_case(
    "peer_underperformance",
    "site_id peer_count peer_median underperforms",
    *((site_id, 4, 4, site_id == 1) for site_id in (1, 2, 3, 4)),
    inverter=ONE_DAY_GENERATION_ROWS,
    sites=make_site_rows(5),
)
register_case(
    "site_weather_factors",
    "site_id site_factor",
    *((1, 0.4), (2, 0.6), (3, 1), (4, 2)),
    inverter=ONE_DAY_GENERATION_ROWS,
    sites=make_site_rows(5),
)
register_case(
    "yield_leaderboard",
    "place site_id per_kwp contenders",
    *((1, 4, 0.3, 5), (2, 5, 0.3, 5), (3, 1, 0.1, 5), (4, 2, 0.1, 5), (5, 3, 0.1, 5)),
    inverter=ONE_DAY_GENERATION_ROWS,
    sites=make_site_rows(5, capacity=40),
)
register_case(
    "yield_degradation",
    "site_id pair_count change_pct relative_index",
    (1, 30, -40, 0.75),
    (2, 30, 0, 1.25),
    inverter=[
        row
        for site_id, year, kwh in (
            (1, 2021, 5),
            (1, 2022, 3),
            (2, 2021, 4),
            (2, 2022, 4),
        )
        for day_offset in range(30)
        for row in make_generation_rows(
            date(year, 6, 1) + timedelta(day_offset), kwh, site_id
        )
    ],
    sites=make_site_rows(2),
)
register_case(
    "unmapped_meter_codes",
    "code line_count telegram_count longest_value",
    ("96.7.9", 3, 2, 5),
    lines=make_capture_rows(
        *build_telegram(None, "0-0:96.7.9(00002)", "1-1:96.7.9(7)", "1-0:1.8.1(1*kWh)"),
        *build_telegram(None, "0-0:96.7.9(123456789)")[:-1],
        *build_telegram(None, "0-0:96.7.9(12)"),
    ),
)
register_case(
    "submeter_daily_usage",
    "day reading_count closing_m3 usage_m3 covered_seconds skipped_steps",
    ("2021-10-31", 3, 1, 0.5, 3600, 1),
    ("2021-11-01", 1, 3, 2, 86_400, 0),
    ("2021-11-02", 1, 9, None, None, 1),
    lines=make_capture_rows(
        *build_telegram(
            None,
            "0-1:24.2.1(211031023000S)(10.0*m3)",
            "0-1:24.2.1(211031023000W)(10.5*m3)",
        ),
        *build_telegram(
            None,
            "0-1:24.2.1(211031023000W)(77.0*m3)",
            "0-1:24.2.1(211031120000W)(1.0*m3)",
        ),
        *(*build_telegram(None, "0-1:24.2.1(211031130000W)(2.0*m3)")[:-1], "!0000"),
        *build_telegram(
            None,
            "0-1:24.2.1(211101120000W)(3.0*m3)",
            "0-1:24.2.1(211102120001W)(9.0*m3)",
        ),
    ),
)
register_case(
    "capture_health",
    "feed captured rejected main_reason rejected_pct",
    ("inverter", 4, 3, "length", 75),
    ("meter", 1, 0, None, 0),
    frames=make_frame_rows(
        *(
            (timestamp_at("12:00:00"), payload)
            for payload in (frame(), None, b"?", frame({63: 9}))
        )
    ),
    lines=make_capture_rows(*build_telegram()),
)
register_case(
    "implausible_daily_totals",
    "day cause",
    *(
        ("2021-06-03", "meter_fell"),
        ("2021-06-04", "meter_jumped"),
        ("2021-06-05", "yield_jumped"),
    ),
    *(("2021-06-06", "unexplained_export"), ("2021-06-07", "excessive_use")),
    meter=make_counter_rows(
        *zip(
            (f"2021-06-0{day}" for day in range(1, 8)),
            (0, 300, 1, 302, 303, 304, 604),
            (0, 0, 0, 0, 0, 9, 9),
        )
    ),
    inverter=[
        row
        for day, kwh in ((2, 0), (5, 300.1), (6, 7.9), (7, 0.1))
        for row in make_generation_rows(f"2021-06-0{day}", kwh)
    ],
)
register_case(
    "counter_power_agreement",
    "hours counted_wh integrated_wh ratio",
    (0.05, 400, 100, 4),
    meter=[
        {
            **make_counter_rows((timestamp_at(time), kwh, 0))[0],
            "power_in": kw,
            "power_out": 0,
        }
        for time, kwh, kw in (
            ("12:00:00", 1, 1),
            ("12:03:00", 1.4, 3),
            ("12:04:00", 0, 3),
            ("12:09:01", 1, 3),
        )
    ],
)


def run_plan(spark, data_dir, plan: str, tables: dict[str, list[dict]]):
    for alias, (table_name, schema) in TABLES.items():
        write_parquet(data_dir / f"{table_name}.parquet", schema, tables.get(alias, []))
    return PLANS[plan](spark, str(data_dir))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by plan name."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(plan: str) -> list[tuple]:
        return collect_sorted_rows(
            run_plan(spark, base_dir / plan, plan, CASES[plan].tables),
            CASES[plan].columns,
        )

    selected_plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(run_case, plan) for plan in selected_plans}


@pytest.mark.parametrize("plan", CASES)
def test_plan_returns_expected_rows(results, plan):
    assert results[plan].result() == [
        pytest.approx(row, abs=1e-6) for row in CASES[plan].expected
    ]


def test_column_profile_distinguishes_nulls_from_zeros(spark, tmp_path):
    profile_df = run_plan(
        spark,
        tmp_path,
        "reading_column_profile",
        {"meter": make_minute_rows("power_in", 0, None, 2.5)},
    )
    columns = (
        "column_name row_count null_count zero_count site_count min_value max_value"
    )
    stats_by_column = {
        name: stats for name, *stats in collect_sorted_rows(profile_df, columns)
    }
    assert (
        len(stats_by_column),
        stats_by_column["power_in"],
        stats_by_column["power_out"],
    ) == (18, [3, 1, 1, 1, 0, 2.5], [3, 3, 0, 0, None, None])
