"""Synthetic fleet data covering the edge cases that its column types allow.

Timestamps cluster around midnight and slot and range boundaries. Values include ties, nulls and type limits. Raw
captures are deliberately corrupted.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from suntally import schemas
from suntally.ingest.telegrams import OBIS_FIELDS
from tests.builders import AFTERNOON_REGISTERS, frame, build_telegram, write_parquet

SITE_IDS = (-7, 0, 1, 2, 3, 4, 5, 6, 2**40, 2**63 - 1)

TYPE_MAX_VALUES = {
    "decimal(9,3)": "999999.999",
    "decimal(5,3)": "99.999",
    "decimal(6,3)": "999.999",
    "decimal(4,1)": "999.9",
    "decimal(6,1)": "99999.9",
    "decimal(4,2)": "99.99",
}

# Covers year ends, local and US daylight saving transitions, two consecutive autumns, and the dataset's current date.
DATE_RANGES = (
    (date(2020, 12, 30), 5),
    (date(2021, 2, 27), 3),
    (date(2021, 3, 13), 2),
    (date(2021, 8, 25), 69),
    (date(2022, 8, 25), 70),
)
ANCHOR_HOURS = (0, 2, 2, 12, 12, 13, 24)
OFFSET_SECONDS = (
    -900,
    -300,
    -151,
    -150,
    -149,
    -120,
    -61,
    -1,
    0,
    1,
    59,
    60,
    120,
    149,
    150,
    300,
    600,
    900,
    5400,
    7200,
)

METER_LEVELS = {
    "power": (0, 0, 0.1, 0.1, 0.25, 3),
    "current": (0, 5),
    "voltage": (0, 206.999, 207, 230, 253, 253.001, 260),
}
REGISTER_BOUNDARY_VALUES = (
    0,
    999,
    1000,
    9999,
    10000,
    32767,
    32768,
    65000,
    65001,
    65529,
    65530,
    65535,
)
EDGE_CASE_CLOCKS = (
    (21, 13, 1, 0, 0, 0),
    (21, 2, 29, 0, 0, 0),
    (21, 1, 1, 24, 0, 0),
    (21, 1, 1, 0, 0, 60),
    (255, 1, 1, 0, 0, 0),
)
EDGE_CASE_TELEGRAM_VALUES = (
    *"|.|.5|1.|1.2.3|99.9994|99.9995|32767|32768|0C4F".split("|"),
    "9" * 50,
    "0" * 50 + "7",
    "1." + "0" * 60,
)
EDGE_CASE_TELEGRAM_TIMES = (
    None,
    *"|21011622153W|210230000000W|210116221560W|2110310230007S|211031023000s|2101.6221532W".split(
        "|"
    ),
)
LINE_NOISE = (
    None,
    *"|!|!abcd|!ABCDE| !ABCD|/isk|/ISK|é漢|x\n!ABCD|1-0:1.8.1(1\n)|0-0:96.1.1(4B)|\r".split(
        "|"
    ),
)
EDGE_CASE_DUMP_VALUES = (
    *"||-0|-1|0.05|-0.05|99.995|999.95|1.|.5|+1|1e1| 1|NaN|٣|32768|-32768".split("|"),
    "9" * 45,
    "1,5",
)
EDGE_CASE_DUMP_TIMES = (
    "",
    "2021-02-29 00:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01 00:00:60",
    "2021-01-01T00:00:00",
    "2021-01-01",
    "2021-01-01 00:00:00.1234567",
)


def write_edge_case_fleet(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    meter = list(_generate_meter_readings(rng))
    inverter = list(_generate_inverter_readings(rng))
    tables = {
        "sites": (schemas.SITES, _generate_sites()),
        "meter_readings": (schemas.METER, meter),
        "inverter_readings": (schemas.INVERTER, inverter),
        "inverter_frames": (
            schemas.FRAMES,
            _add_duplicates(rng, _generate_frames(rng, inverter)),
        ),
        "meter_lines": (
            schemas.LINES,
            _add_duplicates(rng, _generate_capture_lines(rng, meter)),
        ),
        "meter_arrivals": (schemas.ARRIVALS, _generate_arrivals(rng, meter)),
        "inverter_dumps": (schemas.DUMPS, _generate_dumps(rng, inverter)),
        "site_locations": (
            schemas.LOCATIONS,
            ({"site_id": site_id} for site_id in SITE_IDS[1:]),
        ),
    }
    for name, (layout, rows) in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", layout, rows)
    return str(output_dir)


def _generate_sites() -> Iterator[dict]:
    panel_group = {"panel_count": 10, "panel_wp": 400}
    sites = (
        (-7, 4, "north", "2020-02-29", [panel_group]),
        (0, 8, "north", "2021-10-01", [panel_group, panel_group]),
        (1, "4.04", "north", None, [panel_group]),
        (2, "3.96", "north", "2023-01-01", [panel_group]),
        (3, 0, "North", "2020-12-31", []),
        (4, None, "unknown", "2021-01-01", [panel_group, None]),
        (5, 5, None, "2019-10-31", [{"panel_count": None, "panel_wp": 400}]),
        (6, "-2.5", "all", None, None),
        (
            2**40,
            "0.001",
            "",
            None,
            [{"panel_count": 2**31 - 1, "panel_wp": 2**31 - 1}] * 3,
        ),
        (99, "9999.999", "north", None, None),
    )
    return (dict(zip(schemas.SITES.names, site)) for site in sites)


def _generate_timestamps(rng: Random, microseconds: tuple[int, ...]) -> list[datetime]:
    timestamps = set()
    for start_date, num_days in DATE_RANGES:
        for day in (
            start_date + timedelta(n) for n in range(num_days) if rng.random() < 0.95
        ):
            for _ in range(
                rng.choice((2, 4, 6, 25)) if day < date(2022, 10, 31) else 60
            ):
                offset = timedelta(
                    0, rng.choice(OFFSET_SECONDS), rng.choice(microseconds)
                )
                anchor = datetime(day.year, day.month, day.day) + timedelta(
                    hours=rng.choice(ANCHOR_HOURS)
                )
                timestamps.add(anchor + offset)
    return sorted(timestamps)


def _inject_edge_values(
    rng: Random, values: dict, column_types: dict[str, str]
) -> dict:
    def maybe_replace_value(name: str) -> object:
        draw = rng.random()
        max_value = TYPE_MAX_VALUES.get(column_types[name])
        if draw < 0.01:
            return rng.choice(
                (0, max_value, f"-{max_value}") if max_value else (0, 32767, -32768)
            )
        return None if draw < 0.06 else values[name]

    return {name: maybe_replace_value(name) for name in column_types}


def _generate_counter_values(
    rng: Random, increments: tuple[float, ...]
) -> Iterator[float]:
    value = 500.0
    while True:
        value += rng.choice(increments)
        if rng.random() < 0.01:
            value = rng.choice((0, value / 2, max(0, value - 1), value + 50))
        yield value


def _generate_meter_values(rng: Random, counters: dict[str, float]) -> dict:
    gauge_columns = (name for name in schemas.METER_VALUES if name not in counters)
    gauges = {
        name: rng.choice(METER_LEVELS[name.split("_")[0]]) for name in gauge_columns
    }
    return _inject_edge_values(rng, counters | gauges, schemas.METER_VALUES)


def _generate_meter_readings(rng: Random) -> Iterator[dict]:
    for site_id in SITE_IDS[1:]:
        counters = {
            name: _generate_counter_values(rng, (0, 0.001, 0.1, 0.11, 0.7))
            for name in schemas.METER_COUNTERS
        }
        for sample in _generate_timestamps(
            rng, (0, 0, 1, 999_999) if site_id == 2 else (0,)
        ):
            values = _generate_meter_values(
                rng, {name: next(counter) for name, counter in counters.items()}
            )
            yield {
                "site_id": site_id,
                "sample": sample,
                **values,
                **({"kwh_out_2": None} if site_id == 4 else {}),
            }


def _generate_inverter_readings(rng: Random) -> Iterator[dict]:
    for site_id in (site_id for site_id in SITE_IDS if site_id != 4):
        lifetime_yields = _generate_counter_values(
            rng, (0, 0.1, 0.2, 0.7) if site_id != 3 else (-0.1, -0.1, 0, 0.1, 9)
        )
        for sample in _generate_timestamps(rng, (0, 0, 1, 999_999)):
            dc_power = [
                rng.choice((0, 249, 250, 500, 3000)),
                rng.choice((0, 250, 1200)) * (site_id != 5),
            ]
            values = {
                name: rng.choice((0, 0.5, 50, 71.3)) for name in schemas.INVERTER_VALUES
            }
            values |= {
                "power_dc_1": dc_power[0],
                "power_dc_2": dc_power[1],
                "yield_total": next(lifetime_yields),
            }
            values["power_ac"] = max(0, sum(dc_power) - rng.choice((5, 20, 100, 400)))
            yield {
                "site_id": site_id,
                "sample": sample,
                **_inject_edge_values(rng, values, schemas.INVERTER_VALUES),
            }


def _sample_nearby_key(rng: Random, readings: list[dict]) -> tuple[int, datetime]:
    reading = rng.choice(readings)
    offset_seconds = rng.choice((0, 0, 1, -120, 300, -86400, 3 * 86400))
    return reading["site_id"], reading["sample"] + timedelta(seconds=offset_seconds)


def _generate_frames(rng: Random, inverter: list[dict]) -> Iterator[dict]:
    frame_ids = iter(rng.sample(range(-1000, 100_000), 3000))
    for _ in range(60):
        site_id, received_at = _sample_nearby_key(rng, inverter)
        for _ in range(rng.choice((1, 5, 40))):
            registers = {63: rng.choice((0, 1, 1, 1, 1, 1, 1, 2, 3, 4))}
            if rng.random() < 0.4:
                registers[rng.choice(list(AFTERNOON_REGISTERS))] = rng.choice(
                    REGISTER_BOUNDARY_VALUES
                )
            device_time = received_at + timedelta(seconds=rng.choice((0, 0, 3, -40)))
            clock = (device_time.year - 2000, *device_time.timetuple()[1:6])
            if rng.random() < 0.05:
                clock = rng.choice(EDGE_CASE_CLOCKS)
            lifetime_yield = rng.choice(
                (5, 5, 5, 5, 5, 999_999, 1_000_000, 40_000_000, 40_000_001, 2**32 - 1)
            )
            valid_frame = frame(registers, clock, lifetime_yield)
            corrupt_frames = (
                None,
                b"",
                valid_frame[:-1],
                valid_frame + b"\0",
                b"\0" + valid_frame[1:],
                valid_frame[:70] + b"\1" + valid_frame[71:],
            )
            payload = rng.choice(corrupt_frames) if rng.random() < 0.1 else valid_frame
            yield {
                "frame_id": next(frame_ids),
                "site_id": site_id,
                "received_at": received_at,
                "payload": payload,
            }
            received_at += timedelta(
                seconds=rng.choice((0, 0.5, 10, 60, 600, 900, 900.000001))
            )


def _generate_capture_lines(rng: Random, meter: list[dict]) -> Iterator[dict]:
    for capture_id in range(120):
        site_id, timestamp = _sample_nearby_key(rng, meter)
        lines = []
        for _ in range(rng.choice((1, 2, 8))):
            timestamp += timedelta(seconds=rng.choice((0, 10)))
            device_time = rng.choice(
                (f"{timestamp:%y%m%d%H%M%S}",) * 9 + ("211031023000",)
            ) + rng.choice("SW")
            obis_codes = rng.sample(
                [*list(OBIS_FIELDS)[1:], "1.8.1", "01.8.1", "24.2.1"], 6
            )
            values = (
                rng.choice(EDGE_CASE_TELEGRAM_VALUES) if rng.random() < 0.1 else "012"
                for _ in obis_codes
            )
            data_lines = (
                f"1-0:{code}({value}*kW)" for code, value in zip(obis_codes, values)
            )
            lines += build_telegram(
                (
                    rng.choice(EDGE_CASE_TELEGRAM_TIMES)
                    if rng.random() < 0.15
                    else device_time
                ),
                *data_lines,
            )
        line_no = rng.choice((-20, 0, 8185))
        line_ending = rng.choice(("", "\r"))
        for line in lines:
            line_no += rng.choice((1, 1, 1, 1, 1, 1, 2, 9000))
            line = rng.choice(LINE_NOISE) if rng.random() < 0.04 else line
            yield {
                "site_id": site_id,
                "capture_id": capture_id,
                "line_no": line_no,
                "line": line and line + line_ending,
            }


def _generate_arrivals(rng: Random, meter: list[dict]) -> Iterator[dict]:
    delivered: list[dict] = []
    for arrival_id in rng.sample(range(-70_000, 300_000), 900):
        site_id, sample = _sample_nearby_key(rng, meter)
        counters = dict.fromkeys(schemas.METER_COUNTERS, rng.choice((400, 700)))
        row = {
            "site_id": site_id,
            "sample": sample,
            **_generate_meter_values(rng, counters),
        }
        if delivered and rng.random() < 0.3:
            row = {
                **rng.choice(delivered),
                **rng.choice(({}, {}, {"power_in": None}, {"current_l3": 9})),
            }
        delivered.append(row)
        arrived_at = row["sample"] + timedelta(
            seconds=rng.choice((-5, 0, 3600, 3600.000001, 7200, 900_000))
        )
        sample = None if rng.random() < 0.05 else row["sample"]
        yield {
            **row,
            "arrival_id": arrival_id,
            "arrived_at": arrived_at,
            "sample": sample,
        }


def _generate_dumps(rng: Random, inverter: list[dict]) -> Iterator[dict]:
    for line_id in rng.sample(range(10_000), 500):
        site_id, sample = _sample_nearby_key(rng, inverter[::40])
        fields = [
            rng.choice(EDGE_CASE_DUMP_TIMES) if rng.random() < 0.1 else str(sample)
        ]
        for _ in schemas.INVERTER_VALUES:
            fields.append(
                rng.choice(EDGE_CASE_DUMP_VALUES)
                if rng.random() < 0.04
                else str(line_id % 90)
            )
        line = ",".join(fields) + rng.choice(("", "", "", "\r", "\r", "\r\r", "\n"))
        malformed_lines = (None, "", "\r", "sample,power_ac", "\ufeff" + line, "x")
        yield {
            "line_id": line_id,
            "site_id": site_id,
            "line": rng.choice(malformed_lines) if rng.random() < 0.1 else line,
        }


def _add_duplicates(rng: Random, rows: Iterator[dict]) -> Iterator[dict]:
    return (row for row in rows for _ in range(rng.choice((1, 1, 1, 1, 2, 3))))
