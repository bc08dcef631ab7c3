"""Schema definitions for the fleet's input tables.

Timestamps are in the site's local time, without a time zone. Energy is stored as exact decimals. The meter
reports power in kW, the inverter in W.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

PHASES = (1, 2, 3)
READING_KEY = ("site_id", "sample")
SITE_DAY = ["site_id", "day"]


@dataclass(frozen=True)
class Layout:
    """A table schema: column names and SQL types, key columns, and an optional column that determines a row's date."""

    columns: Mapping[str, str]
    key: tuple[str, ...]
    dated_by: str | None = None

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select each declared column and cast it to its declared type."""
        return [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]

    def only(self, *names: str) -> Layout:
        """Return a copy of the layout with only the key columns and the given columns."""
        return replace(
            self, columns={name: self.columns[name] for name in (*self.key, *names)}
        )

    def adding(self, **columns: str) -> Layout:
        return replace(self, columns={**self.columns, **columns})


METER_COUNTERS = ("kwh_in_1", "kwh_in_2", "kwh_out_1", "kwh_out_2")

METER_VALUES = {
    **dict.fromkeys(METER_COUNTERS, "decimal(9,3)"),
    "power_in": "decimal(5,3)",
    "power_out": "decimal(5,3)",
    **{f"current_l{phase}": "smallint" for phase in PHASES},
    **{f"power_in_l{phase}": "decimal(5,3)" for phase in PHASES},
    **{f"power_out_l{phase}": "decimal(5,3)" for phase in PHASES},
    **{f"voltage_l{phase}": "decimal(6,3)" for phase in PHASES},
}

INVERTER_VALUES = {
    "current_dc_1": "decimal(4,1)",
    "current_dc_2": "decimal(4,1)",
    "voltage_dc_1": "decimal(4,1)",
    "voltage_dc_2": "decimal(4,1)",
    "power_dc_1": "smallint",
    "power_dc_2": "smallint",
    **{f"current_ac_{phase}": "decimal(4,1)" for phase in PHASES},
    **{f"voltage_ac_{phase}": "decimal(4,1)" for phase in PHASES},
    "power_ac": "smallint",
    "yield_today": "decimal(4,1)",
    "yield_total": "decimal(6,1)",
    **{f"net_frequency_{phase}": "decimal(4,2)" for phase in PHASES},
    "temperature": "decimal(4,2)",
}

METER = Layout(
    {"site_id": "bigint", "sample": "timestamp_ntz", **METER_VALUES},
    READING_KEY,
    "sample",
)

INVERTER = Layout(
    {"site_id": "bigint", "sample": "timestamp_ntz", **INVERTER_VALUES},
    READING_KEY,
    "sample",
)

FEEDS = {"meter": METER, "inverter": INVERTER}

SITES = Layout(
    {
        "site_id": "bigint",
        "capacity_kwp": "decimal(7,3)",
        "grid_area": "string",
        "contract_start": "date",
        "panels": "array<struct<panel_count:int,panel_wp:int>>",
    },
    ("site_id",),
)

FRAMES = Layout(
    {
        "frame_id": "bigint",
        "site_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "binary",
    },
    ("frame_id",),
    "received_at",
)

LINES = Layout(
    {
        "site_id": "bigint",
        "capture_id": "bigint",
        "line_no": "bigint",
        "line": "string",
    },
    ("site_id", "capture_id", "line_no"),
)

ARRIVALS = Layout(
    {
        "arrival_id": "bigint",
        "site_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "sample": "timestamp_ntz",
        **METER_VALUES,
    },
    ("arrival_id",),
    "arrived_at",
)

DUMPS = Layout(
    {"line_id": "bigint", "site_id": "bigint", "line": "string"}, ("line_id",)
)

LOCATIONS = Layout(
    {"site_id": "bigint", "latitude": "double", "longitude": "double"}, ("site_id",)
)

TEMPERATURES = Layout(
    {
        "station_id": "bigint",
        "day": "date",
        "grid_area": "string",
        "mean_celsius": "double",
    },
    ("station_id", "day"),
)

# Tables that contain household data, keyed by table name.
HOUSEHOLD_TABLES = {
    "meter_readings": METER,
    "inverter_readings": INVERTER,
    "inverter_frames": FRAMES,
    "meter_lines": LINES,
    "meter_arrivals": ARRIVALS,
    "inverter_dumps": DUMPS,
    "site_locations": LOCATIONS,
}
