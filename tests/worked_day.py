"""Synthetic test data for one site on one summer day, small enough to verify every report by hand."""

from datetime import datetime

from tests.builders import make_records

EVENING = datetime(2021, 6, 7, 23)

METER_ROWS = make_records(
    "sample kwh_in_1 kwh_in_2 kwh_out_1 kwh_out_2 power_in power_out",
    ("2021-06-06 23:59:00", 100.0, 200.0, 10, 20.0, 0.3, 0.0),
    ("2021-06-07 06:00:00", 101.0, 200.0, 10, 20.0, 0.4, 0.0),
    ("2021-06-07 11:58:00", 101.5, 200.5, 10, 26.0, 0.0, 4.0),
    ("2021-06-07 12:00:00", 101.5, 200.5, 10, 26.1, 0.0, 4.1),
    ("2021-06-07 14:00:00", 101.5, 200.5, 10, 32.0, 0.0, 3.0),
    ("2021-06-07 22:00:00", 101.5, 202.5, 10, 40.0, 0.5, 0.0),
)

INVERTER_ROWS = make_records(
    "sample yield_today yield_total power_ac",
    ("2021-06-07 06:00:10", 36.0, 3000.0, 0),
    ("2021-06-07 11:58:10", 10.0, 3010.0, 5000),
    ("2021-06-07 12:00:10", 10.2, 3010.2, 5100),
    ("2021-06-07 20:01:10", 30.0, 3030.0, 50),
)

SITE_ROWS = [{"capacity_kwp": 9.495, "grid_area": "north"}]
