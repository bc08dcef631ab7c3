"""Job that maintains the settlement table for solar energy shared between neighbours."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from suntally.analytics.sharing import SETTLEMENT, settle_sharing
from suntally.energy.slots import compute_quarter_hour_energy
from suntally.operators.ranges import TimeRange, expand_dates, filter_by_time_range
from suntally.sources.store import Store
from suntally.sources.tables import Table


def write_settlement(
    meter: DataFrame,
    sites: DataFrame,
    store: Store,
    start_date: date = date.min,
    end_date: date = date.max,
) -> Table:
    """Recompute the quarter-hour settlement for an inclusive date range and return the table. Other dates are kept."""
    table = store.table("sharing_settlement", SETTLEMENT)
    if table.split == "month" and (
        start_date.day > 1
        or end_date.day < monthrange(end_date.year, end_date.month)[1]
    ):
        raise ValueError(
            "a settlement that is stored by month is settled in whole months"
        )
    # Pad the range because quarter-hour energy is interpolated between readings that may fall on adjacent dates.
    padded_dates = expand_dates([start_date, end_date], 1, 1)
    quarter_hours = compute_quarter_hour_energy(
        filter_by_time_range(
            meter, TimeRange.dates(min(padded_dates), max(padded_dates))
        )
    )
    table.overwrite(
        settle_sharing(
            quarter_hours.filter(
                to_date("quarter_start").between(str(start_date), str(end_date))
            ),
            sites,
        )
    )
    return table
