"""Predefined pipelines: each plan takes a SparkSession and a directory of fleet tables, and returns a DataFrame.

Plans never modify the input directory. Plans that write output use a new subdirectory of the shared checkpoint
directory and return the written data; the CLI runs the same jobs against persistent locations. Plans that depend
on the current time take it as an argument, with fixed defaults for reproducibility.
"""

from datetime import date, datetime

from suntally.session import create_work_dir
from suntally.sources.fleet import Fleet
from suntally.sources.store import Store
from suntally.sources.tables import PartitionGranularity

AS_OF = datetime(2022, 11, 1, 13)
TODAY = AS_OF.date()
LAST_MONTH = date(2022, 10, 1)
REPORTING_START = date(2021, 1, 1)


def create_scratch_store(
    fleet: Fleet, *feeds: str, split: PartitionGranularity = "month"
) -> Store:
    """Create a scratch store seeded with the fleet's readings for the given feeds."""
    store = Store(fleet.spark, create_work_dir(fleet.spark, "store"), split)
    for feed in feeds:
        store.readings(feed).append(fleet.readings(feed))
    return store
