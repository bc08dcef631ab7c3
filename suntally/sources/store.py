"""The fleet's data store: a single root directory for all output tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from suntally.schemas import FEEDS, Layout
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.tables import PartitionGranularity, Table

# Versions keyed by (feed, date), and the schema that jobs use to persist the versions they have processed.
Versions = dict[tuple[str, date], int | None]
VERSIONS = Layout(
    {"feed": "string", "date": "date", "version": "bigint"}, ("feed", "date")
)


def changed_versions(current: Versions, previous: Versions) -> Versions:
    """Return the ``current`` versions that differ from ``previous``. Deleted dates map to ``None``."""
    return {
        key: current.get(key)
        for key in current.keys() | previous.keys()
        if current.get(key) != previous.get(key)
    }


@dataclass(frozen=True)
class Store:
    """A directory of output tables, named as ``Fleet`` expects so that any report can run against it.

    ``split`` sets the partition granularity of new tables.
    """

    spark: SparkSession
    folder: str
    split: PartitionGranularity = "day"

    def table(self, name: str, layout: Layout) -> Table:
        return Table(self.spark, f"{self.folder}/{name}.parquet", layout, self.split)

    def live_table(self, name: str, layout: Layout) -> MergeOnReadTable:
        """Return a merge-on-read table maintained by a streaming query."""
        return MergeOnReadTable(
            self.spark, f"{self.folder}/live/{name}", layout, self.split
        )

    def quarantine(self, name: str, layout: Layout) -> Table:
        """Return the quarantine table for rejected input: ``layout`` plus a ``verdict`` column."""
        return Table(
            self.spark,
            f"{self.folder}/rejected_{name}.parquet",
            layout.adding(verdict="string"),
            "month",
        )

    def readings(self, feed: str) -> Table:
        return self.table(f"{feed}_readings", FEEDS[feed])

    def versions(self) -> Versions:
        """Return the per-date versions of both readings tables, read from one small metadata file each."""
        return {
            (feed, day): version
            for feed in FEEDS
            for day, version in self.readings(feed).versions().items()
        }

    @property
    def meter(self) -> Table:
        return self.readings("meter")

    @property
    def inverter(self) -> Table:
        return self.readings("inverter")
