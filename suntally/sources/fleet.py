"""The fleet's input tables, read with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from suntally import schemas
from suntally.schemas import Layout
from suntally.sources import folders
from suntally.sources.tables import Table


def read_files(
    spark: SparkSession, location: str, layout: Layout, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON or CSV (with headers) using the declared schema, without schema inference."""
    reader = (
        spark.read.schema(layout.ddl)
        .format(file_format)
        .options(header=True, mode="FAILFAST")
    )
    return reader.load(location)


@dataclass(frozen=True)
class Fleet:
    """A directory of input tables, each at ``<name>.parquet`` as a file, a directory of files or a stored table."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def readings(self, feed: str) -> DataFrame:
        """Return the ``meter`` or ``inverter`` readings, including the ``day`` column."""
        location = self.location(f"{feed}_readings")
        if not folders.exists(self.spark, location):
            raise FileNotFoundError(location)
        return Table(self.spark, location, schemas.FEEDS[feed]).read()

    @property
    def meter(self) -> DataFrame:
        return self.readings("meter")

    @property
    def inverter(self) -> DataFrame:
        return self.readings("inverter")

    @property
    def sites(self) -> DataFrame:
        return read_files(self.spark, self.location("sites"), schemas.SITES)

    @property
    def frames(self) -> DataFrame:
        return read_files(self.spark, self.location("inverter_frames"), schemas.FRAMES)

    @property
    def lines(self) -> DataFrame:
        return read_files(self.spark, self.location("meter_lines"), schemas.LINES)

    @property
    def arrivals(self) -> DataFrame:
        return read_files(self.spark, self.location("meter_arrivals"), schemas.ARRIVALS)

    @property
    def dumps(self) -> DataFrame:
        return read_files(self.spark, self.location("inverter_dumps"), schemas.DUMPS)

    @property
    def locations(self) -> DataFrame:
        return self._optional("site_locations", schemas.LOCATIONS)

    @property
    def temperatures(self) -> DataFrame:
        return self._optional("outdoor_temperatures", schemas.TEMPERATURES)

    def _optional(self, name: str, layout: Layout) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        return Table(self.spark, self.location(name), layout).read()
