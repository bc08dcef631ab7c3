"""Per-date version metadata that lets jobs track changes without listing a table's files."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from suntally.sources import folders


@dataclass(frozen=True)
class DateVersionFile:
    """A JSON file mapping dates to versions, fully overwritten on each write. One entry per date keeps it small."""

    spark: SparkSession
    location: str

    def read(self) -> dict[date, int]:
        versions = json.loads(folders.read_text(self.spark, self.location) or "{}")
        return {date.fromisoformat(day): version for day, version in versions.items()}

    def write(self, versions: Mapping[date, int]) -> None:
        folders.write_text_atomic(
            self.spark,
            self.location,
            json.dumps({str(day): versions[day] for day in sorted(versions)}),
        )
