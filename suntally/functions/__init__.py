"""Column expressions shared by the jobs: wall-clock time, calendar periods, exact arithmetic and binary data."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value
