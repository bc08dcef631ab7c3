"""Parallel JDBC ingestion of readings from relational databases."""

from __future__ import annotations

import configparser
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr

from suntally.schemas import FEEDS, Layout

# The start of a primary key range: a site ID and a date (at midnight). None means unbounded.
PartitionBoundary = tuple[int, date] | None


@dataclass(frozen=True)
class JdbcTable:
    """A table keyed by ``(site_id, sample)``. ``properties`` are JDBC options such as ``user``.

    Per-household tables have no ``site_id`` column; set the ``site_id`` field instead.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_query: int = 1_000_000
    site_id: int | None = None

    @classmethod
    def from_config(cls, path: str, section: str = "database") -> JdbcTable:
        """Load the fields from an INI file section. Any other keys are treated as JDBC options."""
        return cls.from_settings(_read_config_sections(path)[section])

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> JdbcTable:
        options = dict(settings)
        int_fields = {
            key: int(options.pop(key))
            for key in ("connections", "rows_per_query", "site_id")
            if key in options
        }
        return cls(options.pop("url"), options.pop("table"), options, **int_fields)

    @property
    def readings(self) -> str:
        """A SQL table expression that always includes a ``site_id`` column."""
        if self.site_id is None:
            return self.table
        return f"(SELECT CAST({self.site_id} AS BIGINT) AS site_id, own.* FROM {self.table} own) household"


def load_household_tables(path: str) -> dict[str, list[JdbcTable]]:
    """Load each feed's table definitions from an INI file with one section per household.

    Each section requires ``site_id``, ``url`` and at least one of ``meter_table`` and ``inverter_table``. Other
    keys are handled as in ``JdbcTable.from_config``. Shared settings can go under ``[DEFAULT]``.
    """
    tables_by_feed = {feed: [] for feed in FEEDS}
    for section, settings in _read_config_sections(path).items():
        table_names = {feed: settings.pop(f"{feed}_table", None) for feed in FEEDS}
        if "site_id" not in settings or not any(table_names.values()):
            raise ValueError(
                f"[{section}] in {path} needs a site_id and a meter_table or an inverter_table"
            )
        for feed, table_name in table_names.items():
            if table_name:
                tables_by_feed[feed].append(
                    JdbcTable.from_settings({**settings, "table": table_name})
                )
    return tables_by_feed


def read_database(spark: SparkSession, source: JdbcTable, layout: Layout) -> DataFrame:
    """Read a table with its declared schema, partitioned by key range, using at most ``connections`` connections.

    ``sample`` is fetched as a string because JDBC would apply the JVM's time zone and DST transitions to it. The
    hour is fetched separately because an embedded database applies that time zone even when casting to a string.
    """
    predicates = [
        _build_key_range_predicate(start, end)
        for start, end in pairwise(
            [None, *_compute_partition_boundaries(spark, source), None]
        )
    ]
    df = _create_jdbc_reader(spark, source).jdbc(
        source.url,
        f"({_build_select_query(source, layout)}) readings",
        predicates=predicates,
    )
    return _cast_to_layout(df.coalesce(source.connections), layout)


def group_by_connection(
    households: Iterable[JdbcTable], batch_size: int
) -> list[list[JdbcTable]]:
    """Group tables by JDBC URL and options into batches of at most ``batch_size``."""
    groups = defaultdict(list)
    for household in households:
        groups[household.url, frozenset(household.properties.items())].append(household)
    return [
        tables[i : i + batch_size]
        for tables in groups.values()
        for i in range(0, len(tables), batch_size)
    ]


def read_households(
    spark: SparkSession, households: Sequence[JdbcTable], layout: Layout
) -> DataFrame:
    """Read a ``group_by_connection`` batch, whose tables must have the declared types and belong to distinct sites.

    Query planning dominates the cost of reading a small table, so tables are combined into a single query of up
    to ``rows_per_query`` rows. The remaining tables are read with ``read_database``.
    """
    small_tables = (
        _select_small_tables(spark, households) if len(households) > 1 else []
    )
    dfs = [
        read_database(spark, household, layout)
        for household in households
        if household not in small_tables
    ]
    if small_tables:
        union_df = _union_all(
            spark,
            small_tables[0],
            (_build_select_query(household, layout) for household in small_tables),
        )
        dfs.append(_cast_to_layout(union_df, layout))
    return reduce(DataFrame.union, dfs)


def count_rows(spark: SparkSession, source: JdbcTable) -> int:
    return _query_aggregates(spark, source, "COUNT(*) AS row_count")[0]


def _read_config_sections(path: str) -> dict[str, dict[str, str]]:
    parser = configparser.ConfigParser(interpolation=None)
    parser.optionxform = str
    with open(path, encoding="utf-8") as file:
        parser.read_file(file)
    return {section: dict(parser[section]) for section in parser.sections()}


def _build_select_query(source: JdbcTable, layout: Layout) -> str:
    site_id_expr = (
        "site_id"
        if source.site_id is None
        else f"CAST({source.site_id} AS BIGINT) AS site_id"
    )
    columns = ", ".join(
        site_id_expr if name == "site_id" else name for name in layout.names
    )
    time_parts = (
        "CAST(sample AS VARCHAR(32)) AS sample_text, {fn HOUR(sample)} AS sample_hour"
    )
    return f"SELECT {columns}, {time_parts} FROM {source.table}"


def _cast_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    sample = expr(
        "overlay(sample_text PLACING printf('%02d', int(sample_hour)) FROM 12)"
    )
    return df.withColumn("sample", sample).selectExpr(*layout.casts)


def _union_all(
    spark: SparkSession, source: JdbcTable, queries: Iterable[str]
) -> DataFrame:
    return _create_jdbc_reader(spark, source).jdbc(
        source.url, f"({' UNION ALL '.join(queries)}) united"
    )


def _select_small_tables(
    spark: SparkSession, households: Sequence[JdbcTable]
) -> list[JdbcTable]:
    """Return the smallest tables whose cumulative row count fits within the lowest ``rows_per_query``."""
    queries = [
        f"SELECT COUNT(*) AS row_count, {i} AS place FROM {source.table}"
        for i, source in enumerate(households)
    ]
    row_counts = sorted(_union_all(spark, households[0], queries).collect())
    max_rows = min(household.rows_per_query for household in households)
    running_totals = accumulate(row_count for row_count, _ in row_counts)
    return [
        households[int(i)]
        for (_, i), total in zip(row_counts, running_totals, strict=True)
        if total <= max_rows
    ]


def _compute_partition_boundaries(
    spark: SparkSession, source: JdbcTable
) -> list[PartitionBoundary]:
    """Compute boundaries for partitions averaging ``rows_per_query`` rows, splitting large sites if needed.

    Each (site, date) is sampled as a boundary with probability proportional to its row count, avoiding a global sort.
    """
    min_site_id = max_site_id = source.site_id
    if source.site_id is None:
        min_site_id, max_site_id = _query_aggregates(
            spark, source, "MIN(site_id) AS lowest, MAX(site_id) AS highest"
        )
    if min_site_id is None:
        return []
    daily_counts_query = (
        "(SELECT site_id, CAST(sample AS DATE) AS sample_date, COUNT(*) AS row_count"
        f" FROM {source.readings} GROUP BY site_id, CAST(sample AS DATE)) site_days"
    )
    boundaries_df = (
        _create_jdbc_reader(spark, source)
        .jdbc(
            source.url,
            daily_counts_query,
            "site_id",
            min_site_id,
            max_site_id,
            source.connections,
        )
        .filter(
            f"pmod(xxhash64(site_id, sample_date), {source.rows_per_query}) < row_count"
        )
    )
    return sorted((site_id, day) for site_id, day, _ in boundaries_df.collect())


def _build_key_range_predicate(start: PartitionBoundary, end: PartitionBoundary) -> str:
    """Build a predicate for the range ``[start, end)`` that can use the primary key index."""
    conditions = ["1 = 1"]
    if start:
        site_id, day = start
        conditions.append(
            f"site_id >= {site_id} AND (site_id > {site_id} OR sample >= '{day} 00:00:00')"
        )
    if end:
        site_id, day = end
        conditions.append(
            f"site_id <= {site_id} AND (site_id < {site_id} OR sample < '{day} 00:00:00')"
        )
    return " AND ".join(conditions)


def _query_aggregates(spark: SparkSession, source: JdbcTable, aggregates: str) -> tuple:
    query = f"(SELECT {aggregates} FROM {source.table}) totals"
    return _create_jdbc_reader(spark, source).jdbc(source.url, query).first()


def _create_jdbc_reader(spark: SparkSession, source: JdbcTable) -> DataFrameReader:
    return spark.read.options(**{"fetchsize": 10_000, **source.properties})
