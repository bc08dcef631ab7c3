"""Copy readings from relational databases into stored tables, leaving existing rows unchanged."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from suntally.jobs.history import FINGERPRINT_COLUMNS
from suntally.schemas import FEEDS, READING_KEY, SITE_DAY
from suntally.session import materialize, create_work_dir
from suntally.sources.database import (
    JdbcTable,
    group_by_connection,
    count_rows,
    read_database,
    read_households,
)
from suntally.sources.store import Store
from suntally.sources.tables import InsertResult, Table

# Maximum number of databases read per Spark job, and of concurrent size queries.
DATABASES_PER_JOB = 64
PLANNING_THREADS = 8
# Maximum number of household tables in one database that can share a query. Each group counts as one database.
TABLES_PER_QUERY = 64


class IncompleteCopyError(RuntimeError):
    """Raised when a copy is missing rows from its source."""


def copy_database(database: JdbcTable | Sequence[JdbcTable], target: Table) -> None:
    """Insert a database table's missing rows and verify completeness. The source must not change during the copy.

    For a table sharded across several databases, pass all shards. Keys must not overlap between shards.
    """
    shards = [database] if isinstance(database, JdbcTable) else database
    if not shards:
        raise ValueError("there is no database to copy from")
    with ThreadPoolExecutor(PLANNING_THREADS) as pool:
        shard_dfs = pool.map(
            lambda shard: read_database(target.spark, shard, target.layout), shards
        )
        source_df = materialize(reduce(DataFrame.union, shard_dfs))
        read_count = source_df.count()
        expected_count = sum(
            pool.map(lambda shard: count_rows(target.spark, shard), shards)
        )
    if read_count != expected_count:
        raise IncompleteCopyError(
            f"read {read_count} rows, but {shards[0].table} has {expected_count}"
        )
    _insert_and_verify(source_df, target)


def merge_households(
    tables_by_feed: Mapping[str, Sequence[JdbcTable]], store: Store
) -> DataFrame:
    """Insert missing rows from each feed's household tables, and summarize the store by feed, site and date.

    Each database is read once into a shared staging directory, and each target table is written once.
    """
    report_dfs = []
    for feed, layout in FEEDS.items():
        target, sources = store.readings(feed), tables_by_feed.get(feed, ())
        if len({source.site_id for source in sources}) < len(sources):
            raise ValueError(f"two {feed} tables are configured for one site")
        staging_dir = create_work_dir(store.spark, "households")
        groups = group_by_connection(sources, TABLES_PER_QUERY)
        with ThreadPoolExecutor(PLANNING_THREADS) as pool:
            for start in range(0, len(groups), DATABASES_PER_JOB):
                batch = groups[start : start + DATABASES_PER_JOB]
                futures = [
                    pool.submit(read_households, store.spark, group, layout)
                    for group in batch
                ]
                reduce(
                    DataFrame.union, (future.result() for future in futures)
                ).write.mode("append").parquet(staging_dir)

        insert_result = _insert_and_verify(
            store.spark.read.schema(layout.ddl).parquet(staging_dir), target
        )
        key_exprs = (f"'{feed}' AS feed", *SITE_DAY, "sample")
        report_dfs.append(
            target.read().selectExpr(
                *key_exprs, f"{FINGERPRINT_COLUMNS[feed]} AS counter", "false AS added"
            )
        )
        report_dfs.append(insert_result.added().selectExpr(*key_exprs, "NULL", "true"))
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("feed", *SITE_DAY)
        .agg(
            count_if(~col("added")).alias("row_count"),
            count_if("added").alias("added_count"),
            F.min("sample").alias("first_sample"),
            F.max("sample").alias("last_sample"),
            F.sum("counter").cast("decimal(28,3)").alias("counter_sum"),
        )
    )


def _insert_and_verify(source_df: DataFrame, target: Table) -> InsertResult:
    days = target.days_of(source_df)
    insert_result = target.insert_absent(source_df, days)
    if missing_count := source_df.join(
        target.read(days), list(READING_KEY), "left_anti"
    ).count():
        raise IncompleteCopyError(
            f"{target.location} lacks {missing_count} of the copied rows"
        )
    return insert_result
