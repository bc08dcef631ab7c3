"""Erase the rows of unregistered households, keeping an audit trail of what was deleted.

A run writes its initial row counts to the audit table, rewrites only the affected partitions, and then records the
final counts. Until then the run is incomplete. After an interruption, the next run resumes from the stored counts,
so the audit still includes the rows that were already deleted.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    expr,
    lit,
    zeroifnull,
)

from suntally.schemas import Layout
from suntally.session import materialize
from suntally.sources import folders
from suntally.sources.tables import PARTITION_EXPRESSIONS, Table

AUDIT = Layout(
    {
        "run": "bigint",
        "table_name": "string",
        "site_id": "bigint",
        "registered": "boolean",
        "rows_before": "bigint",
        "rows_after": "bigint",
    },
    ("run", "table_name", "site_id"),
)
TABLE_SITE_KEY = ["table_name", "site_id"]


class IncompleteErasureError(RuntimeError):
    """Raised when erased rows remain in temporary files left by a killed job."""


def erase_unregistered(
    sites: DataFrame, tables: Mapping[str, Table], audit_table: Table
) -> DataFrame:
    """Delete from ``tables`` every row whose ``site_id`` is null or not in ``sites``, and return this run's audit.

    All other rows are preserved, including duplicates, and the files that contained erased rows are replaced. Temporary
    files left by other jobs are scanned but not deleted, since this run does not own them. If they contain erased
    rows, the run remains incomplete and raises ``IncompleteErasureError`` listing their directories.
    """
    for table in (*tables.values(), audit_table):
        table.recover()
    registered_sites = materialize(
        sites.select("site_id").distinct().withColumn("registered", lit(True))
    )
    partition_counts = materialize(
        _with_registered_flag(_count_partition_rows(tables), registered_sites)
    )
    run_id = _resolve_run_id(audit_table)

    saved_counts = (
        audit_table.read()
        .filter(col("run") == run_id)
        .select(*TABLE_SITE_KEY, "rows_before")
    )
    current_counts = (
        partition_counts.groupBy(*TABLE_SITE_KEY)
        .agg(F.sum("rows"))
        .toDF(*saved_counts.columns)
    )
    counts_before = materialize(
        saved_counts.union(current_counts)
        .groupBy(*TABLE_SITE_KEY)
        .agg(F.max("rows_before").alias("rows_before"))
    )
    _write_audit(
        audit_table,
        run_id,
        _with_registered_flag(counts_before, registered_sites).withColumn(
            "rows_after", lit(None)
        ),
    )

    # Safe to collect: at most one row per table and partition, and partitions are bounded by the number of dates.
    retention_flags = bool_or("registered").alias("keeps_some"), bool_and(
        "registered"
    ).alias("keeps_all")
    affected = (
        partition_counts.groupBy("table_name", "start")
        .agg(*retention_flags)
        .filter("NOT keeps_all")
        .collect()
    )
    for name, table in tables.items():
        _erase_from_partitions(
            table,
            registered_sites,
            {row.start: row.keeps_some for row in affected if row.table_name == name},
        )
    if leftover_dirs := [
        path
        for table in tables.values()
        for path in _find_leftovers_with_erased_rows(table, registered_sites)
    ]:
        raise IncompleteErasureError(
            f"delete these folders of stopped jobs, then erase again: {', '.join(leftover_dirs)}"
        )

    grouped = counts_before.unionByName(
        _count_partition_rows(tables), allowMissingColumns=True
    ).groupBy(*TABLE_SITE_KEY)
    totals = grouped.agg(
        F.sum("rows_before").alias("rows_before"),
        zeroifnull(F.sum("rows")).alias("rows_after"),
    )
    _write_audit(audit_table, run_id, _with_registered_flag(totals, registered_sites))
    return audit_table.read().filter(col("run") == run_id).drop("run")


def _count_partition_rows(tables: Mapping[str, Table]) -> DataFrame:
    """Count rows per table, site and partition. Partitions are identified by their start date."""

    def count_table_rows(name: str, table: Table) -> DataFrame:
        partition_sql = (
            PARTITION_EXPRESSIONS.get(table.split, "day")
            if table.layout.dated_by
            else "date(NULL)"
        )
        df = table.read().select(
            lit(name).alias("table_name"), "site_id", expr(partition_sql).alias("start")
        )
        return df.groupBy(*df.columns).agg(count("*").alias("rows"))

    return reduce(
        DataFrame.union,
        (count_table_rows(name, table) for name, table in tables.items()),
    )


def _with_registered_flag(df: DataFrame, registered_sites: DataFrame) -> DataFrame:
    return df.join(registered_sites, "site_id", "left").fillna(False, "registered")


def _resolve_run_id(audit_table: Table) -> int:
    """Return the ID of the interrupted run if there is one, otherwise a new ID."""
    last_completed = (
        audit_table.read().filter("rows_after IS NOT NULL").orderBy(desc("run")).first()
    )
    return last_completed.run + 1 if last_completed else 1


def _write_audit(audit_table: Table, run_id: int, counts: DataFrame) -> None:
    entries = counts.withColumn("run", lit(run_id)).selectExpr(*AUDIT.casts)
    audit_table.rewrite(
        lambda existing: existing.filter(col("run") != run_id).union(entries)
    )


def _erase_from_partitions(
    table: Table, registered_sites: DataFrame, retains_rows: Mapping[date | None, bool]
) -> None:
    """Rewrite partitions without unregistered sites. ``retains_rows`` maps each one to whether any rows remain."""
    to_filter, to_truncate = (
        [start for start, retains in retains_rows.items() if retains == flag]
        for flag in (True, False)
    )
    date_col = table.layout.dated_by
    if to_filter:
        table.rewrite(
            lambda df: df.join(registered_sites, "site_id", "left_semi"),
            to_filter if date_col else None,
        )
    if to_truncate:
        table.rewrite_as_empty(to_truncate if date_col else None)


def _find_leftovers_with_erased_rows(
    table: Table, registered_sites: DataFrame
) -> list[str]:
    """Return the table's hidden directories that contain readable rows from unregistered sites."""

    def has_unregistered_rows(path: str) -> bool:
        if not (
            files := [
                file
                for file in folders.list_files_recursive(table.spark, path)
                if file.endswith(".parquet")
            ]
        ):
            return False
        df = (
            table.spark.read.schema("site_id bigint")
            .option("ignoreCorruptFiles", True)
            .parquet(*files)
        )
        return not df.join(registered_sites, "site_id", "left_anti").isEmpty()

    hidden_names = (
        name
        for name in folders.list_dir(table.spark, table.location)
        if name[0] in "_."
    )
    return list(
        filter(
            has_unregistered_rows, (f"{table.location}/{name}" for name in hidden_names)
        )
    )
