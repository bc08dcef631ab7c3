"""File exports for downstream systems: readings as CSV, and outboxes of upload requests.

Each export is written to its own subdirectory, named after its time range or run, which a rerun overwrites. The
base directory and the other exports in it are never deleted.
"""

from pyspark.sql import DataFrame, SparkSession

from suntally.operators.ranges import TimeRange, filter_by_time_range
from suntally.schemas import Layout

CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def export_csv(
    readings_df: DataFrame, layout: Layout, time_range: TimeRange, base_dir: str
) -> str:
    """Write the readings in ``time_range`` as date-partitioned CSV with headers and return the export directory."""
    export_dir = f"{base_dir}/{time_range.start:%Y%m%dT%H%M%S.%f}-{time_range.end:%Y%m%dT%H%M%S.%f}"
    (
        filter_by_time_range(readings_df, time_range)
        .selectExpr(*layout.names, "day")
        .hint("rebalance", "day")
        .sortWithinPartitions("day", *layout.key)
        .write.partitionBy("day")
        .options(**CSV_OPTIONS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .csv(export_dir)
    )
    return export_dir


def read_csv_export(spark: SparkSession, export_dir: str, layout: Layout) -> DataFrame:
    """Read a CSV export with its declared schema, failing on malformed values."""
    return (
        spark.read.schema(layout.ddl)
        .options(**CSV_OPTIONS)
        .csv(export_dir)
        .selectExpr(*layout.names)
    )


def write_outbox(requests_df: DataFrame, base_dir: str, run_id: str) -> DataFrame:
    """Write a run's upload requests to the outbox for a sender to consume, and return the persisted rows."""
    run_dir = f"{base_dir}/run={run_id}"
    requests_df.write.mode("overwrite").parquet(run_dir)
    return requests_df.sparkSession.read.schema(requests_df.schema).parquet(run_dir)


def write_site_lines(records_df: DataFrame, base_dir: str, run_id: str) -> None:
    """Write ``site_id`` and ``record`` as tab-separated text lines."""
    lines_df = records_df.selectExpr("concat(site_id, '\\t', record)")
    lines_df.write.mode("overwrite").text(f"{base_dir}/run={run_id}")
