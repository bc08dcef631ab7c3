"""Reader for plain-text meter serial logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    regexp_extract,
    xxhash64,
)

from suntally.session import materialize

# Log file names start with the site ID, e.g. 4711.log or 4711-2022-10-31.txt.
SITE_ID_PATTERN = r"/(-?[0-9]+)(?:[._-][^/]*)?$"


def read_serial_logs(
    spark: SparkSession, location: str, site_pattern: str = SITE_ID_PATTERN
) -> DataFrame:
    """Read all UTF-8 text files under ``location`` as lines, one capture per file. LF is the only line separator.

    The capture group in ``site_pattern`` extracts the site ID from the file path; the read fails if none is found.
    Large files are split across tasks, but line numbers do not depend on the splits. ``capture_id`` is a hash of
    the path, so multiple logs for one site sort in an arbitrary but deterministic order.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(location, lineSep="\n")
    # Within a task, these IDs are consecutive and follow read order.
    lines_df = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS part",
            "monotonically_increasing_id() AS id",
            "value AS line",
        )
    )
    site_id = regexp_extract("path", site_pattern, 1).try_cast("bigint")
    line_offset = F.sum("size").over(Window.partitionBy("path").orderBy("part")) - col(
        "size"
    )
    splits_df = (
        lines_df.groupBy("path", "part")
        .agg(count("*").alias("size"), F.min("id").alias("first_id"))
        .select(
            "path",
            "part",
            coalesce(site_id, raise_error(concat(lit("no site id in "), "path"))).alias(
                "site_id"
            ),
            xxhash64("path").alias("capture_id"),
            (line_offset - col("first_id")).alias("shift"),
        )
    )
    return lines_df.join(splits_df, ["path", "part"]).selectExpr(
        "site_id", "capture_id", "id + shift AS line_no", "line"
    )
