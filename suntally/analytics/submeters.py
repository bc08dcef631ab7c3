"""Gas and water usage from the sub-meter readings in telegrams, which are not persisted in the store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    max_by,
    regexp_extract,
    struct,
    to_date,
    when,
)

from suntally.analytics.captures import compute_telegram_checksums, utc_time
from suntally.functions.clock import DAY, seconds_between
from suntally.ingest.telegrams import (
    TELEGRAM_KEY,
    parse_meter_time,
    extract_telegram_lines,
)
from suntally.operators.ordering import first_row_per_key, with_lead_lag

# Matches a sub-meter line in a telegram. Capture groups: channel, reading timestamp, DST flag (S/W) and volume.
SUBMETER_LINE_PATTERN = (
    r"^0-([0-9]):24\.2\.1\(([0-9]{12})([SW])\)\(([0-9]{1,6}\.[0-9]{1,3})\*m3\)\r?\z"
)

CHANNEL_KEY = ["site_id", "channel"]


def parse_submeter_readings(lines: DataFrame) -> DataFrame:
    """Parse each sub-meter reading's ``volume`` and local ``day`` from intact telegrams.

    Readings are deduplicated by site, ``channel`` and UTC ``instant``, keeping the first to arrive.
    """
    capture_groups = enumerate(("channel", "written", "season", "volume"), start=1)
    readings = (
        extract_telegram_lines(lines)
        .filter(col("line").rlike(SUBMETER_LINE_PATTERN))
        .join(
            compute_telegram_checksums(lines).filter("intact"),
            TELEGRAM_KEY,
            "left_semi",
        )
        .withColumns(
            {
                name: regexp_extract("line", SUBMETER_LINE_PATTERN, index)
                for index, name in capture_groups
            }
        )
        .withColumn("local_time", parse_meter_time("written"))
        .filter("local_time IS NOT NULL")
        .select(
            "site_id",
            col("channel").try_cast("int").alias("channel"),
            utc_time().alias("instant"),
            to_date("local_time").alias("day"),
            col("volume").try_cast("decimal(9,3)").alias("volume"),
            struct("capture_id", "line_no").alias("arrival"),
        )
    )
    return first_row_per_key(readings, [*CHANNEL_KEY, "instant"], "arrival").drop(
        "arrival"
    )


def compute_daily_usage(readings: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Sum the volume deltas between consecutive readings per site, channel and date of the later reading.

    Deltas that are negative (e.g. after a meter replacement) or span more than ``max_gap`` are counted as skipped.
    """
    reading = struct("instant", "volume")
    with_previous = with_lead_lag(
        readings, CHANNEL_KEY, to_date("instant"), "instant", reading, previous=-1
    )
    delta = expr("volume - previous.volume")
    elapsed_s = seconds_between("previous.instant", "instant")
    is_valid = (delta >= 0) & (elapsed_s <= max_gap.total_seconds())
    return with_previous.groupBy(*CHANNEL_KEY, "day").agg(
        count("*").alias("reading_count"),
        max_by("volume", "instant").alias("closing_m3"),
        F.sum(when(is_valid, delta)).cast("decimal(18,3)").alias("usage_m3"),
        F.sum(when(is_valid, elapsed_s)).alias("covered_seconds"),
        count_if(~is_valid).alias("skipped_steps"),
    )
