"""Diagnostics for raw captures: unmapped codes, checksums, UTC timestamps and rejection rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    length,
    lpad,
)

from suntally.functions.binary import crc16
from suntally.functions.numbers import percent
from suntally.ingest import REJECTED_SQL
from suntally.ingest.frames import get_frame_verdicts
from suntally.ingest.telegrams import (
    CAPTURE_KEY,
    LINES_PER_BLOCK,
    TELEGRAM_KEY,
    extract_complete_telegram_parts,
    parse_meter_time,
    get_telegram_verdicts,
)
from suntally.session import checkpoint

# UTC offset of local time in hours, for summer (S) and winter (W).
UTC_OFFSETS = {"S": 2, "W": 1}

# Appending this many zero bytes leaves the CRC unchanged.
CRC_PERIOD = 32_767


def find_unmapped_codes(observations: DataFrame) -> DataFrame:
    """Return the meter codes that map to no stored field, with their line, telegram and site counts."""
    per_telegram = (
        observations.filter("field IS NULL")
        .groupBy("code", *TELEGRAM_KEY)
        .agg(
            count("*").alias("line_count"),
            F.max(length("value")).alias("longest_value"),
        )
    )
    return per_telegram.groupBy("code").agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("telegram_count"),
        count_distinct("site_id").alias("site_count"),
        F.max("longest_value").alias("longest_value"),
    )


def compute_telegram_checksums(lines: DataFrame) -> DataFrame:
    """Compare each complete telegram's stated checksum with the CRC of its text, using CRLF line endings as sent.

    Long telegrams are never collected into a single row. The CRC is linear, so it equals the XOR of the parts' CRCs,
    each extended with one zero byte for every byte remaining in the telegram.
    """
    is_last_block = f"block = trailer_line_no div {LINES_PER_BLOCK}"
    payload_lines = f"IF({is_last_block}, array_append(slice(lines, 1, size(lines) - 1), '!'), lines)"
    payload_bytes = expr(
        rf"binary(IF(telegram_no IS NULL, '\r\n', '') || array_join({payload_lines}, '\r\n'))"
    )
    reverse_window = Window.partitionBy(*TELEGRAM_KEY).orderBy(desc("block"))
    remaining_bytes = F.sum("size").over(reverse_window) - col("size")
    # Resuming a CRC is equivalent to restarting with its two bytes (little-endian) in place of the first two zeros.
    padded_crc = f"rpad(unhex(printf('%02x%02x', own & 255, own >> 8)), int(pmod(left - 2, {CRC_PERIOD})) + 2, X'00')"
    extended_crc = crc16(expr(f"IF(left > 0, {padded_crc}, NULL)"), start=0)
    return (
        extract_complete_telegram_parts(lines)
        .withColumn("text", payload_bytes)
        .select(
            *TELEGRAM_KEY,
            "block",
            expr(
                f"IF({is_last_block}, substring(element_at(lines, -1), 2, 4), NULL) AS stated"
            ),
            length("text").alias("size"),
            crc16(col("text"), start=0).alias("own"),
        )
        .withColumn("left", remaining_bytes)
        .withColumn("share", coalesce(extended_crc, "own"))
        .groupBy(*TELEGRAM_KEY)
        .agg(
            F.max("stated").alias("stated"),
            lpad(F.hex(bit_xor("share")), 4, "0").alias("computed"),
        )
        .withColumn("intact", expr("stated = computed"))
    )


def utc_time() -> Column:
    """Return the UTC timestamp derived from the ``local_time`` and ``season`` columns."""
    offset_cases = " ".join(
        f"WHEN '{season}' THEN {hours}" for season, hours in UTC_OFFSETS.items()
    )
    return expr(f"timestampadd(HOUR, -(CASE season {offset_cases} END), local_time)")


def convert_meter_time_to_utc(observations: DataFrame) -> DataFrame:
    """Convert telegram timestamps to UTC, setting ``collides`` if a site sent the same local time in both seasons.

    The store is keyed by local time, so it keeps only one of two colliding readings in the hour repeated when DST ends.
    """
    join_keys = ["site_id", "local_time"]
    timestamps = checkpoint(
        observations.filter(
            f"field = 'sample' AND length(value) = 12 AND unit IN {tuple(UTC_OFFSETS)}"
        )
        .select(
            *CAPTURE_KEY,
            "line_no",
            parse_meter_time("value").alias("local_time"),
            col("unit").alias("season"),
        )
        .filter("local_time IS NOT NULL")
    )
    collisions = (
        timestamps.groupBy(*join_keys)
        .agg(expr("min(season) < max(season) AS collides"))
        .filter("collides")
    )
    return timestamps.join(collisions, join_keys, "left").select(
        *timestamps.columns,
        utc_time().alias("utc_time"),
        expr("coalesce(collides, false) AS collides"),
    )


def capture_health(frames: DataFrame, lines: DataFrame) -> DataFrame:
    """Count rejected frames or telegrams per site and feed, with the most frequent cause as ``main_reason``."""
    frame_verdicts = get_frame_verdicts(frames).selectExpr(
        "site_id", "'inverter' AS feed", "verdict"
    )
    return (
        frame_verdicts.union(
            get_telegram_verdicts(lines).selectExpr(
                "site_id", "'meter' AS feed", "verdict"
            )
        )
        .groupBy("site_id", "feed", "verdict")
        .count()
        .groupBy("site_id", "feed")
        .agg(
            F.sum("count").alias("captured"),
            expr(f"sum(IF({REJECTED_SQL}, count, 0)) AS rejected"),
            expr(
                f"min_by(verdict, struct(-count, verdict)) FILTER (WHERE {REJECTED_SQL}) AS main_reason"
            ),
        )
        .withColumn("rejected_pct", percent("rejected", "captured"))
    )
