"""Split smart meter serial captures into telegrams, then parse and validate them.

A telegram spans from a header line through the next trailer, unless another header occurs first.
It is identified by its capture and ``header_line_no``. Captures can be arbitrarily long, so they are processed in
blocks of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count_if,
    desc,
    expr,
    last,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from suntally.functions.clock import time_from_parts
from suntally.ingest import first_failure_sql
from suntally.schemas import METER_VALUES

# The meter's telegram format, and the OBIS code of each stored column.
HEADER = "/ISK"
TRAILER_PATTERN = r"^![A-Z0-9]{4}"
DATA_LINE_PATTERN = r"^[0-9]-[0-9]:([0-9]+\.[0-9]\.[0-9])\(([0-9.]*)\*?([^)]*)\)"
OBIS_FIELDS = {
    "1.0.0": "sample",
    "1.8.1": "kwh_in_1",
    "1.8.2": "kwh_in_2",
    "2.8.1": "kwh_out_1",
    "2.8.2": "kwh_out_2",
    "1.7.0": "power_in",
    "2.7.0": "power_out",
    "31.7.0": "current_l1",
    "51.7.0": "current_l2",
    "71.7.0": "current_l3",
    "21.7.0": "power_in_l1",
    "41.7.0": "power_in_l2",
    "61.7.0": "power_in_l3",
    "22.7.0": "power_out_l1",
    "42.7.0": "power_out_l2",
    "62.7.0": "power_out_l3",
    "32.7.0": "voltage_l1",
    "52.7.0": "voltage_l2",
    "72.7.0": "voltage_l3",
}

CAPTURE_KEY = ["site_id", "capture_id"]
TELEGRAM_KEY = [*CAPTURE_KEY, "header_line_no"]
LINES_PER_BLOCK = 4096


def extract_telegram_parts(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Return one row per telegram and ``block``, with its non-null ``lines`` deduplicated and sorted.

    ``trailer_line_no`` is null for incomplete telegrams. The first part of a complete telegram has its ``telegram_no``,
    1-based within the capture. Lines are shuffled once; only block boundary metadata is repartitioned by capture.
    """

    def build_marker(line: Column, index: Column) -> Column:
        is_header = line["line"].startswith(header)
        marker = struct(
            line["line_no"].alias("line_no"),
            is_header.alias("opens"),
            index.alias("at"),
        )
        return when(is_header | line["line"].rlike(TRAILER_PATTERN), marker)

    # collect_set deduplicates each block before the shuffle. ``marks`` holds the block's header and trailer markers.
    blocks = (
        lines.withColumn("block", expr(f"line_no div {LINES_PER_BLOCK}"))
        # The join below implies most of these null filters. Applying them here lets both sides reuse one shuffle.
        .filter(
            " AND ".join(
                f"{name} IS NOT NULL"
                for name in (*CAPTURE_KEY, "block", "line_no", "line")
            )
        )
        .groupBy(*CAPTURE_KEY, "block")
        .agg(expr("sort_array(collect_set(struct(line_no, line))) AS lines"))
        .withColumn("marks", array_compact(transform("lines", build_marker)))
    )
    # Pair each header, including one carried over from an earlier block, with the next marker in this or a later block.
    start_markers = (
        "array_prepend(marks, struct(earlier.line_no, earlier.opens, 0 AS at))"
    )
    end_markers = (
        "array_append(marks, struct(later.line_no, later.opens, size(lines) AS at))"
    )
    part_sql = (
        "IF(start.opens, struct(start.line_no AS header_line_no, IF(end.opens, NULL, end.line_no) AS trailer_line_no,"
        " slice(lines, start.at + 1, end.at - start.at + IF(end.opens, 0, 1)) AS lines), NULL)"
    )
    is_numbered = "part.trailer_line_no IS NOT NULL AND part.header_line_no IS DISTINCT FROM earlier.line_no"
    ordered_parts = f"filter(parts, part -> {is_numbered}) || filter(parts, part -> part IS NOT NULL AND NOT ({is_numbered}))"
    return (
        blocks.join(
            _compute_block_context(blocks).hint("shuffle_hash"), [*CAPTURE_KEY, "block"]
        )
        .withColumn(
            "parts",
            expr(
                f"zip_with({start_markers}, {end_markers}, (start, end) -> {part_sql})"
            ),
        )
        .selectExpr(
            *CAPTURE_KEY,
            "block",
            "earlier",
            "finished_before",
            f"posexplode({ordered_parts}) AS (place, part)",
        )
        .withColumn(
            "telegram_no",
            expr(f"int(IF({is_numbered}, finished_before + place + 1, NULL))"),
        )
        .select(*CAPTURE_KEY, "block", "part.*", "telegram_no")
    )


def extract_telegram_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Return the deduplicated non-null lines of each telegram, with its header and trailer line numbers."""
    return (
        extract_telegram_parts(lines, header)
        .selectExpr(*TELEGRAM_KEY, "trailer_line_no", "inline(lines)")
        .withColumn("is_trailer", expr("line_no <=> trailer_line_no"))
    )


def extract_complete_telegram_parts(
    lines: DataFrame, header: str = HEADER
) -> DataFrame:
    """Return the parts of complete telegrams, with ``lines`` as strings stripped of a trailing carriage return."""
    stripped_lines = transform(
        "lines", lambda line: regexp_replace(line["line"], r"\r\z", "")
    )
    return (
        extract_telegram_parts(lines, header)
        .filter("trailer_line_no IS NOT NULL")
        .withColumn("lines", stripped_lines)
    )


def assemble_telegrams(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Return one row per complete telegram with all its ``lines``, numbered from 1 within each capture."""
    merged_lines = expr(
        "flatten(sort_array(collect_list(struct(block, lines))).lines) AS lines"
    )
    parts = extract_complete_telegram_parts(lines, header)
    return parts.groupBy(*TELEGRAM_KEY, "trailer_line_no").agg(
        F.max("telegram_no").alias("telegram_no"), merged_lines
    )


def parse_meter_observations(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Parse the data lines of complete telegrams into code, value and unit. ``field`` is null for unmapped codes."""
    return (
        _parse_data_lines(extract_telegram_lines(lines, header))
        .filter("trailer_line_no IS NOT NULL AND code <> ''")
        .select(
            *CAPTURE_KEY, "line_no", "header_line_no", "code", "field", "value", "unit"
        )
    )


def conform_meter(telegram_lines: DataFrame) -> DataFrame:
    """Pivot the output of ``extract_telegram_lines`` to the storage schema, with one row and verdict per telegram.

    Columns are null when their OBIS code is missing. Units and checksums are not validated.
    """
    field_numbers = {
        name: index for index, name in enumerate(OBIS_FIELDS.values(), start=1)
    }
    integer_fields = tuple(
        field_numbers[name]
        for name, dtype in METER_VALUES.items()
        if dtype == "smallint"
    )
    is_time = col("field_no") == field_numbers["sample"]
    dot_count = "length(value) - length(replace(value, '.'))"
    is_malformed = expr(
        f"value IN ('', '.') OR {dot_count} > IF(field_no IN {integer_fields}, 0, 1)"
    )
    pivoted = (
        _parse_data_lines(telegram_lines)
        .groupBy(*TELEGRAM_KEY)
        .agg(
            expr("bool_or(is_trailer) AS finished"),
            expr("count(field_no) AS field_count"),
            expr("bit_count(bit_or(shiftleft(1, field_no))) AS distinct_fields"),
            count_if(is_time).alias("time_count"),
            bool_or(when(~is_time, is_malformed)).alias("malformed"),
            F.max(when(is_time, parse_meter_time("value"))).alias("sample"),
            *(
                expr(
                    f"max(IF(field_no = {field_numbers[name]}, try_cast(value AS {dtype}), NULL)) AS {name}"
                )
                for name, dtype in METER_VALUES.items()
            ),
        )
    )
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in field_numbers)
    checks = {
        "unfinished": "NOT finished",
        "repeated_code": "field_count > distinct_fields",
        "no_time": "time_count = 0",
        "bad_time": "sample IS NULL",
        "bad_number": "malformed",
        "overflow": f"{non_null_count} < field_count",
    }
    return pivoted.selectExpr(
        *TELEGRAM_KEY,
        "sample",
        *METER_VALUES,
        f"{first_failure_sql(checks)} AS verdict",
    )


def get_telegram_verdicts(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Return the verdict for each telegram, including incomplete ones."""
    return conform_meter(extract_telegram_lines(lines, header)).select(
        *TELEGRAM_KEY, "verdict"
    )


def parse_meter_time(value_col: str) -> Column:
    """Parse the first twelve characters as a yyMMddHHmmss timestamp with base year 2000, or return null if invalid."""
    year, *other_parts = (
        expr(f"try_cast(substring({value_col}, {start}, 2) AS int)")
        for start in range(1, 13, 2)
    )
    return when(
        col(value_col).rlike("^[0-9]{12}"), time_from_parts(year + 2000, *other_parts)
    )


def _compute_block_context(blocks: DataFrame) -> DataFrame:
    """Find each block's nearest ``earlier`` and ``later`` markers, and count complete telegrams starting before it."""
    preceding_window = Window.partitionBy(*CAPTURE_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_window = preceding_window.orderBy("block")
    later_window = preceding_window.orderBy(desc("block"))
    in_block_count = "size(filter(marks, (mark, place) -> mark.opens AND NOT get(marks, place + 1).opens)) AS within"
    complete_count = expr("within + IF(last.opens AND NOT later.opens, 1, 0)")
    return (
        blocks.selectExpr(
            *CAPTURE_KEY,
            "block",
            "get(marks, 0) AS first",
            "try_element_at(marks, -1) AS last",
            in_block_count,
        )
        .withColumn("later", last("first", ignorenulls=True).over(later_window))
        .select(
            *CAPTURE_KEY,
            "block",
            "later",
            last("last", ignorenulls=True).over(earlier_window).alias("earlier"),
            zeroifnull(F.sum(complete_count).over(earlier_window)).alias(
                "finished_before"
            ),
        )
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Add ``code``, ``value`` and ``unit`` (empty for non-data lines), and the field that the code maps to."""
    extracted_columns = {
        name: regexp_extract("line", DATA_LINE_PATTERN, group)
        for group, name in enumerate(("code", "value", "unit"), start=1)
    }
    return (
        lines.withColumns(extracted_columns)
        .withColumn(
            "field_no",
            expr(f"nullifzero(int(array_position(array{tuple(OBIS_FIELDS)}, code)))"),
        )
        .withColumn(
            "field", expr(f"get(array{tuple(OBIS_FIELDS.values())}, field_no - 1)")
        )
    )
