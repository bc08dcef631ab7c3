"""Builders for small test tables, frames and telegrams. All data is synthetic."""

import re
import struct
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from suntally.schemas import Layout

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<panel_count:int,panel_wp:int>>": pa.list_(
        pa.struct([("panel_count", pa.int32()), ("panel_wp", pa.int32())])
    ),
}

# Raw register values, keyed by byte offset, of a two-tracker, three-phase inverter on a summer afternoon.
AFTERNOON_REGISTERS = {
    **{
        11: 3512,
        13: 7,
        15: 5429,
        17: 93,
        19: 0xFFFF,
        21: 0xFFFF,
        23: 0xFFFF,
        25: 0xFFFF,
    },
    **{
        41: 2351,
        43: 2329,
        45: 2344,
        47: 71,
        49: 72,
        51: 73,
        53: 5001,
        55: 5000,
        57: 4999,
    },
    **{61: 5102, 63: 1, 87: 538, 93: 355, 101: 1980},
}


def arrow_table(layout: Layout, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``layout``.

    Dates and timestamps may be ISO strings and decimals may be plain numbers. ``site_id`` defaults to 1.
    """
    rows = [{"site_id": 1, **row} for row in rows]
    columns = {}
    for name, sql_type in layout.columns.items():
        values = [row.get(name) for row in rows]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
            precision, scale = map(int, decimal_match.groups())
            values = [
                None if value is None else round(Decimal(str(value)), scale)
                for value in values
            ]
            columns[name] = pa.array(values, pa.decimal128(precision, scale))
        else:
            parse = {
                "timestamp_ntz": datetime.fromisoformat,
                "date": date.fromisoformat,
            }.get(sql_type, str)
            values = [
                parse(value) if isinstance(value, str) else value for value in values
            ]
            columns[name] = pa.array(values, ARROW_TYPES[sql_type])
    return pa.table(columns)


def dataframe(
    spark: SparkSession, layout: Layout, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(layout, rows), layout.ddl)


def table(spark: SparkSession, layout: Layout, columns: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame in ``layout`` from values for the space-separated ``columns``.

    Other columns are null, except ``site_id``, which defaults to 1.
    """
    return dataframe(spark, layout, make_records(columns, *rows))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_parquet(path: Path, layout: Layout, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(layout, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps and dates to strings and decimals to floats."""

    def to_primitive(value: object) -> object:
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    collected = df.select(*columns.split()).toArrow()
    rows = [
        tuple(map(to_primitive, row))
        for row in zip(*(column.to_pylist() for column in collected.columns))
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def bitwise_crc(message: bytes, initial_value: int) -> int:
    crc = initial_value
    for byte in message:
        for bit_index in range(8):
            crc = (crc >> 1) ^ (0xA001 if (crc ^ (byte >> bit_index)) & 1 else 0)
    return crc


def frame(
    registers: Mapping[int, int] | None = None,
    clock: tuple[int, ...] = (21, 6, 7, 16, 4, 32),
    lifetime: int = 31204,
) -> bytes:
    """Build a well-formed inverter response frame, with ``registers`` overriding the default raw values."""
    body = bytearray(151)
    body[:2], body[5:11] = b"\xaa\x55", bytes(clock)
    for offset, value in {**AFTERNOON_REGISTERS, **(registers or {})}.items():
        struct.pack_into(">H", body, offset, value)
    struct.pack_into(">I", body, 95, lifetime)
    return bytes(body) + struct.pack("<H", bitwise_crc(body[2:], 0xFFFF))


def build_telegram(
    timestamp: str | None = "210116221532W", *data_lines: str
) -> list[str]:
    """Build the lines of a telegram with a valid checksum."""
    lines = [
        "/ISK5-TEST",
        "",
        *([f"0-0:1.0.0({timestamp})"] if timestamp is not None else []),
        *data_lines,
    ]
    crc_input = "".join(f"{line}\r\n" for line in lines) + "!"
    return [*lines, f"!{bitwise_crc(crc_input.encode(), 0):04X}"]
