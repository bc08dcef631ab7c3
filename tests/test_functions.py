from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, weekday

from suntally.functions import clock, numbers, periods
from suntally.functions.binary import crc16, unpack
from suntally.functions.sun import Location
from suntally.schemas import METER
from tests.builders import bitwise_crc, collect_sorted_rows, table

FIVE_MINUTES = timedelta(minutes=5)


def evaluate_columns(spark, *columns):
    aliased_columns = (
        column.alias(f"c{index}") for index, column in enumerate(columns)
    )
    (row,) = collect_sorted_rows(spark.range(1).select(*aliased_columns))
    return row


@pytest.mark.parametrize(
    ("time", "floor", "nearest"),
    [
        ("2021-06-07 12:02:29.999999", "2021-06-07 12:00:00", "2021-06-07 12:00:00"),
        ("2021-06-07 12:02:30", "2021-06-07 12:00:00", "2021-06-07 12:05:00"),
        ("2021-06-07 23:58:00", "2021-06-07 23:55:00", "2021-06-08 00:00:00"),
        ("1969-12-31 23:56:00", "1969-12-31 23:55:00", "1969-12-31 23:55:00"),
    ],
)
def test_timestamps_floor_and_round_to_interval(spark, time, floor, nearest):
    timestamp = clock.timestamp_lit(datetime.fromisoformat(time))
    actual = evaluate_columns(
        spark,
        clock.floor_time(timestamp, FIVE_MINUTES),
        clock.nearest_time(timestamp, FIVE_MINUTES),
    )
    assert actual == (floor, nearest)


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_timestamp = clock.timestamp_lit(datetime(2021, 3, 14, 2, 31))
    assert evaluate_columns(
        spark,
        clock.floor_time(dst_gap_timestamp, FIVE_MINUTES),
        clock.format_hour_minute(dst_gap_timestamp),
        clock.from_micros(clock.to_micros(dst_gap_timestamp)),
    ) == ("2021-03-14 02:30:00", "02:31", "2021-03-14 02:31:00")


def test_timestamp_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_lit(datetime(2021, 1, 1, tzinfo=UTC))


def test_time_from_parts_returns_null_for_invalid_timestamps(spark):
    cases = [
        (2021, 2, 29, 0, 0, 0),
        (2021, 1, 1, 24, 0, 0),
        (2021, 1, 1, 0, 0, 60),
        (2020, 2, 29, 23, 59, 59),
    ]
    timestamps = (clock.time_from_parts(*map(lit, parts)) for parts in cases)
    assert evaluate_columns(spark, *timestamps) == (
        None,
        None,
        None,
        "2020-02-29 23:59:59",
    )


def test_percentages_truncate_toward_zero_and_are_null_for_zero_denominator(spark):
    pairs = [
        ("2.0", "3.0"),
        ("-2.0", "3.0"),
        ("999999.998", "999999.999"),
        ("1.0", "0.0"),
    ]
    percentages = (
        numbers.truncated_percent(expr(numerator), expr(denominator))
        for numerator, denominator in pairs
    )
    assert evaluate_columns(spark, *percentages) == (66.66, -66.66, 99.99, None)


def test_ratios_round_half_away_from_zero(spark):
    pairs = [("1.0", "4.000"), ("1.0", "-4.000"), ("1.0", "4.001"), ("1.0", "0.000")]
    ratios = (
        numbers.rounded_ratio(expr(numerator), expr(denominator), 1)
        for numerator, denominator in pairs
    )
    assert evaluate_columns(spark, *ratios) == (0.3, -0.3, 0.2, None)


def test_period_labels(spark):
    days_df = spark.createDataFrame([(date(2021, 1, 3),)], "day date")
    assert dict(
        collect_sorted_rows(
            days_df.select(periods.explode_periods("day", *periods.GRAINS, weekday))
        )
    ) == {
        "day": "2021-01-03",
        "week": "2020-W53",
        "month": "2021-01",
        "quarter": "2021-Q1",
        "year": "2021",
        "weekday": "6",
    }
    with pytest.raises(ValueError, match="unknown grain"):
        periods.explode_periods("day", "fortnight")


def test_sun_direction_at_solar_noon_on_summer_solstice(spark):
    noon_df = table(spark, METER, "sample", ("2021-06-21 13:42:00",))
    ((east, north, up),) = collect_sorted_rows(
        noon_df.withColumns(Location().sun_direction("sample")), "east north up"
    )
    assert (east, north, up) == pytest.approx((0, -0.478, 0.878), abs=0.01)


def test_crc16_matches_published_check_values(spark):
    digits = lit(b"123456789")
    assert evaluate_columns(spark, crc16(digits, 0xFFFF), crc16(digits, 0)) == (
        0x4B37,
        0xBB3D,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.none() | st.binary(max_size=300), min_size=1, max_size=30))
def test_crc16_matches_bitwise_reference_for_mixed_lengths(spark, messages):
    df = spark.createDataFrame(
        list(enumerate(messages)), "id int, message binary"
    ).coalesce(1)
    expected = [
        (index, None if message is None else bitwise_crc(message, 7))
        for index, message in enumerate(messages)
    ]
    assert (
        collect_sorted_rows(df.select("id", crc16(col("message"), 7).alias("crc")))
        == expected
    )


def test_unpack_decodes_only_records_of_expected_length(spark):
    df = spark.createDataFrame(
        [(b"\x01\x02\xff",), (b"\x01\x02",), (None,)], "record binary"
    )
    fields = {"big": (0, ">u2"), "little": (0, "<u2"), "last": (2, "u1")}
    unpacked_df = df.select(unpack(col("record"), 3, fields).alias("numbers")).select(
        "numbers.*"
    )
    assert collect_sorted_rows(unpacked_df) == [
        (258, 513, 255),
        (None, None, None),
        (None, None, None),
    ]
