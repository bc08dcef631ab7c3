"""Tests for parsing and validating frames, telegrams and dump lines. Malformed inputs are synthetic."""

from suntally.analytics.captures import (
    convert_meter_time_to_utc,
    compute_telegram_checksums,
)
from suntally.ingest import telegrams
from suntally.ingest.dumps import parse_dumps
from suntally.ingest.frames import get_frame_verdicts, parse_full_readings, parse_frames
from suntally.schemas import DUMPS, FRAMES, LINES
from tests.builders import frame, collect_sorted_rows, table, build_telegram


def make_frames_df(spark, *payloads):
    rows = (
        (frame_id, "2021-06-07 16:04:33.250000", payload)
        for frame_id, payload in enumerate(payloads)
    )
    return table(spark, FRAMES, "frame_id received_at payload", *rows)


def make_captures_df(spark, *captures, spacing=1):
    rows = (
        (capture_id, index * spacing, line)
        for capture_id, lines in enumerate(captures)
        for index, line in enumerate(lines)
    )
    return table(spark, LINES, "capture_id line_no line", *rows)


def test_parse_full_readings_decodes_frame_with_collector_timestamp(spark):
    columns = "sample status voltage_dc_2 power_dc_2 voltage_dc_3 power_dc_3 frequency_ac_3 yield_total working_hours"
    assert collect_sorted_rows(
        parse_full_readings(make_frames_df(spark, frame())), columns
    ) == [
        (
            "2021-06-07 16:04:33.250000",
            "NORMAL",
            542.9,
            5048.97,
            6553.5,
            None,
            49.99,
            3120.4,
            1980,
        )
    ]


def test_stored_power_is_rounded_half_up(spark):
    parsed_df = parse_frames(make_frames_df(spark, frame({11: 1010, 13: 5})))
    assert collect_sorted_rows(parsed_df, "power_dc_1 power_dc_2 net_frequency_1") == [
        (51, 5049, 50.01)
    ]


def test_missing_phase_parses_as_zero_without_affecting_other_phase(spark):
    parsed_df = parse_frames(
        make_frames_df(spark, frame({43: 0xFFFF, 49: 0xFFFF, 55: 0xFFFF}))
    )
    assert collect_sorted_rows(
        parsed_df, "verdict voltage_ac_2 current_ac_2 net_frequency_2 voltage_ac_3"
    ) == [("ok", 0, 0, 0, 234.4)]


def test_negative_temperature_overflows_unless_parsed_as_signed(spark):
    subzero_df = make_frames_df(spark, frame({87: 0x10000 - 35}))
    assert collect_sorted_rows(parse_frames(subzero_df), "verdict") == [("overflow",)]
    assert collect_sorted_rows(
        parse_frames(subzero_df, signed_temperature=True), "verdict temperature"
    ) == [("ok", -3.5)]


def test_frame_verdict_reports_first_failed_check(spark):
    valid_frame = frame()
    cases = [
        (None, "length"),
        (valid_frame[:-1], "length"),
        (valid_frame + b"\0", "length"),
        (b"\0\0" + valid_frame[2:-1] + b"\0", "header"),
        (valid_frame[:30] + b"\1" + valid_frame[31:], "checksum"),
        (frame({63: 9}, clock=(21, 13, 1, 0, 0, 0)), "clock"),
        (frame(clock=(21, 1, 1, 0, 0, 60)), "clock"),
        (frame({63: 4, 93: 65001}), "status"),
        (frame({93: 65001}, lifetime=40_000_001), "yield_today"),
        (frame(lifetime=40_000_001), "yield_total"),
        (frame({93: 65000}), "overflow"),
        (frame({11: 0xFFFF}), "overflow"),
        (frame({61: 32768}), "overflow"),
        (frame({61: 32767, 87: 999}), "ok"),
    ]
    verdicts_df = get_frame_verdicts(
        make_frames_df(spark, *(payload for payload, _ in cases))
    )
    assert collect_sorted_rows(verdicts_df, "frame_id verdict") == [
        (frame_id, verdict) for frame_id, (_, verdict) in enumerate(cases)
    ]


def test_telegram_populates_mapped_columns_with_lf_or_crlf(spark):
    data_lines = (
        "1-0:1.8.1(000100.0005*kWh)",
        "1-0:31.7.0(002*A)",
        "0-1:24.2.1(210116221500W)(00012.345*m3)",
    )
    lines = [
        "1-0:1.8.2(000099.000*kWh)",
        *build_telegram("210116221532W", *data_lines),
        "1-0:1.8.2(000098.000*kWh)",
    ]
    lines_df = make_captures_df(spark, lines, [f"{line}\r" for line in lines])
    parsed_df = telegrams.conform_meter(telegrams.extract_telegram_lines(lines_df))
    assert collect_sorted_rows(
        parsed_df, "verdict sample kwh_in_1 kwh_in_2 current_l1"
    ) == 2 * [("ok", "2021-01-16 22:15:32", 100.001, None, 2)]


def test_telegram_verdict_reports_first_failed_check(spark):
    timestamp = "210116221532W"
    cases = [
        (build_telegram(None)[:-1], "unfinished"),
        (build_telegram(None, "1-0:1.8.1(1)", "0-1:1.8.1(1)"), "repeated_code"),
        (build_telegram(None, "1-0:1.8.1()"), "no_time"),
        (build_telegram("210116221560W", "1-0:1.8.1()"), "bad_time"),
        (build_telegram(timestamp, "1-0:1.8.1()", "1-0:1.7.0(100)"), "bad_number"),
        (build_telegram(timestamp, "1-0:31.7.0(2.*A)"), "bad_number"),
        (build_telegram(timestamp, "1-0:1.7.0(99.9995)"), "overflow"),
        (
            build_telegram(
                timestamp,
                "1-0:1.7.0(.5)",
                "1-0:2.7.0(1.)",
                "1-0:9.9.9()",
                "1-0:9.9.9()",
            ),
            "ok",
        ),
    ]
    verdicts_df = telegrams.get_telegram_verdicts(
        make_captures_df(spark, *(lines for lines, _ in cases))
    )
    assert collect_sorted_rows(verdicts_df, "capture_id verdict") == [
        (capture_id, verdict) for capture_id, (_, verdict) in enumerate(cases)
    ]


def test_telegrams_are_assembled_across_blocks_with_duplicate_rows(spark):
    telegram = build_telegram()
    spacing = telegrams.LINES_PER_BLOCK - 1
    lines_df = make_captures_df(
        spark,
        [
            *telegram[2:],
            *telegram[:2],
            *telegram,
            "!FFFF",
            None,
            *telegram,
            *telegram[:3],
        ],
        spacing=spacing,
    )
    assembled_df = telegrams.assemble_telegrams(lines_df.union(lines_df))
    assert collect_sorted_rows(assembled_df, "telegram_no header_line_no lines") == [
        (1, 4 * spacing, telegram),
        (2, 10 * spacing, telegram),
    ]


def test_custom_header_supports_other_meter_manufacturers(spark):
    lines_df = make_captures_df(spark, ["/XYZ5", *build_telegram()[1:]])
    assert (
        collect_sorted_rows(telegrams.get_telegram_verdicts(lines_df), "verdict") == []
    )
    assert collect_sorted_rows(
        telegrams.get_telegram_verdicts(lines_df, header="/XYZ"), "verdict"
    ) == [("ok",)]


def test_checksum_validates_telegram_spanning_multiple_blocks(spark):
    telegram = build_telegram(
        "210116221532W",
        *(
            f"0-0:96.13.0({index})"
            for index in range(3 * telegrams.LINES_PER_BLOCK - 3)
        ),
    )
    checksums_df = compute_telegram_checksums(
        make_captures_df(
            spark, telegram, [*telegram[:5000], "damaged", *telegram[5001:]]
        )
    )
    assert collect_sorted_rows(checksums_df, "capture_id intact") == [
        (0, True),
        (1, False),
    ]


def test_checksum_detects_corrupted_digit(spark):
    telegram = build_telegram(
        "210116221532W", "1-0:1.8.1(000100.000*kWh)", "0-0:96.13.0(é)"
    )
    corrupted_telegram = [line.replace("100.", "700.") for line in telegram]
    checksums_df = compute_telegram_checksums(
        make_captures_df(
            spark, telegram, [f"{line}\r" for line in telegram], corrupted_telegram
        )
    )
    assert collect_sorted_rows(checksums_df, "capture_id intact") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_ambiguous_dst_timestamps_collide_in_local_time_but_not_utc(spark):
    lines_df = make_captures_df(
        spark,
        build_telegram("211031023000S"),
        build_telegram("211031023000W"),
        build_telegram("211031033000W"),
    )
    assert collect_sorted_rows(
        convert_meter_time_to_utc(telegrams.parse_meter_observations(lines_df)),
        "utc_time collides",
    ) == [
        ("2021-10-31 00:30:00", True),
        ("2021-10-31 01:30:00", True),
        ("2021-10-31 02:30:00", False),
    ]


def test_dump_lines_are_skipped_rejected_or_rounded(spark):
    def make_dump_line(time="2021-03-14 02:30:00.5", current="1", power="1"):
        return ",".join([time, current, "", "", "", power, *[""] * 14])

    lines = [
        None,
        "\r",
        "sample,power_ac",
        "junk",
        make_dump_line(time="2021-03-14"),
        make_dump_line(power="1.0"),
        make_dump_line(current="999.95"),
    ]
    parsed_df = parse_dumps(
        table(
            spark,
            DUMPS,
            "line_id line",
            *enumerate([*lines, make_dump_line(current="-0.05") + "\r"]),
        )
    )
    assert collect_sorted_rows(parsed_df, "line_id verdict") == list(
        enumerate(["field_count", "bad_time", "bad_number", "overflow", "ok"], start=3)
    )
    assert collect_sorted_rows(
        parsed_df.filter("verdict = 'ok'"), "sample current_dc_1 current_dc_2"
    ) == [("2021-03-14 02:30:00.500000", -0.1, None)]
