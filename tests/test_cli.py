"""End-to-end CLI tests, from loading a store to generating reports."""

from pathlib import Path

import pytest

from suntally.cli import COMMANDS, build_parser, main
from suntally.schemas import FRAMES, INVERTER, METER, SITES
from suntally.sources.exports import read_csv_export
from suntally.sources.store import Store
from tests.builders import frame, collect_sorted_rows, write_parquet
from tests.worked_day import INVERTER_ROWS, METER_ROWS, SITE_ROWS


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("cli")
    meter_path = write_parquet(base_dir / "meter.parquet", METER, METER_ROWS)
    inverter_path = write_parquet(
        base_dir / "inverter.parquet", INVERTER, INVERTER_ROWS
    )
    sites_path = write_parquet(base_dir / "sites.parquet", SITES, SITE_ROWS)
    main(
        f"load-store --meter {meter_path} --inverter {inverter_path} --store {base_dir}/store".split()
    )
    main(f"register-sites --source {sites_path} --store {base_dir}/store".split())
    return f"{base_dir}/store"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "usage: suntally" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (["usage", "--grain", "week", "--first", "2021-06-07"], "2021-W23"),
        (["usage", "--totals"], "71.428"),
        (
            ["status", "--as-of", "2021-06-07T12:00:00", "--lookback", "5"],
            "2021-06-07 11:58:10",
        ),
        (
            ["year-over-year", "--base-year", "2021", "--other-year", "2022"],
            "30.0(3.2)",
        ),
        (["sensors", "--as-of", "2021-06-07T23:00:00"], "3284.000"),
        (["run", "--plan", "daily_completeness"], "no_baseline"),
        (["sql", "--query", "SELECT sum(yield_today) FROM inverter_repaired"], "50.2"),
    ],
)
def test_reports_print_expected_values(loaded, capsys, arguments, printed):
    main([*arguments, "--store", loaded])
    assert printed in capsys.readouterr().out


def test_report_does_not_overwrite_existing_output(spark, loaded, tmp_path):
    arguments = f"usage --store {loaded} --output {tmp_path}/usage".split()
    main(arguments)
    with pytest.raises(Exception, match="already exists"):
        main(arguments)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/usage"), "period self_suff"
    ) == [("2021-06", 71.42)]


@pytest.mark.parametrize(
    "command",
    ["publish-status --as-of 2021-06-07T23:00", "publish-daily --today 2021-06-07"],
)
def test_publish_writes_to_outbox(spark, loaded, tmp_path, command):
    main(f"{command} --store {loaded} --outbox {tmp_path}".split())
    assert (
        spark.read.parquet(str(tmp_path)).filter("body LIKE '%=20210607%'").count() == 1
    )


@pytest.mark.parametrize(
    ("selection", "rows"),
    [
        ("--start 2021-06-07T06:00 --end 2021-06-07T12:00", 3),
        ("--first 2021-06-06 --last 2021-06-07", 6),
        ("--first 2021-06-06", 1),
        ("--end 2021-06-07T12:00 --lookback 360", 2),
        ("--first 2020-01-01", 0),
    ],
)
def test_export_supports_each_range_type(
    spark, loaded, tmp_path, capsys, selection, rows
):
    main(f"export-meter --store {loaded} --output {tmp_path} {selection}".split())
    assert (
        read_csv_export(spark, capsys.readouterr().out.strip(), METER).count() == rows
    )


def test_export_rejects_ambiguous_range(loaded, tmp_path):
    with pytest.raises(SystemExit, match="give --start"):
        main(
            f"export-meter --store {loaded} --output {tmp_path} --first 2021-06-06 --end 2021-06-07".split()
        )


def test_stream_defaults_to_one_minute_trigger_and_supports_once_flag(
    spark, tmp_path: Path
):
    frame_row = {"frame_id": 1, "received_at": "2021-06-07", "payload": frame()}
    write_parquet(tmp_path / "in" / "1.parquet", FRAMES, [frame_row])
    arguments = f"stream-frames --source {tmp_path}/in --store {tmp_path}/store --progress {tmp_path}/progress".split()
    assert build_parser().parse_args(arguments).every == "1 minute"
    main([*arguments, "--once"])
    assert Store(spark, f"{tmp_path}/store").inverter.read().count() == 1


def test_live_command_reads_stream_output(spark, tmp_path: Path, capsys):
    write_parquet(tmp_path / "in" / "1.parquet", INVERTER, INVERTER_ROWS)
    store_option = f"--store {tmp_path}/store"
    main(
        f"stream-sessions --inverter {tmp_path}/in {store_option} --progress {tmp_path}/progress --once".split()
    )
    main(f"live {store_option} --table sessions".split())
    assert "2021-06-07 11:58:10|2021-06-07 12:00:10" in capsys.readouterr().out
