"""Tests for batch job idempotency and recovery from partial failures. Malformed inputs are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from suntally.energy.days import compute_daily_output, aggregate_meter_daily
from suntally.energy.status import compute_interval_status
from suntally.energy.uploads import DAILY_OUTBOX
from suntally.functions.clock import DAY
from suntally.jobs import daily, ingest, publish
from suntally.jobs.history import (
    InvalidReadingsError,
    load_store,
    build_store_manifest,
    downsample_meter_history,
    downsample_readings,
)
from suntally.operators.ranges import TimeRange
from suntally.schemas import ARRIVALS, DUMPS, FRAMES, INVERTER, LINES, METER
from suntally.session import settings_applied
from suntally.sources.exports import export_csv, read_csv_export
from suntally.sources.serial_logs import read_serial_logs
from suntally.sources.store import Store
from suntally.sources.tables import Table
from tests.builders import (
    dataframe,
    frame,
    collect_sorted_rows,
    table,
    build_telegram,
    write_parquet,
)
from tests.failures import (
    executor_lost_before_every_write,
    recorded_reads,
    stopped_at_write,
)
from tests.worked_day import EVENING, INVERTER_ROWS, METER_ROWS

LATE_EVENING = "2021-06-07 21:00:00"


@pytest.fixture
def filled(spark, store):
    store.meter.append(dataframe(spark, METER, METER_ROWS))
    store.inverter.append(dataframe(spark, INVERTER, INVERTER_ROWS))
    return store


@pytest.fixture
def feeds(spark):
    return dataframe(spark, METER, METER_ROWS), dataframe(
        spark, INVERTER, INVERTER_ROWS
    )


@pytest.fixture
def frames(spark):
    """Return a duplicated malformed frame, two frames sharing a timestamp (the first is kept), and one with an already stored timestamp."""
    rows = [
        (1, LATE_EVENING, b"?"),
        (1, LATE_EVENING, b"?"),
        (2, LATE_EVENING, frame(lifetime=30310)),
        (3, LATE_EVENING, frame(lifetime=1)),
    ]
    return table(
        spark,
        FRAMES,
        "frame_id received_at payload",
        *rows,
        (4, "2021-06-07 06:00:10", frame(lifetime=2)),
    )


@pytest.fixture
def lines(spark):
    raw_lines = [
        *build_telegram(None),
        *build_telegram("210607235900S", "1-0:1.8.1(000103.500*kWh)"),
    ]
    return table(
        spark,
        LINES,
        "capture_id line_no line",
        *((7, line_no, line) for line_no, line in enumerate(raw_lines)),
    )


@pytest.mark.parametrize("stop", [2, 3, 4, 5, 6])
def test_nightly_run_recovers_from_failure_at_any_write(filled, frames, lines, stop):
    with stopped_at_write(stop):
        daily.nightly_run(frames, lines, filled)
    daily.nightly_run(frames, lines, filled)
    assert collect_sorted_rows(daily.get_daily_table(filled).read()) == [
        (1, "2021-06-07", 31000, 20000, 5102, 17000)
    ]
    assert (filled.inverter.read().count(), filled.meter.read().count()) == (5, 7)
    assert collect_sorted_rows(
        filled.quarantine("frames", FRAMES).read(), "frame_id payload verdict"
    ) == [(1, b"?", "length")]
    quarantined_df = filled.quarantine("telegrams", ingest.TELEGRAM_LINES).read()
    assert collect_sorted_rows(quarantined_df, "line_no line verdict") == [
        (*line, "no_time") for line in enumerate(build_telegram(None))
    ]


def test_nightly_retry_updates_days_with_readings_stored_before_failure(
    filled, frames, lines
):
    daily.rebuild_daily(filled)
    with stopped_at_write(4, after_writing=True):
        daily.nightly_run(frames, lines, filled)
    daily.nightly_run(frames, lines, filled)
    assert collect_sorted_rows(daily.get_daily_table(filled).read()) == [
        (1, "2021-06-07", 31000, 20000, 5102, 17000)
    ]


def test_nightly_run_tolerates_executor_loss(spark, filled, frames, lines):
    daily.rebuild_daily(filled)
    with executor_lost_before_every_write(spark):
        daily.nightly_run(frames, lines, filled)
    assert collect_sorted_rows(daily.get_daily_table(filled).read()) == [
        (1, "2021-06-07", 31000, 20000, 5102, 17000)
    ]


def test_ingest_dumps_is_idempotent(spark, filled):
    dumps_df = table(
        spark,
        DUMPS,
        "line_id line",
        (1, "junk"),
        (2, LATE_EVENING + ",1" * 19),
        (3, LATE_EVENING + ",2" * 19),
    )
    for _ in range(2):
        ingest.ingest_dumps(dumps_df, filled)
    assert collect_sorted_rows(
        filled.inverter.read().filter("temperature IS NOT NULL"), "sample temperature"
    ) == [(LATE_EVENING, 1)]
    assert collect_sorted_rows(
        filled.quarantine("dumps", DUMPS).read(), "line verdict"
    ) == [("junk", "field_count")]


def test_late_arrivals_upsert_same_and_next_day_once(spark, filled):
    daily.rebuild_daily(filled)
    rows = (
        (1, "2021-06-05 12:00:00", 90),
        (2, "2021-06-06 23:59:30", 100.5),
        (3, None, 0),
    )
    arrivals_df = table(
        spark,
        ARRIVALS,
        "arrival_id sample kwh_in_1 arrived_at",
        *((*row, LATE_EVENING) for row in rows),
    )
    changes_df = daily.apply_late_arrivals(arrivals_df, filled)
    assert collect_sorted_rows(
        changes_df, "day change old_consumed_wh consumed_wh"
    ) == [
        ("2021-06-06", "insert", None, None),
        ("2021-06-07", "update", 14000, 13500),
    ]
    assert daily.apply_late_arrivals(arrivals_df, filled).isEmpty()
    assert collect_sorted_rows(
        daily.get_daily_table(filled).read(), "day consumed_wh"
    ) == [("2021-06-06", None), ("2021-06-07", 13500)]
    assert collect_sorted_rows(
        filled.quarantine("arrivals", ARRIVALS).read(), "arrival_id verdict"
    ) == [(3, "no_time")]


@pytest.mark.parametrize("split", ["day", "month"])
def test_nightly_run_includes_readings_from_other_ingestion_paths(
    spark, tmp_path, feeds, frames, lines, split
):
    store = Store(spark, str(tmp_path), split)
    empty_inputs = (frames.limit(0), lines.limit(0))
    store.meter.append(feeds[0])
    daily.nightly_run(*empty_inputs, store)
    dumps_df = table(
        spark,
        DUMPS,
        "line_id line",
        (1, "2021-06-07 06:00:00" + ",1" * 19),
        (2, LATE_EVENING + ",21" * 19),
    )
    ingest.ingest_dumps(dumps_df, store)
    daily.nightly_run(*empty_inputs, store)
    assert collect_sorted_rows(
        daily.get_daily_table(store).read()
    ) == collect_sorted_rows(
        compute_daily_output(store.meter.read(), store.inverter.read())
    )
    assert collect_sorted_rows(
        daily.get_changes_table(store, 2).read(), "generated_wh change"
    ) == [(20000, "update")]


@pytest.mark.parametrize("stop", [3, 4])
def test_days_to_republish_are_preserved_despite_failure_and_extreme_dates(
    spark, filled, stop
):
    daily.rebuild_daily(filled)
    rows = (
        (1, "2021-06-06 23:59:30", 100.5, LATE_EVENING),
        (2, "9999-12-31 23:59:59", 0, LATE_EVENING),
        (3, "0001-01-01", 0, LATE_EVENING),
    )
    arrivals_df = table(spark, ARRIVALS, "arrival_id sample kwh_in_1 arrived_at", *rows)
    with stopped_at_write(stop, after_writing=True):
        daily.apply_late_arrivals(arrivals_df, filled)
    changes_df = daily.apply_late_arrivals(arrivals_df, filled)
    assert collect_sorted_rows(changes_df, "day old_consumed_wh consumed_wh") == [
        ("2021-06-07", 14000, 13500)
    ]


def test_compaction_does_not_trigger_rescan_of_readings(filled, frames, lines):
    daily.nightly_run(frames, lines, filled)
    filled.meter.compact(date.max)
    with recorded_reads() as read_paths:
        assert daily.revise_daily(filled).isEmpty()
    assert len(filled.meter.read().inputFiles()) == 2 and not [
        path for path in read_paths if "_readings" in path
    ]


def test_new_readings_are_read_from_new_files_only(filled, frames):
    with recorded_reads() as read_paths:
        new_readings_df = ingest.ingest_and_get_new_readings(
            ingest.FRAME_FEED, frames, filled
        )
    assert set(read_paths) == {f"{filled.inverter.location}/day=2021-06-07"}
    assert (
        collect_sorted_rows(new_readings_df, "sample yield_total")
        == [(LATE_EVENING, 3031)]
        and len(new_readings_df.inputFiles()) == 1
    )


def test_serial_log_lines_are_independent_of_partition_size(spark, store, tmp_path):
    """The log ends with a truncated telegram, which must not be completed by lines from the next log."""
    raw_lines = [
        line
        for minute in range(40)
        for line in build_telegram(f"21060712{minute:02d}00S", "odd\rline")
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "7.log").write_bytes(
        "".join(f"{line}\r\n" for line in raw_lines[:-1]).encode()
    )
    (tmp_path / "logs" / "7-next.log").write_text(raw_lines[-1])
    for max_partition_bytes in (257, 1 << 20):
        with settings_applied(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            lines_df = read_serial_logs(spark, str(tmp_path / "logs"))
        expected = [
            (7, 0, raw_lines[-1]),
            *((7, line_no, f"{line}\r") for line_no, line in enumerate(raw_lines[:-1])),
        ]
        assert collect_sorted_rows(lines_df, "site_id line_no line") == expected
        ingest.ingest_telegrams(lines_df, store)
    assert (
        store.meter.read().count(),
        ingest.TELEGRAM_FEED.quarantine(store).read().count(),
    ) == (39, 4)


def test_read_serial_logs_rejects_path_without_site_id(spark, tmp_path):
    (tmp_path / "meter.log").write_text("/ISK5")
    with pytest.raises(Exception, match="no site id in"):
        read_serial_logs(spark, str(tmp_path)).collect()


def test_load_store_is_idempotent(store, tmp_path):
    sources = {
        "meter": write_parquet(tmp_path / "meter.parquet", METER, METER_ROWS),
        "inverter": write_parquet(
            tmp_path / "inverter.parquet", INVERTER, INVERTER_ROWS
        ),
    }
    for _ in range(2):
        load_store(store, sources)
    assert collect_sorted_rows(
        build_store_manifest(store), "feed day row_count counter_sum"
    ) == [
        ("inverter", "2021-06-07", 4, 12050.2),
        ("meter", "2021-06-06", 1, 100),
        ("meter", "2021-06-07", 5, 507),
    ]


def test_loading_new_site_preserves_existing_sites(filled, tmp_path):
    other_site_rows = [{**row, "site_id": 2} for row in METER_ROWS]
    load_store(
        filled,
        {"meter": write_parquet(tmp_path / "meter.parquet", METER, other_site_rows)},
    )
    assert collect_sorted_rows(filled.meter.read().groupBy("site_id").count()) == [
        (1, 6),
        (2, 6),
    ]


@pytest.mark.parametrize(
    ("layout", "rows"),
    [
        (METER.adding(kwh_in_1="decimal(10,3)"), METER_ROWS),
        (METER.adding(extra="int"), METER_ROWS),
        (METER.only("kwh_in_1"), METER_ROWS),
        (METER, [*METER_ROWS, METER_ROWS[0]]),
        (METER, [{"sample": None}]),
    ],
)
def test_load_store_writes_nothing_if_any_source_is_invalid(
    store, tmp_path, layout, rows
):
    sources = {
        "inverter": write_parquet(
            tmp_path / "inverter.parquet", INVERTER, INVERTER_ROWS
        ),
        "meter": write_parquet(tmp_path / "meter.parquet", layout, rows),
    }
    with pytest.raises(InvalidReadingsError):
        load_store(store, sources)
    assert not Path(store.folder).exists()


def test_interval_status_prunes_other_date_partitions(spark, filled):
    for readings_table in (filled.meter, filled.inverter):
        corrupt_file = Path(readings_table.location, "day=2021-06-05", "broken.parquet")
        corrupt_file.parent.mkdir()
        corrupt_file.write_text("not Parquet")
    assert (
        compute_interval_status(
            filled.meter.read(), filled.inverter.read(), EVENING
        ).count()
        == 1
    )


def test_downsampling_preserves_daily_aggregates_and_is_idempotent(fleet):
    downsampled_df = downsample_readings(fleet.meter, date(2022, 10, 1))
    assert (
        downsample_readings(downsampled_df, date(2022, 10, 1)).count()
        == downsampled_df.count()
        < fleet.meter.count()
    )
    assert collect_sorted_rows(
        aggregate_meter_daily(downsampled_df).drop("reading_count")
    ) == collect_sorted_rows(aggregate_meter_daily(fleet.meter).drop("reading_count"))


def test_downsampling_skips_newer_partitions_and_resumes_after_failure(spark, store):
    rows = (
        (f"2021-06-0{day} 12:0{minute}:00", 7 if minute == 2 else 5)
        for day in (1, 2)
        for minute in range(5)
    )
    store.meter.append(table(spark, METER, "sample kwh_in_1", *rows))
    newer_files = sorted(Path(store.meter.location, "day=2021-06-02").iterdir())
    with stopped_at_write(1):
        downsample_meter_history(store.meter, date(2021, 6, 2))
    downsample_meter_history(store.meter, date(2021, 6, 2))
    assert collect_sorted_rows(
        store.meter.read([date(2021, 6, 1)]).selectExpr("minute(sample) AS minute")
    ) == [(0,), (2,), (4,)]
    assert sorted(Path(store.meter.location, "day=2021-06-02").iterdir()) == newer_files


def test_csv_export_is_idempotent_and_round_trips_exactly(spark, tmp_path):
    meter_df = table(
        spark,
        METER,
        "sample kwh_in_1",
        ("2021-03-14 02:30:00.000001", "999999.999"),
        ("2021-03-15", None),
    )
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    for _ in range(2):
        export_dir = export_csv(
            meter_df,
            METER,
            TimeRange(datetime(2021, 3, 1), datetime(2021, 3, 15)),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        read_csv_export(spark, export_dir, METER)
    ) == collect_sorted_rows(meter_df)
    assert sorted(path.name for path in Path(export_dir).glob("day=*")) == [
        "day=2021-03-14",
        "day=2021-03-15",
    ]
    assert unrelated_file.exists()


def test_publish_status_is_idempotent(spark, feeds, tmp_path):
    for _ in range(2):
        publish.publish_status(*feeds, str(tmp_path), EVENING)
    expected_body = (
        "data=20210607%2C22%3A00%2C30000.0%2CNone%2C14000.000%2C500.000" + 8 * "%2CNone"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "batch_no record_count body"
    ) == [(0, 1, expected_body)]


def test_publish_daily_upserts_record_and_preserves_other_sites(spark, feeds, tmp_path):
    meter_df, inverter_df = feeds
    other_site_df = meter_df.selectExpr("2L AS site_id", *METER.names[1:])
    publish.publish_daily(
        meter_df.union(other_site_df),
        inverter_df.limit(0),
        str(tmp_path),
        EVENING.date(),
    )
    publish.publish_daily(meter_df, inverter_df, str(tmp_path), EVENING.date() + DAY)
    assert collect_sorted_rows(
        Table(spark, str(tmp_path), DAILY_OUTBOX).read(), "site_id body"
    ) == [
        (1, "d=20210607&g=30000&e=20000&pp=5100&c=14000"),
        (2, "d=20210607&g=0&e=20000&pp=0&c=0"),
    ]


def test_exported_lines_include_site_id_and_match_batches(spark, feeds, tmp_path):
    for _ in range(2):
        batches_df = publish.export_status_history(
            *feeds, str(tmp_path / "lines"), str(tmp_path / "outbox")
        )
    ((payload,),) = collect_sorted_rows(batches_df, "payload")
    exported_rows = collect_sorted_rows(
        spark.read.text(str(tmp_path / "lines")), "value"
    )
    assert exported_rows == [(f"1\t{record}",) for record in payload.split(";")]
