"""Tests for streaming jobs across micro-batches: late data, partial results, and retries after a crash."""

import os
import random
import time
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from suntally.energy.status import compute_status_history
from suntally.plans.sql import load_sql
from suntally.schemas import (
    ARRIVALS,
    FEEDS,
    FRAMES,
    INVERTER,
    LINES,
    METER,
    SITES,
    Layout,
)
from suntally.sources.fleet import Fleet
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.tables import Table
from suntally.streaming import (
    arrivals,
    balances,
    ingest,
    runner,
    sessions,
    snapshot,
    status,
)
from suntally.streaming.replay import Recording, replay
from suntally.streaming.runner import Schedule, read_stream
from tests.builders import (
    frame,
    make_records,
    collect_sorted_rows,
    table,
    build_telegram,
    write_parquet,
)
from tests.comparison import assert_same_table, run_sql
from tests.failures import recorded_reads, stopped_at_write


def timestamp_at(time_of_day: str) -> str:
    return f"2021-06-07 {time_of_day}"


class StreamHarness:
    """Run a streaming job with one input directory per stream, restarting it for each delivery."""

    def __init__(self, spark, base_dir: Path, job, *layouts: Layout) -> None:
        self.spark = spark
        self.job = job
        self.numbers = count()
        self.inboxes = {
            base_dir / f"inbox-{index}": layout for index, layout in enumerate(layouts)
        }
        self.schedule = Schedule(str(base_dir / "progress"), every=None)

    def deliver(
        self,
        *batches: list[dict],
        crash_after_write: int | None = None,
        days_old: int = 0,
    ) -> None:
        for (input_dir, layout), rows in zip(
            self.inboxes.items(), batches, strict=True
        ):
            mtime = time.time() - days_old * 86_400
            os.utime(
                write_parquet(
                    input_dir / f"{next(self.numbers)}.parquet", layout, rows
                ),
                (mtime, mtime),
            )
        if crash_after_write:
            with stopped_at_write(crash_after_write, after_writing=True):
                self._run()
        self._run()

    def _run(self) -> None:
        streams = (
            read_stream(self.spark, str(input_dir), layout)
            for input_dir, layout in self.inboxes.items()
        )
        self.query = self.job(*streams, schedule=self.schedule)
        self.query.awaitTermination()


@pytest.fixture
def rig(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_frames_are_stored_exactly_once_despite_crash_replay_and_late_data(rig, store):
    job = rig(partial(ingest.stream_inverter_ingest, store=store), FRAMES)
    columns = "frame_id received_at payload"
    job.deliver(
        make_records(
            columns,
            (1, timestamp_at("12:00:00"), frame({61: 1})),
            (2, timestamp_at("12:01:00"), None),
        ),
        crash_after_write=2,
    )
    job.deliver(
        make_records(
            columns,
            (3, timestamp_at("12:00:00"), frame({61: 2})),
            (4, "2020-12-01", frame({61: 3})),
        ),
        days_old=200,
    )
    assert collect_sorted_rows(store.inverter.read(), "power_ac") == [(1,), (3,)]
    assert collect_sorted_rows(
        store.quarantine("frames", FRAMES).read(), "frame_id verdict"
    ) == [(2, "length")]


def test_resent_capture_does_not_overwrite_stored_telegram(rig, store):
    job = rig(partial(ingest.stream_meter_ingest, store=store), LINES)
    for capture_id, crash_after_write in ((1, 1), (2, None)):
        telegram = build_telegram("210607120000S", f"1-0:1.8.1({capture_id})")
        lines = make_records(
            "capture_id line_no line",
            *((capture_id, *line) for line in enumerate(telegram)),
        )
        job.deliver(lines, crash_after_write=crash_after_write)
    assert collect_sorted_rows(store.meter.read(), "kwh_in_1") == [(1,)]


def test_late_meter_rows_retract_and_restore_slot_two_days_later(spark, rig, store):
    store.meter.append(table(spark, METER, "sample", (timestamp_at("12:01:00"),)))
    store.inverter.append(table(spark, INVERTER, "sample", (timestamp_at("23:58:10"),)))
    job = rig(partial(status.stream_status, store=store), ARRIVALS)

    def deliver_and_read_slots(arrival_id: int, sample: str, **kwargs) -> list[tuple]:
        job.deliver(
            [{"arrival_id": arrival_id, "arrived_at": "2021-07-01", "sample": sample}],
            **kwargs,
        )
        return collect_sorted_rows(status.status_table(store).read(), "meter_sample")

    assert deliver_and_read_slots(1, "2021-06-08 00:00:00") == [
        ("2021-06-08 00:00:00",)
    ]
    # The slot now uses a reading from a date that has no baseline until the third arrival provides one.
    assert (
        deliver_and_read_slots(2, timestamp_at("23:58:00"), crash_after_write=1) == []
    )
    assert deliver_and_read_slots(3, "2021-06-06 08:01:00") == [
        (timestamp_at("23:58:00"),)
    ]


def test_daily_totals_and_snapshots_do_not_depend_on_arrival_order(
    spark, awkward_dir, store
):
    fleet = Fleet(spark, awkward_dir)
    unordered_feeds = [
        Recording(fleet.readings(feed), layout, F.hash("sample"))
        for feed, layout in FEEDS.items()
    ]
    replay(
        partial(balances.stream_daily_output, store=store), *unordered_feeds, batches=2
    )
    replay(
        partial(snapshot.stream_energy_snapshot, store=store),
        *unordered_feeds,
        batches=4,
    )
    assert_same_table(
        balances.current_daily(store),
        run_sql(load_sql("stream_daily_output"), awkward_dir),
    )
    assert_same_table(
        snapshot.current_snapshot(store),
        run_sql(load_sql("stream_energy_snapshot"), awkward_dir),
    )


def test_max_lifetime_yield_expires_after_exactly_one_day(rig, store):
    job = rig(partial(snapshot.stream_energy_snapshot, store=store), METER, INVERTER)
    job.deliver(
        [],
        make_records(
            "sample yield_total",
            (timestamp_at("10:00:00"), 900),
            (timestamp_at("11:00:00"), 7),
            (timestamp_at("12:00:00"), 5),
        ),
    )
    assert snapshot.current_snapshot(store).isEmpty()
    job.deliver([{"sample": "2021-06-08 10:00:00"}], [], crash_after_write=1)
    assert collect_sorted_rows(
        snapshot.current_snapshot(store), "daily_generation total_generation"
    ) == [(0, 7)]


def test_live_consumption_joins_readings_from_lagging_feeds_and_sites(rig, store):
    job = rig(partial(balances.stream_live_consumption, store=store), METER, INVERTER)
    job.deliver(
        make_records(
            "sample power_in", (timestamp_at("12:00:20"), 9), ("2021-09-01", 0)
        ),
        [{"sample": "2021-10-01"}],
    )
    job.deliver(
        make_records("sample power_in", (timestamp_at("12:00:10"), 0.2)),
        make_records("sample power_ac", (timestamp_at("12:00:59"), 50)),
    )
    late_record = {"site_id": 2, "sample": timestamp_at("10:00:00")}
    job.deliver([{**late_record, "power_in": 1}], [late_record], crash_after_write=1)
    consumption_df = balances.current_consumption(store)
    assert collect_sorted_rows(consumption_df, "site_id minute_start consumed_w") == [
        (1, timestamp_at("12:00:00"), 250),
        (2, timestamp_at("10:00:00"), 1000),
    ]


def test_daily_totals_use_no_state_store_and_handle_max_date(rig, store):
    job = rig(partial(balances.stream_daily_output, store=store), METER, INVERTER)
    columns = "sample kwh_out_1 kwh_out_2"
    job.deliver(
        make_records(
            columns, (timestamp_at("23:00:00"), 5, 0), ("9999-12-31 23:59:59", 0, 0)
        ),
        [],
    )
    job.deliver(make_records(columns, ("2021-06-06", 3, 0)), [], crash_after_write=1)
    assert collect_sorted_rows(balances.current_daily(store), "day exported_wh") == [
        ("2021-06-07", 2000)
    ]
    assert job.query.lastProgress["stateOperators"] == []


def test_live_status_matches_backfill_after_each_batch_of_either_feed(rig, store):
    rng = random.Random(0)
    midnight = datetime(2021, 6, 7)
    timestamps = [
        midnight + timedelta(day, 60 * minute)
        for day in range(3)
        for minute in (-5, -2, 0, 2, 600, 605, 1200)
    ]
    meter = [
        {
            "arrived_at": midnight,
            "sample": sample,
            **{name: rng.randrange(99) for name in METER.names[2:8]},
        }
        for sample in timestamps
    ]
    inverter = [
        {
            "received_at": sample + timedelta(0, 10),
            "payload": frame({61: index}, lifetime=rng.randrange(999)),
        }
        for index, sample in enumerate(rng.sample(timestamps, 12))
    ]
    rng.shuffle(meter)
    meter, inverter = (
        [{**row, "arrival_id": n, "frame_id": n} for n, row in enumerate(rows)]
        for rows in (meter, inverter)
    )

    job = rig(
        lambda parsed, frames, schedule: status.stream_status(
            parsed, store, schedule, frames
        ),
        ARRIVALS,
        FRAMES,
    )
    batches = zip(
        (meter[:14], [], meter[14:17], [], meter[17:]),
        (inverter[:6], inverter[6:8], [], inverter[8:10], inverter[10:]),
    )
    for index, batch in enumerate(batches):
        job.deliver(*batch, crash_after_write=4 if index == 3 else None)
        expected = collect_sorted_rows(
            compute_status_history(store.meter.read(), store.inverter.read())
        )
        assert (
            expected
            and collect_sorted_rows(status.status_table(store).read()) == expected
        )


def test_status_reflects_external_inverter_writes_and_handles_extreme_dates(
    spark, rig, store
):
    job = rig(partial(status.stream_status, store=store), ARRIVALS)
    columns = "arrival_id arrived_at sample"
    job.deliver(
        make_records(
            columns,
            (1, "2021-07-01", "2021-06-06 08:01:00"),
            (2, "2021-07-01", timestamp_at("12:00:00")),
        )
    )
    store.inverter.append(
        table(spark, INVERTER, "sample power_ac", (timestamp_at("12:00:10"), 900))
    )
    job.deliver(
        make_records(
            columns,
            (3, "2021-07-01", "9999-12-31 23:59:59"),
            (4, "2021-07-01", "0001-01-01"),
        )
    )
    assert collect_sorted_rows(status.status_table(store).read(), "slot power_ac") == [
        (timestamp_at("12:00:00"), 900)
    ]


def test_in_order_readings_rescan_only_a_short_lookback_window(rig, store, monkeypatch):
    def deliver(*samples: str) -> None:
        rows = [
            {"sample": sample, "received_at": sample, "payload": frame()}
            for sample in samples
        ]
        job.deliver(
            *2
            * [
                [
                    {**row, "arrival_id": 1, "frame_id": 1, "arrived_at": "2021-07-01"}
                    for row in rows
                ]
            ]
        )

    job = rig(
        lambda parsed, frames, schedule: status.stream_status(
            parsed, store, schedule, frames
        ),
        ARRIVALS,
        FRAMES,
    )
    deliver("2021-06-06 23:00:00", timestamp_at("08:00:00"), timestamp_at("11:59:00"))
    original_read, read_calls = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, days=None: read_calls.append((table.layout, days))
        or original_read(table, days),
    )
    deliver(timestamp_at("12:00:00"))
    scan_starts = [
        span.start
        for layout, days in read_calls
        if layout in FEEDS.values()
        for span in days.values()
    ]
    assert str(min(scan_starts)) == timestamp_at("11:53:00")
    assert collect_sorted_rows(status.status_table(store).read(), "slot") == [
        (timestamp_at("08:00:00"),),
        (timestamp_at("12:00:00"),),
    ]


@pytest.fixture
def followed(spark, rig, store) -> StreamHarness:
    """Return a status stream that has processed June 1-20 for two sites, with two files per date partition."""
    for time_of_day in ("00:00:00", "12:00:00"):
        rows = [
            (site_id, f"2021-06-{day:02d} {time_of_day}", day)
            for site_id in (1, 2)
            for day in range(1, 21)
        ]
        store.meter.append(table(spark, METER, "site_id sample kwh_in_1", *rows))
        store.inverter.append(
            table(spark, INVERTER, "site_id sample yield_total", *rows)
        )
    job = rig(partial(status.stream_status, store=store), ARRIVALS)
    job.deliver([])
    return job


def make_arrival_rows(sample: str) -> list[dict]:
    return [
        {"arrival_id": 1, "arrived_at": "2021-07-01", "sample": sample, "kwh_in_1": 50}
    ]


def assert_matches_backfill(store) -> None:
    expected = collect_sorted_rows(
        compute_status_history(store.meter.read(), store.inverter.read())
    )
    assert (
        expected and collect_sorted_rows(status.status_table(store).read()) == expected
    )


def test_batch_lists_only_nearby_partitions_after_compaction_and_restart(
    followed, store, monkeypatch
):
    for readings in (store.meter, store.inverter):
        readings.compact(date.max)
    # This batch also compacts every table that the stream writes.
    followed.schedule = Schedule(
        followed.schedule.progress, every=None, compact_every=1
    )
    monkeypatch.setattr(MergeOnReadTable.__init__, "__defaults__", ("day", 1))
    with recorded_reads() as locations:
        followed.deliver(make_arrival_rows("2021-06-20 12:05:00"))
    names = {
        Path(location).name for location in locations if "_staging" not in location
    }
    assert {name for name in names if not name.startswith("day=")} == {"versions"}
    assert {
        Path(location).name for location in locations if "_readings" in location
    } == {"day=2021-06-20"}
    assert_matches_backfill(store)


def test_external_deletes_remove_slots_and_next_day_baseline(followed, store):
    store.meter.rewrite(lambda df: df.filter("site_id = 1"), [date(2021, 6, 5)])
    store.inverter.rewrite_as_empty([date(2021, 6, 10)])
    followed.deliver([], crash_after_write=1)
    assert (
        status.status_table(store)
        .read()
        .filter("site_id = 2 AND day(slot) IN (5, 6)")
        .isEmpty()
    )
    assert_matches_backfill(store)
    followed.deliver([{**make_arrival_rows("2021-06-06 12:05:00")[0], "site_id": 2}])
    assert_matches_backfill(store)


def test_rows_written_by_failed_attempt_update_status_on_retry(followed, store):
    for write_number in (1, 3, 4):
        followed.deliver(
            make_arrival_rows(f"2021-06-0{write_number + 1} 12:05:00"),
            crash_after_write=write_number,
        )
    assert_matches_backfill(store)


def test_stream_compacts_closed_partitions(rig, store, monkeypatch):
    monkeypatch.setattr(runner, "SPARE_FILES", 0)
    job = rig(partial(ingest.stream_inverter_ingest, store=store), FRAMES)
    job.schedule = Schedule(job.schedule.progress, every=None, compact_every=2)
    for hour in (10, 11):
        frame_rows = ((1, f"2021-06-0{day} {hour}:00", frame()) for day in (6, 7))
        job.deliver(make_records("frame_id received_at payload", *frame_rows))
    assert [
        files.number for _, files in sorted(store.inverter.inventory().items())
    ] == [1, 2]
    assert store.inverter.read().count() == 4


def test_open_session_is_visible_and_extends_without_double_counting(rig, store):
    job = rig(partial(sessions.stream_production_sessions, store=store), INVERTER)
    sessions_table = sessions.sessions_table(store)
    columns = "session_start session_end reading_count"
    job.deliver(make_records("sample power_ac", (timestamp_at("08:00:00"), 5)))
    assert collect_sorted_rows(sessions_table.read(), columns) == [
        (timestamp_at("08:00:00"), timestamp_at("08:00:00"), 1)
    ]
    second_batch = make_records(
        "sample power_ac",
        (timestamp_at("09:29:59"), 5),
        (timestamp_at("10:00:00"), 0),
        (timestamp_at("10:59:59"), 5),
    )
    job.deliver(second_batch, crash_after_write=2)
    assert collect_sorted_rows(sessions_table.read(), columns) == [
        (timestamp_at("08:00:00"), timestamp_at("09:29:59"), 2),
        (timestamp_at("10:59:59"), timestamp_at("10:59:59"), 1),
    ]


def test_running_stream_stays_correct_across_compaction(spark, store, tmp_path):
    def deliver(minute: int) -> None:
        write_parquet(
            tmp_path / "staged.parquet",
            INVERTER,
            [{"sample": timestamp_at(f"08:{minute:02d}:00"), "power_ac": 1}],
        )
        (tmp_path / "staged.parquet").rename(input_dir / f"{minute}.parquet")

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    schedule = Schedule(str(tmp_path / "progress"), every="10 milliseconds")
    query = sessions.stream_production_sessions(
        read_stream(spark, str(input_dir), INVERTER), store, schedule
    )
    try:
        for minute in range(18):
            deliver(minute)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        sessions.sessions_table(store).read(), "session_end reading_count"
    ) == [(timestamp_at("08:17:00"), 18)]
    assert len(list(Path(store.folder).rglob("*.parquet"))) < 5


def test_alert_opens_during_inactivity_and_closes_when_site_resumes(rig, store):
    job = rig(partial(sessions.stream_silent_sites, store=store), ARRIVALS)

    def deliver_and_read_alerts(*deliveries: tuple, **kwargs) -> list[tuple]:
        job.deliver(make_records("site_id arrived_at", *deliveries), **kwargs)
        return collect_sorted_rows(sessions.silences_table(store).read())

    assert (
        deliver_and_read_alerts(
            (1, timestamp_at("08:00:00")), (2, timestamp_at("09:00:00"))
        )
        == []
    )
    assert deliver_and_read_alerts(
        (2, timestamp_at("09:00:00.000001")), crash_after_write=2
    ) == [(1, timestamp_at("08:00:00"), timestamp_at("09:00:00"), None)]
    assert deliver_and_read_alerts((1, timestamp_at("09:30:00"))) == [
        (
            1,
            timestamp_at("08:00:00"),
            timestamp_at("09:00:00"),
            timestamp_at("09:30:00"),
        )
    ]


def test_area_power_keeps_first_delivery_and_weights_sites_equally(
    rig, store, tmp_path
):
    sites = write_parquet(
        tmp_path / "sites.parquet",
        SITES,
        make_records("site_id grid_area", (1, "north"), (2, "north")),
    )
    job = rig(partial(arrivals.stream_area_power, sites=sites, store=store), ARRIVALS)
    columns = "arrival_id site_id sample power_in power_out"
    job.deliver(
        make_records(
            columns,
            (1, 1, timestamp_at("12:00:00"), 1, 0),
            (2, 1, timestamp_at("12:01:00"), None, 0),
        )
    )
    second_batch = make_records(
        columns,
        (3, 1, timestamp_at("12:01:00"), 50, 0),
        (4, 1, timestamp_at("12:02:00"), 3, 0),
        (5, 2, timestamp_at("12:04:59"), 5, 1),
    )
    job.deliver(second_batch, crash_after_write=1)
    assert collect_sorted_rows(arrivals.areas_table(store).read()) == [
        ("north", timestamp_at("12:00:00"), 2, 3, 7, 1)
    ]


@pytest.mark.parametrize("crash", [1, 2])
def test_audit_compares_against_first_delivery_across_batches(rig, store, crash):
    job = rig(partial(arrivals.stream_arrival_audit, store=store), ARRIVALS)
    deliveries = [("12:00:00", value) for value in (1, 2, 2, 1)]
    deliveries += [
        (time_of_day, 1) for time_of_day in ("11:59:59", "12:01:00", "12:02:00", None)
    ]
    rows = [
        {
            "arrival_id": arrival_id,
            "arrived_at": timestamp_at("13:00:00"),
            "sample": time_of_day and timestamp_at(time_of_day),
            "kwh_in_1": value,
        }
        for arrival_id, (time_of_day, value) in enumerate(deliveries)
    ]
    job.deliver(rows[:2])
    job.deliver(rows[2:], crash_after_write=crash)
    audit = collect_sorted_rows(
        arrivals.audit_table(store).read(), "arrival_id verdict too_late"
    )
    assert [
        row[1] for row in audit
    ] == "fresh conflict conflict replay out_of_order fresh fresh no_time".split()
    assert [row[2] for row in audit] == [
        False,
        False,
        False,
        False,
        True,
        False,
        False,
        None,
    ]
