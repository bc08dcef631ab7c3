import shutil
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest

from suntally.cli import main
from suntally.schemas import METER, SITES, Layout
from suntally.session import settings_applied, get_shared_dir, create_work_dir
from suntally.sources.fleet import Fleet, read_files
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.tables import Table
from tests.builders import collect_sorted_rows, table, write_parquet
from tests.failures import stopped_at_write

NOTES = Layout(
    {"site_id": "bigint", "day": "date", "note": "string"}, ("site_id", "day"), "day"
)
JAN_1 = "2021-01-01"
JAN_2 = "2021-01-02"
FEB_1 = "2021-02-01"


def make_notes_df(spark, *rows):
    return table(spark, NOTES, "site_id day note", *rows)


@pytest.fixture(params=["day", "month"])
def stored(request, spark, tmp_path):
    notes_table = Table(spark, str(tmp_path), NOTES, request.param)
    notes_table.append(
        make_notes_df(
            spark, (1, JAN_1, "a"), (2, JAN_1, "b"), (1, JAN_2, "c"), (1, FEB_1, "d")
        )
    )
    return notes_table


def february_files(tmp_path):
    return sorted(tmp_path.glob(f"*={FEB_1}/*"))


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path / "missing"), METER).read()
    assert df.isEmpty()
    assert df.dtypes == list(METER.adding(day="date").columns.items())


def test_insert_absent_preserves_existing_rows_and_other_partitions(
    spark, stored, tmp_path
):
    files_before = february_files(tmp_path)
    stored.insert_absent(make_notes_df(spark, (1, JAN_1, "late"), (3, JAN_1, "e")))
    assert collect_sorted_rows(stored.read([date(2021, 1, 1)]), "note") == [
        ("a",),
        ("b",),
        ("e",),
    ]
    assert february_files(tmp_path) == files_before


def test_upsert_replaces_only_matching_keys(spark, stored, tmp_path):
    files_before = february_files(tmp_path)
    Table(spark, stored.location, NOTES).upsert(
        make_notes_df(spark, (1, JAN_1, "z"), (3, JAN_1, "e"))
    )
    assert collect_sorted_rows(stored.read(), "note") == [
        ("b",),
        ("c",),
        ("d",),
        ("e",),
        ("z",),
    ]
    assert february_files(tmp_path) == files_before
    assert not list(tmp_path.glob("_staging/*"))


def test_rewrite_interrupted_between_delete_and_rename_is_recovered_once(
    spark, stored, tmp_path
):
    with stopped_at_write(1):
        stored.upsert(make_notes_df(spark, (1, JAN_1, "z")))
    shutil.rmtree(next(tmp_path.glob(f"*={JAN_1}")))

    stored.insert_absent(make_notes_df(spark, (2, JAN_1, "late"), (3, JAN_1, "e")))
    stored.recover()
    assert collect_sorted_rows(stored.read(), "note") == [
        ("b",),
        ("c",),
        ("d",),
        ("e",),
        ("z",),
    ]


def test_orphan_files_from_killed_job_are_never_committed(spark, stored, tmp_path):
    partition_dir = next(tmp_path.glob(f"*={JAN_1}")).name
    committed_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202101010000_0001_m_000000"
    )
    write_parquet(
        committed_task_dir / partition_dir / "part-0.parquet",
        NOTES,
        [{"site_id": 3, "day": JAN_1, "note": "e"}],
    )
    stored.insert_absent(make_notes_df(spark, (3, JAN_1, "e")))
    assert stored.read().filter("site_id = 3").count() == 1


def test_insert_absent_matches_existing_rows_with_null_date(spark, tmp_path):
    notes_table = Table(
        spark, str(tmp_path), Layout(NOTES.columns, ("site_id",), "day")
    )
    for note in ("first", "second"):
        notes_table.insert_absent(make_notes_df(spark, (1, None, note)))
    assert collect_sorted_rows(notes_table.read()) == [(1, None, "first")]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    write_parquet(tmp_path / "plain.parquet", NOTES, [{"day": JAN_1}])
    with pytest.raises(ValueError, match="holds other files"):
        Table(spark, str(tmp_path), NOTES).overwrite(
            make_notes_df(spark, (1, JAN_1, "a"))
        )


def test_revisions_stay_correct_after_retries_and_compaction(spark, tmp_path):
    notes_table = MergeOnReadTable(spark, str(tmp_path), NOTES, compact_every=3)
    notes_table.upsert(
        make_notes_df(spark, (1, JAN_1, "0"), (2, JAN_1, "gone"), (3, FEB_1, "kept")), 0
    )
    notes_table.upsert(
        make_notes_df(spark, (1, JAN_1, "1"), (2, JAN_1, None)).selectExpr(
            "*", "site_id = 2 AS withdrawn"
        ),
        1,
    )
    for revision in (2, 3, 3):
        notes_table.upsert(make_notes_df(spark, (1, JAN_1, str(revision))), revision)
    assert collect_sorted_rows(notes_table.read(), "note") == [("3",), ("kept",)]
    assert collect_sorted_rows(notes_table.read(before=3), "note") == [
        ("2",),
        ("kept",),
    ]
    assert (
        spark.read.parquet(str(tmp_path)).filter("note IN ('0', '1', 'gone')").isEmpty()
    )


def test_small_upserts_do_not_rewrite_large_partition(spark, tmp_path):
    notes_table = MergeOnReadTable(spark, str(tmp_path), NOTES, compact_every=1)
    notes_table.upsert(
        make_notes_df(spark, *((site_id, JAN_1, "0") for site_id in range(10))), 0
    )
    notes_table.upsert(make_notes_df(spark, (1, JAN_1, "1")), 1)
    compacted_files = set(tmp_path.glob("day=*/*"))
    notes_table.upsert(make_notes_df(spark, (1, JAN_1, "2")), 2)
    assert compacted_files < set(tmp_path.glob("day=*/*"))


def test_table_without_date_partitioning_is_fully_compacted(spark, tmp_path):
    notes_table = MergeOnReadTable(
        spark, str(tmp_path), Layout(NOTES.columns, ("site_id",)), compact_every=2
    )
    for revision in range(3):
        notes_table.upsert(make_notes_df(spark, (1, JAN_1, str(revision))), revision)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "note") == [
        ("1",),
        ("2",),
    ]


def test_retried_revision_replaces_previous_attempt(spark, tmp_path):
    notes_table = MergeOnReadTable(spark, str(tmp_path), NOTES)
    for note in "cab":
        notes_table.upsert(make_notes_df(spark, (1, JAN_1, note)), 0)
        assert collect_sorted_rows(notes_table.read(), "note") == [(note,)]


def test_batch_time_filter_is_pushed_down_and_keeps_matches_across_dates(spark, store):
    timestamps = [
        datetime(2021, 6, 1) + timedelta(day * day, 3600 * hour)
        for day in range(12)
        for hour in (8, 12)
    ]
    store.meter.append(table(spark, METER, "sample", *zip(timestamps)))
    single_day, many_days = (
        store.meter.days_of(table(spark, METER, "sample", *zip(batch)))
        for batch in (timestamps[1:2], timestamps[1::2])
    )
    scan = (
        store.meter.read(single_day)
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert "GreaterThanOrEqual(sample,2021-06-01T12:00)" in scan.metadata().apply(
        "PushedFilters"
    )
    assert (
        set(timestamps[1::2])
        <= {row.sample for row in store.meter.read(many_days).collect()}
        < set(timestamps)
    )


def test_compaction_merges_only_closed_fragmented_partitions_and_resumes_after_crash(
    spark, store
):
    for minute, days in enumerate(((1, 2, 3), (2, 3), (2, 3))):
        store.meter.append(
            table(
                spark,
                METER,
                "sample kwh_in_1",
                *((f"2021-06-0{d} 12:0{minute}", d) for d in days),
            )
        )
    rows = collect_sorted_rows(store.meter.read())
    before = store.meter.inventory()
    command = ["compact", "--source", store.meter.location, "--today", "2021-06-03"]
    with stopped_at_write(1):
        main(command)
    main(command)
    after = store.meter.inventory()
    assert {
        day.day: files.number for day, files in after.items() if files != before[day]
    } == {2: 1}
    assert collect_sorted_rows(store.meter.read()) == rows


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    notes_table = Table(spark, str(tmp_path), NOTES)
    for part in range(4):
        notes_table.append(
            make_notes_df(
                spark, *((site_id, JAN_1, "x") for site_id in range(part, 400, 4))
            )
        )
    notes_table.compact(
        date.max, file_bytes=notes_table.inventory()[date(2021, 1, 1)].size // 3 + 1
    )
    assert (
        len(notes_table.read().inputFiles()) in (2, 3)
        and notes_table.read().count() == 400
    )


def test_partition_version_changes_on_data_writes_but_not_on_compaction(spark, store):
    def get_changed_days(write) -> set[int]:
        before = store.meter.versions()
        write()
        return {
            day.day
            for day, version in store.meter.versions().items()
            if before.get(day) != version
        }

    def make_readings(*samples: str):
        return table(
            spark, METER, "sample", *((f"2021-06-0{sample}",) for sample in samples)
        )

    def run_interrupted_insert() -> None:
        with stopped_at_write(1, after_writing=True):
            store.meter.insert_absent(make_readings("3 12:00"))

    assert get_changed_days(
        lambda: store.meter.append(make_readings("1 12:00", "2 12:00"))
    ) == {1, 2}
    assert get_changed_days(
        lambda: store.meter.insert_absent(make_readings("2 13:00"))
    ) == {2}
    assert (
        get_changed_days(lambda: store.meter.compact(date.max)) == set()
        and len(store.meter.read().inputFiles()) == 2
    )
    assert get_changed_days(
        lambda: store.meter.rewrite(lambda df: df.limit(1), [date(2021, 6, 2)])
    ) == {2}
    assert get_changed_days(
        lambda: store.meter.rewrite_as_empty([date(2021, 6, 1)])
    ) == {1}
    assert get_changed_days(run_interrupted_insert) == {3}
    # The partition may have been read before the interrupted write's rows landed, so the next write bumps its version again.
    assert get_changed_days(lambda: store.meter.insert_absent(make_readings())) == {3}
    assert get_changed_days(lambda: store.meter.insert_absent(make_readings())) == set()


def test_externally_written_table_has_partition_versions(spark, tmp_path):
    write_parquet(
        tmp_path / "day=2021-06-01" / "rows.parquet", METER, [{"sample": "2021-06-01"}]
    )
    meter = Table(spark, str(tmp_path), METER)
    version = meter.insert_absent(
        table(spark, METER, "sample", ("2021-06-02",))
    ).version
    assert meter.versions() == {date(2021, 6, 1): 0, date(2021, 6, 2): version}


def test_compaction_rejects_unknown_schema(stored):
    with pytest.raises(ValueError, match="none of the expected"):
        main(["compact", "--source", stored.location, "--today", "2021-06-03"])


def test_invalid_fleet_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Fleet(spark, str(tmp_path)).readings("meter")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_input_files_are_read_with_declared_schema(spark, tmp_path, file_format):
    layout = SITES.only("capacity_kwp", "contract_start")
    sites = table(
        spark,
        layout,
        "site_id capacity_kwp contract_start",
        (2**40, 9.495, JAN_1),
        (1, None, None),
    )
    sites.write.option("header", True).format(file_format).save(str(tmp_path / "sites"))
    actual = read_files(spark, str(tmp_path / "sites"), layout, file_format)
    assert (actual.dtypes, collect_sorted_rows(actual)) == (
        sites.dtypes,
        collect_sorted_rows(sites),
    )


def test_work_dir_is_created_under_shared_dir(spark):
    assert create_work_dir(spark, "test").startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_do_not_override_session_config_and_are_reverted(spark):
    with settings_applied(
        spark, {"spark.sql.shuffle.partitions": 1, "suntally.test": 2}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("suntally.test"),
        ) == ("8", "2")
    assert spark.conf.get("suntally.test", None) is None
