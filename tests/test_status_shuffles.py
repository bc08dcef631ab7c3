"""Check that the status stream avoids unnecessary shuffles of its readings."""

import re
from functools import partial

from suntally.operators.shuffles import prefilter_by_keys
from suntally.schemas import ARRIVALS, METER
from suntally.session import settings_applied
from suntally.sources.tables import Table
from suntally.streaming import status
from tests.builders import collect_sorted_rows, table
from tests.test_streams import StreamHarness, make_arrival_rows, assert_matches_backfill


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-5000, 5000, 100)
    for num_words, row_limit in ((1, 10_000), (64, 500)):
        filtered_rows = collect_sorted_rows(prefilter_by_keys(df, keys_df, num_words))
        assert (
            set(collect_sorted_rows(keys_df)) <= set(filtered_rows)
            and len(set(filtered_rows)) == len(filtered_rows) < row_limit
        )


def test_first_batch_shuffles_stored_readings_once(spark, store, tmp_path, monkeypatch):
    def count_shuffles_per_meter_scan(node) -> list[int]:
        if re.match(r"FileScan parquet \[[^\]]*power_in", node.simpleString(100)):
            return [0]
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        is_exchange = node.nodeName() == "Exchange"
        return [
            is_exchange + child_shuffles
            for child in children
            for child_shuffles in count_shuffles_per_meter_scan(child)
        ]

    def revisions_spy(*args):
        df = original_revisions(*args)
        shuffle_counts.extend(
            count_shuffles_per_meter_scan(
                df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        return df

    shuffle_counts = []
    original_revisions = status._revisions
    monkeypatch.setattr(status, "_revisions", revisions_spy)
    store.meter.append(
        table(
            spark,
            METER,
            "sample kwh_in_1",
            *((f"2021-06-0{day}", day) for day in (1, 2, 3)),
        )
    )
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        StreamHarness(
            spark, tmp_path, partial(status.stream_status, store=store), ARRIVALS
        ).deliver(make_arrival_rows("2021-06-03 12:00"))
    assert shuffle_counts == [1]
    assert_matches_backfill(store)


def test_load_writes_same_rows_and_dates_as_append_without_shuffle(
    spark, tmp_path, monkeypatch
):
    readings = table(
        spark,
        METER,
        "sample kwh_in_1",
        ("2021-06-30 23:59:59", 1),
        ("2021-07-01", None),
    )
    appended, loaded = (
        Table(spark, str(tmp_path / name), METER, "month")
        for name in ("appended", "loaded")
    )
    appended.append(readings)
    original_write = loaded._write_files
    written_dfs = []
    monkeypatch.setattr(
        loaded,
        "_write_files",
        lambda df, mode: written_dfs.append(df) or original_write(df, mode),
    )
    loaded.load(readings)
    assert (
        "Exchange" not in written_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(loaded.read()) == collect_sorted_rows(appended.read())
    assert loaded.versions().keys() == appended.versions().keys()
