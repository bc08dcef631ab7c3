"""Tests that block-wise operators match sequential per-key reference implementations."""

import statistics
from datetime import date, datetime, timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lead, lit, zeroifnull

from suntally.operators.automaton import with_state
from suntally.operators.ordering import (
    first_row_per_key,
    nearest,
    with_lead_lag,
    with_running_aggregates,
)
from suntally.operators.quantiles import exact_medians
from suntally.operators.ranges import TimeRange, filter_by_time_range, with_day
from suntally.operators.spans import runs, session_pieces, sessionise
from suntally.schemas import METER, Layout
from tests.builders import collect_sorted_rows, table

SERIES = Layout(
    {"site_id": "bigint", "sample": "timestamp_ntz", "value": "int", "moves": "string"},
    (),
)
GAP = timedelta(hours=5)


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate a skewed time series with one hot key, one single-row key, and one to many rows per date."""
    rng, rows = Random(1), []
    for site_id, row_count in ((1, 1500), (2, 60), (3, 1)):
        timestamp = datetime(2021, 1, 1)
        for _ in range(row_count):
            timestamp += timedelta(minutes=rng.choice((1, 1, 1, 60, 300, 301, 2000)))
            value = rng.choice((None, 1, 2, 3))
            transitions = rng.choice(("120", "120", "021", "102"))
            rows.append((site_id, str(timestamp), value, transitions))
    return rows


@pytest.fixture(scope="module")
def series(spark, points):
    return with_day(
        table(spark, SERIES, "site_id sample value moves", *points)
    ).withColumn("size", lit(1))


def reference_spans(points, is_same_state) -> list[tuple]:
    spans = []
    for previous, point in zip([None, *points], points):
        within_gap = (
            previous
            and datetime.fromisoformat(point[1]) - datetime.fromisoformat(previous[1])
            <= GAP
        )
        if within_gap and previous[0] == point[0] and is_same_state(previous, point):
            spans[-1] = (*spans[-1][:2], point[1], spans[-1][3] + 1)
        else:
            spans.append((point[0], point[1], point[1], 1))
    return spans


@pytest.mark.parametrize("offsets", [{"a": -1}, {"a": 1}, {"a": -3, "b": -1, "c": 2}])
def test_with_lead_lag_matches_per_key_window(series, offsets):
    key_window = Window.partitionBy("site_id").orderBy("sample")
    expected_df = series.withColumns(
        {
            name: lead("value", offset).over(key_window)
            for name, offset in offsets.items()
        }
    )
    actual_df = with_lead_lag(
        series, ["site_id"], "day", "sample", col("value"), **offsets
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_running_aggregates_match_per_key_window(series):
    preceding_aggs = {}
    following_aggs = {}
    expected_cols = {}
    for agg_fn in (F.sum, F.min, F.max, nearest):
        for aggs, order in (
            (preceding_aggs, asc("sample")),
            (following_aggs, desc("sample")),
        ):
            name = f"c{len(expected_cols)}"
            aggs[name] = (agg_fn, "value")
            window = (
                Window.partitionBy("site_id")
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            value = agg_fn("value").over(window)
            expected_cols[name] = zeroifnull(value) if agg_fn is F.sum else value
    actual_df = with_running_aggregates(
        series,
        ["site_id"],
        "day",
        "sample",
        earlier=preceding_aggs,
        later=following_aggs,
    )
    columns = f"site_id sample {' '.join(expected_cols)}"
    assert collect_sorted_rows(actual_df, columns) == collect_sorted_rows(
        series.withColumns(expected_cols), columns
    )


def test_first_row_per_key_keeps_entire_row_including_nulls(series, points):
    first_rows_df = first_row_per_key(
        series.drop("day", "size"), ["site_id"], "sample", count("*").alias("rows")
    )
    groups = [list(group) for _, group in groupby(points, itemgetter(0))]
    assert collect_sorted_rows(first_rows_df) == [
        (*group[0], len(group)) for group in groups
    ]


def test_runs_continue_across_midnight(series, points):
    runs_df = runs(series, ["site_id"], "moves", GAP, {"size": F.sum})
    assert collect_sorted_rows(
        runs_df, "site_id started_at ended_at size"
    ) == reference_spans(points, lambda a, b: a[3] == b[3])


def test_sessions_continue_across_buckets(series, points):
    measures = {"size": F.sum}
    sessions_df = sessionise(
        session_pieces(series, ["site_id"], "sample", GAP, measures),
        ["site_id"],
        GAP,
        measures,
    )
    assert collect_sorted_rows(
        sessions_df, "site_id started_at ended_at size"
    ) == reference_spans(points, lambda a, b: True)


def test_with_state_matches_reference_when_state_depends_on_full_history(
    series, points
):
    expected = []
    for _, group in groupby(points, itemgetter(0)):
        state = 0
        for site_id, sample, _, transitions in group:
            expected.append((site_id, sample, state))
            state = int(transitions[state])
    assert (
        collect_sorted_rows(
            with_state(series, ["site_id"], "day", "sample"), "site_id sample state"
        )
        == expected
    )


def test_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        key: [
            rng.choice((0.0, 1.0, 1.0001, rng.uniform(-1e9, 1e9), rng.random()))
            for _ in range(key)
        ]
        for key in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, key, statistics.median(values)) for key, values in groups.items()
    ]


@pytest.mark.parametrize(
    ("span", "kept"),
    [
        (TimeRange(datetime(2021, 1, 2), datetime(2021, 1, 3)), [1, 2, 3]),
        (TimeRange.dates(date(2021, 1, 1), date(2021, 1, 2)), [0, 1, 2]),
        (TimeRange.dates(date(2021, 1, 2)), [1, 2]),
        (TimeRange.trailing(datetime(2021, 1, 3), timedelta(days=1)), [2, 3]),
    ],
)
def test_time_range_bounds_are_inclusive_except_trailing_start(spark, span, kept):
    timestamps = (
        "2021-01-01 23:59:59.999999",
        "2021-01-02",
        "2021-01-02 23:59:59.999999",
        "2021-01-03",
    )
    meter_df = table(spark, METER, "site_id sample", *enumerate(timestamps))
    assert collect_sorted_rows(filter_by_time_range(meter_df, span), "site_id") == [
        (site_id,) for site_id in kept
    ]


def test_time_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        TimeRange.dates(date(2021, 1, 2), date(2021, 1, 1))
