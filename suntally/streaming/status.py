"""Incremental updates of the five-minute status table from the meter and inverter feeds.

Each update is driven by the rows that a batch inserts into the store. The daily aggregates that a slot depends on are
kept as state, one row per site and date, so an in-order reading only requires re-reading the minutes around it.

The stream also tracks the version of each date partition of readings. If anything other than the batch's own inserts
changed that version, the date is fully recomputed. This covers the first batch, partially failed attempts, other
writers, and downsampled or deleted rows. Compaction preserves versions, so it triggers no recomputation. No file list
is kept, and a batch reads only the partition directories of its own and neighbouring dates.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    least,
    sequence,
    struct,
    to_date,
    to_timestamp_ntz,
)
from pyspark.sql.streaming import StreamingQuery

from suntally.energy.slots import SITE_SLOT_KEY
from suntally.energy.status import (
    SITE_SLOT_DAY_KEY,
    STATUS,
    align_readings,
    compute_slot_balances,
    join_days_in_place,
)
from suntally.functions.clock import MINUTE, interval, timestamp_lit
from suntally.jobs import ingest
from suntally.operators.ranges import DailyTimeRanges, expand_dates, collect_time_ranges
from suntally.operators.shuffles import (
    prefilter_by_keys,
    spread,
    estimate_num_partitions,
)
from suntally.schemas import (
    FEEDS,
    INVERTER_VALUES,
    METER_COUNTERS,
    METER_VALUES,
    SITE_DAY,
    Layout,
)
from suntally.session import cached, create_local_dataframe
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.store import VERSIONS, Store, Versions, changed_versions
from suntally.sources.tables import InsertResult
from suntally.streaming.ingest import stream_ingest
from suntally.streaming.runner import Schedule

# Maximum time between a slot and any reading it uses.
SLOT_MARGIN = 3 * MINUTE
# A meter row sets the baseline for the next date, whose final readings can be used by the following midnight slot.
# A row can therefore affect slots this many days ahead, and a slot can depend on rows this many days back.
LOOKAROUND_DAYS = 2

DAY_SUMMARY = Layout(
    {
        "site_id": "bigint",
        "day": "date",
        "metered": "boolean",
        **{name: METER_VALUES[name] for name in METER_COUNTERS},
        **dict.fromkeys(
            ("min_yield_total", "max_yield_total"), INVERTER_VALUES["yield_total"]
        ),
        "last_sample": "timestamp_ntz",
    },
    ("site_id", "day"),
    "day",
)


def status_table(store: Store) -> MergeOnReadTable:
    return store.live_table("status", STATUS)


def stream_status(
    arrivals: DataFrame | None,
    store: Store,
    schedule: Schedule,
    frames: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest the given feeds and keep ``status_table`` consistent with the store's full history.

    The first batch builds the whole table. Later batches write only inserted, updated or deleted slots, however
    late their readings arrive.
    """
    feeds = {
        ingest.ARRIVAL_FEED: arrivals,
        ingest.FRAME_FEED: frames,
        ingest.TELEGRAM_FEED: lines,
    }
    active_feeds = {
        feed: stream for feed, stream in feeds.items() if stream is not None
    }
    return stream_ingest(
        active_feeds,
        store,
        schedule,
        then=partial(_refresh_changed_dates, store, schedule),
    )


def stream_raw_to_status(
    frames: DataFrame, lines: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Run ``stream_status`` on raw inverter frames and serial capture lines."""
    return stream_status(None, store, schedule, frames, lines)


def _refresh_changed_dates(
    store: Store,
    schedule: Schedule,
    insertions: Mapping[ingest.RawFeed, InsertResult],
    batch_id: int,
) -> None:
    version_table = schedule.memory(store.spark, VERSIONS, "versions")
    previous_versions = {
        (row.feed, row.date): row.version
        for row in version_table.read(before=batch_id).collect()
    }
    current_versions = store.versions()
    if not (changed := changed_versions(current_versions, previous_versions)):
        return

    recompute_dates = dict.fromkeys(
        day
        for _, day in changed_versions(
            current_versions, _after(insertions, previous_versions)
        )
    )
    readings = {feed: store.readings(feed).read(recompute_dates) for feed in FEEDS}
    for feed, insertion in insertions.items():
        readings[feed.readings] = readings[feed.readings].union(insertion.added())
    _update_status_table(store, schedule, readings, recompute_dates, batch_id)
    version_table.upsert(
        create_local_dataframe(
            store.spark,
            [(*key, version) for key, version in changed.items()],
            VERSIONS.ddl,
        ),
        batch_id,
    )


def _after(
    insertions: Mapping[ingest.RawFeed, InsertResult], previous_versions: Versions
) -> Versions:
    """Return the expected store versions if ``insertions`` are the only changes since ``previous_versions``."""
    expected = dict(previous_versions)
    for feed, insertion in insertions.items():
        for day in insertion.days:
            if expected.get((feed.readings, day)) == insertion.replaced.get(day):
                expected[feed.readings, day] = insertion.version
    return expected


def _update_status_table(
    store: Store,
    schedule: Schedule,
    readings: dict[str, DataFrame],
    recompute_dates: DailyTimeRanges,
    batch_id: int,
) -> None:
    """Update the status table from ``readings``, which holds the new rows plus all rows for ``recompute_dates``."""
    table = status_table(store)
    summary_table = schedule.memory(store.spark, DAY_SUMMARY, "days", store.split)
    with cached(
        _summarise_new_readings(
            readings["meter"],
            readings["inverter"],
            summary_table.read(recompute_dates, before=batch_id),
        )
    ) as new_summaries:
        if not (affected_dates := summary_table.days_of(new_summaries)):
            return
        lookaround_dates = expand_dates(
            affected_dates, LOOKAROUND_DAYS, LOOKAROUND_DAYS
        )
        stored_summaries = summary_table.read(
            lookaround_dates - recompute_dates.keys(),
            before=batch_id,
            matching=new_summaries.select("site_id"),
        )
        with cached(
            _merge_day_summaries(new_summaries, stored_summaries)
        ) as days, cached(_find_stale_ranges(days)) as stale:
            table.upsert(
                _revisions(days, stale, store, table, batch_id),
                batch_id,
                lookaround_dates,
            )
            is_empty = expr("metered IS NULL AND last_sample IS NULL")
            summary_table.upsert(
                days.filter("stale_from IS NOT NULL").withColumn("withdrawn", is_empty),
                batch_id,
                affected_dates,
            )


def _build_min_max_aggregates() -> list[Column]:
    value_columns = DAY_SUMMARY.names[len(SITE_DAY) :]
    return [
        (F.min if name == "min_yield_total" else F.max)(name).alias(name)
        for name in value_columns
    ]


def _summarise_new_readings(
    meter: DataFrame, inverter: DataFrame, outdated_summaries: DataFrame
) -> DataFrame:
    """Aggregate readings per site and date, including their ``earliest`` and ``latest`` timestamps.

    ``outdated_summaries`` may reflect deleted rows, so each one spans the full time range its date can affect.
    """
    range_bounds_expr = f"explode(array(to_timestamp_ntz(day), to_timestamp_ntz(day + {LOOKAROUND_DAYS}))) AS sample"
    inverter_exprs = (
        "yield_total AS min_yield_total",
        "yield_total AS max_yield_total",
        "sample AS last_sample",
    )
    return (
        meter.selectExpr(*SITE_DAY, "sample", "true AS metered", *METER_COUNTERS)
        .unionByName(
            inverter.selectExpr(*SITE_DAY, "sample", *inverter_exprs),
            allowMissingColumns=True,
        )
        .unionByName(
            outdated_summaries.selectExpr(*SITE_DAY, range_bounds_expr),
            allowMissingColumns=True,
        )
        .groupBy(*SITE_DAY)
        .agg(
            *_build_min_max_aggregates(),
            F.min("sample").alias("earliest"),
            F.max("sample").alias("latest"),
        )
    )


def _merge_day_summaries(
    new_summaries: DataFrame, stored_summaries: DataFrame
) -> DataFrame:
    """Merge new and stored summaries. Those with new readings also get the time range of potentially stale slots."""

    def stored_agg_sql(agg: str, name: str) -> str:
        return f"{agg}({name}) FILTER (WHERE earliest IS NULL)"

    def midnight_sql(day_offset: int) -> str:
        return f"to_timestamp_ntz(date_add(day, {day_offset}))"

    baseline_change_exprs = (
        f"max({name}) IS DISTINCT FROM {stored_agg_sql('max', name)}"
        for name in ("metered", *METER_COUNTERS)
    )
    opening_yield_unchanged = (
        f"min(min_yield_total) <=> {stored_agg_sql('min', 'min_yield_total')}"
    )
    next_metered_day = lead(expr("IF(metered, day, NULL)")).over(
        Window.partitionBy("site_id").orderBy("day")
    )
    # A lower opening yield invalidates the whole date. Any inverter row invalidates the slots after the previous last
    # sample, because they show the daily total. A new baseline matters only if the next date already has meter rows.
    start = f"least(earliest, IF(solar_arrived, coalesce(IF(same_opening, last_before, NULL), {midnight_sql(0)}), NULL))"
    end = f"CASE WHEN new_baseline AND next_metered THEN {midnight_sql(2)} WHEN solar_arrived THEN {midnight_sql(1)} END"
    return (
        new_summaries.unionByName(stored_summaries, allowMissingColumns=True)
        .groupBy(*SITE_DAY)
        .agg(
            *_build_min_max_aggregates(),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            expr(f"{' OR '.join(baseline_change_exprs)} AS new_baseline"),
            expr(f"{opening_yield_unchanged} AS same_opening"),
            expr(f"{stored_agg_sql('max', 'last_sample')} AS last_before"),
            expr(
                "bool_or(earliest IS NOT NULL AND last_sample IS NOT NULL) AS solar_arrived"
            ),
        )
        .withColumn("next_metered", next_metered_day == date_add("day", 1))
        .select(
            *DAY_SUMMARY.names,
            (expr(start) - interval(SLOT_MARGIN)).alias("stale_from"),
            (greatest(expr(end), "latest") + interval(SLOT_MARGIN)).alias("stale_to"),
        )
    )


def _required_time_range() -> tuple[Column, Column]:
    """Return the start and end timestamps of the readings needed to recompute stale slots."""
    start = greatest(
        col("stale_from") - interval(SLOT_MARGIN), timestamp_lit(datetime.min)
    )
    return start, least(
        col("stale_to") + interval(SLOT_MARGIN), timestamp_lit(datetime.max)
    )


def _find_stale_ranges(days: DataFrame) -> DataFrame:
    """Return the stale time range for each site and date that has stale slots or readings they may depend on."""
    return (
        days.filter("stale_from IS NOT NULL")
        .withColumn("day", explode(sequence(*map(to_date, _required_time_range()))))
        .groupBy(*SITE_DAY)
        .agg(
            F.min("stale_from").alias("stale_from"), F.max("stale_to").alias("stale_to")
        )
    )


def _revisions(
    days: DataFrame,
    stale: DataFrame,
    store: Store,
    table: MergeOnReadTable,
    batch_id: int,
) -> DataFrame:
    """Return stale slots whose recomputed status differs from the stored one, which may come from a failed attempt.

    Readings for stale dates are shuffled once, by site and date, and the other inputs are co-partitioned with them.
    """
    start, end = _required_time_range()
    day_start = to_timestamp_ntz("day")
    day_end = expr("to_timestamp_ntz(day + 1) - INTERVAL 1 MICROSECOND")
    bounds = explode(array(greatest(start, day_start), least(end, day_end)))
    read_ranges = collect_time_ranges(stale.select(bounds.alias("time")), "time")

    def prefilter_to_stale_dates(df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, stale.select(*SITE_DAY))

    meter, inverter = (
        prefilter_to_stale_dates(store.readings(feed).read(read_ranges))
        for feed in FEEDS
    )
    num_partitions = (
        estimate_num_partitions(meter.select("day").union(inverter.select("day")))
        or store.spark.sparkContext.defaultParallelism
    )
    stale_ranges = spread(
        stale.withColumnRenamed("day", "slot_day"), num_partitions, *SITE_SLOT_DAY_KEY
    ).hint("merge")

    def select_stale_slots(status_df: DataFrame, alias: str) -> DataFrame:
        joined_df = status_df.join(stale_ranges, SITE_SLOT_DAY_KEY)
        values = struct(*STATUS.names[len(SITE_SLOT_KEY) :])
        return joined_df.filter("slot BETWEEN stale_from AND stale_to").select(
            *SITE_SLOT_KEY, values.alias(alias)
        )

    baselines = prefilter_to_stale_dates(
        days.filter("metered").withColumn("day", date_add("day", 1))
    )
    generation = prefilter_to_stale_dates(days).withColumn(
        "generation", expr("max_yield_total - min_yield_total")
    )
    aligned_df = align_readings(
        meter, inverter, one_per_slot=True, tasks=num_partitions
    )
    stored_df = table.read(
        read_ranges, before=batch_id + 1, only=prefilter_to_stale_dates
    ).withColumn("slot_day", to_date("slot"))
    return (
        select_stale_slots(
            compute_slot_balances(
                aligned_df,
                baselines,
                generation,
                partial(join_days_in_place, num_partitions),
            ),
            "new",
        )
        .join(select_stale_slots(stored_df, "old"), SITE_SLOT_KEY, "full")
        .filter("new IS DISTINCT FROM old")
        .selectExpr(*SITE_SLOT_KEY, "new.*", "new IS NULL AS withdrawn")
    )
