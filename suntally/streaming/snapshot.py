"""Streaming updates of each site's twelve dashboard metrics from the meter and inverter feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from suntally.energy.snapshot import SNAPSHOT, snapshot_figures
from suntally.operators.ranges import with_day
from suntally.schemas import INVERTER_VALUES, METER_COUNTERS, METER_VALUES, SITE_DAY
from suntally.session import cached
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.store import Store
from suntally.streaming.runner import Schedule

COUNTER_EXTREMES = {
    f"{agg}_{name}": (agg, name) for name in METER_COUNTERS for agg in ("min", "max")
}

# Each site's row also stores the state needed to merge later readings: today's min/max values and the candidates
# for the 24-hour rolling maximum of lifetime yield. A monotonically increasing counter needs only one candidate.
STATE_COLUMNS = {
    "metered": "boolean",
    **{alias: METER_VALUES[name] for alias, (_, name) in COUNTER_EXTREMES.items()},
    "yield_today": INVERTER_VALUES["yield_today"],
    "contenders": f"array<struct<sample:timestamp_ntz,yield_total:{INVERTER_VALUES['yield_total']}>>",
}


def snapshot_table(store: Store) -> MergeOnReadTable:
    return store.live_table("snapshot", SNAPSHOT.adding(**STATE_COLUMNS))


def stream_energy_snapshot(
    meter: DataFrame, inverter: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Upsert each site's metrics as of its latest reading into ``snapshot_table``. Readings may arrive out of order."""
    table = snapshot_table(store)
    counter_exprs = (
        f"{name} AS {alias}" for alias, (_, name) in COUNTER_EXTREMES.items()
    )
    readings = meter.selectExpr(
        "site_id", "sample", "true AS metered", *counter_exprs
    ).unionByName(
        inverter.select("site_id", "sample", "yield_today", "yield_total"),
        allowMissingColumns=True,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_compact_readings(batch_df)) as compacted_df:
            state_df = table.read(
                before=batch_id, matching=compacted_df.select("site_id").distinct()
            )
            table.upsert(
                _summarise_sites(
                    compacted_df.unionByName(with_day(_state_to_readings(state_df)))
                ),
                batch_id,
            )

    return schedule.start(readings, upsert_batch)


def current_snapshot(store: Store) -> DataFrame:
    """Return the metrics of sites that have meter rows on the date of their latest reading."""
    return snapshot_table(store).read().filter("metered").selectExpr(*SNAPSHOT.names)


def _state_to_readings(state_df: DataFrame) -> DataFrame:
    """Expand each site's state into a few rows that aggregate to the same result as its full history."""
    today_df = state_df.selectExpr(
        "site_id", "as_of AS sample", "metered", *COUNTER_EXTREMES, "yield_today"
    )
    return today_df.unionByName(
        state_df.selectExpr("site_id", "inline(contenders)"), allowMissingColumns=True
    )


def _build_min_max_aggregates(condition: str) -> list[Column]:
    agg_by_column = {
        "metered": "max",
        "yield_today": "max",
        **{name: agg for name, (agg, _) in COUNTER_EXTREMES.items()},
    }
    return [
        expr(f"{agg}({name}) FILTER (WHERE {condition}) AS {name}")
        for name, agg in agg_by_column.items()
    ]


def _compact_readings(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings to one row per site, date and lifetime yield, without affecting the final metrics."""
    return (
        with_day(readings)
        .groupBy(*SITE_DAY, "yield_total")
        .agg(F.max("sample").alias("sample"), *_build_min_max_aggregates("true"))
    )


def _summarise_sites(compacted_df: DataFrame) -> DataFrame:
    """Compute each site's metrics and state columns."""
    latest_first = Window.partitionBy("site_id").orderBy(desc("sample"))
    later_rows = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_max_candidate = "coalesce(yield_total > highest_later, yield_total IS NOT NULL) AND sample > as_of - INTERVAL 24 HOURS"
    return (
        compacted_df.withColumn("as_of", F.max("sample").over(latest_first))
        .withColumn("highest_later", F.max("yield_total").over(later_rows))
        .groupBy("site_id", "as_of")
        .agg(
            *_build_min_max_aggregates("day = to_date(as_of)"),
            expr(f"max(yield_total) FILTER (WHERE {is_max_candidate}) AS yield_total"),
            expr(
                f"collect_list(struct(sample, yield_total)) FILTER (WHERE {is_max_candidate}) AS contenders"
            ),
        )
        .transform(snapshot_figures)
    )
