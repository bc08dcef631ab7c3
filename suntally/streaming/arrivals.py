"""Streaming area power aggregation and auditing of meter arrivals.

Both jobs must detect duplicate keys of any age. To avoid an unbounded state store, they look keys up in a
persisted table, scanning only the time ranges covered by each batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from suntally.energy.sites import with_area
from suntally.energy.slots import SITE_SLOT_KEY, SLOT
from suntally.functions.clock import HOUR, MICROSECOND, floor_time, interval
from suntally.ingest.arrivals import deduplicate_arrivals
from suntally.operators.ordering import with_running_aggregates
from suntally.schemas import ARRIVALS, METER, METER_VALUES, READING_KEY, SITES, Layout
from suntally.session import cached
from suntally.sources.fleet import read_files
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.store import Store
from suntally.sources.tables import InsertResult, Table
from suntally.streaming.runner import Schedule

AREA_POWER = Layout(
    {
        "grid_area": "string",
        "slot": "timestamp_ntz",
        "site_count": "bigint",
        "reading_count": "bigint",
        "import_kw": "double",
        "export_kw": "double",
    },
    ("grid_area", "slot"),
    "slot",
)

FIRST_POWER_READINGS = METER.only("power_in", "power_out")

# The audit retains the delivered values so that conflicts can be investigated.
ARRIVAL_AUDIT = Layout(
    {**ARRIVALS.columns, "verdict": "string", "too_late": "boolean"},
    ARRIVALS.key,
    "sample",
)

LATEST_SAMPLE = Layout({"site_id": "bigint", "sample": "timestamp_ntz"}, ("site_id",))

ARRIVALS_PER_BLOCK = 65_536


def areas_table(store: Store) -> MergeOnReadTable:
    return store.live_table("areas", AREA_POWER)


def audit_table(store: Store) -> Table:
    return store.table("arrival_audit", ARRIVAL_AUDIT)


def stream_area_power(
    arrivals: DataFrame, sites: str, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Upsert grid import and export per area and five-minute slot into ``areas_table``.

    Only the first arrival per key counts. Area totals sum per-site averages, so polling frequency adds no weight.
    The site registry at ``sites`` is reloaded for each batch, so new sites are mapped to their area immediately.
    """
    table = areas_table(store)
    power_table = Table(
        store.spark, f"{schedule.progress}/powers", FIRST_POWER_READINGS, store.split
    )
    slot = floor_time("sample", SLOT).alias("slot")

    def write_batch(batch_df: DataFrame, batch_id: int) -> list[InsertResult]:
        slot_bounds = explode(array(slot, slot + interval(SLOT - MICROSECOND)))
        time_ranges = power_table.days_of(batch_df.select(slot_bounds.alias("sample")))
        insert_result = power_table.insert_absent(
            deduplicate_arrivals(batch_df), time_ranges
        )
        site_means_df = (
            power_table.read(time_ranges)
            .dropna()
            .select("*", slot)
            .join(batch_df.select(slot).distinct(), "slot", "left_semi")
            .groupBy(*SITE_SLOT_KEY)
            .agg(
                count("*").alias("reading_count"),
                expr("avg(double(power_in)) AS import_kw"),
                expr("avg(double(power_out)) AS export_kw"),
            )
        )
        area_totals_df = (
            with_area(site_means_df, read_files(store.spark, sites, SITES))
            .groupBy(*AREA_POWER.key)
            .agg(
                count("*").alias("site_count"),
                *(F.sum(name).alias(name) for name in site_means_df.columns[2:]),
            )
        )
        table.upsert(area_totals_df, batch_id, time_ranges)
        return [insert_result]

    timestamped_df = arrivals.filter("sample IS NOT NULL").select(
        "arrival_id", *FIRST_POWER_READINGS.names
    )
    return schedule.start(timestamped_df, write_batch)


def stream_arrival_audit(
    arrivals: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Append every arrival with its verdict to ``audit_table``. Input must arrive in ``arrival_id`` order."""
    table = audit_table(store)
    state_table = schedule.memory(store.spark, LATEST_SAMPLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> list[InsertResult]:
        with cached(batch_df):
            time_ranges = table.days_of(batch_df)
            state_df = state_table.read(
                before=batch_id, matching=batch_df.select("site_id").distinct()
            )
            history_df = table.read(time_ranges).join(
                batch_df.select(*READING_KEY).distinct(), list(READING_KEY), "left_semi"
            )
            insert_result = table.insert_absent(
                audit_arrivals(batch_df, history_df, state_df),
                time_ranges,
                keys=batch_df,
            )
            samples_df = batch_df.select(*READING_KEY).union(state_df)
            state_table.upsert(
                samples_df.groupBy("site_id").agg(F.max("sample").alias("sample")),
                batch_id,
            )
        return [insert_result]

    return schedule.start(arrivals, write_batch)


def audit_arrivals(
    arrivals: DataFrame, history_df: DataFrame, latest_samples_df: DataFrame
) -> DataFrame:
    """Classify ``arrivals`` against earlier arrivals for the same dates and each site's latest known sample.

    A duplicate key is a ``replay`` if its values match the first arrival, and a ``conflict`` otherwise. A
    new key is ``out_of_order`` if the site has already sent a later sample, and ``fresh`` otherwise. ``too_late``
    flags rows that arrived too late for the hourly status.
    """
    # Partition by blocks of arrival ids to avoid skew from a high-volume site or a heavily duplicated key.
    block = expr(f"arrival_id div {ARRIVALS_PER_BLOCK} AS block")
    values = struct(*METER_VALUES)
    first_arrivals_df = (
        arrivals.unionByName(history_df, allowMissingColumns=True)
        .groupBy(*READING_KEY, block)
        .agg(F.min(struct("arrival_id", values.alias("values"))).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy(*READING_KEY)))
    )
    # Samples from previous batches get their own block, which sorts before every arrival.
    state_df = latest_samples_df.withColumn("block", lit(-(2**63)))
    combined_df = arrivals.select("*", block).unionByName(
        state_df, allowMissingColumns=True
    )
    is_duplicate = col("first.arrival_id") < col("arrival_id")
    verdict = (
        when(col("sample").isNull(), "no_time")
        .when(is_duplicate & (col("first.values") == values), "replay")
        .when(is_duplicate, "conflict")
        .when(col("newest") > col("sample"), "out_of_order")
        .otherwise("fresh")
    )
    return (
        with_running_aggregates(
            combined_df,
            ["site_id"],
            "block",
            "arrival_id",
            earlier={"newest": (F.max, "sample")},
        )
        .filter("arrival_id IS NOT NULL")
        .join(first_arrivals_df, [*READING_KEY, "block"], "left")
        .withColumns(
            {
                "verdict": verdict,
                "too_late": expr("arrived_at - sample") > interval(HOUR),
            }
        )
        .selectExpr(*ARRIVAL_AUDIT.names)
    )
