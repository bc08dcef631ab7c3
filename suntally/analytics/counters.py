"""Detection and correction of lifetime counter anomalies: dips, spikes and resets after a device replacement.

In this module a reading is a struct of its timestamp ``at``, in microseconds, and its value ``wh``. Integers
are as exact as decimals, and much cheaper to subtract and compare on every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from suntally.functions.clock import from_micros, to_micros
from suntally.functions.numbers import from_kilo, to_kilo
from suntally.functions.periods import label_months, month_start
from suntally.operators.automaton import with_state
from suntally.operators.ordering import (
    nearest,
    with_blocks,
    with_lead_lag,
    with_running_aggregates,
)
from suntally.operators.shuffles import estimate_num_partitions
from suntally.schemas import METER_COUNTERS

SITE_BLOCK_KEY = ["site_id", "block"]
from suntally.session import materialize

# A counter may increase by one unit of display resolution, plus the energy of 36 kW over the elapsed time.
STEP_TOLERANCE_WH = 100
MAX_WH_PER_SECOND = 10


def compute_counter_steps(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Return each non-null ``reading`` of the five lifetime counters with its ``previous`` reading and ``next_wh``."""
    return _steps(meter, METER_COUNTERS).union(_steps(inverter, ["yield_total"]))


def reset_safe_monthly_energy(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Compute monthly energy per counter by summing plausible deltas, so resets and glitches do not distort it."""
    return (
        compute_counter_steps(meter, inverter)
        .filter("previous.wh IS NOT NULL")
        .withColumn(
            "step",
            expr(
                f"IF({_plausible_step_sql('previous', 'reading')}, reading.wh - previous.wh, NULL)"
            ),
        )
        .groupBy("site_id", "counter", "month")
        .agg(
            to_kilo(expr("zeroifnull(sum(step))"), "decimal(18,3)").alias("energy_kwh"),
            expr("count(*) AS step_count"),
            expr("count(*) - count(step) AS skipped_steps"),
        )
        .transform(label_months)
    )


def counter_drops(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Find every decrease in a lifetime counter and classify it by ``kind``.

    A ``dip`` recovers on the next reading, a ``spike`` reverts a single high value, a ``restart`` loses more than
    half the value, and any other decrease is a ``setback``.
    """
    # Classifying a drop requires four consecutive values. The row before the drop has the first three and the row
    # after it has the last three, so both emit a record keyed by the timestamp before the drop (top_at).
    unpivot_sql = """
        stack(2, reading.at,  NULL,       previous.wh, reading.wh,  next_wh,    NULL,
                 previous.at, reading.at, NULL,        previous.wh, reading.wh, next_wh)
             AS (top_at,      bottom_at,  before,      top,         bottom,     after)
    """
    kind_sql = """
        CASE WHEN after >= top THEN 'dip'
             WHEN before <= bottom THEN 'spike'
             WHEN 2 * bottom < top THEN 'restart'
             ELSE 'setback' END
    """
    return (
        compute_counter_steps(meter, inverter)
        .filter("next_wh < reading.wh OR reading.wh < previous.wh")
        .selectExpr("site_id", "counter", unpivot_sql)
        .filter("bottom < top")
        .groupBy("site_id", "counter", "top_at", "top", "bottom")
        .agg(*(F.max(name).alias(name) for name in ("bottom_at", "before", "after")))
        .select(
            "site_id",
            "counter",
            from_micros("bottom_at").alias("sample"),
            from_micros("top_at").alias("previous_sample"),
            to_kilo("bottom", "decimal(9,3)").alias("value"),
            to_kilo("top", "decimal(9,3)").alias("previous_value"),
            expr(kind_sql).alias("kind"),
        )
    )


def clean_yield_counter(inverter: DataFrame) -> DataFrame:
    """Compute ``clean_total``, a monotonically non-decreasing lifetime yield.

    A reading is ``accepted`` if its delta from the anchor (the last trusted reading) is plausible. Otherwise it is
    ``rejected``, except that the third consecutive failure is a ``restart`` and becomes the new anchor.
    """
    series = (
        with_blocks(inverter)
        .select(*SITE_BLOCK_KEY, "sample", "yield_total")
        .filter("yield_total IS NOT NULL")
    )
    with_corrections = series.join(
        materialize(_compute_glitch_corrections(series)),
        [*SITE_BLOCK_KEY, "sample"],
        "left",
    )
    running_aggs = {"carried_wh": (F.sum, "correction_wh")}
    cumulative = with_running_aggregates(
        with_corrections,
        ["site_id"],
        "block",
        "sample",
        earlier=running_aggs,
        tasks=estimate_num_partitions(inverter),
    )
    total_correction = to_kilo(
        expr("carried_wh + zeroifnull(correction_wh)"), "decimal(17,1)"
    )
    return cumulative.select(
        "site_id",
        "sample",
        "yield_total",
        (col("yield_total") + total_correction).alias("clean_total"),
        expr("coalesce(verdict, 'accepted') AS verdict"),
    )


def _steps(readings: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Find each counter's previous and next values on the wide rows, then unpivot to one row per counter."""
    wh_cols = (from_kilo(name).alias(name) for name in counters)
    wide_df = with_blocks(readings).select(
        *SITE_BLOCK_KEY, "day", to_micros("sample").alias("at"), *wh_cols
    )
    preceding_aggs = {f"{name}_before": (nearest, name) for name in counters}
    preceding_aggs |= {
        f"{name}_since": (F.max, expr(f"nvl2({name}, at, NULL)")) for name in counters
    }
    following_aggs = {f"{name}_after": (nearest, name) for name in counters}
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_since, {name}_before, {name}_after"
        for name in counters
    )
    return (
        with_running_aggregates(
            wide_df,
            ["site_id"],
            "block",
            "at",
            earlier=preceding_aggs,
            later=following_aggs,
            tasks=estimate_num_partitions(readings),
        )
        .select("*", month_start("day"))
        .selectExpr(
            "*",
            f"stack({len(counters)}, {stack_args}) AS (counter, wh, since, before, next_wh)",
        )
        .filter("wh IS NOT NULL")
        .selectExpr(
            "site_id",
            "month",
            "counter",
            "struct(at, wh) AS reading",
            "struct(since AS at, before AS wh) AS previous",
            "next_wh",
        )
    )


def _compute_glitch_corrections(series: DataFrame) -> DataFrame:
    """Return the verdict and correction (clean delta minus raw delta) for each reading near a glitch.

    The state is the number of failures since the anchor, so the anchor is one to three readings back. A reading
    that is plausible from both of its two predecessors becomes the anchor in every state. A second such reading in
    a row is a no-op, so nearly all readings can be filtered out before running the state machine.
    """
    reading = struct(
        to_micros("sample").alias("at"), from_kilo("yield_total").alias("wh")
    )
    readings = series.select(*SITE_BLOCK_KEY, "sample", reading.alias("reading"))
    lagged = with_lead_lag(
        readings,
        ["site_id"],
        "block",
        "sample",
        col("reading"),
        back_1=-1,
        back_2=-2,
        back_3=-3,
    )

    def is_valid(anchor: str, candidate: str = "reading") -> str:
        return f"coalesce({_plausible_step_sql(anchor, candidate)}, true)"

    stable_checks = [
        is_valid("back_1"),
        is_valid("back_2"),
        is_valid("back_2", "back_1"),
        is_valid("back_3", "back_1"),
    ]
    transitions_sql = f"concat(IF({is_valid('back_1')}, '0', '1'), IF({is_valid('back_2')}, '0', '2'), '0')"
    suspect_readings = lagged.filter(f"NOT ({' AND '.join(stable_checks)})").withColumn(
        "moves", expr(transitions_sql)
    )
    verdict_sql = f"CASE WHEN {is_valid('anchor')} THEN 'accepted' WHEN state = 2 THEN 'restart' ELSE 'rejected' END"
    return (
        with_state(suspect_readings, ["site_id"], "block", "sample")
        .withColumn("anchor", expr("get(array(back_1, back_2, back_3), state)"))
        .withColumn("verdict", expr(verdict_sql))
        .withColumn(
            "correction_wh",
            expr("back_1.wh - IF(verdict = 'accepted', anchor.wh, reading.wh)"),
        )
        .select(*SITE_BLOCK_KEY, "sample", "verdict", "correction_wh")
    )


def _plausible_step_sql(start: str, end: str) -> str:
    """Build a SQL predicate that checks whether the counter delta between two readings is plausible."""
    max_delta = f"{STEP_TOLERANCE_WH} + {MAX_WH_PER_SECOND} * (({end}.at - {start}.at) div 1000000)"
    return f"({end}.wh >= {start}.wh AND {end}.wh - {start}.wh <= {max_delta})"
