"""Production sessions and site inactivity alerts from time-ordered streams.

Spark's session windows only emit closed sessions. These jobs must also report open ones, so they keep each
site's latest session in a small state table alongside the checkpoint and extend it with each batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from suntally.functions.clock import HOUR, MICROSECOND, from_micros, interval, to_micros
from suntally.operators.spans import session_pieces, sessionise
from suntally.schemas import READING_KEY, Layout
from suntally.session import cached
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.store import Store
from suntally.streaming.runner import Schedule

SITE_KEY = ["site_id"]

PRODUCTION_SESSIONS = Layout(
    {
        "site_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "reading_count": "bigint",
        "peak_w": "int",
        "generation": "decimal(18,1)",
    },
    ("site_id", "session_start"),
    "session_start",
)

SILENCES = Layout(
    {
        "site_id": "bigint",
        **dict.fromkeys(("last_seen", "alert_at", "resumed_at"), "timestamp_ntz"),
    },
    ("site_id", "last_seen"),
    "last_seen",
)

LATEST_SESSION = Layout(
    {"site_id": "bigint", "started_at": "timestamp_ntz", "ended_at": "timestamp_ntz"},
    ("site_id",),
)
LATEST_PRODUCTION = LATEST_SESSION.adding(
    reading_count="bigint",
    peak_w="smallint",
    lowest="decimal(6,1)",
    highest="decimal(6,1)",
)


def sessions_table(store: Store) -> MergeOnReadTable:
    return store.live_table("sessions", PRODUCTION_SESSIONS)


def silences_table(store: Store) -> MergeOnReadTable:
    return store.live_table("silences", SILENCES)


def stream_production_sessions(
    inverter: DataFrame,
    store: Store,
    schedule: Schedule,
    pause: timedelta = timedelta(minutes=90),
) -> StreamingQuery:
    """Upsert production sessions, including open ones, into ``sessions_table``.

    A session groups a site's readings with positive output that are separated by gaps shorter than ``pause``.
    """
    table = sessions_table(store)
    state_table = schedule.memory(inverter.sparkSession, LATEST_PRODUCTION)
    max_gap = pause - MICROSECOND
    aggregates = {
        "reading_count": F.sum,
        "peak_w": F.max,
        "lowest": F.min,
        "highest": F.max,
    }
    production_df = inverter.filter("power_ac > 0").selectExpr(
        *READING_KEY,
        "1 AS reading_count",
        "power_ac AS peak_w",
        "yield_total AS lowest",
        "yield_total AS highest"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_df = session_pieces(
            batch_df, SITE_KEY, "sample", max_gap, aggregates
        ).drop("bucket")
        state_df = state_table.read(
            before=batch_id, matching=partial_df.select(SITE_KEY)
        )
        with cached(
            _with_next_start(
                sessionise(
                    partial_df.unionByName(state_df), SITE_KEY, max_gap, aggregates
                )
            )
        ) as sessions_df:
            output_exprs = (
                "started_at AS session_start",
                "ended_at AS session_end",
                "highest - lowest AS generation",
            )
            table.upsert(sessions_df.selectExpr("*", *output_exprs), batch_id)
            state_table.upsert(sessions_df.filter("next_start IS NULL"), batch_id)

    return schedule.start(production_df, write_batch)


def stream_silent_sites(
    arrivals: DataFrame, store: Store, schedule: Schedule, patience: timedelta = HOUR
) -> StreamingQuery:
    """Write an alert to ``silences_table`` when a site has sent no data for longer than ``patience``.

    The current time is the latest arrival across all sites. ``resumed_at`` stays null until the site sends data again.
    """
    table = silences_table(store)
    state_table = schedule.memory(
        arrivals.sparkSession, LATEST_SESSION.adding(alerted="boolean")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (latest_arrival_micros,) = batch_df.select(
            to_micros(F.max("arrived_at"))
        ).first()
        if latest_arrival_micros is None:
            return
        partial_df = session_pieces(
            batch_df, SITE_KEY, "arrived_at", patience, {}
        ).drop("bucket")
        partial_df = partial_df.withColumn("alerted", lit(False)).unionByName(
            state_table.read(before=batch_id)
        )
        sessions_df = (
            _with_next_start(
                sessionise(partial_df, SITE_KEY, patience, {"alerted": F.min})
            )
            # Skip sites that already have an alert and are still inactive.
            .filter("NOT alerted OR next_start IS NOT NULL")
            .withColumn("alert_at", col("ended_at") + interval(patience))
            .withColumn(
                "alerted", col("alert_at") < from_micros(lit(latest_arrival_micros))
            )
        )
        with cached(sessions_df):
            alerts_df = sessions_df.filter("alerted").selectExpr(
                "*", "ended_at AS last_seen", "next_start AS resumed_at"
            )
            table.upsert(alerts_df, batch_id)
            state_table.upsert(sessions_df.filter("next_start IS NULL"), batch_id)

    return schedule.start(arrivals.select("site_id", "arrived_at"), write_batch)


def _with_next_start(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn(
        "next_start",
        lead("started_at").over(Window.partitionBy(*SITE_KEY).orderBy("started_at")),
    )
