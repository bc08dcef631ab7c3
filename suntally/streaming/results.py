"""Readers for the current rows of each streaming output table, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from suntally.sources.store import Store
from suntally.streaming import arrivals, balances, sessions, snapshot, status

LIVE_TABLES: dict[str, Callable[[Store], DataFrame]] = {
    "status": lambda store: status.status_table(store).read(),
    "daily": balances.current_daily,
    "snapshot": snapshot.current_snapshot,
    "consumption": balances.current_consumption,
    "sessions": lambda store: sessions.sessions_table(store).read(),
    "silences": lambda store: sessions.silences_table(store).read(),
    "areas": lambda store: arrivals.areas_table(store).read(),
    "audit": lambda store: arrivals.audit_table(store).read(),
}
