"""Shared CLI option definitions. Each option has the same meaning in every command that accepts it."""

from datetime import date, datetime, timedelta

from suntally.functions.periods import GRAINS
from suntally.plans.catalogue import PLANS
from suntally.schemas import FEEDS
from suntally.streaming.results import LIVE_TABLES


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


OPTIONS = {
    "store": {"help": "folder of stored tables"},
    "source": {"help": "input files"},
    "file_format": {
        "choices": ("parquet", "orc", "json", "csv"),
        "help": "format of the input files",
    },
    "meter": {"help": "Parquet files of meter readings"},
    "inverter": {"help": "Parquet files of inverter readings"},
    "sites": {"help": "Parquet files of the register of sites"},
    "frames": {"help": "Parquet files of captured inverter replies"},
    "lines": {"help": "Parquet files of serial captures"},
    "output": {
        "help": "where to write the result; a report without it prints its first rows"
    },
    "tables": {"nargs": "+", "help": "folders of stored tables"},
    "audit": {"help": "folder of the table that accounts for every erasure"},
    "outbox": {"help": "folder for the upload requests"},
    "progress": {"help": "folder in which the stream keeps its progress"},
    "every": {"help": "time between batches, such as '1 minute'"},
    "once": {
        "action": "store_const",
        "help": "catch up with the files that are there, then stop",
    },
    "max_files": {"type": int, "help": "most files of a feed to take in one batch"},
    "config": {"help": "INI file with the connection settings"},
    "site_pattern": {
        "help": "regular expression whose group finds the site id in a log's path"
    },
    "file_mb": {"type": int, "help": "size of a merged file, in MB"},
    "feed": {"choices": tuple(FEEDS), "help": "which readings the table holds"},
    "header": {"help": "text with which a telegram begins"},
    "signed_temperature": {
        "action": "store_true",
        "help": "read frost as negative instead of rejecting it",
    },
    "as_of": {"type": datetime.fromisoformat, "help": "the current wall-clock time"},
    "today": {"type": date.fromisoformat, "help": "the current date"},
    "lookback": {"type": minutes, "metavar": "MINUTES", "help": "how far to look back"},
    "start": {"type": datetime.fromisoformat, "help": "first time, included"},
    "end": {"type": datetime.fromisoformat, "help": "last time, included"},
    "first": {"type": date.fromisoformat, "help": "first date, included"},
    "last": {"type": date.fromisoformat, "help": "last date, included"},
    "before": {"type": date.fromisoformat, "help": "first date to leave as it is"},
    "since": {
        "type": date.fromisoformat,
        "help": "date up to which an earlier run has done the work",
    },
    "grain": {"choices": tuple(GRAINS), "help": "length of a period"},
    "totals": {
        "action": "store_true",
        "help": "give each site's total line instead of its periods",
    },
    "one_per_slot": {
        "action": "store_true",
        "help": "keep only the earliest meter row of a slot",
    },
    "base_year": {"type": int, "help": "year whose months are listed"},
    "other_year": {"type": int, "help": "year to set beside it"},
    "table": {"choices": tuple(LIVE_TABLES), "help": "which stream's result to read"},
    "plan": {
        "choices": sorted(PLANS),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "query": {
        "help": "Spark SQL over meter_readings, inverter_readings and inverter_repaired"
    },
}
