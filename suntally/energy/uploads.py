"""Request bodies for a solar monitoring service. This module builds requests but does not send them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    date_format,
    expr,
    lit,
    struct,
    to_date,
)

from suntally.energy.status import TRACKER_COLUMNS
from suntally.functions.clock import format_hour_minute
from suntally.operators.ordering import with_running_aggregates
from suntally.schemas import Layout

# The service's limits and formats: records per request, the null placeholder, the numeric fields that follow
# a status record's date and time, and the request parameter for each daily metric.
BATCH_SIZE = 30
NULL_TOKEN = "None"
STATUS_FIELDS = [
    "CAST(generated_wh AS decimal(18,1))",
    "power_ac",
    "CAST(consumed_wh AS decimal(18,3))",
    "CAST(consumed_w AS decimal(18,3))",
    "temperature",
    "voltage_ac",
    *TRACKER_COLUMNS,
]
DAILY_PARAMETERS = {
    "g": "generated_wh",
    "e": "exported_wh",
    "pp": "peak_w",
    "c": "consumed_wh",
}

DAILY_OUTBOX = Layout(
    {
        "site_id": "bigint",
        "day": "date",
        "d": "int",
        "g": "bigint",
        "e": "bigint",
        "pp": "int",
        "c": "bigint",
        "body": "string",
    },
    ("site_id", "day"),
    "day",
)


def format_status_lines(status: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Add a ``record`` column of 14 comma-separated fields to each status row.

    The date comes from the meter reading and the time from the slot, so a 23:58 reading assigned to the
    midnight slot keeps the date whose energy it reports.
    """
    field_values = expr(
        f"array({', '.join(f'string({field})' for field in STATUS_FIELDS)})"
    )
    record = concat_ws(
        ",",
        date_format(to_date("meter_sample"), "yyyyMMdd"),
        format_hour_minute("slot"),
        array_join(field_values, ",", null_token),
    )
    return status.withColumn("record", record)


def status_batches(
    lines: DataFrame, tiebreakers: Sequence[str] = (), batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each site's records, ordered by ``slot`` and then ``tiebreakers``, into batches numbered from 0.

    Records are numbered per date and offset by earlier dates' counts, to avoid sorting a whole site in one partition.
    """
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one record, not {batch_size}")
    keyed_df = lines.select(
        "site_id",
        to_date("slot").alias("day"),
        struct("slot", *tiebreakers).alias("place"),
        "record",
    )
    numbered_df = with_running_aggregates(
        keyed_df, ["site_id"], "day", "place", earlier={"position": (F.sum, lit(1))}
    )
    return numbered_df.groupBy(
        "site_id", expr(f"int(position div {batch_size}) AS batch_no")
    ).agg(
        expr("int(count(*)) AS record_count"),
        F.min("place.slot").alias("first_slot"),
        F.max("place.slot").alias("last_slot"),
        expr(
            "array_join(sort_array(collect_list(struct(position, record))).record, ';') AS payload"
        ),
    )


def build_status_requests(batches: DataFrame) -> DataFrame:
    """Build a form-encoded request ``body`` for each batch."""
    return batches.selectExpr(
        "site_id",
        "batch_no",
        "record_count",
        "concat('data=', url_encode(payload)) AS body",
    )


def build_daily_requests(daily: DataFrame) -> DataFrame:
    """Build the request parameters and form-encoded ``body`` for each daily total. Null metrics are encoded as 0."""
    params_sql = ", ".join(
        f"concat('{name}=', {name})" for name in ("d", *DAILY_PARAMETERS)
    )
    return daily.selectExpr(
        "site_id",
        "day",
        "int(date_format(day, 'yyyyMMdd')) AS d",
        *(
            f"zeroifnull({column}) AS {name}"
            for name, column in DAILY_PARAMETERS.items()
        ),
    ).selectExpr("*", f"concat_ws('&', {params_sql}) AS body")
