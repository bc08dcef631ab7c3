"""Validate and decode captured inverter response frames, and convert them to the storage schema.

The steps are projections, so they run as one stage without a shuffle. Their expressions are generated from
the frame layout as SQL text, which plans much faster than the equivalent chain of ``Column`` calls.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from suntally.functions.binary import Crc16, unpack
from suntally.functions.clock import time_from_parts
from suntally.ingest import ACCEPTED_SQL, first_failure_sql, chained_verdict_sql
from suntally.operators.ordering import first_row_per_key
from suntally.schemas import FRAMES, INVERTER_VALUES, PHASES


class Register(NamedTuple):
    """An unsigned big-endian integer at a zero-based byte offset. ``step`` is its scale factor."""

    offset: int
    step: str
    sql_type: str
    size: int = 2


# Inverter response frame format.
FRAME_BYTES = 153
HEADER = 0xAA55
CLOCK_OFFSET = 5
CLOCK_PARTS = ("years_since_2000", "month", "day", "hour", "minute", "second")
CHECKSUM_OFFSET = 151
CRC_INITIAL_VALUE = 0xFFFF
STATUS_OFFSET = 63
STATUSES = ("WAITING", "NORMAL", "ERROR", "CHECKING")
TRACKERS = (1, 2, 3, 4)
REGISTERS = {
    **{
        f"voltage_dc_{n}": Register(offset, "0.1", "decimal(5,1)")
        for n, offset in zip(TRACKERS, (11, 15, 19, 23))
    },
    **{
        f"current_dc_{n}": Register(offset, "0.1", "decimal(5,1)")
        for n, offset in zip(TRACKERS, (13, 17, 21, 25))
    },
    **{
        f"voltage_ac_{n}": Register(offset, "0.1", "decimal(5,1)")
        for n, offset in zip(PHASES, (41, 43, 45))
    },
    **{
        f"current_ac_{n}": Register(offset, "0.1", "decimal(5,1)")
        for n, offset in zip(PHASES, (47, 49, 51))
    },
    **{
        f"frequency_ac_{n}": Register(offset, "0.01", "decimal(5,2)")
        for n, offset in zip(PHASES, (53, 55, 57))
    },
    "power_ac": Register(61, "1", "int"),
    "temperature": Register(87, "0.1", "decimal(5,1)"),
    "yield_today": Register(93, "0.1", "decimal(5,1)"),
    "yield_total": Register(95, "0.1", "decimal(10,1)", size=4),
    "working_hours": Register(101, "1", "int"),
}

# Sentinel voltages reported for an absent tracker or phase, and the maximum plausible yields in kWh.
ABSENT_TRACKER_VOLTAGE = 6553
ABSENT_PHASE_VOLTAGE = 6553.5
MAX_YIELD_TODAY = 6500
MAX_YIELD_TOTAL = 4_000_000

# Checks that do not require unpacking the frame.
VALID_LENGTH_SQL = f"length(payload) <=> {FRAME_BYTES}"
VALID_HEADER_SQL = f"startswith(payload, X'{HEADER:04X}')"


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add the ``raw`` values, ``device_time``, and a verdict on length, header, checksum, clock and status."""
    fields = {
        **{
            part: (CLOCK_OFFSET + index, "u1") for index, part in enumerate(CLOCK_PARTS)
        },
        "status": (STATUS_OFFSET, ">u2"),
        **{
            name: (register.offset, f">u{register.size}")
            for name, register in REGISTERS.items()
        },
        "checksum": (CHECKSUM_OFFSET, "<u2"),
        "computed": Crc16(2, CHECKSUM_OFFSET, CRC_INITIAL_VALUE),
    }
    checks = {
        "length": f"NOT {VALID_LENGTH_SQL}",
        "header": f"NOT {VALID_HEADER_SQL}",
        "checksum": "raw.checksum <> raw.computed",
        "clock": "device_time IS NULL",
        "status": f"raw.status >= {len(STATUSES)}",
    }
    well_formed_payload = expr(
        f"IF({VALID_LENGTH_SQL} AND {VALID_HEADER_SQL}, payload, NULL)"
    )
    year, *other_parts = (expr(f"int(raw.{part})") for part in CLOCK_PARTS)
    return (
        frames.withColumn("raw", unpack(well_formed_payload, FRAME_BYTES, fields))
        .withColumn("device_time", time_from_parts(year + 2000, *other_parts))
        .withColumn("verdict", expr(first_failure_sql(checks)))
    )


def decode_frames(validated: DataFrame, signed_temperature: bool = False) -> DataFrame:
    """Add the scaled register values, the status name, and ``sample`` (the time the frame was received).

    Registers are unsigned, so sub-zero temperatures decode to values above 6500 unless ``signed_temperature`` is set.
    """
    raw_exprs = {name: f"raw.{name}" for name in REGISTERS}
    if signed_temperature:
        raw_exprs["temperature"] = "(raw.temperature ^ 32768) - 32768"
    return validated.selectExpr(
        "*",
        "received_at AS sample",
        f"get(array{STATUSES}, int(raw.status)) AS status",
        *(
            f"CAST(CAST({raw_exprs[name]} AS decimal(10,0)) * {register.step} AS {register.sql_type}) AS {name}"
            for name, register in REGISTERS.items()
        ),
    ).drop("raw")


def validate_yields(decoded: DataFrame) -> DataFrame:
    """Mark frames as rejected if their daily or lifetime yield exceeds the plausible maximum."""
    checks = {
        "yield_today": f"yield_today > {MAX_YIELD_TODAY}",
        "yield_total": f"yield_total > {MAX_YIELD_TOTAL}",
    }
    return decoded.withColumn("verdict", expr(chained_verdict_sql(checks)))


def with_dc_power(decoded: DataFrame) -> DataFrame:
    """Add the DC power of each tracker, or null if the tracker is absent."""
    return decoded.selectExpr(
        "*",
        *(
            f"IF(voltage_dc_{n} < {ABSENT_TRACKER_VOLTAGE},"
            f" CAST(voltage_dc_{n} * current_dc_{n} AS decimal(10,2)), NULL) AS power_dc_{n}"
            for n in TRACKERS
        ),
    )


def zero_absent_phases(decoded: DataFrame) -> DataFrame:
    """Set voltage, current and frequency to 0 for an absent second or third phase."""
    return decoded.withColumns(
        {
            f"{measure}_ac_{n}": expr(
                f"IF(voltage_ac_{n} = {ABSENT_PHASE_VOLTAGE}, 0.0, {measure}_ac_{n})"
            )
            for n in PHASES[1:]
            for measure in ("voltage", "current", "frequency")
        }
    )


def conform_inverter(decoded: DataFrame) -> DataFrame:
    """Cast to the storage schema. Rows with a value that does not fit its type get the verdict ``overflow``."""
    source_exprs = {
        name: name.replace("net_frequency", "frequency_ac") for name in INVERTER_VALUES
    }
    source_exprs |= {name: f"round({name})" for name in ("power_dc_1", "power_dc_2")}
    conformed = decoded.selectExpr(
        *FRAMES.names,
        "sample",
        *(
            f"try_cast({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in INVERTER_VALUES.items()
        ),
        "verdict",
    )
    overflow_sql = " OR ".join(f"{name} IS NULL" for name in INVERTER_VALUES)
    return conformed.withColumn(
        "verdict", expr(chained_verdict_sql({"overflow": overflow_sql}))
    )


def parse_frames(frames: DataFrame, signed_temperature: bool = False) -> DataFrame:
    """Return each frame with its verdict and, for ``'ok'`` frames, the decoded reading in the storage schema."""
    return conform_inverter(_decode_and_normalize(frames, signed_temperature))


def get_frame_verdicts(frames: DataFrame) -> DataFrame:
    """Return the verdict for each frame: ``'ok'`` if it can be stored, otherwise the first failed check."""
    verdicts = parse_frames(frames).selectExpr(
        "frame_id",
        "site_id",
        "received_at",
        "length(payload) AS payload_bytes",
        "verdict",
    )
    return verdicts.distinct()


def parse_full_readings(
    frames: DataFrame, signed_temperature: bool = False
) -> DataFrame:
    """Decode valid frames, including the fields that are not stored: trackers 3 and 4, status and working hours."""
    tracker_columns = [
        f"{measure}_dc_{n}"
        for measure in ("voltage", "current", "power")
        for n in TRACKERS
    ]
    phase_columns = [
        f"{measure}_ac_{n}"
        for measure in ("voltage", "current", "frequency")
        for n in PHASES
    ]
    return (
        _decode_and_normalize(
            frames.filter(f"{VALID_LENGTH_SQL} AND {VALID_HEADER_SQL}").distinct(),
            signed_temperature,
        )
        .filter(ACCEPTED_SQL)
        .selectExpr(
            "frame_id",
            "site_id",
            "sample",
            "status",
            *tracker_columns,
            *phase_columns,
            "power_ac",
            "temperature",
            "yield_today",
            "CAST(yield_total AS decimal(8,1)) AS yield_total",
            "working_hours",
        )
    )


def extract_frame_series(frames: DataFrame, *columns: str) -> DataFrame:
    """Return the decoded ``columns`` of the first frame per site and ``sample`` that passes ``validate_frames``."""
    valid_frames = decode_frames(
        validate_frames(frames).filter(ACCEPTED_SQL), signed_temperature=True
    )
    projected = zero_absent_phases(valid_frames).selectExpr(
        "site_id", "sample", "frame_id", *columns
    )
    return first_row_per_key(projected, ["site_id", "sample"], "frame_id").withColumn(
        "day", to_date("sample")
    )


def _decode_and_normalize(frames: DataFrame, signed_temperature: bool) -> DataFrame:
    decoded = decode_frames(validate_frames(frames), signed_temperature)
    return zero_absent_phases(with_dc_power(validate_yields(decoded)))
