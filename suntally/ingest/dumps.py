"""Parse CSV dumps of inverter history that households exported from their own databases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace, split

from suntally.ingest import first_failure_sql
from suntally.schemas import DUMPS, INVERTER_VALUES

# Stricter than Spark's CSV reader, which also accepts exponents, plus signs, whitespace and partial timestamps.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](?:\.[0-9]{1,6})?"
)
INTEGER_PATTERN = r"(?:-?[0-9]+)?"
DECIMAL_PATTERN = r"(?:-?[0-9]+(?:\.[0-9]+)?)?"


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Return each line with its verdict and, for ``'ok'`` lines, the parsed reading in the storage schema.

    Blank lines and header lines are skipped. Empty fields become null, and excess decimal places are rounded.
    """
    values_pattern = "".join(
        f",{INTEGER_PATTERN if dtype == 'smallint' else DECIMAL_PATTERN}"
        for dtype in INVERTER_VALUES.values()
    )
    field_indexes = {name: index for index, name in enumerate(INVERTER_VALUES, start=1)}
    checks = {
        "field_count": f"size(fields) <> {len(INVERTER_VALUES) + 1}",
        "bad_time": f"sample IS NULL OR text NOT RLIKE r'^{TIMESTAMP_PATTERN},'",
        "bad_number": rf"text NOT RLIKE r'^[^,]*{values_pattern}\z'",
        "overflow": " OR ".join(
            f"({name} IS NULL AND fields[{index}] <> '')"
            for name, index in field_indexes.items()
        ),
    }
    return (
        dumps.withColumn("text", regexp_replace("line", r"\r\z", ""))
        .filter("text <> '' AND NOT startswith(text, 'sample,')")
        .withColumn("fields", split("text", ","))
        .selectExpr(
            "*",
            "try_cast(fields[0] AS timestamp_ntz) AS sample",
            *(
                f"try_cast(get(fields, {field_indexes[name]}) AS {dtype}) AS {name}"
                for name, dtype in INVERTER_VALUES.items()
            ),
        )
        .selectExpr(
            *DUMPS.names,
            "sample",
            *INVERTER_VALUES,
            f"{first_failure_sql(checks)} AS verdict",
        )
    )
