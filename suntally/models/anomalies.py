"""Anomaly detection for inverter readings with mutually inconsistent values.

At a healthy site each quantity is closely predicted by another: output by input, temperature by output,
and so on. A linear regression is fitted per site for each relation, and readings are scored by their residuals.
Huber weights and the median absolute deviation (MAD) keep a recurring fault from shifting the baseline.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, expr, zeroifnull

from suntally.energy.sites import with_capacity
from suntally.session import materialize


class Relation(NamedTuple):
    """A target quantity, its predictor, and SQL for the noise floor below which residuals are not worth reporting."""

    quantity: str
    follows: str
    noise: str


QUANTITIES = {
    "input_w": "int(power_dc_1) + power_dc_2",
    "output_w": "power_ac",
    "dc_amps": "current_dc_1 + current_dc_2",
    "dc_amps_apart": "current_dc_1 - current_dc_2",
    "dc_volts_1": "voltage_dc_1",
    "dc_volts_2": "voltage_dc_2",
    "ac_volts": "nullifzero(greatest(voltage_ac_1, voltage_ac_2, voltage_ac_3))",
    "ac_amps": "current_ac_1 + current_ac_2 + current_ac_3",
    "degrees": "temperature",
}

RELATIONS = {
    "output": Relation("output_w", "input_w", "greatest(5 * capacity_kwp, 10)"),
    "tracker_balance": Relation("dc_amps_apart", "dc_amps", "0.2"),
    "voltage_dc_1": Relation("dc_volts_1", "degrees", "5"),
    "voltage_dc_2": Relation("dc_volts_2", "degrees", "5"),
    "voltage_ac": Relation("ac_volts", "output_w", "1"),
    "current_ac": Relation("ac_amps", "output_w", "0.2"),
    "temperature": Relation("degrees", "output_w", "1"),
}

REFITS = 5
# Scale factor from median absolute deviation to standard deviation for a normal distribution.
SIGMA_PER_MAD = 1.4826

REGIME_KEY = ["site_id", "producing"]


def score_anomalies(
    inverter: DataFrame, sites: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Compute each reading's ``score``: its largest residual across all relations, in that site's standard deviations.

    ``relation`` names the top-scoring relation, and ``is_anomaly`` is true above ``threshold``. Idle and producing
    readings are fitted separately. Relations with a missing value are skipped; if all are skipped, the score is 0.
    """
    readings_df = inverter.selectExpr(
        "site_id",
        "sample",
        "zeroifnull(greatest(power_dc_1, power_dc_2, power_ac)) > 0 AS producing",
        *(f"double({sql}) AS {name}" for name, sql in QUANTITIES.items()),
    )
    fits_df = _fit_lines(readings_df, sites, dict.fromkeys(RELATIONS, "1D"))
    huber_weights = {
        name: f"1 / greatest({_residual_sql(name)}, {name}_line.noise)"
        for name in RELATIONS
    }
    for _ in range(REFITS):
        fits_df = _fit_lines(
            readings_df.join(fits_df, REGIME_KEY), sites, huber_weights
        )
    mad_exprs = (
        expr(f"percentile_approx({_residual_sql(name)}, 0.5, 200) AS {name}_mad")
        for name in RELATIONS
    )
    baselines_df = materialize(
        readings_df.join(fits_df, REGIME_KEY)
        .groupBy(*REGIME_KEY)
        .agg(*mad_exprs)
        .join(fits_df, REGIME_KEY)
    )
    z_scores_sql = ", ".join(
        f"{_residual_sql(name)} / hypot({SIGMA_PER_MAD} * {name}_mad, {name}_line.noise)"
        for name in RELATIONS
    )
    return (
        readings_df.join(baselines_df, REGIME_KEY)
        .selectExpr("site_id", "sample", f"array({z_scores_sql}) AS departures")
        .withColumn("score", zeroifnull(array_max("departures")))
        .selectExpr(
            "site_id",
            "sample",
            "score",
            f"IF(score > 0, array{tuple(RELATIONS)}[int(array_position(departures, score)) - 1], NULL) AS relation",
            f"score > {threshold} AS is_anomaly",
        )
    )


def _fit_lines(df: DataFrame, sites: DataFrame, weights: dict[str, str]) -> DataFrame:
    """Fit the regressions and materialize them, so Spark can broadcast them if small or else split a skewed join."""
    moments_df = df.groupBy(*REGIME_KEY).agg(
        *(expr(_moments_sql(name, weight)) for name, weight in weights.items())
    )
    return materialize(
        with_capacity(moments_df, sites).selectExpr(
            *REGIME_KEY, *map(_line_fit_sql, RELATIONS)
        )
    )


def _residual_sql(name: str) -> str:
    y, x, _ = RELATIONS[name]
    return f"abs({y} - {name}_line.offset - {name}_line.slope * {x})"


def _moments_sql(name: str, weight: str) -> str:
    y, x, _ = RELATIONS[name]
    masked_weight = f"nvl2({x} + {y}, {weight}, NULL)"
    terms = {"x": x, "y": y, "xx": f"{x} * {x}", "xy": f"{x} * {y}"}
    means = ", ".join(
        f"sum({masked_weight} * {term}) / sum({masked_weight}) AS {moment}"
        for moment, term in terms.items()
    )
    return f"struct({means}) AS {name}_mean"


def _line_fit_sql(name: str) -> str:
    """Build the SQL for a relation's weighted least-squares fit. A constant predictor gives a slope of zero."""
    x, y, xx, xy = (f"{name}_mean.{moment}" for moment in ("x", "y", "xx", "xy"))
    slope = f"IF({xx} - {x} * {x} > 1e-9 * {xx}, ({xy} - {x} * {y}) / ({xx} - {x} * {x}), 0)"
    noise = f"double({RELATIONS[name].noise})"
    return f"struct({y} - {slope} * {x} AS offset, {slope} AS slope, {noise} AS noise) AS {name}_line"
