"""Linear models fitted on the cluster and applied as plain column expressions.

Training data can be any size, including empty. Fewer rows result in stronger shrinkage toward a prior.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, greatest, lit, zeroifnull

from suntally.functions.numbers import sum_columns
from suntally.session import create_local_dataframe

# Minimum regularisation, which keeps the fit well defined for constant or collinear features.
RIDGE = 1e-3
# Weight of the prior, as an equivalent number of training rows.
PRIOR_ROWS = 2


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    prior: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Return ``prior`` plus a weighted ridge regression fitted to ``label - prior`` with no intercept."""
    feature_cols = [col(name).cast("double") for name in features]
    products = [
        zeroifnull(F.sum(weight * x * y))
        for x in feature_cols
        for y in (*feature_cols, col(label) - prior)
    ]
    num_rows, sums = train_df.select(count("*"), array(*products)).first()
    *gram, moments = np.reshape(sums, (len(features), -1)).T
    penalty = np.diag(np.diag(gram)) * _shrinkage(num_rows)
    return prior + _weighted_sum(features, np.linalg.lstsq(gram + penalty, moments)[0])


def fit_huber(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    prior: Column,
    noise: float,
    num_iterations: int = 4,
) -> Column:
    """Fit like ``fit_linear`` but with Huber loss, which is linear for residuals larger than ``noise``."""
    prediction = fit_linear(train_df, features, label, prior)
    for _ in range(num_iterations):
        weight = 1 / greatest(F.abs(col(label) - prediction), lit(noise))
        prediction = fit_linear(train_df, features, label, prior, weight)
    return prediction


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    Adds one pseudo-observation per class at the feature means, so identical rows yield their smoothed base rate.
    """
    num_rows, means = train_df.select(
        count("*"), array(*(zeroifnull(avg(name)) for name in features))
    ).first()
    schema = "values array<double>, label double"
    pseudo_observations = create_local_dataframe(
        train_df.sparkSession, [(means, 0.0), (means, 1.0)], schema
    )
    examples = pseudo_observations.union(
        train_df.select(array(*features), col(label).cast("double"))
    )
    estimator = LogisticRegression(regParam=_shrinkage(num_rows), maxIter=20, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("values")))
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients) - model.intercept))


def _shrinkage(num_rows: int) -> float:
    return RIDGE + PRIOR_ROWS / max(num_rows, 1)


def _weighted_sum(features: Sequence[str], weights: Sequence[float]) -> Column:
    return sum_columns(
        col(name) * float(weight) for name, weight in zip(features, weights)
    )
