"""Build normalised daily grid import profiles and cluster sites into segments by profile."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    lit,
    sqrt,
    zip_with,
)

from suntally.analytics.demand import compute_grid_watts
from suntally.schemas import Layout
from suntally.session import materialize

HOURS = 24

SEGMENTS_LAYOUT = Layout(
    {"segment": "int", "site_count": "bigint", "profile": "array<double>"}, ("segment",)
)

# Maximum number of concurrent k-means runs on the cluster.
CONCURRENT_RUNS = 6


class Segmentation(NamedTuple):
    members: DataFrame
    segments: DataFrame


def load_profiles(meter: DataFrame) -> DataFrame:
    """Compute each site's ``profile``: mean import per hour of the day, normalised to sum to 1.

    Sites with a missing hour or no import are excluded. Values are rounded to remove floating-point noise, so
    that identical profiles compare equal.
    """
    return (
        compute_grid_watts(meter)
        .filter("import_w >= 0")
        .groupBy("site_id", F.hour("sample").alias("hour"))
        .agg(avg("import_w").alias("watts"))
        .groupBy("site_id")
        .agg(expr("sort_array(collect_list(struct(hour, watts))).watts AS watts"))
        .withColumn(
            "total", expr("aggregate(watts, 0D, (total, value) -> total + value)")
        )
        .filter(f"size(watts) = {HOURS} AND total > 0")
        .selectExpr(
            "site_id",
            "int(array_position(watts, array_max(watts)) - 1) AS peak_hour",
            "transform(watts, value -> round(value / total, 13)) AS profile",
        )
    )


def segment_profiles(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 24
) -> Segmentation:
    """Cluster profiles into ``num_segments`` segments, capped at the number of distinct profiles.

    Uses the best of ``num_runs`` k-means runs, each fitted on all profiles. ``members`` holds each site's
    segment and distance to its centroid; ``segments`` holds each segment's centroid and size.
    """
    profiles = materialize(profiles).withColumn("features", array_to_vector("profile"))
    # Sort because k-means initialisation samples by position, and row order after a shuffle is nondeterministic.
    distinct_profiles = materialize(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    distinct_profiles = distinct_profiles.withColumn(
        "features", array_to_vector("profile")
    )
    num_segments = min(num_segments, distinct_profiles.count())
    if num_segments < 2:
        members = profiles.withColumn("segment", lit(0))
    else:
        members = _fit_best_kmeans(distinct_profiles, num_segments, num_runs).transform(
            profiles
        )

    centroid = array(*(avg(col("profile")[hour]) for hour in range(HOURS)))
    segments = materialize(
        members.groupBy("segment").agg(
            count("*").alias("site_count"), centroid.alias("profile")
        )
    )
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    joined_df = members.join(
        segments.selectExpr("segment", "profile AS mean"), "segment"
    )
    return Segmentation(
        joined_df.select("site_id", "peak_hour", "segment", distance.alias("distance")),
        segments,
    )


def _fit_best_kmeans(
    distinct_profiles: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Return the model with the most non-empty clusters, breaking ties by lowest training cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        # One initialisation step per centroid finds enough centroids even with very few profiles.
        estimator = KMeans(
            k=num_segments, initSteps=num_segments, seed=seed, maxIter=100, tol=1e-5
        )
        model = (
            estimator.setWeightCol("count")
            .setPredictionCol("segment")
            .fit(distinct_profiles)
        )
        return (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
            seed,
            model,
        )

    with ThreadPoolExecutor(CONCURRENT_RUNS) as pool:
        return min(pool.map(fit_with_seed, range(num_runs)))[-1]
