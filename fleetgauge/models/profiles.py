"""Unsupervised models of fleet sessions: behaviour clustering and anomaly scoring."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_or,
    col,
    covar_pop,
    expr,
    get,
    lit,
    sqrt,
    stddev_pop,
)

from fleetgauge.config import SENSORS, Limits
from fleetgauge.functions.readings import finite_sensor_columns
from fleetgauge.functions.statistics import has_multiple_values
from fleetgauge.operators.sessions import compute_session_features
from fleetgauge.runtime import materialize
from fleetgauge.schemas import RATIO_COLUMNS

_FEATURE_COLUMNS = ("had_fail", *RATIO_COLUMNS)

# Initial centroid for each profile, with coordinates in _FEATURE_COLUMNS order.
INITIAL_CENTROIDS = {
    "normal": (0.0, 0.0, 0.0, 0.0, 0.0),
    "degraded": (0.0, 0.2, 0.1, 0.1, 0.1),
    "failure_prone": (1.0, 0.2, 0.1, 0.1, 0.1),
}

# Relative standard deviations and correlation eigenvalues below this are floating-point noise.
_EPSILON = 1e-12


def session_profile_clusters(
    telemetry: DataFrame, limits: Limits = Limits(), max_iterations: int = 100
) -> DataFrame:
    """Run k-means from named initial centroids, which MLlib's DataFrame API does not support.

    Each iteration is a single aggregation that returns one row per cluster. Ties go to the
    centroid listed first, and an empty cluster keeps its previous centroid.
    """
    if max_iterations < 1:
        raise ValueError(f"max_passes must be at least 1, got {max_iterations}")
    points = materialize(
        compute_session_features(telemetry, limits).select(
            "session_id", *_FEATURE_COLUMNS
        )
    )
    centroids = [list(centroid) for centroid in INITIAL_CENTROIDS.values()]
    assignment = lit(-1)
    for _ in range(max_iterations):
        distances = _squared_distances(centroids)
        prev_assignment = assignment
        assignment = array_position(distances, array_min(distances)) - 1
        clusters = (
            points.withColumns({"centre": assignment, "before": prev_assignment})
            .groupBy("centre")
            .agg(
                F.count("*"),
                bool_or(col("centre") != col("before")),
                *map(avg, _FEATURE_COLUMNS),
            )
            .collect()
        )
        sizes = [0] * len(centroids)
        for index, size, _, *mean in clusters:
            centroids[index], sizes[index] = mean, size
        if not any(changed for _, _, changed, *_ in clusters):
            break
    cluster_id = col("centre").cast("int")
    return points.withColumn("centre", assignment).select(
        "session_id",
        get(lit(list(INITIAL_CENTROIDS)), cluster_id).alias("profile"),
        sqrt(get(_squared_distances(centroids), cluster_id)).alias("distance"),
        get(lit(sizes), cluster_id).cast("bigint").alias("profile_size"),
    )


def session_anomaly_scores(telemetry: DataFrame) -> DataFrame:
    """Score each session by its Mahalanobis distance from the fleet, over sensor means and stddevs.

    The score is null for a session with no finite readings from some sensor, and for all sessions
    if the feature covariance matrix is singular.
    """
    features = {f"{sensor}_mean": avg(sensor) for sensor in SENSORS} | {
        f"{sensor}_spread": stddev_pop(sensor) * has_multiple_values(sensor).cast("int")
        for sensor in SENSORS
    }
    sessions = materialize(
        telemetry.withColumns(finite_sensor_columns())
        .groupBy("session_id")
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    score = _mahalanobis(sessions.dropna(), list(features))
    return sessions.select("session_id", score.alias("anomaly_score"))


def _squared_distances(centroids: list[list[float]]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _mahalanobis(non_null_df: DataFrame, names: list[str]) -> Column:
    """Build the distance expression, estimating the mean and covariance in a single aggregation."""
    rows, columns = np.tril_indices(len(names))
    count, means, covariances = non_null_df.agg(
        F.count("*"),
        array(*map(avg, names)),
        array(
            *(
                covar_pop(names[row], names[column])
                for row, column in zip(rows, columns)
            )
        ),
    ).first()
    null_score = lit(None).cast("double")
    if count <= len(names) or not np.isfinite(covariances).all():
        return null_score
    cov_matrix = np.zeros((len(names), len(names)))
    cov_matrix[rows, columns] = cov_matrix[columns, rows] = covariances
    stddevs = np.sqrt(cov_matrix.diagonal())
    if (stddevs <= _EPSILON * np.abs(means)).any():
        return null_score
    # Use the correlation matrix so the singularity check is independent of the sensors' units.
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix / np.outer(stddevs, stddevs))
    if eigenvalues[0] <= _EPSILON:
        return null_score
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    components = (
        " + ".join(
            f"{w!r}D * ({name} - {mean!r}D)"
            for w, name, mean in zip(weights, names, means)
        )
        for weights in whitening.tolist()
    )
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))
