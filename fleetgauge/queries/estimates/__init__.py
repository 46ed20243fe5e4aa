"""Queries for approximate aggregates, fitted models and predictions."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import (
    baselines,
    change_points,
    markov,
    neighbours,
    profiles,
    score_weights,
    sensor_fits,
    weibull,
)
from fleetgauge.models.failure_reasons import suggest_failure_reasons
from fleetgauge.models.imminent_failure import predict_imminent_failures
from fleetgauge.operators import series, sketches
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import read_telemetry


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each sensor in the normal, warning and failed states."""
    return sketches.approx_sensor_quantiles(read_telemetry(spark, data_dir))


def approx_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk class thresholds per quarter to show how they drift."""
    return sketches.approx_risk_thresholds(read_telemetry(spark, data_dir))


def approx_affected_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct session count per warning or failure label, by month and overall."""
    return sketches.approx_affected_sessions(read_telemetry(spark, data_dir))


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the five sensors in the normal, warning and failed states."""
    return sensor_fits.sensor_correlation_matrix(read_telemetry(spark, data_dir))


def battery_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each session's battery drain over time and voltage sag under load."""
    return sensor_fits.battery_model_fit(read_telemetry(spark, data_dir))


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline range after removing outliers."""
    return baselines.clipped_sensor_baselines(read_telemetry(spark, data_dir))


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution for each failure reason and for the whole fleet."""
    return weibull.weibull_life_fit(read_telemetry(spark, data_dir))


def failure_horizon_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of failure within each time horizon, per operating state."""
    transitions = series.event_transitions(read_telemetry(spark, data_dir))
    return markov.failure_horizon_probability(transitions)


def session_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into normal, degraded and failure-prone profiles."""
    return profiles.session_profile_clusters(read_telemetry(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each session's sensors deviate from the fleet, regardless of reliability."""
    return profiles.session_anomaly_scores(read_telemetry(spark, data_dir))


def link_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's link quality into piecewise-constant segments."""
    return change_points.link_change_points(read_telemetry(spark, data_dir))


def similar_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each failure's five nearest neighbours, based on the minute before failure."""
    return neighbours.similar_failures(read_telemetry(spark, data_dir))


def learned_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each ratio's score weight from which sessions subsequently failed."""
    return score_weights.learned_score_weights(read_telemetry(spark, data_dir))


def imminent_failure_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Predict the probability of failure within 30 s for each second of post-cutoff flights."""
    store = scratch_store(spark, "failure-model")
    return predict_imminent_failures(read_telemetry(spark, data_dir), store, cutoff)


def failure_reason_classifier(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Predict a root cause from sensor readings for each failure outside the training set."""
    store = scratch_store(spark, "reason-model")
    return suggest_failure_reasons(read_telemetry(spark, data_dir), store, cutoff)
