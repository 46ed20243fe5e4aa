"""Queries for session degradation and failure analysis."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import failures, series
from fleetgauge.sources.tables import read_telemetry


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous episodes of battery sag, link drop or overheating."""
    return series.breach_episodes(read_telemetry(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-to-second state transitions between OK, each warning type and FAIL."""
    return series.event_transitions(read_telemetry(spark, data_dir))


def fleet_sensor_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's typical range across the fleet, by minute of flight."""
    return series.fleet_sensor_envelope(read_telemetry(spark, data_dir))


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warning lead time before each failure."""
    return failures.warning_lead_time(read_telemetry(spark, data_dir))


def failure_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's average trajectory around the first failure, per reason."""
    return failures.failure_signature(read_telemetry(spark, data_dir))


def degradation_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's voltage, temperature and link quality slopes before any failure."""
    return failures.degradation_slopes(read_telemetry(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a flight survives past each observed failure time."""
    return failures.survival_curve(read_telemetry(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure episode with its reasons and the flight time remaining after it."""
    return series.failure_episodes(read_telemetry(spark, data_dir))


def warning_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each warning type was followed by a failure within a minute."""
    return failures.warning_precision(read_telemetry(spark, data_dir))
