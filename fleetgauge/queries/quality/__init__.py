"""Telemetry data quality queries: duplicates, gaps, late arrivals, spikes and label mismatches."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import deliveries, quality, series
from fleetgauge.sources.tables import read_tables, read_telemetry


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated (session, second) keys and whether their values conflict."""
    return deliveries.duplicate_keys(read_telemetry(spark, data_dir))


def session_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics that indicate how trustworthy each session's score is."""
    return quality.session_data_quality(read_telemetry(spark, data_dir))


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of missing seconds with the surrounding link quality."""
    return quality.telemetry_gaps(read_telemetry(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals for each session."""
    return quality.late_arrival_report(
        *read_tables(spark, data_dir, "telemetry", "flight_register")
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged labels with the labels derived from sensor readings."""
    return quality.label_audit(read_telemetry(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for short gaps and invalid readings."""
    return series.fill_short_gaps(read_telemetry(spark, data_dir))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that are outliers relative to the surrounding seconds."""
    return series.sensor_spikes(read_telemetry(spark, data_dir))


def start_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each session's registered start time against the arrival times of its rows."""
    return quality.start_clock_audit(
        *read_tables(spark, data_dir, "telemetry", "flight_register")
    )
