"""Queries that correct telemetry using sensor offsets, valid ranges and ground crew reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.config import SENSORS
from fleetgauge.operators import corrections
from fleetgauge.plans.maintenance import write_corrected_telemetry
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import read_tables, read_telemetry

_DELIVERY_KEYS = ("session_id", "t_s", "received_at")
_INPUT_TABLE_NAMES = ("telemetry", "sensor_offsets", "failure_reports")


def tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's logged event label and the label derived from its readings."""
    telemetry = read_telemetry(spark, data_dir).withColumn("logged_event", col("event"))
    return corrections.tag_events(telemetry).select(
        *_DELIVERY_KEYS, "logged_event", "event"
    )


def clamp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each row's sensor readings to their valid ranges."""
    clamped = corrections.clamp_readings(read_telemetry(spark, data_dir))
    return clamped.select(*_DELIVERY_KEYS, *SENSORS, "clamped")


def apply_interval_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each row's link quality by every offset whose interval contains its ``t_s``."""
    telemetry, offsets = read_tables(spark, data_dir, "telemetry", "sensor_offsets")
    corrected = corrections.apply_interval_offsets(telemetry, offsets, "link_q")
    return corrected.select(*_DELIVERY_KEYS, "offsets_applied", "link_q")


def latch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows as FAIL from their session's earliest reported failure onward."""
    telemetry, reports = read_tables(spark, data_dir, "telemetry", "failure_reports")
    return corrections.latch_failures(telemetry, reports).select(
        *_DELIVERY_KEYS, "event", "fail_reason"
    )


def relabel_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections, then write and return the corrected telemetry table."""
    inputs = read_tables(spark, data_dir, *_INPUT_TABLE_NAMES)
    return write_corrected_telemetry(*inputs, scratch_store(spark, "corrected"))


def correction_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's score and risk class before and after corrections."""
    return corrections.correction_score_impact(
        *read_tables(spark, data_dir, *_INPUT_TABLE_NAMES)
    )


def failure_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ground crew's failure reports with the aircraft logs."""
    return corrections.reconcile_reports(
        *read_tables(spark, data_dir, "telemetry", "failure_reports")
    )
