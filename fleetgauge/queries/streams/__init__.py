"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.schemas import RATIO_COLUMNS
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import read_table, stream_table
from fleetgauge.streaming import failures, health, incidents, ingest


def stream_raw_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs as they arrive and report what was loaded and quarantined per file."""
    log_files_df = stream_table(spark, data_dir, "log_files")
    return _run_stream_and_read(ingest.ingest_raw_logs, "loaded_files", log_files_df)


def stream_telemetry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert telemetry by session and second, handling duplicates and updates."""
    return _run_stream_and_read(
        ingest.upsert_telemetry, "telemetry", _stream_telemetry(spark, data_dir)
    )


def stream_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's current ratios, score and risk class."""
    metrics_df = _run_stream_and_read(
        health.track_session_scores,
        "session_metrics",
        _stream_telemetry(spark, data_dir),
    )
    return metrics_df.select(
        "session_id",
        "rows_total",
        "had_fail",
        "first_fail_t_s",
        *RATIO_COLUMNS,
        "reliability_score",
        "risk_class",
    )


def stream_first_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per failed session, corrected if an earlier failure arrives out of order."""
    return _run_stream_and_read(
        failures.raise_failure_alerts, "alerts", _stream_telemetry(spark, data_dir)
    )


def stream_fleet_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity, warnings and failures over sliding ten-minute windows."""
    inputs = (
        _stream_telemetry(spark, data_dir),
        read_table(spark, data_dir, "flight_register"),
    )
    return _run_stream_and_read(health.track_fleet_health, "health_windows", *inputs)


def stream_warning_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings into incidents."""
    bursts_df = _run_stream_and_read(
        incidents.track_warning_bursts, "bursts", _stream_telemetry(spark, data_dir)
    )
    return bursts_df.drop("events")


def stream_failure_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure report to the telemetry around its failure time."""
    inputs = (
        _stream_telemetry(spark, data_dir),
        stream_table(spark, data_dir, "failure_reports"),
    )
    return _run_stream_and_read(
        failures.attach_failure_context, "failure_context", *inputs
    )


def stream_signal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each session lost and regained its signal."""
    signal_loss_df = _run_stream_and_read(
        incidents.track_signal_loss, "silences", _stream_telemetry(spark, data_dir)
    )
    return signal_loss_df.drop("in_contact_since")


def _stream_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "telemetry")


def _run_stream_and_read(
    job: Callable[..., StreamingQuery], table: str, *inputs: DataFrame
) -> DataFrame:
    store = scratch_store(inputs[0].sparkSession, table)
    job(*inputs, store).awaitTermination()
    return store.read(table)
