"""Session drilldown queries: summary cards, time windows, charts and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import drilldown
from fleetgauge.operators.cohorts import cohort_members
from fleetgauge.operators.scoring import classify_sessions
from fleetgauge.plans import exports, inquiries, metrics
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import DataFolder, read_tables, read_telemetry


def session_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary card for every session that analysts have requested."""
    telemetry, requests = _read_telemetry_and_requests(spark, data_dir)
    return drilldown.session_cards(classify_sessions(telemetry), requests)


def worst_session_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all telemetry for each cohort's worst session, in time order."""
    telemetry, filters = read_tables(spark, data_dir, "telemetry", "cohort_filters")
    members = cohort_members(classify_sessions(telemetry), filters)
    return drilldown.worst_session_telemetry(telemetry, members)


def focus_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time bounds, first failure and automatic focus window."""
    return drilldown.focus_windows(read_telemetry(spark, data_dir))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OK/WARN/FAIL status timeline for each requested window."""
    return drilldown.event_timeline(_load_requested_rows(spark, data_dir))


def threshold_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voltage, temperature and link quality with their thresholds per requested window."""
    return drilldown.threshold_overlay(_load_requested_rows(spark, data_dir))


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per logged event in each requested window."""
    return drilldown.event_counts(_load_requested_rows(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each requested window to at most 200 points per chart, preserving extrema."""
    return drilldown.chart_downsample(_load_requested_rows(spark, data_dir))


def drilldown_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested window as CSV and read the exports back."""
    source = DataFolder(spark, data_dir)
    return exports.export_windows(
        source, source.read("window_requests"), scratch_store(spark, "windows")
    )


def focus_window_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the important rows of each focus window as CSV and read the exports back."""
    return exports.export_focus_windows(
        DataFolder(spark, data_dir), scratch_store(spark, "focus")
    )


def session_drilldown(spark: SparkSession, data_dir: str, span: int = 60) -> DataFrame:
    """Write the drilldown panels for each session's focus window and return the display rows."""
    source = DataFolder(spark, data_dir)
    store = scratch_store(spark, "drilldown")
    metrics.run_metrics(source, store)
    return inquiries.drill_down(source, store, store, inquiries.View(focus_span=span))


def _load_requested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.time_window(*_read_telemetry_and_requests(spark, data_dir))


def _read_telemetry_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "telemetry", "window_requests")
