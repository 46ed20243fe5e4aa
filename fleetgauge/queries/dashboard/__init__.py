"""Queries for the dashboard's fleet panels, computed for every saved filter."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import cohorts, panels
from fleetgauge.operators.scoring import classify_sessions
from fleetgauge.plans.dashboard import refresh_dashboard
from fleetgauge.plans.inquiries import run_filter
from fleetgauge.plans.metrics import run_metrics
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import DataFolder, read_tables, read_telemetry


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metrics, rebuild all panels from the export, and return the KPI rows."""
    source = DataFolder(spark, data_dir)
    store = scratch_store(spark, "dashboard")
    run_metrics(source, store)
    return refresh_dashboard(source, store, source.read("cohort_filters"), store)


def adhoc_filter_report(
    spark: SparkSession,
    data_dir: str,
    cohort_filter: cohorts.Filter = cohorts.Filter(
        ("HIGH", "MEDIUM"), min_score=35, max_score=100
    ),
) -> DataFrame:
    """Export the metrics, write the sessions that match a filter, and return their KPI lines."""
    store = scratch_store(spark, "filter")
    run_metrics(DataFolder(spark, data_dir), store)
    return run_filter(store, store, cohort_filter)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk classes, failure reasons and score range available for filtering."""
    return cohorts.filter_options(classify_sessions(read_telemetry(spark, data_dir)))


def cohort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sessions in each cohort, worst first."""
    return cohorts.rank_sessions_worst_first(_load_cohort_members(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per risk class in each cohort."""
    return panels.risk_distribution(_load_cohort_members(spark, data_dir))


def failure_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failure reason's share of a cohort's failures."""
    return panels.failure_reason_share(_load_cohort_members(spark, data_dir))


def median_ttf_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median time to first failure per reason in each cohort."""
    return panels.median_ttf_by_reason(_load_cohort_members(spark, data_dir))


def failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each ratio and failure in each cohort."""
    return panels.failure_correlation(_load_cohort_members(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin histogram of scores for each cohort."""
    return panels.score_histogram(_load_cohort_members(spark, data_dir))


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's failure rate over a rolling window of seven sessions."""
    return panels.rolling_failure_rate(_load_cohort_members(spark, data_dir))


def worst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 least reliable sessions per cohort with their underlying metrics."""
    return panels.worst_sessions(_load_cohort_members(spark, data_dir))


def _load_cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    telemetry, filters = read_tables(spark, data_dir, "telemetry", "cohort_filters")
    return cohorts.cohort_members(classify_sessions(telemetry), filters)
