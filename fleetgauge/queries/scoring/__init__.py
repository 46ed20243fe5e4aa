"""Queries for fleet-wide scores and risk classes, related reports and parameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import reports, scoring, sessions, tuning
from fleetgauge.plans import archive, metrics, refresh
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import DataFolder, read_tables, read_telemetry


def metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each session's 16 metrics to CSV and read them back."""
    return metrics.run_metrics(
        DataFolder(spark, data_dir), scratch_store(spark, "metrics")
    )


def metrics_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Store metrics as of ``cutoff``, refresh them with all later rows and return the changes."""
    source = DataFolder(spark, data_dir)
    store = scratch_store(spark, "refresh")
    refresh.refresh_metrics(source, store, cutoff)
    return refresh.refresh_metrics(source, store)


def risk_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each session's risk class history from the rows available at each month end."""
    source = DataFolder(spark, data_dir)
    return archive.backfill_risk_history(source, scratch_store(spark, "history"))


def fleet_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fleet report and return its lines: KPIs, classes, thresholds, worst 10 sessions."""
    classified_df = scoring.classify_sessions(read_telemetry(spark, data_dir))
    return metrics.run_report(classified_df, scratch_store(spark, "report")).drop(
        "detail"
    )


def registered_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratios of every registered session, with zeros for those without telemetry."""
    return sessions.session_metrics(
        *read_tables(spark, data_dir, "telemetry", "flight_register")
    )


def monthly_reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures, scores and high-risk sessions by flight month."""
    telemetry_df, register_df = read_tables(
        spark, data_dir, "telemetry", "flight_register"
    )
    return reports.monthly_reliability_trend(
        scoring.classify_sessions(telemetry_df), register_df
    )


def penalty_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down score penalties by factor, per risk class and overall."""
    return reports.penalty_breakdown(
        scoring.classify_sessions(read_telemetry(spark, data_dir))
    )


def score_profile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk class changes under each score profile (limits, weights and class fractions)."""
    telemetry_df, profiles_df = read_tables(
        spark, data_dir, "telemetry", "score_profiles"
    )
    return metrics.run_profile_sweep(
        telemetry_df, profiles_df, scratch_store(spark, "profiles")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted failures and false alarms for each candidate warning threshold."""
    return tuning.threshold_sweep(read_telemetry(spark, data_dir))
