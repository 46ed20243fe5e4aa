"""Queries that expose each step of the telemetry-to-dashboard pipeline for inspection.

Spark prunes the aggregates and columns that a step does not return.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import Limits
from fleetgauge.operators import cohorts, drilldown, panels, scoring, sessions
from fleetgauge.schemas import LOG_COLUMNS, RATIO_COLUMNS
from fleetgauge.sources.tables import read_tables, read_telemetry


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration (last second + 1), which exceeds its row count with gaps."""
    return _load_session_features(spark, data_dir).select("session_id", "duration_s")


def session_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's delivered row count, the denominator of its ratios."""
    return _load_session_features(spark, data_dir).select("session_id", "rows_total")


def session_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first second, last second and first failure time."""
    return sessions.session_time_bounds(read_telemetry(spark, data_dir))


def first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's failure flag and first failure time."""
    return _load_session_features(spark, data_dir).select(
        "session_id", "had_fail", "first_fail_t_s"
    )


def first_failure_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason on the earliest FAIL row of each failed session, even if it is blank."""
    return cohorts.filter_failed(_load_session_features(spark, data_dir)).select(
        "session_id", "fail_reason"
    )


def warning_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each session's rows that are labelled as warnings."""
    return _load_session_features(spark, data_dir).select(
        "session_id", "warning_density"
    )


def battery_sag_pct(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the fraction of each session's rows with voltage below the limit."""
    return _load_session_features(spark, data_dir, limits).select(
        "session_id", "battery_sag_pct"
    )


def link_drop_pct(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the fraction of each session's rows with link quality below the limit."""
    return _load_session_features(spark, data_dir, limits).select(
        "session_id", "link_drop_pct"
    )


def overheat_pct(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the fraction of each session's rows with temperature above the limit."""
    return _load_session_features(spark, data_dir, limits).select(
        "session_id", "overheat_pct"
    )


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table from the delivered telemetry."""
    return sessions.build_sessions(read_telemetry(spark, data_dir))


def reliability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's reliability score and its five inputs."""
    return _load_scored_sessions(spark, data_dir).select(
        "session_id", "had_fail", *RATIO_COLUMNS, "reliability_score"
    )


def assign_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's exact fleet rank (worst first) and the resulting risk class."""
    output_columns = ("session_id", "reliability_score", "fleet_rank", "risk_class")
    return _load_classified_sessions(spark, data_dir).select(*output_columns)


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper score thresholds of the HIGH and MEDIUM risk classes."""
    return scoring.risk_thresholds(_load_classified_sessions(spark, data_dir))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and failure counts, failure rate, mean time to first failure, worst score."""
    return panels.fleet_kpis(_load_scored_sessions(spark, data_dir))


def score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's minimum and maximum scores."""
    return cohorts.score_bounds(_load_scored_sessions(spark, data_dir))


def filter_risk_class(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = ("HIGH", "MEDIUM")
) -> DataFrame:
    """Return the dashboard card columns for sessions in the given risk classes."""
    filtered_df = cohorts.filter_risk_class(
        _load_classified_sessions(spark, data_dir), classes
    )
    return filtered_df.select(*panels.CARD_COLUMNS)


def filter_score_range(
    spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 40.0
) -> DataFrame:
    """Return sessions whose score is within the given range.

    The default upper bound is the score of a failed session with no other penalties.
    """
    filtered_df = cohorts.filter_score_range(
        _load_scored_sessions(spark, data_dir), low, high
    )
    return filtered_df.select("session_id", "reliability_score")


def filter_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard card columns for failed sessions."""
    return cohorts.filter_failed(_load_classified_sessions(spark, data_dir)).select(
        *panels.CARD_COLUMNS
    )


def filter_fail_reason(
    spark: SparkSession,
    data_dir: str,
    reasons: Sequence[str] = ("battery_sag", "overheat"),
) -> DataFrame:
    """Return the dashboard card columns for sessions with a first failure reason in ``reasons``."""
    filtered_df = cohorts.filter_fail_reason(
        _load_classified_sessions(spark, data_dir), list(reasons)
    )
    return filtered_df.select(*panels.CARD_COLUMNS)


def session_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each cohort's sessions in ID order, for use as the trend chart's x-axis."""
    (filters_df,) = read_tables(spark, data_dir, "cohort_filters")
    members_df = cohorts.cohort_members(
        _load_classified_sessions(spark, data_dir), filters_df
    )
    return panels.session_index(members_df.select("cohort_name", "session_id")).drop(
        "group_size"
    )


def time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw telemetry rows in each requested window, with its resolved bounds."""
    window_df = drilldown.time_window(
        *read_tables(spark, data_dir, "telemetry", "window_requests")
    )
    return window_df.select(
        "request_id", "win_start", "win_end", *LOG_COLUMNS, "received_at"
    )


def _load_session_features(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    return sessions.compute_session_features(read_telemetry(spark, data_dir), limits)


def _load_scored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_sessions(read_telemetry(spark, data_dir))


def _load_classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classify_sessions(read_telemetry(spark, data_dir))
