"""Reliability scoring and rank-based risk classification within each fleet."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, lit, rint, when

from fleetgauge.config import RiskFractions, Scoring, Weights
from fleetgauge.functions.readings import clip
from fleetgauge.operators.sessions import compute_session_features
from fleetgauge.partitioning.ordering import with_rank, with_group_aggregates
from fleetgauge.schemas import METRICS_SCHEMA, column_names

# Maps each weight to the session column it multiplies. Penalties are summed in this order.
PENALTY_FACTOR_COLUMNS = {
    "fail": "had_fail",
    "warning": "warning_density",
    "battery": "battery_sag_pct",
    "link": "link_drop_pct",
    "temperature": "overheat_pct",
}

# Half of a typical fleet scores exactly 100; break ties by ID for deterministic ranks and classes.
RISK_SORT_COLUMNS = ("reliability_score", "session_id")


def compute_penalties(weights: Mapping[str, float | Column]) -> dict[str, Column]:
    """Return the weighted penalty expression for each factor."""
    return {
        factor: col(column) * weights[factor]
        for factor, column in PENALTY_FACTOR_COLUMNS.items()
    }


def compute_reliability_score(weights: Mapping[str, float | Column]) -> Column:
    return clip(100 - reduce(add, compute_penalties(weights).values()), 0, 100)


def reliability_score(sessions: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Add ``reliability_score``: 100 minus the sum of all penalties, clipped to [0, 100]."""
    return sessions.withColumn(
        "reliability_score", compute_reliability_score(asdict(weights))
    )


def score_sessions(telemetry: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Compute each session's features and score, for callers that do not need a ranking."""
    return reliability_score(
        compute_session_features(telemetry, scoring.limits), scoring.weights
    )


def risk_class_from_rank(high: float | Column, medium: float | Column) -> Column:
    """Derive the risk class from ``fleet_rank`` and ``group_size``.

    The HIGH and MEDIUM class sizes are rounded half to even, with a minimum of 1.
    """

    def class_size(fraction: float | Column) -> Column:
        return greatest(rint(col("group_size") * fraction), lit(1))

    rank = col("fleet_rank")
    return (
        when(rank <= class_size(high), "HIGH")
        .when(rank <= class_size(high) + class_size(medium), "MEDIUM")
        .otherwise("LOW")
    )


def assign_risk(
    sessions: DataFrame,
    fractions: RiskFractions = RiskFractions(),
    fleet: Sequence[str] = (),
    score_col: str = "reliability_score",
) -> DataFrame:
    """Add ``fleet_rank`` (1 is the worst session) and the corresponding ``risk_class``.

    Classes are assigned by rank, so tied scores do not affect class sizes. Null scores rank last.
    """
    ranked = with_rank(
        sessions, [asc_nulls_last(score_col), "session_id"], "fleet_rank", fleet
    )
    risk_class = risk_class_from_rank(fractions.high, fractions.medium)
    return ranked.withColumn("risk_class", risk_class).drop("group_size")


def build_threshold_aggregates(
    score_col: str = "reliability_score",
) -> dict[str, Column]:
    """Build aggregates for the maximum score among HIGH sessions and among non-LOW sessions."""
    risk_class = col("risk_class")
    return {
        "risk_threshold_high": F.max(when(risk_class == "HIGH", col(score_col))),
        "risk_threshold_medium": F.max(when(risk_class != "LOW", col(score_col))),
    }


def risk_thresholds(classified: DataFrame, fleet: Sequence[str] = ()) -> DataFrame:
    """Return the calibrated HIGH and MEDIUM score thresholds for each non-empty fleet."""
    agg_exprs = (
        aggregate.alias(name)
        for name, aggregate in build_threshold_aggregates().items()
    )
    return (
        classified.groupBy(*fleet)
        .agg(*agg_exprs)
        .filter(col("risk_threshold_high").isNotNull())
    )


def build_metrics_table(classified: DataFrame, fleet: Sequence[str] = ()) -> DataFrame:
    """Build the 16-column metrics table, repeating the fleet's thresholds on each session row."""
    if "generated_at" not in classified.columns:
        classified = classified.withColumn("generated_at", lit(""))
    with_thresholds = with_group_aggregates(
        classified, fleet, **build_threshold_aggregates()
    )
    return with_thresholds.select(*fleet, *column_names(METRICS_SCHEMA))


def classify_sessions(telemetry: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Compute session features, scores, ranks and classes, treating all telemetry as one fleet."""
    return assign_risk(score_sessions(telemetry, scoring), scoring.fractions)


def compute_fleet_metrics(
    telemetry: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the 16 metric columns for each session, treating all telemetry as one fleet."""
    return build_metrics_table(classify_sessions(telemetry, scoring))
