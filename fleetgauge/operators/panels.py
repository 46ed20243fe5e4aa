"""Datasets for the dashboard panels, computed for all cohorts at once.

``members`` is the result of ``cohorts.cohort_members`` or ``cohorts.as_single_cohort``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
)

from fleetgauge.functions.statistics import (
    safe_corr,
    row_number_in_group,
    fraction_of_group,
)
from fleetgauge.operators.scoring import RISK_SORT_COLUMNS
from fleetgauge.partitioning.blocks import BLOCK_COL, is_in_current_block, with_margins
from fleetgauge.partitioning.ordering import (
    counted_in_value_order,
    quantile,
    with_rank,
    with_group_aggregates,
)
from fleetgauge.schemas import RATIO_COLUMNS

COHORT_COL = "cohort_name"

# Columns that explain a session's score.
CARD_COLUMNS = (
    "session_id",
    "risk_class",
    "reliability_score",
    "had_fail",
    "fail_reason",
    "time_to_first_fail_s",
    *RATIO_COLUMNS,
)


def build_kpi_aggregates() -> list[Column]:
    """Build aggregates for session count, failure count, failure rate, MTTF and worst score.

    MTTF is the mean time to first failure, over failed sessions only.
    """
    sessions = F.count("had_fail")
    failures = count_if(col("had_fail") == 1)
    return [
        sessions.alias("sessions"),
        failures.alias("failures"),
        coalesce(try_divide(failures, sessions), lit(0.0)).alias("failure_rate"),
        avg("time_to_first_fail_s").alias("mttf_s"),
        F.min("reliability_score").alias("worst_score"),
    ]


def fleet_kpis(metrics: DataFrame) -> DataFrame:
    """Aggregate sessions into a single KPI row, even if the input is empty."""
    return metrics.agg(*build_kpi_aggregates())


def cohort_kpis(members: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one KPI row per saved filter, including filters that match no sessions."""
    all_cohorts = members.unionByName(
        filters.select(COHORT_COL), allowMissingColumns=True
    )
    return all_cohorts.groupBy(COHORT_COL).agg(*build_kpi_aggregates())


def risk_distribution(members: DataFrame) -> DataFrame:
    """Count sessions per risk class and rank the classes by descending size."""
    size_rank = row_number_in_group(COHORT_COL, desc("sessions"), "risk_class")
    counts = members.groupBy(COHORT_COL, "risk_class").agg(
        F.count("*").alias("sessions")
    )
    return counts.withColumn("size_rank", size_rank.cast("bigint"))


def failure_reason_share(members: DataFrame) -> DataFrame:
    """Compute each reason's share of the failures with a reason, ranked by descending frequency."""
    share_rank = row_number_in_group(COHORT_COL, desc("failures"), "fail_reason")
    return (
        _filter_failures_with_reason(members)
        .groupBy(COHORT_COL, "fail_reason")
        .agg(F.count("*").alias("failures"))
        .withColumn("share", fraction_of_group("failures", COHORT_COL))
        .withColumns(
            {"share_pct": col("share") * 100, "share_rank": share_rank.cast("bigint")}
        )
    )


def median_ttf_by_reason(members: DataFrame) -> DataFrame:
    """Compute the exact median time to first failure for each reason."""
    group_cols = [COHORT_COL, "fail_reason"]
    ttf_col = "time_to_first_fail_s"
    return (
        counted_in_value_order(
            _filter_failures_with_reason(members), group_cols, ttf_col
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("failures"),
            quantile(ttf_col, 0.5).alias("median_ttf_s"),
        )
    )


def failure_correlation(
    members: DataFrame, features: Sequence[str] = RATIO_COLUMNS
) -> DataFrame:
    """Correlate each feature with ``had_fail``, for cohorts with at least one failure."""
    return (
        members.unpivot([COHORT_COL, "had_fail"], list(features), "feature", "value")
        .groupBy(COHORT_COL, "feature")
        .agg(
            safe_corr("value", "had_fail").alias("correlation"),
            F.count("*").alias("sessions"),
            F.max("had_fail").alias("any_failed"),
        )
        .filter(col("any_failed") == 1)
        .drop("any_failed")
    )


def score_histogram(members: DataFrame, bins: int = 25) -> DataFrame:
    """Count sessions in equal-width bins over each cohort's score range, omitting empty bins."""
    if bins < 1:
        raise ValueError(f"bins must be at least 1, got {bins}")
    score = col("reliability_score")
    low = col("low")
    high = col("high")
    raw_bin = floor(try_divide(score - low, high - low) * bins)
    bin_no = least(coalesce(raw_bin, lit(0)), lit(bins - 1)).alias("bin_no")
    return (
        with_group_aggregates(
            members, [COHORT_COL], low=F.min(score), high=F.max(score)
        )
        .groupBy(COHORT_COL, "low", "high", bin_no)
        .agg(F.count("*").alias("sessions"))
        .select(
            COHORT_COL,
            "bin_no",
            (low + col("bin_no") * (high - low) / bins).alias("bin_low"),
            (low + (col("bin_no") + 1) * (high - low) / bins).alias("bin_high"),
            "sessions",
        )
    )


def session_index(members: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Number each cohort's sessions by ``order_by``, then lexically by ID; add ``group_size``."""
    return with_rank(members, [*order_by, "session_id"], "session_index", [COHORT_COL])


def rolling_failure_rate(
    members: DataFrame,
    window: int = 7,
    min_sessions: int = 6,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the failure rate over a trailing window that includes the current session.

    Cohorts with fewer than ``min_sessions`` sessions are excluded.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    indexed = session_index(
        members.select(COHORT_COL, "session_id", "had_fail", *order_by), order_by
    )
    trailing_window = (
        Window.partitionBy(COHORT_COL, BLOCK_COL)
        .orderBy("session_index")
        .rowsBetween(1 - window, 0)
    )
    return (
        indexed.filter(col("group_size") >= min_sessions)
        .transform(with_margins, look_back=window - 1, position="session_index")
        .withColumn("rolling_fail_rate", avg("had_fail").over(trailing_window))
        .filter(is_in_current_block("session_index"))
        .select(
            COHORT_COL, "session_id", "session_index", "had_fail", "rolling_fail_rate"
        )
    )


def worst_sessions(members: DataFrame, count: int = 30) -> DataFrame:
    """Return each cohort's lowest-scoring sessions. Spark also applies the limit pre-shuffle."""
    return (
        members.withColumn(
            "worst_rank", row_number_in_group(COHORT_COL, *RISK_SORT_COLUMNS)
        )
        .filter(col("worst_rank") <= count)
        .select(COHORT_COL, col("worst_rank").cast("bigint"), *CARD_COLUMNS)
    )


def _filter_failures_with_reason(members: DataFrame) -> DataFrame:
    return members.filter((col("had_fail") == 1) & (col("fail_reason") != ""))
