"""Filters on scored sessions. Risk classes are fleet-wide and are not recalibrated per cohort."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    size,
)

from fleetgauge.config import RISK_CLASSES
from fleetgauge.functions.statistics import row_number_in_group
from fleetgauge.functions.text import is_not_blank
from fleetgauge.operators.scoring import RISK_SORT_COLUMNS
from fleetgauge.partitioning.joins import with_join_hint
from fleetgauge.partitioning.ordering import with_rank, with_group_aggregates


def filter_risk_class(metrics: DataFrame, risk_classes: Sequence[str]) -> DataFrame:
    """Filter to the given risk classes; an empty list matches no rows."""
    return metrics.filter(col("risk_class").isin(list(risk_classes)))


def filter_score_range(
    metrics: DataFrame, low: float | Column | None, high: float | Column | None
) -> DataFrame:
    """Filter to scores between ``low`` and ``high`` inclusive; a null bound means no limit."""
    score = col("reliability_score")
    return metrics.filter(
        score.between(coalesce(lit(low), score), coalesce(lit(high), score))
    )


def filter_failed(metrics: DataFrame, failed_only: bool | Column = True) -> DataFrame:
    return metrics.filter((col("had_fail") == 1) | ~lit(failed_only))


def filter_fail_reason(
    metrics: DataFrame, reasons: list[str] | Column | None
) -> DataFrame:
    """Filter to the given failure reasons; a null or empty list matches all rows."""
    allowed_reasons = lit(reasons).cast("array<string>")
    is_unfiltered = allowed_reasons.isNull() | (size(allowed_reasons) == 0)
    return metrics.filter(
        is_unfiltered | array_contains(allowed_reasons, col("fail_reason"))
    )


@dataclass(frozen=True)
class Filter:
    """Criteria for one dashboard filter. Omitted fields apply no restriction."""

    risk_classes: Sequence[str] = RISK_CLASSES
    min_score: float | None = None
    max_score: float | None = None
    failed_only: bool = False
    fail_reasons: Sequence[str] = ()

    def apply(self, metrics: DataFrame) -> DataFrame:
        return (
            filter_risk_class(metrics, self.risk_classes)
            .transform(filter_score_range, self.min_score, self.max_score)
            .transform(filter_failed, self.failed_only)
            .transform(filter_fail_reason, list(self.fail_reasons))
        )


def cohort_members(metrics: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per saved filter and matching session, with the filter's ``cohort_name``.

    Filters are exploded by risk class so that the join is an equi-join.
    """
    risk_classes = array_distinct(coalesce("risk_classes", lit(list(RISK_CLASSES))))
    filters_by_class = with_join_hint(
        filters.withColumn("risk_class", explode(risk_classes))
    )
    return (
        metrics.join(filters_by_class, "risk_class")
        .transform(filter_score_range, col("min_score"), col("max_score"))
        .transform(filter_failed, col("failed_only"))
        .transform(filter_fail_reason, col("fail_reasons"))
        .select("cohort_name", *metrics.columns)
    )


def as_single_cohort(metrics: DataFrame, name: str = "fleet") -> DataFrame:
    """Add a constant ``cohort_name`` so that the panels treat all sessions as one cohort."""
    return metrics.select(lit(name).alias("cohort_name"), "*")


def rank_sessions_worst_first(members: DataFrame) -> DataFrame:
    """Rank each cohort's sessions by risk as ``worst_rank``; the first is the default drilldown."""
    display_columns = ["reliability_score", "risk_class", "had_fail", "fail_reason"]
    sessions_df = members.select("cohort_name", "session_id", *display_columns)
    ranked_df = with_rank(sessions_df, RISK_SORT_COLUMNS, "worst_rank", ["cohort_name"])
    return ranked_df.select("cohort_name", "session_id", "worst_rank", *display_columns)


def score_bounds(metrics: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum score, used as the score filter's bounds."""
    return metrics.agg(
        *(aggregate.alias(name) for name, aggregate in _score_range().items())
    )


def filter_options(metrics: DataFrame) -> DataFrame:
    """Return the risk classes and non-blank reasons available to filters, with the score range."""
    bound_columns = list(_score_range())
    return (
        with_group_aggregates(metrics, (), **_score_range())
        .unpivot(bound_columns, ["risk_class", "fail_reason"], "facet", "choice")
        .distinct()
        .filter(is_not_blank(col("choice")))
        .withColumn("choice_no", row_number_in_group("facet", "choice").cast("bigint"))
        .select("facet", "choice", "choice_no", *bound_columns)
    )


def _score_range() -> dict[str, Column]:
    return {
        "min_score": F.min("reliability_score"),
        "max_score": F.max("reliability_score"),
    }
