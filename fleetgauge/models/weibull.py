"""Weibull lifetime distributions per failure reason, with right-censoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from fleetgauge.config import KNOWN_REASONS
from fleetgauge.operators.sessions import compute_session_outcomes
from fleetgauge.runtime import materialize, create_small_dataframe

_SCHEMA = "cause string, failures bigint, censored bigint, shape double, scale_s double"
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


@dataclass
class _ShapeSolver:
    """Newton solver for the shape parameter of one cause's profile likelihood.

    Log lifetimes are shifted by their maximum to prevent overflow; ``gap`` is that maximum minus
    the mean log lifetime of the failures. The likelihood equation is increasing in the shape, so
    the solver falls back to bisection when a step leaves the bracket ``low..high``.
    """

    gap: float
    shape: float
    low: float = 0.0
    high: float = math.inf
    power_sum: float | None = None

    def step(self, power_sum: float, first_moment: float, second_moment: float) -> None:
        """Update the shape from the current moments, or store ``power_sum`` on convergence."""
        mean = first_moment / power_sum
        residual = mean + self.gap - 1 / self.shape
        next_shape = self.shape - residual / (
            second_moment / power_sum - mean**2 + self.shape**-2
        )
        if math.isclose(next_shape, self.shape, rel_tol=_TOLERANCE):
            self.power_sum = power_sum
            return
        self.low, self.high = (
            (self.shape, self.high) if residual < 0 else (self.low, self.shape)
        )
        self.shape = (
            next_shape
            if self.low < next_shape < self.high
            else (self.low + self.high) / 2
        )


def weibull_life_fit(
    telemetry: DataFrame, reasons: Sequence[str] = KNOWN_REASONS
) -> DataFrame:
    """Estimate the maximum-likelihood shape and scale for each reason and for 'ALL' failures.

    For each reason, sessions with any other outcome are right-censored at their lifetime. A cause
    is fitted only if its failures have at least two distinct lifetimes.
    """
    lifetimes = materialize(
        compute_session_outcomes(telemetry)
        .withColumn("life", coalesce("first_fail_t_s", "t_max") + 1.0)
        .filter(col("life") >= 1)
        .groupBy(log("life").alias("log_life"), "had_fail", "fail_reason")
        .agg(count("*").alias("sessions"))
    )
    is_failed = col("had_fail") == 1
    cause_predicates = {
        name: is_failed & (col("fail_reason") == name) for name in reasons
    } | {"ALL": is_failed}
    summary_exprs = (
        _failure_summary(predicate) for predicate in cause_predicates.values()
    )
    session_count, max_log_life, *summaries = lifetimes.agg(
        F.sum("sessions"), F.max("log_life"), *summary_exprs
    ).first()

    solvers = {
        cause: _ShapeSolver(gap=max_log_life - mean, shape=1 / (max_log_life - mean))
        for cause, (_, mean) in zip(cause_predicates, summaries)
        if mean is not None
    }
    _solve_shapes(
        lifetimes.withColumn("log_life", col("log_life") - lit(max_log_life)),
        [*solvers.values()],
    )
    rows = []
    for cause, (failure_count, _) in zip(cause_predicates, summaries):
        shape = scale = None
        if solver := solvers.get(cause):
            shape = solver.shape
            scale = math.exp(
                max_log_life + math.log(solver.power_sum / failure_count) / shape
            )
        rows.append(
            (cause, failure_count, (session_count or 0) - failure_count, shape, scale)
        )
    return create_small_dataframe(telemetry.sparkSession, rows, _SCHEMA)


def _failure_summary(is_cause: Column) -> Column:
    """Aggregate a cause's failure count and mean log lifetime (null if all lifetimes are equal)."""
    log_life = when(is_cause, col("log_life"))
    failure_count = F.sum(when(is_cause, col("sessions")))
    mean = F.sum(col("sessions") * log_life) / failure_count
    return struct(
        coalesce(failure_count, lit(0)), when(F.min(log_life) < F.max(log_life), mean)
    )


def _solve_shapes(lifetimes: DataFrame, solvers: list[_ShapeSolver]) -> None:
    """Run all solvers to convergence, sharing one aggregation per iteration."""
    weight = col("sessions") * exp(col("shape") * col("log_life"))
    moments = [F.sum(weight * F.pow("log_life", power)) for power in range(3)]
    for _ in range(_MAX_ITERATIONS):
        solvers = [solver for solver in solvers if solver.power_sum is None]
        if not solvers:
            return
        shapes = posexplode(lit([solver.shape for solver in solvers])).alias(
            "search", "shape"
        )
        for index, *sums in (
            lifetimes.select("*", shapes).groupBy("search").agg(*moments).collect()
        ):
            solvers[index].step(*sums)
    raise ArithmeticError(
        f"the Weibull fit did not converge in {_MAX_ITERATIONS} passes"
    )
