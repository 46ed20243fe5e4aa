"""Summaries with one row per session.

All of them derive from ``session_counters``: counts and extremes that are pre-aggregated in the
scan, and that can be merged with those of rows that arrive later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, try_add, when

from fleetgauge.config import Limits
from fleetgauge.functions.events import first_failure_time, is_failure, is_warning
from fleetgauge.functions.readings import breaches_sensor_limit
from fleetgauge.functions.text import null_as_empty
from fleetgauge.schemas import RATIO_COLUMNS, SESSIONS_SCHEMA, column_names

# The counter behind each ratio.
RATIO_COUNTERS = dict(
    zip(RATIO_COLUMNS, ("warn_rows", "battery_rows", "link_rows", "overheat_rows"))
)
COUNTER_COLUMNS = (
    "t_max",
    "first_fail_t_s",
    "fail_reason",
    "rows_total",
    *RATIO_COUNTERS.values(),
)


def build_ratio_predicates(limits: Limits) -> dict[str, Column]:
    """The row test behind each counter. Warnings are read from labels, the rest from sensors."""
    sensor_tests = (
        breaches_sensor_limit(sensor, limits)
        for sensor in ("voltage_v", "link_q", "temp_c")
    )
    return dict(zip(RATIO_COUNTERS.values(), (is_warning(), *sensor_tests)))


def aggregate_row_counts(
    telemetry: DataFrame, tests: dict[str, Column], fleet: Sequence[str] = ()
) -> DataFrame:
    """Per session: its last second, first failure and reason, and the rows that pass each test.

    Grouping by reason first keeps text out of the aggregation buffer, which lets the scan
    aggregate by hashing. ``fleet`` names columns that tell separate fleets apart.
    """
    reason = when(is_failure(), null_as_empty("fail_reason")).alias("fail_reason")
    partial = telemetry.groupBy(*fleet, "session_id", reason).agg(
        F.max("t_s").alias("t_max"),
        first_failure_time().alias("first_fail_t_s"),
        F.count("*").alias("rows_total"),
        *(count_if(test).alias(name) for name, test in tests.items()),
    )
    return merge_counters(partial, fleet)


def merge_counters(partials: DataFrame, fleet: Sequence[str] = ()) -> DataFrame:
    """Combine counters of disjoint sets of rows. Of FAIL rows that tie, the least reason wins."""
    keys = [*fleet, "session_id"]
    sums = partials.drop(*keys, "t_max", "first_fail_t_s", "fail_reason").columns
    failure = when(
        col("first_fail_t_s").isNotNull(), struct("first_fail_t_s", "fail_reason")
    )
    return partials.groupBy(*keys).agg(
        F.max("t_max").alias("t_max"),
        F.min("first_fail_t_s").alias("first_fail_t_s"),
        null_as_empty(F.min(failure)["fail_reason"]).alias("fail_reason"),
        *(F.sum(name).alias(name) for name in sums),
    )


def compute_session_counters(
    telemetry: DataFrame, limits: Limits = Limits(), fleet: Sequence[str] = ()
) -> DataFrame:
    """Everything that scoring needs to know of each session, from one scan."""
    return aggregate_row_counts(telemetry, build_ratio_predicates(limits), fleet)


def with_outcome(counters: DataFrame) -> DataFrame:
    """Add the duration, the failure flag and the time to first failure."""
    return counters.withColumns(
        {
            "duration_s": try_add("t_max", lit(1)),
            "had_fail": col("first_fail_t_s").isNotNull().cast("bigint"),
            "time_to_first_fail_s": col("first_fail_t_s"),
        }
    )


def with_features(counters: DataFrame) -> DataFrame:
    """Add the outcome and the four ratios. Every row counts in each denominator."""
    ratios = {
        ratio: col(count) / col("rows_total") for ratio, count in RATIO_COUNTERS.items()
    }
    return with_outcome(counters).withColumns(ratios)


def compute_session_outcomes(
    telemetry: DataFrame, fleet: Sequence[str] = ()
) -> DataFrame:
    """Per session: duration, row count, and whether, when and why it first failed."""
    return with_outcome(aggregate_row_counts(telemetry, {}, fleet))


def compute_session_features(
    telemetry: DataFrame, limits: Limits = Limits(), fleet: Sequence[str] = ()
) -> DataFrame:
    """``session_outcomes`` with the warning density and the three degradation ratios."""
    return with_features(compute_session_counters(telemetry, limits, fleet))


def build_sessions(telemetry: DataFrame, generated_at: str | None = None) -> DataFrame:
    """The sessions table of one batch of telemetry, stamped with the batch's time."""
    stamped = compute_session_outcomes(telemetry).withColumn(
        "generated_at", lit(generated_at or "")
    )
    return stamped.select(*column_names(SESSIONS_SCHEMA))


def session_metrics(
    telemetry: DataFrame,
    sessions: DataFrame,
    limits: Limits = Limits(),
    fleet: Sequence[str] = (),
) -> DataFrame:
    """Attach row count, ratios and time to first failure to a list of sessions.

    A listed session without telemetry stays, with zeros; unlisted telemetry is left out.
    """
    keys = [*fleet, "session_id"]
    measured = compute_session_features(telemetry, limits, fleet).select(
        *keys, "rows_total", *RATIO_COLUMNS, "time_to_first_fail_s"
    )
    return sessions.join(measured, keys, "left").fillna(
        0, ["rows_total", *RATIO_COLUMNS]
    )


def session_time_bounds(telemetry: DataFrame) -> DataFrame:
    """Each session's first and last second and, as ``fail_t``, its first failure."""
    return telemetry.groupBy("session_id").agg(
        F.min("t_s").alias("t_min"),
        F.max("t_s").alias("t_max"),
        first_failure_time().alias("fail_t"),
    )
