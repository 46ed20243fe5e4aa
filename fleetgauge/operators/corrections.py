"""Post-flight telemetry corrections. Each correction returns one row per input row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lead,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from fleetgauge.config import SENSORS, VALID_RANGES, Limits, Scoring
from fleetgauge.functions.events import derived_event
from fleetgauge.functions.readings import clip, is_finite, reading
from fleetgauge.functions.text import null_as_empty
from fleetgauge.operators.scoring import classify_sessions
from fleetgauge.operators.sessions import compute_session_outcomes
from fleetgauge.partitioning.blocks import (
    SESSION_BLOCK_KEYS,
    saturating_elapsed,
    with_block,
)
from fleetgauge.partitioning.joins import (
    attach_per_session,
    cut_into_blocks,
    join_by_block,
)

Bounds = tuple[float, float]

# Deltas are summed in fixed point, as integer multiples of two power-of-two units. Together these
# represent any double with a magnitude from 1e-6 to 1e6 exactly.
_COARSE_UNIT = 2.0**-32
_FINE_UNIT = 2.0**-72
_MAX_EXACT = 2.0**20


def tag_events(telemetry: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Derive ``event`` from each row's readings, overwriting the logged value."""
    return telemetry.withColumn("event", derived_event(limits))


def clamp_readings(
    telemetry: DataFrame, bounds: Mapping[str, Bounds] = VALID_RANGES
) -> DataFrame:
    """Clamp each sensor to its range; ``clamped`` counts the out-of-range readings per row."""
    out_of_range_flags = (
        when(~reading(sensor).between(*limits), 1).otherwise(0)
        for sensor, limits in bounds.items()
    )
    return telemetry.withColumn(
        "clamped", sum(out_of_range_flags, lit(0)).cast("bigint")
    ).withColumns(
        {sensor: clip(reading(sensor), *limits) for sensor, limits in bounds.items()}
    )


def apply_interval_offsets(
    telemetry: DataFrame,
    offsets: DataFrame,
    sensor: str = "link_q",
    bounds: Bounds | None = None,
) -> DataFrame:
    """Apply one sensor's offsets, then clip the result once, by default to its valid range."""
    clipped = clip(col(sensor), *(bounds or VALID_RANGES[sensor]))
    return _apply_offsets(telemetry, offsets, [sensor], telemetry).withColumn(
        sensor, clipped
    )


def earliest_reports(reports: DataFrame) -> DataFrame:
    """Return each session's earliest reported failure, breaking ties by lowest ``report_id``."""
    earliest = F.min(
        struct("fail_t", "report_id", null_as_empty("reason").alias("reason"))
    )
    return (
        reports.filter(col("fail_t").isNotNull())
        .groupBy("session_id")
        .agg(
            earliest["fail_t"].alias("reported_t"),
            earliest["reason"].alias("reported_reason"),
        )
    )


def latch_failures(telemetry: DataFrame, reports: DataFrame) -> DataFrame:
    """Label rows FAIL from the earliest reported failure onward; clear the reason on other rows."""
    return _apply_reported_failures(_join_earliest_reports(telemetry, reports))


def relabel_telemetry(
    telemetry: DataFrame,
    offsets: DataFrame,
    reports: DataFrame,
    limits: Limits = Limits(),
) -> DataFrame:
    """Apply offsets, clamp readings, recompute warnings, and latch the reported failures."""
    # Both joins use the same block keys, so the telemetry is shuffled at most once.
    return (
        _join_earliest_reports(with_block(telemetry), reports)
        .transform(_apply_offsets, offsets, SENSORS, telemetry)
        .transform(clamp_readings)
        .transform(tag_events, limits)
        .transform(_apply_reported_failures)
        .select(*telemetry.columns)
    )


def correction_score_impact(
    telemetry: DataFrame,
    offsets: DataFrame,
    reports: DataFrame,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Compare each session's failure flag, score and class before and after ``relabel_telemetry``."""
    metric_columns = {
        "had_fail": "had_fail",
        "score": "reliability_score",
        "class": "risk_class",
    }

    def score_with_prefix(rows: DataFrame, prefix: str) -> DataFrame:
        prefixed_columns = (
            col(column).alias(f"{prefix}_{name}")
            for name, column in metric_columns.items()
        )
        return classify_sessions(rows, scoring).select("session_id", *prefixed_columns)

    corrected_df = relabel_telemetry(telemetry, offsets, reports, scoring.limits)
    joined_df = score_with_prefix(telemetry, "old").join(
        score_with_prefix(corrected_df, "new"), "session_id"
    )
    return joined_df.select(
        "session_id",
        *(f"{prefix}_{name}" for name in metric_columns for prefix in ("old", "new")),
    )


def reconcile_reports(telemetry: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile the failures logged by the aircraft with those reported by the ground crew."""
    logged_df = compute_session_outcomes(telemetry).select(
        "session_id",
        "had_fail",
        col("first_fail_t_s").alias("logged_t"),
        when(col("had_fail") == 1, col("fail_reason")).alias("logged_reason"),
    )
    status = (
        when(col("reported_t").isNull(), "unreported")
        .when(col("had_fail").isNull(), "no_telemetry")
        .when(col("logged_t").isNull(), "not_logged")
        .when(col("logged_reason") == col("reported_reason"), "same_reason")
        .otherwise("other_reason")
    )
    return (
        logged_df.join(earliest_reports(reports), "session_id", "full")
        .filter(col("logged_t").isNotNull() | col("reported_t").isNotNull())
        .withColumns(
            {"offset_s": saturating_elapsed("logged_t", "reported_t"), "status": status}
        )
        .drop("had_fail")
    )


def _join_earliest_reports(telemetry: DataFrame, reports: DataFrame) -> DataFrame:
    return attach_per_session(telemetry, earliest_reports(reports))


def _apply_reported_failures(rows: DataFrame) -> DataFrame:
    is_failed = col("t_s") >= col("reported_t")
    label_columns = {
        "event": when(is_failed, "FAIL").otherwise(col("event")),
        "fail_reason": when(is_failed, col("reported_reason")).otherwise(""),
    }
    return rows.withColumns(label_columns).drop("reported_t", "reported_reason")


def _apply_offsets(
    rows: DataFrame, offsets: DataFrame, sensors: Sequence[str], telemetry: DataFrame
) -> DataFrame:
    """Add to ``sensors`` the deltas whose half-open interval contains the row, and count them.

    Overlapping intervals are first split into disjoint steps, so each row matches at most one and
    no aggregation is needed after the join. ``telemetry`` is the source table of ``rows``.
    """
    steps_df = _build_offset_steps(offsets, sensors, telemetry)
    join_condition = col("t_s").between(col("first"), col("last"))
    corrected_columns = {
        name: reading(name) + coalesce(f"{name}_delta", lit(0.0)) for name in sensors
    }
    applied_count = coalesce("offsets", lit(0)).alias("offsets_applied")
    joined_df = join_by_block(rows, steps_df, join_condition, "left", scan=telemetry)
    return joined_df.withColumns(corrected_columns).select(*rows.columns, applied_count)


def _build_offset_steps(
    offsets: DataFrame, sensors: Sequence[str], rows: DataFrame
) -> DataFrame:
    """Split each block into intervals with a constant set of offsets, and sum their deltas.

    This is a sweep line: each offset adds its delta at its start and subtracts it at its end. A
    block has at most one boundary per second, however many offsets overlap. The running sums use
    exact fixed-point arithmetic, so an expired offset leaves no rounding error that could push a
    reading past a limit. The rare delta that is too large or too small for fixed point is instead
    expanded to one row per second and summed directly.
    """
    delta = col("delta")
    is_exact = (F.abs(delta) < _MAX_EXACT) & (delta % _FINE_UNIT == 0)
    delta_parts = {"coarse": (delta - delta % _COARSE_UNIT) / _COARSE_UNIT}
    delta_parts["fine"] = delta % _COARSE_UNIT / _FINE_UNIT
    fixed_point_columns = {
        name: when(is_exact, part.cast("bigint")) for name, part in delta_parts.items()
    }
    block_offsets = (
        offsets.filter(col("sensor").isin(list(sensors)) & is_finite(delta))
        .filter(col("start_s") < col("end_s"))
        .withColumns(fixed_point_columns | {"last_s": col("end_s") - 1})
        .transform(cut_into_blocks, "start_s", "last_s", rows)
    )

    def make_boundary(second: Column, sign: int) -> Column:
        return struct(second.alias("first"), lit(sign).alias("sign"))

    sign = col("sign")
    endpoints = array(
        make_boundary(col("start_s"), 1), make_boundary(col("last_s") + 1, -1)
    )
    per_second_boundaries = transform(
        sequence("start_s", "last_s"), lambda second: make_boundary(second, 0)
    )
    boundaries = when(
        col("fine").isNull(), concat(endpoints, per_second_boundaries)
    ).otherwise(endpoints)
    time_window = Window.partitionBy(*SESSION_BLOCK_KEYS).orderBy("first")

    def sum_deltas(sensor: str) -> Column:
        matches_sensor = col("sensor") == sensor

        def running_sum(name: str) -> Column:
            change = when(matches_sensor, sign * col(name)).cast("decimal(18,0)")
            return F.sum(F.sum(change)).over(time_window).cast("double")

        exact_sum = (
            running_sum("coarse") * _COARSE_UNIT + running_sum("fine") * _FINE_UNIT
        )
        return zeroifnull(exact_sum) + zeroifnull(
            F.sum(when(matches_sensor & (sign == 0), delta))
        )

    return (
        block_offsets.select("*", inline(boundaries))
        .groupBy(*SESSION_BLOCK_KEYS, "first")
        .agg(
            (lead("first").over(time_window) - 1).alias("last"),
            F.sum(F.sum(sign)).over(time_window).alias("offsets"),
            *(sum_deltas(sensor).alias(f"{sensor}_delta") for sensor in sensors),
        )
        .filter(col("offsets") > 0)
    )
