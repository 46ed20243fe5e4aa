"""Time series analysis within sessions, deduplicated to the latest record for each second."""

from collections.abc import Mapping
from itertools import starmap
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from fleetgauge.config import SENSORS, Limits
from fleetgauge.functions.clock import flight_minute
from fleetgauge.functions.events import is_failure, operating_state
from fleetgauge.functions.readings import (
    breaches_sensor_limit,
    finite_sensor_columns,
    is_higher_worse,
)
from fleetgauge.functions.statistics import fraction_of_group
from fleetgauge.functions.text import null_as_empty
from fleetgauge.operators.deliveries import get_latest_values
from fleetgauge.operators.sessions import session_time_bounds
from fleetgauge.partitioning.blocks import (
    get_block_number,
    saturating_elapsed,
    is_in_current_block,
    block_window,
)
from fleetgauge.partitioning.joins import attach_per_session
from fleetgauge.partitioning.ordering import counted_in_value_order, quantile
from fleetgauge.partitioning.spans import merge_spans
from fleetgauge.runtime import materialize, stage, staging_scope

# Maximum deviation from the local median before a reading is flagged as a spike.
SPIKE_LIMITS = MappingProxyType(
    {
        "voltage_v": 1.5,
        "current_a": 10.0,
        "temp_c": 20.0,
        "cpu_load_pct": 30.0,
        "link_q": 0.5,
    }
)

BREACH_SENSORS = {
    "battery_sag": "voltage_v",
    "link_drop": "link_q",
    "overheat": "temp_c",
}


def fill_short_gaps(telemetry: DataFrame, max_distance: int = 10) -> DataFrame:
    """Linearly interpolate each sensor between finite readings up to ``max_distance`` seconds apart.

    Returns only the filled values. ``had_row`` distinguishes an invalid reading from a missing row.
    """
    preceding = block_window().rowsBetween(Window.unboundedPreceding, -1)
    t_s = col("t_s")

    def build_gap_struct(sensor: str) -> Column:
        last_valid_t = last(when(col(sensor).isNotNull(), t_s), ignorenulls=True)
        return struct(
            lit(sensor).alias("sensor"),
            last_valid_t.over(preceding).alias("from_t"),
            last(sensor, ignorenulls=True).over(preceding).alias("from_value"),
            col(sensor).alias("to_value"),
        )

    recent_times = array(
        *(lag(t_s, offset).over(block_window()) for offset in range(1, max_distance))
    )
    from_t = col("from_t")
    to_t = col("to_t")
    from_value = col("from_value")
    interpolated = from_value + (col("to_value") - from_value) * (t_s - from_t) / (
        to_t - from_t
    )
    return (
        get_latest_values(telemetry, finite_sensor_columns(), look_back=max_distance)
        .withColumns(
            {
                "gaps": array(*map(build_gap_struct, SENSORS)),
                "recent_rows": recent_times,
            }
        )
        .filter(is_in_current_block())
        .select("session_id", t_s.alias("to_t"), "recent_rows", inline("gaps"))
        .filter(col("to_value").isNotNull() & (to_t - from_t).between(2, max_distance))
        .withColumn("t_s", explode(sequence(from_t + 1, to_t - 1)))
        .select(
            "session_id",
            "sensor",
            "t_s",
            interpolated.alias("filled_value"),
            array_contains("recent_rows", t_s).eqNullSafe(True).alias("had_row"),
        )
    )


def sensor_spikes(
    telemetry: DataFrame,
    limits: Mapping[str, float] = SPIKE_LIMITS,
    radius: int = 5,
    min_values: int = 5,
) -> DataFrame:
    """Find readings that deviate beyond ``limits`` from the lower median within ``radius`` seconds.

    A spike must also deviate that much from its window's minimum or maximum, so only the few
    windows that pass this prefilter are sorted to compute a median.
    """
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    neighbours = {
        f"neighbour_{index}": lead(struct("t_s", *limits), offset).over(block_window())
        for index, offset in enumerate(offsets)
    }
    within_radius = {
        name: when(F.abs(col(f"{name}.t_s") - col("t_s")) <= radius, col(name))
        for name in neighbours
    }

    def build_candidate(sensor: str, limit: float) -> Column:
        window_cols = [sensor, *(f"{name}.{sensor}" for name in neighbours)]
        max_deviation = greatest(
            col(sensor) - least(*window_cols), greatest(*window_cols) - col(sensor)
        )
        candidate = struct(
            lit(sensor).alias("sensor"),
            lit(float(limit)).alias("limit"),
            col(sensor).alias("reading"),
            array(*window_cols).alias("nearby"),
        )
        return when(max_deviation > limit, candidate)

    valid_values = array_compact("nearby")
    median = get(sort_array(valid_values), shiftright(size(valid_values) - 1, 1))
    return (
        get_latest_values(
            telemetry,
            finite_sensor_columns(tuple(limits)),
            look_back=radius,
            look_ahead=radius,
        )
        .withColumns(neighbours)
        .filter(is_in_current_block())
        .withColumns(within_radius)
        .select(
            "session_id",
            "t_s",
            inline(array(*starmap(build_candidate, limits.items()))),
        )
        .filter(col("reading").isNotNull())
        .withColumn("local_median", when(size(valid_values) >= min_values, median))
        .filter(F.abs(col("reading") - col("local_median")) > col("limit"))
        .select("session_id", "sensor", "t_s", "reading", "local_median")
    )


def breach_episodes(telemetry: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Find each run of consecutive seconds that breach a limit, with its length and worst reading."""
    # Temporarily negate temperatures so that the worst value is the minimum for every kind.
    signs = {
        kind: -1.0 if is_higher_worse(sensor) else 1.0
        for kind, sensor in BREACH_SENSORS.items()
    }
    breach_values = {
        kind: when(breaches_sensor_limit(sensor, limits), col(sensor) * signs[kind])
        for kind, sensor in BREACH_SENSORS.items()
    }
    # Treat failures as an extra kind so that the same pass also finds the first failure.
    values_by_kind = breach_values | {"failure": when(is_failure(), 0.0)}
    spans = (
        get_latest_values(telemetry, values_by_kind)
        .unpivot(["session_id", "t_s"], list(values_by_kind), "kind", "worst")
        .filter(col("worst").isNotNull())
        .withColumns({"start": col("t_s"), "end": col("t_s")})
    )
    episodes = materialize(
        merge_spans(spans, ["session_id", "kind"], 1, {"worst": F.min("worst")})
    )
    start = col("start")
    end = col("end")
    is_failure_kind = col("kind") == "failure"
    first_failures = (
        episodes.filter(is_failure_kind)
        .groupBy("session_id")
        .agg(F.min(start).alias("fail_t"))
    )
    sign = create_map(*(lit(item) for pair in signs.items() for item in pair))[
        col("kind")
    ]
    return (
        episodes.filter(~is_failure_kind)
        .transform(attach_per_session, first_failures, get_block_number(start))
        .select(
            "session_id",
            "kind",
            start.alias("start_s"),
            end.alias("end_s"),
            (end - start + 1).alias("length_s"),
            (col("worst") * sign).alias("worst_value"),
            col("fail_t")
            .between(start, end)
            .eqNullSafe(True)
            .alias("holds_first_fail"),
        )
    )


def failure_episodes(telemetry: DataFrame, max_gap_s: int = 10) -> DataFrame:
    """Group FAIL seconds at most ``max_gap_s`` apart into episodes, including any after the first.

    ``flew_on_s`` is how long the session continued after the episode, which distinguishes a
    recovery from a failure that ended the flight. The first and last reasons differ if the cause
    changed during the episode.
    """
    failure_event = struct("t_s", "reason")
    failure_spans = (
        get_latest_values(
            telemetry, {"reason": when(is_failure(), null_as_empty("fail_reason"))}
        )
        .dropna(subset="reason")
        .withColumns({"start": col("t_s"), "end": col("t_s"), "seconds": lit(1)})
        .withColumns({"first": failure_event, "last": failure_event})
    )
    aggregates = {
        "seconds": F.sum("seconds"),
        "first": F.min("first"),
        "last": F.max("last"),
    }
    bounds = materialize(session_time_bounds(telemetry))
    return (
        merge_spans(failure_spans, ["session_id"], max_gap_s, aggregates)
        .transform(materialize)
        .transform(attach_per_session, bounds, get_block_number("start"))
        .select(
            "session_id",
            col("start").alias("start_s"),
            col("end").alias("end_s"),
            col("seconds").alias("fail_seconds"),
            col("first.reason").alias("first_reason"),
            col("last.reason").alias("last_reason"),
            saturating_elapsed("end", "t_max").alias("flew_on_s"),
        )
    )


def event_transitions(telemetry: DataFrame) -> DataFrame:
    """Compute operating state transition counts and probabilities between consecutive seconds."""
    next_row = lead(struct("t_s", "state")).over(block_window())
    return (
        get_latest_values(telemetry, {"state": operating_state()}, look_ahead=1)
        .withColumn("following", next_row)
        .filter(col("following.t_s") - 1 == col("t_s"))
        .groupBy(
            col("state").alias("from_state"), col("following.state").alias("to_state")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn("probability", fraction_of_group("transitions", "from_state"))
    )


def fleet_sensor_envelope(telemetry: DataFrame) -> DataFrame:
    """Compute exact fleet-wide p05, p50 and p95 per sensor and flight minute, excluding FAIL rows."""
    non_failed = (
        get_latest_values(telemetry, finite_sensor_columns() | {"failed": is_failure()})
        .filter(~col("failed"))
        .select("session_id", flight_minute(), *SENSORS)
    )
    with staging_scope(telemetry.sparkSession):
        return materialize(
            _compute_percentile_bands(stage(non_failed, "sound-seconds"))
        )


def _compute_percentile_bands(readings: DataFrame) -> DataFrame:
    group_cols = ["sensor", "flight_minute"]
    values = readings.unpivot(
        "flight_minute", list(SENSORS), "sensor", "value"
    ).dropna()
    session_counts = (
        readings.groupBy("session_id", "flight_minute")
        .agg(*(count(sensor).alias(sensor) for sensor in SENSORS))
        .groupBy("flight_minute")
        .agg(*(count_if(col(sensor) > 0).alias(sensor) for sensor in SENSORS))
        .unpivot("flight_minute", list(SENSORS), "sensor", "sessions")
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    bands = (
        quantile("value", fraction).alias(name)
        for name, fraction in percentiles.items()
    )
    return (
        counted_in_value_order(values, group_cols, "value")
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("readings"), *bands)
        .join(session_counts, group_cols)
        .select(*group_cols, "readings", "sessions", *percentiles)
    )
