"""Data quality checks for telemetry: coverage, late arrivals and label accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    shiftright,
    try_multiply,
    try_subtract,
    when,
)

from fleetgauge.config import KNOWN_EVENTS, SENSORS, Limits
from fleetgauge.functions.clock import MICROS_PER_SECOND, to_micros
from fleetgauge.functions.events import derived_event, is_failure
from fleetgauge.functions.readings import in_valid_range, reading
from fleetgauge.functions.statistics import fraction_of_group
from fleetgauge.functions.text import null_as_empty
from fleetgauge.operators.deliveries import TELEMETRY_KEY, get_latest_values
from fleetgauge.operators.failures import with_first_failure
from fleetgauge.partitioning.blocks import (
    find_rows_after_gaps,
    build_oversized_session_predicate,
    split_skewed_blocks,
    with_running_extremes,
)
from fleetgauge.partitioning.joins import attach_per_session, materialize_with_join_hint
from fleetgauge.partitioning.ordering import in_value_order, quantile


def session_data_quality(telemetry: DataFrame) -> DataFrame:
    """Compute per-session coverage and counts of missing or out-of-range readings, unknown labels,
    and non-FAIL rows after the first failure.

    Distinct seconds are counted with 64-bit bitmaps to allow partial aggregation during the scan.
    """
    flags = {sensor: in_valid_range(sensor) for sensor in SENSORS}
    flags |= {"known": col("event").isin(*KNOWN_EVENTS), "failed": is_failure()}
    counts = {
        "rows_total": F.count("*"),
        "out_of_range": sum(count_if(~col(sensor)) for sensor in SENSORS),
        "unknown_events": F.count("*") - count_if("known"),
        "unlatched_rows": count_if((col("t_s") > col("fail_t")) & ~col("failed")),
        **{sensor: F.count(sensor) for sensor in SENSORS},
    }
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("t_s", lit(64)).cast("int")
    )
    bucket_stats = (
        with_first_failure(telemetry, flags)
        .groupBy("session_id", shiftright("t_s", 6))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            bit_count(bit_or(bitmask)).alias("seconds"),
            F.min("t_s").alias("t_min"),
            F.max("t_s").alias("t_max"),
        )
    )
    # Cast to decimal because a session's time span can overflow a bigint.
    span_s = F.max("t_max").cast("decimal(20,0)") - F.min("t_min") + 1
    return bucket_stats.groupBy("session_id").agg(
        F.sum("rows_total").alias("rows_total"),
        F.sum("seconds").alias("seconds_logged"),
        (F.sum("seconds") / span_s.cast("double")).alias("coverage"),
        sum(F.sum("rows_total") - F.sum(sensor) for sensor in SENSORS).alias(
            "missing_readings"
        ),
        F.sum("out_of_range").alias("out_of_range"),
        sum((F.sum(sensor) == 0).cast("bigint") for sensor in SENSORS).alias(
            "dead_sensors"
        ),
        F.sum("unknown_events").alias("unknown_events"),
        F.sum("unlatched_rows").alias("unlatched_rows"),
    )


def telemetry_gaps(telemetry: DataFrame) -> DataFrame:
    """Find runs of missing seconds from second 0 onward, with the link quality before and after."""
    deduplicated = get_latest_values(telemetry, {"link_q": reading("link_q")})
    gap_start = greatest(col("previous.t_s") + 1, lit(0))
    return (
        find_rows_after_gaps(deduplicated, ["link_q"])
        .filter(col("t_s") > 0)
        .select(
            "session_id",
            gap_start.alias("gap_start"),
            (col("t_s") - 1).alias("gap_end"),
            (col("t_s") - gap_start).alias("missing_s"),
            when(col("previous.t_s") >= -1, col("previous.link_q")).alias(
                "link_before"
            ),
            col("link_q").alias("link_after"),
        )
    )


def label_audit(telemetry: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Build a confusion matrix of logged labels against labels derived from the readings."""
    return (
        telemetry.groupBy(
            null_as_empty("event").alias("logged_event"),
            derived_event(limits).alias("derived_event"),
        )
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn("share", fraction_of_group("row_count", "logged_event"))
    )


def late_arrival_report(
    telemetry: DataFrame, register: DataFrame, late_after_s: float = 60
) -> DataFrame:
    """Report out-of-order rows and arrival delays per session, based on its registered start time.

    The delay columns are null if the start time is unknown. Regular sessions need one shuffle;
    only oversized sessions are split into blocks and range partitions.
    """
    start_times = register.select(
        "session_id", to_micros(col("started_at")).alias("start_us")
    )
    is_oversized = build_oversized_session_predicate(telemetry)
    if is_oversized is None:
        return _compute_lateness_by_session(telemetry, start_times, late_after_s)
    regular = _compute_lateness_by_session(
        telemetry.filter(~is_oversized), start_times, late_after_s
    )
    oversized = _compute_lateness_range_partitioned(
        telemetry.filter(is_oversized), start_times.filter(is_oversized), late_after_s
    )
    return regular.unionByName(oversized)


def start_clock_audit(
    telemetry: DataFrame, register: DataFrame, tolerance_s: float = 5
) -> DataFrame:
    """Compare each session's registered start time with the one implied by its lowest-latency row.

    A row cannot arrive before it is sent, so a negative ``lag_s`` proves the registered clock is
    'ahead'. A large lag means the clock is 'behind', or the whole session was uploaded afterwards.
    """
    send_offset_us = try_multiply("t_s", lit(MICROS_PER_SECOND))
    implied_start_us = F.min(
        try_subtract(to_micros(col("received_at")), send_offset_us)
    )
    lag = col("lag_s")
    status = (
        when(lag < 0, "ahead")
        .when(lag <= tolerance_s, "ok")
        .when(lag > tolerance_s, "behind")
        .otherwise("unknown")
    )
    return (
        telemetry.groupBy("session_id")
        .agg(implied_start_us.alias("implied_us"))
        .join(register, "session_id", "left")
        .withColumn(
            "lag_s",
            (col("implied_us") - to_micros(col("started_at"))) / MICROS_PER_SECOND,
        )
        .select("session_id", "started_at", "lag_s", status.alias("status"))
    )


def _arrival_delay_seconds() -> Column:
    elapsed_us = to_micros(col("received_at")) - col("start_us")
    return (elapsed_us - col("t_s") * float(MICROS_PER_SECOND)) / MICROS_PER_SECOND


def _build_delay_aggregates(median: Column, late_after_s: float) -> list[Column]:
    return [
        F.sum((col("delay") > late_after_s).cast("int")).alias("late_rows"),
        median.alias("median_delay_s"),
        F.max("delay").alias("max_delay_s"),
    ]


def _compute_lateness_by_session(
    telemetry: DataFrame, start_times: DataFrame, late_after_s: float
) -> DataFrame:
    # Within a second the latest arrival sorts first, so only later seconds can lower the minimum.
    desc_window = Window.partitionBy("session_id").orderBy(
        desc("t_s"), desc("received_at")
    )
    is_out_of_order = F.min("received_at").over(desc_window) < col("received_at")
    return (
        telemetry.withColumn("overtaken", is_out_of_order)
        .join(start_times, "session_id", "left")
        .withColumn("delay", _arrival_delay_seconds())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("rows_total"),
            count_if("overtaken").alias("out_of_order_rows"),
            *_build_delay_aggregates(F.median("delay"), late_after_s),
        )
    )


def _compute_lateness_range_partitioned(
    telemetry: DataFrame, start_times: DataFrame, late_after_s: float
) -> DataFrame:
    delays = attach_per_session(telemetry, start_times).select(
        "session_id", _arrival_delay_seconds().alias("delay")
    )
    aggregates = _build_delay_aggregates(quantile("delay", 0.5), late_after_s)
    return (
        in_value_order(delays, ["session_id"], "delay")
        .groupBy("session_id")
        .agg(F.count("*").alias("rows_total"), *aggregates)
        .join(_count_out_of_order_rows(telemetry), "session_id", "left")
        .fillna(0, "count")
        .withColumnRenamed("count", "out_of_order_rows")
    )


def _count_out_of_order_rows(telemetry: DataFrame) -> DataFrame:
    """Return the per-session ``count`` of rows that arrived after a row with a later ``t_s``.

    Skewed blocks are pre-aggregated to the first arrival of each second. Their original rows are
    then joined back to look up the earliest arrival of any later second.
    """
    regular, skewed = split_skewed_blocks(
        telemetry.select(*TELEMETRY_KEY, "received_at")
    )
    first_arrivals = skewed.groupBy(*TELEMETRY_KEY).agg(
        F.min("received_at").alias("received_at"), lit(True).alias("stands_in")
    )
    combined = regular.withColumn("stands_in", lit(False)).unionByName(first_arrivals)
    with_running_min = with_running_extremes(
        combined, "t_s", least_after={"overtaken_at": "received_at"}
    )
    arrivals = with_running_min.filter(~col("stands_in"))
    if not skewed.isEmpty():
        lookup = materialize_with_join_hint(
            with_running_min.filter("stands_in").drop("received_at")
        )
        arrivals = arrivals.unionByName(skewed.join(lookup, TELEMETRY_KEY))
    out_of_order = arrivals.filter(col("overtaken_at") < col("received_at"))
    return out_of_order.groupBy("session_id").count()
