"""Failure precursors and survival analysis, based on each session's first failure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    pmod,
    rank,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from fleetgauge.config import SENSORS, MONITORED_SENSORS
from fleetgauge.functions.events import first_failure_time, is_failure, is_warning
from fleetgauge.functions.readings import finite_sensor_columns
from fleetgauge.functions.text import null_as_empty
from fleetgauge.operators.deliveries import get_latest_values
from fleetgauge.operators.sessions import session_time_bounds
from fleetgauge.partitioning.blocks import (
    BLOCK_COL,
    BLOCK_BITS,
    SESSION_BLOCK_KEYS,
    get_block_number,
    saturating_elapsed,
    is_in_current_block,
    with_block,
)
from fleetgauge.partitioning.joins import join_by_block
from fleetgauge.partitioning.ordering import range_partition, with_running_total
from fleetgauge.runtime import materialize


def get_first_failure_times(telemetry: DataFrame) -> DataFrame:
    """Return the first failure time, ``fail_t``, of each session with a FAIL row in any delivery."""
    failures_df = telemetry.filter(is_failure())
    return failures_df.groupBy("session_id").agg(F.min("t_s").alias("fail_t"))


def with_first_failure(
    telemetry: DataFrame, value_columns: dict[str, Column]
) -> DataFrame:
    """Project each delivered row to its key and ``value_columns``, with its session's ``fail_t``.

    The columns are computed before the join so that only flags, not raw readings, are shuffled.
    """
    first_fail_t = F.min(first_failure_time()).over(Window.partitionBy("session_id"))
    df = with_block(telemetry)
    failed_blocks = (
        df.groupBy(*SESSION_BLOCK_KEYS)
        .agg(first_fail_t.alias("fail_t"))
        .dropna(subset="fail_t")
    )
    projected_df = df.withColumns(value_columns).select(
        *SESSION_BLOCK_KEYS, "t_s", *value_columns
    )
    return join_by_block(projected_df, failed_blocks, how="left").drop(BLOCK_COL)


def warning_lead_time(telemetry: DataFrame) -> DataFrame:
    """Compute the seconds from the first and last warning to the failure, per failed session."""
    label = when(is_failure(), null_as_empty("fail_reason")).when(
        is_warning(), col("event")
    )
    latest_df = get_latest_values(telemetry, {"failed": is_failure(), "label": label})
    is_warning_row = ~col("failed")
    block_stats = _aggregate_blocks_until_failure(
        latest_df.filter(col("label").isNotNull()),
        F.max(when(col("failed"), col("label"))).alias("fail_reason"),
        count_if(is_warning_row).alias("warn_seconds"),
        F.min(when(is_warning_row, col("t_s"))).alias("first_warned"),
        F.max(when(is_warning_row, struct("t_s", "label"))).alias("last_warned"),
    )
    return (
        block_stats.filter(col("fail_t").isNotNull())
        .groupBy("session_id", "fail_t")
        .agg(
            F.max("fail_reason").alias("fail_reason"),
            F.sum("warn_seconds").alias("warn_seconds"),
            saturating_elapsed(F.min("first_warned"), "fail_t").alias("first_lead_s"),
            saturating_elapsed(F.max("last_warned")["t_s"], "fail_t").alias(
                "last_lead_s"
            ),
            F.max("last_warned")["label"].alias("last_warning"),
        )
    )


def warning_precision(telemetry: DataFrame, horizon_s: int = 60) -> DataFrame:
    """Compute the precision of each warning type as a predictor of failure.

    Among sessions that raised the warning before any failure, ``announced`` counts those that
    failed within ``horizon_s`` of an occurrence, ``failed_later`` those that failed after that,
    and ``false_alarms`` those that never failed.
    """
    lead_time = col("lead_s")
    warnings_df = with_first_failure(
        telemetry, {"warning": when(is_warning(), col("event"))}
    )
    return (
        warnings_df.dropna(subset="warning")
        .filter(col("fail_t").isNull() | (col("t_s") < col("fail_t")))
        .groupBy("warning", "session_id")
        .agg(F.min(saturating_elapsed("t_s", "fail_t")).alias("lead_s"))
        .groupBy("warning")
        .agg(
            count_if(lead_time <= horizon_s).alias("announced"),
            count_if(lead_time > horizon_s).alias("failed_later"),
            count_if(lead_time.isNull()).alias("false_alarms"),
            (count_if(lead_time <= horizon_s) / count("*")).alias("precision"),
        )
    )


def degradation_slopes(telemetry: DataFrame) -> DataFrame:
    """Compute each monitored sensor's least-squares slope per minute before a session's failure.

    Centred moments are computed per block in block-relative time, to avoid losing precision for
    large ``t_s``.
    """
    time_in_block = pmod("t_s", lit(2**BLOCK_BITS))

    def compute_moments(sensor: str) -> Column:
        value = when(~col("failed"), col(sensor))
        return struct(
            lit(sensor).alias("sensor"),
            count(value).alias("n"),
            avg(value).alias("value"),
            regr_avgx(value, time_in_block).alias("time"),
            regr_sxx(value, time_in_block).alias("sxx"),
            regr_sxy(value, time_in_block).alias("sxy"),
        )

    latest_df = get_latest_values(
        telemetry, finite_sensor_columns(MONITORED_SENSORS) | {"failed": is_failure()}
    )
    series_window = Window.partitionBy("session_id", "sensor")
    n = col("n")
    time = col("time")
    value = col("value")

    def subtract_series_mean(block_mean: Column) -> Column:
        return block_mean - F.sum(n * block_mean).over(series_window) / F.sum(n).over(
            series_window
        )

    total_sxx = F.sum(col("sxx") + n * col("dt") * col("dt"))
    slope = try_divide(F.sum(col("sxy") + n * col("dt") * col("dv")), total_sxx)
    return (
        _aggregate_blocks_until_failure(
            latest_df, array(*map(compute_moments, MONITORED_SENSORS)).alias("moments")
        )
        .select(*SESSION_BLOCK_KEYS, inline("moments"))
        .filter(n > 0)
        .withColumn(
            "time",
            time
            + (col(BLOCK_COL) - F.min(BLOCK_COL).over(series_window)) * 2.0**BLOCK_BITS,
        )
        .withColumns(
            {"dt": subtract_series_mean(time), "dv": subtract_series_mean(value)}
        )
        .groupBy("session_id", "sensor")
        .agg(
            F.sum(n).alias("readings"),
            (F.sum(n * value) / F.sum(n)).alias("mean_value"),
            (slope * 60).alias("slope_per_min"),
        )
        .filter(col("readings") >= 2)
    )


def failure_signature(telemetry: DataFrame, span: int = 60) -> DataFrame:
    """Aggregate readings within ``span`` seconds of the first failure, by reason, sensor and offset.

    Each block produces a candidate window around its own first failure. A rank filter keeps the
    earliest candidate per session, and Spark also applies that filter before the shuffle.
    """
    value_columns = finite_sensor_columns() | {
        "fail_reason": when(is_failure(), null_as_empty("fail_reason"))
    }
    is_failure_in_block = col("fail_reason").isNotNull() & is_in_current_block()
    first_failure = F.min(when(is_failure_in_block, struct("t_s", "fail_reason")))
    return (
        get_latest_values(telemetry, value_columns, look_back=span, look_ahead=span)
        .withColumn(
            "first", first_failure.over(Window.partitionBy(*SESSION_BLOCK_KEYS))
        )
        .withColumns(
            {"fail_t": col("first.t_s"), "fail_reason": col("first.fail_reason")}
        )
        .withColumn("offset_s", col("t_s") - col("fail_t"))
        .filter(F.abs("offset_s") <= span)
        .withColumn(
            "offer", rank().over(Window.partitionBy("session_id").orderBy("fail_t"))
        )
        .filter(col("offer") == 1)
        .unpivot(["fail_reason", "offset_s"], list(SENSORS), "sensor", "value")
        .filter(col("value").isNotNull())
        .groupBy("fail_reason", "sensor", "offset_s")
        .agg(
            count("*").alias("sessions"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def survival_curve(telemetry: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve, censoring non-failed sessions at their last second."""
    end_counts = (
        session_time_bounds(telemetry)
        .groupBy(coalesce("fail_t", "t_max").alias("t_s"))
        .agg(count("*").alias("ended"), count("fail_t").alias("failures"))
    )
    at_risk = col("ended_total") - col("ended_so_far") + col("ended")
    hazard = col("failures") / col("at_risk")
    # Compute the cumulative product as a sum of logs. Only the last step can have a hazard of 1.
    steps_df = materialize(
        with_running_total(range_partition(end_counts, "t_s"), "ended", "t_s")
        .filter(col("failures") > 0)
        .withColumn("at_risk", at_risk)
        .withColumns(
            {
                "hazard": hazard,
                "log_share": when(hazard < 1, log1p(-hazard)).otherwise(0.0),
            }
        )
    )
    return (
        steps_df.transform(with_running_total, "hazard", "t_s")
        .transform(with_running_total, "log_share", "t_s")
        .select(
            "t_s",
            "at_risk",
            "failures",
            when(hazard < 1, exp("log_share_so_far")).otherwise(0.0).alias("survival"),
            col("hazard_so_far").alias("cumulative_hazard"),
        )
    )


def _aggregate_blocks_until_failure(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate rows per block, up to and including each session's first ``failed`` row.

    Each block is truncated at its own first failure, then blocks after the session's first failure
    (``fail_t``) are dropped. This avoids both a second scan and a join.
    """
    failure_time = when(col("failed"), col("t_s"))
    first_fail_t = F.min(F.min("fail_t")).over(Window.partitionBy("session_id"))
    return (
        df.withColumn(
            "fail_t", F.min(failure_time).over(Window.partitionBy(*SESSION_BLOCK_KEYS))
        )
        .filter(col("fail_t").isNull() | (col("t_s") <= col("fail_t")))
        .groupBy(*SESSION_BLOCK_KEYS)
        .agg(first_fail_t.alias("first_fail_t"), *aggregates)
        .withColumnRenamed("first_fail_t", "fail_t")
        .filter(col("fail_t").isNull() | (col(BLOCK_COL) <= get_block_number("fail_t")))
    )
