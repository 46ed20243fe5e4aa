"""Fast estimates from mergeable sketches, for when an exact answer is not worth a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
    year,
)

from fleetgauge.config import SENSORS, Scoring
from fleetgauge.functions.clock import format_month, truncate_to_month
from fleetgauge.functions.events import (
    event_bucket,
    first_failure_time,
    is_failure,
    is_warning,
)
from fleetgauge.functions.readings import finite_or_null
from fleetgauge.operators.scoring import reliability_score
from fleetgauge.operators.sessions import build_ratio_predicates, with_features

# A quantile sketch's rank error is at most the inverse of its accuracy.
_QUANTILE_ACCURACY = 4_000

# Cap the number of scan tasks, since a single task merges all of a group's partial sketches.
_MAX_SCAN_TASKS = 10_000

# 2**14 registers estimate distinct counts with a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_sensor_quantiles(
    telemetry: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate sensor percentiles per event bucket (OK, WARN, FAIL), shuffling only sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        struct(
            lit(sensor).alias("sensor"),
            count(finite_or_null(sensor)).alias("readings"),
            percentile_approx(
                finite_or_null(sensor), fractions, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for sensor in SENSORS
    )
    pct = lit(list(percentiles))[col("index")].cast("bigint")
    return (
        telemetry.coalesce(_MAX_SCAN_TASKS)
        .groupBy(event_bucket().alias("bucket"))
        .agg(array(*summaries).alias("summaries"))
        .select("bucket", inline("summaries"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select("bucket", "sensor", pct.alias("pct"), "readings", "estimate")
    )


def approx_risk_thresholds(
    telemetry: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Estimate risk class thresholds per quarter of first arrival and 'ALL', without ranking."""
    boundaries = {
        "HIGH": scoring.fractions.high,
        "MEDIUM": scoring.fractions.high + scoring.fractions.medium,
    }
    session_stats = telemetry.groupBy("session_id").agg(
        F.min("received_at").cast("date").alias("arrived_on"),
        F.max("t_s").alias("t_max"),
        first_failure_time().alias("first_fail_t_s"),
        count("*").alias("rows_total"),
        *(
            count_if(predicate).alias(name)
            for name, predicate in build_ratio_predicates(scoring.limits).items()
        ),
    )
    quarter = format_string("%04d-Q%d", year("arrived_on"), F.quarter("arrived_on"))
    estimates = percentile_approx(
        "reliability_score", [*boundaries.values()], _QUANTILE_ACCURACY
    )
    boundary = lit(list(boundaries))[col("index")]
    return (
        reliability_score(with_features(session_stats), scoring.weights)
        .withColumn("period", explode(array(quarter, lit("ALL"))))
        .groupBy("period")
        .agg(count("*").alias("sessions"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select("period", boundary.alias("boundary"), "sessions", "estimate")
    )


def approx_affected_sessions(telemetry: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sessions per warning or failure label and month.

    The 'ALL' totals merge the finest-grained sketches instead of processing each row four times.
    """
    session_sketch = hll_sketch_agg(xxhash64("session_id"), _HLL_PRECISION)
    return (
        telemetry.filter(is_failure() | is_warning())
        .groupBy(truncate_to_month("received_at").alias("month"), "event")
        .agg(count("*").alias("row_count"), session_sketch.alias("sketch"))
        .withColumn("received_month", format_month("month"))
        .cube("received_month", "event")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sessions_estimate"),
        )
        .fillna("ALL", ["received_month", "event"])
    )
