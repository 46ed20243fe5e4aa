"""What-if analyses for choosing limits, weights and class sizes."""

from functools import reduce
from itertools import islice
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from fleetgauge.config import Limits, RiskFractions, Scoring, Weights
from fleetgauge.functions.events import first_failure_time, is_warning
from fleetgauge.functions.readings import (
    breaches_threshold,
    is_higher_worse,
    is_finite,
    reading,
)
from fleetgauge.operators.scoring import (
    PENALTY_FACTOR_COLUMNS,
    RISK_SORT_COLUMNS,
    risk_class_from_rank,
    compute_reliability_score,
)
from fleetgauge.operators.sessions import aggregate_row_counts, with_features
from fleetgauge.partitioning.ordering import with_rank

_PROFILES_PER_SCAN = 24
_SENSOR_COUNTERS = {
    "voltage_v": "battery_rows",
    "link_q": "link_rows",
    "temp_c": "overheat_rows",
}

# Candidate limits for the threshold sweep, spanning a wide range around each sensor's default.
CANDIDATE_LIMITS = {
    "voltage_v": [(120 + step) / 10 for step in range(21)],
    "link_q": [(10 + 5 * step) / 200 for step in range(21)],
    "temp_c": [65.0 + 2 * step for step in range(21)],
}


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Add a validation ``status`` column: 'ok', 'not_finite' or 'bad_fractions'."""
    numeric_cols = [name for name in profiles.columns if name != "profile_name"]
    high = col("high_pct")
    medium = col("medium_pct")
    status = (
        when(~reduce(and_, map(is_finite, numeric_cols)).eqNullSafe(True), "not_finite")
        .when((high > 0) & (medium > 0) & (high + medium < 1), "ok")
        .otherwise("bad_fractions")
    )
    return profiles.withColumn("status", status)


def score_profile_sweep(
    telemetry: DataFrame, profiles: DataFrame, baseline: Scoring = Scoring()
) -> DataFrame:
    """Summarize risk class transitions from ``baseline`` under each valid profile.

    Profiles are processed in fixed-size batches. One scan per batch counts the breaches of every
    distinct limit, which avoids cross-joining telemetry with the profiles.
    """
    valid_profiles = (
        validate_profiles(profiles).filter(col("status") == "ok").toLocalIterator()
    )

    def next_batch() -> dict[str | None, Scoring]:
        return {
            row.profile_name: _scoring_from_profile(row)
            for row in islice(valid_profiles, _PROFILES_PER_SCAN)
        }

    classes = first_batch_classes = _classify_by_profile(
        telemetry, {None: baseline} | next_batch()
    )
    while batch := next_batch():
        classes = classes.unionByName(_classify_by_profile(telemetry, batch))
    is_baseline = col("profile_name").isNull()
    baseline_classes = first_batch_classes.filter(is_baseline).select(
        "session_id", col("risk_class").alias("base_class")
    )
    return (
        classes.filter(~is_baseline)
        .join(baseline_classes, "session_id")
        .groupBy("profile_name", "base_class", "risk_class")
        .agg(
            count("*").alias("sessions"),
            F.min("reliability_score").alias("min_score"),
            avg("reliability_score").alias("mean_score"),
            F.max("reliability_score").alias("max_score"),
        )
    )


def threshold_sweep(
    telemetry: DataFrame, candidates: dict[str, list[float]] | None = None
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each candidate limit as a failure alarm.

    A limit flags a session if a reading breached it before any failure. The scan keeps only the
    first second at which a session reached each level, where a level is the number of candidates
    that a reading breaches. This avoids joining each row to its session's failure time.
    """
    candidates = candidates or CANDIDATE_LIMITS
    levels = (
        _count_breached_limits(sensor, limits).alias(sensor)
        for sensor, limits in candidates.items()
    )
    fail_t = F.min(first_failure_time()).over(Window.partitionBy("session_id"))
    is_before_failure = col("fail_t").isNull() | (col("reached_t") < col("fail_t"))
    sessions = (
        telemetry.select("session_id", "t_s", "event", *levels)
        .groupBy("session_id", *candidates)
        .agg(F.min("t_s").alias("reached_t"), fail_t.alias("fail_t"))
        .groupBy("session_id", col("fail_t").isNotNull().alias("failed"))
        .agg(
            *(
                F.max(when(is_before_failure, col(sensor))).alias(sensor)
                for sensor in candidates
            )
        )
    )
    # Add an all-null row so every candidate appears even for empty input; it affects no counts.
    padded = sessions.unionByName(
        telemetry.sparkSession.range(1), allowMissingColumns=True
    )
    sensor_structs = (
        struct(
            lit(sensor).alias("sensor"),
            coalesce(sensor, lit(0)).alias("level"),
            lit([float(limit) for limit in limits]).alias("limits"),
            lit(
                [
                    _sort_limits_by_severity(sensor, limits).index(limit)
                    for limit in limits
                ]
            ).alias("passed"),
        )
        for sensor, limits in candidates.items()
    )
    flagged = col("level") > col("passed")[col("step")]
    failed = col("failed")
    true_positives = count_if(failed & flagged)
    return (
        padded.select("failed", inline(array(*sensor_structs)))
        .select("*", posexplode("limits").alias("step", "threshold"))
        .groupBy("sensor", col("step").cast("bigint").alias("step"), "threshold")
        .agg(
            true_positives.alias("caught"),
            count_if(failed & ~flagged).alias("missed"),
            count_if(~failed & flagged).alias("false_alarms"),
            count_if(~failed & ~flagged).alias("quiet"),
            try_divide(true_positives, count_if(flagged)).alias("alarm_precision"),
            try_divide(true_positives, count_if(failed)).alias("alarm_recall"),
        )
    )


def _sort_limits_by_severity(sensor: str, limits: list[float]) -> list[float]:
    """Sort limits in the order that a worsening reading breaches them."""
    return sorted(limits, reverse=not is_higher_worse(sensor))


def _count_breached_limits(sensor: str, limits: list[float]) -> Column:
    level = when(reading(sensor).isNull(), 0)
    for num_breached, limit in enumerate(_sort_limits_by_severity(sensor, limits)):
        level = level.when(~breaches_threshold(sensor, limit), num_breached)
    return level.otherwise(len(limits))


def _scoring_from_profile(profile: Row) -> Scoring:
    return Scoring(
        Limits(profile.battery_limit, profile.link_limit, profile.temp_limit),
        Weights(
            profile.w_fail,
            profile.w_warn,
            profile.w_battery,
            profile.w_link,
            profile.w_temp,
        ),
        RiskFractions(profile.high_pct, profile.medium_pct),
    )


def _classify_by_profile(
    telemetry: DataFrame, profiles: dict[str | None, Scoring]
) -> DataFrame:
    """Score and classify every session under each profile, using one scan and one sort."""
    sensor_limits = sorted(
        {pair for scoring in profiles.values() for pair in vars(scoring.limits).items()}
    )
    counter_cols = {
        pair: f"breaches_{index}" for index, pair in enumerate(sensor_limits)
    }
    predicates = {"warn_rows": is_warning()} | {
        name: breaches_threshold(*pair) for pair, name in counter_cols.items()
    }
    profile_structs = (
        struct(
            lit(index).alias("profile_no"),
            lit(name).cast("string").alias("profile_name"),
            *(
                col(counter_cols[sensor, limit]).alias(_SENSOR_COUNTERS[sensor])
                for sensor, limit in vars(scoring.limits).items()
            ),
            *(
                lit(float(value)).alias(setting)
                for setting, value in (
                    vars(scoring.weights) | vars(scoring.fractions)
                ).items()
            ),
        )
        for index, (name, scoring) in enumerate(profiles.items())
    )
    score = compute_reliability_score(
        {factor: col(factor) for factor in PENALTY_FACTOR_COLUMNS}
    ).alias("reliability_score")
    scored = (
        aggregate_row_counts(telemetry, predicates)
        .select("*", inline(array(*profile_structs)))
        .transform(with_features)
        .select("profile_no", "profile_name", "session_id", "high", "medium", score)
    )
    risk_class = risk_class_from_rank(col("high"), col("medium")).alias("risk_class")
    ranked = with_rank(scored, RISK_SORT_COLUMNS, "fleet_rank", ["profile_no"])
    return ranked.select("profile_name", "session_id", "reliability_score", risk_class)
