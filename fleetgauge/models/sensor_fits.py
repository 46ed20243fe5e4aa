"""Sensor regressions and correlations, computed from moments in a single aggregation."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetgauge.config import SENSORS
from fleetgauge.functions.events import event_bucket, is_failure
from fleetgauge.functions.readings import in_valid_range, is_finite
from fleetgauge.functions.statistics import safe_corr, has_multiple_values
from fleetgauge.operators.deliveries import get_latest_values

# Above this squared correlation between time and current, drain and sag are not identifiable.
_MAX_COLLINEARITY = 0.999

# Residual variance below this fraction of the voltage variance is floating-point cancellation error.
_EPSILON = 1e-13


def battery_model_fit(
    telemetry: DataFrame, nominal_current_a: float = 18.0, min_readings: int = 30
) -> DataFrame:
    """Fit ``voltage = base - drain * t_s - sag * (current - nominal)`` per session by least squares.

    Only non-FAIL seconds with valid readings are used. The fit is null if it is underdetermined.
    """
    is_valid = ~is_failure() & in_valid_range("voltage_v") & in_valid_range("current_a")
    value_columns = {
        "volts": when(is_valid, col("voltage_v")),
        "load": col("current_a") - nominal_current_a,
    }
    time_var, load_var, volts_var = (var_pop(name) for name in ("t_s", "load", "volts"))
    time_load_cov = covar_pop("t_s", "load")
    time_volts_cov = covar_pop("t_s", "volts")
    load_volts_cov = covar_pop("load", "volts")
    is_identifiable = has_multiple_values("load") & (
        time_load_cov**2 <= time_var * load_var * _MAX_COLLINEARITY
    )
    determinant = when(is_identifiable, time_var * load_var - time_load_cov**2)
    drain = try_divide(
        time_load_cov * load_volts_cov - load_var * time_volts_cov, determinant
    )
    sag = try_divide(
        time_load_cov * time_volts_cov - time_var * load_volts_cov, determinant
    )
    residual_var = volts_var + drain * time_volts_cov + sag * load_volts_cov
    return (
        get_latest_values(telemetry, value_columns)
        .dropna(subset="volts")
        .groupBy("session_id")
        .agg(
            count("*").alias("readings"),
            (avg("volts") + drain * avg("t_s") + sag * avg("load")).alias("base_v"),
            drain.alias("drain_v_per_s"),
            sag.alias("sag_v_per_a"),
            when(residual_var <= volts_var * _EPSILON, 0.0)
            .otherwise(sqrt(residual_var))
            .alias("rmse_v"),
        )
        .filter(col("readings") >= min_readings)
    )


def sensor_correlation_matrix(telemetry: DataFrame) -> DataFrame:
    """Compute pairwise-complete sensor correlations per event bucket (OK, WARN and FAIL)."""
    sensor_pairs = list(combinations(sorted(SENSORS), 2))
    reading_pairs = array(
        *(
            when(
                is_finite(a) & is_finite(b),
                struct(col(a).alias("a"), col(b).alias("b")),
            )
            for a, b in sensor_pairs
        )
    )
    sensor_a, sensor_b = (
        lit(list(names))[col("pair_no")] for names in zip(*sensor_pairs)
    )
    return (
        telemetry.withColumn("bucket", event_bucket())
        .select("bucket", posexplode(reading_pairs).alias("pair_no", "pair"))
        .groupBy("bucket", "pair_no")
        .agg(
            count("pair.a").alias("pairs"),
            safe_corr("pair.a", "pair.b").alias("correlation"),
        )
        .select(
            "bucket",
            sensor_a.alias("sensor_a"),
            sensor_b.alias("sensor_b"),
            "pairs",
            "correlation",
        )
    )
