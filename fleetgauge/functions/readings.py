"""Validation and cleaning of sensor values.

Spark orders NaN above every number, so a bare ``temp_c > 85`` would flag NaN as overheating.
Every expression here treats NaN as missing.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, when

from fleetgauge.config import SENSORS, VALID_RANGES, Limits


def reading(sensor: str) -> Column:
    """Return the sensor value with NaN replaced by null."""
    return when(~isnan(sensor), col(sensor))


def is_finite(column: str | Column) -> Column:
    return F.abs(column) < math.inf


def finite_or_null(sensor: str) -> Column:
    """Return the sensor value with NaN and infinities replaced by null."""
    return when(is_finite(sensor), col(sensor))


def finite_sensor_columns(sensors: tuple[str, ...] = SENSORS) -> dict[str, Column]:
    return {sensor: finite_or_null(sensor) for sensor in sensors}


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``greatest``, this preserves nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def in_valid_range(sensor: str) -> Column:
    """Check whether the value is within the sensor's physical range; null if it is missing."""
    return reading(sensor).between(*VALID_RANGES[sensor])


def is_higher_worse(sensor: str) -> bool:
    return sensor == "temp_c"


def breaches_threshold(sensor: str, threshold: float | Column) -> Column:
    """Check whether the value is strictly worse than ``threshold``; never true if it is missing."""
    return (
        reading(sensor) > threshold
        if is_higher_worse(sensor)
        else col(sensor) < threshold
    )


def breaches_sensor_limit(sensor: str, limits: Limits) -> Column:
    return breaches_threshold(sensor, getattr(limits, sensor))


def normalized_severity(sensor: str) -> Column:
    """Min-max scale a valid reading over the sensor's range, from 0 (best) to 1 (worst)."""
    low, high = VALID_RANGES[sensor]
    best, worst = (low, high) if is_higher_worse(sensor) else (high, low)
    return when(in_valid_range(sensor), (col(sensor) - best) / (worst - best))


def has_out_of_range_reading() -> Column:
    """Check whether any sensor value is out of range; null if all are missing."""
    return greatest(*(~in_valid_range(sensor) for sensor in SENSORS))
