"""Per-sensor baseline ranges, estimated by sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from fleetgauge.config import SENSORS, VALID_RANGES
from fleetgauge.functions.readings import is_finite
from fleetgauge.runtime import materialize, create_small_dataframe

_SCHEMA = """
    sensor string, readings bigint, kept bigint, rounds bigint, mean_value double,
    std_value double, min_kept double, max_kept double"""

# Moments lose too much precision when centred over this many standard deviations from the mean.
_MAX_DRIFT = 100


@dataclass
class _ClipInterval:
    """Sigma-clipping state for one sensor. The retained values always form an interval."""

    sensor: str
    centre: float
    low: float = -math.inf
    high: float = math.inf
    readings: int = 0
    clips: int = 0
    recentred: bool = False
    result: tuple | None = None

    def narrow(self, stats: Row, num_sigmas: float, max_clips: int) -> None:
        """Apply one pass's statistics: shrink the interval, recentre and retry, or finalize."""
        self.readings = self.readings or stats.kept
        mean = self.centre + stats.drift
        stddev = math.sqrt(max(stats.square - stats.drift * stats.drift, 0))
        if stats.least == stats.greatest:
            mean, stddev = stats.least, 0.0
        elif abs(stats.drift) > _MAX_DRIFT * stddev and not self.recentred:
            self.centre, self.recentred = stats.mean, True
            return
        low = mean - num_sigmas * stddev
        high = mean + num_sigmas * stddev
        if self.clips < max_clips and (stats.least < low or stats.greatest > high):
            self.low, self.high = max(low, stats.least), min(high, stats.greatest)
            self.centre, self.recentred = mean, False
            self.clips += 1
        else:
            counts = (self.readings, stats.kept, self.clips)
            self.result = (
                self.sensor,
                *counts,
                mean,
                stddev,
                stats.least,
                stats.greatest,
            )


def clipped_sensor_baselines(
    telemetry: DataFrame, num_sigmas: float = 3.0, max_clips: int = 100
) -> DataFrame:
    """Iteratively drop each sensor's values beyond ``num_sigmas`` standard deviations of the mean.

    Telemetry is scanned once to count each distinct value. Each pass is then a single aggregation
    over those counts for all sensors that have not converged.
    """
    value_counts = materialize(
        telemetry.select(posexplode(array(*SENSORS)).alias("sensor_no", "value"))
        .filter(is_finite("value"))
        .groupBy("sensor_no", "value")
        .agg(count("*").alias("occurrences"))
    )
    intervals = [
        _ClipInterval(sensor, centre=sum(VALID_RANGES[sensor]) / 2)
        for sensor in SENSORS
    ]
    pending = list(range(len(intervals)))
    while pending:
        sensor_stats = _compute_interval_stats(
            value_counts.filter(col("sensor_no").isin(pending)), intervals
        )
        for stats in sensor_stats:
            intervals[stats.sensor_no].narrow(stats, num_sigmas, max_clips)
        pending = [
            stats.sensor_no
            for stats in sensor_stats
            if not intervals[stats.sensor_no].result
        ]
    results = [interval.result for interval in intervals if interval.result]
    return create_small_dataframe(telemetry.sparkSession, results, _SCHEMA)


def _compute_interval_stats(
    value_counts: DataFrame, intervals: list[_ClipInterval]
) -> list[Row]:
    """Collect the count, min, max, mean and moments about the centre for each interval's values."""
    centre, low, high = (
        get(lit([getattr(interval, field) for interval in intervals]), col("sensor_no"))
        for field in ("centre", "low", "high")
    )
    value = col("value")
    weight = col("occurrences")
    return (
        value_counts.filter(value.between(low, high))
        .groupBy("sensor_no")
        .agg(
            F.sum(weight).alias("kept"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (F.sum(weight * value) / F.sum(weight)).alias("mean"),
            (F.sum(weight * (value - centre)) / F.sum(weight)).alias("drift"),
            (F.sum(weight * F.pow(value - centre, 2)) / F.sum(weight)).alias("square"),
        )
        .collect()
    )
