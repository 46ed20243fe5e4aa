"""Classification of telemetry event labels. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fleetgauge.config import Limits
from fleetgauge.functions.readings import breaches_sensor_limit


def is_failure() -> Column:
    return col("event").eqNullSafe("FAIL")


def is_warning() -> Column:
    return col("event").isNotNull() & col("event").startswith("WARN")


def first_failure_time() -> Column:
    """Aggregate: the minimum ``t_s`` of the group's FAIL rows, or null if there are none."""
    return F.min(when(is_failure(), col("t_s")))


def event_bucket() -> Column:
    """Map the event to 'FAIL', 'WARN' or 'OK'. Null and unknown labels map to 'OK'."""
    return when(is_failure(), "FAIL").when(is_warning(), "WARN").otherwise("OK")


def operating_state() -> Column:
    """Like ``event_bucket``, but keep each warning type as a separate state."""
    return when(is_failure() | is_warning(), col("event")).otherwise("OK")


def derived_event(limits: Limits) -> Column:
    """Derive the event label from the readings, in priority order: temperature, link, battery."""
    return (
        when(breaches_sensor_limit("temp_c", limits), "WARN_TEMP")
        .when(breaches_sensor_limit("link_q", limits), "WARN_LINK")
        .when(breaches_sensor_limit("voltage_v", limits), "WARN_BATTERY")
        .otherwise("OK")
    )
