"""Drilldown queries on session time windows, batching any number of requests into one job.

A request has a ``request_id``, a ``session_id`` and inclusive bounds ``win_start`` and
``win_end``; a null bound defaults to the session's first or last second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from fleetgauge.config import MONITORED_SENSORS, Limits
from fleetgauge.functions.events import event_bucket, first_failure_time
from fleetgauge.functions.readings import is_finite, reading
from fleetgauge.functions.statistics import row_number_in_group
from fleetgauge.functions.text import empty_as_null
from fleetgauge.operators.deliveries import normalized_value_columns
from fleetgauge.operators.panels import CARD_COLUMNS
from fleetgauge.operators.scoring import RISK_SORT_COLUMNS
from fleetgauge.operators.sessions import session_time_bounds
from fleetgauge.partitioning.blocks import (
    BLOCK_COL,
    SESSION_BLOCK_KEYS,
    saturating_add,
    with_block,
)
from fleetgauge.partitioning.joins import (
    explode_intervals_to_blocks,
    join_by_block,
    filter_by_sessions,
    salted_join_by_block,
    with_join_hint,
    build_session_filter,
)
from fleetgauge.partitioning.ordering import in_value_order
from fleetgauge.runtime import materialize
from fleetgauge.schemas import LOG_COLUMNS, WINDOW_EXPORT_SCHEMA, column_names

_SESSION_METADATA_COLUMNS = (BLOCK_COL, "t_min", "t_max", "fail_t")


def session_telemetry(telemetry: DataFrame, *session_ids: str) -> DataFrame:
    """Return the given sessions' rows in time order, with filter pushdown to the Parquet scan."""
    filtered_df = telemetry.filter(col("session_id").isin(*session_ids))
    return filtered_df.select(*LOG_COLUMNS).orderBy("session_id", "t_s")


def session_card(metrics: DataFrame, *session_ids: str) -> DataFrame:
    """Return the risk class, score and supporting metrics for the given sessions."""
    return metrics.filter(col("session_id").isin(*session_ids)).select(*CARD_COLUMNS)


def session_cards(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the summary card of each requested session, with its number of ``requests``."""
    request_counts = requests.groupBy("session_id").agg(count("*").alias("requests"))
    return metrics.select(*CARD_COLUMNS).join(request_counts, "session_id")


def worst_session_telemetry(telemetry: DataFrame, members: DataFrame) -> DataFrame:
    """Return all rows of each cohort's worst session, numbered by ``t_s`` and then arrival time.

    Row numbers are computed once per session, even if it is the worst in several cohorts.
    """
    worst_id = F.min(struct(*RISK_SORT_COLUMNS))["session_id"].alias("session_id")
    worst_sessions = materialize(members.groupBy("cohort_name").agg(worst_id))
    numbered_df = (
        filter_by_sessions(telemetry, worst_sessions)
        .withColumns(normalized_value_columns())
        .transform(in_value_order, ["session_id"], "t_s", "received_at")
        .withColumnRenamed("place", "row_no")
    )
    cohort_rows = numbered_df.join(with_join_hint(worst_sessions), "session_id")
    return cohort_rows.select("cohort_name", "row_no", *LOG_COLUMNS)


def focus_bounds(span: int) -> dict[str, Column]:
    """Build bounds ``span`` seconds around the first failure, or the last ``2 * span`` if none."""
    if span < 0:
        raise ValueError(f"span must not be negative, got {span}")
    centre = coalesce("fail_t", saturating_add(col("t_max"), -span))
    return {
        "win_start": greatest("t_min", saturating_add(centre, -span)),
        "win_end": least("t_max", saturating_add(centre, span)),
    }


def focus_windows(telemetry: DataFrame, span: int = 60) -> DataFrame:
    """Return each session's time bounds, first failure time and ``focus_bounds`` window."""
    return session_time_bounds(telemetry).withColumns(focus_bounds(span))


def explicit_bounds(start: int | None, end: int | None) -> dict[str, Column]:
    """Build fixed bounds for all sessions; ``None`` means the session's first or last second."""
    return {
        "win_start": coalesce(lit(start).cast("bigint"), "t_min"),
        "win_end": coalesce(lit(end).cast("bigint"), "t_max"),
    }


def session_windows(telemetry: DataFrame, bounds: dict[str, Column]) -> DataFrame:
    """Like ``time_window``, with one window per session from ``focus_bounds`` or ``explicit_bounds``."""
    windows = _with_failure_marker(
        _get_blocks_with_session_bounds(telemetry).withColumns(bounds)
    )
    return join_by_block(telemetry, windows, _in_window("t_s")).drop(
        *_SESSION_METADATA_COLUMNS
    )


def time_window(telemetry: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the telemetry rows inside its window.

    Null bounds are filled in, and ``fail_marker_t`` is the session's first failure if it falls in
    the window. The session filter is pushed down to every scan, and each row is compared only with
    the requests that overlap its block.
    """
    session_filter = build_session_filter(requests)
    telemetry = telemetry.filter(session_filter.test)
    blocks = _get_blocks_with_session_bounds(telemetry)
    windows = explode_intervals_to_blocks(
        requests, "win_start", "win_end", blocks, session_filter.most_rows
    )
    resolved_windows = windows.withColumns(
        {
            "win_start": coalesce("win_start", "t_min"),
            "win_end": coalesce("win_end", "t_max"),
        }
    )
    joined_df = salted_join_by_block(
        telemetry,
        _with_failure_marker(resolved_windows),
        _in_window("t_s"),
        session_filter.most_rows,
    )
    return joined_df.drop(*_SESSION_METADATA_COLUMNS)


def event_timeline(window_rows: DataFrame) -> DataFrame:
    """Return the OK/WARN/FAIL timeline of each ``time_window`` or ``session_windows`` window."""
    return window_rows.select(
        *_get_window_keys(window_rows),
        "t_s",
        "event",
        event_bucket().alias("bucket"),
        "fail_marker_t",
    )


def threshold_overlay(window_rows: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Unpivot each window's three monitored sensors, pairing readings with warning thresholds."""
    sensor_structs = (
        struct(
            lit(sensor).alias("sensor"),
            reading(sensor).alias("reading"),
            lit(float(getattr(limits, sensor))).alias("threshold"),
        )
        for sensor in MONITORED_SENSORS
    )
    return window_rows.select(
        *_get_window_keys(window_rows),
        "t_s",
        inline(array(*sensor_structs)),
        "fail_marker_t",
    )


def event_counts(window_rows: DataFrame) -> DataFrame:
    """Count rows per logged event in each window, ranked by descending frequency."""
    window_key, *other_keys = _get_window_keys(window_rows)
    count_rank = row_number_in_group(
        window_key, desc("row_count"), asc_nulls_last("event")
    )
    return (
        window_rows.groupBy(window_key, *other_keys, "event")
        .agg(count("*").alias("row_count"))
        .withColumn("count_rank", count_rank.cast("bigint"))
        .select(window_key, "count_rank", *other_keys, "event", "row_count")
    )


def chart_downsample(window_rows: DataFrame, points: int = 200) -> DataFrame:
    """Downsample to at most ``points`` time slots per window and sensor, with min, mean and max."""
    if points < 1:
        raise ValueError(f"points must be at least 1, got {points}")
    # Cast to decimal because the window length can overflow a bigint.
    start = col("win_start").cast("decimal(20,0)")
    slot_width = call_function("div", col("win_end") - start, lit(points)) + 1
    offset_in_slot = pmod(pmod("t_s", "width") - pmod("win_start", "width"), "width")
    window_key = _get_window_keys(window_rows)[0]
    return (
        window_rows.withColumn("width", slot_width)
        .withColumn("slot_start", col("t_s") - offset_in_slot)
        .unpivot([window_key, "slot_start"], list(MONITORED_SENSORS), "sensor", "value")
        .filter(is_finite("value"))
        .groupBy(window_key, "sensor", "slot_start")
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def telemetry_slice(
    window_rows: DataFrame, key: str, important_only: bool | Column = True
) -> DataFrame:
    """Project each window's rows to the export schema, with its ``key`` and ``export_name``.

    ``important_only`` drops rows labelled exactly 'OK'; null and unknown labels are kept.
    """
    export_name = concat_ws(
        "_", "session_id", lit("telemetry_window"), "win_start", "win_end"
    )
    return (
        window_rows.filter(~(lit(important_only) & col("event").eqNullSafe("OK")))
        .withColumns(
            normalized_value_columns() | {"event": empty_as_null(col("event"))}
        )
        .select(
            key, export_name.alias("export_name"), *column_names(WINDOW_EXPORT_SCHEMA)
        )
    )


def _get_blocks_with_session_bounds(telemetry: DataFrame) -> DataFrame:
    """Return each non-empty block with its session's time bounds and first failure time."""
    session_window = Window.partitionBy("session_id")
    return (
        with_block(telemetry)
        .groupBy(*SESSION_BLOCK_KEYS)
        .agg(
            F.min(F.min("t_s")).over(session_window).alias("t_min"),
            F.max(F.max("t_s")).over(session_window).alias("t_max"),
            F.min(first_failure_time()).over(session_window).alias("fail_t"),
        )
    )


def _with_failure_marker(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "fail_marker_t", when(_in_window("fail_t"), col("fail_t"))
    )


def _get_window_keys(window_rows: DataFrame) -> list[str]:
    return [key for key in ("request_id", "session_id") if key in window_rows.columns]


def _in_window(time_column: str) -> Column:
    return col(time_column).between(col("win_start"), col("win_end"))
