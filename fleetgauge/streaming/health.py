"""Streaming per-session scores and fleet-wide activity metrics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.config import Scoring
from fleetgauge.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from fleetgauge.functions.events import is_failure, is_warning
from fleetgauge.partitioning.joins import attach_per_session
from fleetgauge.plans.refresh import add_to_metrics
from fleetgauge.sources.store import Commit, Store
from fleetgauge.streaming.runner import start

_YEAR_10000_US = 253_402_300_800 * MICROS_PER_SECOND


def track_session_scores(
    telemetry: DataFrame,
    store: Store,
    every: str | None = None,
    scoring: Scoring = Scoring(),
) -> StreamingQuery:
    """Maintain ``session_metrics`` by upserting the sessions that each batch changes,
    including those reclassified only because fleet-wide statistics changed.
    """
    return start(
        "scores", telemetry, store, partial(add_to_metrics, scoring=scoring), every
    )


def track_fleet_health(
    telemetry: DataFrame,
    register: DataFrame,
    store: Store,
    every: str | None = None,
    *,
    slide_s: int = 300,
    slides_per_window: int = 2,
    max_delay_s: int = 3600,
) -> StreamingQuery:
    """Maintain ``health_windows``: fleet activity per sliding event-time window.

    Event time is the session start plus ``t_s``, or the arrival time if the start is unknown. Rows
    that arrive more than ``max_delay_s`` after their event time go to ``too_late`` instead. Unlike
    a watermark, this check is per row, so batch boundaries cannot change the result. Rows whose
    ``t_s`` gives an out-of-range timestamp go there too, rather than permanently failing the query.
    """
    slide_us = slide_s * MICROS_PER_SECOND
    session_starts_df = register.select(
        "session_id", to_micros(col("started_at")).alias("start_us")
    )
    arrival_us = to_micros(col("received_at"))
    event_time_us = coalesce(
        col("start_us") + col("t_s") * float(MICROS_PER_SECOND), arrival_us
    )
    is_late = (arrival_us - event_time_us > max_delay_s * MICROS_PER_SECOND) | (
        event_time_us >= _YEAR_10000_US
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        enriched_df = attach_per_session(batch_df, session_starts_df)
        commit.append("too_late", enriched_df.filter(is_late).select(*batch_df.columns))
        on_time_df = enriched_df.filter(~is_late).withColumn(
            "slide_no", floor(event_time_us / slide_us)
        )
        activity_df = _aggregate_session_activity(on_time_df, slides_per_window)
        history_df = (
            commit.read("session_activity") if "session_activity" in commit else None
        )
        activity_df = commit.append("session_activity", activity_df)
        if history_df is not None:
            activity_df = activity_df.unionByName(
                _filter_to_affected_windows(history_df, activity_df)
            )
        commit.upsert(
            "health_windows",
            _aggregate_windows(activity_df, slide_us),
            ["window_start"],
        )

    settings = {
        "slide_s": slide_s,
        "slides": slides_per_window,
        "max_delay_s": max_delay_s,
    }
    return start("health", telemetry, store, process_batch, every, **settings)


def _aggregate_session_activity(df: DataFrame, slides_per_window: int) -> DataFrame:
    """Aggregate per session and slide, then explode to one row per window containing the slide."""
    window_numbers = sequence(
        col("slide_no") - (slides_per_window - 1), col("slide_no")
    )
    return (
        df.groupBy("slide_no", "session_id")
        .agg(
            count("*").alias("rows_total"),
            count_if(is_warning()).alias("warn_rows"),
            bool_or(is_failure()).alias("failing"),
        )
        .withColumn("window_no", explode(window_numbers))
        .sortWithinPartitions("window_no")
    )


def _filter_to_affected_windows(
    history_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Return stored activity in the affected windows. The range filter enables data skipping."""
    min_window, max_window = activity_df.agg(
        F.min("window_no"), F.max("window_no")
    ).first()
    in_range_df = history_df.filter(
        col("window_no").between(lit(min_window), lit(max_window))
    )
    return in_range_df.join(
        activity_df.select("window_no").distinct(), "window_no", "left_semi"
    )


def _aggregate_windows(activity_df: DataFrame, slide_us: int) -> DataFrame:
    sum_exprs = [
        F.sum("rows_total").alias("rows_total"),
        F.sum("warn_rows").alias("warn_rows"),
    ]
    return (
        activity_df.groupBy("window_no", "session_id")
        .agg(*sum_exprs, bool_or("failing").alias("failing"))
        .groupBy("window_no")
        .agg(
            *sum_exprs,
            count("*").alias("sessions"),
            count_if("failing").alias("failing_sessions"),
        )
        .select(
            from_micros(col("window_no") * slide_us).alias("window_start"),
            "rows_total",
            "sessions",
            "warn_rows",
            "failing_sessions",
            (col("warn_rows") / col("rows_total")).alias("warning_density"),
        )
    )
