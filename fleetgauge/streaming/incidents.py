"""Warning bursts and silences: time intervals that late data can extend, split or merge.

Spark's ``session_window`` requires a watermark and processes each key in a single task. These jobs
instead read the stored intervals that a batch can affect, merge them with the batch block by
block, and replace them with the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    flatten,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from fleetgauge.functions.events import is_warning
from fleetgauge.operators.deliveries import TELEMETRY_KEY
from fleetgauge.partitioning.blocks import (
    get_block_number,
    saturating_add,
    with_running_extremes,
)
from fleetgauge.partitioning.joins import (
    attach_per_session,
    prefilter_by_sessions,
    filter_by_blocks,
)
from fleetgauge.partitioning.spans import merge_spans
from fleetgauge.runtime import materialize
from fleetgauge.sources.store import Commit, Store
from fleetgauge.streaming.runner import start

# Arrival times are bucketed into blocks of 2**32 microseconds, about 72 minutes.
_ARRIVAL_BLOCK_BITS = 32


def track_warning_bursts(
    telemetry: DataFrame, store: Store, every: str | None = None, max_gap_s: int = 10
) -> StreamingQuery:
    """Maintain ``bursts``: runs of warning seconds that are at most ``max_gap_s`` apart."""
    aggregations = {
        "warn_seconds": F.sum("warn_seconds"),
        "events": array_sort(array_distinct(flatten(collect_set("events")))),
    }

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        warning_seconds_df = materialize(_deduplicate_warnings(batch_df, commit))
        spans_df = warning_seconds_df.select(
            "session_id",
            col("t_s").alias("start"),
            col("t_s").alias("end"),
            *aggregations
        )
        affected_df = None
        if "bursts" in commit:
            affected_df = _find_nearby_bursts(
                commit.read("bursts"), warning_seconds_df, max_gap_s
            )
            renamed_df = affected_df.withColumnsRenamed(
                {"start_s": "start", "end_s": "end"}
            )
            spans_df = spans_df.unionByName(renamed_df.select(*spans_df.columns))
        bursts_df = (
            merge_spans(spans_df, ["session_id"], max_gap_s, aggregations)
            .withColumnsRenamed({"start": "start_s", "end": "end_s"})
            .withColumn("warnings", array_join("events", ","))
        )
        commit.upsert(
            "bursts", bursts_df, ["session_id", "start_s"], replacing=affected_df
        )
        new_seconds_df = warning_seconds_df.filter(col("warn_seconds") == 1).select(
            *TELEMETRY_KEY
        )
        commit.append(
            "warned_seconds", new_seconds_df.sortWithinPartitions(*TELEMETRY_KEY)
        )

    warnings_df = telemetry.filter(is_warning()).select(*TELEMETRY_KEY, "event")
    return start(
        "bursts", warnings_df, store, process_batch, every, max_gap_s=max_gap_s
    )


def track_signal_loss(
    telemetry: DataFrame,
    store: Store,
    every: str | None = None,
    silent_after_s: int = 30,
) -> StreamingQuery:
    """Maintain ``silences``: periods longer than ``silent_after_s`` with no rows from a session.

    The current time is the latest arrival time across the stream. Arrivals are merged into
    contiguous runs: runs followed by a silence are stored in ``silences``, and the few that are
    still open are stored in ``in_contact``.
    """
    timeout_us = silent_after_s * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        contacts_df = materialize(_build_contact_spans(batch_df, timeout_us))
        latest_arrivals = [
            contacts_df.agg(F.max("end")).first()[0],
            commit.progress.get("clock_us"),
        ]
        clock_us = max((ts for ts in latest_arrivals if ts is not None), default=None)
        spans_df, affected_df = contacts_df, None
        if "silences" in commit:
            affected_df = _find_affected_silences(commit.read("silences"), contacts_df)
            spans_df = contacts_df.unionByName(
                _silences_to_runs(affected_df)
            ).unionByName(commit.read("in_contact"))
        runs_df = materialize(_merge_contact_spans(spans_df, timeout_us))
        is_silent = col("next_start").isNotNull() | (
            col("end") + timeout_us < lit(clock_us)
        )
        keys = ["session_id", "silent_from"]
        commit.upsert(
            "silences",
            _runs_to_silences(runs_df.filter(is_silent)),
            keys,
            replacing=affected_df,
        )
        commit.replace(
            "in_contact", runs_df.filter(~is_silent).select(*contacts_df.columns)
        )
        commit.progress["clock_us"] = clock_us

    arrivals_df = telemetry.select(*TELEMETRY_KEY, "received_at")
    return start(
        "silences",
        arrivals_df,
        store,
        process_batch,
        every,
        silent_after_s=silent_after_s,
    )


def _deduplicate_warnings(warnings_df: DataFrame, commit: Commit) -> DataFrame:
    """Collect ``events`` per session and second; ``warn_seconds`` is 0 if already counted."""
    seconds_df = (
        warnings_df.distinct()
        .groupBy(*TELEMETRY_KEY)
        .agg(collect_set("event").alias("events"))
    )
    if "warned_seconds" not in commit:
        return seconds_df.withColumn("warn_seconds", lit(1))
    existing_df = filter_by_blocks(commit.read("warned_seconds"), warnings_df)
    already_counted_df = existing_df.withColumn("warn_seconds", lit(0))
    return seconds_df.join(already_counted_df, TELEMETRY_KEY, "left").fillna(
        1, "warn_seconds"
    )


def _find_nearby_bursts(
    bursts_df: DataFrame, warning_seconds_df: DataFrame, max_gap_s: int
) -> DataFrame:
    bounds_df = warning_seconds_df.groupBy("session_id").agg(
        saturating_add(F.min("t_s"), -max_gap_s).alias("reach_from"),
        saturating_add(F.max("t_s"), max_gap_s).alias("reach_to"),
    )
    overlaps = (col("end_s") >= col("reach_from")) & (col("start_s") <= col("reach_to"))
    candidates_df = attach_per_session(
        prefilter_by_sessions(bursts_df, bounds_df),
        bounds_df,
        get_block_number("start_s"),
    )
    return materialize(candidates_df.filter(overlaps).select(*bursts_df.columns))


def _build_contact_spans(telemetry: DataFrame, timeout_us: int) -> DataFrame:
    """Pre-aggregate arrivals into spans, using time buckets too short to contain a silence."""
    arrival_us = to_micros(col("received_at"))
    bucket = get_block_number(arrival_us, max(timeout_us, 1).bit_length() - 1).alias(
        "slot"
    )
    spans_df = telemetry.groupBy("session_id", bucket).agg(
        F.min(arrival_us).alias("start"),
        F.max(arrival_us).alias("end"),
        F.max("t_s").alias("last_t_s"),
    )
    return spans_df.drop("slot")


def _merge_contact_spans(spans_df: DataFrame, timeout_us: int) -> DataFrame:
    """Merge spans into contiguous runs, with the next run's start and the running max ``t_s``."""
    aggregations = {"last_t_s": F.max("last_t_s")}
    runs_df = merge_spans(
        spans_df, ["session_id"], timeout_us, aggregations, _ARRIVAL_BLOCK_BITS
    )
    return with_running_extremes(
        runs_df.withColumnRenamed("last_t_s", "own_t_s"),
        "start",
        greatest_so_far={"last_t_s": "own_t_s"},
        least_after={"next_start": "start"},
        bits=_ARRIVAL_BLOCK_BITS,
    )


def _find_affected_silences(
    silences_df: DataFrame, contacts_df: DataFrame
) -> DataFrame:
    """Return the silences that had not ended before their session's earliest new arrival."""
    earliest_df = contacts_df.groupBy("session_id").agg(
        from_micros(F.min("start")).alias("heard_at")
    )
    ended_before = (col("silent_until") < col("heard_at")).eqNullSafe(True)
    block = get_block_number(to_micros(col("silent_from")), _ARRIVAL_BLOCK_BITS)
    candidates_df = attach_per_session(
        prefilter_by_sessions(silences_df, earliest_df), earliest_df, block
    )
    return materialize(
        candidates_df.filter(col("heard_at").isNotNull() & ~ended_before)
    )


def _runs_to_silences(runs_df: DataFrame) -> DataFrame:
    return runs_df.select(
        "session_id",
        from_micros(col("end")).alias("silent_from"),
        from_micros(col("next_start")).alias("silent_until"),
        ((col("next_start") - col("end")) / MICROS_PER_SECOND).alias("silence_s"),
        "last_t_s",
        from_micros(col("start")).alias("in_contact_since"),
    )


def _silences_to_runs(silences_df: DataFrame) -> DataFrame:
    return silences_df.select(
        "session_id",
        to_micros(col("in_contact_since")).alias("start"),
        to_micros(col("silent_from")).alias("end"),
        "last_t_s",
    )
