"""Telemetry store maintenance: deduplication, upserts and corrections."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetgauge.config import Limits
from fleetgauge.functions.events import is_failure
from fleetgauge.operators.corrections import relabel_telemetry
from fleetgauge.operators.deliveries import (
    TELEMETRY_KEY,
    select_latest_deliveries,
    sort_and_flag_deliveries,
    select_duplicate_deliveries,
)
from fleetgauge.operators.sessions import (
    aggregate_row_counts,
    merge_counters,
    with_outcome,
)
from fleetgauge.partitioning.blocks import (
    BLOCK_COL,
    SESSION_BLOCK_KEYS,
    with_block,
    block_window,
)
from fleetgauge.partitioning.joins import prefilter_by_sessions, filter_by_blocks
from fleetgauge.partitioning.salting import build_salt_bucket_count
from fleetgauge.plans.etl import accepted_rows, load_tables
from fleetgauge.runtime import held, materialize
from fleetgauge.schemas import LOG_COLUMNS
from fleetgauge.sources.raw_folders import RawFolders
from fleetgauge.sources.store import Store

log = logging.getLogger(__name__)


def rebuild_store(deliveries: DataFrame, store: Store) -> DataFrame:
    """Overwrite the stored tables with deduplicated telemetry and sessions; return the sessions.

    The latest delivery of each ``(session_id, t_s)`` is kept. All other rows go to ``set_aside``,
    where identical rows are collapsed into one with a ``copies`` count.
    """
    provenance = {
        "outcome": lit("kept"),
        "landed_at": lit(None).cast("timestamp_ntz"),
        "file_path": lit(None).cast("string"),
    }
    cache_context = held(
        sort_and_flag_deliveries(deliveries.select(*LOG_COLUMNS, "received_at"))
    )
    with store.commit() as commit, cache_context as flagged_deliveries:
        deduplicated = commit.replace(
            "telemetry",
            select_latest_deliveries(flagged_deliveries).withColumns(provenance),
            TELEMETRY_KEY,
        )
        duplicates = commit.replace(
            "set_aside", select_duplicate_deliveries(flagged_deliveries)
        )
        duplicate_counts = duplicates.groupBy("session_id").agg(
            F.sum("copies").alias("rows_set_aside")
        )
        row_counts = aggregate_row_counts(deduplicated, {"rows_kept": lit(True)})
        commit.replace(
            "sessions",
            _build_session_summaries(row_counts, duplicate_counts),
            ["session_id"],
        )
    _, sessions = load_tables(store)
    totals = sessions.agg(
        count("*"), F.sum("rows_kept"), F.sum("rows_set_aside")
    ).fillna(0)
    log.info("stored %d sessions with %d rows; set aside %d rows", *totals.first())
    return sessions


def upsert_uploads(raw_folders: RawFolders, store: Store) -> DataFrame:
    """Upsert the valid folders into a store created by ``rebuild_store``; return its telemetry.

    Only the uploaded rows and their session summaries are written. Conflict resolution depends
    only on the files themselves, so the merge is idempotent and order-independent.
    """
    with store.commit() as commit:
        stored = commit.read("telemetry")
        if "outcome" not in stored.columns:
            raise ValueError(
                f"{store.root} takes no uploads; make it with rebuild_store"
            )
        changes = _get_rows_to_upsert(stored, accepted_rows(raw_folders, commit))
        upserted_rows = commit.upsert("telemetry", changes, TELEMETRY_KEY)
        updated_sessions = _update_session_summaries(
            commit.read("sessions"), upserted_rows, commit.read("telemetry")
        )
        commit.upsert("sessions", updated_sessions, ["session_id"])
        log.info(
            "merged the uploads; refused %d folders", commit.progress["refused_folders"]
        )
    return store.read("telemetry")


def write_corrected_telemetry(
    telemetry: DataFrame,
    offsets: DataFrame,
    reports: DataFrame,
    store: Store,
    limits: Limits = Limits(),
) -> DataFrame:
    """Overwrite and return the ``corrected_telemetry`` table. The inputs are not modified."""
    corrected = relabel_telemetry(telemetry, offsets, reports, limits)
    with store.commit() as commit:
        return commit.replace("corrected_telemetry", corrected)


def _get_rows_to_upsert(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the latest uploaded row per key, unless the stored row's upload is at least as recent.

    Files are ordered by landing time, then path, and any upload supersedes a row received by radio.
    A single sort per block both deduplicates the uploads and compares them with the stored rows.
    It also leaves the output clustered by block for downstream readers.
    """
    value_cols = [column for column in LOG_COLUMNS if column not in TELEMETRY_KEY]
    provenance_cols = ["landed_at", "file_path"]
    incoming = with_block(uploads.select(*TELEMETRY_KEY, *provenance_cols, *value_cols))
    block_counts = materialize(incoming.groupBy(*SESSION_BLOCK_KEYS).count())
    if (
        salt_buckets := build_salt_bucket_count(block_counts, SESSION_BLOCK_KEYS)
    ) is not None:
        # Pre-aggregate skewed blocks before the window shuffles each one to a single task.
        skewed_groups = incoming.filter(salt_buckets > 1).groupBy(
            *SESSION_BLOCK_KEYS, "t_s"
        )
        deduplicated = skewed_groups.agg(
            F.max(struct(*provenance_cols, *value_cols)).alias("row")
        )
        incoming = incoming.filter(salt_buckets <= 1).unionByName(
            deduplicated.select(*TELEMETRY_KEY, BLOCK_COL, "row.*")
        )
    existing = filter_by_blocks(stored, block_counts).select(
        *TELEMETRY_KEY, *provenance_cols, col("t_s").alias("stored_t_s")
    )
    ordered_window = block_window(*provenance_cols, "stored_t_s", *value_cols)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_exists = F.max("stored_t_s").over(running_window) == col("t_s")
    status_cols = {
        "is_latest": ~lead("t_s").over(ordered_window).eqNullSafe(col("t_s")),
        "outcome": when(key_exists, "updated").otherwise("inserted"),
    }
    return (
        incoming.unionByName(with_block(existing), allowMissingColumns=True)
        .withColumns(status_cols)
        .filter(col("is_latest") & col("stored_t_s").isNull())
        .withColumn("received_at", col("landed_at"))
        .select(*stored.columns)
    )


def _update_session_summaries(
    sessions: DataFrame, changes: DataFrame, merged_telemetry: DataFrame
) -> DataFrame:
    """Incrementally update the summaries of the sessions affected by ``changes``.

    Uploads never delete rows, so a session's history is needed only if its first failure was
    overwritten with another label. Only then are its FAIL rows read from ``merged_telemetry``.
    """
    delta_counters = aggregate_row_counts(
        changes, {"rows_kept": col("outcome") == "inserted"}
    )
    failure_flags = changes.select(*TELEMETRY_KEY, is_failure()).toDF(
        "session_id", "first_fail_t_s", "fails_now"
    )
    affected_sessions = materialize(
        sessions.join(
            changes.select("session_id").distinct(), "session_id", "left_semi"
        ).join(failure_flags, ["session_id", "first_fail_t_s"], "left")
    )
    previous_counters = affected_sessions.select(
        "session_id",
        # duration_s is null only on overflow, when the last t_s is the maximum bigint.
        coalesce(col("duration_s") - 1, lit(2**63 - 1)).alias("t_max"),
        when(col("fails_now").isNull(), col("first_fail_t_s")).alias("first_fail_t_s"),
        "fail_reason",
        "rows_kept",
        "rows_set_aside",
    )
    sessions_to_rescan = affected_sessions.filter(~col("fails_now"))
    failure_counters = aggregate_row_counts(
        prefilter_by_sessions(merged_telemetry, sessions_to_rescan).filter(
            is_failure()
        ),
        {},
    )
    return _build_session_summaries(
        previous_counters,
        delta_counters,
        failure_counters.join(sessions_to_rescan, "session_id", "left_semi"),
    )


def _build_session_summaries(*counters: DataFrame) -> DataFrame:
    """Merge partial counters, each of which may be missing columns, into session summaries."""
    partial_counters = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counters
    )
    return with_outcome(merge_counters(partial_counters)).select(
        "session_id",
        "duration_s",
        "had_fail",
        "fail_reason",
        "first_fail_t_s",
        "rows_kept",
        zeroifnull("rows_set_aside").alias("rows_set_aside"),
    )
