"""Incremental refresh of stored session metrics, without rereading processed telemetry."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fleetgauge.config import Scoring
from fleetgauge.functions.clock import to_timestamp_ntz, to_micros
from fleetgauge.operators.scoring import assign_risk, reliability_score
from fleetgauge.operators.sessions import (
    COUNTER_COLUMNS,
    merge_counters,
    compute_session_counters,
    with_features,
)
from fleetgauge.partitioning.joins import with_join_hint
from fleetgauge.runtime import materialize
from fleetgauge.sources.files import (
    HadoopFileSystem,
    prefilter_by_files,
    input_file_path,
)
from fleetgauge.sources.store import Commit, Store
from fleetgauge.sources.tables import DataFolder

METRICS_TABLE = "session_metrics"
PROCESSED_FILES_TABLE = "counted_files"

_NEVER, _FOR_GOOD = -(2**63), 2**63 - 1


def refresh_metrics(
    source: DataFolder,
    store: Store,
    cutoff: str | None = None,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Process new telemetry received before ``cutoff`` and return the changes per session.

    Progress is tracked per input file, so rows in late-arriving files are counted however long ago
    they were received. ``counted_files`` holds each file's arrival-time watermark and is committed
    together with the metrics, so a rerun or restart never double-counts a row. The source must be
    append-only: a file whose size has changed since it was processed raises an error.
    """
    arrival_micros = to_micros(col("received_at"))
    cutoff_micros = to_micros(to_timestamp_ntz(cutoff)) if cutoff else lit(_FOR_GOOD)
    with store.commit() as commit:
        pending_files = materialize(
            _list_files_with_watermark(source, commit).filter(
                col("counted_before") < cutoff_micros
            )
        )
        rows = prefilter_by_files(source.read("telemetry"), pending_files).select(
            "*", input_file_path()
        )
        rows = rows.join(with_join_hint(pending_files), "path")
        pending_rows = rows.filter(
            (arrival_micros >= col("counted_before")) & (arrival_micros < cutoff_micros)
        )
        changes = add_to_metrics(pending_rows, commit, scoring)

        deferred_rows = rows.filter(col("received_at") >= to_timestamp_ntz(cutoff))
        incomplete_files = deferred_rows.select(
            "path", cutoff_micros.alias("counted_before")
        ).distinct()
        processed_files = pending_files.select("path", "size").join(
            incomplete_files, "path", "left"
        )
        watermark = coalesce("counted_before", lit(_FOR_GOOD))
        commit.upsert(
            PROCESSED_FILES_TABLE,
            processed_files.withColumn("counted_before", watermark),
            ["path"],
        )
    return changes


def add_to_metrics(new_rows: DataFrame, commit: Commit, scoring: Scoring) -> DataFrame:
    """Merge rows into the stored counters, re-rank the fleet and upsert the changed sessions.

    Returns every session with its old and new score and class, and an ``outcome`` of 'new',
    'updated', 'reclassed' (no new rows, but other sessions shifted its class) or 'unchanged'.
    """
    commit.pin("scoring", asdict(scoring))
    delta_counters = compute_session_counters(new_rows, scoring.limits)
    if METRICS_TABLE in commit:
        stored = commit.read(METRICS_TABLE)
        counters = merge_counters(
            delta_counters.unionByName(stored.select("session_id", *COUNTER_COLUMNS))
        )
    else:
        stored, counters = None, delta_counters
    scored = reliability_score(with_features(counters), scoring.weights)
    current = assign_risk(scored, scoring.fractions).drop("fleet_rank")

    previous = (current.limit(0) if stored is None else stored).select(
        "session_id",
        col("rows_total").alias("old_rows"),
        col("reliability_score").alias("old_score"),
        col("risk_class").alias("old_class"),
    )
    rows_added = col("rows_total") - coalesce("old_rows", lit(0))
    outcome = (
        when(col("old_rows").isNull(), "new")
        .when(rows_added > 0, "updated")
        .when(col("risk_class") != col("old_class"), "reclassed")
        .otherwise("unchanged")
    )
    comparison = current.join(previous, "session_id", "left")
    changed_sessions = comparison.filter(outcome != "unchanged").select(
        *current.columns
    )
    commit.upsert(METRICS_TABLE, changed_sessions, ["session_id"])
    return comparison.select(
        "session_id",
        rows_added.alias("rows_added"),
        "old_score",
        "old_class",
        "reliability_score",
        "risk_class",
        outcome.alias("outcome"),
    )


def _list_files_with_watermark(source: DataFolder, commit: Commit) -> DataFrame:
    """List the telemetry files, each with its exclusive ``counted_before`` watermark."""
    if "telemetry" not in source:
        raise FileNotFoundError(f"{source.path} holds no telemetry")
    commit.pin(
        "counted_folder",
        HadoopFileSystem(source.spark, source.path).absolute(source.path),
    )
    files = source.files("telemetry")
    if PROCESSED_FILES_TABLE not in commit:
        if METRICS_TABLE in commit:
            raise ValueError(
                "the stored metrics name no counted files; use a new store"
            )
        return files.withColumn("counted_before", lit(_NEVER))
    files_with_state = files.join(
        commit.read(PROCESSED_FILES_TABLE).withColumnRenamed("size", "was"),
        "path",
        "left",
    )
    if modified_file := files_with_state.filter(col("size") != col("was")).first():
        raise ValueError(
            f"{modified_file.path} has changed since it was counted; use a new store"
        )
    return files_with_state.withColumn(
        "counted_before", coalesce("counted_before", lit(_NEVER))
    )
