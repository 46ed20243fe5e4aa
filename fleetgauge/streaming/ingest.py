"""Streaming ingestion of raw logs and delivered telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.config import SENSORS
from fleetgauge.functions.events import is_failure
from fleetgauge.operators.deliveries import TELEMETRY_KEY, deduplicate_telemetry
from fleetgauge.operators.raw_logs import (
    bad_lines,
    good_rows,
    parse_lines,
    session_logs,
    union_logs,
)
from fleetgauge.partitioning.joins import filter_by_blocks
from fleetgauge.runtime import stage
from fleetgauge.sources.raw_folders import on_all_cores, scan_raw_folders
from fleetgauge.sources.store import Commit, Store
from fleetgauge.streaming.runner import start


def ingest_raw_logs(
    log_files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each new log's valid rows to ``telemetry`` and malformed lines to ``quarantine``.

    ``loaded_files`` gets one row of load statistics per log file.
    """
    return start("raw_logs", session_logs(log_files), store, _ingest_files, every)


def ingest_raw_folders(
    root: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest files that land anywhere under ``root``, with the outputs of ``ingest_raw_logs``.

    Spark's file stream source would skip empty logs and would not split large ones. Instead, each
    trigger lists the directories as a batch load does and ingests the logs not in ``loaded_files``.
    Each log is read only once, so it must not get its final name until it is fully written.
    """

    def process_batch(_: DataFrame, commit: Commit) -> None:
        loaded_files_df = (
            commit.read("loaded_files") if "loaded_files" in commit else None
        )
        new_logs_df = session_logs(
            scan_raw_folders(store.spark, root, known=loaded_files_df).log_files
        )
        if loaded_files_df is None or not new_logs_df.isEmpty():
            _ingest_files(new_logs_df, commit)

    trigger_df = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start("raw_folders", trigger_df, store, process_batch, every)


def upsert_telemetry(
    telemetry: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest received row for each session and second into ``telemetry``.

    Rows are versioned by arrival time, so an old delivery processed late never overwrites a newer
    one. Each batch is compared only against the stored blocks that it has rows in.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        existing_df = (
            filter_by_blocks(commit.read("telemetry"), batch_df)
            if "telemetry" in commit
            else None
        )
        latest_df = deduplicate_telemetry(batch_df)
        commit.upsert(
            "telemetry",
            latest_df,
            TELEMETRY_KEY,
            version=["received_at"],
            rivals=existing_df,
        )

    return start("telemetry", telemetry, store, process_batch, every)


def _ingest_files(files: DataFrame, commit: Commit) -> None:
    parsed_df = stage(parse_lines(on_all_cores(files)), "parsed-lines")
    valid_df = commit.append("telemetry", good_rows(parsed_df))
    quarantined_df = commit.append("quarantine", bad_lines(parsed_df))
    commit.append(
        "loaded_files", _build_file_load_stats(files, valid_df, quarantined_df)
    )


def _build_file_load_stats(
    files: DataFrame, valid_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    row_count = count("t_s")
    return (
        union_logs(valid_df, quarantined_df, files.select("file_path"))
        .groupBy("file_path")
        .agg(
            row_count.alias("rows_loaded"),
            count("fault").alias("bad_lines"),
            count_distinct("session_id").alias("sessions"),
            count_if(is_failure()).alias("fail_rows"),
            (row_count * len(SENSORS) - sum(map(count, SENSORS))).alias(
                "missing_readings"
            ),
            F.min("t_s").alias("t_min"),
            F.max("t_s").alias("t_max"),
        )
    )
