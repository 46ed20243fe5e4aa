"""CSV exports of telemetry: requested windows, focus windows and complete raw folders."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_replace,
    try_add,
    when,
)

from fleetgauge.operators.deliveries import deduplicate_telemetry
from fleetgauge.operators.drilldown import (
    focus_bounds,
    session_windows,
    telemetry_slice,
    time_window,
)
from fleetgauge.partitioning.ordering import with_rank
from fleetgauge.runtime import materialize
from fleetgauge.schemas import (
    LOG_COLUMNS,
    SESSION_LOG_SCHEMA,
    WINDOW_EXPORT_SCHEMA,
    column_names,
)
from fleetgauge.sources.csv_files import read_series_csvs, write_series_csvs
from fleetgauge.sources.files import HadoopFileSystem, escape_glob_path
from fleetgauge.sources.raw_folders import MANIFEST, SESSION_LIST
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import Tables

log = logging.getLogger(__name__)

_MANIFEST_ENTRY_SCHEMA = "entry_no bigint, session_id string, duration_s bigint, file string, rows_written bigint"


def export_windows(
    source: Tables, requests: DataFrame, output_store: Store
) -> DataFrame:
    """Overwrite ``window_exports`` with a CSV export per non-empty request and read them back.

    Output is partitioned as ``export_name=<name>/request_id=<id>``, so identical requests do not
    collide.
    """
    important_only = coalesce("important_only", lit(True))
    window_rows = time_window(source.read("telemetry"), requests)
    export_rows = telemetry_slice(window_rows, "request_id", important_only)
    with output_store.commit() as commit:
        folder = commit.folder("window_exports")
        files = write_series_csvs(export_rows, folder, ["export_name", "request_id"])
    schema = f"{WINDOW_EXPORT_SCHEMA}, export_name string, request_id bigint"
    written_rows = read_series_csvs(output_store.spark, folder, schema, files)
    return written_rows.fillna("", "fail_reason").select(*export_rows.columns)


def export_focus_windows(
    source: Tables, output_store: Store, span: int = 60, important_only: bool = True
) -> DataFrame:
    """Overwrite ``focus_exports`` with each session's focus window as CSV and read them back."""
    window_rows = session_windows(source.read("telemetry"), focus_bounds(span))
    export_rows = telemetry_slice(window_rows, "session_id", important_only)
    with output_store.commit() as commit:
        folder = commit.folder("focus_exports")
        files = write_series_csvs(
            export_rows.drop("session_id"), folder, ["export_name"]
        )
    session_id = regexp_replace("export_name", r"_telemetry_window_-?\d+_-?\d+\z", "")
    return (
        read_series_csvs(
            output_store.spark,
            folder,
            f"{WINDOW_EXPORT_SCHEMA}, export_name string",
            files,
        )
        .fillna("", "fail_reason")
        .withColumn("session_id", session_id)
        .select(*export_rows.columns)
    )


def publish_raw_folder(
    source: Tables, output_store: Store, generated_at: str
) -> DataFrame:
    """Overwrite ``raw_folder`` with per-session logs and a manifest; return the manifest entries.

    The manifest is built by reading the logs back, so it reflects what was actually written.
    Values containing newlines are quoted, which is valid CSV but unsupported by the loader. The
    affected sessions are listed in ``unloadable_sessions`` with their ``multiline_rows`` count.
    """
    telemetry = source.read("telemetry")
    if "received_at" in telemetry.columns:
        telemetry = deduplicate_telemetry(telemetry)
    has_newline = concat_ws("", "session_id", "event", "fail_reason").contains("\n")
    with output_store.commit() as commit:
        folder = commit.folder("raw_folder")
        files = write_session_csvs(telemetry, f"{folder}/logs")
        grouped_logs = read_session_csvs(
            output_store.spark, f"{folder}/logs", files
        ).groupBy("session_id", "file")
        entries = materialize(
            grouped_logs.agg(
                try_add(F.max("t_s"), lit(1)).alias("duration_s"),
                count("*").alias("rows_written"),
                count_if(has_newline).alias("multiline_rows"),
                F.min(when(has_newline, col("t_s"))).alias("first_multiline_t_s"),
            )
        )
        unloadable_sessions = commit.replace(
            "unloadable_sessions", entries.filter("multiline_rows > 0")
        )
        if not unloadable_sessions.isEmpty():
            log.warning(
                "the folder cannot be loaded again; see the table unloadable_sessions"
            )
        return write_manifest(entries, folder, generated_at)


def write_session_csvs(telemetry: DataFrame, path: str) -> DataFrame | None:
    """Write each session's log to a ``log=<session_id>.csv`` partition, with the ID on every row.

    ``telemetry`` must be unique on ``(session_id, t_s)``. Returns the file listing from
    ``write_series_csvs``.
    """
    logs = telemetry.select(
        *LOG_COLUMNS, concat("session_id", lit(".csv")).alias("log")
    )
    return write_series_csvs(logs, path, ["log"], has_repeats=False)


def read_session_csvs(
    spark: SparkSession, path: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the output of ``write_session_csvs``, adding each log's location as ``file``."""
    rows = read_series_csvs(spark, path, f"{SESSION_LOG_SCHEMA}, log string", files)
    return rows.select(
        *column_names(SESSION_LOG_SCHEMA), col("folder").alias("file")
    ).fillna("", ["session_id", "fail_reason"])


def write_manifest(entries: DataFrame, folder: str, generated_at: str) -> DataFrame:
    """Write one ``manifest.json`` and the list of sessions that it points to; read both back.

    The list has one JSON object per line, in files that sort by session. So the layout is the same
    for ten sessions and for a billion, and no task ever holds all of them.
    """
    spark = entries.sparkSession
    path = f"{folder}/{SESSION_LIST}"
    with_rank(entries, ["session_id"], "entry_no").select(
        *column_names(_MANIFEST_ENTRY_SCHEMA)
    ).write.json(path)
    header = {"generated_at": generated_at, "session_count": entries.count()}
    fs = HadoopFileSystem(spark, folder)
    fs.create_text(
        f"{folder}/{MANIFEST}", json.dumps(header | {"sessions_in": SESSION_LIST})
    )
    stored_generated_at = json.loads(fs.read_text(f"{folder}/{MANIFEST}"))[
        "generated_at"
    ]
    stored_entries = spark.read.schema(_MANIFEST_ENTRY_SCHEMA).json(
        escape_glob_path(path)
    )
    generated_at_col = lit(stored_generated_at).alias("generated_at")
    return stored_entries.select(
        "session_id", "duration_s", "file", generated_at_col, "rows_written"
    )
