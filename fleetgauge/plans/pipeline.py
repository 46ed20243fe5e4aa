"""Resumable end-to-end pipeline from raw folders to risk classes and reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from fleetgauge.config import Scoring
from fleetgauge.operators.raw_logs import log_digest, session_logs
from fleetgauge.plans.etl import load_folders
from fleetgauge.plans.metrics import (
    export_metrics,
    read_exported_metrics,
    compute_stored_metrics,
    write_summary,
)
from fleetgauge.sources.raw_folders import RawFolders
from fleetgauge.sources.store import Snapshot, Store

log = logging.getLogger(__name__)


def run_pipeline(
    raw_folders: RawFolders, store: Store, scoring: Scoring = Scoring()
) -> DataFrame:
    """Load, score and report, treating each folder as a fleet; return the exported metrics.

    Each stage commits its outputs together with their lineage (input version and settings), and is
    skipped while that lineage is unchanged. Use ``run_etl``, ``run_metrics`` or ``run_report`` to
    run a single stage.
    """
    stages = {
        "telemetry": lambda commit: load_folders(raw_folders, commit),
        "metrics_csv": lambda commit: export_metrics(
            compute_stored_metrics(commit, scoring), commit
        ),
        "report": lambda commit: write_summary(read_exported_metrics(commit), commit),
    }
    stage_settings = {"metrics_csv": repr(scoring)}
    input_version = _compute_fingerprint(raw_folders)
    for output_name, run_stage in stages.items():
        lineage_key = f"{output_name}_made_from"
        expected_lineage = [input_version, stage_settings.get(output_name)]
        snapshot = store.snapshot()
        lineage_matches = output_name in snapshot and snapshot.progress.get(
            lineage_key
        ) == [*expected_lineage, snapshot.location(output_name)]
        if lineage_matches and (
            output_name != "telemetry" or _are_logs_unchanged(raw_folders, snapshot)
        ):
            log.info("%s is up to date", output_name)
        else:
            with store.commit() as commit:
                run_stage(commit)
                commit.progress[lineage_key] = [
                    *expected_lineage,
                    commit.location(output_name),
                ]
        input_version = store.location(output_name)
    return read_exported_metrics(store.snapshot())


def _are_logs_unchanged(raw_folders: RawFolders, snapshot: Snapshot) -> bool:
    """Check whether the logs still match the digest recorded by the last load.

    A load computes the digest as it runs, so this scan is only needed when it might be skipped.
    """
    digest = session_logs(raw_folders.log_files).agg(bit_xor(log_digest())).first()[0]
    return digest == snapshot.progress.get("logs_digest")


def _compute_fingerprint(raw_folders: RawFolders) -> str:
    """Return an order-independent digest of the log file paths and manifest contents."""
    path_hashes = raw_folders.log_files.select(xxhash64("file_path").alias("hash"))
    hashes = path_hashes.union(
        raw_folders.manifests.select(xxhash64("folder", "json_text"))
    )
    count, digest = hashes.agg(F.count("*"), bit_xor("hash")).first()
    return f"{count}:{digest}"
