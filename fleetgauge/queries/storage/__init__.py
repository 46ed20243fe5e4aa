"""Queries that build, maintain and export the telemetry store."""

from pyspark.sql import DataFrame, SparkSession
from fleetgauge.operators.sessions import build_sessions
from fleetgauge.plans import archive, exports, maintenance
from fleetgauge.schemas import LOG_COLUMNS
from fleetgauge.sources.store import scratch_store
from fleetgauge.sources.tables import DataFolder, read_telemetry


def store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated telemetry, quarantine the extra rows and return the sessions table."""
    return maintenance.rebuild_store(
        read_telemetry(spark, data_dir), scratch_store(spark, "store")
    )


def publish_raw_folder(
    spark: SparkSession, data_dir: str, generated_at: str = "2026-01-01T00:00:00"
) -> DataFrame:
    """Write a CSV log per session and a manifest, and return the manifest's entries."""
    output_store = scratch_store(spark, "raw-folder")
    return exports.publish_raw_folder(
        DataFolder(spark, data_dir), output_store, generated_at
    )


def telemetry_retention(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Retain recent rows and focus windows in full, and return per-minute rollups of the rest."""
    output_store = scratch_store(spark, "retention")
    return archive.apply_retention(DataFolder(spark, data_dir), cutoff, output_store)
