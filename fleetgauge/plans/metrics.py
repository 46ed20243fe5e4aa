"""Jobs that score stored sessions and write the metrics CSV export and text report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgauge.config import Scoring
from fleetgauge.operators.reports import build_fleet_summary, format_summary_text
from fleetgauge.operators.scoring import (
    build_metrics_table,
    assign_risk,
    compute_fleet_metrics,
    reliability_score,
)
from fleetgauge.operators.sessions import session_metrics
from fleetgauge.operators.tuning import score_profile_sweep, validate_profiles
from fleetgauge.sources.csv_files import read_metrics_csv, write_metrics_csv
from fleetgauge.sources.store import Commit, Snapshot, Store
from fleetgauge.sources.tables import Tables

log = logging.getLogger(__name__)


def run_metrics(
    source: Tables, output_store: Store, scoring: Scoring = Scoring()
) -> DataFrame:
    """Score and classify the sessions in ``source``, overwrite the CSV export and read it back.

    Raises ``FileNotFoundError`` if ``source`` has no telemetry.
    """
    with output_store.commit() as commit:
        return export_metrics(compute_stored_metrics(source, scoring), commit)


def run_report(metrics: DataFrame, output_store: Store) -> DataFrame:
    """Overwrite the ``summary`` table and each fleet's text ``report``; return the table."""
    with output_store.commit() as commit:
        return write_summary(metrics, commit)


def run_profile_sweep(
    telemetry: DataFrame, profiles: DataFrame, output_store: Store
) -> DataFrame:
    """Overwrite and return ``profile_sweep``; write invalid profiles to ``refused_profiles``."""
    invalid_profiles = validate_profiles(profiles).filter(col("status") != "ok")
    with output_store.commit() as commit:
        if rejected_count := commit.replace(
            "refused_profiles", invalid_profiles
        ).count():
            log.warning(
                "refused %d score profiles; see the table refused_profiles",
                rejected_count,
            )
        return commit.replace("profile_sweep", score_profile_sweep(telemetry, profiles))


def compute_stored_metrics(source: Tables, scoring: Scoring) -> DataFrame:
    """Compute metrics from stored telemetry, for the sessions in ``sessions`` if it exists."""
    telemetry = source.read("telemetry")
    if "sessions" not in source:
        return compute_fleet_metrics(telemetry, scoring)
    fleet_keys = fleet_columns(telemetry)
    metrics = session_metrics(
        telemetry, source.read("sessions"), scoring.limits, fleet_keys
    )
    classified = assign_risk(
        reliability_score(metrics, scoring.weights), scoring.fractions, fleet_keys
    )
    return build_metrics_table(classified, fleet_keys)


def export_metrics(metrics: DataFrame, commit: Commit) -> DataFrame:
    fleet_keys = fleet_columns(metrics)
    write_metrics_csv(metrics, commit.folder("metrics_csv"), fleet_keys)
    commit.progress["fleet_columns"] = fleet_keys
    return read_exported_metrics(commit)


def read_exported_metrics(snapshot: Snapshot) -> DataFrame:
    """Read the current metrics CSV export, raising ``FileNotFoundError`` if there is none."""
    path = snapshot.location("metrics_csv")
    return read_metrics_csv(snapshot.spark, path, snapshot.progress["fleet_columns"])


def write_summary(metrics: DataFrame, commit: Commit) -> DataFrame:
    fleet_keys = fleet_columns(metrics)
    summary = commit.replace("summary", build_fleet_summary(metrics, fleet_keys))
    format_summary_text(summary, fleet_keys).select("report").write.text(
        commit.folder("report")
    )
    return summary


def fleet_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a fleet.

    Tables loaded from raw folders have one fleet per folder; any other table is a single fleet.
    """
    return ["folder"] if "folder" in df.columns else []
