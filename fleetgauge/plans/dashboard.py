"""Precompute every fleet panel, so that the dashboard only has to render small tables."""

from pyspark.sql import DataFrame

from fleetgauge.operators import panels
from fleetgauge.operators.cohorts import cohort_members, filter_options
from fleetgauge.plans.metrics import read_exported_metrics
from fleetgauge.runtime import run_in_parallel, materialize
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import Tables

COHORT_PANELS = (
    panels.failure_reason_share,
    panels.median_ttf_by_reason,
    panels.failure_correlation,
    panels.rolling_failure_rate,
    panels.score_histogram,
    panels.risk_distribution,
    panels.worst_sessions,
)


def refresh_dashboard(
    source: Tables, export: Store, filters: DataFrame, out: Store
) -> DataFrame:
    """Overwrite all panels for all saved filters in a single commit, and return the KPI rows.

    ``export`` holds the metrics CSV and ``source`` the telemetry that drilldowns will read;
    ``FileNotFoundError`` is raised if either is missing.
    """
    if "telemetry" not in source:
        raise FileNotFoundError(
            "the dashboard needs stored telemetry for its drilldown"
        )
    metrics = materialize(
        read_exported_metrics(export.snapshot()).select(*panels.CARD_COLUMNS)
    )
    members = cohort_members(metrics, filters)
    builders = {panel.__name__: panel for panel in COHORT_PANELS} | {
        "kpis": lambda members: panels.cohort_kpis(members, filters),
        "filter_options": lambda _: filter_options(metrics),
    }
    with out.commit() as commit:
        run_in_parallel(
            out.spark,
            lambda name: commit.replace(name, builders[name](members)),
            builders,
        )
    return out.read("kpis")
