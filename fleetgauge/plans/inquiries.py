"""Parameterized ad hoc queries: session drilldowns and cohort filters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id, struct

from fleetgauge.config import Limits
from fleetgauge.functions.events import event_bucket
from fleetgauge.functions.readings import reading
from fleetgauge.operators import cohorts, drilldown
from fleetgauge.operators.panels import CARD_COLUMNS
from fleetgauge.operators.reports import build_kpi_lines
from fleetgauge.operators.scoring import RISK_SORT_COLUMNS
from fleetgauge.partitioning.joins import attach_per_session
from fleetgauge.partitioning.ordering import with_rank
from fleetgauge.partitioning.salting import build_salt_bucket_count, salted_join
from fleetgauge.plans.metrics import read_exported_metrics, fleet_columns
from fleetgauge.runtime import run_in_parallel
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import Tables


@dataclass(frozen=True)
class View:
    """The ``sessions`` (all by default) and time range to include in a drilldown.

    Set either inclusive ``start`` and ``end`` bounds, which default to the whole session, or
    ``focus_span`` for an automatic focus window in seconds. ``folder`` is required if the store
    was loaded from multiple raw folders.
    """

    sessions: tuple[str, ...] | None = None
    start: int | None = None
    end: int | None = None
    focus_span: int | None = None
    important_only: bool = True
    folder: str | None = None

    def __post_init__(self) -> None:
        if self.focus_span is not None and (self.start, self.end) != (None, None):
            raise ValueError("give either bounds or a focus span, not both")


def drill_down(
    source: Tables,
    metrics_store: Store,
    output_store: Store,
    view: View = View(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Overwrite the five ``drilldown_*`` panels and return the window rows with display columns.

    Reads telemetry from ``source`` and the metrics CSV from ``metrics_store``, raising
    ``FileNotFoundError`` if either is missing. Unknown sessions and reversed bounds yield no rows.
    """
    telemetry = _filter_selected_sessions(source.read("telemetry"), view)
    metrics = _filter_selected_sessions(
        read_exported_metrics(metrics_store.snapshot()), view
    )
    if (
        fleet_columns(metrics)
        and metrics.agg(F.min("folder") < F.max("folder")).first()[0]
    ):
        raise ValueError("these sessions lie in several raw folders; name one")
    if view.focus_span is None:
        bounds = drilldown.explicit_bounds(view.start, view.end)
    else:
        bounds = drilldown.focus_bounds(view.focus_span)
    window_rows = drilldown.session_windows(telemetry, bounds)
    panels = {
        "drilldown_cards": metrics.select(*CARD_COLUMNS),
        "drilldown_events": drilldown.event_counts(window_rows),
        "drilldown_timeline": drilldown.event_timeline(window_rows),
        "drilldown_series": drilldown.threshold_overlay(window_rows, limits),
        "drilldown_rows": drilldown.telemetry_slice(
            window_rows, "session_id", view.important_only
        ),
    }
    with output_store.commit() as commit:
        run_in_parallel(
            output_store.spark, lambda panel: commit.replace(*panel), panels.items()
        )
    return _build_display_rows(
        window_rows, commit.read("drilldown_cards"), commit.read("drilldown_events")
    )


def run_filter(
    metrics_store: Store,
    output_store: Store,
    cohort_filter: cohorts.Filter = cohorts.Filter(),
) -> DataFrame:
    """Overwrite ``filter_sessions`` (ranked worst first) and ``filter_kpis``; return the KPIs.

    Raises ``FileNotFoundError`` if ``metrics_store`` has no metrics CSV.
    """
    members = cohort_filter.apply(read_exported_metrics(metrics_store.snapshot()))
    fleet_keys = fleet_columns(members)
    ranked = with_rank(
        members.select(*fleet_keys, *CARD_COLUMNS),
        [*RISK_SORT_COLUMNS, *fleet_keys],
        "worst_rank",
    )
    with output_store.commit() as commit:
        sessions = commit.replace("filter_sessions", ranked.drop("group_size"))
        return commit.replace("filter_kpis", build_kpi_lines(sessions))


def _filter_selected_sessions(df: DataFrame, view: View) -> DataFrame:
    if view.folder is not None:
        df = df.filter(col("folder") == view.folder)
    return (
        df
        if view.sessions is None
        else df.filter(col("session_id").isin(*view.sessions))
    )


def _build_display_rows(
    window_rows: DataFrame, cards: DataFrame, events: DataFrame
) -> DataFrame:
    # Build a null-safe join key: null events form their own group but never match in an equi-join.
    join_keys = ["session_id", "label"]
    label = concat_ws(":", lit(""), "event")
    event_counts = events.withColumn("label", label).select(
        *join_keys, col("row_count").alias("event_rows")
    )
    scored_rows = attach_per_session(
        window_rows, cards.select("session_id", "risk_class", "reliability_score")
    )
    salt_buckets = build_salt_bucket_count(event_counts, join_keys, "event_rows")
    salt = struct("t_s", spark_partition_id())
    return salted_join(
        scored_rows.withColumn("label", label),
        event_counts,
        join_keys,
        salt_buckets,
        salt,
    ).select(
        "session_id",
        "risk_class",
        "reliability_score",
        "win_start",
        "win_end",
        "fail_marker_t",
        "t_s",
        "event",
        event_bucket().alias("bucket"),
        "event_rows",
        *(
            reading(sensor).alias(sensor)
            for sensor in ("voltage_v", "temp_c", "link_q")
        ),
    )
