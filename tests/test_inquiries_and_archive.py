"""Tests for ad hoc drilldowns and filters, risk class history, and retention."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from fleetgauge.functions.text import format_decimal
from fleetgauge.operators.cohorts import Filter
from fleetgauge.operators.history import compute_features_after_retention
from fleetgauge.operators.sessions import compute_session_features
from fleetgauge.plans import archive, metrics
from fleetgauge.plans.inquiries import View, drill_down, run_filter
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import DataFolder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    make_telemetry_row,
    write_data_folder,
)


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    events = ["OK", "", None, "WARN_LINK", "FAIL", "OK", "OK", "OK"]
    rows = [make_telemetry_row("S1", t, event) for t, event in enumerate(events)]
    rows += [make_telemetry_row("S2", 3), make_telemetry_row("S10", 3)]
    folder = tmp_path_factory.mktemp("exported")
    source = DataFolder(spark, write_data_folder(folder / "data", {"telemetry": rows}))
    export_store = Store(spark, str(folder / "export"))
    metrics.run_metrics(source, export_store)
    return source, export_store


def test_drilldown_with_auto_focus_and_explicit_bounds(exported, store):
    result_df = drill_down(*exported, store, View(("S1", "unknown"), focus_span=3))
    assert collect_sorted_rows(result_df, "t_s", "event_rows") == [
        (t, 1 if t < 5 else 3) for t in range(1, 8)
    ]
    assert collect_sorted_rows(store.read("drilldown_cards")) == [
        ("S1", "HIGH", 35, 1, "", 4, 0.125, 0, 0, 0)
    ]
    assert collect_sorted_rows(store.read("drilldown_events"))[0] == ("S1", 1, "OK", 3)
    assert collect_sorted_rows(store.read("drilldown_rows"), "t_s") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert store.read("drilldown_series").filter("fail_marker_t = 4").count() == 21

    drill_down(*exported, store, View(start=3, end=3))
    assert collect_sorted_rows(store.read("drilldown_timeline")) == [
        ("S1", 3, "WARN_LINK", "WARN", None),
        ("S10", 3, "OK", "OK", None),
        ("S2", 3, "OK", "OK", None),
    ]
    assert drill_down(*exported, store, View(start=3, end=2)).isEmpty()


def test_filter_ranks_sessions_and_handles_no_matches(exported, store):
    run_filter(exported[1], store)
    ranked_sessions = collect_sorted_rows(
        store.read("filter_sessions"), "worst_rank", "session_id"
    )
    assert ranked_sessions == [(1, "S1"), (2, "S10"), (3, "S2")]
    kpis = collect_sorted_rows(
        run_filter(exported[1], store, Filter(risk_classes=[])), "item_no", "shown"
    )
    assert [value for _, value in kpis] == ["0", "0", "0.00%", "N/A", "N/A"]


def test_drilldown_and_filter_raise_on_missing_input(exported, store):
    source, export_store = exported
    for inputs in [(source, store), (store, export_store)]:
        with pytest.raises(FileNotFoundError):
            drill_down(*inputs, store)
    with pytest.raises(FileNotFoundError):
        run_filter(store, store)


def test_format_decimal_matches_python_rounding(spark):
    values = [274.25, 274.75, 0.15, 0.45, 1234567.85, 0.0]
    formatted = (
        spark.range(1)
        .select(*(format_decimal(lit(value), 1) for value in values))
        .first()
    )
    assert list(formatted) == [f"{value:.1f}" for value in values]


def test_late_arriving_rows_do_not_change_earlier_months(spark, store, tmp_path):
    monthly_events_by_session = {
        "S1": {1: "OK", 9: "FAIL"},
        "S2": {1: "OK", 3: "WARN"},
        "S3": {4: "OK"},
    }
    rows = [
        make_telemetry_row(session_id, 0, event, received_at=datetime(2024, month, 28))
        for session_id, events in monthly_events_by_session.items()
        for month, event in events.items()
    ]
    source = DataFolder(
        spark, write_data_folder(tmp_path / "data", {"telemetry": rows})
    )
    assert collect_sorted_rows(archive.backfill_risk_history(source, store)) == [
        ("S1", "2024-01", "2024-03", "HIGH", 100, 1),
        ("S1", "2024-03", "2024-09", "MEDIUM", 100, 1),
        ("S1", "2024-09", None, "HIGH", 40, 2),
        ("S2", "2024-01", "2024-03", "MEDIUM", 100, 1),
        ("S2", "2024-03", "2024-09", "HIGH", 80, 2),
        ("S2", "2024-09", None, "MEDIUM", 80, 2),
        ("S3", "2024-04", None, "LOW", 100, 1),
    ]


def test_session_features_can_be_recomputed_after_retention(spark, store, odd_data):
    source = DataFolder(spark, odd_data)
    summaries_df = archive.apply_retention(source, "2025-01-01", store, span=2)
    assert min(store.snapshot().progress["retention"].values()) > 0
    recomputed_df = compute_features_after_retention(
        store.read("retained_telemetry"), summaries_df
    )
    assert_same_rows(recomputed_df, compute_session_features(source.read("telemetry")))
