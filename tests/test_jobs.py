"""Tests for batch job outputs and behaviour on reruns and failures."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetgauge.config import RiskFractions, Scoring
from fleetgauge.operators.deliveries import TELEMETRY_KEY, deduplicate_telemetry
from fleetgauge.plans import dashboard, exports, maintenance, metrics, refresh
from fleetgauge.queries.catalog import load_sql_definitions
from fleetgauge.schemas import LOG_COLUMNS, WINDOW_EXPORT_SCHEMA, column_names
from fleetgauge.sources import files
from fleetgauge.sources.tables import DataFolder, read_telemetry
from tests.odd_fleet import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    collect_sorted_rows,
    run_sql,
    make_telemetry_row,
    table,
    telemetry,
    write_data_folder,
)

SQL = load_sql_definitions()


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of every CSV file in a folder, in filename order, without Spark."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_jobs_raise_on_missing_input(spark, store, odd_data, tmp_path):
    filters_df = table(spark, "cohort_filters", [])
    for source in (store, DataFolder(spark, str(tmp_path))):
        with pytest.raises(FileNotFoundError, match="telemetry"):
            metrics.run_metrics(source, store)
        with pytest.raises(FileNotFoundError, match="telemetry"):
            dashboard.refresh_dashboard(source, store, filters_df, store)
    with pytest.raises(FileNotFoundError, match="metrics_csv"):
        dashboard.refresh_dashboard(
            DataFolder(spark, odd_data), store, filters_df, store
        )


def test_dashboard_refresh_overwrites_every_panel(spark, store, odd_data):
    source = DataFolder(spark, odd_data)
    metrics.run_metrics(source, store)
    for filters_df in (
        table(spark, "cohort_filters", [("old", None, None, None, False)]),
        source.read("cohort_filters"),
    ):
        dashboard.refresh_dashboard(source, store, filters_df, store)
    for name in [
        "filter_options",
        *(panel.__name__ for panel in dashboard.COHORT_PANELS),
    ]:
        assert_same_rows(store.read(name), run_sql(odd_data, SQL[name]))


def test_profile_sweep_reports_rejected_profiles(spark, store, odd_data):
    source = DataFolder(spark, odd_data)
    metrics.run_profile_sweep(
        source.read("telemetry"), source.read("score_profiles"), store
    )
    assert collect_sorted_rows(
        store.read("refused_profiles"), "profile_name", "status"
    ) == [
        ("endless", "not_finite"),
        ("halves", "bad_fractions"),
        ("not_a_number", "not_finite"),
    ]


def test_incremental_refresh_counts_each_row_exactly_once(spark, store, odd_data):
    source = DataFolder(spark, odd_data)
    for cutoff in (
        "2020-01-01",
        "2024-11-03 01:07:00",
        "2025-01-01",
        "2024-12-01",
        None,
    ):
        refresh.refresh_metrics(source, store, cutoff)
    rerun_df = refresh.refresh_metrics(source, store)
    assert set(collect_sorted_rows(rerun_df, "rows_added", "outcome")) == {
        (0, "unchanged")
    }
    expected = run_sql(odd_data, SQL["metrics_export"])
    expected = expected.drop_columns(
        ["generated_at", "risk_threshold_high", "risk_threshold_medium"]
    )
    assert_same_rows(
        store.read(refresh.METRICS_TABLE).select(*expected.column_names), expected
    )
    with pytest.raises(ValueError, match="use a new store"):
        refresh.refresh_metrics(
            source, store, scoring=Scoring(fractions=RiskFractions(0.1))
        )


@pytest.mark.parametrize("listed_files", [1_000, 0])
def test_incremental_refresh_includes_late_arriving_rows(
    spark, store, tmp_path, monkeypatch, listed_files
):
    monkeypatch.setattr(files, "MAX_LISTED_FILES", listed_files)
    rows = generate_edge_case_tables(seed=3)["telemetry"]
    random.Random(0).shuffle(rows)
    max_received_at = max(row["received_at"] for row in rows)
    tied_rows = [
        make_telemetry_row("S1", 0, "FAIL", received_at=max_received_at),
        make_telemetry_row("S2", 0, received_at=max_received_at),
    ]
    source = DataFolder(spark, str(tmp_path / "arriving"))
    for batch, cutoff in [
        (rows[::2], None),
        (rows[1::2], "2025-01-01"),
        (tied_rows, None),
    ]:
        append_table_file(Path(source.path), "telemetry", batch)
        refresh.refresh_metrics(source, store, cutoff)
    assert set(
        collect_sorted_rows(refresh.refresh_metrics(source, store), "outcome")
    ) == {("unchanged",)}
    full_data_dir = write_data_folder(
        tmp_path / "whole", {"telemetry": rows + tied_rows}
    )
    columns = ["session_id", "rows_total", "reliability_score", "risk_class"]
    expected = run_sql(full_data_dir, SQL["metrics_export"]).select(columns)
    assert_same_rows(store.read(refresh.METRICS_TABLE).select(*columns), expected)


def test_incremental_refresh_rejects_modified_source_file(spark, store, tmp_path):
    rows = [make_telemetry_row("S1", 0), make_telemetry_row("S2", 1)]
    source = DataFolder(
        spark, write_data_folder(tmp_path / "data", {"telemetry": rows[:1]})
    )
    refresh.refresh_metrics(source, store)
    write_data_folder(tmp_path / "data", {"telemetry": rows})
    with pytest.raises(ValueError, match="has changed"):
        refresh.refresh_metrics(source, store)


def test_rebuild_reconciles_row_counts_and_is_idempotent(spark, store, odd_data):
    raw_df = read_telemetry(spark, odd_data)
    delivery_key = [*TELEMETRY_KEY, "received_at"]
    maintenance.rebuild_store(raw_df, store)
    rebuilt_df = store.read("telemetry").select(*raw_df.columns)
    combined_df = store.read("set_aside").unionByName(
        rebuilt_df.withColumn("copies", lit(1)), True
    )
    counts_df = combined_df.groupBy(*delivery_key).agg(F.sum("copies").alias("count"))
    assert_same_rows(counts_df, raw_df.groupBy(*delivery_key).count())
    maintenance.rebuild_store(rebuilt_df, store)
    assert store.read("set_aside").isEmpty()
    assert_same_rows(store.read("telemetry").select(*raw_df.columns), rebuilt_df)


def test_window_exports_are_separate_per_request_sorted_and_overwritten_on_rerun(
    spark, store, odd_data
):
    def run_export(*requests: tuple) -> list[Path]:
        exports.export_windows(
            DataFolder(spark, odd_data),
            table(spark, "window_requests", list(requests)),
            store,
        )
        return sorted(Path(store.location("window_exports")).glob("*/*"))

    first_dir, second_dir = run_export(
        (1, "S007", 1000, 3100, False), (2, "S007", 1000, 3100, False)
    )
    assert first_dir.parent == second_dir.parent and first_dir.parent.name.endswith(
        "=S007_telemetry_window_1000_3100"
    )
    times = [int(row["t_s"]) for row in read_csv_rows(first_dir)]
    assert times == sorted(times) and len(times) == len(read_csv_rows(second_dir))
    assert list(read_csv_rows(first_dir)[0]) == column_names(WINDOW_EXPORT_SCHEMA)
    assert [folder.name for folder in run_export((3, "S9", None, None, False))] == [
        "request_id=3"
    ]


def test_focus_window_export_respects_span_and_important_only(spark, store, tmp_path):
    rows = [make_telemetry_row("S1", t, "FAIL" if t == 5 else "OK") for t in range(10)]
    source = DataFolder(
        spark, write_data_folder(tmp_path / "data", {"telemetry": rows})
    )
    result_df = exports.export_focus_windows(
        source, store, span=1, important_only=False
    )
    assert collect_sorted_rows(result_df, "export_name", "t_s") == [
        ("S1_telemetry_window_4_6", t) for t in (4, 5, 6)
    ]
    assert collect_sorted_rows(exports.export_focus_windows(source, store), "t_s") == [
        (5,)
    ]


def test_published_logs_round_trip_deduplicated_rows(
    spark, like_a_cluster, store, odd_data
):
    entries_df = exports.publish_raw_folder(DataFolder(spark, odd_data), store, "noon")
    expected = run_sql(odd_data, SQL["store_rebuild"]).select(
        ["session_id", "duration_s", "rows_kept"]
    )
    assert_same_rows(
        entries_df.select(
            "session_id", "duration_s", col("rows_written").alias("rows_kept")
        ),
        expected,
    )
    folder = Path(store.location("raw_folder"))
    manifest = json.loads((folder / "manifest.json").read_text())
    pages = sorted((folder / manifest["sessions_in"]).glob("*.json"))
    manifest_entries = [
        json.loads(line) for page in pages for line in page.read_text().splitlines()
    ]
    assert manifest["generated_at"] == "noon" and manifest["session_count"] == len(
        expected
    )
    assert len(pages) > 1 and [entry["entry_no"] - 1 for entry in manifest_entries] == [
        *range(len(expected))
    ]
    for entry in manifest_entries:
        rows = read_csv_rows(folder / entry["file"])
        times = [int(row["t_s"]) for row in rows]
        assert times == sorted(times) and len(rows) == entry["rows_written"]
        assert (
            tuple(rows[0]) == LOG_COLUMNS
            and rows[0]["session_id"] == entry["session_id"]
        )
    deduplicated_df = deduplicate_telemetry(read_telemetry(spark, odd_data)).replace(
        "", None, "event"
    )
    assert_same_rows(
        exports.read_session_csvs(spark, f"{folder}/logs").drop("file"),
        deduplicated_df.drop("received_at"),
        0,
    )


def test_publish_reports_sessions_with_multiline_rows_as_unloadable(
    spark, store, tmp_path
):
    rows = [
        make_telemetry_row("S1", 0),
        make_telemetry_row("S2", 4, "FAIL", fail_reason="two\nlines"),
    ]
    source = DataFolder(
        spark, write_data_folder(tmp_path / "data", {"telemetry": rows})
    )
    exports.publish_raw_folder(source, store, "noon")
    columns = "session_id", "multiline_rows", "first_multiline_t_s"
    assert collect_sorted_rows(store.read("unloadable_sessions"), *columns) == [
        ("S2", 1, 4)
    ]
