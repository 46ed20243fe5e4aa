"""End-to-end tests that run the CLI commands in the order a user would."""

from pathlib import Path

import pytest

from fleetgauge.cli import main
from tests.small_fleet import write_raw_folder
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_raw_folder_to_dashboard(run, store, odd_data, tmp_path):
    raw_dir = write_raw_folder(tmp_path / "raw")
    assert "rows=18, sessions=8, refused_folders=0" in run("load", raw_dir, store.root)
    export_path = run(
        "score", store.root, store.root, "--scoring", '{"weights": {"fail": 50}}'
    )
    assert Path(export_path.strip()).is_dir()
    assert "MEDIUM: 50.000" in run("report", store.root)
    assert "MEDIUM: 40.000" in run("run", raw_dir, store.root)
    assert "0.625" in run("dashboard", store.root, odd_data, store.root)
    assert "link_drop" in run("show", store.root, "failure_reason_share")
    export_path = Path(run("export-focus", store.root, store.root, "--span", 1).strip())
    assert (export_path / "export_name=S003_telemetry_window_1_3").is_dir()
    drilldown_output = run(
        "drilldown", store.root, store.root, "--sessions", "S003", "--focus", 1
    )
    assert "WARN_LINK" in drilldown_output
    assert collect_sorted_rows(store.read("drilldown_timeline"), "t_s") == [
        (1,),
        (2,),
        (3,),
    ]
    assert "3.5 s" in run(
        "filter", store.root, "--reasons", "link_drop", "--max-score", 40
    )
    assert "/telemetry/version-" in run("superseded", store.root)


def test_data_folder_jobs_write_expected_outputs(run, store, test_data, tmp_path):
    data_dir = test_data / "sf0.001"
    for command in ("rebuild", "upsert", "refresh", "correct"):
        run(command, data_dir, store.root)
    run("export-windows", store.root, data_dir, store.root)
    run("publish", store.root, store.root)
    run("history", data_dir, store.root)
    run("retain", data_dir, "2025-01-01", store.root)
    run("stream", "health", data_dir, store.root)
    expected_outputs = {
        "set_aside",
        "quarantine",
        "session_metrics",
        "corrected_telemetry",
        "window_exports",
        "raw_folder",
        "health_windows",
        "risk_history",
        "minute_summaries",
    }
    assert expected_outputs <= store.snapshot().outputs.keys()
    run("query", "fleet_kpis", data_dir, "--out", tmp_path / "kpis")
    assert store.spark.read.parquet(str(tmp_path / "kpis")).count() == 1


def test_user_errors_exit_with_error_message(spark, store, capsys):
    assert main(["report", store.root]) == 1
    assert "holds no 'metrics_csv'" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(
            [
                "score",
                store.root,
                store.root,
                "--scoring",
                '{"fractions": {"high": 0.9}}',
            ]
        )
    assert "risk fraction" in capsys.readouterr().err
