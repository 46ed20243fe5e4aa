"""Tests that streaming results match batch results regardless of batching, order and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.queries import streams
from fleetgauge.queries.catalog import load_sql_definitions
from fleetgauge.sources.files import HadoopFileSystem
from fleetgauge.sources.tables import stream_table
from fleetgauge.streaming import failures, health, incidents, ingest
from tests.odd_fleet import generate_edge_case_tables
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    append_table_file,
    collect_sorted_rows,
    run_sql,
    make_telemetry_row,
    table,
    write_data_folder,
)

SQL = {
    name: sql
    for name, sql in load_sql_definitions().items()
    if name.startswith("stream_")
}
STREAMED_TABLES = ("telemetry", "log_files", "failure_reports")


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a helper that appends telemetry rows and runs a job to completion on the same store."""

    def append_and_run(job, *rows: dict, inputs=()) -> None:
        append_table_file(tmp_path, "telemetry", list(rows))
        job(
            stream_table(spark, str(tmp_path), "telemetry"), *inputs, store
        ).awaitTermination()

    return append_and_run


@pytest.mark.parametrize("order", ["shuffled", "by_arrival"])
@pytest.mark.parametrize("name", SQL)
def test_stream_matches_batch_result_across_micro_batches_and_restarts(
    spark, store, tmp_path, monkeypatch, name, order
):
    tables = generate_edge_case_tables(seed=2)
    expected = run_sql(write_data_folder(tmp_path / "whole", tables), SQL[name])
    input_dir = tmp_path / "arriving"
    append_table_file(input_dir, "flight_register", tables["flight_register"])
    for source in STREAMED_TABLES:
        random.Random(order).shuffle(tables[source])
    if order == "by_arrival":
        tables["telemetry"].sort(key=lambda row: row["received_at"])
    monkeypatch.setattr(streams, "scratch_store", lambda *_: store)
    run_query = getattr(streams, name)
    original_create_text = HadoopFileSystem.create_text

    def fail_before_commit(*_):
        raise OSError("stopped")

    def fail_after_commit(*args):
        original_create_text(*args)
        raise OSError("stopped")

    faults = [fail_after_commit, fail_before_commit, fail_after_commit]
    for batch_index, fault in enumerate(faults):
        for source in STREAMED_TABLES:
            batch_size = len(tables[source]) // len(faults) + 1
            append_table_file(
                input_dir,
                source,
                tables[source][batch_index * batch_size :][:batch_size],
            )
        if order == "shuffled":
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(HadoopFileSystem, "create_text", fault)
                run_query(spark, str(input_dir))
        result_df = run_query(spark, str(input_dir))
    assert_same_rows(result_df, expected)


def test_upsert_does_not_overwrite_newer_record_with_older(feed, store):
    feed(
        ingest.upsert_telemetry,
        make_telemetry_row("S1", 0, link_q=None, received_at=at(9)),
    )
    feed(
        ingest.upsert_telemetry,
        make_telemetry_row("S1", 0, link_q=0.5, received_at=at(1)),
    )
    assert collect_sorted_rows(store.read("telemetry"), "link_q", "received_at") == [
        (None, at(9))
    ]


def test_late_arriving_earlier_failure_corrects_alert(feed, store):
    feed(
        failures.raise_failure_alerts,
        make_telemetry_row("S1", 50, "FAIL", fail_reason="overheat"),
    )
    assert collect_sorted_rows(store.read("alerts")) == [
        ("S1", at(50), 50, 50, "overheat", False)
    ]
    feed(
        failures.raise_failure_alerts,
        make_telemetry_row("S1", 40, "FAIL", fail_reason=None, received_at=at(99)),
    )
    assert collect_sorted_rows(store.read("alerts")) == [
        ("S1", at(50), 50, 40, "", True)
    ]


def test_late_arriving_warning_merges_two_bursts(feed, store):
    columns = ("start_s", "end_s", "warn_seconds", "warnings")
    feed(
        incidents.track_warning_bursts,
        make_telemetry_row("S1", 1010, "WARN_B"),
        make_telemetry_row("S1", 1030, "WARN_A"),
    )
    assert collect_sorted_rows(store.read("bursts"), *columns) == [
        (1010, 1010, 1, "WARN_B"),
        (1030, 1030, 1, "WARN_A"),
    ]
    feed(
        incidents.track_warning_bursts,
        make_telemetry_row("S1", 1020, "WARN_A"),
        make_telemetry_row("S1", 1030, "WARN_C"),
    )
    assert collect_sorted_rows(store.read("bursts"), *columns) == [
        (1010, 1030, 3, "WARN_A,WARN_B,WARN_C")
    ]


def test_signal_loss_is_opened_closed_and_retracted(feed, store):
    def collect_s1_silences():
        silences_df = store.read("silences").filter("session_id = 'S1'")
        return collect_sorted_rows(
            silences_df, "silent_from", "silent_until", "last_t_s"
        )

    feed(
        incidents.track_signal_loss,
        make_telemetry_row("S1", 0),
        make_telemetry_row("S2", 30),
    )
    assert collect_s1_silences() == []
    feed(incidents.track_signal_loss, make_telemetry_row("S2", 31))
    assert collect_s1_silences() == [(at(0), None, 0)]
    feed(incidents.track_signal_loss, make_telemetry_row("S1", 60))
    assert collect_s1_silences() == [(at(0), at(60), 0)]
    feed(incidents.track_signal_loss, make_telemetry_row("S1", 30))
    assert collect_s1_silences() == []


def test_rows_over_one_hour_late_are_routed_to_late_data_table(spark, feed, store):
    register_df = table(spark, "flight_register", [("S1", START_TIME)])
    rows = [
        make_telemetry_row("S1", 0, received_at=at(3600)),
        make_telemetry_row("S1", 1, received_at=at(3601.000001)),
    ]
    feed(health.track_fleet_health, *rows, inputs=[register_df])
    assert collect_sorted_rows(store.read("too_late"), "t_s") == [(1,)]
    assert collect_sorted_rows(
        store.read("health_windows"), "window_start", "rows_total"
    ) == [(at(-300), 1), (at(0), 1)]


def test_out_of_range_time_offset_does_not_fail_stream(spark, feed, store):
    register_df = table(spark, "flight_register", [("S1", START_TIME)])
    rows = [
        make_telemetry_row("S1", 0),
        make_telemetry_row("S1", 0) | {"t_s": 2**63 - 1},
    ]
    feed(health.track_fleet_health, *rows, inputs=[register_df])
    assert collect_sorted_rows(store.read("too_late"), "t_s") == [(2**63 - 1,)]


def test_rejects_restart_with_different_settings(feed):
    feed(incidents.track_warning_bursts, make_telemetry_row("S1", 0, "WARN_LINK"))
    with pytest.raises(StreamingQueryException, match="use a new store"):
        feed(
            partial(incidents.track_warning_bursts, max_gap_s=99),
            make_telemetry_row("S1", 50, "WARN_LINK"),
        )


def test_running_stream_picks_up_new_files(spark, store, tmp_path):
    append_table_file(tmp_path, "telemetry", [make_telemetry_row("S1", 5, "FAIL")])
    stream_df = stream_table(spark, str(tmp_path), "telemetry")
    query = failures.raise_failure_alerts(stream_df, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, "telemetry", [make_telemetry_row("S2", 7, "FAIL")])
        # Wait twice: the first call can return after a file listing that started just before
        # the new file was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read("alerts"), "session_id", "alert_t_s") == [
        ("S1", 5),
        ("S2", 7),
    ]


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "telemetry")
