"""Test multi-file exports: distributed writes, file listing and lossless round trips."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from fleetgauge.plans import exports
from fleetgauge.runtime import get_shuffle_partitions, create_small_dataframe
from fleetgauge.sources import csv_files, mounted_csvs
from fleetgauge.sources.csv_files import read_series_csvs, write_series_csvs
from fleetgauge.sources.tables import DataFolder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    make_telemetry_row,
    spark_settings,
    write_data_folder,
)

SERIES_SCHEMA = "note string, t_s bigint, reading double, name string"
SESSION_IDS = [f"S{number:03d}" for number in range(300)]

# Synthetic strings that exercise escaping in CSV fields and partition directory names.
TEXTS = ["plain", None, " a ", "#1", "a,b", '"', "x\ny\n", "\r\n"]
TEXTS += ["é\U0001f681", "﻿a", "NaN", "a/b=%41"]
READINGS = [0.1, None, -0.0, 16.0, 1e22, 5e-324, math.inf, -math.inf, 1 / 3]


@pytest.fixture
def fleet(spark, tmp_path) -> DataFolder:
    rows = [
        make_telemetry_row(session_id, t, "FAIL" if t else "OK")
        for session_id in SESSION_IDS
        for t in (0, 2, 1)
    ]
    requests = [
        (request_id, session_id, None, 1)
        for request_id, session_id in enumerate(SESSION_IDS)
    ]
    tables = {"telemetry": rows, "window_requests": requests}
    return DataFolder(spark, write_data_folder(tmp_path / "data", tables))


@pytest.fixture
def awkward_series(spark):
    rows = [
        (note, t_s, READINGS[t_s % len(READINGS)], name)
        for name in TEXTS
        for t_s, note in enumerate(TEXTS)
    ]
    return create_small_dataframe(spark, rows, SERIES_SCHEMA)


def read_csv_bytes(folder: Path) -> dict[str, bytes]:
    return {path.parent.name: path.read_bytes() for path in folder.glob("*/*.csv")}


def test_publish_avoids_driver_side_file_moves_and_listing(fleet, store, monkeypatch):
    for func_name in ("write_csv", "read_csv"):
        monkeypatch.setattr(
            csv_files, func_name, lambda *_: pytest.fail("went through the CSV source")
        )
    entries_df = exports.publish_raw_folder(fleet, store, "noon")
    assert collect_sorted_rows(entries_df) == [
        (session_id, 3, f"logs/log={session_id}.csv", "noon", 3)
        for session_id in SESSION_IDS
    ]
    assert len(list(Path(store.location("raw_folder")).glob("logs/*/*"))) == len(
        SESSION_IDS
    )


def test_focus_export_read_avoids_file_listing_and_limits_partitions(
    spark, fleet, store
):
    exported_df = exports.export_focus_windows(fleet, store)
    assert (
        exported_df.inputFiles() == []
        and exported_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)
    )
    assert collect_sorted_rows(exported_df, "session_id", "export_name", "t_s") == [
        (session_id, f"{session_id}_telemetry_window_0_2", t)
        for session_id in SESSION_IDS
        for t in (1, 2)
    ]


def test_window_export_read_avoids_file_listing_and_limits_partitions(
    spark, fleet, store
):
    exported_df = exports.export_windows(fleet, fleet.read("window_requests"), store)
    assert (
        exported_df.inputFiles() == []
        and exported_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)
    )
    assert collect_sorted_rows(exported_df, "request_id", "export_name", "t_s") == [
        (request_id, f"{session_id}_telemetry_window_0_1", 1)
        for request_id, session_id in enumerate(SESSION_IDS)
    ]


@pytest.mark.parametrize("batch_bytes", [1, 100, 2**20])
def test_series_round_trip_for_any_batch_size(
    spark, awkward_series, tmp_path, monkeypatch, batch_bytes
):
    monkeypatch.setattr(mounted_csvs, "_BATCH_BYTES", batch_bytes)
    path = f"file://{tmp_path}/out [1] %20"
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        files_df = write_series_csvs(awkward_series, path, ["name"])
        actual_df = read_series_csvs(spark, path, SERIES_SCHEMA, files_df)
        assert collect_sorted_rows(actual_df.drop("folder")) == collect_sorted_rows(
            awkward_series
        )
    assert files_df.count() == len(TEXTS)
    assert_same_rows(actual_df, read_series_csvs(spark, path, SERIES_SCHEMA), 0)


def test_long_text_with_nul_characters_round_trips(spark, tmp_path):
    input_df = spark.range(30_000).selectExpr(
        "concat(repeat('a', 30 + int(id % 8)), char(0)) note",
        "id t_s",
        "0.5d reading",
        "'S1' name",
    )
    files_df = write_series_csvs(input_df, str(tmp_path / "out"), ["name"])
    actual_df = read_series_csvs(spark, str(tmp_path / "out"), SERIES_SCHEMA, files_df)
    assert_same_rows(actual_df.drop("folder"), input_df, 0)


def test_local_and_hadoop_file_systems_produce_identical_files(
    spark, awkward_series, tmp_path
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.exports.link./out", tmp_path.as_uri())
    for path in (str(tmp_path / "near"), "viewfs://exports/out/far"):
        files_df = write_series_csvs(awkward_series, path, ["name"])
        actual_df = read_series_csvs(spark, path, SERIES_SCHEMA, files_df)
        assert collect_sorted_rows(actual_df.drop("folder")) == collect_sorted_rows(
            awkward_series
        )
    assert read_csv_bytes(tmp_path / "near") == read_csv_bytes(tmp_path / "far")


def test_task_retry_does_not_duplicate_files(awkward_series, tmp_path, monkeypatch):
    original_materialize = mounted_csvs.materialize
    monkeypatch.setattr(
        mounted_csvs,
        "materialize",
        lambda files_df: files_df.collect() and original_materialize(files_df),
    )
    write_series_csvs(awkward_series, str(tmp_path / "out"), ["name"])
    assert len(list(tmp_path.glob("out/*/*"))) == len(TEXTS)
    with pytest.raises(FileExistsError):
        write_series_csvs(awkward_series, str(tmp_path / "out"), ["name"])


# Both corrupted files are synthetic.
@pytest.mark.parametrize(
    "text", ["t_s,note,reading\n1,2,3\n", "note,t_s,reading\na,soon,3\n"]
)
def test_reading_corrupted_export_raises(spark, tmp_path, text):
    path = str(tmp_path / "out")
    files_df = write_series_csvs(
        create_small_dataframe(spark, [("a", 1, 3.0, "S1")], SERIES_SCHEMA),
        path,
        ["name"],
    )
    Path(files_df.first().path).write_text(text)
    with pytest.raises(PythonException, match="with the header|invalid value 'soon'"):
        read_series_csvs(spark, path, SERIES_SCHEMA, files_df).collect()
