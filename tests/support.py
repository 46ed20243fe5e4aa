"""Helpers for building small test tables and comparing results."""

import io
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import SENSORS
from fleetgauge.schemas import INPUT_TABLE_SCHEMAS

START_TIME = datetime(2024, 5, 1)
CSV_HEADER = (
    "session_id,t_s,voltage_v,current_a,temp_c,cpu_load_pct,link_q,event,fail_reason"
)

_STDOUT_LOCK = threading.Lock()
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_telemetry_row(
    session_id: str, t_s: int, event: str | None = "OK", **overrides: object
) -> dict:
    """Build a telemetry row with healthy, on-time defaults, then apply ``overrides``."""
    return {
        "session_id": session_id,
        "t_s": t_s,
        "voltage_v": 16.0,
        "current_a": 18.0,
        "temp_c": 30.0,
        "cpu_load_pct": 55.0,
        "link_q": 0.9,
        "event": event,
        "fail_reason": "",
        "received_at": overrides.get("received_at") or at(t_s),
    } | overrides


def make_upload_row(path: str, text: str, landed_at: datetime = START_TIME) -> dict:
    folder, file_name = path.rsplit("/", 1)
    return dict(
        file_path=path,
        folder=folder,
        file_name=file_name,
        landed_at=landed_at,
        file_text=text,
    )


def make_arrow_table(table_name: str, rows: list[dict | tuple]) -> pa.Table:
    fields = [field.split() for field in INPUT_TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLE_SCHEMAS[table_name]
    )


def telemetry(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, "telemetry", rows)


def write_data_folder(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_table_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Append one Parquet file to a table stored as a directory."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), folder / "_uploading")
    (folder / "_uploading").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(sql).arrow())


def read_delivered_rows(data_dir: str, finite_only: bool = True) -> pd.DataFrame:
    """Read all telemetry into pandas and add each session's ``fail_t``; infinities become NaN by default."""
    pdf = pd.read_parquet(Path(data_dir, "telemetry.parquet"))
    if finite_only:
        pdf[list(SENSORS)] = pdf[list(SENSORS)].where(np.isfinite)
    return _with_fail_t(pdf)


def read_latest_rows(data_dir: str) -> pd.DataFrame:
    """Like ``read_delivered_rows``, but keep the latest row per (session_id, t_s), sorted by time."""
    sorted_pdf = read_delivered_rows(data_dir).sort_values(["t_s", "received_at"])
    return _with_fail_t(sorted_pdf.drop_duplicates(["session_id", "t_s"], keep="last"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order; doubles use a relative ``tolerance``."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                1e-12,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{name} differs on {len(mismatches)} rows, first "
            f"{actual.take(mismatches[:2]).to_pylist()} for {expected.take(mismatches[:2]).to_pylist()}"
        )


def get_physical_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _with_fail_t(pdf: pd.DataFrame) -> pd.DataFrame:
    fail_times = pdf.t_s.where(pdf.event == "FAIL")
    return pdf.assign(fail_t=fail_times.groupby(pdf.session_id).transform("min"))


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        data.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return data.sort_by([(field.name, "ascending") for field in fields_floats_last])
