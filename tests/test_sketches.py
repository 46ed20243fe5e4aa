"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd

from fleetgauge.config import SENSORS
from fleetgauge.operators import sketches
from fleetgauge.queries import estimates
from fleetgauge.queries.catalog import load_sql_definitions
from tests.support import read_delivered_rows, run_sql


def assert_rank_within(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_sensor_quantiles_within_rank_error(spark, data_dir):
    telemetry = read_delivered_rows(data_dir).fillna({"event": ""})
    telemetry["bucket"] = np.select(
        [telemetry.event == "FAIL", telemetry.event.str.startswith("WARN")],
        ["FAIL", "WARN"],
        "OK",
    )
    readings_by_group = dict(
        list(
            telemetry.melt("bucket", SENSORS, "sensor")
            .dropna()
            .groupby(["bucket", "sensor"])
            .value
        )
    )
    actual = (
        estimates.approx_sensor_quantiles(spark, data_dir).toPandas().sort_values("pct")
    )
    assert len(actual) == 7 * len(readings_by_group)
    for key, group in actual.groupby(["bucket", "sensor"]):
        assert (
            list(group.pct) == [1, 5, 25, 50, 75, 95, 99]
            and group.estimate.is_monotonic_increasing
        )
        for row in group.itertuples():
            assert row.readings == len(readings_by_group[key])
            assert_rank_within(
                row.estimate, readings_by_group[key], row.pct / 100, 0.001
            )


def test_sensor_quantiles_within_rank_error_across_many_partitions(spark):
    num_rows = 2_000_000
    strides = dict(zip(SENSORS, (1, 3, 7, 7919, 999_983)))
    sensor_exprs = (
        f"double(id * {stride} % {num_rows}) AS {name}"
        for name, stride in strides.items()
    )
    telemetry_df = spark.range(num_rows, numPartitions=200).selectExpr(
        "'OK' AS event", *sensor_exprs
    )
    for row in sketches.approx_sensor_quantiles(telemetry_df).collect():
        assert abs(row.estimate / num_rows - row.pct / 100) <= 0.001


def test_risk_thresholds_within_rank_error(spark, data_dir):
    sessions = run_sql(data_dir, load_sql_definitions()["metrics_export"]).to_pandas()
    scores = sessions.set_index("session_id").reliability_score
    quarters = (
        read_delivered_rows(data_dir)
        .groupby("session_id")
        .received_at.min()
        .dt.to_period("Q")
    )
    scores_by_period = dict(list(scores.groupby(quarters.dt.strftime("%Y-Q%q")))) | {
        "ALL": scores
    }
    actual = estimates.approx_risk_thresholds(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (period, boundary)
        for period in scores_by_period
        for boundary in ("HIGH", "MEDIUM")
    )
    for row in actual:
        assert row.sessions == len(scores_by_period[row.period])
        assert_rank_within(
            row.estimate,
            scores_by_period[row.period],
            {"HIGH": 0.2, "MEDIUM": 0.5}[row.boundary],
            0.005,
        )


def test_affected_sessions_within_relative_error(spark, data_dir):
    events = (
        read_delivered_rows(data_dir)
        .dropna(subset="event")
        .query("event == 'FAIL' or event.str.startswith('WARN')")
    )
    events = events.assign(month=events.received_at.dt.strftime("%Y-%m"))
    events = pd.concat([events, events.assign(month="ALL")])
    events = pd.concat([events, events.assign(event="ALL")])
    expected = events.groupby(["month", "event"]).session_id.agg(["size", "nunique"])
    actual = estimates.approx_affected_sessions(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected.index)
    for month, event, row_count, estimate in actual:
        expected_row_count, distinct_count = expected.loc[month, event]
        assert (
            row_count == expected_row_count
            and estimate >= 1
            and abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
        )


def test_affected_sessions_within_relative_error_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "concat('S', id % 300000) AS session_id",
        "'FAIL' AS event",
        "TIMESTAMP_NTZ '2024-01-01' AS received_at",
    )
    for row in sketches.approx_affected_sessions(events_df).collect():
        assert abs(row.sessions_estimate / 300_000 - 1) <= 0.05
