"""Test event labels, sensor offsets and focus windows against hand-computed results."""

import pytest

from fleetgauge.operators import corrections, drilldown
from fleetgauge.operators.deliveries import TELEMETRY_KEY, find_duplicate_keys
from tests.support import (
    START_TIME,
    collect_sorted_rows,
    make_telemetry_row,
    table,
    telemetry,
)


def test_warning_precedence_is_temp_then_link_then_battery(spark):
    readings = [
        {},
        {"voltage_v": 13.0},
        {"voltage_v": 13.0, "link_q": 0.4},
        {"link_q": 0.4, "temp_c": 90.0},
    ]
    readings += [{"voltage_v": 13.2, "link_q": 0.45, "temp_c": float("nan")}]
    telemetry_df = telemetry(
        spark,
        [
            make_telemetry_row("S1", t, "FAIL", **overrides)
            for t, overrides in enumerate(readings)
        ],
    )
    events = [
        event
        for _, event in collect_sorted_rows(
            corrections.tag_events(telemetry_df), "t_s", "event"
        )
    ]
    assert events == ["OK", "WARN_BATTERY", "WARN_LINK", "WARN_TEMP", "OK"]


@pytest.mark.parametrize(
    "bounds, expected",
    [(None, [1, 0.5, 0, 0.25, 1]), ((-1, 0.9), [0.9, 0.5, -0.25, 0.25, 0.9])],
)
def test_overlapping_offsets_are_summed_then_clipped_once(spark, bounds, expected):
    telemetry_df = telemetry(
        spark, [make_telemetry_row("S1", t, link_q=1.0) for t in range(5)]
    )
    offsets_df = table(
        spark,
        "sensor_offsets",
        [(1, "S1", "link_q", 1, 3, -0.5), (2, "S1", "link_q", 2, 4, -0.75)],
    )
    corrected_df = corrections.apply_interval_offsets(
        telemetry_df, offsets_df, "link_q", bounds
    )
    assert [
        value for _, value in collect_sorted_rows(corrected_df, "t_s", "link_q")
    ] == expected


def test_expired_offsets_leave_no_floating_point_error(spark):
    intervals = [
        (0, 9, 0.0),
        (1, 4, 0.1),
        (2, 5, 0.2),
        (3, 4, 1e300),
        (6, 8, 1e-30),
        (7, 8, -0.3),
    ]
    offsets = [(n, "S1", "link_q", *interval) for n, interval in enumerate(intervals)]
    telemetry_df = telemetry(
        spark, [make_telemetry_row("S1", t, link_q=0.0) for t in range(9)]
    )
    corrected_df = corrections.apply_interval_offsets(
        telemetry_df, table(spark, "sensor_offsets", offsets), bounds=(-9, 9)
    )
    actual = [value for _, value in collect_sorted_rows(corrected_df, "t_s", "link_q")]
    assert actual == [0, 0.1, 0.1 + 0.2, 9, 0.2, 0, 1e-30, -0.3, 0]


def test_latch_failures_uses_earliest_report(spark):
    telemetry_df = telemetry(
        spark,
        [make_telemetry_row("S1", t, "WARN_LINK", fail_reason="old") for t in (1, 3)],
    )
    reports = [
        (3, "S1", 2, "b", START_TIME),
        (2, "S1", 2, "c", START_TIME),
        (1, "S1", 3, "a", START_TIME),
    ]
    latched_df = corrections.latch_failures(
        telemetry_df, table(spark, "failure_reports", reports)
    )
    assert collect_sorted_rows(latched_df, "t_s", "event", "fail_reason") == [
        (1, "WARN_LINK", ""),
        (3, "FAIL", "c"),
    ]


def test_focus_windows_are_clamped_to_session_bounds(spark):
    cases = {
        "a": (599, 300),
        "b": (599, 20),
        "c": (599, 590),
        "d": (599, None),
        "e": (99, None),
    }
    rows = [
        make_telemetry_row(session_id, t)
        for session_id, (last_t, _) in cases.items()
        for t in (0, last_t)
    ]
    rows += [
        make_telemetry_row(session_id, fail_t, "FAIL")
        for session_id, (_, fail_t) in cases.items()
        if fail_t
    ]
    windows = collect_sorted_rows(
        drilldown.focus_windows(telemetry(spark, rows)),
        "session_id",
        "win_start",
        "win_end",
    )
    assert windows == [
        ("a", 240, 360),
        ("b", 0, 80),
        ("c", 530, 599),
        ("d", 479, 599),
        ("e", 0, 99),
    ]
    with pytest.raises(ValueError, match="span"):
        drilldown.focus_windows(telemetry(spark, rows), span=-1)


def test_find_duplicate_keys_supports_any_key_columns(spark):
    telemetry_df = telemetry(
        spark,
        [
            make_telemetry_row("S1", 0),
            make_telemetry_row("S1", 0),
            make_telemetry_row("S1", 1),
            make_telemetry_row("S2", 0),
        ],
    )
    assert collect_sorted_rows(find_duplicate_keys(telemetry_df, TELEMETRY_KEY)) == [
        ("S1", 0, 2)
    ]
    assert collect_sorted_rows(find_duplicate_keys(telemetry_df, ["session_id"])) == [
        ("S1", 3)
    ]
