"""Test queries against hand-computed results for five sessions. All corrupted data is synthetic."""

from datetime import datetime
from math import inf, nan

import pytest

from fleetgauge.queries.catalog import discover_queries
from tests.support import (
    CSV_HEADER,
    START_TIME,
    at,
    collect_sorted_rows,
    make_telemetry_row,
    make_upload_row,
    write_data_folder,
)

SECONDS_PER_DAY = 86_400
TABLES = {
    # Expected scores: S1 = 13.75 (HIGH); S2 = 40 and S10 = 76.25 (MEDIUM); S3 = S4 = 100 (LOW).
    "telemetry": [
        make_telemetry_row("S1", 0),
        make_telemetry_row("S1", 1, "WARN_LINK", link_q=0.4),
        *[make_telemetry_row("S1", 2, "WARN_TEMP", link_q=0.4, temp_c=90.0)] * 2,
        make_telemetry_row("S1", 3, "FAIL", fail_reason="overheat", temp_c=100.0),
        make_telemetry_row("S1", 4, "fail", voltage_v=nan, fail_reason=None),
        make_telemetry_row("S1", 5, "FAIL", fail_reason="link_drop"),
        make_telemetry_row("S1", 6, None, current_a=40.0),
        make_telemetry_row("S10", 2, voltage_v=13.0),
        make_telemetry_row("S10", 2, voltage_v=14.0, received_at=at(100)),
        make_telemetry_row("S10", 3, voltage_v=13.2, link_q=0.45, temp_c=85.0),
        make_telemetry_row("S10", 6, "WARN_BATTERY", voltage_v=12.0, temp_c=inf),
        make_telemetry_row("S2", 0, "FAIL", fail_reason=" "),
        make_telemetry_row("S3", 0),
        make_telemetry_row("S4", 0, cpu_load_pct=None),
    ],
    "window_requests": [
        (1, "S1", None, None),
        (2, "S1", 4, 900),
        (3, "S1", 3, 2),
        (4, "S9", 0, 5),
        (5, "S10", 2, 2),
    ],
    "cohort_filters": [
        ("all", None, None, None, False, None),
        ("none", [], None, None, False, None),
        ("middle", ["MEDIUM", "MEDIUM", None], 40.0, 76.25, False, []),
        ("hot", None, None, None, True, ["overheat"]),
    ],
    "flight_register": [
        ("S1", START_TIME),
        ("S10", datetime(2024, 7, 15)),
        ("S2", datetime(2024, 3, 1)),
        ("S3", None),
        ("S8", datetime(2024, 6, 1)),
    ],
    "sensor_offsets": [
        (1, "S1", "link_q", 1, 2, 0.25),
        (2, "S3", "temp_c", 0, 1, 100.0),
        (3, "S4", "link_q", 0, 0, -1.0),
        (4, "S4", "LINK_Q", 0, 5, -1.0),
        (5, "S4", "link_q", 0, 5, nan),
    ],
    "failure_reports": [
        *[(1, "S1", 5, "overheat", START_TIME)] * 2,
        (2, "S10", 6, None, START_TIME),
        (3, "S10", 6, "link_drop", START_TIME),
        (4, "S7", 1, "unknown", START_TIME),
        (5, "S3", None, "unknown", START_TIME),
    ],
    "log_files": [
        make_upload_row(
            "a/S1.csv",
            f"\ufeff{CSV_HEADER}\r\nS1,0,ERR,1,2,3,0.9,OK,\r\nS5,1.9,16\r\n",
            at(1),
        ),
        make_upload_row(
            "b/S1.csv",
            f"\n{CSV_HEADER}\nS1,0,15\n\n,1\nS1,x\nS1,2,,,,,,,,\n{CSV_HEADER}",
        ),
        make_upload_row("c/S1.csv", ""),
        make_upload_row("c/S2.csv", "t_s,session_id,note\n0,S2,hi"),
        make_upload_row("d/S1.csv", f"{CSV_HEADER}\nS1,0\nS1,0.5\n"),
        make_upload_row("e/S1.CSV", CSV_HEADER),
    ],
    "manifests": [
        (
            "a",
            """{"generated_at": "noon", "sessions": [{"session_id": "S1", "duration_s": 1},
            {"session_id": "S1"}, {"session_id": "S6", "duration_s": 9, "file": "S6.csv"}]}""",
        ),
        ("d", '{"sessions": [{"session_id": "S1", "duration_s": 5}]}'),
        ("e", '{"generated_at": null, "sessions": []}'),
        ("f", '{"generated_at": "cut short"'),
    ],
}


def make_case(
    query_name: str, columns: str, *expected_rows: tuple, where: str = "true"
):
    return pytest.param(
        query_name, where, columns.split(), expected_rows, id=query_name
    )


WINDOW_CASES = [
    make_case(
        "time_window",
        "request_id t_s win_start win_end",
        *((1, t, 0, 6) for t in (0, 1, 2, 2, 3, 4, 5, 6)),
        *((2, t, 4, 900) for t in (4, 5, 6)),
        *[(5, 2, 2, 2)] * 2,
    ),
    make_case(
        "event_timeline",
        "request_id t_s bucket fail_marker_t",
        *[(1, 2, "WARN", 3)] * 2,
        *((1, 3, "FAIL", 3), (1, 4, "OK", 3), (1, 5, "FAIL", 3), (1, 6, "OK", 3)),
        *((2, 4, "OK", None), (2, 5, "FAIL", None), (2, 6, "OK", None)),
        where="session_id = 'S1' AND t_s >= 2",
    ),
    make_case(
        "threshold_overlay",
        "sensor reading threshold fail_marker_t",
        ("link_q", 0.9, 0.45, 3),
        ("temp_c", 30, 85, 3),
        ("voltage_v", None, 13.2, 3),
        where="request_id = 1 AND t_s = 4",
    ),
    make_case(
        "window_event_counts",
        "request_id count_rank event row_count",
        *(
            (1, 1, "FAIL", 2),
            (1, 2, "WARN_TEMP", 2),
            (1, 3, "OK", 1),
            (1, 4, "WARN_LINK", 1),
        ),
        *((1, 5, "fail", 1), (1, 6, None, 1)),
        *((2, 1, "FAIL", 1), (2, 2, "fail", 1), (2, 3, None, 1), (5, 1, "OK", 2)),
    ),
    make_case(
        "chart_downsample",
        "request_id slot_start readings min_value mean_value max_value",
        (2, 4, 2, 16, 16, 16),
        (5, 2, 2, 13, 13.5, 14),
        where="sensor = 'voltage_v' AND request_id > 1",
    ),
    make_case(
        "worst_session_telemetry",
        "cohort_name row_no session_id t_s voltage_v fail_reason",
        ("all", 6, "S1", 4, None, ""),
        ("hot", 6, "S1", 4, None, ""),
        ("middle", 1, "S2", 0, 16, " "),
        where="t_s = 4 OR session_id <> 'S1'",
    ),
    make_case(
        "session_drilldown",
        "session_id t_s risk_class win_start win_end fail_marker_t bucket event_rows",
        ("S1", 5, "HIGH", 0, 6, 3, "FAIL", 2),
        ("S1", 6, "HIGH", 0, 6, 3, "OK", 1),
        ("S10", 6, "MEDIUM", 2, 6, None, "WARN", 1),
        where="t_s >= 5",
    ),
]
FLEET_CASES = [
    make_case(
        "filter_options",
        "facet choice choice_no min_score max_score",
        ("fail_reason", "overheat", 1, 13.75, 100),
        ("risk_class", "HIGH", 1, 13.75, 100),
        ("risk_class", "LOW", 2, 13.75, 100),
        ("risk_class", "MEDIUM", 3, 13.75, 100),
    ),
    make_case("score_bounds", "min_score max_score", (13.75, 100)),
    make_case(
        "risk_distribution",
        "cohort_name size_rank risk_class sessions",
        *(("all", 1, "LOW", 2), ("all", 2, "MEDIUM", 2), ("all", 3, "HIGH", 1)),
        *(("hot", 1, "HIGH", 1), ("middle", 1, "MEDIUM", 2)),
    ),
    make_case(
        "cohort_sessions",
        "cohort_name worst_rank session_id",
        *(
            ("all", rank, session_id)
            for rank, session_id in enumerate(["S1", "S2", "S10", "S3", "S4"], 1)
        ),
        *(("hot", 1, "S1"), ("middle", 1, "S2"), ("middle", 2, "S10")),
    ),
    make_case(
        "worst_sessions",
        "*",
        ("hot", 1, "S1", "HIGH", 13.75, 1, "overheat", 3, 0.375, 0, 0.375, 0.375),
        ("middle", 1, "S2", "MEDIUM", 40, 1, " ", 0, 0, 0, 0, 0),
        ("middle", 2, "S10", "MEDIUM", 76.25, 0, "", None, 0.25, 0.5, 0, 0.25),
        where="cohort_name <> 'all'",
    ),
    make_case(
        "adhoc_filter_report",
        "*",
        (1, "sessions", 2, "2"),
        (2, "failures", 1, "1"),
        (3, "failure_rate", 0.5, "50.00%"),
        (4, "mttf_s", 0, "0.0 s"),
        (5, "worst_score", 40, "40.00"),
    ),
    make_case(
        "registered_session_metrics",
        "session_id rows_total warning_density battery_sag_pct time_to_first_fail_s",
        ("S1", 8, 0.375, 0, 3),
        ("S10", 4, 0.25, 0.5, None),
        *(("S2", 1, 0, 0, 0), ("S3", 1, 0, 0, None), ("S8", 0, 0, 0, None)),
    ),
    make_case(
        "monthly_reliability_trend",
        "*",
        ("2024-03", 1, 1, 0, 1, 0, 40, 1),
        ("2024-05", 1, 1, 1, 1, 3, 13.75, 1),
        ("2024-07", 1, 0, 0, 0, None, 76.25, 0.5),
        ("unknown", 2, 0, 0, 0, None, 100, None),
    ),
    make_case(
        "penalty_breakdown",
        "risk_class sessions_hit total_points mean_points share",
        ("ALL", 2, 25, 5, 25 / 170),
        ("HIGH", 1, 15, 15, 15 / 86.25),
        ("LOW", 0, 0, 0, None),
        ("MEDIUM", 1, 10, 5, 10 / 83.75),
        where="factor = 'warning'",
    ),
    make_case(
        "threshold_sweep",
        "*",
        ("link_q", 14, 0.4, 0, 2, 0, 3, None, 0),
        ("link_q", 16, 0.45, 1, 1, 0, 3, 1, 0.5),
        ("link_q", 17, 0.475, 1, 1, 1, 2, 0.5, 0.5),
        *(("temp_c", step, 65 + 2 * step, 0, 2, 1, 2, 0, 0) for step in (14, 16, 17)),
        where="sensor <> 'voltage_v' AND step IN (14, 16, 17)",
    ),
    make_case(
        "sensor_correlation_matrix",
        "sensor_a pairs correlation",
        *(("cpu_load_pct", 4, None), ("current_a", 4, None)),
        *(("link_q", 4, -1), ("temp_c", 3, None)),
        where="bucket = 'WARN' AND sensor_b = 'voltage_v'",
    ),
]
CORRECTION_CASES = [
    make_case(
        "stream_failure_context",
        "*",
        (1, "S1", 5, 7, 2, 3, 16, 0.4, 100),
        *((report_id, "S10", 6, 3, 1, None, 12, 0.45, inf) for report_id in (2, 3)),
        (4, "S7", 1, 0, 0, None, None, None, None),
    ),
    make_case(
        "clamp_readings",
        "session_id t_s voltage_v current_a temp_c clamped",
        ("S1", 4, None, 18, 30, 0),
        ("S1", 6, 16, 35, 30, 1),
        ("S10", 6, 12, 18, 110, 1),
        where="clamped > 0 OR t_s = 4",
    ),
    make_case(
        "relabel_telemetry",
        "session_id t_s temp_c event fail_reason",
        *[("S1", 2, 90, "WARN_TEMP", "")] * 2,
        ("S1", 3, 100, "WARN_TEMP", ""),
        *(("S1", t, 30, "FAIL", "overheat") for t in (5, 6)),
        ("S10", 2, 30, "WARN_BATTERY", ""),
        ("S10", 6, 110, "FAIL", ""),
        ("S3", 0, 110, "WARN_TEMP", ""),
        where="event <> 'OK'",
    ),
    make_case(
        "correction_score_impact",
        "*",
        ("S1", 1, 1, 13.75, 15.625, "HIGH", "HIGH"),
        ("S10", 0, 1, 76.25, 16.25, "MEDIUM", "MEDIUM"),
        ("S2", 1, 0, 40, 100, "MEDIUM", "LOW"),
        ("S3", 0, 0, 100, 45, "LOW", "MEDIUM"),
        ("S4", 0, 0, 100, 100, "LOW", "LOW"),
    ),
    make_case(
        "failure_report_reconciliation",
        "*",
        ("S1", 3, "overheat", 5, "overheat", 2, "same_reason"),
        ("S10", None, None, 6, "", None, "not_logged"),
        ("S2", 0, " ", None, None, None, "unreported"),
        ("S7", None, None, 1, "unknown", None, "no_telemetry"),
    ),
]
QUALITY_CASES = [
    make_case(
        "session_data_quality",
        "*",
        ("S1", 8, 7, 1, 1, 1, 0, 2, 2),
        ("S10", 4, 3, 0.6, 0, 1, 0, 0, 0),
        *((session_id, 1, 1, 1, 0, 0, 0, 0, 0) for session_id in ("S2", "S3")),
        ("S4", 1, 1, 1, 1, 0, 1, 0, 0),
    ),
    make_case(
        "telemetry_gaps", "*", ("S10", 0, 1, 2, None, 0.9), ("S10", 4, 5, 2, 0.45, 0.9)
    ),
    make_case(
        "label_audit",
        "*",
        ("", "OK", 1, 1, 1),
        *(("FAIL", "OK", 2, 2, 2 / 3), ("FAIL", "WARN_TEMP", 1, 1, 1 / 3)),
        *(("OK", "OK", 5, 4, 5 / 6), ("OK", "WARN_BATTERY", 1, 1, 1 / 6)),
        ("WARN_BATTERY", "WARN_TEMP", 1, 1, 1),
        ("WARN_LINK", "WARN_LINK", 1, 1, 1),
        ("WARN_TEMP", "WARN_TEMP", 2, 1, 1),
        ("fail", "OK", 1, 1, 1),
    ),
    make_case(
        "late_arrival_report",
        "*",
        ("S1", 8, 0, 0, 0, 0),
        ("S10", 4, 1, 0, -75 * SECONDS_PER_DAY, 98 - 75 * SECONDS_PER_DAY),
        ("S2", 1, 0, 1, 61 * SECONDS_PER_DAY, 61 * SECONDS_PER_DAY),
        *((session_id, 1, 0, None, None, None) for session_id in ("S3", "S4")),
    ),
    make_case(
        "start_clock_audit",
        "session_id lag_s status",
        *(
            ("S1", 0, "ok"),
            ("S10", -75 * SECONDS_PER_DAY, "ahead"),
            ("S2", 61 * SECONDS_PER_DAY, "behind"),
        ),
        *(("S3", None, "unknown"), ("S4", None, "unknown")),
    ),
]
SERIES_CASES = [
    make_case(
        "fill_short_gaps",
        "*",
        ("S1", "voltage_v", 4, 16, True),
        ("S10", "voltage_v", 4, 12.8, False),
        ("S10", "voltage_v", 5, 12.4, False),
        where="sensor IN ('voltage_v', 'temp_c')",
    ),
    make_case(
        "sensor_spikes",
        "*",
        ("S1", "current_a", 6, 40, 18),
        ("S1", "temp_c", 2, 90, 30),
        ("S1", "temp_c", 3, 100, 30),
    ),
    make_case(
        "breach_episodes",
        "*",
        ("S1", "link_drop", 1, 2, 2, 0.4, False),
        ("S1", "overheat", 2, 3, 2, 100, True),
        ("S10", "battery_sag", 6, 6, 1, 12, False),
        ("S10", "overheat", 6, 6, 1, inf, False),
    ),
    make_case(
        "failure_episodes",
        "*",
        ("S1", 3, 5, 2, "overheat", "link_drop", 1),
        ("S2", 0, 0, 1, " ", " ", 0),
    ),
    make_case(
        "event_transitions",
        "*",
        ("FAIL", "OK", 2, 1, 1),
        *(("OK", state, 1, 1, 1 / 3) for state in ("FAIL", "OK", "WARN_LINK")),
        ("WARN_LINK", "WARN_TEMP", 1, 1, 1),
        ("WARN_TEMP", "FAIL", 1, 1, 1),
    ),
    make_case(
        "fleet_sensor_envelope",
        "*",
        ("voltage_v", 0, 9, 4, 12.48, 16, 16),
        where="sensor = 'voltage_v'",
    ),
]
FAILURE_CASES = [
    make_case(
        "warning_lead_time",
        "*",
        ("S1", 3, "overheat", 2, 2, 1, "WARN_TEMP"),
        ("S2", 0, " ", 0, None, None, None),
    ),
    make_case(
        "warning_precision",
        "*",
        ("WARN_BATTERY", 0, 0, 1, 0),
        ("WARN_LINK", 1, 0, 0, 1),
        ("WARN_TEMP", 1, 0, 0, 1),
    ),
    make_case(
        "failure_signature",
        "fail_reason offset_s sessions mean_value",
        (" ", 0, 1, 16),
        *(("overheat", offset, 1, 16) for offset in (-3, -2, -1, 0, 2, 3)),
        where="sensor = 'voltage_v'",
    ),
    make_case(
        "degradation_slopes",
        "session_id readings mean_value slope_per_min",
        ("S1", 3, 50, 1_800),
        ("S10", 2, 57.5, 3_300),
        where="sensor = 'temp_c'",
    ),
    make_case("survival_curve", "*", (0, 5, 1, 0.8, 0.2), (3, 2, 1, 0.4, 0.7)),
]


@pytest.fixture(scope="module")
def five_sessions(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("five"), TABLES)


@pytest.mark.parametrize(
    "query, where, columns, expected",
    [
        *WINDOW_CASES,
        *FLEET_CASES,
        *CORRECTION_CASES,
        *QUALITY_CASES,
        *SERIES_CASES,
        *FAILURE_CASES,
    ],
)
def test_query_returns_expected_rows(
    spark, five_sessions, query, where, columns, expected
):
    actual = collect_sorted_rows(
        discover_queries()[query](spark, five_sessions).filter(where), *columns
    )
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in expected
    ]
