"""Test that queries handle ``t_s`` at the bigint limits, which a corrupted clock can produce."""

import pytest

from fleetgauge.queries.catalog import discover_queries
from tests.support import (
    CSV_HEADER,
    START_TIME,
    collect_sorted_rows,
    make_telemetry_row,
    make_upload_row,
    write_data_folder,
)

FIRST, LAST = -(2**63), 2**63 - 1
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if not query.__module__.endswith(("steps", "dashboard"))
}


@pytest.fixture(scope="module")
def extreme_data(tmp_path_factory):
    fail_times = {"S1": None, "S2": FIRST, "S3": 1, "S4": LAST}
    rows = [
        make_telemetry_row(
            session_id,
            t,
            "FAIL" if t == fail_t else "WARN_LINK",
            link_q=0.3,
            received_at=START_TIME,
        )
        for session_id, fail_t in fail_times.items()
        for t in (FIRST, 0, 1, LAST)
    ]
    rows += [
        make_telemetry_row("S5", FIRST, received_at=START_TIME),
        make_telemetry_row("S6", LAST, received_at=START_TIME),
    ]
    tables = {
        "telemetry": rows,
        "flight_register": [(session_id, START_TIME) for session_id in fail_times],
        "window_requests": [
            (1, "S1", None, None),
            (2, "S2", FIRST, LAST),
            (3, "S3", LAST, LAST),
        ],
        "sensor_offsets": [(1, "S1", "link_q", FIRST, LAST, 0.25)],
        "failure_reports": [
            (1, "S2", LAST, "", START_TIME),
            (2, "S4", FIRST, "", START_TIME),
        ],
        "log_files": [
            make_upload_row("a/S1.csv", f"{CSV_HEADER}\nS1,{FIRST}\nS1,{LAST}")
        ],
        "cohort_filters": [("all", None, None, None, False)],
    }
    return write_data_folder(tmp_path_factory.mktemp("extreme"), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_completes(spark, extreme_data, name):
    QUERIES[name](spark, extreme_data).collect()


def test_focus_windows_do_not_overflow_at_bigint_limits(spark, extreme_data):
    windows_df = QUERIES["focus_windows"](spark, extreme_data).filter(
        "session_id > 'S3'"
    )
    assert collect_sorted_rows(windows_df, "session_id", "win_start", "win_end") == [
        ("S4", LAST - 60, LAST),
        ("S5", FIRST, FIRST),
        ("S6", LAST, LAST),
    ]
