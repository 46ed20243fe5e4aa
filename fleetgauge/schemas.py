"""Explicit schemas for the input tables and CSV exports, so readers avoid schema inference."""

from fleetgauge.config import SENSORS

LOG_COLUMNS = ("session_id", "t_s", *SENSORS, "event", "fail_reason")

# Per-session row fractions used as inputs to the reliability score.
RATIO_COLUMNS = ("warning_density", "battery_sag_pct", "link_drop_pct", "overheat_pct")

SESSION_LOG_SCHEMA = """
    session_id string, t_s bigint, voltage_v double, current_a double, temp_c double,
    cpu_load_pct double, link_q double, event string, fail_reason string"""

SESSIONS_SCHEMA = """
    session_id string, duration_s bigint, had_fail bigint, fail_reason string,
    first_fail_t_s bigint, generated_at string"""

METRICS_SCHEMA = f"""{SESSIONS_SCHEMA},
    rows_total bigint, warning_density double, battery_sag_pct double, link_drop_pct double,
    overheat_pct double, time_to_first_fail_s bigint, reliability_score double,
    risk_class string, risk_threshold_high double, risk_threshold_medium double"""

WINDOW_EXPORT_SCHEMA = """
    t_s bigint, event string, voltage_v double, temp_c double, link_q double,
    cpu_load_pct double, current_a double, fail_reason string"""

INPUT_TABLE_SCHEMAS = {
    "telemetry": f"{SESSION_LOG_SCHEMA}, received_at timestamp_ntz",
    "log_files": """
        file_path string, folder string, file_name string, landed_at timestamp_ntz,
        file_text string""",
    "manifests": "folder string, json_text string",
    "flight_register": "session_id string, started_at timestamp_ntz",
    "failure_reports": """
        report_id bigint, session_id string, fail_t bigint, reason string,
        reported_at timestamp_ntz""",
    "sensor_offsets": """
        offset_id bigint, session_id string, sensor string, start_s bigint, end_s bigint,
        delta double""",
    "window_requests": """
        request_id bigint, session_id string, win_start bigint, win_end bigint,
        important_only boolean""",
    "cohort_filters": """
        cohort_name string, risk_classes array<string>, min_score double, max_score double,
        failed_only boolean, fail_reasons array<string>""",
    "score_profiles": """
        profile_name string, battery_limit double, link_limit double, temp_limit double,
        w_fail double, w_warn double, w_battery double, w_link double, w_temp double,
        high_pct double, medium_pct double""",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [field.split()[0] for field in schema.split(",")]
