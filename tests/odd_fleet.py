"""Generate a small fleet dataset covering the edge cases that the input schemas allow.

All data, including the corrupted logs and manifests, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta

from fleetgauge.config import KNOWN_REASONS, SENSORS, VALID_RANGES
from tests.support import CSV_HEADER, make_telemetry_row, make_upload_row

# IDs that need escaping in paths or CSV fields, or that expose sorts not based on code points.
SESSION_IDS = [
    "S9",
    "S10",
    "S1000",
    "S999",
    "s9",
    "S 1",
    "S,2",
    'S"3',
    "S/4",
    "S%35",
    "S=6+",
    "#7",
    "007",
]
SESSION_IDS += [
    "S_telemetry_window_1_2",
    "Sé",
    "S\uff21",
    "S\U0001f681",
    " S8 ",
    "S[*]",
    "null",
]

EVENTS = [
    "WARN_LINK",
    "WARN_TEMP",
    "WARN_BATTERY",
    "WARN_GPS",
    "WARN",
    "WARN,A",
    "warn",
    "FAILSAFE",
]
EVENTS += ["fail", "OK ", "", None, "PRÜFUNG"]

REASONS = [
    *KNOWN_REASONS,
    None,
    "",
    " ",
    "\t\u00a0\u2003",
    " link_drop",
    "Overheat",
    "fêlée ⚠",
]
REASONS += ['esc, "arm 3" \\ stalled\\', "two\nlines", "cr\r\nlf\r", '"']

EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -40.0,
    150.0,
    13.2,
    0.45,
    85.0,
]
EXTREME_T_S = 2**62


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    start_times = {
        session_id: datetime(2024, 11, 3, 0, 50)
        + timedelta(days=rng.choice([0, 0, 58, 59, 126, 200]))
        for session_id in [*SESSION_IDS, "S007"]
    }
    telemetry = [
        row
        for session_id, start in start_times.items()
        for row in _generate_flight(rng, session_id, start)
    ]
    rng.shuffle(telemetry)
    telemetry_keys = [(row["session_id"], row["t_s"]) for row in telemetry] + [
        ("absent", 5)
    ] * 200
    files, manifests = _generate_uploads(rng, telemetry_keys)
    return {
        "telemetry": telemetry,
        "log_files": files,
        "manifests": manifests,
        "flight_register": [
            (session_id, rng.choice([start, start, start - timedelta(hours=1), None]))
            for session_id, start in [
                *list(start_times.items())[2:],
                ("cancelled", datetime(2024, 1, 1)),
            ]
        ],
        "failure_reports": _generate_failure_reports(rng, telemetry_keys),
        "sensor_offsets": [
            _generate_sensor_offset(rng, n, *rng.choice(telemetry_keys))
            for n in range(150)
        ],
        "window_requests": [
            _generate_window_request(rng, n, *rng.choice(telemetry_keys))
            for n in range(40)
        ],
        "cohort_filters": [
            ("all", None, None, None, False, None),
            ("none", [], None, None, False, []),
            ("only_null", [None], None, None, False, None),
            ("repeats", ["LOW", "LOW", None, "high", "MEDIUM"], None, 99.5, False, []),
            ("failed", None, 0.0, 100.0, True, None),
            ("reversed", None, 60.0, 10.0, False, None),
            (
                "reasons",
                None,
                None,
                None,
                False,
                ["", " ", None, "overheat", "overheat"],
            ),
            ("spotless", None, 100.0, 100.0, False, None),
        ],
        "score_profiles": [
            ("standard", 13.2, 0.45, 85.0, 60.0, 40.0, 20.0, 15.0, 15.0, 0.2, 0.3),
            ("bonus", 15.0, 0.7, 50.0, -30.0, 500.0, 0.0, 5.0, 5.0, 0.5, 0.1),
            ("halves", 13.2, 0.45, 85.0, 60.0, 40.0, 20.0, 15.0, 15.0, 0.5, 0.5),
            (
                "not_a_number",
                math.nan,
                0.45,
                85.0,
                60.0,
                40.0,
                20.0,
                15.0,
                15.0,
                0.2,
                0.3,
            ),
            ("endless", 13.2, 0.45, 85.0, math.inf, 40.0, 20.0, 15.0, 15.0, 0.2, 0.3),
        ],
    }


def _generate_flight(
    rng: random.Random, session_id: str, start: datetime
) -> list[dict]:
    """Generate one session's telemetry in ranges that cross the 1024-second block boundaries."""
    if session_id in SESSION_IDS[:4]:
        return [
            make_telemetry_row(session_id, t, received_at=start + timedelta(seconds=t))
            for t in range(3)
        ]
    boundaries = (
        [0, 1024, 2048, 3072, 70 * 1024, 2**26]
        if session_id == "S007"
        else [rng.choice([0, 1024])]
    )
    times = [
        t
        for boundary in boundaries
        for t in range(boundary - rng.randint(0, 90), boundary + rng.randint(1, 90))
        if rng.random() < 0.93 and t // 13 % 11 != 5
    ]
    if session_id == "S007":
        times = sorted({*times, *range(1000, 2100)})
    fail_t = rng.choice([None, times[0], rng.choice(times), rng.choice(times)])
    null_sensor = rng.choice([None] * 10 + list(SENSORS))
    reason = rng.choice(REASONS)
    rows, baselines = [], {}
    for t in times:
        if not baselines or rng.random() < 0.04:
            baselines = {
                sensor: rng.uniform(*limits) for sensor, limits in VALID_RANGES.items()
            }
            label = rng.choice(["OK"] * 9 + EVENTS)
        for delay in {
            rng.random(),
            *rng.sample([30, 61, 3600, 9e6], rng.choice([0] * 9 + [1, 2])),
        }:
            readings = {
                sensor: (
                    rng.choice(EDGE_CASE_VALUES)
                    if rng.random() < 0.06
                    else round(baseline + rng.gauss(0, 0.03), 2)
                )
                for sensor, baseline in baselines.items()
            }
            if session_id == "S007" and 1020 <= t < 2060:
                readings["voltage_v"], label = 12.5, "WARN_BATTERY"
            failed = fail_t is not None and t >= fail_t and rng.random() < 0.7
            rows += rng.choice([1] * 20 + [2, 30]) * [
                make_telemetry_row(
                    session_id,
                    t,
                    (
                        "FAIL"
                        if failed
                        else label if rng.random() < 0.95 else rng.choice(EVENTS)
                    ),
                    fail_reason=rng.choice(
                        [reason, reason, rng.choice(REASONS)] if failed else ["", None]
                    ),
                    received_at=start + timedelta(seconds=t + delay),
                    **readings | ({null_sensor: None} if null_sensor else {}),
                )
            ]
    return rows


def _generate_failure_reports(
    rng: random.Random, telemetry_keys: list[tuple]
) -> list[tuple]:
    reports = []
    for report_id, (session_id, t) in enumerate(rng.sample(telemetry_keys, 16) * 2):
        fail_t = rng.choice([t, t, t + 70, None, EXTREME_T_S])
        reports += rng.choice([1, 1, 3]) * [
            (report_id, session_id, fail_t, rng.choice(REASONS), datetime(2025, 1, 1))
        ]
    sentinel_reports = [(98, "never", 2**63 - 1), (99, "always", -(2**63))]
    return reports + [
        (*report, "unknown", datetime(2025, 1, 1)) for report in sentinel_reports
    ]


def _generate_sensor_offset(
    rng: random.Random, offset_id: int, session_id: str, t: int
) -> tuple:
    start = rng.choice([t] * 12 + [None, -(2**63)])
    end = rng.choice(
        [t + rng.randint(1, 150)] * 12 + [t, t - 5, t + 100_000, None, 2**63 - 1]
    )
    delta = rng.choice(
        [rng.randint(-32, 32) / 64] * 12 + [None, math.nan, math.inf, 40.0]
    )
    sensor = rng.choice([*SENSORS, "link_q", "link_q", "LINK_Q", None])
    return offset_id, session_id, sensor, start, end, delta


def _generate_window_request(
    rng: random.Random, request_id: int, session_id: str, t: int
) -> tuple:
    start = rng.choice([t, t - 60, t - 450, None, -(2**63)])
    end = rng.choice([t, t + 60, t + 1500, t - 70, None, 2**63 - 1])
    return request_id, session_id, start, end, rng.choice([True, False, None])


def _generate_uploads(
    rng: random.Random, telemetry_keys: list[tuple]
) -> tuple[list[dict], list[tuple]]:
    def make_log(session_id: str, times: list) -> str:
        lines = (
            f"{session_id},{t},{rng.choice([16, 12.5])},18,30,55,0.9,{rng.choice(row_suffixes)}"
            for t in times
        )
        return "\n".join([CSV_HEADER, *lines]) + "\n"

    row_suffixes = [
        "OK,",
        "OK",
        "WARN_LINK,",
        "FAIL,overheat",
        'FAIL,"a, ""b"""',
        ", \t",
        '"",""',
    ]
    existing_times = sorted(
        {t for session_id, t in telemetry_keys if session_id == "S007"}
    )[:30]
    dirty_values = [
        "ERR",
        "NaN",
        "inf",
        "1e999",
        '"15,7"',
        "98.6F",
        "1d",
        "0x1p3",
        " 7 ",
        "\t7",
        "+.5",
        "5.",
        "1E1",
    ]
    file_contents = {
        "plain/S1.csv": make_log("S1", range(9)),
        "plain/S1_b.csv": make_log("S1", [9.9, "1.1e1", -1.5, " 14 ", "+15"])
        + make_log("S2", [0]).removeprefix(CSV_HEADER),
        "plain/S007.csv": make_log("S007", [*existing_times, 10**9]),
        "plain/S3.csv": CSV_HEADER,
        "plain/s4.csv": "no log",
        "plain/S5.CSV": "no log",
        "again/S007.csv": "\ufeff\r\n\r\n"
        + make_log("S007", existing_times[10:]).replace("\n", "\r\n\r\n"),
        "tie/S007.csv": make_log("S007", existing_times[20:]),
        "mixed/S1.csv": 'z,"t_s",a b,link_q,event,session_id,temp_c,current_a,voltage_v,'
        + 'cpu_load_pct,"a,é"\n'
        + "".join(
            f'{n},{n},,{v},OK,"S,1",{v},{v},{v},{v},"x;""y"""\n'
            for n, v in enumerate(dirty_values)
        )
        + ",99,,1,,S1",
        "faulty/S1.csv": make_log(
            "S1", [0, "", "00:41", "1e19", "-1e30", "NaN", "1e-400", '"2"']
        )
        + f'\n{CSV_HEADER}\n,3\n"",4\nS1,5,,,,,,,,\nS1,5,,,,,,,,\n \nS1',
        "repeats/S1.csv": make_log("S1", [0, 1, 1.5]),
        "repeats/S1 (1).csv": make_log("S1", [0]),
        "headless/S1.csv": "",
        "headless/S2.csv": "\ufeff\n\r\n",
        "narrow/S1.csv": "session_id,t_s, voltage_v,Event\nS1,0,3,OK\n",
        "broken/S1.csv": make_log("S1", [0]),
        "notes/Site notes.txt": "wet pad",
    }
    file_contents |= {
        f"many/S{n}.csv": make_log(f"S{n}", range(n % 4 + 1)) for n in range(15)
    }
    entries = [
        {"session_id": "S1", "duration_s": 16, "file": "a"},
        {"session_id": "S1"},
        None,
        {},
    ]
    entries += [
        {"session_id": "S2", "duration_s": 7, "x": [1]},
        {"session_id": "lost", "Duration_s": 1},
    ]
    manifests = [
        (
            "plain",
            json.dumps(
                {"crew": {}, "generated_at": " 1 May, é ", "sessions": entries},
                indent=2,
            ),
        ),
        ("again", '\n {"generated_at": null, "sessions": []}\n'),
        ("faulty", '{"Generated_At": "x", "sessions": null}'),
        ("broken", '{"generated_at": "x", "sessions": [{"session_id": "S1"}'),
        ("unsent", json.dumps({"sessions": entries[:1]})),
        ("list", '[{"generated_at": "x"}]'),
        ("trailing", '{"generated_at": "x"} {}'),
        ("closing", '{"generated_at": "x"}]'),
        ("quotes", "{'generated_at': 'x'}"),
        ("blank", ""),
    ]
    landed_at_by_folder = {"plain": datetime(2024, 1, 1)}
    files = [
        make_upload_row(
            path, text, landed_at_by_folder.get(path[:5], datetime(2024, 2, 1))
        )
        for path, text in file_contents.items()
    ]
    return files, manifests
