"""Eight test sessions with hand-computed results. The invalid values in S004 are synthetic."""

from pathlib import Path

from tests.support import CSV_HEADER

LOGS = {
    # Readings exactly at all three thresholds.
    "S001": ["0,16.8,18,30,55,0.92,OK,", "1,13.2,18,85.0,55,0.45,OK,"],
    # One row can breach several thresholds.
    "S002": [
        "0,16.0,18,30,55,0.9,OK,",
        "1,13.0,18,30,55,0.9,WARN_BATTERY,",
        "2,13.0,18,30,55,0.4,WARN_LINK,",
        "3,13.0,18,90,55,0.4,WARN_TEMP,",
    ],
    # Out-of-order rows; the failure reason comes from the earliest FAIL.
    "S003": [
        "0,16.0,18,30,55,0.9,OK,",
        "1,16.0,18,30,55,0.3,WARN_LINK,",
        "3,16.0,18,30,55,0.9,FAIL,battery_sag",
        "2,16.0,18,30,55,0.3,FAIL,link_drop",
    ],
    # Invalid readings, a time gap and an unknown event label.
    "S004": ["0,oops,18,NaN,55,,OK,", "9,16.0,18,30,55,0.9,MAINT,"],
    # A raw score of -30.
    "S005": ["0,12.5,30,95,90,0.1,WARN_TEMP,", "1,12.5,30,95,90,0.1,FAIL,overheat"],
    # Three tied scores spanning the boundary between MEDIUM and LOW.
    "S006": ["0,16.0,18,30,55,0.9,FAIL,"],
    "S007": ["4,16.0,18,30,55,0.9,OK,", "5,16.0,18,30,55,0.9,FAIL,link_drop"],
    "S008": ["3,16.0,18,30,55,0.9,FAIL,unknown"],
}


def write_raw_folder(folder: Path) -> Path:
    folder.mkdir(parents=True)
    for session_id, lines in LOGS.items():
        text = "\n".join([CSV_HEADER, *(f"{session_id},{line}" for line in lines), ""])
        (folder / f"{session_id}.csv").write_text(text)
    (folder / "manifest.json").write_text(
        '{\n  "generated_at": "2024-05-01T10:00:00"\n}'
    )
    return folder
