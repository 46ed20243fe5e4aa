"""All credentials, names and addresses in this module are synthetic test data."""

import random
import re

import pytest

from fleetgauge.llm import credentials
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "mAdEuP9xQ2/zT7vL4nR8wK1+yH6sJ3gC5bF0oXiZ"
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_brute_force_and_no_text_is_skipped(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "to\u212aen",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "😀",
    ]
    fragments += [
        "AKIA",
        "ABCDEF12",
        "0123456789ab",
        "x",
        "\n",
        "\x0b",
        "pwd",
        "user",
        "://",
        "@",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(600)
    ] + EDGE_CASE_ROWS
    rows.append((700, f"{generate_text(40_000, 1)} {FAKE_ACCESS_KEY_ID}"))
    scanned_rows = credentials.scan_secrets(documents(spark, rows)).collect()
    actual = [
        (doc_id, [span[:3] for span in spans if not span.weak])
        for doc_id, spans in scanned_rows
    ]
    assert sort_rows(actual) == sort_rows(
        [(doc_id, find_high_confidence_spans(text)) for doc_id, text in rows]
    )
    expected_span_count = sum(
        len(credentials.find_spans(text or "")) for _, text in rows
    )
    assert sum(len(row.spans) for row in scanned_rows) == expected_span_count > 200


@pytest.mark.parametrize(
    "text, kinds",
    [
        (FAKE_SECRET, ""),
        ("pwd=abc1", ""),
        ("user=ann host=db.example.com at 192.0.2.1", ""),
        (f"see https://example.com and {FAKE_SECRET}", ""),
        (f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET}", "access opaque"),
        (f"{FAKE_ACCESS_KEY_ID} {'long_plain_name_' * 3}", "access"),
        (f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET}", "access"),
        (f"[one]\n{FAKE_ACCESS_KEY_ID}\n[two]\n{FAKE_SECRET}", "access"),
        (FAKE_ACCESS_KEY_ID + " " * 199 + FAKE_SECRET, "access opaque"),
        (FAKE_ACCESS_KEY_ID + " " * 200 + FAKE_SECRET, "access"),
        ("Server=db.example.com;User Id=ann;Pwd=a!b1", "host account passcode"),
        ("postgres://ann:p4ss@localhost/shop", "url url_login"),
        ("host: db.example.com\npassword = 'long-enough'", "host assign"),
    ],
)
def test_low_confidence_matches_require_a_complementary_match(text, kinds):
    assert [span["kind"] for span in credentials.find_spans(text)] == kinds.split()


def test_many_matches_in_one_scope_avoid_quadratic_pairing():
    assert len(credentials.find_spans("user=ann pwd=abc1 " * 20_000)) == 40_000


def test_redaction_replaces_only_detected_spans(spark):
    secret_row = (1, f"é token={'ab12' * 8} and {FAKE_ACCESS_KEY_ID} {FAKE_SECRET}.")
    expected_row = (1, "é [REDACTED] and [REDACTED] [REDACTED].")
    redacted_df = credentials.redact_secrets(
        documents(spark, [secret_row, *EDGE_CASE_ROWS])
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(spark, [expected_row, *EDGE_CASE_ROWS])
    )
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_handles_empty_input(spark):
    assert credentials.scan_secrets(documents(spark, [])).isEmpty()
    assert credentials.redact_secrets(documents(spark, [])).isEmpty()
