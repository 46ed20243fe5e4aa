"""Secret scanning that correlates the parts of a credential.

Strong matches are reported regardless of context. Weak matches, such as a username, a short
password, a high-entropy token or an address, only form a credential in combination, so they are
interval-joined with the complementary parts in the same scope. Scopes never span documents, so the
join runs within each row and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from fleetgauge.llm.tables import sanitize_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIRING_DISTANCE = 200

_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n|\n(?=\[[^\]\n]{1,80}\][ \t\r]*\n)")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "part": pa.string(),
            "weak": pa.bool_(),
            "linked": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one ``part`` of a credential.

    A detector is weak if ``needs`` is non-empty: one of the listed parts must occur nearby.
    The pattern must behave identically in Python's ``re`` and in RE2.
    """

    kind: str
    part: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(match: re.Match) -> bool:
    char_probs = [count / len(match[0]) for count in Counter(match[0]).values()]
    has_all_classes = all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and -sum(prob * math.log2(prob) for prob in char_probs) >= 4


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "passcode",
        SECRET,
        rf"""(?i:pwd|passwd|password|passphrase|(?:\b|_)(?:pass|pin)){_ASSIGNMENT_PATTERN}[^\s"';,]{{3,}}""",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector("url_login", SECRET, r"://[^\s/:@]+:[^\s/@]+@", needs=(ENDPOINT,)),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        (IDENTIFIER,),
        _has_high_entropy,
    ),
    Detector("session_key", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", needs=(SECRET,)),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:name| ?id)?|login|account(?:_?name|_?s?id)?|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]+",
        needs=(SECRET,),
    ),
    Detector(
        "email", IDENTIFIER, r"\b[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+", needs=(SECRET,)
    ),
    Detector(
        "url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", needs=(SECRET,)
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server){_ASSIGNMENT_PATTERN}[\w.:-]+",
        needs=(SECRET,),
    ),
    Detector(
        "address",
        ENDPOINT,
        r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b",
        needs=(SECRET,),
    ),
)


class _Candidate(NamedTuple):
    start: int
    end: int
    detector: Detector


class _IntervalIndex:
    """The build side of an interval join. Candidates must be sorted by start offset."""

    def __init__(self, candidates: Iterable[_Candidate]) -> None:
        spans = [(candidate.start, candidate.end) for candidate in candidates]
        self._starts = [start for start, _ in spans]
        self._furthest = list(accumulate((end for _, end in spans), max, initial=-1))

    def overlap(self, start: int, end: int) -> bool:
        return self._furthest[bisect_left(self._starts, end)] > start

    def cover(self, start: int, end: int) -> bool:
        return self._furthest[bisect_right(self._starts, start)] >= end


def scan_secrets(
    docs: DataFrame, max_distance: int = MAX_PAIRING_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row of ``docs``.

    Spans are sorted by start offset, then by detector. Each has a ``kind``, a ``start`` and
    exclusive ``end`` in code points, its credential ``part``, a ``weak`` flag, and a ``linked``
    flag that is set if a complementary part is nearby. Parts are linked within ``max_distance``
    characters, and never across a blank line or a ``[section]`` header.

    Texts are never truncated; null and empty texts have no spans. Null and duplicate ids are
    preserved, and other columns are ignored.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            idx: find_spans(text, max_distance) for idx, text in _prefilter_texts(texts)
        }
        return pa.array(
            [spans_by_row.get(idx, []) for idx in range(len(texts))], _SPANS_TYPE
        )

    return docs.select("doc_id", find_spans_udf(sanitize_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = MAX_PAIRING_DISTANCE
) -> DataFrame:
    """Replace every span that ``scan_secrets`` detects with ``mask``, merging overlapping spans.

    All rows and all other columns are preserved. Null texts and texts without spans are unchanged.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            idx: _mask_spans(text, spans, mask)
            for idx, text in _prefilter_texts(texts)
            if (spans := find_spans(text, max_distance))
        }
        return pa.array(
            [redacted_by_row.get(idx) for idx in range(len(texts))], pa.string()
        )

    return docs.withColumn("text", coalesce(redact_udf(sanitize_text()), "text"))


def find_spans(text: str, max_distance: int = MAX_PAIRING_DISTANCE) -> list[dict]:
    """Return the credential spans in a single text.

    Secrets are confirmed first, so that only confirmed secrets can validate the other parts.
    """
    candidates = sorted(
        (
            _Candidate(*match.span(), detector)
            for detector in DETECTORS
            for match in re.finditer(detector.pattern, text, re.ASCII)
            if detector.accepts(match)
        ),
        key=lambda candidate: candidate.start,
    )
    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]
    index_by_part = {
        part: _IntervalIndex(
            candidate for candidate in candidates if candidate.detector.part == part
        )
        for part in (IDENTIFIER, ENDPOINT)
    }
    strong_index = _IntervalIndex(
        candidate for candidate in candidates if not candidate.detector.needs
    )

    def is_linked(candidate: _Candidate) -> bool:
        scope_idx = bisect_right(scope_bounds, candidate.start)
        search_range = max(
            scope_bounds[scope_idx - 1], candidate.start - max_distance
        ), min(scope_bounds[scope_idx], candidate.end + max_distance)
        complements = (
            (IDENTIFIER, ENDPOINT) if candidate.detector.part == SECRET else (SECRET,)
        )
        return any(
            index_by_part[part].overlap(*search_range)
            for part in candidate.detector.needs or complements
        )

    def should_report(candidate: _Candidate) -> bool:
        if not candidate.detector.needs:
            return True
        return is_linked(candidate) and not strong_index.cover(
            candidate.start, candidate.end
        )

    secret_candidates = (
        candidate for candidate in candidates if candidate.detector.part == SECRET
    )
    index_by_part[SECRET] = _IntervalIndex(filter(should_report, secret_candidates))
    return [
        {
            "kind": candidate.detector.kind,
            "start": candidate.start,
            "end": candidate.end,
            "part": candidate.detector.part,
            "weak": bool(candidate.detector.needs),
            "linked": is_linked(candidate),
        }
        for candidate in filter(should_report, candidates)
    ]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts that may contain a span, using one linear RE2 pass."""
    prefilter_detectors = (
        detector
        for detector in DETECTORS
        if detector.part == SECRET or not detector.needs
    )
    may_match = pc.match_substring_regex(
        texts, "|".join(detector.pattern for detector in prefilter_detectors)
    )
    return (
        (idx, texts[idx].as_py()) for idx in pc.indices_nonzero(may_match).to_pylist()
    )


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    pieces, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not pieces:
            pieces += [text[cursor : span["start"]], mask]
        cursor = max(cursor, span["end"])
    return "".join([*pieces, text[cursor:]])
