import random

import numpy as np
import pytest

from fleetgauge.llm import decontamination
from fleetgauge.partitioning import joins
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COMMON_PHRASE = "which of the following is true"
BENCHMARK_ITEMS = [
    (n, f"{COMMON_PHRASE} {generate_text(34, ('item', n))}") for n in range(30)
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id bigint, text string")
    )


def make_contaminated_text(passage, before=50):
    return f"{generate_text(before, passage)} {passage} {generate_text(40, before)}"


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(200):
        item, passage = (rng.choices(range(5), k=rng.randint(1, 25)) for _ in range(2))
        scores = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, a in enumerate(item):
            for j, b in enumerate(passage):
                diagonal = scores[i, j] + (2 if a == b else -1)
                scores[i + 1, j + 1] = max(
                    0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
                )
        actual = decontamination.smith_waterman(np.array(item), np.array(passage))
        assert actual == (scores.max(), scores.max(0).argmax())


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_detects_exact_and_fuzzy_matches(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", max(broadcast_bytes, 512))
    words = BENCHMARK_ITEMS[4][1].split()
    rows = [
        (1, BENCHMARK_ITEMS[1][1]),
        (
            2,
            make_contaminated_text(
                BENCHMARK_ITEMS[2][1].upper().replace(" ", ",\n"), before=30_000
            ),
        ),
        (3, make_contaminated_text(replace_random_words(BENCHMARK_ITEMS[3][1], 10, 0))),
        (
            4,
            make_contaminated_text(
                " ".join([*words[:15], "as", "we", "know", *words[15:30], *words[32:]])
            ),
        ),
        (
            5,
            make_contaminated_text(
                f"{BENCHMARK_ITEMS[5][1]} {BENCHMARK_ITEMS[6][1]} {BENCHMARK_ITEMS[5][1]}"
            ),
        ),
        (None, BENCHMARK_ITEMS[7][1]),
        (None, BENCHMARK_ITEMS[7][1]),
        (8, make_contaminated_text(" ".join(words[:12]))),
        (9, make_contaminated_text(" ".join(reversed(words)))),
        *((n, make_contaminated_text(COMMON_PHRASE, n)) for n in range(10, 200)),
        *EDGE_CASE_ROWS,
    ]
    edge_case_items = [
        (40, None),
        (41, ""),
        (42, "One"),
        BENCHMARK_ITEMS[1],
        (None, BENCHMARK_ITEMS[1][1]),
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS + edge_case_items)
    )
    assert collect_sorted_rows(
        leaks_df.filter("NOT doc_id <=> 3").drop("text_hash")
    ) == [
        (None, 7, 80, 1.0, 0, 40),
        (1, None, 80, 1.0, 0, 40),
        (1, 1, 80, 1.0, 0, 40),
        (2, 2, 80, 1.0, 30_000, 30_040),
        (4, 4, 71, 71 / 80, 50, 91),
        (5, 5, 80, 1.0, 50, 90),
        (5, 6, 80, 1.0, 90, 130),
    ]
    assert collect_sorted_rows(
        leaks_df.filter("doc_id = 3 AND similarity < 0.7"), "item_id"
    ) == [(3,)]


def test_detects_item_with_high_document_frequency(spark):
    contaminated_rows = [
        (
            n,
            make_contaminated_text(
                replace_random_words(BENCHMARK_ITEMS[0][1], 8, 0), n % 50
            ),
        )
        for n in range(500)
    ]
    clean_rows = [(n, generate_text(60, n)) for n in range(400, 1_400)] + EDGE_CASE_ROWS
    result_df = decontamination.drop_contaminated_documents(
        documents(spark, contaminated_rows + clean_rows),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), ([(1, None)], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])],
)
def test_handles_empty_input(spark, rows, items):
    assert decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, items)
    ).isEmpty()
