import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from fleetgauge.llm import quality, queries
from fleetgauge.llm.tables import read_corpus_table
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_metrics(doc_id, text):
    words = split_ascii_words(text)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", " ", " ", " ", "\n", "\n", "\t", "\r\n", "\u00a0"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows += [*EDGE_CASE_ROWS, (300, "la " * 60_000), (301, "ab c d a bc d")]
    ledger_df = quality.build_rule_ledger(documents(spark, rows))
    assert collect_sorted_rows(ledger_df, *METRIC_COLUMNS) == sort_rows(
        [compute_expected_metrics(*row) for row in rows]
    )


def test_each_rule_sets_its_own_bit(spark):
    clean_words = generate_text(100, 1).split()
    text_by_failed_rules = {
        (): " ".join(clean_words[:50]),
        ("too_short",): " ".join(clean_words[:49]),
        ("repeated_phrases",): " ".join(clean_words[:74] + clean_words[:26]),
        ("many_symbols",): " ".join(clean_words) + " ###########",
        ("shouting",): " ".join(clean_words).upper(),
        ("few_letters",): " ".join(f"{word}1234" for word in clean_words),
        ("repeated_lines",): " ".join(clean_words) + "\nmenu\nmenu",
        ("short_words",): " ".join(word[:2] for word in clean_words),
        ("long_words",): " ".join(word * 4 for word in clean_words),
    }
    ledger_df = quality.build_rule_ledger(
        documents(spark, list(enumerate(text_by_failed_rules.values())))
    )
    masks = [quality.rule_bitmask(*rule_names) for rule_names in text_by_failed_rules]
    assert collect_sorted_rows(ledger_df, "doc_id", "fail_bits") == list(
        enumerate(masks)
    )


def test_keeps_document_at_repetition_threshold(spark):
    clean_words = generate_text(100, 1).split()
    docs_df = documents(spark, [(1, " ".join(clean_words[:75] + clean_words[:25]))])
    assert quality.filter_by_quality(docs_df).count() == 1


def test_policies_and_ablations_require_only_rule_ledger(spark):
    failed_rules = [
        "",
        "shouting",
        "shouting too_short",
        "long_words",
        "long_words repeated_lines",
    ]
    masks = [quality.rule_bitmask(*rule_names.split()) for rule_names in failed_rules]
    ledger_df = create_small_dataframe(
        spark, list(zip(masks, [1, 2, 4, 8, 16])), "fail_bits long, n_words long"
    )
    assert collect_sorted_rows(
        quality.apply_policy(ledger_df).filter("kept"), "n_words"
    ) == [(1,), (8,)]
    comparison_df = quality.compare_policies(
        ledger_df, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    assert collect_sorted_rows(comparison_df) == [
        (False, False, 1, 4),
        (True, False, 2, 18),
        (True, True, 2, 9),
    ]
    assert collect_sorted_rows(
        quality.rule_ablations(ledger_df).filter("failing > 0")
    ) == [
        ("long_words", 2, 1, 16, masks[3], masks[4]),
        ("repeated_lines", 1, 1, 16, masks[4], masks[4]),
        ("shouting", 2, 1, 2, masks[1], masks[2]),
        ("too_short", 1, 0, 0, masks[2], masks[2]),
    ]


def test_filter_preserves_columns_and_computes_metrics_once(spark, test_data):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        quality.filter_by_quality(docs_df)
    ) == collect_sorted_rows(docs_df.filter("text LIKE '% the %'"))
    corpus_df = read_corpus_table(spark, str(test_data / "sf0.001"), "documents")
    plan = get_physical_plan(quality.filter_by_quality(corpus_df))
    assert (
        plan.count("array_remove") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_filter_decisions_match_sample_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    labeled_df = queries.quality_ledger(spark, data_dir).join(labels_df, "doc_id")
    matches_label = col("kept") == (col("quality") == 1)
    assert (
        labeled_df.filter("n_words >= 50")
        .agg(avg(matches_label.cast("int")))
        .first()[0]
        > 0.99
    )


def test_handles_empty_input(spark):
    ledger_df = quality.build_rule_ledger(documents(spark, []))
    assert ledger_df.isEmpty() and quality.rule_ablations(ledger_df).isEmpty()


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError):
        quality.build_rule_ledger(
            documents(spark, []), [*quality.RULES, quality.QualityRule(0, "x", "true")]
        )
