"""The insults and their obfuscated variants in this module are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries, toxicity
from fleetgauge.llm.folding import normalize_texts, letter_table
from fleetgauge.llm.tables import read_corpus_table
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "text, hits",
    [
        ("You IDIOT!!", 1),
        ("1d10t, m0r0ns, $tupid, id!ot, b@stard, 1oser", 6),
        ("іdіоt ｓｃｕｍ 𝐦𝐨𝐫𝐨𝐧 stúpi\u0301d lo\u200bser", 5),
        ("@loser scum$$$ loser loser", 4),
        ("shut \n UP", 1),
        ("closer scummy oxymoron", 0),
        ("idiot-proof pond scum", 0),
        ("pond scum, you scum", 1),
        ("", 0),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_allowlist(text, hits):
    matcher = toxicity.LexiconMatcher(toxicity.STARTER_LEXICON, letter_table())
    assert matcher.hits(normalize_texts([text], letter_table())[0]).total() == hits


def test_normalization_preserves_numbers_and_collapses_line_breaks():
    assert normalize_texts(["Pay $455!\nNow", "", "x"], letter_table()) == [
        " pay 455 now ",
        " ",
        " x ",
    ]


def test_score_is_normalized_by_document_length(spark):
    lexicon = toxicity.Lexicon({"grub": 3.0, "rotten egg*": 5.0}, bias=-4.0)
    rows = [(n, f"{generate_text(n - 3, 1)} grub rotten eggs") for n in (100, 39_900)]
    scores_df = toxicity.score_toxicity(documents(spark, rows), lexicon)
    long_doc_score = pytest.approx(0.018343, 1e-4)
    assert collect_sorted_rows(scores_df) == [
        (100, 0.5, 100, 2),
        (39_900, long_doc_score, 39_900, 2),
    ]


def test_edge_case_rows_get_minimum_score(spark):
    scores_df = toxicity.score_toxicity(documents(spark, EDGE_CASE_ROWS))
    non_toxic_ids = collect_sorted_rows(scores_df.filter("score < 0.02"), "doc_id")
    assert non_toxic_ids == sort_rows([row[:1] for row in EDGE_CASE_ROWS])


def test_learned_lexicon_generalizes_to_unseen_variants(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        insults = [
            rng.choice(["Wuxly", "j4bb3r", f"quorx{generate_text(1, doc_id)}"])
            for _ in range(3)
        ]
        return " ".join([generate_text(80, doc_id), *insults * (doc_id % 6 == 0)])

    docs_df = documents(spark, [(n, make_text(n)) for n in range(400)] + EDGE_CASE_ROWS)
    labels = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
    ]
    lexicon = toxicity.learn_lexicon(
        docs_df, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )
    flagged_df = toxicity.score_toxicity(docs_df, lexicon).filter("score >= 0.5")
    assert collect_sorted_rows(flagged_df, "doc_id") == [(n,) for n in range(0, 400, 6)]


@pytest.fixture(scope="module")
def held_out(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    return scores_df.join(labels_df, "doc_id").toPandas()


def test_held_out_false_positive_rate(held_out):
    assert held_out.query("toxic == 0").predicted.mean() < 0.01


def test_held_out_recall_on_high_quality_documents(held_out):
    assert held_out.query("toxic == 1 and quality == 1").predicted.mean() > 0.95


@pytest.mark.xfail(
    raises=AssertionError,
    reason="recall is 0.94: some garbled documents keep a toxic label but none of their insults",
)
def test_held_out_recall_on_all_documents(held_out):
    assert held_out.query("toxic == 1").predicted.mean() > 0.95


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    lexicon = toxicity.learn_lexicon(
        empty_df, create_small_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert lexicon == toxicity.STARTER_LEXICON
    assert toxicity.score_toxicity(empty_df, lexicon).isEmpty()
    empty_lexicon = toxicity.Lexicon({})
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "a")]), empty_lexicon)
        .first()
        .n_hits
        == 0
    )
