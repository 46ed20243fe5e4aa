import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetgauge.llm import counting, language_model, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

END_TOKEN = " "


def tokenize(text):
    return [*split_ascii_words(text, lower=True), END_TOKEN]


def trigrams(text):
    padded = [END_TOKEN, END_TOKEN, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def test_scores_match_brute_force(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(counting, "BUCKET_WORDS", 9_000)
    fitted_weights = []
    original_fit = language_model.fit_mixtures
    monkeypatch.setattr(
        language_model,
        "fit_mixtures",
        lambda *args: fitted_weights.append(original_fit(*args)) or fitted_weights[0],
    )
    rng = random.Random(0)
    phrases = [generate_text(4, n) for n in range(150)]
    rows = [
        (n, " ".join(rng.choices(phrases, k=n % 30)).title()) for n in range(300)
    ] + EDGE_CASE_ROWS
    scores_df = language_model.score_documents(
        documents(spark, rows), col("doc_id").between(0, 59)
    )

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if doc_id not in range(60)
        for ngram in trigrams(text)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(3)
    )
    context_counts = Counter(
        ngram[start:2] for ngram in train_ngrams for start in range(3)
    )
    vocab_size = len({ngram[2] for ngram in train_ngrams})

    def interpolated_probability(ngram):
        context_starts = [
            start for start in (2, 1, 0) if context_counts[ngram[start:2]]
        ]
        estimates = [
            ngram_counts[ngram[start:]] / context_counts[ngram[start:2]]
            for start in context_starts
        ]
        count_bucket = context_counts[ngram[context_starts[-1] : 2]].bit_length() - 1
        weights = fitted_weights[0].reshape(4, 4, -1)[
            :, len(context_starts), count_bucket
        ]
        return sum(
            weight * p for weight, p in zip(weights, [1 / (vocab_size + 1), *estimates])
        )

    expected = []
    for doc_id, text in rows:
        unigram_counts = [ngram_counts[token,] for token in tokenize(text)]
        base_score = sum(
            math.log10((c + 0.5) / (len(train_ngrams) + 0.5 * (vocab_size + 1)))
            for c in unigram_counts
        )
        score = sum(
            math.log10(interpolated_probability(ngram)) for ngram in trigrams(text)
        )
        n_known = sum(map(bool, unigram_counts))
        expected.append(
            (
                doc_id,
                doc_id in range(60),
                len(unigram_counts),
                n_known,
                len(train_ngrams),
                base_score,
                score,
            )
        )
    assert collect_sorted_rows(scores_df.drop("perplexity")) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_expectation_maximisation_recovers_true_mixture_weights():
    component_probs = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0.0, 0.0, 0.2, 0.8]])
    true_weights = np.array([0.2, 0.3, 0.5])
    weights = language_model.fit_mixtures(
        np.full(4, 70), 1e6 * true_weights @ component_probs, component_probs
    )
    assert weights[:, 70] == pytest.approx(true_weights, abs=0.01)
    assert weights.sum(0) == pytest.approx(1)
    assert not weights.reshape(3, 3, -1)[2, :2].any()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, test_data):
    held_out_df = queries.language_model_scores(
        spark, str(test_data / "sf0.01")
    ).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.95 * base_score < score < 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "nothing to learn from")]])
def test_handles_empty_training_set(spark, rows):
    scores_df = language_model.score_documents(
        documents(spark, rows), lit(True), order=2
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_known", "score") == [
        (n, 0, 0.0) for n, _ in rows
    ]


def test_varint_encoding_round_trips():
    values = np.array([0, 1, 127, 128, 255, 16_383, 16_384, 0, 2**40 + 3, 2**63 - 1, 5])
    blobs = counting.encode_varints(values, np.array([0, 3, 3, 11]))
    assert counting.decode_varints(blobs).tolist() == values.tolist()
    assert counting.decode_varints(blobs[2:]).tolist() == values[3:].tolist()
