"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution with the maximum-likelihood estimates of
every order (Jelinek and Mercer, 1980). The weights are bucketed by the longest context seen in
training and its log2 frequency. They are fitted by expectation-maximisation (EM) on a tuning fold
(the "deleted" fold) that is excluded from the counts while fitting. The final counts include it.

The model is never collected or broadcast: each chunk receives only the counts of its own n-grams.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from fleetgauge.llm.counting import (
    DocumentChunk,
    aggregate_corpus_counts,
    encode_chunks,
    map_chunks_with_counts,
)
from fleetgauge.llm.tables import select_id_and_text, settle
from fleetgauge.llm.words import (
    BOUNDARY_HASH,
    ngram_hashes,
    factorize_sorted,
    run_start_mask,
)
from fleetgauge.partitioning.joins import materialize_with_join_hint
from fleetgauge.runtime import staging_scope

MAX_ORDER = 3
TUNING_FOLDS = 10

_RETAINED, _DELETED, _HELD_OUT = range(3)
_CONTEXT_OCTAVES = 32
_RATIO_OCTAVES = 16
_PRIOR_TOKENS = 20
_MAX_EM_STEPS = 200
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class _CorpusSizes(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame, held_out: Column, order: int = MAX_ORDER
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
    Output columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability of the text), ``perplexity``, and
    ``base_score`` (the log10 probability under a unigram model with add-0.5 smoothing).

    A null or empty text is a single end token, and long texts are never truncated. Duplicate rows
    are all counted and scored; null ids are preserved. If there is no training data, every score
    is 0. Other input columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    is_deleted_fold = pmod(xxhash64("doc_id"), TUNING_FOLDS) == 0
    role = (
        when(held_out, _HELD_OUT).when(is_deleted_fold, _DELETED).otherwise(_RETAINED)
    )
    with staging_scope(docs.sparkSession) as scope:
        chunks = encode_chunks(select_id_and_text(docs, role=role), apart_by="role")
        counts = [
            aggregate_corpus_counts(chunks, partial(_count_ngrams, n=n + 1))
            for n in range(order)
        ]
        chunk_role = col("rows")[0].role
        role_totals = chunks.groupBy(chunk_role).sum("n_docs", "n_words").collect()
        vocab_size = counts[0].agg(F.sum("n_keys")).first()[0] or 0

        def get_corpus_sizes(*roles: int) -> _CorpusSizes:
            role_sizes = [
                (n_docs, n_docs + n_words)
                for role_id, n_docs, n_words in role_totals
                if role_id in roles
            ]
            return _CorpusSizes(*map(sum, zip((0, 0), *role_sizes)), vocab_size)

        deleted_fold = chunks.filter(chunk_role == _DELETED)
        weights = _fit_interpolation_weights(
            deleted_fold, counts, get_corpus_sizes(_RETAINED)
        )
        score_fn = partial(
            _score_chunk, sizes=get_corpus_sizes(_RETAINED, _DELETED), weights=weights
        )
        scores = settle(
            map_chunks_with_counts(chunks, counts, score_fn, _SCORES_SCHEMA), "scores"
        )
        scope.keep_last()
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def fit_mixtures(
    buckets: np.ndarray, tokens: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit one mixture weight per estimate and bucket by expectation-maximisation.

    Column ``i`` of ``estimates`` represents ``tokens[i]`` held-out tokens in ``buckets[i]``. Sparse
    buckets are shrunk towards the pooled weights for the same context length. An order whose
    context was never seen gets zero weight, so every mixture sums to one over the vocabulary.
    """
    n_components = len(estimates)
    order_mask = np.triu(np.ones((n_components, n_components)))[:, :, None]
    weights = np.repeat(order_mask / order_mask.sum(0), _CONTEXT_OCTAVES, 2).reshape(
        n_components, -1
    )
    for _ in range(_MAX_EM_STEPS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= tokens / responsibilities.sum(0)
        expected_counts = np.stack(
            [np.bincount(buckets, row, weights.shape[1]) for row in responsibilities]
        )
        expected_counts = expected_counts.reshape(
            n_components, n_components, _CONTEXT_OCTAVES
        )
        pooled = expected_counts.sum(2, keepdims=True) + order_mask
        smoothed = (expected_counts + _PRIOR_TOKENS * pooled / pooled.sum(0)).reshape(
            n_components, -1
        )
        prev_weights, weights = weights, smoothed / smoothed.sum(0)
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights


def _fit_interpolation_weights(
    deleted_fold: DataFrame, counts: list[DataFrame], retained_sizes: _CorpusSizes
) -> np.ndarray:
    """Fit the weights on every token of the deleted fold, collecting only a histogram.

    A token's histogram cell combines its bucket with the log2-binned ratios of its estimates. That
    gives about a million possible cells for trigrams, regardless of corpus size.
    """
    chunk_ids = materialize_with_join_hint(deleted_fold.select("chunk_id"))
    fold_counts = [
        counts_df.join(chunk_ids, "chunk_id", "left_semi") for counts_df in counts
    ]
    sum_columns = ["tokens", *(f"estimate_{n}" for n in range(len(counts) + 1))]
    schema = "cell bigint, " + ", ".join(f"{name} double" for name in sum_columns)
    cells = map_chunks_with_counts(
        deleted_fold,
        fold_counts,
        partial(_build_chunk_histogram, sizes=retained_sizes),
        schema,
    )
    histogram = cells.groupBy("cell").sum(*sum_columns).toArrow().sort_by("cell")
    cell_ids, tokens, *estimates = (column.to_numpy() for column in histogram.columns)
    return fit_mixtures(
        cell_ids // _RATIO_OCTAVES ** len(estimates), tokens, np.stack(estimates)
    )


def _append_end_tokens(chunk: DocumentChunk) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(chunk.hashes, chunk.offsets[1:], BOUNDARY_HASH)
    return tokens, chunk.offsets + np.arange(len(chunk.offsets))


def _count_ngrams(chunk: DocumentChunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams with their counts in the retained and deleted folds.

    Held-out chunks emit zero counts, so their n-grams are looked up without affecting the totals.
    """
    ngrams = np.sort(ngram_hashes(*_append_end_tokens(chunk), n))
    starts = np.flatnonzero(run_start_mask(ngrams))
    counts = np.zeros((len(starts), 2), np.int64)
    if (role := chunk.rows["role"][0].as_py()) != _HELD_OUT:
        counts[:, role] = np.diff(starts, append=len(ngrams))
    return ngrams[starts], counts


def _estimate_probabilities(
    chunk: DocumentChunk, counts: list[np.ndarray], sizes: _CorpusSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and one row of estimates per order, with row 0 uniform."""
    tokens, offsets = _append_end_tokens(chunk)
    estimates = np.full((len(counts) + 1, len(tokens)), 1 / (sizes.vocabulary + 1))
    buckets = np.zeros(len(tokens), np.int32)
    context_counts = np.full(len(tokens), sizes.tokens)
    for n, totals in enumerate(counts, 1):
        ngram_counts = totals[factorize_sorted(ngram_hashes(tokens, offsets, n))[1]]
        estimates[n] = ngram_counts / np.maximum(context_counts, 1)
        log2_bin = np.minimum(np.frexp(context_counts)[1], _CONTEXT_OCTAVES) - 1
        np.copyto(buckets, n * _CONTEXT_OCTAVES + log2_bin, where=context_counts > 0)
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = sizes.documents
    return buckets, estimates


def _build_chunk_histogram(
    chunk: DocumentChunk, totals: list[np.ndarray], sizes: _CorpusSizes
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(
        chunk, [fold_counts[_RETAINED::2] for fold_counts in totals], sizes
    )
    estimates /= estimates.max(0)
    cell_ids = buckets.astype(np.int64)
    for ratio in np.maximum(estimates, 0.5 ** (_RATIO_OCTAVES - 1)):
        cell_ids = cell_ids * _RATIO_OCTAVES + (-np.log2(ratio)).astype(np.int64)
    unique_cells, codes = factorize_sorted(cell_ids)
    sums = {
        f"estimate_{n}": np.bincount(codes, ratio) for n, ratio in enumerate(estimates)
    }
    return pa.table(
        {"cell": unique_cells, "tokens": np.bincount(codes).astype(float)} | sums
    )


def _score_chunk(
    chunk: DocumentChunk,
    totals: list[np.ndarray],
    sizes: _CorpusSizes,
    weights: np.ndarray,
) -> pa.Table:
    counts = [
        fold_counts[_RETAINED::2] + fold_counts[_DELETED::2] for fold_counts in totals
    ]
    buckets, estimates = _estimate_probabilities(chunk, counts, sizes)
    mixture_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    unigram_counts = np.rint(estimates[1] * sizes.tokens)
    base_probs = (unigram_counts + 0.5) / (sizes.tokens + 0.5 * (sizes.vocabulary + 1))
    doc_starts = chunk.offsets[:-1] + np.arange(len(chunk.rows))
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "held_out": chunk.rows["role"].to_numpy() == _HELD_OUT,
            "n_tokens": np.diff(chunk.offsets) + 1,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), sizes.tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
            "score": np.add.reduceat(np.log10(mixture_probs), doc_starts),
        }
    )
