"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

A text's score is a logistic function of its total match weight per hundred words. Matches inside an
exception phrase are ignored. ``learn_lexicon`` learns terms and weights from labeled documents; a
lexicon can also be written by hand.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    exp,
    explode,
    lit,
    log,
    substring,
    when,
)

from fleetgauge.llm.folding import NORMALIZE_CHUNK_BYTES, normalize_texts, letter_table
from fleetgauge.llm.tables import select_id_and_text, settle, text_hash
from fleetgauge.llm.words import (
    distinct_pairs,
    rechunk_batches,
    run_indices,
    split_words,
)
from fleetgauge.partitioning.joins import materialize_with_join_hint
from fleetgauge.runtime import staging_scope

MAX_TERMS = 5_000
MAX_EXAMPLES = 50_000

# Added to every word count so that one match in a very short text does not dominate the score.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = 6
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_WEIGHT_SPREAD = 20.0
_FIT_STEPS = 400


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` makes a term a prefix match."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


# Common English insults, and benign phrases that contain one.
_INSULTS = (
    "asshole*, bastard, bastards, bitch*, cretin*, dumbass*, fuck*, go to hell, idiot*, imbecile*, "
    "jerk, kill yourself, loser, losers, moron*, piece of shit, scum, scumbag*, shut up, stupid"
)
_EXCEPTIONS = (
    "bastard file, class clown, clown fish, idiot proof, jerk chicken, knee jerk, pond scum, "
    "soap scum, trash bag, trash bin, trash can, winners and losers"
)
STARTER_LEXICON = Lexicon(
    dict.fromkeys(_INSULTS.split(", "), 5.0), tuple(_EXCEPTIONS.split(", "))
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and ``n_hits`` for each row of ``docs``.

    The score depends only on the text, which is never truncated. Null or empty text has no matches
    and the lowest score. Null and duplicate IDs are passed through; other columns are ignored.
    """
    matches_df = _match_lexicon(select_id_and_text(docs), lexicon)
    score = 1 / (1 + exp(-lexicon.bias - col("weight") * _per_hundred_words()))
    return matches_df.select("doc_id", score.alias("score"), "n_words", "n_hits")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_terms: int = MAX_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend ``seed_lexicon`` from the documents with a ``toxic`` label (0 or 1) in ``labels``.

    Words and stems are counted across all labeled documents, and the ``max_terms`` most
    significantly associated with the toxic class become candidates. Their weights are fitted by
    logistic regression on at most ``max_examples`` documents, sampled by text hash.

    Labels containing nulls are ignored, a ``doc_id`` with conflicting labels is treated as toxic,
    and texts are deduplicated within each class. Returns ``seed_lexicon`` unchanged unless both
    classes have examples.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    with staging_scope(docs.sparkSession):
        labeled_df = select_id_and_text(docs, text_hash=text_hash()).join(
            materialize_with_join_hint(doc_labels), "doc_id"
        )
        labeled_df = settle(
            labeled_df.dropDuplicates(["text_hash", "toxic"]), "labelled"
        )
        if not labeled_df.agg(F.min("toxic") < F.max("toxic")).first()[0]:
            return seed_lexicon
        llr_by_term = dict(
            _find_discriminative_terms(labeled_df).limit(max_terms).collect()
        )
        candidates = replace(
            seed_lexicon,
            weights=dict.fromkeys(llr_by_term, 0.0) | dict(seed_lexicon.weights),
        )
        examples = (
            _match_lexicon(labeled_df, candidates)
            .orderBy("text_hash", "toxic")
            .limit(max_examples)
            .select("toxic", "terms", "counts", _per_hundred_words().alias("scale"))
            .toArrow()
        )
    l1_penalty = [
        0 if term in seed_lexicon.weights else 0.5 / llr_by_term[term]
        for term in candidates.weights
    ]
    weights, bias = _fit_logistic_regression(
        examples, np.array(list(candidates.weights.values())), np.array(l1_penalty)
    )
    selected_weights = {
        term: float(w) for term, w in zip(candidates.weights, weights) if w >= 0.05
    }
    return replace(seed_lexicon, weights=selected_weights, bias=bias)


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    _EXCEPTION = -1

    def __init__(self, lexicon: Lexicon, table: np.ndarray) -> None:
        self._automaton = ahocorasick.Automaton()
        entries = [
            *enumerate(lexicon.weights),
            *((self._EXCEPTION, e) for e in lexicon.exceptions),
        ]
        for (term_id, entry), normalized in zip(
            entries, normalize_texts([entry for _, entry in entries], table)
        ):
            pattern = normalized[:-1] if entry.endswith("*") else normalized
            # Normalization maps the digit 1 to "i", but it stands for "l" just as often.
            for variant in (
                {pattern, pattern.replace("l", "i")} if pattern.strip() else ()
            ):
                if variant == pattern or variant not in self._automaton:
                    self._automaton.add_word(variant, (term_id, len(variant)))
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> Counter[int]:
        """Count matches by term ID, excluding those inside an exception phrase."""
        term_counts: Counter[int] = Counter()
        matches = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        exception_start = len(normalized_text)
        for end, (term_id, length) in sorted(
            matches, key=lambda match: (-match[0], match[1])
        ):
            if term_id == self._EXCEPTION:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                term_counts[term_id] += 1
        return term_counts


def _per_hundred_words() -> Column:
    return 100 / (col("n_words") + _SMOOTHING_WORDS)


def _match_lexicon(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with its word count, its lexicon matches and their total ``weight``."""
    table = letter_table()
    weights = list(lexicon.weights.values())

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon, table)
        for chunk in rechunk_batches(batches, NORMALIZE_CHUNK_BYTES):
            texts = normalize_texts(chunk["text"], table)
            hits_per_doc = list(map(matcher.hits, texts))
            match_cols = {
                "n_words": [text.count(" ") - 1 for text in texts],
                "n_hits": [hits.total() for hits in hits_per_doc],
                "weight": [
                    math.fsum(weights[term_id] for term_id in hits.elements())
                    for hits in hits_per_doc
                ],
                "terms": pa.array(
                    [list(hits) for hits in hits_per_doc], pa.list_(pa.int32())
                ),
                "counts": pa.array(
                    [list(hits.values()) for hits in hits_per_doc], pa.list_(pa.int32())
                ),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_schema.names} | match_cols
            )

    passthrough_schema = docs.drop("text").schema
    match_schema = "n_words bigint, n_hits bigint, weight double, terms array<int>, counts array<int>"
    return docs.mapInArrow(
        match_batches, f"{passthrough_schema.toDDL()}, {match_schema}"
    )


def _find_discriminative_terms(labeled_df: DataFrame) -> DataFrame:
    """Return terms strongly overrepresented in toxic documents, ranked by log-likelihood ratio.

    A stem qualifies only if it has more than one distinct continuation in toxic documents.
    """
    table = letter_table()

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, 2 * NORMALIZE_CHUNK_BYTES):
            vocabulary, codes, offsets = split_words(
                pa.array(normalize_texts(chunk["text"], table))
            )
            doc_indices, word_codes = distinct_pairs(run_indices(offsets), codes)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            toxic_counts = np.bincount(word_codes[is_toxic], minlength=len(vocabulary))
            clean_counts = np.bincount(word_codes) - toxic_counts
            yield pa.record_batch(
                {"word": vocabulary, "toxic": toxic_counts, "clean": clean_counts}
            )

    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = labeled_df.mapInArrow(
        count_doc_frequencies, "word string, toxic bigint, clean bigint"
    )
    word_counts = settle(word_counts.groupBy("word").agg(*sum_exprs), "words")
    total_toxic, total_clean = (
        (total or 0) + 1 for total in word_counts.agg(*sum_exprs).first()
    )

    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = (
        when(F.length(word) >= n, concat(word[1:n], lit("*"))) for n in _STEM_LENGTHS
    )
    candidate_terms = explode(
        array_compact(array(when(F.length(word) <= 40, word), *stems))
    )
    next_letter = when(toxic > 0, substring(word, F.length("term"), 1))

    def llr_component(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    return (
        word_counts.withColumn("term", candidate_terms)
        .groupBy("term")
        .agg(*sum_exprs, (F.min(next_letter) < F.max(next_letter)).alias("branches"))
        .filter(col("branches") | ~col("term").endswith("*"))
        .filter(toxic / total_toxic >= _MIN_LIFT * clean / total_clean)
        .select(
            "term",
            (
                llr_component(toxic, total_toxic) + llr_component(clean, total_clean)
            ).alias("evidence"),
        )
        .filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(desc("evidence"), "term")
    )


def _fit_logistic_regression(
    examples: pa.Table, prior: np.ndarray, l1_penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights using projected Adam.

    Weights are L2-regularized towards ``prior`` and L1-regularized by the per-term ``l1_penalty``,
    so a word that merely co-occurs with insults ends up with zero weight.
    """
    term_lists = examples["terms"].combine_chunks()
    row_indices = pc.list_parent_indices(term_lists).to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    term_freqs = (
        pc.list_flatten(examples["counts"]).to_numpy()
        * examples["scale"].to_numpy()[row_indices]
    )
    labels = examples["toxic"].to_numpy()
    params = np.append(prior, -2.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_FIT_STEPS):
        weights = params[:-1]
        logits = params[-1] + np.bincount(
            row_indices, term_freqs * weights[term_ids], len(labels)
        )
        errors = 1 / (1 + np.exp(-logits)) - labels
        penalty_grad = l1_penalty + (weights - prior) / _WEIGHT_SPREAD**2
        grad = np.append(
            np.bincount(term_ids, term_freqs * errors[row_indices], len(prior))
            + penalty_grad,
            errors.sum(),
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        params -= (
            0.3
            * (1 - step / _FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return params[:-1], float(params[-1])
