"""Detect verbatim and edited benchmark items in training text by seed-and-extend alignment.

1. Select each item's rare n-grams as seeds: those that are unlikely to occur by chance, given the
   corpus word frequencies, and that few other items contain. Observed n-gram counts are not used,
   because they would make a widely leaked item look common.
2. Prefilter the corpus with a size-capped Bloom filter, keeping only passages around seed hits.
3. Join passages to items on seed, and align each match with word-level Smith-Waterman.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percent_rank,
    struct,
    substring,
    xxhash64,
)

from fleetgauge.llm.folding import (
    BREAK,
    NORMALIZE_CHUNK_BYTES,
    SPACE,
    normalize_code_points,
    letter_table,
)
from fleetgauge.llm.tables import (
    select_id_and_text,
    filter_documents_by_key,
    settle,
    text_hash,
    sanitize_text,
)
from fleetgauge.llm.words import (
    HASH_MULTIPLIER,
    to_binary_array,
    rechunk_batches,
    to_list_array,
    mix_hashes,
    ngram_hashes,
    lengths_to_offsets,
    positions_in_run,
    run_start_mask,
)
from fleetgauge.partitioning.joins import materialize_with_join_hint
from fleetgauge.runtime import staging_scope

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_FILTER_BYTES = 32 * 2**20

_FREQUENCY_BUCKETS = 2**16
_WORD_BYTES = 8
_ALIGNMENT_TYPE = pa.struct(dict.fromkeys(("score", "start", "end"), pa.int64()))


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting seeds and for reporting an alignment as a leak.

    An n-gram is a seed if its probability at any given position is at most ``max_chance`` and it
    occurs in at most ``max_items`` distinct items. The rarer half of an item's n-grams are always
    seeds.

    A leak must score at least ``min_similarity`` times the score of a verbatim copy, capped at the
    score of ``enough_words`` matching words. It must also reach the score of ``least_words``
    matching words, or of the whole item if that is shorter.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_items: int = 20
    min_similarity: float = 0.4
    least_words: int = 8
    enough_words: int = 40


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) leaked in it.

    The columns are ``doc_id``, ``item_id``, the best alignment's ``score``, ``similarity`` (1 for a
    verbatim copy), ``first_word`` and exclusive ``end_word``, and ``text_hash``. Ties go to the
    earliest alignment. Matching ignores case, accents and punctuation.

    Texts are never truncated. Null and empty texts, and items shorter than a seed, match nothing.
    Null ids are preserved, rows with the same id and text are deduplicated, and other columns are
    ignored. The result is empty if either input is empty.
    """
    texts = select_id_and_text(docs, text_hash=text_hash())
    with staging_scope(docs.sparkSession) as scope:
        items = _prepare_benchmark_items(
            benchmark, _compute_word_frequencies(texts), thresholds.seed_words
        )
        seeds = settle(_select_rare_seeds(items, thresholds), "seeds")
        max_reach = items.agg(F.max("reach")).first()[0] or 1
        passages = _extract_candidate_passages(
            texts, _build_bloom_filter(seeds), thresholds.seed_words, max_reach
        )
        leaks = settle(
            _align_windows(
                _build_alignment_windows(passages, seeds, items), thresholds
            ),
            "leaks",
        )
        scope.keep_last()
    return leaks


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags, preserving all columns."""
    with staging_scope(docs.sparkSession):
        return filter_documents_by_key(
            docs, find_leaks(docs, benchmark, thresholds), "left_anti"
        )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and its earliest end position in ``passage``.

    Each row of the scoring matrix is vectorized, since gaps along it reduce to a running maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(diagonal, row[1:] + GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a polynomial hash of every normalized word, and each text's offset into the hashes."""
    code_points = normalize_code_points(texts.to_pylist(), table)
    is_word_char = code_points > SPACE
    word_starts = np.flatnonzero(is_word_char[1:] & ~is_word_char[:-1]) + 1
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    terms, inverse_powers = (
        np.cumprod(np.broadcast_to(base, len(code_points)))
        for base in (HASH_MULTIPLIER, inverse)
    )
    terms *= code_points * is_word_char
    hashes = mix_hashes(
        np.add.reduceat(terms, word_starts) * inverse_powers[word_starts]
    )
    return hashes, np.append(
        0, np.searchsorted(word_starts, np.flatnonzero(code_points == BREAK))
    )


def _frequency_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _FREQUENCY_BUCKETS).astype(np.int64)


def _compute_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the relative frequency of corpus words in each of a fixed number of hash buckets."""
    table = letter_table()

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_BUCKETS, np.int64)
        for chunk in rechunk_batches(batches, NORMALIZE_CHUNK_BYTES):
            hashes, _ = _hash_words(chunk["text"], table)
            counts += np.bincount(
                _frequency_bucket(hashes), minlength=_FREQUENCY_BUCKETS
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "cell bigint, words bigint"
    )
    counts = (
        _collect_dense_array(
            partial_counts.groupBy("cell").sum("words"), _FREQUENCY_BUCKETS
        )
        + 1 / _FREQUENCY_BUCKETS
    )
    return counts / counts.sum()


def _prepare_benchmark_items(
    benchmark: DataFrame, frequencies: np.ndarray, seed_words: int
) -> DataFrame:
    """Return each item's word hashes, n-gram probabilities and max alignment span (``reach``)."""
    table = letter_table()

    def tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, NORMALIZE_CHUNK_BYTES):
            hashes, offsets = _hash_words(chunk["text"], table)
            word_probs = frequencies[_frequency_bucket(hashes)]
            gram_probs = np.prod(
                [np.roll(word_probs, lag) for lag in range(seed_words)], axis=0
            )
            is_full_gram = positions_in_run(offsets) >= seed_words - 1
            grams = ngram_hashes(hashes, offsets, seed_words).view(np.int64)
            gram_structs = pa.StructArray.from_arrays(
                [grams[is_full_gram], gram_probs[is_full_gram]], ["seed", "chance"]
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "n_words": np.diff(offsets),
                    "item_words": to_binary_array(hashes, offsets),
                    "grams": to_list_array(
                        gram_structs, lengths_to_offsets(is_full_gram)[offsets]
                    ),
                }
            )

    texts = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    items = texts.distinct().mapInArrow(
        tokenize_items,
        "item_id bigint, n_words bigint, item_words binary, "
        "grams array<struct<seed bigint, chance double>>",
    )
    # Beyond this many words, an alignment's gap penalties cancel out its maximum match score.
    reach = col("n_words") * (1 + MATCH // -GAP)
    indexed_items = items.withColumns(
        {"item": monotonically_increasing_id(), "reach": reach}
    )
    return settle(indexed_items, "items")


def _select_rare_seeds(items: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    content_hash = xxhash64("item_words").alias("wording")
    grams = items.select("item", "reach", content_hash, inline("grams")).distinct()
    item_counts = grams.groupBy("seed").agg(count_distinct("wording").alias("items"))
    common_grams = materialize_with_join_hint(
        item_counts.filter(col("items") > thresholds.max_items)
    )
    rarity_window = Window.partitionBy("item").orderBy(
        asc_nulls_first("items"), "chance", "seed"
    )
    is_rare = col("items").isNull() & (col("chance") <= thresholds.max_chance)
    return (
        grams.join(common_grams, "seed", "left")
        .withColumn("is_seed", is_rare | (percent_rank().over(rarity_window) <= 0.5))
        .filter("is_seed")
        .select("seed", "item", "reach")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that sets four bits in one 64-bit block per seed.

    Once the filter reaches ``MAX_FILTER_BYTES``, more seeds only raise the false positive rate.
    """
    n_blocks = min(2 ** (8 * seeds.count()).bit_length(), MAX_FILTER_BYTES // 8)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    blocks = seeds.groupBy(col("seed").bitwiseAND(n_blocks - 1)).agg(
        bit_or(expr(bitmask_sql))
    )
    return _collect_dense_array(blocks, n_blocks).view(np.uint64)


def _probe_bloom_filter(grams: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom[(grams & np.uint64(len(bloom) - 1)).view(np.int64)]
    hit_idx = np.flatnonzero(blocks)
    for shift in range(40, 64, 6):
        hit_idx = hit_idx[blocks[hit_idx] >> (grams[hit_idx] >> shift & 63) & 1 == 1]
    return hit_idx


def _extract_candidate_passages(
    texts: DataFrame, bloom: np.ndarray, seed_words: int, reach: int
) -> DataFrame:
    """Extract the passages around Bloom filter ``hits``, padded by ``reach`` words on each side."""
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
        (letter_table(), bloom)
    )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bloom_blocks = broadcast_lookups.value
        for chunk in rechunk_batches(batches, NORMALIZE_CHUNK_BYTES):
            hashes, offsets = _hash_words(chunk["text"], table)
            grams = ngram_hashes(hashes, offsets, seed_words)
            hit_idx = _probe_bloom_filter(grams, bloom_blocks)
            hit_doc = np.searchsorted(offsets, hit_idx, "right") - 1
            is_first_hit = run_start_mask(hit_doc) | run_start_mask(
                (hit_idx - offsets[hit_doc]) // (2 * reach)
            )
            hit_offsets = np.append(np.flatnonzero(is_first_hit), len(hit_idx))
            passage_doc = hit_doc[is_first_hit]
            starts = np.maximum(hit_idx[is_first_hit] - reach, offsets[passage_doc])
            lengths = (
                np.minimum(
                    hit_idx[hit_offsets[1:] - 1] + reach, offsets[passage_doc + 1]
                )
                - starts
            )
            passage_offsets = lengths_to_offsets(lengths)
            words = hashes[
                np.repeat(starts, lengths) + positions_in_run(passage_offsets)
            ]
            hits = [
                grams[hit_idx].view(np.int64),
                hit_idx - np.repeat(starts, np.diff(hit_offsets)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(passage_doc),
                    "text_hash": chunk["text_hash"].take(passage_doc),
                    "start": starts - offsets[passage_doc],
                    "words": to_binary_array(words, passage_offsets),
                    "hits": to_list_array(
                        pa.StructArray.from_arrays(hits, ["seed", "place"]), hit_offsets
                    ),
                }
            )

    passages = texts.mapInArrow(
        extract_passages,
        "doc_id bigint, text_hash bigint, start bigint, words binary, "
        "hits array<struct<seed bigint, place bigint>>",
    )
    return settle(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )


def _build_alignment_windows(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Return, for each item, the passage slices that an alignment through its seeds can cover."""
    position, reach = col("place"), col("reach")
    matches = (
        passages.select("passage", inline("hits"))
        .join(materialize_with_join_hint(seeds), "seed")
        .groupBy("passage", "item", floor(position / (4 * reach)))
        .agg(
            F.min(position - reach).alias("low"), F.max(position + reach).alias("high")
        )
    )
    window_start = greatest("low", lit(0))
    byte_offset, byte_length = (
        (n_words * _WORD_BYTES).cast("int")
        for n_words in (window_start, col("high") - window_start)
    )
    window = substring("words", byte_offset + 1, byte_length).alias("window")
    return (
        matches.join(passages, "passage")
        .select(
            "doc_id",
            "text_hash",
            "item",
            (col("start") + window_start).alias("start"),
            window,
        )
        .join(materialize_with_join_hint(items.drop("grams")), "item")
    )


def _align_windows(windows: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    @arrow_udf("struct<score bigint, start bigint, end bigint>")
    def align_udf(items: pa.Array, passages: pa.Array, needed: pa.Array) -> pa.Array:
        columns = items.to_pylist(), passages.to_pylist(), needed.to_pylist()
        return pa.array(list(map(_align_item, *columns)), _ALIGNMENT_TYPE)

    n_words = col("n_words")
    required_words = least(
        n_words * thresholds.min_similarity, lit(thresholds.enough_words)
    )
    min_score = MATCH * greatest(
        required_words, least(n_words, lit(thresholds.least_words))
    )
    ranked_alignment = struct(
        (-col("found.score")).alias("rank"),
        col("found.score").alias("score"),
        (col("found.score") / (MATCH * n_words)).alias("similarity"),
        (col("start") + col("found.start")).alias("first_word"),
        (col("start") + col("found.end")).alias("end_word"),
    )
    return (
        windows.withColumn(
            "found", explode(array(align_udf("item_words", "window", min_score)))
        )
        .filter("found.score > 0")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min(ranked_alignment).alias("best"))
        .select("doc_id", "item_id", "best.*", "text_hash")
        .drop("rank")
    )


def _align_item(
    item_words: bytes, window: bytes, needed: float
) -> tuple[int, int, int]:
    """Return the best alignment's ``(score, start, end)``, or zeros if it scores below ``needed``."""
    item = np.frombuffer(item_words, "<u8")
    passage = np.frombuffer(window, "<u8")
    passage_vocab = set(passage.tolist())
    if MATCH * sum(word in passage_vocab for word in item.tolist()) >= needed:
        score, end = smith_waterman(item, passage)
        if score >= needed:
            return score, end - smith_waterman(item[::-1], passage[:end][::-1])[1], end
    return 0, 0, 0


def _collect_dense_array(entries: DataFrame, size: int) -> np.ndarray:
    """Collect at most ``size`` ``(index, value)`` rows into a dense array on the driver."""
    indices, values = (column.to_numpy() for column in entries.toArrow().columns)
    dense = np.zeros(size, np.int64)
    dense[indices] = values
    return dense
