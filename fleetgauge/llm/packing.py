"""Pack documents into training sequences by best-fit decreasing, and report the optimality gap.

Pieces are hashed into partitions of bounded size, and only their lengths are shuffled for packing.
Dual feasible functions then give a lower bound on the number of sequences each partition needs.
Partitions that exceed their bound are reshuffled and repacked.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fleetgauge.llm.tables import select_id_and_text, settle
from fleetgauge.llm.tokenizing import BroadcastTokenizer
from fleetgauge.llm.words import (
    to_binary_array,
    rechunk_batches,
    lengths_to_offsets,
    run_indices,
    positions_in_run,
)

SEQUENCE_TOKENS = 2048
PIECES_PER_PARTITION = 50_000

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in ("piece_id", "length", *_PLACEMENT_COLUMNS, "partition")
)
_MAX_STEPS = 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only where it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (its index), ``start`` (its offset in the
    document), ``length``, and ``ids`` (little-endian uint32). A null or empty text yields one piece
    containing only ``end_id``. Rows with null or duplicate ids each yield their own pieces.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            ids, doc_offsets = tokenizer.encode(chunk["text"], end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_idx = run_indices(piece_offsets)
            piece_idx = positions_in_run(piece_offsets)
            token_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(token_offsets),
                    "ids": to_binary_array(ids, token_offsets),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_reshuffles: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no padding between pieces.

    ``gap`` is the optimality gap: the number of sequences in the piece's partition minus its lower
    bound. A gap of 0 means the partition is packed optimally, or that one or two pieces fill the
    sequence exactly, in which case some optimal packing also contains that sequence.

    Only ``length`` is read; it must be from 1 to ``capacity``. Other columns are passed through,
    except those replaced by the three output columns. Duplicate rows are packed as separate pieces.
    """
    length = col("length").cast("bigint")
    payload = struct("*").alias("piece")
    indexed_pieces = pieces.drop(*_PLACEMENT_COLUMNS).select(
        monotonically_increasing_id().alias("piece_id"), length, payload
    )
    indexed_pieces = settle(indexed_pieces, "pieces")
    invalid_count_expr = count_if(length.isNull() | ~length.between(1, capacity))
    n_pending, n_invalid = indexed_pieces.agg(
        count_if(length < capacity), invalid_count_expr
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )

    # Start each piece in its own sequence, so the initial packing is just another reshuffle.
    zero = lit(0).cast("bigint")
    placements = indexed_pieces.select("piece_id", "length").withColumns(
        {
            "sequence_id": col("piece_id"),
            "offset": zero,
            "gap": (length < capacity).cast("bigint"),
            "partition": zero,
        }
    )
    for attempt in range(max_reshuffles + 1):
        n_partitions = max(-(-n_pending // partition_pieces), 1)
        partitioned = placements.filter("gap > 0").withColumn(
            "partition", pmod(xxhash64("sequence_id", lit(attempt)), n_partitions)
        )
        repacked = partitioned.groupBy("partition").applyInPandas(
            lambda pdf: _repack_partition(pdf, capacity), _PLACEMENT_SCHEMA
        )
        placements = settle(
            placements.filter("gap = 0").unionByName(repacked), "placements"
        )
        pending_stats = placements.filter("gap > 0").agg(
            count("*"), F.min("partition") < F.max("partition")
        )
        n_pending, spans_multiple_partitions = pending_stats.first()
        if not spans_multiple_partitions:
            break
    # Placements grow with the corpus, so never broadcast. A hash join avoids sorting wide rows.
    return indexed_pieces.join(placements.hint("shuffle_hash"), "piece_id").select(
        "piece.*", *_PLACEMENT_COLUMNS
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the fullest bin that fits it, and return each item's bin id and offset.

    A bin's id is the index of its first item in ``lengths``.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            free_size, bin_id = capacity, item_idx
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx], bins_by_free_size[free_size]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing (Fekete and Schepers, 2001).

    A dual feasible function maps lengths so that any set that fits in a bin still fits. The bound
    is the maximum total over the identity and the staircase functions of up to ``_MAX_STEPS``
    steps, each applied after every threshold that drops small lengths and rounds their complements
    up.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    dual_functions = [sizes]
    for steps in range(1, _MAX_STEPS + 1):
        level, remainder = np.divmod((steps + 1) * sizes, capacity)
        dual_functions.append(level * np.where(remainder, steps + 1, steps))
    lower_cutoffs = np.arange(capacity // 2 + 1)
    upper_cutoffs = capacity - lower_cutoffs + 1
    n_rounded_up = len(lengths) - lengths_to_offsets(counts)[upper_cutoffs]
    bound = 0
    for values in dual_functions:
        prefix_sums = lengths_to_offsets(counts * values)
        bound = max(
            bound,
            (
                n_rounded_up
                - (prefix_sums[lower_cutoffs] - prefix_sums[upper_cutoffs])
                // values[-1]
            ).max(),
        )
    return int(bound)


def _repack_partition(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack a partition of complete sequences, unless that would increase the sequence count."""
    pdf = pdf.sort_values(
        ["length", "piece_id"], ascending=[False, True], ignore_index=True
    )
    bins, offsets = pack_best_fit(pdf["length"].tolist(), capacity)
    if len(set(bins)) <= pdf["sequence_id"].nunique():
        pdf = pdf.assign(sequence_id=pdf["piece_id"].to_numpy()[bins], offset=offsets)
    sequences = pdf.groupby("sequence_id")["length"]
    is_exact_fit = (sequences.transform("sum") == capacity) & (
        sequences.transform("size") <= 2
    )
    gap = sequences.ngroups - bin_count_lower_bound(pdf["length"].to_numpy(), capacity)
    return pdf.assign(gap=np.where(is_exact_fit, 0, gap))
