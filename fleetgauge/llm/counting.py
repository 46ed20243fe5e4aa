"""Corpus-wide n-gram counts, joined back to every text chunk that contains the n-gram.

This is a group-by followed by a join, with rows packed into arrays. Each chunk pre-aggregates its
n-grams and range-partitions their hashes into buckets. Each bucket sums the counts and returns the
totals in the same order, so keys are shuffled only once. An n-gram costs one entry per chunk
regardless of its frequency, and both chunks and buckets are bounded in size. Nothing is broadcast.
As the number of buckets grows, fewer entries share a row; the worst case is one entry per row, as
in a plain join.

N-grams are identified by 64-bit hashes. Among a trillion distinct n-grams, about one in twenty
million collides with another and shares its count.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.tables import settle
from fleetgauge.llm.words import (
    to_binary_array,
    rechunk_batches,
    to_list_array,
    lengths_to_offsets,
    factorize_sorted,
    run_start_mask,
    split_words,
    from_binary_array,
)

CHUNK_BYTES = 5 * 2**20
BUCKET_WORDS = 800_000


class DocumentChunk(NamedTuple):
    """A batch of documents: their non-text columns, and word hashes delimited by ``offsets``."""

    rows: pa.RecordBatch
    hashes: np.ndarray
    offsets: np.ndarray


# Returns a chunk's distinct keys in ascending order, and a row of one or more counts per key.
ChunkCounter = Callable[[DocumentChunk], tuple[np.ndarray, np.ndarray]]


def encode_chunks(docs: DataFrame, apart_by: str | None = None) -> DataFrame:
    """ASCII-lowercase ``text``, split it into words once, and store it dictionary-encoded.

    Returns one row per chunk, with ``chunk_id``, ``n_docs``, ``n_words``, and the other columns of
    ``docs`` nested in ``rows``.
    """
    chunk_bytes = CHUNK_BYTES

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, chunk_bytes, apart_by=apart_by):
            vocabulary, codes, offsets = split_words(
                pc.ascii_lower(chunk["text"]).cast("string")
            )
            joined_vocabulary = pc.binary_join(
                to_list_array(vocabulary, [0, len(vocabulary)]), " "
            )[0]
            byte_planes = np.ascontiguousarray(
                codes.astype("<u4").view("u1").reshape(-1, 4).T
            )
            yield pa.record_batch(
                {
                    "n_docs": [len(chunk)],
                    "n_words": [len(codes)],
                    "rows": to_list_array(
                        chunk.drop_columns("text").to_struct_array(), [0, len(chunk)]
                    ),
                    "vocabulary": [
                        zstandard.compress(joined_vocabulary.as_buffer(), 1)
                    ],
                    "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
                    "offsets": [offsets.astype("<i8").tobytes()],
                }
            )

    row_schema = docs.drop("text").schema.simpleString()
    schema = (
        f"n_docs bigint, n_words bigint, rows array<{row_schema}>, "
        "vocabulary binary, codes binary, offsets binary"
    )
    chunks = docs.mapInArrow(encode_batches, schema)
    return settle(
        chunks.withColumn("chunk_id", monotonically_increasing_id()), "chunks"
    )


def aggregate_corpus_counts(chunks: DataFrame, counter: ChunkCounter) -> DataFrame:
    """Sum the counts from ``counter`` across all chunks, for use in ``map_chunks_with_counts``.

    The column ``n_keys`` sums to the number of distinct keys with a positive count.
    """
    total_words = chunks.agg(F.sum(col("n_words") + col("n_docs"))).first()[0] or 0
    num_buckets = np.uint64(total_words // BUCKET_WORDS + 1)

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            keys, counts = counter(_decode_chunk(row))
            bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int64)
            bucket_offsets = np.append(
                np.flatnonzero(run_start_mask(bucket_ids)), len(keys)
            )
            yield pa.record_batch(
                {
                    "chunk_id": pa.repeat(row["chunk_id"][0], len(bucket_offsets) - 1),
                    "bucket": bucket_ids[bucket_offsets[:-1]],
                    "keys": to_binary_array(keys, bucket_offsets),
                    "counts": encode_varints(
                        counts.ravel(), bucket_offsets * counts.shape[1]
                    ),
                }
            )

    partial_counts = chunks.mapInArrow(
        emit_partial_counts,
        "chunk_id bigint, bucket bigint, keys binary, counts binary",
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts,
        "chunk_id bigint, bucket bigint, totals binary, n_keys bigint",
    )
    return settle(totals, "counts")


def map_chunks_with_counts(
    chunks: DataFrame,
    counts: Sequence[DataFrame],
    func: Callable[[DocumentChunk, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every chunk, passing the totals from each DataFrame in ``counts``.

    Totals are flat arrays, in the order in which the counter returned that chunk's counts.
    """
    num_counters = len(counts)

    def process_chunk(chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        sorted_totals = chunk_totals.sort_by("bucket")
        blobs = (
            sorted_totals.filter(pc.field("tally") == i)["totals"]
            for i in range(num_counters)
        )
        return func(_decode_chunk(chunk), [decode_varints(blob) for blob in blobs])

    tagged_counts = (df.withColumn("tally", lit(i)) for i, df in enumerate(counts))
    totals_by_chunk = reduce(DataFrame.unionByName, tagged_counts).groupBy("chunk_id")
    return (
        chunks.groupBy("chunk_id")
        .cogroup(totals_by_chunk)
        .applyInArrow(process_chunk, schema)
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, one binary value per ``offsets`` slice."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 2**bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], values
    while len(remaining):
        pending = np.flatnonzero(remaining > 127)
        data[positions] = remaining
        data[positions[pending]] |= 128
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the varints in all ``blobs`` into one flat array."""
    data, _ = from_binary_array(blobs, "u1")
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(asked["keys"], "<u8")
    counts = decode_varints(asked["counts"]).reshape(len(keys), -1)
    distinct_keys, key_indices = factorize_sorted(keys)
    has_positive_count = np.zeros(len(distinct_keys), bool)
    for column in counts.T:
        totals = np.bincount(key_indices, column).astype(np.int64)
        column[:] = totals[key_indices]
        has_positive_count |= totals > 0
    return pa.table(
        {
            "chunk_id": asked["chunk_id"],
            "bucket": asked["bucket"],
            "totals": encode_varints(counts.ravel(), offsets * counts.shape[1]),
            "n_keys": np.pad([has_positive_count.sum()], (0, len(asked) - 1)),
        }
    )


def _decode_chunk(row: pa.RecordBatch | pa.Table) -> DocumentChunk:
    vocabulary = zstandard.decompress(row["vocabulary"][0].as_buffer()).split(b" ")
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    byte_planes = np.frombuffer(zstandard.decompress(row["codes"][0].as_buffer()), "u1")
    codes = np.stack(byte_planes.reshape(4, -1), axis=1).view("<u4").ravel()
    rows = pa.RecordBatch.from_struct_array(row["rows"][0].values)
    return DocumentChunk(
        rows, hashes[codes], np.frombuffer(row["offsets"][0].as_py(), "<i8")
    )
