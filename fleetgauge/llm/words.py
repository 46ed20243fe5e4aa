"""Vectorized word tokenization within a task, processed in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20

# Sentinel hash for a text boundary, and an odd multiplier for hash mixing.
BOUNDARY_HASH = np.uint64(0x243F6A8885A308D3)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTES_PER_ROW = 64


class TokenizedTexts(NamedTuple):
    """Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``; each code indexes ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    encoded = tokens.filter(is_word).dictionary_encode()
    empties_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - empties_before
    )


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word, left-padding each text."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = hashes
    for _ in range(n - 1):
        ngrams = np.roll(ngrams, 1)
        ngrams[starts] = BOUNDARY_HASH
        ngrams = mix_hashes(ngrams) + hashes
    return ngrams


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function, used to make sums of hashes order-dependent."""
    mixed = hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_start = run_start_mask(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return sorted_values[is_start], codes


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(major, minor)`` pairs. Values must be below 2**31."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each run of ``values`` as one Arrow binary value, without copying the data."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets; the inverse of ``to_binary_array``."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
    apart_by: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into chunks of about ``chunk_bytes`` of text. Rows are never split.

    Rows with different values in the ``apart_by`` column never share a chunk.
    """
    buffers: dict[object, tuple[list[pa.RecordBatch], int]] = {}
    for batch in batches:
        for key in pc.unique(batch[apart_by]).to_pylist() if apart_by else [None]:
            rows = batch.filter(pc.equal(batch[apart_by], key)) if apart_by else batch
            offsets = lengths_to_offsets(
                pc.binary_length(rows[column]).to_numpy() + _BYTES_PER_ROW
            )
            buffer, used_bytes = buffers.get(key, ([], 0))
            start = 0
            while start < len(rows):
                stop = min(
                    int(
                        np.searchsorted(
                            offsets, offsets[start] + chunk_bytes - used_bytes
                        )
                    ),
                    len(rows),
                )
                buffer.append(rows.slice(start, stop - start))
                start, used_bytes = stop, used_bytes + offsets[stop] - offsets[start]
                if used_bytes >= chunk_bytes:
                    yield pa.concat_batches(buffer)
                    buffer, used_bytes = [], 0
            buffers[key] = buffer, used_bytes
    yield from (pa.concat_batches(buffer) for buffer, _ in buffers.values() if buffer)
