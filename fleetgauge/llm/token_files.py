"""Bit-packed binary files of token IDs, sorted by ``doc_id``, with random access.

A dataset is a directory of shards plus a Parquet ``index`` that lists them. Token IDs use the
minimum bit width for the vocabulary. All numbers are little-endian. A shard contains, in order:

- blocks of whole documents: their token IDs, LSB first, padded to a multiple of eight tokens;
- the byte offsets and then the token offsets of the blocks, each with a trailing end offset;
- the document IDs and then the token offsets of the documents, with a trailing end offset;
- a footer: ``MAGIC``, the bit width, and the counts of blocks, documents and non-null document IDs.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from fleetgauge.llm.tables import select_id_and_text, text_hash
from fleetgauge.llm.tokenizing import TOKEN_ID_DTYPE, BroadcastTokenizer
from fleetgauge.llm.words import (
    to_binary_array,
    rechunk_batches,
    lengths_to_offsets,
    run_start_mask,
)
from fleetgauge.runtime import create_small_dataframe
from fleetgauge.sources.files import HadoopFileSystem, escape_glob_path

MAGIC = b"TOKBITS1"
BLOCK_IDS = 2**18

_FOOTER_FORMAT = "<8s4q"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SHARD_METADATA_SCHEMA = (
    "shard string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_ids bigint"
)
_INDEX_SCHEMA = f"{_SHARD_METADATA_SCHEMA}, start bigint"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token IDs to a new ``folder``.

    ``folder`` may be a path shared by all executors, or a URI supported by both Spark and pyarrow.
    Each ``doc_id`` range partition becomes a shard. Shards are committed by rename, so task retries
    are idempotent. The index is written last, so a dataset without one is incomplete.

    Null or empty text is encoded as just ``end_id``. Null document IDs sort last, ties are broken
    by text hash, and duplicate rows are preserved. An empty input produces an empty index.
    """
    spark = docs.sparkSession
    if HadoopFileSystem(spark, folder).names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    # Duplicate rows are interchangeable, so salt by source partition to spread skew across shards.
    keyed_df = select_id_and_text(docs, tie=text_hash(), origin=spark_partition_id())
    sort_keys = asc_nulls_last("doc_id"), "tie", "origin"
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_shard, folder=folder, tokenizer=tokenizer, end_id=end_id
    )
    shards = sorted(
        sorted_df.mapInArrow(write_partition, _SHARD_METADATA_SCHEMA).collect()
    )
    offsets = accumulate((shard.n_ids for shard in shards), initial=0)
    index = create_small_dataframe(
        spark, [(*shard, start) for shard, start in zip(shards, offsets)], _INDEX_SCHEMA
    )
    index.coalesce(1).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: its ``doc_id`` range, counts and global token offset ``start``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob_path(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Shard(f"{folder}/{entry['shard']}") as shard:
                yield from shard.documents(entry["start"])

    index = read_index(spark, folder)
    partitioned_index = index.repartition(max(index.count(), 1))
    return partitioned_index.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class Shard:
    """Random-access shard reader that fetches only the bytes needed for a range of tokens."""

    def __init__(self, location: str) -> None:
        filesystem, path = _resolve_filesystem(location)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER_BYTES
        footer = self._file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.startswith(MAGIC):
            self._file.close()
            raise ValueError(f"{location} is not a complete token shard")
        _, self.width, n_blocks, n_docs, n_non_null = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        table_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs, n_docs + 1])
        tables = np.frombuffer(
            self._file.read_at(8 * table_ends[-1], footer_offset - 8 * table_ends[-1]),
            "<i8",
        )
        self._block_bytes, self._block_starts, doc_ids, self.starts = np.split(
            tables, table_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) >= n_non_null)

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the shard's token IDs from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"no ids {start} to {stop} among {self.starts[-1]}")
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            group, group_offset = divmod(start - self._block_starts[block], 8)
            n_bytes = -(-(group_offset + count) // 8) * self.width
            packed = self._file.read_at(
                n_bytes, self._block_bytes[block] + group * self.width
            )
            parts.append(
                unpack_bits(packed, self.width)[group_offset : group_offset + count]
            )
            start += count
        return np.concatenate(parts)

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token IDs of the document at zero-based ``doc_index`` in this shard."""
        return self.ids(self.starts[doc_index], self.starts[doc_index + 1])

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents, one record batch per block."""
        for first_doc, stop_doc in pairwise(
            np.searchsorted(self.starts, self._block_starts)
        ):
            offsets = self.starts[first_doc : stop_doc + 1]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[first_doc:stop_doc],
                    "start": offsets[:-1] + base_offset,
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` into ``width`` bits each (at most 32). Every eight IDs take ``width`` bytes."""
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(groups)), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        bits = groups[:, lane].astype(np.uint64) << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[first_byte + byte] |= (bits >> 8 * byte).astype(np.uint8)
    return np.ascontiguousarray(packed.T).tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``. The result includes any padding."""
    ids = np.empty((len(packed) // width, 8), TOKEN_ID_DTYPE)
    padded = packed + bytes(width + 8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        bits = np.ndarray(len(ids), "<u8", padded, first_byte, (width,))
        ids[:, lane] = (bits >> shift) & (2**width - 1)
    return ids.ravel()


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    chunks = rechunk_batches(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    width = max(tokenizer.largest_id, end_id, 1).bit_length()
    shard_name = f"shard-{TaskContext.get().partitionId():08d}.tokens"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{shard_name}.{uuid.uuid4().hex}"
    doc_id_chunks = []
    doc_sizes = []
    block_bytes = []
    block_sizes = []
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = tokenizer.encode(chunk["text"], end_id)
            doc_id_chunks.append(chunk["doc_id"])
            doc_sizes.append(np.diff(offsets))
            for block in np.split(
                ids, offsets[:-1][run_start_mask(offsets[:-1] // BLOCK_IDS)][1:]
            ):
                block_bytes.append(file.write(pack_bits(block, width)))
                block_sizes.append(len(block))
        doc_ids = pa.concat_arrays(doc_id_chunks)
        non_null_ids = doc_ids.drop_null()
        tables = [
            lengths_to_offsets(block_bytes),
            lengths_to_offsets(block_sizes),
            doc_ids.fill_null(0).to_numpy(),
        ]
        file.write(
            np.concatenate(
                [*tables, lengths_to_offsets(np.concatenate(doc_sizes))]
            ).astype("<i8")
        )
        file.write(
            struct.pack(
                _FOOTER_FORMAT,
                MAGIC,
                width,
                len(block_sizes),
                len(doc_ids),
                len(non_null_ids),
            )
        )
    filesystem.move(temp_path, f"{path}/{shard_name}")
    bounds = (
        non_null_ids.take([0, len(non_null_ids) - 1])
        if len(non_null_ids)
        else pa.nulls(2, pa.int64())
    )
    yield pa.record_batch(
        {
            "shard": [shard_name],
            "first_doc_id": bounds[:1],
            "last_doc_id": bounds[1:],
            "n_docs": [len(doc_ids)],
            "n_ids": [sum(block_sizes)],
        }
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow filesystem and path, mapping Hadoop's ``s3a://`` scheme to ``s3://``."""
    if ":/" not in location:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
