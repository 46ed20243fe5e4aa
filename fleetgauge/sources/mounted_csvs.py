"""Read and write many small CSV files in a directory mounted on every executor.

Spark's CSV source adds tens of milliseconds per file: it spawns processes to set permissions, the
driver moves and later lists every file, and each read task opens only a few. Here each task writes
its partition's files in place, and the file listing is kept as a DataFrame that drives the read.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.functions.text import null_as_empty
from fleetgauge.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_BYTES = 2**20
_MAX_FILES_PER_BATCH = 10_000

# Directory names follow the Hive-style partition layout that Spark's readers expect.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_mounted_csvs(rows: DataFrame, folder: str, names: Sequence[str]) -> DataFrame:
    """Create ``folder`` and write one CSV per Spark partition and value of the ``names`` columns.

    Each partition of ``rows`` must be sorted by ``names``. Returns a file listing with the
    ``names`` columns and ``path``.
    """
    dtypes = {column: kind for column, kind in rows.dtypes if column not in names}
    csv_line = concat(
        concat_ws(",", *map(_format_csv_field, dtypes, dtypes.values())), lit("\n")
    )
    listing_schema = rows.select(*names, lit("").alias("path")).schema
    arrow_schema = to_arrow_schema(listing_schema)
    header = _encode_header(dtypes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written_files = []
        for series_key, chunks in groupby(
            _iter_series_chunks(batches), lambda chunk: chunk[0]
        ):
            partition_dir = os.path.join(
                folder, *map(_format_partition_dir, series_key, series_key.values())
            )
            written_files.append(
                series_key
                | {
                    "path": _write_file_atomically(
                        partition_dir, header, (chunk[1] for chunk in chunks)
                    )
                }
            )
            if len(written_files) == _MAX_FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(written_files, arrow_schema)
                written_files = []
        yield pa.RecordBatch.from_pylist(written_files, arrow_schema)

    os.makedirs(folder)
    files_df = materialize(
        rows.select(*names, csv_line.alias("_line")).mapInArrow(
            write_partition, listing_schema
        )
    )
    open(os.path.join(folder, "_SUCCESS"), "xb").close()
    return files_df


def read_mounted_csvs(files_df: DataFrame, schema: str) -> DataFrame:
    """Read the files in a listing returned by ``write_mounted_csvs``.

    Each row also gets its file's ``files_df`` columns, except ``path``. The files must contain the
    remaining columns of ``schema``; a mismatched header or value raises an error.
    """
    data_fields = [
        field
        for field in StructType.fromDDL(schema)
        if field.name not in files_df.columns
    ]
    arrow_schema = to_arrow_schema(StructType(data_fields))
    batch_bytes = _BATCH_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            file_metadata = file_batch.drop_columns("path")
            for chunks in _read_record_batches(
                file_batch["path"].to_pylist(),
                _encode_header(arrow_schema.names),
                batch_bytes,
            ):
                row_metadata = file_metadata.take(
                    np.repeat([*chunks], [*map(_count_csv_rows, chunks.values())])
                )
                columns = [
                    *_parse_csv(b"".join(chunks.values()), arrow_schema),
                    *row_metadata.columns,
                ]
                yield from pa.table(
                    columns, [*arrow_schema.names, *file_metadata.column_names]
                ).to_batches()

    return files_df.mapInArrow(
        read_partition, StructType([*data_fields, *files_df.drop("path").schema])
    )


def _format_csv_field(column: str, kind: str) -> Column:
    if kind != "string":
        return null_as_empty(col(column).cast("string"))
    text = make_valid_utf8(column)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    # Quote a leading '#' because some readers treat such lines as comments.
    needs_quotes = greatest(text.startswith("#"), *map(text.contains, ',"\r\n'))
    return null_as_empty(when(needs_quotes, quoted).otherwise(text))


def _encode_header(columns: Sequence[str]) -> bytes:
    return f"{','.join(columns)}\n".encode()


def _format_partition_dir(name: str, value: object) -> str:
    text = _HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
    return f"{name}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', text)}"


def _iter_series_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer]]:
    """Yield the series key and concatenated CSV lines for each run of rows with the same key."""
    for batch in batches:
        key_columns, lines = batch.drop_columns("_line"), batch["_line"].cast(
            pa.large_binary()
        )
        key_codes = [
            pc.dictionary_encode(column, "encode").indices.to_numpy()
            for column in key_columns
        ]
        run_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        _, offsets, data = lines.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[
            lines.offset + np.append(run_starts, len(lines))
        ]
        for series_key, (start, end) in zip(
            key_columns.take(run_starts).to_pylist(), pairwise(byte_offsets)
        ):
            yield series_key, data[start:end]


def _write_file_atomically(
    folder: str, header: bytes, chunks: Iterator[pa.Buffer]
) -> str:
    """Write a part file atomically under a deterministic name, so task retries are idempotent."""
    task_context = TaskContext.get()
    name = f"part-{task_context.partitionId():06d}.csv"
    path = f"{folder}/{name}"
    temp_path = f"{folder}/.{name}.{task_context.taskAttemptId()}.draft"
    os.makedirs(folder, exist_ok=True)
    with open(temp_path, "wb") as file:
        file.write(header)
        file.writelines(chunks)
    os.replace(temp_path, path)
    return path


def _read_record_batches(
    paths: list[str], header: bytes, batch_bytes: int
) -> Iterator[dict[int, bytes]]:
    """Yield complete CSV records in batches of about ``batch_bytes``, keyed by ``paths`` index."""
    chunks, buffered_bytes = {}, 0
    for file_index, path in enumerate(paths):
        with open(path, "rb") as file:
            if file.readline() != header:
                raise ValueError(
                    f"{path} does not start with the header {header.decode()!r}"
                )
            while text := file.read(batch_bytes) + file.readline():
                parts, quote_count = [text], text.count(b'"')
                while quote_count % 2 and (line := file.readline()):
                    parts.append(line)
                    quote_count += line.count(b'"')
                chunks[file_index] = b"".join(parts)
                buffered_bytes += len(chunks[file_index])
                if buffered_bytes >= batch_bytes:
                    yield chunks
                    chunks, buffered_bytes = {}, 0
    if chunks:
        yield chunks


def _count_csv_rows(text: bytes) -> int:
    return sum(unquoted.count(b"\n") for unquoted in text.split(b'"')[::2])


def _parse_csv(text: bytes, arrow_schema: pa.Schema) -> list[pa.ChunkedArray]:
    # Arrow can miss a delimiter after a NUL, so swap NULs for 0xFF (never valid UTF-8) to parse.
    csv_bytes = _encode_header(arrow_schema.names) + text.replace(b"\0", b"\xff")
    columns = csv.read_csv(
        pa.BufferReader(csv_bytes),
        csv.ReadOptions(use_threads=False, block_size=len(csv_bytes)),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        csv.ConvertOptions(
            column_types=arrow_schema,
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    ).columns
    if b"\0" not in text:
        return columns
    return [
        (
            pc.replace_substring(column, b"\xff", b"\0")
            if column.type == pa.string()
            else column
        )
        for column in columns
    ]
