"""Read and write UTF-8 CSV files with headers, preserving numbers and text on a round trip.

Spark's defaults trim whitespace and escape quotes with a backslash; this module follows RFC 4180.
Null and '' are both written as an empty field and read back as null.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, spark_partition_id, struct, when

from fleetgauge.partitioning.blocks import (
    get_block_number,
    build_skewed_group_predicate,
)
from fleetgauge.runtime import materialize, get_shuffle_partitions
from fleetgauge.schemas import METRICS_SCHEMA, column_names
from fleetgauge.sources.files import HadoopFileSystem, escape_glob_path, input_file_path
from fleetgauge.sources.mounted_csvs import read_mounted_csvs, write_mounted_csvs

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On a local disk Hadoop writes a hidden checksum file next to each file, and verification fails
# if a consumer edits the export. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Unless skewed, a series is split into files only at multiples of 2**16 seconds (about 18 hours).
_FILE_BITS = 16

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = rows.write.options(**_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS, emptyValue="")
    writer.partitionBy(*partition_by).csv(path)


def write_series_csvs(
    rows: DataFrame, path: str, names: Sequence[str], *, has_repeats: bool = True
) -> DataFrame | None:
    """Write CSV files partitioned by the ``names`` columns and sorted by ``t_s``.

    A typical flight fits in one file. A series that spans days or is skewed by duplicates may be
    split into several files, written by different tasks, whose names sort chronologically.

    On a mounted file system, returns a file listing so ``read_series_csvs`` can skip discovery.
    Other file systems use Spark's CSV writer, which provides no listing, so None is returned.
    """
    range_keys = [*names, get_block_number("t_s", _FILE_BITS)]
    if has_repeats:
        rows = materialize(rows)
        is_skewed = build_skewed_group_predicate(rows, range_keys, 2**_FILE_BITS)
        if is_skewed is not None:
            rows = rows.withColumn(
                "_piece", when(is_skewed, struct("t_s", spark_partition_id()))
            )
            range_keys.append("_piece")
    # Write cost is per file, so fix the partition count to stop AQE coalescing small partitions.
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *range_keys
    ).drop("_piece")
    sorted_df = partitioned_df.sortWithinPartitions(*names, "t_s")
    fs = HadoopFileSystem(rows.sparkSession, path)
    if fs.is_mounted():
        return write_mounted_csvs(sorted_df, fs.absolute(path), names)
    write_csv(sorted_df, path, names)
    return None


def read_series_csvs(
    spark: SparkSession, path: str, schema: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the output of ``write_series_csvs``, adding the last two directory levels as ``folder``.

    ``schema`` must end with the partition columns. Without the writer's ``files`` listing, the
    driver has to list every file.
    """
    if files is None:
        return read_csv(spark, path, schema).withColumn(
            "folder", _extract_folder(input_file_path())
        )
    return read_mounted_csvs(
        files.withColumn("folder", _extract_folder(col("path"))), schema
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on a mismatched header or value."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    with _batched_listing(spark):
        return reader.schema(schema).csv(escape_glob_path(path))


def write_metrics_csv(
    metrics_df: DataFrame, path: str, fleet: Sequence[str] = ()
) -> None:
    write_csv(metrics_df.select(*fleet, *column_names(METRICS_SCHEMA)), path)


def read_metrics_csv(
    spark: SparkSession, path: str, fleet: Sequence[str] = ()
) -> DataFrame:
    """Read a metrics export. Its string columns are never null, so nulls are restored to ''."""
    schema = ", ".join([*(f"{column} string" for column in fleet), METRICS_SCHEMA])
    return read_csv(spark, path, schema).fillna("")


def _extract_folder(path: Column) -> Column:
    return regexp_extract(path, r"/([^/]+/[^/]+)/[^/]+\z", 1)


@contextmanager
def _batched_listing(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core; Spark defaults to one per directory."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        min(int(original_parallelism), spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
