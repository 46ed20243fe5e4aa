"""Readers for input tables, each a ``<name>.parquet`` file or directory in one data directory."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.schemas import INPUT_TABLE_SCHEMAS
from fleetgauge.sources.files import HadoopFileSystem, escape_glob_path, input_file_path


class Tables(Protocol):
    """A source of input tables: a ``DataFolder``, or the ``Store`` of an upstream job."""

    def __contains__(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame:
        """Read a table. Raise ``FileNotFoundError`` if it does not exist."""


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def __contains__(self, name: str) -> bool:
        table_path = f"{self.path}/{name}.parquet"
        return name in INPUT_TABLE_SCHEMAS and HadoopFileSystem(
            self.spark, table_path
        ).exists(table_path)

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(f"{self.path} holds no table '{name}'")
        return read_table(self.spark, self.path, name)

    def files(self, name: str) -> DataFrame:
        """List each table file's ``path``, ``size`` and ``modified`` time without opening it."""
        files_df = self.spark.read.load(
            escape_glob_path(f"{self.path}/{name}.parquet"), "binaryFile"
        )
        metadata_cols = col("length").alias("size"), col("modificationTime").alias(
            "modified"
        )
        return files_df.select(input_file_path(), *metadata_cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that processes each new file once."""
    path = f"{data_dir}/{name}.parquet"
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"no table at {path}")
    if not fs.is_folder(path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{escape_glob_path(data_dir)}/{{{name}}}.parquet"
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
