"""Helpers for paths and small control files on any file system Spark is configured to use."""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    url_decode,
)

MAX_LISTED_FILES = 1_000


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI reported by Spark to a URL-decoded path without scheme or host."""
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def input_file_path() -> Column:
    """Return the decoded path of each row's source file."""
    return uri_to_path(col("_metadata.file_path")).alias("path")


def list_scan_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of every file in a scan, including empty files that Spark never reads.

    Converts Spark's existing file listing to a DataFrame without leaving the JVM.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        uri_to_path(col("value")).alias("path")
    )


def prefilter_by_files(scan: DataFrame, target_files_df: DataFrame) -> DataFrame:
    """Prune a scan using the ``path`` and ``modified`` columns of ``target_files_df``.

    Filters by path for up to ``MAX_LISTED_FILES`` files. Beyond that, filters only by their
    earliest modification time, so the scan may include other files.
    """
    path_rows = target_files_df.select("path").take(MAX_LISTED_FILES + 1)
    if len(path_rows) <= MAX_LISTED_FILES:
        return scan.filter(input_file_path().isin([row.path for row in path_rows]))
    min_modified = timestamp_micros(
        lit(target_files_df.agg(F.min(unix_micros("modified"))).first()[0])
    )
    return scan.filter(col("_metadata.file_modification_time") >= min_modified)


class HadoopFileSystem:
    """Thin wrapper for Hadoop FileSystem operations that have no DataFrame API equivalent."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def is_mounted(self) -> bool:
        """Return whether this is a local disk or network mount that supports direct file I/O."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute form of ``path``, without scheme or host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def any_match(self, pattern: str) -> bool:
        return len(self._system.globStatus(self._path(pattern)) or ()) > 0

    def size(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job")

    def remove_own_folder(self, folder: str) -> None:
        """Delete ``folder`` recursively. Use only for scratch directories created by this run."""
        self._system.delete(self._path(folder), True)
