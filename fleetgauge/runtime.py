"""Spark session setup and fault-tolerant materialization of intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources.files import HadoopFileSystem

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_JOBS = 8

_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName("fleetgauge")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_SESSION_DEFAULTS | (conf or {})).getOrCreate()
    partitions_key = "spark.sql.shuffle.partitions"
    if _is_local_mode(spark) and spark.conf.get(partitions_key, None) is None:
        spark.conf.set(partitions_key, spark.sparkContext.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for reuse across writes. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def stage(
    rows: DataFrame, prefix: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet. Suited to large results that benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.options(**options or {}).parquet(path)
    _staged_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


class StagingScope:
    """Tracks the directories created by ``stage`` inside one ``with`` block."""

    def __init__(self, spark: SparkSession) -> None:
        self.paths: list[str] = []
        self._spark = spark
        self._outer_paths = _staged_paths.get([])

    def keep_last(self) -> None:
        """Transfer the latest directory (the block's result) to the enclosing scope, if any."""
        self._outer_paths.append(self.paths.pop())

    def remove_all_but_last(self, num_to_keep: int = 1) -> None:
        while len(self.paths) > num_to_keep:
            path = self.paths.pop(0)
            HadoopFileSystem(self._spark, path).remove_own_folder(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[StagingScope]:
    """Track the directories created by ``stage`` in the ``with`` block and delete them on exit."""
    scope = StagingScope(spark)
    token = _staged_paths.set(scope.paths)
    try:
        yield scope
    finally:
        _staged_paths.reset(token)
        scope.remove_all_but_last(0)


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value so that it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model's results.

    Converting through Arrow avoids running a Python task to read them.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
