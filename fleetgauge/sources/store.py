"""Versioned output storage with atomic multi-table commits.

A job writes plain Parquet or CSV into new directories and then publishes them by adding one small
numbered JSON file under ``_commits``. Readers use the highest-numbered commit. A job that fails
partway publishes nothing, and a rerun replaces what readers see. Files are never modified or
deleted, so readers get snapshot isolation. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from fleetgauge.runtime import new_scratch_path, staging_scope
from fleetgauge.sources.files import HadoopFileSystem, escape_glob_path

_TOMBSTONE_COL = "_removed"
_PART_NO_COL = "_part_no"

# Appends and upserts add parts to a table; beyond this many, the newest are compacted into one.
_MAX_PARTS = 8


class Snapshot:
    """The outputs of a store as of one commit."""

    def __init__(
        self, spark: SparkSession, root: str, outputs: dict, progress: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.outputs = outputs
        self.progress = progress

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def location(self, name: str) -> str:
        """Return the directory of an export, report or model."""
        return f"{self.root}/{self._output(name)['parts'][-1]}"

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Raise ``FileNotFoundError`` if it was never published."""
        metadata = self._output(name)
        if "schema" not in metadata:
            raise ValueError(
                f"'{name}' is no table; its files are in {self.location(name)}"
            )
        df = self._merged(metadata, metadata["parts"])
        return (
            df.filter(col(_TOMBSTONE_COL).isNull()).drop(_TOMBSTONE_COL)
            if metadata["keys"]
            else df
        )

    def _output(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(
                f"{self.root} holds no '{name}'; run the job that writes it"
            )
        return self.outputs[name]

    def _scan(self, schema: StructType, *parts: str) -> DataFrame:
        paths = (escape_glob_path(f"{self.root}/{part}") for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def _merged(self, metadata: dict, parts: list[str]) -> DataFrame:
        """Merge ``parts`` on read, keeping only the latest row per key if the table has keys."""
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]
        if not keys:
            return self._scan(schema, *parts)
        schema.add(_TOMBSTONE_COL, "boolean")
        base_df, *delta_dfs = (self._scan(schema, part) for part in parts)
        if not delta_dfs:
            return base_df
        numbered_dfs = (
            df.withColumn(_PART_NO_COL, lit(part_no))
            for part_no, df in enumerate(delta_dfs)
        )
        changes_df = latest_df = reduce(DataFrame.unionByName, numbered_dfs)
        if len(delta_dfs) > 1:
            latest_df = _deduplicate(
                changes_df, Window.partitionBy(*keys).orderBy(desc(_PART_NO_COL))
            )
        unchanged_df = base_df.join(changes_df, keys, "left_anti")
        return unchanged_df.unionByName(latest_df.drop(_PART_NO_COL)).select(
            *schema.names
        )


class Commit(Snapshot):
    """An open transaction that can read its own writes before they are published."""

    def folder(self, name: str) -> str:
        """Return a new directory for the caller to write to, replacing the output ``name``."""
        self.outputs[name] = {"parts": [_new_part_path(name)]}
        return self.location(name)

    def pin(self, name: str, settings: object) -> None:
        """Record the settings that stored results depend on. Raise ``ValueError`` on a mismatch."""
        if self.progress.setdefault(name, settings) != settings:
            raise ValueError(
                f"the store follows {self.progress[name]}; use a new store"
            )

    def withdraw(self, name: str) -> None:
        """Unpublish an output without deleting its files."""
        self.outputs.pop(name, None)

    def replace(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Overwrite a table and return the written rows. Pass ``keys`` if upserts will follow."""
        self.withdraw(name)
        return self.upsert(name, df, keys) if keys else self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the written rows."""
        return self._add(name, df, df.schema, keys=[])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        *,
        version: Sequence[str] = (),
        rivals: DataFrame | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows by non-null ``keys`` and return the written rows.

        Only the delta is written, regardless of table size. ``df`` must be unique by ``keys``.
        With ``version`` columns, an incoming row is dropped if the stored row has a higher version.
        Conflicts are resolved on write, so readers never compare versions; ``rivals`` optionally
        limits the stored rows to compare against. Keys in ``replacing`` but not ``df`` are deleted.
        """
        if version and name in self:
            existing_df = self.read(name) if rivals is None else rivals
            versions_df = existing_df.select(*keys, struct(*version).alias("_stored"))
            is_current = ~(col("_stored") > struct(*version)).eqNullSafe(True)
            df = (
                df.join(versions_df, list(keys), "left")
                .filter(is_current)
                .select(df.columns)
            )
        delta_df = df.withColumn(_TOMBSTONE_COL, lit(None).cast("boolean"))
        if replacing is not None:
            tombstones_df = replacing.select(*keys, lit(True).alias(_TOMBSTONE_COL))
            combined_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
            tombstones_last = Window.partitionBy(*keys).orderBy(
                asc_nulls_first(_TOMBSTONE_COL)
            )
            delta_df = _deduplicate(combined_df, tombstones_last)
        written_df = self._add(name, delta_df, df.schema, list(keys))
        return written_df.filter(col(_TOMBSTONE_COL).isNull()).drop(_TOMBSTONE_COL)

    def _add(
        self, name: str, df: DataFrame, schema: StructType, keys: list[str]
    ) -> DataFrame:
        metadata = {"schema": schema.jsonValue(), "keys": keys, "parts": []}
        existing = self.outputs.get(name, metadata)
        if _describe_schema(existing) != _describe_schema(metadata):
            raise ValueError(
                f"'{name}' holds {_describe_schema(existing)}, which {_describe_schema(metadata)} does not fit"
            )
        parts = existing["parts"]
        if len(parts) >= _MAX_PARTS:
            parts = self._folded(name, metadata, parts)
        part = self._write(name, df, keys)
        self.outputs[name] = metadata | {"parts": [*parts, part]}
        return self._scan(df.schema, part)

    def _folded(self, name: str, metadata: dict, parts: list[str]) -> list[str]:
        """Compact from the first part that is no larger than all newer parts combined.

        This size-tiered policy means that large parts are rarely rewritten.
        """
        fs = HadoopFileSystem(self.spark, self.root)
        sizes = [fs.size(f"{self.root}/{part}") for part in parts]
        for index, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[index + 1 :]):
                # Tombstones are only needed while an older part may still contain their keys.
                compacted_df = (
                    self._merged(metadata, parts[index:]) if index else self.read(name)
                )
                return [
                    *parts[:index],
                    self._write(name, compacted_df, metadata["keys"]),
                ]
        return parts

    def _write(self, name: str, df: DataFrame, keys: list[str]) -> str:
        part = _new_part_path(name)
        (df.sortWithinPartitions(*keys) if keys else df).write.parquet(
            f"{self.root}/{part}"
        )
        return part


class Store:
    """A directory of named tables and exports on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._seen = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which is empty before the first commit."""
        return Snapshot(self.spark, self.root, **self._latest())

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def location(self, name: str) -> str:
        return self.snapshot().location(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically publish everything written in the ``with`` block, unless the block raises.

        Intermediate results staged inside the block are cleaned up when it exits.
        """
        commit = Commit(self.spark, self.root, **self._latest())
        path = self._commit_path(self._seen + 1)
        with staging_scope(self.spark):
            yield commit
        manifest = {"outputs": commit.outputs, "progress": commit.progress}
        self._files.create_text(path, json.dumps(manifest, indent=1))

    def superseded(self) -> list[str]:
        """List directories not referenced by the latest commit, for a retention policy to delete.

        Call this only while no job is writing, because uncommitted directories are listed too.
        """
        active_parts = {
            part
            for output in self.snapshot().outputs.values()
            for part in output["parts"]
        }
        return sorted(
            f"{self.root}/{name}/{entry}"
            for name in self._files.names_in(self.root)
            if not name.startswith("_")
            for entry in self._files.names_in(f"{self.root}/{name}")
            if entry.startswith("version-") and f"{name}/{entry}" not in active_parts
        )

    def _commit_path(self, commit_id: int) -> str:
        return f"{self.root}/_commits/{commit_id:010d}.json"

    def _latest(self) -> dict:
        # Commit IDs are contiguous, so exponential search finds the latest without a listing.
        stride = 1
        while stride:
            if self._files.exists(self._commit_path(self._seen + stride)):
                self._seen += stride
                stride *= 2
            else:
                stride //= 2
        if self._seen == 0:
            return {"outputs": {}, "progress": {}}
        return json.loads(self._files.read_text(self._commit_path(self._seen)))


def scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the cluster's shared scratch directory."""
    return Store(spark, new_scratch_path(spark, label))


def _new_part_path(name: str) -> str:
    return f"{name}/version-{uuid.uuid4().hex}"


def _describe_schema(metadata: dict) -> str:
    return f"{StructType.fromJson(metadata['schema']).simpleString()} keyed by {metadata['keys']}"


def _deduplicate(df: DataFrame, window: WindowSpec) -> DataFrame:
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
