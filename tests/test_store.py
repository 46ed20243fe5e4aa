"""Tests for commits, upserts and compaction in the output store."""

import random
from pathlib import Path

import pytest

from fleetgauge.runtime import get_shared_dir, create_small_dataframe, stage
from fleetgauge.sources.store import Store
from tests.support import get_physical_plan, collect_sorted_rows


def pairs(spark, *rows: tuple):
    return create_small_dataframe(spark, list(rows), "key bigint, value bigint")


def test_reading_missing_table_raises(store):
    assert "a" not in store
    with pytest.raises(FileNotFoundError, match="holds no 'a'"):
        store.read("a")


def test_interrupted_commit_publishes_nothing(spark, store):
    with store.commit() as commit:
        commit.replace("a", pairs(spark, (1, 1)))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace("a", pairs(spark, (2, 2)))
        commit.replace("b", pairs(spark, (2, 2)))
        raise InterruptedError
    reopened_store = Store(spark, store.root)
    assert (
        collect_sorted_rows(reopened_store.read("a")) == [(1, 1)]
        and "b" not in reopened_store
    )


def test_replace_does_not_affect_existing_readers_or_unrelated_files(spark, tmp_path):
    root = tmp_path / "out [1]*"
    root.mkdir()
    (root / "notes.txt").write_text("mine")
    store = Store(spark, str(root))
    with store.commit() as commit:
        original_df = commit.replace("a", pairs(spark, (1, 1)))
    original_path = store.location("a")
    with store.commit() as commit:
        commit.replace("a", pairs(spark, (2, 2)))
    assert collect_sorted_rows(original_df) == [(1, 1)] and collect_sorted_rows(
        store.read("a")
    ) == [(2, 2)]
    assert store.superseded() == [original_path]
    assert (root / "notes.txt").read_text() == "mine"


def test_rejects_conflicting_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit():
        with Store(spark, store.root).commit() as concurrent_commit:
            concurrent_commit.progress["writer"] = "other"
    assert store.snapshot().progress == {"writer": "other"}


def test_rejects_mismatched_schema_or_upsert_keys(spark, store):
    with store.commit() as commit:
        commit.append("a", pairs(spark, (1, 1)))
        with pytest.raises(ValueError, match="does not fit"):
            commit.append("a", spark.range(1))
        with pytest.raises(ValueError, match="does not fit"):
            commit.upsert("a", pairs(spark, (1, 2)), ["key"])


def test_small_commits_are_compacted_into_few_parts(spark, store):
    rng, expected_latest, expected_max, expected_appended = random.Random(0), {}, {}, []
    for _ in range(12):
        updates = {key: rng.randrange(100) for key in rng.sample(range(12), 4)}
        deleted_keys = rng.sample(range(12), 3)
        updates_df = pairs(spark, *updates.items())
        with store.commit() as commit:
            commit.upsert(
                "latest",
                updates_df,
                ["key"],
                replacing=pairs(spark, *zip(deleted_keys, deleted_keys)),
            )
            commit.upsert("greatest", updates_df, ["key"], version=["value"])
            commit.append("appended", updates_df)
        expected_latest = {
            key: value
            for key, value in expected_latest.items()
            if key not in deleted_keys
        } | updates
        expected_max |= {
            key: max(value, expected_max.get(key, 0)) for key, value in updates.items()
        }
        expected_appended += updates.items()
    assert collect_sorted_rows(store.read("latest")) == sorted(expected_latest.items())
    assert collect_sorted_rows(store.read("greatest")) == sorted(expected_max.items())
    assert collect_sorted_rows(store.read("appended")) == sorted(expected_appended)
    scan_count = get_physical_plan(store.read("greatest")).count("ReadSchema")
    assert scan_count == 2 * len(store.snapshot().outputs["greatest"]["parts"]) - 1
    assert all(len(table["parts"]) <= 8 for table in store.snapshot().outputs.values())


def test_commit_cleans_up_only_its_own_staged_data(spark, store):
    prestaged_df = stage(pairs(spark, (1, 1)), "kept")
    with store.commit() as commit:
        commit.replace("a", stage(prestaged_df, "passing"))
    assert (
        collect_sorted_rows(prestaged_df)
        == collect_sorted_rows(store.read("a"))
        == [(1, 1)]
    )
    assert not list(Path(get_shared_dir(spark)).glob("passing-*"))
