"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
)

from fleetgauge.llm.tables import settle
from fleetgauge.llm.words import factorize_sorted
from fleetgauge.partitioning.salting import build_salt_bucket_count, salted_join

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges``, which has columns ``a`` and ``b``.

    Each component is labelled with one of its node ids. The graph is contracted by merging each
    node into its minimum-hash neighbour (Łącki, Mirrokni and Włodarczyk, 2018) until at most
    ``max_edges_per_task`` edges remain, then a single task finishes with union-find. Each step is
    materialized in the shared staging directory.
    """
    edges = settle(edges.select("a", "b"), "links")
    contractions = []
    while edges.count() > max_edges_per_task:
        node_mapping, edges = _contract_graph(edges, seed=len(contractions))
        contractions.append(node_mapping)
    contracted_labels = edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    labels = settle(contracted_labels, "components")
    for node_mapping in reversed(contractions):
        labels = settle(relabel_components(node_mapping, labels), "components")
    return labels


def relabel_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel each ``component`` in ``members`` that appears as a ``node`` in ``labels``."""
    salt_buckets = build_salt_bucket_count(
        members.groupBy("component").count(), ["component"]
    )
    label_mapping = labels.select(
        col("node").alias("component"), col("component").alias("renamed")
    )
    joined = salted_join(
        members, label_mapping, ["component"], salt_buckets, "node", "left"
    )
    relabelled = joined.withColumn("component", coalesce("renamed", "component"))
    return relabelled.select(members.columns)


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    hashed_endpoints = (
        expr(f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS id)")
        for endpoint in "ab"
    )
    node_mapping = (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("least"),
        )
        .groupBy("node")
        .agg(
            min_by("least.id", "least.rank").alias("component"),
            count("*").alias("count"),
        )
    )
    node_mapping = settle(node_mapping, "contraction")
    salt_buckets = build_salt_bucket_count(node_mapping, ["node"])
    node_mapping = node_mapping.drop("count")
    for endpoint, other in ("ab", "ba"):
        joined = salted_join(
            edges.withColumnRenamed(endpoint, "node"),
            node_mapping,
            ["node"],
            salt_buckets,
            other,
        )
        edges = joined.select(col("component").alias(endpoint), other)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return node_mapping, settle(canonical_edges.filter("a < b").distinct(), "links")


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = factorize_sorted(np.hstack(endpoints).ravel())
    roots = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while roots.size:
        np.minimum.at(parent, roots.max(0), roots.min(0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots = parent[roots]
        roots = roots[:, roots[0] != roots[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
