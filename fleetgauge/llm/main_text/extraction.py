"""Train the node classifier and decode its scores into a consistent node selection per page."""

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from fleetgauge.llm.main_text.boosting import TreeEnsemble, fit_trees
from fleetgauge.llm.main_text.dom import DomForest, parse_pages
from fleetgauge.llm.main_text.features import extract_node_features
from fleetgauge.llm.tables import sanitize_text
from fleetgauge.llm.words import (
    to_binary_array,
    rechunk_batches,
    run_indices,
    positions_in_run,
    from_binary_array,
)

MAX_TRAINING_NODES = 120_000

_CHUNK_BYTES = 2**20


def fit_extractor(
    labelled_pages: DataFrame, max_nodes: int = MAX_TRAINING_NODES
) -> TreeEnsemble:
    """Train a main-text node classifier on pages with ``html`` and ground-truth ``text`` columns.

    A node is labelled positive if any text node in its subtree matches a line of ``text``. Training
    uses at most ``max_nodes`` nodes, sampled by hash. Raises ``ValueError`` if there are no pages.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_BYTES, "html"):
            forest = parse_pages(chunk["html"].to_pylist())
            page_offsets = np.append(forest.roots(), len(forest.text))
            page_indices = run_indices(page_offsets)
            main_lines = [
                set(text.split("\n")) - {""} for text in chunk["text"].to_pylist()
            ]
            is_main = np.array(
                [
                    text in main_lines[page_idx]
                    for text, page_idx in zip(forest.text, page_indices)
                ]
            )
            features = np.ascontiguousarray(extract_node_features(forest).T)
            row_offsets = np.arange(len(page_indices) + 1) * features.shape[1]
            yield pa.record_batch(
                {
                    "page": chunk["page"].take(page_indices),
                    "node": positions_in_run(page_offsets),
                    "features": to_binary_array(features.ravel(), row_offsets),
                    "label": forest.below(is_main) > 0,
                }
            )

    text_columns = (sanitize_text(name).alias(name) for name in ("html", "text"))
    pages = labelled_pages.select(xxhash64("html").alias("page"), *text_columns)
    nodes = pages.mapInArrow(
        featurize_batches, "page bigint, node bigint, features binary, label boolean"
    )
    hashed_nodes = nodes.select(
        xxhash64("page", "node").alias("draw"), "features", "label"
    )
    sample = hashed_nodes.orderBy("draw").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("there are no pages to learn from")
    features = from_binary_array(sample["features"], "<f4")[0].reshape(len(sample), -1)
    return fit_trees(np.ascontiguousarray(features.T), sample["label"].to_numpy())


def extract_main_text(pages: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order; ``<br>`` also ends a block. Pages are
    processed independently and never truncated. A null or empty page, or one without main text,
    yields an empty string. All rows and all other columns are preserved.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        results = [pa.array([], pa.string())]
        for chunk in rechunk_batches(
            [pa.record_batch({"html": html})], _CHUNK_BYTES, "html"
        ):
            forest = parse_pages(chunk["html"].to_pylist())
            is_selected = decode(forest, model.log_odds(extract_node_features(forest)))
            spans = (slice(root, forest.end[root]) for root in forest.roots())
            blocks = (
                filter(None, compress(forest.text[span], is_selected[span]))
                for span in spans
            )
            results.append(pa.array(map("\n".join, blocks), pa.string()))
        return pa.concat_arrays(results)

    return pages.withColumn("text", main_text(sanitize_text("html")))


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the most likely node selection that satisfies the tree constraints.

    A selected node must have a selected parent, and a selected element must have a selected child.
    A bottom-up pass computes each subtree's best score given that its root is selected. A top-down
    pass then keeps a node only if it and all its ancestors were chosen.
    """
    scores = log_odds.tolist()
    parents = forest.parent.tolist()
    best_child_score = [0.0 if text else -np.inf for text in forest.text]
    best_child = np.full(len(scores), -1)
    for node in reversed(range(len(scores))):
        scores[node] += min(best_child_score[node], 0)
        parent = parents[node]
        if parent != node:
            scores[parent] += max(scores[node], 0)
            if scores[node] > best_child_score[parent]:
                best_child_score[parent], best_child[parent] = scores[node], node
    is_chosen = (np.array(scores) > 0) | (
        best_child[forest.parent] == np.arange(len(scores))
    )
    return forest.above(~is_chosen) == 0
