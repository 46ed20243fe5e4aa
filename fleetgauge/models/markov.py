"""Failure probability by time horizon, from a Markov chain over the operating states."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from fleetgauge.runtime import materialize, create_small_dataframe

_SCHEMA = "start_state string, horizon_s bigint, fail_probability double"
_STEPS_PER_CHECKPOINT = 5


def failure_horizon_probability(
    transitions: DataFrame,
    horizons: Sequence[int] = (1, 10, 60, 300, 600),
    max_local_edges: int = 100_000,
) -> DataFrame:
    """Return the probability of reaching FAIL from each state within each horizon, in seconds.

    ``transitions`` comes from ``series.event_transitions``. A fleet normally has few states, so
    the chain is iterated on the driver. State labels are free text, however, so a chain with more
    than ``max_local_edges`` edges falls back to distributed joins.
    """
    edges = materialize(transitions.select("from_state", "to_state", "probability"))
    local_edges = edges.limit(max_local_edges + 1).collect()
    if len(local_edges) > max_local_edges:
        return _propagate_with_joins(edges, horizons)
    return create_small_dataframe(
        edges.sparkSession, _propagate_in_memory(local_edges, horizons), _SCHEMA
    )


def _propagate_in_memory(edges: list[Row], horizons: Sequence[int]) -> list[tuple]:
    start_states = sorted({state for edge in edges for state in edge[:2]} - {"FAIL"})
    state_index = {state: index for index, state in enumerate([*start_states, "FAIL"])}
    source = np.array([state_index[edge.from_state] for edge in edges], dtype=int)
    target = np.array([state_index[edge.to_state] for edge in edges], dtype=int)
    transition_probs = np.array([edge.probability for edge in edges])
    fail_probs, rows = np.zeros(len(state_index)), []
    for step in range(1, max(horizons) + 1):
        fail_probs[state_index["FAIL"]] = 1
        fail_probs = np.bincount(
            source, transition_probs * fail_probs[target], len(state_index)
        ).clip(max=1)
        if step in horizons:
            rows += [
                (state, step, prob)
                for state, prob in zip(start_states, fail_probs.tolist())
            ]
    return rows


def _propagate_with_joins(edges: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Update each state's failure probability to the weighted sum of its successors' (FAIL is 1)."""
    start_states = (
        edges.select(explode(array("from_state", "to_state")).alias("start_state"))
        .filter(col("start_state") != "FAIL")
        .distinct()
    )
    successor_prob = when(col("to_state") == "FAIL", 1.0).otherwise(
        coalesce("chance", lit(0.0))
    )
    fail_probs = start_states.withColumn("chance", lit(0.0))
    result = create_small_dataframe(edges.sparkSession, [], _SCHEMA)
    for step in range(1, max(horizons) + 1):
        fail_probs = (
            edges.join(
                fail_probs.withColumnRenamed("start_state", "to_state"),
                "to_state",
                "left",
            )
            .groupBy(col("from_state").alias("start_state"))
            .agg(
                least(F.sum(col("probability") * successor_prob), lit(1.0)).alias(
                    "chance"
                )
            )
        )
        if step in horizons or step % _STEPS_PER_CHECKPOINT == 0:
            fail_probs = materialize(fail_probs)
        if step in horizons:
            horizon_probs = start_states.join(fail_probs, "start_state", "left").fillna(
                0.0
            )
            result = result.union(
                horizon_probs.select("start_state", lit(step), "chance")
            )
    return result
