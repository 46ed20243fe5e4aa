"""Exact nearest-neighbour search for failures with similar readings in their last minute.

Points are partitioned into cells of bounded size, level by level as in a k-d tree. Searching a
point's own cell gives an upper bound on the distance to its neighbours, so only the other cells
within that radius need to be searched.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    greatest,
    hypot,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.config import VALID_RANGES
from fleetgauge.functions.readings import finite_or_null
from fleetgauge.functions.statistics import row_number_in_group
from fleetgauge.operators.failures import get_first_failure_times
from fleetgauge.partitioning.joins import join_rows_around_anchors
from fleetgauge.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SPLIT_QUANTILES = [0.25, 0.5, 0.75]
_MAX_BROADCAST_SPLITS = 100_000
_MAX_OFFSETS_PER_BATCH = 2_000_000

# Maximum relative jitter added when splitting cells, so that equal values can be separated too.
_JITTER_SCALE = 1e-9


def similar_failures(
    telemetry: DataFrame, count: int = 5, lookback_s: int = 60, cell_size: int = 1024
) -> DataFrame:
    """Return the ``count`` nearest failures for each failed session.

    Each failure is a vector of sensor means over its last ``lookback_s`` seconds, each divided by
    the width of the sensor's valid range. Failures missing a sensor in that window are excluded.
    """
    scaled_means = [
        (avg(finite_or_null(name)) / (high - low)).alias(name)
        for name, (low, high) in VALID_RANGES.items()
    ]
    points = (
        join_rows_around_anchors(
            telemetry,
            get_first_failure_times(telemetry),
            "fail_t",
            before=lookback_s,
            after=0,
        )
        .groupBy("session_id")
        .agg(*scaled_means)
        .dropna()
        .select("session_id", array(*VALID_RANGES).alias("point"))
    )
    return nearest_sessions(points, len(VALID_RANGES), count, cell_size)


def nearest_sessions(
    points: DataFrame, axes: int, count: int, cell_size: int
) -> DataFrame:
    """Return each session's nearest neighbours by Euclidean distance, breaking ties by id.

    Sessions with the same ``point`` are deduplicated into one site. Only its lowest ids can be
    returned as neighbours, so duplicates add no search cost.
    """
    points, k = materialize(points), count + 1
    sites = (
        points.withColumn("place", row_number_in_group("point", "session_id"))
        .filter(col("place") <= k)
        .groupBy("point")
        .agg(
            F.min("session_id").alias("site"),
            collect_list("session_id").alias("members"),
        )
        .withColumn("cell", lit(0).cast("bigint"))
    )
    sites, levels = _split_into_cells(materialize(sites), axes, cell_size)
    candidates = _search_cells(sites, sites, k)
    if levels:
        candidates = materialize(candidates)
        queries = _find_candidate_cells(sites, candidates, levels, axes, k)
        candidates = candidates.unionByName(_search_cells(queries, sites, k))
    top_k = F.slice(sort_array(collect_list(struct("distance", "neighbour_id"))), 1, k)
    nearest = (
        candidates.withColumn(
            "place", row_number_in_group("site", "distance", "neighbour_id")
        )
        .filter(col("place") <= k)
        .groupBy("site")
        .agg(top_k.alias("nearest"))
        .join(sites.select("site", "point"), "site")
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != col("session_id")
    )
    return (
        points.join(nearest, "point")
        .select(
            "session_id",
            posexplode(F.slice(neighbours, 1, count)).alias("index", "other"),
        )
        .select(
            "session_id",
            (col("index") + 1).cast("bigint").alias("neighbour_rank"),
            "other.neighbour_id",
            "other.distance",
        )
    )


def _split_into_cells(
    sites: DataFrame, axes: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split each oversized cell at the quartiles of its highest-variance axis until none remain."""
    coordinates = [col("point")[axis] for axis in range(axes)]
    candidate_splits = [
        struct(
            stddev_pop(value).alias("width"),
            lit(axis).alias("axis"),
            percentile_approx(_add_jitter(value), _SPLIT_QUANTILES, 200).alias("cuts"),
        )
        for axis, value in enumerate(coordinates)
    ]
    levels = []
    while True:
        splits = materialize(
            sites.groupBy("cell")
            .agg(
                F.count("*").alias("sites"),
                array_max(array(*candidate_splits)).alias("split"),
            )
            .filter(col("sites") > cell_size)
            .select("cell", "split.axis", "split.cuts")
        )
        num_splits = splits.count()
        if num_splits == 0:
            return sites, levels
        levels.append(
            broadcast(splits) if num_splits <= _MAX_BROADCAST_SPLITS else splits
        )
        slab = _slab_index(_add_jitter(col("point")[col("axis")]))
        reassigned = sites.join(levels[-1], "cell", "left").withColumn(
            "cell", _child_cell(slab)
        )
        sites = materialize(reassigned.drop("axis", "cuts"))


def _find_candidate_cells(
    sites: DataFrame,
    own_cell_neighbours: DataFrame,
    levels: list[DataFrame],
    axes: int,
    k: int,
) -> DataFrame:
    """Pair each site with every other cell that could hold a nearer neighbour than its own cell.

    The ``outside`` column is the distance from the site to the cell along each axis.
    """
    kth_distance = get(sort_array(collect_list("distance")), k - 1)
    radii = own_cell_neighbours.groupBy("site").agg(
        coalesce(kth_distance, lit(float("inf"))).alias("radius")
    )
    jitter_margin = (col("radius") + array_max(transform("point", F.abs)) + 1) * (
        _JITTER_SCALE * axes
    )
    queries = sites.join(radii, "site").select(
        "site",
        "point",
        col("cell").alias("home"),
        (col("radius") + jitter_margin).alias("radius"),
        lit(0).cast("bigint").alias("cell"),
        array_repeat(lit(0.0), axes).alias("outside"),
    )
    value = col("point")[col("axis")]
    radius = col("radius")
    slab = col("slab")
    slab_distance = greatest(get("cuts", slab - 1) - value, value - get("cuts", slab))
    axis_distances = transform(
        "outside",
        lambda previous, axis: greatest(
            previous, when(axis == col("axis"), slab_distance)
        ),
    )
    cell_distance = aggregate("outside", lit(0.0), lambda acc, x: hypot(acc, x))
    slabs = sequence(_slab_index(value - radius), _slab_index(value + radius))
    for splits in levels:
        queries = (
            queries.join(splits, "cell", "left")
            .withColumn("slab", explode_outer(slabs))
            .withColumns({"cell": _child_cell(slab), "outside": axis_distances})
            .filter(cell_distance <= radius)
            .drop("axis", "cuts", "slab")
        )
    return queries.filter(col("cell") != col("home"))


def _search_cells(queries: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest sessions to each query point within the cell it is paired with."""
    query_points = queries.selectExpr(
        "cell AS visited", "site AS visitor", "point AS at"
    )
    candidates = sites.select("cell", "point", explode("members").alias("session_id"))
    return (
        query_points.groupBy("visited")
        .cogroup(candidates.groupBy("cell"))
        .applyInPandas(
            lambda left, right: _nearest_in_cell(left, right, k),
            "site string, neighbour_id string, distance double",
        )
    )


def _nearest_in_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=["site", "neighbour_id", "distance"])
    candidates = candidates.sort_values("session_id")
    ids = candidates["session_id"].to_numpy()
    candidate_points = np.stack(candidates["point"])
    sites = queries["visitor"].to_numpy()
    query_points = np.stack(queries["at"])
    count = min(k, len(ids))
    batch_size = _MAX_OFFSETS_PER_BATCH // candidate_points.size + 1
    results = []
    for start in range(0, len(query_points), batch_size):
        offsets = candidate_points - query_points[start : start + batch_size, None]
        distances = np.sqrt(np.einsum("vrd,vrd->vr", offsets, offsets))
        kth_distance = np.partition(distances, count - 1)[:, count - 1 : count]
        query_idx, candidate_idx = np.nonzero(distances <= kth_distance)
        order = np.lexsort((distances[query_idx, candidate_idx], query_idx))
        nearest = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        query_idx = query_idx[nearest]
        candidate_idx = candidate_idx[nearest]
        columns = {"site": sites[start + query_idx], "neighbour_id": ids[candidate_idx]}
        results.append(
            pd.DataFrame(columns | {"distance": distances[query_idx, candidate_idx]})
        )
    return pd.concat(results, ignore_index=True)


def _add_jitter(value: Column) -> Column:
    return value + (F.abs(value) + 1) * (xxhash64("site") * (_JITTER_SCALE / 2**63))


def _slab_index(value: Column) -> Column:
    return size(F.filter("cuts", lambda cut: cut < value))


def _child_cell(slab: Column) -> Column:
    child = col("cell") * (len(_SPLIT_QUANTILES) + 1) + slab + 1
    return when(col("cuts").isNull(), col("cell")).otherwise(child)
