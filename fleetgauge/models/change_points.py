"""Change point detection for link quality, using binary segmentation.

A session's values are stored as pieces: arrays that span at most one time block. A segment that
fits in one task is fully segmented there. A larger one stays distributed and is split once per
pass, with each piece scoring its own candidate cuts, until its parts fit in a task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from fleetgauge.config import VALID_RANGES
from fleetgauge.functions.readings import clip, finite_or_null
from fleetgauge.operators.deliveries import get_latest_values
from fleetgauge.partitioning.blocks import (
    SESSION_BLOCK_KEYS,
    saturating_elapsed,
    block_window,
)
from fleetgauge.runtime import (
    materialize,
    register_pickle_by_value,
    stage,
    staging_scope,
)
from fleetgauge.schemas import column_names

register_pickle_by_value(__name__)

_TIE_TOLERANCE = 1e-9
_SEGMENT_KEY = ["session_id", "segment"]
_PIECE_KEY = ["session_id", "start_s"]
_ARRAY_COLUMNS = ["times", "values"]
_RESULT_SCHEMA = "session_id string, start_s bigint, end_s bigint, readings bigint, mean_link_q double"
_CUT_SCHEMA = "session_id string, segment bigint, cut_s bigint, gain double"
_RESULT_COLUMNS = column_names(_RESULT_SCHEMA)
_CUT_COLUMNS = column_names(_CUT_SCHEMA)


@dataclass(frozen=True)
class SegmentationRule:
    """A cut must reduce the squared error by more than ``min_gain`` and leave at least ``min_size``
    values on each side. A gap longer than ``max_gap_s`` always starts a new segment.
    """

    min_gain: float = 0.25
    min_size: int = 5
    max_gap_s: int = 60

    def best_cuts(
        self, prefix_sums: np.ndarray, offset: int, size: int, total: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gains of the cuts that reach ``min_gain`` and tie for the best.

        The cut at index ``i`` has ``offset + i`` values on its left, summing to ``prefix_sums[i]``.
        ``size`` and ``total`` are the count and sum of the whole segment.
        """
        low = max(self.min_size - offset, 0)
        high = max(min(size - self.min_size - offset + 1, len(prefix_sums)), low)
        n_left = np.arange(offset + low, offset + high, dtype=float)
        gains = (
            (prefix_sums[low:high] - n_left * (total / size)) ** 2
            * size
            / (n_left * (size - n_left))
        )
        tied = np.flatnonzero(
            gains >= gains.max(initial=self.min_gain) - _TIE_TOLERANCE
        )
        return low + tied, gains[tied]

    def segment_starts(self, values: np.ndarray) -> list[int]:
        """Return the start index of each final segment of ``values``, in ascending order."""
        # Centring leaves the gains unchanged and keeps the prefix sums small, preserving precision.
        prefix_sums = np.concatenate([[0], np.cumsum(values - values.mean())])
        pending, starts = [(0, len(values))], []
        while pending:
            low, high = pending.pop()
            segment_sums = prefix_sums[low : high + 1] - prefix_sums[low]
            cuts, gains = self.best_cuts(segment_sums, 0, high - low, segment_sums[-1])
            if len(cuts) and gains[0] > self.min_gain + _TIE_TOLERANCE:
                pending += [(low + cuts[0], high), (low, low + cuts[0])]
            else:
                starts.append(low)
        return starts

    def cut_completely(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split each row, which must hold one whole segment, into its final segments."""

        def split_segment(
            row: dict, times: np.ndarray, values: np.ndarray
        ) -> Iterator[tuple]:
            for low, high in pairwise([*self.segment_starts(values), len(values)]):
                segment = values[low:high]
                yield row["session_id"], times[low], times[high - 1], len(
                    segment
                ), segment.mean()

        return _flat_map(batches, split_segment, _RESULT_COLUMNS)

    def offer_cuts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each piece's best candidate cuts for the large segment it belongs to."""

        def find_candidate_cuts(
            row: dict, times: np.ndarray, values: np.ndarray
        ) -> Iterator[tuple]:
            prefix_sums = row["total_before"] + np.cumsum(values) - values
            segment_stats = (row["segment_size"], row["segment_total"])
            for cut, gain in zip(
                *self.best_cuts(prefix_sums, row["size_before"], *segment_stats)
            ):
                yield row["session_id"], row["segment"], times[cut], gain

        return _flat_map(batches, find_candidate_cuts, _CUT_COLUMNS)


def link_change_points(
    telemetry: DataFrame,
    rule: SegmentationRule = SegmentationRule(),
    max_task_values: int = 1_000_000,
) -> DataFrame:
    """Return one row per segment of stable link quality, covering each finite value exactly once."""
    with staging_scope(telemetry.sparkSession):
        return materialize(_run_binary_segmentation(telemetry, rule, max_task_values))


def _run_binary_segmentation(
    telemetry: DataFrame, rule: SegmentationRule, max_task_values: int
) -> DataFrame:
    pieces = stage(_build_pieces(telemetry, rule.max_gap_s), "link-pieces")
    piece_stats = _split_at_gaps(pieces, rule.max_gap_s)
    results = []
    while True:
        piece_stats = _with_segment_sums(piece_stats)
        arrays = pieces.select(*_PIECE_KEY, *_ARRAY_COLUMNS)
        fits_in_task = col("segment_size") <= max_task_values
        small_segments = (
            piece_stats.filter(fits_in_task)
            .select(*_PIECE_KEY, "segment")
            .join(arrays, _PIECE_KEY)
        )
        results.append(
            _concat_segment_pieces(small_segments).mapInArrow(
                rule.cut_completely, _RESULT_SCHEMA
            )
        )
        large_segments = piece_stats.filter(~fits_in_task)
        if large_segments.isEmpty():
            return reduce(DataFrame.unionByName, results)
        cuts = _select_best_cuts(large_segments.join(arrays, _PIECE_KEY), rule)
        with_cuts = stage(large_segments.join(cuts, _SEGMENT_KEY, "left"), "link-cuts")
        results.append(_aggregate_segments(with_cuts.filter(col("cut_s").isNull())))
        split_pieces = _apply_cuts(
            with_cuts.dropna(subset="cut_s").join(arrays, _PIECE_KEY)
        )
        piece_stats = pieces = stage(split_pieces, "link-pieces")


def _split_at_gaps(pieces: DataFrame, max_gap_s: int) -> DataFrame:
    """Split sessions at long gaps, setting each piece's ``segment`` to its segment's start time."""
    session_window = Window.partitionBy("session_id").orderBy("start_s")
    is_within_gap = (
        saturating_elapsed(lag("end_s").over(session_window), "start_s") <= max_gap_s
    )
    with_starts = pieces.withColumn(
        "opening", when(~is_within_gap.eqNullSafe(True), col("start_s"))
    )
    return with_starts.withColumn("segment", F.max("opening").over(session_window))


def _build_pieces(telemetry: DataFrame, max_gap_s: int) -> DataFrame:
    follows_gap = col("t_s") - lag("t_s").over(block_window()) > max_gap_s
    return (
        get_latest_values(
            telemetry,
            {"value": clip(finite_or_null("link_q"), *VALID_RANGES["link_q"])},
        )
        .dropna()
        .withColumn("jumps", follows_gap)
        .withColumn("piece", count_if("jumps").over(block_window()))
        .groupBy(*SESSION_BLOCK_KEYS, "piece")
        .agg(sort_array(collect_list(struct("t_s", "value"))).alias("points"))
        .select(
            "session_id",
            col("points.t_s").alias("times"),
            col("points.value").alias("values"),
        )
        .transform(_with_piece_stats)
    )


def _with_piece_stats(pieces: DataFrame) -> DataFrame:
    return pieces.withColumns(
        {
            "start_s": array_min("times"),
            "end_s": array_max("times"),
            "size": F.size("values"),
            "total": aggregate("values", lit(0.0), lambda acc, x: acc + x),
        }
    )


def _with_segment_sums(piece_stats: DataFrame) -> DataFrame:
    """Add segment totals and prefix sums to each piece, dropping the arrays to keep rows small."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    preceding_window = segment_window.orderBy("start_s").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = {}
    for name in ("size", "total"):
        sums[f"segment_{name}"] = F.sum(name).over(segment_window)
        sums[f"{name}_before"] = coalesce(F.sum(name).over(preceding_window), lit(0))
    return piece_stats.select(
        *_SEGMENT_KEY, "start_s", "end_s", "size", "total"
    ).withColumns(sums)


def _concat_segment_pieces(pieces: DataFrame) -> DataFrame:
    sorted_pieces = sort_array(collect_list(struct("start_s", *_ARRAY_COLUMNS)))
    return pieces.groupBy(*_SEGMENT_KEY).agg(
        *(flatten(sorted_pieces[name]).alias(name) for name in _ARRAY_COLUMNS)
    )


def _select_best_cuts(pieces: DataFrame, rule: SegmentationRule) -> DataFrame:
    earliest = F.min(struct("cut_s", "gain"))
    return (
        pieces.mapInArrow(rule.offer_cuts, _CUT_SCHEMA)
        .withColumn("best", F.max("gain").over(Window.partitionBy(*_SEGMENT_KEY)))
        .filter(col("gain") >= col("best") - _TIE_TOLERANCE)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            when(
                earliest["gain"] > rule.min_gain + _TIE_TOLERANCE, earliest["cut_s"]
            ).alias("cut_s")
        )
    )


def _apply_cuts(pieces: DataFrame) -> DataFrame:
    """Start a new segment at ``cut_s``, splitting the piece that contains the cut in two."""
    n_left = F.size(F.filter("times", lambda t_s: t_s < col("cut_s")))
    sides = (
        struct(
            col(segment_col).alias("segment"),
            *(F.slice(name, start, length).alias(name) for name in _ARRAY_COLUMNS),
        )
        for segment_col, start, length in (
            ("segment", 1, n_left),
            ("cut_s", n_left + 1, col("size")),
        )
    )
    split_pieces = pieces.select("session_id", inline(array(*sides)))
    return _with_piece_stats(split_pieces.filter(F.size("times") > 0))


def _aggregate_segments(piece_stats: DataFrame) -> DataFrame:
    return (
        piece_stats.groupBy(*_SEGMENT_KEY)
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("size").alias("readings"),
            (F.sum("total") / F.sum("size")).alias("mean_link_q"),
        )
        .drop("segment")
    )


def _flat_map(
    batches: Iterator[pa.RecordBatch], func: Callable, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Call ``func`` with each row's scalar columns and two arrays, and batch the rows it yields."""
    for batch in batches:
        arrays = (
            (cell.values.to_numpy() for cell in batch[name]) for name in _ARRAY_COLUMNS
        )
        rows = zip(batch.drop_columns(_ARRAY_COLUMNS).to_pylist(), *arrays)
        if results := [result for row in rows for result in func(*row)]:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*results)], names=columns
            )
