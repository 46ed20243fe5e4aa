"""Interval merging (gaps and islands) without sorting a whole session in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    sequence,
    shiftleft,
    when,
)

from fleetgauge.partitioning.blocks import (
    BLOCK_COL,
    BLOCK_BITS,
    get_block_number,
    saturating_add,
)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: dict[str, Column],
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Transitively merge each key's spans that overlap or are at most ``max_gap`` apart.

    ``spans`` has inclusive integer ``start`` and ``end`` columns. ``aggregates`` maps each
    additional column to an aggregate that ignores nulls and can be reapplied to partial results.

    Spans are merged within their time blocks first. Runs away from block boundaries are then
    complete; only runs near a boundary, at most two per block, are merged across blocks.
    """
    block_start = shiftleft(BLOCK_COL, bits)
    block_end = block_start + (2**bits - 1)
    first_block = get_block_number("start", bits)
    segments = spans.withColumn(
        BLOCK_COL, explode(sequence(first_block, get_block_number("end", bits)))
    ).select(
        *keys,
        BLOCK_COL,
        greatest("start", block_start).alias("start"),
        least("end", block_end).alias("end"),
        *(
            when(col(BLOCK_COL) == first_block, col(name)).alias(name)
            for name in aggregates
        ),
    )
    block_runs = _merge_adjacent_spans(
        segments, [*keys, BLOCK_COL], max_gap, aggregates
    )
    is_complete = (col("start") - block_start >= max_gap) & (
        block_end - col("end") >= max_gap
    )
    regrouped = block_runs.withColumn(BLOCK_COL, when(is_complete, col(BLOCK_COL)))
    return _merge_adjacent_spans(
        regrouped, [*keys, BLOCK_COL], max_gap, aggregates
    ).drop(BLOCK_COL)


def _merge_adjacent_spans(
    spans: DataFrame, keys: list[str], max_gap: int, aggregates: dict[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_opens_run", saturating_add(col("start"), -max_gap) > prev_max_end
        )
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("_run")
    )
