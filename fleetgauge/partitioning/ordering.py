"""Exact ranks, running totals and quantiles over groups of any size.

A standard window sorts each group in one task. Here the rows are range-partitioned on the
full sort key, so a large group, or many ties on its leading column, is distributed across
many tasks. Each partition then only needs the totals of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from fleetgauge.partitioning.joins import materialize_with_join_hint
from fleetgauge.runtime import materialize

RANGE_PARTITION_COL = "_slice"
_ROW_ID_COL = "_row_id"


def range_partition(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition and sort ``rows``, adding partition ID and row ID columns.

    Range boundaries are sampled, so the result is checkpointed: every downstream reader and
    every retried task must see the same partitions.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        RANGE_PARTITION_COL: spark_partition_id(),
        _ROW_ID_COL: monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(id_cols))


def with_rank(
    rows: DataFrame,
    order: Sequence[str | Column],
    rank_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank_col``, along with ``group_size``."""
    partitioned = range_partition(rows, *groups, *order)
    with_offsets = _with_partition_offsets(
        partitioned, groups, count("*"), origin=F.min(_ROW_ID_COL)
    )
    return with_offsets.withColumns(
        {rank_col: col("_before") + col(_ROW_ID_COL) + 1, "group_size": col("_total")}
    ).drop(RANGE_PARTITION_COL, _ROW_ID_COL, "_before", "_total")


def with_running_total(
    sliced: DataFrame, amount: str, order: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total ``<amount>_so_far`` and the group total ``<amount>_total``.

    ``sliced`` must come from ``range_partition(rows, *groups, order)``, with one row per sort key.
    """
    partition_window = (
        Window.partitionBy(*groups, RANGE_PARTITION_COL)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{amount}_so_far": col("_before") + F.sum(amount).over(partition_window),
        f"{amount}_total": col("_total"),
    }
    with_offsets = _with_partition_offsets(sliced, groups, F.sum(amount), origin=lit(0))
    return with_offsets.withColumns(totals).drop("_before", "_total")


def in_value_order(rows: DataFrame, groups: Sequence[str], *values: str) -> DataFrame:
    """Rank rows by ``values``, adding the ``place`` and ``group_size`` that ``quantile`` requires.

    Ties are broken by input partition ID, so that heavily duplicated values are also distributed.
    """
    with_partition_id = rows.withColumn("_source", spark_partition_id())
    return with_rank(with_partition_id, [*values, "_source"], "place", groups).drop(
        "_source"
    )


def counted_in_value_order(
    rows: DataFrame, groups: Sequence[str], value: str
) -> DataFrame:
    """Rank like ``in_value_order`` for low-cardinality data: one row per value, with its max rank."""
    value_counts = rows.groupBy(*groups, value).count()
    cumulative_counts = with_running_total(
        range_partition(value_counts, *groups, value), "count", value, groups
    )
    return cumulative_counts.withColumnsRenamed(
        {"count_so_far": "place", "count_total": "group_size"}
    )


def quantile(value: str, fraction: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of rows ranked by ``place``.

    The built-in ``percentile`` would hold all of a group's distinct values in one buffer.
    """
    position = (col("group_size") - 1) * fraction
    lower, upper = (
        F.min(when(col("place") > round_fn(position), col(value))).cast("double")
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def with_group_aggregates(
    rows: DataFrame, groups: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``groups`` is empty."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if groups:
        return rows.join(
            materialize_with_join_hint(rows.groupBy(*groups).agg(*agg_exprs)),
            list(groups),
        )
    global_aggs = rows.agg(struct(*agg_exprs)).scalar()
    return rows.withColumn("_overall", global_aggs).select(*rows.columns, "_overall.*")


def _with_partition_offsets(
    sliced: DataFrame, groups: Sequence[str], amount: Column, origin: Column
) -> DataFrame:
    """Add the group's ``_total`` and ``_before``, its sum over earlier partitions minus ``origin``."""
    partition_totals = sliced.groupBy(*groups, RANGE_PARTITION_COL).agg(
        amount.alias("_amount"), origin.alias("_origin")
    )
    if groups:
        group_window = Window.partitionBy(*groups)
        preceding_window = group_window.orderBy(RANGE_PARTITION_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset = coalesce(F.sum("_amount").over(preceding_window), lit(0)) - col(
            "_origin"
        )
        total = F.sum("_amount").over(group_window)
        partition_offsets = partition_totals.select(
            *groups, RANGE_PARTITION_COL, offset.alias("_before"), total.alias("_total")
        )
        return sliced.join(partition_offsets, [*groups, RANGE_PARTITION_COL])

    # Without groups there is one row per shuffle partition, and a lookup array replaces the join.
    stats_by_id = {
        partition_id: (size, start)
        for partition_id, size, start in partition_totals.collect()
    }
    ordered_stats = [
        stats_by_id.get(partition_id, (0, 0))
        for partition_id in range(max(stats_by_id, default=0) + 1)
    ]
    prefix_sums = list(accumulate((size for size, _ in ordered_stats), initial=0))
    offsets_csv = ",".join(
        repr(prefix_sum - start)
        for prefix_sum, (_, start) in zip(prefix_sums, ordered_stats)
    )
    dtype = partition_totals.schema["_amount"].dataType.simpleString()
    offset_lookup = split(lit(offsets_csv), ",").cast(f"array<{dtype}>")
    return sliced.withColumns(
        {
            "_before": get(offset_lookup, col(RANGE_PARTITION_COL)),
            "_total": lit(prefix_sums[-1]).cast(dtype),
        }
    )
