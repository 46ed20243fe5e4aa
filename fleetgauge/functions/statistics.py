"""Aggregate and window expressions for reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    isnan,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from fleetgauge.functions.readings import clip


def has_multiple_values(column: str) -> Column:
    """Aggregate: whether the group has at least two distinct values.

    Compares min and max because merging partial variances of a constant column can give a
    result slightly above zero due to rounding.
    """
    return F.min(column) < F.max(column)


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation of two columns, which must be null on the same rows.

    Returns null if either is constant, whereas ``corr`` raises a division error in ANSI mode.
    """
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y) & ~isnan(correlation),
        clip(correlation, -1, 1),
    )


def fraction_of_group(count_col: str, *group_cols: str) -> Column:
    """Divide a pre-aggregated count by its group's total; null if the total is 0."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))


def row_number_in_group(group_col: str, *order_by: str | Column) -> Column:
    """Return the 1-based row number within a group, for aggregated rows or a top-k filter.

    To rank every session of a large group, use ``partitioning.ordering.with_rank``.
    """
    return row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
