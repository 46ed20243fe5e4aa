"""Deduplicate exact copies and redeliveries of telemetry to one row per session and second."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, max_by, when

from fleetgauge.config import SENSORS
from fleetgauge.functions.readings import reading
from fleetgauge.functions.text import null_as_empty
from fleetgauge.partitioning.blocks import (
    BLOCK_COL,
    SESSION_BLOCK_KEYS,
    split_skewed_blocks,
    with_block,
    with_margins,
    block_window,
)

TELEMETRY_KEY = ["session_id", "t_s"]


def normalized_value_columns() -> dict[str, Column]:
    """Return the value columns normalized for storage: NaN becomes null, a null reason ''."""
    return {
        **{sensor: reading(sensor) for sensor in SENSORS},
        "event": col("event"),
        "fail_reason": null_as_empty("fail_reason"),
    }


def get_latest_values(
    telemetry: DataFrame,
    value_columns: dict[str, Column],
    *,
    look_back: int = 0,
    look_ahead: int = 0
) -> DataFrame:
    """Return one row per session and second, with ``value_columns`` from its latest delivery.

    The result is partitioned by block and sorted by time, with margins as in ``with_margins``,
    so a subsequent ``block_window`` needs no extra shuffle. Skewed blocks are pre-aggregated
    before the shuffle; other blocks have too few duplicates to justify the cost.
    """
    aliased_columns = (column.alias(name) for name, column in value_columns.items())
    regular_df, skewed_df = split_skewed_blocks(
        telemetry.select(
            *TELEMETRY_KEY, col("received_at").alias("_arrival"), *aliased_columns
        )
    )
    preaggregated_df = skewed_df.groupBy(*TELEMETRY_KEY).agg(
        *(max_by(name, "_arrival").alias(name) for name in ["_arrival", *value_columns])
    )
    is_superseded = lead("t_s").over(block_window("_arrival")).eqNullSafe(col("t_s"))
    return (
        with_margins(
            regular_df.unionByName(preaggregated_df),
            look_back=look_back,
            look_ahead=look_ahead,
        )
        .withColumn("_superseded", is_superseded)
        .filter(~col("_superseded"))
        .drop("_superseded", "_arrival")
    )


def deduplicate_telemetry(telemetry: DataFrame) -> DataFrame:
    """Return the latest delivery per session and second, with all value columns normalized."""
    value_columns = normalized_value_columns() | {"received_at": col("received_at")}
    return get_latest_values(telemetry, value_columns).drop(BLOCK_COL)


def sort_and_flag_deliveries(telemetry: DataFrame) -> DataFrame:
    """Return each distinct raw delivery with its ``copies`` count and ``is_latest`` flag.

    A single shuffle computes both and leaves the data range-partitioned and sorted by session
    and time.
    """
    regular_df, skewed_df = split_skewed_blocks(telemetry)
    counted_df = regular_df.withColumn("count", lit(1)).unionByName(
        skewed_df.groupBy(*regular_df.columns).count()
    )
    arrival_window = block_window("received_at")
    is_latest = ~lead("t_s").over(arrival_window).eqNullSafe(col("t_s"))
    next_arrival = lead("received_at").over(arrival_window)
    is_last_copy = is_latest | ~next_arrival.eqNullSafe(col("received_at"))
    copy_count = F.sum("count").over(
        arrival_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        with_block(counted_df)
        .repartitionByRange(*SESSION_BLOCK_KEYS)
        .withColumns(
            {
                "copies": copy_count,
                "is_latest": is_latest,
                "_is_last_copy": is_last_copy,
            }
        )
        .filter("_is_last_copy")
        .select(*telemetry.columns, "copies", "is_latest")
    )


def select_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Derive the ``deduplicate_telemetry`` result from ``sort_and_flag_deliveries`` output."""
    return (
        deliveries.filter("is_latest")
        .withColumns(normalized_value_columns())
        .drop("copies", "is_latest")
    )


def select_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the raw deliveries that ``select_latest_deliveries`` drops, counted in ``copies``."""
    is_latest = col("is_latest")
    duplicate_columns = {
        "copies": col("copies") - is_latest.cast("int"),
        "set_aside_as": when(is_latest, "copy").otherwise("superseded"),
    }
    return (
        deliveries.withColumns(duplicate_columns)
        .filter(col("copies") > 0)
        .drop("is_latest")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``keys`` in any table, with their row count as ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def duplicate_keys(telemetry: DataFrame) -> DataFrame:
    """Return telemetry keys delivered more than once; ``variants`` > 1 means conflicting values."""
    value_columns = normalized_value_columns()
    candidates = _find_duplicate_candidates(telemetry).withColumns(value_columns)
    deliveries = candidates.groupBy(
        *TELEMETRY_KEY, *value_columns, "received_at"
    ).count()
    variants = deliveries.groupBy(*TELEMETRY_KEY, *value_columns).agg(
        F.sum("count").alias("copies"),
        count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return (
        variants.groupBy(*TELEMETRY_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("variants"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .filter(col("copies") > 1)
    )


def _find_duplicate_candidates(telemetry: DataFrame) -> DataFrame:
    """Return all rows with a duplicate key, plus the remaining rows of any skewed block."""
    regular_df, skewed_df = split_skewed_blocks(telemetry)
    adjacent_times = (
        offset_fn("t_s").over(block_window()) for offset_fn in (lag, lead)
    )
    flagged_df = with_block(regular_df).withColumn(
        "_repeated", col("t_s").isin(*adjacent_times)
    )
    return (
        flagged_df.filter("_repeated").select(*telemetry.columns).unionByName(skewed_df)
    )
