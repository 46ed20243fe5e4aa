"""Partitioning of sessions into fixed-size time blocks.

A bench rig may keep one session open for years, so row-level data is never partitioned or
joined by ``session_id`` alone. Rows are keyed by session and block. Session-wide operations
process only one summary row per block, about 31,000 for each year that a session lasts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_add,
    try_subtract,
    when,
    xxhash64,
)

BLOCK_COL = "_block"
BLOCK_BITS = 10
SESSION_BLOCK_KEYS = ["session_id", BLOCK_COL]

# A block with more rows than this is skewed: too large to sort directly in one task.
MAX_BLOCK_ROWS = 20_000
MAX_LISTED_FLOODS = 1_000


def get_block_number(position: str | Column, bits: int = BLOCK_BITS) -> Column:
    """Return the block number of an integer position, rounding toward negative infinity."""
    return shiftright(position, bits)


def saturating_add(position: Column, distance: int) -> Column:
    """Return ``position + distance``, clamped to the bigint range instead of overflowing."""
    bound = 2**63 - 1 if distance > 0 else -(2**63)
    return coalesce(try_add(position, lit(distance)), lit(bound))


def saturating_elapsed(start: str | Column, end: str | Column) -> Column:
    """Return ``end - start``, clamped to the bigint range instead of overflowing."""
    start, end = (col(time) if isinstance(time, str) else time for time in (start, end))
    bound = when(end > start, 2**63 - 1).when(end < start, -(2**63))
    return coalesce(try_subtract(end, start), bound)


def with_block(rows: DataFrame) -> DataFrame:
    """Add the block column only if it is missing, preserving any existing partitioning."""
    return (
        rows
        if BLOCK_COL in rows.columns
        else rows.withColumn(BLOCK_COL, get_block_number("t_s"))
    )


def block_window(*tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by session and block, ordered by time."""
    return Window.partitionBy(*SESSION_BLOCK_KEYS).orderBy("t_s", *tiebreakers)


def build_skewed_group_predicate(
    rows: DataFrame, keys: Sequence[str | Column], max_rows: int
) -> Column | None:
    """Build a predicate matching groups with more than ``max_rows`` rows, or None if none exist.

    Counting the groups scans only the key columns. If there are too many skewed groups to list,
    the predicate matches every row.
    """
    key_hash = xxhash64(*keys)
    skewed_groups = rows.groupBy(key_hash).count().filter(col("count") > max_rows)
    skewed_hashes = [
        row[0] for row in skewed_groups.limit(MAX_LISTED_FLOODS + 1).collect()
    ]
    if not skewed_hashes:
        return None
    return (
        key_hash.isin(skewed_hashes)
        if len(skewed_hashes) <= MAX_LISTED_FLOODS
        else lit(True)
    )


def build_skewed_block_predicate(rows: DataFrame) -> Column | None:
    """Build a session and block predicate for blocks skewed by duplicate timestamps, if any."""
    return build_skewed_group_predicate(
        with_block(rows), SESSION_BLOCK_KEYS, MAX_BLOCK_ROWS
    )


def build_oversized_session_predicate(rows: DataFrame) -> Column | None:
    """Build a predicate for sessions with more than ``10 * MAX_BLOCK_ROWS`` rows, if any."""
    return build_skewed_group_predicate(rows, ["session_id"], 10 * MAX_BLOCK_ROWS)


def split_skewed_blocks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into non-skewed and skewed blocks; the skewed branch is usually optimized away."""
    is_skewed = build_skewed_block_predicate(rows)
    if is_skewed is None:
        return rows, rows.filter(lit(False))
    block_rows = with_block(rows)
    return block_rows.filter(~is_skewed).drop(BLOCK_COL), block_rows.filter(
        is_skewed
    ).drop(BLOCK_COL)


def with_margins(
    rows: DataFrame, *, look_back: int = 0, look_ahead: int = 0, position: str = "t_s"
) -> DataFrame:
    """Assign blocks, and replicate rows near a boundary into the neighbouring block.

    A window over one block can then see ``look_back`` and ``look_ahead`` positions from each of
    its own rows. Filter by ``is_in_current_block`` afterwards to drop the replicated rows.
    """
    pos = col(position)
    if look_back == look_ahead == 0:
        return rows.withColumn(BLOCK_COL, get_block_number(pos))
    target_blocks = sequence(
        get_block_number(saturating_add(pos, -look_ahead)),
        get_block_number(saturating_add(pos, look_back)),
    )
    return rows.withColumn(BLOCK_COL, explode(target_blocks))


def is_in_current_block(position: str = "t_s") -> Column:
    return col(BLOCK_COL) == get_block_number(position)


def find_rows_after_gaps(seconds: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
    """Return rows whose previous second is missing, each with its session's preceding row.

    ``seconds`` must be unique by session and ``t_s``. The ``previous`` struct holds the preceding
    row's ``t_s`` and ``lag_cols``, and is null for a session's first row. Only the first and last
    row of each block are compared across blocks.
    """
    current_row = struct("t_s", *lag_cols)
    is_after_gap = coalesce(col("previous.t_s") < col("t_s") - 1, lit(True))
    lagged = with_block(seconds).withColumns(
        {
            "previous": lag(current_row).over(block_window()),
            "_is_last": lead("t_s").over(block_window()).isNull(),
        }
    )
    is_boundary = col("previous").isNull() | col("_is_last")
    cross_block_window = Window.partitionBy(
        "session_id", when(~is_boundary, col(BLOCK_COL))
    ).orderBy("t_s")
    return (
        lagged.filter(is_boundary | is_after_gap)
        .withColumn(
            "previous", coalesce("previous", lag(current_row).over(cross_block_window))
        )
        .filter(is_after_gap)
        .drop(BLOCK_COL, "_is_last")
    )


def with_running_extremes(
    rows: DataFrame,
    position: str,
    *,
    greatest_so_far: dict[str, str] | None = None,
    least_after: dict[str, str] | None = None,
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add per-session running maxima and minima, using ``position`` to order rows and assign blocks.

    Both dicts map output columns to source columns. ``greatest_so_far`` includes the current
    position; ``least_after`` covers only later positions and is null at the last one.
    """
    specs = [
        (*pair, F.max, greatest, asc, 0) for pair in (greatest_so_far or {}).items()
    ]
    specs += [(*pair, F.min, least, desc, -1) for pair in (least_after or {}).items()]
    cross_block_aggs, running_cols = [], {}
    for output_col, source_col, agg_fn, combine_fn, sort_fn, frame_end in specs:
        cross_block_window = Window.partitionBy("session_id").orderBy(
            sort_fn(BLOCK_COL)
        )
        in_block_window = Window.partitionBy(*SESSION_BLOCK_KEYS).orderBy(
            sort_fn(position)
        )
        cross_block_frame = cross_block_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        in_block_frame = in_block_window.rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        cross_block_aggs.append(
            agg_fn(agg_fn(source_col)).over(cross_block_frame).alias(output_col)
        )
        running_cols[output_col] = combine_fn(
            output_col, agg_fn(source_col).over(in_block_frame)
        )
    block_rows = rows.withColumn(BLOCK_COL, get_block_number(position, bits))
    cross_block_extremes = block_rows.groupBy(*SESSION_BLOCK_KEYS).agg(
        *cross_block_aggs
    )
    return (
        block_rows.join(cross_block_extremes, SESSION_BLOCK_KEYS)
        .withColumns(running_cols)
        .drop(BLOCK_COL)
    )
