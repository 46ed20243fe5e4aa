"""Joins between telemetry and smaller tables that still grow with the fleet.

A table is broadcast only after its size has been checked. Larger tables are joined on session
and block, which distributes a long session across the cluster.
"""

from functools import reduce
from math import inf
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    to_json,
    zeroifnull,
)

from fleetgauge.partitioning.blocks import (
    BLOCK_COL,
    BLOCK_BITS,
    SESSION_BLOCK_KEYS,
    get_block_number,
    build_skewed_block_predicate,
    saturating_add,
    with_block,
    with_margins,
)
from fleetgauge.partitioning.salting import build_salt_bucket_count, salted_join
from fleetgauge.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_IN_LIST_SESSIONS = 10_000

# Lookups push time ranges of 2**6 blocks down to Parquet, unless there are too many ranges.
_TIME_RANGE_BITS = 6
_MAX_PUSHDOWN_RANGES = 50

# Wide intervals join on cells of 8, 64, 512... blocks, at the finest level spanning up to 64 cells.
_LEVEL_BITS = 3
_MAX_CELLS = 64

# Assumed fan-out of each right-side row in a block join, used to detect hot blocks.
_MATCHES_PER_SIDE_ROW = 50


class SessionFilter(NamedTuple):
    """A session predicate (``test``), whether it is exact, and the maximum row count per session."""

    test: Column
    is_exact: bool
    most_rows: int


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's estimated uncompressed size is within the broadcast limit."""
    return df.agg(_estimate_size_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast or sort-merge hint based on size; ``df`` should be cheap to read twice."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast or sort-merge hint based on size.

    Spark estimates an aggregate to be about as large as its input, so without the hint it would
    shuffle all telemetry before runtime statistics became available.
    """
    df, can_broadcast = _materialize_and_check_size(df)
    return broadcast(df) if can_broadcast else df.hint("merge")


def build_session_filter(
    lookup: DataFrame, max_listed: int | None = None
) -> SessionFilter:
    """Build a filter for ``lookup``'s sessions: an IN list up to ``max_listed`` ids, else a range."""
    max_listed = max_listed or MAX_IN_LIST_SESSIONS
    counts = lookup.dropna(subset="session_id").groupBy("session_id").count()
    counts_by_id = dict(counts.take(max_listed + 1))
    if len(counts_by_id) > max_listed:
        *bounds, max_count = counts.agg(
            F.min("session_id"), F.max("session_id"), F.max("count")
        ).first()
        return SessionFilter(col("session_id").between(*bounds), False, max_count)
    # Passing Spark one SQL string is much faster than passing thousands of literals.
    predicate_sql = (
        f"session_id IN ({', '.join(map(_to_sql_string_literal, counts_by_id))})"
        if counts_by_id
        else "false"
    )
    return SessionFilter(
        expr(predicate_sql), True, max(counts_by_id.values(), default=0)
    )


def prefilter_by_sessions(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Apply a pushdown filter that lets Parquet skip sessions that do not occur in ``lookup``.

    Other sessions may remain, so use this only on rows that are joined or aggregated afterwards.
    """
    return rows.filter(build_session_filter(lookup).test)


def filter_by_sessions(
    rows: DataFrame, lookup: DataFrame, max_listed: int | None = None
) -> DataFrame:
    """Return only the rows whose ``session_id`` occurs in ``lookup``.

    Uses an IN list for up to ``max_listed`` ids, and a semi join on session and block otherwise.
    """
    predicate, is_exact, _ = build_session_filter(lookup, max_listed)
    prefiltered = rows.filter(predicate)
    if is_exact:
        return prefiltered
    blocks = _get_distinct_blocks(prefiltered).join(
        lookup.select("session_id").distinct(), "session_id"
    )
    return join_by_block(prefiltered, blocks, how="left_semi").select(rows.columns)


def filter_by_blocks(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows whose session and block occur in ``lookup``.

    Session and time filters are both pushed down, so a lookup in a long session skips old data.
    """
    blocks, can_broadcast = _materialize_and_check_size(_get_distinct_blocks(lookup))
    prefiltered = prefilter_by_sessions(rows, blocks)
    time_ranges = blocks.select(
        get_block_number(BLOCK_COL, _TIME_RANGE_BITS)
    ).distinct()
    range_ids = time_ranges.take(_MAX_PUSHDOWN_RANGES + 1)
    range_size = 2 ** (BLOCK_BITS + _TIME_RANGE_BITS)
    if len(range_ids) <= _MAX_PUSHDOWN_RANGES:
        predicates = (
            col("t_s").between(n * range_size, (n + 1) * range_size - 1)
            for (n,) in range_ids
        )
        prefiltered = prefiltered.filter(reduce(or_, predicates, lit(False)))
    return _join_with_skew_handling(
        prefiltered, blocks, can_broadcast, None, "left_semi", prefiltered
    ).select(rows.columns)


def join_by_block(
    rows: DataFrame,
    right: DataFrame,
    condition: Column | None = None,
    how: str = "inner",
    scan: DataFrame | None = None,
) -> DataFrame:
    """Join telemetry rows to ``right`` on session, block and an optional extra ``condition``.

    If ``right`` is too large to broadcast, both sides are shuffled, except for skewed blocks. Those
    are joined separately to their subset of ``right``, which is broadcast if it fits. Adaptive query
    execution would not split them, since it detects skew by bytes and duplicates compress very well.
    For skew detection, ``scan`` may be a cheaper table with the same timestamps as ``rows``.
    """
    skew_source = rows if scan is None else scan
    return _join_with_skew_handling(
        rows, *_materialize_and_check_size(right), condition, how, skew_source
    )


def salted_join_by_block(
    rows: DataFrame, right: DataFrame, condition: Column, max_per_block: float = inf
) -> DataFrame:
    """Run an inner ``join_by_block`` where ``right`` may have any number of rows per block.

    For hot blocks, ``right`` is salted and ``rows`` is replicated to each salt bucket.
    A low enough upper bound ``max_per_block`` skips hot block detection.
    """
    right, can_broadcast = _materialize_and_check_size(right)
    estimated_matches, max_matches = (
        count * _MATCHES_PER_SIDE_ROW for count in (col("count"), max_per_block)
    )
    num_buckets = build_salt_bucket_count(
        right.groupBy(*SESSION_BLOCK_KEYS).count(),
        SESSION_BLOCK_KEYS,
        estimated_matches,
        max_matches,
    )
    if num_buckets is None:
        return _join_with_skew_handling(
            rows, right, can_broadcast, condition, "inner", rows
        )
    needs_salt = num_buckets > 1
    if (
        is_skewed := build_skewed_block_predicate(with_block(rows).filter(needs_salt))
    ) is not None:
        needs_salt &= ~is_skewed
    hot_inputs = right.filter(needs_salt), with_block(rows).filter(needs_salt)
    salted = salted_join(
        *hot_inputs,
        SESSION_BLOCK_KEYS,
        num_buckets,
        struct(*right.columns),
        multiplies=True,
    )
    unsalted = _join_with_skew_handling(
        rows, right.filter(~needs_salt), can_broadcast, condition, "inner", rows
    )
    return unsalted.unionByName(salted.filter(condition))


def attach_per_session(
    rows: DataFrame, facts: DataFrame, block: Column | None = None
) -> DataFrame:
    """Left-join ``facts``, which has one row per session, to ``rows``, which may have many.

    ``facts`` is broadcast if it fits. Otherwise each row is replicated per block of its session,
    so a short session needs one copy and a long one is joined across many tasks. Rows without a
    ``t_s`` column require a ``block`` expression.
    """
    if _is_auto_broadcast_enabled(rows) and fits_broadcast(facts):
        return rows.join(broadcast(facts), "session_id", "left")
    block_rows = (
        with_block(rows) if block is None else rows.withColumn(BLOCK_COL, block)
    )
    replicated_facts = _get_distinct_blocks(block_rows).join(
        facts.hint("merge"), "session_id"
    )
    joined = join_by_block(block_rows, replicated_facts, how="left")
    return joined if BLOCK_COL in rows.columns else joined.drop(BLOCK_COL)


def join_rows_around_anchors(
    rows: DataFrame, anchors: DataFrame, anchor_col: str, *, before: int, after: int
) -> DataFrame:
    """Range-join each anchor to its session's rows from ``before`` to ``after`` seconds around it."""
    replicated_anchors = with_margins(
        anchors, look_back=after, look_ahead=before, position=anchor_col
    )
    in_range = col("t_s").between(
        saturating_add(col(anchor_col), -before), saturating_add(col(anchor_col), after)
    )
    return join_by_block(rows, replicated_anchors, in_range).drop(BLOCK_COL)


def explode_intervals_to_blocks(
    intervals: DataFrame,
    first: str,
    last: str,
    blocks: DataFrame,
    max_per_session: float = inf,
) -> DataFrame:
    """Return one row per interval and overlapping block of the same session in ``blocks``.

    Bounds are inclusive; null means unbounded. Each interval is clipped to its session's block range,
    then exploded into blocks if narrow, or into up to 64 multi-block cells if wide. Cost therefore
    scales with the overlaps, multi-year gaps cost nothing, and wide intervals span many tasks.
    A low enough upper bound ``max_per_session`` skips detection of sessions with very many intervals.
    """
    session_window = Window.partitionBy("session_id")
    bound_cols = {
        "_low": F.min(BLOCK_COL).over(session_window),
        "_high": F.max(BLOCK_COL).over(session_window),
    }
    blocks = materialize(blocks.withColumns(bound_cols))
    session_bounds = blocks.filter(col(BLOCK_COL) == col("_low")).select(
        "session_id", *bound_cols
    )

    valid_intervals = intervals.filter(coalesce(col(first) <= col(last), lit(True)))
    interval_counts = valid_intervals.groupBy("session_id").count()
    num_buckets = build_salt_bucket_count(
        interval_counts, ["session_id"], at_most=max_per_session
    )
    salt = struct(*intervals.columns)
    low = col("_low")
    high = col("_high")
    excess_bits = F.length(F.bin(high - low)) - (_MAX_CELLS - 1).bit_length()
    level = greatest(ceil(excess_bits / _LEVEL_BITS), lit(0)).cast("int")

    def get_cell(block: Column) -> Column:
        return call_function("shiftright", block, col("_level") * _LEVEL_BITS)

    clipped_bounds = {
        "_low": greatest(low, get_block_number(first)),
        "_high": least(high, get_block_number(last)),
    }
    interval_cells = (
        salted_join(valid_intervals, session_bounds, ["session_id"], num_buckets, salt)
        .withColumns(clipped_bounds)
        .filter(low <= high)
        .withColumn("_level", level)
        .withColumn("_cell", explode(sequence(get_cell(low), get_cell(high))))
    )
    block_cells = (
        blocks.withColumn("_level", explode(sequence(lit(0), level)))
        .withColumn("_cell", get_cell(col(BLOCK_COL)))
        .drop(*bound_cols)
    )
    join_keys = ["session_id", "_level", "_cell"]
    matched = salted_join(
        interval_cells, block_cells, join_keys, num_buckets, salt, multiplies=True
    )
    return matched.filter(col(BLOCK_COL).between(low, high)).drop(
        "_level", "_cell", *bound_cols
    )


def cut_into_blocks(
    intervals: DataFrame, first: str, last: str, rows: DataFrame
) -> DataFrame:
    """Split closed, non-empty intervals at block boundaries, for a join with ``rows``.

    ``rows`` is only scanned if an interval spans too many blocks to explode directly.
    """
    low = get_block_number(first)
    high = get_block_number(last)
    if intervals.filter(high - low >= _MAX_CELLS).isEmpty():
        segments = intervals.withColumn(BLOCK_COL, explode(sequence(low, high)))
    else:
        segments = explode_intervals_to_blocks(
            intervals,
            first,
            last,
            _get_distinct_blocks(prefilter_by_sessions(rows, intervals)),
        )
    block_start = shiftleft(BLOCK_COL, BLOCK_BITS)
    block_end = block_start + (2**BLOCK_BITS - 1)
    return segments.withColumns(
        {first: greatest(first, block_start), last: least(last, block_end)}
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that conservatively estimates the table's in-memory size."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    nested_json_cols = [to_json(name) for name, dtype in df.dtypes if "<" in dtype]
    lengths = [
        *map(octet_length, variable_width_cols),
        *(8 * octet_length(json_col) for json_col in nested_json_cols),
    ]
    fixed_bytes = F.count("*") * 8 * (len(df.columns) + 1)
    return sum((zeroifnull(F.sum(length)) for length in lengths), fixed_bytes).alias(
        "bytes"
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check in the same pass whether it is small enough to broadcast."""
    observation = Observation()
    df = materialize(df.observe(observation, _estimate_size_bytes(df)))
    return df, observation.get["bytes"] <= MAX_BROADCAST_BYTES


def _join_with_skew_handling(
    rows: DataFrame,
    right: DataFrame,
    can_broadcast: bool,
    condition: Column | None,
    how: str,
    skew_source: DataFrame,
) -> DataFrame:
    block_rows = with_block(rows)
    key_aliases = {key: f"_side_{key}" for key in SESSION_BLOCK_KEYS}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    join_conditions += [] if condition is None else [condition]

    def join_on_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            right_df.withColumnsRenamed(key_aliases), join_conditions, how
        ).drop(*key_aliases.values())

    if can_broadcast and _is_auto_broadcast_enabled(rows):
        return join_on_keys(block_rows, broadcast(right))
    is_skewed = build_skewed_block_predicate(skew_source)
    if is_skewed is None:
        return join_on_keys(block_rows, right.hint("merge"))
    non_skewed = join_on_keys(block_rows.filter(~is_skewed), right.hint("merge"))
    return non_skewed.unionByName(
        join_on_keys(
            block_rows.filter(is_skewed), with_join_hint(right.filter(is_skewed))
        )
    )


def _get_distinct_blocks(rows: DataFrame) -> DataFrame:
    return with_block(rows).select(*SESSION_BLOCK_KEYS).distinct()


def _to_sql_string_literal(text: str) -> str:
    """Build a SQL literal, hex-encoding non-alphanumeric text since escaping depends on Spark config."""
    return f"'{text}'" if text.isalnum() else f"string(X'{text.encode().hex()}')"


def _is_auto_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled; if not, optional ones are skipped too."""
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
