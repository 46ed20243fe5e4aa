"""Joins in which a few keys hold a large share of one side's rows."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetgauge.runtime import get_shuffle_partitions

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000

_SALT_COL = "_lane"


def build_salt_bucket_count(
    counted: DataFrame,
    keys: Sequence[str],
    rows: str | Column = "count",
    at_most: float = inf,
) -> Column | None:
    """An expression for how many lanes a row's key needs, or ``None`` if no key is hot.

    ``counted`` has the number of ``rows`` of each key. Only the ``MAX_HOT_KEYS`` largest are
    collected; every other key holds less than a thousandth of all rows. No job is started if
    the caller knows that a key has ``at_most`` too few rows to be hot.
    """
    if at_most <= HOT_KEY_ROWS:
        return None
    key = xxhash64(*keys)
    sizes = (
        counted.select(key, rows).toDF("key", "rows").filter(col("rows") > HOT_KEY_ROWS)
    )
    largest = sizes.orderBy(desc("rows")).limit(MAX_HOT_KEYS).collect()
    by_lanes: dict[int, list[int]] = {}
    for found, size in largest:
        by_lanes.setdefault(2 ** int(size // HOT_KEY_ROWS).bit_length(), []).append(
            found
        )
    if not by_lanes:
        return None
    most = 4 * get_shuffle_partitions(counted.sparkSession)
    cases = (
        when(key.isin(found), min(lanes, most)) for lanes, found in by_lanes.items()
    )
    return coalesce(*cases, lit(1))


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    lanes: Column | None,
    salt: str | Column,
    how: str = "inner",
    *,
    multiplies: bool = False,
) -> DataFrame:
    """Join on ``keys``, with each hot key's ``rows`` dealt over its ``lanes`` by ``salt``.

    ``lanes`` comes from ``hot_keys``. The ``side`` rows of a hot key are repeated in every lane.
    A join that ``multiplies`` rows keeps all its tasks, however few bytes go into it.
    """
    if lanes is not None:
        rows = rows.withColumn(_SALT_COL, pmod(F.hash(salt), lanes))
        side = side.withColumn(_SALT_COL, explode(sequence(lit(0), lanes - 1)))
        keys = [*keys, _SALT_COL]
    if multiplies:
        tasks = get_shuffle_partitions(rows.sparkSession)
        rows = rows.repartition(tasks, *keys)
        side = side.repartition(tasks, *keys)
    return rows.join(side, list(keys), how).drop(_SALT_COL)
