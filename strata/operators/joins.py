"""Many-to-one lookup joins.

The dimension is first reduced to one row per key (the first or the last
row in an explicit order), so a duplicated dimension key can never fan out
the fact rows: every fact row appears exactly once, with nulls when its key
has no dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(dim: DataFrame, key: str, cols: Sequence[str], order_by: Sequence[str],
                 last: bool = False) -> DataFrame:
    """One row per ``key``: ``cols`` of the first (or last) row in ``order_by`` order."""
    order = F.struct(*order_by)
    payload = F.struct(*cols)
    pick = F.max_by(payload, order) if last else F.min_by(payload, order)
    return dim.groupBy(key).agg(pick.alias("_pick")).select(key, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def shuffle_lookup_join(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                        order_by: Sequence[str], last: bool = False) -> DataFrame:
    """Reduce-side left join: both sides hash-partitioned on the key and merged.

    A hot fact key is split by adaptive skew-join handling, which copies
    the single matching dimension row to each split.
    """
    reduced = pick_per_key(dim, key, cols, order_by, last)
    return fact.join(reduced.hint("merge"), key, "left")


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                order_by: Sequence[str], last: bool = True) -> DataFrame:
    """Left join whose plan Spark chooses by the size of the reduced dimension:
    a small one is broadcast, a large one is shuffled and merged."""
    return fact.join(pick_per_key(dim, key, cols, order_by, last), key, "left")
