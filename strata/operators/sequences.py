"""Neighbours and running sums of the rows of each key, in order.

A plain window sends all rows of a key to one task, so one busy key can hold up a
whole job. Here each key's rows are also cut into slots, consecutive ranges of the
order: a window looks at one slot, and what crosses from slot to slot comes from a
summary with one row for each key and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def along_keys(rows: DataFrame, keys: Sequence[str], slot: str, order: Sequence[str],
               previous: Sequence[str] = (), following: Sequence[str] = (),
               running: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_<c>``, ``following_<c>`` and ``running_<c>`` for the listed columns.

    They hold the value of the row before and after (null at the ends) and the sum
    up to and including the row. Keys and ``slot`` must not be null; ``slot`` must
    never fall along ``order``, which must tell the rows of a key apart. The result
    keeps all columns, ``slot`` included.
    """
    inside = Window.partitionBy(*keys, slot).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy(slot)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)
    ends, carried, added = [F.lit(True).alias("_any")], [], {}
    if previous:
        ends.append(F.max_by(F.struct(*previous), place).alias("_last"))
        carried.append(F.lag("_last").over(across).alias("_before"))
    if following:
        ends.append(F.min_by(F.struct(*following), place).alias("_first"))
        carried.append(F.lead("_first").over(across).alias("_after"))
    for c in running:
        ends.append(F.sum(c).alias(f"_sum_{c}"))
        carried.append(F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_carried_{c}"))
    # A row at the end of its slot has no neighbour there, which is told from a neighbour whose value is null.
    first, last = F.lag(F.lit(True)).over(inside).isNull(), F.lead(F.lit(True)).over(inside).isNull()
    for c in previous:
        added[f"previous_{c}"] = (F.lag(c).over(inside), "_at_start", f"_before.{c}")
    for c in following:
        added[f"following_{c}"] = (F.lead(c).over(inside), "_at_end", f"_after.{c}")
    for c in running:
        added[f"running_{c}"] = (F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, 0)), None, f"_carried_{c}")
    local = rows.select("*", first.alias("_at_start"), last.alias("_at_end"),
                        *[value.alias(f"_{name}") for name, (value, _, _) in added.items()])
    summary = rows.groupBy(*keys, slot).agg(*ends).select(*keys, slot, *carried)
    joined = local.join(summary, [*keys, slot])
    return joined.select(*rows.columns, *[
        (F.when(F.col(edge), F.col(other)).otherwise(F.col(f"_{name}")) if edge
         else F.col(f"_{name}") + F.col(other)).alias(name)
        for name, (_, edge, other) in added.items()])
