"""Grouped aggregates with exact integer semantics.

Sums are 64-bit so they never wrap; averages are the sum integer-divided by
the count, truncated toward zero; maxima are the true maxima (no floor).
All of these combine partially on the map side before the shuffle, so one
very large group costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_int_avg(df: DataFrame, keys: Sequence[str], value: str, out: str = "avg_amount") -> DataFrame:
    """Per group: sum of ``value`` div count, truncated toward zero, as bigint."""
    return df.groupBy(*keys).agg(
        F.expr(f"sum(cast({value} as bigint)) div count({value})").cast("bigint").alias(out))


def global_max(df: DataFrame, value: str, label: str = "Max:", out: str = "max_amount") -> DataFrame:
    """One row ``(label, max)``; no row at all for empty input."""
    return df.groupBy(F.lit(label).alias("label")).agg(F.max(value).alias(out))


def group_max(df: DataFrame, keys: Sequence[str], value: str, out: str = "max_amount") -> DataFrame:
    """Per group: the largest ``value``."""
    return df.groupBy(*keys).agg(F.max(value).alias(out))


def group_count_sum(df: DataFrame, keys: Sequence[str], value: str,
                    count_out: str = "sales", sum_out: str = "total") -> DataFrame:
    """Per group: number of rows and 64-bit sum of ``value``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_out),
        F.sum(F.col(value).cast("bigint")).cast("bigint").alias(sum_out))


def argmax_ties(df: DataFrame, label: str, value: str, order_by: str,
                label_out: str = "cities", value_out: str = "max_amount", sep: str = ",") -> DataFrame:
    """One row: every ``label`` whose row holds the overall maximum ``value``, joined by
    ``sep`` in ascending ``order_by`` order, plus that maximum.

    The maximum is a scalar subquery; only rows holding it are deduplicated
    and gathered. No row for empty input.
    """
    top = df.agg(F.max(value)).scalar()
    winners = df.where(F.col(value) == top).select(order_by, label, value).distinct()
    return winners.groupBy(F.col(value).alias(value_out)).agg(
        F.expr(f"listagg({label}, '{sep}') WITHIN GROUP (ORDER BY {order_by})").alias(label_out)
    ).select(label_out, value_out)


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       probs: Sequence[float], names: Sequence[str],
                       accuracy: int = 10_000) -> DataFrame:
    """Per group: values whose rank lies within ``1/accuracy`` of each probability."""
    pct = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(*keys).agg(pct.alias("_p"))
    dtype = df.schema[value].dataType.simpleString()
    return agg.select(*keys, *[F.get("_p", i).cast(dtype).alias(n) for i, n in enumerate(names)])


def row_count(df: DataFrame, out: str = "num") -> DataFrame:
    """One row: number of rows, whatever their nulls."""
    return df.agg(F.count(F.lit(1)).alias(out))
