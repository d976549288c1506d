"""Total orders, ranks, key ranges and running maxima without single-task steps.

A global position is computed the way ``zipWithIndex`` does it: range-
partition and sort, count rows per partition, turn the (tiny) per-partition
counts into offsets and add each row's index within its partition. The
range-partitioned rows are checkpointed once so that counts and rows come
from the same partitioning. Only the offsets table, one row per partition,
is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, cols: list[Column], partitions: int | None,
            split_ties: bool = False) -> DataFrame:
    """Range-partition and sort ``df``, tag each row with its partition and index,
    and checkpoint the result.

    Range boundaries come from a random sample taken each time a plan runs,
    so two reads of an unsaved range-partitioned frame may disagree. The
    checkpoint (in the session's reliable checkpoint folder) fixes one
    partitioning for every later use, keeps partition order and sort order,
    and survives lost executors.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # The last range column splits rows that are equal in all others.
    dealt = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id())) if split_ties else df
    tie = ["_tie"] if split_ties else []
    tagged = dealt.repartitionByRange(n, *cols, *tie).sortWithinPartitions(*cols, *tie).drop(*tie) \
        .withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).drop("_mid")
    # Cached while the checkpoint is written, so the sorted partitions are
    # computed once; the checkpointed frame no longer needs the cache.
    tagged.persist()
    stored = tagged.checkpoint(eager=True)
    tagged.unpersist()
    return stored


def global_position(df: DataFrame, order: Sequence[Column | str], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based place of each row in the total order ``order``.

    The input is range-partitioned, sorted within partitions and
    checkpointed; each row's place is the number of rows in earlier
    partitions plus its index in its own. Only the per-partition offsets,
    one row per partition, are broadcast. Rows tied on ``order`` get
    distinct, consecutive positions. The result keeps the range
    partitioning, so writing it lists rows in order, partition by partition.
    """
    tagged = _ranged(df, _sort_cols(order), partitions, split_ties=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: the broadcast side is bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), "_pid", "left")
    return joined.withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)) \
                 .drop("_pid", "_local", "_offset")


def top_k_with_ties(counts: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``counts`` whose ``value`` rank is at most ``k``, ties included.

    rank = 1 + number of rows with a strictly larger ``value``. The ranks are
    derived from a histogram of distinct values; only its top ``k`` values
    can have rank <= k, so the table that is broadcast back holds at most
    ``k`` rows.
    """
    hist = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    top_values = hist.orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        value, (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    ranked = ranked.where(F.col(rank_col) <= k)
    return counts.join(F.broadcast(ranked), value, "inner")


def split_points(keys: DataFrame, key: str, n_ranges: int, out_key: str = "row_key",
                 out_no: str = "split_no") -> DataFrame:
    """The keys at zero-based sorted positions ``i * (N div R)``, ``i = 1..R-1``.

    ``keys`` must hold distinct keys. Fails (at execution) when N < R.
    """
    positioned = global_position(keys.select(key), [key], out="_pos")
    total = keys.select(key).agg(F.count(F.lit(1)).alias("_n"))
    stride = F.floor(total.scalar() / F.lit(n_ranges))
    checked = F.when(total.scalar() < F.lit(n_ranges),
                     F.raise_error(F.lit(f"fewer distinct keys than {n_ranges} ranges"))) \
        .otherwise(stride)
    zero_based = F.col("_pos") - 1
    hit = (zero_based % checked == 0) & (zero_based > 0) & ((zero_based / checked) < F.lit(n_ranges))
    return positioned.where(hit).select(
        (zero_based / checked).cast("int").alias(out_no), F.col(key).alias(out_key))


def range_id(key: Column | str, splits: Sequence) -> Column:
    """Number of split points ``<= key``: the half-open range the key falls in."""
    k = F.col(key) if isinstance(key, str) else key
    ids = F.lit(0)
    for s in splits:
        ids = ids + F.when(k >= F.lit(s), F.lit(1)).otherwise(F.lit(0))
    return ids.cast("int")


def running_max(df: DataFrame, key: str, value: str, out: str = "running_max",
                partitions: int | None = None) -> DataFrame:
    """Per key in ascending order, the max of ``value`` over it and all earlier keys.

    ``df`` holds one row per key. Keys are range-partitioned (and
    checkpointed, see :func:`global_position`); each partition computes its
    local running max and its own maximum; the per-partition maxima (one row
    per partition) yield a carry-in from all earlier partitions, which is
    broadcast back.
    """
    ranged = _ranged(df, [F.col(key).asc()], partitions)
    local = ranged.withColumn(
        "_local_max", F.max(value).over(
            Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)))
    part_max = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    carry = part_max.select(
        "_pid",
        F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    out_df = local.join(F.broadcast(carry), "_pid", "left")
    return out_df.select(
        key, F.greatest(F.col("_local_max"), F.col("_carry")).cast(df.schema[value].dataType).alias(out))


def sort_by_total(df: DataFrame, score_cols: Sequence[str], tie_cols: Sequence[str],
                  total: str = "total", pos: str = "pos") -> DataFrame:
    """Add ``total`` = sum of ``score_cols`` and ``pos`` = 1-based place when ordered
    by total, then ``tie_cols``, all descending. Duplicate rows are kept."""
    summed = df.withColumn(total, sum((F.col(c) for c in score_cols[1:]), F.col(score_cols[0])))
    order = [F.col(total).desc(), *[F.col(c).desc() for c in tie_cols]]
    return global_position(summed, order, out=pos)


def sort_by_key(df: DataFrame, key: str, ascending: bool = True, numeric: bool = False) -> DataFrame:
    """Rows in key order: text order by default, or by the key's integer value."""
    k = F.col(key).try_cast("bigint") if numeric else F.col(key)
    return df.orderBy(k.asc() if ascending else k.desc(), F.col(key).asc())
