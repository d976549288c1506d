"""Operations on a wide-column table stored as cells.

A cell table has ``row_key binary, family string, qualifier string,
version bigint, value string``. A column is ``(row_key, family,
qualifier)``; its current value is the value of its largest version; rows
sharing column and version are one cell. Binary row keys compare as
unsigned bytes, which is Spark's binary order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.sequences import along_keys

COLUMN = ["row_key", "family", "qualifier"]
CELL = COLUMN + ["version"]
CELL_COLUMNS = CELL + ["value"]

# Versions kept per column for each family; any other family keeps 1.
DEFAULT_MAX_VERSIONS = {"info": 3, "nature": 3, "social": 3, "data": 1}


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (column, version).

    Rows sharing column and version are copies of one cell, so ``distinct``
    over the whole row removes them with a hash aggregation.
    """
    return cells.distinct()


def current_values(cells: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, value)``: the value of each column's largest version."""
    return cells.groupBy(*COLUMN).agg(F.max_by("value", "version").alias("value"))


def in_key_range(start: bytes | None, stop: bytes | None) -> Column:
    """Row keys with ``start <= key < stop`` (either bound may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(bytearray(start)))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(bytearray(stop)))
    return cond


def put_cells(puts: DataFrame) -> DataFrame:
    """Put mutations as cells; among puts for one column and version the greatest value wins."""
    return puts.where(F.col("op") == F.lit("Put")).groupBy(*CELL).agg(F.max("value").alias("value"))


def _merged(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Stored cells and puts as one cell per column and version; ``is_put`` tells whether a put wrote it.

    One grouping on (column, version) also collapses copies, instead of an anti
    join plus a union.
    """
    stored = cells.select(*CELL_COLUMNS, F.lit(False).alias("_put"))
    new = put_cells(puts).select(*CELL_COLUMNS, F.lit(True).alias("_put"))
    merged = stored.unionByName(new).groupBy(*CELL).agg(
        F.max("_put").alias("is_put"),
        F.max(F.when(F.col("_put"), F.col("value"))).alias("_put_value"),
        F.max(F.when(~F.col("_put"), F.col("value"))).alias("_stored_value"))
    return merged.select(*CELL, F.when(F.col("is_put"), F.col("_put_value"))
                         .otherwise(F.col("_stored_value")).alias("value"), "is_put")


def cells_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts: a put replaces a stored cell with the same column and version;
    every other stored cell is unchanged. No versions are trimmed."""
    return _merged(cells, puts).drop("is_put")


def retain_versions(cells: DataFrame, max_versions: Mapping[str, int] | None = None,
                    default: int = 1) -> DataFrame:
    """Keep the newest N versions of each column, N set per family.

    Columns other than the cell's own are carried along unchanged.

    Filters first on the largest N (a constant, so Spark limits each window
    group before sorting it whole), then on each family's own N.
    """
    limits = dict(DEFAULT_MAX_VERSIONS if max_versions is None else max_versions)
    top = max([default, *limits.values()])
    w = Window.partitionBy(*COLUMN).orderBy(F.col("version").desc())
    ranked = cells.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= top)
    limit = F.lit(default)
    for fam, n in sorted(limits.items()):
        limit = F.when(F.col("family") == F.lit(fam), F.lit(n)).otherwise(limit)
    extra = [c for c in cells.columns if c not in CELL_COLUMNS]
    # Copies of a cell share their rank; they are equal rows, removed by distinct
    # within the partitioning the window already established.
    return ranked.where(F.col("_rank") <= limit).drop("_rank").distinct() \
        .select(*CELL_COLUMNS, *extra)


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every family and version of the rows in ``keys(row_key)``."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def cells_mutate(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Apply puts, then row deletes: a DeleteRow with version V removes every cell of
    its row with version <= V, puts included. No versions are trimmed."""
    deletes = mutations.where(F.col("op") == F.lit("DeleteRow")) \
        .groupBy("row_key").agg(F.max("version").alias("_deleted_upto"))
    return cells_put(cells, mutations).join(deletes, "row_key", "left") \
        .where(F.col("_deleted_upto").isNull() | (F.col("version") > F.col("_deleted_upto"))) \
        .drop("_deleted_upto")


def compact(cells: DataFrame, mutations: DataFrame, max_versions: Mapping[str, int] | None = None,
            default: int = 1) -> DataFrame:
    """Major compaction: apply puts and row deletes, then trim versions per family."""
    return retain_versions(cells_mutate(cells, mutations), max_versions, default)


def write_audit(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Each put with the value it displaced: that of the column's largest earlier version.

    There is none if the row was deleted in between. Deletes are counted along
    each row's versions; a cell was deleted before the next one was written if
    more deletes came before the next one. Only columns that were written are read.
    """
    puts = mutations.where((F.col("op") == F.lit("Put")) & F.col("value").isNotNull()
                           & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    written = _merged(cells.join(puts.select(*COLUMN).distinct(), COLUMN, "left_semi"), puts)
    deletes = mutations.where(F.col("op") == F.lit("DeleteRow")).select("row_key", "version").distinct()
    # A delete comes after the cells of its own version. A slot is about an hour, so it is bounded.
    events = written.withColumn("deletes", F.lit(0)).unionByName(
        deletes.withColumn("deletes", F.lit(1)), allowMissingColumns=True) \
        .withColumn("_hour", F.shiftright("version", 22))
    counted = along_keys(events, ["row_key"], "_hour", ["version", "deletes"], running=["deletes"]) \
        .where(F.col("deletes") == 0)
    linked = along_keys(counted.select(*CELL_COLUMNS, "is_put", "_hour", "running_deletes"), COLUMN, "_hour",
                        ["version"], previous=["version", "value", "running_deletes"])
    kept = F.col("running_deletes") == F.col("previous_running_deletes")
    return linked.where("is_put").select(
        *CELL_COLUMNS, F.when(kept, F.col("previous_version")).alias("old_version"),
        F.when(kept, F.col("previous_value")).alias("old_value"))


def index_changes(old: DataFrame, new: DataFrame, value: str) -> DataFrame:
    """``(row_key, action, value)``: entries to remove from and to add to an index from
    ``value`` to row key, given each row's old and new value; unchanged rows give none."""
    before = old.select("row_key", F.struct(value).alias("_old"))
    both = before.join(new.select("row_key", F.struct(value).alias("_new")), "row_key", "full")
    changed = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
    entry = lambda action, side: F.struct(F.lit(action).alias("action"), F.col(side).alias("entry"))
    return changed.select("row_key", F.explode(F.array(entry("remove", "_old"), entry("add", "_new"))).alias("_e")) \
        .where(F.col("_e.entry").isNotNull()).select("row_key", "_e.action", f"_e.entry.{value}")


def get_column(cells: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(row_key, value)`` for each key: current value of one column, null if missing."""
    col_cells = cells.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    current = col_cells.groupBy("row_key").agg(F.max_by("value", "version").alias("value"))
    return keys.select("row_key").distinct().join(current, "row_key", "left")


def family_map(cells: DataFrame, family: str, out: str | None = None) -> DataFrame:
    """``(row_key, <family>)``: map from each qualifier of the family to its current value."""
    fam = current_values(cells.where(F.col("family") == F.lit(family)))
    return fam.groupBy("row_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("qualifier", "value"))))
        .alias(out or family))


def range_scan_column(cells: DataFrame, start: bytes | None, stop: bytes | None,
                      family: str, qualifier: str) -> DataFrame:
    """One row per key in ``[start, stop)``: current value of one column, null where absent."""
    hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    scoped = cells.where(in_key_range(start, stop))
    return scoped.groupBy("row_key").agg(
        F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version"))).alias("value"))


def chunked_scan(cells: DataFrame, start: bytes | None, stop: bytes | None, batch: int) -> DataFrame:
    """Current cells of the keys in ``[start, stop)`` cut into chunks of at most
    ``batch`` columns per row, numbered by family then qualifier."""
    current = current_values(cells.where(in_key_range(start, stop)))
    w = Window.partitionBy("row_key").orderBy("family", "qualifier")
    return current.select(
        "row_key", ((F.row_number().over(w) - 1) / F.lit(batch)).cast("int").alias("chunk"),
        "family", "qualifier", "value")


def to_wide_rows(cells: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per row key with one string column ``family_qualifier`` per listed column."""
    aggs = []
    for fam, qual in columns:
        hit = (F.col("family") == F.lit(fam)) & (F.col("qualifier") == F.lit(qual))
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version")))
                    .alias(f"{fam}_{qual}"))
    return cells.groupBy("row_key").agg(*aggs)


def cells_from_rows(df: DataFrame, key: Column, family: str, columns: Mapping[str, str],
                    version: Column) -> DataFrame:
    """Wide rows -> one cell per non-null listed column (qualifier -> source column)."""
    pairs = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value"))
                      for q, c in columns.items()])
    exploded = df.select(key.alias("row_key"), version.alias("version"),
                         F.explode(pairs).alias("_c"))
    return exploded.where(F.col("_c.value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("_c.qualifier").alias("qualifier"),
        "version", F.col("_c.value").alias("value"))
