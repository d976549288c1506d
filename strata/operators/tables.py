"""Set-based changes to keyed tables.

Each operator returns the next state of the table as a new DataFrame; the
caller writes it as a new table version (Parquet tables cannot be updated
in place, and a table must never be overwritten from a lazy read of
itself). Keys are never null: a null key fails the job when it is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job on any row with a null key; otherwise pass rows through."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    guard = F.when(null_key, F.raise_error(F.lit(f"null key in {list(keys)}")))
    return df.where(guard.isNull())


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by``.

    Combines partially per task, so a key with a huge number of rows costs
    one partial row per task. Exact copies of a row collapse as a side effect.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    others = [c for c in rows.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(*order) if len(order) > 1 else F.col(order[0]))
    return rows.groupBy(*keys).agg(picked.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def _unique_source(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass rows through, failing the job when two rows share a key."""
    others = [c for c in rows.columns if c not in keys]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                      F.first(F.struct(*others)).alias("_row"))
    checked = counted.where(
        F.when(F.col("_n") > 1, F.raise_error(F.lit("duplicate source key"))).isNull())
    return checked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str],
           order_by: str | Sequence[str] | None = None) -> DataFrame:
    """Insert or replace whole rows by key.

    With ``order_by``, the latest source row per key is used; without it,
    duplicate source keys fail the job. Target rows whose key is not in the
    source are kept as they are.
    """
    src = _require_keys(rows, keys)
    src = latest_per_key(src, keys, order_by) if order_by else _unique_source(src, keys)
    src = src.select(*target.columns)
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


def upsert_columns(target: DataFrame, rows: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   order_by: str | Sequence[str] | None = None) -> DataFrame:
    """Upsert only ``cols``: source keys take those columns (an explicit null
    overwrites); other columns keep the target value, or are null for keys new
    to the target."""
    order = [] if order_by is None else ([order_by] if isinstance(order_by, str) else list(order_by))
    src = _require_keys(rows.select(*dict.fromkeys([*keys, *cols, *order])), keys)
    src = latest_per_key(src, keys, order_by) if order_by else _unique_source(src, keys)
    s = src.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_present"))
    joined = target.join(s, list(keys), "full_outer")
    out: list[Column] = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(F.col("_present"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is null stay."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], seq: str, op: str,
                  delete_op: str = "delete", row_cols: dict[str, str] | None = None) -> DataFrame:
    """Final state after an ordered feed of whole-row upserts and key deletes.

    For each key only its change with the largest ``seq`` decides: an upsert
    makes the row (``row_cols`` maps target columns to change columns), a
    delete removes the key. Keys without changes keep their target row.
    Re-delivered copies of a change collapse in the per-key pick, and
    applying the same feed again gives the same state.
    """
    mapping = row_cols or {c: c for c in target.columns if c not in keys}
    decided = latest_per_key(_require_keys(changes, keys), keys, seq)
    kept = target.join(decided.select(*keys), list(keys), "left_anti")
    made = decided.where(F.col(op) != F.lit(delete_op)).select(
        *keys, *[F.col(src).alias(dst) for dst, src in mapping.items()]).select(*target.columns)
    return kept.unionByName(made)


def publish_table(spark: SparkSession, df: DataFrame, name: str, if_exists: str = "skip",
                  staging_path: str | None = None,
                  buckets: tuple[int, Sequence[str]] | None = None) -> None:
    """Materialise ``df`` as catalog table ``name``.

    ``skip`` leaves an existing table untouched and creates an absent one.
    ``replace`` first stages the rows at ``staging_path`` (so rows read from
    the table itself are safe), then drops the old table and creates the new
    one from the staged copy. ``buckets=(n, keys)`` stores the table hashed
    into ``n`` buckets on ``keys`` and sorted by them, so later joins and
    aggregations on those keys read it without a shuffle.
    """
    if if_exists not in ("skip", "replace"):
        raise ValueError("if_exists must be 'skip' or 'replace'")

    def create(rows: DataFrame) -> None:
        writer = rows.write.format("parquet")
        if buckets:
            n, keys = buckets
            writer = writer.bucketBy(n, *keys).sortBy(*keys)
        writer.saveAsTable(name)

    exists = spark.catalog.tableExists(name)
    if if_exists == "skip":
        if not exists:
            create(df)
        return
    if staging_path is None:
        raise ValueError("replace needs a staging path")
    df.write.mode("overwrite").parquet(staging_path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create(spark.read.parquet(staging_path))


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Ad-hoc Spark SQL over published tables and views, with named parameters."""
    return spark.sql(text, args=args)


def with_uuid(df: DataFrame, out: str = "uuid") -> DataFrame:
    """Add a random version-4 UUID per row. The values change on every
    evaluation: store the result before using it as a key."""
    return df.withColumn(out, F.expr("uuid()"))
