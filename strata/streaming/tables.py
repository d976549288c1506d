"""Streams of changes merged into stored tables, kept log-structured.

A store holds a base table and the raw changes of every batch since:

- ``<store>/deltas/batch_id=N``: the rows of batch N, written by batch N;
- ``<store>/base/version=V``: the full table after batch V, written every
  ``compact_every`` batches by folding the deltas into the previous base;
- ``<store>/versions/version=V``: a one-row marker written once base V is
  complete (the initial table is version -1).

Each batch writes only its own folders, overwriting them, so a batch run
again after a failure rewrites the same files from the same inputs: nothing
is applied twice or lost. Both merges below are order-independent (the
largest ``change_seq`` decides; the greatest put value wins; tombstones keep
the largest deleted version; version trimming keeps the newest), so folding
deltas in any grouping gives the same table, and a reader sees the latest
base merged with the deltas after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import cells as C
from strata.operators.tables import latest_per_key
from strata.streaming.common import file_stream, kept_while_written, start

CHANGE_SCHEMA = ("change_seq bigint, op string, account_id bigint, info_account string, "
                 "info_passwd string, changed_at timestamp")
MUTATION_SCHEMA = ("row_key binary, op string, family string, qualifier string, value string, "
                   "version bigint")
DEFAULT_COMPACT_EVERY = 8


def _mark(spark: SparkSession, store: str, version: int) -> None:
    spark.createDataFrame([(version,)], "written bigint").write.mode("overwrite") \
        .parquet(f"{store}/versions/version={version}")


def latest_base(spark: SparkSession, store: str, before: int | None = None) -> int:
    """The highest complete base version (below ``before`` when given)."""
    marks = spark.read.parquet(f"{store}/versions")
    if before is not None:
        marks = marks.where(F.col("version") < F.lit(before))
    top = marks.agg(F.max("version")).collect()[0][0]
    return -1 if top is None else int(top)


def _deltas(spark: SparkSession, store: str, after: int, upto: int | None,
            schema: str) -> DataFrame:
    """Rows of batches ``after < batch_id <= upto`` (all later batches when ``upto`` is None)."""
    try:
        d = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{store}/deltas")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has been written yet.
        return spark.createDataFrame([], schema)
    d = d.where(F.col("batch_id") > F.lit(after))
    if upto is not None:
        d = d.where(F.col("batch_id") <= F.lit(upto))
    return d.drop("batch_id")


def _log_structured_writer(store: str, schema: str, prepare: Callable[[DataFrame], DataFrame],
                           compact: Callable[[SparkSession, int, int, int], None],
                           compact_every: int) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare(batch).write.mode("overwrite").parquet(f"{store}/deltas/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            base = latest_base(spark, store, before=batch_id)
            compact(spark, base, batch_id, batch_id)
            _mark(spark, store, batch_id)
    return write_batch


# ----------------------------------------------------------------- accounts

ACCOUNT_STATE_SCHEMA = ("account_id bigint, info_account string, info_passwd string, "
                        "updated_at timestamp, change_seq bigint, deleted boolean")


def init_account_store(accounts: DataFrame, store: str) -> None:
    """Seed the store with the starting table: every row live, no deciding change yet."""
    accounts.select("account_id", "info_account", "info_passwd", "updated_at",
                    F.lit(None).cast("bigint").alias("change_seq"),
                    F.lit(False).alias("deleted")).write.mode("overwrite") \
        .parquet(f"{store}/base/version=-1")
    _mark(accounts.sparkSession, store, -1)


def _as_account_state(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("account_id").isNotNull()).select(
        "account_id", "info_account", "info_passwd", F.col("changed_at").alias("updated_at"),
        "change_seq", (F.col("op") == F.lit("delete")).alias("deleted"))


def merge_account_batch(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Next state: for every key, the change with the largest ``change_seq`` seen so
    far decides (deletes are kept as tombstones so a lower, later-arriving change
    cannot revive a key). Rows of the starting table rank below every change."""
    both = state.unionByName(_as_account_state(changes)).withColumn(
        "_order", F.coalesce(F.col("change_seq"), F.lit(-(1 << 62))))
    return latest_per_key(both, ["account_id"], "_order").drop("_order")


def _account_state(spark: SparkSession, store: str, base: int, upto: int | None) -> DataFrame:
    state = spark.read.parquet(f"{store}/base/version={base}")
    return merge_account_batch(state, _deltas(spark, store, base, upto, CHANGE_SCHEMA))


def start_account_merge(spark: SparkSession, source: str, checkpoint: str, store: str,
                        quarantine: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Merge arriving account changes into the stored table.

    Changes with a null ``account_id`` go to ``<quarantine>/batch_id=N``;
    the others are appended as the batch's delta.
    """
    changes = file_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger)

    def compact(spark_: SparkSession, base: int, upto: int, version: int) -> None:
        _account_state(spark_, store, base, upto).write.mode("overwrite") \
            .parquet(f"{store}/base/version={version}")

    writer = _log_structured_writer(
        store, CHANGE_SCHEMA, lambda b: b.where(F.col("account_id").isNotNull()), compact, compact_every)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("account_id").isNull()).write.mode("overwrite") \
            .parquet(f"{quarantine}/batch_id={batch_id}")
        writer(batch, batch_id)

    return start(changes, checkpoint, batch_writer=kept_while_written(write_batch), available_now=available_now)


def read_accounts(spark: SparkSession, store: str) -> DataFrame:
    """Live rows of the stored table: latest base merged with later deltas."""
    state = _account_state(spark, store, latest_base(spark, store), None)
    return state.where(~F.col("deleted")).select("account_id", "info_account", "info_passwd", "updated_at")


# -------------------------------------------------------------------- cells

def init_cell_store(cells: DataFrame, store: str) -> None:
    """Seed the store with the stored cells (none from puts) and no row tombstones."""
    spark = cells.sparkSession
    C.distinct_cells(cells.select(*C.CELL_COLUMNS)).withColumn("from_put", F.lit(False)) \
        .write.mode("overwrite").parquet(f"{store}/base/version=-1/cells")
    spark.createDataFrame([], "row_key binary, deleted_upto bigint") \
        .write.mode("overwrite").parquet(f"{store}/base/version=-1/tombstones")
    _mark(spark, store, -1)


def merge_cell_batch(cells: DataFrame, tombstones: DataFrame,
                     mutations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply mutations to stored cells and row tombstones.

    Puts replace stored cells of the same column and version, and among
    puts (of any batch) for one column and version the greatest value wins;
    a DeleteRow with version V removes the row's cells with version <= V,
    including puts that arrive later; then versions are trimmed per family.
    """
    puts = C.put_cells(mutations).withColumn("from_put", F.lit(True))
    both = cells.unionByName(puts)
    merged = both.groupBy(*C.CELL).agg(
        F.max("from_put").alias("from_put"),
        F.max(F.when(F.col("from_put"), F.col("value"))).alias("_put_value"),
        F.max(F.when(~F.col("from_put"), F.col("value"))).alias("_stored_value"))
    merged = merged.select(*C.CELL, F.when(F.col("from_put"), F.col("_put_value"))
                           .otherwise(F.col("_stored_value")).alias("value"), "from_put")
    deletes = mutations.where(F.col("op") == F.lit("DeleteRow")).select(
        "row_key", F.col("version").alias("deleted_upto"))
    tombs = tombstones.unionByName(deletes).groupBy("row_key").agg(
        F.max("deleted_upto").alias("deleted_upto"))
    alive = merged.join(tombs, "row_key", "left") \
        .where(F.col("deleted_upto").isNull() | (F.col("version") > F.col("deleted_upto"))) \
        .drop("deleted_upto")
    return C.retain_versions(alive), tombs


def _cell_state(spark: SparkSession, store: str, base: int, upto: int | None) -> tuple[DataFrame, DataFrame]:
    cells = spark.read.parquet(f"{store}/base/version={base}/cells")
    tombs = spark.read.parquet(f"{store}/base/version={base}/tombstones")
    return merge_cell_batch(cells, tombs, _deltas(spark, store, base, upto, MUTATION_SCHEMA))


def start_cell_mutations(spark: SparkSession, source: str, checkpoint: str, store: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Apply arriving cell mutations to the stored cell table."""
    mutations = file_stream(spark, source, MUTATION_SCHEMA, max_files_per_trigger)

    def compact(spark_: SparkSession, base: int, upto: int, version: int) -> None:
        cells, tombs = _cell_state(spark_, store, base, upto)
        tombs.write.mode("overwrite").parquet(f"{store}/base/version={version}/tombstones")
        cells.write.mode("overwrite").parquet(f"{store}/base/version={version}/cells")

    writer = _log_structured_writer(store, MUTATION_SCHEMA, lambda b: b, compact, compact_every)
    return start(mutations, checkpoint, batch_writer=writer, available_now=available_now)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """Cells of the stored table: latest base merged with later mutations."""
    cells, _ = _cell_state(spark, store, latest_base(spark, store), None)
    return cells.select(*C.CELL_COLUMNS)
