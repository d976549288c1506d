"""Streaming jobs: stops and restarts give the batch result, and re-running a
batch does not apply it twice."""

from pyspark.sql import functions as F

from strata.operators import cells as C
from strata.operators import tables as K
from strata.operators.text import word_count
from strata.session import new_work_dir
from strata.streaming import access_log, tables, word_count as wc
from strata.streaming.common import run_until_caught_up


def deliver(df, landing, start, slices=3):
    for i, part in enumerate(df.randomSplit([1.0] * slices, seed=3)):
        part.write.parquet(f"{landing}/slice-{i}")
        run_until_caught_up(start())


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_word_count_stream_survives_restarts(spark, odd):
    base = new_work_dir(spark, "test-stream-wc")
    lines = spark.read.parquet(f"{odd}/doc_lines.parquet").select("line").repartition(5)
    deliver(lines, f"{base}/in", lambda: wc.start_word_count(
        spark, f"{base}/in/*", f"{base}/ck", f"{base}/out", compact_every=3), slices=3)
    run_until_caught_up(wc.start_word_count(spark, f"{base}/in/*", f"{base}/ck", f"{base}/out",
                                            compact_every=3))
    assert wc._latest_base(spark, f"{base}/out") is not None
    assert rows(wc.read_word_counts(spark, f"{base}/out")) == rows(word_count(lines))


def test_ingest_stream_writes_each_line_once(spark, odd):
    base = new_work_dir(spark, "test-stream-ingest")
    logs = spark.read.parquet(f"{odd}/access_log.parquet")
    doubled = logs.unionByName(logs)
    deliver(doubled, f"{base}/in", lambda: access_log.start_ingest(
        spark, f"{base}/in/*", f"{base}/ck", f"{base}/out"))
    out = access_log.read_ingested(spark, f"{base}/out")
    assert out.count() == out.select("path", "offset").distinct().count()


def live_rows(state):
    return rows(state.where(~F.col("deleted")).select("account_id", "info_account"))


def test_account_merge_ignores_lower_late_changes_and_replays(spark):
    accounts = spark.createDataFrame([(1, "a", "p", None)], "account_id long, info_account string, "
                                     "info_passwd string, updated_at timestamp")
    store = new_work_dir(spark, "test-account-store")
    tables.init_account_store(accounts, store)
    schema = tables.CHANGE_SCHEMA
    late = spark.createDataFrame([(5, "delete", 1, None, None, None)], schema)
    older = spark.createDataFrame([(3, "upsert", 1, "b", "q", None), (4, "upsert", 2, "c", "r", None)], schema)
    state1 = tables.merge_account_batch(spark.read.parquet(f"{store}/base/version=-1"), late)
    state2 = tables.merge_account_batch(state1, older)
    again = tables.merge_account_batch(state2, older)
    assert live_rows(state2) == [(2, "c")] == live_rows(again)


def test_cell_batches_match_one_shot_compaction(spark, odd):
    cells = spark.read.parquet(f"{odd}/cells.parquet")
    muts = spark.read.parquet(f"{odd}/cell_puts.parquet")
    one_shot = C.compact(cells, muts)
    state = C.distinct_cells(cells).withColumn("from_put", F.lit(False))
    tombs = spark.createDataFrame([], "row_key binary, deleted_upto bigint")
    for part in muts.randomSplit([1.0, 1.0, 1.0], seed=5):
        state, tombs = tables.merge_cell_batch(state, tombs, part)
    assert rows(state.select(*C.CELL_COLUMNS)) == rows(one_shot)


def test_apply_changes_twice_is_a_no_op(spark, odd):
    target = spark.read.parquet(f"{odd}/accounts.parquet")
    changes = spark.read.parquet(f"{odd}/account_changes.parquet").where(F.col("account_id").isNotNull())
    mapping = {"info_account": "info_account", "info_passwd": "info_passwd", "updated_at": "changed_at"}
    once = K.apply_changes(target, changes, ["account_id"], "change_seq", "op", row_cols=mapping)
    twice = K.apply_changes(once, changes, ["account_id"], "change_seq", "op", row_cols=mapping)
    assert rows(once) == rows(twice)


def test_account_stream_with_compactions_matches_batch(spark, odd):
    base = new_work_dir(spark, "test-stream-accounts")
    accounts = spark.read.parquet(f"{odd}/accounts.parquet")
    changes = spark.read.parquet(f"{odd}/account_changes.parquet").repartition(6)
    tables.init_account_store(accounts, f"{base}/store")
    deliver(changes, f"{base}/in", lambda: tables.start_account_merge(
        spark, f"{base}/in/*", f"{base}/ck", f"{base}/store", f"{base}/bad", compact_every=2), slices=4)
    assert tables.latest_base(spark, f"{base}/store") >= 1
    good = changes.where(F.col("account_id").isNotNull())
    mapping = {"info_account": "info_account", "info_passwd": "info_passwd", "updated_at": "changed_at"}
    expected = K.apply_changes(accounts, good, ["account_id"], "change_seq", "op", row_cols=mapping)
    assert rows(tables.read_accounts(spark, f"{base}/store")) == rows(expected)
    assert spark.read.parquet(f"{base}/bad").count() == changes.where(F.col("account_id").isNull()).count()


def test_cell_stream_with_compactions_matches_batch(spark, odd):
    base = new_work_dir(spark, "test-stream-cells")
    cells = spark.read.parquet(f"{odd}/cells.parquet")
    muts = spark.read.parquet(f"{odd}/cell_puts.parquet").repartition(6)
    tables.init_cell_store(cells, f"{base}/store")
    deliver(muts, f"{base}/in", lambda: tables.start_cell_mutations(
        spark, f"{base}/in/*", f"{base}/ck", f"{base}/store", compact_every=3), slices=4)
    assert tables.latest_base(spark, f"{base}/store") >= 2
    assert rows(tables.read_cells(spark, f"{base}/store")) == rows(C.compact(cells, muts))


def test_daily_views_stream_matches_batch(spark, odd):
    from strata.functions.records import log_day, parse_access_log

    base = new_work_dir(spark, "test-stream-daily")
    logs = spark.read.parquet(f"{odd}/access_log.parquet").repartition(4)
    deliver(logs, f"{base}/in", lambda: access_log.start_daily_page_views(
        spark, f"{base}/in/*", f"{base}/ck", f"{base}/out"))
    recs = parse_access_log(logs, keep=("path", "offset")).distinct().withColumn("day", log_day("date"))
    expected = recs.groupBy("day").agg(F.count(F.lit(1)).alias("page_views"),
                                       F.count_distinct("ip").alias("unique_ips"))
    assert rows(access_log.read_daily_page_views(spark, f"{base}/out")) == rows(expected)
