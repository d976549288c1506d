"""Readers and writers: raw text files, text and Parquet sinks, dataset copies."""

import os

from pyspark.sql import functions as F

from strata.session import new_work_dir
from strata.sources import sinks
from strata.sources.text import small_file_scan, text_scan_with_file


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_small_file_scan_offsets_and_selection(spark, tmp_path):
    root = str(tmp_path / "corpus")
    write(f"{root}/inbox/a.txt", b"hello henan\nhello world\n")
    write(f"{root}/inbox/sub/a.txt", b"x\r\ny")
    write(f"{root}/inbox/c.txt.bak", b"bak\n")
    write(f"{root}/inbox/d.log", b"log\n")
    write(f"{root}/inbox/_e.txt", b"hidden\n")
    write(f"{root}/inbox/big.txt", b"z" * 40 + b"\n")
    write(f"{root}/inbox/empty.txt", b"")
    got = small_file_scan(spark, root, max_bytes=40).collect()
    rows = sorted((os.path.basename(r["path"]), r["offset"], r["line"]) for r in got)
    assert rows == [("a.txt", 0, "hello henan"), ("a.txt", 0, "x"), ("a.txt", 3, "y"),
                    ("a.txt", 12, "hello world"), ("c.txt.bak", 0, "bak")]


def test_text_scan_with_file_carry_file_names(spark, tmp_path):
    root = str(tmp_path / "t")
    write(f"{root}/a/one.txt", b"a b\nc\n")
    got = sorted((r["name"], r["line"]) for r in text_scan_with_file(spark, root).collect())
    assert got == [("one.txt", "a b"), ("one.txt", "c")]


def test_text_sink_round_trip_keeps_tabs_nulls_and_carriage_returns(spark):
    # Made-up values with separators inside them.
    df = spark.createDataFrame([("a\tb", 1), (None, 2), ("c\rd", 3)], "word string, n int")
    out = new_work_dir(spark, "test-text-sink")
    sinks.text_sink(df, out, ["word", "n"])
    back = sinks.read_text(spark, out)
    word, n = sinks.split_last("value", "\t")
    got = sorted((r[0], r[1]) for r in back.select(word, n.cast("int")).collect())
    assert got == [("a\tb", 1), ("c\rd", 3), ("null", 2)]
    first, rest = sinks.split_first("value", "\t")
    assert sorted(r[0] for r in back.select(first).collect()) == ["a", "c\rd", "null"]


def test_text_append_keeps_earlier_files(spark):
    out = new_work_dir(spark, "test-append")
    df = spark.createDataFrame([("x",), ("x",), ("",)], "line string")
    df.select(F.col("line").alias("value")).write.mode("overwrite").text(out)
    sinks.text_append(df, out)
    assert sorted(r[0] for r in sinks.read_text(spark, out).collect()) == ["", "", "x", "x", "x", "x"]


def test_dataset_copy_preserves_records(spark):
    src = new_work_dir(spark, "test-copy-src")
    dst = new_work_dir(spark, "test-copy-dst")
    df = spark.createDataFrame([("p", 1, "a"), ("p", 1, "a"), ("q", 2, None)], "path string, offset long, line string")
    df.write.parquet(src)
    got = sinks.dataset_copy(spark, src, dst)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_account_export_staging_splits_every_line_once(spark, sf001):
    from strata.functions.records import ACCOUNT_TSV_COLUMNS
    from strata.plans.account_load import stage_account_export
    from strata.plans.accounts import valid_account_records

    lines = spark.read.parquet(f"{sf001}/account_lines.parquet")
    base = new_work_dir(spark, "test-account-staging")
    staged = stage_account_export(lines, f"{base}/staging", f"{base}/quarantine")
    bad = spark.read.parquet(f"{base}/quarantine")
    assert staged.columns == ACCOUNT_TSV_COLUMNS
    assert staged.count() + bad.count() == lines.count()
    assert staged.count() == valid_account_records(lines).count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert staged.where(F.col("has_auxiliary").isNull()).count() == 0
