"""Field splitting at odd line ends, key order of stored ranges, and hot ties."""

import glob
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.functions.records import parse_sales
from strata.functions.text import split_fields, strict_int
from strata.operators.aggregates import argmax_ties
from strata.operators.ordering import _ranged, global_position
from strata.plans import cells, corpus


def test_carriage_returns_stay_in_their_field(spark):
    lines = spark.createDataFrame([("x,y,5\r",), ("x,y,,\r",), ("x,y,5",)], "line string").select(
        F.lit("p").alias("path"), F.lit(0).alias("offset"), "line")
    assert [r.reason is None for r in parse_sales(lines).collect()] == [False, False, True]
    size = lambda text, sep: spark.range(1).select(F.size(split_fields(F.lit(text), sep))).first()[0]
    assert size("x,y,,\r", ",") == 4 and size("a b \r", "[ \t]+") == 3 and size("a b \t ", "[ \t]+") == 2
    assert spark.range(1).select(strict_int(F.lit("12\r"))).first()[0] is None


def test_long_blank_runs_are_quick(spark):
    begun = time.time()
    text = F.concat(F.lit("a"), F.repeat(F.lit(" "), 50_000), F.lit("b"))
    assert spark.range(1).select(F.size(split_fields(text, "[ \t]+"))).first()[0] == 2
    assert time.time() - begun < 5


def test_stored_key_ranges_are_in_key_order(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(cells, "work_dir", lambda _, label: str(tmp_path / label))
    cells.range_partition(spark, sf001)
    cells.salted_bulk_layout(spark, sf001)
    files = glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)
    assert len(files) > 10
    for f in files:
        keys = pq.ParquetFile(f).read(["row_key"])["row_key"].to_pylist()
        assert keys == sorted(keys)


def test_ties_are_spread_and_numbered(spark):
    scores = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") % 100).alias("total"))
    parts = _ranged(scores, [F.col("total").desc()], 8, split_ties=True).where("total = 50").groupBy("_pid").count().count()
    assert parts > 2
    ranked = global_position(scores, [F.col("total").desc()], out="place", partitions=8).orderBy("place").collect()
    assert [r.place for r in ranked] == list(range(1, 20_001))
    assert [r.total for r in ranked] == sorted((r.total for r in ranked), reverse=True)


def test_merged_words_are_counted_from_single_files(spark, tmp_path):
    lines = spark.createDataFrame([(f"/c/{i}/notes.txt", 20, 0, "a b a") for i in range(50)],
                                  "path string, file_size long, offset long, line string")
    counts = corpus.run_merge_then_count(spark, lines, str(tmp_path / "out"))
    assert {r.word: r["count"] for r in counts.collect()} == {"a": 100, "b": 50}
    assert spark.read.parquet(str(tmp_path / "out/files")).agg(F.max(F.length("body"))).first()[0] == 6


@pytest.mark.parametrize("label,expected", [("city", "d,e"), ("province", "q,q")])
def test_largest_amount_by_either_label(spark, label, expected):
    rows = spark.createDataFrame([("p", "c", 5, 0), ("q", "d", 9, 1), ("q", "e", 9, 2)],
                                 "province string, city string, amount int, line int")
    assert tuple(argmax_ties(rows, label, "amount", "line").first()) == (expected, 9)
