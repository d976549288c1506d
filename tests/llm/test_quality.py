"""Quality measures compared with counts in plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_counts(spark):
    pick = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40, "é ü ### \n\n é ü ### ",
             "same line\nsame line\n \nsame line\r", "long " * 20000]
    texts += ["".join(pick.choice(["a ", "b ", "c\n", "\t", "d  "]) for _ in range(pick.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", quality.measures(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: brute(t) for i, t in enumerate(texts)}


def test_keeps_good_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    docs = docs.withColumn("m", F.lit(1))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    share = {r.quality: r.share for r in docs.join(kept.select("doc_id", F.lit(1).alias("k")), "doc_id", "left").groupBy(
        "quality").agg(F.avg(F.col("k").isNotNull().cast("int")).alias("share")).collect()}
    assert share[0] < 0.1 and share[1] > 0.9


def test_runs_without_python(spark, sf001):
    plan = quality.quality_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
