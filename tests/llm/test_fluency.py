"""Scores compared with stupid backoff in plain Python."""

import math
import re
from collections import Counter

import pytest

from strata.llm import fluency

ROWS = [(1, "the cat sat on the mat"), (2, "the cat sat"), (2, "the cat sat"), (3, None), (4, " \n"), (5, "The dog"), (None, "mat"),
        (6, "a b a b a b " * 500)]


def brute(rows, order):
    texts = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split() for _, t in rows]
    counts = Counter(tuple(w[i: i + n]) for w in texts for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, texts))

    def one(gram):
        if len(gram) == 1:
            return counts[gram] / total
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * one(gram[1:])
    return [sum(math.log(one(tuple(w[max(0, i - order + 1): i + 1]))) for i in range(len(w))) for w in texts]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("block_bytes", [30, 1 << 20])
def test_matches_plain_backoff(spark, order, block_bytes):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    rows = fluency.score(docs, order=order, block_bytes=block_bytes).collect()
    expected = sorted((i or 0, len((t or "").split()), s) for (i, t), s in zip(ROWS, brute(ROWS, order)))
    for r, (doc, n, s) in zip(sorted((r.doc_id or 0, r.n_words, r.log_score) for r in rows), expected, strict=True):
        assert r == (doc, n, pytest.approx(s))


def test_empty_and_stored_tables(spark, sf001):
    assert fluency.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = fluency.fluency_report(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.log_score <= 0 for r in rows)


def test_stitched_word_pairs_score_lower(spark):
    # every word pair of the last two texts is as frequent as those of the others
    texts = ["we saw old houses", "we saw old houses", "he left old cars", "he left old cars", "we saw old cars", "he left old houses"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    report = {r.doc_id: r.log_score for r in fluency.score(docs).collect()}
    assert max(report[4], report[5]) < min(report[k] for k in range(4)) - 0.5
