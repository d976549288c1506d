"""Language-model scores by stupid backoff over the n-grams of the whole corpus.

A word's score is the share of its context's occurrences that it follows. Where
the n-gram is too rare, the score is that of the shorter n-gram times a factor.

Documents are dealt into blocks. Each block sends the distinct n-grams it holds,
with their counts, to tables partitioned by the n-gram's hash; there the counts
of all blocks are added up and joined back to the blocks that asked. So a very
frequent n-gram costs one entry for each block, not one for each occurrence.

Most runs of several words occur once and have no say in any score. So the blocks
first send short hashes of them, a few bits longer than the corpus has runs, and
learn which can occur often enough. Only those are then counted by their full
hashes. A run that shares its short hash with another is counted in vain, but none
is missed.

A null text or one without words has no words and the score 0. Repeated rows
count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packed import bucket_of, expand, squeeze
from strata.llm.words import NOT_SPACE, window_hashes, word_hashes

ORDER = 3
BACKOFF = 0.4
#: Occurrences from which on an n-gram of two or more words is used.
LEAST = 2
BLOCK_BYTES = 8 << 20
#: Stands for the number of all words among the n-grams.
_TOTAL = np.uint64(1)


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words of each text, and the hash of the n-gram that ends at each word, for each n (0: reaches over the start)."""
    n, words = word_hashes(texts, NOT_SPACE, fold_case=True)
    place = np.arange(len(words)) - np.repeat(np.cumsum(n) - n, n)
    grams = []
    for size in range(1, order + 1):
        ending = np.zeros(len(words), np.uint64)
        ending[size - 1:] = window_hashes(words, size)
        grams.append(np.where(place >= size - 1, ending, np.uint64(0)))
    return n, grams


def _distinct(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams among some hashes in ascending order, and how often each occurs."""
    own = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    keys, counts = np.unique(own[own > 0], return_counts=True)
    return keys, counts.astype(np.uint64)


def _firsts(ascending: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    return np.flatnonzero(np.append(True, ascending[1:] != ascending[:-1])[:len(ascending)])


def _totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each key the sum of the counts of all equal keys."""
    order = np.argsort(keys)
    firsts = _firsts(keys[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts[order], firsts), np.diff(firsts, append=len(keys)))
    return totals


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where there is none. Keys are ascending."""
    order = np.argsort(wanted)
    at = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    found = np.empty(len(wanted))
    found[order] = np.where(keys[at] == wanted[order], values[at], 0)
    return found


def _by_bucket(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int, shift: int = 0) -> pa.Table:
    """Ascending keys of 64 - shift bits with their counts, one row for each bucket that has any."""
    bucket = bucket_of(keys << np.uint64(shift), buckets)
    firsts = _firsts(bucket)
    ranges = list(zip(firsts, np.append(firsts[1:], len(keys))))
    return pa.table({
        "block": pa.array(np.full(len(firsts), block), pa.int64()), "bucket": pa.array(bucket[firsts].astype(np.int64)),
        "keys": pa.array([squeeze(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary()),
        "counts": pa.array([squeeze(counts[a:b]) for a, b in ranges], pa.binary())})


def _answers(table: pa.Table, step: int) -> np.ndarray:
    """What one step answered to a block, in the order of the block's ascending keys."""
    found = table.filter(pc.equal(table["step"], step)).sort_by("bucket")
    return np.concatenate([*map(expand, found["totals"].to_pylist()), np.zeros(0, np.uint64)])


def _scores(n: np.ndarray, grams: list[np.ndarray], count_of, total: float, backoff: float, least: int) -> np.ndarray:
    """Sum of the logarithms of the words' scores for each text."""
    shorter = count_of(grams[0])
    score = np.log(shorter / max(total, 1))
    for gram in grams[1:]:
        whole = gram > 0
        count = np.where(whole, count_of(gram), 0)
        context = np.concatenate(([1], shorter[:-1])) if len(shorter) else shorter
        seen = whole & (count >= least)
        score = np.where(seen, np.log(np.maximum(count, 1) / np.maximum(context, 1)), np.where(whole, np.log(backoff) + score, score))
        shorter = count
    return np.bincount(np.repeat(np.arange(len(n)), n), weights=score, minlength=len(n)).astype(np.float64)


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, backoff: float = BACKOFF,
          least: int = LEAST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words and log_score, the sum of the logarithms of the words' scores."""
    kind = dict(docs.dtypes)[doc_id]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    buckets = max(blocks, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shift = max(0, 63 - size.bit_length())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block"))

    def announce(texts: pa.Table) -> pa.Table:
        _, grams = _grams(texts["text"], order)
        runs, counts = _distinct(grams[1:])
        short = runs >> np.uint64(shift)
        firsts = _firsts(short)
        counts = np.add.reduceat(counts, firsts) if len(runs) else counts
        return _by_bucket(texts["block"][0].as_py(), short[firsts], counts, buckets, shift)

    def needed(texts: pa.Table, answers: pa.Table):
        """Words and n-grams of a block, and the keys and counts of those to be counted over all blocks."""
        n, grams = _grams(texts["text"], order)
        runs, counts = _distinct(grams[1:])
        firsts = _firsts(runs >> np.uint64(shift))
        often = np.repeat(_answers(answers, 1) >= least, np.diff(firsts, append=len(runs)))
        words, word_counts = _distinct(grams[:1])
        keys = np.concatenate(([_TOTAL], words, runs[often]))
        by_key = np.argsort(keys)
        return n, grams, keys[by_key], np.concatenate(([np.uint64(n.sum())], word_counts, counts[often]))[by_key]

    def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, keys, counts = needed(texts, answers)
        return _by_bucket(texts["block"][0].as_py(), keys, counts, buckets)

    def add_up(step: int, most: int):
        """Add up the counts of all blocks; totals above `most` are not told apart."""
        def run(table: pa.Table) -> pa.Table:
            keys = [np.cumsum(expand(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
            totals = _totals(np.concatenate(keys), np.concatenate([expand(x) for x in table["counts"].to_pylist()]))
            parts = np.split(np.minimum(totals, np.uint64(most)), np.cumsum([len(k) for k in keys])[:-1])
            return table.select(["block", "bucket"]).append_column("totals", pa.array(map(squeeze, parts), pa.binary())).append_column(
                "step", pa.array([step] * len(table), pa.int32()))
        return run

    def judge(texts: pa.Table, answers: pa.Table) -> pa.Table:
        n, grams, keys, _ = needed(texts, answers)
        totals = _answers(answers, 2)
        count_of = lambda gram: _look_up(keys, totals, gram)
        return pa.table({"doc_id": texts["doc_id"], "n_words": n,
                         "log_score": _scores(n, grams, count_of, count_of(np.array([_TOTAL]))[0], backoff, least)})

    sent, answered = "block long, bucket long, keys binary, counts binary", "block long, bucket long, totals binary, step int"
    texts = rows.groupBy("block")
    often = texts.applyInArrow(announce, sent).groupBy("bucket").applyInArrow(add_up(1, least), answered)
    asked = texts.cogroup(often.groupBy("block")).applyInArrow(ask, sent)
    counted = asked.groupBy("bucket").applyInArrow(add_up(2, (1 << 63) - 1), answered)
    return texts.cogroup(often.union(counted).groupBy("block")).applyInArrow(
        judge, f"doc_id {kind}, n_words long, log_score double")


def fluency_report(spark: SparkSession, table_root: str) -> DataFrame:
    """How well each document is predicted by the runs of up to three words of all documents."""
    scored = score(spark.read.parquet(f"{table_root}/documents.parquet"))
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
