"""Phrases whose words occur together far more often than their parts do, for each language.

Counting every run of words of a large corpus takes more memory than the corpus
itself, though few runs are frequent. So runs are first summarised. They are dealt by
hash into partitions, and each partition keeps a Misra-Gries summary of its runs. When
a summary outgrows its capacity, all its counters are lowered by the same amount
and those at zero go. They can be lowered by at most the number of occurrences divided
by the capacity. With a capacity above the occurrences divided by ``least``, no run
that occurs ``least`` times is lost. The capacity is ``ROOM`` times that, so counters
are lowered little and few other runs pass for frequent. A second pass counts what
survived exactly.

Runs of three and four words are only summarised where all their word pairs survived.
Survivors are marked in a set of ``FILTER_BITS`` bits, the only thing that is broadcast.
Other runs may share their bits; they are counted too and then dropped, so that only
time depends on the size of the set.

A null text has no words, a null language is ``und``. Repeated rows count each time.
Texts are read in pieces of a bounded number of bytes, cut between words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.packed import bucket_of, pack
from strata.llm.words import Words, mix, parts, window_hashes

#: Occurrences from which on a phrase counts.
LEAST = 30
LONGEST = 4
#: Sizes of runs that are summarised in the same pass.
PASSES = ((1, 2), (3, 4))
FILTER_BITS = 1 << 26
#: Text that a partition of the runs stands for, at most.
PARTITION_BYTES = 64 << 20
#: Counters of a summary for each one that frequent runs can need.
ROOM = 4
TOP = 2000
#: A phrase goes if a longer one has this share of its occurrences.
ABSORBED = 0.8
UNKNOWN = "und"

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])
_LOW = np.uint64(0xFFFFFFFF)


def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[Words, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words, how many of them begin a run here, their hashes, the salts of their languages and the number of the piece each is in."""
    salts = np.array([_salt(x) for x in batch.column("lang").to_pylist()], np.uint64)
    for first, words, own in parts(batch.column("text"), _WORD, LONGEST - 1):
        text_of = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
        # Both numbers never fall, so their sum is equal only where both are.
        piece = np.cumsum(_BREAKS[words.data])[words.starts] + text_of if len(text_of) else text_of
        yield words, own, words.hashes(fold_case=True), salts[first + text_of], piece


def _runs(own: int, hashes: np.ndarray, salts: np.ndarray, piece: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each run of `size` words, and the run's hash."""
    n = max(0, min(own, len(hashes) - size + 1))
    at = np.flatnonzero(piece[:n] == piece[size - 1: size - 1 + n])
    return at, mix(window_hashes(hashes, size)[at] ^ salts[at])


def _survived(bits: np.ndarray, runs: np.ndarray, buckets: int) -> np.ndarray:
    """Whether the bit of each run is set; those of a bucket lie side by side."""
    width = np.uint64(8 * len(bits) // buckets)
    slots = (bucket_of(runs, buckets) * width + (runs & _LOW) % width).astype(np.int64)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _possible(piece_of, size: int, bits: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes of the runs of which all word pairs survived."""
    at, runs = _runs(*piece_of, size)
    if size > 2 and len(at):
        pairs = np.zeros(len(piece_of[1]), bool)
        # The last words of a part begin no run of their own here, but pairs of runs that begin before them.
        begins, hashes = _runs(len(piece_of[1]), *piece_of[1:], 2)
        pairs[begins] = _survived(bits, hashes, buckets)
        runs = runs[np.logical_and.reduce([pairs[at + k] for k in range(size - 1)])]
    return runs


class Summary:
    """A Misra-Gries summary: counters that are too low by less than occurrences / capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.lowered = 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge other counters, which may themselves come from a summary."""
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(place, weights=counts, minlength=len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            by = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            self.lowered += by
            self.counts -= by
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]
        self.waiting, self.size = [], 0

    def frequent(self, least: int) -> np.ndarray:
        """All keys that can have occurred `least` times."""
        self.settle()
        return self.keys[self.counts + self.lowered >= least]


def _survivors(docs: DataFrame, sizes: tuple[int, ...], bits: np.ndarray, buckets: int, mass: dict[int, int], least: int) -> np.ndarray:
    """The set of bits with those of all runs of these sizes added that occur `least` times."""
    known = docs.sparkSession.sparkContext.broadcast(bits)
    width = 8 * len(bits) // buckets

    def summarise(batches):
        for batch in batches:
            for _, *piece_of in _pieces(batch):
                runs = np.concatenate([_possible(piece_of, size, known.value, buckets) for size in sizes])
                if len(runs):
                    runs, counts = np.unique(runs, return_counts=True)
                    yield pack(bucket_of(runs, buckets), (runs & _LOW).astype(np.uint32), counts.astype(np.uint32))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, bucket = None, 0
        for batch in batches:
            bucket = batch.column("bucket")[0].as_py()
            summary = summary or Summary(ROOM * (mass.get(bucket, 0) // least + 1))
            for keys, counts in zip(batch.column("c0"), batch.column("c1")):
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32))
        found = np.zeros(width, np.uint8)
        found[summary.frequent(least) % np.uint32(width)] = 1
        yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([np.packbits(found, bitorder="little").tobytes()])], names=["bucket", "bits"])

    merged = docs.mapInArrow(summarise, "bucket long, c0 binary, c1 binary").groupBy("bucket").applyInArrow(merge, "bucket long, bits binary")
    found = bits.copy().reshape(buckets, -1)
    for row in merged.toArrow().to_pylist():
        found[row["bucket"]] |= np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def frequent_runs(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, phrase, f)``: every run of one to four words that occurs ``least`` times in its
    language, words joined by spaces; the row with a null phrase counts all words."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang")).where("text is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    buckets = min(1 << (tasks - 1).bit_length(), filter_bits // 8)

    def weigh(batches):
        mass = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, *piece_of in _pieces(batch):
                for size in range(1, LONGEST + 1):
                    mass += np.bincount(bucket_of(_runs(*piece_of, size)[1], buckets).astype(np.int64), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(mass)], names=["bucket", "mass"])

    weighed = docs.mapInArrow(weigh, "bucket long, mass long").groupBy("bucket").agg(F.sum("mass").alias("mass"))
    mass = {r.bucket: r.mass for r in weighed.collect()}
    bits = np.zeros(filter_bits // 8, np.uint8)
    for sizes in PASSES:
        bits = _survivors(docs, sizes, bits, buckets, mass, least)
    known = spark.sparkContext.broadcast(bits)

    def rows(names, salts, phrases, counts):
        langs = pa.array([names[x] for x in salts.tolist()], pa.string())
        return pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.string()), pa.array(counts)], names=["lang", "phrase", "f"])

    def count(batches):
        for batch in batches:
            names = {_salt(x): x for x in set(batch.column("lang").to_pylist())}
            for words, *piece_of in _pieces(batch):
                own, _, salts, _ = piece_of
                found, totals = np.unique(salts[:own], return_counts=True)
                yield rows(names, found, [None] * len(found), totals)
                texts = words.data.tobytes().lower()
                for size in range(1, LONGEST + 1):
                    at, runs = _runs(*piece_of, size)
                    kept = _survived(known.value, runs, buckets)
                    _, place, n = np.unique(runs[kept], return_index=True, return_counts=True)
                    first = at[kept][place]
                    spans = zip(words.starts[first].tolist(), words.ends[first + size - 1].tolist())
                    # only a space or a tab can stand between words of a run
                    yield rows(names, salts[first], [b" ".join(texts[a:b].split()) if size > 1 else texts[a:b] for a, b in spans], n)

    return docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(
        F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("phrase").isNull())


def rank_phrases(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language, from :func:`frequent_runs`.

    A phrase is cut in two where that speaks most against it: its score is the
    share of its occurrences in those of both parts, times 2,000,000. Phrases that
    mostly occur inside a longer frequent one are left out.
    """
    words = F.size(F.split("phrase", " "))
    run = lambda at, size: F.concat_ws(" ", F.slice(F.split("phrase", " "), at, size))
    runs = counts.where("phrase is not null").withColumn("words", words)
    phrases = runs.where("words > 1").withColumnRenamed("f", "a")
    part = lambda name: runs.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("l_part"), run(F.col("k") + 1, F.col("words")).alias("r_part"))
    both = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
    whole = F.col("a").cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    parts_ = (F.col("l") + F.col("r")).cast("decimal(19,0)")
    score = ((whole - whole % parts_) / parts_).cast("long")
    scored = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1),
                                     lambda at: run(at, size))
    shorter = F.when(F.col("words") == 3, inner(F.lit(2))).otherwise(F.concat(inner(F.lit(2)), inner(F.lit(3))))
    around = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < int(100 * ABSORBED) * F.col("a")))
    rows = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each share first, so that no task sorts all phrases of a language.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ahead = rows.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, table_root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    docs = spark.read.parquet(f"{table_root}/documents.parquet")
    return rank_phrases(stored(frequent_runs(docs)))
