"""Find and remove passages of evaluation sets in training documents.

The word n-grams of the evaluation items are hashed on Spark's driver and
broadcast; each task slides the same window over its documents, compares the
words of every hash match, and marks the words inside real matches. Documents
are never shuffled.

The broadcast has a fixed bound: items are taken in blocks of at most
``block_bytes`` of text. An ordinary evaluation set is one block. A larger one
takes one scan for each block, and the marks of the scans are joined by text.

Rows with a null or empty text have no words and no hits. Items with a null or
empty text are ignored; an item with a null id still marks words but is not
listed. Repeated items count once, repeated documents give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, Words, chunks, window_hashes

WINDOW = 10
BLOCK_BYTES = 8 << 20
_MARKS = "text_key binary, n_words long, runs array<struct<first:long,last:long>>, items array<string>"


@dataclass
class _Windows:
    """The windows of one length: sorted hashes, and for each the item and its words."""

    hashes: np.ndarray
    items: np.ndarray
    texts: list[bytes]
    seen: np.ndarray


@dataclass
class Index:
    by_length: dict[int, _Windows]
    ids: list[str | None]


def _text_of(words: Words, first: int, size: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in
                     zip(words.starts[first: first + size], words.ends[first: first + size])).lower()


def build_index(items: pa.Table, window: int = WINDOW) -> Index:
    """Index the windows of a table with the columns id and text."""
    found: dict[int, list[tuple[int, int, bytes]]] = {}
    for start, words in chunks(items["text"], ALPHANUMERIC):
        hashes = words.hashes(fold_case=True)
        for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            size = int(min(window, b - a))
            if size:
                found.setdefault(size, []).extend(
                    (int(h), start + row, _text_of(words, a + i, size))
                    for i, h in enumerate(window_hashes(hashes[a:b], size)))
    by_length = {}
    for size, rows in found.items():
        rows.sort()
        hashes = np.array([r[0] for r in rows], dtype=np.uint64)
        seen = np.zeros(1 << 20, dtype=bool)
        seen[hashes & np.uint64((1 << 20) - 1)] = True
        by_length[size] = _Windows(hashes, np.array([r[1] for r in rows]), [r[2] for r in rows], seen)
    return Index(by_length, items["id"].to_pylist())


def _matches(words: Words, index: Index) -> Iterator[tuple[int, int, int]]:
    """(first word, length, item) of each verified occurrence of a window."""
    hashes = words.hashes(fold_case=True)
    text_end = np.repeat(words.bounds[1:], words.counts())
    for size, known in index.by_length.items():
        grams = window_hashes(hashes, size)
        at = np.flatnonzero(known.seen[grams & np.uint64((1 << 20) - 1)])
        at = at[at + size <= text_end[at]]
        lo = np.searchsorted(known.hashes, grams[at], side="left")
        hi = np.searchsorted(known.hashes, grams[at], side="right")
        for p, a, b in zip(at[lo < hi].tolist(), lo[lo < hi].tolist(), hi[lo < hi].tolist()):
            text = _text_of(words, p, size)
            for k in range(a, b):
                if known.texts[k] == text:
                    yield p, size, int(known.items[k])


def _mark(texts: pa.Array, index: Index) -> Iterator[tuple[int, Words, np.ndarray, list[set]]]:
    """For each chunk of texts: its first row, words, hit flag of each word, items of each text."""
    for first, words in chunks(texts, ALPHANUMERIC):
        edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in range(len(words.bounds) - 1)]
        for p, size, item in _matches(words, index):
            edges[p] += 1
            edges[p + size] -= 1
            items[int(np.searchsorted(words.bounds, p, side="right")) - 1].add(item)
        yield first, words, np.cumsum(edges[:-1]) > 0, items


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(turns[::2], turns[1::2])]


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where(
        F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    for k in range(n):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).distinct().toArrow()


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Hit words and found items of each document.

    Returns doc_id, n_words, runs (first and last word of each marked passage,
    from 0) and items (ids of the items with an occurring window, sorted as
    strings).
    """
    indexes = [spark.sparkContext.broadcast(build_index(b, window))
               for b in _blocks(benchmark, item_id, item_text, block_bytes)]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if len(indexes) == 1:
        return rows.mapInArrow(_finder(indexes[0], "doc_id"), f"doc_id {dict(rows.dtypes)['doc_id']}, {_MARKS[17:]}")
    key = F.unhex(F.sha2("text", 256))
    keyed = rows.select("doc_id", F.coalesce(key, F.lit(b"")).alias("text_key"), "text")
    marks = [keyed.select("text_key", "text").mapInArrow(_finder(i, "text_key"), _MARKS) for i in indexes]
    found = reduce(DataFrame.unionByName, (m.where(F.size("runs") > 0) for m in marks)).groupBy("text_key").agg(
        F.array_sort(F.flatten(F.collect_set("runs"))).alias("all_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n_words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")))
    joined = keyed.select("doc_id", "text_key", n_words.cast("long").alias("n_words")).join(found, "text_key", "left")
    empty = F.array().cast("array<struct<first:long,last:long>>")
    merged = F.aggregate(
        F.coalesce("all_runs", empty), empty,
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["last"] + 1 >= run["first"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["first"].alias("first"),
                F.greatest(F.element_at(done, -1)["last"], run["last"]).alias("last"))))
        ).otherwise(F.concat(done, F.array(run))))
    return joined.select("doc_id", "n_words", merged.alias("runs"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _finder(index, key: str):
    def find(batches):
        for batch in batches:
            n_words, runs, found = [], [], []
            for _, words, hit, items in _mark(batch.column("text"), index.value):
                n_words.extend(words.counts().tolist())
                marked = np.add.reduceat(np.append(hit, False), words.bounds[:-1]) * (words.counts() > 0)
                for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    runs.append(_runs(hit[a:b]) if marked[k] else [])
                    found.append(sorted({i for i in map(index.value.ids.__getitem__, items[k]) if i is not None}))
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(n_words, pa.int64()),
                pa.array(runs, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                pa.array(found, pa.list_(pa.string()))], names=[key, "n_words", "runs", "items"])
    return find


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", passages_only: bool = False,
                        window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without those that hold a window of an item.

    With ``passages_only`` every document stays and only the marked passages
    are cut out of its text. All columns are kept. Blocks follow one another,
    so an evaluation set of any size needs no join.
    """
    for items in _blocks(benchmark, item_id, item_text, block_bytes):
        docs = docs.mapInArrow(_remover(spark.sparkContext.broadcast(build_index(items, window)), text, passages_only),
                               docs.schema)
    return docs


def _remover(index, text: str, passages_only: bool):
    def remove(batches):
        for batch in batches:
            column = batch.schema.get_field_index(text)
            keep = np.ones(batch.num_rows, dtype=bool)
            cleaned: dict[int, str] = {}
            for first, words, hit, _ in _mark(batch.column(column), index.value):
                for k in np.unique(np.searchsorted(words.bounds, np.flatnonzero(hit), side="right") - 1):
                    keep[first + k] = False
                    if passages_only:
                        a = int(words.bounds[k])
                        cleaned[first + int(k)] = _without(batch.column(column)[first + int(k)].as_py(), words, a, _runs(
                            hit[a: words.bounds[k + 1]]))
            if not passages_only:
                yield batch.filter(pa.array(keep))
                continue
            if cleaned:
                values = batch.column(column).to_pylist()
                for row, value in cleaned.items():
                    values[row] = value
                batch = batch.set_column(column, batch.schema.field(column), pa.array(values, batch.column(column).type))
            yield batch
    return remove


def _without(text: str, words: Words, first: int, runs: list[dict[str, int]]) -> str:
    """The text without the runs of words; first is the text's first word."""
    raw = text.encode()
    begin = int(words.starts[first]) - _lead(raw)
    out, at = [], 0
    for run in runs:
        out.append(raw[at: int(words.starts[first + run["first"]]) - begin])
        at = int(words.ends[first + run["last"]]) - begin
    return b"".join([*out, raw[at:]]).decode()


def _lead(raw: bytes) -> int:
    """Bytes before the first word."""
    return next(i for i, b in enumerate(raw) if ALPHANUMERIC[b])


def contamination_report(spark: SparkSession, table_root: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark.

    n_hit counts the words inside any occurrence of a ten-word window (or of a
    whole shorter item); items_sha256 digests the ids of the items found.
    """
    found = find_contamination(spark, spark.read.parquet(f"{table_root}/documents.parquet"),
                               spark.read.parquet(f"{table_root}/benchmark.parquet"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
