"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of the byte n-grams of its words, hashed into a
fixed number of columns and scaled to length one. Each language is described
by a few centroids, found by spherical k-means on labelled texts. A text gets
the language of the centroid with the largest cosine; texts without letters,
or far from every centroid, are rejected. How far is too far follows from how
near the labelled texts are to the centroids of their own language. A short text
has few n-grams in common with any centroid, so less is asked of it.

The labelled rows are bounded: at most about ``sample_rows`` of them, spread evenly
over the languages and chosen by a hash of their text, are vectorised on the executors and
clustered on Spark's driver. The model is a few hundred kilobytes. Prediction
reads whole texts, long ones in parts, and never shuffles them.

A null text or one without letters is ``und`` with score 0. Labelled rows
without a language or without letters teach nothing; without any usable
labelled row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import CHUNK_BYTES, next_of, slices

COLUMNS = 4096
SAMPLE_ROWS = 2000
CENTROIDS = 3
#: Share of the labelled texts that may be further from their centroids than the rest, as odd or wrongly labelled ones are.
ODD_SHARE = 0.01
#: A centroid with a smaller share of its language's texts is taken to stand for wrongly labelled ones.
LEAST_SHARE = 0.03
#: Part of the remaining texts' least cosine that a text of a known language reaches.
MARGIN = 0.6
#: Distinct n-grams from which on a text is not short.
ENOUGH_GRAMS = 50
UNKNOWN = "und"
_OUTPUT = "lang_pred string, score double, accepted boolean"

#: Letters of ASCII in lower case; every other ASCII byte counts as a gap.
_FOLD = np.array([b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], dtype=np.uint32)
_LETTERS = (_FOLD > 0) & (_FOLD < 0x80)


def _counts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each hashed n-gram of two and three bytes occurs in each text."""
    n = len(rows) - 1
    text_of = np.repeat(np.arange(n, dtype=np.int64), np.diff(rows)) * COLUMNS
    a = np.concatenate((_FOLD[data], np.zeros(2, np.uint32)))
    ends = rows[1:-1]
    pairs = a[:-2] << np.uint32(8) | a[1:-1]
    inside = (a[:-2] > 0) & (a[1:-1] > 0)
    inside[ends[ends > 0] - 1] = False
    longer = inside & (a[2:] > 0)
    longer[:-1] &= inside[1:]
    out = np.zeros(n * COLUMNS, dtype=np.float32)
    for codes, at in ((pairs, inside), (pairs << np.uint32(8) | a[2:] | np.uint32(1 << 31), longer)):
        hashed = (codes[at] * np.uint32(2654435769)) >> np.uint32(20)
        out += np.bincount(text_of[at] + hashed, minlength=len(out))
    return out.reshape(n, COLUMNS)


def _whole_counts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Like :func:`_counts`, but a long text is cut at gaps into parts whose counts are added up."""
    if len(rows) > 2 or len(data) <= CHUNK_BYTES:
        return _counts(data, rows)
    total, at = np.zeros((1, COLUMNS), dtype=np.float32), 0
    while at < len(data):
        end = next_of(data, at + CHUNK_BYTES, _FOLD == 0)
        total += _counts(data[at:end], np.array([0, end - at]))
        at = end
    return total


def _has_letter(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = np.zeros(len(rows) - 1, dtype=bool)
    letters = _LETTERS[data]
    if len(found) == 1:
        found[0] = letters.any()
    else:
        found[np.searchsorted(rows, np.flatnonzero(letters), side="right") - 1] = True
    for k in np.flatnonzero(~found & (np.diff(rows) > 0)):
        found[k] = any(map(str.isalpha, data[rows[k]: rows[k + 1]].tobytes().decode()))
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _share_of_enough(counts: np.ndarray) -> np.ndarray:
    """What part of a long text's cosine can be asked of each text: it grows with the root of the number of n-grams."""
    return np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / ENOUGH_GRAMS))


@dataclass
class Model:
    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: Cosine below which a text that is not short belongs to no known language.
    min_similarity: float

    def predict(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The nearest centroid (-1: none), its cosine and whether that is near enough, a few texts at a time."""
        for _, data, rows in slices(texts, max_rows=512):
            nearest = np.full(len(rows) - 1, -1)
            score = np.zeros(len(rows) - 1)
            accepted = np.zeros(len(rows) - 1, dtype=bool)
            known = _has_letter(data, rows)
            if len(self.languages) and known.any():
                counts = _whole_counts(data, rows)
                cosines = _unit(counts * self.weights) @ self.centroids.T
                nearest[known] = np.argmax(cosines[known], axis=1)
                score[known] = np.clip(cosines[known].max(axis=1), 0, 1)
                accepted = known & (score > 0) & (score >= self.min_similarity * _share_of_enough(counts))
            yield nearest, score, accepted


def _cluster(vectors: np.ndarray, k: int, steps: int = 20) -> np.ndarray:
    """Spherical k-means that starts from texts far from one another, but for the oddest ones."""
    centres = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(k, len(vectors)):
        farthest = np.argsort((vectors @ np.array(centres).T).max(axis=1), kind="stable")
        centres.append(vectors[farthest[int(LEAST_SHARE * len(vectors))]])
    centres = np.array(centres)
    for _ in range(steps):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.array([vectors[own == j].sum(axis=0) if (own == j).any() else centres[j]
                                  for j in range(len(centres))]))
    sizes = np.bincount(np.argmax(vectors @ centres.T, axis=1), minlength=len(centres))
    return centres[sizes >= max(1, LEAST_SHARE * len(vectors))]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS,
          centroids: int = CENTROIDS) -> Model:
    """Fit the model to about ``sample_rows`` rows, as many of each language as there are."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = sample_rows / max(1, len(sizes))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = F.lit(False)
    for name, n in sizes.items():
        chosen |= (F.col("lang") == name) & (chance < int(min(1, share / n) * (1 << 30)))

    def vectorise(batches):
        for batch in batches:
            for first, data, at in slices(batch.column("text"), max_rows=512):
                counts = np.minimum(_whole_counts(data, at), np.iinfo(np.uint16).max)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, len(counts)), pa.array([x.tobytes() for x in counts.astype(np.uint16)])],
                    names=["lang", "counts"])

    # copies count once, and the order is that of the rows' values, so how the table is stored changes nothing
    sample = rows.where(chosen).distinct().mapInArrow(vectorise, "lang string, counts binary").toArrow().sort_by(
        [("lang", "ascending"), ("counts", "ascending")])
    names = np.array(sample["lang"].to_pylist(), dtype=object)
    counts = np.array([np.frombuffer(x, np.uint16) for x in sample["counts"].to_pylist()], np.float32).reshape(-1, COLUMNS)
    names, counts = names[counts.any(axis=1)], counts[counts.any(axis=1)]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors = _unit(counts * weights)
    centres = {name: _cluster(vectors[names == name], centroids) for name in sorted(set(names))}
    near = np.concatenate([(vectors[names == name] @ c.T).max(axis=1) / _share_of_enough(counts[names == name])
                           for name, c in centres.items()] or [np.ones(1)])
    return Model(weights, np.concatenate([*centres.values(), np.zeros((0, COLUMNS))]).astype(np.float32),
                 [name for name, c in centres.items() for _ in c], MARGIN * float(np.quantile(near, ODD_SHARE)))


def identify(spark: SparkSession, docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (cosine) and accepted for each row."""
    shared = spark.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = list(shared.value.predict(batch.column("text")))
            nearest, score, accepted = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0), np.zeros(0, bool))
            names = [*shared.value.languages, UNKNOWN]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[k] for k in nearest], pa.string()), pa.array(score, pa.float64()),
                 pa.array(accepted)], names=["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {dict(rows.dtypes)['doc_id']}, {_OUTPUT}")


def keep_known(spark: SparkSession, docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows whose language is recognised, with all their columns."""
    shared = spark.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            found = [accepted for _, _, accepted in shared.value.predict(batch.column(batch.schema.get_field_index(text)))]
            yield batch.filter(pa.array(np.concatenate(found) if found else np.zeros(0, bool)))

    return docs.mapInArrow(keep, docs.schema)


def language_report(spark: SparkSession, table_root: str) -> DataFrame:
    """Predicted language of each document; a quarter of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{table_root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(spark, docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
