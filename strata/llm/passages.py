"""Quality of documents, learned from labels of whole documents by weighing their passages.

A document is a bag of passages of about ``PASSAGE_BYTES`` bytes, of which a few may
decide what it is worth. Each passage is encoded from its byte pairs. Gated attention
gives each a weight, the weighted mean of the codes stands for the document, and
a logistic layer scores it. Encoder, attention and score are learned together,
from one label for each document.

The model is fitted in numpy on Spark's driver, to at most about ``sample_rows``
documents of up to ``SAMPLE_BYTES`` bytes, half of them of each label and weighted by how
frequent the label is. Prediction reads whole texts, a bounded number of bytes at a
time, and shuffles nothing.

A null or empty text is a single empty passage and gets a score like any other. Rows
with a null label, id or text teach nothing; of repeated ids and equal texts each row
counts. Without any labelled row every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices

PASSAGE_BYTES = 1024
#: Columns that byte pairs are hashed to.
PAIRS = 1024
CODE = 32
GATES = 16
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 1 << 16
EPOCHS = 12
BATCH = 64
#: Passages that are encoded at a time.
_TOGETHER = 2048


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each passage, roots of the shares of its byte pairs and how concentrated they are."""
    n = len(starts)
    part = data[starts[0]: ends[-1]]
    codes = part[:-1].astype(np.uint32) << np.uint32(8) | part[1:]
    codes = (codes * np.uint32(2654435769)) >> np.uint32(22)
    of = np.repeat(np.arange(n), ends - starts)
    inside = of[1:] == of[:-1]
    counts = np.bincount(of[1:][inside] * PAIRS + codes[inside], minlength=n * PAIRS).reshape(n, PAIRS)
    shares = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    repeated = np.sqrt((shares ** 2).sum(axis=1, keepdims=True))
    return np.concatenate((np.sqrt(shares), 4 * repeated), axis=1).astype(np.float32)


def _bags(texts: pa.Array):
    """(first text, text of each passage from there on, passages' features), a few passages at a time."""
    for first, data, rows in slices(texts):
        size = np.diff(rows)
        n = np.maximum(1, -(-size // PASSAGE_BYTES))
        text_of = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(text_of)) - np.repeat(np.cumsum(n) - n, n)
        # passages of a text are about equally long
        starts = rows[text_of] + place * size[text_of] // n[text_of]
        ends = rows[text_of] + (place + 1) * size[text_of] // n[text_of]
        for at in range(0, len(text_of), _TOGETHER):
            now = slice(at, at + _TOGETHER)
            yield first, text_of[now], place[now], _features(data, starts[now], ends[now])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights of the encoder, the attention and the score."""

    weights: dict[str, np.ndarray] = field(default_factory=lambda: Model.start(np.random.default_rng(5)))

    @staticmethod
    def start(rng) -> dict[str, np.ndarray]:
        def layer(a, b):
            return (rng.normal(size=(a, b)) / np.sqrt(a)).astype(np.float32)
        return {"encode": 4 * layer(PAIRS + 1, CODE), "shift": np.zeros(CODE, np.float32), "what": layer(CODE, GATES), "gate": layer(CODE, GATES),
                "attend": np.zeros(GATES, np.float32), "score": np.zeros(CODE, np.float32), "bias": np.zeros(1, np.float32)}

    def encode(self, features: np.ndarray):
        """Code of each passage, and its attention before scaling with what it is made of."""
        w = self.weights
        code = np.tanh(features @ w["encode"] + w["shift"])
        what, gate = np.tanh(code @ w["what"]), _sigmoid(code @ w["gate"])
        return code, what, gate, np.exp(np.clip((what * gate) @ w["attend"], -30, 30))

    def gradient(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the weighted logistic loss of some documents, whose passages begin at `first`."""
        w = self.weights
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
        code, what, gate, attention = self.encode(features)
        share = (attention / np.add.reduceat(attention, first)[of])[:, None]
        document = np.add.reduceat(share * code, first)
        off = ((_sigmoid(document @ w["score"] + w["bias"]) - labels) * importance / len(labels)).astype(np.float32)
        towards = (off[:, None] * w["score"])[of]
        gain = share[:, 0] * (code * towards).sum(axis=1)
        d_attention = (gain - share[:, 0] * np.add.reduceat(gain, first)[of])[:, None]
        d_what = d_attention * w["attend"] * gate * (1 - what ** 2)
        d_gate = d_attention * w["attend"] * what * gate * (1 - gate)
        d_code = (share * towards + d_what @ w["what"].T + d_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": features.T @ d_code, "shift": d_code.sum(axis=0), "what": code.T @ d_what, "gate": code.T @ d_gate,
                "attend": ((what * gate) * d_attention).sum(axis=0), "score": document.T @ off, "bias": off.sum(keepdims=True)}

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text and the number of the passage with the largest weight."""
        total = np.zeros(len(texts))
        codes = np.zeros((len(texts), CODE))
        most, main = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for first, text_of, place, features in _bags(texts):
            code, _, _, attention = self.encode(features)
            begins = np.flatnonzero(np.diff(text_of, prepend=-1))
            texts_here = first + text_of[begins]
            total[texts_here] += np.add.reduceat(attention, begins)
            codes[texts_here] += np.add.reduceat(attention[:, None] * code, begins)
            best = np.maximum.reduceat(attention, begins)
            leads = np.flatnonzero(attention == np.repeat(best, np.diff(np.append(begins, len(text_of)))))[::-1]
            lead_of = np.zeros(len(texts), np.int64)
            lead_of[first + text_of[leads]] = place[leads]
            better = texts_here[best > most[texts_here]]
            main[better] = lead_of[better]
            most[texts_here] = np.maximum(most[texts_here], best)
        document = codes / np.maximum(total, 1e-30)[:, None]
        return _sigmoid(document @ self.weights["score"] + self.weights["bias"]), main


def fit(texts: pa.Array, labels: np.ndarray, importance: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> Model:
    """Learn a model from texts and their labels 0 and 1 by stochastic gradients with Adam."""
    rng, model = np.random.default_rng(seed), Model()
    if not len(texts):
        return model
    bags = list(_bags(texts))
    text_of = np.concatenate([first + t for first, t, _, _ in bags])
    features = np.concatenate([f for *_, f in bags])
    first = np.append(np.flatnonzero(np.diff(text_of, prepend=-1)), len(text_of))
    slow = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen = order[at: at + BATCH]
            rows = np.concatenate([np.arange(first[k], first[k + 1]) for k in chosen])
            n = (first[chosen + 1] - first[chosen])
            step += 1
            for k, slope in model.gradient(features[rows], np.cumsum(n) - n, labels[chosen], importance[chosen]).items():
                mean, square = slow[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                model.weights[k] -= 0.01 * (1 - epoch / epochs) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model to documents that have a label 0 or 1 under their id."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, n in sizes.items():
        chosen |= (F.col("label") == value) & (chance < int(min(1, sample_rows / 2 / n) * (1 << 30)))
    # about sample_rows rows, so that documents are not shuffled
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES) \
        .join(F.broadcast(known.where(chosen)), "id").orderBy(F.xxhash64("id", "text")).select("text", "label").toArrow()
    values = sample["label"].to_numpy()
    share = {v: sizes[v] / max(1, sum(sizes.values())) / max(1e-9, (values == v).mean()) for v in set(values.tolist())}
    return fit(sample["text"].combine_chunks(), values, np.array([share[v] for v in values.tolist()]))


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, main_passage): how likely the label is 1, and the passage that weighs most, from 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            scores, main = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(main)],
                                             names=["doc_id", "score", "main_passage"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, main_passage long")


def learned_quality(spark: SparkSession, table_root: str) -> DataFrame:
    """Score of each document for quality; a third of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{table_root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, spark.read.parquet(f"{table_root}/labels.parquet").where(~held_out))
    return score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "main_passage")
