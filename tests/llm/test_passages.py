import os

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import passages


def small_bags():
    rng = np.random.default_rng(1)
    features = rng.random((9, passages.PAIRS + 1)).astype(np.float64) / 20
    return features, np.array([0, 4, 5]), np.array([1, 0, 1]), np.array([1.0, 2.0, 0.5])


def test_slopes_match_differences():
    features, first, labels, importance = small_bags()
    model, rng = passages.Model(), np.random.default_rng(2)
    model.weights = {k: rng.normal(size=w.shape) / 3 for k, w in model.weights.items()}

    def loss():
        code, _, _, attention = model.encode(features)
        of = np.repeat([0, 1, 2], [4, 1, 4])
        total = 0
        for k in range(3):
            share = attention[of == k] / attention[of == k].sum()
            p = passages._sigmoid((share[:, None] * code[of == k]).sum(axis=0) @ model.weights["score"] + model.weights["bias"])[0]
            total -= importance[k] * np.log(p if labels[k] else 1 - p)
        return total / 3

    slopes = model.gradient(features, first, labels, importance)
    for name, w in model.weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        down = loss()
        w[at] += 1e-5
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-2, abs=1e-6), name


def test_texts_score_alike_however_they_are_read(monkeypatch):
    texts = ["", None, "short", "é" * 3000, "plain words and more, " * 900, "#$% " * 2000, "x"]
    labels = np.array([1, 1, 1, 1, 1, 0, 1])
    model = passages.fit(pa.array([t or "" for t in texts]), labels, np.ones(7), epochs=3)
    scores, main = model.predict(pa.array(texts))
    assert scores[0] == scores[1] and ((scores >= 0) & (scores <= 1)).all()
    monkeypatch.setattr(passages, "_TOGETHER", 3)
    again, main_again = model.predict(pa.array(texts))
    alone = [model.predict(pa.array([t], pa.string()))[0][0] for t in texts]
    assert np.allclose(scores, again) and np.allclose(scores, alone) and (main == main_again).all()


def test_one_bad_passage_can_decide():
    rng = np.random.default_rng(3)
    clean = lambda: "".join(rng.choice(list("abcdefgh  "), passages.PASSAGE_BYTES))
    bad = lambda: "".join(rng.choice(list("#$%&*  "), passages.PASSAGE_BYTES))
    rows = [("".join(bad() if k == at else clean() for k in range(6)), at is None) for at in [None, 0, None, 2, None, 5] * 40]
    texts, labels = pa.array([t for t, _ in rows]), np.array([int(y) for _, y in rows])
    model = passages.fit(texts[:180], labels[:180], np.ones(180))
    scores, main = model.predict(texts[180:])
    assert ((scores >= 0.5) == labels[180:]).mean() > 0.95
    where = np.array(([None, 0, None, 2, None, 5] * 40)[180:])
    assert (main[labels[180:] == 0] == where[labels[180:] == 0]).mean() > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 0), (1, "a b c", 1), (None, "x", 2), (3, None, 3), (4, "", 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 0), (4, None, 0), (None, 1, 0)], "doc_id long, quality int, text int")
    found = passages.score(docs, passages.train(docs, labels)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "3", "4", "None"]
    untrained = passages.score(docs, passages.train(docs, labels.limit(0))).collect()
    assert {r.score for r in untrained} == {0.5}
    assert passages.score(docs.limit(0), passages.Model()).count() == 0


def test_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = passages.learned_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    right = [r.predicted == r.quality for r in found]
    good = [r.predicted for r in found if r.quality == 1]
    assert len(found) > 1000 and np.mean(right) > 0.95 and np.mean(good) > 0.97
