import hashlib
import os

import numpy as np
import pytest

from strata.llm import clusters

ROWS = "vec_id long, embedding array<float>, cluster string"


def plain_kmeans(rows, dimensions, k, rounds):
    """{id: (cluster, distance)} in whole numbers of any size."""
    kept = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [kept[i] for i in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centres)):
            members = [kept[i] for i in own if own[i] == n]
            if members:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centres


@pytest.mark.parametrize("width", [2, 5, 8])
def test_matches_plain_arithmetic(spark, width):
    rng = np.random.default_rng(width)
    rows = [(i, np.float32(rng.normal(size=5) + 3 * (i % 3)).tolist()) for i in range(120)]
    rows += [(1000 + i, [1.0, -2.0, 0.5, 0.0, 90_000.0 * (i % 2)]) for i in range(20)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0, None, 1.0, 1.0, 1.0]), (2004, [float("nan")] * 5), (2005, [float("-inf")] * 5)]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd], ROWS).repartition(3)
    found, centres = clusters.cluster(df, dimensions=5, k=4, rounds=3, width=width)
    want, plain = plain_kmeans(rows + odd, 5, 4, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centres.tolist() == plain


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(7, [1.0, 2.0], None), (8, [1.0, 2.0], None)], ROWS)
    found, centres = clusters.cluster(df, dimensions=2)
    assert sorted(map(tuple, found.collect())) == [(7, 0, 0), (8, 0, 0)] and len(centres) == 2
    assert clusters.cluster(df, dimensions=3)[0].count() == 0


def test_report_on_the_small_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centres = plain_kmeans(rows, 64, 8, 10)
    got = clusters.cluster_report(spark, root).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    for r in got:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
