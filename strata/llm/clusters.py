"""Exact k-means over integer vectors whose dimensions are dealt over the tasks.

Vectors are packed a few thousand at a time and cut into blocks of columns. A task
holds one block of some vectors and computes their distances to the same columns of
the centroids. Distances of all blocks are added up for each vector, which gives the
nearest centroid; on a tie it is the one with the smaller number. The choice goes back to
the blocks, and each block of columns works out its own columns of the new centroids.

Blocks stay where they are for all rounds. What travels in each round are the
distances, in the fewest bytes that hold them, and the choices. The centroids
are the only thing that the driver gathers.

Vectors with another number of components, or with a null or non-finite one, are left
out. Equal vectors count each. Components beyond 2**17 fail the job, since squared
distances could then pass 64 bits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored

DIMENSIONS = 64
#: Columns of a block. Fewer let more tasks share a vector, but each sends its own distances.
WIDTH = 32
#: Components are multiplied by this and rounded down.
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Vectors that are packed together.
VECTORS = 4096
_LIMIT = 1 << 27


def _whole_numbers(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Rows of scaled components, rounded down."""
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if np.abs(values).max(initial=0) > _LIMIT:
        raise ValueError(f"a component beyond {_LIMIT // scale} does not allow exact distances")
    return values.astype(np.int32).reshape(-1, dimensions)


def usable(vectors: DataFrame, vec_id: str, vector: str, dimensions: int) -> DataFrame:
    """(vec_id, vector) of the vectors that have all components."""
    known = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) == dimensions) & known).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))


def _blocks(vectors: DataFrame, dimensions: int, width: int, scale: int) -> DataFrame:
    """(part, block, columns, ids) for some vectors each; the first block has the ids."""
    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS):
                rows = batch.slice(at, VECTORS)
                values = _whole_numbers(rows.column("vector"), dimensions, scale)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, pa.schema([rows.schema.field("vec_id")])) as ids:
                    ids.write_batch(rows.select(["vec_id"]))
                starts = range(0, dimensions, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows.column("at")[0].as_py()] * len(starts)), pa.array(range(len(starts)), pa.int32()),
                    pa.array([values[:, c: c + width].tobytes() for c in starts], pa.binary()),
                    pa.array([sink.getvalue().to_pybytes(), *[None] * (len(starts) - 1)], pa.binary())],
                    names=["part", "block", "columns", "ids"])

    return vectors.withColumn("at", F.monotonically_increasing_id()).mapInArrow(
        cut, "part long, block int, columns binary, ids binary")


def _columns(row: dict, width: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(row["columns"], np.int32).reshape(-1, min(width, dimensions - row["block"] * width)).astype(np.int64)


def _nearest(blocks: DataFrame, centroids: np.ndarray, width: int, with_ids: bool = False) -> DataFrame:
    """(part, owner, distance, ids): the nearest centroid of each vector of a part and its squared distance."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)
    k, dimensions = centroids.shape

    def measure(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = shared.value[:, row["block"] * width:][:, :width]
                x = _columns(row, width, dimensions)
                far = np.stack([((x - c) ** 2).sum(axis=1) for c in own], axis=1)
                far = far.astype(np.uint32 if far.max() < 1 << 32 else np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]]), pa.array([far.tobytes()], pa.binary()), pa.array([far.itemsize], pa.int32()),
                     pa.array([row.get("ids")], pa.binary())], names=["part", "far", "bytes", "ids"])

    def add(table: pa.Table) -> pa.Table:
        far = sum(np.frombuffer(x, np.uint32 if n == 4 else np.int64).astype(np.int64)
                  for x, n in zip(table["far"].to_pylist(), table["bytes"].to_pylist())).reshape(-1, k)
        owner = far.argmin(axis=1)
        ids = next((x for x in table["ids"].to_pylist() if x is not None), None)
        return pa.table({"part": table["part"][:1], "owner": pa.array([owner.astype(np.int32).tobytes()], pa.binary()),
                         "distance": pa.array([far[np.arange(len(far)), owner].tobytes()], pa.binary()), "ids": pa.array([ids], pa.binary())})

    columns = ["part", "block", "columns", *(["ids"] if with_ids else [])]
    return blocks.select(columns).mapInArrow(measure, "part long, far binary, bytes int, ids binary").groupBy("part").applyInArrow(
        add, "part long, owner binary, distance binary, ids binary")


def _moved(blocks: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after each has become the mean of its vectors, rounded down; one without vectors stays."""
    k, dimensions = centroids.shape
    n_blocks = -(-dimensions // width)
    # each block of columns gets its own copy of the choices, a few bytes for each vector
    owners = _nearest(blocks, centroids, width).select(
        "part", "owner", F.explode(F.array(*[F.lit(b) for b in range(n_blocks)])).alias("block"))

    def sum_up(batches):
        sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                x, owner = _columns(row, width, dimensions), np.frombuffer(row["owner"], np.int32)
                own = sums.setdefault(row["block"], np.zeros((k, x.shape[1] + 1), np.int64))
                for c in np.unique(owner):
                    own[c] += np.append(x[owner == c].sum(axis=0), (owner == c).sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         names=["block", "sums"])

    def mean(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        old = centroids[:, block * width:][:, :width]
        sums = sum(np.frombuffer(x, np.int64).reshape(k, -1) for x in table["sums"].to_pylist())
        n = sums[:, -1:]
        new = np.where(n > 0, sums[:, :-1] // np.maximum(n, 1), old)
        return pa.table({"block": table["block"][:1], "columns": pa.array([new.tobytes()], pa.binary())})

    summed = blocks.select("part", "block", "columns").join(owners, ["part", "block"]).mapInArrow(sum_up, "block int, sums binary")
    slices = summed.groupBy("block").applyInArrow(mean, "block int, columns binary").collect()
    return np.concatenate([np.frombuffer(r["columns"], np.int64).reshape(k, -1) for r in sorted(slices)], axis=1)


def cluster(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS, k: int = CLUSTERS,
            rounds: int = ROUNDS, seed: int = SEED, scale: int = SCALE, width: int = WIDTH) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each usable vector, stored, and the centroids.

    They start as the k vectors whose ids have the smallest hashes with the seed; a
    null id is never chosen.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, vector, dimensions)
    kind = dict(rows.dtypes)["vec_id"]
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(chance, "vector").limit(k).select("vector").toArrow()["vector"].combine_chunks()
    centroids = _whole_numbers(first, dimensions, scale).astype(np.int64)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), centroids
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(rows, dimensions, width, scale).repartition(n, "part", "block").persist()

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = pa.ipc.open_stream(row["ids"]).read_all()["vec_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.frombuffer(row["owner"], np.int32)), pa.array(np.frombuffer(row["distance"], np.int64))],
                                                 names=["vec_id", "cluster", "distance"])

    try:
        for _ in range(rounds):
            centroids = _moved(blocks, centroids, width)
        found = _nearest(blocks, centroids, width, with_ids=True).mapInArrow(unpack, f"vec_id {kind}, cluster int, distance long")
        return stored(found), centroids
    finally:
        blocks.unpersist()


def cluster_report(spark: SparkSession, table_root: str) -> DataFrame:
    """The cluster of each vector, its distance, the sums of distances and a digest of its centroid."""
    found, centroids = cluster(spark.read.parquet(f"{table_root}/embeddings.parquet"))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).first()[0]
    # one row for each cluster
    about = named.join(sums, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
