"""Shards of near equal size through a fixed number of virtual slots.

Every record hashes to one of a few thousand slots. The bytes of the slots are
summed, and a small table maps slots to shards so that the shards hold about
the same bytes. The map is stored as numbered versions; adding shards or
evening out their load edits the map and moves only the slots that must move.

Only the slot table, of fixed size, reaches Spark's driver or is broadcast.
Records are shuffled without their text. A null text has no bytes and the
checksum of no bytes. Repeated rows share a slot and get places of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
MAP_SCHEMA = "virtual_slot int, shard int, first long, bytes long"


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def with_slots(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of each record."""
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(F.col(doc_id).alias("doc_id"),
                        (F.octet_length(body) + F.lit(RECORD_BYTES).cast("long")).alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"))
    return sized.withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots=slots))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and records of each slot; as many entries as there are slots at most."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    return {slot: (size, n) for slot, size, n in sorted(rows)}


def balance(loads: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """Give the largest slot left to the emptiest shard until none is left."""
    heap = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot, (size, _) in sorted(loads.items(), key=lambda x: (-x[1][0], x[0])):
        total, shard = heap[0]
        heapq.heapreplace(heap, (total + size, shard))
        owner[slot] = shard
    return owner


def rebalance(owner: dict[int, int], loads: dict[int, tuple[int, int]], shards: int,
              tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for changed loads or more shards, moving few slots.

    Slots leave the fullest shard for the emptiest one while that brings the
    two closer and the fullest is above the mean by more than the tolerance.
    """
    owner = balance(loads, shards) if not owner else {
        slot: owner[slot] if owner.get(slot, shards) < shards else slot % shards for slot in loads}
    totals = [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in owner.items():
        totals[shard] += loads[slot][0]
        held[shard].append((loads[slot][0], slot))
    mean = sum(totals) / shards
    while True:
        full, empty = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[full] - totals[empty]
        fitting = [x for x in held[full] if 0 < x[0] < gap]
        if totals[full] <= mean * (1 + tolerance) or not fitting:
            return owner
        size, slot = min(fitting, key=lambda x: (abs(x[0] - gap / 2), x[1]))
        held[full].remove((size, slot))
        held[empty].append((size, slot))
        totals[full] -= size
        totals[empty] += size
        owner[slot] = empty


def write_map(spark: SparkSession, folder: str, version: int, owner: dict[int, int],
              loads: dict[int, tuple[int, int]]) -> None:
    """Store a version of the map, with the place in its shard at which each slot begins."""
    begins: dict[int, int] = {}
    rows = []
    for slot, shard in sorted(owner.items()):
        size, n = loads[slot]
        rows.append((slot, shard, begins.get(shard, 0), size))
        begins[shard] = begins.get(shard, 0) + n
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The highest version of the map whose files are complete, 0 if there is none."""
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/*.parquet")
    found = files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=0)


def update_map(spark: SparkSession, folder: str, loads: dict[int, tuple[int, int]], shards: int) -> DataFrame:
    """Edit the latest stored map for the present loads and number of shards, store it as the next version and return it."""
    version = latest_version(spark, folder)
    owner = {r.virtual_slot: r.shard for r in read_map(spark, folder, version).collect()} if version else {}
    write_map(spark, folder, version + 1, rebalance(owner, loads, shards) if owner else balance(loads, shards), loads)
    return read_map(spark, folder, version + 1)


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard and its gapless place there to the columns of ``with_slots``."""
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    placed = records.withColumn("place", F.row_number().over(within) - 1)
    return placed.join(F.broadcast(slot_map.select("virtual_slot", "shard", "first")), "virtual_slot").select(
        *records.columns, "shard", (F.col("first") + F.col("place")).alias("slot"))


def shard_layout(spark: SparkSession, table_root: str, map_folder: str | None = None) -> DataFrame:
    """The shard, of 24 with near equal bytes, and the place in it of each document.

    With the folder of an earlier map, that map is edited, so few documents move.
    """
    records = with_slots(spark.read.parquet(f"{table_root}/documents.parquet"))
    loads = slot_loads(records)
    slot_map = update_map(spark, map_folder or new_work_dir(spark, "shard-map"), loads, 24)
    return assign(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
