"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_work_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read back."""
    path = new_work_dir(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, label) for the nodes of links (a, b); the label is a component's smallest node.

    Each round links the neighbours of every node to the smallest of them, first
    the larger neighbours and then the smaller ones, until each component is a
    star around its label. The number of rounds grows with the logarithm of the
    largest component.
    """
    def starred(edges: DataFrame, both_ways: bool) -> DataFrame:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = near.where("b > a") if both_ways else near
        hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (hung if both_ways else hung.unionByName(least.select("a", F.col("least").alias("b")))).where("a <> b").distinct()

    state = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges), None
    while (now := state(edges)) != before:
        edges, before = stored(starred(starred(edges, True), False)), now
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.unionByName(labels.select(F.col("label").alias("node"), "label").distinct())
