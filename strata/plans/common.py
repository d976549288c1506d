"""Small helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_dir
from strata.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Read one table, optionally pruned to ``cols`` right at the scan."""
    df = read_table(spark, root, name)
    return df.select(*cols) if cols else df


def stage(df: DataFrame, path: str, partition_by: Sequence[str] = (),
          mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy.

    Used to compute a result once, cut its lineage, and feed several
    outputs (or later stages) from the stored files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh output folder for one run of a job, below the shared folder."""
    return new_work_dir(spark, label)
