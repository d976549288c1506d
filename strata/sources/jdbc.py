"""External SQL tables over JDBC: parallel batched loads, reloads and range scans.

The target database and its driver are supplied by the caller; nothing here
starts or embeds a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bulk_load(df: DataFrame, url: str, table: str, partitions: int = 10, batch: int = 5000,
                   properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` with ``partitions`` parallel writers, ``batch`` rows per
    round trip. Running it twice appends the rows twice."""
    df.repartition(partitions).write.mode("append").option("batchsize", str(batch)) \
        .jdbc(url, table, properties=dict(properties or {}))


def jdbc_reload(staged: DataFrame, url: str, table: str, partitions: int = 10, batch: int = 5000,
                properties: dict[str, str] | None = None) -> None:
    """Empty ``table`` keeping its definition (TRUNCATE), then load ``staged``.

    ``staged`` must not be a lazy read of ``table`` itself: the table is
    emptied before the rows are read. Stage the rows in Parquet first.
    """
    staged.repartition(partitions).write.mode("overwrite").option("truncate", "true") \
        .option("batchsize", str(batch)).jdbc(url, table, properties=dict(properties or {}))


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 10, lower: int | None = None, upper: int | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table (or a parenthesised query) in parallel key ranges.

    Columns and types come from the table's own metadata. With a partition
    column and no bounds, the bounds are first read with one ``min``/``max``
    query run by the database. Every row is read exactly once whatever the
    bounds: they only shape the ranges.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).collect()[0]
        lower = int(bounds["lo"]) if bounds["lo"] is not None else 0
        upper = int(bounds["hi"]) if bounds["hi"] is not None else 0
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=max(upper, lower + 1), numPartitions=num_partitions,
                           properties=props)
