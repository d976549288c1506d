"""Load the tab-separated account export into an external SQL table.

Every line is validated (see
:func:`strata.functions.records.parse_account_tsv`); invalid lines are set
aside in a quarantine folder with their reason. Valid records are staged in
Parquet and then written by parallel batched JDBC writers, either appended
or replacing the table's rows while keeping its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.records import ACCOUNT_TSV_COLUMNS, parse_account_tsv
from strata.sources.jdbc import jdbc_bulk_load, jdbc_reload


def stage_account_export(lines: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Validate export lines in one pass; write valid records to ``staging`` and
    invalid lines (with path, offset, line and reason) to ``quarantine``.
    Returns the staged valid records."""
    parsed = parse_account_tsv(lines, keep=("path", "offset", "line"))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    both = f"{staging}/_by_status"
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(both)
    spark = lines.sparkSession
    stored = spark.read.parquet(both)
    stored.where(F.col("status") == "invalid").select("path", "offset", "line", "reason") \
        .write.mode("overwrite").parquet(quarantine)
    stored.where(F.col("status") == "valid").select(*ACCOUNT_TSV_COLUMNS) \
        .write.mode("overwrite").parquet(f"{staging}/valid")
    return spark.read.parquet(f"{staging}/valid")


def load_account_export(spark: SparkSession, lines: DataFrame, url: str, table: str,
                        staging: str, quarantine: str, reload: bool = False,
                        partitions: int = 10, batch: int = 5000,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Validate and load the export; append by default, or empty the table first
    with ``reload``. Returns the staged records that were loaded."""
    staged = stage_account_export(lines, staging, quarantine)
    if reload:
        jdbc_reload(staged, url, table, partitions, batch, properties)
    else:
        jdbc_bulk_load(staged, url, table, partitions, batch, properties)
    return staged
