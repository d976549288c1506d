"""Streaming access-log ingest and daily page views.

Both drop re-delivered rows by ``(path, offset)`` in the state store before
anything is counted or written, so a row delivered twice, in the same batch
or in different ones, is processed once. Identical lines at different
offsets stay distinct. For large logs, run with the RocksDB state store
provider so that the key state lives on local disk rather than the heap.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.records import log_day, parse_access_log
from strata.streaming.common import file_stream, kept_while_written, start

LOG_SCHEMA = "path string, offset bigint, line string"


def start_ingest(spark: SparkSession, source: str, checkpoint: str, output: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse arriving log lines into Parquet records ``(path, offset, ip, date, method,
    url, status)``, each (path, offset) written once; the file sink's log makes every
    batch land exactly once across restarts."""
    lines = file_stream(spark, source, LOG_SCHEMA, max_files_per_trigger)
    recs = parse_access_log(lines.dropDuplicates(["path", "offset"]), keep=("path", "offset"))
    return start(recs, checkpoint, output_mode="append", sink_path=output,
                 available_now=available_now)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Records committed by the ingest stream."""
    return spark.read.parquet(output)


def start_daily_page_views(spark: SparkSession, source: str, checkpoint: str, output: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Maintain requests and distinct client addresses per day.

    After the stateful (path, offset) deduplication, each batch's records are
    turned into per-day increments:

    - ``<output>/views/batch_id=N``: requests per day in batch N;
    - ``<output>/seen/batch_id=N/day=D``: (day, address) pairs first seen in
      batch N, found by an anti join against the pairs of earlier batches
      for the days the batch touches only (partition pruning on ``day``);
    - ``<output>/new_ips/batch_id=N``: the number of such pairs per day.

    No line is dropped as late: a line arriving days after later-dated ones
    simply adds to its own day. Work per batch grows with the batch and the
    distinct addresses of its days, not with the number of earlier batches.
    """
    lines = file_stream(spark, source, LOG_SCHEMA, max_files_per_trigger)
    recs = parse_access_log(lines.dropDuplicates(["path", "offset"]), keep=())
    visits = recs.select(log_day("date").alias("day"), "ip")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.groupBy("day").agg(F.count(F.lit(1)).alias("page_views")) \
            .write.mode("overwrite").parquet(f"{output}/views/batch_id={batch_id}")
        pairs = batch.select("day", "ip").distinct()
        days = [r["day"] for r in pairs.select("day").distinct().collect()]
        try:
            earlier = spark_.read.schema("day date, ip string, batch_id bigint") \
                .parquet(f"{output}/seen").where(F.col("batch_id") < F.lit(batch_id))
            known = [d for d in days if d is not None]
            cond = F.col("day").isin(known) if known else F.lit(False)
            if None in days:
                cond = cond | F.col("day").isNull()
            earlier = earlier.where(cond).select("day", "ip")
            new = pairs.join(earlier, (pairs["day"].eqNullSafe(earlier["day"])) &
                             (pairs["ip"] == earlier["ip"]), "left_anti")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            # The first batch: every pair is new.
            new = pairs
        new.write.mode("overwrite").partitionBy("day").parquet(f"{output}/seen/batch_id={batch_id}")
        stored_new = spark_.read.schema("day date, ip string") \
            .parquet(f"{output}/seen/batch_id={batch_id}")
        stored_new.groupBy("day").agg(F.count(F.lit(1)).alias("unique_ips")) \
            .write.mode("overwrite").parquet(f"{output}/new_ips/batch_id={batch_id}")

    return start(visits, checkpoint, output_mode="append", batch_writer=kept_while_written(write_batch),
                 available_now=available_now)


def read_daily_page_views(spark: SparkSession, output: str) -> DataFrame:
    """Current per-day totals: the sums of every batch's increments."""
    views = spark.read.parquet(f"{output}/views").groupBy("day").agg(
        F.sum("page_views").cast("bigint").alias("page_views"))
    ips = spark.read.parquet(f"{output}/new_ips").groupBy("day").agg(
        F.sum("unique_ips").cast("bigint").alias("unique_ips"))
    return views.join(ips, views["day"].eqNullSafe(ips["day"]), "left") \
        .select(views["day"].cast("date").alias("day"), "page_views",
                F.coalesce("unique_ips", F.lit(0)).cast("bigint").alias("unique_ips"))
