"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` as an unbounded table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start(df: DataFrame, checkpoint: str, *, output_mode: str = "append",
          batch_writer: Callable[[DataFrame, int], None] | None = None,
          sink_path: str | None = None, available_now: bool = True,
          interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with its progress in ``checkpoint``.

    ``available_now`` processes everything that has arrived and stops;
    otherwise ``interval`` sets a processing-time trigger. Results go to
    ``batch_writer`` (``foreachBatch``) or to a Parquet file sink at
    ``sink_path``, whose own log makes every batch land exactly once.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    if batch_writer is not None:
        return w.foreachBatch(batch_writer).start()
    return w.format("parquet").start(sink_path)


def kept_while_written(batch_writer: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A batch writer whose several actions share one evaluation of the batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_writer(batch, batch_id)
        finally:
            batch.unpersist()
    return write_batch


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
