"""Running word counts over arriving corpus lines.

Counts are kept in the streaming state store; every batch emits the words
whose count changed, with their new totals, under
``<output>/updates/batch_id=N``. Every ``compact_every`` batches the latest
total per word is folded into ``<output>/base/version=N`` (with a marker
under ``<output>/versions``), so readers merge one base with the few updates
after it instead of every update ever written. A re-run batch rewrites only
its own folders from the same inputs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.text import explode_tokens
from strata.streaming.common import file_stream, start

DEFAULT_COMPACT_EVERY = 8


def _latest_base(spark: SparkSession, output: str, before: int | None = None) -> int | None:
    try:
        marks = spark.read.parquet(f"{output}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing has been compacted yet.
        return None
    if before is not None:
        marks = marks.where(F.col("version") < F.lit(before))
    top = marks.agg(F.max("version")).collect()[0][0]
    return None if top is None else int(top)


def _current(spark: SparkSession, output: str, base: int | None, upto: int | None) -> DataFrame:
    """Latest total per word from base ``base`` and the updates after it."""
    updates = spark.read.schema("word string, count bigint, batch_id bigint").parquet(f"{output}/updates")
    if base is not None:
        updates = updates.where(F.col("batch_id") > F.lit(base))
        prior = spark.read.parquet(f"{output}/base/version={base}") \
            .withColumn("batch_id", F.lit(base).cast("bigint"))
        updates = prior.unionByName(updates)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= F.lit(upto))
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").cast("bigint").alias("count"))


def start_word_count(spark: SparkSession, source: str, checkpoint: str, output: str,
                     schema: str = "line string", max_files_per_trigger: int | None = None,
                     available_now: bool = True,
                     compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start the word-count stream over Parquet line files arriving in ``source``."""
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    counts = explode_tokens(lines.select("line")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            base = _latest_base(spark_, output, before=batch_id)
            _current(spark_, output, base, batch_id).write.mode("overwrite") \
                .parquet(f"{output}/base/version={batch_id}")
            spark_.createDataFrame([(batch_id,)], "written bigint").write.mode("overwrite") \
                .parquet(f"{output}/versions/version={batch_id}")

    return start(counts, checkpoint, output_mode="update", batch_writer=write_batch,
                 available_now=available_now)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(word, count)``: each word's latest total."""
    return _current(spark, output, _latest_base(spark, output), None)
