"""Text, Parquet and dataset-copy sinks, and readers for what they wrote.

Text output is written with ``\\n`` as the only line separator and read back
the same way, so carriage returns inside values survive a round trip.
Nulls are written as the word ``null`` so fields never shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def delimited_line(cols: Sequence[Column | str], sep: str = "\t", null_text: str = "null") -> Column:
    """Join columns with ``sep``, writing null fields as ``null_text``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
             for c in cols]
    return F.concat_ws(sep, *parts)


def text_sink(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t",
              partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``cols`` as ``sep``-joined UTF-8 lines, replacing earlier output.

    ``partition_by`` columns become one output folder per value.
    """
    out = df.select(*partition_by, delimited_line(cols, sep).alias("value"))
    writer = out.write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def text_append(df: DataFrame, path: str, col: str = "line") -> None:
    """Add the rows of ``col`` to an existing text dataset, keeping earlier files."""
    df.select(F.col(col).alias("value")).write.mode("append").option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by the sinks above, as ``value``; partition folders become columns."""
    return spark.read.option("lineSep", "\n").text(path)


def split_last(value: Column | str, sep: str = "\t") -> tuple[Column, Column]:
    """``(before, after)`` the last ``sep`` of a value (for keys that may contain ``sep``)."""
    v = F.col(value) if isinstance(value, str) else value
    after = F.substring_index(v, sep, -1)
    before = F.substring(v, F.lit(1), F.length(v) - F.length(after) - F.lit(len(sep)))
    return before, after


def split_first(value: Column | str, sep: str = "\t") -> tuple[Column, Column]:
    """``(before, after)`` the first ``sep`` of a value (for values that may contain ``sep``)."""
    v = F.col(value) if isinstance(value, str) else value
    before = F.substring_index(v, sep, 1)
    after = F.substr(v, F.length(before) + F.lit(len(sep) + 1))
    return before, after


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def dataset_copy(spark: SparkSession, src: str, dst: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> DataFrame:
    """Copy every record of the dataset at ``src`` to ``dst`` and return what ``dst`` holds.

    Records are preserved as a multiset; file names, file count and bytes
    may differ from the source.
    """
    spark.read.format(fmt).load(src).write.format(fmt).mode(mode).save(dst)
    return spark.read.format(fmt).load(dst)


def text_to_parquet(lines: DataFrame, schema: str, path: str, sep_regex: str = "[ \t]+",
                    col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Whitespace-separated lines -> typed flat Parquet records per ``schema``.

    Lines whose field count differs from the schema's are dropped silently,
    as are lines whose numbers do not parse; ``keep`` columns are carried
    along. Returns the records read back.
    """
    from pyspark.sql.types import StructType

    from strata.functions.records import filter_field_count, parse_delimited

    n = len(StructType.fromDDL(schema).fields)
    kept = filter_field_count(lines, sep_regex, n, col)
    parse_delimited(kept, sep_regex, schema, on_error="drop", col=col, keep=keep) \
        .write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)
