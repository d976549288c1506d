"""Raw text files as line tables.

Two shapes are produced:

- ``text_scan_with_file``: ``(path, name, line)`` for jobs where line order does not
  matter; splittable, so large files are read by many tasks.
- ``small_file_scan``: ``(path, file_size, offset, line)`` for files under a
  size limit, read whole so that byte offsets (and therefore line order) are
  known. Files are selected by name and size from file metadata before any
  content is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan_with_file(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """Files -> ``(path, name, line)``, one row per line, the file taken from metadata."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = reader.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("name"),
        F.col("value").alias("line"),
    )


def small_file_scan(spark: SparkSession, root: str, max_bytes: int = 2_097_152,
                     name_contains: str = ".txt") -> DataFrame:
    """Lines of the files under ``root`` smaller than ``max_bytes`` whose name contains a text.

    Names starting with ``_`` or ``.`` are hidden from file sources and never
    read. Returns ``(path, file_size, offset, line)`` where ``offset`` is the
    byte offset of the line in its file (LF or CRLF endings).
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{name_contains}*")
        .text(root, wholetext=True)
        .where(F.col("_metadata.file_size") < F.lit(max_bytes))
        .where(F.col("_metadata.file_name").contains(name_contains))
        .select(F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_size").alias("file_size"),
                F.col("value").alias("content"))
    )
    # Split after each LF; a final piece without LF is a last line without
    # terminator, an empty final piece is not a line.
    pieces = files.select(
        "path", "file_size",
        F.posexplode(F.split(F.col("content"), "(?<=\n)", -1)).alias("idx", "raw"))
    pieces = pieces.where(F.col("raw") != F.lit(""))
    w = Window.partitionBy("path").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(
        "path", "file_size",
        F.coalesce(F.sum(F.octet_length("raw")).over(w), F.lit(0)).cast("bigint").alias("offset"),
        F.regexp_replace("raw", "\r?\n$", "").alias("line"),
    )
