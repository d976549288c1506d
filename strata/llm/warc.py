"""Web archives in which a payload is stored once and its copies revisit it.

Only headers are grouped by payload digest: of the pages with equal payloads
the one with the largest id is the response, and the others become revisit
records that name it. The payloads then go into the archive with fresh headers,
those of revisits not at all.

Archives are written and read by Spark's text source, with the blank lines
between records as the line separator. Each record begins with the archive's
random id, so that no payload can be taken for the start of a record, and files
can be read in parallel.

A null payload counts as empty. Payloads under ``min_bytes`` are always stored.
Of rows that repeat a page, one is the response and the others revisit it.
Pages must come from stored tables, since their rows are read twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir

MIN_BYTES = 1000
END = "\r\n"
GAP = END + END
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opening(archive: str) -> str:
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive}>{END}"


def _fields(**values: Column) -> Column:
    """Header lines; those without a value are left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(END)), F.lit(""))
                      for name, value in values.items()))


def resolve(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add digest, size, row and, for pages that revisit another, its key (page_id and row)."""
    body = F.coalesce("payload", F.lit(""))
    pages = pages.withColumns({"row": F.monotonically_increasing_id(), "digest": F.sha1(body.cast("binary")),
                               "size": F.octet_length(body)})
    originals = (pages.where(F.col("size") >= min_bytes).groupBy("digest")
                 .agg(F.max(F.struct("page_id", "row")).alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    return pages.join(originals, "digest", "left").withColumn(
        "original", F.when(F.col("original.row") != F.col("row"), F.col("original")))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  min_bytes: int = MIN_BYTES) -> str:
    """Write one record for each page to gzipped archives below a new path; returns the archive's id."""
    archive = str(uuid.uuid4())
    rows = resolve(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(payload).alias("payload")),
                   min_bytes)
    key = lambda c: F.concat(F.lit(f"<urn:page:{archive}:"), F.coalesce(c["page_id"].cast("string"), F.lit("")), F.lit(":"),
                             c["row"].cast("string"), F.lit(">"))
    revisits = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(GAP))
    block = F.when(revisits, http).otherwise(F.concat(http, F.coalesce("payload", F.lit(""))))
    size = F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("size"))
    header = _fields(
        WARC_Type=F.when(revisits, "revisit").otherwise("response"),
        WARC_Record_ID=key(F.struct("page_id", "row")),
        WARC_Date=F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
        WARC_Refers_To=F.when(revisits, key(F.col("original"))),
        WARC_Profile=F.when(revisits, PROFILE),
        Content_Type=F.lit("application/http;msgtype=response"),
        Content_Length=size.cast("string"))
    record = F.concat(F.lit(_opening(archive)), header, F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """page_id, record_type, payload (null for revisits), payload_bytes, payload_digest and refers_to."""
    opening = _opening(archive)
    lines = spark.read.option("lineSep", GAP + opening).text(path)
    # the first record of a file still has its opening
    record = F.when(F.col("value").startswith(opening), F.substr("value", F.lit(len(opening) + 1))).otherwise(F.col("value"))
    lines = lines.select(record.alias("record"), F.substring_index(record, GAP, 1).alias("header"),
                         F.substring_index(record, GAP, 2).alias("headers"))
    field = lambda name, of="header": F.nullif(F.regexp_extract(of, rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract(field(name), r":([^:>]*):[^:>]*>$", 1), F.lit("")).cast("long")
    size = F.regexp_extract("headers", r"Content-Length: ([0-9]+)$", 1).cast("long")
    body = F.substr(F.col("record").cast("binary"), F.octet_length("headers") + F.lit(len(GAP) + 1), size.cast("int"))
    stored = field("WARC-Type") == "response"
    return lines.select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Type").alias("record_type"),
        F.when(stored, body.cast("string")).alias("payload"), size.alias("payload_bytes"),
        F.when(stored, F.sha1(body)).otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        page("WARC-Refers-To").alias("refers_to"))


def archive_report(spark: SparkSession, table_root: str) -> DataFrame:
    """What the archives of all pages hold, read back from the files."""
    path = new_work_dir(spark, "archive")
    archive = write_archive(spark.read.parquet(f"{table_root}/pages.parquet"), path)
    return read_archive(spark, path, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
