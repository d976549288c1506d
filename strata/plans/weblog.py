"""Jobs over web server access logs ``access_log(path, offset, line)``.

Lines are parsed with one anchored Common Log Format pattern
(:data:`strata.functions.records.ACCESS_LOG_PATTERN`); lines that do not
match are dropped. Where a report counts requests, rows delivered twice
(same path and offset) count once: they are removed right after parsing,
on the narrow projection the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.records import log_day, log_instant, parse_access_log
from strata.operators.aggregates import approx_percentiles
from strata.operators.ordering import top_k_with_ties
from strata.plans.common import stage, table, work_dir


def parsed_log(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records ``(*keep, ip, date, method, url, status)``, repeats kept."""
    return parse_access_log(table(spark, root, "access_log", sorted({"line", *keep})), keep=keep)


RECORD_FIELDS = ("ip", "date", "method", "url", "status")


def requests(spark: SparkSession, root: str, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Parsed records narrowed to ``fields`` (plus ``day`` when ``date`` is
    among them), one per distinct (path, offset).

    Rows sharing (path, offset) are copies of one delivered line, so their
    parsed records are equal and a plain ``distinct`` over (path, offset,
    *fields) removes them: a hash aggregation whose shuffle carries only the
    fields the report needs.
    """
    recs = parsed_log(spark, root, keep=("path", "offset"))
    unique = recs.select("path", "offset", *fields).distinct()
    return unique.withColumn("day", log_day("date")) if "date" in fields else unique


def run_access_log_to_parquet(lines: DataFrame, output: str, mode: str = "overwrite") -> DataFrame:
    """Parse log lines and write ``(ip, date, method, url, status)`` Parquet,
    replacing earlier output (``mode="errorifexists"`` refuses to touch an
    existing output instead). Returns the records read back."""
    parse_access_log(lines).write.mode(mode).parquet(output)
    return lines.sparkSession.read.parquet(output)


def access_log_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Every parsable log line as a typed Parquet record (repeats kept)."""
    return run_access_log_to_parquet(table(spark, root, "access_log", ["line"]),
                                     work_dir(spark, "access_log_to_parquet"))


def access_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed records with the number of input rows giving each."""
    return parsed_log(spark, root).groupBy("ip", "date", "method", "url", "status") \
        .agg(F.count(F.lit(1)).alias("n"))


def daily_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct client addresses per day."""
    return requests(spark, root, ("date", "ip")).groupBy("day").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("ip").alias("unique_ips"))


def top_urls(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs with their rank, ties at the boundary included."""
    hits = requests(spark, root, ("url",)).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return top_k_with_ties(hits, "hits", k).select("url", "hits", "rank")


def status_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests per (day, status); a null status is its own group."""
    return requests(spark, root, ("date", "status")).groupBy("day", "status") \
        .agg(F.count(F.lit(1)).alias("hits"))


def heavy_client_ips(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Client addresses making more than ``share`` of all requests.

    The total is summed from the per-address counts, so both read the same
    shuffle output instead of parsing the log twice.
    """
    per_ip = requests(spark, root, ("ip",)).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    total = per_ip.agg(F.sum("hits")).scalar()
    return per_ip.where(F.col("hits") > F.lit(share) * total) \
        .select("ip", "hits", (F.col("hits") / total).cast("double").alias("share"))


def approx_unique_ips_per_day(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct client addresses per day.

    One HyperLogLog sketch per day (2^lg_k registers, about 0.8% relative
    standard error); sketches are merged across tasks, so a busy day costs
    one fixed-size sketch per task, not its list of addresses.
    """
    return requests(spark, root, ("date", "ip")).groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k)).cast("double").alias("unique_ips"))


def approx_top_urls(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """URLs with more than ``share`` of all requests and their hit counts.

    Counts are combined per task before the shuffle, so the exact count is
    as cheap as a sketch here and the reported hits carry no error.
    """
    per_url = requests(spark, root, ("url",)).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    total = per_url.agg(F.sum("hits")).scalar()
    return per_url.where(F.col("hits") > F.lit(share) * total) \
        .select("url", F.col("hits").cast("double").alias("hits"))


def approx_response_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes per status."""
    sized = _requests_with_bytes(spark, root).where(F.col("bytes").isNotNull())
    return approx_percentiles(sized, ["status"], "bytes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def _requests_with_bytes(spark: SparkSession, root: str) -> DataFrame:
    lines = table(spark, root, "access_log", ["path", "offset", "line"])
    parsed = parse_access_log(lines, keep=("path", "offset"), with_bytes=True)
    return parsed.select("path", "offset", "status", "bytes").distinct()


#: Seconds without a request after which a client's next request starts a new visit.
VISIT_GAP = 1800


def sessions(records: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Visits of each client from ``records(path, offset, ip, at, url)``: a record more
    than ``gap`` seconds after the one before starts a new visit.

    Records are cut into periods of ``gap`` seconds. Within a period no two records
    are further apart than that, so a visit can only end between periods, and it is
    enough to look at the first and last record of each client and period. A client
    with a huge number of requests costs one row for each period, not one task.
    """
    period = F.floor(F.unix_seconds("at") / F.lit(gap))
    timed = records.withColumn("_period", period)
    by_client = Window.partitionBy("ip").orderBy("_period")
    spans = timed.groupBy("ip", "_period").agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_client))
    begins = F.when(pause.isNull() | (pause > F.lit(gap * 1_000_000)), F.col("_first"))
    visits = spans.select("ip", "_period", begins.alias("_begins")).select(
        "ip", "_period", F.last("_begins", ignorenulls=True).over(by_client).alias("started"))
    place = F.struct("at", "path", "offset")
    return timed.join(visits, ["ip", "_period"]).groupBy("ip", "started").agg(
        F.max("at").alias("ended"), F.count(F.lit(1)).alias("requests"), F.count_distinct("url").alias("pages"),
        F.min_by("url", place).alias("entry_url"), F.max_by("url", place).alias("exit_url"))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each client address: length, number of requests and pages, entry and exit page.

    The parsed records are stored, since they are read twice and parsing them costs
    more than reading them back.
    """
    lines = table(spark, root, "access_log", ["path", "offset", "line"])
    parsed = parse_access_log(lines, keep=("path", "offset"), with_zone=True)
    # Equal (path, offset) means equal records, so distinct leaves one of each.
    timed = parsed.select("path", "offset", "ip", log_instant("date", "zone").alias("at"), "url").distinct()
    records = stage(timed, work_dir(spark, "visitor_sessions"))
    return sessions(records.where(F.col("at").isNotNull())) \
        .select("ip", "started", "ended", "requests", "pages", "entry_url", "exit_url")


def retention(visits: DataFrame) -> DataFrame:
    """Share of each day's new visitors seen again on later days, from ``visits(ip, day)``.

    A client's days are gathered as a set, at most one entry for each day of the log.
    """
    per_client = visits.groupBy("ip").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    seen = per_client.select("first_day", F.explode("days").alias("day")) \
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")) \
        .agg(F.count(F.lit(1)).alias("visitors"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return seen.select("first_day", "days_later", "visitors", (F.col("visitors") / everyone).alias("share"))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the clients first seen on a day come back on each later day."""
    visits = parsed_log(spark, root).select("ip", log_day("date").alias("day"))
    return retention(visits.where(F.col("day").isNotNull()))


def usual_city(pings: DataFrame) -> DataFrame:
    """``(ip, city)``: the city that most rows of an address name, on a tie the first in byte order."""
    named = pings.where(F.col("ip").isNotNull() & F.col("city").isNotNull())
    counts = named.groupBy("ip", "city").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("ip").agg(F.min_by("city", F.struct(-F.col("n"), "city")).alias("city"))


def run_weblog_city_report(lines: DataFrame, pings: DataFrame, output: str) -> DataFrame:
    """Store parsed records at ``<output>/records`` and the report of requests and clients
    per day and city at ``<output>/report``, replacing earlier output; returns the report.

    Requests are counted per day and address before the cities are looked up, so
    the lookup handles one row for each client and day.
    """
    parsed = parse_access_log(lines, keep=("path", "offset")).distinct()
    records = stage(parsed.withColumn("day", log_day("date")).where(F.col("day").isNotNull()), f"{output}/records")
    per_client = records.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    report = per_client.join(usual_city(pings), "ip", "left").groupBy("day", "city").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients"))
    return stage(report, f"{output}/report")


def weblog_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests and clients per city of the clients; addresses without one have a null city."""
    return run_weblog_city_report(table(spark, root, "access_log", ["path", "offset", "line"]),
                                  table(spark, root, "city_pings", ["city", "ip"]),
                                  work_dir(spark, "weblog_city_report"))


# Parsed records as DuckDB sees them; shared by the reference queries below.
PARSED_CTE = r"""
WITH m AS (SELECT path, "offset",
             regexp_extract(line, '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[([^\s\]]+) ([+-]\d{4})\] "([^\s"]+) ([^\s"]+)[^"]*" (\S+)',
                            ['ip', 'date', 'zone', 'method', 'url', 'status_text']) AS g
           FROM access_log
           WHERE regexp_matches(line, '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[([^\s\]]+) ([+-]\d{4})\] "([^\s"]+) ([^\s"]+)[^"]*" (\S+)')),
recs AS (SELECT path, "offset", g.ip, g.date, g.method, g.url,
           CASE WHEN regexp_full_match(g.status_text, '[+-]?[0-9]+')
                THEN TRY_CAST(g.status_text AS INTEGER) END AS status
         FROM m),
req AS (SELECT DISTINCT path, "offset", ip, date, method, url, status,
           coalesce(try_strptime(split_part(date, ':', 1), '%d/%B/%Y'),
                    try_strptime(split_part(date, ':', 1), '%d/%b/%Y'))::DATE AS day
        FROM recs)
"""

ACCESS_LOG_TO_PARQUET_SQL = PARSED_CTE + "SELECT ip, date, method, url, status FROM recs"

ACCESS_LOG_DEDUP_SQL = PARSED_CTE + """
SELECT ip, date, method, url, status, count(*)::BIGINT AS n FROM recs
GROUP BY ip, date, method, url, status
"""

DAILY_PAGE_VIEWS_SQL = PARSED_CTE + """
SELECT day, count(*)::BIGINT AS page_views, count(DISTINCT ip)::BIGINT AS unique_ips
FROM req GROUP BY day
"""

TOP_URLS_SQL = PARSED_CTE + """
, h AS (SELECT url, count(*)::BIGINT AS hits FROM req GROUP BY url)
SELECT url, hits, rank::INT AS rank FROM (
  SELECT url, hits, rank() OVER (ORDER BY hits DESC) AS rank FROM h) WHERE rank <= 20
"""

STATUS_COUNTS_PER_DAY_SQL = PARSED_CTE + """
SELECT day, status, count(*)::BIGINT AS hits FROM req GROUP BY day, status
"""

HEAVY_CLIENT_IPS_SQL = PARSED_CTE + """
, h AS (SELECT ip, count(*)::BIGINT AS hits FROM req GROUP BY ip)
SELECT ip, hits, hits / (SELECT count(*) FROM req)::DOUBLE AS share FROM h
WHERE hits > 0.05 * (SELECT count(*) FROM req)
"""

DISTINCT_RECORDS_SQL = PARSED_CTE + """
SELECT DISTINCT path, "offset", ip, date, method, url, status FROM recs
"""

TIMED_CTE = PARSED_CTE + r"""
, timed AS (SELECT DISTINCT path, "offset", g.ip AS ip, g.url AS url,
              coalesce(try_strptime(g.date || ' ' || g.zone, '%d/%B/%Y:%H:%M:%S %z'),
                       try_strptime(g.date || ' ' || g.zone, '%d/%b/%Y:%H:%M:%S %z'))::TIMESTAMPTZ AS moment
            FROM m)
"""

VISITOR_SESSIONS_SQL = TIMED_CTE + """
, marked AS (SELECT *, coalesce(moment > lag(moment) OVER w + INTERVAL 30 MINUTE, true)::INT AS begins
             FROM timed WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY moment, path, "offset")),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY moment, path, "offset") AS visit FROM marked)
SELECT ip, min(moment) AS started, max(moment) AS ended, count(*)::BIGINT AS requests,
       count(DISTINCT url)::BIGINT AS pages, first(url ORDER BY moment, path, "offset") AS entry_url,
       last(url ORDER BY moment, path, "offset") AS exit_url
FROM numbered GROUP BY ip, visit
"""

VISITOR_RETENTION_SQL = PARSED_CTE + """
, seen AS (SELECT DISTINCT ip, day FROM req WHERE day IS NOT NULL),
first AS (SELECT ip, min(day) AS first_day FROM seen GROUP BY ip)
SELECT first_day, (day - first_day)::INT AS days_later, count(*)::BIGINT AS visitors,
       count(*) / (SELECT count(*) FROM first f WHERE f.first_day = first.first_day)::DOUBLE AS share
FROM seen JOIN first USING (ip) GROUP BY first_day, days_later
"""

WEBLOG_CITY_REPORT_SQL = PARSED_CTE + """
, counts AS (SELECT ip, city, count(*) AS n FROM city_pings
             WHERE ip IS NOT NULL AND city IS NOT NULL GROUP BY ip, city),
usual AS (SELECT ip, city FROM (
  SELECT ip, city, row_number() OVER (PARTITION BY ip ORDER BY n DESC, encode(city)) AS place FROM counts) WHERE place = 1)
SELECT day, city, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients
FROM req LEFT JOIN usual USING (ip) WHERE day IS NOT NULL GROUP BY day, city
"""
