"""Jobs over usage statistics ``web_stat(host, domain, feature, date, core, db,
active_visitor)``, keyed by (host, domain, feature, date)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import utc_date
from strata.operators.aggregates import row_count
from strata.operators.tables import sql_query
from strata.plans.common import table

OUTPUT_COLUMNS = ["host", "domain", "feature", "date", "core", "db"]


def filter_select(df: DataFrame, predicate, cols: Sequence[str]) -> DataFrame:
    """Rows where ``predicate`` is true (null never matches), projected to ``cols``."""
    return df.where(predicate).select(*cols)


def web_stat_core_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose core value is 35; the filter is pushed into the Parquet scan."""
    return filter_select(table(spark, root, "web_stat"), F.col("core") == F.lit(35), OUTPUT_COLUMNS)


def web_stat_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows, nulls in any column included."""
    return row_count(table(spark, root, "web_stat"))


def web_stat_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per (domain, UTC day): rows, core and db totals, mean active visitors."""
    ws = table(spark, root, "web_stat", ["domain", "date", "core", "db", "active_visitor"])
    return ws.groupBy("domain", utc_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("core").cast("bigint").alias("core_total"),
        F.sum("db").cast("bigint").alias("db_total"),
        F.avg("active_visitor").cast("double").alias("avg_visitors"))


def host_usage_trend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily core usage of each host beside its mean over the ``days`` calendar days before.

    The frame is a range of days, so a missing day shortens it instead of letting it
    reach further back. Rows are summed per host and day first; the window then
    handles one row a day.
    """
    daily = table(spark, root, "web_stat", ["host", "date", "core"]) \
        .groupBy("host", utc_date("date").alias("day")).agg(F.sum("core").alias("core_total"))
    before = Window.partitionBy("host").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    trend = daily.withColumn("week_avg", F.avg("core_total").over(before))
    return trend.select("host", "day", "core_total", "week_avg", F.try_divide("core_total", "week_avg").alias("ratio"))


def usage_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Usage for every combination of domain, feature and day and all their subtotals.

    Hosts are counted anew at each level, since one host can appear in many finer
    groups. Rows are added up per group and host first, so the eight levels are
    made from that shorter table.
    """
    per_host = table(spark, root, "web_stat", ["host", "domain", "feature", "date", "core", "db"]) \
        .groupBy("domain", "feature", utc_date("date").alias("day"), "host") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("core").alias("core"), F.sum("db").alias("db"))
    return per_host.cube("domain", "feature", "day").agg(
        F.sum("n").alias("rows"), F.sum("core").alias("core_total"), F.sum("db").alias("db_total"),
        F.count_distinct("host").alias("hosts"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Several inputs as one, duplicates kept, columns matched by name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_query_results(spark: SparkSession, root: str,
                        features: Sequence[str] = ("Login", "Report", "Login")) -> DataFrame:
    """Results of one filtered query per listed feature, combined with duplicates kept.

    The table is read once: a row that several queries return is repeated as
    often as its feature is listed.
    """
    ws = table(spark, root, "web_stat").where(F.col("feature").isin(*features))
    queries = F.array(*map(F.lit, features))
    hits = F.filter(queries, lambda f: f == F.col("feature"))
    return ws.withColumn("hit", F.explode(hits)).select(*OUTPUT_COLUMNS)


# Ad-hoc report in Spark SQL; the table is bound by name as a parameter.
USAGE_REPORT_SPARK_SQL = """
SELECT host, feature, count(*) AS rows, sum(core) AS core_total
FROM IDENTIFIER(:usage_table)
GROUP BY host, feature
"""


def usage_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and total core per host and feature, as an ad-hoc SQL query over the
    usage table published under a session-scoped view name."""
    view = f"web_stat_{uuid.uuid4().hex[:12]}"
    table(spark, root, "web_stat").createOrReplaceTempView(view)
    return sql_query(spark, USAGE_REPORT_SPARK_SQL, {"usage_table": view})


USAGE_SQL_REPORT_SQL = """
SELECT host, feature, count(*)::BIGINT AS rows, sum(core)::BIGINT AS core_total
FROM web_stat GROUP BY host, feature
"""

WEB_STAT_CORE_FILTER_SQL = """
SELECT host, domain, feature, date, core, db FROM web_stat WHERE core = 35
"""

WEB_STAT_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS num FROM web_stat"

WEB_STAT_DAILY_USAGE_SQL = """
SELECT domain, (date AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS rows,
       sum(core)::BIGINT AS core_total, sum(db)::BIGINT AS db_total,
       avg(active_visitor)::DOUBLE AS avg_visitors
FROM web_stat GROUP BY 1, 2
"""

UNION_QUERY_RESULTS_SQL = """
SELECT host, domain, feature, date, core, db FROM web_stat WHERE feature = 'Login'
UNION ALL SELECT host, domain, feature, date, core, db FROM web_stat WHERE feature = 'Report'
UNION ALL SELECT host, domain, feature, date, core, db FROM web_stat WHERE feature = 'Login'
"""

HOST_USAGE_TREND_SQL = """
WITH d AS (SELECT host, (date AT TIME ZONE 'UTC')::DATE AS day, sum(core)::BIGINT AS core_total
           FROM web_stat GROUP BY ALL),
t AS (SELECT *, (SELECT avg(p.core_total) FROM d p WHERE p.host = d.host AND p.day BETWEEN d.day - 7 AND d.day - 1)
             AS week_avg FROM d)
SELECT host, day, core_total, week_avg, core_total / nullif(week_avg, 0) AS ratio FROM t
"""

USAGE_SUBTOTALS_SQL = """
SELECT domain, feature, (date AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS rows,
       sum(core)::BIGINT AS core_total, sum(db)::BIGINT AS db_total, count(DISTINCT host)::BIGINT AS hosts
FROM web_stat GROUP BY CUBE (domain, feature, day)
"""
