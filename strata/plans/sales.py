"""Jobs over sales lines ``market_lines(path, offset, line)`` of ``province,city,amount``
and exam score lines ``score_lines(path, offset, line)`` of ``chinese,math,english``.

A sales line is valid when, after dropping trailing empty fields, it has at
least three fields and the third, without surrounding spaces, is an
optional sign and ASCII digits within the 32-bit range. Province and city
are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.records import parse_scores, parse_sales
from strata.functions.text import base_name
from strata.operators import aggregates as A
from strata.operators.ordering import running_max, sort_by_total
from strata.plans.common import stage, table, work_dir
from strata.sources.sinks import read_text, split_last, text_append, text_sink


def valid_sales(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid sales records ``(*keep, province, city, amount)``."""
    lines = table(spark, root, "market_lines", sorted({"line", *keep}))
    return parse_sales(lines, keep=keep).where(F.col("reason").isNull()).drop("reason")


def province_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount per province, truncated toward zero, written as ``province<TAB>avg``."""
    avg = A.group_int_avg(valid_sales(spark, root), ["province"], "amount")
    out = work_dir(spark, "province_average")
    text_sink(avg, out, ["province", "avg_amount"])
    province, amount = split_last("value", "\t")
    return read_text(spark, out).select(province.alias("province"),
                                        amount.cast("bigint").alias("avg_amount"))


def global_max_amount(spark: SparkSession, root: str) -> DataFrame:
    """One row ``('Max:', largest amount)``; none without valid lines."""
    return A.global_max(valid_sales(spark, root), "amount")


def province_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest amount per province."""
    return A.group_max(valid_sales(spark, root), ["province"], "amount")


def top_cities_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Cities of the distinct lines holding the largest amount, in line-text order."""
    return A.argmax_ties(valid_sales(spark, root, keep=("line",)), "city", "amount", "line")


def running_province_max(spark: SparkSession, root: str) -> DataFrame:
    """Per province in byte order: the max amount over it and all earlier provinces."""
    per_province = A.group_max(valid_sales(spark, root), ["province"], "amount")
    return running_max(per_province, "province", "max_amount")


def province_city_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales and 64-bit total per (province, city)."""
    return A.group_count_sum(valid_sales(spark, root), ["province", "city"], "amount")


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per province."""
    return A.approx_percentiles(valid_sales(spark, root), ["province"], "amount",
                                [0.5, 0.9], ["p50", "p90"])


def run_sales_parse_quarantine(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Validate every line in one pass and write two Parquet outputs.

    ``<output>/status=valid`` holds ``(path, offset, province, city,
    amount)``; ``<output>/status=quarantine`` holds ``(path, offset, line,
    reason)``. Every input row lands in exactly one. Returns both, read back.
    """
    parsed = parse_sales(lines, keep=("path", "offset", "line"))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(output)
    spark = lines.sparkSession
    stored = spark.read.parquet(output)
    valid = stored.where(F.col("status") == "valid") \
        .select("path", "offset", "province", "city", "amount")
    bad = stored.where(F.col("status") == "quarantine").select("path", "offset", "line", "reason")
    return valid, bad


def sales_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid sales records; invalid lines are set aside with a reason."""
    lines = table(spark, root, "market_lines", ["path", "offset", "line"])
    valid, _ = run_sales_parse_quarantine(lines, work_dir(spark, "sales_parse_quarantine"))
    return valid


def run_market_daily_report(lines: DataFrame, output: str) -> DataFrame:
    """Parse daily sales files and report each province's day: number and total of
    sales, best-selling city and the total so far.

    Only files named ``day-DD.csv`` count. Valid and quarantined lines go to
    ``<output>/lines``, the report to ``<output>/report``. Sales are summed per
    city first, so that picking a city and adding up days handle short tables.
    """
    day = F.regexp_extract(base_name("path"), "^day-([0-9]{2})[.]csv\\z", 1)
    valid, _ = run_sales_parse_quarantine(lines.where(day != ""), f"{output}/lines")
    cities = valid.groupBy(day.cast("int").alias("day"), "province", "city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    days = cities.groupBy("day", "province").agg(
        F.sum("n").alias("sales"), F.sum("amount").alias("total"),
        F.min_by("city", F.struct(-F.col("amount"), "city")).alias("best_city"))
    so_far = Window.partitionBy("province").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return stage(days.withColumn("running_total", F.sum("total").over(so_far)), f"{output}/report")


def market_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each province and day with the best-selling city and the running total."""
    return run_market_daily_report(table(spark, root, "market_lines", ["path", "offset", "line"]),
                                   work_dir(spark, "market_daily_report"))


def run_append_text_output(lines: DataFrame, output: str, first_names: set[str]) -> DataFrame:
    """Write the lines of files named in ``first_names`` (replacing earlier output),
    then append the lines of all other files. Returns every line read back."""
    name = base_name("path")
    first = lines.where(name.isin(sorted(first_names)))
    rest = lines.where(~name.isin(sorted(first_names)))
    first.select(F.col("line").alias("value")).write.mode("overwrite") \
        .option("lineSep", "\n").text(output)
    text_append(rest, output)
    return read_text(lines.sparkSession, output).select(F.col("value").alias("line"))


def append_text_output(spark: SparkSession, root: str) -> DataFrame:
    """Market lines written in two runs: days 1-15 first, the other files appended."""
    lines = table(spark, root, "market_lines", ["path", "line"])
    days = {f"day-{d:02d}.csv" for d in range(1, 16)}
    return run_append_text_output(lines, work_dir(spark, "append_text_output"), days)


def score_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Valid score lines ranked by total, then Chinese, then math, all descending;
    written as text in that order."""
    lines = table(spark, root, "score_lines", ["line"])
    scores = parse_scores(lines, keep=()).where(F.col("reason").isNull()) \
        .select("chinese", "math", "english")
    ranked = sort_by_total(scores, ["chinese", "math", "english"], ["chinese", "math"])
    ranked = ranked.select("pos", "chinese", "math", "english", "total")
    # The ranked rows are range-partitioned and sorted, so part files written
    # in partition order already list the rows in order.
    out = work_dir(spark, "score_ranking")
    text_sink(ranked, out, ["pos", "chinese", "math", "english", "total"], sep=",")
    fields = F.split(F.col("value"), ",", -1)
    return read_text(spark, out).select(
        F.get(fields, 0).cast("bigint").alias("pos"),
        *[F.get(fields, i).cast("int").alias(c) for i, c in enumerate(["chinese", "math", "english", "total"], 1)])


# Valid sales records as DuckDB sees them; shared by the reference queries below.
SALES_CTE = """
WITH f AS (SELECT path, "offset", line,
                  string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM market_lines),
sales AS (SELECT path, "offset", line, f[1] AS province, f[2] AS city,
                 TRY_CAST(trim(f[3]) AS INTEGER) AS amount
          FROM f WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+'))
"""

PROVINCE_AVERAGE_SQL = SALES_CTE + """
SELECT province, (sum(amount)::BIGINT // count(amount))::BIGINT AS avg_amount
FROM sales WHERE amount IS NOT NULL GROUP BY province
"""

GLOBAL_MAX_AMOUNT_SQL = SALES_CTE + """
SELECT 'Max:' AS label, max(amount) AS max_amount FROM sales
WHERE amount IS NOT NULL GROUP BY 1
"""

PROVINCE_MAX_SQL = SALES_CTE + """
SELECT province, max(amount) AS max_amount FROM sales WHERE amount IS NOT NULL GROUP BY province
"""

TOP_CITIES_BY_AMOUNT_SQL = SALES_CTE + """
, d AS (SELECT DISTINCT line, city, amount FROM sales WHERE amount IS NOT NULL)
SELECT string_agg(city, ',' ORDER BY line) AS cities, amount AS max_amount
FROM d WHERE amount = (SELECT max(amount) FROM d) GROUP BY amount
"""

RUNNING_PROVINCE_MAX_SQL = SALES_CTE + """
, p AS (SELECT province, max(amount) AS m FROM sales WHERE amount IS NOT NULL GROUP BY province)
SELECT province, max(m) OVER (ORDER BY province ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS running_max
FROM p
"""

PROVINCE_CITY_TOTALS_SQL = SALES_CTE + """
SELECT province, city, count(*)::BIGINT AS sales, sum(amount)::BIGINT AS total
FROM sales WHERE amount IS NOT NULL GROUP BY province, city
"""

SALES_PARSE_QUARANTINE_SQL = SALES_CTE + """
SELECT path, "offset", province, city, amount FROM sales WHERE amount IS NOT NULL
"""

MARKET_DAILY_REPORT_SQL = """
WITH f AS (SELECT regexp_extract(path, '/day-([0-9]{2})[.]csv$', 1) AS day,
             string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM market_lines),
v AS (SELECT day::INT AS day, f[1] AS province, f[2] AS city, TRY_CAST(trim(f[3], ' ') AS INTEGER) AS amount FROM f
      WHERE day <> '' AND len(f) >= 3 AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')),
c AS (SELECT day, province, city, count(*) AS n, sum(amount) AS amount FROM v WHERE amount IS NOT NULL GROUP BY ALL),
d AS (SELECT day, province, sum(n)::BIGINT AS sales, sum(amount)::BIGINT AS total,
             first(city ORDER BY amount DESC, encode(city)) AS best_city FROM c GROUP BY day, province)
SELECT *, (sum(total) OVER (PARTITION BY province ORDER BY day))::BIGINT AS running_total FROM d
"""

APPEND_TEXT_OUTPUT_SQL = "SELECT line FROM market_lines"

SCORE_RANKING_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM score_lines),
s AS (SELECT TRY_CAST(trim(f[1]) AS INTEGER) AS chinese, TRY_CAST(trim(f[2]) AS INTEGER) AS math,
             TRY_CAST(trim(f[3]) AS INTEGER) AS english
      FROM f WHERE len(f) >= 3 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
        AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
        AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY chinese + math + english DESC, chinese DESC, math DESC)::BIGINT
       AS pos, chinese, math, english, (chinese + math + english)::INTEGER AS total
FROM s WHERE chinese IS NOT NULL AND math IS NOT NULL AND english IS NOT NULL
"""
