"""Jobs over nested records ``city_pings(city, ip, time array<struct<ttl int, ttl2 binary>>)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.common import table


def nested_project(df: DataFrame, cols: Sequence[str], group: str, index: int = 0) -> DataFrame:
    """Top-level ``cols`` plus the fields of element ``index`` of the repeated ``group``.

    A missing, null or too-short group gives nulls; binary fields are decoded
    as UTF-8 text.
    """
    element = F.get(F.col(group), index)
    fields = df.schema[group].dataType.elementType.fields
    out = []
    for f in fields:
        v = element[f.name]
        if f.dataType.simpleString() == "binary":
            v = v.cast("string")
        out.append(v.alias(f.name))
    return df.select(*cols, *out)


def nested_first_element(spark: SparkSession, root: str) -> DataFrame:
    """City pings flattened to city, ip and the ttl fields of their first element."""
    return nested_project(table(spark, root, "city_pings"), ["city", "ip"], "time")


def nested_parquet_write(flat: DataFrame, path: str, cols: Sequence[str], group: str,
                         fields: Sequence[str]) -> DataFrame:
    """Write flat rows as nested Parquet records whose repeated ``group`` holds one
    element built from ``fields``; return the records read back."""
    nested = flat.select(*cols, F.array(F.struct(*fields)).alias(group))
    nested.write.mode("overwrite").parquet(path)
    return flat.sparkSession.read.parquet(path)


NESTED_FIRST_ELEMENT_SQL = """
SELECT city, ip, time[1].ttl AS ttl, decode(time[1].ttl2) AS ttl2 FROM city_pings
"""
