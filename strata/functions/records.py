"""Parsers for the delimited and log record formats.

Each parser returns a struct-free projection: the original identifying
columns plus typed fields and a ``reason`` column that is null for valid
records. Invalid input never raises here; jobs decide whether to drop,
quarantine or fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import split_fields, strict_int

# Common Log Format, anchored at the line start. Groups: 1 client address,
# 2 date and time, 3 zone, 4 method, 5 url, 6 status.
ACCESS_LOG_PATTERN = (
    r'^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[([^\s\]]+) ([+-]\d{4})\] '
    r'"([^\s"]+) ([^\s"]+)[^"]*" (\S+)'
)

# English month names as written in log dates, full and three-letter forms.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11,
    "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8,
    "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                     with_bytes: bool = False, with_zone: bool = False) -> DataFrame:
    """Log lines -> ``(*keep, ip, date, method, url, status)`` for lines that match.

    ``date`` stays the text between ``[`` and the zone; ``status`` is an int,
    null when the field is not an integer. Lines that do not match (junk, a
    request of ``"-"``) are dropped. With ``with_bytes``, ``bytes`` is the
    integer field right after the status (one space after it), null when it
    is ``-``, missing or not an integer. With ``with_zone``, ``zone`` is the
    text of the zone, such as ``+0800``.

    The pattern runs once per line: it rewrites the matched prefix into a
    tab-framed, space-joined list of the groups. None of the groups can
    contain a blank, so splitting that list gives them back exactly, and a
    line that does not match is left unchanged (a matching line starts with
    a digit, its rewrite with a tab).
    """
    line = F.col(line_col)
    pattern = ACCESS_LOG_PATTERN + (r"(?: (\S+))?" if with_bytes else "")
    rewrite = "\t$1 $2 $4 $5 $6 $3" + (" $7\t" if with_bytes else "\t")
    marked = F.regexp_replace(line, pattern, rewrite)
    groups = F.split(F.get(F.split(F.col("_marked"), "\t", 3), 1), " ", -1)
    more = [F.get(groups, 5).alias("zone")] if with_zone else []
    if with_bytes:
        more.append(strict_int(F.get(groups, 6), bits=64).alias("bytes"))
    # Keeping matched lines through a zero-or-one-element explode of the
    # computed rewrite (rather than a filter) evaluates the pattern exactly
    # once per line, where the rows are, instead of letting the test be
    # pushed down and evaluated a second time.
    kept = F.explode(F.when(F.col("_rewrite") != F.col("_line"), F.array(F.col("_rewrite"))))
    return (
        lines.select(*keep, marked.alias("_rewrite"), line.alias("_line"))
        .select(*keep, kept.alias("_marked"))
        .select(
            *keep,
            F.get(groups, 0).alias("ip"),
            F.get(groups, 1).alias("date"),
            F.get(groups, 2).alias("method"),
            F.get(groups, 3).alias("url"),
            strict_int(F.get(groups, 4), bits=32).alias("status"),
            *more,
        )
    )


def _month(name: Column) -> Column:
    """Number of an English month name, full or short; null for any other text."""
    numbers = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(numbers, F.lower(name))


def log_day(date_text: Column | str) -> Column:
    """Calendar date of a log date ``dd/Month/yyyy:HH:mm:ss`` (month full or short)."""
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    day_part = F.substring_index(d, ":", 1)
    parts = F.split(day_part, "/", -1)
    month = _month(F.get(parts, 1))
    midnight = F.try_make_timestamp_ntz(
        F.get(parts, 2).try_cast("int"), month, F.get(parts, 0).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(midnight)


def log_instant(date_text: Column | str, zone: Column | str) -> Column:
    """Instant of a log time ``dd/Month/yyyy:HH:mm:ss`` in a zone such as ``+0800``.

    Null where the text is no valid time. The result does not depend on the
    session's time zone.
    """
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    z = F.col(zone) if isinstance(zone, str) else zone
    parts = F.split(d, "[/:]", -1)
    number = lambda i: F.get(parts, i).try_cast("int")
    written = F.when(d.rlike(r"\A[0-9]{1,2}/[A-Za-z]+/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"), F.try_make_timestamp(
        number(2), _month(F.get(parts, 1)), number(0), number(3), number(4), number(5), F.lit("UTC")))
    offset = F.substring(z, 2, 2).try_cast("int") * 3600 + F.substring(z, 4, 2).try_cast("int") * 60
    return F.timestamp_seconds(F.unix_seconds(written) - F.when(z.startswith("-"), -offset).otherwise(offset))


def parse_sales(lines: DataFrame, keep: tuple[str, ...] = ("path", "offset", "line")) -> DataFrame:
    """``province,city,amount`` lines -> typed fields plus ``reason`` (null when valid).

    Trailing empty fields are dropped; at least three fields must remain.
    Province and city are kept exactly as written; the amount, without
    surrounding spaces, must be an optional sign and ASCII digits within the
    32-bit range. Extra fields are ignored.
    """
    f = split_fields(F.col("line"), ",")
    amount_text = F.trim(F.get(f, 2))
    amount = strict_int(amount_text, bits=32)
    reason = (
        F.when(F.size(f) < 3, F.lit("fewer than 3 fields"))
        .when(amount.isNull(), F.lit("amount is not a 32-bit integer"))
    )
    return lines.select(
        *keep,
        F.get(f, 0).alias("province"),
        F.get(f, 1).alias("city"),
        amount.alias("amount"),
        reason.alias("reason"),
    )


def parse_scores(lines: DataFrame, keep: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    """``chinese,math,english`` lines -> three ints plus ``reason`` (null when valid)."""
    f = split_fields(F.col("line"), ",")
    vals = [strict_int(F.trim(F.get(f, i)), bits=32) for i in range(3)]
    reason = (
        F.when(F.size(f) < 3, F.lit("fewer than 3 fields"))
        .when(vals[0].isNull() | vals[1].isNull() | vals[2].isNull(), F.lit("score is not an integer"))
    )
    return lines.select(
        *keep,
        vals[0].alias("chinese"), vals[1].alias("math"), vals[2].alias("english"),
        reason.alias("reason"),
    )


ACCOUNT_TSV_COLUMNS = [
    "inner_account_id", "account_id", "custom_id", "custom_cname", "account_type",
    "is_internal", "first_login_date", "last_date", "account_mode", "is_special_line",
    "account_status", "custom_type_id", "iwind_type", "has_auxiliary",
]


def parse_account_tsv(lines: DataFrame, keep: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    """Account export lines -> 14 columns plus ``reason`` (null when valid).

    One leading byte-order mark is removed; fields are split at every tab
    with empty fields kept (a trailing one included). A valid line has
    exactly 14 fields and a first field that, without surrounding spaces, is
    ASCII digits within the signed 64-bit range.
    """
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    f = F.split(text, "\t", -1)
    inner = strict_int(F.trim(F.get(f, 0)), bits=64, allow_plus=False)
    inner = F.when(F.trim(F.get(f, 0)).rlike("^[0-9]+$"), inner)
    reason = (
        F.when(F.size(f) != 14, F.concat(F.lit("expected 14 fields, got "), F.size(f).cast("string")))
        .when(inner.isNull(), F.lit("inner_account_id is not a 64-bit integer"))
    )
    cols = [inner.alias("inner_account_id")] + [
        F.get(f, i).alias(name) for i, name in enumerate(ACCOUNT_TSV_COLUMNS) if i > 0
    ]
    return lines.select(*keep, *cols, reason.alias("reason"))


def parse_school(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route school rows by file base name and parse them.

    A row is a class row when its file's base name contains ``class``; every
    other row is a student row, whatever its folders are called. Returns
    ``(classes, students)``: ``classes(path, offset, class_id, class_name)``
    from rows with at least two fields and ``students(path, offset,
    student_id, name, class_id)`` from rows with at least three.
    """
    class_rows, student_rows = route_by_file(lines, "class")
    cf = class_rows.select("path", "offset", split_fields(F.col("line"), ",").alias("f"))
    sf = student_rows.select("path", "offset", split_fields(F.col("line"), ",").alias("f"))
    classes = cf.where(F.size("f") >= 2).select(
        "path", "offset", F.get("f", 0).alias("class_id"), F.get("f", 1).alias("class_name"))
    students = sf.where(F.size("f") >= 3).select(
        "path", "offset", F.get("f", 0).alias("student_id"), F.get("f", 1).alias("name"),
        F.get("f", 2).alias("class_id"))
    return classes, students


def filter_field_count(lines: DataFrame, sep_regex: str, n: int, col: str = "line") -> DataFrame:
    """Lines with exactly ``n`` fields when split at ``sep_regex`` (trailing empty
    fields dropped, a leading separator making an empty first field); other
    lines are dropped silently. Adds the array column ``fields``."""
    return lines.withColumn("fields", split_fields(F.col(col), sep_regex)) \
        .where(F.size("fields") == F.lit(n))


def parse_delimited(lines: DataFrame, sep_regex: str, schema: str, on_error: str = "fail",
                    col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines -> typed positional fields per ``schema`` (a DDL string such as
    ``"id bigint, name string"``).

    Fields are taken by position; extra fields are ignored; empty trailing
    fields are dropped first. Integer fields accept blanks around an optional
    sign and ASCII digits (leading zeros allowed) within range. A missing
    field or a bad number fails the job with ``on_error="fail"``, drops the
    line with ``"drop"``, or is kept with a null field and a ``reason`` with
    ``"keep"``.
    """
    from pyspark.sql.types import IntegerType, LongType, StructType

    if on_error not in ("fail", "drop", "keep"):
        raise ValueError("on_error must be 'fail', 'drop' or 'keep'")
    struct = StructType.fromDDL(schema)
    f = split_fields(F.col(col), sep_regex)
    values, problems = [], []
    for i, field in enumerate(struct.fields):
        raw = F.get(f, i)
        if isinstance(field.dataType, (IntegerType, LongType)):
            bits = 32 if isinstance(field.dataType, IntegerType) else 64
            v = strict_int(F.trim(raw), bits=bits)
        elif field.dataType.simpleString() == "string":
            v = raw
        else:
            v = raw.try_cast(field.dataType)
        values.append(v.alias(field.name))
        problems.append(F.when(raw.isNull(), F.lit(f"missing field {field.name}"))
                        .when(v.isNull(), F.lit(f"bad value for {field.name}")))
    reason = F.coalesce(*problems)
    parsed = lines.select(*keep, *values, reason.alias("reason"))
    if on_error == "keep":
        return parsed
    if on_error == "drop":
        return parsed.where(F.col("reason").isNull()).drop("reason")
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("unparsable line: "), F.col("reason"))))
    return parsed.where(guard.isNull()).drop("reason")


def route_by_file(lines: DataFrame, marker: str, path_col: str = "path") -> tuple[DataFrame, DataFrame]:
    """Split a mixed folder into ``(matching, other)`` rows by whether the file's
    base name (not its folders) contains ``marker``."""
    from strata.functions.text import base_name

    hit = base_name(path_col).contains(marker)
    return lines.where(hit), lines.where(~hit)
