"""Row-key encoders for the wide-column cell table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int64_be(value: Column | str) -> Column:
    """8-byte big-endian two's-complement encoding of a bigint."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("bigint")), 16, "0"))


def low32_be_hex(value: Column | str) -> Column:
    """Hex text of the low 32 bits of a bigint, big-endian, 8 characters."""
    return F.lpad(F.hex(_col(value).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def salted_row_key(id_col: Column | str, millis_col: Column | str) -> Column:
    """16-byte salted key: 8 salt characters then the id as 8 big-endian bytes.

    The salt is the first 8 lower-case hex characters of the MD5 digest of
    the low 32 bits of the id followed by the low 32 bits of the time, each
    big-endian. Spreading ids by a hash prefix keeps consecutive ids from
    landing in one key range.
    """
    digest = F.md5(F.unhex(F.concat(low32_be_hex(id_col), low32_be_hex(millis_col))))
    salt = F.substring(digest, 1, 8).cast("binary")
    return F.concat(salt, int64_be(id_col))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, independent of the session time zone."""
    return F.unix_millis(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
