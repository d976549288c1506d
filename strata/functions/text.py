"""Tokenising, field-splitting and file-name expressions.

``tokens`` takes a literal separator (escaped before it reaches Spark's
``split``); ``split_fields`` takes a separator pattern such as ``[ \t]+``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str, sep: str = " ", keep_empty: bool = False) -> Column:
    """Array of the pieces of ``line`` split at every ``sep``.

    Case, punctuation and every other character stay inside the tokens, so
    ``Word``, ``word`` and ``word,`` are three different tokens. Empty
    pieces are dropped unless ``keep_empty``, which keeps leading and inner
    empty pieces like :func:`split_fields`.
    """
    if keep_empty:
        return split_fields(line, re.escape(sep))
    pieces = F.split(_col(line), re.escape(sep), -1)
    return F.filter(pieces, lambda t: t != F.lit(""))


def split_fields(line: Column | str, sep_regex: str) -> Column:
    """Fields of ``line`` split at ``sep_regex``, trailing empty fields dropped.

    Leading and inner empty fields are kept: with ``sep_regex=","`` the line
    ``a,,b,,`` gives ``["a", "", "b"]``, an empty line gives ``[""]`` and a
    line of separators only, such as ``,,``, gives no fields.
    """
    text = _col(line)
    signs = re.fullmatch(r"\[([^\]\\]+)\]\+?|\\([^A-Za-z0-9])|([^\\.^$|?*+()\[{])", sep_regex)
    # rtrim takes time linear in the line; other patterns are anchored at its very end
    stripped = F.rtrim(text, F.lit(signs[1] or signs[2] or signs[3])) if signs else F.regexp_replace(text, f"(?:{sep_regex})++\\z", "")
    only_separators = (stripped == F.lit("")) & (text != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, sep_regex, -1))


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def initial_bucket(word: Column | str, pivot: str = "m") -> Column:
    """0 when the lower-cased first character is ``>= pivot`` (code-point order), else 1.

    Digits and most punctuation sort before ``m`` and land in 1; accented and
    CJK letters sort after it and land in 0. An empty key lands in 1.
    """
    first = F.lower(F.substring(_col(word), 1, 1))
    return F.when(first >= F.lit(pivot), F.lit(0)).otherwise(F.lit(1)).cast("int")


def byte_length_bucket(value: Column | str, n: int = 11) -> Column:
    """0 when the UTF-8 encoding is exactly ``n`` bytes (a phone number), else 1."""
    return F.when(F.octet_length(_col(value)) == F.lit(n), F.lit(0)).otherwise(F.lit(1)).cast("int")


def strict_int(text: Column | str, bits: int = 32, allow_plus: bool = True) -> Column:
    """Integer value of ``text`` when it is an optional sign and ASCII digits.

    Leading zeros are fine; values outside the ``bits``-wide signed range and
    any other text give null.
    """
    sign = "[+-]?" if allow_plus else "-?"
    target = "int" if bits == 32 else "bigint"
    t = _col(text)
    return F.when(t.rlike(f"\\A{sign}[0-9]+\\z"), t.try_cast(target))
