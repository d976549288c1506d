"""Quality rules for whole documents, compiled into one Spark projection.

A table of limits names a measure and the range in which it must lie. The
measures and the limits become column expressions of a single projection, so
that documents are judged during the scan: no shuffle and no Python.

A null text counts as empty. Rows that repeat are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a and as at be by for from have he in is it not of on or that the they this to was with
als auf aus das dem den der des die ein eine für im in ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
al como con de del el en es la las lo los no para por que se su un una y
""".split()


class Limit(NamedTuple):
    """A measure's allowed range; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


#: The measures are the columns that ``measures`` adds.
LIMITS = [
    Limit("n_words", 20, None),
    Limit("repeated_share", None, 0.30),
    Limit("mean_word_length", 2.0, 14.0),
    Limit("symbols_per_word", None, 0.25),
    Limit("duplicate_line_share", None, 0.40),
    Limit("stop_word_share", 0.04, None),
    Limit("shouted_share", None, 0.50),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once for each row, also where body's lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""
    def covered(ordered: Column) -> Column:
        same = lambda one, i: (i >= 0) & (i < F.size(ordered)) & (F.get(ordered, i)["hash"] == one["hash"])
        again = F.filter(ordered, lambda one, i: same(one, i - 1) | same(one, i + 1))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda one: one["at"])), zero,
            lambda done, at: F.struct((at + WINDOW).alias("end"),
                                      (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")),
            lambda done: done["n"])

    positions = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        _let(F.sort_array(positions), covered))


def _window_hashes(hashes: Column) -> Column:
    """Hash of the eight words from each position on, from hashes of two and then four words."""
    def joined(h: Column, k: int) -> Column:
        n = F.size(h) - k
        return F.zip_with(F.slice(h, F.lit(1), n), F.slice(h, F.lit(k + 1), n),
                          lambda a, b: a.bitwiseXOR(F.shiftleft(b, k)))
    return _let(joined(hashes, 1), lambda two: _let(joined(two, 2), lambda four: joined(four, 4)))


def _repeated_words(words: Column) -> Column:
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(_let(hashes, _window_hashes), _covered))


def measures(text: Column) -> Column:
    """A struct of counts of one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(words: Column) -> Column:
        n = lambda c: c.cast("long")
        return F.struct(
            n(F.size(words)).alias("n_words"),
            n(F.length(F.array_join(words, ""))).alias("word_chars"),
            n(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
            n(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            n(F.size(lines)).alias("n_lines"),
            n(_repeated_words(words)).alias("n_repeat_words"),
            n(F.size(F.filter(words, lambda w: w.isin(STOP_WORDS)))).alias("n_stop_words"),
            n(F.length(F.regexp_replace(text, r"[^A-Z]+", ""))).alias("n_capitals"),
        )
    return _let(F.array_remove(F.split(text, SPACE + "+"), ""), of)


def verdict(m: Column, limits: list[Limit] = LIMITS) -> Column:
    """Whether the measures of a text lie within every limit."""
    share = lambda a, b: F.coalesce(F.try_divide(m[a], m[b]), F.lit(0.0))
    values = {
        "n_words": m["n_words"],
        "repeated_share": share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "shouted_share": share("n_capitals", "word_chars"),
    }
    passed = F.lit(True)
    for limit in limits:
        value = values[limit.measure]
        if limit.least is not None:
            passed &= value >= limit.least
        if limit.most is not None:
            passed &= value <= limit.most
    return passed


def keep_good(docs: DataFrame, text: str = "text", limits: list[Limit] = LIMITS) -> DataFrame:
    """The documents within every limit, with all their columns."""
    return docs.where(verdict(measures(F.col(text)), limits))


def quality_report(spark: SparkSession, table_root: str) -> DataFrame:
    """Counts of each document, whether it is too short or repetitive, and the verdict of all rules."""
    docs = spark.read.parquet(f"{table_root}/documents.parquet").select("doc_id", measures(F.col("text")).alias("m"))
    failed = (F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    return docs.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(F.col("m"))).alias("kept"))
