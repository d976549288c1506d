"""Word counting, token listing and inverted indexes over line tables.

A line table has at least a ``line`` column; indexes also use ``path`` (and
``offset`` where line order matters). Tokens come from
:func:`strata.functions.text.tokens`: literal separator, empty tokens
dropped, everything else kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import base_name, tokens


def tokenize(lines: DataFrame, col: str = "line", sep: str = " ",
             keep: tuple[str, ...] = ("path", "offset"), out: str = "token") -> DataFrame:
    """One row per non-empty token: ``(*keep, position, token)``; position is 1-based."""
    return lines.select(*keep, F.posexplode(tokens(col, sep)).alias("_pos", out)) \
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), out)


def explode_tokens(lines: DataFrame, col: str = "line", sep: str = " ",
                   keep: tuple[str, ...] = (), out: str = "word") -> DataFrame:
    """One row per non-empty token, without positions."""
    return lines.select(*keep, F.explode(tokens(col, sep)).alias(out))


def word_count(lines: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """``(word, count)`` over all lines; map-side partial counts before the shuffle."""
    return explode_tokens(lines, col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_tokens(lines: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """Each distinct token once, compared as text (``1`` and ``01`` differ)."""
    return explode_tokens(lines, col, sep, out="token").distinct()


def inverted_index(lines: DataFrame, doc_col: str = "path", col: str = "line",
                   sep: str = " ") -> DataFrame:
    """``(word, doc, n)``: occurrences of each word in each document."""
    return explode_tokens(lines, col, sep, keep=(doc_col,)) \
        .groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("n"))


def inverted_index_packed(lines: DataFrame, path_col: str = "path", col: str = "line",
                          sep: str = " ", suffix: str = "--") -> DataFrame:
    """``(word, postings)``: the file name once per occurrence, each followed by ``suffix``.

    Names are base names, ordered by UTF-8 bytes. Occurrences are first
    counted per (word, name) with partial aggregation, so the per-word
    gathering handles one entry per distinct name rather than per
    occurrence; the string itself is then expanded with ``repeat``.
    """
    per_name = explode_tokens(lines, col, sep, keep=(path_col,)) \
        .select("word", base_name(path_col).alias("name")) \
        .groupBy("word", "name").agg(F.count(F.lit(1)).alias("n"))
    piece = F.repeat(F.concat(F.col("name"), F.lit(suffix)), F.col("n").cast("int"))
    return per_name.select("word", "name", piece.alias("_piece")).groupBy("word").agg(
        F.expr("listagg(_piece, '') WITHIN GROUP (ORDER BY name)").alias("postings"))


def document_frequency(lines: DataFrame, doc_col: str = "path", col: str = "line",
                       sep: str = " ") -> DataFrame:
    """``(word, files, occurrences)``: distinct documents holding a word and its total count."""
    return inverted_index(lines, doc_col, col, sep).groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("occurrences"))


def approx_distinct_words(lines: DataFrame, col: str = "line", sep: str = " ",
                          lg_k: int = 16) -> DataFrame:
    """One row ``distinct_words``: HyperLogLog estimate of the number of distinct tokens.

    Each task folds its tokens into a fixed-size sketch (2^lg_k registers,
    about 1.04 / 2^(lg_k/2) relative standard error: 0.4% for the default),
    and only the sketches are shuffled and merged.
    """
    return explode_tokens(lines, col, sep).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("distinct_words"))


def pair_counts(sets: DataFrame, key: str, ids: str, n_rows: int, share: int = 1 << 18, tile: int = 2048) -> DataFrame:
    """``(a, b, n)`` with ``a < b``: number of rows whose array of distinct small ints ``ids`` holds both.

    Rows are dealt by the unique ``key`` into shares of about ``share`` rows, and pairs by
    ranges of ``tile`` ids. A task counts the pairs of one share and two ranges in a
    matrix, to which it adds products of matrices of rows and ids. So a row of
    thousands of ids does not become millions of rows, and each pair leaves a share once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, i, j = np.zeros((tile, tile), np.int32), 0, 0
        for batch in batches:
            i, j = batch.column("i")[0].as_py(), batch.column("j")[0].as_py()
            for at in range(0, batch.num_rows, 256):
                part = batch.column("ids").slice(at, 256)
                found, column = np.unique(part.flatten().to_numpy(), return_inverse=True)
                held = np.zeros((len(part), len(found)), np.float32)
                held[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), column] = 1
                left, right = found // tile == i, found // tile == j
                total[np.ix_(found[left] % tile, found[right] % tile)] += (held[:, left].T @ held[:, right]).astype(np.int32)
        a, b = np.nonzero(np.triu(total, 1) if i == j else total)
        yield pa.RecordBatch.from_arrays([pa.array((i * tile + a).astype(np.int32)), pa.array((j * tile + b).astype(np.int32)),
                                          pa.array(total[a, b].astype(np.int64))], names=["a", "b", "n"])

    range_of = lambda x: F.floor(x / F.lit(tile)).cast("int")
    ranges = F.array_distinct(F.transform(ids, range_of))
    dealt = sets.where(F.size(ids) > 1).select(
        F.pmod(F.xxhash64(key), F.lit(1 + n_rows // share)).alias("share"), F.col(ids).alias("ids"), ranges.alias("ranges"))
    firsts = dealt.select("*", F.explode("ranges").alias("i"))
    tiles = firsts.select("*", F.explode(F.filter("ranges", lambda j: j >= F.col("i"))).alias("j"))
    own = tiles.select("share", "i", "j", F.filter("ids", lambda x: range_of(x).isin(F.col("i"), F.col("j"))).alias("ids"))
    return own.groupBy("share", "i", "j").applyInArrow(count, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
