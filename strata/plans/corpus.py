"""Jobs over the text corpus: a line table ``doc_lines(path, file_size, offset, line)``.

Word counts, token lists, inverted indexes, and the merge of small files.
Tokens are the non-empty pieces of a line split at every single space; case
and punctuation stay in the token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import base_name, byte_length_bucket, initial_bucket, split_fields, tokens
from strata.operators import text as T
from strata.operators.ordering import global_position, top_k_with_ties
from strata.plans.common import stage, table, work_dir
from strata.sources.sinks import read_text, split_first, split_last, text_sink, text_to_parquet

# Size limit for small files: a file is merged only when strictly smaller.
SMALL_FILE_LIMIT = 2_097_152


# ---------------------------------------------------------------- word counts

def run_word_count(spark: SparkSession, lines: DataFrame, output: str, sep: str = " ",
                   with_bucket: bool = True, mode: str = "overwrite") -> DataFrame:
    """Count words and write ``word<TAB>count`` lines, replacing earlier output
    (``mode="errorifexists"`` refuses to touch an existing output instead).

    With ``with_bucket`` each word is tagged 0/1 by its initial (see
    :func:`strata.functions.text.initial_bucket`) and each bucket gets its own
    output folder. Returns the counts read back from the written text.
    """
    counts = T.word_count(lines, "line", sep)
    parts: tuple[str, ...] = ()
    if with_bucket:
        counts = counts.withColumn("bucket", initial_bucket("word"))
        parts = ("bucket",)
    text_sink(counts, output, ["word", "count"], partition_by=parts, mode=mode)
    return read_word_counts(spark, output, with_bucket)


def read_word_counts(spark: SparkSession, path: str, with_bucket: bool = True) -> DataFrame:
    """Parse ``word<TAB>count`` output; the word may itself contain tabs."""
    raw = read_text(spark, path)
    word, count = split_last("value", "\t")
    cols = [word.alias("word"), count.cast("bigint").alias("count")]
    if with_bucket:
        cols.append(F.col("bucket").cast("int").alias("bucket"))
    return raw.select(*cols)


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every corpus line, bucketed by initial, written as text."""
    lines = table(spark, root, "doc_lines", ["line"])
    return run_word_count(spark, lines, work_dir(spark, "word_count"))


def comma_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of comma-separated pieces (blanks kept inside pieces), written as text."""
    lines = table(spark, root, "doc_lines", ["line"])
    return run_word_count(spark, lines, work_dir(spark, "comma_word_count"), sep=",",
                          with_bucket=False)


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count,
       (CASE WHEN lower(substr(word, 1, 1)) >= 'm' THEN 0 ELSE 1 END)::INT AS bucket
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM doc_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_TOTALS_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM doc_lines)
WHERE word <> ''
GROUP BY word
"""

COMMA_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ',')) AS word FROM doc_lines)
WHERE word <> ''
GROUP BY word
"""


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their rank; ties at the boundary included."""
    counts = T.word_count(table(spark, root, "doc_lines", ["line"]))
    return top_k_with_ties(counts, "count", k).select("word", "count", "rank")


TOP_WORDS_SQL = """
WITH c AS (
  SELECT word, count(*)::BIGINT AS count
  FROM (SELECT unnest(string_split(line, ' ')) AS word FROM doc_lines)
  WHERE word <> '' GROUP BY word)
SELECT word, count, rank::INT AS rank
FROM (SELECT word, count, rank() OVER (ORDER BY count DESC) AS rank FROM c)
WHERE rank <= 100
"""


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: number of distinct files holding it and its total occurrences."""
    return T.document_frequency(table(spark, root, "doc_lines", ["path", "line"]))


DOCUMENT_FREQUENCY_SQL = """
SELECT word, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS occurrences
FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM doc_lines)
WHERE word <> ''
GROUP BY word
"""


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 0.5% standard error)."""
    return T.approx_distinct_words(table(spark, root, "doc_lines", ["line"]))


# -------------------------------------------------------------- token listings

def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token with the path and offset of its line and its 1-based position."""
    return T.tokenize(table(spark, root, "doc_lines", ["path", "offset", "line"]))


TOKENIZE_LINES_SQL = """
WITH t AS (SELECT path, "offset", list_filter(string_split(line, ' '), lambda x: x <> '') AS toks
           FROM doc_lines)
SELECT path, "offset", unnest(generate_series(1, len(toks)))::INT AS position,
       unnest(toks) AS token
FROM t WHERE len(toks) > 0
"""


def _number_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = table(spark, root, "doc_lines", ["path", "line"])
    return lines.where(F.col("path").contains("/nums/")).select("line")


def distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tokens of the number files in UTF-8 byte order, written one per line."""
    toks = T.distinct_tokens(_number_lines(spark, root))
    positioned = global_position(toks, ["token"], out="position") \
        .withColumn("position", F.col("position").cast("int"))
    out = work_dir(spark, "distinct_tokens")
    # Computed once for two outputs; a lost cached block is recomputed from
    # its lineage. The positioned rows are range-partitioned and sorted, so
    # text part files in partition order list the tokens in order.
    positioned.persist()
    positioned.select(F.col("token").alias("value")).write.mode("overwrite") \
        .option("lineSep", "\n").text(f"{out}/text")
    stored = stage(positioned, f"{out}/table")
    positioned.unpersist()
    return stored.select("token", "position")


DISTINCT_TOKENS_SQL = """
SELECT token, row_number() OVER (ORDER BY token)::INT AS position
FROM (SELECT DISTINCT unnest(string_split(line, ' ')) AS token
      FROM doc_lines WHERE contains(path, '/nums/'))
WHERE token <> ''
"""


def numeric_token_sort(spark: SparkSession, root: str) -> DataFrame:
    """Distinct integer tokens of the number files ordered by value, then text."""
    toks = T.distinct_tokens(_number_lines(spark, root))
    valued = toks.where(F.col("token").rlike(r"\A-?[0-9]+\z")) \
        .withColumn("value", F.col("token").try_cast("bigint")) \
        .where(F.col("value").isNotNull())
    positioned = global_position(valued, ["value", "token"], out="position")
    return positioned.select("token", "value", F.col("position").cast("int").alias("position"))


NUMERIC_TOKEN_SORT_SQL = """
WITH t AS (SELECT DISTINCT unnest(string_split(line, ' ')) AS token
           FROM doc_lines WHERE contains(path, '/nums/')),
v AS (SELECT token, TRY_CAST(token AS BIGINT) AS value FROM t
      WHERE regexp_full_match(token, '-?[0-9]+'))
SELECT token, value, row_number() OVER (ORDER BY value, token)::INT AS position
FROM v WHERE value IS NOT NULL
"""


def number_pair_records(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the number files holding exactly two integers, stored as typed
    ``(path, offset, first bigint, second bigint)`` Parquet records."""
    lines = table(spark, root, "doc_lines", ["path", "offset", "line"])
    nums = lines.where(F.col("path").contains("/nums/"))
    return text_to_parquet(nums, "first bigint, second bigint", work_dir(spark, "number_pair_records"),
                           keep=("path", "offset"))


NUMBER_PAIR_RECORDS_SQL = """
WITH t AS (SELECT path, "offset",
                  string_split_regex(regexp_replace(line, '[ \t]+$', ''), '[ \t]+') AS f
           FROM doc_lines WHERE contains(path, '/nums/'))
SELECT path, "offset", TRY_CAST(f[1] AS BIGINT) AS first, TRY_CAST(f[2] AS BIGINT) AS second
FROM t
WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def lines_with_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its path and file base name."""
    lines = table(spark, root, "doc_lines", ["path", "offset", "line"])
    return lines.select("path", base_name("path").alias("name"), "offset", "line")


LINES_WITH_FILE_NAME_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, "offset", line FROM doc_lines
"""


def two_field_records(spark: SparkSession, root: str) -> DataFrame:
    """Lines of exactly two blank-separated fields, stored as Parquet records."""
    lines = table(spark, root, "doc_lines", ["path", "offset", "line"])
    # Exactly one blank run before the last field (trailing blanks aside): a
    # linear test that rejects long lines at their third field, so only the
    # kept lines are split.
    two_fields = F.col("line").rlike("^[^ \t]*[ \t]+[^ \t]+[ \t]*$")
    f = split_fields(F.col("line"), "[ \t]+")
    kept = lines.where(two_fields).select("path", "offset", f.alias("f")).where(F.size("f") == 2) \
        .select("path", "offset", F.get("f", 0).alias("first"), F.get("f", 1).alias("second"))
    return stage(kept, work_dir(spark, "two_field_records"))


TWO_FIELD_RECORDS_SQL = """
WITH t AS (SELECT path, "offset",
                  string_split_regex(regexp_replace(line, '[ \t]+$', ''), '[ \t]+') AS f
           FROM doc_lines)
SELECT path, "offset", f[1] AS first, f[2] AS second FROM t WHERE len(f) = 2
"""


# ---------------------------------------------------------------- indexes

def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """``(word, path, n)``: occurrences of each word in each file."""
    return T.inverted_index(table(spark, root, "doc_lines", ["path", "line"]))


INVERTED_INDEX_SQL = """
SELECT word, path, count(*)::BIGINT AS n
FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM doc_lines)
WHERE word <> ''
GROUP BY word, path
"""


def inverted_index_packed(spark: SparkSession, root: str) -> DataFrame:
    """``(word, postings)`` with ``name--`` once per occurrence, written as text."""
    packed = T.inverted_index_packed(table(spark, root, "doc_lines", ["path", "line"]))
    out = work_dir(spark, "inverted_index_packed")
    text_sink(packed, out, ["word", "postings"])
    raw = read_text(spark, out)
    word, postings = split_last("value", "\t")
    return raw.select(word.alias("word"), postings.alias("postings"))


INVERTED_INDEX_PACKED_SQL = """
WITH t AS (SELECT regexp_extract(path, '[^/]*$') AS name,
                  unnest(string_split(line, ' ')) AS word FROM doc_lines),
c AS (SELECT word, name, count(*) AS n FROM t WHERE word <> '' GROUP BY word, name)
SELECT word, string_agg(repeat(name || '--', n::INT), '' ORDER BY name) AS postings
FROM c GROUP BY word
"""


def phone_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cell values tagged 0 when exactly 11 UTF-8 bytes long, written by bucket."""
    values = table(spark, root, "cells", ["value"]).distinct()
    tagged = values.select(
        "value", F.octet_length("value").cast("int").alias("bytes"),
        byte_length_bucket("value").alias("bucket"))
    stored = stage(tagged, work_dir(spark, "phone_length_buckets"), partition_by=["bucket"])
    return stored.select("value", "bytes", F.col("bucket").cast("int").alias("bucket"))


PHONE_LENGTH_BUCKETS_SQL = """
SELECT value, strlen(value)::INT AS bytes,
       (CASE WHEN strlen(value) = 11 THEN 0 ELSE 1 END)::INT AS bucket
FROM (SELECT DISTINCT value FROM cells)
"""


# ---------------------------------------------------------- small-file merge

def select_small_files(lines: DataFrame, name_contains: str = ".txt",
                       max_bytes: int = SMALL_FILE_LIMIT) -> DataFrame:
    """Lines of files whose base name contains ``name_contains`` (case-sensitive),
    does not start with ``_`` or ``.``, and whose size is below ``max_bytes``.

    The size and path tests run before the line text is touched, and the
    size test is pushed into the Parquet scan.
    """
    name = base_name("path")
    return lines.where(F.col("file_size") < F.lit(max_bytes)) \
        .where(F.col("path").contains(name_contains)) \
        .where(name.contains(name_contains) & ~name.startswith("_") & ~name.startswith("."))


def file_bodies(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``(name, path, body)``: the lines of each file in offset order, each followed by ``sep``."""
    per_file = lines.groupBy("path").agg(
        F.expr(f"listagg(concat(line, '{sep}'), '') WITHIN GROUP (ORDER BY offset)").alias("body"))
    return per_file.select(base_name("path").alias("name"), "path", "body")


def merge_bodies(files: DataFrame) -> DataFrame:
    """``(name, content)``: the files of each base name joined in ascending path order."""
    return files.groupBy("name").agg(F.expr("listagg(body, '') WITHIN GROUP (ORDER BY path)").alias("content"))


def merge_small_files(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``(name, content)``: lines of every file sharing a base name, each followed by ``sep``.

    Each file is assembled on its own first (bounded by the size limit),
    then the files of a name are joined.
    """
    return merge_bodies(file_bodies(lines, sep))


def run_small_file_merge(spark: SparkSession, lines: DataFrame, output: str, sep: str = ",") -> DataFrame:
    """Select small files, merge them per name, write ``name<TAB>content`` text.

    Returns the merged records read back from the written text.
    """
    merged = merge_small_files(select_small_files(lines), sep)
    text_sink(merged, output, ["name", "content"])
    raw = read_text(spark, output)
    name, content = split_first("value", "\t")
    return raw.select(name.alias("name"), content.alias("content"))


def small_file_merge(spark: SparkSession, root: str) -> DataFrame:
    """Small ``.txt`` files merged into one comma-terminated record per file name."""
    lines = table(spark, root, "doc_lines", ["path", "file_size", "offset", "line"])
    return run_small_file_merge(spark, lines, work_dir(spark, "small_file_merge"))


SMALL_FILE_MERGE_SQL = """
WITH s AS (SELECT path, "offset", line, regexp_extract(path, '[^/]*$') AS name
           FROM doc_lines WHERE file_size < 2097152)
SELECT name, string_agg(line || ',', '' ORDER BY path, "offset") AS content
FROM s
WHERE contains(name, '.txt') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
GROUP BY name
"""


def run_merge_then_count(spark: SparkSession, lines: DataFrame, output: str, sep: str = " ",
                         with_bucket: bool = True) -> DataFrame:
    """Two-stage chain: merge small files per name with ``sep`` after every line
    and store the merged copy; only after it is written, count the ``sep``
    separated words of the merged content (never the name), optionally into
    two initial-letter buckets. Merging with the splitting separator keeps
    words of different lines apart. The words are counted from the stored
    per-file pieces of the content, so no row is larger than one small file."""
    files = stage(file_bodies(select_small_files(lines), sep), f"{output}/files")
    text_sink(merge_bodies(files), f"{output}/merged", ["name", "content"])
    return run_word_count(spark, files.select(F.col("body").alias("line")), f"{output}/counts", sep=sep,
                          with_bucket=with_bucket)


def merge_then_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Small files merged per name, then their words counted by initial bucket."""
    lines = table(spark, root, "doc_lines", ["path", "file_size", "offset", "line"])
    return run_merge_then_count(spark, lines, work_dir(spark, "merge_then_word_count"))


def merge_then_comma_count(spark: SparkSession, root: str) -> DataFrame:
    """The comma chain: small files merged per name with commas, then the
    comma-separated pieces of the merged content counted."""
    lines = table(spark, root, "doc_lines", ["path", "file_size", "offset", "line"])
    return run_merge_then_count(spark, lines, work_dir(spark, "merge_then_comma_count"), sep=",",
                                with_bucket=False)


MERGE_THEN_COMMA_COUNT_SQL = """
WITH s AS (SELECT line, regexp_extract(path, '[^/]*$') AS name
           FROM doc_lines WHERE file_size < 2097152),
w AS (SELECT unnest(string_split(line, ',')) AS word FROM s
      WHERE contains(name, '.txt') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.'))
SELECT word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY word
"""

MERGE_THEN_WORD_COUNT_SQL = """
WITH s AS (SELECT line, regexp_extract(path, '[^/]*$') AS name
           FROM doc_lines WHERE file_size < 2097152),
w AS (SELECT unnest(string_split(line, ' ')) AS word FROM s
      WHERE contains(name, '.txt') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.'))
SELECT word, count(*)::BIGINT AS count,
       (CASE WHEN lower(substr(word, 1, 1)) >= 'm' THEN 0 ELSE 1 END)::INT AS bucket
FROM w WHERE word <> '' GROUP BY word
"""


# ---------------------------------------------------------- line counter

def line_count_accumulate(lines: DataFrame, counters: DataFrame, counter_id: int) -> DataFrame:
    """New counter rows: ``count + N`` for ``counter_id``, where N is the number of lines.

    N comes from one aggregate, so a retried task cannot add twice; a
    missing counter id changes nothing.
    """
    n = lines.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counters.select(
        "id",
        F.when(F.col("id") == F.lit(counter_id), F.col("count") + n).otherwise(F.col("count"))
        .cast("bigint").alias("count"))


def run_line_count_to_counter(spark: SparkSession, lines: DataFrame, counters_path: str,
                              counter_id: int, staging_path: str) -> DataFrame:
    """Add the line count to the stored counter table at ``counters_path``.

    The new values are staged at ``staging_path`` first, then the stored
    table is replaced from the staged copy (never from itself).
    """
    counters = spark.read.parquet(counters_path)
    staged = stage(line_count_accumulate(lines, counters, counter_id), staging_path)
    staged.write.mode("overwrite").parquet(counters_path)
    return spark.read.parquet(counters_path)


# ------------------------------------------------- keywords, phrases, associations

#: Scores whose relative difference is smaller count as equal.
SCORE_TOLERANCE = 1e-9


def file_keywords(index: DataFrame, n_files: int, k: int = 10) -> DataFrame:
    """The ``k`` words of each file with the highest ``n * ln(files / files with the word)``,
    ties included, from an inverted index ``(word, path, n)``.

    Words of a file that are equally frequent in it and in the corpus have equal
    scores. Ranks are worked out for these classes, of which a file has few, so a
    file with a huge vocabulary does not have to fit into one task.
    """
    spread = index.groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    scored = index.join(spread, "word")
    classes = scored.groupBy("path", "n", "f").agg(F.count(F.lit(1)).alias("_words"))
    score = F.col("n") * F.log(F.lit(float(n_files)) / F.col("f"))
    # Differences of logarithms are relative differences; a score of 0 comes after all others.
    low = -F.when(F.col("score") > 0, F.log("score")).otherwise(F.lit(-1000.0))
    better = F.expr("sum(_words) OVER (PARTITION BY path ORDER BY _low "
                    f"RANGE BETWEEN UNBOUNDED PRECEDING AND {SCORE_TOLERANCE}D PRECEDING)")
    ranked = classes.withColumn("score", score).withColumn("_low", low) \
        .withColumn("rank", (1 + F.coalesce(better, F.lit(0))).cast("int"))
    best = ranked.where(F.col("rank") <= k).select("path", "n", "f", "score", "rank")
    return scored.join(best, ["path", "n", "f"]).select("path", "word", "n", "score", "rank")


def corpus_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that characterise each file best: frequent in it, rare elsewhere."""
    lines = table(spark, root, "doc_lines", ["path", "line"])
    n_files = lines.agg(F.count_distinct("path")).first()[0]
    index = stage(T.inverted_index(lines), work_dir(spark, "corpus_keywords"))
    return file_keywords(index, n_files)


def find_phrases(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase, path, offset, position)`` of every occurrence of ``phrases(phrase)`` in a line.

    A phrase is one or more tokens joined by single spaces; ``position`` counts
    the line's tokens from 1. Each run of as many tokens as some phrase has is
    looked up, so the work grows with the text and not with the number of phrases.
    """
    wanted = phrases.select("phrase").where(F.col("phrase") != "").distinct()
    sizes = [r[0] for r in wanted.select(F.size(F.split("phrase", " ")).alias("n")).distinct().collect()]
    words = lines.select("path", "offset", tokens("line").alias("_words"))
    found = None
    for n in sorted(sizes):
        run = lambda at: F.concat_ws(" ", F.slice("_words", at, n))
        starts = F.sequence(F.lit(1), F.size("_words") - (n - 1))
        runs = words.where(F.size("_words") >= n).select("path", "offset", F.posexplode(F.transform(starts, run)))
        part = runs.select(F.col("col").alias("phrase"), "path", "offset", (F.col("pos") + 1).alias("position"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = lines.select(F.lit("").alias("phrase"), "path", "offset", F.lit(0).alias("position"))
    return found.join(wanted, "phrase").select("phrase", "path", "offset", "position")


def associated_words(lines: DataFrame, output: str, least: int = 5, per: int = 1000) -> DataFrame:
    """``(word_a, word_b, n, lift)``: pairs of words that share lines more often than chance.

    A pair must share at least ``least`` lines and one in ``per`` of all lines with a
    token. Neither word can then be rarer, so only such frequent words are paired.
    Their number is bounded by ``per`` times the mean number of words in a line, so
    their list, stored at ``output``, is small enough to be sent to every task.
    """
    sets = lines.select(F.array_distinct(tokens("line")).alias("words")).where(F.size("words") > 0) \
        .withColumn("at", F.monotonically_increasing_id())
    total = sets.agg(F.count(F.lit(1))).first()[0]
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    often = stage(counts.where((F.col("f") >= least) & (F.col("f") * per >= total))
                  .withColumn("id", F.row_number().over(Window.orderBy("word")) - 1), output)
    kept = sets.select("at", F.explode("words").alias("word")).join(F.broadcast(often), "word") \
        .groupBy("at").agg(F.collect_list("id").alias("ids"))
    pairs = T.pair_counts(kept, "at", "ids", total).where((F.col("n") >= least) & (F.col("n") * per >= total))
    side = lambda key: F.broadcast(often.select(F.col("id").alias(key), F.struct("word", "f").alias(f"_{key}")))
    named = pairs.join(side("a"), "a").join(side("b"), "b")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    by_chance = wide("_a.f") * wide("_b.f")
    return named.where(wide("n") * F.lit(total).cast("decimal(19,0)") > by_chance).select(
        F.least("_a.word", "_b.word").alias("word_a"), F.greatest("_a.word", "_b.word").alias("word_b"), "n",
        (F.col("n") * F.lit(float(total)) / (F.col("_a.f").cast("double") * F.col("_b.f"))).alias("lift"))


def word_associations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of words that share a line more often than chance would have it."""
    return associated_words(table(spark, root, "doc_lines", ["line"]), work_dir(spark, "word_associations"))


CORPUS_KEYWORDS_SQL = """
WITH w AS (SELECT path, word, count(*) AS n FROM (SELECT path, unnest(string_split(line, ' ')) AS word FROM doc_lines)
           WHERE word <> '' GROUP BY path, word),
s AS (SELECT path, word, n::BIGINT AS n,
             n * ln((SELECT count(DISTINCT path) FROM doc_lines) / count(*) OVER (PARTITION BY word)) AS score FROM w),
c AS (SELECT path, round(score, 6) AS level, count(*) AS words FROM s GROUP BY ALL),
r AS (SELECT path, level, 1 + coalesce(sum(words) OVER (PARTITION BY path ORDER BY level DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rank FROM c)
SELECT s.path, word, n, score, rank::INT AS rank FROM s JOIN r ON s.path = r.path AND round(score, 6) = level WHERE rank <= 10
"""

WORD_ASSOCIATIONS_SQL = """
WITH t AS (SELECT path, "offset" AS o, list_distinct(list_filter(string_split(line, ' '), lambda x: x <> '')) AS words
           FROM doc_lines),
l AS (SELECT count(*) AS total FROM t WHERE len(words) > 0),
e AS (SELECT path, o, unnest(words) AS word FROM t),
f AS (SELECT word, count(*) AS f FROM e GROUP BY word HAVING f >= 5 AND f * 1000 >= (SELECT total FROM l)),
k AS (SELECT path, o, word FROM e SEMI JOIN f USING (word)),
p AS (SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS n
      FROM k a JOIN k b ON a.path = b.path AND a.o = b.o AND encode(a.word) < encode(b.word) GROUP BY ALL)
SELECT word_a, word_b, n, n * total::DOUBLE / (fa.f::DOUBLE * fb.f) AS lift
FROM p JOIN f fa ON word_a = fa.word JOIN f fb ON word_b = fb.word, l
WHERE n >= 5 AND n * 1000 >= total AND n * total > fa.f * fb.f
"""
