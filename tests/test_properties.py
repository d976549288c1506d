"""Laws that must hold for any input: generated rows, checked with Hypothesis."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import ordering as O
from strata.operators import tables as K
from strata.operators import text as T

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

word = st.text(alphabet="ab ,.Xé中\t", min_size=0, max_size=12)


@SETTINGS
@given(lines=st.lists(word, min_size=0, max_size=30))
def test_word_counts_sum_to_token_count_and_ignore_partitioning(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    expected = Counter(t for x in lines for t in x.split(" ") if t != "")
    for parts in (1, 3):
        got = {r["word"]: r["count"] for r in T.word_count(df.repartition(parts)).collect()}
        assert got == dict(expected)


@SETTINGS
@given(values=st.lists(st.integers(-5, 5), min_size=1, max_size=40))
def test_global_position_is_a_stable_total_order(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    got = sorted((r["position"], r["v"]) for r in O.global_position(df, ["v", "i"], "position", 4).collect())
    assert [p for p, _ in got] == list(range(1, len(values) + 1))
    assert [v for _, v in got] == sorted(values)


@SETTINGS
@given(counts=st.lists(st.integers(1, 6), min_size=1, max_size=25), k=st.integers(1, 6))
def test_top_k_with_ties_matches_rank_definition(spark, counts, k):
    df = spark.createDataFrame([(f"w{i}", c) for i, c in enumerate(counts)], "word string, count int")
    got = {r["word"]: r["rank"] for r in O.top_k_with_ties(df, "count", k).collect()}
    expected = {}
    for i, c in enumerate(counts):
        rank = 1 + sum(1 for d in counts if d > c)
        if rank <= k:
            expected[f"w{i}"] = rank
    assert got == expected


def _rows(df):
    return sorted(map(tuple, df.collect()))


change = st.tuples(st.integers(0, 6), st.sampled_from(["upsert", "delete"]), st.text("xyz", max_size=2))


@SETTINGS
@given(start=st.lists(st.integers(0, 6), unique=True, max_size=5),
       feed=st.lists(change, max_size=15), cut=st.integers(0, 15))
def test_apply_changes_is_idempotent_and_batchable(spark, start, feed, cut):
    target = spark.createDataFrame([(k, "t") for k in start], "k int, a string")
    changes = [(seq, op, k, a) for seq, (k, op, a) in enumerate(feed)]
    schema = "seq int, op string, k int, a string"
    whole = spark.createDataFrame(changes, schema)
    once = K.apply_changes(target, whole, ["k"], "seq", "op")
    twice = K.apply_changes(once, whole, ["k"], "seq", "op")
    first = K.apply_changes(target, spark.createDataFrame(changes[:cut], schema), ["k"], "seq", "op")
    batched = K.apply_changes(first, spark.createDataFrame(changes[cut:], schema), ["k"], "seq", "op")
    assert _rows(once) == _rows(twice) == _rows(batched)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.text("ab", max_size=2)), max_size=20))
def test_upsert_is_idempotent_and_keeps_every_key(spark, rows):
    target = spark.createDataFrame([(k, "old") for k in range(0, 6, 2)], "k int, a string")
    src = spark.createDataFrame([(k, a, i) for i, (k, a) in enumerate(rows)], "k int, a string, seq int")
    once = K.upsert(target, src, ["k"], order_by="seq")
    again = K.upsert(once, src, ["k"], order_by="seq")
    keys = {r["k"] for r in once.collect()}
    assert keys == {0, 2, 4} | {k for k, _ in rows}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


@SETTINGS
@given(lines=st.lists(st.text(alphabet="ab ", max_size=8), max_size=20))
def test_inverted_index_sums_to_word_counts(spark, lines):
    df = spark.createDataFrame([(f"/f{i % 3}", x) for i, x in enumerate(lines)], "path string, line string")
    idx = T.inverted_index(df).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, idx.collect())) == sorted(map(tuple, T.word_count(df).collect()))


@SETTINGS
@given(facts=st.lists(st.sampled_from(["c1", "c2", "c3", "", "c_hot"]), max_size=25),
       dims=st.lists(st.tuples(st.sampled_from(["c1", "c2", "c_hot", " c1"]), st.text("rgb", min_size=1, max_size=3)),
                     max_size=10))
def test_lookup_joins_keep_every_fact_row_once(spark, facts, dims):
    from strata.operators import joins as J

    fact = spark.createDataFrame([(str(i), k) for i, k in enumerate(facts)], "student_id string, class_id string")
    dim = spark.createDataFrame([("p", i, k, n) for i, (k, n) in enumerate(dims)],
                                "path string, offset bigint, class_id string, class_name string")
    first = J.shuffle_lookup_join(fact, dim, "class_id", ["class_name"], ["path", "offset"])
    last = J.lookup_join(fact, dim, "class_id", ["class_name"], ["path", "offset"])
    for joined, pick in ((first, 0), (last, -1)):
        got = sorted((r["student_id"], r["class_name"]) for r in joined.collect())
        names = {}
        for k, n in dims:
            names.setdefault(k, []).append(n)
        expected = sorted((str(i), names[k][pick] if k in names else None) for i, k in enumerate(facts))
        assert got == expected


def _split_rule(line: str, sep: str) -> list[str]:
    """Split at every ``sep``, then drop trailing empty fields; a line made only
    of separators gives no fields, an empty line gives one empty field."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(lines=st.lists(st.text(alphabet="a,b ,é", max_size=10), min_size=1, max_size=30))
def test_split_fields_follows_the_split_rule(spark, lines):
    from strata.functions.text import split_fields

    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields("line", ",").alias("f")).collect()}
    assert [got[i] for i in range(len(lines))] == [_split_rule(x, ",") for x in lines]
