"""Operators on small inputs built here, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.keys import salted_row_key
from strata.functions.records import log_day, parse_access_log, parse_sales
from strata.functions.text import byte_length_bucket, initial_bucket, split_fields, tokens
from strata.operators import aggregates as A
from strata.operators import cells as C
from strata.operators import joins as J
from strata.operators import ordering as O
from strata.operators import tables as K
from strata.operators import text as T
from strata.plans.corpus import merge_small_files, select_small_files
from strata.plans.nested import nested_project


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def lines_df(spark, items):
    return spark.createDataFrame(items, "path string, file_size bigint, offset bigint, line string")


def test_word_count_and_buckets(spark):
    df = spark.createDataFrame([("hello henan",), ("hello world",), ("hello henan",),
                                ("hello zhengzhou",), ("",), ("  ",)], "line string")
    wc = T.word_count(df).withColumn("bucket", initial_bucket("word"))
    assert rows(wc, "word", "count", "bucket") == [
        ("hello", 4, 1), ("henan", 2, 1), ("world", 1, 0), ("zhengzhou", 1, 0)]


def test_initial_bucket_edges(spark):
    df = spark.createDataFrame([("Mango",), ("apple",), ("9lives",), ("éclair",), ("中文",), ("",)],
                               "w string")
    got = dict(rows(df.select("w", initial_bucket("w").alias("b")), "w", "b"))
    assert got == {"Mango": 0, "apple": 1, "9lives": 1, "éclair": 0, "中文": 0, "": 1}


def test_tokens_keep_empty_follows_split_rule(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",)], "line string")
    got = [r[0] for r in df.select(tokens("line", ",", keep_empty=True)).collect()]
    assert got == [["a", "", "b"], [""], []]


def test_split_fields_blank_runs(spark):
    df = spark.createDataFrame([("1 ann",), ("2  bo ",), ("3",), ("4 a b",), (" 5 cy",)], "line string")
    got = [r[0] for r in df.select(split_fields("line", "[ \t]+")).collect()]
    assert got == [["1", "ann"], ["2", "bo"], ["3"], ["4", "a", "b"], ["", "5", "cy"]]


def test_distinct_tokens_are_text(spark):
    df = spark.createDataFrame([("10 2 2",), ("1 10",), ("01 -3",)], "line string")
    pos = O.global_position(T.distinct_tokens(df), ["token"], out="position", partitions=3)
    assert rows(pos, "position", "token") == [(1, "-3"), (2, "01"), (3, "1"), (4, "10"), (5, "2")]


def test_inverted_index_packed_example(spark):
    df = lines_df(spark, [("/x/a.txt", 1, 0, "hello henan"), ("/x/a.txt", 1, 12, "hello world"),
                          ("/y/b.txt", 1, 0, "hello henan"), ("/y/b.txt", 1, 12, "hello zhengzhou"),
                          ("/z/a.txt", 1, 0, "world")])
    got = dict(rows(T.inverted_index_packed(df), "word", "postings"))
    assert got["hello"] == "a.txt--a.txt--b.txt--b.txt--"
    assert got["world"] == "a.txt--a.txt--"


def test_small_file_selection_and_merge(spark):
    limit = 100
    df = lines_df(spark, [
        ("/c/inbox/a.txt", 30, 0, "hello henan"), ("/c/inbox/a.txt", 30, 12, "hello world"),
        ("/c/inbox/sub/a.txt", 10, 0, "x"),
        ("/c/inbox/b.txt.bak", 10, 0, "bak"), ("/c/inbox/b.TXT", 10, 0, "upper"),
        ("/c/inbox/d.log", 10, 0, "log"), ("/c/inbox/_e.txt", 10, 0, "hidden"),
        ("/c/inbox/big.txt", 100, 0, "too big"), ("/c/inbox/f.txt", 10, 0, ""),
    ])
    merged = dict(rows(merge_small_files(select_small_files(df, max_bytes=limit)), "name", "content"))
    assert merged == {"a.txt": "hello henan,hello world,x,", "b.txt.bak": "bak,", "f.txt": ","}


def test_sales_parse_rules(spark):
    df = spark.createDataFrame(
        [("henan,zhengzhou,1000",), ("henan,kaifeng",), ("henan,kaifeng,x",), ("hubei,wuhan, 007 ,extra",),
         ("a,b,2147483648",), ("a,b,-2147483648",), ("a,b,5,,,",), ("a,b,,5",), ("",), ("a,b,+3",), ("a,b,1.5",)],
        "line string").withColumn("path", F.lit("p")).withColumn("offset", F.lit(0))
    got = [(r["province"], r["city"], r["amount"]) for r in
           parse_sales(df).where(F.col("reason").isNull()).collect()]
    assert got == [("henan", "zhengzhou", 1000), ("hubei", "wuhan", 7), ("a", "b", -2147483648),
                   ("a", "b", 5), ("a", "b", 3)]


def sales_df(spark, extra=False):
    data = [("henan", "zhengzhou", 1000), ("henan", "xinxiang", 2000), ("hebei", "shijiazhuang", 500),
            ("hebei", "handan", 1200)]
    if extra:
        data += [("hubei", "wuhan", 2000), ("hubei", "wuhan", 2000), ("shanxi", "datong", -3),
                 ("shanxi", "taiyuan", -4)]
    return spark.createDataFrame(data, "province string, city string, amount int") \
        .withColumn("line", F.concat_ws(",", "province", "city", F.col("amount").cast("string")))


def test_sales_aggregates(spark):
    base, more = sales_df(spark), sales_df(spark, extra=True)
    assert rows(A.group_int_avg(more, ["province"], "amount"), "province", "avg_amount") == [
        ("hebei", 850), ("henan", 1500), ("hubei", 2000), ("shanxi", -3)]
    assert rows(A.global_max(base, "amount"), "label", "max_amount") == [("Max:", 2000)]
    assert rows(A.group_max(more, ["province"], "amount"), "province", "max_amount") == [
        ("hebei", 1200), ("henan", 2000), ("hubei", 2000), ("shanxi", -3)]
    assert rows(A.argmax_ties(base, "city", "amount", "line"), "cities", "max_amount") == [("xinxiang", 2000)]
    assert rows(A.argmax_ties(more, "city", "amount", "line"), "cities", "max_amount") == [
        ("xinxiang,wuhan", 2000)]
    per = A.group_max(more, ["province"], "amount")
    assert rows(O.running_max(per, "province", "max_amount", partitions=3), "province", "running_max") == [
        ("hebei", 1200), ("henan", 2000), ("hubei", 2000), ("shanxi", 2000)]


def test_aggregates_on_empty_input(spark):
    empty = spark.createDataFrame([], "province string, city string, amount int, line string")
    assert A.global_max(empty, "amount").count() == 0
    assert A.argmax_ties(empty, "city", "amount", "line").count() == 0


def test_sum_does_not_wrap(spark):
    df = spark.createDataFrame([("p", "c", 2147483647), ("p", "c", 2147483647)],
                               "province string, city string, amount int")
    assert rows(A.group_count_sum(df, ["province", "city"], "amount"), "sales", "total") == [(2, 4294967294)]


def test_lookup_joins_first_and_last(spark):
    classes = spark.createDataFrame([("p", 0, "c1", "red"), ("p", 1, "c1", "blue"), ("p", 2, "c2", "green")],
                                    "path string, offset bigint, class_id string, class_name string")
    students = spark.createDataFrame([("1", "ann", "c1"), ("2", "bo", "c1"), ("3", "cy", "c9")],
                                     "student_id string, name string, class_id string")
    first = J.shuffle_lookup_join(students, classes, "class_id", ["class_name"], ["path", "offset"])
    last = J.lookup_join(students, classes, "class_id", ["class_name"], ["path", "offset"])
    assert rows(first, "student_id", "class_name") == [("1", "red"), ("2", "red"), ("3", None)]
    assert rows(last, "student_id", "class_name") == [("1", "blue"), ("2", "blue"), ("3", None)]


def test_score_order(spark):
    data = [(80, 90, 70), (90, 70, 80), (70, 100, 100), (80, 90, 70), (90, 80, 70)]
    df = spark.createDataFrame(data, "chinese int, math int, english int") \
        .withColumn("total", F.col("chinese") + F.col("math") + F.col("english"))
    ranked = O.global_position(df, [F.col("total").desc(), F.col("chinese").desc(), F.col("math").desc()],
                               out="pos", partitions=2)
    assert rows(ranked, "pos", "chinese", "math", "english", "total") == [
        (1, 70, 100, 100, 270), (2, 90, 80, 70, 240), (3, 90, 70, 80, 240), (4, 80, 90, 70, 240),
        (5, 80, 90, 70, 240)]


def test_access_log_lines(spark):
    # Made-up log lines for the test.
    data = ['10.0.0.7 - - [13/March/2020:23:10:05 +0800] "GET /a/1/b.html HTTP/1.1" 200 512',
            '10.0.0.8 - - [13/Mar/2020:23:10:05 +0800] "POST /x,y HTTP/1.1" 404 0 "-" "ua 1/2"',
            '10.0.0.9 - - [13/March/2020:23:10:05 +0800] "GET /" - -',
            '10.0.0.9 - - [13/March/2020:23:10:05 +0800] "-" 408 -',
            'junk', '']
    df = spark.createDataFrame([(x,) for x in data], "line string")
    got = parse_access_log(df).withColumn("day", log_day("date")).collect()
    assert [(r["ip"], r["date"], r["method"], r["url"], r["status"]) for r in got] == [
        ("10.0.0.7", "13/March/2020:23:10:05", "GET", "/a/1/b.html", 200),
        ("10.0.0.8", "13/Mar/2020:23:10:05", "POST", "/x,y", 404),
        ("10.0.0.9", "13/March/2020:23:10:05", "GET", "/", None)]
    assert {r["day"] for r in got} == {dt.date(2020, 3, 13)}


def test_byte_length_bucket(spark):
    df = spark.createDataFrame([("10000000000",), ("12345",), ("éééééa",), ("",)], "v string")
    assert dict(rows(df.select("v", byte_length_bucket("v").alias("b")), "v", "b")) == {
        "10000000000": 0, "12345": 1, "éééééa": 0, "": 1}


def test_salted_key_example(spark):
    df = spark.createDataFrame([(1, 1704067200000)], "id long, t long")
    assert df.select(F.lower(F.hex(salted_row_key("id", "t")))).collect()[0][0] == \
        "38643837366533620000000000000001"


def test_split_points_rule(spark):
    keys = spark.createDataFrame([(bytes([k]),) for k in range(10)], "row_key binary")
    got = rows(O.split_points(keys, "row_key", 3), "split_no", "row_key")
    assert [(n, bytes(k)) for n, k in got] == [(1, bytes([3])), (2, bytes([6]))]


def test_range_id_upper_range_on_equal(spark):
    df = spark.createDataFrame([(b"a",), (b"f",), (b"libai",), (b"o",)], "row_key binary")
    splits = [bytearray(b"f"), bytearray(b"l"), bytearray(b"o")]
    got = rows(df.select("row_key", O.range_id("row_key", splits).alias("r")), "row_key", "r")
    assert [(bytes(k), r) for k, r in got] == [(b"a", 0), (b"f", 1), (b"libai", 2), (b"o", 3)]


def cells_df(spark):
    data = [(b"luban", "nature", "height", 1, "250"), (b"libai", "nature", "height", 1, "1250"),
            (b"luban", "nature", "height", 2, "251"), (b"luban", "nature", "height", 3, "252"),
            (b"luban", "nature", "height", 4, "253"), (b"lisi", "social", "city", 1, "x"),
            (b"luban", "nature", "height", 4, "253")]
    return spark.createDataFrame(data, "row_key binary, family string, qualifier string, version bigint, value string")


def test_cells_examples(spark):
    cells = cells_df(spark)
    kept = C.retain_versions(cells)
    assert sorted(r["version"] for r in kept.where(F.col("row_key") == F.lit(bytearray(b"luban"))).collect()) == [2, 3, 4]
    keys = spark.createDataFrame([(b"luban",), (b"nobody",)], "row_key binary")
    assert sorted((bytes(k), v) for k, v in rows(C.get_column(cells, keys, "nature", "height"), "row_key", "value")) == [
        (b"luban", "253"), (b"nobody", None)]
    fm = {bytes(r["row_key"]): r["nature"] for r in C.family_map(cells, "nature").collect()}
    assert fm[b"luban"] == {"height": "253"}
    scan = C.range_scan_column(cells, b"libai", b"luban", "nature", "height")
    assert sorted((bytes(k), v) for k, v in rows(scan, "row_key", "value")) == [(b"libai", "1250"), (b"lisi", None)]
    left = C.distinct_cells(C.delete_rows(cells, spark.createDataFrame([(b"luban",)], "row_key binary")))
    assert left.count() == 2


def test_chunks_of_two(spark):
    data = [(b"r", "f", q, 1, q) for q in "abcde"]
    cells = spark.createDataFrame(data, "row_key binary, family string, qualifier string, version bigint, value string")
    assert [r["chunk"] for r in C.chunked_scan(cells, None, None, 2).orderBy("qualifier").collect()] == [0, 0, 1, 1, 2]


def test_cells_from_rows_bulk(spark):
    df = spark.range(10000).select(F.col("id").cast("int").alias("k"), (F.col("id") % 90).alias("height"),
                                   (F.col("id") % 70).alias("age"), (F.col("id") * 3).alias("money"))
    cells = C.cells_from_rows(df, F.col("k"), "info", {"height": "height", "age": "age", "money": "money"},
                              F.lit(1))
    assert cells.count() == 30000


def test_compaction_deletes_and_puts(spark):
    cells = cells_df(spark)
    muts = spark.createDataFrame(
        [(b"luban", "Put", "nature", "height", "999", 5), (b"luban", "Put", "nature", "height", "a", 1),
         (b"luban", "Put", "nature", "height", "b", 1), (b"libai", "DeleteRow", None, None, None, 1),
         (b"libai", "Put", "nature", "height", "late", 1)],
        "row_key binary, op string, family string, qualifier string, value string, version bigint")
    put = {(bytes(r[0]), r[3]): r[4] for r in C.cells_put(cells, muts).collect()}
    assert put[(b"luban", 1)] == "b" and put[(b"libai", 1)] == "late"
    out = sorted((bytes(r["row_key"]), r["version"], r["value"]) for r in C.compact(cells, muts).collect())
    assert out == [(b"lisi", 1, "x"), (b"luban", 3, "252"), (b"luban", 4, "253"), (b"luban", 5, "999")]


def keyed(spark, data):
    return spark.createDataFrame(data, "k int, a string, b string")


def test_keyed_table_examples(spark):
    target = keyed(spark, [(1, "x", "p"), (2, None, "q")])
    up = K.upsert(target, keyed(spark, [(1, "y", "r"), (3, "z", "s")]), ["k"])
    assert rows(up, "k", "a", "b") == [(1, "y", "r"), (2, None, "q"), (3, "z", "s")]
    cols = K.upsert_columns(target, spark.createDataFrame([(1, None), (3, "z")], "k int, a string"), ["k"], ["a"])
    assert rows(cols, "k", "a", "b") == [(1, None, "p"), (2, None, "q"), (3, "z", None)]
    assert rows(K.delete_where(target, F.col("a") == "x"), "k", "a", "b") == [(2, None, "q")]
    changes = spark.createDataFrame(
        [(1, "delete", 1, None, None), (2, "upsert", 1, "y", "r"), (3, "upsert", 2, "z", "s"), (4, "delete", 2, None, None)],
        "seq int, op string, k int, a string, b string")
    assert rows(K.apply_changes(target, changes, ["k"], "seq", "op"), "k", "a", "b") == [(1, "y", "r")]


def test_upsert_rejects_null_and_duplicate_keys(spark):
    import pytest

    target = keyed(spark, [(1, "x", "p")])
    with pytest.raises(Exception) as null_err:
        K.upsert(target, keyed(spark, [(None, "y", "r")]), ["k"]).collect()
    assert "null key" in str(null_err.value)
    with pytest.raises(Exception) as dup_err:
        K.upsert(target, keyed(spark, [(1, "y", "r"), (1, "z", "s")]), ["k"]).collect()
    assert "duplicate source key" in str(dup_err.value)


def test_nested_first_element_of_empty_and_null(spark):
    df = spark.createDataFrame(
        [("a", "1.1.1.1", [(1, bytearray(b"0_a")), (2, bytearray(b"1_a"))]), ("b", "2.2.2.2", []),
         ("c", None, None), ("d", "3.3.3.3", [(None, bytearray(b"x"))])],
        "city string, ip string, time array<struct<ttl:int,ttl2:binary>>")
    got = rows(nested_project(df, ["city", "ip"], "time"), "city", "ttl", "ttl2")
    assert got == [("a", 1, "0_a"), ("b", None, None), ("c", None, None), ("d", None, "x")]


def test_parse_delimited_modes(spark):
    import pytest

    from strata.functions.records import parse_delimited

    df = spark.createDataFrame([("1,ann",), ("02 ,bo,extra",), ("x,cy",), ("4",)], "line string")
    kept = parse_delimited(df, ",", "id int, name string", on_error="keep").collect()
    assert [(r["id"], r["name"], r["reason"]) for r in kept] == [
        (1, "ann", None), (2, "bo", None), (None, "cy", "bad value for id"), (4, None, "missing field name")]
    dropped = parse_delimited(df, ",", "id int, name string", on_error="drop").collect()
    assert [(r["id"], r["name"]) for r in dropped] == [(1, "ann"), (2, "bo")]
    with pytest.raises(Exception) as err:
        parse_delimited(df, ",", "id int, name string").collect()
    assert "unparsable line" in str(err.value)


def test_text_to_parquet_two_fields(spark):
    from strata.session import new_work_dir
    from strata.sources.sinks import text_to_parquet

    df = spark.createDataFrame([("1 ann",), ("2  bo ",), ("3",), ("4 a b",), (" 5 cy",), ("x y",)], "line string")
    got = text_to_parquet(df, "id int, name string", new_work_dir(spark, "test-t2p"))
    assert rows(got, "id", "name") == [(1, "ann"), (2, "bo")]


def test_route_by_file_uses_base_name(spark):
    from strata.functions.records import route_by_file

    df = spark.createDataFrame([("/classroom_exports/s1.csv", "a"), ("/classes/class_1.csv", "b")],
                               "path string, line string")
    hit, other = route_by_file(df, "class")
    assert [r["line"] for r in hit.collect()] == ["b"] and [r["line"] for r in other.collect()] == ["a"]


def test_sort_by_key_text_and_numeric(spark):
    df = spark.createDataFrame([("10",), ("2",), ("1",)], "k string")
    assert [r["k"] for r in O.sort_by_key(df, "k").collect()] == ["1", "10", "2"]
    assert [r["k"] for r in O.sort_by_key(df, "k", numeric=True).collect()] == ["1", "2", "10"]
    assert [r["k"] for r in O.sort_by_key(df, "k", ascending=False, numeric=True).collect()] == ["10", "2", "1"]


def test_sql_query_over_a_view(spark):
    spark.createDataFrame([(1, 35), (2, 36)], "id int, core int").createOrReplaceTempView("usage_view")
    got = K.sql_query(spark, "SELECT id FROM usage_view WHERE core = :c", {"c": 35}).collect()
    assert [r["id"] for r in got] == [1]


def test_ordered_text_outputs_are_in_order(spark, sf001):
    import glob

    from strata.plans import corpus, sales

    ranked = sales.score_ranking(spark, sf001)
    out = ranked.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    lines = [x for f in sorted(glob.glob(f"{out}/part-*")) for x in open(f, encoding="utf-8").read().splitlines()]
    assert [int(x.split(",")[0]) for x in lines] == list(range(1, len(lines) + 1))
    toks = corpus.distinct_tokens(spark, sf001)
    root = toks.inputFiles()[0].replace("file:", "").rsplit("/table/", 1)[0]
    written = [x for f in sorted(glob.glob(f"{root}/text/part-*"))
               for x in open(f, encoding="utf-8").read().splitlines()]
    assert written == sorted(written, key=lambda t: t.encode("utf-8"))
    assert len(written) == toks.count()


def test_sampled_split_points_above_the_limit(spark, tmp_path):
    from strata.plans import cells as P

    keys = spark.range(5000).select(F.format_string("k%06d", "id").cast("binary").alias("row_key"))
    data = keys.select("row_key", F.lit("info").alias("family"), F.lit("name").alias("qualifier"),
                       F.lit(1).cast("bigint").alias("version"), F.lit("v").alias("value"))
    data.unionByName(data).write.parquet(str(tmp_path / "cells.parquet"))
    got = [bytes(r["row_key"]) for r in P.sampled_split_points(spark, str(tmp_path), sample_limit=2000)
           .orderBy("split_no").collect()]
    assert len(got) == 9 and got == sorted(got)
    all_keys = sorted(bytes(r[0]) for r in keys.collect())
    bounds = [b""] + got + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        share = sum(1 for k in all_keys if k >= lo and (hi is None or k < hi)) / len(all_keys)
        assert 0.08 <= share <= 0.12


def test_global_position_when_range_bounds_are_sampled(spark):
    # Enough rows per input partition that range boundaries come from a sample.
    df = spark.range(60000).coalesce(1).select(
        (F.xxhash64("id") % 5000).alias("v"), F.col("id").alias("i"))
    pos = O.global_position(df, [F.col("v").desc(), "i"], "position", partitions=8)
    got = sorted((r["position"], -r["v"], r["i"]) for r in pos.collect())
    assert [p for p, _, _ in got] == list(range(1, 60001))
    assert [(v, i) for _, v, i in got] == sorted((v, i) for _, v, i in got)
    per = spark.range(40000).coalesce(1).select(F.format_string("p%05d", "id").alias("k"),
                                                (F.xxhash64("id") % 1000).alias("m"))
    run = {r["k"]: r["running_max"] for r in O.running_max(per, "k", "m", partitions=8).collect()}
    best, expected = None, {}
    for r in sorted(per.collect(), key=lambda r: r["k"]):
        best = r["m"] if best is None else max(best, r["m"])
        expected[r["k"]] = best
    assert run == expected


def test_log_day_month_spellings_and_bad_dates(spark):
    import calendar

    from strata.functions.records import log_day

    cases = []
    for m in range(1, 13):
        full, short = calendar.month_name[m], calendar.month_abbr[m]
        cases += [(f"05/{full}/2026:01:02:03", dt.date(2026, m, 5)),
                  (f"05/{short}/2026:01:02:03", dt.date(2026, m, 5)),
                  (f"05/{full.upper()}/2026:01:02:03", dt.date(2026, m, 5))]
    cases += [("30/Feb/2026:00:00:00", None), ("05/Marchy/2026:00:00:00", None), ("garbage", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "d string")
    got = [r[0] for r in df.select(log_day("d")).collect()]
    assert got == [d for _, d in cases]


def test_strict_int_boundaries(spark):
    from strata.functions.text import strict_int

    cases = [("2147483647", 2147483647, 2147483647), ("-2147483648", -2147483648, -2147483648),
             ("2147483648", None, 2147483648), ("+007", 7, 7), ("-0", 0, 0), ("", None, None),
             (" 5", None, None), ("5 ", None, None), ("1.5", None, None), ("1e3", None, None),
             ("٣", None, None), ("9223372036854775807", None, 9223372036854775807),
             ("9223372036854775808", None, None), (None, None, None)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = [(r[0], r[1]) for r in df.select(strict_int("t", 32), strict_int("t", 64)).collect()]
    assert got == [(a, b) for _, a, b in cases]


def test_account_tsv_parsing_odd_rows(spark):
    from strata.functions.records import parse_account_tsv

    # Made-up export lines for the test.
    rest = ["A1", "K1", "名前", "1", "0", "2025-01-01 00:00:00", "2025/01/02", "M1", "1", "normal", "101", "W01"]
    good = "\t".join(["7"] + rest + ["Y"])
    lines = [
        "\ufeff" + good,                     # byte-order mark before the first field
        "\t".join([" 8 "] + rest + [""]),         # padded id, empty last field
        "\t".join(["9"] + rest),                  # 13 fields
        "\t".join(["x9"] + rest + ["N"]),         # non-numeric id
        "\t".join(["-9"] + rest + ["N"]),         # signed id
        "\t".join(["99999999999999999999"] + rest + ["N"]),  # beyond 64 bits
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "offset bigint, line string") \
        .withColumn("path", F.lit("/exports/a.tsv"))
    got = parse_account_tsv(df).orderBy("offset").collect()
    assert [r["inner_account_id"] for r in got[:2]] == [7, 8]
    assert got[0]["has_auxiliary"] == "Y" and got[1]["has_auxiliary"] == ""
    assert got[0]["custom_cname"] == "名前"
    assert [r["reason"] is None for r in got] == [True, True, False, False, False, False]
