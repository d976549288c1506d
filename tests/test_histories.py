"""Jobs that look along the rows of a key, on small made-up inputs and against plain loops."""

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from strata.functions.records import log_instant
from strata.functions.text import split_fields
from strata.operators import cells as C
from strata.operators.sequences import along_keys
from strata.operators.text import pair_counts
from strata.plans import accounts, corpus, sales, weblog, webstat

UTC = dt.timezone.utc


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def shuffled_rows(df):
    """Rows written by the shuffles of a collected frame."""
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            total += plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


def test_neighbours_and_sums_cross_slots(spark):
    rng = random.Random(3)
    data = [(rng.choice("aab"), at, rng.choice([None, 1, 2])) for at in rng.sample(range(400), 200)]
    df = spark.createDataFrame(data, "k string, at int, v int").withColumn("slot", F.floor(F.col("at") / 7))
    got = along_keys(df, ["k"], "slot", ["at"], previous=["v"], following=["at"], running=["at"]).collect()
    assert len(got) == len(data)
    for r in got:
        own = sorted((at, v) for k, at, v in data if k == r.k)
        i = own.index((r.at, r.v))
        assert r.previous_v == (own[i - 1][1] if i else None)
        assert r.following_at == (own[i + 1][0] if i + 1 < len(own) else None)
        assert r.running_at == sum(at for at, _ in own[: i + 1])


def test_log_instants(spark):
    df = spark.createDataFrame([("01/March/2026:00:10:00", "+0800"), ("01/Mar/2026:00:10:00", "-0130"), ("31/Feb/2026:00:10:00", "+0000"),
                                ("01/Mar/2026", "+0000"), ("01/Mar/2026:00:10:60", "+0000")], "d string, z string")
    got = [r[0] for r in df.select(F.unix_seconds(log_instant("d", "z"))).collect()]
    at = lambda *a: int(dt.datetime(*a, tzinfo=UTC).timestamp())
    assert got == [at(2026, 2, 28, 16, 10), at(2026, 3, 1, 1, 40), None, None, None]


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    def at(day, h, m, s=0):
        return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)
    data = [("f", 1, "x", at(1, 23, 40), "/in"), ("f", 2, "x", at(2, 0, 10), "/a"), ("f", 3, "x", at(2, 0, 10), "/a"),
            ("g", 0, "x", at(2, 0, 40), "/out"), ("f", 4, "x", at(2, 1, 10, 1), "/new"), ("f", 5, "y", at(2, 0, 0), "/y")]
    got = weblog.sessions(spark.createDataFrame(data, "path string, offset long, ip string, at timestamp, url string"))
    text = got.select("ip", F.unix_seconds("started").alias("s"), F.unix_seconds("ended").alias("e"), "requests", "pages", "entry_url", "exit_url")
    sec = lambda t: int(t.timestamp())
    assert rows(text) == [("x", sec(at(1, 23, 40)), sec(at(2, 0, 40)), 4, 3, "/in", "/out"),
                          ("x", sec(at(2, 1, 10, 1)), sec(at(2, 1, 10, 1)), 1, 1, "/new", "/new"),
                          ("y", sec(at(2, 0, 0)), sec(at(2, 0, 0)), 1, 1, "/y", "/y")]


def test_the_usual_city_of_an_address(spark):
    pings = spark.createDataFrame([("b", "1"), ("a", "1"), ("B", "1"), ("b", "2"), ("a", "2"), ("b", "2"), (None, "3"), ("a", None)], "city string, ip string")
    assert rows(weblog.usual_city(pings)) == [("1", "B"), ("2", "b")]


ACCOUNT = "account_id long, info_account string, info_passwd string, updated_at timestamp"
CHANGE = "change_seq long, op string, account_id long, info_account string, info_passwd string, changed_at timestamp"
NOW = dt.datetime(2026, 3, 1, tzinfo=UTC)


def feed(spark, logins, seed=1, n=300, ids=6):
    """Made-up accounts and a feed with repeated and unordered changes, over several slots."""
    rng = random.Random(seed)
    start = [(i, rng.choice(logins), "p", NOW) for i in range(ids // 2)]
    changes = []
    for k in range(n):
        op = rng.choice(["upsert", "upsert", "delete"])
        login = rng.choice(logins) if op == "upsert" else None
        changes.append((k * 900_000, op, rng.choice([*range(ids), None]), login, None, NOW))
    changes += changes[:20]
    rng.shuffle(changes)
    return start, changes, spark.createDataFrame(start, ACCOUNT), spark.createDataFrame(changes, CHANGE)


def test_open_versions_are_the_final_accounts(spark, tmp_path):
    _, changes, target, df = feed(spark, ["a", "b", None])
    history = accounts.version_history(target, df).collect()
    left = accounts.run_apply_changes(target, df, str(tmp_path / "out"))
    assert sorted((r.account_id, str(r.info_account)) for r in history if r.to_seq is None) == sorted(
        (r.account_id, str(r.info_account)) for r in left.collect())
    for account in {r.account_id for r in history}:
        own = sorted(r.version_no for r in history if r.account_id == account)
        assert own == list(range(1, len(own) + 1))


def test_login_conflicts_match_a_replay(spark):
    start, changes, target, df = feed(spark, ["a", "A", "b", None], n=120)
    held, since, want = {a: login for a, login, _, _ in start}, {}, []

    def turn(seq):
        now = {(held[a], a, b) for a, b in combinations(sorted(held), 2) if held[a] is not None and held[a] == held[b]}
        for key in [k for k in since if k not in now]:
            want.append((*key, since.pop(key), seq))
        for key in now:
            since.setdefault(key, seq)

    turn(None)
    for seq, op, account, login, _, _ in sorted({c[0]: c for c in changes}.values()):
        if account is not None:
            held[account] = login if op == "upsert" else None
            turn(seq)
    want += [(*key, seq, None) for key, seq in since.items()]
    last = max(c[0] for c in changes)
    got = accounts.overlaps(accounts.login_periods(target, df), 0, last)
    assert rows(got) == sorted(want, key=repr) and want


def test_few_and_many_periods_of_a_login_give_the_same_conflicts(spark):
    _, changes, target, df = feed(spark, ["a", "b", "c", None], seed=4, n=90)
    periods = accounts.login_periods(target, df).cache()
    last = max(c[0] for c in changes)
    compared, mixed, in_blocks = (rows(accounts.overlaps(periods, 0, last, few)) for few in (1000, 20, 0))
    assert compared == mixed == in_blocks and compared


def test_periods_are_not_multiplied_to_find_overlaps(spark):
    """Each of 2000 made-up logins has 5 periods, of which neighbours overlap."""
    periods = spark.range(10_000).selectExpr(
        "concat('u', id % 2000) AS login", "id AS account_id", "id AS from_seq", "id + 3000 AS to_seq")
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as if the periods were too many to send them to every task
    try:
        joined = accounts.overlaps(periods, 0, 13_000)
        assert len(joined.collect()) == 4 * 2000
    finally:
        spark.conf.set(size, before)
    assert 0 < shuffled_rows(joined) <= 3 * 10_000


def test_field_changes_compare_with_the_export_before(spark):
    def line(inner, status, last):
        return "\t".join([inner, "7", "", "", "", "", "", "", "", "", status, "", "", last])
    lines = [("a", 0, "﻿" + line("1", "on", "")), ("a", 90, line(" 1 ", "ON", "")), ("b", 0, line("1", "ON", "x")),
             ("b", 50, line("1", "ON", "x")), ("b", 10, "1\tshort"), ("b", 99, line("2", "on", ""))]
    got = accounts.field_changes(spark.createDataFrame(lines, "path string, offset long, line string"))
    assert rows(got) == [(1, "a", 90, "account_status", "on", "ON"), (1, "b", 0, "has_auxiliary", "", "x")]


def test_keywords_share_ranks_and_common_words_score_nothing(spark):
    index = spark.createDataFrame([("all", "f", 9), ("all", "g", 1), ("all", "h", 1), ("x", "f", 1), ("y", "f", 1),
                                   ("z", "f", 3), ("z", "g", 3)], "word string, path string, n long")
    got = {(r.path, r.word): (round(r.score, 4), r.rank) for r in corpus.file_keywords(index, 4, k=2).collect()}
    # z: 3 * ln 2; x and y: ln 4
    assert got == {("f", "all"): (2.5891, 1), ("f", "z"): (2.0794, 2), ("g", "z"): (2.0794, 1), ("g", "all"): (0.2877, 2), ("h", "all"): (0.2877, 1)}
    everywhere = corpus.file_keywords(index.where("word = 'all'"), 3, k=1)
    assert {(r.path, r.score, r.rank) for r in everywhere.collect()} == {("f", 0.0, 1), ("g", 0.0, 1), ("h", 0.0, 1)}


def test_phrases_overlap_but_never_cross_lines_or_tokens(spark):
    lines = spark.createDataFrame([("p", 0, "a a  a a"), ("p", 9, "b a"), ("p", 12, "a a ba b"), ("p", 30, "")], "path string, offset long, line string")
    phrases = spark.createDataFrame([("a a a",), ("a a a",), ("b",), ("a b",), ("",)], "phrase string")
    assert rows(corpus.find_phrases(lines, phrases)) == [("a a a", "p", 0, 1), ("a a a", "p", 0, 2), ("b", "p", 12, 4), ("b", "p", 9, 1)]
    assert corpus.find_phrases(lines, phrases.limit(0)).count() == 0


def test_pairs_are_counted_across_shares_and_tiles(spark):
    rng = random.Random(5)
    sets = [rng.sample(range(40), rng.choice([0, 1, 3, 30])) for _ in range(50)]
    want = {}
    for s in sets:
        for pair in combinations(sorted(s), 2):
            want[pair] = want.get(pair, 0) + 1
    df = spark.createDataFrame(list(enumerate(sets)), "at long, ids array<int>")
    assert {(r.a, r.b): r.n for r in pair_counts(df, "at", "ids", 50, share=20, tile=9).collect()} == want


def test_write_audit_matches_a_loop(spark):
    rng = random.Random(9)
    hour = 1 << 22
    key = lambda: (rng.choice([b"r", b"s"]), "f", rng.choice("qp"))
    stored = {(*key(), rng.randrange(12) * hour // 2): "s" for _ in range(25)}
    puts = {(*key(), rng.randrange(12) * hour // 2): rng.choice(["", "new"]) for _ in range(25)}
    deletes = [(b"r", 2 * hour), (b"r", 5 * hour), (b"s", 7 * hour // 2)]
    cells = spark.createDataFrame([(*k, v) for k, v in stored.items()], "row_key binary, family string, qualifier string, version long, value string")
    log = [(r, "Put", f, q, v, t) for (r, f, q, t), v in puts.items()] + [(r, "DeleteRow", None, None, None, t) for r, t in deletes]
    log.append((b"r", "Put", "f", "q", None, 1))
    log = spark.createDataFrame(log * 2, "row_key binary, op string, family string, qualifier string, value string, version long")
    both, want = {**stored, **puts}, set()
    for (r, f, q, t), value in puts.items():
        before = max((k[3] for k in both if k[:3] == (r, f, q) and k[3] < t), default=None)
        if before is not None and any(d == r and before <= at < t for d, at in deletes):
            before = None
        want.add((r, f, q, t, value, before, None if before is None else both[r, f, q, before]))
    got = C.write_audit(cells, log).collect()
    assert len(got) == len(want) and {(bytes(r[0]), *r[1:]) for r in got} == want


def usage(spark, tmp_path, data):
    spark.createDataFrame(data, "host string, domain string, feature string, date timestamp, core long, db long") \
        .write.parquet(f"{tmp_path}/web_stat.parquet")
    return str(tmp_path)


def test_a_missing_day_does_not_lengthen_the_week(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 3, d, 5, tzinfo=UTC)
    root = usage(spark, tmp_path, [("h", "d", "f", day(1), 10, 1), ("h", "d", "f", day(2), 30, 1), ("h", "d", "f", day(5), None, 1),
                                   ("h", "d", "f", day(9), 40, 1), ("i", "d", "f", day(1), 0, 1), ("i", "d", "f", day(2), 5, 1)])
    got = {(r.host, r.day.day): (r.week_avg, r.ratio) for r in webstat.host_usage_trend(spark, root).collect()}
    assert got == {("h", 1): (None, None), ("h", 2): (10.0, 3.0), ("h", 5): (20.0, None), ("h", 9): (30.0, 40 / 30),
                   ("i", 1): (None, None), ("i", 2): (0.0, None)}


def test_every_level_of_subtotals_adds_up(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 3, d, tzinfo=UTC)
    root = usage(spark, tmp_path, [("h", "d", "f", day(1), 1, None), ("i", "d", "g", day(1), 2, None), ("h", "e", "f", day(2), 4, None)])
    got = webstat.usage_subtotals(spark, root).collect()
    levels = {}
    for r in got:
        levels.setdefault((r.domain is None, r.feature is None, r.day is None), []).append(r)
    assert len(levels) == 8
    assert all(sum(r.rows for r in level) == 3 and sum(r.core_total for r in level) == 7 for level in levels.values())
    assert all(r.db_total is None for r in got) and levels[True, True, True][0].hosts == 2


def test_daily_report_sets_bad_lines_aside(spark, tmp_path):
    lines = [("/m/a/day-01.csv", 0, "p,x,5"), ("/m/b/day-01.csv", 0, "p,y,7"), ("/m/a/day-01.csv", 6, "p,x,2"), ("/m/a/day-03.csv", 0, "p,x,-1,z"),
             ("/m/a/day-03.csv", 9, "p,x,1.5"), ("/m/a/xday-02.csv", 0, "p,x,9"), ("/m/a/day-2.csv", 0, "p,x,9")]
    out = str(tmp_path / "out")
    got = sales.run_market_daily_report(spark.createDataFrame(lines, "path string, offset long, line string"), out)
    assert rows(got.select("day", "province", "sales", "total", "best_city", "running_total")) == [(1, "p", 3, 14, "x", 14), (3, "p", 1, -1, "x", 13)]
    assert [r.line for r in spark.read.parquet(f"{out}/lines").where("status = 'quarantine'").collect()] == ["p,x,1.5"]


def test_a_tab_written_as_a_pattern_separates_fields(spark):
    df = spark.createDataFrame([("a\tbat\t",), ("t\t\tt",)], "line string")
    assert [r[0] for r in df.select(split_fields("line", "\\t")).collect()] == [["a", "bat"], ["t", "", "t"]]
