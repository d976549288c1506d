"""Jobs whose result is an estimate or random, checked against exact values
computed by DuckDB, or against the properties the result must have."""

import re

import pytest

from strata.plans import accounts, cells, corpus, sales, weblog
from tests.oracle import duck

REQ = weblog.PARSED_CTE


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_approx_distinct_words_within_2_percent(spark, root, con):
    est = corpus.approx_distinct_words(spark, root).collect()[0]["distinct_words"]
    exact = con.sql("SELECT count(DISTINCT w) FROM (SELECT unnest(string_split(line, ' ')) AS w "
                    "FROM doc_lines) WHERE w <> ''").fetchall()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_unique_ips_per_day_within_5_percent(spark, root, con):
    got = {r["day"]: r["unique_ips"] for r in weblog.approx_unique_ips_per_day(spark, root).collect()}
    exact = dict(con.sql(REQ + "SELECT day, count(DISTINCT ip) FROM req GROUP BY day").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_top_urls_reports_heavy_hitters(spark, root, con):
    got = {r["url"]: r["hits"] for r in weblog.approx_top_urls(spark, root).collect()}
    total = con.sql(REQ + "SELECT count(*) FROM req").fetchall()[0][0]
    exact = dict(con.sql(REQ + "SELECT url, count(*) FROM req GROUP BY url").fetchall())
    for url, n in exact.items():
        if n > 0.01 * total:
            assert url in got
    for url, hits in got.items():
        assert exact[url] >= 0.009 * total
        assert abs(hits - exact[url]) <= 0.001 * total


def _rank_ok(values, v, q, tol=0.01):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    n = len(values)
    # Some position of v in the sorted group has a rank fraction within tol of q.
    return below / n - tol <= q <= upto / n + tol


def test_approx_amount_quantiles_ranks(spark, root, con):
    got = sales.approx_amount_quantiles(spark, root).collect()
    groups = {}
    for prov, amount in con.sql(sales.SALES_CTE + "SELECT province, amount FROM sales "
                                "WHERE amount IS NOT NULL").fetchall():
        groups.setdefault(prov, []).append(amount)
    assert {r["province"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["province"]]
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_approx_response_size_quantiles_ranks(spark, root, con):
    got = weblog.approx_response_size_quantiles(spark, root).collect()
    rows = con.sql(r"""
        WITH d AS (SELECT DISTINCT path, "offset", line FROM access_log),
        m AS (SELECT regexp_extract(line, '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[([^\s\]]+) ([+-]\d{4})\] "([^\s"]+) ([^\s"]+)[^"]*" (\S+) (\S+)', ['ip','date','zone','method','url','status','bytes']) AS g
              FROM d WHERE regexp_matches(line, '^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[([^\s\]]+) ([+-]\d{4})\] "([^\s"]+) ([^\s"]+)[^"]*" (\S+) (\S+)'))
        SELECT CASE WHEN regexp_full_match(g.status, '[+-]?[0-9]+') THEN TRY_CAST(g.status AS INTEGER) END,
               TRY_CAST(g.bytes AS BIGINT)
        FROM m WHERE regexp_full_match(g.bytes, '[+-]?[0-9]+')""").fetchall()
    groups = {}
    for status, b in rows:
        if b is not None:
            groups.setdefault(status, []).append(b)
    assert {r["status"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["status"]]
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q)


UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_with_uuid_is_v4_unique_and_stable(spark, root, con):
    df = accounts.with_uuid(spark, root)
    first = sorted((r["account_id"], r["uuid"]) for r in df.collect())
    second = sorted((r["account_id"], r["uuid"]) for r in df.collect())
    assert first == second
    ids = [a for a, _ in first]
    assert sorted(ids) == sorted(x for (x,) in con.sql("SELECT account_id FROM accounts").fetchall())
    uuids = [u for _, u in first]
    assert len(set(uuids)) == len(uuids)
    assert all(UUID4.match(u) for u in uuids)


def test_sampled_split_points_rule(spark, root, con):
    got = sorted((r["split_no"], bytes(r["row_key"])) for r in cells.sampled_split_points(spark, root).collect())
    keys = sorted(bytes(k) for (k,) in con.sql("SELECT DISTINCT row_key FROM cells").fetchall())
    assert [n for n, _ in got] == list(range(1, 10))
    points = [k for _, k in got]
    assert points == sorted(points) and len(set(points)) == 9
    if len(keys) < 1000:
        stride = len(keys) // 10
        assert points == [keys[i * stride] for i in range(1, 10)]
    else:
        bounds = [b""] + points
        for i in range(10):
            lo = bounds[i]
            hi = points[i] if i < 9 else None
            share = sum(1 for k in keys if k >= lo and (hi is None or k < hi)) / len(keys)
            assert 0.08 <= share <= 0.12


def test_salted_bulk_layout_cells_and_ranges(spark, root, con):
    got = cells.salted_bulk_layout(spark, root).collect()
    expected = con.sql("""
        SELECT unhex(lower(hex(substr(md5(unhex(printf('%08x%08x', account_id & 4294967295,
                 (epoch_us(updated_at) // 1000) & 4294967295))), 1, 8))) || printf('%016x', account_id))
               AS row_key, q, epoch_us(updated_at) // 1000 AS version, v
        FROM accounts, (VALUES ('account'), ('passwd')) t(q),
             LATERAL (SELECT CASE WHEN q = 'account' THEN info_account ELSE info_passwd END AS v)
        WHERE v IS NOT NULL""").fetchall()
    assert sorted((bytes(r["row_key"]), r["qualifier"], r["version"], r["value"]) for r in got) == \
        sorted((bytes(k), q, v, val) for k, q, v, val in expected)
    keys = sorted({bytes(r["row_key"]) for r in got})
    stride = len(keys) // 10
    points = [keys[i * stride] for i in range(1, 10)]
    for r in got:
        assert r["family"] == "info"
        assert r["range_id"] == sum(1 for p in points if p <= bytes(r["row_key"]))
