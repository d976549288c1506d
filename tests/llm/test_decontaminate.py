"""Contamination marks compared with a plain search through every text."""

import hashlib
import re

from strata.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_words string"
ITEM = "One two three four five six seven eight nine ten eleven"
ROWS = [
    (1, f"Before. {ITEM.upper()}! After it", "x"), (2, None, None), (3, "", "x"), (4, "... !!", None),
    (5, "two three four five six seven eight nine ten", None), (6, "says GRÜN tea; grün  tea", None),
    (7, "one,two,three,four,five,six,seven,eight,nine,ten" * 2, None), (None, ITEM, None),
    (1, f"Before. {ITEM.upper()}! After it", "x"), (8, "plain words " * 3000 + ITEM, None), (9, "ten", None),
]
ITEMS = [(1, ITEM), (2, "grün tea"), (3, None), (4, ""), (2, "grün tea"), (None, "after it"), (10, ITEM + " twelve")]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text):
    own, hit, found = words(text), set(), set()
    for item, item_text in ITEMS:
        parts = words(item_text)
        size = min(10, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j: j + size] == parts[i: i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def measured(df):
    return sorted(((r.doc_id is None, r.doc_id or 0, r.n_words, sum(x.last - x.first + 1 for x in r.runs), r["items"])
                   for r in df.collect()))


def test_matches_a_plain_search_in_one_and_in_many_blocks(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = sorted((r[0] is None, r[0] or 0, *brute(r[1])) for r in ROWS)
    assert measured(decontaminate.find_contamination(spark, docs, items)) == expected
    assert measured(decontaminate.find_contamination(spark, docs, items, block_bytes=20)) == expected


def test_removes_documents_or_passages(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = decontaminate.remove_contaminated(spark, docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 7, 9]
    cut = {r.doc_id: r.text for r in decontaminate.remove_contaminated(spark, docs, items, passages_only=True).collect()}
    assert cut[1] == "Before. " and cut[6] == "says GRÜN tea; " and cut[9] == "ten" and cut[2] is None


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(spark, docs, items).count() == 0
    one = decontaminate.find_contamination(spark, spark.createDataFrame([(1, "a b", "")], DOCS), items).first()
    assert (one.n_words, one.runs, one["items"]) == (2, [], [])


def test_report_digests_the_items(spark, sf001):
    rows = {r.doc_id: r for r in decontaminate.contamination_report(spark, sf001).collect()}
    assert any(r.contaminated for r in rows.values())
    assert all((r.n_hit > 0) == r.contaminated for r in rows.values())
    assert {r.items_sha256 for r in rows.values() if not r.contaminated} == {hashlib.sha256(b"").hexdigest()}
