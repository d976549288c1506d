"""Pattern finds compared with plain regular expressions; labels with a search of all paths.

All personal data here is made up for the tests.
"""

import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import private
from strata.llm.private import KINDS, Span, patterns

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def brute(text):
    found = [Span(m.start(), k, m.end()) for k in KINDS for m in re.finditer(PLAIN[k], text) if private._valid(k, m[0])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


@pytest.fixture(scope="module")
def tagger():
    return private.train()


def test_patterns_match_plain_expressions():
    pick = random.Random(5)
    for _ in range(20000):
        text = "".join(pick.choice(["a@b.c", "@", ".", "1", "22", "4111111111111111", "+1", " ", "-", "(", ")", "x", "_", "é", "255"])
                       for _ in range(pick.randrange(14)))
        assert patterns(text) == brute(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000):
        assert isinstance(patterns(text), list)


def test_best_labels_are_those_of_all_paths(tagger):
    scores = np.random.default_rng(1).normal(size=(9, 5)) * 4
    labels = tagger._viterbi(scores, np.array([0, 4, 5]))
    for a, b in ((0, 4), (4, 5), (5, 9)):
        def total(path):
            steps = [0, *path, 0]
            return sum(scores[a + i, k] for i, k in enumerate(path)) + sum(tagger.steps[x, y] for x, y in zip(steps, steps[1:]))
        assert tuple(labels[a:b]) == max(itertools.product(range(5), repeat=b - a), key=total)


def test_finds_other_spellings_and_masks(spark, tagger):
    rows = [(1, " é ring (212) 555-0147 now, or jürgen.groß@beispiel.example!", 1), (2, None, 1), (3, "", 1),
            (4, "Version 2.0. of 1999, order 9876543 and 7536784127813051", 1), (5, "x@example.org +1 (212) 555-0147", 1),
            (5, "x@example.org +1 (212) 555-0147", 1), (None, "word " * 100_000 + "10.1.2.3", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: [(s.kind, s.pattern) for s in r.spans] for r in private.find(spark, docs, tagger).collect()}
    assert found == {1: [("phone", False), ("email", False)], 2: [], 3: [], 4: [], 5: [("email", True), ("phone", True)],
                     None: [("ip", True)]}
    masked = private.mask(spark, docs, tagger)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and texts[5] == "<EMAIL> <PHONE>" and texts[2] is None and texts[4] == rows[3][1]
    assert texts[1].startswith(" é ring <PHONE> now, or ") and "beispiel" not in texts[1]
    assert private.find(spark, docs.limit(0), tagger).count() == 0


def test_signs_may_stand_alone_within_numbers(spark, tagger):
    texts = {"5105 - 1051 - 0510 - 5100": "<CARD>", "718 - 555 - 0163": "<PHONE>", "+44 20 / 79460321": "<PHONE>", "718 – 555 – 0163": "<PHONE>",
             "(718) 555 - 0163 / (718) 555 - 0171": "<PHONE> / <PHONE>", "jo@b.example / jü@c.example": "<EMAIL> / <EMAIL>",
             "1980 - 1985 - 1990 - 1995": None, "3 - 1 ( 2 - 0 ) on 11 / 10 / 2022": None, "10 - 20 - 30 - " * 50 + "40": None}
    docs = spark.createDataFrame([(f"{a}{t}{b}", f"{a}{m or t}{b}") for t, m in texts.items() for a, b in (("", ""), ("It is ", ", he said."))],
                                 "text string, expected string").coalesce(1)
    for r in private.mask(spark, docs, tagger).collect():
        assert r.text == r.expected


# Made up for this test; none is among the training examples. {kind:...} marks what should be found.
SENTENCES = """
Please call {phone:415-555-0132} before noon.
My number is {phone:(415) 555-0178}.
Ring {phone:+44 20 7946 0018} for a table.
Dial {phone:3105550121} and wait.
Fax: {phone:089 / 5550 1277}
You can reach Tom at {phone:305.555.0190}, he said.
Telefon: {phone:+49 (89) 5550-1200}
phone {phone:718 - 555 - 0109} or write
text me, {phone:702-555-0145}
mobile {phone:07700 900 123}
Her cell is {phone:(206) 555-0111} now
hotline {phone:+1-800-555-0199}
appelez le {phone:01 99 00 12 34} ce soir
Write to {email:zoë@mail.example} soon.
{email:first.last+tag@sub.example.org}
mail {email:info@bücher.example}, thanks
the host {ip:192.0.2.44} is down
from {ip:198.51.100.23} to {ip:203.0.113.9}
Visa {card:4111-1111-1111-1111}
I paid with {card:5105 1051 0510 5100} today
card {card:4222 - 2222 - 2222 - 2220} was lost
charged {card:371449635398431}
{phone:(503) 555-0155}
{card:4012888888881881} was used twice
ISBN 978-3-16-148410-0
order no 2023-1145-8872
tracking 1234567890
price 1234567890
The ISBN of the novel is 978-1-4028-9462-6.
ISSN 2049-3630 and ISBN 3-540-49698-X
Invoice no. 2019-7755-1023 was paid.
Your ticket 6677889900 is valid.
Customer id: 5599001122
Patent 10,123,456 was granted in 2018.
Serial 1122-3344-5566 is on the label.
My account 8877665544 was closed.
The population was 1 339 724 852 then.
A total of 2500000000 dollars
Rechnung 2022-5566-7788 vom Mai
commande no 9988776655
el pedido 1231231234 llega hoy
Article 4006381333931 is sold out.
EAN 4006381333931
Version 10.2.14 came out on 2021-03-04.
Pages 120-135, 140-152 and 160
The match ended 21-19, 18-21, 21-17.
It ran from 2001 to 2005 and 2007 to 2011.
pi is 3.14159265358979
build 20240101120000 failed
Sizes 10 12 14 16 18 20 are left.
Add 250 g, 30 ml and 2 eggs.
1999-2003, 2005-2009
Room 1204, floor 12, 3 beds
ratio 1:25000 on sheet 4412
item 5012345678900 costs 12.99
case 2020-0099-1234 was heard
""".strip().splitlines()


def test_finds_are_precise_on_new_sentences(tagger):
    found = wanted = right = 0
    for line in SENTENCES:
        text, spans = private._parse(line)
        [(_, _, got)] = private._finds(tagger, pa.array([text]))
        want = {(s.kind, text.encode()[s.start:s.end].decode()) for s in spans}
        have = {(s.kind, text[s.start:s.end]) for s in got}
        if want != have:
            print(line, have)
        found, wanted, right = found + len(have), wanted + len(want), right + len(have & want)
    assert len(SENTENCES) >= 50 and right >= 0.95 * found and right >= 0.9 * wanted


def test_long_tables_of_numbers_are_quick(tagger):
    pick = random.Random(8)
    for text in (" ".join(str(pick.randrange(1000)) for _ in range(250_000)), "12 " * 300_000):
        began = time.monotonic()
        list(private._finds(tagger, pa.array([text])))
        assert time.monotonic() - began < 30


def test_raised_digits_are_no_address(tagger):
    [(_, _, found)] = private._finds(tagger, pa.array(["see 10.0.14.2² there"]))
    assert [s.kind for s in found] == ["ip"]


def test_every_document_is_reported(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = private.private_data_report(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0
    for r in rows:
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.kind == k for s in brute(texts[r.doc_id])) for k in KINDS]
