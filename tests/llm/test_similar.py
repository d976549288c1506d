"""Groups of near copies compared with a comparison of all pairs."""

import random
import re
from collections import defaultdict

import numpy as np

from strata.llm import similar
from strata.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(rows)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    holders = defaultdict(list)
    for k, (_, s) in enumerate(sets):
        for g in s:
            holders[g].append(k)
    for k, (_, s) in enumerate(sets):
        for j in {j for g in s for j in holders[g] if j < k}:
            shared = len(s & sets[j][1])
            if 100 * shared >= 75 * len(s | sets[j][1]):
                a, b = sorted((root(j), root(k)))
                group[b] = a
    least = {}
    for k, (i, _) in enumerate(sets):
        least[root(k)] = min(least.get(root(k), i), i)
    return sorted((i, len(s), least[root(k)]) for k, (i, s) in enumerate(sets))


def found(df):
    return sorted(tuple(r) for r in similar.similar_groups(df).collect())


def edited(pick, words, share):
    return " ".join(w if pick.random() > share else f"w{pick.randrange(10**6)}" for w in words)


def test_matches_all_pairs_on_edited_copies(spark):
    pick = random.Random(11)
    word = lambda: f"v{int(pick.paretovariate(0.7)) % 5000}"
    texts = []
    for size, copies in ((146, 90), (60, 40), (9, 30), (6, 25), (400, 6), (20, 20)):
        base = [word() for _ in range(size)]
        texts += [edited(pick, base, pick.choice([0, 0.01, 0.02, 0.04, 0.1])) for _ in range(copies)]
    passage = [word() for _ in range(60)]
    texts += [" ".join([word() for _ in range(pick.randrange(2, 40))] + passage) for _ in range(60)]
    texts += [None, "", " \n", "one", "one", "two words", "a b c d", "a b c d", "a b c d e", "a b c d e f",
              "One", "A b C d E f", "É f g h i", "é f g h i"]
    rows = [(3 * k + 1, t) for k, t in enumerate(pick.sample(texts, len(texts)))]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == brute(rows)


def test_matches_all_pairs_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(docs) == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_keeps_one_of_each_group(spark):
    rows = [(5, "a b c d e f", "x"), (2, "a b c d e f", "y"), (2, "a b c d e f", "y"), (9, None, "z"), (None, "q", "n"), (7, "other text", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = similar.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.key) for r in kept.collect()) == [(0, "n"), (2, "y"), (7, "k"), (9, "z")]
    assert similar.similar_groups(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_keeps_the_one_without_a_copy(spark):
    rows = [(2, "a b c d e f"), (5, "a b c d e f"), (5, "other words"), (5, "other words"), (7, "third")]
    kept = similar.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(2, "a b c d e f"), (5, "other words"), (7, "third")]


def test_sketches_differ_in_no_more_bits_than_sets_in_tokens():
    pick = np.random.default_rng(3)
    for size, own in ((1, 0), (40, 5), (300, 40), (5000, 2000)):
        tokens = pick.integers(0, 1 << 63, size + 2 * own, dtype=np.uint64)
        a, b = similar._sketch(tokens[: size + own]), similar._sketch(np.concatenate((tokens[:size], tokens[size + own:])))
        assert len(a) == len(similar.SKETCH)
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= 2 * own


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    assert {r.node: r.label for r in components(links).collect()} == {i: 0 for i in range(61)} | {99: 99, 100: 99}
