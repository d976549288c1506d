import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import collocations, words

ROWS = "text string, lang string"


def brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(tuple(own[i: i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p in found:
            inside = any(len(q) > len(p) and 100 * f[q] >= 80 * f[p] and any(q[i: i + len(p)] == p for i in range(len(q))) for q in found)
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def texts(seed=1, n=60):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "é", "中文", "a", "b", "c", "İx", "city-hall", "d e", "\x1f"]
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(k))
    rows = [(text(rng.randrange(40)), rng.choice(["en", "en", "fr", None])) for _ in range(n)]
    return rows + [(None, "en"), ("", "en"), (" ., ", "es"), (text(3000), "en")] + rows[:9]


@pytest.mark.parametrize("least, top", [(3, 1000), (8, 5)])
def test_phrases_match_counting_everything(spark, least, top):
    rows = texts()
    df = spark.createDataFrame([(t, g, 1) for t, g in rows], ROWS + ", phrase int").repartition(3)
    # So few bits that many runs share one.
    found = collocations.rank_phrases(collocations.frequent_runs(df, least=least, filter_bits=1 << 10), top)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, least, top)


def test_no_texts_no_phrases(spark):
    empty = spark.createDataFrame([], ROWS)
    assert collocations.rank_phrases(collocations.frequent_runs(empty)).count() == 0


def test_a_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(4)
    stream = np.concatenate((rng.integers(0, 50_000, 20_000), np.repeat(np.arange(90_000, 90_040), 30))).astype(np.uint32)
    rng.shuffle(stream)
    summary = collocations.Summary(len(stream) // 30 + 1)
    for part in np.array_split(stream, 37):
        summary.add(*np.unique(part, return_counts=True))
    found = summary.frequent(30)
    assert len(found) <= summary.capacity < len(np.unique(stream))
    assert set(range(90_000, 90_040)) <= set(found.tolist())


def test_parts_of_long_texts_hold_the_same_runs():
    text = " ".join(random.Random(2).choices(["a", "bb", "ccc ", "dé"], k=400))
    is_word = words.NOT_SPACE
    whole = next(words.chunks(pa.array([text]), is_word))[1]
    want = words.window_hashes(whole.hashes(), 3)
    found = []
    for first, part, own in words.parts(pa.array([text, None, "x y z"]), is_word, 2, chunk_bytes=50):
        if first == 0:
            found.append(words.window_hashes(part.hashes(), 3)[:own])
    assert np.array_equal(np.concatenate(found), want) and len(found) > 10
