"""Hashes of words do not depend on how a text is cut into parts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from strata.llm import words

TEXTS = pa.array(["one two  three", None, "", "Ünë " * 40 + "x" * 90 + " end", " ", "one"])


def test_parts_change_no_hash(monkeypatch):
    whole = words.word_hashes(TEXTS, words.NOT_SPACE, fold_case=True)
    monkeypatch.setattr(words, "CHUNK_BYTES", 16)
    monkeypatch.setattr(words, "_POWERS", {})
    split = [w for _, w in words.chunks(TEXTS, words.NOT_SPACE)]
    again = np.concatenate([w.hashes(fold_case=True) for w in split])
    assert whole[0].tolist() == [3, 0, 0, 42, 0, 1] and (whole[1] == again).all()
    assert whole[1][0] == whole[1][-1] and len(set(whole[1].tolist())) == 6


def test_windows_are_equal_only_for_equal_runs():
    hashes = words.mix(np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64))
    found = words.window_hashes(hashes, 3)
    assert found[0] == found[3] and len(set(found.tolist())) == 5
    assert len(words.window_hashes(hashes, 9)) == 0


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array(["several words " * 300] * 2000)
    tracemalloc.start()
    try:
        for _, found in words.chunks(texts, words.NOT_SPACE):
            found.hashes()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50 << 20
