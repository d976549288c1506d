"""Ids compared with the public tokenizers library, and exact round trips."""

import os
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from strata.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
ODD = ["", " ", "  a  b ", "don't  stop\r\n\n now", "aaaaaaaaaaaaaaaaaaa", "naïve 東京 🙂🙂 \x1c!\x85x　y", "x" * 5000,
       "<|endoftext|>a<|endoftext|><|endoftext", "12345 1.5e-7", "​   z", "a\x00b"]


@pytest.fixture(scope="module")
def ours():
    with open(PATH, encoding="utf-8") as f:
        return bpe.Bpe(f.read())


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(PATH)


def ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_odd_and_random_texts_get_the_librarys_ids(ours, theirs):
    pick = random.Random(7)
    drawn = ["".join(pick.choice(["the", "ing", " ", "  ", "\n", "é", "ß", "'s", "7", "!", "aab", " ", "中"])
                     for _ in range(pick.randrange(40))) for _ in range(3000)]
    for text in ODD + drawn:
        assert ids(ours.encode(text)) == theirs.encode(text, add_special_tokens=False).ids
        assert ours.decode(ours.encode(text)) == text


def test_every_token_encodes_as_the_library_says(ours, theirs):
    texts = [s.decode(errors="ignore") for s in ours.spelling.values()]
    for text, expected in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        assert ids(ours.encode(text)) == expected.ids


def test_forgetting_words_changes_nothing(ours, theirs, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT", 3)
    text = "one two three four five six one two three " * 5
    assert ids(ours.encode(text)) == theirs.encode(text, add_special_tokens=False).ids


def test_columns_pass_through(spark):
    vocabulary = bpe.load(spark, PATH)
    docs = spark.createDataFrame([(1, None, "n"), (1, "two words", None), (None, "", "x")], "doc_id long, text string, ids2 string")
    packed = bpe.encode(docs, vocabulary)
    assert packed.columns == ["doc_id", "ids", "ids2"]
    assert {(r.doc_id, r.text, r.ids2) for r in bpe.decode(packed, vocabulary).collect()} == {
        (1, "", "n"), (1, "two words", None), (None, "", "x")}
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0
    clash = bpe.encode(docs.withColumnRenamed("ids2", "ids"), vocabulary)
    assert clash.columns == ["doc_id", "ids"] and dict(clash.dtypes)["ids"] == "binary"


def test_report_has_the_librarys_digests(spark, theirs, tmp_path):
    texts = [*ODD, None, "two  words", "two  words", "東京" * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = bpe.token_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = theirs.decode(expected, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(expected), sha256(struct.pack(f"<{len(expected)}I", *expected)).hexdigest(), sha256(decoded.encode()).hexdigest())
