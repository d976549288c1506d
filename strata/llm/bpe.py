"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a piece of text is built from its prefixes. An Aho-Corasick
automaton lists the tokens that end at each position. Of those, exactly one
can be the last token of the prefix: the one that merges would leave standing
next to the last token of the prefix before it. It is stored, and following
the stored tokens back from the end gives the same ids as applying all merges
in order, in time linear in the text.

The vocabulary file is read on Spark's driver and broadcast, so executors need
no copy. It must describe a byte-level BPE without normaliser. Whole texts are
encoded; a null text counts as empty and has no ids. Repeated rows are encoded each.
"""

from __future__ import annotations

import json
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
#: The split of byte-level BPE: contractions, words, numbers, signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: What \s stands for in PIECES.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the white space before them. Pieces never reach over their borders.
_RUNS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Encoded words, and checked pairs, in each of the two generations that a worker keeps.
KEPT = 150_000
#: Characters of the longest word that is kept, so that text without white space cannot fill the memory.
LONGEST_KEPT = 100
LONG_TEXT = 1 << 22


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Kept(dict):
    """Values worked out when first asked for; those not asked for in a while are forgotten."""

    def __init__(self, work_out):
        self.work_out, self.older = work_out, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.work_out(key)
        if len(key) > LONGEST_KEPT:
            return value
        if len(self) >= KEPT:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Bpe:
    """An encoder for one vocabulary; construct it from the text of its file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], split["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a plain byte-level BPE vocabulary")
        letters = _byte_letters()
        ids = model["vocab"]
        self.spelling = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.spelling |= {i: text.encode() for text, i in self.special.items()}
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts[ids[left + right]] = (rank, *pair)
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            self.endings.add_word(self.spelling[i].decode("latin-1"), (len(self.spelling[i]), i))
        self.endings.make_automaton()
        self.apart = _Kept(lambda pair: self._stay_apart(*pair))
        self.words = _Kept(self._encode_word)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        The merges that built the two are undone from the latest on. Each time,
        the tokens that then met at the boundary must not have had a merge that
        came before the one just undone. Of equal merges the left one is first.
        """
        until = len(self.rank)
        while True:
            if self.rank.get((left, right), until) < until:
                return False
            left_rank, _, inner = self.parts.get(left, (-1, 0, 0))
            right_rank, outer, _ = self.parts.get(right, (-1, 0, 0))
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                until, left = left_rank, inner
            else:
                until, right = right_rank + 1, outer

    def _encode_piece(self, piece: bytes) -> list[int]:
        last = [-1] * (len(piece) + 1)
        for end, (size, token) in self.endings.iter(piece.decode("latin-1")):
            if last[end + 1] >= 0:
                continue
            before = last[end + 1 - size]
            if size > end or self.apart[before, token]:
                last[end + 1] = token
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= len(self.spelling[last[at]])
        return ids[::-1]

    def _encode_word(self, word: str) -> bytes:
        ids = [i for piece in PIECES.findall(word) for i in self._encode_piece(piece.encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.cut.split(text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            elif len(part) < LONG_TEXT:
                out.extend(map(self.words.__getitem__, _RUNS.findall(part)))
            else:
                out.extend(self.words[m.group()] for m in _RUNS.finditer(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def load(spark: SparkSession, path: str):
    """Broadcast the text of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


_READY: dict[int, Bpe] = {}


def _ready(definition) -> Bpe:
    """The worker's encoder for a broadcast vocabulary."""
    key = hash(definition.value)
    if key not in _READY:
        _READY.clear()
        _READY[key] = Bpe(definition.value)
    return _READY[key]


def _replace(batch: pa.RecordBatch, name: str, by: str, values: list, kind: pa.DataType) -> pa.RecordBatch:
    k = batch.schema.get_field_index(name)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) if i == k else c for i, c in enumerate(batch.columns)],
        names=[by if i == k else n for i, n in enumerate(batch.schema.names)])


#: Rows that are turned into Python objects at a time.
ROWS = 256


def encode(docs: DataFrame, vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its packed ids; all other columns stay, but for one with the new name."""
    docs = docs.select([c for c in docs.columns if c == text or c != ids])

    def run(batches):
        bpe = _ready(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = part.column(part.schema.get_field_index(text)).to_pylist()
                yield _replace(part, text, ids, [bpe.encode(t or "") for t in texts], pa.binary())
    fields = ", ".join(f"`{ids if n == text else n}` {'binary' if n == text else t}" for n, t in docs.dtypes)
    return docs.mapInArrow(run, fields)


def decode(encoded: DataFrame, vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace packed ids by their text; all other columns stay, but for one with the new name."""
    encoded = encoded.select([c for c in encoded.columns if c == ids or c != text])

    def run(batches):
        bpe = _ready(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                packed = part.column(part.schema.get_field_index(ids)).to_pylist()
                yield _replace(part, ids, text, [bpe.decode(x or b"") for x in packed], pa.string())
    fields = ", ".join(f"`{text if n == ids else n}` {'string' if n == ids else t}" for n, t in encoded.dtypes)
    return encoded.mapInArrow(run, fields)


def token_digests(docs: DataFrame, vocabulary) -> DataFrame:
    """doc_id, number of tokens, and digests of the ids and of the text decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), vocabulary)
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(counted, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def token_report(spark: SparkSession, table_root: str) -> DataFrame:
    """Token count and round trip of each document, with the vocabulary in the folder TOKENIZER_DIR."""
    vocabulary = load(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_digests(spark.read.parquet(f"{table_root}/documents.parquet"), vocabulary)
