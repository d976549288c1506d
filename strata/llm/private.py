"""Personal data in texts: fixed patterns, and a conditional random field.

The patterns find e-mail addresses, network addresses, card numbers and
telephone numbers. A linear-chain conditional random field over the shapes of
words, trained from a small labelled table, finds more of the same kinds in
other spellings. It labels all words of a batch with Viterbi's algorithm in
numpy. Words without a digit, @ or + lie outside of any find, except for signs that
stand alone between the parts of a number, as in "212 - 555 - 0199"; the chains are
the runs of all other words. Words before a long number tell a telephone number from the
number of an order or a book.

Positions count characters. A null text counts as empty. Patterns take time
linear in the text, also for long runs of digits or letters.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.private_examples import EXAMPLES
from strata.llm.words import NOT_SPACE, SPACES, Words, chunks

KINDS = ["email", "ip", "card", "phone"]
OUTSIDE = 0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_SIGNS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _emails(text: str):
    """Matches of a local part, @ and a domain, found from the @ backwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield Span(start, "email", done)
        at = text.find("@", max(at + 1, done))


def patterns(text: str) -> list[Span]:
    """Finds of the fixed patterns by start and kind; kinds may overlap."""
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


# --- conditional random field -------------------------------------------------

#: Bytes of which a word of a chain has at least one.
TELLING = np.isin(np.arange(256), list(b"0123456789@+"))
#: Bytes between the telling words of a chain: white space, - / . ( ) and the longer dashes.
BETWEEN = SPACES | np.isin(np.arange(256), [*b"-/.()", 0xE2, 0x80, *range(0x90, 0x96)])
_CLASSES = [list(b"0123456789"), list(b"@"), list(b"."), list(b"-"), list(b"+"), list(b"()"), list(b"/=\"_%$#")]
#: Words that say before a number that it names a thing, or that someone can be called there.
THINGS = set("isbn issn ean sku doi order tracking invoice receipt ticket serial part item article account customer member patent case "
             "reference ref id price total sum amount population about bestellung rechnung konto preis commande facture compte prix pedido "
             "factura cuenta precio".split())
CALLS = set("call phone telephone tel ring dial mobile cell fax reach sms text whatsapp contact hotline anrufen anruf telefon handy "
            "appelez appeler telephonez mobil llame llamar telefono movil".split())
#: Words before a number that are looked at.
AHEAD = 6
N_FEATURES = 24


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of all chains, and where among them each chain begins."""
    telling = np.unique(np.searchsorted(words.starts, np.flatnonzero(TELLING[words.data]), side="right") - 1)
    text_of = np.searchsorted(words.bounds, telling, side="right")
    others = np.concatenate(([0], np.cumsum(~BETWEEN[words.data])))
    apart = (others[words.ends[telling[:-1]]] < others[words.starts[telling[1:]]]) | (np.diff(text_of) > 0)
    begins, lasts = telling[np.append(True, apart)[:len(telling)]], telling[np.append(apart, True)[:len(telling)]]
    sizes = lasts - begins + 1
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(begins - first, sizes), first


def _cues(words: Words, which: np.ndarray, first: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the nearest telling word before a chain with a long number names a thing, or a call."""
    cues = np.zeros((len(which), 2), bool)
    ends = np.append(first[1:], len(which))
    for a, b in zip(first.tolist(), ends.tolist()):
        if not long[a:b].any():
            continue
        word = int(which[a])
        start = int(words.bounds[np.searchsorted(words.bounds, word, side="right") - 1])
        for k in range(word - 1, max(start, word - AHEAD) - 1, -1):
            said = words.data[words.starts[k]: words.ends[k]][:40].tobytes().decode(errors="replace").lower()
            said = re.sub(r"[^a-z]", "", unicodedata.normalize("NFKD", said))
            if said in THINGS or said in CALLS:
                cues[a:b] = said in THINGS, said in CALLS
                break
    return cues


def shapes(words: Words, which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """0/1 features of the shapes of the words of chains, of the numbers that neighbouring words make up, and of what is said before."""
    starts, ends = words.starts[which], words.ends[which]
    n = []
    for signs in _CLASSES:
        at = np.flatnonzero(np.isin(words.data, signs))
        n.append(np.searchsorted(at, ends) - np.searchsorted(at, starts))
    digits, ats, dots, dashes, plus, brackets, others = n
    stop = np.isin(words.data[ends - 1], list(b",;:!?"))
    letters = ends - starts - sum(n) - stop
    bare = (letters == 0) & (others == 0) & (ats == 0)
    sign = digits + ats + plus == 0
    number = sign | ((letters == 0) & (ats == 0))
    new = ~number | ~np.append(False, (number & ~stop)[:-1])
    new[first] = True
    group = np.cumsum(new) - 1
    together = np.bincount(group, weights=digits)[group]
    long = number & (together >= 10)
    thing, call = _cues(words, which, first, long).T
    signs = np.bincount(group, weights=plus + brackets)[group] > 0
    return np.stack([
        long & thing, long & call, long & ~thing & ~call & ~signs & (digits >= 9),
        np.ones(len(which)), digits == 0, ats == 1, (ats == 1) & (dots > 0) & (letters > 1),
        (letters > 2 * digits + 2) & (digits > 0),
        bare & (digits > 0) & (digits <= 2), bare & (digits >= 3) & (digits <= 4), bare & (digits > 4) & (digits <= 8),
        bare & (digits > 8) & (digits <= 13), bare & (digits > 13), (dots >= 3) & (digits >= 4), (dots > 0) & (dots < 3) & (digits > 0),
        (plus > 0) & (digits > 0), (brackets == 2) & bare & (digits > 0), (dashes > 0) & bare & (digits > 4), (others > 0) & ~sign,
        (letters > 0) & (digits > 0), sign,
        number & (together >= 10) & (together <= 13), number & (together > 13) & (together <= 19), number & (together > 19)], axis=1).astype(np.float64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights of features and of steps between labels; label 0 is outside, then KINDS."""

    weights: np.ndarray
    steps: np.ndarray

    def label(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the words in chains, and their best labels."""
        which, first = runs(words)
        if not len(which):
            return which, which
        return which, self._viterbi(shapes(words, which, first) @ self.weights, first)

    def _viterbi(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Best labels of chains that begin at the rows `first`; longer chains come first in each step."""
        sizes = np.diff(np.append(first, len(scores)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        best = self.steps[OUTSIDE] + scores[first]
        back, ends = [], np.zeros((len(first), scores.shape[1]))
        for t in range(1, int(sizes[0]) + 1):
            going = int(np.searchsorted(-sizes, -t))  # chains longer than t
            ends[going: len(best)] = best[going:]
            if not going:
                break
            paths = best[:going, :, None] + self.steps
            back.append(paths.argmax(axis=1).astype(np.int8))
            best = paths.max(axis=1) + scores[first[:going] + t]
        now = (ends + self.steps[:, OUTSIDE]).argmax(axis=1)
        labels = np.zeros(len(scores), dtype=np.int64)
        labels[first + sizes - 1] = now
        for t in range(int(sizes[0]) - 1, 0, -1):
            going = len(back[t - 1])
            now[:going] = back[t - 1][np.arange(going), now[:going]]
            labels[first[:going] + t - 1] = now[:going]
        return labels


def _parse(example: str) -> tuple[str, list[Span]]:
    text, spans = "", []
    for part in re.split(r"(\{\w+:[^}]*\})", example):
        marked = re.fullmatch(r"\{(\w+):([^}]*)\}", part)
        if marked:
            spans.append(Span(len(text.encode()), marked[1], len((text + marked[2]).encode())))
        text += marked[2] if marked else part
    return text, spans


def train(examples: list[str] = EXAMPLES, rounds: int = 200, rate: float = 0.5, decay: float = 0.0003) -> Tagger:
    """Fit the field to sentences with {kind:...} marks by gradient ascent on the likelihood."""
    chains = []
    for example in examples:
        text, spans = _parse(example)
        _, words = next(chunks(pa.array([text]), NOT_SPACE))
        labels = np.array([next((1 + KINDS.index(s.kind) for s in spans if s.start < b and a < s.end), OUTSIDE)
                           for a, b in zip(words.starts, words.ends)])
        which, first = runs(words)
        if len(which):
            chains += zip(np.split(shapes(words, which, first), first[1:]), np.split(labels[which], first[1:]))
    n = len(KINDS) + 1
    tagger = Tagger(np.zeros((N_FEATURES, n)), np.zeros((n, n)))
    total = sum(len(y) for _, y in chains)
    speed_w, speed_s = np.full((N_FEATURES, n), 1e-6), np.full((n, n), 1e-6)
    for _ in range(rounds):
        up_w, up_s = -decay * total * tagger.weights, -decay * total * tagger.steps
        for x, y in chains:
            scores, steps = x @ tagger.weights, tagger.steps
            ahead, behind = [steps[OUTSIDE] + scores[0]], [steps[:, OUTSIDE]]
            for row in scores[1:]:
                ahead.append(_log_sum(ahead[-1][:, None] + steps, 0) + row)
            for row in scores[:0:-1]:
                behind.append(_log_sum(steps + row + behind[-1], 1))
            behind.reverse()
            whole = _log_sum(ahead[-1] + behind[-1], 0)
            up_w += x.T @ (np.eye(n)[y] - np.exp(np.array(ahead) + np.array(behind) - whole))
            path = np.concatenate(([OUTSIDE], y, [OUTSIDE]))
            np.add.at(up_s, (path[:-1], path[1:]), 1)
            up_s[OUTSIDE] -= np.exp(ahead[0] + behind[0] - whole)
            up_s[:, OUTSIDE] -= np.exp(ahead[-1] + behind[-1] - whole)
            for a, b, row in zip(ahead, behind[1:], scores[1:]):
                up_s -= np.exp(a[:, None] + steps + row + b - whole)
        speed_w += up_w ** 2
        speed_s += up_s ** 2
        tagger.weights += rate * up_w / np.sqrt(speed_w)
        tagger.steps += rate * up_s / np.sqrt(speed_s)
    return tagger


_EDGES = ".,;:!?\"'<>[]{}*#$%&|"
#: Parts between free-standing signs that a number has at most: one for each digit.
_MOST_PARTS = 19
_YEARS = re.compile(r"(?:(?:1[0-9]|20)[0-9]{2}[^0-9]*+)+")


def _joined(text: str, kind: str, parts: list[tuple[int, int]]) -> list[Span]:
    """The finds among neighbouring parts of a text that cover the most parts; of those, the fewest finds."""
    digits = [0]
    for start, end in parts:
        digits.append(digits[-1] + sum(c in "0123456789" for c in text[start:end]))
    least = {"card": 14, "phone": 10}.get(kind, 0)
    best: list[tuple[int, int, int, Span | None]] = [(0, 0, 0, None)]  # parts covered, minus finds, parts before the last find, it
    for last in range(1, len(parts) + 1):
        choice = (*best[-1][:2], last - 1, None)
        for first in range(last - 1, max(-1, last - 1 - (1 if kind == "email" else _MOST_PARTS)), -1):
            if kind != "email" and digits[last] - digits[first] > _MOST_PARTS:
                break
            covered, finds = best[first][0] + last - first, best[first][1] - 1
            if digits[last] - digits[first] < least or (covered, finds) <= choice[:2]:
                continue
            start, end = parts[first][0], parts[last - 1][1]
            found = text[start:end]
            start += len(found) - len(found.lstrip(_EDGES))
            end -= len(found) - len(found.rstrip(_EDGES))
            found = text[start:end]
            several = last - first > 1
            # card numbers in groups look like telephone numbers until their digits are checked
            own = "card" if several and kind == "phone" and not set("+(") & set(found) and _valid("card", found) else kind
            if start < end and _valid(own, found) and (own != "email" or "@" in found[1:-1]) and not (
                    several and _YEARS.fullmatch(found) or kind != "email" and any(c in found for c in ",;:!?")):
                choice = (covered, finds, first, Span(start, own, end))
        best.append(choice)
    out, at = [], len(parts)
    while at:
        _, _, before, span = best[at]
        out += [span] if span else []
        at = before
    return out[::-1]


def _tagged(tagger: Tagger, words: Words, texts: list[str | None], first: int) -> dict[int, list[Span]]:
    """Finds of the tagger in each text that has some."""
    which, labels = tagger.label(words)
    inside = np.flatnonzero(labels)
    out: dict[int, list[Span]] = {}
    if not len(inside):
        return out
    text_of = np.searchsorted(words.bounds, which, side="right") - 1
    new = np.concatenate(([True], (np.diff(inside) > 1) | (np.diff(labels[inside]) != 0) | (np.diff(text_of[inside]) > 0)
                          | (np.diff(which[inside]) > 1)))
    begins = np.flatnonzero(new)
    letters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    for a, b in zip(begins, np.append(begins[1:], len(inside))):
        k = int(text_of[inside[a]])
        base = letters[words.starts[words.bounds[k]]]
        text = texts[first + k]
        lead = len(text) - len(text.lstrip(" \t\n\v\f\r"))
        parts, after_sign = [], True
        for word in which[inside[a:b]]:
            start, end = words.starts[word], words.ends[word]
            if TELLING[words.data[start:end]].any():
                start, end = int(letters[start] - base) + lead, int(letters[end] - base) + lead
                parts.append((start, end) if after_sign else (parts.pop()[0], end))
                after_sign = False
            else:
                after_sign = True
        if spans := _joined(text, KINDS[labels[inside[a]] - 1], parts):
            out.setdefault(k, []).extend(spans)
    return out


def _finds(tagger: Tagger, column: pa.Array):
    """(text, pattern finds, all finds) of each row."""
    for first, words in chunks(column, NOT_SPACE):
        rows = column.slice(first, len(words.bounds) - 1).to_pylist()
        tagged = _tagged(tagger, words, rows, 0)
        for k, text in enumerate(rows):
            base = patterns(text) if text else []
            more = [s for s in tagged.get(k, []) if not any(s.start < b.end and b.start < s.end for b in base)]
            yield text, base, sorted(base + more, key=lambda s: (s.start, KINDS.index(s.kind)))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))


def find(spark: SparkSession, docs: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans (kind, start, end, whether a pattern found it) of each row."""
    shared = spark.sparkContext.broadcast(tagger)

    def run(batches):
        for batch in batches:
            spans = [[{"kind": s.kind, "start": s.start, "end": s.end, "pattern": s in base} for s in found]
                     for _, base, found in _finds(shared.value, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, "
                                "spans array<struct<kind:string,start:long,end:long,pattern:boolean>>")


def _masked(text: str | None, found: list[Span]) -> str | None:
    """The text with each find, or group of overlapping finds, replaced by its kind."""
    if not found:
        return text
    out, at = [], 0
    for span in found:
        if span.start >= at:
            out += [text[at: span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


#: Rows that are masked at a time.
ROWS = 256


def mask(spark: SparkSession, docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by <EMAIL>, <IP>, <CARD> or <PHONE>; all columns stay."""
    shared = spark.sparkContext.broadcast(tagger)

    def run(batches):
        for batch in batches:
            k = batch.schema.get_field_index(text)
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [_masked(t, found) for t, _, found in _finds(shared.value, part.column(k))]
                yield part.set_column(k, part.schema.field(k), pa.array(texts, part.column(k).type))

    return docs.mapInArrow(run, docs.schema)


def private_data_report(spark: SparkSession, table_root: str) -> DataFrame:
    """Personal data of each document: counts and digest of the pattern finds, and all spans."""
    found = find(spark, spark.read.parquet(f"{table_root}/documents.parquet"), train())
    base = F.filter("spans", lambda s: s["pattern"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
