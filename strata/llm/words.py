"""Words of an Arrow string column as numpy spans and hashes.

The helpers work on the UTF-8 bytes of many texts at once, so that splitting
and hashing cost a few array passes and no Python work per word. Word sets
that differ only in ASCII characters can be decided byte by byte, because
every byte of a longer UTF-8 character is 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are expanded to numpy arrays at a time. The arrays take some forty times as much, in each worker.
CHUNK_BYTES = 1 << 19

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but white space belongs to a word.
NOT_SPACE = ~SPACES
#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same codes for upper and lower case A-Z.
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64; those that a usual chunk needs are kept between calls."""
    if n > 2 * CHUNK_BYTES:
        return _powers(base, n)
    if base not in _POWERS:
        _POWERS[base] = _powers(base, 2 * CHUNK_BYTES)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair, independent of where the range lies."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_MULTIPLIER, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts])


@dataclass
class Words:
    """Words of consecutive texts. bounds[i]:bounds[i + 1] are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """The hash of each word, worked out for a bounded number of bytes at a time."""
        codes = _FOLDED_CODES if fold_case else _BYTE_CODES
        out = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(out):
            begin = self.starts[first]
            last = int(np.searchsorted(self.starts, begin + CHUNK_BYTES))
            part = codes[self.data[begin: self.ends[last - 1]]]
            out[first:last] = _range_hashes(part, self.starts[first:last] - begin, self.ends[first:last] - begin)
            first = last
        return out

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` word hashes, one for each start position."""
    n = max(0, len(hashes) - size + 1)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(size if n else 0):
        sums += (hashes[k: k + n] | np.uint64(1)) * np.uint64(pow(_MULTIPLIER, k, 1 << 64))
    return mix(sums)


def slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES,
           max_rows: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bytes of a string column, a few texts at a time; null counts as empty.

    Yields the index of the first text, the bytes, and the offsets of the texts
    in them. A text longer than chunk_bytes makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = max(first + 1, min(last, first + max_rows, len(texts)))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def chunks(texts: pa.Array, is_word: np.ndarray) -> Iterator[tuple[int, Words]]:
    """The words of a string column and the index of their first text, a few texts at a time."""
    for first, data, rows in slices(texts):
        yield first, split(data, rows, is_word)


def parts(texts: pa.Array, is_word: np.ndarray, more: int, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Words, int]]:
    """Like :func:`chunks`, but a long text comes in several parts, cut between words.

    A part goes on for up to `more` words of the next one, so that runs of words can
    cross the cut. The number says how many words are the part's own. Only a single
    word can make a part much longer than chunk_bytes.
    """
    for first, data, rows in slices(texts, chunk_bytes):
        at = 0
        while len(rows) == 2 and len(data) - at > chunk_bytes:
            cut = next_of(data, at + chunk_bytes, ~is_word)
            end = cut
            for _ in range(more):
                end = next_of(data, next_of(data, end, is_word), ~is_word)
            words = split(data[at:end], np.array([0, end - at]), is_word)
            yield first, words, int(np.searchsorted(words.starts, cut - at))
            at = cut
        words = split(data[at:], rows - at if at == 0 else np.array([0, len(data) - at]), is_word)
        yield first, words, len(words.starts)


def word_hashes(texts: pa.Array, is_word: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the hashes of all words one after another. Long texts are hashed in parts."""
    counts = np.zeros(len(texts), np.int64)
    hashes = [np.zeros(0, np.uint64)]
    for first, words, _ in parts(texts, is_word, 0):
        own = words.counts()
        counts[first: first + len(own)] += own
        hashes.append(words.hashes(fold_case))
    return counts, np.concatenate(hashes)


def next_of(data: np.ndarray, at: int, wanted: np.ndarray) -> int:
    """Place of the next byte of a class, or the end."""
    step = 64
    while at < len(data):
        found = wanted[data[at: at + step]]
        if found.any():
            return at + int(found.argmax())
        at, step = at + step, min(2 * step, CHUNK_BYTES)
    return len(data)


def split(data: np.ndarray, rows: np.ndarray, is_word: np.ndarray) -> Words:
    """Words of the texts data[rows[i]:rows[i + 1]]."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    joined = rows[inside[rows] & inside[rows + 1]]  # a text ends in a word and the next begins with one
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, rows))
