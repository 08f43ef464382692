"""Words and word shingles of whole text columns, with numpy on Arrow buffers.

Texts are cut into words by the class of single ASCII bytes, so the UTF-8
buffer of an Arrow column can be scanned as it lies.  Work goes in pieces of half
a megabyte: memory depends on the longest single text, not on the batch.
Word and shingle identities are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_forward = _backward = np.ones(0, dtype=np.uint64)


def _ensure_powers(n: int) -> None:
    global _forward, _backward
    if len(_forward) < n:
        n = 1 << n.bit_length()
        _forward = _powers(_BASE, n)
        _backward = _powers(pow(_BASE, -1, 2 ** 64), n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_bytes(separators: bytes) -> np.ndarray:
    """Lookup table: is this byte part of a word?"""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


SPACE_SEPARATED = word_bytes(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class Words:
    """Words of the texts ``lo`` to ``hi`` of a column, in text order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``lo + i``; starts and
    ends are byte positions in ``data``, texts begin at ``offsets``.
    """

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between positions; equal bytes, equal hash."""
        return mix((self.sums[ends] - self.sums[starts]) * _backward[starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.hi - self.lo), self.counts)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``piece_bytes``.

    Yields (first text, end text, bytes, offsets within those bytes).
    """
    if not len(texts):
        return
    data, offsets = _buffers(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + piece_bytes, side="right")) - 1)
        hi = min(hi, len(texts))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def words(texts: pa.Array, table: np.ndarray = SPACE_SEPARATED, fold: bool = True,
          piece_bytes: int = PIECE_BYTES) -> Iterator[Words]:
    """Words of every text of a column; null counts as empty.

    ``table`` tells word bytes from separators; ``fold`` lower-cases A to Z.
    """
    for lo, hi, data, offsets in pieces(texts, piece_bytes):
        n = len(data)
        if n == 0:
            none = np.zeros(0, dtype=np.int64)
            yield Words(lo, hi, data, offsets, none, none, np.zeros(hi - lo + 1, dtype=np.int64),
                        np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.uint64))
            continue
        if fold:
            data = _FOLD[data]
        inside = table[data]
        filled = offsets[:-1][np.diff(offsets) > 0]
        before = np.empty(n, dtype=bool)
        before[0] = False
        before[1:] = inside[:-1]
        before[filled] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty(n, dtype=bool)
        after[-1] = False
        after[:-1] = inside[1:]
        after[filled[1:] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        _ensure_powers(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _forward[:n], out=sums[1:])
        found = Words(lo, hi, data, offsets, starts, ends, np.searchsorted(starts, offsets), starts, sums)
        found.hashes = found.hash_ranges(starts, ends)
        yield found


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and their first words."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    text = w.text_of
    at = np.flatnonzero(text[:n] == text[size - 1:])
    h = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        h = h * _STEP + w.hashes[at + j]
    return mix(h), at


def repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its text hold it more than once, and is it a later one?"""
    order = np.lexsort((np.arange(len(values)), values, text))
    v, t = values[order], text[order]
    same = np.zeros(len(v) + 1, dtype=bool)
    same[1:-1] = (v[1:] == v[:-1]) & (t[1:] == t[:-1])
    again, later = np.empty(len(v), dtype=bool), np.empty(len(v), dtype=bool)
    again[order], later[order] = same[:-1] | same[1:], same[:-1]
    return again, later


@dataclass
class ShingleSets:
    """Distinct shingles of each text: ``values[first[i]:first[i + 1]]``, ascending."""

    values: np.ndarray
    first: np.ndarray


def shingle_sets(w: Words, size: int = 5) -> ShingleSets:
    """Sets of distinct word shingles; a text of fewer words is one shingle as a whole."""
    h, at = windows(w, size)
    text = w.text_of[at] if len(at) else np.zeros(0, dtype=np.int64)
    short = np.flatnonzero((w.counts > 0) & (w.counts < size))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for j in range(size - 1):
            has = w.counts[short] > j
            step = whole * _STEP
            step[has] += w.hashes[w.first[short[has]] + j]
            whole = np.where(has, step, whole)
        whole = mix(whole + w.counts[short].astype(np.uint64))
        h, text = np.concatenate([h, whole]), np.concatenate([text, short])
    order = np.argsort(h)
    n = w.hi - w.lo
    small = text[order].astype(np.uint16 if n <= 65536 else np.int64)
    order = order[np.argsort(small, kind="stable")]
    h, text = h[order], text[order]
    keep = np.ones(len(h), dtype=bool)
    keep[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    h, text = h[keep], text[keep]
    return ShingleSets(h, np.searchsorted(text, np.arange(n + 1)))
