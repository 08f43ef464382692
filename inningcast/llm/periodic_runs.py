"""Periodic runs: stretches of a text in which the same words come round again and again.

A run has smallest period q if its words q apart are identical and no smaller
distance has that property.  A run of at least four periods holds whole blocks
of k words, k being the power of two with k <= q < 2k, and each comes again at
distance q.  So at every scale k the text is cut into blocks, and the squared
differences between a block and all places of the window after it are found at
once by an exact number-theoretic transform; where their sum is zero, the block
occurs.  Such distances are then extended word by word to whole runs.

All transforms work modulo a prime on floating-point numbers that stay below
2**53, so every sum is exact.  A sum may be zero by a multiple of the prime; the
extension compares the words themselves and drops such places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = 7 * 2 ** 20 + 1
PRIMITIVE_ROOT = 3
RADIX = 64
LARGEST_BLOCK = 1 << 18
PIECE_WORDS = 60_000
CHUNK = 1 << 17

RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def _reduce(x: np.ndarray) -> np.ndarray:
    """Residues of whole numbers below 2**53, in place, between minus and plus half the prime."""
    times = x * (1.0 / PRIME)
    np.rint(times, out=times)
    times *= PRIME
    x -= times
    return x


@lru_cache(maxsize=None)
def _factors(n: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Powers w**(i * j) of the n-th root of unity w, for i below ``rows`` and j below ``columns``."""
    root = pow(PRIMITIVE_ROOT, (PRIME - 1) // n, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(n, dtype=np.int64)
    done = 1
    while done < n:
        powers[done:2 * done] = powers[:done] * pow(root, done, PRIME) % PRIME
        done *= 2
    return _reduce(powers[np.outer(np.arange(rows), np.arange(columns)) % n].astype(float))


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; lengths are powers of two.

    Short rows are one matrix product.  Longer ones are cut into a grid whose
    columns and rows are transformed in turn.  The inverse isn't divided by the length.
    """
    n = x.shape[1]
    if n <= RADIX:
        return _reduce(x @ _factors(n, n, n, inverse))
    a = 1 << (min(n, RADIX ** 2).bit_length() // 2)
    b = n // a
    grid = np.ascontiguousarray(x.reshape(-1, a, b).transpose(0, 2, 1)).reshape(-1, a)
    grid = _reduce(grid @ _factors(a, a, a, inverse)).reshape(-1, b, a)
    grid = _reduce(grid * _factors(n, b, a, inverse))
    grid = transform(np.ascontiguousarray(grid.transpose(0, 2, 1)).reshape(-1, b), inverse)
    return np.ascontiguousarray(grid.reshape(-1, a, b).transpose(0, 2, 1)).reshape(-1, n)


class _Scale:
    """Blocks of ``k`` words, and the places of later windows where they occur."""

    def __init__(self, words: np.ndarray, k: int):
        self.k = k
        self.n_blocks = len(words) // k
        padded = np.zeros((self.n_blocks + 4) * k)
        padded[:len(words)] = _reduce(words.astype(float))
        self.blocks = padded.reshape(-1, k)
        squares = np.zeros(len(padded) + 1)
        np.cumsum(_reduce(padded * padded), out=squares[1:])
        self.squares = squares  # below 2**53 for any text that fits in memory
        self.sign = np.where(np.arange(2 * k) % 2, -1.0, 1.0)

    def _spectrum(self, lo: int, hi: int) -> np.ndarray:
        blocks = np.zeros((hi - lo, 2 * self.k))
        inside = self.blocks[lo:hi]
        blocks[:len(inside), :self.k] = inside
        return transform(blocks)

    def occurrences(self, lo: int, hi: int, steps: int) -> np.ndarray:
        """For blocks ``lo`` to ``hi`` and distances ``steps * k + (0 .. k - 1)``: is the squared difference zero?"""
        k, n = self.k, hi - lo
        if steps == 1:
            spectrum = self._spectrum(lo, hi + 2)
            own, first, second = spectrum[:n], spectrum[1:n + 1], spectrum[2:n + 2]
        else:
            own, later = self._spectrum(lo, hi), self._spectrum(lo + steps, hi + steps + 1)
            first, second = later[:n], later[1:n + 1]
        window = first + second * self.sign
        mirrored = np.concatenate([own[:, :1], own[:, :0:-1]], axis=1)
        products = transform(_reduce(_reduce(window) * mirrored), inverse=True)[:, :k]
        # Both sides are multiplied by the transform's length, which the inverse left in.
        at = np.arange(lo, hi) * k
        there = np.minimum(at[:, None] + steps * k + np.arange(k), len(self.squares) - 1 - k)
        squares = self.squares[there + k] - self.squares[there] + (self.squares[at + k] - self.squares[at])[:, None]
        return _reduce(_reduce(squares) * (2 * k) - 2 * products) == 0


def _covered(start: np.ndarray, end: np.ndarray, runs: list[tuple[int, int, int]], period: int) -> np.ndarray:
    """Do the stretches lie within a known run of at most this period?"""
    known = sorted((s, s + length) for s, length, q in runs if q <= period)
    if not known:
        return np.zeros(len(start), dtype=bool)
    starts, ends = np.array(known).T
    before = np.searchsorted(starts, start, side="right")
    return np.concatenate([[-1], np.maximum.accumulate(ends)])[before] >= end


def _extend(words: np.ndarray, lo: int, hi: int, distance: int, least: int) -> list[tuple[int, int, int]]:
    """Runs of ``least`` words or more whose words ``distance`` apart are equal, between two positions."""
    differs = np.flatnonzero(words[lo:hi - distance] != words[lo + distance:hi])
    edges = np.concatenate([[-1], differs, [hi - distance - lo]])
    length = np.diff(edges) - 1 + distance
    return [(lo + int(edges[i]) + 1, int(length[i]), distance) for i in np.flatnonzero(length >= least)]


def find_runs(words: np.ndarray, sizes: np.ndarray, min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of the texts that lie one after another in ``words``.

    ``words`` holds whole numbers below the prime, equal for equal words; ``sizes``
    the words of each text, longest text first, so that the texts long enough
    for a scale lie together.
    """
    if min_periods < 4:
        raise ValueError("blocks are sure to repeat only in runs of four periods or more")
    ends = np.cumsum(sizes)
    begins = ends - sizes
    found: list[tuple[int, int, int]] = []
    k = 1
    while len(sizes) and min_periods * k <= sizes[0]:
        texts = int(np.searchsorted(-sizes, -min_periods * k, side="right"))
        n = int(ends[texts - 1])
        scale = _Scale(words[:n], k)
        end_of = np.repeat(ends[:texts], sizes[:texts])
        chunk = max(4, CHUNK // (2 * k))
        for steps in range(1, 2 if k < LARGEST_BLOCK else int(sizes[0]) // (min_periods * k) + 1):
            places = []
            for lo in range(0, scale.n_blocks - 1, chunk):
                hi = min(lo + chunk, scale.n_blocks - 1)
                zero = scale.occurrences(lo, hi + 1, steps)
                block, offset = np.nonzero(zero[:-1] & zero[1:])
                places.append((block + lo, offset + steps * k))
            if not places:
                continue
            block, distance = (np.concatenate(x) for x in zip(*places))
            start, end = block * k, (block + 2) * k + distance
            inside = end <= end_of[start]
            inside[inside] &= ~_covered(start[inside], end[inside], found, 2 * k)
            block, distance = block[inside], distance[inside]
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            opens = np.ones(len(block) + 1, dtype=bool)
            opens[1:-1] = (np.diff(block) != 1) | (np.diff(distance) != 0)
            cuts = np.flatnonzero(opens)
            first, last, distance = block[cuts[:-1]], block[cuts[1:] - 1], distance[cuts[:-1]]
            # The words beyond a chain of blocks on either side are fewer than a block.
            long = np.flatnonzero((last - first + 4) * k >= (min_periods - 1) * distance)
            for a, b, d in zip(first[long].tolist(), last[long].tolist(), distance[long].tolist()):
                text = int(np.searchsorted(ends, a * k, side="right"))
                found += _extend(words, max(int(begins[text]), (a - 1) * k), min(int(ends[text]), (b + 3) * k + d), d,
                                 max(min_length, min_periods * d))
        k *= 2
    # A run of period q also repeats at the multiples of q.
    return [r for r in sorted(set(found))
            if not any(s <= r[0] and r[0] + r[1] <= s + length for s, length, q in _smaller(found, r))]


def _smaller(runs: list[tuple[int, int, int]], run: tuple[int, int, int]) -> list[tuple[int, int, int]]:
    """Known runs with a smaller period that could hold ``run``; only texts of millions of words have any."""
    return [r for r in runs if r[2] < run[2] and r[1] >= run[1]] if run[2] >= 2 * LARGEST_BLOCK else []


def _analyse(min_length: int, min_periods: int):
    def piece(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        number = defaultdict(count(1).__next__)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
        words = np.fromiter((number[w] for i in order for w in texts[i]), dtype=np.int64, count=int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        runs: list[list[dict]] = [[] for _ in texts]
        filled = int((sizes > 0).sum())
        for start, length, period in find_runs(words, sizes, min_length, min_periods):
            at = int(np.searchsorted(begins[:filled], start, side="right")) - 1
            runs[order[at]].append({"start": start - int(begins[at]), "length": length, "period": period})
        collapsed = []
        for text, own in zip(texts, runs):
            if own:
                kept = np.ones(len(text), dtype=bool)
                for r in own:
                    kept[r["start"] + r["period"]:r["start"] + r["length"]] = False
                text = [text[i] for i in np.flatnonzero(kept).tolist()]
            collapsed.append(b" ".join(text).decode())
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(t) for t in texts], pa.int64()),
             pa.array(runs, kind), pa.array(collapsed, pa.string())], ["id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text").cast(pa.large_binary())
            first, texts, size = 0, [], 0
            for i in range(len(batch)):
                text = (column[i].as_py() or b"").split()
                if texts and size + len(text) > PIECE_WORDS:
                    yield piece(batch.column("id")[first:i], texts)
                    first, texts, size = i, [], 0
                texts.append(text)
                size += len(text)
            if texts:
                yield piece(batch.column("id")[first:], texts)
    return run


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Periodic runs of every row's whole text, and the text without their repetitions.

    Columns: id, n_words, runs (start, length and period in words, by start and
    then period) and collapsed: the words joined by single spaces, each run cut
    down to its first period.  Words are separated by ASCII white space and
    compared exactly.  A run has at least ``min_length`` words and
    ``min_periods`` periods, and no word beside it continues it.  Null and empty
    texts have no words and no runs; repeated rows stay; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_analyse(min_length, min_periods), f"id {kind}, n_words long, runs {RUNS_TYPE}, collapsed string")
            .withColumnRenamed("id", id_column))
