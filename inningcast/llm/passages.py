"""Passages that repeat across texts, found by shared word runs and aligned word by word.

Every text is sampled into word k-gram seeds: the smallest hash of each run of
``window`` k-grams, so that two texts that share ``window + k - 1`` words in a row
share a seed.  A seed joins the first text that holds it, never all of them.
Matches of one pair of texts are chained in order with a cost for gaps, using a
Fenwick tree for the best chain so far.

The first text that holds a short seed need not hold the passage around it, so
runs as long as a whole passage, and half as long, are joined to their first
holder too, where an earlier text may hold them and no passage is found yet.
From each match both texts are aligned word by word, over changes of a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import keep_matching, read_table
from inningcast.llm.words import Words, mix, windows, words
from inningcast.session import materialise

SEED_WORDS = 6
WINDOW = 16
GAP_COST = 0.25
CHANGED_WORDS = 4
EQUAL_AGAIN = 3
RUN_STEP = np.uint64(0x9E3779B97F4A7C15)
CHANGES = sorted(((p, q) for p in range(CHANGED_WORDS + 1) for q in range(CHANGED_WORDS + 1) if p or q),
                 key=lambda c: (max(c), c[0] != c[1], sum(c)))


def _lowest(h: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Smallest of each ``window`` hashes in a row; 0 where they reach into the next text."""
    n = max(0, len(h) - window + 1)
    low = h[:n].copy()
    for j in range(1, window):
        np.minimum(low, h[j:n + j], out=low)
    return np.where(text[:n] == text[window - 1:], low, 0) if n else low


def _seeds(w: Words, size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, word) of the seeds of all texts."""
    h, at = windows(w, size)
    text = w.text_of[at]
    low = _lowest(h, text, window)
    n = len(low)
    chosen = np.zeros(len(h), dtype=bool)
    for j in range(window if n else 0):
        chosen[j:n + j] |= h[j:n + j] == low
    order = np.arange(len(h))
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    chosen &= (order - np.maximum.accumulate(np.where(new, order, 0))) % window == 0  # few seeds for a word said over and over
    return h[chosen], text[chosen], at[chosen] - w.first[text[chosen]]


def _seed_rows(size: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text")):
                h, text, at = _seeds(w, size, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), batch.column("id").take(pa.array(text + w.lo)), pa.array(at.astype(np.int32))],
                    ["h", "id", "at"])
    return run


def chains(x: list[int], y: list[int], weight: float, gap_cost: float = GAP_COST) -> list[tuple[int, int, int, int]]:
    """Best collinear chains of matches: (first x, first y, last x, last y), each match in one chain.

    A chain scores ``weight`` a match, less ``gap_cost`` for every word between
    matches in either text.  A Fenwick tree over y keeps the best score, gaps
    counted from the origin, of the matches that came before.
    """
    rank = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    score, before = [weight] * len(x), [-1] * len(x)
    for i in order:
        gap = gap_cost * (x[i] + y[i])
        best, j = (-np.inf, -1), rank[y[i]] - 1
        while j:
            if tree[j][1] >= 0 and tree[j] > best:
                best = tree[j]
            j &= j - 1
        if best[0] - gap > 0:
            score[i], before[i] = best[0] - gap + weight, best[1]
        entry, j = (score[i] + gap, i), rank[y[i]]
        while j < len(tree):
            if tree[j][1] < 0 or entry > tree[j]:
                tree[j] = entry
            j += j & -j
    used, found = [False] * len(x), []
    for i in sorted(order, key=lambda i: -score[i]):
        if used[i]:
            continue
        first = last = i
        while i >= 0 and not used[i]:
            used[i], first, i = True, i, before[i]
        found.append((x[first], y[first], x[last], y[last]))
    return found


def _run_rows(size: int, window: int, lengths: tuple[int, ...], open_only: bool):
    """Hashes of all runs of the given lengths whose every seed another text holds as well.

    With ``open_only`` just those that an earlier text may hold, since no seed has
    its first holder here, and that the text's ``spans`` do not cover yet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text")):
                h, at = windows(w, size)
                text = w.text_of[at]
                low = _lowest(h, text, window)
                edges = np.searchsorted(text[:len(low)], np.arange(w.hi - w.lo + 1))
                lost, left = low == 0, np.ones(len(w.hashes), dtype=np.int64)
                for i in range(w.hi - w.lo):
                    mine = slice(edges[i], edges[i + 1])
                    lost[mine] |= ~np.isin(low[mine], batch.column("shared")[w.lo + i].values.to_numpy().view(np.uint64))
                    if open_only:
                        lost[mine] |= np.isin(low[mine], batch.column("first_here")[w.lo + i].values.to_numpy().view(np.uint64))
                        for span in batch.column("spans")[w.lo + i].as_py() or ():
                            left[w.first[i] + span["start_word"]:w.first[i] + span["end_word"]] = 0
                lost, left = (np.concatenate([[0], np.cumsum(x)]) for x in (lost, left))
                for length in lengths:
                    lows = length - size - window + 2
                    start = at[np.flatnonzero(lost[lows:] == lost[:-lows])] if len(lost) > lows else at[:0]
                    start = start[left[start + length] > left[start]]
                    key = np.full(len(start), length, dtype=np.uint64)
                    for j in range(length):
                        key = key * RUN_STEP + w.hashes[start + j]
                    text_of = np.searchsorted(w.first, start, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(key).view(np.int64)), batch.column("id").take(pa.array(text_of + w.lo)),
                         pa.array((start - w.first[text_of]).astype(np.int32)),
                         pa.array(np.full(len(start), length, dtype=np.int32))], ["h", "id", "at", "n"])
    return run


def _chain_rows(size: int, window: int, least: int):
    """Seed matches of the pairs of texts that have a chain long enough for a passage."""
    reach = least - 2 * (window - 1)  # the ends of a passage may lie a window beyond its outer seeds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for match in batch.column("matches").to_pylist():
                pairs, first_time = set(), {}
                for x, y in sorted((m["at"], m["first_at"]) for m in match):
                    # a seed said again is expected as far on in the other text as in this one
                    pairs |= {(x, y), (x, y + x - first_time.setdefault(y, x))}
                x, y = zip(*sorted(pairs))
                long = any(c + size - a >= reach for a, _, c, _ in chains(x, y, window))
                rows.append([{"a": a, "b": b, "n": size} for a, b in zip(x, y)] if long else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"),
                 pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in "abn"])))], ["id", "source", "matches"])
    return run


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words both start with."""
    n, done, step = min(len(left), len(right)), 0, 64
    while done < n:
        end = min(done + step, n)
        same = left[done:end] == right[done:end]
        if not same.all():
            return done + int(same.argmin())
        done, step = end, 4 * step
    return n


def _extend(left: np.ndarray, right: np.ndarray, drop: int = 2 * CHANGED_WORDS) -> tuple[int, int, int]:
    """Words from the start of either that align, and how many of them are equal.

    Up to ``CHANGED_WORDS`` words may differ, be missing or be added before
    ``EQUAL_AGAIN`` equal ones follow; each costs as much as two equal words earn.
    """
    i = j = score = equal = best = 0
    end = (0, 0, 0)
    while True:
        n = _equal_words(left[i:], right[j:])
        i, j, score, equal = i + n, j + n, score + n, equal + n
        if score > best:
            best, end = score, (i, j, equal)
        a = left[i:i + CHANGED_WORDS + EQUAL_AGAIN].tolist()
        b = right[j:j + CHANGED_WORDS + EQUAL_AGAIN].tolist()
        step = next(((p, q) for p, q in CHANGES if len(a) >= p + EQUAL_AGAIN and a[p:p + EQUAL_AGAIN] == b[q:q + EQUAL_AGAIN]), None)
        if step is None:
            return end
        i, j, score = i + step[0], j + step[1], score - 2 * max(step)
        if best - score > drop:
            return end


def _places(run: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Where ``other`` holds ``run``, in order."""
    at = np.arange(len(other) - len(run) + 1)
    for j, word in enumerate(run):
        at = at[other[at + j] == word]
    return at


def aligned_stretches(mine: np.ndarray, other: np.ndarray, matches: list[tuple[int, int, int]],
                      least: int) -> list[tuple[int, int, int, int]]:
    """Stretches of at least ``least`` words that align: (start, end, start in other, equal words).

    ``matches`` are (word, word in other, length) of runs that may be equal.  Where
    the other text says a run again and again, the place is tried as well that
    leaves just enough repetitions before it.
    """
    found, done = [], 0
    for a, b, n in sorted(matches, key=lambda m: (m[0], -m[2], m[1])):
        if a + n <= done:
            continue
        places = _places(mine[a:a + SEED_WORDS], other)
        if not len(places):
            continue
        tries = {b} if b in places else set()
        near, far = (_extend(mine[:a][::-1], other[:p][::-1])[0] for p in (places[0], places[-1]))
        tries.add(int(places[min(np.searchsorted(places, places[0] + far - near - CHANGED_WORDS), len(places) - 1)]))
        for b in tries:
            back, other_back, before = _extend(mine[:a][::-1], other[:b][::-1])
            more, _, after = _extend(mine[a:], other[b:])
            if back + more >= least:
                found.append((a - back, a + more, b - other_back, before + after))
                done = max(done, a + more)
    longest, end = [], 0
    for stretch in sorted(found, key=lambda f: (f[0], -f[1], -f[3], f[2])):
        if stretch[1] > end:
            longest.append(stretch)
            end = stretch[1]
    return longest


def _align_rows(least: int):
    def hashes(texts: pa.Array) -> list[np.ndarray]:
        return [w.hashes[w.first[i]:w.first[i + 1]] for w in words(texts) for i in range(w.hi - w.lo)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 200):
                batch = whole.slice(lo, 200)
                out = []
                for i, (mine, other, matches) in enumerate(zip(hashes(batch.column("text")), hashes(batch.column("source_text")),
                                                               batch.column("matches").to_pylist())):
                    matches = [(m["a"], m["b"], m["n"]) for m in matches]
                    out += [(i, *stretch) for stretch in aligned_stretches(mine, other, matches, least)]
                at, *rest = zip(*out) if out else [()] * 5
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), *[pa.array(x, pa.int64()) for x in rest[:2]], batch.column("source").take(at),
                     *[pa.array(x, pa.int64()) for x in rest[2:]]],
                    ["id", "start_word", "end_word", "source", "source_start", "n_equal"])
    return run


def _first_holders(rows: DataFrame) -> DataFrame:
    """The first text and word of every hash that more than one text holds."""
    return (rows.groupBy("h").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"))
            .filter("first.id <> last").select("h", F.col("first.id").alias("source"), F.col("first.at").alias("first_at")))


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 50,
                      size: int = SEED_WORDS, window: int = WINDOW) -> DataFrame:
    """Passages of at least ``least`` words that an earlier text holds as well, small changes allowed.

    Every run of ``least`` words that an earlier text holds word for word lies in a
    passage; text that only one of both has, longer than a few words, lies in none.

    Columns: id, start_word, end_word, the earlier text's id as source_<id>,
    source_start and n_equal (words that both hold).  The text with the smallest
    id that holds a passage has no row for it.  Words are split at white space,
    without regard to the case of A to Z.  Null and short texts hold nothing;
    rows with a null id are left out, since no result could name them; rows that
    repeat an id count as one text, of which the first text is compared.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    seeds = texts.mapInArrow(_seed_rows(size, window), f"h long, id {kind}, at int")
    first = materialise(_first_holders(seeds), "shared_seeds")
    held = materialise(keep_matching(seeds, first.select("h"), "h").join(first, "h"), "seed_matches")

    # a passage has two shared seeds at least, the second within its length of the first
    near = materialise(held.groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("at"), F.collect_set("h").alias("shared"),
                                              F.collect_set(F.when(F.col("source") == F.col("id"), F.col("h"))).alias("first_here"))
                       .filter(F.expr(f"exists(zip_with(slice(at, 2, size(at)), at, (b, a) -> b - a), gap -> gap <= {least})"))
                       .select("id", "shared", "first_here"), "texts_with_shared_seeds")
    text = materialise(keep_matching(texts, near.select("id"), "id").groupBy("id").agg(F.min("text").alias("text"))
                       .join(near, "id"), "passage_texts")

    def align(found: DataFrame, name: str) -> DataFrame:
        found = materialise(found, f"{name}_matches")
        return materialise(found.join(text.select("id", "text"), "id")
                           .join(text.select(F.col("id").alias("source"), F.col("text").alias("source_text")), "source")
                           .mapInArrow(_align_rows(least), f"id {kind}, start_word long, end_word long, source {kind}, "
                                                           "source_start long, n_equal long"), f"{name}_passages")

    match_list = "array<struct<a: int, b: int, n: int>>"
    aligned = align(held.filter("id <> source").groupBy("id", "source")
                    .agg(F.collect_list(F.struct("at", "first_at")).alias("matches"))
                    .mapInArrow(_chain_rows(size, window, least), f"id {kind}, source {kind}, matches {match_list}")
                    .filter("size(matches) > 0"), "seed")

    lengths = (least, max(least // 2, size + window - 1))
    runs = f"h long, id {kind}, at int, n int"
    spans = aligned.groupBy("id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))
    wanted = materialise(text.join(spans, "id", "left").mapInArrow(_run_rows(size, window, lengths, True), runs), "open_runs")
    keys = materialise(wanted.select("h").distinct(), "open_run_keys")
    holders = _first_holders(keep_matching(text.mapInArrow(_run_rows(size, window, lengths, False), runs), keys, "h"))
    more = align(wanted.join(holders, "h").filter("id <> source").groupBy("id", "source")
                 .agg(F.collect_list(F.struct(F.col("at").alias("a"), F.col("first_at").alias("b"), "n")).alias("matches")), "run")
    aligned = aligned.unionByName(more).distinct()
    return aligned.withColumnsRenamed({"id": id_column, "source": f"source_{id_column}"})


def cut_passages(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``documents`` without the given passages; texts that had nothing else go."""
    names, kinds = documents.columns, documents.schema
    cuts = passages.groupBy(id_column).agg(F.collect_set(F.struct("start_word", "end_word")).alias("_cuts"))
    joined = documents.join(cuts, id_column, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], np.ones(len(batch), dtype=bool)
            for w in words(batch.column(text_column)):
                for i in range(w.hi - w.lo):
                    cut = batch.column("_cuts")[w.lo + i].as_py()
                    text = batch.column(text_column)[w.lo + i].as_py()
                    if cut:
                        raw, last, parts = text.encode(), 0, []
                        edges = w.offsets[i]
                        stop = w.first[i + 1]
                        for c in sorted(cut, key=lambda c: (c["start_word"], c["end_word"])):
                            a, b = w.first[i] + c["start_word"], min(w.first[i] + c["end_word"], stop)
                            if a < stop and b > a:
                                parts.append(raw[last:max(last, int(w.starts[a] - edges))])
                                last = max(last, int(w.ends[b - 1] - edges))
                        text = (b"".join(parts) + raw[last:]).decode().strip()
                        keep[w.lo + i] = bool(text)
                    texts.append(text)
            columns = [pa.array(texts, batch.schema.field(n).type) if n == text_column else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep))

    return joined.select(*names, "_cuts").mapInArrow(run, kinds)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one."""
    return repeated_passages(read_table(spark, root, "documents"))
