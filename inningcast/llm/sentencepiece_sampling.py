"""SentencePiece segmentations, sampled without replacement, and decoding.

A text's segmentations are the paths of a lattice of vocabulary pieces.  Pieces
never reach across the start of a word, so the lattice is a chain of small word
lattices, and the mass behind every node is known exactly.  Each path gets its
log-probability plus Gumbel noise; the paths with the largest values are a
sample without replacement.  They are found best first: the paths left after a
pick are split by the first piece in which they differ from it, each part's
largest value is drawn below the pick's, and the search goes on in the best part.
Draws depend only on the row's key and the seed.

Piece probabilities follow the rank in the vocabulary (Zipf's law), as BPE models
store merge order and no probabilities.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import read_table
from inningcast.llm.words import mix
from inningcast.llm.words import pieces as text_pieces

#: Bytes of text that are sampled at once.  Their lattice takes several hundred times as much
#: memory, and a Python worker keeps much of it during later tasks.
PIECE_BYTES = 125_000

_SPACE = 0x2581
_R = np.uint64(0x9E3779B97F4A7C15)
_R_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def _code(points: np.ndarray) -> np.ndarray:
    h = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(31))


class Lattice:
    """Hashed vocabulary of a model, and sampling over the words of many texts at once."""

    def __init__(self, model: bytes):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size())
               if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        names = [sp.id_to_piece(i) for i in ids]
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        rank = -np.log(np.arange(1, len(ids) + 258, dtype=float))
        rank -= np.log(np.exp(rank).sum())
        self.byte_score = rank[-1]
        # Every prefix of a piece is in the table, so that a search along a word can stop early.
        known = {n: (i, r) for n, i, r in zip(names, ids, rank)}
        prefixes = sorted({n[:j] for n in names for j in range(1, len(n) + 1)})
        hashes = np.array([self._hash(np.array([ord(c) for c in n])) for n in prefixes], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2 ** 64 - 1))
        self.buckets = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46)).astype(np.int32)
        self.ids = np.array([known.get(n, (-1, 0))[0] for n in prefixes], dtype=np.int32)[order]
        self.scores = np.array([known.get(n, (-1, -np.inf))[1] for n in prefixes])[order]

    @staticmethod
    def _hash(points: np.ndarray) -> np.uint64:
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points) - 1, _R)]))
        return (_code(points) * powers).sum(dtype=np.uint64)

    def _find(self, h: np.ndarray) -> np.ndarray:
        """Places of hashes in the vocabulary, -1 where there is none."""
        place = self.buckets[(h >> np.uint64(46)).view(np.int64)]
        on = np.flatnonzero(self.hashes[place] < h)
        while len(on):
            place[on] += 1
            on = on[self.hashes[place[on]] < h[on]]
        return np.where(self.hashes[place] == h, place, -1)

    def load(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Take the words at ``starts`` to ``ends``, equal ones once; returns the first node of each word.

        A node has one edge for each piece that may come next: with its length,
        the logarithm of its chance (share) and that of all others (rest).
        """
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points), _R)]))
        back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points), _R_INVERSE)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_code(points) * powers[:-1], dtype=np.uint64)])
        _, first, which = np.unique(mix((sums[ends] - sums[starts]) * back[starts]), return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        size = ends - starts
        begins = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(begins - starts, size)
        left = np.repeat(ends, size) - at
        ways, alone = [], np.ones(len(at), dtype=bool)
        fits, start, origin, shift, room = np.arange(len(at)), at, sums[at], back[at], left
        degree = np.zeros(len(at), dtype=np.int32)
        for n in range(1, len(at) + 1):
            found = self._find((sums[start + n] - origin) * shift)
            known = np.flatnonzero(found >= 0)
            found, on = found[known], known[room[known] > n]
            whole = np.flatnonzero(self.ids[found] >= 0)
            fits, longer = fits[known], (fits[on], start[on], origin[on], shift[on], room[on])
            ways.append((n, fits[whole], self.scores[found[whole]], self.ids[found[whole]]))
            degree[fits[whole]] += 1
            if n == 1:
                alone[fits[whole]] = False
            fits, start, origin, shift, room = longer
            if not len(fits):
                break
        alone = np.flatnonzero(alone)  # characters without a piece are spelled in bytes
        char = points[at]
        wide = 1 + (char[alone] > 0x7F) + (char[alone] > 0x7FF) + (char[alone] > 0xFFFF)
        ways.insert(0, (1, alone, self.byte_score * wide, np.full(len(alone), -1)))
        degree[alone] += 1

        # Nodes near the end of their word come first, so the mass behind every edge is known in time.
        owner = np.argsort(np.minimum(left, 0x7FFF).astype(np.int16), kind="stable")
        if len(left) and left.max() > 0x7FFF:
            owner = np.argsort(left, kind="stable")
        degree = degree[owner]
        opens = np.cumsum(degree) - degree
        free = np.empty(len(at), dtype=np.int64)
        free[owner] = opens
        node = np.repeat(owner, degree)
        length, score, piece = np.empty(len(node), dtype=np.int32), np.empty(len(node)), np.empty(len(node), dtype=np.int32)
        for n, nodes, scores, ids in reversed(ways):
            place = free[nodes]
            length[place], score[place], piece[place] = n, scores, ids
            free[nodes] += 1
        mass = np.zeros(len(at) + 1)
        cuts = np.searchsorted(left[owner], np.arange(1, left.max() + 2))
        share = np.empty(len(node))
        then = np.where(left[node] > length, node + length, -1)
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if lo == hi:
                continue
            edges = slice(opens[lo], opens[hi - 1] + degree[hi - 1])
            behind = score[edges] + mass[then[edges]]
            heads = opens[lo:hi] - opens[lo]
            top = np.maximum.reduceat(behind, heads)
            total = top + np.log(np.add.reduceat(np.exp(behind - np.repeat(top, degree[lo:hi])), heads))
            mass[owner[lo:hi]] = total
            share[edges] = behind - np.repeat(total, degree[lo:hi])
        chance = np.exp(share)
        likely = chance > 0.5  # one edge of a node at most; the others are added up, as 1 - chance would lose them
        others = np.repeat(np.add.reduceat(np.where(likely, 0, chance), opens), degree)
        with np.errstate(divide="ignore"):
            rest = np.log(np.where(likely, others, 1 - chance))
        until = np.cumsum(chance)
        until -= np.repeat(until[opens] - chance[opens], degree)

        self.first = np.empty(len(at), dtype=np.int64)
        self.first[owner] = opens
        self.last = self.first.copy()
        self.last[owner] += degree - 1
        self.left, self.char, self.node, self.length, self.piece = left, char, node, length, piece
        self.until, self.share, self.rest = until, share, rest
        return begins[which]

    def sample(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to the end of its word: (index in ``at``, edge) in path order."""
        start, state, found, step = np.arange(len(at)), at, [], 0
        while len(start):
            edge, last = self.first[state], self.last[state]
            draw = _uniform(keys[start] + np.uint64(step)) * self.until[last]
            on = np.arange(len(edge))
            while len(on):
                on = on[(edge[on] < last[on]) & (self.until[edge[on]] <= draw[on])]
                edge[on] += 1
            found.append((start, edge))
            length = self.length[edge]
            more = self.left[state] > length
            start, state, step = start[more], (state + length)[more], step + 1
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        start, edges = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], edges[order]

    def ids_of(self, edges: np.ndarray) -> np.ndarray:
        """Vocabulary ids of a path; characters without a piece become bytes."""
        ids = self.piece[edges]
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids
        out, last = [], 0
        for i, char in zip(unknown.tolist(), self.char[self.node[edges[unknown]]].tolist()):
            out += [ids[last:i], self.bytes[np.frombuffer(chr(char).encode(), dtype=np.uint8)]]
            last = i + 1
        return np.concatenate([*out, ids[last:]])


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> Lattice:
    """One lattice for all tasks of a worker, as hashing the vocabulary takes seconds."""
    return Lattice(model)


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix(keys * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)) >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


class _Search:
    """Best-first search over one text's lattice, a part of the path set for each step of each pick."""

    def __init__(self, lattice: Lattice, nodes: np.ndarray, key: int):
        self.lattice, self.nodes, self.key = lattice, nodes, key
        self.picks: list[np.ndarray] = []
        self.parts: list[list] = []
        self.bound = float(-np.log(-np.log(_uniform(np.array([key ^ 0x5DEECE66D], dtype=np.uint64))[0])))

    def add(self, edges: np.ndarray, words: np.ndarray, since: int, excluded: list[int]) -> None:
        """Take a pick, and split the paths that agree with it up to step ``since``."""
        lat, turn = self.lattice, len(self.picks)
        before = np.concatenate([[0.0], np.cumsum(lat.share[edges])])
        rest = lat.rest[edges[since:]]
        excluded = [*excluded, int(edges[since])]
        rest[0] = self._open(int(lat.node[edges[since]]), excluded)[2]
        mass = before[since:-1] + rest
        steps = np.arange(since, len(edges), dtype=np.uint64)
        noise = -np.log(-np.log(_uniform(np.uint64(self.key) + steps * np.uint64(64) + np.uint64(turn << 40))))
        value = np.where(np.isfinite(mass), -np.logaddexp(-self.bound, -(np.where(np.isfinite(mass), mass, 0) + noise)), -np.inf)
        self.picks.append((edges, before[-1]))
        self.parts.append([edges, words, since, excluded, value])

    def _open(self, node: int, barred: list[int]) -> tuple[int, np.ndarray, float]:
        """The edges of a node without the barred ones: (first edge, chances, logarithm of their sum)."""
        first = int(self.lattice.first[node])
        chances = np.exp(self.lattice.share[first:self.lattice.last[node] + 1])
        chances[np.array(barred) - first] = 0
        total = chances.sum()
        return first, chances, float(np.log(total)) if total > 0 else -np.inf

    def best(self) -> tuple[float, int, int]:
        """Largest value of any part left, with its pick and step."""
        return max((float(p[4].max()), i, int(p[4].argmax()) + p[2]) for i, p in enumerate(self.parts))

    def branch(self, part: int, step: int) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray, int]:
        """Leave a pick at ``step``: (kept edges, their words, edges barred there, nodes to go on from, first word)."""
        edges, words, since, excluded, value = self.parts[part]
        self.bound = float(value[step - since])
        value[step - since] = -np.inf
        lat = self.lattice
        node = int(lat.node[edges[step]])
        barred = excluded if step == since else [int(edges[step])]
        first, chances, _ = self._open(node, barred)
        until = np.cumsum(chances)
        draw = _uniform(np.array([self.key + 977 * len(self.picks)], dtype=np.uint64))[0] * until[-1]
        edge = first + int(np.searchsorted(until, draw, side="right"))
        length = int(lat.length[edge])
        word = int(words[step])
        rest = self.nodes[word + 1:]
        if lat.left[node] > length:
            rest = np.concatenate([[node + length], rest])
        else:
            word += 1
        return np.append(edges[:step], edge), np.append(words[:step], words[step]), barred, rest, word


def _segment(model, count: int, seed: int):
    """Sampled segmentations of the rows (id, text, key)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value)
        for batch in batches:
            keys = mix(batch.column("key").to_numpy().view(np.uint64) + np.uint64(seed))
            for lo, hi, data, offsets in text_pieces(batch.column("text"), PIECE_BYTES):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                found = _sample_texts(lattice, texts, keys[lo:hi], count)
                rows = [(lo + i, turn + 1, total, inclusion, ids) for i, picks in enumerate(found)
                        for turn, (total, inclusion, ids) in enumerate(picks)]
                if not rows:
                    continue
                at, turn, total, inclusion, ids = zip(*rows)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array(turn, pa.int32()),
                     pa.array(np.diff(ends).astype(np.int64)), pa.array(total), pa.array(inclusion),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))],
                    ["id", "sample", "n_pieces", "log_probability", "log_inclusion", "pieces"])
    return run


def _sample_texts(lattice: Lattice, texts: list[str], keys: np.ndarray, count: int) -> list[list[tuple]]:
    """Up to ``count`` distinct segmentations of each text: (log-probability, log of its inclusion, ids)."""
    points = np.frombuffer("".join("▁" + t for t in texts if t).replace(" ", "▁").encode("utf-32-le"), dtype=np.uint32)
    if not len(points):
        return [[(0.0, 0.0, np.zeros(0, dtype=np.int32))] for _ in texts]
    lengths = np.array([len(t) + 1 if t else 0 for t in texts])
    edges = np.concatenate([[0], np.cumsum(lengths)])
    space = points == _SPACE
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[edges[:-1][lengths > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(points))
    nodes = lattice.load(points, starts, ends)

    word_edges = np.searchsorted(starts, edges)
    searches = [_Search(lattice, nodes[a:b], int(k) >> 1) for a, b, k in
                zip(word_edges[:-1].tolist(), word_edges[1:].tolist(), keys.tolist())]
    begun = [(s, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), [], s.nodes, 0) for s in searches if len(s.nodes)]
    for turn in range(count):
        if not begun:
            break
        sizes = np.array([len(b[4]) for b in begun])
        at = np.concatenate([b[4] for b in begun])
        own = np.repeat(np.array([b[0].key for b in begun], dtype=np.uint64), sizes)
        place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        which, path = lattice.sample(at, mix(own + place.astype(np.uint64) * np.uint64(131) + np.uint64(turn << 44)))
        cuts = np.searchsorted(which, np.concatenate([[0], np.cumsum(sizes)]))
        base = np.cumsum(sizes) - sizes
        for i, (search, kept, words, excluded, _, word) in enumerate(begun):
            since = max(len(kept) - 1, 0)
            new = slice(cuts[i], cuts[i + 1])
            search.add(np.concatenate([kept, path[new]]), np.concatenate([words, which[new] - base[i] + word]), since, excluded)
        begun = []
        if turn + 1 < count:
            for search in searches:
                if len(search.nodes):
                    value, part, step = search.best()
                    if value > -np.inf:
                        kept, words, barred, rest, word = search.branch(part, step)
                        begun.append((search, kept, words, barred, rest, word))
    out = []
    for search in searches:
        if not len(search.nodes):
            out.append([(0.0, 0.0, np.zeros(0, dtype=np.int32))])
            continue
        limit = search.best()[0]
        picks = []
        for path, total in search.picks:
            over = total - limit
            inclusion = 0.0 if limit == -np.inf else over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 50)))))
            picks.append((float(total), inclusion, lattice.ids_of(path)))
        out.append(picks)
    return out


def _decode(model, pieces_column: str, text_column: str):
    """Add the texts that lists of vocabulary ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        ordinary = [not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)) for i in range(sp.get_piece_size())]
        names = [sp.id_to_piece(i) if ok else None for i, ok in enumerate(ordinary)]
        parts = [bytes([int(n[3:5], 16)]) if n and sp.is_byte(i) else (n or "").replace("▁", " ").encode() for i, n in enumerate(names)]
        size = np.array([len(p) if ok else -1 for p, ok in zip(parts, ordinary)], dtype=np.int64)
        begin = np.cumsum(np.maximum(size, 0)) - np.maximum(size, 0)
        letters = np.frombuffer(b"".join(parts), dtype=np.uint8)

        def texts_of(ids: np.ndarray, cuts: list[int]) -> Iterator[str]:
            known = np.clip(ids, 0, len(size) - 1)
            sizes = np.where(known == ids, size[known], -1)
            special = np.concatenate([[0], np.cumsum(sizes < 0)])[cuts].tolist()
            sizes = np.maximum(sizes, 0)
            ends = np.cumsum(sizes)
            raw = letters[np.arange(sizes.sum()) + np.repeat(begin[known] - ends + sizes, sizes)].tobytes()
            ends = np.concatenate([[0], ends])[cuts].tolist()
            for i in range(len(cuts) - 1):
                a, b = cuts[i:i + 2]
                try:
                    if special[i] != special[i + 1]:
                        raise ValueError("special pieces")
                    text = raw[ends[i]:ends[i + 1]].decode()
                except ValueError:  # or bytes that are no characters
                    yield sp.decode(ids[a:b].tolist())
                    continue
                yield text[1:] if a < b and names[ids[a]][0] == "▁" else text

        for whole in batches:
            for lo in range(0, len(whole), 200):
                batch = whole.slice(lo, 200)
                column = batch.column(pieces_column)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()).tolist()
                texts = texts_of(column.flatten().to_numpy(zero_copy_only=False), [0, *ends])
                texts = [t if there else None for t, there in zip(texts, column.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])
    return run


def sample_segmentations(documents: DataFrame, model_file: str, count: int = 2, seed: int = 0, decoded: bool = False,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Distinct random segmentations of every row's whole text, ``count`` or as many as there are.

    Columns: id, sample (1 is drawn first), n_pieces, log_probability,
    log_inclusion (logarithm of the estimated chance to be in the sample) and
    pieces, the vocabulary ids; with ``decoded`` also text, what the pieces
    decode to.  The draw depends on id, text and ``seed``, so
    rows that repeat both get the same.  A null or empty text has one empty
    segmentation.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = documents.schema[id_column].dataType.simpleString()
    segment, decode = _segment(model, count, seed), _decode(model, "pieces", "text")
    run = (lambda batches: decode(segment(batches))) if decoded else segment
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.xxhash64(id_column, text_column).alias("key"))
            .mapInArrow(run, f"id {kind}, sample int, n_pieces long, log_probability double, log_inclusion double, "
                             "pieces array<int>" + (", text string" if decoded else ""))
            .withColumnRenamed("id", id_column))


def decode_pieces(rows: DataFrame, model_file: str, pieces_column: str = "pieces", text_column: str = "text") -> DataFrame:
    """Add the text that each row's vocabulary ids stand for; null stays null."""
    with open(model_file, "rb") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())
    schema = rows.schema.fields
    return rows.mapInArrow(_decode(model, pieces_column, text_column), ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema] + [f"`{text_column}` string"]))


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document, with the 32k piece vocabulary.

    The column text holds what the pieces decode to.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(documents, path, decoded=True)


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Sampled segmentations of the whole documents table, and the texts they decode to."""
    return encode_documents(read_table(spark, root, "documents"))
