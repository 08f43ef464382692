"""Token counts of whole texts without encoding them.

A byte-level BPE tokenizer never merges across the start of a word, so a text's
count is the sum over its pre-tokens.  Every distinct pre-token of the corpus is
encoded once.  Documents then join their pre-token frequencies with those
counts: pre-tokens that many texts use are looked up in a table of bounded size
that every task holds, the others in a shuffled join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import first_row_id, read_table
from inningcast.llm.words import Words, words
from inningcast.session import materialise

HEAD_ROWS = 1_000_000
REMEMBERED = 300_000
PIECE_BYTES = 300_000

# Characters beyond ASCII that the split pattern takes for white space, in UTF-8.
_WIDE_SPACES = [c.encode() for c in "\x85\xa0     　"] + [
    chr(c).encode() for c in range(0x2000, 0x200B)]


def _whole_texts(texts: pa.Array, special: list[str]) -> np.ndarray:
    """Texts whose pre-tokens depend on more than ASCII white space; they are encoded as a whole."""
    found = np.zeros(len(texts), dtype=bool)
    binary = texts.cast(pa.large_binary())
    for pattern in [s.encode() for s in special] + _WIDE_SPACES:
        found |= pc.match_substring(binary, pattern).to_numpy(zero_copy_only=False)
    return found


def _pretokens(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of each pre-token: a word with its space, or white space of its own.

    Of a run of white space, the last character goes with the next word if it
    is a space and stands alone if not; the characters before it stay together.
    """
    text = w.text_of
    previous = np.empty(len(w.starts), dtype=np.int64)
    previous[1:] = w.ends[:-1]
    opening = w.first[:-1][w.counts > 0]
    previous[opening] = w.offsets[:-1][w.counts > 0]
    gap = w.starts - previous
    spaced = (gap > 0) & (w.data[np.maximum(w.starts - 1, 0)] == 32)
    long, alone = gap > 1, (gap > 0) & ~spaced
    last = np.where(w.counts > 0, w.ends[np.maximum(w.first[1:] - 1, 0)] if len(w.ends) else 0, w.offsets[:-1])
    tail = np.flatnonzero(w.offsets[1:] > last)
    return (np.concatenate([text, text[long], text[alone], tail]),
            np.concatenate([w.starts - spaced, previous[long], w.starts[alone] - 1, last[tail]]),
            np.concatenate([w.ends, w.starts[long] - 1, w.starts[alone], w.offsets[1:][tail]]))


def _ordinary(texts: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray]:
    texts = texts.fill_null("")
    whole = _whole_texts(texts, special)
    return pc.if_else(pa.array(whole), "", texts), whole


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that copies of their columns stay small."""
    for batch in batches:
        for lo in range(0, len(batch), rows):
            yield batch.slice(lo, rows)


def _distinct(special: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches):
            for w in words(_ordinary(batch.column(0), special)[0], fold=False, piece_bytes=PIECE_BYTES):
                _, start, end = _pretokens(w)
                h, at = np.unique(w.hash_ranges(start, end).view(np.int64), return_index=True)
                new = np.fromiter((x not in seen for x in h.tolist()), dtype=bool, count=len(h))
                if len(seen) < REMEMBERED:
                    seen.update(h[new].tolist())
                raw = w.data.tobytes()
                at = at[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[new]), pa.array([raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())],
                                                pa.string())], ["h", "pretoken"])
    return run


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    """One tokenizer for all tasks of a worker; each further one would keep about 20 MB for good."""
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer_json)


def _encode_counts(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in _slices(batches):
            found = tokenizer.encode_batch_fast(batch.column("pretoken").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column("h"), batch.column("tasks"),
                                              pa.array([len(x) for x in found], pa.int32())], ["h", "tasks", "pieces"])
    return run


def _document_rows(tokenizer_json: str, special: list[str], head):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        known, pieces = head.value
        row = first_row_id()
        for batch in _slices(batches):
            texts, whole = _ordinary(batch.column("text"), special)
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            for w in words(texts, fold=False, piece_bytes=PIECE_BYTES):
                text, start, end = _pretokens(w)
                h = w.hash_ranges(start, end).view(np.int64)
                distinct, back, times = np.unique(h, return_inverse=True, return_counts=True)
                at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
                hit = known[at] == distinct if len(known) else np.zeros(len(distinct), dtype=bool)
                counts = np.where(hit, pieces[at], 0) if len(known) else np.zeros(len(distinct), dtype=np.int64)
                total = np.bincount(text, weights=counts[back], minlength=w.hi - w.lo).astype(np.int64)
                for i in np.flatnonzero(whole[w.lo:w.hi]):
                    total[i] = len(tokenizer.encode(batch.column("text")[w.lo + int(i)].as_py(), add_special_tokens=False))
                rare = np.flatnonzero(~hit[back])
                rare = rare[np.argsort(text[rare], kind="stable")]
                first = np.searchsorted(text[rare], np.arange(w.hi - w.lo + 1))
                n = w.hi - w.lo
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column("id")[w.lo:w.hi], size[w.lo:w.hi].cast(pa.int64()),
                     pa.array(total), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(h[rare]))],
                    ["row", "id", "n_bytes", "tokens", "rare"])
                row += n
    return run


def _head(counted: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The pre-tokens found by most tasks, ``rows`` at most, sorted by hash."""
    cut, total = None, 0
    for r in counted.groupBy("tasks").count().orderBy(F.desc("tasks")).toLocalIterator():
        total += r["count"]
        if total > rows:
            break
        cut = r["tasks"]
    if cut is None:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    table = counted.filter(F.col("tasks") >= cut).select("h", "pieces").toArrow()
    h, pieces = table["h"].to_numpy(), table["pieces"].to_numpy()
    order = np.argsort(h)
    return h[order], pieces[order]


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 head_rows: int = HEAD_ROWS) -> DataFrame:
    """Tokens of every row's whole text: (id, n_bytes, n_tokens).

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON.  Counts equal the
    library's own, special strings inside texts included, without tokens added
    at the start or end.  Null counts as empty; repeated rows stay.
    ``head_rows`` bounds the table that every task holds, not the result.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    distinct = (texts.select("text").mapInArrow(_distinct(special), "h long, pretoken string")
                .groupBy("h").agg(F.first("pretoken").alias("pretoken"), F.count("*").alias("tasks")))
    counted = materialise(distinct.mapInArrow(_encode_counts(tokenizer_json), "h long, tasks long, pieces int"), "pretokens")
    head = spark.sparkContext.broadcast(_head(counted, head_rows))
    kind = documents.schema[id_column].dataType.simpleString()
    rows = materialise(texts.mapInArrow(_document_rows(tokenizer_json, special, head),
                                        f"row long, id {kind}, n_bytes long, tokens long, rare array<long>"), "token_rows")
    rare = (rows.select("row", F.explode("rare").alias("h")).groupBy("row", "h").agg(F.count("*").alias("times"))
            .join(counted, "h").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more")))
    return (rows.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_column), "n_bytes",
                    (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens")))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read_table(spark, root, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > limit))
