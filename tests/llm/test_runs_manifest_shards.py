"""Periodic runs, Merkle manifests and shards against plain versions on small made-up rows."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from inningcast.llm.merkle import add_proofs, fold_proof, leaf_digest
from inningcast.llm.periodic_runs import periodic_runs
from inningcast.llm.sharding import assign_shards, document_shards, equal_shards


def made_up_repetitions(n=150, seed=8):
    """Invented word rows with repeated stretches of many periods, and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "A a A a A a A a", "x\x0bx\x0cx\rx x x", "ab ab " * 7, "b c " * 4000]
    for _ in range(n):
        letters = rng.choice(["ab", "abc", "abcdefghijklmnop"])
        words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice(letters) for _ in range(rng.randint(1, 30))]
            at = rng.randint(0, len(words))
            words[at:at] = (unit * 8)[:rng.randint(2 * len(unit), 8 * len(unit))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    return list(enumerate(texts)) + [(3, "a"), (None, "q " * 9)]


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(6, 4 * q) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, q))
            i += 1
    return sorted(found)


def test_runs_match_a_scan_of_every_distance(spark):
    texts = made_up_repetitions()
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, id string, runs string").repartition(3)
    got = collections.Counter((r["doc_id"], r["n_words"], tuple(tuple(x) for x in r["runs"]), r["collapsed"])
                              for r in periodic_runs(frame).collect())
    want, hits = collections.Counter(), 0
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        hits += len(runs)
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        want[(i, len(words), tuple(runs), " ".join(w for j, w in enumerate(words) if j not in dropped))] += 1
    assert got == want and hits > 100
    assert periodic_runs(frame.limit(0)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(digests):
    """All levels of a tree of sixteen children a node, leaves first."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proof(levels, i):
    out = []
    for level in levels[:-1]:
        group = level[i // 16 * 16:i // 16 * 16 + 16]
        out.append(("".join(group[:i % 16]), "".join(group[i % 16 + 1:])))
        i //= 16
    return out


@pytest.mark.parametrize("sizes", [{"a": 5000, None: 17, "b": 1, "": 16, "é": 300}, {"a": 1}, {"a": 40}, {"a": 1, "b": 1},
                                   {str(i): 1 + i % 3 for i in range(300)}])
def test_manifest_matches_a_tree_built_by_hand(spark, sizes):
    rows = [(i, g, f"text {i}" if i % 7 else None) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit(1)).repartition(5)
    frame = frame.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = {r["doc_id"]: r for r in add_proofs(frame).withColumn("folded", fold_proof(F.col("leaf"), F.col("siblings"))).collect()}

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = collections.defaultdict(list)
    for i, g, t in sorted(rows, key=lambda r: r[0]):
        groups[g].append((i, sha(value(i), value(g), value(t))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_levels([d for _, d in groups[g]]) for g in names}
    upper = plain_levels([trees[g][-1][0] for g in names])
    assert len(got) == len(rows)
    for k, g in enumerate(names):
        for j, (i, leaf) in enumerate(groups[g]):
            r = got[i]
            proof = plain_proof(trees[g], j) + plain_proof(upper, k)
            assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf, trees[g][-1][0], upper[-1][0], upper[-1][0])
            assert [tuple(s) for s in r["siblings"]] == proof and r["tree"] == 1


def test_manifest_of_repeated_and_missing_rows(spark):
    """Rows that are alike are leaves of their own; an altered row doesn't lead to the root; no rows give none."""
    frame = spark.createDataFrame([(None, None)] * 20 + [(7, "a")] * 20, "doc_id long, source string")
    frame = frame.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"))).withColumn("subroot", F.lit("old"))
    proved = add_proofs(frame).withColumn("ok", fold_proof(F.col("leaf"), F.col("siblings")) == F.col("root"))
    proved = proved.withColumn("bad", fold_proof(F.sha2(F.lit("altered"), 256), F.col("siblings")) == F.col("root"))
    rows = proved.collect()
    assert len(rows) == 40 and all(r["ok"] and not r["bad"] and r["subroot"] != "old" for r in rows)
    assert add_proofs(frame.limit(0)).columns == add_proofs(frame).columns and add_proofs(frame.limit(0)).count() == 0


def test_shards_follow_weights_and_move_few_records(spark):
    frame = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"), F.lit(1).alias("order"))
    frame = frame.unionByName(frame.limit(500)).unionByName(frame.limit(100).withColumn("doc_id", F.lit(None).cast("long")))
    few = assign_shards(frame, {0: 1.0, 1: 2.0, 5: 1.0})
    rows = few.collect()
    assert len(rows) == 20600
    shard_of, slots, count = {}, collections.defaultdict(list), collections.Counter()
    for r in rows:
        assert shard_of.setdefault(r["doc_id"], r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
    count.update(s for k, s in shard_of.items() if k is not None)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(count[1] / 20000 - 0.5) < 0.02 and abs(count[0] / 20000 - 0.25) < 0.02
    grown = {r["doc_id"]: r["shard"] for r in assign_shards(frame, {0: 1.0, 1: 2.5, 5: 1.0, 6: 1.0}).collect()}
    moved = {k: s for k, s in grown.items() if s != shard_of[k]}
    assert moved and set(moved.values()) <= {1, 6}
    assert assign_shards(frame.limit(0), equal_shards(3)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(frame, {0: 0.0})


def test_document_shards_cover_the_table(spark, small_root):
    rows = document_shards(spark, small_root).collect()
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 8 for i, t in documents.items()}
    assert {r["shard"] for r in rows} <= set(range(24)) and all(r["grown_shard"] in (r["shard"], 24) for r in rows)
