"""Near-duplicate texts: an exact Jaccard self-join over word shingles.

Two texts link when their sets of distinct word shingles have a Jaccard
similarity of at least ``percent`` / 100.  Candidates come from PartEnum
signatures.  The 64-bit feature domain is cut into partitions, finer for larger
sets; sets of similar size use the same cut.  Similar sets differ in at most k
features, so among any k + 1 partitions one holds the same features in both.
A signature is therefore the content of one partition (of the subsets of
partitions that can be enumerated, single ones need the fewest signatures), and
every set has k + 1 signatures of non-empty partitions and a few spare ones.

Groups of sets with the same signature are never expanded into pairs.  Each
group compares its members with one pivot, the member that most other sets
share signatures with.  If a and b are similar but share no feature outside a
pivot that is no larger than either, then both are similar to the pivot.  What
is left are members that share a feature outside the pivot; they form new,
smaller groups, which go through the same step with more pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inningcast.llm.common import keep_matching, merge_components, read_table
from inningcast.llm.words import mix, shingle_sets, words
from inningcast.session import RoundTables, materialise

SPARE = 8
PIVOT_GROWTH = 16


def _fingerprints(sets, n: int) -> np.ndarray:
    sums = np.zeros(len(sets.values) + 1, dtype=np.uint64)
    np.cumsum(mix(sets.values), out=sums[1:])
    return mix(sums[sets.first[1:]] - sums[sets.first[:-1]] + np.diff(sets.first).astype(np.uint64)).view(np.int64)


def _differences(size: np.ndarray, percent: int) -> np.ndarray:
    """Most features in which a set of this size can differ from a similar one."""
    return (100 - percent) * (size + 100 * size // percent) // (100 + percent)


def signatures(values: np.ndarray, first: np.ndarray, band: np.ndarray, percent: int, spare: int = SPARE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """PartEnum signatures of several ascending sets, each cut as its ``band`` says.

    A band holds the sets of 2^band to 2^(band+1) - 1 features.  Returns the
    signature, the set it belongs to, and how many signatures that set has
    beyond the k + 1 that it needs.
    """
    size = np.diff(first)
    top = 2 ** (band + 1)
    cuts = np.maximum(4 * _differences(top, percent) // 3, np.minimum(top, 32))
    owner = np.repeat(np.arange(len(size)), size)
    part = ((values >> np.uint64(32)) * cuts[owner].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(values), dtype=bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(new)
    content = np.add.reduceat(mix(values ^ np.uint64(0xA5A5)), runs) if len(runs) else np.zeros(0, dtype=np.uint64)
    owner, part = owner[runs], part[runs]
    begin = np.searchsorted(owner, np.arange(len(size) + 1))
    filled = np.diff(begin)
    need = _differences(size, percent) + 1
    take = np.minimum(filled, need + spare + need // 16)
    keep = np.arange(len(runs)) - begin[owner] < take[owner]
    place = part * np.uint64(0x9E3779B97F4A7C15) + band[owner].astype(np.uint64)
    sig, of = [mix(content[keep] + place[keep])], [owner[keep]]
    for i in np.flatnonzero(filled < need):  # too few filled partitions: empty ones count as well
        empty = np.setdiff1d(np.arange(cuts[i], dtype=np.uint64), part[begin[i]:begin[i + 1]])
        sig.append(mix(empty * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(band[i])))
        of.append(np.full(len(empty), i))
    of = np.concatenate(of)
    return np.concatenate(sig), of, np.maximum(take - need, 0)[of]


def _signature_rows(size: int, percent: int, remember: int = 500_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for w in words(batch.column(0)):
                sets = shingle_sets(w, size)
                fp = _fingerprints(sets, w.hi - w.lo)
                n = np.diff(sets.first)
                fresh = np.zeros(len(n), dtype=bool)
                for i in np.flatnonzero(n):  # copies within a task are sent once
                    if int(fp[i]) not in seen:
                        fresh[i] = True
                        if len(seen) < remember:
                            seen.add(int(fp[i]))
                values = sets.values[np.repeat(fresh, n)]
                n, fp = n[fresh], fp[fresh]
                first = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
                band = np.frexp(n.astype(float))[1].astype(np.int64) - 1
                for up in (0, 1):  # a set also meets larger ones of the next band
                    use = (100 * n // percent >= 2 ** (band + 1)) if up else np.ones(len(n), dtype=bool)
                    part = np.concatenate([[0], np.cumsum(n[use])]).astype(np.int64)
                    sig, of, spare = signatures(values[np.repeat(use, n)], part, band[use] + up, percent)
                    meta = (band[use] + up)[of] * 65536 + np.minimum(spare, 65535)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(sig.view(np.int64)), pa.array(fp[use][of]), pa.array(meta.astype(np.int32))],
                        ["g", "a", "meta"])
    return run


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text")):
                sets = shingle_sets(w, size)
                n = np.diff(sets.first)
                fp = np.where(n > 0, _fingerprints(sets, len(n)), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[w.lo:w.hi], batch.column("key")[w.lo:w.hi], pa.array(n), pa.array(fp)],
                    ["id", "key", "n_shingles", "fp"])
    return run


def _sets_by_key(keys: pa.Array, texts: pa.Array, size: int) -> dict[int, np.ndarray]:
    keys, at = np.unique(keys.to_numpy(), return_index=True)
    found, i = {}, 0
    for w in words(texts.take(pa.array(at))):
        sets = shingle_sets(w, size)
        for j in range(w.hi - w.lo):
            found[int(keys[i])] = sets.values[sets.first[j]:sets.first[j + 1]]
            i += 1
    return found


def _compare(size: int):
    none = np.zeros(0, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 500):
                batch = whole.slice(lo, 500)
                left = _sets_by_key(batch.column("a"), batch.column("text_a"), size)
                right = _sets_by_key(batch.column("p"), batch.column("text_p"), size)
                shared, outside = [], []
                for a, p, more in zip(*(batch.column(c).to_pylist() for c in ("a", "p", "more"))):
                    at = np.searchsorted(right[p], left[a])
                    same = right[p][np.minimum(at, len(right[p]) - 1)] == left[a]
                    shared.append(int(same.sum()))
                    outside.append(left[a][~same].view(np.int64) if more else none)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("p"), batch.column("more"),
                     pa.array([len(left[a]) for a in batch.column("a").to_pylist()], pa.int64()),
                     pa.array([len(right[p]) for p in batch.column("p").to_pylist()], pa.int64()),
                     pa.array(shared, pa.int64()), pa.array(outside, pa.list_(pa.int64()))],
                    ["a", "p", "more", "n_a", "n_p", "shared", "outside"])
    return run


def _candidate_groups(texts: DataFrame, size: int, percent: int, tables: RoundTables) -> DataFrame:
    """Sets that share a signature, as (group, set, members of the group).

    A set with no more signatures in groups of three or more than it has spare
    ones leaves those groups: it shares others with every similar set.  So
    common passages don't bring unrelated texts together.
    """
    rows = texts.mapInArrow(_signature_rows(size, percent), "g long, a long, meta int")
    group = "partition by g"
    rows = (rows.withColumns({"low": F.expr(f"min(a) over ({group})"), "high": F.expr(f"max(a) over ({group})"),
                              "members": F.expr(f"count(*) over ({group})")})
            .filter("low <> high").select("g", "a", "meta", "members"))
    rows = tables.store(rows, "signature_groups")
    busy = (rows.filter("members > 2").groupBy("a", "meta").count().filter("count > meta % 65536")
            .select("a", "meta"))
    kept = rows.filter("members > 2").join(busy, ["a", "meta"], "left_semi")
    return rows.filter("members = 2").unionByName(kept).select("g", "a").distinct()


def _with_component(rows: DataFrame, parts: DataFrame | None) -> DataFrame:
    if parts is None:
        return rows.withColumn("component", F.col("a"))
    return (rows.join(parts.withColumnRenamed("node", "a"), "a", "left")
            .withColumn("component", F.coalesce("component", "a")))


def _pairs_with_pivots(groups: DataFrame, parts: DataFrame | None, pivots: int, tables: RoundTables) -> DataFrame:
    """Each group's members with its pivots, the sets that are in most and largest groups.

    Groups within one component are done.  ``more`` marks pairs with the first
    pivot of a group that has members left to compare; other pairs are only
    needed across components.
    """
    rows = _with_component(tables.store(groups, "groups"), parts)
    size = (rows.groupBy("g").agg(F.count("*").alias("members"), F.min("component").alias("low"),
                                  F.max("component").alias("high"))
            .filter("low <> high").select("g", "members"))
    rows = rows.join(size, "g")
    weight = rows.groupBy("a").agg(F.sum("members").alias("weight"))
    rows = tables.store(rows.join(weight, "a"), "weighted_groups")
    order = Window.partitionBy("g").orderBy(F.desc("weight"), "a")
    first = (rows.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= pivots)
             .select("g", F.col("a").alias("p"), "turn", F.col("component").alias("other"),
                     F.col("weight").alias("heavier")))
    return (rows.join(first, "g").filter("weight < heavier or weight = heavier and a > p")
            .withColumn("more", (F.col("turn") == 1) & (F.col("members") > pivots + 1))
            .filter("more or component <> other").groupBy("a", "p").agg(F.max("more").alias("more")))


def _groups_outside(compared: DataFrame, percent: int) -> DataFrame:
    """New groups: sets that share a feature outside the pivot they were compared with.

    What a set shares with a similar one beyond the pivot makes up for what it
    lacks to be similar to the pivot.  Sets that share fewer such features with
    anyone are done; of the others, the rarest features suffice to meet.
    """
    need = f"greatest(1, ceil({percent} * (n_a + smallest) / {100 + percent}) - shared)"
    rows = compared.select("p", "a", "component", F.expr(need).alias("need"), F.explode("outside").alias("feature"))
    holders = (rows.groupBy("p", "feature").agg(F.count("*").alias("holders"), F.min("component").alias("low"),
                                             F.max("component").alias("high"))
               .filter("low <> high").select("p", "feature", "holders"))
    each = Window.partitionBy("p", "a")
    return (rows.join(holders, ["p", "feature"])
            .withColumn("spare", F.count("*").over(each) - F.col("need"))
            .withColumn("place", F.row_number().over(each.orderBy("holders", "feature")))
            .filter("spare >= 0 and place <= spare + 1")
            .select(F.xxhash64("p", "feature").alias("g"), "a").distinct())


def _compared(texts: DataFrame, key_of: DataFrame, pairs: DataFrame, size: int, tables: RoundTables) -> DataFrame:
    """Exact overlap of each pair, from the texts of the sets that occur in pairs.

    Texts are shuffled by their key once, for both sides of the pairs, and from
    there only to the pivots that they are compared with.
    """
    sets = pairs.select("a").unionByName(pairs.select(F.col("p").alias("a"))).distinct()
    sets = tables.store(key_of.join(sets, "a", "left_semi"), "pair_sets")
    found = (keep_matching(texts.select("key", "text"), sets.select("key"), "key")
             .groupBy("key").agg(F.max("text").alias("text")))
    keyed = (pairs.join(sets.withColumnRenamed("key", "key_a"), "a")
             .join(sets.select(F.col("a").alias("p"), F.col("key").alias("key_p")), "p"))
    return (keyed.join(found.select(F.col("key").alias("key_a"), F.col("text").alias("text_a")), "key_a")
            .join(found.select(F.col("key").alias("key_p"), F.col("text").alias("text_p")), "key_p")
            .select("a", "p", "more", "text_a", "text_p")
            .mapInArrow(_compare(size), "a long, p long, more boolean, n_a long, n_p long, shared long, "
                                        "outside array<long>"))


def shingle_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       size: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates for every row: (id, n_shingles, component_id).

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included.  Rows with the same set always share a component.  A
    null or empty text has no shingles and links with nothing; a text of fewer
    than ``size`` words is one shingle.  Rows with a repeated or null id are
    returned as often as they come.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                             F.xxhash64(text_column).alias("key"))
    described = materialise(texts.mapInArrow(_describe(size), "id long, key long, n_shingles long, fp long"), "sets")
    tables = RoundTables(documents.sparkSession)
    groups = _candidate_groups(texts.select("text"), size, percent, tables)
    key_of = described.filter("n_shingles > 0").groupBy(F.col("fp").alias("a")).agg(F.min("key").alias("key"))
    similar = f"100 * shared >= {percent} * (n_a + n_p - shared)"
    parts, pivots = None, 1
    pairs = tables.store(_pairs_with_pivots(groups, parts, pivots, tables), "pairs")
    while not pairs.isEmpty():
        compared = tables.store(_compared(texts, key_of, pairs, size, tables).withColumn("linked", F.expr(similar)),
                                "compared")
        parts = merge_components(parts, compared.filter("linked").select("a", F.col("p").alias("b")))

        far = _with_component(compared.filter("more"), parts)
        open_pivots = (far.groupBy("p").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.min("n_a").alias("smallest"))
                       .filter("low <> high").select("p", "smallest"))
        left = tables.store(far.join(open_pivots, "p"), "left")
        if left.isEmpty():
            break
        groups = _groups_outside(left, percent)

        # A pivot larger than one of two similar sets can just miss the other; few sets are that close to it.
        enough = f"{100 + percent} * {{}}.shared >= {percent} * (a.n_a + b.n_a)"
        near = left.filter(f"not linked and {100 + percent} * shared >= {percent} * (n_a + smallest)")
        missed = (near.alias("a").join(left.alias("b"), F.expr(
            f"a.p = b.p and a.a <> b.a and a.component <> b.component and least(a.n_a, b.n_a) < a.n_p and  {enough.format('a')} and {enough.format('b')}"))
            .select(F.col("a.a").alias("a"), F.col("b.a").alias("p"), F.lit(False).alias("more")))
        pivots *= PIVOT_GROWTH
        done, tables = tables, RoundTables(documents.sparkSession)
        pairs = tables.store(_pairs_with_pivots(groups, parts, pivots, tables).unionByName(missed)
                             .groupBy("a", "p").agg(F.max("more").alias("more")), "pairs")
        done.remove()
    tables.remove()

    lowest = described.filter("n_shingles > 0").groupBy(F.col("fp").alias("a")).agg(F.min("id").alias("lowest"))
    lowest = _with_component(lowest, parts)
    least = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    lowest = materialise(lowest.join(least, "component").select(F.col("a").alias("fp"), "component_id"), "component_ids")
    return (described.join(lowest, "fp", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document: five words, similarity 0.8."""
    return shingle_components(read_table(spark, root, "documents"))
