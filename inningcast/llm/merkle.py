"""Merkle manifests: one digest for a whole table, and a proof for every row.

Rows are leaves.  Those of one group lie in a fixed order, and every sixteen
neighbours are hashed into one node, level by level, until one node is left; the
groups' last nodes form a tree of their own in the same way.  A row's proof is
the digests beside its way to the root.

Sixteen siblings share the way above them, so proofs are kept once per node.
Each node starts with the segment to its parent.  Joined with the table itself,
it takes over the segment of the node that its own one ends at, which doubles the
distance covered; after a few joins every segment reaches the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningcast.session import materialise

ARITY = 16
MAX_COPIES = 1 << 16
SEGMENT = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; null is a lone dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold_proof(digest: Column, siblings: Column) -> Column:
    """The root that a digest and the digests beside its way lead to."""
    return F.aggregate(siblings, digest, lambda h, s: F.sha2(F.concat(s.before, h, s.after), 256))


def _positions(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Number the groups, and the rows within each: (rows with tree, pos and size, groups, largest size).

    ``rows`` has the columns group_key, order_key, digest and row.  They are
    sorted over all tasks, so a group of any size is spread over many.  One line
    per task reaches the driver, which adds up what groups hold in earlier tasks.
    """
    order = [F.col("group_key").asc_nulls_first(), "order_key", "digest", "tie"]
    rows = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order)
    rows = materialise(rows.withColumn("part", F.spark_partition_id()), "merkle_leaves")
    own = Window.partitionBy("part", "group_key")
    rows = (rows.withColumn("nth_group", F.dense_rank().over(Window.partitionBy("part").orderBy(order[0])))
            .withColumn("nth_row", F.row_number().over(own.orderBy(*order[1:])))
            .withColumn("n", F.count("*").over(own)))
    parts = rows.groupBy("part").agg(
        F.min(F.struct("nth_group", "n", "group_key")).alias("first"), F.max(F.struct("nth_group", "n", "group_key")).alias("last"))
    groups, sizes, edges, previous = 0, {}, [], None
    for r in sorted(parts.collect(), key=lambda r: r["part"]):
        first, last = r["first"], r["last"]
        if previous is not None and previous == (first["group_key"],):
            groups -= 1
        edges.append((r["part"], groups, sizes.get(groups, 0), last["nth_group"]))
        sizes[groups] = sizes.get(groups, 0) + first["n"]
        groups += last["nth_group"]
        if last["nth_group"] > 1:
            sizes[groups - 1] = last["n"]
        previous = (last["group_key"],)
    spark = rows.sparkSession
    edges = spark.createDataFrame([(p, g, before, sizes[g], last, sizes[g + last - 1]) for p, g, before, last in edges],
                                  "part int, first_group long, before long, first_size long, last_group int, last_size long")
    rows = rows.join(F.broadcast(edges), "part")
    opening = F.col("nth_group") == 1
    size = F.when(opening, F.col("first_size")).when(F.col("nth_group") == F.col("last_group"), F.col("last_size")).otherwise(F.col("n"))
    placed = rows.select((F.col("first_group") + F.col("nth_group") - 1).alias("tree"),
                         (F.col("nth_row") - 1 + F.when(opening, F.col("before")).otherwise(0)).alias("pos"),
                         size.alias("size"), "digest", "row")
    placed = materialise(placed, "merkle_leaves")
    return placed, groups, placed.agg(F.max("size")).first()[0] or 0


def _grow(nodes: DataFrame, largest: int, height: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash neighbours together until each tree has one node: (nodes by level, last nodes).

    Nodes have tree, pos, size (nodes of the tree at this level), id (null for a
    leaf), height and digest; inner ones also have members, their children.
    """
    levels, tops = [], [nodes.filter("size = 1").select("tree", "id", "height", "digest")]
    while largest > 1:
        largest, height = -(-largest // ARITY), height + 1
        nodes = (nodes.filter("size > 1")
                 .groupBy("tree", F.expr(f"pos div {ARITY}").alias("pos"))
                 .agg(F.first(F.expr(f"(size + {ARITY - 1}) div {ARITY}")).alias("size"), (F.max("height") + 1).alias("height"),
                      F.array_sort(F.collect_list(F.struct("pos", "digest", "id", "height"))).alias("members")))
        nodes = (nodes.withColumn("id", F.concat_ws("/", "tree", F.lit(height), "pos"))
                 .withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256)))
        nodes = materialise(nodes, "merkle_nodes")
        levels.append(nodes)
        tops.append(nodes.filter("size = 1").select("tree", "id", "height", "digest"))
    return levels, tops


def _beside(digests: Column, slot: Column) -> Column:
    """The digests before and after one of several siblings."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice(digests, slot + 2, F.lit(ARITY)), "").alias("after"))


def _ways_to_root(nodes: DataFrame, root: str) -> DataFrame:
    """(id, siblings, subroot) of every inner node, by pointer jumping.

    Many nodes end at the same ancestor.  Once the distance exceeds two, ancestors
    are copied so that each copy serves a few hundred of them.
    """
    child = nodes.select(F.col("id").alias("up"), "tree", F.col("members.digest").alias("digests"),
                         F.posexplode("members").alias("slot", "child")).filter("child.id is not null")
    ways = child.select(F.col("child.id").alias("id"), F.when(F.col("up") != root, F.col("up")).alias("up"),
                        F.array(_beside(F.col("digests"), F.col("slot"))).alias("siblings"),
                        F.when((F.col("tree") < 0) & ~F.col("child.id").startswith("-1/"), F.col("child.digest")).alias("subroot"),
                        F.col("child.height").alias("height"))
    top = nodes.filter(F.col("id") == root).select("id", F.lit(None).cast("string").alias("up"),
                                                   F.array().cast(SEGMENT).alias("siblings"), F.lit(None).cast("string").alias("subroot"), "height")
    ways = materialise(ways.unionByName(top), "merkle_ways")
    distance = 1
    while not ways.filter("up is not null").isEmpty():
        copies = min(MAX_COPIES, ARITY ** max(0, distance - 2))
        above = (ways.filter(F.col("height") > distance)
                 .select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("siblings").alias("more"),
                         F.col("subroot").alias("above"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")))
        jumped = (ways.filter("up is not null").withColumn("copy", F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int"))
                  .join(above, ["up", "copy"])
                  .select("id", F.col("next").alias("up"), F.concat("siblings", "more").alias("siblings"),
                          F.coalesce("subroot", "above").alias("subroot"), "height"))
        ways = materialise(jumped.unionByName(ways.filter("up is null")), "merkle_ways")
        distance *= 2
    return ways.drop("up", "height")


def add_proofs(rows: DataFrame, digest_column: str = "leaf", group_column: str = "source", order_column: str = "doc_id") -> DataFrame:
    """Add subroot (of the row's group), root and siblings, the proof, to every row.

    Groups are ordered by their name in UTF-8, null first; rows of a group by
    ``order_column``, null first, and then by digest, so rows that are alike are
    leaves of their own and interchangeable.  An array entry of siblings holds the
    digests before and after the way at one level.  A table of one row is its own
    root with an empty proof; an empty table gives no rows.  Columns of the input
    that bear one of the new names are replaced.
    """
    new = ("subroot", "root", "siblings")
    kept = [c for c in rows.columns if c not in new]
    packed = rows.select(F.col(group_column).alias("group_key"), F.col(order_column).alias("order_key"),
                         F.col(digest_column).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    leaves, groups, largest = _positions(packed)
    no_id = F.lit(None).cast("string").alias("id")
    levels, tops = _grow(leaves.select("tree", "pos", "size", no_id, F.lit(0).alias("height"), "digest"), largest, 0)
    if groups > 1:
        subroots = reduce(DataFrame.unionByName, tops)
        upper, tops = _grow(subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                            F.lit(groups).cast("long").alias("size"), "id", "height", "digest"), groups, 0)
        levels += upper
    if not levels:
        return leaves.select("row.*", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast(SEGMENT).alias("siblings"))
    root = levels[-1].select("id", "digest").first()
    nodes = reduce(DataFrame.unionByName, levels)
    ways = _ways_to_root(nodes, root["id"])
    parents = (nodes.filter(F.exists("members", lambda m: m.id.isNull()))
               .select("id", F.col("members.digest").alias("digests")).join(ways, "id"))
    alone = F.col("size") == 1
    placed = leaves.withColumn("id", F.when(alone, F.concat(F.lit("-1/1/"), F.expr(f"tree div {ARITY}").cast("string")))
                               .otherwise(F.concat_ws("/", "tree", F.lit(1), F.expr(f"pos div {ARITY}"))))
    slot = (F.when(alone, F.col("tree")).otherwise(F.col("pos")) % ARITY).cast("int")
    proved = placed.join(parents, "id")
    return proved.select("row.*", F.when(alone, F.col("digest")).otherwise(F.coalesce("subroot", F.lit(root["digest"]))).alias("subroot"),
                         F.lit(root["digest"]).alias("root"),
                         F.concat(F.array(_beside(F.col("digests"), slot)), "siblings").alias("siblings"))
