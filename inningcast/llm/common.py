"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.session import materialise

BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed text table, with the columns its file declares."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def first_row_id() -> int:
    """Start of the row numbers that this task may give out; no other task's overlap."""
    return TaskContext.get().partitionId() << 33


def keep_matching(rows: DataFrame, keys: DataFrame, on: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``on`` occurs in ``keys`` (one column of longs, already stored).

    Up to ``broadcast_rows`` keys go to every task, so that the large side is
    filtered where it is read; beyond that both sides are shuffled.
    """
    if keys.count() <= broadcast_rows:
        keys = F.broadcast(keys)
    return rows.join(keys, on, "left_semi")


def _points_at_roots(edges: DataFrame) -> bool:
    """Does every node of the edges (u, v) have either one edge up or only edges down?"""
    ends = (edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    between = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1")
    return between.count() == 0


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph as (node, component), the smallest node naming it.

    Alternates two star steps: first every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones, until the edges point
    straight at the smallest node.  Work per step is linear in the edges, every
    step is stored, and nothing but a count reaches the driver.
    Nodes without a link are not returned.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter("u <> v").distinct())
    edges = materialise(edges, "components")
    while not _points_at_roots(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = (both.join(low, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        edges = materialise(small, "components")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def merge_components(parts: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components (node, component) after more links (a, b) came in.

    Only links between different components count, and they are followed from
    component to component, so later calls work on few rows.
    """
    if parts is None:
        return materialise(connected_components(links), "component_of")
    for end in ("a", "b"):
        known = parts.select(F.col("node").alias(end), F.col("component").alias("known"))
        links = links.join(known, end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    links = materialise(links.filter("a <> b").distinct(), "component_links")
    if links.isEmpty():
        return parts
    moved = materialise(connected_components(links), "moved_components")
    target = moved.select(F.col("node").alias("component"), F.col("component").alias("target"))
    kept = (parts.join(target, "component", "left")
            .select("node", F.coalesce("target", "component").alias("component")))
    return materialise(kept.unionByName(moved.join(parts, "node", "left_anti")), "component_of")
