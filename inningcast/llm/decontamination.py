"""Benchmark items inside training texts, by size-partitioned MinHash containment.

A short item fills only a small part of a long text, so similarity of the two
says nothing; what counts is how many of the item's word shingles the text
holds.  Items are put into classes of similar size.  Each class keeps as many of
an item's smallest shingle hashes as the class needs: with m of n shingles
allowed to be missing, m + 1 of the smallest always leave one that the text
holds.  Texts that hold none are done; the others are verified against all of
the item's shingles.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import BROADCAST_ROWS, keep_matching, read_table
from inningcast.session import materialise

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _shingled(rows: DataFrame, keep: list[str], sizes: list[int]) -> DataFrame:
    """One row per word shingle of ``text``, of each of the ``sizes``; punctuation and case don't count."""
    def shingles(size: int) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size("w") - size),
                           lambda i: F.xxhash64(*[F.get("w", i + j) for j in range(size)]))
        return F.when(F.size("w") >= size, each).otherwise(F.array().cast("array<bigint>"))

    found = [shingles(size) for size in sizes]
    return (rows.select(*keep, F.split(F.lower("text"), _SEPARATORS).alias("w"))
            .select(*keep, F.explode(F.concat(*found) if len(found) > 1 else found[0]).alias("h")))


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` for every task if they are few enough, else as they are, to be shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def find_contained(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """Texts that hold at least ``percent`` of an item's shingles: (id, item, n_shingles, n_found, containment).

    One row per text and item.  An item of fewer than ``size`` words is one
    shingle, found where its words stand together; take such items out first if
    common phrases shouldn't count.  Null texts and items without a word hold
    nothing and are never found.  Of rows that repeat id and text, one is returned.
    """
    ids = items.select(F.col(item_column).alias("item"), F.trim(F.regexp_replace(item_text_column, _SEPARATORS, " ")).alias("text"))
    n_words = F.when(F.col("text") != "", F.size(F.split("text", " ")))
    ids = ids.withColumn("size", F.least(n_words, F.lit(size)))
    sizes = sorted({size} | {r[0] for r in ids.select("size").distinct().collect() if r[0]})
    grams = reduce(DataFrame.unionByName, [_shingled(ids.filter(F.col("size") == n), ["item"], [n]) for n in sizes]).distinct()
    total = grams.groupBy("item").agg(F.count("*").alias("n_shingles"))
    grams = materialise(grams.join(total, "item"), "item_shingles")
    size_class = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    sketch = (grams.withColumn("keep", F.floor(size_class * (100 - percent) / 100) + 1)
              .groupBy("item").agg(F.sort_array(F.collect_list("h")).alias("hashes"), F.first("keep").alias("keep"))
              .select(F.explode(F.slice("hashes", F.lit(1), F.col("keep").cast("int"))).alias("h")).distinct())
    sketch = materialise(sketch, "item_sketches")

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.xxhash64(text_column).alias("key"))
    near = materialise(_shingled(texts, ["key"], sizes).join(_small(sketch), "h", "left_semi").select("key").distinct(),
                       "candidate_texts")
    found = (_shingled(keep_matching(texts, near, "key"), ["id", "key"], sizes).join(_small(grams), "h")
             .groupBy("id", "key", "item", "n_shingles").agg(F.count_distinct("h").alias("n_found"))
             .filter(100 * F.col("n_found") >= percent * F.col("n_shingles")))
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "n_shingles", "n_found",
                        (F.col("n_found") / F.col("n_shingles")).alias("containment"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contained(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
