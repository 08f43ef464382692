"""Shards by weighted rendezvous hashing.

Every record draws a value for every shard from a hash of its key and the
shard's number, scaled by the shard's weight, and goes to the shard with the
largest value.  A shard that is added or grows only takes records for itself, and
a shard that goes only gives up its own; all others stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import read_table
from inningcast.operators.positions import global_positions, hash_bucket
from inningcast.session import materialise

SHARDS = 24


def equal_shards(n: int) -> dict[int, float]:
    """Shards 0 to n - 1 of equal weight."""
    return {i: 1.0 for i in range(n)}


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key; ``weights`` maps shard numbers to positive weights.

    The share of keys that a shard gets is its share of all weights.  Ties, which
    only equal hashes could give, go to the smaller number.  Null is a key like any other.
    """
    if not weights or not all(w > 0 and math.isfinite(w) for w in weights.values()):
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items())])
    # The upper 53 bits of the hash as a number between 0 and 1, never 0 or 1.
    draw = lambda s: (F.shiftrightunsigned(F.xxhash64(key, s.shard), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    values = F.transform(shards, lambda s: F.struct((s.weight / -F.log(draw(s))).alias("value"), (-s.shard).alias("shard")))
    return (-F.array_max(values).getField("shard")).cast("int")


def number_in_shards(assigned: DataFrame, shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into 1,024 parts by a hash of a row number, so neither a large
    shard nor a key that many rows share is numbered in one task.  The order
    within a shard is a random one.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in assigned.columns if c != slot_column])
    rows = materialise(assigned.select(F.col(shard_column).alias("shard"), kept.alias("row"),
                                       F.monotonically_increasing_id().alias("n")), "shard_rows")
    rows = rows.withColumn("order", F.xxhash64("n"))
    numbered = global_positions(rows, ["order", "n"], hash_bucket(F.col("order")), group=["shard"], pos_col="slot", start=0)
    return numbered.select("row.*", F.col("slot").alias(slot_column))


def assign_shards(records: DataFrame, weights: Mapping[int, float], key_column: str = "doc_id") -> DataFrame:
    """Add shard and slot, a gapless number within the shard, to every record.

    The shard depends on the key and the weights alone, so rows that share a key
    stay together; rows without a key share a shard too.  Columns of the input
    named shard or slot are replaced.
    """
    return number_in_shards(records.withColumn("shard", rendezvous_shard(F.col(key_column), weights)))


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Every document with its shard, and the one it would have with one shard more.

    A document takes its UTF-8 bytes and eight more; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), equal_shards(shards + 1)).alias("grown_shard"))
    return (assign_shards(records, equal_shards(shards))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
