"""Global order without a single partition.

``row_number()`` over an unpartitioned window moves every row into one task.
Here a coarse bucket key that is monotone in the order (a date, the top bits
of a hash, a score range) splits the rows: rows are counted per bucket, the
small table of counts gets cumulative offsets, and each row's position is its
bucket's offset plus its row number inside the bucket.  The same two-level
scan gives prefix sums for ROC curves and AUC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cumulative_offsets(counts: DataFrame, group: Sequence[str], bucket: str,
                        cols: Sequence[str], totals: bool = False) -> DataFrame:
    # The counts table has one row per (group, bucket): its size is bounded by
    # the number of buckets, not by the data.
    w = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    extra = [F.sum(c).over(everything).alias(f"total_{c}") for c in cols] if totals else []
    return counts.select(*group, bucket, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}")
                                          for c in cols], *extra)


def global_positions(df: DataFrame, order: Sequence[str | Column], bucket: Column,
                     group: Sequence[str] = (), pos_col: str = "position",
                     start: int = 1) -> DataFrame:
    """Add each row's position in ``order`` (within ``group`` if given).

    ``bucket`` must be non-decreasing in ``order``.  Positions start at
    ``start`` and are exact; the order must be total (unique tie-break).
    """
    g = list(group)
    d = df.withColumn("_b", bucket).withColumn("_one", F.lit(1))
    counts = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_one"))
    offsets = _cumulative_offsets(counts, g, "_b", ["_one"])
    in_bucket = Window.partitionBy(*g, "_b").orderBy(*order)
    return (d.join(F.broadcast(offsets), [*g, "_b"])
            .withColumn(pos_col, (F.col("_off__one") + F.row_number().over(in_bucket)
                                  - F.lit(1 - start)).cast("bigint"))
            .drop("_b", "_one", "_off__one"))


def prefix_sums(df: DataFrame, order: str, bucket: Column, cols: Sequence[str],
                inclusive: bool = False) -> DataFrame:
    """Running sums of ``cols`` in ascending ``order`` (one row per distinct
    ``order`` value expected), added as ``cum_<col>``, and grand totals as
    ``total_<col>``."""
    d = df.withColumn("_b", bucket)
    totals = d.groupBy("_b").agg(*[F.sum(c).alias(c) for c in cols])
    offsets = _cumulative_offsets(totals, [], "_b", cols, totals=True)
    hi = 0 if inclusive else -1
    w = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, hi)
    out = d.join(F.broadcast(offsets), "_b")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out.drop("_b", *[f"_off_{c}" for c in cols])


def hash_key(cols: Sequence[str], seed: int) -> Column:
    """Deterministic pseudo-random order key from row keys and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """Top bits of a 64-bit hash: monotone in the hash, ``2**bits`` buckets."""
    return F.shiftright(h, 64 - bits)
