"""Point-in-time window operators that survive skewed entities.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one
task.  When one club or pitcher holds a large share of the rows that task
becomes the job.  The operators here keep results exact while bounding the
rows any task sees:

* :func:`entity_positions` numbers rows within their entity (0-based) from a
  small table of per-(entity, chunk) counts, where ``chunk`` is a coarse key
  that grows with the order (a month).  Offsets come from a window over that
  small table, the row numbers from windows over (entity, chunk).
* :func:`bounded_frame` evaluates row frames that look back at most ``back``
  rows.  Rows are cut into buckets of ``rows_per_bucket`` positions; the
  ``back`` rows before each bucket are copied into it as a halo, so every
  frame is complete inside its bucket.
* :func:`asof_last` carries the latest right-hand row to each left-hand row
  of the same entity, strictly earlier in time, with a two-level scan over the
  same buckets.

Frames count rows, not days; ties in the order must be broken by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ColumnFn = Callable[[WindowSpec], Column]

DEFAULT_ROWS_PER_BUCKET = 65_536


def month_chunk(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c) * 12 + F.month(c)


def entity_positions(df: DataFrame, entity: Sequence[str], order: Sequence[str | Column],
                     chunk: Column, pos_col: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row within its entity by ``order``.

    ``chunk`` must be non-decreasing in ``order`` (for example the month of
    the row's date).
    """
    ent = list(entity)
    # One shuffle by (entity, chunk): the counts, the join back and the
    # in-chunk row numbers all reuse it; only the small offsets table moves.
    d = df.withColumn("_chunk", chunk).repartition(*ent, "_chunk")
    counts = d.groupBy(*ent, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*ent).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*ent, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_chunk = Window.partitionBy(*ent, "_chunk").orderBy(*order)
    return (d.join(offsets, [*ent, "_chunk"])
            .withColumn(pos_col, F.col("_offset") + F.row_number().over(in_chunk) - 1)
            .drop("_offset", "_chunk"))


def bounded_frame(df: DataFrame, entity: Sequence[str], order: Sequence[str | Column],
                  chunk: Column, back: int, columns: dict[str, ColumnFn],
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Evaluate window expressions whose frames reach at most ``back`` rows back.

    ``columns`` maps an output name to a function of a window spec that is
    partitioned and ordered already; the function adds its own
    ``rowsBetween(lo, hi)`` with ``-back <= lo <= hi <= 0``.
    """
    ent = list(entity)
    b = rows_per_bucket
    pos = entity_positions(df, ent, order, chunk)
    # A row at offset o in its bucket is needed by the bucket s ahead when
    # o >= s * b - back; s = 0 is the row's own bucket.
    reach = -(-back // b) if back > 0 else 0
    offset = F.col("_pos") % F.lit(b)
    shifts = F.filter(F.array(*[F.lit(s) for s in range(reach + 1)]),
                      lambda s: offset >= s * F.lit(b) - F.lit(back))
    shifted = (pos.withColumn("_shift", F.explode(shifts))
               .withColumn("_bucket", F.floor(F.col("_pos") / F.lit(b)) + F.col("_shift")))
    w = Window.partitionBy(*ent, "_bucket").orderBy("_pos")
    out = shifted.select("*", *[fn(w).alias(name) for name, fn in columns.items()])
    return out.filter(F.col("_shift") == 0).drop("_shift", "_bucket", "_pos")


def mean_of(col: str, lo: int, hi: int) -> ColumnFn:
    return lambda w: F.avg(F.col(col).cast("double")).over(w.rowsBetween(lo, hi))


def sum_of(col: str, lo: int, hi: int) -> ColumnFn:
    return lambda w: F.sum(col).over(w.rowsBetween(lo, hi))


def ratio_of_sums(num: Sequence[str], den: str, lo: int, hi: int) -> ColumnFn:
    """Sum of the numerators over the frame divided by the summed denominator.

    A zero or null denominator gives null.
    """
    def fn(w: WindowSpec) -> Column:
        f = w.rowsBetween(lo, hi)
        n = sum((F.sum(c).over(f) for c in num[1:]), F.sum(num[0]).over(f))
        return F.try_divide(n.cast("double"), F.sum(den).over(f).cast("double"))
    return fn


def asof_last(left: DataFrame, right: DataFrame, by: Sequence[str], left_key: Sequence[str],
              left_time: str, right_time: str, right_order: Sequence[str], values: Sequence[str],
              out: str = "asof", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each left row, the latest right row of the same ``by`` key with
    ``right_time`` strictly before ``left_time``; its ``values`` land in the
    struct column ``out`` (null when there is none).

    ``left_key`` names columns that identify a left row.  The right row is
    chosen whole (latest by ``right_time`` then ``right_order``), so values of
    different games never mix.  Implemented as a two-level scan: the latest
    right row within each bucket of positions, then a carry from earlier
    buckets taken over the small per-bucket table.
    """
    keys = list(by)
    lkey = [c for c in left_key if c not in keys]
    payload = F.struct(*[F.col(c) for c in values])
    lk_type = left.select(F.struct(*[F.col(c) for c in lkey])).schema[0].dataType
    r = right.select(*keys, F.col(right_time).alias("_t"), F.lit(1).alias("_kind"),
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
                     payload.alias("_val"), F.lit(None).cast(lk_type).alias("_lk"))
    l_ = left.select(*keys, F.col(left_time).alias("_t"), F.lit(0).alias("_kind"),
                     *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o{i}")
                       for i, c in enumerate(right_order)],
                     F.lit(None).cast(payload_type(right, values)).alias("_val"),
                     F.struct(*[F.col(c) for c in lkey]).alias("_lk"))
    both = r.unionByName(l_)
    order = ["_t", "_kind", *[f"_o{i}" for i in range(len(right_order))], "_lk"]
    pos = entity_positions(both, keys, order, month_chunk("_t"))
    b = rows_per_bucket
    pos = pos.withColumn("_bucket", F.floor(F.col("_pos") / F.lit(b)))
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy("_pos")
            .rowsBetween(Window.unboundedPreceding, -1))
    scanned = pos.withColumn("_in", F.last("_val", ignorenulls=True).over(w_in))
    bucket_last = (pos.filter(F.col("_kind") == 1)
                   .groupBy(*keys, "_bucket").agg(F.max_by("_val", "_pos").alias("_blast")))
    w_b = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = pos.select(*keys, "_bucket").distinct().join(bucket_last, [*keys, "_bucket"], "left")
    carry = buckets.select(*keys, "_bucket",
                           F.last("_blast", ignorenulls=True).over(w_b).alias("_carry"))
    found = (scanned.filter(F.col("_kind") == 0)
             .join(carry, [*keys, "_bucket"], "left")
             .select(*keys, *[F.col(f"_lk.{c}").alias(c) for c in lkey],
                     F.coalesce("_in", "_carry").alias(out)))
    return left.join(found, [*keys, *lkey], "left")


def payload_type(df: DataFrame, values: Sequence[str]):
    return df.select(F.struct(*[F.col(c) for c in values])).schema[0].dataType


def latest_by(df: DataFrame, by: Sequence[str], order: Sequence[str],
              values: Sequence[str] | None = None) -> DataFrame:
    """Keep the row with the greatest ``order`` per ``by`` key.

    An aggregate (``max_by``) rather than a window, so partial aggregation
    shrinks a hot key before the shuffle.  Ties in ``order`` keep one row.
    """
    keys = list(by)
    vals = [c for c in (values or df.columns) if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in vals]), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in vals])
