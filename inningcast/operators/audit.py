"""Table audits computed in one pass: null counts and column means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, top: int | None = None) -> DataFrame:
    """One row per column: nulls and null_share, most nulls first (only the
    ``top`` columns when given).

    A single aggregate computes every count (partial aggregation per task),
    then ``stack`` turns the one wide row into one row per column.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    out = (wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (column_name, nulls)")
           .select("column_name", F.col("nulls").cast("bigint").alias("nulls"),
                   F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double"))
                   .alias("null_share"))
           .orderBy(F.desc("nulls"), "column_name"))
    return out.limit(top) if top else out


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: mean (nulls skipped) and non-null count, ascending by mean."""
    wide = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(columns)],
                  *[F.count(c).alias(f"_c{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', _m{i}, _c{i}" for i, c in enumerate(columns))
    return (wide.selectExpr(f"stack({len(columns)}, {stack}) AS (feature, mean, non_null)")
            .select("feature", "mean", F.col("non_null").cast("bigint").alias("non_null"))
            .orderBy(F.asc_nulls_last("mean"), "feature"))


def share_within(df: DataFrame, count_col: str, group: Sequence[str], out: str = "share") -> DataFrame:
    """Each row's count over its group's total (a window over an aggregated table)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*group)
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))
