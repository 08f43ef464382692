"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_text(date: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "yyyy-MM")


def month_chunks(ranges: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Split each [start, end] date range into inclusive calendar-month chunks.

    The first and last chunks are clipped to the range; true month lengths are
    used (leap years kept) and an end date on the first of a month still gets
    its own one-day chunk.
    """
    months = F.explode(F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"),
                                  F.expr("interval 1 month")))
    return (ranges.select("*", months.alias("_month"))
            .select(*ranges.columns,
                    F.greatest(F.col("_month"), F.col(start)).alias("chunk_start"),
                    F.least(F.last_day(F.col("_month")), F.col(end)).alias("chunk_end")))
