"""Keep the stored pitcher form up to date as pitches land.

The table holds one row per game and pitcher: the game's line and the means over
the pitcher's games before it.  New pitches change the lines of their own games and
the form of the same pitchers' later games, and nothing else.  So a refresh
recomputes the touched lines from the pitches, takes the other lines of those
pitchers from the table, and leaves all other pitchers as they are stored.

Pitchers are spread over a fixed number of buckets.  A refresh commits the touched
buckets in one step; a stop before that leaves the table as it was, and repeating
a refresh gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import pitches as op
from ..operators import windows as win
from ..sources import store
from ..sources.tables import read_table
from .form import PITCHER_COUNTS, pitcher_frame
from .lines import PITCHER_GAME_LINES_SQL

BUCKETS = 64
LANDING_START = dt.datetime(2024, 8, 1)
FORM = [f"{c}_last5" for c in PITCHER_COUNTS]
LINE = ["game_pk", "pitcher", "game_date_start", *PITCHER_COUNTS]


def _with_form(lines: DataFrame, games: int = 5) -> DataFrame:
    columns = {f"{c}_last{games}": win.mean_of(c, -games, -1) for c in PITCHER_COUNTS}
    bucket = F.pmod(F.xxhash64("pitcher"), F.lit(BUCKETS)).alias("bucket")
    return pitcher_frame(lines, columns, games).select(*LINE, *columns, bucket)


def build_form(spark: SparkSession, table: str, pitches: DataFrame) -> None:
    """Store the form that ``pitches`` give, as the first version of the table."""
    lines = session.materialise(op.pitcher_game_lines(pitches), "pitcher_lines")
    store.write_partition_version(_with_form(lines), table, "bucket")


def stored_form(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's current rows, None before the first version."""
    rows = store.read_partitions(spark, table, "bucket")
    return None if rows is None else rows.select(*LINE, *FORM, F.col("bucket").cast("long").alias("bucket"))


def refresh_form(spark: SparkSession, table: str, pitches: DataFrame, landed: F.Column) -> None:
    """Bring the table up to date after the pitches that meet ``landed`` have come in.

    ``pitches`` are all pitches known, the new ones included.
    """
    touched = session.materialise(pitches.filter(landed).select("game_pk", "pitcher").distinct(), "touched_lines")
    if touched.isEmpty():
        return
    current = stored_form(spark, table)
    if current is None:
        build_form(spark, table, pitches)
        return
    lines = op.pitcher_game_lines(pitches.join(touched, ["game_pk", "pitcher"], "left_semi"))
    pitchers = touched.select("pitcher").distinct()
    kept = current.select(*LINE).join(pitchers, "pitcher", "left_semi").join(touched, ["game_pk", "pitcher"], "left_anti")
    lines = session.materialise(lines.select(*LINE).unionByName(kept), "pitcher_lines")
    renewed = _with_form(lines)
    buckets = [r[0] for r in pitchers.select(F.pmod(F.xxhash64("pitcher"), F.lit(BUCKETS))).distinct().collect()]
    others = current.filter(F.col("bucket").isin(buckets)).join(pitchers, "pitcher", "left_anti")
    store.write_partition_version(renewed.unionByName(others), table, "bucket")


def changes_since(before: DataFrame, now: DataFrame) -> DataFrame:
    """Each current row with its change: new, changed (any mean differs) or unchanged."""
    old = before.select("game_pk", "pitcher", F.struct(*FORM).alias("_old"))
    same = [F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in FORM]
    equal = same[0]
    for s in same[1:]:
        equal = equal & s
    change = F.when(F.col("_old").isNull(), F.lit("new")).when(equal, F.lit("unchanged")).otherwise(F.lit("changed"))
    return now.join(old, ["game_pk", "pitcher"], "left").select("game_pk", "pitcher", change.alias("change"), *FORM)


def form_refresh_after_landing(spark: SparkSession, root: str, since: dt.datetime = LANDING_START) -> DataFrame:
    """Pitcher form refreshed with the pitches landed from ``since`` on, and what that changed.

    The form known until then is stored first, in a table of this run.
    """
    pitches = read_table(spark, root, "pitches")
    table = session.run_path(spark, "pitcher_form")
    landed = F.col("loaded_at") >= F.lit(since)
    build_form(spark, table, pitches.filter(~landed))
    before = stored_form(spark, table)
    refresh_form(spark, table, pitches, landed)
    now = stored_form(spark, table)
    if now is None:
        empty = _with_form(op.pitcher_game_lines(pitches.limit(0)))
        before = now = empty
    return changes_since(now.limit(0) if before is None else before, now)


# Reference SQL (DuckDB dialect) for the tests: form built twice from scratch.

def _form_sql(source: str) -> str:
    window = "PARTITION BY pitcher ORDER BY game_date_start, game_pk ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING"
    means = ", ".join(f"avg({c}) OVER ({window}) AS {c}_last5" for c in PITCHER_COUNTS)
    lines = PITCHER_GAME_LINES_SQL.replace("FROM pitches", f"FROM {source}")
    return f"SELECT game_pk, pitcher, {means} FROM ({lines})"


FORM_REFRESH_AFTER_LANDING_SQL = f"""
WITH early AS (SELECT * FROM pitches WHERE loaded_at < TIMESTAMP '2024-08-01'),
o AS ({_form_sql("early")}), n AS ({_form_sql("pitches")})
SELECT n.game_pk, n.pitcher, CASE WHEN o.game_pk IS NULL THEN 'new'
  WHEN {" AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in FORM)} THEN 'unchanged' ELSE 'changed' END AS change,
  {", ".join(f"n.{c}" for c in FORM)}
FROM n LEFT JOIN o ON o.game_pk = n.game_pk AND o.pitcher = n.pitcher
"""
