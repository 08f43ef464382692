"""Landing the pitch feed into a clean, month-partitioned pitch table.

Merges rewrite only the month partitions a batch touches: the touched months'
current rows and the batch are reduced to one row per pitch (the latest
landing) and committed as a new version holding just those months
(copy-on-write).  Readers take each month from its newest committed version,
so a merge is atomic, a stop before the commit leaves the table as it was,
and replaying a batch gives the same table: reruns neither lose nor repeat a
pitch, and no file a reader may use is ever removed.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import dates
from ..functions import events as ev
from ..operators import windows as win
from ..sources import store
from ..sources.tables import read_table
from .schedule import PLAYED, latest_snapshots

LOG_COLUMNS = ("pitch_seq", "game_pk", "game_date", "inning", "inning_topbot", "pitcher", "batter",
               "events", "runs", "post_bat_score", "loaded_at")
UPSERT_SPLIT = dt.datetime(2024, 7, 1)


def _tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def key_checks(pitches: DataFrame) -> F.Column:
    """True for rows fit to load: keys present and a known half."""
    ok = F.lit(True)
    for c in ("pitch_seq", "game_pk", "game_date", "inning", "inning_topbot"):
        ok = ok & F.col(c).isNotNull()
    return ok & F.col("inning_topbot").isin(ev.TOP, ev.BOT)


def merge_into_months(spark: SparkSession, table: str, incoming: DataFrame, key: str = "pitch_seq",
                      order: str = "loaded_at", month_col: str = "month") -> None:
    """Merge ``incoming`` (with a ``month`` column) into a month-partitioned
    table, keeping per key the row with the greatest ``order``."""
    months = [r[0] for r in incoming.select(month_col).distinct().collect()]
    if not months:
        return
    rows = incoming
    current = store.read_partitions(spark, table, month_col, months)
    if current is not None:
        rows = current.select(*incoming.columns).unionByName(incoming)
    store.write_partition_version(win.latest_by(rows, [key], [order]), table, month_col)


def read_months(spark: SparkSession, table: str, month_col: str = "month") -> DataFrame:
    return store.read_partitions(spark, table, month_col)


def ingest_pitch_log(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed feed into the month-partitioned pitch log, one row per
    pitch; rows failing key checks go to a quarantine table, and played
    games without any pitch are listed in a side table."""
    raw = read_table(spark, root, "pitches")
    tag = _tag(root)
    bad = raw.filter(~key_checks(raw))
    store.write_version(bad, session.table_path(spark, "pitch_quarantine", tag))
    good = raw.filter(key_checks(raw)).select(*LOG_COLUMNS).withColumn(
        "month", dates.month_text("game_date"))
    table = session.table_path(spark, "pitch_log", tag)
    merge_into_months(spark, table, good)
    sched = latest_snapshots(read_table(spark, root, "schedule")).filter(F.col("status").isin(*PLAYED))
    missing = sched.select("game_id").join(
        raw.select(F.col("game_pk").alias("game_id")).distinct(), "game_id", "left_anti")
    store.write_version(missing, session.table_path(spark, "games_without_pitches", tag))
    log = read_months(spark, table)
    return (good if log is None else log).select(*LOG_COLUMNS, "month")


UPSERT_COLUMNS = ("pitch_seq", "game_pk", "inning", "inning_topbot", "events", "runs", "loaded_at")


def upsert_pitches(spark: SparkSession, root: str) -> DataFrame:
    """Build the target from pitches landed before the split time, then merge
    the later landings into it (latest landing per pitch wins).  The merge
    is replayed once more to show it is idempotent."""
    rows = read_table(spark, root, "pitches").select(
        *UPSERT_COLUMNS, F.coalesce(dates.month_text("game_date"), F.lit("undated")).alias("month"))
    target = session.run_path(spark, "pitch_table")
    early = rows.filter(F.col("loaded_at") < F.lit(UPSERT_SPLIT))
    batch = rows.filter(F.col("loaded_at") >= F.lit(UPSERT_SPLIT))
    merge_into_months(spark, target, early)
    merge_into_months(spark, target, batch)
    merge_into_months(spark, target, batch)
    merged = read_months(spark, target)
    return (rows if merged is None else merged).select(*UPSERT_COLUMNS)


UPSERT_PITCHES_SQL = """
SELECT pitch_seq, game_pk, inning, inning_topbot, events, runs, loaded_at FROM (
  SELECT DISTINCT pitch_seq, game_pk, inning, inning_topbot, events, runs, loaded_at FROM pitches)
QUALIFY row_number() OVER (PARTITION BY pitch_seq ORDER BY loaded_at DESC) = 1
"""

INGEST_PITCH_LOG_SQL = """
SELECT DISTINCT pitch_seq, game_pk, game_date, inning, inning_topbot, pitcher, batter, events, runs,
  post_bat_score, loaded_at, strftime(game_date, '%Y-%m') AS month
FROM pitches
WHERE pitch_seq IS NOT NULL AND game_pk IS NOT NULL AND game_date IS NOT NULL AND inning IS NOT NULL
  AND inning_topbot IN ('Top', 'Bot')
"""
