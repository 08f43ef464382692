"""Game lines, half-inning labels and context from the landed pitch feed.

Every job takes ``(spark, root)``: ``root`` is the folder holding the landed
tables (``pitches.parquet`` and friends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import pitches as op
from ..sources import store
from ..sources.tables import read_table


def pitcher_game_lines(spark: SparkSession, root: str) -> DataFrame:
    """Whole-game pitching line per pitcher and game: start date, hits,
    walks, strikeouts, distinct batters faced and score-change runs."""
    return op.pitcher_game_lines(read_table(spark, root, "pitches"))


def batter_daily_lines(spark: SparkSession, root: str) -> DataFrame:
    """Batting line per batter and date over all innings."""
    return op.batter_daily_lines(read_table(spark, root, "pitches"))


def first_inning_halves(spark: SparkSession, root: str) -> DataFrame:
    """All first-inning halves with their context, counts and label."""
    return op.half_inning_lines(read_table(spark, root, "pitches"))


def team_first_inning_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per batting club and game, the first-inning batting line."""
    return op.team_first_inning_lines(first_inning_halves(spark, root))


def half_inning_context(spark: SparkSession, root: str) -> DataFrame:
    """Per game and first-inning half: date, season, starter and clubs."""
    return op.half_context(first_inning_halves(spark, root))


def build_half_inning_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label each first-inning half 1 when the batting side scored.

    The labels are written as a new committed version of a table
    partitioned by season (a rerun adds a version, never duplicates rows)
    and read back from storage.
    """
    labels = op.half_labels(first_inning_halves(spark, root))
    path = session.data_table_path(spark, root, "half_inning_labels")
    seasons = [str(r[0]) for r in labels.select(F.year("game_date")).distinct().collect()]
    if not seasons:
        return labels
    store.write_partition_version(labels.withColumn("season", F.year("game_date")), path, "season")
    return store.read_partitions(spark, path, "season", seasons).select(*labels.columns)


# Reference SQL (DuckDB dialect, tables as views under their names), used by
# the tests to check the jobs above row for row.

UNIQUE_PITCHES_CTE = "p AS (SELECT DISTINCT * FROM pitches)"

PITCHER_GAME_LINES_SQL = f"""
WITH {UNIQUE_PITCHES_CTE}
SELECT game_pk, pitcher, min(game_date) AS game_date_start,
  sum(CASE WHEN events IN ('single','double','triple','home_run') THEN 1 ELSE 0 END)::BIGINT AS hits_allowed,
  sum(CASE WHEN events IN ('walk','hit_by_pitch') THEN 1 ELSE 0 END)::BIGINT AS walks,
  sum(CASE WHEN events = 'strikeout' THEN 1 ELSE 0 END)::BIGINT AS strikeouts,
  count(DISTINCT batter)::BIGINT AS batters_faced,
  coalesce(max(post_bat_score) - min(post_bat_score), 0)::BIGINT AS runs_allowed
FROM p GROUP BY game_pk, pitcher
"""

BATTER_DAILY_LINES_SQL = f"""
WITH {UNIQUE_PITCHES_CTE}
SELECT batter, game_date,
  sum(CASE WHEN events IN ('single','double','triple','home_run') THEN 1 ELSE 0 END)::BIGINT AS hits,
  sum(CASE WHEN events IN ('walk','hit_by_pitch') THEN 1 ELSE 0 END)::BIGINT AS walks,
  sum(CASE WHEN events = 'strikeout' THEN 1 ELSE 0 END)::BIGINT AS strikeouts,
  sum(CASE WHEN events IN ('single','double','triple','home_run','strikeout','field_out','force_out',
      'grounded_into_double_play') THEN 1 ELSE 0 END)::BIGINT AS at_bats,
  count(events)::BIGINT AS plate_appearances,
  sum(CASE events WHEN 'single' THEN 1 WHEN 'double' THEN 2 WHEN 'triple' THEN 3
      WHEN 'home_run' THEN 4 ELSE 0 END)::BIGINT AS total_bases
FROM p GROUP BY batter, game_date
"""

FIRST_INNING_HALVES_CTE = f"""{UNIQUE_PITCHES_CTE},
h AS (
  SELECT game_pk, inning_topbot,
    arg_min(game_date, pitch_seq) AS game_date, arg_min(pitcher, pitch_seq) AS pitcher,
    arg_min(home_team, pitch_seq) AS home_team, arg_min(away_team, pitch_seq) AS away_team,
    coalesce(sum(runs), 0)::BIGINT AS runs_scored,
    coalesce(max(post_bat_score) - min(post_bat_score), 0)::BIGINT AS runs_1st,
    sum(CASE WHEN events IN ('single','double','triple','home_run') THEN 1 ELSE 0 END)::BIGINT AS hits,
    sum(CASE WHEN events IN ('walk','hit_by_pitch') THEN 1 ELSE 0 END)::BIGINT AS walks,
    sum(CASE WHEN events = 'strikeout' THEN 1 ELSE 0 END)::BIGINT AS strikeouts,
    sum(CASE WHEN events IN ('single','double','triple','home_run','strikeout','field_out','force_out',
        'grounded_into_double_play') THEN 1 ELSE 0 END)::BIGINT AS at_bats,
    count(events)::BIGINT AS plate_appearances,
    sum(CASE events WHEN 'single' THEN 1 WHEN 'double' THEN 2 WHEN 'triple' THEN 3
        WHEN 'home_run' THEN 4 ELSE 0 END)::BIGINT AS total_bases,
    count(DISTINCT batter)::BIGINT AS batters
  FROM p WHERE inning = 1 GROUP BY game_pk, inning_topbot),
halves AS (
  SELECT *, CASE WHEN inning_topbot = 'Top' THEN away_team ELSE home_team END AS team,
    CASE WHEN inning_topbot = 'Top' THEN home_team ELSE away_team END AS opponent,
    CASE WHEN runs_scored > 0 THEN 1 ELSE 0 END AS label
  FROM h)"""

TEAM_FIRST_INNING_LINES_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT team, game_pk, game_date, inning_topbot, runs_1st, hits, walks, strikeouts, at_bats,
  plate_appearances, total_bases FROM halves
"""

HALF_INNING_CONTEXT_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT game_pk, inning_topbot, game_date, year(game_date)::INTEGER AS season, pitcher, team,
  opponent, CASE WHEN inning_topbot = 'Bot' THEN 1 ELSE 0 END AS is_home_team FROM halves
"""

HALF_INNING_LABELS_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT game_pk, inning_topbot, inning_topbot || '_1st' AS half_inning, game_date, team,
  runs_scored, label FROM halves
"""
