"""Rolling and lagged form of pitchers, batters and clubs.

Inclusive frames (current game included) describe form after a game, for
reports and for serving later dates; lagged frames (previous games only) are
the leak-free features used for training.  All frames count rows ordered by date then game id, and all are
evaluated with :func:`inningcast.operators.windows.bounded_frame`, so a club
or pitcher with a large share of the rows is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import pitches as op
from ..operators import windows as win
from ..sources.tables import read_table
from .lines import (BATTER_DAILY_LINES_SQL, FIRST_INNING_HALVES_CTE, PITCHER_GAME_LINES_SQL,
                    first_inning_halves)
from .prepare import with_season_figures

BATTING_COUNTS = ("hits", "walks", "total_bases", "plate_appearances", "at_bats", "strikeouts")
PITCHER_COUNTS = ("hits_allowed", "walks", "strikeouts", "batters_faced", "runs_allowed")
TEAM_COUNTS = ("runs_1st", "hits", "walks", "total_bases", "plate_appearances", "at_bats",
               "strikeouts")


def _pitcher_lines(spark: SparkSession, root: str) -> DataFrame:
    """Game lines, stored: frames read their rows twice, and pitches are to be scanned once."""
    return session.materialise(op.pitcher_game_lines(read_table(spark, root, "pitches")), "pitcher_lines")


def pitcher_frame(lines: DataFrame, columns: dict, back: int) -> DataFrame:
    return win.bounded_frame(lines, ["pitcher"], ["game_date_start", "game_pk"],
                             win.month_chunk("game_date_start"), back, columns)


def team_frame(lines: DataFrame, columns: dict, back: int) -> DataFrame:
    """Frames over a club's games.  Clubs are few and their games many, so rows are numbered by date, not by month."""
    return win.bounded_frame(lines, ["team"], ["game_date", "game_pk"],
                             F.unix_date("game_date"), back, columns)


def pitcher_rolling_inclusive(lines: DataFrame, n: int = 3) -> DataFrame:
    cols = {f"{c}_rolling{n}": win.mean_of(c, -(n - 1), 0) for c in PITCHER_COUNTS}
    return pitcher_frame(lines, cols, n - 1).select("game_pk", "pitcher", "game_date_start", *cols)


def pitcher_lagged_form(lines: DataFrame, long: int = 5, short: int = 3) -> DataFrame:
    cols = {f"{c}_last{long}": win.mean_of(c, -long, -1) for c in PITCHER_COUNTS}
    cols.update({f"{c}_last{short}": win.mean_of(c, -short, -1) for c in PITCHER_COUNTS})
    return pitcher_frame(lines, cols, long).select("game_pk", "pitcher", *cols)


def pitcher_lagged_rates(lines: DataFrame, n: int = 5) -> DataFrame:
    """Mean of per-game strikeout and walk ratios over the previous n games."""
    ratios = (lines
              .withColumn("k_ratio", F.try_divide(F.col("strikeouts").cast("double"),
                                                  F.col("batters_faced").cast("double")))
              .withColumn("bb_ratio", F.try_divide(F.col("walks").cast("double"),
                                                   F.col("batters_faced").cast("double"))))
    cols = {"k_pct": win.mean_of("k_ratio", -n, -1), "bb_pct": win.mean_of("bb_ratio", -n, -1)}
    return pitcher_frame(ratios, cols, n).select("game_pk", "pitcher", *cols)


def batter_rolling_form(daily: DataFrame, n: int = 5) -> DataFrame:
    lo = -(n - 1)
    cols = {
        "avg": win.ratio_of_sums(["hits"], "at_bats", lo, 0),
        "obp": win.ratio_of_sums(["hits", "walks"], "plate_appearances", lo, 0),
        "slg": win.ratio_of_sums(["total_bases"], "at_bats", lo, 0),
        "k_rate": win.ratio_of_sums(["strikeouts"], "plate_appearances", lo, 0),
        "bb_rate": win.ratio_of_sums(["walks"], "plate_appearances", lo, 0),
        "rolling_pa": lambda w: F.sum("plate_appearances").over(w.rowsBetween(lo, 0)).cast("bigint"),
    }
    out = win.bounded_frame(daily, ["batter"], ["game_date"], win.month_chunk("game_date"),
                            n - 1, cols)
    return out.select("batter", "game_date", *cols)


def team_rolling_form(lines: DataFrame, n: int = 10) -> DataFrame:
    lo = -(n - 1)
    cols = {
        f"runs_rolling{n}": win.mean_of("runs_1st", lo, 0),
        "obp": win.ratio_of_sums(["hits", "walks"], "plate_appearances", lo, 0),
        "slg": win.ratio_of_sums(["total_bases"], "at_bats", lo, 0),
        "k_rate": win.ratio_of_sums(["strikeouts"], "plate_appearances", lo, 0),
        "bb_rate": win.ratio_of_sums(["walks"], "plate_appearances", lo, 0),
    }
    return team_frame(lines, cols, n - 1).select("team", "game_pk", "game_date", *cols)


def team_lagged_offense(lines: DataFrame, long: int = 10, short: int = 7,
                        include_current: bool = False) -> DataFrame:
    """Means over the previous ``long`` (and ``short``) games, and rates from
    the long means.  Rates divide by the mean denominators; zero or null
    gives null.  With ``include_current`` the frames end at the game itself:
    the form a later date sees after that game."""
    names = {"runs_1st": "runs", "hits": "hits", "walks": "walks", "total_bases": "tb",
             "plate_appearances": "pa", "at_bats": "ab", "strikeouts": "k"}
    shift = 1 if include_current else 0
    cols = {f"_{names[c]}": win.mean_of(c, -long + shift, -1 + shift) for c in TEAM_COUNTS}
    cols[f"runs_last{short}"] = win.mean_of("runs_1st", -short + shift, -1 + shift)
    t = team_frame(lines, cols, long)

    def div(a, b):
        return F.try_divide(a, F.col(b))

    obp = div(F.col("_hits") + F.col("_walks"), "_pa")
    slg = div(F.col("_tb"), "_ab")
    return t.select(
        "team", "game_pk",
        F.col("_runs").alias(f"runs_last{long}"),
        F.col(f"runs_last{short}"),
        obp.alias("obp_team"),
        slg.alias("slg_team"),
        div(F.col("_k"), "_pa").alias("k_rate_team"),
        div(F.col("_walks"), "_pa").alias("bb_rate_team"),
        (slg - div(F.col("_hits"), "_ab")).alias("iso_team"),
        (obp + slg).alias("ops_team"),
        ((obp + slg) / F.lit(2.0)).alias("woba_team"),
    )


def team_offense_last(lines: DataFrame, n: int = 7) -> DataFrame:
    """Mean first-inning batting counts over the club's previous ``n`` games."""
    cols = {f"{c}_last{n}": win.mean_of(c, -n, -1) for c in BATTING_COUNTS}
    return team_frame(lines, cols, n).select("team", "game_pk", *cols)


def team_lines(spark: SparkSession, root: str) -> DataFrame:
    return session.materialise(op.team_first_inning_lines(first_inning_halves(spark, root)), "club_lines")


# Jobs -----------------------------------------------------------------------

def pitcher_rolling3_inclusive_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each game-line count over the current and two previous games."""
    return pitcher_rolling_inclusive(_pitcher_lines(spark, root), 3)


def pitcher_lagged_form_job(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free pitcher form over the previous five and three games."""
    return pitcher_lagged_form(_pitcher_lines(spark, root))


def pitcher_lagged_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Strikeout and walk percentages as means of per-game ratios."""
    return pitcher_lagged_rates(_pitcher_lines(spark, root))


def batter_rolling_form_job(spark: SparkSession, root: str) -> DataFrame:
    """Batting form over the current and four previous batting days."""
    daily = session.materialise(op.batter_daily_lines(read_table(spark, root, "pitches")), "batter_days")
    return batter_rolling_form(daily)


def team_rolling_form_job(spark: SparkSession, root: str) -> DataFrame:
    """Club first-inning form over the current and nine previous games."""
    return team_rolling_form(team_lines(spark, root))


def team_lagged_offense_job(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free club first-inning offense over the previous ten and seven games."""
    return team_lagged_offense(team_lines(spark, root))


def team_offense_last7(spark: SparkSession, root: str) -> DataFrame:
    """Short-window club offense: six first-inning counts over the previous seven games."""
    return team_offense_last(team_lines(spark, root), 7)


def pitcher_rolling_xera(spark: SparkSession, root: str) -> DataFrame:
    """Expected ERA per pitcher and game, averaged over the previous five games.

    Each game carries the pitcher's figure of the season before it, so no later
    result leaks in.  Games without a figure take up a place but don't count.
    """
    games = (read_table(spark, root, "pitches").groupBy("game_pk", "pitcher")
             .agg(F.min("game_date").alias("game_date_start"))
             .withColumn("season", F.year("game_date_start")))
    games = with_season_figures(games, read_table(spark, root, "players"), read_table(spark, root, "pitcher_seasons"))
    games = session.materialise(games.select("game_pk", "pitcher", "game_date_start", "xera_season"), "pitcher_xera")
    return (pitcher_frame(games, {"xera_rolling": win.mean_of("xera_season", -5, -1)}, 5)
            .select("game_pk", "pitcher", "xera_rolling"))


# Reference SQL (DuckDB dialect) for the tests.  Plain per-entity windows
# give the same answer as the bucketed frames above on any data.

_PW = "PARTITION BY pitcher ORDER BY game_date_start, game_pk"
_TW = "PARTITION BY team ORDER BY game_date, game_pk"


def _means(cols, suffix, frame):
    return ",\n  ".join(f"avg({c}) OVER ({frame}) AS {c}{suffix}" for c in cols)


PITCHER_ROLLING3_INCLUSIVE_SQL = f"""
WITH g AS ({PITCHER_GAME_LINES_SQL})
SELECT game_pk, pitcher, game_date_start,
  {_means(PITCHER_COUNTS, "_rolling3", _PW + " ROWS BETWEEN 2 PRECEDING AND CURRENT ROW")}
FROM g
"""

PITCHER_LAGGED_FORM_SQL = f"""
WITH g AS ({PITCHER_GAME_LINES_SQL})
SELECT game_pk, pitcher,
  {_means(PITCHER_COUNTS, "_last5", _PW + " ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING")},
  {_means(PITCHER_COUNTS, "_last3", _PW + " ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING")}
FROM g
"""

PITCHER_LAGGED_RATES_SQL = f"""
WITH g AS ({PITCHER_GAME_LINES_SQL}),
r AS (SELECT *, CASE WHEN batters_faced = 0 THEN NULL ELSE strikeouts / batters_faced END AS k_ratio,
        CASE WHEN batters_faced = 0 THEN NULL ELSE walks / batters_faced END AS bb_ratio FROM g)
SELECT game_pk, pitcher,
  avg(k_ratio) OVER ({_PW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS k_pct,
  avg(bb_ratio) OVER ({_PW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS bb_pct
FROM r
"""

BATTER_ROLLING_FORM_SQL = f"""
WITH d AS ({BATTER_DAILY_LINES_SQL}),
s AS (SELECT batter, game_date,
  sum(hits) OVER w AS h, sum(walks) OVER w AS bb, sum(strikeouts) OVER w AS k,
  sum(at_bats) OVER w AS ab, sum(plate_appearances) OVER w AS pa, sum(total_bases) OVER w AS tb
  FROM d WINDOW w AS (PARTITION BY batter ORDER BY game_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT batter, game_date,
  CASE WHEN ab = 0 THEN NULL ELSE h / ab END AS avg,
  CASE WHEN pa = 0 THEN NULL ELSE (h + bb) / pa END AS obp,
  CASE WHEN ab = 0 THEN NULL ELSE tb / ab END AS slg,
  CASE WHEN pa = 0 THEN NULL ELSE k / pa END AS k_rate,
  CASE WHEN pa = 0 THEN NULL ELSE bb / pa END AS bb_rate,
  pa::BIGINT AS rolling_pa
FROM s
"""

TEAM_ROLLING_FORM_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
s AS (SELECT team, game_pk, game_date, avg(runs_1st) OVER w AS runs_rolling10,
  sum(hits) OVER w AS h, sum(walks) OVER w AS bb, sum(strikeouts) OVER w AS k,
  sum(at_bats) OVER w AS ab, sum(plate_appearances) OVER w AS pa, sum(total_bases) OVER w AS tb
  FROM halves WINDOW w AS ({_TW} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT team, game_pk, game_date, runs_rolling10,
  CASE WHEN pa = 0 THEN NULL ELSE (h + bb) / pa END AS obp,
  CASE WHEN ab = 0 THEN NULL ELSE tb / ab END AS slg,
  CASE WHEN pa = 0 THEN NULL ELSE k / pa END AS k_rate,
  CASE WHEN pa = 0 THEN NULL ELSE bb / pa END AS bb_rate
FROM s
"""

TEAM_LAGGED_OFFENSE_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
m AS (SELECT team, game_pk,
  avg(runs_1st) OVER w10 AS runs_last10, avg(runs_1st) OVER w7 AS runs_last7,
  avg(hits) OVER w10 AS h, avg(walks) OVER w10 AS bb, avg(total_bases) OVER w10 AS tb,
  avg(plate_appearances) OVER w10 AS pa, avg(at_bats) OVER w10 AS ab, avg(strikeouts) OVER w10 AS k
  FROM halves WINDOW w10 AS ({_TW} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
                     w7 AS ({_TW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, CASE WHEN pa = 0 THEN NULL ELSE (h + bb) / pa END AS obp_team,
  CASE WHEN ab = 0 THEN NULL ELSE tb / ab END AS slg_team FROM m)
SELECT team, game_pk, runs_last10, runs_last7, obp_team, slg_team,
  CASE WHEN pa = 0 THEN NULL ELSE k / pa END AS k_rate_team,
  CASE WHEN pa = 0 THEN NULL ELSE bb / pa END AS bb_rate_team,
  slg_team - CASE WHEN ab = 0 THEN NULL ELSE h / ab END AS iso_team,
  obp_team + slg_team AS ops_team,
  (obp_team + slg_team) / 2 AS woba_team
FROM r
"""

TEAM_OFFENSE_LAST7_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT team, game_pk,
  {_means(BATTING_COUNTS, "_last7", _TW + " ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING")}
FROM halves
"""

PITCHER_ROLLING_XERA_SQL = f"""
WITH g AS (SELECT game_pk, pitcher, min(game_date) AS game_date_start FROM pitches GROUP BY game_pk, pitcher),
s AS (SELECT DISTINCT ON (idfg, season) * FROM pitcher_seasons),
x AS (SELECT g.*, s.xera FROM g LEFT JOIN players pl ON pl.key_mlbam = g.pitcher
  LEFT JOIN s ON s.idfg = pl.key_fangraphs AND s.season = year(g.game_date_start) - 1)
SELECT game_pk, pitcher, avg(xera) OVER ({_PW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS xera_rolling FROM x
"""
