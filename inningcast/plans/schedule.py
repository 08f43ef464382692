"""Schedule jobs: current state of each game, name resolution, the slate and
the latest form known before a slate date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import events as ev
from ..functions import text as tx
from ..operators import pitches as op
from ..operators import resolve
from ..operators import windows as win
from ..sources import payloads as pl
from ..sources import store
from ..sources.tables import read_table
from .lines import FIRST_INNING_HALVES_CTE, first_inning_halves

SLATE_DATE = dt.date(2025, 9, 29)
PLAYED = ("Final", "Completed Early")
PRE_GAME = ("Scheduled", "Pre-Game")


def latest_snapshots(schedule: DataFrame) -> DataFrame:
    """The snapshot with the greatest ``fetched_at`` per game (copies collapse)."""
    return win.latest_by(schedule, ["game_id"], ["fetched_at"])


def clean_snapshot(df: DataFrame) -> DataFrame:
    return (df.withColumn("home_name", tx.strip_all("home_name"))
            .withColumn("away_name", tx.strip_all("away_name"))
            .withColumn("home_probable_pitcher", tx.blank_to_null("home_probable_pitcher"))
            .withColumn("away_probable_pitcher", tx.blank_to_null("away_probable_pitcher")))


CURRENT_COLUMNS = ("game_id", "game_date", "status", "home_id", "away_id", "home_name", "away_name",
                   "home_probable_pitcher", "away_probable_pitcher", "fetched_at", "linescore",
                   "is_played")


def merge_snapshots(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new snapshots into a current table: per game the newest wins; an
    older snapshot arriving later never replaces a newer one."""
    new = clean_snapshot(latest_snapshots(incoming)).withColumn(
        "is_played", F.col("status").isin(*PLAYED)).select(*CURRENT_COLUMNS)
    if current is None:
        return new
    return win.latest_by(current.select(*CURRENT_COLUMNS).unionByName(new), ["game_id"],
                         ["fetched_at"])


def schedule_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every scheduled game, merged into the stored current
    table and committed as a new version."""
    path = session.data_table_path(spark, root, "schedule_current")
    merged = merge_snapshots(store.read_current(spark, path), read_table(spark, root, "schedule"))
    version = store.write_version(merged, path)
    return spark.read.parquet(version).select(*CURRENT_COLUMNS)


def team_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every club name as written in the schedule, with its code and id.
    Names that resolve to nothing are also written to a table of their own."""
    s = read_table(spark, root, "schedule")
    names = s.select(F.explode(F.array("home_name", "away_name")).alias("name")).distinct()
    out = (resolve.resolve_club(names, "name", read_table(spark, root, "team_aliases"),
                                read_table(spark, root, "teams"))
           .withColumn("resolved", F.col("code").isNotNull()))
    store.write_version(out.filter(~F.col("resolved")).select("name"),
                        session.data_table_path(spark, root, "unresolved_club_names"))
    return out


def watch_list_matching(spark: SparkSession, root: str) -> DataFrame:
    """Games typed by hand, misspelt club names included, matched to the schedule.

    Each distinct name is compared once.  Names that stay open are also written
    to the table ``open_club_names``.
    """
    entries = read_table(spark, root, "watch_list")
    names = (entries.select(F.explode(F.array("away_club", "home_club")).alias("name")).distinct()
             .select("name", resolve.closest_club("name", read_table(spark, root, "team_aliases")).alias("club")))
    teams = read_table(spark, root, "teams").select(F.col("code").alias("_code"), "team_id")
    names = session.materialise(names.join(F.broadcast(teams), F.col("club.code") == F.col("_code"), "left").drop("_code"), "club_names")
    store.write_version(names.filter(F.col("club.match").isin("unknown", "ambiguous")).select("name", "club.match"),
                        session.data_table_path(spark, root, "open_club_names"))
    for side in ("away", "home"):
        of_side = names.select(F.col("name").alias("_name"), F.col("club.code").alias(f"{side}_code"),
                               F.col("club.match").alias(f"{side}_match"), F.col("team_id").alias(f"{side}_id"))
        entries = entries.join(of_side, F.col(f"{side}_club").eqNullSafe(F.col("_name")), "left").drop("_name")
    games = latest_snapshots(read_table(spark, root, "schedule")).select("game_id", "game_date", "away_id", "home_id")
    return (entries.join(games, ["game_date", "away_id", "home_id"], "left")
            .select("entry_id", "away_code", "away_match", "home_code", "home_match", "game_id"))


def slate_games(schedule: DataFrame, day: dt.date) -> DataFrame:
    """Current games of a date with both probable pitchers announced."""
    cur = clean_snapshot(latest_snapshots(schedule)).filter(F.col("game_date") == F.lit(day))
    return cur.filter(F.col("home_probable_pitcher").isNotNull()
                      & F.col("away_probable_pitcher").isNotNull())


def expand_halves(games: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per game: Top is the away club against the home pitcher,
    Bot the home club against the away pitcher."""
    halves = F.array(
        F.struct(F.lit(ev.TOP).alias("inning_topbot"), F.col("away_name").alias("team"),
                 F.col("home_probable_pitcher").alias("pitcher_name")),
        F.struct(F.lit(ev.BOT).alias("inning_topbot"), F.col("home_name").alias("team"),
                 F.col("away_probable_pitcher").alias("pitcher_name")))
    return games.select("game_id", F.inline(halves), "home_name", "away_name", *extra)


def slate_halves_for(schedule: DataFrame, day: dt.date, extra: tuple[str, ...] = ()) -> DataFrame:
    return expand_halves(slate_games(schedule, day), extra)


def slate_halves(spark: SparkSession, root: str, day: dt.date = SLATE_DATE) -> DataFrame:
    """A date's slate as two half rows per game with both pitchers announced."""
    return slate_halves_for(read_table(spark, root, "schedule"), day)


def slate_pitcher_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every announced pitcher name resolved to a player id, with the source."""
    s = read_table(spark, root, "schedule")
    names = (s.select(F.explode(F.array("home_probable_pitcher", "away_probable_pitcher")).alias("name"))
             .filter(~resolve.blank("name")).distinct())
    out = resolve.resolve_pitcher(names, "name", read_table(spark, root, "name_overrides"),
                                  read_table(spark, root, "players"), norm_out="norm")
    return out.select("name", "norm", "pitcher", "source")


def resolved_slate(spark: SparkSession, root: str, day: dt.date = SLATE_DATE) -> DataFrame:
    """Slate halves with batting club code and starting pitcher id."""
    return resolve_halves(spark, root, slate_halves(spark, root, day))


def resolve_halves(spark: SparkSession, root: str, h: DataFrame) -> DataFrame:
    """Add the batting club's code and id and the announced pitcher's id."""
    h = resolve.resolve_club(h, "team", read_table(spark, root, "team_aliases"),
                             read_table(spark, root, "teams"), code_out="team_code",
                             id_out="team_id")
    return resolve.resolve_pitcher(h, "pitcher_name", read_table(spark, root, "name_overrides"),
                                   read_table(spark, root, "players"), source_out=None)


def linescore_runs_by_club(schedule: DataFrame) -> DataFrame:
    """One row per club and current game: first-inning runs from the linescore."""
    cur = latest_snapshots(schedule)
    away, home = pl.first_inning_runs("linescore")
    both = F.array(F.struct(F.col("home_id").alias("team_id"), home.alias("runs")),
                   F.struct(F.col("away_id").alias("team_id"), away.alias("runs")))
    return cur.select("game_id", "game_date", "game_datetime", "status", F.inline(both))


def team_latest_linescore_runs(spark: SparkSession, root: str, day: dt.date = SLATE_DATE,
                               games: int = 10) -> DataFrame:
    """Per club, mean first-inning runs over its last ten finished games
    before a date.  Games without a value are skipped after the ten are
    chosen.  The row-number filter is planned as a per-task top-k before the
    shuffle, so a club with many games never gathers them in one task."""
    rows = (linescore_runs_by_club(read_table(spark, root, "schedule"))
            .filter((F.col("status") == "Final") & (F.col("game_date") < F.lit(day))))
    w = Window.partitionBy("team_id").orderBy(F.desc("game_datetime"), F.desc("game_id"))
    last = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= games)
    return (last.groupBy("team_id")
            .agg(F.count("runs").cast("int").alias("games_with_runs"),
                 F.avg("runs").alias("mean_runs_1st")))


def linescore_pitch_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Games whose final linescore and pitch-summed first-inning runs differ,
    or where either side or a value is missing."""
    cur = latest_snapshots(read_table(spark, root, "schedule")).filter(F.col("status").isin(*PLAYED))
    away, home = pl.first_inning_runs("linescore")
    ls = cur.select("game_id", away.alias("ls_away"), home.alias("ls_home"), F.lit(True).alias("_ls"))
    h = first_inning_halves(spark, root)
    pitch = (h.groupBy(F.col("game_pk").alias("game_id"))
             .agg(F.sum(F.when(F.col("inning_topbot") == ev.TOP, F.col("runs_scored"))).alias("pitch_away"),
                  F.sum(F.when(F.col("inning_topbot") == ev.BOT, F.col("runs_scored"))).alias("pitch_home"))
             .withColumn("_pp", F.lit(True)))
    j = ls.join(pitch, "game_id", "full")
    issue = (F.when(F.col("_ls").isNull(), F.lit("missing_linescore"))
             .when(F.col("_pp").isNull(), F.lit("missing_pitches"))
             .when(F.col("ls_away").isNull() | F.col("ls_home").isNull()
                   | F.col("pitch_away").isNull() | F.col("pitch_home").isNull(), F.lit("null_value"))
             .when((F.col("ls_away") != F.col("pitch_away")) | (F.col("ls_home") != F.col("pitch_home")),
                   F.lit("mismatch")))
    return (j.select("game_id", "ls_away", "ls_home", "pitch_away", "pitch_home", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def probable_pitcher_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per fielding club: games, announced starters, resolved names, and
    names that resolved to the pitcher who threw the half's first pitch."""
    sched = read_table(spark, root, "schedule")
    names = clean_snapshot(latest_snapshots(sched)).select("game_id", "home_name", "away_name")
    pre = clean_snapshot(latest_snapshots(sched.filter(F.col("status").isin(*PRE_GAME)))).select(
        "game_id", "home_probable_pitcher", "away_probable_pitcher")
    starters = (first_inning_halves(spark, root)
                .groupBy(F.col("game_pk").alias("game_id"))
                .agg(F.max(F.when(F.col("inning_topbot") == ev.TOP, F.col("pitcher"))).alias("home_actual"),
                     F.max(F.when(F.col("inning_topbot") == ev.BOT, F.col("pitcher"))).alias("away_actual")))
    games = starters.join(names, "game_id").join(pre, "game_id", "left")
    sides = games.select("game_id", F.inline(F.array(
        F.struct(F.col("home_name").alias("club"), F.col("home_probable_pitcher").alias("announced"),
                 F.col("home_actual").alias("actual")),
        F.struct(F.col("away_name").alias("club"), F.col("away_probable_pitcher").alias("announced"),
                 F.col("away_actual").alias("actual")))))
    sides = resolve.resolve_club(sides, "club", read_table(spark, root, "team_aliases"),
                                 read_table(spark, root, "teams"), code_out="team_code")
    sides = resolve.resolve_pitcher(sides, "announced", read_table(spark, root, "name_overrides"),
                                    read_table(spark, root, "players"), id_out="resolved_id",
                                    source_out=None)
    return (sides.groupBy("team_code")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count("announced").alias("announced"),
                 F.count("resolved_id").alias("resolved"),
                 F.count_if(F.col("resolved_id") == F.col("actual")).alias("correct")))


def slate_team_form_asof(spark: SparkSession, root: str, day: dt.date = SLATE_DATE) -> DataFrame:
    """Each slate half with its batting club's latest inclusive ten-game
    first-inning form from games strictly before the slate date.

    One slate date is a single cutoff, so the latest row per club is an
    aggregate (``max_by``), which pre-aggregates per task before the shuffle.
    """
    from .form import team_rolling_form
    lines = op.team_first_inning_lines(first_inning_halves(spark, root))
    form = team_rolling_form(lines).filter(F.col("game_date") < F.lit(day))
    latest = win.latest_by(form.withColumnRenamed("team", "team_code"), ["team_code"],
                           ["game_date", "game_pk"], ["game_date", "runs_rolling10"])
    slate = resolved_slate(spark, root, day)
    return (slate.join(latest, "team_code", "left")
            .select("game_id", "inning_topbot", "team_code", F.col("game_date").alias("form_date"),
                    "runs_rolling10"))


def pitcher_latest_form(spark: SparkSession, root: str, day: dt.date = SLATE_DATE,
                        games: int = 5) -> DataFrame:
    """Per resolved slate pitcher, mean game line over their last five games
    of the slate's season before the slate date."""
    from .form import PITCHER_COUNTS
    slate = resolved_slate(spark, root, day).filter(F.col("pitcher").isNotNull())
    pitchers = slate.select("pitcher").distinct()
    # A game may be finished on a later date, so pitches are bounded by the season, and games by their start.
    pitches = (read_table(spark, root, "pitches")
               .filter(F.col("game_date").between(F.lit(dt.date(day.year, 1, 1)), F.lit(dt.date(day.year, 12, 31))))
               .join(pitchers, "pitcher", "left_semi"))
    lines = op.pitcher_game_lines(pitches).filter(F.col("game_date_start") < F.lit(day))
    w = Window.partitionBy("pitcher").orderBy(F.desc("game_date_start"), F.desc("game_pk"))
    last = lines.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= games)
    agg = last.groupBy("pitcher").agg(F.count(F.lit(1)).cast("int").alias("games_used"),
                                      *[F.avg(F.col(c).cast("double")).alias(c) for c in PITCHER_COUNTS])
    return (pitchers.join(agg, "pitcher", "left")
            .select("pitcher", F.coalesce("games_used", F.lit(0)).alias("games_used"), *PITCHER_COUNTS))


def slate_season_features(spark: SparkSession, root: str, day: dt.date = SLATE_DATE) -> DataFrame:
    """Per resolved slate pitcher: current-season ERA, WHIP, K/9, BB/9 from the
    landed season answers and FIP, xFIP, CSW% and xERA from the season table."""
    from .payloads import season_payloads
    season = day.year
    pitchers = (resolved_slate(spark, root, day).filter(F.col("pitcher").isNotNull())
                .select("pitcher").distinct())
    answers = (season_payloads(read_table(spark, root, "api_responses"))
               .filter(F.col("season") == season)
               .select(F.col("player_id").alias("pitcher"), "era", "whip", "k9", "bb9"))
    xw = resolve.crosswalk(read_table(spark, root, "players"))
    seasons = (win.latest_by(read_table(spark, root, "pitcher_seasons").filter(F.col("season") == season),
                             ["idfg"], ["season"], ["fip", "xfip", "csw_pct", "xera"]))
    return (pitchers.join(answers, "pitcher", "left").join(xw, "pitcher", "left")
            .join(seasons, "idfg", "left")
            .select("pitcher", "era", "whip", "k9", "bb9", "fip", "xfip", "csw_pct", "xera"))


# Reference SQL (DuckDB dialect) for the tests.

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

SCHEDULE_CURRENT_SQL = f"""
WITH c AS (SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1)
SELECT game_id, game_date, status, home_id, away_id, {_TRIM.format(c='home_name')} AS home_name,
  {_TRIM.format(c='away_name')} AS away_name,
  nullif({_TRIM.format(c='home_probable_pitcher')}, '') AS home_probable_pitcher,
  nullif({_TRIM.format(c='away_probable_pitcher')}, '') AS away_probable_pitcher,
  fetched_at, linescore, status IN ('Final', 'Completed Early') AS is_played
FROM c
"""

TEAM_NAME_RESOLUTION_SQL = f"""
WITH n AS (SELECT DISTINCT home_name AS name FROM schedule UNION SELECT DISTINCT away_name FROM schedule),
a AS (SELECT lower({_TRIM.format(c='alias')}) AS k, min(code) AS code FROM team_aliases GROUP BY 1)
SELECT n.name, a.code, t.team_id, a.code IS NOT NULL AS resolved
FROM n LEFT JOIN a ON lower({_TRIM.format(c='n.name')}) = a.k LEFT JOIN teams t ON t.code = a.code
"""

SLATE_HALVES_SQL = f"""
WITH c AS (SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1),
g AS (SELECT game_id, {_TRIM.format(c='home_name')} AS home_name, {_TRIM.format(c='away_name')} AS away_name,
        nullif({_TRIM.format(c='home_probable_pitcher')}, '') AS hp,
        nullif({_TRIM.format(c='away_probable_pitcher')}, '') AS ap
      FROM c WHERE game_date = DATE '{SLATE_DATE.isoformat()}')
SELECT game_id, 'Top' AS inning_topbot, away_name AS team, hp AS pitcher_name, home_name, away_name
FROM g WHERE hp IS NOT NULL AND ap IS NOT NULL
UNION ALL
SELECT game_id, 'Bot', home_name, ap, home_name, away_name FROM g WHERE hp IS NOT NULL AND ap IS NOT NULL
"""

SLATE_PITCHER_RESOLUTION_SQL = f"""
WITH n AS (SELECT DISTINCT name FROM (SELECT home_probable_pitcher AS name FROM schedule
           UNION ALL SELECT away_probable_pitcher FROM schedule)
           WHERE name IS NOT NULL AND {_TRIM.format(c='name')} <> ''),
m AS (SELECT name, lower(regexp_replace({_TRIM.format(c='name')}, '\\s+', ' ', 'g')) AS norm FROM n),
s AS (SELECT *, string_split(norm, ' ') AS parts FROM m),
r AS (SELECT lower(name_last) AS l, lower(name_first) AS f, min(key_mlbam) AS id FROM players GROUP BY 1, 2)
SELECT s.name, s.norm, coalesce(o.pitcher, r.id) AS pitcher,
  CASE WHEN o.pitcher IS NOT NULL THEN 'override' WHEN r.id IS NOT NULL THEN 'register' END AS source
FROM s LEFT JOIN name_overrides o ON o.name = s.norm
LEFT JOIN r ON len(s.parts) >= 2 AND r.l = s.parts[-1] AND r.f = array_to_string(list_slice(s.parts, 1, len(s.parts) - 1), ' ')
"""

TEAM_LATEST_LINESCORE_RUNS_SQL = f"""
WITH c AS (SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1),
f AS (SELECT *, try_cast(linescore AS JSON) AS j FROM c WHERE status = 'Final' AND game_date < DATE '{SLATE_DATE.isoformat()}'),
t AS (SELECT home_id AS team_id, game_id, game_datetime, try_cast(j ->> '$.innings[0].home.runs' AS INTEGER) AS runs FROM f
      UNION ALL
      SELECT away_id, game_id, game_datetime, try_cast(j ->> '$.innings[0].away.runs' AS INTEGER) FROM f),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_datetime DESC, game_id DESC) <= 10)
SELECT team_id, count(runs)::INTEGER AS games_with_runs, avg(runs) AS mean_runs_1st FROM l GROUP BY team_id
"""

LINESCORE_PITCH_CONSISTENCY_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
c AS (SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1),
ls AS (SELECT game_id, try_cast(try_cast(linescore AS JSON) ->> '$.innings[0].away.runs' AS INTEGER) AS ls_away,
         try_cast(try_cast(linescore AS JSON) ->> '$.innings[0].home.runs' AS INTEGER) AS ls_home
       FROM c WHERE status IN ('Final', 'Completed Early')),
pp AS (SELECT game_pk AS game_id, sum(CASE WHEN inning_topbot = 'Top' THEN runs_scored END)::BIGINT AS pitch_away,
         sum(CASE WHEN inning_topbot = 'Bot' THEN runs_scored END)::BIGINT AS pitch_home FROM halves GROUP BY 1),
j AS (SELECT coalesce(ls.game_id, pp.game_id) AS game_id, ls_away, ls_home, pitch_away, pitch_home,
        CASE WHEN ls.game_id IS NULL THEN 'missing_linescore' WHEN pp.game_id IS NULL THEN 'missing_pitches'
             WHEN ls_away IS NULL OR ls_home IS NULL OR pitch_away IS NULL OR pitch_home IS NULL THEN 'null_value'
             WHEN ls_away <> pitch_away OR ls_home <> pitch_home THEN 'mismatch' END AS issue
      FROM ls FULL JOIN pp ON ls.game_id = pp.game_id)
SELECT * FROM j WHERE issue IS NOT NULL
"""

_CLUB = """
SELECT name, CASE WHEN trim(coalesce(name, '')) = '' THEN 'blank' WHEN d > 2 OR (d > 1 AND length(trim(name)) <= 5) THEN 'unknown'
    WHEN codes > 1 THEN 'ambiguous' WHEN d = 0 THEN 'exact' ELSE 'close' END AS match,
  CASE WHEN match IN ('exact', 'close') THEN code END AS code
FROM (SELECT n.name, min(d) AS d, count(DISTINCT code) AS codes, min(code) AS code
  FROM (SELECT n.name, a.code, levenshtein(lower(regexp_replace(trim(coalesce(n.name, '')), '\\s+', ' ', 'g')),
          lower(regexp_replace(trim(a.alias), '\\s+', ' ', 'g'))) AS d
        FROM (SELECT DISTINCT unnest([away_club, home_club]) AS name FROM watch_list) n, team_aliases a
        QUALIFY d = min(d) OVER (PARTITION BY n.name)) n GROUP BY n.name)"""

WATCH_LIST_MATCHING_SQL = f"""
WITH c AS ({_CLUB}),
g AS (SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1)
SELECT w.entry_id, a.code AS away_code, a.match AS away_match, h.code AS home_code, h.match AS home_match, g.game_id
FROM watch_list w JOIN c a ON a.name IS NOT DISTINCT FROM w.away_club JOIN c h ON h.name IS NOT DISTINCT FROM w.home_club
LEFT JOIN teams ta ON ta.code = a.code LEFT JOIN teams th ON th.code = h.code
LEFT JOIN g ON g.game_date = w.game_date AND g.away_id = ta.team_id AND g.home_id = th.team_id
"""
