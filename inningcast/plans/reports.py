"""Descriptive reports over the pitch feed and the register.

These answer "what does the data look like" questions that the model work
depends on: run distributions, club scoring rates, event mix, landing lag,
same-day games, starter profiles, null and mean audits and sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions import events as ev
from ..functions import text as tx
from ..operators import audit
from ..operators import pitches as op
from ..sources.tables import PITCHES, read_table
from .form import PITCHER_COUNTS, pitcher_frame
from .lines import FIRST_INNING_HALVES_CTE, PITCHER_GAME_LINES_SQL, UNIQUE_PITCHES_CTE, first_inning_halves

MEASUREMENTS = ("release_speed", "release_spin_rate", "release_extension", "pfx_x", "pfx_z",
                "plate_x", "plate_z", "launch_speed", "launch_angle")


def first_inning_run_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of run counts per first-inning half, with each count's share."""
    h = first_inning_halves(spark, root)
    counts = (h.groupBy("inning_topbot", F.col("runs_scored").alias("runs"))
              .agg(F.count(F.lit(1)).alias("halves")))
    return audit.share_within(counts, "halves", ["inning_topbot"])


def first_inning_scoring_by_club_season(spark: SparkSession, root: str) -> DataFrame:
    """First-inning scoring rate per club, season and side (home or away)."""
    h = first_inning_halves(spark, root)
    side = F.when(F.col("inning_topbot") == ev.BOT, F.lit("home")).otherwise(F.lit("away"))
    return (h.groupBy("team", ev.season_of().alias("season"), side.alias("side"))
            .agg(F.count(F.lit(1)).alias("halves"), F.sum("label").cast("bigint").alias("scored"))
            .withColumn("rate", F.col("scored") / F.col("halves")))


def event_mix_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Plate-appearance results per season and inning group with their share."""
    p = op.unique_pitches(read_table(spark, root, "pitches")
                          .select("pitch_seq", "game_pk", "game_date", "inning", "events")
                          .filter(F.col("events").isNotNull()))
    group = F.when(F.col("inning") == 1, F.lit("first")).otherwise(F.lit("later"))
    counts = (p.groupBy(ev.season_of().alias("season"), group.alias("inning_group"), "events")
              .agg(F.count(F.lit(1)).alias("n")))
    return audit.share_within(counts, "n", ["season", "inning_group"])


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per game month: pitches, late pitches (landed over 7 days after the
    game), the largest lag and the games with any late pitch."""
    p = op.unique_pitches(read_table(spark, root, "pitches")
                          .select("pitch_seq", "game_pk", "game_date", "loaded_at"))
    lag = F.datediff(F.to_date("loaded_at"), F.col("game_date"))
    return (p.select(dates.month_text("game_date").alias("month"), "game_pk", lag.alias("lag"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.count_if(F.col("lag") > 7).alias("late"),
                 F.max("lag").cast("int").alias("max_lag_days"),
                 F.count_distinct(F.when(F.col("lag") > 7, F.col("game_pk"))).alias("games_late")))


def same_day_games(spark: SparkSession, root: str) -> DataFrame:
    """Club-dates with two or more games, listing the game ids."""
    g = (read_table(spark, root, "pitches")
         .select("game_pk", "game_date", "home_team", "away_team").distinct())
    clubs = g.select("game_pk", "game_date", F.explode(F.array("home_team", "away_team")).alias("team"))
    return (clubs.groupBy("team", "game_date")
            .agg(F.count_distinct("game_pk").alias("games"),
                 F.sort_array(F.collect_set("game_pk")).alias("game_pks"))
            .filter(F.col("games") >= 2))


def pitcher_first_inning_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per starter and season: first-inning starts, halves allowing a run,
    their rate and the mean count of distinct batters faced."""
    h = first_inning_halves(spark, root)
    return (h.groupBy("pitcher", ev.season_of().alias("season"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.sum("label").cast("bigint").alias("scored_on"),
                 F.avg("batters").alias("mean_batters"))
            .select("pitcher", "season", "starts", "scored_on",
                    (F.col("scored_on") / F.col("starts")).alias("rate"), "mean_batters"))


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every pitch column, most first."""
    return audit.null_counts(read_table(spark, root, "pitches"))


def feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean and non-null count of each numeric pitch measurement, ascending."""
    p = op.unique_pitches(read_table(spark, root, "pitches")
                          .select("pitch_seq", "game_pk", *MEASUREMENTS))
    return audit.column_means(p, MEASUREMENTS)


def month_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month chunks of the pitch log's date span with pitches per chunk."""
    p = read_table(spark, root, "pitches").select("pitch_seq", "game_pk", "game_date")
    span = p.agg(F.min("game_date").alias("start"), F.max("game_date").alias("end"))
    chunks = dates.month_chunks(span).select("chunk_start", "chunk_end")
    per_month = (op.unique_pitches(p).groupBy(F.trunc("game_date", "month").alias("_m"))
                 .agg(F.count(F.lit(1)).alias("pitches")))
    # Months between the span ends: one row per calendar month, tiny.
    return (F.broadcast(chunks).join(per_month, F.trunc(chunks.chunk_start, "month") == per_month._m, "left")
            .select("chunk_start", "chunk_end",
                    F.coalesce("pitches", F.lit(0)).cast("bigint").alias("pitches")))


def approx_distinct_batters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct batters per pitcher and season (HyperLogLog++,
    1% relative standard deviation); copies do not change a sketch."""
    p = read_table(spark, root, "pitches").select("pitcher", "batter", "game_date")
    return (p.groupBy("pitcher", ev.season_of().alias("season"))
            .agg(F.approx_count_distinct("batter", rsd=0.01).cast("bigint").alias("batters")))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile release speed per pitcher and
    pitch type, with the exact pitch count.  Each season of a pitcher's pitch
    type is summarised in one task, and only the few summaries are merged."""
    p = op.unique_pitches(read_table(spark, root, "pitches")
                          .select("pitch_seq", "game_year", "pitcher", "pitch_type", "release_speed")
                          .filter(F.col("pitch_type").isNotNull() & F.col("release_speed").isNotNull()),
                          cluster=("pitcher", "pitch_type", "game_year"))
    q = F.percentile_approx("release_speed", [0.5, 0.9], 10000)
    return (p.groupBy("pitcher", "pitch_type")
            .agg(F.count(F.lit(1)).alias("pitches"), q.alias("_q"))
            .select("pitcher", "pitch_type", "pitches", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def register_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Register names (first and last, lower-cased, trimmed) held by two or
    more players, with their ids ascending."""
    pl = read_table(spark, root, "players")
    name = F.lower(tx.strip_all(F.concat_ws(" ", "name_first", "name_last")))
    return (pl.groupBy(name.alias("name"))
            .agg(F.count_distinct("key_mlbam").alias("players"),
                 F.sort_array(F.collect_set("key_mlbam")).alias("ids"))
            .filter(F.col("players") >= 2))


def pitcher_form_by_rest_days(spark: SparkSession, root: str) -> DataFrame:
    """How starting pitchers fare by days of rest since their previous start.

    One row per number of days (null for first starts): how often a half they
    began saw a run, and the means of their whole-game lines.
    """
    pitches = read_table(spark, root, "pitches")
    begun = op.half_inning_lines(pitches).groupBy("game_pk", "pitcher").agg(F.max("label").alias("scored_on"))
    starts = begun.join(op.pitcher_game_lines(pitches), ["game_pk", "pitcher"])
    before = {"previous": lambda w: F.max("game_date_start").over(w.rowsBetween(-1, -1))}
    return (pitcher_frame(starts, before, 1)
            .groupBy(F.datediff("game_date_start", "previous").alias("rest_days"))
            .agg(F.count("*").alias("starts"), F.sum("scored_on").alias("scored_on"), F.avg("scored_on").alias("rate"),
                 *[F.avg(c).alias(f"mean_{c}") for c in PITCHER_COUNTS]))


# Reference SQL (DuckDB dialect) for the tests.

FIRST_INNING_RUN_DISTRIBUTION_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
c AS (SELECT inning_topbot, runs_scored AS runs, count(*) AS halves FROM halves GROUP BY 1, 2)
SELECT inning_topbot, runs, halves, halves / sum(halves) OVER (PARTITION BY inning_topbot) AS share FROM c
"""

FIRST_INNING_SCORING_BY_CLUB_SEASON_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT team, year(game_date)::INTEGER AS season,
  CASE WHEN inning_topbot = 'Bot' THEN 'home' ELSE 'away' END AS side,
  count(*) AS halves, sum(label)::BIGINT AS scored, sum(label) / count(*) AS rate
FROM halves GROUP BY 1, 2, 3
"""

EVENT_MIX_BY_SEASON_SQL = f"""
WITH {UNIQUE_PITCHES_CTE},
c AS (SELECT year(game_date)::INTEGER AS season,
  CASE WHEN inning = 1 THEN 'first' ELSE 'later' END AS inning_group, events, count(*) AS n
  FROM p WHERE events IS NOT NULL GROUP BY 1, 2, 3)
SELECT season, inning_group, events, n, n / sum(n) OVER (PARTITION BY season, inning_group) AS share FROM c
"""

LATE_LANDING_REPORT_SQL = f"""
WITH {UNIQUE_PITCHES_CTE},
l AS (SELECT strftime(game_date, '%Y-%m') AS month, game_pk,
  date_diff('day', game_date, loaded_at::DATE) AS lag FROM p)
SELECT month, count(*) AS pitches, count(*) FILTER (WHERE lag > 7) AS late,
  max(lag)::INTEGER AS max_lag_days, count(DISTINCT CASE WHEN lag > 7 THEN game_pk END) AS games_late
FROM l GROUP BY month
"""

SAME_DAY_GAMES_SQL = """
WITH g AS (SELECT DISTINCT game_pk, game_date, home_team, away_team FROM pitches),
c AS (SELECT game_pk, game_date, home_team AS team FROM g UNION ALL
      SELECT game_pk, game_date, away_team FROM g)
SELECT team, game_date, count(DISTINCT game_pk) AS games, list_sort(list(DISTINCT game_pk)) AS game_pks
FROM c GROUP BY team, game_date HAVING count(DISTINCT game_pk) >= 2
"""

PITCHER_FIRST_INNING_PROFILE_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT pitcher, year(game_date)::INTEGER AS season, count(*) AS starts, sum(label)::BIGINT AS scored_on,
  sum(label) / count(*) AS rate, avg(batters) AS mean_batters
FROM halves GROUP BY 1, 2
"""

FEATURE_MEANS_SQL = f"""
WITH {UNIQUE_PITCHES_CTE}
SELECT feature, mean, non_null FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, avg({c}) AS mean, count({c}) AS non_null FROM p"
                      for c in MEASUREMENTS)})
"""

MONTH_CHUNKS_SQL = """
WITH s AS (SELECT min(game_date) AS lo, max(game_date) AS hi FROM pitches),
m AS (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))::DATE AS m, lo, hi FROM s),
c AS (SELECT date_trunc('month', game_date)::DATE AS m, count(DISTINCT pitch_seq) AS n FROM pitches GROUP BY 1)
SELECT greatest(m.m, lo) AS chunk_start, least(last_day(m.m), hi) AS chunk_end,
  coalesce(c.n, 0)::BIGINT AS pitches
FROM m LEFT JOIN c ON m.m = c.m
"""

REGISTER_NAME_COLLISIONS_SQL = """
SELECT lower(regexp_replace(name_first || ' ' || name_last, '^\\s+|\\s+$', '', 'g')) AS name,
  count(DISTINCT key_mlbam) AS players, list_sort(list(DISTINCT key_mlbam)) AS ids
FROM players GROUP BY 1 HAVING count(DISTINCT key_mlbam) >= 2
"""

NULL_AUDIT_SQL = f"""
WITH n AS (SELECT count(*) AS total FROM pitches)
SELECT column_name, nulls, nulls / total AS null_share FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM pitches"
                      for c in PITCHES.fieldNames())}), n
"""

PITCHER_FORM_BY_REST_DAYS_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
g AS ({PITCHER_GAME_LINES_SQL}),
s AS (SELECT game_pk, pitcher, max(label) AS scored_on FROM halves GROUP BY game_pk, pitcher),
r AS (SELECT g.*, s.scored_on, (g.game_date_start - lag(g.game_date_start) OVER (
    PARTITION BY g.pitcher ORDER BY g.game_date_start, g.game_pk))::INTEGER AS rest_days
  FROM s JOIN g ON g.game_pk = s.game_pk AND g.pitcher = s.pitcher)
SELECT rest_days, count(*) AS starts, sum(scored_on)::BIGINT AS scored_on, avg(scored_on) AS rate,
  {", ".join(f"avg({c}) AS mean_{c}" for c in PITCHER_COUNTS)}
FROM r GROUP BY rest_days
"""
