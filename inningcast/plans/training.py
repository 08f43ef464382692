"""The leak-free half-inning training table and the serving feature path.

Training rows: one per first-inning half with its label, the starter's form
over previous games, the starter's previous-season figures, the batting
club's first-inning offense over previous games, and context.  Every feature
is computed from games before the half (by date then game id) or from the
previous season, so no row sees its own outcome.

Serving rows use the same definitions as of a date: form after each game is
carried forward with an as-of join to any later date, so training and
serving never drift apart.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import events as ev
from ..operators import pitches as op
from ..operators import windows as win
from ..sources import store
from ..sources.tables import read_table
from .form import PITCHER_COUNTS, pitcher_frame, team_lagged_offense
from .lines import FIRST_INNING_HALVES_CTE, first_inning_halves
from .prepare import SEASON_FIGURES, with_season_figures

PITCHER_FORM = [f"{c}_last5" for c in PITCHER_COUNTS]
SEASON = list(SEASON_FIGURES.values())
TEAM = ["runs_last10", "obp_team", "slg_team", "k_rate_team", "bb_rate_team"]
CONTEXT = ["inning", "season", "is_home_team"]
BASE_FEATURES = PITCHER_FORM + SEASON + TEAM + CONTEXT
FEATURES = BASE_FEATURES + ["pitcher_te"]
KEYS = ["game_pk", "inning_topbot", "game_date", "team", "pitcher"]


def _pitcher_form(lines: DataFrame, include_current: bool, n: int = 5) -> DataFrame:
    lo, hi = (-(n - 1), 0) if include_current else (-n, -1)
    cols = {f"{c}_last{n}": win.mean_of(c, lo, hi) for c in PITCHER_COUNTS}
    return pitcher_frame(lines, cols, n).select("game_pk", "pitcher", "game_date_start", *cols)


def _team_offense(team_lines: DataFrame, include_current: bool) -> DataFrame:
    return team_lagged_offense(team_lines, include_current=include_current).select("team", "game_pk", *TEAM)


def training_rows(spark: SparkSession, root: str, keep_idfg: bool = False) -> DataFrame:
    """Keys, label and the 21 leak-free base features of every first-inning half
    (and the starter's statistics-site id when ``keep_idfg``)."""
    halves = session.materialise(first_inning_halves(spark, root), "halves")
    lines = session.materialise(op.pitcher_game_lines(read_table(spark, root, "pitches")), "pitcher_lines")
    pform = _pitcher_form(lines, include_current=False).drop("game_date_start")
    toff = _team_offense(op.team_first_inning_lines(halves), include_current=False)
    rows = (halves.select(*KEYS, "label", ev.season_of().alias("season"),
                          F.lit(1).alias("inning"), ev.is_home_batting().alias("is_home_team"))
            .join(pform, ["game_pk", "pitcher"], "left")
            .join(toff, ["team", "game_pk"], "left"))
    rows = with_season_figures(rows, read_table(spark, root, "players"),
                               read_table(spark, root, "pitcher_seasons"))
    return rows.select(*KEYS, *(["idfg"] if keep_idfg else []), "label", *BASE_FEATURES)


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Assemble and store the training table (a committed version) together
    with its coverage audit, and return the stored rows."""
    from .prepare import coverage_of
    path = session.data_table_path(spark, root, "training_halves")
    version = store.write_version(training_rows(spark, root, keep_idfg=True), path)
    stored = spark.read.parquet(version)
    store.write_version(coverage_of(stored), session.data_table_path(spark, root, "training_coverage"))
    return stored


def stored_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows materialised once in the shared store, so that repeated
    model fits read a short lineage instead of recomputing every window."""
    return session.materialise(training_rows(spark, root), "training_halves")


KEY_FIGURES = ["era_season", "whip_season", "obp_team", "slg_team", "runs_rolling10_team"]


def complete_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training halves whose five key figures are all known; zero is a value.

    The kept rows are also written as CSV with a header, and the row counts
    before and after go to the table ``complete_rows_report``.
    """
    halves = session.materialise(first_inning_halves(spark, root), "halves")
    offense = (team_lagged_offense(op.team_first_inning_lines(halves))
               .select("team", "game_pk", "obp_team", "slg_team", F.col("runs_last10").alias("runs_rolling10_team")))
    rows = halves.withColumn("season", ev.season_of()).join(offense, ["team", "game_pk"], "left")
    rows = with_season_figures(rows, read_table(spark, root, "players"), read_table(spark, root, "pitcher_seasons"))
    rows = session.materialise(rows.select("game_pk", "inning_topbot", "label", *KEY_FIGURES), "key_figures")
    complete = F.expr(" and ".join(f"{c} is not null" for c in KEY_FIGURES))
    report = rows.agg(F.count("*").alias("rows_before"), F.count_if(complete).alias("rows_after"))
    store.write_version(report, session.data_table_path(spark, root, "complete_rows_report"))
    kept = rows.filter(complete)
    kept.write.option("header", True).csv(session.run_path(spark, "complete_training_rows"))
    return kept


# Serving path -----------------------------------------------------------------

def form_after_games(spark: SparkSession, root: str, pitchers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pitcher form, club offense) after each game, current game included:
    the state a later date sees.  Only the given ``pitchers`` get their form."""
    pitches = read_table(spark, root, "pitches").join(pitchers, "pitcher", "left_semi")
    lines = session.materialise(op.pitcher_game_lines(pitches), "pitcher_lines")
    pform = _pitcher_form(lines, include_current=True)
    tl = session.materialise(op.team_first_inning_lines(first_inning_halves(spark, root)), "club_lines")
    toff = (_team_offense(tl, include_current=True)
            .join(tl.select("team", "game_pk", "game_date"), ["team", "game_pk"]))
    return pform, toff


def serving_rows(spark: SparkSession, root: str, slate: DataFrame) -> DataFrame:
    """Base features for slate halves as of their date.

    ``slate`` needs game_id, inning_topbot, game_date, team_code and pitcher.
    Pitcher and club form come from the latest game strictly before the
    date (as-of joins, one whole row each); season figures from the previous
    season.
    """
    pitchers = session.materialise(slate.select("pitcher").filter(F.col("pitcher").isNotNull()).distinct(), "slate_pitchers")
    pform, toff = form_after_games(spark, root, pitchers)
    pform = session.materialise(pform, "pitcher_form_after_games")
    toff = session.materialise(toff, "club_form_after_games")
    s = slate.withColumn("season", F.year("game_date")).withColumn("inning", F.lit(1)) \
        .withColumn("is_home_team", ev.is_home_batting())
    s = win.asof_last(s, pform, ["pitcher"], ["game_id", "inning_topbot"], "game_date",
                      "game_date_start", ["game_pk"], PITCHER_FORM, out="_pf")
    s = win.asof_last(s, toff.withColumnRenamed("team", "team_code"), ["team_code"],
                      ["game_id", "inning_topbot"], "game_date", "game_date", ["game_pk"], TEAM,
                      out="_tf")
    s = with_season_figures(s, read_table(spark, root, "players"),
                            read_table(spark, root, "pitcher_seasons"))
    return s.select("game_id", "inning_topbot", "game_date", "team_code", "pitcher", "idfg",
                    *[F.col(f"_pf.{c}").alias(c) for c in PITCHER_FORM], *SEASON,
                    *[F.col(f"_tf.{c}").alias(c) for c in TEAM], *CONTEXT)


def serving_training_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Check that the serving path reproduces the training features.

    Every past half is scored as if it were on a slate of its own date:
    pitcher and club form from the as-of path, season figures and context as
    in training.  Halves whose starter or batting club played another game
    on the same date are left out (training counts that earlier game, a
    morning slate cannot).  One row per feature: halves compared, halves
    with equal values (both null counts as equal) and the largest gap.
    """
    rows = session.materialise(training_rows(spark, root), "agreement_training_rows")
    pitcher_days = (op.pitcher_game_lines(read_table(spark, root, "pitches"))
                    .groupBy("pitcher", F.col("game_date_start").alias("game_date"))
                    .agg(F.count(F.lit(1)).alias("_pg")))
    club_days = rows.groupBy("team", "game_date").agg(F.countDistinct("game_pk").alias("_tg"))
    single = (rows.join(pitcher_days, ["pitcher", "game_date"], "left")
              .join(club_days, ["team", "game_date"], "left")
              .filter((F.coalesce("_pg", F.lit(1)) <= 1) & (F.col("_tg") <= 1))
              .drop("_pg", "_tg"))
    slate = single.select(F.col("game_pk").alias("game_id"), "inning_topbot", "game_date",
                          F.col("team").alias("team_code"), "pitcher")
    served = serving_rows(spark, root, slate)
    both = single.alias("t").join(served.alias("s"), (F.col("t.game_pk") == F.col("s.game_id"))
                                  & (F.col("t.inning_topbot") == F.col("s.inning_topbot")))
    stats = []
    for c in BASE_FEATURES:
        a, b = F.col(f"t.{c}").cast("double"), F.col(f"s.{c}").cast("double")
        same = a.eqNullSafe(b) | (F.abs(a - b) <= F.lit(1e-9))
        stats += [F.count_if(same).alias(f"e_{c}"), F.max(F.abs(a - b)).alias(f"d_{c}")]
    wide = both.agg(F.count(F.lit(1)).alias("_n"), *stats)
    stack = ", ".join(f"'{c}', e_{c}, d_{c}" for c in BASE_FEATURES)
    return wide.selectExpr("_n AS compared", f"stack({len(BASE_FEATURES)}, {stack}) AS (feature, equal, max_gap)") \
        .select("feature", F.col("compared").cast("bigint").alias("compared"),
                F.col("equal").cast("bigint").alias("equal"), "max_gap")


# Reference SQL (DuckDB dialect) for the tests.

COMPLETE_TRAINING_ROWS_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
t AS (SELECT team, game_pk, avg(runs_1st) OVER w AS runs, sum(hits + walks) OVER w AS reached,
    sum(total_bases) OVER w AS tb, sum(plate_appearances) OVER w AS pa, sum(at_bats) OVER w AS ab
  FROM halves WINDOW w AS (PARTITION BY team ORDER BY game_date, game_pk ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
s AS (SELECT DISTINCT ON (idfg, season) * FROM pitcher_seasons),
q AS (SELECT h.game_pk, h.inning_topbot, h.label, s.era AS era_season, s.whip AS whip_season,
    t.reached / nullif(t.pa, 0) AS obp_team, t.tb / nullif(t.ab, 0) AS slg_team, t.runs AS runs_rolling10_team
  FROM halves h JOIN t ON t.team = h.team AND t.game_pk = h.game_pk
  LEFT JOIN players pl ON pl.key_mlbam = h.pitcher
  LEFT JOIN s ON s.idfg = pl.key_fangraphs AND s.season = year(h.game_date) - 1)
SELECT * FROM q WHERE era_season IS NOT NULL AND whip_season IS NOT NULL AND obp_team IS NOT NULL
  AND slg_team IS NOT NULL AND runs_rolling10_team IS NOT NULL
"""
