"""Preparation jobs: joins to reference data, splits, folds, fitted fills and
the pitcher target encoding.

Fitted state (means, deviations, the encoding's global mean) is computed by an
aggregate on the training rows only and applied to every row, so nothing
fitted ever sees the rows it is judged on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import events as ev
from ..operators import positions as pos
from ..operators import resolve
from ..sources import store
from ..sources.tables import read_table
from .lines import FIRST_INNING_HALVES_CTE, first_inning_halves

TRAIN_CUTOFF = dt.date(2025, 1, 1)
TRAIN_SEASON_LIMIT = 2025
SPLIT_SEED = 42
SEASON_FIGURES = {"era": "era_season", "whip": "whip_season", "fip": "fip_season",
                  "k_9": "k9_season", "bb_9": "bb9_season", "xfip": "xfip_season",
                  "csw_pct": "csw_pct_season", "xera": "xera_season"}


def unique_seasons(pitcher_seasons: DataFrame) -> DataFrame:
    """One row per (idfg, season); rows equal on that key are copies."""
    return pitcher_seasons.dropDuplicates(["idfg", "season"])


# Imputation and scaling ------------------------------------------------------

def fit_apply_mean_fill(df: DataFrame, columns: list[str], train: F.Column) -> DataFrame:
    """Replace nulls in ``columns`` by their mean over the rows where ``train``
    holds (MLlib ``Imputer``: means skip nulls)."""
    model = Imputer(strategy="mean", inputCols=columns, outputCols=[f"_f_{c}" for c in columns]).fit(
        df.filter(train))
    out = model.transform(df)
    for c in columns:
        out = out.withColumn(c, F.col(f"_f_{c}")).drop(f"_f_{c}")
    return out


def mean_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Season figures with nulls filled by training-season means."""
    cols = ["era", "whip", "xfip", "csw_pct", "xera"]
    s = unique_seasons(read_table(spark, root, "pitcher_seasons")).select("idfg", "season", *cols)
    return fit_apply_mean_fill(s, cols, F.col("season") < TRAIN_SEASON_LIMIT)


def fit_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation per column (one aggregate, one row back)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def apply_scaler(df: DataFrame, params: dict, suffix: str = "_z") -> DataFrame:
    """z = (value - mean) / deviation; a zero deviation gives 0; null stays null."""
    for c, (m, s) in params.items():
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        df = df.withColumn(c + suffix, z)
    return df


def standardise_features(spark: SparkSession, root: str) -> DataFrame:
    """FIP, K/9 and BB/9 standardised with training-season mean and population deviation."""
    cols = ["fip", "k_9", "bb_9"]
    s = unique_seasons(read_table(spark, root, "pitcher_seasons")).select("idfg", "season", *cols)
    params = fit_scaler(s.filter(F.col("season") < TRAIN_SEASON_LIMIT), cols)
    return apply_scaler(s, params).select("idfg", "season", *[c + "_z" for c in cols])


# Splits and folds -----------------------------------------------------------

def ordered_positions(halves: DataFrame, start: int = 1) -> DataFrame:
    """Position of each half by game_date, game_pk, inning_topbot, counted
    per date bucket and offset, never in one task."""
    return pos.global_positions(halves, ["game_date", "game_pk", "inning_topbot"],
                                F.col("game_date"), start=start)


def ordered_split(halves: DataFrame, train_share: float = 0.8) -> DataFrame:
    """The earliest ``floor(train_share * n)`` halves train, the rest test."""
    p = ordered_positions(halves)
    n = halves.count()
    cut = int(train_share * n)
    return p.withColumn("split", F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test")))


def ordered_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered 80/20 holdout of first-inning halves."""
    h = first_inning_halves(spark, root).select("game_pk", "inning_topbot", "game_date")
    return ordered_split(h).select("game_pk", "inning_topbot", "game_date", "position", "split")


def fold_bounds(n: int, k: int = 5) -> list[tuple[int, int]]:
    """(test_start, test_end_exclusive) of each expanding fold over n rows."""
    t = n // (k + 1)
    return [(n - (k - i) * t, n - (k - i) * t + t) for i in range(k)]


def expanding_fold_roles(positioned: DataFrame, n: int, k: int = 5, pos_col: str = "_p0") -> DataFrame:
    """One row per (row, fold) in which the row is used, with role train or
    test; positions are 0-based."""
    bounds = fold_bounds(n, k)
    p = F.col(pos_col)
    entries = [F.when(p < F.lit(lo), F.struct(F.lit(i).alias("fold"), F.lit("train").alias("role")))
               .when(p < F.lit(hi), F.struct(F.lit(i).alias("fold"), F.lit("test").alias("role")))
               for i, (lo, hi) in enumerate(bounds)]
    return (positioned.withColumn("_e", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())))
            .withColumn("fold", F.col("_e.fold")).withColumn("role", F.col("_e.role")).drop("_e"))


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding time-ordered folds over first-inning halves."""
    h = first_inning_halves(spark, root).select("game_pk", "inning_topbot", "game_date")
    n = h.count()
    p = ordered_positions(h, start=0).withColumnRenamed("position", "_p0")
    return expanding_fold_roles(p, n).select("game_pk", "inning_topbot", "fold", "role")


def stratified_roles(df: DataFrame, label: str, keys: list[str], test_share: float = 0.2,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly round(test_share * n) rows of each class (half up) get split
    test, chosen by a seeded hash of the keys: reproducible and independent
    of row order and partitioning."""
    h = pos.hash_key(keys, seed)
    d = df.withColumn("_h", h)
    ranked = pos.global_positions(d, ["_h", *keys], pos.hash_bucket(F.col("_h")), group=[label],
                                  pos_col="_rank", start=0)
    sizes = d.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    k = F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5))
    return (ranked.join(F.broadcast(sizes), label)
            .withColumn("split", F.when(F.col("_rank") < k, F.lit("test")).otherwise(F.lit("train")))
            .drop("_h", "_rank", "_n"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split of labelled halves keeping each class's share exactly."""
    h = first_inning_halves(spark, root).select("game_pk", "inning_topbot", "label")
    return stratified_roles(h, "label", ["game_pk", "inning_topbot"]).select(
        "game_pk", "inning_topbot", "label", "split")


# Target encoding ------------------------------------------------------------

def fit_target_encoding(halves: DataFrame) -> DataFrame:
    """Per pitcher: halves and mean label; plus a row with null pitcher
    holding the global mean (total positives over total halves)."""
    per = halves.groupBy("pitcher").agg(F.count(F.lit(1)).alias("halves"),
                                        F.sum("label").alias("_pos"))
    glob = per.agg(F.lit(None).cast("bigint").alias("pitcher"), F.sum("halves").alias("halves"),
                   F.sum("_pos").alias("_pos"))
    return (per.filter(F.col("pitcher").isNotNull()).unionByName(glob)
            .select("pitcher", F.col("halves").cast("bigint").alias("halves"),
                    (F.col("_pos") / F.col("halves")).alias("pitcher_te")))


def global_mean_of(encoding: DataFrame) -> float | None:
    row = encoding.filter(F.col("pitcher").isNull()).select("pitcher_te").first()
    return None if row is None else row[0]


def apply_encoding(df: DataFrame, encoding: DataFrame, global_mean: float | None,
                   out: str = "pitcher_te") -> DataFrame:
    """Left join on pitcher; unseen pitchers get the global mean."""
    enc = encoding.filter(F.col("pitcher").isNotNull()).select(
        "pitcher", F.col("pitcher_te").alias("_te"))
    return (df.join(enc, "pitcher", "left")
            .withColumn("seen", F.col("_te").isNotNull())
            .withColumn(out, F.coalesce(F.col("_te"), F.lit(global_mean).cast("double")))
            .drop("_te"))


def encoding_rows(encoding: DataFrame, global_mean: float | None) -> DataFrame:
    """Storage form: the id as decimal text, the mean, and the global mean on every row."""
    return (encoding.filter(F.col("pitcher").isNotNull())
            .select(F.col("pitcher").cast("string").alias("pitcher_key"), "pitcher_te",
                    F.lit(global_mean).cast("double").alias("global_mean")))


def save_encoding(spark: SparkSession, encoding: DataFrame, name: str = "pitcher_encoding") -> str:
    return store.write_version(encoding_rows(encoding, global_mean_of(encoding)),
                               session.table_path(spark, name))


def load_encoding(spark: SparkSession, name: str = "pitcher_encoding") -> tuple[DataFrame, float | None]:
    rows = store.read_current(spark, session.table_path(spark, name))
    if rows is None:
        raise FileNotFoundError(f"no saved encoding named {name}")
    first = rows.select("global_mean").first()
    enc = rows.select(F.col("pitcher_key").cast("bigint").alias("pitcher"), "pitcher_te")
    return enc, (first[0] if first else None)


def training_halves_before(spark: SparkSession, root: str, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    return first_inning_halves(spark, root).filter(F.col("game_date") < F.lit(cutoff))


def pitcher_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed target encoding of starters over training seasons, saved
    with its global mean."""
    enc = fit_target_encoding(training_halves_before(spark, root))
    save_encoding(spark, enc)
    return enc


def apply_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encoding fitted before the cutoff applied to later halves."""
    enc = fit_target_encoding(training_halves_before(spark, root)).cache()
    later = first_inning_halves(spark, root).filter(F.col("game_date") >= F.lit(TRAIN_CUTOFF))
    out = apply_encoding(later.select("game_pk", "inning_topbot", "pitcher"), enc, global_mean_of(enc))
    return out.select("game_pk", "inning_topbot", "pitcher", "pitcher_te", "seen")


def encoding_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the encoding and read it back; the reread rows are returned."""
    enc = fit_target_encoding(training_halves_before(spark, root))
    path = save_encoding(spark, enc, "pitcher_encoding_roundtrip")
    return spark.read.parquet(path).select("pitcher_key", "pitcher_te", "global_mean")


# Joins to reference data -----------------------------------------------------

def with_season_figures(halves: DataFrame, players: DataFrame, seasons: DataFrame,
                        lag: int = 1) -> DataFrame:
    """Attach the starter's season figures of ``season - lag`` (lag 1: the
    previous season, so later games never leak in)."""
    xw = resolve.crosswalk(players)
    figs = unique_seasons(seasons).select(
        "idfg", (F.col("season") + F.lit(lag)).alias("season"),
        *[F.col(k).alias(v) for k, v in SEASON_FIGURES.items()])
    return halves.join(xw, "pitcher", "left").join(figs, ["idfg", "season"], "left")


def season_stats_join(spark: SparkSession, root: str) -> DataFrame:
    """Each first-inning half with its starter's previous-season figures."""
    h = first_inning_halves(spark, root).select(
        "game_pk", "inning_topbot", "pitcher", ev.season_of().alias("season"))
    out = with_season_figures(h, read_table(spark, root, "players"),
                              read_table(spark, root, "pitcher_seasons"))
    return out.select("game_pk", "inning_topbot", "pitcher", "season", *SEASON_FIGURES.values())


def ballpark_factor_join(spark: SparkSession, root: str) -> DataFrame:
    """Each first-inning half with the home club's park factors."""
    h = first_inning_halves(spark, root).select("game_pk", "inning_topbot", "home_team")
    teams = F.broadcast(read_table(spark, root, "teams").select(F.col("code").alias("home_team"), "park_id"))
    parks = F.broadcast(read_table(spark, root, "ballparks").select("park_id", "run_factor", "hr_factor"))
    return (h.join(teams, "home_team", "left").join(parks, "park_id", "left")
            .select("game_pk", "inning_topbot", "home_team", "park_id", "run_factor", "hr_factor"))


def pitcher_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Starting pitchers mapped to statistics-site ids; matched and unmatched
    counts are written to a small report table."""
    starters = first_inning_halves(spark, root).select("pitcher").distinct()
    out = (starters.join(resolve.crosswalk(read_table(spark, root, "players")), "pitcher", "left")
           .withColumn("matched", F.col("idfg").isNotNull()))
    report = out.groupBy("matched").agg(F.count(F.lit(1)).alias("pitchers"))
    store.write_version(report, session.data_table_path(spark, root, "pitcher_crosswalk_coverage"))
    return out.select("pitcher", "idfg", "matched")


def pair_halves(halves: DataFrame, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per game having both halves: ``top_*`` and ``bot_*`` copies of
    ``fields`` and the whole-inning label.  An aggregate by game (one shuffle)
    rather than a self-join."""
    is_top = F.col("inning_topbot") == ev.TOP
    is_bot = F.col("inning_topbot") == ev.BOT
    aggs = []
    for f in fields:
        aggs.append(F.max(F.when(is_top, F.col(f))).alias(f"top_{f}"))
        aggs.append(F.max(F.when(is_bot, F.col(f))).alias(f"bot_{f}"))
    return (halves.groupBy("game_pk")
            .agg(F.min("game_date").alias("game_date"), F.count_if(is_top).alias("_nt"),
                 F.count_if(is_bot).alias("_nb"), *[F.min(k).alias(k) for k in keep], *aggs)
            .filter((F.col("_nt") == 1) & (F.col("_nb") == 1))
            .withColumn("label", F.greatest("top_label", "bot_label"))
            .drop("_nt", "_nb"))


def paired_game_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both first-inning halves of each game in one row, with the whole-inning label."""
    h = first_inning_halves(spark, root).withColumnRenamed("runs_scored", "runs")
    p = pair_halves(h, ["pitcher", "runs", "label"])
    return p.select("game_pk", "game_date", "top_pitcher", "bot_pitcher", "top_runs", "bot_runs",
                    "top_label", "bot_label", "label")


def union_seasons(parts: list[DataFrame]) -> DataFrame:
    """Union of per-season tables by column name, missing columns null."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def season_table_union(spark: SparkSession, root: str) -> DataFrame:
    """Per-season statistics tables united by name; duplicate pitcher-seasons flagged."""
    s = read_table(spark, root, "pitcher_seasons")
    seasons = sorted(r[0] for r in s.select("season").distinct().collect() if r[0] is not None)
    parts = [s.filter(F.col("season") == y).withColumn("season", F.lit(y)) for y in seasons]
    nulls = s.filter(F.col("season").isNull())
    u = union_seasons(parts + [nulls]) if parts else nulls
    # Copies are counted by an aggregate (pre-aggregated per task, so a large
    # group of copies never gathers in one task) and joined back null-safely.
    counts = (u.groupBy("idfg", "season").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col("idfg").alias("_idfg"), F.col("season").alias("_season"), "_n"))
    joined = u.join(counts, F.col("idfg").eqNullSafe(F.col("_idfg"))
                    & F.col("season").eqNullSafe(F.col("_season")))
    return joined.select("idfg", "season", "era", "fip", "xera", (F.col("_n") > 1).alias("dup"))


def coverage_of(rows: DataFrame) -> DataFrame:
    """Coverage audit of training rows (one row per half with ``idfg``, the
    previous-season ``fip_season`` and the lagged ``hits_allowed_last5``):
    how many halves survive each step, in order, with their share."""
    has_idfg = F.col("idfg").isNotNull()
    has_season = has_idfg & F.col("fip_season").isNotNull()
    has_prior = F.col("hits_allowed_last5").isNotNull()
    wide = rows.agg(F.count(F.lit(1)).alias("halves"), F.count_if(has_idfg).alias("with_idfg"),
                    F.count_if(has_season).alias("with_prior_season"),
                    F.count_if(has_prior).alias("with_prior_game"),
                    F.count_if(has_season & has_prior).alias("complete"))
    steps = ["halves", "with_idfg", "with_prior_season", "with_prior_game", "complete"]
    stack = ", ".join(f"'{s_}', {i}, {s_}" for i, s_ in enumerate(steps))
    return (wide.selectExpr("halves AS _all", f"stack({len(steps)}, {stack}) AS (step, _i, rows)")
            .select("step", F.col("rows").cast("bigint").alias("rows"),
                    F.try_divide(F.col("rows").cast("double"), F.col("_all").cast("double")).alias("share"),
                    "_i")
            .orderBy("_i").drop("_i"))


def join_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many first-inning halves survive each step of the training table:
    starter mapped to a statistics-site id, previous-season figures found,
    an earlier game of the starter, and all three."""
    from .training import training_rows
    return coverage_of(training_rows(spark, root, keep_idfg=True))


# Reference SQL (DuckDB dialect) for the tests.

MEAN_IMPUTATION_SQL = """
WITH s AS (SELECT DISTINCT ON (idfg, season) * FROM pitcher_seasons),
m AS (SELECT avg(era) AS era, avg(whip) AS whip, avg(xfip) AS xfip, avg(csw_pct) AS csw_pct, avg(xera) AS xera
      FROM s WHERE season < 2025)
SELECT idfg, season, coalesce(s.era, m.era) AS era, coalesce(s.whip, m.whip) AS whip,
  coalesce(s.xfip, m.xfip) AS xfip, coalesce(s.csw_pct, m.csw_pct) AS csw_pct, coalesce(s.xera, m.xera) AS xera
FROM s, m
"""

STANDARDISE_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT ON (idfg, season) * FROM pitcher_seasons),
m AS (SELECT avg(fip) AS mf, stddev_pop(fip) AS sf, avg(k_9) AS mk, stddev_pop(k_9) AS sk,
        avg(bb_9) AS mb, stddev_pop(bb_9) AS sb FROM s WHERE season < 2025)
SELECT idfg, season,
  CASE WHEN sf = 0 THEN CASE WHEN fip IS NOT NULL THEN 0.0 END ELSE (fip - mf) / sf END AS fip_z,
  CASE WHEN sk = 0 THEN CASE WHEN k_9 IS NOT NULL THEN 0.0 END ELSE (k_9 - mk) / sk END AS k_9_z,
  CASE WHEN sb = 0 THEN CASE WHEN bb_9 IS NOT NULL THEN 0.0 END ELSE (bb_9 - mb) / sb END AS bb_9_z
FROM s, m
"""

ORDERED_HOLDOUT_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
q AS (SELECT game_pk, inning_topbot, game_date,
        row_number() OVER (ORDER BY game_date, game_pk, inning_topbot) AS position, count(*) OVER () AS n FROM halves)
SELECT game_pk, inning_topbot, game_date, position,
  CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM q
"""

EXPANDING_FOLDS_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
q AS (SELECT game_pk, inning_topbot, row_number() OVER (ORDER BY game_date, game_pk, inning_topbot) - 1 AS pos,
        count(*) OVER () AS n FROM halves),
f AS (SELECT *, i AS fold, n - (5 - i) * (n // 6) AS lo, n // 6 AS t FROM q, range(5) r(i))
SELECT game_pk, inning_topbot, fold::INTEGER AS fold, CASE WHEN pos < lo THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos < lo + t
"""

PITCHER_TARGET_ENCODING_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
t AS (SELECT * FROM halves WHERE game_date < DATE '2025-01-01')
SELECT pitcher, count(*) AS halves, avg(label) AS pitcher_te FROM t GROUP BY pitcher
UNION ALL SELECT NULL, count(*), avg(label) FROM t
"""

APPLY_TARGET_ENCODING_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
t AS (SELECT * FROM halves WHERE game_date < DATE '2025-01-01'),
e AS (SELECT pitcher, avg(label) AS te FROM t GROUP BY pitcher),
g AS (SELECT avg(label) AS gm FROM t)
SELECT h.game_pk, h.inning_topbot, h.pitcher, coalesce(e.te, g.gm) AS pitcher_te, e.te IS NOT NULL AS seen
FROM halves h LEFT JOIN e ON e.pitcher = h.pitcher, g WHERE h.game_date >= DATE '2025-01-01'
"""

ENCODING_ROUNDTRIP_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
t AS (SELECT * FROM halves WHERE game_date < DATE '2025-01-01')
SELECT pitcher::VARCHAR AS pitcher_key, avg(label) AS pitcher_te, (SELECT avg(label) FROM t) AS global_mean
FROM t GROUP BY pitcher
"""

SEASON_STATS_JOIN_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE},
s AS (SELECT DISTINCT ON (idfg, season) * FROM pitcher_seasons)
SELECT h.game_pk, h.inning_topbot, h.pitcher, year(h.game_date)::INTEGER AS season,
  s.era AS era_season, s.whip AS whip_season, s.fip AS fip_season, s.k_9 AS k9_season, s.bb_9 AS bb9_season,
  s.xfip AS xfip_season, s.csw_pct AS csw_pct_season, s.xera AS xera_season
FROM halves h LEFT JOIN players pl ON pl.key_mlbam = h.pitcher
LEFT JOIN s ON s.idfg = pl.key_fangraphs AND s.season = year(h.game_date) - 1
"""

BALLPARK_FACTOR_JOIN_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT h.game_pk, h.inning_topbot, h.home_team, t.park_id, b.run_factor, b.hr_factor
FROM halves h LEFT JOIN teams t ON t.code = h.home_team LEFT JOIN ballparks b ON b.park_id = t.park_id
"""

PITCHER_ID_CROSSWALK_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT DISTINCT h.pitcher, pl.key_fangraphs AS idfg, pl.key_fangraphs IS NOT NULL AS matched
FROM halves h LEFT JOIN players pl ON pl.key_mlbam = h.pitcher
"""

PAIRED_GAME_ROWS_SQL = f"""
WITH {FIRST_INNING_HALVES_CTE}
SELECT t.game_pk, least(t.game_date, b.game_date) AS game_date, t.pitcher AS top_pitcher, b.pitcher AS bot_pitcher,
  t.runs_scored AS top_runs, b.runs_scored AS bot_runs, t.label AS top_label, b.label AS bot_label,
  greatest(t.label, b.label) AS label
FROM halves t JOIN halves b ON t.game_pk = b.game_pk AND t.inning_topbot = 'Top' AND b.inning_topbot = 'Bot'
"""

SEASON_TABLE_UNION_SQL = """
SELECT idfg, season, era, fip, xera, count(*) OVER (PARTITION BY idfg, season) > 1 AS dup FROM pitcher_seasons
"""
