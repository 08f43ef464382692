"""Model jobs: baselines, holdout fits, time-ordered validation, round
selection, importances and persistence.

Training rows are materialised once per job in the shared store (short
lineage for the many fits that read them).  Within every split the pitcher
target encoding and the feature fill are fitted on the training side only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import decisions as dec
from ..models import core, forest
from ..operators import metrics as met
from ..operators import windows as win
from ..sources import store
from . import prepare
from .form import team_frame
from .lines import first_inning_halves
from .training import BASE_FEATURES, stored_training_rows

HALF_KEYS = ["game_pk", "inning_topbot"]


def data_tag(root: str, cutoff: dt.date | None = None) -> str:
    """Names saved models after the data they were fitted on."""
    import hashlib
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return tag + (f"-before-{cutoff.isoformat()}" if cutoff else "")
METRIC_FIELDS = ["accuracy", "precision", "recall", "f1", "auc", "log_loss"]
CUTOFF = prepare.TRAIN_CUTOFF
COMPARED_ROUNDS = 300


# Shared preparation ------------------------------------------------------------

def encode_and_fill(train: DataFrame, others: Sequence[DataFrame],
                    features: Sequence[str] = BASE_FEATURES, encode: bool = True):
    """Fit the encoding and the mean fill on ``train``; apply to it and to
    ``others``.  Returns (train, others, feature names, fill, encoding, mean)."""
    feats = list(features)
    enc, gm = None, None
    if encode:
        enc = prepare.fit_target_encoding(train).cache()
        gm = prepare.global_mean_of(enc)
        train = prepare.apply_encoding(train, enc, gm).drop("seen")
        others = [prepare.apply_encoding(o, enc, gm).drop("seen") for o in others]
        feats = feats + ["pitcher_te"]
    fill = core.fit_fill(train, feats)
    train = core.sized(core.assemble(core.apply_fill(train, fill), feats))
    others = [core.sized(core.assemble(core.apply_fill(o, fill), feats)) for o in others]
    return train, others, feats, fill, enc, gm


def time_positions(rows: DataFrame, start: int = 0) -> DataFrame:
    """0-based time position of each half (date, game, half)."""
    return prepare.ordered_positions(rows, start=start).withColumnRenamed("position", "_pos")


def tail_split(df: DataFrame, pos_col: str, n: int, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(the first ``floor(share * n)`` rows, the rest) by a 0-based time position."""
    cut = int(share * n)
    return df.filter(F.col(pos_col) < cut), df.filter(F.col(pos_col) >= cut)


def scored(model, df: DataFrame, keys: Sequence[str], out: str = "p_run") -> DataFrame:
    return model.transform(df).select(*keys, "label", core.p_positive().alias(out))


def with_class(df: DataFrame, p: str = "p_run") -> DataFrame:
    return df.withColumn("predicted_class", dec.predicted_class(p))


# Baselines -----------------------------------------------------------------------

def baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Naive forecast: the batting club's mean label over its previous ten
    first-inning halves; halves with no earlier half are left out."""
    h = first_inning_halves(spark, root).select("game_pk", "inning_topbot", "team", "game_date", "label")
    s = team_frame(session.materialise(h, "labels"), {"p": win.mean_of("label", -10, -1)}, 10)
    return session.materialise(s.filter(F.col("p").isNotNull()), "baseline_scores")


def baseline_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1, AUC and log loss of the naive forecast."""
    return met.classification_metrics(baseline_scores(spark, root), "label", "p")


def baseline_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the naive forecast, one point per distinct score."""
    return met.roc_curve(baseline_scores(spark, root), "label", "p")


# Holdout fits --------------------------------------------------------------------

def stratified_parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    r = prepare.stratified_roles(rows, "label", HALF_KEYS).cache()
    return r.filter(F.col("split") == "train").drop("split"), r.filter(F.col("split") == "test").drop("split")


def cutoff_parts(rows: DataFrame, cutoff: dt.date = CUTOFF) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("game_date") < F.lit(cutoff)), rows.filter(F.col("game_date") >= F.lit(cutoff))


def standardised(train: DataFrame, test: DataFrame, feats: Sequence[str]):
    """Standardise with the training mean and population deviation."""
    params = prepare.fit_scaler(train, list(feats))
    zcols = [f + "_z" for f in feats]
    tr = core.assemble(prepare.apply_scaler(train, params).drop(core.FEATURES_COL), zcols)
    te = core.assemble(prepare.apply_scaler(test, params).drop(core.FEATURES_COL), zcols)
    return tr, te


def logistic_baseline_model(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression on standardised features, scored on a
    stratified holdout; predictions are written as CSV with a header."""
    train, test = stratified_parts(stored_training_rows(spark, root))
    tr, (te,), feats, _, _, _ = encode_and_fill(train, [test])
    tr, te = standardised(tr, te, feats)
    tr = tr.cache()
    lr = core.fit_logistic(tr, tr.count(), standardization=False)
    out = with_class(scored(lr, te, HALF_KEYS, "predicted_proba"), "predicted_proba")
    out = out.select(*HALF_KEYS, F.col("label").alias("actual"), "predicted_proba", "predicted_class")
    path = session.run_path(spark, "logistic_holdout_predictions")
    out.select("actual", "predicted_proba", "predicted_class").write.option("header", True).csv(path)
    return out


def compare_on_holdout(spark: SparkSession, train: DataFrame, test: DataFrame, feats: Sequence[str],
                       keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Logistic regression, random forest and boosted trees on one holdout: metrics per
    model, with the AUC winner (first listed on a tie) marked best, and the winner's
    holdout scores.  These and the winner's feature importances are also written."""
    ztr, zte = standardised(train, test, feats)
    n = train.count()
    lr, boosted = core.in_parallel([
        lambda: core.fit_logistic(ztr.cache(), n, standardization=False),
        lambda: core.fit_boosted(train, COMPARED_ROUNDS, 0.05)])
    trees = forest.score_holdout(train, test, keys)
    fits = [("logistic_regression", lr, scored(lr, zte, keys)), ("random_forest", trees, trees.scores),
            ("boosted_trees", boosted, scored(boosted, test, keys))]
    rows, preds = [], {}
    for name, model, s in fits:
        s = s.cache()
        preds[name] = (s, model)
        m = met.classification_metrics(s, "label", "p_run").first()
        rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"]))
    best = max(rows, key=lambda r: r[5] if r[5] is not None else float("-inf"))[0]
    s, model = preds[best]
    base = session.run_path(spark, "compare_classifiers")
    (with_class(s).select(F.col("label").alias("actual"), F.col("p_run").alias("predicted_proba"),
                          "predicted_class").write.option("header", True).csv(f"{base}/holdout_predictions"))
    importance_frame(spark, model, feats).write.parquet(f"{base}/winner_importances")
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "model string, accuracy double, precision double, recall double, f1 double, auc double, best boolean"), s


def compare_on_halves(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    train, test = stratified_parts(stored_training_rows(spark, root))
    tr, (te,), feats, _, _, _ = encode_and_fill(train, [test])
    return compare_on_holdout(spark, tr, te, feats, HALF_KEYS)


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression, random forest and boosted trees on one stratified holdout of halves."""
    return compare_on_halves(spark, root)[0]


def winning_model_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the classifier that wins the comparison, one point per distinct holdout score."""
    compared, scores = compare_on_halves(spark, root)
    best = compared.filter("best").first()
    return met.roc_curve(scores, "label", "p_run").select(
        F.lit(best["model"]).alias("model"), F.lit(best["auc"]).cast("double").alias("auc"), "threshold", "fpr", "tpr")


def importance_frame(spark: SparkSession, model, feats: Sequence[str]) -> DataFrame:
    """Feature importances (trees) or normalised absolute coefficients (logistic)."""
    if hasattr(model, "featureImportances"):
        vals = model.featureImportances.toArray().tolist()
    else:
        coef = [abs(c) for c in model.coefficients.toArray().tolist()]
        total = sum(coef) or 1.0
        vals = [c / total for c in coef]
    return spark.createDataFrame(list(zip(feats, [float(v) for v in vals])), "feature string, importance double")


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """200-tree random forest fitted before the cutoff, scored after it."""
    train, test = cutoff_parts(stored_training_rows(spark, root))
    tr, (te,), _, _, _, _ = encode_and_fill(train, [test])
    return with_class(forest.score_holdout(tr, te, HALF_KEYS).scores).select(*HALF_KEYS, "label", "p_run", "predicted_class")


def calibrated_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced logistic regression calibrated isotonically over three
    stratified folds, fitted before the cutoff and scored after it."""
    train, test = cutoff_parts(stored_training_rows(spark, root))
    tr, (te,), _, _, _, _ = encode_and_fill(train, [test])
    model = core.fit_calibrated_logistic(tr, HALF_KEYS)
    out = model.score(te.select(*HALF_KEYS, "label", core.FEATURES_COL), "p_run")
    return with_class(out).select(*HALF_KEYS, "label", "p_run", "predicted_class")


def boosted_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees at rate 0.03, up to 500 rounds, stopped after 20 rounds
    without gain on the last 20% (in time) of the training rows; test rows
    (the last 20% of all halves) never steer the fit."""
    rows = time_positions(stored_training_rows(spark, root)).cache()
    n = rows.count()
    train, test = tail_split(rows, "_pos", n)
    rounds = rounds_from_tail(train, train.count(), half_fold_prep, step=0.03)
    tr, (te,), *_ = encode_and_fill(train, [test])
    model = core.fit_boosted(tr.cache(), rounds, 0.03)
    return (with_class(scored(model, te, HALF_KEYS)).withColumn("rounds", F.lit(rounds))
            .select(*HALF_KEYS, "label", "p_run", "predicted_class", "rounds"))


# Time-ordered validation ------------------------------------------------------

def expanding_splits(rows: DataFrame, n: int, k: int = 5, pos_col: str = "_pos"):
    for i, (lo, hi) in enumerate(prepare.fold_bounds(n, k)):
        yield i, rows.filter(F.col(pos_col) < lo), rows.filter((F.col(pos_col) >= lo) & (F.col(pos_col) < hi))


def boosting_round_selection(spark: SparkSession, root: str) -> DataFrame:
    """Round count chosen by five expanding time folds (mean validation log
    loss per round, patience 20), then the final model refitted on all rows
    with that count and saved."""
    rows = time_positions(stored_training_rows(spark, root)).cache()
    n = rows.count()
    def prep(tr, te):
        return lambda: tuple(encode_and_fill(tr, [te])[:2])

    folds = [(f_tr, f_te) for f_tr, (f_te,) in
             core.in_parallel([prep(tr, te) for _, tr, te in expanding_splits(rows, n)])]

    def fit(r):
        return core.in_parallel([lambda tr=tr: core.fit_boosted(tr, r, 0.05) for tr, _ in folds])

    def losses_of(models):
        curves = [core.validation_losses(m, te) for m, (_, te) in zip(models, folds)]
        return [sum(c[i] for c in curves) / len(curves) for i in range(len(curves[0]))]

    best, losses = core.select_rounds(fit, losses_of)
    all_rows, _, feats, fill, enc, gm = encode_and_fill(rows, [])
    final = core.fit_boosted(all_rows, best, 0.05)
    save_half_model(spark, "half_inning_rounds", final, feats, fill, enc, gm)
    return spark.createDataFrame([(i + 1, float(v), i + 1 == best) for i, v in enumerate(losses)],
                                 "round int, mean_log_loss double, chosen boolean")


def fold_metrics(name: str, fold: str, n_train: int, n_test: int, s: DataFrame) -> tuple:
    m = met.classification_metrics(s, "label", "p_run").first()
    return (name, fold, n_train, n_test, *[m[f] for f in METRIC_FIELDS])


def rounds_from_tail(rows: DataFrame, n: int, prep, pos_col: str = "_pos", step: float = 0.05) -> int:
    """Boosting rounds chosen on the last 20% (in time) of ``rows``.

    ``prep(earlier, later)`` fits the encoding and fill on the earlier rows
    only, so the labels that judge a round are in none of its features.
    """
    earlier, later = prep(*tail_split(rows, pos_col, n))
    rounds, _ = core.early_stopped_boosting(earlier, later, step)
    earlier.unpersist()
    later.unpersist()
    return rounds


def validate(rows: DataFrame, keys: Sequence[str], prep, k: int = 5, pos_col: str = "_pos") -> list[tuple]:
    """Calibrated logistic and boosted models on each expanding fold, folds
    fitted concurrently; ``prep(train, test)`` fits the encoding and fill
    inside the fold.  Adds the unweighted mean over folds per model."""
    n = rows.count()

    def run_fold(i, tr, te):
        def task():
            f_tr, f_te = prep(tr, te)
            n_tr, n_te = f_tr.count(), f_te.count()
            cal = core.fit_calibrated_logistic(f_tr, keys)
            s = cal.score(f_te.select(*keys, "label", core.FEATURES_COL), "p_run")
            a = fold_metrics("calibrated_logistic", str(i), n_tr, n_te, s)
            model = core.fit_boosted(f_tr, rounds_from_tail(tr, n_tr, prep, pos_col), 0.05)
            b = fold_metrics("boosted_trees", str(i), n_tr, n_te, scored(model, f_te, keys))
            f_tr.unpersist()
            f_te.unpersist()
            return [a, b]
        return task

    out = [r for pair in core.in_parallel([run_fold(i, tr, te) for i, tr, te in
                                           expanding_splits(rows, n, k, pos_col)]) for r in pair]
    return with_means(out)


def with_means(out: list[tuple]) -> list[tuple]:
    for name in ("calibrated_logistic", "boosted_trees"):
        mine = [r for r in out if r[0] == name]
        means = [None if any(r[4 + j] is None for r in mine) else sum(r[4 + j] for r in mine) / len(mine)
                 for j in range(len(METRIC_FIELDS))]
        out.append((name, "mean", sum(r[2] for r in mine) // max(len(mine), 1),
                    sum(r[3] for r in mine) // max(len(mine), 1), *means))
    return out


VALIDATION_SCHEMA = ("model string, fold string, train_rows bigint, test_rows bigint, accuracy double, "
                     "precision double, recall double, f1 double, auc double, log_loss double")


def half_fold_prep(tr: DataFrame, te: DataFrame):
    f_tr, (f_te,), *_ = encode_and_fill(tr, [te])
    return f_tr, f_te


def train_half_inning_model(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding time folds for the calibrated logistic and boosted
    half-inning models, then the final boosted model and the encoding fitted
    on all rows and saved."""
    rows = time_positions(stored_training_rows(spark, root)).cache()
    result = validate(rows, HALF_KEYS, half_fold_prep)
    fit_and_save_half_model(spark, rows, f"half_inning-{data_tag(root)}")
    return spark.createDataFrame(result, VALIDATION_SCHEMA)


def fit_and_save_half_model(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Final boosted half model on ``rows`` (0-based ``_pos`` time positions):
    rounds chosen on the last 20% of rows, refitted on all, saved with its
    feature names, fill and encoding."""
    rounds = rounds_from_tail(rows, rows.count(), half_fold_prep)
    all_rows, _, feats, fill, enc, gm = encode_and_fill(rows, [])
    model = core.fit_boosted(all_rows, rounds, 0.05)
    return save_half_model(spark, name, model, feats, fill, enc, gm)


def save_half_model(spark: SparkSession, name: str, model, feats, fill, enc, gm) -> str:
    path = store.next_version_path(spark, session.table_path(spark, "models", name))
    prepare.encoding_rows(enc, gm).write.parquet(f"{path}/encoding")
    core.save_model(spark, path, model, feats, fill)
    return path


def load_half_model(spark: SparkSession, name: str):
    """(model, feature names, fill, encoding, global mean) of the newest saved version."""
    path = store.latest_marked(spark, session.table_path(spark, "models", name), "meta/_SUCCESS")
    if path is None:
        return None
    model, feats, fill = core.load_model(spark, path)
    rows = spark.read.parquet(f"{path}/encoding")
    first = rows.select("global_mean").first()
    enc = rows.select(F.col("pitcher_key").cast("bigint").alias("pitcher"), "pitcher_te")
    return model, feats, fill, enc, (first[0] if first else None)


# Paired (whole first inning) rows -----------------------------------------------

def paired_rows(halves: DataFrame, feats: Sequence[str]) -> DataFrame:
    keep = ("_gpos",) if "_gpos" in halves.columns else ()
    p = prepare.pair_halves(halves, list(feats) + ["label"], keep)
    return p.drop("top_label", "bot_label")


def paired_features(feats: Sequence[str]) -> list[str]:
    return [f"top_{f}" for f in feats] + [f"bot_{f}" for f in feats]


def full_fold_prep(tr_halves: DataFrame, te_halves: DataFrame):
    """Encoding fitted on the training games' halves, then halves paired and
    the fill fitted on paired training rows."""
    enc = prepare.fit_target_encoding(tr_halves).cache()
    gm = prepare.global_mean_of(enc)
    feats = BASE_FEATURES + ["pitcher_te"]
    tr = paired_rows(prepare.apply_encoding(tr_halves, enc, gm), feats)
    te = paired_rows(prepare.apply_encoding(te_halves, enc, gm), feats)
    pf = paired_features(feats)
    fill = core.fit_fill(tr, pf)
    return (core.sized(core.assemble(core.apply_fill(tr, fill), pf)),
            core.sized(core.assemble(core.apply_fill(te, fill), pf)))


def game_positions(rows: DataFrame) -> DataFrame:
    """0-based time position of each game (date, game id) on its halves."""
    from ..operators import positions as pos
    games = rows.select("game_pk", "game_date").groupBy("game_pk").agg(F.min("game_date").alias("game_date"))
    gp = pos.global_positions(games, ["game_date", "game_pk"], F.col("game_date"), pos_col="_gpos", start=0)
    return rows.join(gp.select("game_pk", "_gpos"), "game_pk")


def train_full_inning_model(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding time folds over games with both halves (features of
    each half prefixed top_ and bot_; label 1 if either half scored), then
    the final boosted model fitted on all games and saved."""
    halves = stored_training_rows(spark, root)
    both = prepare.pair_halves(halves.select("game_pk", "inning_topbot", "game_date", "label"), ["label"])
    halves = halves.join(both.select("game_pk"), "game_pk", "left_semi")
    rows = game_positions(halves).cache()
    n_games = rows.select("game_pk").distinct().count()

    def run_fold(i, lo, hi):
        def task():
            tr = rows.filter(F.col("_gpos") < lo)
            te = rows.filter((F.col("_gpos") >= lo) & (F.col("_gpos") < hi))
            f_tr, f_te = full_fold_prep(tr, te)
            n_tr, n_te = f_tr.count(), f_te.count()
            cal = core.fit_calibrated_logistic(f_tr, ["game_pk"])
            s = cal.score(f_te.select("game_pk", "label", core.FEATURES_COL), "p_run")
            a = fold_metrics("calibrated_logistic", str(i), n_tr, n_te, s)
            model = core.fit_boosted(f_tr, rounds_from_tail(tr, n_tr, full_fold_prep, "_gpos"), 0.05)
            return [a, fold_metrics("boosted_trees", str(i), n_tr, n_te, scored(model, f_te, ["game_pk"]))]
        return task

    out = [r for pair in core.in_parallel([run_fold(i, lo, hi) for i, (lo, hi) in
                                           enumerate(prepare.fold_bounds(n_games))]) for r in pair]
    fit_and_save_full_model(spark, rows, f"full_inning-{data_tag(root)}")
    return spark.createDataFrame(with_means(out), VALIDATION_SCHEMA)


def fit_and_save_full_model(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Final boosted full-inning model on halves with ``_gpos`` game positions."""
    n_games = rows.select("game_pk").distinct().count()
    enc = prepare.fit_target_encoding(rows).cache()
    gm = prepare.global_mean_of(enc)
    feats = BASE_FEATURES + ["pitcher_te"]
    tr = paired_rows(prepare.apply_encoding(rows, enc, gm), feats)
    pf = paired_features(feats)
    fill = core.fit_fill(tr, pf)
    tr = core.sized(core.assemble(core.apply_fill(tr, fill), pf))
    model = core.fit_boosted(tr, rounds_from_tail(rows, n_games, full_fold_prep, "_gpos"), 0.05)
    return save_half_model(spark, name, model, pf, fill, enc, gm)


# Importance and persistence -------------------------------------------------------

def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importances of the boosted half-inning model fitted on all training
    rows (rounds chosen on the last 20% in time), largest first."""
    rows = time_positions(stored_training_rows(spark, root)).cache()
    rounds = rounds_from_tail(rows, rows.count(), half_fold_prep)
    all_rows, _, feats, *_ = encode_and_fill(rows, [])
    model = core.fit_boosted(all_rows, rounds, 0.05)
    return importance_frame(spark, model, feats).orderBy(F.desc("importance"), "feature")


def model_persistence_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit before the cutoff, score later halves, save the model with its
    feature names, fill and encoding, reload and score again."""
    rows = time_positions(stored_training_rows(spark, root)).cache()
    train, test = cutoff_parts(rows)
    rounds = rounds_from_tail(train, train.count(), half_fold_prep)
    tr, (te,), feats, fill, enc, gm = encode_and_fill(train, [test])
    model = core.fit_boosted(tr, rounds, 0.05)
    before = scored(model, te, HALF_KEYS, "p_before")
    path = save_half_model(spark, "persistence_check", model, feats, fill, enc, gm)
    loaded, l_feats, l_fill, l_enc, l_gm = load_half_model_at(spark, path)
    if l_feats != feats:
        raise AssertionError("reloaded feature names differ from the saved ones")
    raw_test = prepare.apply_encoding(test, l_enc, l_gm).drop("seen")
    after = scored(loaded, core.assemble(core.apply_fill(raw_test, l_fill), l_feats), HALF_KEYS, "p_after")
    return (before.join(after.drop("label"), HALF_KEYS)
            .select(*HALF_KEYS, "p_before", "p_after", (F.col("p_before") == F.col("p_after")).alias("same")))


def load_half_model_at(spark: SparkSession, path: str):
    model, feats, fill = core.load_model(spark, path)
    rows = spark.read.parquet(f"{path}/encoding")
    first = rows.select("global_mean").first()
    enc = rows.select(F.col("pitcher_key").cast("bigint").alias("pitcher"), "pitcher_te")
    return model, feats, fill, enc, (first[0] if first else None)
