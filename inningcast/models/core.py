"""MLlib training recipes for the half-inning and full-inning classifiers.

* Fitted fills: feature means over training rows only, applied to any rows.
* Logistic regression: plain L2, or class-balanced (weights n / (2 n_class))
  and calibrated isotonically over three stratified folds.
* Boosted trees: depth 5, row and feature sampling 0.8, seed 42.  MLlib has no
  early stopping with patience, so rounds are chosen from the validation loss
  of each round (``evaluateEachIteration``), fitting a doubling number of
  rounds until the patience rule stops inside the fitted range.

Every fit runs on executors over a cached or stored table; only models,
fitted scalars and metric rows come back to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import positions as pos
from ..session import ensure_checkpoint_dir

SEED = 42
FEATURES_COL = "features"
MAX_ROUNDS = 500
PATIENCE = 20


FIT_PARTITIONS_CONF = "spark.inningcast.fitPartitions"
FIT_PARTITIONS = 8


def sized(df: DataFrame, keys: Sequence[str] = ("game_pk", "inning_topbot")) -> DataFrame:
    """Cached copy dealt over a fixed number of partitions by ``keys``, in their order
    (by all plain columns, where the rows have none of the keys).

    MLlib samples rows per partition, so fitted trees depend on how rows are dealt.
    The count is the setting ``spark.inningcast.fitPartitions`` (8 if unset), never a
    function of the rows: equal rows and settings give equal trees.  Set it to
    about the cluster's cores for large tables.
    """
    parts = int(df.sparkSession.conf.get(FIT_PARTITIONS_CONF, str(FIT_PARTITIONS)))
    keys = [k for k in keys if k in df.columns] or [c for c, kind in df.dtypes if kind != "vector"]
    return df.repartition(parts, *keys).sortWithinPartitions(*keys).cache()


# Fills and vectors ------------------------------------------------------------

def fit_fill(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Mean of each feature over the training rows (0.0 when all are null)."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"] if row[f"m{i}"] is not None else 0.0) for i, c in enumerate(columns)}


def apply_fill(df: DataFrame, fill: dict[str, float]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in fill.items()})


def align(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any model feature the rows lack as a null column, so that the
    fitted fill supplies it and the vector keeps the model's order."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("double") for c in missing}) if missing else df


def assemble(df: DataFrame, columns: Sequence[str], out: str = FEATURES_COL) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def p_positive(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def margin(col: str = "rawPrediction") -> F.Column:
    return vector_to_array(F.col(col))[1]


# Logistic regression ---------------------------------------------------------

def fit_logistic(train: DataFrame, n: int, standardization: bool = True,
                 weight_col: str | None = None, max_iter: int = 1000) -> LogisticRegressionModel:
    """L2 logistic regression with penalty 1/n (unit inverse strength)."""
    lr = LogisticRegression(featuresCol=FEATURES_COL, labelCol="label", maxIter=max_iter,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=standardization, tol=1e-6)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr.fit(train)


def balanced_weights(train: DataFrame) -> DataFrame:
    """Add weight n / (2 n_class); the two class counts come from one aggregate."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    k = max(len(counts), 1)
    w = F.lit(None).cast("double")
    for lab, c in counts.items():
        w = F.when(F.col("label") == lab, F.lit(n / (k * c))).otherwise(w)
    return train.withColumn("weight", w)


@dataclass
class CalibratedLogistic:
    """Three (logistic, isotonic) pairs; the score is their mean."""
    pairs: list[tuple[LogisticRegressionModel, IsotonicRegressionModel]] = field(default_factory=list)

    def score(self, df: DataFrame, out: str = "p") -> DataFrame:
        """``df`` with its score as ``out``, in one pass over the rows."""
        steps = range(len(self.pairs))
        for i, (lr, iso) in enumerate(self.pairs):
            df = (lr.transform(df).withColumn(f"_margin{i}", margin())
                  .drop("rawPrediction", "probability", "prediction"))
            df = iso.setFeaturesCol(f"_margin{i}").setPredictionCol(f"_p{i}").transform(df)
        mean = sum((F.col(f"_p{i}") for i in steps[1:]), F.col("_p0")) / F.lit(float(len(steps)))
        return df.withColumn(out, mean).drop(*[f"{c}{i}" for i in steps for c in ("_margin", "_p")])


def fit_calibrated_logistic(train: DataFrame, keys: Sequence[str], folds: int = 3,
                            seed: int = SEED) -> CalibratedLogistic:
    """Class-balanced logistic regression calibrated isotonically on the
    margin: each of three stratified folds calibrates the model fitted on the
    other two."""
    h = pos.hash_key(list(keys), seed)
    ranked = pos.global_positions(train.withColumn("_h", h), ["_h", *keys], pos.hash_bucket(F.col("_h")),
                                  group=["label"], pos_col="_rank", start=0)
    data = ranked.withColumn("_fold", (F.col("_rank") % folds).cast("int")).drop("_h", "_rank").cache()

    def fold(f: int):
        def fit():
            fit_rows = balanced_weights(data.filter(F.col("_fold") != f))
            lr = fit_logistic(fit_rows, fit_rows.count(), weight_col="weight")
            cal = lr.transform(data.filter(F.col("_fold") == f)).select(margin().alias("_margin"), "label")
            iso = IsotonicRegression(featuresCol="_margin", labelCol="label", isotonic=True).fit(cal)
            return lr, iso
        return fit

    return CalibratedLogistic(pairs=in_parallel([fold(f) for f in range(folds)]))


# Trees -------------------------------------------------------------------------

def fit_boosted(train: DataFrame, rounds: int, step: float, depth: int = 5,
                seed: int = SEED) -> GBTClassificationModel:
    """Boosted trees; a checkpoint folder lets MLlib cut the lineage of many rounds.

    Trees this shallow are walked faster than a table of each row's node is kept.
    """
    ensure_checkpoint_dir(train.sparkSession)
    return GBTClassifier(featuresCol=FEATURES_COL, labelCol="label", maxIter=rounds, stepSize=step,
                         maxDepth=depth, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                         seed=seed, lossType="logistic", cacheNodeIds=False, checkpointInterval=50).fit(train)


def validation_losses(model: GBTClassificationModel, valid: DataFrame) -> list[float]:
    """Mean log loss on ``valid`` after each round.  MLlib reports the
    logistic loss with labels in {-1, 1}, which is twice the log loss."""
    return [v / 2.0 for v in model.evaluateEachIteration(valid)]


def patience_stop(losses: Sequence[float], patience: int = PATIENCE) -> tuple[int, int | None]:
    """(best round, round at which patience ran out or None)."""
    best_i, best = 0, float("inf")
    for i, v in enumerate(losses):
        if v < best:
            best_i, best = i, v
        elif i - best_i >= patience:
            return best_i + 1, i + 1
    return best_i + 1, None


def select_rounds(fit: callable, losses_of: callable, max_rounds: int = MAX_ROUNDS,
                  patience: int = PATIENCE, start: int = 2 * PATIENCE) -> tuple[int, list[float]]:
    """Choose the round count by patience on validation losses.

    ``fit(r)`` returns models fitted with ``r`` rounds and ``losses_of`` their
    (averaged) per-round validation losses.  Fits grow four-fold from
    ``start`` rounds up to the limit until the patience rule stops inside the
    fitted range; the choice is the same as fitting the limit at once.
    """
    r = min(start, max_rounds)
    while True:
        losses = losses_of(fit(r))
        best, stop = patience_stop(losses, patience)
        if stop is not None or r >= max_rounds:
            end = stop if stop is not None else len(losses)
            return best, losses[:end]
        r = min(r * 4, max_rounds)


def concurrent_fits() -> int:
    """How many fits one pool may run at once: one per 2 GiB of driver heap
    (between 1 and 8).  Fitted models and task binaries live on the driver,
    and in local mode so do the executors, so a small driver runs fits one
    after another instead of running out of memory."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    text = spark.sparkContext.getConf().get("spark.driver.memory", "1g") if spark else "1g"
    units = {"k": 1 / (1024 * 1024), "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    text = text.strip().lower()
    gib = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / 2 ** 30
    return max(1, min(8, int(gib // 2)))


def in_parallel(tasks: list[callable], workers: int | None = None) -> list:
    """Run independent fits from driver threads so their Spark jobs share the
    cluster (as ``CrossValidator(parallelism=...)`` does); results keep order.
    Concurrency is bounded by :func:`concurrent_fits`."""
    from concurrent.futures import ThreadPoolExecutor
    limit = workers or min(max(len(tasks), 1), concurrent_fits())
    if limit == 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=limit) as pool:
        return list(pool.map(lambda t: t(), tasks))


def early_stopped_boosting(train: DataFrame, valid: DataFrame, step: float,
                           max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE) -> tuple[int, list[float]]:
    return select_rounds(lambda r: fit_boosted(train, r, step),
                         lambda m: validation_losses(m, valid), max_rounds, patience)


# Persistence -------------------------------------------------------------------

def save_model(spark: SparkSession, path: str, model, features: Sequence[str],
               fill: dict[str, float]) -> None:
    """Save an MLlib model with its feature names (in order) and fitted fill."""
    PipelineModel(stages=[model]).write().save(f"{path}/model")
    meta = json.dumps({"features": list(features), "fill": fill})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{path}/meta")


def load_model(spark: SparkSession, path: str):
    model = PipelineModel.load(f"{path}/model").stages[0]
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return model, meta["features"], meta["fill"]
