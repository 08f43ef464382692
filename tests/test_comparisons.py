"""Comparisons of models, features and forecasts; boosted fits are kept to a few rounds here."""

import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from inningcast.models import core
from inningcast.plans import models
from inningcast.sources import store
from inningcast.sources.tables import read_table


@pytest.fixture
def short_fits(monkeypatch):
    monkeypatch.setattr(core, "early_stopped_boosting", lambda earlier, later, step: (3, []))
    monkeypatch.setattr(models, "COMPARED_ROUNDS", 5)


def test_trees_do_not_depend_on_how_rows_arrive(spark):
    """Made-up rows, dealt over one and over nine partitions before the fit."""
    rng = random.Random(2)
    rows = [(i, "Top", float(i % 7), rng.random(), int(rng.random() < 0.2 + 0.1 * (i % 7))) for i in range(600)]
    frame = spark.createDataFrame(rows, "game_pk long, inning_topbot string, a double, b double, label int")
    trees = [core.fit_boosted(core.sized(core.assemble(frame.repartition(n), ["a", "b"])), 3, 0.1).toDebugString.split("\n", 1)[1]
             for n in (1, 9)]
    assert trees[0] == trees[1]


@pytest.fixture(scope="module")
def altered_root(spark, root, tmp_path_factory):
    """The tables with made-up results: every pitch of the season's last game brings a run."""
    folder = str(tmp_path_factory.mktemp("altered"))
    for name in os.listdir(root):
        if name.endswith(".parquet") and name != "pitches.parquet":
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    pitches = read_table(spark, root, "pitches")
    last = pitches.agg(F.max_by("game_pk", F.struct("game_date", "game_pk"))).first()[0]
    pitches.withColumn("runs", F.when(F.col("game_pk") == last, 1).otherwise(F.col("runs"))).write.parquet(f"{folder}/pitches.parquet")
    return folder


def test_winner_and_its_curve(spark, root, short_fits):
    rows = models.winning_model_roc_curve(spark, root).collect()
    points = sorted((r.fpr, r.tpr) for r in rows)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert points[0] == (0, 0) and points[-1] == (1, 1) and area == pytest.approx(rows[0].auc)
    assert len({r.threshold for r in rows}) == len(rows) and len({(r.model, r.auc) for r in rows}) == 1
