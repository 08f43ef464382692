"""The model jobs return what they promise; boosted fits are kept to a few rounds here."""

import pytest

from inningcast.models import core
from inningcast.plans import models, training
from inningcast.plans.lines import first_inning_halves


@pytest.fixture
def short_fits(monkeypatch):
    monkeypatch.setattr(core, "early_stopped_boosting", lambda earlier, later, step: (2, []))


def test_reloaded_model_scores_alike(spark, root, short_fits):
    rows = models.model_persistence_roundtrip(spark, root).collect()
    later = first_inning_halves(spark, root).filter("game_date >= '2025-01-01'").count()
    assert len(rows) == len({(r.game_pk, r.inning_topbot) for r in rows}) == later
    assert all(r.same and 0 <= r.p_before <= 1 for r in rows)


def test_importances_cover_all_features(spark, root, short_fits):
    rows = models.feature_importance(spark, root).collect()
    values = [r.importance for r in rows]
    assert {r.feature for r in rows} == set(training.FEATURES)
    assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1)


def test_early_stopping_scores_the_last_fifth(spark, root, short_fits):
    rows = models.boosted_early_stopping(spark, root).collect()
    n = first_inning_halves(spark, root).count()
    assert len(rows) == n - int(0.8 * n)
    assert {r.rounds for r in rows} == {2}
    assert all(r.predicted_class == int(r.p_run >= 0.5) for r in rows)


def test_full_inning_folds(spark, root, short_fits):
    rows = models.train_full_inning_model(spark, root).collect()
    assert {(r.model, r.fold) for r in rows} == {
        (m, f) for m in ("calibrated_logistic", "boosted_trees") for f in ("0", "1", "2", "3", "4", "mean")}
    sizes = [r.train_rows for r in rows if r.model == "boosted_trees" and r.fold != "mean"]
    assert len(rows) == 12 and len(set(sizes)) == 5
    assert all(0 <= r.accuracy <= 1 and r.log_loss > 0 for r in rows)
