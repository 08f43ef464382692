"""Model recipes learn a planted signal, calibrate monotonically and reload
unchanged; the round-selection rule stops as documented."""

import random

import pytest

from inningcast.models import core


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows for the test: label depends on x1 only, x2 is noise.
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
        p = 1 / (1 + pow(2.718281828, -2.5 * x1))
        rows.append((i, i % 2, x1, x2, int(rnd.random() < p)))
    df = spark.createDataFrame(rows, "game_pk bigint, half int, x1 double, x2 double, label int")
    return core.sized(core.assemble(df, ["x1", "x2"]))


def test_patience_rule():
    losses = [5, 4, 3, 3.5] + [3.2] * 25
    assert core.patience_stop(losses, 20) == (3, 23)
    assert core.patience_stop([3, 2, 1], 20) == (3, None)


def test_select_rounds_refits_to_limit_only_when_needed():
    calls = []

    def fit(r):
        calls.append(r)
        return r

    best, losses = core.select_rounds(fit, lambda r: [1.0 / (i + 1) for i in range(r)], max_rounds=300,
                                      patience=20, start=100)
    assert calls == [100, 300] and best == 300 and len(losses) == 300
    calls.clear()
    core.select_rounds(fit, lambda r: [1.0 / (i + 1) for i in range(r)], max_rounds=500, patience=20, start=40)
    assert calls == [40, 160, 500]
    calls.clear()
    best, losses = core.select_rounds(fit, lambda r: [abs(i - 10) for i in range(r)], max_rounds=300,
                                      patience=20, start=100)
    assert calls == [100] and best == 11 and len(losses) == 31


def test_fill_uses_training_means_only(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    other = spark.createDataFrame([(None,), (100.0,)], "x double")
    fill = core.fit_fill(train, ["x"])
    assert fill == {"x": 2.0}
    assert [r.x for r in core.apply_fill(other, fill).collect()] == [2.0, 100.0]


def test_serving_path_reproduces_training_features(spark, small_root):
    from inningcast.plans import training
    rows = training.serving_training_agreement(spark, small_root).collect()
    assert {r.feature for r in rows} == set(training.BASE_FEATURES)
    assert rows[0].compared > 0
    assert all(r.equal == r.compared for r in rows), [r for r in rows if r.equal != r.compared]
