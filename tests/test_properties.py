"""Properties of the feature jobs: no leakage from later games, and results
independent of row order and partitioning."""

import datetime as dt
import random

from pyspark.sql import functions as F

from inningcast.plans import form

D0 = dt.date(2024, 4, 1)
SCHEMA = ("team string, game_pk bigint, game_date date, runs_1st bigint, hits bigint, walks bigint, "
          "total_bases bigint, plate_appearances bigint, at_bats bigint, strikeouts bigint")


def _lines(seed=2, games=40):
    # Made-up club lines for the test.
    rnd = random.Random(seed)
    rows = []
    for g in range(games):
        team = rnd.choice(["AAA", "BBB", "CCC"])
        pa = rnd.randint(3, 8)
        rows.append((team, 1000 + g, D0 + dt.timedelta(days=g // 3), rnd.randint(0, 3), rnd.randint(0, 3),
                     rnd.randint(0, 2), rnd.randint(0, 6), pa, rnd.randint(0, pa), rnd.randint(0, 3)))
    return rows


def _by_key(df):
    return {(r.team, r.game_pk): tuple(r) for r in df.collect()}


def test_changing_a_game_never_changes_its_own_or_earlier_features(spark):
    rows = _lines()
    base = _by_key(form.team_lagged_offense(spark.createDataFrame(rows, SCHEMA)))
    pivot = rows[25]
    changed = [r if (r[2], r[1]) < (pivot[2], pivot[1]) or r[0] != pivot[0]
               else (r[0], r[1], r[2], 9, 9, 9, 9, 9, 9, 9) for r in rows]
    after = _by_key(form.team_lagged_offense(spark.createDataFrame(changed, SCHEMA)))
    for (team, game), value in base.items():
        if team == pivot[0] and (rows[game - 1000][2], game) <= (pivot[2], pivot[1]):
            assert after[(team, game)] == value


def test_partitioning_and_order_change_nothing(spark):
    rows = _lines(seed=4)
    a = _by_key(form.team_lagged_offense(spark.createDataFrame(rows, SCHEMA)))
    shuffled = rows[::-1]
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(7, F.col("game_pk"))
    b = _by_key(form.team_lagged_offense(df))
    assert a == b
