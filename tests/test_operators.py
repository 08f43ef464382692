"""Operators on small hand-built rows, checked against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from inningcast.functions import dates
from inningcast.functions import events as ev
from inningcast.operators import pitches as op
from inningcast.operators import positions as pos
from inningcast.operators import windows as win

D0 = dt.date(2024, 1, 1)


def _series(spark, n_entities=3, n=40, seed=7):
    rnd = random.Random(seed)
    rows = []
    for e in range(n_entities):
        for i in range(n if e else 3):          # one short entity
            day = D0 + dt.timedelta(days=rnd.randrange(0, 120))
            rows.append((f"e{e}", day, e * 1000 + i, rnd.choice([None, 0, 1, 2, 3, 5])))
    return spark.createDataFrame(rows, "ent string, d date, k bigint, v int")


@pytest.mark.parametrize("bucket", [3, 4, 7, 65536])
def test_bounded_frame_matches_plain_window(spark, bucket):
    df = _series(spark)
    cols = {"m_prev": win.mean_of("v", -5, -1), "m_incl": win.mean_of("v", -2, 0),
            "s_prev": win.sum_of("v", -3, -1)}
    got = win.bounded_frame(df, ["ent"], ["d", "k"], win.month_chunk("d"), 5, cols, rows_per_bucket=bucket)
    w = Window.partitionBy("ent").orderBy("d", "k")
    want = df.select("*", F.avg(F.col("v").cast("double")).over(w.rowsBetween(-5, -1)).alias("m_prev"),
                     F.avg(F.col("v").cast("double")).over(w.rowsBetween(-2, 0)).alias("m_incl"),
                     F.sum("v").over(w.rowsBetween(-3, -1)).alias("s_prev"))
    key = ["ent", "k"]
    assert sorted(got.select(*key, *cols).collect()) == sorted(want.select(*key, *cols).collect())


def test_entity_boundary_never_mixes(spark):
    df = spark.createDataFrame([("a", D0, 1, 1), ("a", D0 + dt.timedelta(1), 2, 2),
                                ("a", D0 + dt.timedelta(2), 3, 3), ("b", D0, 4, 100),
                                ("b", D0 + dt.timedelta(1), 5, 200)], "ent string, d date, k bigint, v int")
    out = win.bounded_frame(df, ["ent"], ["d", "k"], win.month_chunk("d"), 3,
                            {"p": win.mean_of("v", -3, -1)}, rows_per_bucket=2)
    got = {r.k: r.p for r in out.collect()}
    assert got == {1: None, 2: 1.0, 3: 1.5, 4: None, 5: 100.0}


def test_ratio_of_sums_versus_mean_of_ratios(spark):
    df = spark.createDataFrame([("p", D0, 1, 1, 2), ("p", D0 + dt.timedelta(1), 2, 1, 8),
                                ("p", D0 + dt.timedelta(2), 3, 0, 0)], "ent string, d date, k bigint, a int, b int")
    df = df.withColumn("r", F.try_divide(F.col("a").cast("double"), F.col("b").cast("double")))
    out = win.bounded_frame(df, ["ent"], ["d", "k"], win.month_chunk("d"), 5,
                            {"sums": win.ratio_of_sums(["a"], "b", -5, -1), "means": win.mean_of("r", -5, -1)})
    last = out.filter("k = 3").first()
    assert last.sums == pytest.approx(0.2) and last.means == pytest.approx(0.3125)


@pytest.mark.parametrize("bucket", [2, 3, 65536])
def test_asof_last_matches_brute_force(spark, bucket):
    rnd = random.Random(3)
    right = [(t, D0 + dt.timedelta(days=rnd.randrange(0, 60)), i, float(i)) for i, t in
             enumerate(["x"] * 15 + ["y"] * 4)]
    left = [(t, D0 + dt.timedelta(days=rnd.randrange(0, 70)), 100 + i) for i, t in
            enumerate(["x"] * 10 + ["y"] * 3 + ["z"] * 2)]
    r = spark.createDataFrame(right, "team string, d date, g bigint, val double")
    l_ = spark.createDataFrame(left, "team string, day date, id bigint")
    out = win.asof_last(l_, r, ["team"], ["id"], "day", "d", ["g"], ["val", "g"], out="hit",
                        rows_per_bucket=bucket)
    got = {row.id: (row.hit.g if row.hit else None) for row in out.collect()}
    for team, day, i in left:
        cands = [(d, g) for t, d, g, _ in right if t == team and d < day]
        assert got[i] == (max(cands)[1] if cands else None)


def test_asof_history_days_one_and_three(spark):
    r = spark.createDataFrame([("t", D0, 1, 1.0), ("t", D0 + dt.timedelta(2), 2, 3.0)],
                              "team string, d date, g bigint, val double")
    l_ = spark.createDataFrame([("t", D0, 10), ("t", D0 + dt.timedelta(2), 11), ("t", D0 + dt.timedelta(3), 12)],
                               "team string, day date, id bigint")
    out = win.asof_last(l_, r, ["team"], ["id"], "day", "d", ["g"], ["val"], out="hit")
    got = {row.id: (row.hit.val if row.hit else None) for row in out.collect()}
    assert got == {10: None, 11: 1.0, 12: 3.0}


def test_global_positions_exact(spark):
    rows = [(D0 + dt.timedelta(days=i % 9), i) for i in range(50)]
    df = spark.createDataFrame(rows, "d date, k bigint").repartition(5)
    out = pos.global_positions(df, ["d", "k"], F.col("d"), start=0).collect()
    want = {k: p for p, (_, k) in enumerate(sorted(rows))}
    assert {r.k: r.position for r in out} == want


def test_month_chunks_edges(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), dt.date(2024, 3, 1))], "start date, end date")
    got = [(r.chunk_start, r.chunk_end) for r in dates.month_chunks(df).orderBy("chunk_start").collect()]
    assert got == [(dt.date(2024, 1, 15), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                   (dt.date(2024, 3, 1), dt.date(2024, 3, 1))]


PITCH_SCHEMA = ("pitch_seq bigint, game_pk bigint, inning_topbot string, game_date date, pitcher bigint, "
                "batter bigint, home_team string, away_team string, events string, runs int, "
                "post_bat_score int, inning int")


def _pitch(seq, game, half, events=None, runs=0, score=0, pitcher=9, batter=1, day=D0):
    return (seq, game, half, day, pitcher, batter, "H", "A", events, runs, score, 1)


def test_first_pitch_run_and_copies(spark):
    # Made-up pitches for the test: a home run on the first pitch, landed twice.
    rows = [_pitch(1, 1, "Top", "home_run", 1, 1), _pitch(1, 1, "Top", "home_run", 1, 1),
            _pitch(2, 1, "Top", None, 0, 1), _pitch(3, 1, "Top", "strikeout", 0, 1)]
    h = op.half_inning_lines(spark.createDataFrame(rows, PITCH_SCHEMA)).first()
    assert h.label == 1 and h.runs_scored == 1 and h.runs_1st == 0
    assert h.hits == 1 and h.strikeouts == 1 and h.plate_appearances == 2 and h.total_bases == 4
    assert h.team == "A" and h.opponent == "H"


def test_only_walks_gives_null_slg(spark):
    rows = [("t", D0, 1, 0, 2, 2, 0, 0, 0, 0)]
    lines = spark.createDataFrame(rows, "team string, game_date date, game_pk bigint, hits bigint, "
                                        "walks bigint, plate_appearances bigint, at_bats bigint, "
                                        "total_bases bigint, strikeouts bigint, runs_1st bigint")
    from inningcast.plans.form import team_rolling_form
    r = team_rolling_form(lines).first()
    assert r.slg is None and r.obp == 1.0


def test_event_flags_null_and_case(spark):
    df = spark.createDataFrame([(None,), ("Single",), ("hit_by_pitch",), ("triple",)], "events string")
    out = df.select(ev.is_hit().alias("h"), ev.is_walk().alias("w"), ev.total_bases().alias("tb"),
                    ev.is_plate_appearance().alias("pa")).collect()
    assert [tuple(r) for r in out] == [(0, 0, 0, 0), (0, 0, 0, 1), (0, 1, 0, 1), (1, 0, 3, 1)]


def test_align_adds_missing_features(spark):
    from inningcast.models import core
    df = spark.createDataFrame([(1.0,)], "a double")
    out = core.apply_fill(core.align(df, ["a", "b"]), {"a": 0.0, "b": 0.0})
    assert tuple(out.first()) == (1.0, 0.0)


def test_leading_half_and_null_top(spark):
    df = spark.createDataFrame([("Top 1st",), ("Bot",), ("middle",), (None,)], "t string")
    assert [r.h for r in df.select(ev.leading_half("t").alias("h")).collect()] == ["Top", "Bot", None, None]
    from inningcast.operators import audit
    wide = spark.createDataFrame([(None, 1, None), (None, None, 3)], "a int, b int, c int")
    assert [tuple(r)[:2] for r in audit.null_counts(wide, top=2).collect()] == [("a", 2), ("b", 1)]


def test_size_for_input_scales_partitions(spark, small_root):
    from inningcast import session
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = session.size_for_input(spark, small_root, bytes_per_partition=1024)
        assert int(got["spark.sql.shuffle.partitions"]) >= session.input_bytes(spark, small_root) // 1024
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_tasks_grow_with_the_pitches(spark, monkeypatch):
    once = spark.range(1000).select(F.col("id").alias("pitch_seq"), F.floor(F.col("id") / 10).alias("game_pk"))
    monkeypatch.setattr(op, "PITCHES_PER_TASK", 100)
    unique = op.unique_pitches(once.unionByName(once))
    assert unique.rdd.getNumPartitions() == 20
    assert unique.count() == 1000
