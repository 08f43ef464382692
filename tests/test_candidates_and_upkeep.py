"""Candidate features and the upkeep of stored form, against plain SQL and on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from inningcast import session
from inningcast.operators import resolve
from inningcast.plans import candidates, upkeep
from inningcast.sources import store
from inningcast.sources.tables import read_table


def test_refresh_leaves_other_pitchers_and_repeats_alike(spark, small_root):
    pitches = read_table(spark, small_root, "pitches")
    table = session.run_path(spark, "form_under_test")
    landed = F.col("loaded_at") >= F.lit(dt.datetime(2025, 8, 1))
    upkeep.build_form(spark, table, pitches.filter(~landed))
    before = {(r.game_pk, r.pitcher): r for r in upkeep.stored_form(spark, table).collect()}
    touched = {r[0] for r in pitches.filter(landed).select("pitcher").distinct().collect()}
    touched_buckets = {r.bucket for r in upkeep.stored_form(spark, table).collect() if r.pitcher in touched}
    upkeep.refresh_form(spark, table, pitches, landed)
    once = {(r.game_pk, r.pitcher): r for r in upkeep.stored_form(spark, table).collect()}
    assert all(once[k] == r for k, r in before.items() if k[1] not in touched) and len(once) > len(before)
    latest = store._committed_partition_versions(spark, table, "bucket")
    assert touched_buckets <= {int(b) for b, v in latest.items() if v == 2}
    upkeep.refresh_form(spark, table, pitches, landed)
    assert {(r.game_pk, r.pitcher): r for r in upkeep.stored_form(spark, table).collect()} == once
    whole = session.run_path(spark, "form_from_scratch")
    upkeep.build_form(spark, whole, pitches)
    assert {(r.game_pk, r.pitcher): r for r in upkeep.stored_form(spark, whole).collect()} == once


def test_lineup_form_ignores_the_day_itself(spark):
    """Made-up pitches: two games on one date, and a half with a single batter."""
    day = lambda d: dt.date(2025, 5, d)
    rows = [(d * 100, d, day(d), 3, "Top", 7, "single") for d in range(1, 8)]
    rows += [(1000, 10, day(9), 1, "Top", 7, "strikeout"), (2000, 20, day(9), 1, "Top", 7, "home_run"), (2001, 20, day(9), 1, "Bot", 8, None)]
    frame = spark.createDataFrame(rows + rows[:2], "pitch_seq long, game_pk long, game_date date, inning int, inning_topbot string, "
                                                   "batter long, events string")
    got = {(r.game_pk, r.inning_topbot): tuple(r)[2:] for r in candidates.lineup_form(frame).collect()}
    assert got == {(10, "Top"): (1.0, 1.0, 0.0, 5), (20, "Top"): (1.0, 1.0, 0.0, 5), (20, "Bot"): (None, None, None, 0)}


def test_weather_known_before_the_first_pitch(spark):
    """Made-up answers: one after the start, a tie, a null entry, a missing hour and a cut-off body."""
    at = lambda h, m=0: dt.datetime(2025, 9, 29, h, m)
    body = lambda value, hour=19: ('{"hourly": {"time": ["2025-09-29T18:00", "2025-09-29T%02d:00"], "temperature_2m": [1.0, %s]}}'
                                   % (hour, value))
    answers = [(1, at(10), body(10), 0, 1), (1, at(12), body(12), 0, 9), (1, at(12), body(13), 1, 2), (1, at(19, 10), body(99), 1, 3),
               (2, at(10), body(10), 1, 4), (2, at(11), body("null"), 1, 5), (3, at(9), body(5, 20), 1, 6),
               (4, at(9), body(5), 1, 7), (4, at(10), body(5)[:-9], 1, 8)]
    answers = spark.createDataFrame([(p, dt.date(2025, 9, 29), *x) for p, *x in answers],
                                    "park_id int, request_date date, fetched_at timestamp_ntz, body string, rank int, id long")
    games = spark.createDataFrame([(p, p, at(19, 10)) for p in (1, 2, 3, 4, 5)], "game_id long, park_id int, game_datetime timestamp_ntz")
    got = {r.game_id: r.temperature for r in candidates.game_weather(games, answers).collect()}
    assert got == {1: 13.0, 2: None, 3: None, 4: None, 5: None}


def test_club_names_with_slips(spark):
    """Made-up aliases and names."""
    aliases = spark.createDataFrame([("North  Foxes", "NFX"), ("foxes", "NFX"), ("Boxes", "BOX"), ("Owls", "OWL")], "alias string, code string")
    names = spark.createDataFrame([(n,) for n in (" north foxes", "Nrth Foxe", "foxes", "goxes", "Olws", "owl", "Hawks", " ", None)], "name string")
    got = {r.name: tuple(r.club) for r in names.select("name", resolve.closest_club("name", aliases).alias("club")).collect()}
    assert got == {" north foxes": ("NFX", "exact"), "Nrth Foxe": ("NFX", "close"), "foxes": ("NFX", "exact"), "goxes": (None, "ambiguous"),
                   "Olws": (None, "unknown"), "owl": ("OWL", "close"), "Hawks": (None, "unknown"), " ": (None, "blank"), None: (None, "blank")}
