"""Pitch-level building blocks: deduplication and per-game lines.

The feed lands some pitches twice as identical copies, so every statistic is
taken over one row per ``pitch_seq``.  Deduplication is clustered on the keys
of the aggregation that follows (for example ``game_pk``): the pitch table is
shuffled once, and the dedup and the aggregation then share that partitioning
instead of shuffling twice.  Groups are games or (batter, day), which are
small, so no single key can dominate a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import events as ev


#: Pitches that one task takes at most, on average; it holds them in memory once or twice.
PITCHES_PER_TASK = 500_000


def unique_pitches(pitches: DataFrame, cluster: Sequence[str] = ("game_pk",)) -> DataFrame:
    """One row per pitch_seq, hash-partitioned by ``cluster``.

    Rows that share a ``pitch_seq`` are identical copies, so a ``distinct``
    over the projected columns keeps one of each; it is a hash aggregate
    over the columns, and it runs after a shuffle on the cluster keys, which
    the aggregation that follows reuses instead of shuffling again.

    The number of tasks grows with the pitches, which are counted first (for a
    whole table from file footers), so a task's memory doesn't grow with them.
    """
    tasks = max(pitches.sparkSession.sparkContext.defaultParallelism, -(-pitches.count() // PITCHES_PER_TASK))
    return pitches.repartition(tasks, *cluster).distinct()


def first_inning(pitches: DataFrame) -> DataFrame:
    return pitches.filter(F.col("inning") == 1)


def score_change(col: str = "post_bat_score") -> Column:
    """Max minus min of the score over a group, 0 when all null.

    A run scored on the group's first pitch is not counted; labels therefore
    use summed ``runs`` instead.
    """
    return F.coalesce(F.max(col) - F.min(col), F.lit(0)).cast("bigint")


def _count_sums(prefix: str = "") -> list[Column]:
    return [F.sum(expr).cast("bigint").alias(prefix + name)
            for name, expr in ev.line_counts("events").items()]


def pitcher_game_lines(pitches: DataFrame) -> DataFrame:
    """Whole-game pitching line per (game_pk, pitcher) over all innings."""
    p = unique_pitches(pitches.select("pitch_seq", "game_pk", "pitcher", "game_date",
                                      "events", "batter", "post_bat_score"))
    return p.groupBy("game_pk", "pitcher").agg(
        F.min("game_date").alias("game_date_start"),
        F.sum(ev.is_hit()).cast("bigint").alias("hits_allowed"),
        F.sum(ev.is_walk()).cast("bigint").alias("walks"),
        F.sum(ev.is_strikeout()).cast("bigint").alias("strikeouts"),
        F.countDistinct("batter").cast("bigint").alias("batters_faced"),
        score_change().alias("runs_allowed"),
    )


def batter_daily_lines(pitches: DataFrame) -> DataFrame:
    """Batting line per (batter, game_date); two games on one day merge."""
    p = unique_pitches(pitches.select("pitch_seq", "batter", "game_date", "events"),
                       cluster=("batter", "game_date"))
    return p.groupBy("batter", "game_date").agg(*_count_sums())


def half_inning_lines(pitches: DataFrame) -> DataFrame:
    """One row per (game_pk, inning_topbot) of first-inning pitches.

    The half's context (date, clubs, starting pitcher) comes from its first
    pitch, the smallest ``pitch_seq``.  Carries summed runs, the score-change
    runs, the batting counts and distinct batters.
    """
    p = unique_pitches(first_inning(pitches).select(
        "pitch_seq", "game_pk", "inning_topbot", "game_date", "pitcher", "batter",
        "home_team", "away_team", "events", "runs", "post_bat_score"))
    first = F.min_by(F.struct("game_date", "pitcher", "home_team", "away_team"), "pitch_seq")
    agg = p.groupBy("game_pk", "inning_topbot").agg(
        first.alias("_first"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs_scored"),
        score_change().alias("runs_1st"),
        *_count_sums(),
        F.countDistinct("batter").cast("bigint").alias("batters"),
    )
    return (agg.select(
        "game_pk", "inning_topbot",
        F.col("_first.game_date").alias("game_date"),
        F.col("_first.pitcher").alias("pitcher"),
        F.col("_first.home_team").alias("home_team"),
        F.col("_first.away_team").alias("away_team"),
        *[c for c in agg.columns if c not in ("game_pk", "inning_topbot", "_first")])
        .withColumn("team", ev.batting_team())
        .withColumn("opponent", ev.fielding_team())
        .withColumn("label", (F.col("runs_scored") > 0).cast("int")))


def half_labels(halves: DataFrame) -> DataFrame:
    return halves.select(
        "game_pk", "inning_topbot",
        ev.half_inning_name().alias("half_inning"),
        "game_date", "team", "runs_scored", "label")


def half_context(halves: DataFrame) -> DataFrame:
    return halves.select(
        "game_pk", "inning_topbot", "game_date",
        ev.season_of().alias("season"), "pitcher", "team", "opponent",
        ev.is_home_batting().alias("is_home_team"))


def team_first_inning_lines(halves: DataFrame) -> DataFrame:
    return halves.select(
        "team", "game_pk", "game_date", "inning_topbot", "runs_1st", "hits", "walks",
        "strikeouts", "at_bats", "plate_appearances", "total_bases")
