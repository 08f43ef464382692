"""First-inning labels that stay right while daily files bring pitches late, again or corrected.

A pitch counts with its row of the latest landing day.  What was known as of a
day therefore depends on the landing days alone, never on the order in which
files arrive.  So the stream keeps, per game, every landed version of its pitches
(some hundred short rows, whatever the number of games) and works out the game's
history anew whenever one of its pitches lands.  A batch may take many files: the
table of updates still gets a game's labels as they stood after each landing day in it.
Both the state and the table of updates belong to the stream's checkpoint: a restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import session
from ..sources import store
from .jobs import _tag, landing_stream, state_settings

VERSION = ["pitch", "day", "half", "runs"]
STATE = "pitch array<bigint>, day array<int>, half array<string>, runs array<bigint>, revision bigint"
UPDATE = ("game_pk bigint, revision bigint, inning_topbot string, runs_scored bigint, label int, first_day int, "
          "first_label int, changes bigint, present boolean")
HISTORY = ["inning_topbot", "runs_scored", "label", "first_day", "first_label", "changes", "present"]
FILES_PER_BATCH = 64


def half_history(versions: pd.DataFrame) -> pd.DataFrame:
    """One row per half of one game, from all landed versions of its pitches.

    ``half`` is empty for pitches of later innings.  A half that loses its last
    pitch to a correction is returned with ``present`` false.
    """
    known: dict[tuple, tuple] = {}
    for pitch, day, half, runs in zip(*(versions[c].tolist() for c in VERSION)):
        known.setdefault((pitch, day), (half, runs))
    return pd.DataFrame(_history(known), columns=HISTORY)


def _history(known: dict[tuple, tuple]) -> list[tuple]:
    """Rows of :func:`half_history`, from (half, runs) by pitch and landing day."""
    # Runs and pitches that each half gains or loses on each day.
    moves: dict[tuple, list[int]] = {}
    last_pitch, last_half, last_runs = None, "", 0
    for pitch, day in sorted(known):
        half, runs = known[pitch, day]
        gains = [(half, runs, 1)] + ([(last_half, -last_runs, -1)] if pitch == last_pitch else [])
        for name, r, n in gains:
            if name:
                move = moves.setdefault((name, day), [0, 0])
                move[0] += r
                move[1] += n
        last_pitch, last_half, last_runs = pitch, half, runs
    out = []
    for half in sorted({name for name, _ in moves}):
        runs = pitches = changes = 0
        first_day = first_label = label = None
        for day in sorted(d for name, d in moves if name == half):
            runs, pitches = runs + moves[half, day][0], pitches + moves[half, day][1]
            if pitches:
                before, label = label, int(runs > 0)
                if before is None:
                    first_day, first_label = day, label
                else:
                    changes += before != label
        if first_day is not None:
            out.append((half, runs, int(runs > 0), first_day, first_label, changes, pitches > 0))
    return out


def _follow_game(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known: dict[tuple, tuple] = {}
    revision = 0
    if state.exists:
        pitches, days, halves, runs, revision = state.get
        known = dict(zip(zip(pitches, days), zip(halves, runs)))
    landed: dict[int, list[tuple]] = {}
    for frame in frames:
        for pitch, day, half, runs in zip(*(frame[c].tolist() for c in VERSION)):
            landed.setdefault(day, []).append((pitch, half, runs))
    updates = []
    for day in sorted(landed):
        for pitch, half, runs in landed[day]:
            known.setdefault((pitch, day), (half, runs))
        revision += 1
        updates += [(key[0], revision, *row) for row in _history(known)]
    state.update(([p for p, _ in known], [d for _, d in known], [h for h, _ in known.values()],
                  [r for _, r in known.values()], revision))
    if updates:
        yield pd.DataFrame(updates, columns=["game_pk", "revision", *HISTORY])


def follow_corrections(landings: DataFrame, base: str, partitions: int | None = None) -> DataFrame:
    """Run the stream ``landings`` until no file is left, and return the labels of all halves known by then.

    ``base`` is a folder for the checkpoint and the table of updates; a later call
    with the same folder goes on where the last one ended.  ``partitions`` is the
    number of state partitions (by default the cluster's cores), fixed by the first call.
    """
    spark = landings.sparkSession
    half = F.when(F.col("inning") == 1, F.col("inning_topbot")).otherwise("")
    versions = landings.select("game_pk", F.col("pitch_seq").alias("pitch"), F.unix_date("landing_day").alias("day"),
                               half.alias("half"), F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"))
    updates = versions.groupBy("game_pk").applyInPandasWithState(
        _follow_game, UPDATE, STATE, "append", GroupStateTimeout.NoTimeout)
    with state_settings(spark, partitions):
        query = (updates.writeStream.format("parquet").option("path", f"{base}/updates")
                 .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_labels(spark, base)


def current_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each half's latest update, as stored by :func:`follow_corrections`."""
    fs, path, _ = store._fs(spark, f"{base}/updates")
    rows = spark.read.schema(UPDATE).parquet(f"{base}/updates") if fs.exists(path) else spark.createDataFrame([], UPDATE)
    latest = rows.groupBy("game_pk", "inning_topbot").agg(
        F.max_by(F.struct("runs_scored", "label", "first_day", "first_label", "changes", "present"), "revision").alias("u"))
    return latest.filter("u.present").select(
        "game_pk", "inning_topbot", "u.runs_scored", "u.label", F.date_from_unix_date("u.first_day").alias("first_day"),
        "u.first_label", "u.changes")


def streaming_label_corrections(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH,
                                partitions: int | None = None) -> DataFrame:
    """Labels kept right over the daily files in ``pitch_landings.parquet`` under ``root``, and how they changed.

    A batch takes up to ``files_per_batch`` files and brings the labels up to date for each landing day in them;
    the result is the same for any number.
    """
    base = session.table_path(spark, "streams", _tag(root, "label_corrections"))
    return follow_corrections(landing_stream(spark, root, "pitch_landings", files_per_batch), base, partitions)
