"""Labels followed over daily files, against a plain recount of what was known on each day."""

import datetime as dt
import random
from pathlib import Path
from inningcast.sources.tables import PITCH_LANDINGS
from inningcast.streaming import corrections


def made_up_landings(seed: int, games: int = 6, days: int = 6) -> dict[dt.date, list[tuple]]:
    """Rows by landing day, made up for the test: late, repeated and corrected pitches, some moved to another inning."""
    rng = random.Random(seed)
    files: dict[dt.date, list[tuple]] = {dt.date(2025, 5, 1) + dt.timedelta(d): [] for d in range(days)}
    for game in range(1, games + 1):
        for pitch in range(12):
            half, inning = ("Top", "Bot")[pitch % 2], 1 if pitch < 8 else 2
            for day in sorted(rng.sample(sorted(files), rng.choice([1, 1, 2, 3]))):
                row = (game * 1000 + pitch, day, game, dt.date(2025, 5, 1), rng.choice([inning] * 9 + [2]), half, 1, 2, None,
                       int(rng.random() < 0.12))
                files[day] += [row] * rng.choice([1, 1, 1, 2])
    return files


def recount(files: dict[dt.date, list[tuple]]) -> dict[tuple, tuple]:
    history: dict[tuple, list] = {}
    halves: dict[tuple, int] = {}
    for day in sorted(files):
        known = {}
        for earlier in sorted(d for d in files if d <= day):
            known.update({r[0]: r for r in files[earlier]})
        halves = {}
        for r in known.values():
            if r[4] == 1:
                halves[r[2], r[5]] = halves.get((r[2], r[5]), 0) + r[9]
        for half, runs in halves.items():
            history.setdefault(half, []).append((day, int(runs > 0)))
    out = {}
    for half, runs in halves.items():
        labels = [x for _, x in history[half]]
        out[half] = (runs, int(runs > 0), *history[half][0], sum(a != b for a, b in zip(labels, labels[1:])))
    return out


def collected(frame) -> dict[tuple, tuple]:
    rows = frame.collect()
    assert len(rows) == len({(r.game_pk, r.inning_topbot) for r in rows})
    return {(r.game_pk, r.inning_topbot): (r.runs_scored, r.label, r.first_day, r.first_label, r.changes) for r in rows}


def test_labels_follow_files_in_any_order_over_a_restart(spark, tmp_path):
    files = made_up_landings(3)
    order = random.Random(1).sample(sorted(files), len(files))
    target = str(tmp_path / "pitch_landings.parquet")

    def land(days):
        for day in days:
            spark.createDataFrame(files[day], PITCH_LANDINGS).coalesce(1).write.mode("append").parquet(target)

    land(order[:3])
    first = corrections.streaming_label_corrections(spark, str(tmp_path))
    assert collected(first) == recount({d: files[d] for d in order[:3]})
    land(order[3:])
    assert collected(corrections.streaming_label_corrections(spark, str(tmp_path), files_per_batch=2)) == recount(files)
    assert collected(corrections.streaming_label_corrections(spark, str(tmp_path))) == recount(files)


def test_history_of_a_game_for_many_made_up_feeds():
    import pandas as pd
    for seed in range(60):
        files = made_up_landings(seed, games=1)
        rows = [(r[0], r[1].toordinal(), r[5] if r[4] == 1 else "", r[9]) for day in files.values() for r in day]
        random.Random(seed).shuffle(rows)
        rows = list({(p, d): (p, d, h, n) for p, d, h, n in rows}.values())
        got = corrections.half_history(pd.DataFrame(rows, columns=corrections.VERSION))
        got = {(1, r.inning_topbot): (r.runs_scored, r.label, dt.date.fromordinal(r.first_day), r.first_label, r.changes)
               for r in got.itertuples() if r.present}
        assert got == recount(files), seed
