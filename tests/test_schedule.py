"""Schedule, resolution and slate jobs."""

import datetime as dt

import pytest

from inningcast.plans import schedule

from conftest import assert_matches_sql

CASES = [
    (schedule.schedule_current, schedule.SCHEDULE_CURRENT_SQL),
    (schedule.team_name_resolution, schedule.TEAM_NAME_RESOLUTION_SQL),
    (schedule.slate_halves, schedule.SLATE_HALVES_SQL),
    (schedule.slate_pitcher_resolution, schedule.SLATE_PITCHER_RESOLUTION_SQL),
    (schedule.team_latest_linescore_runs, schedule.TEAM_LATEST_LINESCORE_RUNS_SQL),
    (schedule.linescore_pitch_consistency, schedule.LINESCORE_PITCH_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_schedule_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_schedule_current_rerun_is_stable(spark, root):
    a = sorted(schedule.schedule_current(spark, root).collect())
    b = sorted(schedule.schedule_current(spark, root).collect())
    assert a == b and len(a) == len({r.game_id for r in a})


def test_merge_keeps_newer_snapshot(spark):
    # Made-up schedule snapshots for the test.
    cols = ("game_id bigint, game_date date, game_datetime timestamp_ntz, status string, home_id int, "
            "away_id int, home_name string, away_name string, home_probable_pitcher string, "
            "away_probable_pitcher string, venue_id int, doubleheader string, fetched_at timestamp_ntz, "
            "linescore string")
    d, t1, t2 = dt.date(2025, 5, 1), dt.datetime(2025, 5, 1, 10), dt.datetime(2025, 5, 1, 20)
    newer = spark.createDataFrame([(1, d, t1, "Final", 1, 2, " A ", "B", "x", " ", 1, "N", t2, None)], cols)
    older = spark.createDataFrame([(1, d, t1, "Scheduled", 1, 2, "A", "B", "x", "y", 1, "N", t1, None)], cols)
    cur = schedule.merge_snapshots(None, newer)
    out = schedule.merge_snapshots(cur, older).collect()
    assert len(out) == 1 and out[0].status == "Final" and out[0].home_name == "A"
    assert out[0].away_probable_pitcher is None and out[0].is_played


def test_slate_jobs_run(spark, root):
    for job in (schedule.slate_team_form_asof, schedule.pitcher_latest_form,
                schedule.slate_season_features, schedule.probable_pitcher_accuracy):
        rows = job(spark, root).collect()
        assert rows is not None
    asof = schedule.slate_team_form_asof(spark, root).collect()
    assert all(r.form_date is None or r.form_date < schedule.SLATE_DATE for r in asof)


def test_stored_tables_keep_data_sets_apart(spark, root, small_root):
    from inningcast.plans import lines
    for job in (schedule.schedule_current, lines.build_half_inning_labels):
        first = sorted(map(tuple, job(spark, small_root).collect()), key=str)
        assert job(spark, root).count() > len(first)
        assert sorted(map(tuple, job(spark, small_root).collect()), key=str) == first
