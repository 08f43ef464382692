"""Descriptive reports agree with plain SQL; sketches stay within their bounds."""

import pytest

from inningcast.plans import reports

from conftest import assert_matches_sql, duck_rows

CASES = [
    (reports.first_inning_run_distribution, reports.FIRST_INNING_RUN_DISTRIBUTION_SQL),
    (reports.first_inning_scoring_by_club_season, reports.FIRST_INNING_SCORING_BY_CLUB_SEASON_SQL),
    (reports.event_mix_by_season, reports.EVENT_MIX_BY_SEASON_SQL),
    (reports.late_landing_report, reports.LATE_LANDING_REPORT_SQL),
    (reports.same_day_games, reports.SAME_DAY_GAMES_SQL),
    (reports.pitcher_first_inning_profile, reports.PITCHER_FIRST_INNING_PROFILE_SQL),
    (reports.feature_means, reports.FEATURE_MEANS_SQL),
    (reports.month_chunks, reports.MONTH_CHUNKS_SQL),
    (reports.register_name_collisions, reports.REGISTER_NAME_COLLISIONS_SQL),
    (reports.null_audit, reports.NULL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_null_audit_order(spark, root):
    rows = reports.null_audit(spark, root).collect()
    keys = [(-r.nulls, r.column_name) for r in rows]
    assert keys == sorted(keys)


def test_approx_distinct_batters_within_bounds(spark, root):
    got = {(r.pitcher, r.season): r.batters
           for r in reports.approx_distinct_batters(spark, root).collect()}
    _, exact = duck_rows("SELECT pitcher, year(game_date), count(DISTINCT batter) FROM pitches "
                         "GROUP BY 1, 2", root)
    assert len(got) == len(exact)
    ok = sum(abs(got[(p, s)] - n) <= 0.05 * n for p, s, n in exact)
    assert ok >= 0.95 * len(exact)


def test_approx_speed_quantiles_rank_error(spark, root):
    got = reports.approx_speed_quantiles(spark, root)
    _, rows = duck_rows("SELECT pitcher, pitch_type, list(release_speed ORDER BY release_speed) "
                        "FROM (SELECT DISTINCT * FROM pitches) WHERE pitch_type IS NOT NULL AND "
                        "release_speed IS NOT NULL GROUP BY 1, 2", root)
    speeds = {(p, t): v for p, t, v in rows}
    out = got.collect()
    assert len(out) == len(speeds)
    for r in out:
        v = speeds[(r.pitcher, r.pitch_type)]
        n = len(v)
        assert r.pitches == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
