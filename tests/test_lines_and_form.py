"""Game lines, labels and rolling form agree with plain SQL over the same tables."""

import pytest

from inningcast.plans import form, lines, reports, training

from conftest import assert_matches_sql

EVERYWHERE_CASES = [
    (form.team_offense_last7, form.TEAM_OFFENSE_LAST7_SQL),
    (form.pitcher_rolling_xera, form.PITCHER_ROLLING_XERA_SQL),
    (training.complete_training_rows, training.COMPLETE_TRAINING_ROWS_SQL),
    (reports.pitcher_form_by_rest_days, reports.PITCHER_FORM_BY_REST_DAYS_SQL),
]

CASES = [
    (lines.pitcher_game_lines, lines.PITCHER_GAME_LINES_SQL),
    (lines.batter_daily_lines, lines.BATTER_DAILY_LINES_SQL),
    (lines.team_first_inning_lines, lines.TEAM_FIRST_INNING_LINES_SQL),
    (lines.half_inning_context, lines.HALF_INNING_CONTEXT_SQL),
    (lines.build_half_inning_labels, lines.HALF_INNING_LABELS_SQL),
    (form.pitcher_rolling3_inclusive_job, form.PITCHER_ROLLING3_INCLUSIVE_SQL),
    (form.pitcher_lagged_form_job, form.PITCHER_LAGGED_FORM_SQL),
    (form.pitcher_lagged_rates_job, form.PITCHER_LAGGED_RATES_SQL),
    (form.batter_rolling_form_job, form.BATTER_ROLLING_FORM_SQL),
    (form.team_rolling_form_job, form.TEAM_ROLLING_FORM_SQL),
    (form.team_lagged_offense_job, form.TEAM_LAGGED_OFFENSE_SQL),
    *EVERYWHERE_CASES,
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


ODD_CASES = CASES[:6] + [(form.team_lagged_offense_job, form.TEAM_LAGGED_OFFENSE_SQL)] + EVERYWHERE_CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, odd), sql, odd)
