"""Physical plans of the main jobs stay JVM-side and pair-free."""

import pytest
from inningcast.plans import form, lines, models, prepare, reports, schedule, training

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [lines.pitcher_game_lines, lines.team_first_inning_lines, form.pitcher_lagged_form_job,
        form.team_lagged_offense_job, form.batter_rolling_form_job, training.training_rows,
        prepare.stratified_split, prepare.expanding_folds, prepare.join_coverage_audit,
        reports.null_audit, reports.month_chunks, schedule.slate_team_form_asof,
        models.baseline_rule_metrics, models.baseline_roc_curve]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_pairs(spark, small_root, job):
    plan = job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_prunes_columns(spark, small_root):
    plan = lines.team_first_inning_lines(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "des:" not in plan and "release_speed" not in plan
    assert "EqualTo(inning,1)" in plan
