"""Preparation jobs: fills, scaling, splits, folds, encoding and reference joins."""

import pytest
from pyspark.sql import functions as F

from inningcast.plans import prepare

from conftest import assert_matches_sql, duck_rows

CASES = [
    (prepare.mean_imputation, prepare.MEAN_IMPUTATION_SQL),
    (prepare.standardise_features, prepare.STANDARDISE_FEATURES_SQL),
    (prepare.ordered_holdout, prepare.ORDERED_HOLDOUT_SQL),
    (prepare.expanding_folds, prepare.EXPANDING_FOLDS_SQL),
    (prepare.pitcher_target_encoding, prepare.PITCHER_TARGET_ENCODING_SQL),
    (prepare.apply_target_encoding, prepare.APPLY_TARGET_ENCODING_SQL),
    (prepare.encoding_roundtrip, prepare.ENCODING_ROUNDTRIP_SQL),
    (prepare.season_stats_join, prepare.SEASON_STATS_JOIN_SQL),
    (prepare.ballpark_factor_join, prepare.BALLPARK_FACTOR_JOIN_SQL),
    (prepare.pitcher_id_crosswalk, prepare.PITCHER_ID_CROSSWALK_SQL),
    (prepare.paired_game_rows, prepare.PAIRED_GAME_ROWS_SQL),
    (prepare.season_table_union, prepare.SEASON_TABLE_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_prepare_job_matches_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_stratified_split_sizes_and_reproducible(spark, root):
    a = prepare.stratified_split(spark, root)
    rows = a.collect()
    for lab in (0, 1):
        n = sum(r.label == lab for r in rows)
        t = sum(r.label == lab and r.split == "test" for r in rows)
        assert t == int(n * 0.2 + 0.5)
    again = prepare.stratified_split(spark, root).repartition(7).collect()
    assert sorted(rows) == sorted(again)


def test_fold_sizes_fourteen_rows(spark):
    df = spark.range(14).select(F.col("id").alias("_p0"))
    out = prepare.expanding_fold_roles(df, 14).groupBy("fold", "role").count().collect()
    sizes = {(r.fold, r.role): r["count"] for r in out}
    assert [sizes[(i, "train")] for i in range(5)] == [4, 6, 8, 10, 12]
    assert all(sizes[(i, "test")] == 2 for i in range(5))


def test_join_coverage_audit_steps(spark, root):
    rows = prepare.join_coverage_audit(spark, root).collect()
    assert [r.step for r in rows] == ["halves", "with_idfg", "with_prior_season", "with_prior_game",
                                      "complete"]
    _, n = duck_rows("SELECT count(*) FROM (SELECT DISTINCT game_pk, inning_topbot FROM pitches "
                     "WHERE inning = 1)", root)
    assert rows[0].rows == n[0][0] and rows[0].share == 1.0
    assert all(r.rows <= rows[0].rows for r in rows)
    assert rows[4].rows <= min(r.rows for r in rows[1:4])
