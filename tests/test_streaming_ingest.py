"""Streaming and batch landing jobs agree with the batch definitions and
survive reruns without double counting."""

from pathlib import Path
from inningcast.plans import ingest

from conftest import assert_matches_sql


def test_upsert_matches_sql_and_ingest_is_idempotent(spark, root):
    assert_matches_sql(ingest.upsert_pitches(spark, root), ingest.UPSERT_PITCHES_SQL, root)
    assert_matches_sql(ingest.ingest_pitch_log(spark, root), ingest.INGEST_PITCH_LOG_SQL, root)
    assert_matches_sql(ingest.ingest_pitch_log(spark, root), ingest.INGEST_PITCH_LOG_SQL, root)
