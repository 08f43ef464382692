"""Stages of the corpus pipeline on small rows."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from inningcast.session import materialise

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def prose(seed, words=120):
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(words))


def rows_of(spark, texts):
    return spark.createDataFrame([(i, "s", "en", len(t or ""), t) for i, t in texts], SCHEMA)


def test_near_duplicates_are_judged_by_id_and_text(spark):
    a, b, c = prose(1), prose(2), prose(3)
    docs = rows_of(spark, [(1, a), (1, b), (2, a + " more"), (3, c), (3, c), (4, b), (5, None), (6, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, a), (1, b), (3, c), (5, ""), (6, "")])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_later_documents_lose_repeated_passages(spark):
    shared, own = prose(4, 70), prose(5, 90)
    kept = corpus_pipeline.cut_repeated_passages(spark, rows_of(spark, [(1, prose(6) + " " + shared), (2, own + " " + shared)]), "")
    texts = {r.doc_id: r for r in kept.collect()}
    assert shared in texts[1].text and texts[2].text.strip() == own and texts[2].n_chars == len(texts[2].text)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    found = materialise(texts.mapInArrow(sizes, "n long, size long"), "batch_sizes").collect()
    assert sum(r.n for r in found) == 300 and max(r.size for r in found) < 10_000_000
