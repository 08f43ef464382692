"""Prepares the documents table for training: rules, near duplicates, passages, benchmarks, tokens.

Each stage takes (spark, documents, folder of landed tables) and returns the
documents it keeps; the last one returns token ids.  Documents without an id
go with the first stage, since no later result could name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm import decontamination, passages, quality_rules, sentencepiece_sampling, shingle_join
from inningcast.llm.common import read_table
from inningcast.session import materialise


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    ledger = quality_rules.rule_ledger(docs)
    mask = quality_rules.policy_mask(quality_rules.POLICIES["v1"])
    good = ledger.filter(F.expr(f"failed & {mask}") == 0).select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that share an id but not a text are judged apart; of rows that repeat both, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    groups = shingle_join.shingle_components(docs.select(row.alias("row"), "text"), "row").select("row", "component_id")
    first = (docs.select("doc_id", row.alias("row")).join(groups.distinct(), "row")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
             .select(F.col("first.doc_id").alias("kept_id"), F.col("first.row").alias("kept_row")))
    kept = docs.join(first, (F.col("doc_id") == F.col("kept_id")) & (row == F.col("kept_row")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    cut = passages.cut_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_contained(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled token ids of every document."""
    return sentencepiece_sampling.encode_documents(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
