"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger keeps the measurements and
one long whose bits say which rules failed.  A policy is a named set of rules:
applying one, comparing two, or asking what each rule alone removes needs only
bit operations on the ledger, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import read_table
from inningcast.llm.words import repeats, windows, words

# Name and failure condition of each rule, in bit order.  Append only: stored ledgers refer to the bits.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("shouting", "n_words > 0 and 2 * n_exclaimed > n_words"),
    ("too_many_words", "n_words > 1000000"),
)
BASE_POLICY = ("too_few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_POLICY,
    "v1": BASE_POLICY + ("symbols", "repeated_lines", "word_length", "shouting"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclaimed")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch.column("text"), fold=False):
            n, size = w.hi - w.lo, len(w.data)
            characters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80, dtype=np.int64)])
            h, at = windows(w, 3)
            again, _ = repeats(h, w.text_of[at])
            covered = np.zeros(len(w.hashes) + 3, dtype=bool)
            for j in range(3):
                covered[at[again] + j] = True
            breaks = np.flatnonzero(w.data == 10)
            edges = np.unique(np.concatenate([breaks, breaks + 1, w.offsets]))
            starts, ends = edges[:-1], edges[1:]
            filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
            starts, ends = starts[filled], ends[filled]
            line_text = np.searchsorted(w.offsets, starts, side="right") - 1
            _, later = repeats(w.hash_ranges(starts, ends), line_text)
            last = w.data[w.ends - 1] if size else w.data
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[w.lo:w.hi]] + [pa.array(x.astype(np.int64)) for x in (
                    w.counts, np.diff(np.concatenate([[0], np.cumsum(characters[w.ends] - characters[w.starts])])[w.first]),
                    _per_text(_SYMBOLS[w.data], w.offsets), np.bincount(line_text, minlength=n),
                    np.bincount(line_text[later], minlength=n), _per_text(covered[:len(w.hashes)], w.first),
                    _per_text(last == 33, w.first))], ["id", *MEASURES])


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Measurements and failure bits of every row: (id, measures, failed).

    ``n_dup_lines`` counts lines equal to an earlier one, ``n_repeat_words`` the
    words in three-word runs that the text holds more than once.  Null counts as
    empty; repeated rows stay; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    measured = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                .mapInArrow(_measure, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(rules)]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measured.withColumn("failed", failed.cast("long")).withColumnRenamed("id", id_column)


def policy_mask(policy: tuple[str, ...], rules: tuple[tuple[str, str], ...] = RULES) -> int:
    """The bits of a policy's rules."""
    names = [name for name, _ in rules]
    return sum(1 << names.index(name) for name in policy)


def ablation(ledger: DataFrame, policy: tuple[str, ...], rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """What each rule of a policy removes: (rule, fails, fails_alone).

    ``fails_alone`` counts the rows that would stay if the policy lost the rule.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    one = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(policy_mask((n,), rules)).alias("bit")) for n in policy]))
    return (patterns.select("failed", "count", one.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.expr("failed & r.bit") != 0, F.col("count")).otherwise(0)).alias("fails"),
                 F.sum(F.when(F.expr("failed = r.bit"), F.col("count")).otherwise(0)).alias("fails_alone")))


def document_quality_rules(spark: SparkSession, root: str, policy: str = "v1") -> DataFrame:
    """Measurements of every document, and whether the base rules and the policy keep it."""
    return (rule_ledger(read_table(spark, root, "documents"))
            .withColumn("base_failed", F.expr(f"failed & {policy_mask(BASE_POLICY)}") != 0)
            .withColumn("kept", F.expr(f"failed & {policy_mask(POLICIES[policy])}") == 0)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "failed"))
