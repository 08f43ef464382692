"""Licence notices in texts, found by diagonal voting.

Rolling word k-gram hashes of every text join the positions at which licence
templates hold the same k-gram.  Each match votes for a diagonal: the place in
the text where the template would begin.  Neighbouring diagonals, as an inserted
or missing word makes them, are merged, and a span counts if it covers enough of
its template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inningcast.llm.common import first_row_id, read_table
from inningcast.llm.words import ALPHANUMERIC, windows, words
from inningcast.session import materialise

# Phrases that name a licence; every place where the words stand in a row counts.
PHRASES: tuple[tuple[str, str], ...] = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Opening words of the public licence notices, as their authors publish them.
NOTICES: tuple[tuple[str, str], ...] = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License, version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution"),
    ("cc-by", "Licensed under CC BY"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
)

DRIFT = 3
COVERAGE = 0.8


def _template_grams(phrases, notices) -> list[tuple[int, str, bool, int, int, int]]:
    """(template, label, is a phrase, number of k-grams, position, hash) of every template k-gram."""
    rows = []
    for t, (label, text) in enumerate([*phrases, *notices]):
        w = next(words(pa.array([text]), ALPHANUMERIC))
        h, at = windows(w, _gram_words(len(w.hashes)))
        rows += [(t, label, t < len(phrases), len(h), int(p), int(x)) for p, x in zip(at, h.view(np.int64))]
    return rows


def _gram_words(template_words: int) -> int:
    return 2 if template_words < 6 else 3


def _hits(grams: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = first_row_id()
        for batch in batches:
            for w in words(batch.column("text"), ALPHANUMERIC):
                found = []
                for k in (2, 3):
                    h, at = windows(w, k)
                    h = h.view(np.int64)
                    hit = grams[np.minimum(np.searchsorted(grams, h), len(grams) - 1)] == h
                    found.append((at[hit], h[hit]))
                at, h = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, h = at[order], h[order]
                text = np.searchsorted(w.first, at, side="right") - 1
                n = w.hi - w.lo
                first = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
                hits = pa.StructArray.from_arrays([pa.array(at - w.first[text]), pa.array(h)], ["at", "gram"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column("id")[w.lo:w.hi], pa.array(w.counts),
                     pa.ListArray.from_arrays(first, hits)], ["row", "id", "n_words", "hits"])
                row += n
    return run


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: tuple[tuple[str, str], ...] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES,
                  coverage: float = COVERAGE, drift: int = DRIFT) -> tuple[DataFrame, DataFrame]:
    """All texts and the licence spans in them: (row, id, n_words) and (row, label, phrase, start, end, coverage).

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A to Z.  A phrase must stand in full; a notice counts
    from ``coverage`` of its k-grams on, with up to ``drift`` words too many or
    too few.  Null counts as empty; repeated rows stay apart.
    """
    spark = documents.sparkSession
    rows = _template_grams(phrases, notices)
    templates = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, grams int, position int, gram long")
    kind = documents.schema[id_column].dataType.simpleString()
    scanned = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _hits(np.unique(np.array([r[-1] for r in rows], dtype=np.int64))),
        f"row long, id {kind}, n_words long, hits array<struct<at: long, gram: long>>")
    scanned = materialise(scanned, "license_hits")
    votes = (scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.at", "hit.gram")
             .join(F.broadcast(templates), "gram")
             .withColumn("diagonal", F.col("at") - F.col("position")))
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_template) > F.when(F.col("phrase"), 0).otherwise(drift)
    diagonals = (votes.groupBy("row", "template", "label", "phrase", "grams", "diagonal")
                 .agg(F.collect_set("position").alias("positions"), F.min("at").alias("start"), F.max("at").alias("end"))
                 .withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_template)))
    spans = (diagonals.groupBy("row", "template", "label", "phrase", "grams", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("covered"),
                  F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("coverage", F.col("covered") / F.col("grams"))
             .filter(F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(coverage)))
    return scanned.drop("hits"), spans.select("row", "label", "phrase", "start", "end", "coverage")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document, one row per document."""
    texts, spans = scan_licenses(read_table(spark, root, "documents"))
    phrase = F.col("phrase")
    joined = lambda values: F.array_join(F.sort_array(values), ",")
    found = spans.groupBy("row").agg(
        F.count(F.when(phrase, 1)).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    return (texts.join(found, "row", "left").withColumnRenamed("id", "doc_id")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
