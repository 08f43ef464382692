"""Quality classifier for whole texts: attention over passages.

A text is a bag of passages of which only some may tell its quality.  Every
passage is encoded; gated attention, learned from labels of whole texts alone,
weighs the passages; the weighted mean of their codes gives the score.  The
model is small and is fitted on a bounded sample of labelled texts; scoring
reads every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import read_table
from inningcast.llm.words import Words, repeats, windows, words

PASSAGE_WORDS = 64
TRAINING_TEXTS = 4_000


def _bytes_in(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, dtype=np.uint8))


_KINDS = [_bytes_in(b"#*$%&|<>@{}[]_=~^\\/"), _bytes_in(bytes(range(65, 91))), _bytes_in(b"0123456789"),
          _bytes_in(b"!?"), _bytes_in(b".,;:"), np.arange(256) >= 128]


def passage_features(w: Words, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text, at least one."""
    count = np.maximum(-(-w.counts // size), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(len(w.hashes)) - w.first[w.text_of]
    passage = first[w.text_of] + place // size
    length = np.bincount(passage, minlength=first[-1]).astype(float)
    per_word = np.maximum(length, 1)
    total = lambda values: np.bincount(passage, weights=values, minlength=first[-1])
    columns = [length / size, total(w.ends - w.starts) / per_word / 10]
    for kind in _KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[w.data], dtype=np.int64)])
        columns.append(np.log1p(total(sums[w.ends] - sums[w.starts]) / per_word))
    _, later = repeats(w.hashes, passage)
    columns.append(total(later) / per_word)
    h, at = windows(w, 3)
    again, _ = repeats(h, w.text_of[at])
    columns.append(np.bincount(passage[at[again]], minlength=first[-1]) / per_word)
    return np.stack(columns, axis=1), count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights, with the scaling of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.weights, np.cumsum(count) - count
        code = np.tanh(x @ p["encode"] + p["encode0"])
        view, gate = np.tanh(code @ p["view"]), _sigmoid(code @ p["gate"])
        energy = (view * gate) @ p["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), count))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), count)
        bag = np.add.reduceat(code * attention[:, None], starts)
        return {"code": code, "view": view, "gate": gate, "attention": attention, "bag": bag,
                "score": _sigmoid(bag @ p["out"] + p["out0"])}

    def score(self, features: np.ndarray, count: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, count)["score"]

    @classmethod
    def fit(cls, features: np.ndarray, count: np.ndarray, labels: np.ndarray, units: int = 16, steps: int = 400,
            rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> AttentionModel:
        """Fit by Adam on the log loss of whole texts."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        p = {"encode": draw(features.shape[1], units), "encode0": np.zeros(units), "view": draw(units, units),
             "gate": draw(units, units), "attend": draw(units), "out": draw(units), "out0": np.zeros(1)}
        model = cls(features.mean(axis=0), features.std(axis=0) + 1e-6, p)
        x, starts = (features - model.mean) / model.scale, np.cumsum(count) - count
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        for step in range(1, steps + 1):
            f = model._forward(x, count)
            error = (f["score"] - labels) / len(labels)
            to_bag = np.repeat(error[:, None] * p["out"], count, axis=0)
            to_attention = (to_bag * f["code"]).sum(axis=1)
            shared = np.repeat(np.add.reduceat(to_attention * f["attention"], starts), count)
            to_energy = f["attention"] * (to_attention - shared)
            to_view = to_energy[:, None] * p["attend"] * f["gate"] * (1 - f["view"] ** 2)
            to_gate = to_energy[:, None] * p["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
            to_code = (to_bag * f["attention"][:, None] + to_view @ p["view"].T + to_gate @ p["gate"].T) * (1 - f["code"] ** 2)
            slope = {"encode": x.T @ to_code, "encode0": to_code.sum(axis=0), "view": f["code"].T @ to_view,
                     "gate": f["code"].T @ to_gate, "attend": (f["view"] * f["gate"]).T @ to_energy,
                     "out": f["bag"].T @ error, "out0": error.sum(keepdims=True)}
            for k, g in slope.items():
                g = g + decay * p[k]
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                p[k] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return model


def fit_quality_model(texts: DataFrame, label_column: str = "quality", text_column: str = "text") -> AttentionModel | None:
    """Model of a bounded set of labelled texts; None if there is nothing to tell apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(text_column), fold=False):
                x, count = passage_features(w)
                ends = np.concatenate([[0], np.cumsum(count * x.shape[1])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(label_column)[w.lo:w.hi].cast(pa.float64()), pa.array(count),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], ["label", "count", "x"])

    table = (texts.select(label_column, text_column).mapInArrow(run, "label double, count long, x array<double>")
             .orderBy("label", F.xxhash64("x")).toArrow())
    labels, count = table["label"].to_numpy(), table["count"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return None
    x = table["x"].combine_chunks().flatten().to_numpy()
    return AttentionModel.fit(x.reshape(count.sum(), -1), count, labels)


def score_quality(documents: DataFrame, model: AttentionModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Score of every row's whole text: (id, score), higher for better texts.

    Null counts as empty; an empty text is one empty passage.  Without a model every score is 0.5.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text"), fold=False):
                score = np.full(w.hi - w.lo, 0.5) if model is None else model.score(*passage_features(w))
                yield pa.RecordBatch.from_arrays([batch.column("id")[w.lo:w.hi], pa.array(score)], ["id", "score"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column))


def document_quality_scores(spark: SparkSession, root: str, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from.

    Up to ``training_texts`` labelled documents are taken, in hash order of their ids.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = (read_table(spark, root, "labels").filter(~held_out).dropna(subset=["doc_id", "quality"])
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts))
    model = fit_quality_model(documents.join(F.broadcast(labels), "doc_id"))
    return (score_quality(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
