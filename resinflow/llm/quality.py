"""Quality classifier: averaged word and character n-gram vectors with a softmax.

Every word and every run of ``CHARS`` bytes of a text picks a vector from a
hashed table; their average feeds a two-way softmax. Vectors and softmax are
trained together by stochastic gradient descent in numpy. A text's score needs
only each vector's product with the softmax weights, so scoring looks up one
number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from resinflow.llm.labels import fold, labelled_texts
from resinflow.llm.textcodes import map_text, span_codes, text_blocks, word_spans
from resinflow.sources.tables import read_table

BUCKETS = 1 << 15
CHARS = 3
TRAINING_ROWS = 8000
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """``feature_scores``: log-odds that a feature adds before averaging; words first, then character runs."""

    feature_scores: np.ndarray
    bias: float


def _features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature ids and the rows' bounds in them: first for words, then for character runs."""
    starts, ends, first = word_spans(data, bounds)
    yield (span_codes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), first
    wide = data.astype(np.uint32)
    runs = np.zeros(len(data), dtype=np.uint32)
    for step in range(CHARS):
        runs[:len(data) - step] += wide[step:] << np.uint32(8 * step)
    ids = ((runs * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64) + BUCKETS
    yield ids, bounds


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text; a text without features gets the bias alone."""
    scores = np.empty(len(column))
    for first, last, data, bounds in text_blocks(column):
        total, count = np.zeros(last - first), np.zeros(last - first)
        for ids, rows in _features(data, bounds):
            total += _row_sums(model.feature_scores[ids], rows)
            count += np.diff(rows)
        scores[first:last] = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -50, 50)))
    return scores


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, weights = [], []
        for _, _, data, bounds in text_blocks(batch.column("text")):
            parts = list(_features(data, bounds))
            for row in range(len(bounds) - 1):
                own, counts = np.unique(np.concatenate([f[b[row]:b[row + 1]] for f, b in parts]), return_counts=True)
                ids.append(own.astype(np.int32).tobytes())
                weights.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(weights, pa.binary()),
                                          batch.column("label").cast(pa.int32())], names=["ids", "weights", "label"])


def fit(labelled: DataFrame, dim: int = 8, epochs: int = 12, rate: float = 20.0, seed: int = 1) -> QualityModel:
    """Train on a bounded DataFrame of ``text`` and ``label``.

    Tasks turn each text into a bag of hashed features, of bounded size for any
    length of text; only the bags reach the driver. Without rows, or with one
    label alone, the model returns the labels' smoothed share for every text.
    """
    rows = sorted(labelled.mapInArrow(_bags, "ids binary, weights binary, label int").collect())
    ids = [np.frombuffer(r.ids, np.int32) for r in rows]
    weights = [np.frombuffer(r.weights, np.float32) for r in rows]
    label = np.array([r.label for r in rows], dtype=np.float64)
    prior = (label.sum() + 0.5) / (len(label) + 1)
    bias = np.array([0.0, np.log(prior / (1 - prior))])
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (2 * BUCKETS, dim)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (dim, 2))
    if 0 < label.sum() < len(label):
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            order = rng.permutation(len(rows))
            for batch in np.array_split(order, max(1, len(rows) // 32)):
                own = np.concatenate([ids[i] for i in batch])
                weight = np.concatenate([weights[i] for i in batch])
                doc = np.repeat(np.arange(len(batch)), [len(ids[i]) for i in batch])
                looked_up = vectors[own]
                hidden = np.stack([np.bincount(doc, weight * looked_up[:, k], len(batch)) for k in range(dim)], axis=1)
                logits = hidden @ softmax + bias
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                chance[np.arange(len(batch)), label[batch].astype(int)] -= 1
                back = chance @ softmax.T / len(batch)
                softmax -= 0.02 * step * hidden.T @ chance / len(batch)
                bias -= 0.02 * step * chance.mean(axis=0)
                touched, place = np.unique(own, return_inverse=True)
                for k in range(dim):
                    vectors[touched, k] -= step * np.bincount(place, weight * back[doc, k], len(touched))
    toward = softmax[:, 1] - softmax[:, 0]
    return QualityModel((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))


def with_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document and ``score``, the probability of good quality.

    Null text counts as empty. A kept column called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_text(docs, "text", keep, [StructField("score", DoubleType())],
                    lambda column: [pa.array(score_texts(column, shared.value))])


def filtered(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, all columns, that score at least ``THRESHOLD``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column("text"), shared.value) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from at most ``TRAINING_ROWS`` labels outside one fold of five."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = fit(labelled_texts(docs, labels, "quality", TRAINING_ROWS))
    return with_quality(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
