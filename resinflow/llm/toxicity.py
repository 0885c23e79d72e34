"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet a single sentence makes a document
toxic. Every sentence gets a chance from its words, a document is toxic unless
all its sentences are clean (noisy-or), and the word weights are trained
through that rule from document labels. The same weights then point at the
offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from resinflow.llm.labels import fold, labelled_texts
from resinflow.llm.textcodes import map_text, span_codes, text_blocks, word_spans
from resinflow.sources.tables import read_table

BUCKETS = 1 << 20
STEM = 5
TRAINING_ROWS = 16000
THRESHOLD = 0.3
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[10, 33, 46, 63]] = True  # line break ! . ?


@dataclass
class ToxicityModel:
    """``weights``: what a word adds to its sentence's log-odds, by bucket; ``bias``: those of a sentence without words."""

    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words (letters and digits only) and of their stems, the sentence
    of each, and the start of each sentence that has words in bytes and its row.

    The stem, a word's first ``STEM`` bytes, catches inflected and compounded forms."""
    starts, ends, first = word_spans(data, bounds, _IN_WORD)
    codes = np.stack([span_codes(data, starts, ends),
                      ~span_codes(data, starts, np.minimum(ends, starts + STEM))], axis=1)
    words = (codes.ravel() % np.uint64(BUCKETS)).astype(np.int32)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    mark = np.cumsum(_ENDS_SENTENCE[data], dtype=np.int64)[starts] if len(starts) else np.zeros(0, np.int64)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])
    return words, np.repeat(np.cumsum(opens) - 1, 2), starts[opens], row[opens]


def _log_clean(logits: np.ndarray) -> np.ndarray:
    """Logarithm of the chance that a sentence is clean."""
    return -np.logaddexp(0, logits)


def score_texts(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's chance of being toxic, and its sentences over the threshold:
    ``start`` (in bytes of the UTF-8 text) and ``score``. A text without words scores as one clean sentence."""
    scores, found = np.empty(len(column)), [[] for _ in range(len(column))]
    for first, last, data, bounds in text_blocks(column):
        words, sentence, starts, row = _sentences(data, bounds)
        logits = model.bias + np.bincount(sentence, model.weights[words], len(starts))
        clean = np.bincount(row, _log_clean(logits), last - first)
        clean[np.bincount(row, minlength=last - first) == 0] = _log_clean(np.float64(model.bias))
        scores[first:last] = np.abs(np.expm1(clean))
        own = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
        for at in np.flatnonzero(own >= THRESHOLD):
            found[first + row[at]].append({"start": int(starts[at] - bounds[row[at]]), "score": float(own[at])})
    return scores, found


def _instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, sizes = [], []
        for _, _, data, bounds in text_blocks(batch.column("text")):
            ids, sentence, starts, row = _sentences(data, bounds)
            per_sentence = np.bincount(sentence, minlength=len(starts)).astype(np.int32)
            cuts = np.searchsorted(row, np.arange(len(bounds)))
            at = np.concatenate(([0], np.cumsum(per_sentence)))[cuts]
            for k in range(len(bounds) - 1):
                words.append(ids[at[k]:at[k + 1]].tobytes())
                sizes.append(per_sentence[cuts[k]:cuts[k + 1]].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(sizes, pa.binary()),
                                          batch.column("label").cast(pa.int32())], names=["words", "sizes", "label"])


def fit(labelled: DataFrame, epochs: int = 12, rate: float = 0.5, shrink: float = 1e-4, rare: int = 5,
        seed: int = 1) -> ToxicityModel:
    """Train on a bounded DataFrame of ``text`` and ``label`` by adaptive gradient steps.

    Words found in fewer than ``rare`` training texts keep the weight 0, and
    every step shrinks weights towards 0, so that words which merely occur
    beside the offending ones fade. Without toxic rows every text scores low.
    """
    rows = sorted(labelled.mapInArrow(_instances, "words binary, sizes binary, label int").collect())
    words = [np.frombuffer(r.words, np.int32) for r in rows]
    sizes = [np.frombuffer(r.sizes, np.int32) for r in rows]
    label = np.array([r.label for r in rows], dtype=np.float64)
    spread = np.zeros(BUCKETS, dtype=np.int64)
    for own in words:
        spread[np.unique(own)] += 1
    usual = spread >= rare
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    bias, bias_seen = -6.0, 1e-2
    rng = np.random.default_rng(seed)
    for _ in range(epochs if label.any() else 0):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 256)):
            size = np.concatenate([sizes[i] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(sizes[i]) for i in batch])
            sentence = np.repeat(np.arange(len(size)), size)
            own = np.concatenate([words[i] for i in batch])
            known = usual[own]
            own, sentence = own[known], sentence[known]
            logits = bias + np.bincount(sentence, weights[own], len(size))
            clean = np.exp(np.minimum(np.bincount(doc, _log_clean(logits), len(batch)), -1e-9))
            blame = np.where(label[batch] == 1, -clean / (1 - clean), 1.0)
            slope = blame[doc] / (1 + np.exp(-np.clip(logits, -50, 50))) / len(batch)
            touched, place = np.unique(own, return_inverse=True)
            gradient = np.bincount(place, slope[sentence], len(touched))
            seen[touched] += gradient ** 2
            moved = weights[touched] - rate * gradient / np.sqrt(seen[touched])
            weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - rate * shrink / np.sqrt(seen[touched]), 0)
            bias_seen += slope.sum() ** 2
            bias -= 0.1 * rate * slope.sum() / np.sqrt(bias_seen)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document, ``score`` (chance of being toxic) and ``offending`` sentences.

    Null text counts as empty. Kept columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sentence = StructType([StructField("start", IntegerType()), StructField("score", DoubleType())])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("score", pa.float64())]))

    def compute(column: pa.Array) -> list[pa.Array]:
        scores, found = score_texts(column, shared.value)
        return [pa.array(scores), pa.array(found, kind)]

    return map_text(docs, "text", keep, [StructField("score", DoubleType()),
                                         StructField("offending", ArrayType(sentence))], compute)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from at most ``TRAINING_ROWS`` labels outside one fold of four."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    model = fit(labelled_texts(docs, labels, "toxic", TRAINING_ROWS))
    return with_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")
