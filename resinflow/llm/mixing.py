"""Mixing documents so that the domains' shares of all tokens meet targets.

A classifier trained on a labelled table says how far each document belongs to
each domain. Every document then gets a nonnegative rate, how often it is to
occur in the mix. Projected gradient steps, each one pass over all documents,
bring the expected tokens per domain to the targets in the least-squares sense
while moving rates away from 1 only as far as needed. A rate depends on the
document's memberships alone, so the steps taken so far describe all rates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from resinflow.llm.components import stored
from resinflow.llm.labels import drawn
from resinflow.llm.textcodes import map_text, span_codes, text_blocks, word_spans
from resinflow.sources.tables import read_table

BUCKETS = 1 << 16
LABELLED_ROWS = 20000
STEPS = 25


@dataclass
class Mixer:
    """``weights``: log-likelihood of a word bucket in each domain; ``steps``: the gradient of each step taken."""

    domains: list[str]
    weights: np.ndarray
    prior: np.ndarray
    steps: list[np.ndarray] = field(default_factory=list)

    def memberships(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and domain posteriors of each text; a text without words gets the prior.

        Evidence counts by the square root of the length, as neighbouring words are no independent witnesses.
        """
        count = np.zeros(len(column), dtype=np.int64)
        chance = np.tile(self.prior, (len(column), 1))
        for first, last, data, bounds in text_blocks(column):
            starts, ends, rows = word_spans(data, bounds)
            words = (span_codes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
            count[first:last] = np.diff(rows)
            scale = np.sqrt(np.maximum(count[first:last], 1))
            row = np.repeat(np.arange(last - first), np.diff(rows))
            for k in range(len(self.domains)):
                chance[first:last, k] += np.bincount(row, self.weights[words, k], last - first) / scale
        chance = np.exp(chance - chance.max(axis=1, keepdims=True)) if len(self.domains) else chance
        return count, chance / chance.sum(axis=1, keepdims=True) if len(self.domains) else chance

    def rates(self, chance: np.ndarray) -> np.ndarray:
        rate = np.ones(len(chance))
        for step in self.steps:
            rate = np.maximum(0, rate - chance @ step)
        return rate


def train_classifier(labelled: DataFrame) -> Mixer:
    """Learn from a DataFrame of ``text`` and ``domain`` how words are spread over domains.

    Rows without a domain are ignored. Without any, there are no domains and every rate is 1.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("domain").to_pylist(), dtype=object)
            for first, last, data, bounds in text_blocks(batch.column("text")):
                starts, ends, rows = word_spans(data, bounds)
                words = (span_codes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
                of_word = np.repeat(names[first:last], np.diff(rows))
                for name in set(names[first:last]):
                    seen = np.bincount(words[of_word == name], minlength=BUCKETS)
                    found = np.flatnonzero(seen)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found),
                                                      pa.array(seen[found])], names=["domain", "word", "n"])

    counts = (labelled.where("domain is not null").mapInArrow(count, "domain string, word long, n long")
              .groupBy("domain", "word").agg(F.sum("n").alias("n")).toArrow())
    domains = sorted(set(counts["domain"].to_pylist()))
    table = np.full((BUCKETS, len(domains)), 0.1)
    places = np.searchsorted(np.array(domains, dtype=object), np.array(counts["domain"].to_pylist(), dtype=object)) \
        if domains else np.zeros(0, np.int64)
    table[counts["word"].to_numpy(), places] += counts["n"].to_numpy()
    total = table.sum(axis=0)
    return Mixer(domains, np.log(table / total), np.log(total / max(total.sum(), 1)))


def fit_rates(docs: DataFrame, mixer: Mixer, targets: dict[str, float] | None = None) -> Mixer:
    """Find the rates whose expected tokens per domain meet ``targets`` (shares by domain).

    By default a domain's target follows its present share to the power 0.7,
    which lifts small domains gently. Domains that no document belongs to are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(mixer)
    size = len(mixer.domains)
    if not size:
        return mixer
    belongs = stored(map_text(docs, "text", [], [StructField("n", LongType()), StructField("chance", ArrayType(DoubleType()))],
                              lambda column: _as_columns(*shared.value.memberships(column))), "memberships")

    def expected(current: Mixer) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                chance = batch.column("chance").flatten().to_numpy().reshape(-1, size)
                total += (current.rates(chance) * batch.column("n").to_numpy()) @ chance
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], names=["k", "tokens"])

        rows = belongs.mapInArrow(add, "k int, tokens double").groupBy("k").agg(F.sum("tokens")).collect()
        result = np.zeros(size)
        for k, tokens in rows:
            result[k] = tokens
        return result

    mixer = Mixer(mixer.domains, mixer.weights[:0], mixer.prior)
    start = expected(mixer)
    if not start.sum():
        return shared.value
    share = start / start.sum()
    wanted = np.array([targets.get(name, 0.0) for name in mixer.domains]) if targets else share ** 0.7
    wanted = np.where(share > 0, wanted, 0)
    wanted /= wanted.sum()
    now = share
    for _ in range(STEPS):
        gap = np.where(share > 0, (now - wanted) / np.maximum(share, 1e-12), 0)
        if np.abs(gap).max() < 1e-3:
            break
        mixer.steps.append(gap)
        now = expected(mixer) / start.sum()
    return Mixer(mixer.domains, shared.value.weights, mixer.prior, mixer.steps)


def _as_columns(count: np.ndarray, chance: np.ndarray) -> list[pa.Array]:
    ends = np.arange(len(chance) + 1, dtype=np.int32) * chance.shape[1]
    return [pa.array(count), pa.ListArray.from_arrays(pa.array(ends), pa.array(chance.ravel()))]


def with_rates(docs: DataFrame, mixer: Mixer, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``chances`` (one per domain, in the mixer's order) and ``rate``.

    Null text counts as empty. Kept columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(mixer)

    def compute(column: pa.Array) -> list[pa.Array]:
        count, chance = shared.value.memberships(column)
        return [*_as_columns(count, chance), pa.array(shared.value.rates(chance))]

    return map_text(docs, "text", keep, [StructField("n_words", LongType()), StructField("chances", ArrayType(DoubleType())),
                                         StructField("rate", DoubleType())], compute)


def mixed(docs: DataFrame, mixer: Mixer) -> DataFrame:
    """The mix itself: each document as often as its rate says, all columns kept.

    The fraction of a rate becomes one more copy for that share of ids, chosen by a hash.
    """
    shared, columns = docs.sparkSession.sparkContext.broadcast(mixer), docs.columns
    chosen = docs.withColumn("_draw", F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30))

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = shared.value.rates(shared.value.memberships(batch.column("text"))[1])
            copies = np.floor(rate + batch.column("_draw").to_numpy()).astype(np.int64)
            for copy in range(int(copies.max(initial=0))):
                yield batch.filter(pa.array(copies > copy)).select(columns)

    return chosen.mapInArrow(repeat, docs.schema)


def fit_languages(docs: DataFrame, labelled: DataFrame) -> Mixer:
    """A mixer over the languages of ``docs``, learned from documents that the ``labelled`` table lists."""
    ids = F.broadcast(drawn(labelled.select("doc_id").where("doc_id is not null").distinct(), LABELLED_ROWS))
    return fit_rates(docs, train_classifier(docs.join(ids, "doc_id").select("text", F.col("lang").alias("domain"))))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's rate in a mix that lifts the smaller languages, told apart by at most ``LABELLED_ROWS`` documents."""
    docs = read_table(spark, tables_dir, "documents")
    return with_rates(docs, fit_languages(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
