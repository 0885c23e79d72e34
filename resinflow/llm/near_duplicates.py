"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Texts with equal n-gram sets form one class. Every class lists its n-grams
rarest first; two classes can only be similar enough if they share one of the
first few. Candidates from those prefixes pass a length and a positional bound,
then a bound from how their sets spread over hash ranges, and each surviving
pair is compared once on the full sets.

Large groups of near copies would make every pair of their members a
candidate. So classes are first compared with three classes alone for each
shared prefix n-gram: its smallest, its largest and the one that shares most; afterwards only pairs that are not yet
connected are candidates. That loses no component, as a link inside one adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resinflow.llm.components import components, stored
from resinflow.llm.textcodes import gram_codes, span_codes, text_blocks, word_spans
from resinflow.sources.tables import read_table

SLOTS = 1 << 18
NO_ID = -(1 << 63)


def gram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted codes. A shorter text has its whole
    word sequence as one n-gram; a null text or one without words has none."""
    for _, _, data, bounds in text_blocks(column):
        starts, ends, first = word_spans(data, bounds)
        codes = span_codes(data, starts, ends)
        grams = gram_codes(codes, words)
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(grams[low:high - words + 1] if high - low >= words else gram_codes(codes[low:high], high - low)
                            if high > low else grams[:0])


def rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How many n-grams of the documents fall into each of ``SLOTS`` hash slots: near enough for an order by rarity.

    Any order gives the same result; this one keeps common n-grams out of prefixes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                starts, ends, _ = word_spans(data, bounds)
                grams = gram_codes(span_codes(data, starts, ends), words)
                seen += np.bincount((grams % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], names=["slot", "n"])

    counts = (docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
              .toArrow())
    table = np.zeros(SLOTS, dtype=np.int64)
    table[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return table


def _spread(grams: np.ndarray) -> bytes:
    """How many of a set's codes lie in each of equal ranges, two to four a range on average; hashed codes never fill a byte."""
    bits = max(0, (len(grams) // 2).bit_length() - 1)
    return np.bincount(((grams >> np.uint64(32)) >> np.uint64(32 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


def _most_shared(left: bytes, right: bytes) -> int:
    """The most codes that two sets with these spreads can have in common."""
    counts = [np.frombuffer(spread, np.uint8) for spread in (left, right)]
    ranges = min(map(len, counts))
    return int(np.minimum(*(c.reshape(ranges, -1).sum(axis=1, dtype=np.int64) for c in counts)).sum())


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, ``class`` (equal for equal sets), rarest-first ``prefix`` and ``spread`` over hash ranges."""
    common = docs.sparkSession.sparkContext.broadcast(rarity(docs, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, prefixes, spreads = [], [], [], []
            for grams in gram_sets(batch.column("text"), words):
                size = len(grams)
                length = size - -(-percent * size // 100) + 1 if size else 0
                order = np.argsort(common.value[(grams % np.uint64(SLOTS)).astype(np.int64)], kind="stable")[:length]
                sizes.append(size)
                classes.append(_class_of(grams))
                prefixes.append(grams[order].view(np.int64))
                spreads.append(_spread(grams))
            ends = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), pa.array(spreads, pa.binary())],
                names=["doc_id", "n", "class", "prefix", "spread"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n long, class long, prefix array<long>, spread binary")


def _similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (class codes ``a``, ``b``) whose full sets are similar enough."""
    about = classes.select("class", "n", "spread", "doc_id")
    for side in ("a", "b"):
        pairs = pairs.join(about.select(*(F.col(c).alias(side if c == "class" else f"{side}_{c}") for c in about.columns)), side)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a_n, b_n, a_spread, b_spread = (batch.column(name).to_pylist() for name in ("a_n", "b_n", "a_spread", "b_spread"))
            keep = [(100 + percent) * _most_shared(left, right) >= percent * (n + m)
                    for n, m, left, right in zip(a_n, b_n, a_spread, b_spread)]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b", "a_doc_id", "b_doc_id"])

    pairs = stored(pairs.mapInArrow(bounded, "a long, b long, a_doc_id long, b_doc_id long"), "pairs")
    # Written first, so that Spark knows how few ids these are before it decides whether to shuffle the texts.
    wanted = stored(pairs.select(F.explode(F.array("a_doc_id", "b_doc_id")).alias("doc_id")).distinct(), "wanted")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_class_of(grams), grams.tobytes()) for grams in gram_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.binary())], names=["class", "grams"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    full = texts.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(sets, "class long, grams binary")
    full = full.dropDuplicates(["class"])
    compared = pairs.select("a", "b")
    for side in ("a", "b"):
        compared = compared.join(full.select(F.col("class").alias(side), F.col("grams").alias(f"{side}_grams")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("a_grams"), batch.column("b_grams")):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return compared.mapInArrow(compare, "a long, b long")


def _class_of(grams: np.ndarray) -> int:
    """A code for a set of n-grams; 0 for the empty one."""
    return int(np.add.reduce(grams * (grams | np.uint64(1))).astype(np.int64)) if len(grams) else 0


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when ``percent`` of their joint n-grams are common to
    both; a component's id is the smallest document id in it. Documents without
    words link with nothing. Rows that share an id but not their text count as
    different documents; null ids never name a component unless they are all it has.
    """
    signed = stored(_signatures(docs, words, percent), "signatures")
    first = F.coalesce("doc_id", F.lit(NO_ID))
    classes = stored(signed.where("n > 0").groupBy("class").agg(
        F.min(first).alias("doc_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.first("spread").alias("spread")), "classes")
    places = classes.select("class", "n", F.posexplode("prefix").alias("at", "gram"))
    repeated = places.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1").select("gram")
    shared = stored(places.join(repeated, "gram"), "shared")

    # An original shares more of its n-grams than its altered copies do, so it is the likeliest to link with them all.
    wide = shared.select("gram", "class").join(shared.groupBy("class").agg(F.count("*").alias("wide")), "class")
    chosen = wide.groupBy("gram").agg(F.array(F.min("class"), F.max("class"), F.max(F.struct("wide", "class"))["class"]).alias("chosen"))
    ends = shared.select("gram", "class").join(chosen, "gram").select("class", F.explode("chosen").alias("b")).where("class <> b")
    near = stored(_similar(ends.select(F.greatest("class", "b").alias("a"), F.least("class", "b").alias("b")).distinct(),
                           classes, docs, words, percent), "near")
    grouped = components(near)
    sizes = grouped.groupBy("root").agg(F.count("*").alias("size"))
    grouped = stored(grouped.join(sizes, "root").withColumnRenamed("node", "class"), "grouped")

    rows = shared.select("gram", "class", "n", "at").join(grouped, "class", "left").select(
        "gram", "class", "n", "at", F.coalesce("root", "class").alias("root"), F.coalesce("size", F.lit(1)).alias("size"))
    rows = stored(rows, "rows")
    largest = rows.groupBy("gram").agg(F.max(F.struct("size", "root")).alias("most"), F.min("root").alias("low"),
                                       F.max("root").alias("high")).where("low <> high").select("gram", "most.root")
    rows = rows.join(largest.withColumnRenamed("root", "main"), "gram")
    x, y = (rows.select("gram", *(F.col(c).alias(f"{side}_{c}") for c in ("class", "n", "at", "root", "main")))
            for side in "xy")
    need = (F.col("x_n") + F.col("y_n")) * percent
    # Similar sets already qualify at the first n-gram they share, where all that they have in common still lies ahead.
    most = F.least(F.col("x_n") - F.col("x_at"), F.col("y_n") - F.col("y_at")) * (100 + percent)
    apart = (x.where("x_root <> x_main").join(y, "gram")
             .where((F.col("x_root") != F.col("y_root"))
                    & ((F.col("y_root") == F.col("y_main")) | (F.col("x_class") > F.col("y_class")))
                    & (100 * F.least("x_n", "y_n") >= percent * F.greatest("x_n", "y_n")) & (most >= need))
             .select(F.greatest("x_class", "y_class").alias("a"), F.least("x_class", "y_class").alias("b")).distinct())
    late = _similar(apart, classes, docs, words, percent)
    links = grouped.select(F.col("class").alias("a"), F.col("root").alias("b")).unionByName(late)

    rooted = signed.select("doc_id", "n", "class").join(
        components(links).select(F.col("node").alias("class"), "root"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))
    least = rooted.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with only the one of smallest id left of each near-duplicate group.

    Repeated rows are one document. All columns are kept.
    """
    groups = near_duplicate_groups(docs, words, percent)
    leaders = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_leader")).distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return (docs.join(leaders, F.col("doc_id").eqNullSafe(F.col("_leader")), "left_semi")
            .withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)
