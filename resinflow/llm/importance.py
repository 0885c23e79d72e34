"""Resampling documents towards a target distribution of words and word pairs.

Every run of one or two words is a feature, and falls into one of ``BUCKETS``
buckets by the crc32 of its bytes. A bucket's gain is the log ratio of its
share in the target texts to its share in the documents; a document's weight is
the mean gain of its features. Adding random noise of the right shape to the
weights and taking the highest sums draws documents without replacement, with
chances in proportion to their importance.

Words are looked up by an Aho-Corasick automaton. Its dictionary holds the
distinct words of a block of texts, each between two spaces, with its crc32 and
length. One scan of the block then gives all words' crc32 values in order, and
those of pairs follow from two neighbours without reading their bytes again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from resinflow.llm.components import stored
from resinflow.llm.textcodes import map_text, text_blocks
from resinflow.sources.tables import read_table

BUCKETS = 10000
BLOCK_BYTES = 8 << 20
SHORT = 39  # features of a text of 20 words
NOISE_RANGE = 1 << 32

# Letters a-z, digits and all bytes of other characters are kept, A-Z count as a-z, the rest separates words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_END = -1  # payload of the mark between two texts


def _steps(polynomial: int = 0xEDB88320) -> list[np.ndarray]:
    """For each power of two, tables that move a crc32 value over as many zero bytes, one table for each of its bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(polynomial), one >> 1)
    values = np.arange(256, dtype=np.uint32)
    table = np.stack([one, values, values << 8, values << 16])  # one zero byte: the lowest byte is looked up, the rest moves down
    tables = [table]
    for _ in range(31):
        tables.append(np.stack([_moved(_moved(values << np.uint32(8 * k), tables[-1]), tables[-1]) for k in range(4)]))
    return tables


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_STEPS = _steps()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """crc32 of each left text followed by the right one, from the crc32 of both and the right one's length in bytes."""
    left = left.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        left[at] = _moved(left[at], _STEPS[power])
    return left ^ right


def scan_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """crc32 and length of all words of the texts in order, and each text's number of words."""
    scanned = b" " + b" \n ".join(text.translate(_WORD_BYTES) for text in texts) + b" \n "
    words = ahocorasick.Automaton()
    for word in set(scanned.split()):
        words.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    words.add_word(" \n ", _END)
    words.make_automaton()
    found = np.fromiter(map(itemgetter(1), words.iter(scanned.decode("latin-1"))), np.int64)
    ends = np.flatnonzero(found == _END)
    found = found[found != _END]
    return found.astype(np.uint32), found >> 32, np.diff(ends - np.arange(len(ends)), prepend=0)


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word and of the pair that it begins, text after text, and each text's number of features."""
    crc, lengths, counts = scan_words(texts)
    spaced = joined_crc(crc[:-1], np.full(max(len(crc) - 1, 0), _SPACE), np.ones(max(len(crc) - 1, 0), np.int64))
    buckets = np.empty(2 * len(crc), np.uint16)
    buckets[::2] = crc % BUCKETS
    buckets[1:-1:2] = joined_crc(spaced, crc[1:], lengths[1:]) % BUCKETS
    last = np.cumsum(counts)[counts > 0] - 1  # a text's last word begins no pair
    return np.delete(buckets, 2 * last + 1), np.maximum(2 * counts - 1, 0)


def with_features(texts: DataFrame, keep: list[str]) -> DataFrame:
    """``n_features`` and ``buckets`` (two bytes for each feature) of every text; null and wordless texts have none."""
    def features(column: pa.Array) -> list[pa.Array]:
        counts, packed = [np.zeros(0, np.int64)], [pa.array([], pa.binary())]
        for _, _, data, bounds in text_blocks(column, BLOCK_BYTES):
            raw = data.tobytes()
            buckets, count = text_features([raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
            bounds = np.concatenate([[0], np.cumsum(2 * count)]).astype(np.int32)
            packed.append(pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(bounds), pa.py_buffer(buckets)]))
            counts.append(count)
        return [pa.array(np.concatenate(counts)), pa.concat_arrays(packed)]

    return map_text(texts, "text", keep, [StructField("n_features", LongType()), StructField("buckets", BinaryType())], features)


def _buckets(column: pa.Array) -> np.ndarray:
    """The buckets of all rows in one array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs; every task adds up its own rows first, so at most ``BUCKETS`` sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_buckets(batch.column(0)), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(BUCKETS, np.int64)
    found[counts["bucket"]] = counts["n"]
    return found


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the targets to that in the documents, rounded down."""
    all_documents, all_targets = float(documents.sum() + BUCKETS), float(targets.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_targets)))
                     for s, t in zip(documents.tolist(), targets.tolist())], np.int64)


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``weight``, their mean gain rounded down, which is 0 where there are none."""
    schema = features.drop("buckets").withColumn("weight", F.lit(0).cast("long")).schema

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n_features").to_numpy(zero_copy_only=False)
            running = np.concatenate([[0], np.cumsum(gains[_buckets(batch.column("buckets"))])])
            ends = np.cumsum(counts)
            sums = running[ends] - running[ends - counts]
            kept = [batch.column(name) for name in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums // np.maximum(counts, 1))], names=schema.names)

    return features.mapInArrow(weigh, schema)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(float(NOISE_RANGE)))))


def resampled(docs: DataFrame, targets: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of all documents; the undrawn ones have no rank.

    Of the texts with 20 words or more, ``percent`` in a hundred are drawn, those
    with the highest scores; ties go to the smaller id. Repeated rows are drawn
    one by one. Ranks need no common sort: scores are whole numbers of a narrow
    range, so the documents above each are counted first and only equal scores are sorted.
    """
    features = stored(with_features(docs, ["doc_id"]), "features")
    gains = bucket_gains(bucket_counts(features), bucket_counts(with_features(targets, [])))
    scored = stored(with_weights(features, gains).withColumn("score", F.col("weight") + noise("doc_id", seed)), "scores")
    long = F.col("n_features") >= SHORT
    levels = scored.where(long).groupBy("score").agg(F.count("*").alias("_n"))
    levels = levels.select("score", (F.sum("_n").over(Window.orderBy(F.desc("score"))) - F.col("_n")).alias("_above"),
                           F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
    drawn = scored.where(long).join(F.broadcast(levels.where("_above < _drawn")), "score") \
        .withColumn("rank", F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id")))
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")).alias("rank")
    rest = scored.where(~long).unionByName(scored.where(long).join(F.broadcast(levels.where("_above >= _drawn")), "score").select(columns))
    return drawn.select(*columns, rank).unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the longer ``documents`` so that their words resemble those of ``benchmark``."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
