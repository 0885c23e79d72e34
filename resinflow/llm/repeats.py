"""Passages that repeat across documents, found with a sparse suffix array.

Of all word suffixes only those at content-selected places are kept: where the
code of the next ``HEAD`` words is the smallest among ``STRIDE`` neighbouring
places. Equal passages select equal places, so two documents that share
``HEAD + STRIDE - 1`` (50) words in a row keep a common suffix. The suffixes of
all documents are sorted twice, by head and the words after it and by head and
the words before it, so those that share most stand together, and each match is
extended to each side as far as any other document goes along. Matches of fewer
than ``LEAST`` (50) words are not reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.llm.components import stored
from resinflow.llm.textcodes import mix, span_codes, text_blocks, word_spans
from resinflow.sources.tables import read_table

HEAD = 32
STRIDE = 19
SIDE = STRIDE - 1
LEAST = HEAD + SIDE
CODE_BYTES = 3  # of each word beside a head; two words agree by chance once in 8 million
NOWHERE = np.uint64((1 << 64) - 1)
SUFFIX = "head long, leftwards boolean, beside binary, doc_id long, at int"
MATCH = ("doc_id long, at int, leftwards boolean, reach int, copied int, part int, border int, shared int, "
         "groups array<struct<code:long,low:long,high:long>>")


def head_codes(words: np.ndarray) -> np.ndarray:
    """A code for every run of ``HEAD`` words, by doubling the run's length."""
    codes, size = words, 1
    while size < HEAD:
        codes = mix(codes[:-size] * np.uint64(0x9E3779B97F4A7C15) + codes[size:]) if len(codes) > size else codes[:0]
        size *= 2
    return codes


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:len(values) - width + size], values[width - size:]) if width > size else values


def select_places(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected word places and their heads' codes; ``first`` bounds the documents in ``words``."""
    heads = head_codes(words)
    if not len(heads):
        return np.zeros(0, np.int64), heads
    crossing = np.zeros(len(heads) + HEAD, dtype=np.int32)
    inner = first[1:-1]
    np.add.at(crossing, np.maximum(inner - HEAD + 1, 0), 1)
    np.add.at(crossing, np.minimum(inner, len(heads)), -1)
    heads = np.where(np.cumsum(crossing[:len(heads)]) > 0, NOWHERE, heads)
    edge = np.full(STRIDE - 1, NOWHERE)
    least = _sliding(np.concatenate([edge, heads, edge]), STRIDE, np.minimum)  # of each window, first to last
    places = np.flatnonzero((_sliding(least, STRIDE, np.maximum) == heads) & (heads != NOWHERE))
    return places, heads[places]


def suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes: ``head`` code, document, word place and short codes of the words beside the head.

    Each has two rows, one with the words before the head, nearest first, and one with those after it.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for low, _, data, bounds in text_blocks(batch.column("text")):
                starts, ends, first = word_spans(data, bounds)
                words = span_codes(data, starts, ends)
                places, heads = select_places(words, first)
                row = np.searchsorted(first, places, side="right") - 1
                short = (words >> np.uint64(64 - 8 * CODE_BYTES)).astype("<u4") | np.uint32(1)
                for leftwards, steps in ((True, -1 - np.arange(SIDE)), (False, HEAD + np.arange(SIDE))):
                    where = places[:, None] + steps
                    inside = (where >= first[row][:, None]) & (where < first[row + 1][:, None])
                    beside = np.where(inside, short[np.where(inside, where, 0)], 0).astype("<u4") if len(places) else np.zeros((0, SIDE), "<u4")
                    packed = np.ascontiguousarray(beside.view(np.uint8).reshape(-1, 4)[:, :CODE_BYTES])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(heads.view(np.int64)), pa.array(np.full(len(places), leftwards)),
                         pa.FixedSizeBinaryArray.from_buffers(pa.binary(CODE_BYTES * SIDE), len(places), [None, pa.py_buffer(packed)]
                                                              ).cast(pa.binary()),
                         ids.take(pa.array(row + low)), pa.array((places - first[row]).astype(np.int32))],
                        names=["head", "leftwards", "beside", "doc_id", "at"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"), "text").mapInArrow(build, SUFFIX)


def _reaches(level: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many words beside its head each sorted suffix shares with any other document, and with an earlier one by id.

    ``level`` is how many it shares with the suffix before it; -1 stands for another head, in the results for no such
    document. Also returns the first and last document of all suffixes that share 0, 1, 2... words with each.
    """
    lows, highs = np.empty((SIDE + 1, len(doc)), np.int64), np.empty((SIDE + 1, len(doc)), np.int64)
    for k in range(SIDE + 1):
        opens = np.flatnonzero(level < k)
        sizes = np.diff(np.append(opens, len(doc)))
        lows[k], highs[k] = (np.repeat(choose.reduceat(doc, opens), sizes) for choose in (np.minimum, np.maximum))
    return (lows < highs).sum(axis=0) - 1, (lows < doc).sum(axis=0) - 1, lows, highs


def _compare(table: pa.Table, part: int, opens: bool, closes: bool) -> pa.Table:
    """Matches among sorted suffixes of whole heads.

    When the table ``opens`` or ``closes`` its task, the first or last head may go on in other tasks: suffixes that may
    reach farther there are given again, with the number of words they share with the task's border, and the border
    with its groups.
    """
    head, left, doc = (table[name].to_numpy() for name in ("head", "leftwards", "doc_id"))
    new = np.concatenate(([True], (head[1:] != head[:-1]) | (left[1:] != left[:-1])))
    borders = [(1, 0)] * opens + [(2, len(head) - 1)] * closes
    at_border = [(head == head[row]) & (left == left[row]) for _, row in borders]
    kept = np.flatnonzero(np.logical_or.reduce([~new, np.append(~new[1:], False), *at_border]))  # others stand alone
    if not len(kept):
        return pa.table({name: [] for name in MATCH_SCHEMA.names}, schema=MATCH_SCHEMA)
    packed = np.frombuffer(b"".join(table["beside"].take(pa.array(kept)).to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
    codes = np.pad(packed, ((0, 0), (0, 4 - CODE_BYTES))).view("<u4").reshape(-1, SIDE)
    level = np.zeros(len(kept), np.int64)
    level[1:] = np.cumprod(codes[1:] == codes[:-1], axis=1).sum(axis=1)
    level[new[kept]] = -1
    reach, copied, lows, highs = _reaches(level, doc[kept])
    length = (codes != 0).sum(axis=1)
    reach, copied = np.minimum(reach, length), np.minimum(copied, length)
    inner = np.flatnonzero(reach >= 0)
    pieces = [(inner, 0, np.full(len(inner), -1), None)]
    for (border, row), mask in zip(borders, at_border):
        rows, own = np.flatnonzero(mask[kept]), int(np.searchsorted(kept, row))
        shared = np.minimum(np.cumprod(codes[rows] == codes[own], axis=1).sum(axis=1), length[rows])
        open_ended = (np.minimum(reach, copied)[rows] < shared) | (rows == own)  # beyond the border nothing is longer for others
        rows, shared = rows[open_ended], shared[open_ended]
        code, groups = mix(head[row:row + 1].view(np.uint64) + np.uint64(left[row])), []
        for k in range(SIDE + 1):
            groups.append({"code": int(code.view(np.int64)[0]), "low": int(lows[k, own]), "high": int(highs[k, own])})
            code = mix(code * np.uint64(0x9E3779B97F4A7C15) + codes[own, min(k, SIDE - 1)])
        pieces.append((rows, border, shared, (int(np.searchsorted(rows, own)), groups)))
    tables = []
    for rows, border, shared, summary in pieces:
        groups = [None] * len(rows)
        if summary:
            groups[summary[0]] = summary[1]
        tables.append(pa.table([doc[kept[rows]], table["at"].to_numpy()[kept[rows]], left[kept[rows]], reach[rows], copied[rows],
                                np.full(len(rows), part), np.full(len(rows), border), shared, pa.array(groups, MATCH_SCHEMA.field("groups").type)],
                               names=MATCH_SCHEMA.names).cast(MATCH_SCHEMA))
    return pa.concat_tables(tables)


MATCH_SCHEMA = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("leftwards", pa.bool_()), ("reach", pa.int32()),
                          ("copied", pa.int32()), ("part", pa.int32()), ("border", pa.int32()), ("shared", pa.int32()),
                          ("groups", pa.list_(pa.struct([("code", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])))])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for every document that shares a passage with another: ``doc_id``, ``spans`` and ``copies``.

    Spans are word places (``start`` inclusive, ``end`` exclusive) in order,
    joined where they overlap. ``copies`` has only what an earlier document, by
    id, holds as well: cutting them leaves each passage once.
    Rows that repeat a document's id and text do not count as another document.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted suffixes in; matches out, and suffixes that may reach farther in other tasks."""
        held: list[pa.RecordBatch] = []
        part, opens = TaskContext.get().partitionId(), True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch])
            head = table["head"].to_numpy()
            last = int(np.searchsorted(head, head[-1]))  # the last head may go on in the next batch
            if last:
                yield from _compare(table.slice(0, last), part, opens, False).combine_chunks().to_batches()
                opens = False
            held = table.slice(last).combine_chunks().to_batches()
        if held:
            yield from _compare(pa.Table.from_batches(held), part, opens, True).combine_chunks().to_batches()

    order = ["head", "leftwards", "beside", "doc_id", "at"]
    kept = suffixes(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(kept.mapInArrow(compare, MATCH), "matches")

    # Suffixes that share words with a task's border also count the documents on the other side of it.
    groups = found.where("groups is not null").select("part", "border", F.posexplode("groups").alias("level", "own")).select(
        "part", "border", "level", "own.*")
    whole = groups.groupBy("code").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    beyond = groups.select("part", "border", "level", "code").join(whole, "code").groupBy("part", "border").agg(
        F.sort_array(F.collect_list(F.struct("level", "low", "high"))).alias("beyond"))
    late = found.where("border > 0").drop("groups").join(F.broadcast(beyond), ["part", "border"]).select(
        "doc_id", "at", "leftwards",
        F.expr("greatest(reach, size(filter(beyond, g -> g.level <= shared AND g.low < g.high)) - 1)").alias("reach"),
        F.expr("greatest(copied, size(filter(beyond, g -> g.level <= shared AND g.low < doc_id)) - 1)").alias("copied"))
    # Left and right of each place meet, then all places of a document; one shuffle serves both.
    sides = found.where("border = 0").select(late.columns).unionByName(late).where("reach >= 0").repartition("doc_id")
    places = sides.groupBy("doc_id", "at").agg(*[F.max(F.expr(f"if({side}, {name}, {least})")).alias(f"{name}_{where}")
                                                 for name, least in (("reach", 0), ("copied", -1))
                                                 for side, where in (("leftwards", "left"), ("not leftwards", "right"))])
    span = "if({0}_left + {0}_right >= {1}, named_struct('start', at - {0}_left, 'end', at + {2} + {0}_right), null)"
    joined = places.groupBy("doc_id").agg(*[F.collect_set(F.expr(span.format(name, LEAST - HEAD, HEAD))).alias(spans)
                                            for name, spans in (("reach", "spans"), ("copied", "copies"))]).where("size(spans) > 0")
    return joined.select(F.when(F.col("doc_id") != -1 << 63, F.col("doc_id")).alias("doc_id"),
                         *(F.expr(JOIN_SPANS.format(name)).alias(name) for name in ("spans", "copies")))


JOIN_SPANS = """aggregate(array_sort({0}), cast(array() as array<struct<start:int,end:int>>), (done, x) ->
    if(size(done) > 0 and element_at(done, -1).end >= x.start,
       concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                                                                 'end', greatest(element_at(done, -1).end, x.end)))),
       concat(done, array(named_struct('start', x.start, 'end', x.end)))))"""


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
