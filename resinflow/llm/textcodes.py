"""Word and character codes of Arrow text columns, computed in bulk with numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters; A-Z count as a-z. Words are named by 64-bit codes, so that tasks
count, compare and shuffle fixed-size integers instead of strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every other."""
    codes = codes ^ (codes >> np.uint64(31))
    codes = codes * np.uint64(0x9E3779B97F4A7C15)
    codes = codes ^ (codes >> np.uint64(29))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole rows of about ``size`` bytes.

    Yields the first row, the row after the last, the UTF-8 bytes and the
    rows' bounds in them. A null counts as empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray,
               is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends (in bytes) of all words, and each row's first word index.

    ``bounds`` are the rows' bounds in ``data``; the last result has one entry
    more than there are rows.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word may end and another begin where two rows meet
    opens[joined] = True
    closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, bounds)


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for the bytes of every span; spans are in order and do not overlap."""
    codes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * _power_table(_BASE, high - low)[:high - low], out=sums[1:])
        begins = starts[at:to] - low
        codes[at:to] = mix((sums[ends[at:to] - low] - sums[begins])
                           * _power_table(_INVERSE, high - low)[begins])
        at = to
    return codes


def gram_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A code for every run of ``size`` consecutive word codes (``len(words) - size + 1`` of them)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    codes = np.full(count, size, dtype=np.uint64)
    for step in range(size):
        codes = codes * _BASE + words[step:step + count]
    return mix(codes)


def map_text(docs: DataFrame, text: str, keep: list[str], fields: list[StructField],
             compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """One row out for each row in: the ``keep`` columns and what ``compute``
    makes of the text column. A kept column named like a new one gives way to it."""
    new = {field.name for field in fields}
    keep = [name for name in keep if name not in new]
    schema = StructType([docs.schema[name] for name in keep] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays(kept + compute(batch.column(text)), names=names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
