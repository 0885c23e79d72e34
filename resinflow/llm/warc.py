"""Writing web pages to WARC archives and reading archives in parallel.

An archive is a ``.warc.gz`` file in which every record is a gzip member of
its own. A payload that occurs more than once is stored once, as a
``response``; the other pages get ``revisit`` records that refer to it.

Archives are read in byte ranges, so that one large file spreads over many
tasks. A range may begin in the middle of a record: its task looks for the
first bytes of a gzip member, takes a place for one only if a WARC header can
be decoded there, and from then on follows member after member. It reads all
records that start in its range, the last of them beyond the range's end.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.llm.components import stored
from resinflow.session import scratch_path
from resinflow.sources.tables import read_table

RANGE_BYTES = 32 << 20
CHUNK_BYTES = 1 << 18
SPREAD = 64  # tasks that the copies of one payload may spread over
BATCH_ROWS = 1000
BATCH_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, n_bytes long, n_records long"
RECORDS = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _lines(first: str, fields: dict[str, object]) -> bytes:
    """A header block; fields without a value are left out and line breaks in values are escaped."""
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "".join(line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in lines).encode() + b"\r\n"


def _address(number: int | None) -> str | None:
    return None if number is None else f"<urn:page:{number}>"


def encode_record(number: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member: a response, or with ``original`` (the id of the record that holds the payload) a revisit."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if original is not None else http + payload
    head = _lines("WARC/1.1", {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": _address(number) or "<urn:page:>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Refers-To": _address(original), "WARC-Profile": None if original is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def _number(address: str | None) -> int | None:
    digits = (address or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def decode_record(record: bytes) -> tuple[tuple, bytes]:
    """A record's row (as in ``RECORDS``) and its payload, which is empty for revisits."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    length, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload), payload_digest(payload)) != (length, digest):
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    return (_number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _number(fields.get("warc-refers-to")),
            length, digest), payload


def starts_record(data: bytes) -> bool:
    """Whether ``data`` begins with a gzip member that holds a WARC record."""
    try:
        return zlib.decompressobj(wbits=31).decompress(data, 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record at or after ``start`` and before ``end`` begins."""
    while start < end:
        file.seek(start)
        data = file.read(CHUNK_BYTES)
        at = data.find(MAGIC)
        while at >= 0 and start + at < end:
            file.seek(start + at)
            if starts_record(file.read(1024)):
                return start + at
            at = data.find(MAGIC, at + 1)
        if at >= 0 or len(data) < len(MAGIC):
            return None
        start += len(data) - len(MAGIC) + 1  # the bytes looked for may lie across two chunks
    return None


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start in a range of a file."""
    at = first_record(file, start, end)
    if at is None:
        return
    file.seek(at)
    rest = file.read(CHUNK_BYTES)
    while at < end and rest:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            at += len(rest)
            parts.append(member.decompress(rest))
            rest = member.unused_data or (b"" if member.eof else file.read(CHUNK_BYTES))
        at -= len(rest)
        yield b"".join(parts)
        rest = rest or file.read(CHUNK_BYTES)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original``: of the pages with the same payload, the largest ``page_id``; null for that page itself.

    Payloads under ``least_bytes`` are not compared. Copies of one payload are spread over up to ``SPREAD`` tasks.
    """
    keyed = pages.withColumns({"_digest": F.sha1(F.coalesce("html", F.lit("")).cast("binary")),
                               "_spread": F.pmod(F.xxhash64("page_id"), F.lit(SPREAD))})
    longest = keyed.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).groupBy("_digest", "_spread").agg(
        F.max("page_id").alias("_largest")).groupBy("_digest").agg(
        F.max("_largest").alias("_largest"), F.collect_list("_spread").alias("_spreads"))
    return keyed.join(longest.select("_digest", "_largest", F.explode("_spreads").alias("_spread")), ["_digest", "_spread"], "left") \
        .withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("_largest")), F.col("_largest"))) \
        .select(*pages.columns, "original")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url``, ``html`` and ``original``, one archive for each task with rows.

    Returns the archives' paths, sizes and numbers of records. A task that is
    run again writes a new file, and only files listed here belong to the
    result. Null html is an empty payload. ``folder`` must be shared by all executors.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        records = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            while batch is not None:
                for number, url, html, original in zip(*(batch.column(k) for k in ("page_id", "url", "html", "original"))):
                    html = html.as_buffer()
                    out.write(encode_record(number.as_py(), url.as_py(), html.to_pybytes() if html else b"", original.as_py(), date))
                records += batch.num_rows
                batch = next(batches, None)
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_bytes": [size], "n_records": [records]})

    return stored(pages.select("page_id", "url", "html", "original").mapInArrow(write, ARCHIVES), "archives")


def read_archives(archives: DataFrame, payload: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of archives listed by ``path`` and ``n_bytes``, with their payload if asked for.

    A revisit has the length and digest of the payload that it refers to, but no payload of its own.
    """
    ranges = archives.where("n_bytes > 0").selectExpr("path", "n_bytes", f"explode(sequence(0L, n_bytes - 1, {range_bytes}L)) as start")
    schema = RECORDS + (", payload binary" if payload else "")
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for one in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(one["path"])
                with store.open_input_file(path) as file:
                    for record in records_in(file, one["start"], min(one["start"] + range_bytes, one["n_bytes"])):
                        row, content = decode_record(record)
                        rows.append((*row, content if row[2] == "response" else None) if payload else row)
                        held += len(content)
                        if len(rows) >= BATCH_ROWS or payload and held >= BATCH_BYTES:
                            yield _batch(rows, names, types)
                            rows, held = [], 0
        if rows:
            yield _batch(rows, names, types)

    tasks = archives.agg(F.sum(F.ceil(F.col("n_bytes") / range_bytes))).first()[0]
    return ranges.repartition(max(1, math.ceil(tasks or 1))).mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and list what the archives hold: each page's payload length and digest, and what it repeats."""
    pages = with_originals(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    records = read_archives(write_archives(pages, scratch_path(spark, "warc")))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
