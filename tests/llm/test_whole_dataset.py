"""Manifest, web archives and resampling on small made-up rows, against plain recomputations."""

import base64
import hashlib
import io
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from resinflow.llm import importance, merkle, warc

DOCUMENTS = "doc_id long, source string, leaf string, root string, score string"  # the last two clash with results


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and each leaf's siblings (before, after) from the lowest level up."""
    paths = [[] for _ in digests]
    nodes = [(digest, [k]) for k, digest in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        nodes = [(sha("".join(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]) for run in runs]
    return nodes[0][0], paths


def test_manifest_matches_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "a": 300, "b": 17, "é": 16, "z": 257} | {f"s{k}": 1 + k % 2 for k in range(20)}
    rows = [(k, source, sha(f"{source}{k}"), "r", "s") for source, size in sizes.items() for k in range(size)]
    rows += [(5, "a", sha("repeated id"), "r", "s"), (None, "a", sha("no id"), "r", "s"), rows[40]]
    found = merkle.manifest(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), DOCUMENTS).repartition(4))
    assert found.columns == ["doc_id", "source", "leaf", "score", "subroot", "root", "path"]
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    leaves = [sorted((-1 if i is None else i, leaf) for i, source, leaf, *_ in rows if source == name) for name in names]
    trees = [plain_tree([leaf for _, leaf in own]) for own in leaves]
    root, above = plain_tree([subroot for subroot, _ in trees])
    want = sorted((number, leaf, subroot, root, below + upper) for own, (subroot, paths), upper in zip(leaves, trees, above)
                  for (number, leaf), below in zip(own, paths))
    got = found.withColumn("folded", merkle.folded("leaf", "path")).withColumn("proof", merkle.proof_digest("path")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in got) == want
    assert all(r.folded == root and r.proof == sha("".join(a + b for a, b in r.path)) for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = merkle.manifest(spark.createDataFrame([(1, None, "d", "r", "s")], DOCUMENTS)).first()
    assert (one.subroot, one.root, one.path) == ("d", "d", [])
    assert merkle.manifest(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_record_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.select(merkle.record_digest([rows.a, rows.b, rows.c])).collect()]
    assert got == [sha("1:12:é-"), sha("-1:-0:")]


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    noise = "".join(chr(rng.randrange(32, 0x3000)) for _ in range(60000))  # hardly compressible, so ranges begin inside it
    same = "<html>the same page</html>"
    texts = [same, None, "", "a\r\n\r\nb", noise, same, "WARC/1.1\r\n", noise[:30000], same, "x" * 300000]
    return [(k, f"http://example.org/{k}\r\nX: y" if k % 3 else None, text) for k, text in enumerate(texts)] + [(8, "u", same), (None, "u", same)]


@pytest.mark.parametrize("range_bytes", [700, 50000, 1 << 25])
def test_archives_give_back_all_pages(spark, pages, tmp_path, range_bytes):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(warc.with_originals(table), f"file://{tmp_path}/archives", date="2026-01-01T00:00:00Z")
    got = warc.read_archives(archives, payload=True, range_bytes=range_bytes).collect()
    last = {}
    for number, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if number is None else number)
    want = []
    for number, url, html in pages:
        data, original = (html or "").encode(), last[html or ""] if number != last[html or ""] else None
        want.append((number, url and url.replace("\r", "%0D").replace("\n", "%0A"), "response" if original is None else "revisit", original,
                     len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if original is not None else data))
    assert sorted(repr((*r[:6], r.payload and bytes(r.payload))) for r in got) == sorted(map(repr, want))


def test_short_payloads_are_not_compared_and_no_pages_give_no_records(spark, pages, tmp_path):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert warc.with_originals(table, least_bytes=27).where("original is not null").count() == 0
    none = warc.write_archives(warc.with_originals(table.limit(0)), f"file://{tmp_path}/none")
    assert warc.read_archives(none).count() == 0


def test_places_that_only_look_like_records_are_passed_over():
    record = warc.encode_record(1, None, b"payload", None, "2026-01-01T00:00:00Z")
    data = b"..." + warc.MAGIC + b"no member" + zlib.compressobj(wbits=31).flush() + warc.MAGIC + record + record
    file = pa.PythonFile(io.BytesIO(data), mode="r")
    assert [warc.decode_record(r)[1] for r in warc.records_in(file, 0, len(data))] == [b"payload"] * 2
    assert list(warc.records_in(file, len(data) - len(record) + 1, len(data))) == []


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_buckets(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % importance.BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    letters = [*"abcXYZ019 .,-\n\t\x00\x0b\x85É漢🙂"]
    return [None, "", " .. ", "one", "One", "a" * 70000 + " b", "x\ny", *("".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(300))]


def test_features_match_crc32_of_words_and_pairs():
    texts = odd_texts()
    buckets, counts = importance.text_features([(text or "").encode() for text in texts])
    ends = np.cumsum(counts)
    for text, low, high in zip(texts, ends - counts, ends):
        assert sorted(buckets[low:high].tolist()) == sorted(plain_buckets(text))


def test_resampling_matches_a_plain_recomputation(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, text, "s") for k, text in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    targets = ["xyz abc 01 b", "XYZ 漢 c", None]
    found = {r.doc_id: r for r in importance.resampled(docs, spark.createDataFrame([(t,) for t in targets], "text string")).collect()}
    counts = Counter(b for text in texts for b in plain_buckets(text))
    aims = Counter(b for text in targets for b in plain_buckets(text))
    total, aim = sum(counts.values()) + importance.BUCKETS, sum(aims.values()) + importance.BUCKETS
    scores = {}
    for k, text in enumerate(texts):
        own = plain_buckets(text)
        weight = sum(math.floor(1000 * math.log((aims[b] + 1) * total / ((counts[b] + 1) * aim))) for b in own) // max(len(own), 1)
        noise = math.floor(-1000 * math.log(-math.log((int(sha(f"7:{k}")[:8], 16) + 0.5) / 2 ** 32)))
        assert (found[k].n_features, found[k].weight, found[k].score) == (len(own), weight, weight + noise)
        if len(own) >= importance.SHORT:
            scores[k] = weight + noise
    order = sorted(scores, key=lambda k: (-scores[k], k))[:25 * len(scores) // 100]
    assert len(order) > 20 and {k: r.rank for k, r in found.items() if r.rank} == {k: n for n, k in enumerate(order, 1)}


def test_resampling_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(none, none).count() == 0
    assert {r.rank for r in importance.resampled(spark.createDataFrame([(None, None), (1, "a")], none.schema), none).collect()} == {None}
