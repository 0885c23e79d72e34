"""Each operator on small made-up rows, odd ones among them, against plain recomputations."""

import bisect
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from resinflow.llm import (attention, bpe, fingerprints, language_model, mixing, near_duplicates, near_vectors,
                           personal_data, quality, repeats, toxicity)
from resinflow.llm.components import components

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("dan", "fel", "gor", "hin", "jup", "")]
SCHEMA = "doc_id long, text string, score string, rate string"  # the last two clash with results


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = prose(1, 200)
    rows = [base, base + " extra", base.upper(), None, "", "  ", "one", "one", "x" * 5000, prose(2, 3000), "é ü 漢字 🙂"]
    rows += [prose(k, 60) for k in range(10, 20)]
    rows.append(prose(30, 20) + " " + " ".join(base.split()[40:110]) + " " + prose(31, 20))
    rows = [(k, text, "s", "r") for k, text in enumerate(rows)]
    return [*rows, rows[0], (None, "no id", "s", "r")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 140)}
    assert len(found) == 71


def _sets(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = [(row[0], _sets(row[1], 4)) for row in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    want = sorted(((i, len(s), sets[root[k]][0]) for k, (i, s) in enumerate(sets)), key=repr)
    got = near_duplicates.near_duplicate_groups(docs, words=4, percent=85).collect()
    assert sorted((tuple(r) for r in got), key=repr) == want
    left = near_duplicates.without_near_duplicates(docs, words=4, percent=85)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted({c for i, _, c in want if i is not None})
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_repeated_passages_are_found_and_others_left_alone(docs, none):
    found = {r.doc_id: r for r in repeats.repeated_passages(docs).collect()}
    assert set(found) == {0, 1, 2, 21}
    assert found[21].spans == [(20, 90)] and found[21].copies == [(20, 90)]
    assert found[0].spans == [(0, 200)] and found[0].copies == []
    assert repeats.repeated_passages(none).count() == 0


def test_fingerprints_of_edited_texts(docs, texts, none):
    rows = sorted({row[:2] for row in texts}, key=lambda row: -1 if row[0] is None else row[0], reverse=True)
    want = {}
    for k, (number, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        want[number] = (len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest())
    got = fingerprints.edited_fingerprints(docs).collect()
    assert len(got) == len(texts)
    assert all(want[r.doc_id] == (r.n_chars, r.edited_sha256) and 0 <= r.near_edited <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[6].fingerprint == by_id[7].fingerprint and by_id[6].near_next < 1
    assert by_id[9].near_edited > 0.15 > by_id[9].near_next
    assert fingerprints.edited_fingerprints(none).count() == 0


def test_encoding_is_exact_and_decodes(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    rows = bpe.with_token_ids(docs, path, ["doc_id", "text"]).collect()
    coder = bpe.read_vocabulary(path).coder
    for text, ids in [(r.text or "", r.ids) for r in rows] + [
            (t, np.frombuffer(coder.encode(t), "<u4").tolist()) for t in ("<|endoftext|>a  b\n\n c's", "\x1c\x85 ²½x9", "   ")]:
        assert list(ids) == reference.encode(text, add_special_tokens=False).ids
        assert coder.decode(np.array(ids, "<u4").tobytes()) == text
    assert bpe.with_token_digests(none, path, ["doc_id"]).count() == 0


def test_personal_data_spans(spark, none):
    # All names, numbers and credentials here are made up.
    rows = [(k, f"{prose(k, 5)} password=ab12cd34ef56{k:04d} and mail a.b@x{k}.example.org now, version 3.") for k in range(30)]
    rows += [(40, "ip 1.2.3.4 not 1.2.3.999, card 4111 1111 1111 1111, call +1 (555) 010-9999"), (41, None), (42, ""),
             (43, "9" * 20000 + "@")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chances = personal_data.fit(docs)
    found = {r.doc_id: r for r in personal_data.with_spans(docs, chances, ["doc_id"]).collect()}
    assert (found[40].n_ip, found[40].n_card, found[40].n_phone) == (1, 1, 1)
    assert found[40].spans.startswith("ip:3:10,card:")
    assert found[41].spans == found[42].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.with_masked_text(docs, chances).collect()}
    assert masked[3] == f"{prose(3, 5)} password=<SECRET> and mail <EMAIL> now, version 3."
    assert masked[41] is None
    assert not personal_data.fit(none).chances.any()


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 8))
    points = np.concatenate([points, points[:20] + rng.normal(size=(20, 8)) * 0.15, points[:5], 3 * points[:1]])
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, []), (905, [1.0, 2.0])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(points))
    for _ in root:
        root = np.array([root[row].min() for row in near])
    want = [(k, int(near[k].sum()) - 1, int(root[k]), k == root[k]) for k in range(len(points))]
    want += [(k, 0, k, True) for k, _ in odd]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in near_vectors.near_vector_groups(vectors).collect()) == want
    assert near_vectors.near_vector_groups(vectors.limit(0)).count() == 0


def test_tree_traversal_matches_all_pairs():
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(12, 6)), 100, axis=0) + rng.normal(size=(1200, 6)) * 0.1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = near_vectors.cover_tree(points, np.arange(1200), points[0])
    near, _ = near_vectors.near_pairs(points, np.ones(1200, np.int64), tree, tree, 0.95)
    assert tree.children and (near == (points @ points.T >= 0.95).sum(axis=1)).all()


def test_classifiers_learn_and_take_odd_rows(spark, docs, none, texts):
    bad = [(prose(k, 80).upper().replace(" ", "!! "), 0) for k in range(60)]
    good = [(prose(k, 80), 1) for k in range(100, 160)]
    model = quality.fit(spark.createDataFrame(bad + good, "text string, label int"))
    held = spark.createDataFrame([(1, prose(500, 80)), (0, prose(501, 80).upper().replace(" ", "!! "))], "doc_id long, text string")
    assert all((r.score > 0.5) == r.doc_id for r in quality.with_quality(held, model, ["doc_id"]).collect())
    assert quality.with_quality(docs, model, docs.columns).where("score between 0 and 1").count() == len(texts)

    # An invented insult stands for the offending words.
    toxic = [(prose(k, 60) + ". You zargle! " + prose(k + 1, 60), 1) for k in range(60)]
    calm = [(prose(k, 60) + ". " + prose(k + 1, 60), 0) for k in range(200, 300)]
    model = toxicity.fit(spark.createDataFrame(toxic + calm, "text string, label int"), epochs=100)  # of one step each
    held = spark.createDataFrame([(1, prose(700, 40) + ". Zargle they said."), (0, prose(701, 80))], "doc_id long, text string")
    rows = {r.doc_id: r for r in toxicity.with_toxicity(held, model, ["doc_id"]).collect()}
    assert rows[1].score >= toxicity.THRESHOLD > rows[0].score
    assert [s.start for s in rows[1].offending] == [len(prose(700, 40)) + 2] and not rows[0].offending
    assert toxicity.with_toxicity(docs, model, docs.columns).where("score between 0 and 1").count() == len(texts)
    empty = none.selectExpr("text", "1 as label")
    assert quality.fit(empty).bias == 0 and toxicity.fit(empty).bias < 0


def test_mixing_meets_targets(spark, docs, none, texts):
    rows = [(k, " ".join(f"{'ab'[k % 4 == 0]}{w}" for w in prose(k, 50).split()), "ab"[k % 4 == 0]) for k in range(200)]
    own = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixer = mixing.fit_rates(own, mixing.train_classifier(own), {"a": 0.5, "b": 0.5})
    rates = mixing.with_rates(own, mixer, ["domain"]).groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_words")).alias("n"))
    a, b = (r.n for r in rates.orderBy("domain").collect())
    assert abs(a - b) < 0.02 * (a + b) and abs(a + b - 10000) < 300
    assert mixing.with_rates(docs, mixer, docs.columns).where("rate >= 0").count() == len(texts)
    assert mixing.mixed(docs, mixer).columns == docs.columns
    alone = mixing.fit_rates(none, mixing.train_classifier(none.selectExpr("text", "score as domain")))
    assert {r.rate for r in mixing.with_rates(docs, alone, []).collect()} == {1.0}


@pytest.fixture(scope="module")
def small_attention():
    rng = np.random.default_rng(1)
    opens = np.arange(attention.SYMBOLS) % 3 == 0
    classes = attention.sort_into_classes(rng.integers(0, 9, attention.SYMBOLS), opens)
    return attention.initial(classes), classes, opens


def test_attention_scores_do_not_depend_on_the_windows_beside(small_attention):
    flat, classes, _ = small_attention
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, attention.SYMBOLS, n) for n in (1, 100, 24, 25)]
    bounds = np.cumsum([0, *map(len, parts)])
    joint, _ = attention.score_symbols(flat, classes, np.concatenate(parts), bounds)
    alone = [attention.score_symbols(flat, classes, part, np.array([0, len(part)]))[0] for part in parts]
    assert len(joint) == 150 and np.allclose(joint, np.concatenate(alone), atol=1e-4)


def test_chances_of_all_symbols_add_up_and_so_do_those_that_open_a_word(small_attention):
    flat, classes, opens = small_attention
    for context in ([], [5, 77, 3000], list(range(40))):
        ends = [np.array([*context, symbol]) for symbol in range(attention.SYMBOLS)]
        logs, opening = attention.score_symbols(flat, classes, np.concatenate(ends), np.arange(len(ends) + 1) * (len(context) + 1))
        chances = np.exp(logs[len(context)::len(context) + 1])
        assert abs(chances.sum() - 1) < 1e-3 and abs(chances[opens].sum() - np.exp(opening[len(context)])) < 1e-3


def test_gradient_matches_small_steps(small_attention):
    flat, classes, _ = small_attention
    windows = np.random.default_rng(2).integers(0, attention.SYMBOLS, (4, attention.WINDOW + 1))
    counted, gradient = np.ones((4, attention.STRIDE), bool), np.zeros_like(flat)
    attention.log_chances(flat, classes, windows, counted, gradient)
    for place in (*range(attention.SIZE - 5, attention.SIZE), attention.OUTPUTS.start + 7, attention.OUTPUTS.start - 3, int(windows[0, 20]) * attention.DIM):
        losses = []
        for step in (-0.01, 0.01):
            moved = flat.copy()
            moved[place] += step
            losses.append(-attention.log_chances(moved, classes, windows)[0].mean())
        assert abs((losses[1] - losses[0]) / 0.02 - gradient[place]) < 1e-3


def test_language_scores_match_smoothed_counts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    training = docs.where("doc_id % 3 > 0")
    words = {row[0]: [*(row[1] or "").encode().lower().split(), None] for row in texts}
    seen = [w for row in texts if row[0] is not None and row[0] % 3 for w in words[row[0]]]
    scores = language_model.language_scores(docs, training, path).collect()
    assert len(scores) == len(texts)
    for r in scores:
        own = words[r.doc_id]
        base = sum(np.log10((seen.count(w) + 0.1) / (len(seen) + 0.1 * (len(set(seen)) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), len(seen))
        assert abs(r.base_score - base) < 1e-6 * abs(base) and r.score < 0


def test_language_scores_do_not_depend_on_where_words_are_looked_up(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model = language_model.fit(docs, path)
    monkeypatch.setattr(language_model, "fit", lambda *_: model)
    in_tasks = language_model.language_scores(docs, docs, path).orderBy("doc_id", "score").collect()
    monkeypatch.setattr(language_model, "FREQUENT", 1)  # no word is so frequent: all go through the join
    joined = language_model.language_scores(docs, docs, path).orderBy("doc_id", "score").collect()
    assert np.allclose([r.score for r in joined], [r.score for r in in_tasks], rtol=1e-6)


def test_the_language_model_learns_from_every_word(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(k, prose(k, 300)) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    symbols = language_model.choose_symbols(docs, path)
    monkeypatch.setattr(language_model, "PART_WORDS", 70)
    monkeypatch.setattr(language_model, "PART_BYTES", 500)
    parts = list(language_model.spelt_parts(docs.toArrow()["text"], symbols.known))
    assert len(parts) > 4 and b"".join(map(b"".join, parts)) == b"".join(symbols.known.spell(t.encode().split()) for _, t in rows)


def test_the_language_model_splits_a_repeated_word_into_subwords_once(docs, monkeypatch):
    symbols = language_model.choose_symbols(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known, spell, split = symbols.known, symbols.known.spell, []
    monkeypatch.setattr(known, "spell", lambda words: split.extend(words) or spell(words))
    column = pa.array(["Zebras eat  zebras", None, "", "ZEBRAS \u00e9t\u00e9"])
    spelt = b"".join(map(b"".join, language_model.spelt_parts([column, column], known)))
    assert sorted(split) == [b"eat", b"zebras", "\u00e9t\u00e9".encode()]
    assert spelt == 2 * b"".join(spell((text or "").lower().encode().split()) for text in column.to_pylist())


def test_all_weights_of_the_language_model_learn_from_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    long = "zebra " * 4000  # more than any sample of short texts would hold
    docs = spark.createDataFrame([(k, prose(k, 30)) for k in range(40)] + [(99, long)], "doc_id long, text string").coalesce(1)
    symbols, flat = language_model.fit(docs, path)
    start = attention.views(attention.initial(symbols.classes))["symbol"]
    moved = np.any(attention.views(flat)["symbol"] != start, axis=1)
    seen = {symbol for _, text in docs.collect() for symbol in np.frombuffer(symbols.known.spell(text.encode().split()), "<u2")[:-1].tolist()}
    assert all(moved[list(seen)])


def test_short_texts_with_other_words_are_not_alike(spark):
    docs = spark.createDataFrame([(k, prose(k, 5 + k % 3)) for k in range(60)], "doc_id long, text string")
    assert docs.select(F.size(fingerprints.anchors("text")).alias("n")).where("n = 0").count() == 0
    assert fingerprints.edited_fingerprints(docs).where("fingerprint = '' or near_next > 0.5").count() == 0


def test_likeness_matches_all_anchors_in_order(spark):
    long = prose(1, 6000).split()
    moved = long[4000:] + long[2000:4000] + long[:2000]
    changed = [*long[:3000], "other", *long[3001:]]
    shuffled = [w for k in random.Random(4).sample(range(60), 60) for w in long[100 * k:100 * k + 100]]
    pairs = [(" ".join(long), " ".join(other)) for other in (long, moved, changed, shuffled)] + [("a b c d e f " * 50, "a b c d e f " * 25)]
    rows = (spark.createDataFrame(pairs, "a string, b string").withColumn("x", fingerprints.anchors("a")).withColumn("y", fingerprints.anchors("b"))
            .select("x", "y", fingerprints.likeness("x", "y").alias("near"), fingerprints.fingerprint("x").alias("left"),
                    fingerprints.fingerprint("y").alias("right"))
            .withColumn("read", fingerprints.likeness(*(f"transform(filter(split({c}, ' '), c -> c <> ''), c -> cast(c AS int))" for c in ("left", "right")))))
    assert rows.select(fingerprints.anchors_of("left").alias("read"), "x").where("read <> x").count() == 0
    rows = rows.collect()
    for r in rows:
        assert len(set(r.x)) == len(r.x) > 60 and r.read == r.near
        place = {code: k for k, code in enumerate(r.y)}
        ends = []  # the least last place of an increasing sequence of each length
        for k in (place[code] for code in r.x if code in place):
            at = bisect.bisect_left(ends, k)
            ends[at:at + 1] = [k]
        assert abs(r.near - len(ends) / (len(r.x) + len(r.y) - len(ends))) < 1e-12
    same, moved, changed, _, half = rows
    assert same.near == 1 and moved.near < 0.3 and 0.99 < changed.near < 1 and 0.4 < half.near < 0.6
    assert same.left == same.right and changed.left != changed.right


def test_passages_reach_as_far_as_any_other_document_goes_along(spark):
    passage = prose(50, 120).split()
    whole = " ".join(passage)
    texts = [f"{prose(60 + k, 30)} {whole} {prose(70 + k, 30)}" if k % 2 else
             f"{prose(60 + k, 30)} {' '.join(passage[10 + k:75 + k])} {prose(70 + k, 30)}" for k in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {k: (30, 150) if k % 2 else (30, 95) for k in range(9)}
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for partitions in (1, 40):  # with 40, most passages are spread over several tasks
        try:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            found = {r.doc_id: r for r in repeats.repeated_passages(docs).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before[0])
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
        for k, (start, end) in want.items():
            (low, high), = found[k].spans  # neighbouring words may agree by chance
            assert start - 2 <= low <= start and end <= high <= end + 2
        assert found[0].copies == [] and all(found[k].copies == found[k].spans for k in range(3, 9))


def test_personal_data_without_digits_or_with_spaces(spark):
    # All numbers and credentials here are made up.
    rows = [(k, f"{prose(k, 5)} password=ab12cd34ef56{k:04d} in version 3.") for k in range(30)]
    rows += [(40, "login password=correcthorse now"), (41, "call (555) 123-4567 now"), (42, "iban GB00 TEST 1234 5678 9012 34 now"),
             (43, 'the password: "correct horse staple" now'), (44, f'the password: "{"correct horse " * 40}staple" now')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chances = personal_data.fit(docs)
    masked = {r.doc_id: r.text for r in personal_data.with_masked_text(docs, chances).collect()}
    many = spark.createDataFrame([(1, 'password="' * 20000)], docs.schema)
    assert personal_data.with_masked_text(many, chances).where("text is not null").count() == 1
    assert [masked[k] for k in range(40, 45)] == ["login password=<SECRET> now", "call <NUMBER> now", "iban <SECRET> now",
                                                  'the password: "<SECRET>" now', 'the password: "<SECRET>" now']


def test_passages_match_a_search_for_runs_of_50_words(spark):
    rng, texts = random.Random(8), [prose(900, 400).split()]
    vocabulary = [f"{a}{b}" for a in WORDS for b in WORDS]  # unrelated words hardly ever agree
    for n in (*range(30, 72, 2), 49, 51):
        start = rng.randrange(300)
        texts.append([*rng.choices(vocabulary, k=40), *texts[0][start:start + n], *rng.choices(vocabulary, k=40)])
    texts.append(texts[5])
    places = {}
    for number, words in enumerate(texts):
        for k in range(len(words) - 49):
            places.setdefault(tuple(words[k:k + 50]), set()).add(number)
    want = {number: {k + step for k in range(len(words) - 49) if len(places[tuple(words[k:k + 50])]) > 1 for step in range(50)}
            for number, words in enumerate(texts)}
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: {k for span in r.spans for k in range(*span)} for r in repeats.repeated_passages(docs).collect()}
    assert found == {number: covered for number, covered in want.items() if covered}


def test_near_pairs_over_several_blocks_equal_all_pairs():
    # made-up vectors: loose ones, which prune nothing, and a group dense enough to shorten its links
    random = np.random.default_rng(5)
    loose, dense = random.normal(size=(1300, 16)), random.normal(size=16) + 0.12 * random.normal(size=(700, 16))
    points = np.concatenate([loose, dense])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    weight = random.integers(1, 4, len(points))
    close = points @ points.T >= 0.95
    want = near_vectors._forest(np.argwhere(close), len(points))
    rows = np.arange(len(points))
    whole = near_vectors.cover_tree(points, rows, points[0])
    near, links = near_vectors.near_pairs(points, weight, whole, whole, 0.95)
    assert (near == close @ weight).all()
    assert (near_vectors._forest(links, len(points)) == want).all()
    left, right = (near_vectors.cover_tree(points, side, points[side[0]]) for side in (rows[::2], rows[1::2]))
    near, links = near_vectors.near_pairs(points, weight, left, right, 0.95)
    across = close & ((rows[:, None] + rows) % 2 == 1)
    assert (near == across @ weight).all()
    assert (near_vectors._forest(links, len(points)) == near_vectors._forest(np.argwhere(across), len(points))).all()


def test_names_are_learned_and_masked(spark):
    # All people here are made up. "Stone" and "Market" are also ordinary words.
    people = ["Orla Venn", "Tavi Brask", "Ilse Quorn", "Remo Stone"]
    rows = [(k, f"{prose(k, 8)} and {('Dr. ', 'my name is ', 'Frau ', 'Mr ')[k // 4 % 4]}{people[k % 4]} wrote, then {people[k % 4].split()[0]} left.") for k in range(48)]
    rows += [(100 + k, f"the stone lay in the Market by a stone and a Stone near {prose(k, 20)}") for k in range(300)]
    rows += [(400, "yesterday Orla Venn met Tavi at the Market"), (401, "a Stone fell"), (402, "HerrMann and Dr. nobody"),
             (403, "write to Orla@venn.example.org"), (404, None), (405, ""), (406, "Prof. Dr. Zelda Unseen came"), (407, "Orla " * 20000)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    finder = personal_data.fit(docs)
    assert finder.names == {"Orla", "Venn", "Tavi", "Brask", "Ilse", "Quorn", "Remo"}
    masked = {r.doc_id: r.text for r in personal_data.with_masked_text(docs, finder).collect()}
    assert all(masked[k].endswith("<NAME> wrote, then <NAME> left.") for k in range(48))
    assert masked[400] == "yesterday <NAME> met <NAME> at the Market"
    assert [masked[k] for k in (401, 402, 403, 404, 405)] == ["a Stone fell", "HerrMann and Dr. nobody", "write to <EMAIL>", None, ""]
    assert masked[406] == "Prof. Dr. <NAME> came"
    assert all(masked[k] == text for k, text in rows if 100 <= k < 400)
    spans = personal_data.with_spans(docs, finder, ["doc_id"]).where("doc_id = 400").first()
    assert (spans.n_spans, spans.spans) == (2, "name:10:19,name:24:28")


def test_fixed_personal_data_matches_plain_patterns():
    rng, plain = random.Random(9), {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0

    keeps = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
             "card": lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m)),
             "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15}
    pieces = ["4111 1111 1111 1111", "1.2.3.4", "a.b@c.d", "+1 555", "@", ".", " ", "-", "+", "0", "1", "25", "255", "(", ")", "x", "é", "%"]
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        want = [(k, *m.span()) for k, (kind, pattern) in enumerate(plain.items()) for m in re.finditer(pattern, text) if keeps[kind](m.group())]
        assert personal_data.fixed_spans(text) == want, text
